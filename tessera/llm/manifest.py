"""A Merkle manifest of a table: one digest for all rows, and a short proof for each row.

Rows of a group are leaves in ascending order of their number. No row is
sorted to find its place: every group keeps its numbers as a bitmap of
64-bit words, of which only those with a bit set are stored, and directories
of bit counts tell how many numbers lie before a word. A leaf's place is
that count plus the bits before its own.

Places are then slots of blocks. A block of 729 slots is reduced by six
levels in one step, three digests to one, and the blocks' digests fill the
slots of the next step. On the way back each block hands its slots the
siblings on their way to the root.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

from tessera.llm.text import cut_lineage

FANOUT = 3
LEVELS = 6
SLOTS = FANOUT ** LEVELS

#: Bits of a word's number that each directory covers; no directory page has more than 65,536 entries.
DIRECTORY_BITS = (10, 16, 16)

_TREE = ["group_value", "has_number"]


def row_digest(*values: Column | str) -> Column:
    """SHA-256 over each value's UTF-8 length and text, ``-`` for null, as lowercase hex."""
    texts = [(F.col(v) if isinstance(v, str) else v).cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def folded(leaf: Column | str, path: Column | str) -> Column:
    """The root that follows from a leaf and the siblings on its path."""
    leaf = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(path, leaf, lambda digest, step: F.sha2(F.concat(step["before"], digest, step["after"]), 256))


def siblings_digest(path: Column | str) -> Column:
    """SHA-256 over all siblings of a path, from the leaf up and from left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step["before"], step["after"])), ""), 256)


def manifest(leaves: DataFrame, group: str = "source", number: str = "doc_id", digest: str = "leaf") -> DataFrame:
    """All rows of ``leaves`` with ``subroot``, ``root`` and ``path``.

    ``path`` lists, level by level from the leaf to the root, the digests
    ``before`` and ``after`` it in its run of three. Groups are the leaves of
    a last tree, in the order of their UTF-8 bytes and null first.

    A row without a number comes before the numbered ones of its group, in a
    tree of its own, placed by its digest. Equal rows share a leaf. Different
    rows under one number form a run of their own below that number's place;
    numbers are meant to be unique, so such runs are held in memory. No rows
    give no rows. Columns may have any names but ``subroot``, ``root`` and
    ``path``, which are replaced.
    """
    kept = [c for c in leaves.columns if c not in ("subroot", "root", "path")]
    fallback = F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")
    rows = leaves.select(F.col(group).cast("string").alias("group_value"), F.col(number).isNotNull().alias("has_number"),
                         F.coalesce(F.col(number).cast("long"), fallback).alias("number"),
                         F.struct(F.col(digest).alias("leaf"), F.struct(*kept).alias("row")).alias("entry"))
    blocks = cut_lineage(_blocks(_placed(rows), _TREE, "entries"))
    trees = _climb(blocks, _TREE)
    subroots = trees[-1].select(*_TREE, F.col("top").alias("digest"))
    roots = _climb(cut_lineage(_blocks(_numbered(subroots), [], *_TREE)), [])
    root = roots[-1].select(F.col("top").alias("root"))
    above = _descend(roots, []).select("slot.group_value", "slot.has_number", F.col("slot.digest").alias("subroot"), "path")
    above = above.crossJoin(F.broadcast(root))  # one row

    sealed = _descend(trees, _TREE, above)
    places = sealed.select("subroot", "root", "path", F.col("slot.entries").alias("entries"))
    leaf_digests = F.transform("entries", lambda e: e["entry"]["leaf"])
    run = places.select("subroot", "root", "path", leaf_digests.alias("run"), F.posexplode("entries").alias("at", "found"))
    own = F.when(F.size("run") > 1, F.array(_siblings(F.col("run"), F.col("at"), F.lit(0), F.size("run")))).otherwise(
        F.array().cast("array<struct<before:string,after:string>>"))
    whole = run.select("found", "subroot", "root", F.concat(own, "path").alias("path"))
    return _repeated(whole).select("found.entry.row.*", "subroot", "root", "path")


def _repeated(rows: DataFrame, step: int = 4096) -> DataFrame:
    """Each row as often as ``found.copies`` says, a few thousand at a time."""
    copies = F.col("found.copies")
    runs = rows.withColumn("done", F.explode(F.sequence(F.lit(0).cast("long"), copies - 1, F.lit(step).cast("long"))))
    return runs.withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), F.least(F.lit(step), copies - F.col("done")))))


def _placed(rows: DataFrame) -> DataFrame:
    """One row per number with its place in its group, the group's size, its digest and its ``entries``."""
    distinct = rows.groupBy(*_TREE, "number", "entry").agg(F.count("*").alias("copies"))
    distinct = distinct.withColumn("word", F.shiftright("number", 6)).repartition(*_TREE, "word")
    numbers = distinct.groupBy(*_TREE, "word", "number").agg(F.array_sort(F.collect_list(F.struct("entry", "copies"))).alias("entries"))
    bit = F.expr("shiftleft(1L, int(number & 63))")
    words = numbers.groupBy(*_TREE, "word").agg(F.bit_or(bit).alias("bits"), F.collect_list(F.struct("number", "entries")).alias("held"))
    words = cut_lineage(words)
    starts = _starts(words.select(*_TREE, F.col("word").alias("page"), F.bit_count("bits").cast("long").alias("n")), DIRECTORY_BITS)
    found = words.join(starts.withColumnsRenamed({c: f"s_{c}" for c in starts.columns}),
                       _same(_TREE + ["word"], ["s_group_value", "s_has_number", "s_page"]))
    places = found.select(*_TREE, "bits", "s_start", F.col("s_size").alias("size"), F.explode("held").alias("one"))
    before = F.expr("bit_count(bits & ~shiftleft(-1L, int(one.number & 63)))")
    leaves = F.transform("one.entries", lambda e: e["entry"]["leaf"])
    return places.select(*_TREE, (F.col("s_start") + before).alias("place"), "size", F.col("one.entries").alias("entries"),
                         F.when(F.size(leaves) > 1, F.sha2(F.array_join(leaves, ""), 256)).otherwise(leaves[0]).alias("digest"))


def _same(left: list[str], right: list[str]) -> Column:
    return reduce(lambda a, b: a & b, [F.col(x).eqNullSafe(F.col(y)) for x, y in zip(left, right)])


def _starts(pages: DataFrame, bits: tuple[int, ...]) -> DataFrame:
    """For each page of a group, how many numbers lie before it (``start``) and in the whole group (``size``)."""
    from pyspark.sql import Window

    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    if not bits:
        group = Window.partitionBy(*_TREE)
        start = F.sum("n").over(group.orderBy("page").rowsBetween(Window.unboundedPreceding, -1))
        return pages.select(*_TREE, "page", F.coalesce(start, F.lit(0)).alias("start"), F.sum("n").over(group).alias("size"))
    paged = pages.withColumn("upper", F.shiftright("page", bits[0]))
    upper = _starts(paged.groupBy(*_TREE, F.col("upper").alias("page")).agg(F.sum("n").alias("n")), bits[1:])
    inside = F.coalesce(F.sum("n").over(Window.partitionBy(*_TREE, "upper").orderBy("page")
                                        .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    upper = upper.withColumnsRenamed({c: f"u_{c}" for c in upper.columns})
    joined = paged.withColumn("inside", inside).join(upper, _same(_TREE + ["upper"], ["u_group_value", "u_has_number", "u_page"]))
    return joined.select(*_TREE, "page", (F.col("u_start") + F.col("inside")).alias("start"), F.col("u_size").alias("size"))


def _numbered(subroots: DataFrame) -> DataFrame:
    """The groups in order: each partition of the sorted groups counts from where the one before it ends."""
    from pyspark.sql import Window

    in_part = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    ordered = subroots.orderBy(F.col("group_value").asc_nulls_first(), "has_number")
    ordered = cut_lineage(ordered.select("*", F.spark_partition_id().alias("part"), in_part.alias("nth")))
    parts = ordered.groupBy("part").agg(F.count("*").alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per partition
    parts = parts.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"), F.sum("n").over(Window.partitionBy()).alias("size"))
    return ordered.join(parts, "part").select(*_TREE, "digest", (F.col("first") + F.col("nth")).alias("place"), "size")


def _blocks(nodes: DataFrame, tree: list[str], *carried: str) -> DataFrame:
    """Nodes in the slots of their blocks."""
    block = F.floor(F.col("place") / SLOTS).cast("long").alias("block")
    slots = F.array_sort(F.collect_list(F.struct("place", "digest", *[c for c in carried])))
    return nodes.groupBy(*tree, block).agg(F.first("size").alias("size"), slots.alias("slots"))


def _climb(blocks: DataFrame, tree: list[str]) -> list[DataFrame]:
    """The blocks of every step up to the last, each with its levels of digests and its ``top``."""
    largest = blocks.agg(F.max("size")).first()[0] or 0
    steps = [_reduced(blocks)]
    while largest > SLOTS:
        largest = -(-largest // SLOTS)
        nodes = steps[-1].select(*tree, F.col("block").alias("place"), F.ceil(F.col("size") / SLOTS).cast("long").alias("size"),
                                 F.col("top").alias("digest"))
        steps.append(_reduced(cut_lineage(_blocks(nodes, tree))))
    return steps


def _reduced(blocks: DataFrame) -> DataFrame:
    height = reduce(lambda case, level: case.when(F.col("size") <= FANOUT ** level, level), range(1, LEVELS),
                    F.when(F.col("size") <= 1, 0)).otherwise(LEVELS)
    out = blocks.select("*", height.alias("height"), F.transform("slots", lambda s: s["digest"]).alias("level0"))
    for level in range(LEVELS):
        below = F.col(f"level{level}")
        runs = F.sequence(F.lit(0), F.floor((F.size(below) - 1) / FANOUT).cast("int"))
        parents = F.transform(runs, lambda i: F.sha2(F.array_join(F.slice(below, i * FANOUT + 1, FANOUT), ""), 256))
        out = out.withColumn(f"level{level + 1}", F.when(F.col("height") > level, parents).otherwise(below))
    return out.withColumn("top", F.col(f"level{LEVELS}")[0])


def _siblings(level: Column, at: Column, first: Column, width: Column | int) -> Column:
    """What stands before and after position ``at`` in the run that starts at ``first``."""
    width = F.lit(width) if isinstance(width, int) else width
    return F.struct(F.array_join(F.slice(level, first + 1, at - first), "").alias("before"),
                    F.array_join(F.slice(level, at + 2, first + width - 1 - at), "").alias("after"))


def _descend(steps: list[DataFrame], tree: list[str], above: DataFrame | None = None) -> DataFrame:
    """Every slot of the lowest step with its path; ``above`` continues the paths of each tree's root."""
    extra = ["subroot", "root"] if above is not None else []
    paths = above
    for step in reversed(steps):
        if paths is None:
            blocks = step.withColumn("above", F.array().cast("array<struct<before:string,after:string>>"))
        else:
            on = tree + (["block"] if "block" in paths.columns else [])
            upper = paths.select(*[F.col(c).alias(f"u_{c}") for c in on], F.col("path").alias("above"), *extra)
            blocks = step.join(upper, _same(on, [f"u_{c}" for c in on]))

        def path(i: Column) -> Column:
            at = [F.floor(i / FANOUT ** level).cast("int") for level in range(LEVELS)]
            return F.slice(F.array(*[_siblings(F.col(f"level{level}"), j, j - j % FANOUT, FANOUT)
                                     for level, j in enumerate(at)]), F.lit(1), F.col("height"))

        found = F.transform("slots", lambda slot, i: F.struct(slot.alias("slot"), path(i).alias("path")))
        slots = blocks.select(*tree, "above", *extra, F.explode(found).alias("one"))
        paths = slots.select(*tree, *extra, F.col("one.slot").alias("slot"), F.col("one.slot.place").alias("block"),
                             F.concat("one.path", "above").alias("path"))
    return paths

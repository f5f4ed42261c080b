"""Near-duplicate vectors: links of high cosine, and the groups they form.

The index is an inverted multi-index. Each half of the unit vectors has a
codebook of its own, and a cell of the grid is a pair of nearest codewords.
A vector lies in one cell and also visits the cells next to it, nearest
first. How near is measured on vectors displaced to exactly the least cosine
asked for: the walk goes on until the wanted share of them would be met from
one side or the other. All vectors that meet in a cell are then compared,
so nothing below the least cosine is ever linked.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from tessera.llm.components import connected_components
from tessera.llm.text import broadcast_if_small, cut_lineage

#: Vectors that the codebooks are fitted to; all vectors are indexed.
FITTED_VECTORS = 8192
CELL_VECTORS = 6000
#: Larger cells are compared block by block.
BLOCK_VECTORS = 16384
_STRIP = 512


class Grid(NamedTuple):
    """Codebooks of the two halves, and how far outside its own cell a vector looks (squared)."""

    first: np.ndarray
    second: np.ndarray
    reach: float

    @property
    def width(self) -> int:
        return self.first.shape[1] + self.second.shape[1]


def usable_vector(vector: Column) -> Column:
    """True for vectors that have a direction: no null or non-finite component, and not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def near_vector_groups(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                       least_cosine: float = 0.9, recall: float = 0.99) -> DataFrame:
    """One row per vector: its id, ``n_links``, ``component_id`` and ``kept``.

    ``n_links`` counts the other vectors at ``least_cosine`` or more,
    ``component_id`` is the least id that links lead to, and ``kept`` marks
    the vector of that id. ``recall`` is the share of pairs at exactly the
    least cosine that meet; closer pairs meet more often. Vectors without a
    direction, and those of another length than most, link with nothing.
    Equal vectors are linked, and compared with others only once; rows may
    share an id. Other columns are ignored.
    """
    vector = F.col(vector_col)
    rows = vectors.select(F.col(id_col).alias("id"), vector.alias("vector"), usable_vector(vector).alias("usable"))
    rows = rows.withColumn("key", F.when(F.col("usable"), F.unhex(F.md5(F.concat_ws(",", F.col("vector").cast("array<string>"))))))
    usable = rows.filter("usable").select("key", "vector")
    grid = fit_grid(usable, least_cosine, recall)
    classes = rows.filter("usable").groupBy("key").agg(F.count("*").alias("copies"), F.min("id").alias("least_id"))
    if grid is not None:
        met = cut_lineage(_linked(usable, grid, least_cosine))
        links = met.groupBy("key").agg(F.sum("links").alias("links"))
        groups = connected_components(met.filter("key != root"), "key", "root")
        classes = classes.join(links, "key", "left").join(groups.withColumnRenamed("node", "key"), "key", "left")
    else:
        classes = classes.withColumns({"links": F.lit(0), "component": F.lit(None).cast("binary")})
    classes = cut_lineage(classes)
    least = classes.filter("component is not null").groupBy("component").agg(F.min("least_id").alias("component_id"))
    named = classes.join(least, "component", "left").select(
        "key", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component_id", "least_id").alias("component_id"))
    out = rows.select("id", "key").join(named, "key", "left")
    component = F.coalesce("component_id", "id")
    return out.select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                      component.alias("component_id"), F.coalesce(component == F.col("id"), F.lit(False)).alias("kept"))


def fit_grid(usable: DataFrame, least_cosine: float, recall: float) -> Grid | None:
    """Codebooks for these vectors, from those with the least keys; None without vectors."""
    total = usable.count()
    sample = [np.asarray(r[0], np.float64) for r in usable.orderBy("key").limit(FITTED_VECTORS).select("vector").toLocalIterator()]
    if not sample:
        return None
    lengths = [len(v) for v in sample]
    width = max(set(lengths), key=lengths.count)
    unit = _unit(np.stack([v for v in sample if len(v) == width]))
    words = max(1, round((total / CELL_VECTORS) ** 0.5))
    random = np.random.default_rng(5)
    half = width // 2
    first, second = (_codebook(part, words, random) for part in (unit[:, :half], unit[:, half:]))
    aside = random.normal(size=unit.shape)
    aside -= (aside * unit).sum(1)[:, None] * unit
    near = least_cosine * unit + (1 - least_cosine ** 2) ** 0.5 * _unit(aside)
    home, margin = _margins(unit, first, second)
    near_home, near_margin = _margins(near, first, second)
    at = np.arange(len(unit))
    cost = np.minimum(*(m[0][at, h[0]] + m[1][at, h[1]] for m, h in ((margin, near_home), (near_margin, home))))
    return Grid(first, second, float(np.quantile(cost, recall)))


def _unit(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.maximum(np.abs(vectors).max(1, keepdims=True), 1e-300)  # squares of very large or small values overflow
    return scaled / np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), 1e-300)


def _codebook(points: np.ndarray, words: int, random: np.random.Generator, rounds: int = 12) -> np.ndarray:
    """Codewords by Lloyd's algorithm."""
    book = points[random.choice(len(points), words, replace=words > len(points))]
    for _ in range(rounds):
        nearest = (2 * points @ book.T - (book ** 2).sum(1)).argmax(1)
        sizes = np.bincount(nearest, minlength=words)
        sums = np.zeros_like(book)
        np.add.at(sums, nearest, points)
        book = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], book)
    return book


def _margins(unit: np.ndarray, *books: np.ndarray) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """For each half: the nearest codeword, and the squared distance to where each other codeword becomes the nearest."""
    homes, margins, start = [], [], 0
    for book in books:
        part = unit[:, start:start + book.shape[1]]
        start += book.shape[1]
        distance = (book ** 2).sum(1) - 2 * part @ book.T
        home = distance.argmin(1)
        gap = np.linalg.norm(book[:, None] - book[None], axis=2)[home]
        beyond = (distance - distance[np.arange(len(part)), home][:, None]) / np.where(gap > 0, 2 * gap, np.inf)
        homes.append(home)
        margins.append(beyond ** 2)
    return homes, margins


def _cells(unit: np.ndarray, grid: Grid) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The own cell of each vector, and (vector, cell) for those it visits, nearest codewords first."""
    (a, b), (first, second) = _margins(unit, grid.first, grid.second)
    words = len(grid.second)
    orders = [m.argsort(1, kind="stable") for m in (first, second)]
    costs = [np.take_along_axis(m, o, 1) for m, o in zip((first, second), orders)]
    home = a * words + b
    rows, cells = [], []
    for i in range(first.shape[1]):
        open_rows = np.flatnonzero(costs[0][:, i] <= grid.reach)
        if not len(open_rows):
            break
        for j in range(words):
            open_rows = open_rows[costs[0][open_rows, i] + costs[1][open_rows, j] <= grid.reach]
            if not len(open_rows):
                break
            cell = orders[0][open_rows, i] * words + orders[1][open_rows, j]
            other = cell != home[open_rows]
            rows.append(open_rows[other])
            cells.append(cell[other])
    return home, np.concatenate(rows), np.concatenate(cells)


def _linked(usable: DataFrame, grid: Grid, least_cosine: float) -> DataFrame:
    """Per vector and block it has links in: their number, and the least vector (``root``) they lead to there."""
    element = usable.schema["vector"].dataType.simpleString()
    width = grid.width

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = np.array(batch.column("key").to_pylist(), dtype=object)
            if not len(keys):
                continue
            _, at, copies = np.unique(keys, return_index=True, return_counts=True)
            kept = batch.take(pa.array(at))
            unit = _unit(_matrix(kept.column("vector"), width))
            home, rows, cells = _cells(unit, grid)
            order = np.argsort(rows, kind="stable")
            ends = np.concatenate([[0], np.cumsum(np.bincount(rows, minlength=len(at)))]).astype(np.int32)
            visits = pa.ListArray.from_arrays(pa.array(ends), pa.array(cells[order].astype(np.int32)))
            yield pa.RecordBatch.from_arrays([kept.column("key"), kept.column("vector"), pa.array(copies), pa.array(home.astype(np.int32)), visits],
                                             ["key", "vector", "copies", "home", "visits"])

    placed = usable.filter(F.size("vector") == width).mapInArrow(
        place, f"key binary, vector {element}, copies bigint, home int, visits array<int>")
    present = placed.withColumn("cell", F.explode(F.concat(F.array("home"), "visits")))
    cells = cut_lineage(present.groupBy("cell").agg(F.ceil(F.count("*") / BLOCK_VECTORS).cast("int").alias("blocks")))
    dealt = present.join(broadcast_if_small(cells), "cell").withColumn("block", F.pmod(F.xxhash64("key"), "blocks").cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    pairs = dealt.withColumns({"x": F.least("block", "other"), "y": F.greatest("block", "other")}).drop("blocks", "other")

    def compare(group: pa.Table) -> pa.Table:
        return _compare(group, width, least_cosine)

    return pairs.groupBy("cell", "x", "y").applyInArrow(compare, "key binary, links bigint, root binary")


def _matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return flat.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, width)


def _compare(group: pa.Table, width: int, least_cosine: float) -> pa.Table:
    """Links between the vectors of two blocks of a cell, or within one.

    Two vectors can meet in the cells of both. They count where the one with
    the lesser key is at home, or in the only cell where they meet.
    """
    keys, at, same = np.unique(np.array(group.column("key").to_pylist(), dtype=object), return_index=True, return_inverse=True)
    copies = np.bincount(same, group.column("copies").to_numpy()).astype(np.int64)
    kept = group.take(pa.array(at))
    cell, x, y = (kept.column(c)[0].as_py() for c in ("cell", "x", "y"))
    unit = _unit(_matrix(kept.column("vector"), width))
    single = unit.astype(np.float32)
    home, block = kept.column("home").to_numpy(), kept.column("block").to_numpy()
    lists = kept.column("visits").combine_chunks()
    counts = np.diff(lists.offsets.to_numpy())
    visits = np.full((len(keys), max(counts.max(), 1)), -1)
    visits[np.repeat(np.arange(len(keys)), counts), np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)] = lists.flatten().to_numpy()

    left, right = np.flatnonzero(block == x), np.flatnonzero(block == y)
    links = np.zeros(len(keys), np.int64)
    root = np.arange(len(keys))
    for start in range(0, len(left), _STRIP):
        strip = left[start:start + _STRIP]
        cosine = single[strip] @ single[right].T
        close = cosine >= least_cosine - 1e-5
        for row in np.flatnonzero(close.any(1)):
            i, near = strip[row], np.flatnonzero(close[row])
            unsure = near[cosine[row, near] < least_cosine + 1e-5]
            below = unsure[unit[right[unsure]] @ unit[i] < least_cosine]
            near = right[near if not len(below) else np.setdiff1d(near, below)]
            near = near[near > i] if x == y else near
            here = _counted_here(i, near, home, visits, cell)
            near = near[here]
            if not len(near):
                continue
            links[i] += copies[near].sum()
            links[near] += copies[i]
            joined = np.unique(root[np.append(near, i)])
            if len(joined) > 1:
                root[np.isin(root, joined)] = joined[0]
    linked = np.flatnonzero(links)
    return pa.table({"key": pa.array(keys[linked], pa.binary()), "links": pa.array(links[linked]), "root": pa.array(keys[root[linked]], pa.binary())})


def _counted_here(i: int, others: np.ndarray, home: np.ndarray, visits: np.ndarray, cell: int) -> np.ndarray:
    """Whether the pairs of ``i`` with ``others`` (indexes in key order) count in this cell."""
    if home[i] == cell:
        i_visits_them = np.isin(home[others], visits[i])
        return (home[others] == cell) | (i < others) | ~i_visits_them
    they_visit_i = (visits[others] == home[i]).any(1)
    return (home[others] == cell) & ((others < i) | ~they_visit_i)

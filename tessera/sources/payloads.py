"""Landed API response bodies turned into rows.

One response body is one row, so the work spreads across responses; a body
is never parsed on the driver. Validity is checked with Spark's JSON
functions: ``json_array_length`` and ``json_object_keys`` return NULL for
cut-off or otherwise invalid text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _is_one_json_value(text: Column) -> Column:
    """True when nothing follows the JSON value that the text starts with.

    The text must be the only element of an array and the only value of an
    object; anything after the value breaks one of the two.
    """
    in_array = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    in_object = F.json_object_keys(F.concat(F.lit('{"value":'), text, F.lit("}"))).isNotNull()
    return F.coalesce(in_array & in_object, F.lit(False))


def is_json_array(body: Column | str) -> Column:
    """True when the text is one complete JSON array (possibly empty) and nothing else."""
    b = F.col(body) if isinstance(body, str) else body
    return F.json_array_length(b).isNotNull() & _is_one_json_value(b)


def is_json_object(body: Column | str) -> Column:
    """True when the text is one complete JSON object and nothing else."""
    b = F.col(body) if isinstance(body, str) else body
    return F.json_object_keys(b).isNotNull() & _is_one_json_value(b)


def with_numbers_as_text(body: Column | str) -> Column:
    """The JSON text with every number in quotes, so that reading it as text gives the digits as written.

    Reading a number as text otherwise gives its value (``4.1`` for ``4.10``,
    ``290.0`` for ``2.9e2``). Text values are left as they are.
    """
    b = F.col(body) if isinstance(body, str) else body
    text = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
    return F.regexp_replace(b, rf'\G((?:[^"0-9-]++|{text})*+)(-?[0-9][0-9.eE+-]*+)', '$1"$2"')


def explode_json_array(df: DataFrame, body_col: str, keep: list[str],
                       position: str = "element_no", element: str = "element") -> DataFrame:
    """One row per element of a JSON-array body, with its 0-based position.

    Each element comes out as its own JSON text, so one malformed field can
    only affect the element that holds it; parse it with ``from_json``.
    Bodies that are not arrays yield no rows; an empty array yields none.
    """
    arr = F.from_json(F.col(body_col), "array<string>")
    return df.select(*keep, F.posexplode(arr).alias(position, element))


def csv_body_lines(df: DataFrame, body_col: str, keep: list[str],
                   line_no: str = "line_no", line: str = "line") -> DataFrame:
    """One row per line of a text body, numbered from 1.

    Lines end in LF or CRLF; the CR is removed. Empty lines are kept here
    (callers drop them) so that line numbers count them, as does the text
    after a final newline, which is always empty.
    """
    pieces = F.split(F.col(body_col), "\n")
    exploded = df.select(*keep, F.posexplode(pieces).alias("_pos", "_raw"))
    return exploded.select(
        *keep,
        (F.col("_pos") + 1).cast("int").alias(line_no),
        F.regexp_replace(F.col("_raw"), r"\r\z", "").alias(line),
    )


_CSV_OPTIONS = {"quote": '"', "escape": '"', "mode": "PERMISSIVE",
                "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def parse_csv_struct(line: Column | str, names: list[str]) -> list[Column]:
    """The parsed fields of a CSV line as one struct column ``_fields``, plus ``field_count``.

    Select these first and ``unpack_csv_struct`` in a following select: the
    line is then parsed once per row, however many fields are read.
    """
    c = F.col(line) if isinstance(line, str) else line
    schema = ", ".join(f"`{n}` string" for n in names)
    unquoted = F.regexp_replace(c, '"(?:[^"]|"")*"', "")
    return [F.from_csv(c, schema, _CSV_OPTIONS).alias("_fields"),
            F.size(F.split(unquoted, ",", -1)).cast("int").alias("field_count")]


def unpack_csv_struct(names: list[str]) -> list[Column]:
    """Fields of ``_fields`` by name; an empty field is NULL."""
    return [F.nullif(F.col(f"_fields.`{n}`"), F.lit("")).alias(n) for n in names]


def parse_csv_payloads(df: DataFrame, body_col: str, names: list[str], keep: list[str] | None = None,
                       header: bool = True) -> DataFrame:
    """CSV response bodies to rows of text fields, one row per non-empty data line.

    The first line of each body is its header and is dropped when ``header``
    is set. Fields map by position to ``names``; ``line_no`` is the line's
    1-based position in its body and ``field_count`` its number of fields.
    """
    keep = list(keep or [])
    lines = csv_body_lines(df, body_col, keep).where(F.col("line") != "")
    if header:
        lines = lines.where(F.col("line_no") > 1)
    parsed = lines.select(*keep, "line_no", *parse_csv_struct("line", names))
    return parsed.select(*keep, "line_no", *unpack_csv_struct(names), "field_count")


def parse_json_payloads(df: DataFrame, body_col: str, element_schema: str, keep: list[str] | None = None) -> DataFrame:
    """A JSON-array body to one row per element, parsed with ``element_schema``.

    Bodies that are not complete arrays yield nothing. Each element is parsed
    on its own, so a malformed element leaves its siblings intact; its
    0-based position is ``element_no`` and the parsed value is ``value``.
    """
    keep = list(keep or [])
    usable = df.where(is_json_array(body_col))
    elements = explode_json_array(usable, body_col, keep)
    return elements.select(*keep, F.col("element_no").cast("int").alias("element_no"),
                           F.from_json("element", element_schema).alias("value"))

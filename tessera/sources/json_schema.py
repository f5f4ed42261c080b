"""The schema of JSON objects, inferred from all their values.

The summary has one row per field with counts and a bit for each kind of
value met, so summaries of parts add up to the summary of the whole: sums
and a bitwise OR, which Spark combines before it shuffles. Fields of nested
objects are found level by level; arrays are not entered.
"""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, DataType, DoubleType, LongType, StringType, StructField, StructType

#: Kinds of value and the bit that stands for each.
WHOLE, NUMBER, BOOLEAN, OBJECT, ARRAY, TEXT = (1 << i for i in range(6))

_SPARK_TYPES = {"bigint": LongType(), "double": DoubleType(), "boolean": BooleanType(), "array": ArrayType(StringType()), "string": StringType()}


def _kind(value: Column) -> Column:
    """The bit of a value's kind; NULL for a JSON null."""
    name = F.schema_of_variant(value)
    number = name.isin("DOUBLE", "FLOAT") | name.startswith("DECIMAL")
    return (F.when(F.is_variant_null(value), None).when(name == "BIGINT", WHOLE).when(number, NUMBER).when(name == "BOOLEAN", BOOLEAN)
            .when(name.startswith("OBJECT"), OBJECT).when(name.startswith("ARRAY"), ARRAY).otherwise(TEXT))


def field_summary(rows: DataFrame, column: str) -> DataFrame:
    """One row per field of the JSON objects in a text column: ``path``, ``kinds``, ``filled`` and ``nulls``.

    ``path`` holds the names from the object downwards. ``filled`` and
    ``nulls`` count the objects in which the field has a value or is null.
    Text that is not one JSON object counts nowhere. All levels are read
    from the parsed values kept by the one above.
    """
    tvf = rows.sparkSession.tvf
    level = rows.select(F.array().cast("array<string>").alias("above"), F.try_parse_json(column).alias("value"))
    level = level.where(F.schema_of_variant("value").startswith("OBJECT"))
    levels = []
    try:
        while True:
            inside = level.lateralJoin(tvf.variant_explode(F.col("value").outer()).toDF("pos", "key", "field"))
            fields = inside.select(F.concat("above", F.array("key")).alias("above"), F.col("field").alias("value"), _kind(F.col("field")).alias("kind"))
            levels.append(fields.persist(StorageLevel.MEMORY_AND_DISK))
            level = fields.where(F.col("kind") == OBJECT).select("above", "value")
            if level.isEmpty():
                break
        merged = reduce(DataFrame.unionByName, [f.select("above", "kind") for f in levels]).groupBy(F.col("above").alias("path")).agg(
            F.coalesce(F.bit_or("kind"), F.lit(0)).alias("kinds"), F.count("kind").alias("filled"), F.count_if(F.col("kind").isNull()).alias("nulls"))
        # One row per field of the schema: few enough to hold, and independent of the kept levels.
        return rows.sparkSession.createDataFrame(merged.collect(), merged.schema)
    finally:
        for kept in levels:
            kept.unpersist()


def type_name(kinds: Column | str) -> Column:
    """The narrowest type that holds all values of these kinds; text where they are mixed or missing."""
    k = F.col(kinds) if isinstance(kinds, str) else kinds
    return (F.when(k == WHOLE, "bigint").when(k.isin(NUMBER, WHOLE | NUMBER), "double").when(k == BOOLEAN, "boolean")
            .when(k == OBJECT, "struct").when(k == ARRAY, "array").otherwise("string"))


def inferred_struct(summary: DataFrame, unique: bool = False) -> StructType:
    """The fields of a summary as a nested Spark type, in the order of their names.

    With ``unique``, names that differ only in case get a number from the
    second on, because stored tables don't tell them apart. Objects never
    seen with a field are read as text.
    """
    types = {tuple(r.path): r.type for r in summary.select("path", type_name("kinds").alias("type")).collect()}

    def struct(above: tuple[str, ...]) -> DataType:
        fields, taken = [], set()
        for path in sorted(p for p in types if p[:-1] == above):
            name, n = path[-1], 1
            while unique and name.lower() in taken:
                n += 1
                name = f"{path[-1]}_{n}"
            taken.add(name.lower())
            fields.append(StructField(name, struct(path) if types[path] == "struct" else _SPARK_TYPES[types[path]]))
        return StructType(fields) if fields or not above else StringType()

    return struct(())


def parsed_objects(column: str, summary: DataFrame) -> Column:
    """The objects of a text column as nested rows under the inferred schema."""
    return F.from_json(column, inferred_struct(summary)).cast(inferred_struct(summary, unique=True))

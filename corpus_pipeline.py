"""Turns raw documents into packed training sequences, stage by stage.

``STAGES`` names each stage and its function, which takes the session, the
documents so far and the corpus folder and returns what it keeps, with the
columns of ``documents``. The last stage returns the packed pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tessera.llm import decontamination, near_duplicates, packing, quality_rules, repeated_text
from tessera.llm.jobs import read_table, vocabulary_path
from tessera.llm.text import cut_lineage


def keep_by_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that are too short or too repetitive."""
    measured = docs.withColumn("_quality_profile", quality_rules.quality_profile("text"))
    return measured.filter("_quality_profile.kept").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group of similar ones."""
    return near_duplicates.keep_one_of_each_group(docs)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cuts passages that also occur elsewhere out of the texts; drops documents of which no word is left."""
    left = repeated_text.without_repeats(docs)
    # A cut may split a character. What is left of it turns into U+FFFD and goes; those that the text had are set aside meanwhile.
    unknown, aside = F.lit("\ufffd"), F.lit("\U0010ffff")
    rest = F.replace(F.make_valid_utf8(F.replace(F.col("text_bytes").cast("string"), unknown, aside)), unknown, F.lit(""))
    rest = F.replace(rest, aside, unknown)
    changed = F.col("n_removed") > 0
    texts = left.withColumn("text", F.when(changed, rest).otherwise(F.col("text")))
    texts = texts.filter(~changed | F.col("text").rlike(r"[^ \t\n\r\x0B\f]"))
    return texts.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that contain too much of the benchmark."""
    return decontamination.drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Packs the documents into training sequences of 1024 tokens."""
    return packing.pack_texts(docs, vocabulary_path())


STAGES = [
    ("quality rules", keep_by_quality),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("benchmark passages", drop_benchmark_passages),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to the documents of a corpus folder; each stage's result is stored before the next one."""
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = cut_lineage(stage(spark, docs, data_dir))
    return STAGES[-1][1](spark, docs, data_dir)

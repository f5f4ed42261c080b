"""The corpus operators applied to the tables of a corpus folder.

Every job takes the session and the folder that holds ``documents``,
``benchmark``, ``embeddings``, ``labels`` and ``pages`` as Parquet, reads whole
tables and returns one result row per document, page, piece, vector or hit.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tessera.llm import (decontamination, language_id, lexical_search, manifest, near_duplicates, near_vectors, packing, quality_rules,
                         repeated_text, sequence_model, toxicity)
from tessera.llm.text import cut_lineage, training_sample


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def vocabulary_path() -> str:
    """The byte-level BPE vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word, line and repetition counts of every document, and whether the quality rules keep it."""
    docs = read_table(spark, data_dir, "documents")
    measured = docs.select("doc_id", quality_rules.quality_profile("text").alias("profile"))
    extra = ["covered_words", "longest_repeat"]
    found = measured.select("doc_id", "profile.*")
    return found.select(*[c for c in found.columns if c not in extra], *extra)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's tokens in training sequences of 1024, one row per piece."""
    return packing.pack_texts(read_table(spark, data_dir, "documents"), vocabulary_path())


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document lies in passages of the benchmark, and which items those are."""
    judged = decontamination.contamination(read_table(spark, data_dir, "documents"),
                                           read_table(spark, data_dir, "benchmark"))
    return judged.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                         F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, from a model that learns from three quarters of the labelled ones."""
    docs = read_table(spark, data_dir, "documents").withColumn("held_out", _fold(4) == 2)
    model = language_id.train(docs.filter(~F.col("held_out")))
    named = docs.select("doc_id", "held_out", language_id.predicted_language("text", model).alias("found"))
    return named.select("doc_id", "held_out", "found.*")


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-duplicates of every document, named by its least document id."""
    return near_duplicates.near_duplicate_groups(read_table(spark, data_dir, "documents")).select("doc_id", "group_id")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats elsewhere, and the checksum of what is left without it."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    left = repeated_text.without_repeats(docs)
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("text_bytes", 256).alias("kept_sha256"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How toxic every document is, learned from a bounded sample of four fifths of the labelled ones."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", (_fold(5) == 0).alias("held_out"))
    labels = (read_table(spark, data_dir, "labels").filter(F.col("toxic").isNotNull() & (_fold(5) != 0))
              .select("doc_id", "toxic"))
    sample = F.broadcast(training_sample(labels, toxicity.TRAINING_TEXTS))
    model = toxicity.train(cut_lineage(docs.join(sample, "doc_id").select("text", "toxic")))
    scored = docs.select("doc_id", "held_out", toxicity.toxicity_score("text", model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log10 probability of every document under word frequencies and under the hidden Markov model."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", (_fold(10) == 0).alias("held_out"))
    return sequence_model.score_texts(docs, docs.filter(~F.col("held_out")))


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The leaf of every document in the corpus manifest, and whether a possibly altered copy still leads to the root.

    The copies stand for texts that lost their line ends on the way: those of
    about half the documents, told by the checksum of the id.
    """
    docs = read_table(spark, data_dir, "documents")
    received = F.when(_fold(2) == 0, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    fields = ["doc_id", "source", "lang", "n_chars"]
    leaves = docs.select("doc_id", "source", manifest.row_digest(*fields, "text").alias("leaf"),
                         manifest.row_digest(*fields, received).alias("received"))
    proven = manifest.manifest(leaves).select(
        "doc_id", "leaf", "subroot", "root", manifest.siblings_digest("path").alias("proof_sha256"),
        manifest.folded("received", "path").alias("folded_root"))
    return proven.withColumn("verified", F.col("folded_root") == F.col("root"))


def benchmark_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty documents that share most with each benchmark item, by the words they have in common."""
    return lexical_search.search(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def vector_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicates of every embedding, and the group they form."""
    return near_vectors.near_vector_groups(read_table(spark, data_dir, "embeddings"))


def _fold(folds: int) -> Column:
    """A fixed share of the documents, from the checksum of their ids."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")), F.lit(0)) % folds

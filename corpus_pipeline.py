"""Prepares a corpus of documents for language-model training, stage by stage.

Each stage takes (spark, docs, folder), where ``folder`` holds the other tables, and
returns a DataFrame. Its result is written as Parquet and read again as the next
stage's documents. All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pantry.llm import decontamination, exact_dedup, language_id, near_dedup, piece_sampling
from pantry.session import cut_lineage
from pantry.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that are in no language that the corpus labels."""
    return language_id.drop_unknown(docs)


def keep_one_copy(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one of the documents with the same text."""
    return exact_dedup.drop_copies(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each class of near copies."""
    return near_dedup.drop_near_copies(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that hold benchmark questions."""
    return decontamination.drop_contaminated(docs, read_table(spark, folder, "benchmark"))


def encode_pieces(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents' piece ids, ready for training."""
    return piece_sampling.encode(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", keep_one_copy),
    ("near_dedup", keep_one_near_copy),
    ("decontamination", drop_benchmark_leaks),
    ("encoding", encode_pieces),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the table ``documents`` of ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, folder), name)
    return docs

"""From raw documents to packed training sequences, in five stages.

``run(spark, data_dir)`` applies the stages to the documents table of a folder.
Every stage gets what the one before kept; its result is written to the shared
checkpoint folder, so a lost executor never repeats an earlier stage. All
stages but the last return the columns they were given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketwise.config import checkpoint
from basketwise.llm import decontamination, near_duplicates, packing, quality_model, queries, secrets
from basketwise.sources.tables import read_table

#: Least similarity of near duplicates, in hundredths.
SIMILARITY = 80


def good_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are too perplexing for a model of trusted text."""
    judged = quality_model.quality(docs, queries.trusted_documents(spark, data_dir))
    return docs.join(judged.filter("NOT kept").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    grouped = near_duplicates.near_duplicates(docs, SIMILARITY)
    return docs.join(grouped.filter("NOT kept").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def no_benchmark_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark question."""
    leaks = decontamination.contaminated(docs, read_table(spark, data_dir, "benchmark"))
    return docs.join(leaks.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def no_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace each secret in the texts by its kind."""
    return secrets.without_secrets(docs)


def sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack all documents into sequences: a row for each piece, with its place."""
    return packing.pack(docs, queries.tokenizer_path())


STAGES = [
    ("quality classifier", good_text),
    ("near duplicates", one_of_each_group),
    ("benchmark decontamination", no_benchmark_text),
    ("secret scan", no_secrets),
    ("packing", sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The packed sequences of the documents in ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = checkpoint(stage(spark, docs, data_dir))
    return docs

"""The corpus operators applied to a folder of tables.

Each function takes the session and the folder that holds ``documents.parquet``
and the other tables, and returns one result row per document unless it says
otherwise.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketwise.config import ensure_checkpoint_dir
from basketwise.llm import (
    decontamination,
    language_id,
    language_model,
    licences,
    near_duplicates,
    packing,
    phrases,
    quality_model,
    quality_rules,
    repeated_spans,
    secrets,
    vector_codes,
    warc,
)
from basketwise.sources.tables import read_table


def tokenizer_path() -> str:
    """The byte-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def trusted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids of the documents labelled as good and not toxic."""
    return read_table(spark, data_dir, "labels").filter("quality = 1 AND toxic = 0").select("doc_id")


def _in_fold(fold: int, folds: int) -> Column:
    """Whether a document is in the fold, from its id alone."""
    return F.crc32(F.col("doc_id").cast("string")) % folds == fold


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main language of every text, learned from three quarters of the labelled ones."""
    return language_id.identify_languages(read_table(spark, data_dir, "documents"), _in_fold(2, 4))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of every text under a Katz model of six sevenths of them."""
    return language_model.score_texts(read_table(spark, data_dir, "documents"), _in_fold(2, 7))


def perplexity_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Perplexity of every text under a model of trusted text, and whether it's low enough to keep."""
    return quality_model.quality(read_table(spark, data_dir, "documents"), trusted_documents(spark, data_dir))


def rule_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shape counts of every text, and whether it looks like prose of its language."""
    return quality_rules.quality_rules(read_table(spark, data_dir, "documents"))


def licence_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The known licences and notices in the documents, a row for each find."""
    return licences.licences(read_table(spark, data_dir, "documents"))


def text_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each text stays when 50-word sequences of earlier documents go."""
    kept = repeated_spans.without_repeats(read_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document and whether it's the one to keep."""
    return near_duplicates.near_duplicates(read_table(spark, data_dir, "documents"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every document's pieces in training sequences, a row for each piece."""
    return packing.pack(read_table(spark, data_dir, "documents"), tokenizer_path())


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark questions in the documents, a row for each find."""
    return decontamination.contaminated(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every text: counts by kind, and places as ``kind:start:end``."""
    found = secrets.secret_spans(read_table(spark, data_dir, "documents"))
    base = F.filter("spans", lambda s: s["kind"].isin(*secrets.BASE_KINDS))
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, secrets.BASE_KINDS), F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))


def compressed_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The code of every usable vector and how far it is from the vector."""
    return vector_codes.vector_codes(read_table(spark, data_dir, "embeddings")).drop("label")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pages written as a web archive and read back, a row for each page."""
    path = f"{ensure_checkpoint_dir(spark)}/archives/{uuid.uuid4().hex}"
    warc.write_archive(read_table(spark, data_dir, "pages"), path)
    return warc.archived_pages(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return phrases.collocations(read_table(spark, data_dir, "documents"))

"""Prepare a table of documents for training: from raw texts to token ids.

Each stage takes ``(spark, docs, tables_dir)`` with ``docs`` as the stage before left it, and returns a
table.  All but the last return the columns of ``documents``.  Between stages the documents are
written to shared storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlake.llm import byte_bpe, decontaminate, jaccard_join, language_id, secret_scan
from chartlake.llm.queries import tokenizer_file
from chartlake.llm.staging import broadcast_if_small, staged
from chartlake.sources.tables import scan_table


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` without the ids in ``rejected (doc_id)``; texts move only if those are too many to broadcast."""
    return docs.join(broadcast_if_small(staged(rejected, "rejected")), "doc_id", "left_anti").select(docs.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drops documents in which no language can be told: those without a letter."""
    found = language_id.predict(docs, language_id.fit(docs))
    return _without(docs, found.where(F.col("lang_pred") == language_id.UNDETERMINED).select("doc_id"))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keeps the smallest id of each group of documents linked by 80% or more of their five-word shingles."""
    return _without(docs, jaccard_join.linked_groups(docs).where("doc_id <> component_id").select("doc_id"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drops documents that contain an item of the ``benchmark`` table."""
    return _without(docs, decontaminate.leaked_items(docs, scan_table(spark, tables, "benchmark")).select("doc_id").distinct())


def mask_secrets(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Replaces the characters of credentials by asterisks; every document stays."""
    return secret_scan.redact(docs)


def to_tokens(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """``doc_id, token_ids, n_tokens`` of every document."""
    tokens = byte_bpe.encode(docs, tokenizer_file("byte_bpe_50k.tiktoken"))
    return tokens.withColumn("n_tokens", F.size("token_ids"))


STAGES = [
    ("language identification", keep_known_languages),
    ("near copies", keep_one_of_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secrets", mask_secrets),
    ("tokens", to_tokens),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """The tokens of the ``documents`` table after all stages."""
    docs = scan_table(spark, tables, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, tables), name.replace(" ", "-"))
    return docs

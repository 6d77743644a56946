"""The operators over whole tables: ``(spark, tables_dir) -> DataFrame``.

Tables are Parquet folders or files ``<name>.parquet``: ``documents``, ``labels``, ``benchmark`` and ``pages``.
Tokenizer files are looked up in the folder that the environment variable
``TOKENIZER_DIR`` names, on the driver only.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlake.llm import (byte_bpe, decontaminate, fill_in_middle, jaccard_join, language_id, license_scan, secret_scan, toxicity,
                           url_rules, warc, word_pieces)
from chartlake.llm.staging import held_out, new_folder
from chartlake.sources.tables import scan_table


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def score_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity of every document, with its offending sentences."""
    docs = scan_table(spark, tables, "documents")
    scored = toxicity.score(docs, toxicity.fit(docs, scan_table(spark, tables, "labels")))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= toxicity.DOCUMENT_LIMIT).cast("int").alias("predicted"), "sentences")


def encode_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Token count of every document, with hashes of its token ids and of the text they decode to."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    tokens = byte_bpe.decode(byte_bpe.encode(scan_table(spark, tables, "documents"), ranks), ranks)
    ids = F.array_join(F.col("token_ids").cast("array<string>"), " ")
    return tokens.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
                         F.sha2(ids.cast("binary"), 256).alias("ids_sha256"), F.sha2("content", 256).alias("decoded_sha256"))


def find_benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Documents that contain benchmark items, with the items and where they lie."""
    return decontaminate.leaked_items(scan_table(spark, tables, "documents"), scan_table(spark, tables, "benchmark"))


def link_near_copies(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents that share at least 90% of their three-word shingles."""
    return jaccard_join.linked_groups(scan_table(spark, tables, "documents"), words=3, percent=90)


def count_word_pieces(spark: SparkSession, tables: str) -> DataFrame:
    """Number of words and of greedy word pieces of every document."""
    return word_pieces.token_counts(scan_table(spark, tables, "documents"), tokenizer_file("word_bpe_49k.json"))


def scan_secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Number of credentials of each kind in every document, and their places."""
    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def of(*kinds: str) -> Column:
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    found = secret_scan.find_secrets(scan_table(spark, tables, "documents"))
    return found.select("doc_id", *[F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in secret_scan.BASE],
                        F.sha2(listed(of(*secret_scan.BASE)).cast("binary"), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def identify_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Language of every document."""
    docs = scan_table(spark, tables, "documents")
    found = language_id.predict(docs, language_id.fit(docs))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def archive_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Writes every page to web archives, normalises them and reads the records back."""
    folder = new_folder(spark, "warc")
    written = warc.write_archives(warc.with_revisits(scan_table(spark, tables, "pages")), f"{folder}/written")
    return warc.read_archives(warc.normalise(written, f"{folder}/normalised"), f"{folder}/normalised")


def judge_page_urls(spark: SparkSession, tables: str) -> DataFrame:
    """Whether the URL of every page is allowed or blocked, and by which rule."""
    return url_rules.judge_urls(scan_table(spark, tables, "pages"))


def scan_licenses(spark: SparkSession, tables: str) -> DataFrame:
    """Licences that every document names or is under, and the places of the listed phrases."""
    def labels(detections: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(detections, lambda d: d["label"]))), ",")

    listed = F.filter("detections", lambda d: d["listed"])
    starts = F.transform(listed, lambda d: d["start"])
    found = license_scan.find_licenses(scan_table(spark, tables, "documents"))
    return found.select("doc_id", "n_words", F.size(listed).cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
                        F.array_max(starts).alias("last_word"), labels(listed).alias("base_labels"),
                        labels(F.col("detections")).alias("labels"), "score")


def cut_fill_in_middle(spark: SparkSession, tables: str) -> DataFrame:
    """Fill-in-the-middle samples of every document, cut between lines, as hashes of the sample and of the text made from it again."""
    cut = fill_in_middle.samples(scan_table(spark, tables, "documents"))
    return cut.select("doc_id", F.col("units").alias("n"), "form", "prefix_chars", "middle_chars",
                      F.sha2(F.col("sample").cast("binary"), 256).alias("output_sha256"),
                      F.sha2(fill_in_middle.restored("sample", "form").cast("binary"), 256).alias("restored_sha256"))

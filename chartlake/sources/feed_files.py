"""Feed documents read straight from the JSON files that they landed in."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlake.sources.feeds import feed_documents


def read_feed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Landed documents read from their JSON files: one row per file, with its whole text, path and time of last change.

    Files may lie at any depth below ``folder``.  Their paths say ``run_id=<n>``, ``feed_order=<n>``, ``market=<code>`` (percent-encoded,
    left out if unknown) and ``doc_id=<n>``.  Spark packs small files into tasks of about the usual size.
    A file that isn't a feed has a NULL ``entry_count``.  ``folder`` is a path or URI that pyarrow can open too.
    """
    def part(name: str) -> Column:
        return F.nullif(F.regexp_extract("path", f"/{name}=([^/.]*)", 1), F.lit(""))

    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder).select("path", "modificationTime", "content")
    files = files.unionByName(_empty_files(spark, folder))
    docs = files.select(
        part("doc_id").cast("long").alias("doc_id"), part("run_id").cast("long").alias("run_id"), part("feed_order").cast("int").alias("feed_order"),
        F.lit(None).cast("string").alias("source_url"), F.lit(None).cast("string").alias("extracted_at"),
        F.col("modificationTime").cast("timestamp_ntz").alias("landed_at"), F.col("content").cast("string").alias("payload"),
        F.when(F.col("path").contains("/market="), F.url_decode(F.regexp_extract("path", "/market=([^/]*)", 1))).alias("market"), "path")
    return feed_documents(docs, ["payload", "market", "path"]).select(
        "doc_id", "run_id", "feed_order", F.col("market").alias("chart_market"),
        F.when(F.col("entries").isNotNull(), F.size("entries")).alias("entry_count"), "payload", F.col("path").alias("file_path"),
        F.col("landed_at").alias("modified_at"))


def _empty_files(spark: SparkSession, folder: str) -> DataFrame:
    """The files without content, which Spark's readers pass over.  Each task lists one folder below ``folder``."""
    store, root = fs.FileSystem.from_uri(folder)
    # Spark names files by their URI, pyarrow by their path in the store.
    base = folder.rstrip("/") if ":" in folder.split("/")[0] else f"file:{root}"
    below = [(info.path, True) for info in store.get_file_info(fs.FileSelector(root)) if info.type == fs.FileType.Directory]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for place, deep in zip(*(batch.column(c).to_pylist() for c in ("place", "deep"))):
                found = [f for f in store.get_file_info(fs.FileSelector(place, recursive=deep)) if f.type == fs.FileType.File and f.size == 0]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([base + f.path[len(root):] for f in found], pa.string()),
                     pa.array([f.mtime for f in found], pa.timestamp("us", "UTC")), pa.array([b""] * len(found), pa.binary())],
                    ["path", "modificationTime", "content"])

    places = spark.createDataFrame([(root, False), *below], "place string, deep boolean")
    return places.mapInArrow(run, "path string, modificationTime timestamp, content binary")

"""Continuous ingestion of landed feed documents into raw track and artist rows.

Documents of one run can land days apart and a document can land twice,
so a run's rows are only known once all of its documents are in, and a
late invalid document must withdraw a run that already looked valid.  The
job therefore keeps rows per run, not per micro-batch:

1. Each micro-batch parses its documents once and appends the parsed,
   narrow form under ``documents/extract_date=<d>/version=<v>``, where the
   version ``v`` names this attempt at batch ``b``.
2. For every run the batch touches, all stored documents of that run are
   read back and the run is rebuilt with the batch rules: a run with
   an invalid document yields nothing, copies are dropped, and the first
   entry per track id (and per artist and market) wins.
3. The rebuilt rows are appended under ``raw_tracks/version=<v>`` and
   ``raw_artists/version=<v>``, and ``run_versions/version=<v>`` records
   which runs this attempt rebuilt.  Last, a commit marker for ``v`` is
   written.  The current rows of a run are those of the newest committed
   version that rebuilt it (:meth:`FeedIngest.rows`).

``run_dates/version=<v>`` lists the extraction dates of each run's documents,
so step 2 opens only the folders of those dates, however far apart they are.

Nothing is overwritten or deleted.  An attempt that dies before its commit
marker leaves files that no reader looks at; Structured Streaming then
replays the batch from its checkpoint under a new version, which rebuilds
the same runs from the same documents.  Step 2 reads only committed
versions of earlier batches plus the attempt's own documents, so no row is
lost and none appears twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chartlake.functions import parse_timestamp
from chartlake.operators.ingest import raw_artists_from_entries, raw_tracks_from_entries
from chartlake.sources.feeds import entries_of_valid_runs, feed_documents
from chartlake.sources.tables import commit, committed_versions, new_version

_DOC_COLUMNS = ("doc_id", "run_id", "feed_order", "chart_market", "extracted_at", "entries", "reason")


# Folder name of rows whose extraction time can't be read.
_NO_DATE = "__HIVE_DEFAULT_PARTITION__"


class FeedIngest:
    """Paths of one ingestion job below ``root``."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")
        self.documents = f"{self.root}/documents"
        self.raw_tracks = f"{self.root}/raw_tracks"
        self.raw_artists = f"{self.root}/raw_artists"
        self.run_versions = f"{self.root}/run_versions"
        self.run_dates = f"{self.root}/run_dates"

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Handle one micro-batch of landed documents (see module docs)."""
        spark = batch.sparkSession
        version = new_version(f"{batch_id:012d}-")
        if batch.isEmpty():
            commit(spark, self.root, version, batch_id)
            return
        docs = feed_documents(batch).select(
            *_DOC_COLUMNS,
            parse_timestamp("extracted_at").cast("date").alias("extract_date"),
            F.lit(version).alias("version"),
        )
        docs.write.mode("append").partitionBy("extract_date", "version").parquet(self.documents)
        # Read back only this attempt's folders (one per extraction date).
        stored = (
            spark.read.schema(docs.schema).option("basePath", self.documents)
            .parquet(f"{self.documents}/extract_date=*/version={version}")
        )
        stored.select("run_id", "extract_date", "version").distinct().write.mode("append").partitionBy(
            "version").parquet(self.run_dates)
        readable = (
            committed_versions(spark, self.root)
            .where(F.col("batch_id") < batch_id)
            .select("version")
            .unionByName(spark.createDataFrame([(version,)], "version string"))
        )
        touched = stored.select("run_id").distinct()
        dates = (
            spark.read.schema("run_id long, extract_date date, version string").parquet(self.run_dates)
            .join(readable, "version", "left_semi").join(touched, "run_id", "left_semi")
            .select("extract_date").distinct().collect()
        )
        # Only the folders of these dates are listed, never the whole history.
        date_glob = ",".join(d.isoformat() if d else _NO_DATE for (d,) in dates)
        run_docs = (
            spark.read.schema(docs.schema).option("basePath", self.documents)
            .parquet(f"{self.documents}/extract_date={{{date_glob}}}")
            .join(readable, "version", "left_semi")
            .join(touched, "run_id", "left_semi")
            .drop("version")
        )
        # Both raw tables come from the same rebuilt entries; keep them for
        # the two writes of this batch only.  A lost cached block is simply
        # recomputed from the stored documents.
        entries = entries_of_valid_runs(run_docs).persist()
        try:
            loaded_at = F.current_timestamp().cast("timestamp_ntz")
            for rows, path in (
                (raw_tracks_from_entries(entries, loaded_at), self.raw_tracks),
                (raw_artists_from_entries(entries, loaded_at), self.raw_artists),
            ):
                rows.withColumn("version", F.lit(version)).write.mode("append").partitionBy("version").parquet(path)
        finally:
            entries.unpersist()
        versions = run_docs.groupBy("run_id").agg((~F.max(F.col("reason").isNotNull())).alias("valid"))
        versions.withColumn("version", F.lit(version)).write.mode("append").partitionBy("version").parquet(
            self.run_versions
        )
        commit(spark, self.root, version, batch_id)

    def start(self, documents: DataFrame, checkpoint: str, **trigger) -> StreamingQuery:
        """Start the job on a streaming DataFrame of landed documents."""
        writer = documents.writeStream.foreachBatch(self.process_batch).option(
            "checkpointLocation", checkpoint
        )
        if trigger:
            writer = writer.trigger(**trigger)
        return writer.start()

    def rows(self, spark: SparkSession, table: str) -> DataFrame:
        """Current rows of ``raw_tracks`` or ``raw_artists``: for each run,
        the rows of the newest committed batch that rebuilt it."""
        committed = committed_versions(spark, self.root).select("version")
        latest = (
            spark.read.parquet(self.run_versions)
            .join(committed, "version", "left_semi")
            .groupBy("run_id")
            .agg(F.max("version").alias("version"))
        )
        rows = spark.read.parquet(getattr(self, table))
        return rows.join(latest, ["run_id", "version"], "left_semi").drop("version")

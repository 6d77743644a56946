"""Running aggregates over appended raw loads and fact snapshots.

Each job is a Structured Streaming aggregation whose keyed state lives in
the state store under the job's checkpoint.  No watermark is set, so a
load that arrives weeks late still updates its group; the state holds one
entry per group (market and day, artist and market, or market and
distinct value), never one per input row.  Each micro-batch hands on only the
groups that it changed.  They are merged into a stored table
(:func:`start_keyed_upsert`) or into each market's measures
(:func:`start_market_measures`).  A batch replayed after a restart leaves the
same rows.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from chartlake.functions import micros, parse_timestamp, trim_spaces
from chartlake.sources.buckets import BUCKETS, BucketStore, numbers
from chartlake.sources.tables import commit, committed_versions, new_version, read_table, version_path


def market_day_counts(raw_tracks: DataFrame) -> DataFrame:
    """Rows per market (NULL its own group) and extraction day."""
    return raw_tracks.groupBy(
        "chart_market", parse_timestamp("extracted_at").cast("date").alias("extraction_day")
    ).agg(F.count(F.lit(1)).alias("rows"))


def latest_artist_genre(raw_artists: DataFrame) -> DataFrame:
    """The staging rule for artists as a streaming aggregation: per trimmed
    name and market, the row with the latest load time, then the latest
    extraction time, then the smallest trimmed genre (NULL last).

    ``min`` over a struct compares field by field, so the ordering is
    encoded in the leading fields: negated times, then a NULL flag, then
    the genre.  An older late load never displaces a newer row.
    """
    rows = raw_artists.where(F.col("artist_name").isNotNull()).select(
        trim_spaces("artist_name").alias("artist_name"),
        "chart_market",
        trim_spaces("genre").alias("genre"),
        parse_timestamp("extracted_at").alias("extracted_at"),
        "loaded_at",
    )
    best = F.min(F.struct(
        (-micros("loaded_at")).alias("k1"),
        (-micros("extracted_at")).alias("k2"),
        F.col("genre").isNull().alias("k3"),
        F.col("genre").alias("genre"),
        F.col("extracted_at").alias("extracted_at"),
        F.col("loaded_at").alias("loaded_at"),
    ))
    return rows.groupBy("artist_name", "chart_market").agg(best.alias("b")).select(
        "artist_name", "b.genre", "chart_market", "b.extracted_at", "b.loaded_at"
    )


def market_kpi_parts(fact: DataFrame) -> DataFrame:
    """Per market, the parts of the headline measures.

    Distinct counts cannot be kept as running totals, so each fact row is
    split into keyed parts: one per distinct track name, artist and genre
    (NULL names included, as the measures count NULL once) and one
    ``rows`` part carrying row count, age sum and count, and new releases.
    ``is_new`` tells parts that the current micro-batch is the first to hold: all
    rows of a batch have the same current time, which a replay repeats.
    State grows with distinct values per market, not with rows.
    """
    parts = F.array(
        F.struct(F.lit("rows").alias("kind"), F.lit(None).cast("string").alias("value")),
        F.struct(F.lit("track").alias("kind"), F.col("track_name").alias("value")),
        F.struct(F.lit("artist").alias("kind"), F.col("artist_name").alias("value")),
        F.struct(F.lit("genre").alias("kind"), F.col("track_genre").alias("value")),
    )
    rows = fact.where(F.col("chart_market").isNotNull()).select(
        "chart_market", F.inline(parts), "days_since_release", "release_category", F.current_timestamp().alias("batch_time")
    )
    is_rows = F.col("kind") == "rows"
    return rows.groupBy("chart_market", "kind", "value").agg(
        F.sum(F.when(is_rows, 1).otherwise(0)).alias("n"),
        F.sum(F.when(is_rows, F.col("days_since_release").cast("long"))).alias("age_sum"),
        F.sum(F.when(is_rows & F.col("days_since_release").isNotNull(), 1).otherwise(0)).alias("age_n"),
        F.sum(F.when(is_rows & (F.col("release_category") == "new_release"), 1).otherwise(0)).alias("new_n"),
        (F.min("batch_time") == F.max("batch_time")).alias("is_new"),
    )


# Totals replace the stored ones, counts of new names are added to them.
_TOTALS = {"rows_shown": "n", "age_sum": "age_sum", "age_n": "age_n", "new_releases": "new_n"}
_NAMES = {"total_tracks": "track", "unique_artists": "artist", "genres": "genre"}
_MEASURES = ", ".join(["chart_market string", *(f"{name} long" for name in (*_TOTALS, *_NAMES))])


def merge_measures(stored: DataFrame, changed_parts: DataFrame) -> DataFrame:
    """``stored`` measures of every market, brought up to date from the parts that a micro-batch changed."""
    kind = F.col("kind")
    counted = F.col("is_new") & ((kind != "genre") | F.col("value").isNotNull())
    changed = changed_parts.groupBy("chart_market").agg(
        *[F.max(F.when(kind == "rows", F.col(part))).alias(f"new_{name}") for name, part in _TOTALS.items()],
        *[F.count_if(counted & (kind == part)).alias(f"new_{name}") for name, part in _NAMES.items()],
    )
    new = lambda name: F.col(f"new_{name}")
    return stored.join(changed, "chart_market", "full").select(
        "chart_market",
        # Every changed market has a changed part of rows, whose age sum may be NULL.
        *[F.when(new("rows_shown").isNotNull(), new(name)).otherwise(F.col(name)).cast("long").alias(name) for name in _TOTALS],
        *[(F.coalesce(name, F.lit(0)) + F.coalesce(new(name), F.lit(0))).cast("long").alias(name) for name in _NAMES],
    )


def _start(aggregate: DataFrame, merge, checkpoint: str, trigger: dict) -> StreamingQuery:
    writer = aggregate.writeStream.outputMode("update").foreachBatch(merge).option("checkpointLocation", checkpoint)
    return (writer.trigger(**trigger) if trigger else writer).start()


def start_market_measures(fact: DataFrame, output: str, checkpoint: str, **trigger) -> StreamingQuery:
    """Keeps the headline measures of every market current from a stream of
    fact rows; :func:`market_measures` reads them.

    The stored table has one row per market.  A batch starts from the version of the batch before
    it, so that a replay doesn't count new names twice.
    """
    def merge(changed_parts: DataFrame, batch_id: int) -> None:
        spark = changed_parts.sparkSession
        before = committed_versions(spark, output).where(F.col("batch_id") < batch_id).agg(F.max("version")).first()[0]
        stored = spark.read.schema(_MEASURES).parquet(version_path(output, before)) if before else spark.createDataFrame([], _MEASURES)
        version = new_version(f"{batch_id:012d}-")
        merge_measures(stored, changed_parts).coalesce(1).write.mode("errorifexists").parquet(version_path(output, version))
        commit(spark, output, version, batch_id)

    return _start(market_kpi_parts(fact), merge, checkpoint, trigger)


def market_measures(spark: SparkSession, output: str) -> DataFrame:
    """The headline measures per market that :func:`start_market_measures` keeps in ``output``."""
    root, _, name = output.rstrip("/").rpartition("/")
    mean_age = F.bround(F.try_divide(F.col("age_sum").cast("double"), "age_n"), 0)
    return read_table(spark, root, name).select(
        "chart_market", "rows_shown", "total_tracks", "unique_artists", "genres", mean_age.alias("avg_days_since_release"), "new_releases")


def start_keyed_upsert(aggregate: DataFrame, keys: list[str], output: str, checkpoint: str, buckets: int = BUCKETS, **trigger) -> StreamingQuery:
    """Merges the groups that each micro-batch of a streaming aggregation
    changed into a keyed table in ``output``; :func:`upserted_rows` reads it.

    The table is cut into hash buckets by ``keys``, and only buckets with changed keys are
    rewritten: their rows without the changed keys (a NULL key is a key like any other)
    plus the changed rows.
    """
    def upsert(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # The changed rows are used several times; read back from files, the stateful aggregation runs once.
        path = version_path(f"{output}/_changes", new_version(f"{batch_id:012d}-"))
        batch.write.mode("errorifexists").parquet(path)
        changed = spark.read.schema(batch.schema).parquet(path)
        store = BucketStore(spark, output, buckets)
        touched = numbers(changed.select(store.bucket(*keys)))
        if touched:
            old = store.read("rows", batch.schema, touched)
            same = F.lit(True)
            for key in keys:
                same &= old[key].eqNullSafe(changed[key])
            store.write("rows", old.join(changed, same, "left_anti").unionByName(changed), keys, touched)
            store.publish(schema=batch.schema.json())

    return _start(aggregate, upsert, checkpoint, trigger)


def upserted_rows(spark: SparkSession, output: str) -> DataFrame:
    """The current rows of the table that :func:`start_keyed_upsert` keeps in ``output``."""
    store = BucketStore(spark, output)
    if "schema" not in store.notes:
        raise FileNotFoundError(f"no batch has been merged into {output}")
    return store.read("rows", StructType.fromJson(json.loads(store.notes["schema"])))

"""Raw track and artist rows from flattened feed entries.

Within one extraction run the loader keeps:

* tracks: the first entry per ``track_id`` across all markets of the run,
  in (feed_order, position) order, so a track charting in ``us`` and ``gb``
  is stored once, under ``us``;
* artists: the first entry per (untrimmed artist name, market), whose genre
  becomes the artist's genre.  This looks at every entry, including those
  whose track was dropped as a repeat, so an artist's genre may come from a
  track that is not stored.

Both windows are partitioned by ``run_id`` first, which reuses the shuffle
that validated the run.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartlake.functions import timestamp_literal
from chartlake.operators.dedup import first_per_key

_FEED_ORDER = ("feed_order", "position", "doc_id")


def _load_time(loaded_at: datetime | Column) -> Column:
    return loaded_at if isinstance(loaded_at, Column) else timestamp_literal(loaded_at)


def raw_tracks_from_entries(entries: DataFrame, loaded_at: datetime | Column) -> DataFrame:
    """Per run, the first entry of each track id (NULL ids form one group)."""
    kept = first_per_key(entries, ["run_id", "track_id"], _FEED_ORDER)
    return kept.select(
        "run_id", "track_id", "track_name", "artist_name", "album_name", "genre",
        "release_date", "price", "chart_market", "extracted_at",
        _load_time(loaded_at).alias("loaded_at"),
    )


def raw_artists_from_entries(entries: DataFrame, loaded_at: datetime | Column) -> DataFrame:
    """Per run, the first entry of each untrimmed artist name and market."""
    kept = first_per_key(entries, ["run_id", "artist_name", "chart_market"], _FEED_ORDER)
    return kept.select(
        "run_id", "artist_name", "genre", "chart_market", "extracted_at",
        _load_time(loaded_at).alias("loaded_at"),
    )


def run_market_dedup_stats(entries_with_empty_docs: DataFrame) -> DataFrame:
    """Per run and market: entries, entries kept by the first-seen track rule,
    and repeats.  Expects ``feed_entries(..., keep_empty_documents=True)`` so
    that a document with an empty array still yields a row of zeros."""
    is_entry = F.col("position").isNotNull()
    w = Window.partitionBy("run_id", "track_id").orderBy(
        F.col("position").isNull(), *_FEED_ORDER
    )
    ranked = entries_with_empty_docs.withColumn("_rank", F.row_number().over(w))
    return (
        ranked.groupBy("run_id", "chart_market")
        .agg(
            F.count_if(is_entry).alias("entries"),
            F.count_if(is_entry & (F.col("_rank") == 1)).alias("kept"),
        )
        .withColumn("repeats", F.col("entries") - F.col("kept"))
    )


def market_repeat_sources(entries: DataFrame) -> DataFrame:
    """Per market, the entries that repeat a track already charted earlier
    in the same run, counted by the market where the track first charted.

    This is what the first-seen track rule removes from each market.  The
    first market of each (run, track) comes from a window on the run-keyed
    partitioning, so no pairs of entries are formed.  NULL ids form one
    group, as in the rule.
    """
    w = Window.partitionBy("run_id", "track_id").orderBy(*_FEED_ORDER)
    ranked = entries.select(
        "chart_market",
        F.first("chart_market").over(w).alias("first_market"),
        F.row_number().over(w).alias("_rank"),
    )
    return (
        ranked.where(F.col("_rank") > 1)
        .groupBy("chart_market", "first_market")
        .agg(F.count(F.lit(1)).alias("repeats"))
    )

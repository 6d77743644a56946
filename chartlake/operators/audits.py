"""Audits and history queries over raw tables, published facts and feeds.

Every query is a single grouped aggregation (or two, stacked), planned with
map-side partial aggregation; distinct counts are pre-aggregated per
(group, value) before the shuffle, so a hot artist adds at most its number
of distinct values to one reducer, never its number of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlake.functions import (
    normalise_text,
    parse_timestamp,
    strict_date,
    trim_spaces,
    week_start,
)
from chartlake.sources.feeds import market_from_url

# A document that lands more than a day after it was fetched is late.
LATE_LANDING_SECONDS = 86400


def artist_genre_consistency(fact: DataFrame) -> DataFrame:
    """Per market (NULL its own group): rows, rows without an artist match,
    and rows whose artist genre differs from the track genre."""
    return fact.groupBy("chart_market").agg(
        F.count(F.lit(1)).alias("track_rows"),
        F.count_if(F.col("artist_genre").isNull()).alias("unmatched"),
        F.count_if(
            F.col("artist_genre").isNotNull()
            & F.col("track_genre").isNotNull()
            & (F.col("artist_genre") != F.col("track_genre"))
        ).alias("mismatched"),
    )


def padded_artist_collisions(raw_artists: DataFrame) -> DataFrame:
    """Trimmed artist names with two or more raw spellings in one market
    (names differing only by surrounding spaces), which staging merges."""
    return (
        raw_artists.where(F.col("artist_name").isNotNull())
        .groupBy(trim_spaces("artist_name").alias("trimmed"), "chart_market")
        .agg(
            F.count_distinct("artist_name").alias("spellings"),
            F.count(F.lit(1)).alias("raw_rows"),
        )
        .where(F.col("spellings") >= 2)
        .select(F.col("trimmed").alias("artist_name"), "chart_market", "spellings", "raw_rows")
    )


def duplicate_titles(fact: DataFrame) -> DataFrame:
    """Songs charted under several ids: the same normalised title and artist
    (trimmed, lower-cased under Unicode rules) with two or more ids."""
    return (
        fact.where(
            F.col("track_id").isNotNull() & F.col("track_name").isNotNull() & F.col("artist_name").isNotNull()
        )
        .groupBy(normalise_text("track_name").alias("title_norm"), normalise_text("artist_name").alias("artist_norm"))
        .agg(F.count_distinct("track_id").alias("track_ids"), F.count(F.lit(1)).alias("rows"))
        .where(F.col("track_ids") >= 2)
    )


def track_chart_history(fact: DataFrame) -> DataFrame:
    """Per track and market: distinct chart days, appearances, first and last seen."""
    return (
        fact.where(F.col("track_id").isNotNull() & F.col("chart_market").isNotNull())
        .groupBy("track_id", "chart_market")
        .agg(
            F.count_distinct(F.col("chart_date").cast("date")).alias("chart_days"),
            F.count(F.lit(1)).alias("appearances"),
            F.min("chart_date").alias("first_seen"),
            F.max("chart_date").alias("last_seen"),
        )
    )


def weekly_market_summary(fact: DataFrame) -> DataFrame:
    """Per market and Monday-based calendar week: rows, distinct tracks and
    artists, and new releases."""
    return fact.groupBy("chart_market", week_start("chart_date").alias("week_start")).agg(
        F.count(F.lit(1)).alias("track_rows"),
        F.count_distinct("track_id").alias("distinct_tracks"),
        F.count_distinct("artist_name").alias("distinct_artists"),
        F.count_if(F.col("release_category") == "new_release").alias("new_releases"),
    )


def artist_market_reach(fact: DataFrame) -> DataFrame:
    """Per artist: markets charted, rows, distinct tracks, first and last chart date."""
    return (
        fact.where(F.col("artist_name").isNotNull())
        .groupBy("artist_name")
        .agg(
            F.count_distinct("chart_market").alias("markets"),
            F.count(F.lit(1)).alias("track_rows"),
            F.count_distinct("track_id").alias("distinct_tracks"),
            F.min("chart_date").alias("first_seen"),
            F.max("chart_date").alias("last_seen"),
        )
    )


def repeat_audit(table: DataFrame, table_name: str, load_column: str = "loaded_at") -> DataFrame:
    """One row for one raw table: rows, exact repeats (rows minus distinct
    rows, NULL equal to NULL) and distinct rows that were loaded again under
    two or more load times.

    Two aggregations: one per distinct full row, then one per row without
    its load time; each is pre-aggregated map-side.
    """
    content = [c for c in table.columns if c != load_column]
    per_row = table.groupBy(*table.columns).agg(F.count(F.lit(1)).alias("copies"))
    per_content = per_row.groupBy(*content).agg(
        F.sum("copies").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count_distinct(load_column).alias("load_times"),
    )
    return per_content.agg(
        F.lit(table_name).alias("table_name"),
        F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("total_rows"),
        (F.coalesce(F.sum("rows"), F.lit(0)) - F.coalesce(F.sum("distinct_rows"), F.lit(0))).cast("long").alias("exact_repeats"),
        F.count_if(F.col("load_times") >= 2).alias("reloaded"),
    )


def raw_repeat_audit(raw_tracks: DataFrame, raw_artists: DataFrame) -> DataFrame:
    """:func:`repeat_audit` for both raw tables."""
    return repeat_audit(raw_tracks, "raw_tracks").unionByName(repeat_audit(raw_artists, "raw_artists"))


def release_date_audit(raw_tracks: DataFrame) -> DataFrame:
    """Per market: rows, and how many release dates are empty, unparseable,
    in the future of their extraction date, or usable."""
    d = F.substring(F.coalesce(F.col("release_date"), F.lit("")), 1, 10)
    date = strict_date(d)
    as_of = parse_timestamp("extracted_at").cast("date")
    return raw_tracks.groupBy("chart_market").agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(d == "").alias("empty"),
        F.count_if((d != "") & date.isNull()).alias("unparseable"),
        F.count_if(date > as_of).alias("future"),
        F.count_if(date <= as_of).alias("dated"),
    )


def load_row_counts(raw_tracks: DataFrame, raw_artists: DataFrame) -> DataFrame:
    """Rows per table and load time, as the loader reports after each load."""
    def per_load(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("loaded_at").agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "loaded_at", "row_count"
        )

    return per_load(raw_tracks, "raw_tracks").unionByName(per_load(raw_artists, "raw_artists"))


def feed_landing_lag(feeds: DataFrame, late_seconds: int = LATE_LANDING_SECONDS) -> DataFrame:
    """Per market: distinct documents, documents landing more than a day
    after extraction, and the largest lag in whole seconds.

    Copies of a document are identical, so distinct counts of ``doc_id``
    handle them without shuffling payloads; the payload column is never read.
    """
    lag = F.timestamp_diff("SECOND", parse_timestamp("extracted_at"), F.col("landed_at"))
    docs = feeds.select("doc_id", market_from_url("source_url").alias("chart_market"), lag.alias("lag"))
    return docs.groupBy("chart_market").agg(
        F.count_distinct("doc_id").alias("documents"),
        F.count_distinct(F.when(F.col("lag") > late_seconds, F.col("doc_id"))).alias("late_documents"),
        F.max("lag").cast("long").alias("max_lag_seconds"),
    )


def approx_unique_artists(fact: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct artists per market (``rsd`` is the
    relative standard deviation; 0.01 keeps estimates well inside 5%)."""
    return (
        fact.where(F.col("chart_market").isNotNull())
        .groupBy("chart_market")
        .agg(F.approx_count_distinct("artist_name", rsd).cast("double").alias("artists_estimate"))
    )


QUANTILES = (0.25, 0.5, 0.75, 0.9)


def approx_release_age_quantiles(fact: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles and 90th percentile of release age per market.

    ``percentile_approx`` keeps a mergeable sketch per group; each result is
    an input value whose rank is within ``n / accuracy`` of the exact rank.
    """
    q = F.percentile_approx("days_since_release", list(QUANTILES), accuracy)
    return (
        fact.where(F.col("chart_market").isNotNull() & F.col("days_since_release").isNotNull())
        .groupBy("chart_market")
        .agg(q.alias("q"))
        .select(
            "chart_market",
            *[F.col("q")[i].cast("int").alias(name) for i, name in enumerate(("p25", "p50", "p75", "p90"))],
        )
    )


def price_by_market(fact: DataFrame) -> DataFrame:
    """Per market and price tier (NULLs their own groups): rows, rows with a
    price, and the mean, minimum and maximum price; a watch on currency and
    tier drift across markets."""
    return fact.groupBy("chart_market", "price_tier").agg(
        F.count(F.lit(1)).alias("track_rows"),
        F.count("price").alias("priced_rows"),
        F.avg("price").alias("avg_price"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
    )

"""Staging views, the track fact table and the artist dimension.

Data flow::

    raw_tracks  -> stg_tracks  -+-> fct_track_performance -> dim_artists
    raw_artists -> stg_artists -+

The only join attaches each artist's genre to the tracks.  ``stg_artists``
is unique per (artist_name, chart_market), so the join never multiplies
rows.  No broadcast hint is given because the artist side grows with the
data; Spark broadcasts it only when its size is under the threshold.
Otherwise it is a sort-merge join, salted for hot artists so that one
artist holding a large share of the tracks is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartlake.functions import (
    days_since_release,
    parse_timestamp,
    price_tier,
    release_category,
    trim_spaces,
)
from chartlake.operators.dedup import first_per_key
from chartlake.schemas import DIM_COLUMNS, FACT_COLUMNS


def stg_tracks(raw_tracks: DataFrame) -> DataFrame:
    """Drop rows without a track name or artist (empty strings stay), trim
    text, cut release dates to ten characters, tag the price tier and type
    the extraction time.  Ids and markets are kept as loaded; no
    deduplication."""
    return raw_tracks.where(
        F.col("track_name").isNotNull() & F.col("artist_name").isNotNull()
    ).select(
        "track_id",
        trim_spaces("track_name").alias("track_name"),
        trim_spaces("artist_name").alias("artist_name"),
        trim_spaces("album_name").alias("album_name"),
        trim_spaces("genre").alias("genre"),
        "chart_market",
        "price",
        F.substring("release_date", 1, 10).alias("release_date"),
        price_tier("price").alias("price_tier"),
        parse_timestamp("extracted_at").alias("extracted_at"),
        "loaded_at",
    )


def stg_artists(raw_artists: DataFrame) -> DataFrame:
    """One row per trimmed artist name and market, from the latest load.

    Ties on the load time are broken by the later extraction time, then by
    the trimmed genre in ascending order with NULL last, so names that
    differ only by padding resolve the same way on every run.
    """
    cleaned = raw_artists.where(F.col("artist_name").isNotNull()).select(
        trim_spaces("artist_name").alias("artist_name"),
        trim_spaces("genre").alias("genre"),
        "chart_market",
        parse_timestamp("extracted_at").alias("extracted_at"),
        "loaded_at",
    )
    return first_per_key(
        cleaned,
        ["artist_name", "chart_market"],
        [F.desc("loaded_at"), F.desc("extracted_at"), F.asc_nulls_last("genre")],
    )


# Keys holding at least this share of track rows are hot; there can be at
# most 1 / HOT_KEY_SHARE of them.  Each hot key is spread over SALT_BUCKETS
# join partitions.
HOT_KEY_SHARE = 0.01
SALT_BUCKETS = 16


def hot_keys(df: DataFrame, keys: list[str], share: float = HOT_KEY_SHARE) -> DataFrame:
    """Non-NULL key values holding at least ``share`` of the rows of ``df``.

    The result has at most ``1 / share`` rows whatever the input size, so
    it can be broadcast.  The total is summed from the counts per key, so one
    pass over the key columns serves both, and nothing runs before the join.
    """
    present = F.lit(True)
    for k in keys:
        present &= F.col(k).isNotNull()
    counts = df.where(present).groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    total = counts.agg(F.sum("_n")).scalar()
    return counts.where(F.col("_n") >= total * share).drop("_n")


def salted_left_join(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    share: float = HOT_KEY_SHARE,
    buckets: int = SALT_BUCKETS,
) -> DataFrame:
    """``left`` LEFT JOIN ``right`` on ``keys`` (NULL keys never match), with
    hot keys spread over ``buckets`` partitions.

    ``right`` must be unique per key.  Left rows of a hot key get a salt
    from a hash of the row; the right row of a hot key is repeated once per
    salt, so each (key, salt) pair still matches exactly one right row.
    Other keys keep salt 0 and are joined as usual; the right side grows by
    at most ``buckets / share`` rows.
    """
    hot = F.broadcast(hot_keys(left, keys, share).withColumn("_hot", F.lit(True)))
    salt = F.when(F.col("_hot"), F.pmod(F.xxhash64(*[F.col(c) for c in left.columns]), F.lit(buckets)))
    salted_left = left.join(hot, keys, "left").withColumn("_salt", F.coalesce(salt, F.lit(0)).cast("int")).drop("_hot")
    salts = F.when(F.col("_hot"), F.sequence(F.lit(0), F.lit(buckets - 1))).otherwise(F.array(F.lit(0)))
    salted_right = right.join(hot, keys, "left").withColumn("_salt", F.explode(salts)).drop("_hot")
    return salted_left.join(salted_right, [*keys, "_salt"], "left").drop("_salt")


def fct_track_performance(
    stg_tracks_df: DataFrame,
    stg_artists_df: DataFrame,
    hot_share: float = HOT_KEY_SHARE,
    salt_buckets: int = SALT_BUCKETS,
) -> DataFrame:
    """Staged tracks with the artist's genre, release age and category.

    Left join on artist name and market (NULL keys never match).  One
    artist can hold a large share of all tracks, and the artist side comes
    out of a window, which keeps adaptive execution from splitting a skewed
    join partition; the join is therefore salted for hot keys
    (:func:`salted_left_join`).  The age is counted in calendar days from
    the release date to the chart date.
    """
    artists = stg_artists_df.select(
        "artist_name", "chart_market", F.col("genre").alias("artist_genre")
    )
    joined = salted_left_join(stg_tracks_df, artists, ["artist_name", "chart_market"], hot_share, salt_buckets)
    days = days_since_release("release_date", "chart_date")
    return (
        joined.withColumnsRenamed({"genre": "track_genre", "extracted_at": "chart_date"})
        .withColumn("days_since_release", days)
        .withColumn("release_category", release_category("days_since_release"))
        .select(*FACT_COLUMNS)
    )


def artist_genre_as_of(stg_tracks_df: DataFrame, raw_artists: DataFrame) -> DataFrame:
    """Staged tracks with the genre that their artist had on the day of the chart.

    It comes from the artist's latest raw row in that market, extracted on that day or before, whenever it was loaded.
    Ties go to the first genre by name, NULL last.  NULL markets never match.

    Chart days and artist rows are reduced to one row per artist, market and day, stacked, and read in order: the
    last artist row seen gives the genre.  So a group holds days, not rows, however often an artist charts.
    """
    keys = ["artist_name", "chart_market", "day"]
    tracks = stg_tracks_df.withColumn("day", F.to_date("extracted_at"))
    known = first_per_key(
        raw_artists.where("artist_name IS NOT NULL AND chart_market IS NOT NULL").select(
            trim_spaces("artist_name").alias("artist_name"), "chart_market", F.to_date(parse_timestamp("extracted_at")).alias("day"),
            parse_timestamp("extracted_at").alias("extracted_at"), trim_spaces("genre").alias("genre")),
        keys, [F.desc("extracted_at"), F.asc_nulls_last("genre")]).select(*keys, F.struct("genre").alias("known"))
    asked = tracks.where("chart_market IS NOT NULL").select(*keys).distinct()
    so_far = Window.partitionBy("artist_name", "chart_market").orderBy("day").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    genres = asked.unionByName(known, allowMissingColumns=True).select(
        *keys, F.last("known", ignorenulls=True).over(so_far)["genre"].alias("artist_genre"), F.col("known").isNull().alias("asked"))
    return salted_left_join(tracks, genres.where("asked").drop("asked"), keys).select(
        "track_id", "track_name", "artist_name", "chart_market", F.col("genre").alias("track_genre"), "artist_genre",
        F.col("extracted_at").alias("chart_date"), "loaded_at")


def artist_summary(fact: DataFrame) -> DataFrame:
    """Per artist, market and artist genre (NULLs form groups): distinct
    tracks, distinct track genres, mean price, first and last release date
    as text (``''`` sorts first), new-release and catalogue counts and the
    latest load time.

    Fact snapshots repeat each charting track week after week, so rows are
    first collapsed per track (artist, market, artist genre, track id,
    track genre, release date) by a hash aggregation into additive parts.
    The second aggregation, which needs sort-based aggregation for the text
    minimum and maximum and expands rows for the two distinct counts, then
    works on the collapsed rows.
    """
    keys = ["artist_name", "chart_market", "artist_genre"]
    per_track = fact.groupBy(*keys, "track_id", "track_genre", "release_date").agg(
        F.sum("price").alias("price_sum"),
        F.count("price").alias("price_n"),
        F.count_if(F.col("release_category") == "new_release").alias("new_n"),
        F.count_if(F.col("release_category") == "catalogue").alias("catalogue_n"),
        F.max("loaded_at").alias("last_loaded"),
    )
    return (
        per_track.groupBy(*keys)
        .agg(
            F.count_distinct("track_id").alias("total_tracks_charted"),
            F.count_distinct("track_genre").alias("genre_diversity"),
            F.try_divide(F.sum("price_sum"), F.sum("price_n")).alias("avg_track_price"),
            F.min("release_date").alias("earliest_release"),
            F.max("release_date").alias("latest_release"),
            F.sum("new_n").alias("new_release_count"),
            F.sum("catalogue_n").alias("catalogue_count"),
            F.max("last_loaded").alias("last_seen_at"),
        )
        .withColumnRenamed("artist_genre", "genre")
        .select(*DIM_COLUMNS)
    )


def dim_artists(fact: DataFrame) -> DataFrame:
    """The artist dimension: :func:`artist_summary` over the fact table."""
    return artist_summary(fact)

"""Datasets behind the chart dashboard, computed from the track fact.

Each panel is a function from a (possibly filtered) fact DataFrame to a
small DataFrame.  Chart counts are counts of non-NULL track names per group,
and rows whose group key is NULL are left out.  Top-k ties are broken by
the group keys in ascending order, so results are deterministic.

Aggregations run with map-side partial aggregation, so a hot artist or
genre costs one partial row per task, not one shuffled row per fact row.
Top-k selections use ``orderBy().limit()``, which Spark runs as a per-task
top-k followed by a merge of k rows per task.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ALL = None  # a filter selection that keeps every row

# Long column names the dashboard needs, with the short names older fact
# exports use instead.
COLUMN_FALLBACKS = {
    "track_genre": "genre",
    "chart_market": "market",
    "track_name": "name",
    "artist_name": "artist",
}

FACETS = ("chart_market", "track_genre", "release_category")

TRACK_LIST_COLUMNS = (
    "track_name", "artist_name", "track_genre", "chart_market",
    "price_tier", "release_category", "days_since_release",
)


def resolve_columns(df: DataFrame) -> DataFrame:
    """Rename short column names to the long ones where only the short exists."""
    renames = {
        short: long
        for long, short in COLUMN_FALLBACKS.items()
        if long not in df.columns and short in df.columns
    }
    return df.withColumnsRenamed(renames) if renames else df


def facet_values(fact: DataFrame, facets: Sequence[str] = FACETS) -> DataFrame:
    """Sorted distinct non-NULL values of each filter column, independently."""
    pairs = F.explode(
        F.array(*[F.struct(F.lit(c).alias("facet"), F.col(c).alias("value")) for c in facets])
    )
    return (
        fact.select(pairs.alias("p"))
        .select("p.facet", "p.value")
        .where(F.col("value").isNotNull())
        .distinct()
        .orderBy("facet", "value")
    )


def filter_tracks(
    fact: DataFrame,
    market: str | None = ALL,
    genre: str | None = ALL,
    release: str | None = ALL,
) -> DataFrame:
    """Rows matching each selected value exactly; ``None`` (All) skips a test,
    as does a column the input lacks."""
    for column, value in (("chart_market", market), ("track_genre", genre), ("release_category", release)):
        if value is not ALL and column in fact.columns:
            fact = fact.where(F.col(column) == F.lit(value))
    return fact


def filter_artists(dim: DataFrame, market: str | None = ALL) -> DataFrame:
    """The artist dimension restricted to one market (``None`` keeps all)."""
    if market is ALL or "chart_market" not in dim.columns:
        return dim
    return dim.where(F.col("chart_market") == F.lit(market))


def _distinct_with_null(c: str) -> Column:
    """Distinct values of ``c``, NULL counted as one value when present."""
    return F.count_distinct(c) + F.max(F.col(c).isNull().cast("int")).cast("long")


def kpi_measures() -> list[Column]:
    """The six headline measures as aggregate expressions."""
    return [
        F.count(F.lit(1)).alias("rows_shown"),
        F.coalesce(_distinct_with_null("track_name"), F.lit(0).cast("long")).alias("total_tracks"),
        F.coalesce(_distinct_with_null("artist_name"), F.lit(0).cast("long")).alias("unique_artists"),
        F.count_distinct("track_genre").alias("genres"),
        F.bround(F.avg("days_since_release"), 0).alias("avg_days_since_release"),
        F.count_if(F.col("release_category") == "new_release").alias("new_releases"),
    ]


def kpi_summary(df: DataFrame) -> DataFrame:
    """One row: rows, distinct track names and artists (NULL counted once),
    distinct genres, mean release age rounded half to even, new releases."""
    return df.agg(*kpi_measures())


def _counts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    cond = None
    for k in keys:
        cond = F.col(k).isNotNull() if cond is None else cond & F.col(k).isNotNull()
    return df.where(cond).groupBy(*keys).agg(F.count("track_name").alias("tracks"))


def _top_artists(counts: DataFrame, k: int) -> DataFrame:
    top = counts.orderBy(F.desc("tracks"), F.asc("artist_name")).limit(k)
    return top.orderBy(F.asc("tracks"), F.desc("artist_name"))


def _genre_breakdown(counts: DataFrame, k: int) -> DataFrame:
    top = counts.orderBy(F.desc("tracks"), F.asc("track_genre")).limit(k)
    # The window spans the k rows kept by the limit, nothing more.
    total = F.sum("tracks").over(Window.partitionBy())
    return top.withColumn("share", F.try_divide(F.col("tracks"), total).cast("double")).orderBy(
        F.desc("tracks"), F.asc("track_genre")
    )


def _market_genre_top(counts: DataFrame, k: int) -> DataFrame:
    return counts.orderBy(F.desc("tracks"), F.asc("chart_market"), F.asc("track_genre")).limit(k)


def top_artists(df: DataFrame, k: int = 15) -> DataFrame:
    """The k artists with most track rows, returned smallest first, as the
    horizontal bar chart draws them."""
    return _top_artists(_counts(df, ["artist_name"]), k)


def genre_breakdown(df: DataFrame, k: int = 10) -> DataFrame:
    """The k largest genres and each one's share of those k."""
    return _genre_breakdown(_counts(df, ["track_genre"]), k)


def market_genre_top(df: DataFrame, k: int = 20) -> DataFrame:
    """The k largest (market, genre) pairs overall."""
    return _market_genre_top(_counts(df, ["chart_market", "track_genre"]), k)


def release_mix(df: DataFrame) -> DataFrame:
    """Track counts per release category and market."""
    return _counts(df, ["release_category", "chart_market"])


def price_tier_distribution(df: DataFrame) -> DataFrame:
    """Track counts per price tier; tiers without rows are absent."""
    return _counts(df, ["price_tier"])


def release_age_histogram(df: DataFrame, bins: int = 20) -> DataFrame:
    """Histogram of release ages with integer edges.

    ``width = (max - min) div bins + 1`` and ``bin = (age - min) div width``,
    so the maximum falls in the last bin and a single value gets a bin of
    width 1.  Empty bins are absent; no rows when no age is known.  Rows are
    first counted per distinct age (partial aggregation), and the bounds
    come from those counts.
    """
    ages = (
        df.where(F.col("days_since_release").isNotNull())
        .groupBy("days_since_release")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    return _histogram_from_ages(ages, bins)


# Chart panels and the columns they group by.
CHART_PANELS = (
    ("top_artists", ("artist_name",)),
    ("genre_breakdown", ("track_genre",)),
    ("market_genre_top", ("chart_market", "track_genre")),
    ("release_mix", ("release_category", "chart_market")),
    ("price_tier_distribution", ("price_tier",)),
    ("release_age_histogram", ("days_since_release",)),
)
_CHART_COLUMNS = (
    "artist_name", "track_genre", "chart_market", "release_category", "price_tier", "days_since_release",
)


def _histogram_from_ages(ages: DataFrame, bins: int) -> DataFrame:
    """:func:`release_age_histogram` from (days_since_release, rows) counts.

    The bounds come from a window over the distinct ages.  That input is
    bounded: ages are differences of dates with four-digit years.
    """
    w = Window.partitionBy()
    lo = F.min("days_since_release").over(w)
    hi = F.max("days_since_release").over(w)
    width = (F.floor((hi - lo) / F.lit(bins)) + 1).cast("int")
    binned = ages.select(
        (lo + F.floor((F.col("days_since_release") - lo) / width).cast("int") * width).cast("int").alias("bin_start"),
        width.alias("width"),
        "rows",
    )
    return (
        binned.groupBy("bin_start", "width")
        .agg(F.sum("rows").alias("tracks"))
        .select("bin_start", (F.col("bin_start") + F.col("width")).cast("int").alias("bin_end"), "tracks")
        .orderBy("bin_start")
    )


def chart_panels(df: DataFrame, bins: int = 20) -> dict[str, DataFrame]:
    """The six chart datasets from a single aggregation.

    One ``groupingSets`` aggregation over ``df`` counts rows and named rows
    for every panel's keys, with map-side partial aggregation; each panel
    is a slice of its result.  Spark reuses the aggregation's shuffle across
    the slices, so ``df`` is scanned once for all six charts.  Results equal
    those of the single-panel functions.
    """
    null_bits = sum(F.col(c).isNull().cast("int") * (1 << i) for i, c in enumerate(_CHART_COLUMNS))
    counts = df.groupingSets([list(keys) for _, keys in CHART_PANELS], *_CHART_COLUMNS).agg(
        F.count("track_name").alias("tracks"),
        F.count(F.lit(1)).alias("rows"),
        # The grouping set and the NULL-ness of its keys as aggregate values.
        # A filter on grouping keys would be pushed below the aggregation and
        # split it into one scan per panel; filters on aggregate values stay
        # above it, so every panel reads the same shuffle.
        F.max(F.grouping_id()).alias("_gid"),
        F.max(null_bits).alias("_nulls"),
    )

    def panel(keys: tuple[str, ...]) -> DataFrame:
        gid = sum(1 << (len(_CHART_COLUMNS) - 1 - i) for i, c in enumerate(_CHART_COLUMNS) if c not in keys)
        needed = sum(1 << i for i, c in enumerate(_CHART_COLUMNS) if c in keys)
        cond = (F.col("_gid") == gid) & (F.col("_nulls").bitwiseAND(needed) == 0)
        return counts.where(cond).select(*keys, "tracks", "rows")

    return {
        "top_artists": _top_artists(panel(("artist_name",)).drop("rows"), 15),
        "genre_breakdown": _genre_breakdown(panel(("track_genre",)).drop("rows"), 10),
        "market_genre_top": _market_genre_top(panel(("chart_market", "track_genre")).drop("rows"), 20),
        "release_mix": panel(("release_category", "chart_market")).drop("rows"),
        "price_tier_distribution": panel(("price_tier",)).drop("rows"),
        "release_age_histogram": _histogram_from_ages(
            panel(("days_since_release",)).select("days_since_release", "rows"), bins
        ),
    }


def track_list(df: DataFrame) -> DataFrame:
    """The display columns of every row, in their dashboard order."""
    return df.select(*[c for c in TRACK_LIST_COLUMNS if c in df.columns])


def search_tracks(df: DataFrame, pattern: str) -> DataFrame:
    """The track list filtered by a case-insensitive regular expression
    (Java syntax, Unicode case folding) found anywhere in track name,
    artist or genre.  NULL never matches; an empty pattern keeps all rows;
    an invalid pattern raises before any data is read."""
    if pattern:
        regex = "(?iu)" + pattern
        # Compile once on one literal row so that a bad pattern fails here.
        df.sparkSession.range(1).select(F.lit("").rlike(regex)).collect()
        hit = None
        for c in ("track_name", "artist_name", "track_genre"):
            if c in df.columns:
                m = F.coalesce(F.col(c).rlike(regex), F.lit(False))
                hit = m if hit is None else hit | m
        df = df.where(hit) if hit is not None else df.limit(0)
    return track_list(df)


def kpis_all_filters(fact: DataFrame) -> DataFrame:
    """Headline measures for every filter selection that selects rows.

    Each of market, genre and category is either All (NULL in the output)
    or one non-NULL value.  Fact snapshots repeat the same chart rows week
    after week, so rows are first collapsed per (market, genre, category,
    track name, artist) into additive parts; a ``cube`` over those parts
    then computes all eight filter combinations in one aggregation.  The
    distinct counts stay exact because track names and artists are kept in
    the collapsed rows.  Grouping sets in which a real NULL value would pose
    as All are dropped.
    """
    dims = ["chart_market", "track_genre", "release_category"]
    parts = fact.groupBy(*dims, "track_name", "artist_name").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.col("days_since_release").cast("long")).alias("age_sum"),
        F.count("days_since_release").alias("age_n"),
        F.count_if(F.col("release_category") == "new_release").alias("new_n"),
    )
    out = parts.cube(*dims).agg(
        F.sum("n").alias("rows_shown"),
        _distinct_with_null("track_name").alias("total_tracks"),
        _distinct_with_null("artist_name").alias("unique_artists"),
        F.count_distinct("track_genre").alias("genres"),
        F.bround(F.try_divide(F.sum("age_sum").cast("double"), F.sum("age_n")), 0).alias("avg_days_since_release"),
        F.sum("new_n").alias("new_releases"),
        *[F.grouping(d).alias(f"_g_{d}") for d in dims],
    )
    for d in dims:
        out = out.where((F.col(f"_g_{d}") == 1) | F.col(d).isNotNull())
    return out.drop(*[f"_g_{d}" for d in dims])


def _top_per_group(counts: DataFrame, group: str, key: str, k: int) -> DataFrame:
    w = Window.partitionBy(group).orderBy(F.desc("tracks"), F.asc(key))
    return counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def top_artists_by_market(fact: DataFrame, k: int = 15) -> DataFrame:
    """The k artists with most track rows in each market, ranked 1..k."""
    counts = _counts(fact, ["chart_market", "artist_name"])
    return _top_per_group(counts, "chart_market", "artist_name", k).select(
        "chart_market", "artist_name", "tracks", F.col("rank").cast("int")
    )


def genre_share_by_market(fact: DataFrame, k: int = 10) -> DataFrame:
    """Per market, its k largest genres and each one's share of those k."""
    counts = _counts(fact, ["chart_market", "track_genre"])
    top = _top_per_group(counts, "chart_market", "track_genre", k)
    total = F.sum("tracks").over(Window.partitionBy("chart_market"))
    return top.select(
        "chart_market", "track_genre", "tracks",
        F.try_divide(F.col("tracks"), total).cast("double").alias("share"),
    )

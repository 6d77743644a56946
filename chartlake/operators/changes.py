"""What changes between charts: tracks that come and go, artists' genres, and what markets share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartlake.functions import parse_timestamp, trim_spaces
from chartlake.operators.dedup import first_per_key


def chart_turnover(fact: DataFrame) -> DataFrame:
    """Tracks that entered and left each market's chart between consecutive snapshots.

    A snapshot is a market's rows with one ``loaded_at``.  One row for each but the market's first.
    Every track looks only at its own previous and next snapshot, so no two snapshots are joined.
    """
    seen = fact.where("track_id IS NOT NULL AND chart_market IS NOT NULL").select(
        "chart_market", "track_id", "loaded_at").distinct()
    in_market = Window.partitionBy("chart_market").orderBy("loaded_at")
    snapshots = seen.select("chart_market", "loaded_at").distinct().select(
        "*", F.lag("loaded_at").over(in_market).alias("previous_loaded_at"), F.lead("loaded_at").over(in_market).alias("next_loaded_at"))
    of_track = Window.partitionBy("chart_market", "track_id").orderBy("loaded_at")
    rows = seen.join(snapshots, ["chart_market", "loaded_at"]).select(
        "*", (~F.lag("loaded_at").over(of_track).eqNullSafe(F.col("previous_loaded_at"))).alias("enters"),
        (~F.lead("loaded_at").over(of_track).eqNullSafe(F.col("next_loaded_at"))).alias("leaves"))
    here = rows.groupBy("chart_market", "loaded_at", "previous_loaded_at").agg(
        F.count("*").alias("tracks"), F.count_if("enters").alias("entered"))
    gone = rows.groupBy("chart_market", F.col("next_loaded_at").alias("loaded_at")).agg(F.count_if("leaves").alias("exited"))
    return here.join(gone, ["chart_market", "loaded_at"]).select(
        "chart_market", "loaded_at", "previous_loaded_at", "tracks", "entered", "exited")


def numbered_charts(entries_with_empty_docs: DataFrame) -> DataFrame:
    """``doc_id, chart_market, number``: the place of each chart in its market's order, from 1.

    Charts are numbered within their day first and then across days, so no task orders a whole market.
    """
    entries = entries_with_empty_docs.withColumn("chart_date", parse_timestamp("extracted_at"))
    charts = entries.select("doc_id", "chart_market", "chart_date", F.to_date("chart_date").alias("day")).distinct()
    days = charts.groupBy("chart_market", "day").agg(F.count("*").alias("n"))
    before = Window.partitionBy("chart_market").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select(F.col("chart_market").alias("m"), F.col("day").alias("d"), F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    in_day = Window.partitionBy("chart_market", "day").orderBy("chart_date", "doc_id")
    return charts.withColumn("number", F.row_number().over(in_day)).join(
        days, F.col("chart_market").eqNullSafe(F.col("m")) & F.col("day").eqNullSafe(F.col("d"))
    ).select("doc_id", "chart_market", (F.col("offset") + F.col("number")).alias("number"))


def _ranks(entries_with_empty_docs: DataFrame, charts: DataFrame) -> DataFrame:
    """Each charted track's best rank in each chart, with the chart's number."""
    return entries_with_empty_docs.where("track_id IS NOT NULL").groupBy(
        "doc_id", "track_id", "chart_market", parse_timestamp("extracted_at").alias("chart_date")
    ).agg((F.min("position") + 1).alias("rank")).join(charts.select("doc_id", "number"), "doc_id")


def chart_rank_history(entries_with_empty_docs: DataFrame) -> DataFrame:
    """Each charted track's rank, with its rank in the market's chart before, its best rank and its charts so far.

    Expects ``feed_entries(..., keep_empty_documents=True)``: a document without entries is a chart too.
    """
    ranks = _ranks(entries_with_empty_docs, numbered_charts(entries_with_empty_docs))
    of_track = Window.partitionBy("chart_market", "track_id").orderBy("number")
    so_far = of_track.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return ranks.select(
        "doc_id", "track_id", "chart_market", "chart_date", "rank",
        F.when(F.lag("number").over(of_track) == F.col("number") - 1, F.lag("rank").over(of_track)).alias("previous_rank"),
        F.min("rank").over(so_far).alias("peak_rank"), F.count("*").over(so_far).alias("charts"))


def chart_spells(entries_with_empty_docs: DataFrame) -> DataFrame:
    """Each track's uninterrupted stays in a market's chart, numbered from 1, with start, end, length and best rank.

    Expects the entries that :func:`chart_rank_history` does; an empty chart ends every stay.  While a track stays, the number
    of the chart and the count of the track's charts grow together, so their difference names the stay.
    """
    charts = numbered_charts(entries_with_empty_docs)
    of_track = Window.partitionBy("chart_market", "track_id").orderBy("number")
    stays = _ranks(entries_with_empty_docs, charts).withColumn("stay", F.col("number") - F.row_number().over(of_track))
    spells = stays.groupBy("chart_market", "track_id", "stay").agg(
        F.min("chart_date").alias("first_chart"), F.max("chart_date").alias("last_chart"), F.count("*").alias("charts"),
        F.min("rank").alias("peak_rank"), F.max("number").alias("end"))
    latest = charts.groupBy(F.col("chart_market").alias("m")).agg(F.max("number").alias("latest"))
    return spells.join(latest, F.col("chart_market").eqNullSafe(F.col("m"))).select(
        "chart_market", "track_id", F.row_number().over(Window.partitionBy("chart_market", "track_id").orderBy("stay")).alias("spell"),
        "first_chart", "last_chart", "charts", "peak_rank", (F.col("end") == F.col("latest")).alias("ongoing"))


def market_lead_times(entries: DataFrame) -> DataFrame:
    """For each ordered pair of markets, the tracks that ``leader`` charted on an earlier day than ``follower``, and the median lead.

    Pairs are formed within a track, over its few markets, and counted per number of days before the median is taken.
    """
    debuts = entries.where("track_id IS NOT NULL AND chart_market IS NOT NULL").groupBy("track_id", "chart_market").agg(
        F.min(F.to_date(parse_timestamp("extracted_at"))).alias("day"))
    markets = debuts.groupBy("track_id").agg(F.collect_list(F.struct("chart_market", "day")).alias("markets"))
    pairs = F.flatten(F.transform("markets", lambda a: F.transform(F.filter("markets", lambda b: b["day"] > a["day"]), lambda b: F.struct(
        a["chart_market"].alias("leader"), b["chart_market"].alias("follower"), F.datediff(b["day"], a["day"]).alias("days")))))
    leads = markets.select(F.inline(pairs)).groupBy("leader", "follower", "days").agg(F.count("*").alias("n"))
    return leads.groupBy("leader", "follower").agg(F.sum("n").alias("tracks"), F.percentile("days", 0.5, F.col("n")).alias("median_days"))


def artist_genre_drift(raw_artists: DataFrame) -> DataFrame:
    """Artists whose genre differs from that in the latest earlier load that has them.

    An artist's genre in a load comes from the row with the latest extraction time, then the first genre by name.
    """
    key = ["artist_name", "chart_market"]
    cleaned = raw_artists.where("artist_name IS NOT NULL").select(
        trim_spaces("artist_name").alias("artist_name"), "chart_market", trim_spaces("genre").alias("genre"),
        parse_timestamp("extracted_at").alias("extracted_at"), "loaded_at")
    loads = first_per_key(cleaned, [*key, "loaded_at"], [F.desc("extracted_at"), F.asc_nulls_last("genre")])
    earlier = Window.partitionBy(*key).orderBy("loaded_at")
    return loads.select(
        *key, F.lag("genre").over(earlier).alias("old_genre"), F.col("genre").alias("new_genre"),
        F.lag("loaded_at").over(earlier).alias("old_loaded_at"), F.col("loaded_at").alias("new_loaded_at"),
    ).where(F.col("old_loaded_at").isNotNull() & ~F.col("old_genre").eqNullSafe(F.col("new_genre")))


def market_overlap(entries: DataFrame) -> DataFrame:
    """Tracks that each two markets share, from chart entries before any deduplication.

    Pairs are formed within a track, over its few markets; the list of all markets is as short.
    """
    tracks = entries.where("track_id IS NOT NULL AND chart_market IS NOT NULL").select("chart_market", "track_id").distinct()

    def pairs(markets: str) -> Column:
        return F.explode(F.flatten(F.transform(markets, lambda a: F.transform(
            F.filter(markets, lambda b: b > a), lambda b: F.struct(a.alias("a"), b.alias("b"))))))

    shared = (tracks.groupBy("track_id").agg(F.collect_set("chart_market").alias("markets"))
              .select(pairs("markets").alias("p")).groupBy("p").agg(F.count("*").alias("shared")))
    sizes = tracks.groupBy("chart_market").agg(F.count("*").alias("n"))
    every = sizes.agg(F.collect_list(F.struct("chart_market", "n")).alias("markets")).select(pairs("markets").alias("q"))
    every = every.select(F.struct(F.col("q.a.chart_market").alias("a"), F.col("q.b.chart_market").alias("b")).alias("p"),
                         F.col("q.a.n").alias("tracks_a"), F.col("q.b.n").alias("tracks_b"))
    both = F.coalesce("shared", F.lit(0))
    return every.join(shared, "p", "left").select(
        F.col("p.a").alias("market_a"), F.col("p.b").alias("market_b"), "tracks_a", "tracks_b", both.alias("shared"),
        (both / (F.col("tracks_a") + F.col("tracks_b") - both)).alias("similarity"))

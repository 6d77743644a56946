"""Rank history, salvage, key checks, CSV export and the published dashboard, on made-up rows with
results stated by hand."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from chartlake.operators import changes, quality
from chartlake.operators.models import hot_keys
from chartlake.plans import jobs
from chartlake.schemas import FACT_COLUMNS, TRACK_FACTS
from chartlake.sources.csv import export_csv
from chartlake.sources.feeds import feed_entries, validate_chart_feeds
from chartlake.sources.tables import read_table
from tests.builders import LOADED, doc, entry, feeds_df, raw_track, raw_tracks_df


def _rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=repr)


def test_rank_history(spark):
    schema = "doc_id long, chart_market string, extracted_at string, position int, track_id string"
    charts = [
        (1, "us", "2001-07-01T12:00:00", 0, "a"), (1, "us", "2001-07-01T12:00:00", 1, "b"),
        (1, "us", "2001-07-01T12:00:00", 2, "a"), (1, "us", "2001-07-01T12:00:00", 3, None),
        (3, "us", "2001-07-01T12:00:00", 0, "b"),
        (2, "us", "2001-07-02T12:00:00", None, None),  # an empty chart
        (4, "us", "2001-07-03T12:00:00", 4, "b"),
        (5, None, "2001-07-01T12:00:00", 1, "b"), (6, None, "2001-07-02T12:00:00", 0, "b"),
    ]
    got = changes.chart_rank_history(spark.createDataFrame(charts, schema))
    assert _rows(got, "doc_id", "track_id", "rank", "previous_rank", "peak_rank", "charts") == [
        (1, "a", 1, None, 1, 1), (1, "b", 2, None, 2, 1), (3, "b", 1, 2, 1, 2), (4, "b", 5, None, 1, 3),
        (5, "b", 2, None, 2, 1), (6, "b", 1, 2, 1, 2)]


def test_salvage_keeps_usable_entries_and_quarantines_the_rest(spark, scratch):
    broken = entry("2", "Song", "Ada")
    del broken["category"]
    docs = [
        doc(1, 1, 0, "us", [broken, entry("2", "Late", "Ada"), entry("3", "Dear", "Bo", price="1,29")]),
        doc(2, 1, 1, "gb", [entry("2", "Repeat", "Ada"), entry("4", "New", "Cy")]),
        doc(3, 1, 2, "de", None, raw="{"), doc(3, 1, 2, "de", None, raw="{"),
        doc(4, 2, 0, "us", [entry("9", "Valid", "Ada")]),
    ]
    got = jobs.salvage_rejected_runs(feeds_df(spark, docs), scratch)
    assert _rows(got, "run_id", "track_id", "track_name", "chart_market") == [(1, "2", "Late", "us"), (1, "4", "New", "gb")]
    assert _rows(read_table(spark, scratch, "quarantine"), "doc_id", "run_id", "position", "reason") == [
        (1, 1, 0, "missing_required"), (1, 1, 2, "bad_price"), (3, 1, None, "unparseable")]


def test_key_report(spark):
    keys = "artist_name string, chart_market string"
    tracks = spark.createDataFrame([("1", "Ada", "us"), ("1", "Ada", "us"), (None, "Bo", None), (None, "Bo", "us"), ("2", "Bo", "us")],
                                   f"track_id string, {keys}")
    artists = spark.createDataFrame([("Ada", "us", "Pop"), ("Ada", "us", None)], f"{keys}, genre string")
    report = quality.key_report({"stg_tracks": tracks, "fct_track_performance": tracks, "stg_artists": artists, "dim_artists": artists})
    assert _rows(report, "model", "check_name", "refers_to", "failures", "passed") == [
        ("dim_artists", "unique", None, 0, True),
        ("fct_track_performance", "relationships", "dim_artists", 2, False),
        ("fct_track_performance", "relationships", "stg_artists", 2, False),
        ("fct_track_performance", "unique", None, 1, False),
        ("stg_artists", "unique", None, 1, False), ("stg_tracks", "unique", None, 1, False)]


def test_csv_export_returns_every_value(spark, scratch):
    names = [" padded ", 'say "hi", twice', '"', "back\\slash", 'ends with \\"', "two\nlines", "carriage\rreturn", "both\r\nends", "NA", "None", "null",
             "#1", "über", "", None, "\t", "'", ","]
    when = dt.datetime(2001, 7, 1, 12, 0, 0, 123456)
    rows = [(name, name, name, name, "us", "Pop", None, 0.1 + 0.2, "standard", "", when, None, name, when) for name in names]
    fact = spark.createDataFrame(rows, TRACK_FACTS)
    want = fact.select(*[F.nullif(F.col(c), F.lit("")).alias(c) if t == "string" else F.col(c) for c, t in fact.dtypes])
    assert _rows(export_csv(fact, scratch, "tracks"), *FACT_COLUMNS) == _rows(want, *FACT_COLUMNS)


def test_refresh_reaches_the_dashboard(spark, scratch):
    docs = [doc(1, 1, 0, "us", [entry("1", "One", "Ada"), entry("2", "Two", "Ada"), entry("3", "Three", "Bo")]),
            doc(2, 1, 1, "gb", [entry("1", "One", "Ada"), entry("4", "Four", "Bo", genre="Rock")])]
    measures = jobs.refresh_dashboard(feeds_df(spark, docs), scratch, LOADED)
    every = measures.where("chart_market IS NULL AND track_genre IS NULL AND release_category IS NULL")
    assert _rows(every, "rows_shown", "total_tracks", "unique_artists", "genres") == [(4, 4, 2, 2)]
    fact, dim = (read_table(spark, scratch, name) for name in ("fct_track_performance", "dim_artists"))
    panels = jobs.published_dashboard(spark, scratch, market="us")
    assert [tuple(r) for r in panels["top_artists"].collect()] == [("Bo", 1), ("Ada", 2)]
    assert read_table(spark, scratch, "check_report").count() == 17
    stacked = jobs.dashboard_datasets(fact, dim)
    top = stacked.where("dataset = 'top_artists'").orderBy("position")
    assert _rows(top, "position", F.get_json_object("row", "$.artist_name")) == [(1, "Bo"), (2, "Ada")]
    assert stacked.where("dataset = 'track_list' AND position IS NOT NULL").count() == 0


def test_hot_keys_start_no_job(spark):
    rows = [raw_track(str(i), artist="Ada" if i % 2 else f"Artist {i}") for i in range(40)]
    tracks = raw_tracks_df(spark, rows)
    spark.sparkContext.setJobGroup("hot-keys", "")
    hot = hot_keys(tracks, ["artist_name", "chart_market"], 0.4)
    assert not spark.sparkContext.statusTracker().getJobIdsForGroup("hot-keys")
    assert _rows(hot, "artist_name", "chart_market") == [("Ada", "us")]


def test_plain_decimals_are_prices_and_other_texts_reject_the_run(spark):
    good = {"1.": 1.0, ".5": 0.5, "-1.": -1.0, "+.5": 0.5, "+2.25": 2.25, "": 0.0}
    bad = (".", "+", "1e5", "1,29", "1.2.3", " 1", "0x1")
    prices = [*good, *bad]
    feeds = feeds_df(spark, [doc(i, i, 0, "us", [entry(str(i), "Song", "Ada", price=p)]) for i, p in enumerate(prices)])
    assert {prices[r.doc_id]: r.price for r in feed_entries(feeds).collect()} == good
    assert {prices[r.doc_id]: r.reason for r in validate_chart_feeds(feeds).collect()} == dict.fromkeys(bad, "bad_price")


def test_refresh_takes_very_large_prices(spark, scratch):
    large = "1" + "0" * 30
    feeds = feeds_df(spark, [doc(1, 1, 0, "us", [entry("1", "Song", "Ada", price=large), entry("2", "Other", "Ada", price="0")])])
    jobs.weekly_refresh(feeds, scratch, LOADED)
    assert [r.avg_track_price for r in read_table(spark, scratch, "dim_artists").collect()] == [5e29]

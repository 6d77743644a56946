"""Turnover, genre drift, market overlap, and strict feed documents; rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

from chartlake.operators import changes, quality
from chartlake.sources import feeds as feed_source
from chartlake.schemas import CHART_FEEDS
from chartlake.streaming.feeds import FeedIngest
from tests.builders import doc, entry, feeds_df

DAYS = [dt.datetime(2001, 7, d) for d in range(1, 5)]


def test_turnover_between_consecutive_snapshots(spark):
    charts = {("gb", 0): "ab", ("gb", 1): "bc", ("gb", 3): "ab", ("us", 0): "a", ("us", 2): "a"}
    rows = [(t, m, DAYS[d]) for (m, d), tracks in charts.items() for t in tracks] * 2 + [(None, "gb", DAYS[2]), ("a", None, DAYS[2])]
    fact = spark.createDataFrame(rows, "track_id string, chart_market string, loaded_at timestamp_ntz")
    assert sorted(map(tuple, changes.chart_turnover(fact).collect())) == [
        ("gb", DAYS[1], DAYS[0], 2, 1, 1), ("gb", DAYS[3], DAYS[1], 2, 1, 1), ("us", DAYS[2], DAYS[0], 1, 0, 0)]


def test_genre_drift_compares_the_latest_earlier_load(spark):
    early, late = "2001-07-01T12:00:00", "2001-07-01T13:00:00"
    rows = [("X", "Pop", "us", early, DAYS[0]), (" X ", "Rock ", "us", late, DAYS[0]), ("X", "Rock", "us", early, DAYS[1]),
            ("X", None, "us", early, DAYS[2]), ("X", None, "us", early, DAYS[2]), ("Y", None, None, early, DAYS[0]),
            ("Y", "Jazz", None, early, DAYS[3]), ("Y", "Alt", None, early, DAYS[3]), (None, "Pop", "us", early, DAYS[3])]
    raw = spark.createDataFrame(rows, "artist_name string, genre string, chart_market string, extracted_at string, loaded_at timestamp_ntz")
    assert sorted(map(tuple, changes.artist_genre_drift(raw).collect())) == [
        ("X", "us", "Rock", None, DAYS[1], DAYS[2]), ("Y", None, None, "Alt", DAYS[0], DAYS[3])]


def test_overlap_lists_every_pair_of_markets(spark):
    rows = [("us", "1"), ("us", "2"), ("us", "2"), ("gb", "2"), ("gb", "3"), ("de", "9"), (None, "2"), ("us", None)]
    entries = spark.createDataFrame(rows, "chart_market string, track_id string")
    assert sorted(map(tuple, changes.market_overlap(entries).collect())) == [
        ("de", "gb", 1, 2, 0, 0.0), ("de", "us", 1, 2, 0, 0.0), ("gb", "us", 2, 2, 1, 1 / 3)]


def test_only_whole_json_values_and_plain_decimals_are_valid(spark):
    good = json.dumps({"feed": {"entry": [entry("1", "A", "X")]}})
    number = lambda text: good.replace('"1.29"', text)
    payloads = {1: good, 2: good + " x", 3: good + good, 4: good + "," + good, 5: good.replace('"', "'"), 6: number("NaN"),
                7: number("0.0001"), 8: number("10000000.5"), 9: number('"1.29\\n"'), 10: number('"1e5"'), 11: f" \n{good}\n ", 12: None}
    feeds = feeds_df(spark, [doc(i, i, 0, "us", [], raw=p) if p else (*doc(i, i, 0, "us", [])[:-1], None) for i, p in payloads.items()])
    reasons = {r.doc_id: r.reason for r in feed_source.validate_chart_feeds(feeds).collect()}
    assert reasons == {**dict.fromkeys((2, 3, 4, 5, 6, 12), "unparseable"), 9: "bad_price", 10: "bad_price"}
    assert {r.doc_id: r.price for r in feed_source.feed_entries(feeds).collect()} == {1: 1.29, 7: 0.0001, 8: 10000000.5, 11: 1.29}


def test_runs_fetched_days_apart_keep_all_their_tracks(spark, scratch):
    job = FeedIngest(f"{scratch}/out")
    first = doc(1, 10, 0, "us", [entry("1", "A", "X"), entry("2", "B", "X")])
    second = list(doc(2, 10, 1, "gb", [entry("2", "B", "X"), entry("3", "C", "Y")]))
    second[4] = "2001-07-06T12:00:00"
    for batch, row in enumerate((tuple(second), first)):
        job.process_batch(spark.createDataFrame([row], CHART_FEEDS), batch)
    assert sorted((r.track_id, r.chart_market) for r in job.rows(spark, "raw_tracks").collect()) == [("1", "us"), ("2", "us"), ("3", "gb")]


def test_report_counts_repeated_values(spark):
    model = spark.createDataFrame([(1, "a"), (1, "b"), (2, None), (None, "c"), (None, "c")], "id int, name string")
    checks = [("m", "id", "unique", None), ("m", "name", "not_null", None), ("n", "id", "unique", None)]
    report = quality.quality_report({"m": model, "n": model.where("id = 2")}, checks)
    assert sorted(map(tuple, report.collect())) == [
        ("m", "id", "unique", 1, False), ("m", "name", "not_null", 1, False), ("n", "id", "unique", 0, True)]

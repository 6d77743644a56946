"""Dashboard datasets and audits with results stated by hand; all rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest

from chartlake.operators import audits, dashboard, ingest
from chartlake.schemas import RAW_ARTISTS, TRACK_FACTS
from chartlake.sources import feeds as feed_source
from tests.builders import EXTRACTED, LOADED, doc, entry, fact_rows, feeds_df, raw_track, raw_tracks_df

SUNDAY, MONDAY = dt.datetime(2001, 7, 1, 12), dt.datetime(2001, 7, 2, 12)
LATER = LOADED + dt.timedelta(days=7)


@pytest.fixture
def fact(spark):
    """A repeated row, a track without a name, spellings of one song, and a row without market."""
    song = ("1", "Song", "Ada", "us", "Pop", "Pop", SUNDAY, 10, "new_release", "standard")
    rows = [
        song,
        song,
        ("2", " song ", "ADA", "us", "Rock", "Pop", MONDAY, 20, "recent", "premium"),
        ("3", None, "Ada", "gb", "Pop", None, SUNDAY, None, "catalogue", "premium"),
        ("1", "Song", "Ada", "gb", "Rock", "rock", MONDAY, 40, "recent", "standard"),
        (None, "Other", None, None, None, None, SUNDAY, 5, "new_release", "free"),
    ]
    return spark.createDataFrame(
        [(i, name, artist, "LP", market, genre, artist_genre, 0.99, tier, "", day, age, category, LOADED)
         for i, name, artist, market, genre, artist_genre, day, age, category, tier in rows], TRACK_FACTS)


def in_order(df):
    return [tuple(r) for r in df.collect()]


@pytest.mark.parametrize("dataset, expected", [
    (dashboard.facet_values, [
        ("chart_market", "gb"), ("chart_market", "us"), ("release_category", "catalogue"), ("release_category", "new_release"),
        ("release_category", "recent"), ("track_genre", "Pop"), ("track_genre", "Rock")]),
    (dashboard.genre_breakdown, [("Pop", 2, 0.5), ("Rock", 2, 0.5)]),
    (dashboard.market_genre_top, [("us", "Pop", 2), ("gb", "Rock", 1), ("us", "Rock", 1), ("gb", "Pop", 0)]),
])
def test_ordered_datasets(fact, dataset, expected):
    assert in_order(dataset(fact)) == expected


@pytest.mark.parametrize("dataset, expected", [
    (dashboard.release_mix, {("new_release", "us", 2), ("recent", "us", 1), ("catalogue", "gb", 0), ("recent", "gb", 1)}),
    (dashboard.price_tier_distribution, {("standard", 3), ("premium", 1), ("free", 1)}),
    (dashboard.top_artists_by_market, {("us", "Ada", 2, 1), ("us", "ADA", 1, 2), ("gb", "Ada", 1, 1)}),
    (dashboard.genre_share_by_market, {("us", "Pop", 2, 2 / 3), ("us", "Rock", 1, 1 / 3), ("gb", "Rock", 1, 1.0), ("gb", "Pop", 0, 0.0)}),
    (audits.artist_genre_consistency, {("us", 3, 0, 1), ("gb", 2, 1, 1), (None, 1, 1, 0)}),
    (audits.duplicate_titles, {("song", "ada", 2, 4)}),
    (audits.track_chart_history, {
        ("1", "us", 1, 2, SUNDAY, SUNDAY), ("2", "us", 1, 1, MONDAY, MONDAY), ("3", "gb", 1, 1, SUNDAY, SUNDAY),
        ("1", "gb", 1, 1, MONDAY, MONDAY)}),
    (audits.weekly_market_summary, {
        ("us", dt.date(2001, 6, 25), 2, 1, 1, 2), ("us", dt.date(2001, 7, 2), 1, 1, 1, 0), ("gb", dt.date(2001, 6, 25), 1, 1, 1, 0),
        ("gb", dt.date(2001, 7, 2), 1, 1, 1, 0), (None, dt.date(2001, 6, 25), 1, 0, 0, 1)}),
    (audits.artist_market_reach, {("Ada", 2, 4, 2, SUNDAY, MONDAY), ("ADA", 1, 1, 1, MONDAY, MONDAY)}),
])
def test_unordered_datasets(fact, dataset, expected):
    rows = in_order(dataset(fact))
    assert len(rows) == len(expected) and set(rows) == expected


def test_measures_of_every_selection(spark):
    fact = fact_rows(spark, [("a", "X", "Pop", "us", 2, "new_release"), (None, "X", None, "us", 3, "recent")])
    new, old = (1, 1, 1, 1, 2.0, 1), (1, 1, 1, 0, 3.0, 0)
    by_selection = {(None, None): (2, 2, 1, 1, 2.0, 1), (None, "new_release"): new, (None, "recent"): old, ("Pop", None): new,
                    ("Pop", "new_release"): new}
    expected = {(market, *selection, *values) for market in (None, "us") for selection, values in by_selection.items()}
    rows = in_order(dashboard.kpis_all_filters(fact))
    assert len(rows) == 10 and set(rows) == expected


def test_audits_of_the_raw_tables(spark):
    names = [(" Ada", "us"), ("Ada", "us"), ("Ada", "us"), ("Ada", "gb"), ("Bo", None), ("Bo ", None), ("bo", None), (None, "us")]
    artists = spark.createDataFrame([(name, "Pop", market, EXTRACTED, LOADED) for name, market in names], RAW_ARTISTS)
    tracks = raw_tracks_df(spark, [raw_track(), raw_track(), raw_track(loaded=LATER), raw_track(track_id=None)])
    assert set(in_order(audits.padded_artist_collisions(artists))) == {("Ada", "us", 2, 3), ("Bo", None, 2, 2)}
    assert set(in_order(audits.raw_repeat_audit(tracks, artists))) == {("raw_tracks", 4, 1, 1), ("raw_artists", 8, 1, 0)}
    assert set(in_order(audits.load_row_counts(tracks, artists))) == {
        ("raw_tracks", LOADED, 3), ("raw_tracks", LATER, 1), ("raw_artists", LOADED, 8)}


def test_release_dates_are_sorted_into_four_kinds(spark):
    dates = [None, "", "2019", "2001-02-30", "2001-07-02", "2001-07-01T00:00:00"]
    tracks = raw_tracks_df(spark, [raw_track(release=d) for d in dates] + [raw_track(market=None)])
    assert set(in_order(audits.release_date_audit(tracks))) == {("us", 6, 2, 2, 1, 1), (None, 1, 0, 0, 0, 1)}


def test_documents_are_late_after_more_than_a_day(spark):
    on_time, day_after = doc(1, 10, 0, "us", []), dt.datetime(2001, 7, 2, 12)
    docs = [on_time, on_time, doc(2, 11, 0, "us", [], landed=day_after + dt.timedelta(seconds=1)), doc(3, 10, 1, "gb", [], landed=day_after)]
    assert set(in_order(audits.feed_landing_lag(feeds_df(spark, docs)))) == {("us", 2, 1, 86401), ("gb", 1, 0, 86400)}


def test_entries_kept_and_repeated_in_each_market(spark):
    docs = [doc(1, 10, 0, "us", [entry("1", "A", "X"), entry("1", "B", "X")]), doc(2, 10, 1, "gb", [entry("1", "A", "X"), entry(None, "C", "Y")]),
            doc(3, 11, 0, "us", [])]
    entries = feed_source.feed_entries(feeds_df(spark, docs), keep_empty_documents=True)
    assert set(in_order(ingest.run_market_dedup_stats(entries))) == {(10, "us", 2, 1, 1), (10, "gb", 2, 1, 1), (11, "us", 0, 0, 0)}

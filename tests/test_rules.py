"""Semantic rules on small rows built here (all names and documents below
are made up for the tests)."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import PySparkException

from chartlake.operators import dashboard, ingest, models, quality
from chartlake.plans import jobs
from chartlake.schemas import RAW_ARTISTS, RAW_TRACKS, TRACK_FACTS
from chartlake.sources import csv as csv_source
from chartlake.sources import feeds as feed_source
from tests.builders import EXTRACTED, LOADED, doc, entry, fact_rows, feeds_df, raw_track, raw_tracks_df

# First-seen deduplication of feed entries.


def test_track_kept_once_per_run_under_first_market(spark):
    docs = [
        doc(1, 10, 0, "us", [entry("101", "Paper Boats", "The Lanterns")]),
        doc(2, 10, 1, "gb", [entry("101", "Paper Boats", "The Lanterns"), entry("201", "Paper Boats", "The Lanterns")]),
    ]
    entries = feed_source.feed_entries(feeds_df(spark, docs))
    rows = ingest.raw_tracks_from_entries(entries, LOADED).collect()
    assert sorted((r.track_id, r.chart_market) for r in rows) == [("101", "us"), ("201", "gb")]


def test_artist_genre_comes_from_first_entry_even_if_track_dropped(spark):
    docs = [
        doc(1, 10, 0, "us", [entry("101", "A", "Folker", genre="Folk")]),
        doc(2, 10, 1, "gb", [entry("101", "A", "Folker", genre="Folk"), entry("102", "B", "Folker", genre="Pop")]),
    ]
    entries = feed_source.feed_entries(feeds_df(spark, docs))
    artists = ingest.raw_artists_from_entries(entries, LOADED)
    gb = [r for r in artists.collect() if r.chart_market == "gb"]
    assert [(r.artist_name, r.genre) for r in gb] == [("Folker", "Folk")]
    tracks = ingest.raw_tracks_from_entries(entries, LOADED).select(*RAW_TRACKS.fieldNames())
    fact = models.fct_track_performance(
        models.stg_tracks(tracks), models.stg_artists(artists.select(*RAW_ARTISTS.fieldNames()))
    )
    gb_fact = [r for r in fact.collect() if r.chart_market == "gb"]
    assert [(r.track_genre, r.artist_genre) for r in gb_fact] == [("Pop", "Folk")]


def test_documents_landed_twice_count_once(spark):
    d = doc(1, 10, 0, "us", [entry("101", "A", "X"), entry("102", "B", "Y")])
    entries = feed_source.feed_entries(feeds_df(spark, [d, d]))
    assert entries.count() == 2


def test_feed_defaults_for_missing_optional_fields(spark):
    docs = [doc(1, 10, 0, "us", [
        entry("1", "A", "X", price=None, release=None, album=None),
        entry("2", "B", "X", price="", release="2019"),
        entry("3", "C", "X", price="0.69000", release="2021-7-4T00:00:00"),
    ])]
    rows = {r.track_id: r for r in feed_source.feed_entries(feeds_df(spark, docs)).collect()}
    assert (rows["1"].price, rows["1"].release_date, rows["1"].album_name) == (0.0, "", "")
    assert (rows["2"].price, rows["2"].release_date) == (0.0, "2019")
    assert (rows["3"].price, rows["3"].release_date) == (0.69, "2021-7-4T0")


# Validation of landed documents.

def test_validation_reasons_and_whole_run_rejection(spark):
    no_key = entry("1", "A", "X")
    del no_key["id"]["attributes"]["im:id"]
    no_category = entry("2", "B", "X")
    del no_category["category"]
    null_id = entry(None, None, "X")
    docs = [
        doc(1, 10, 0, "us", [], raw='{"feed": {"entry": [{"id": '),
        doc(2, 11, 0, "us", [], raw='{"feed": {"entry": {"id": {}}}}'),
        doc(3, 12, 0, "us", [no_key]),
        doc(4, 13, 0, "us", [entry("4", "D", "X", price="1,29")]),
        doc(5, 14, 0, "us", [no_category]),
        doc(6, 15, 0, "us", [null_id]),
        doc(7, 15, 1, "gb", []),
        doc(8, 16, 0, "us", [entry("8", "E", "X")]),
        doc(9, 16, 1, "gb", [entry("9", "F", "X", price="abc")]),
    ]
    feeds = feeds_df(spark, docs)
    reasons = {r.doc_id: r.reason for r in feed_source.validate_chart_feeds(feeds).collect()}
    assert reasons == {1: "unparseable", 2: "no_entry_array", 3: "missing_required",
                       4: "bad_price", 5: "missing_required", 9: "bad_price"}
    entries = feed_source.feed_entries(feeds).collect()
    # Run 15 is valid (a null id value is allowed, an empty array is valid);
    # run 16 is rejected whole because of document 9.
    assert {r.run_id for r in entries} == {15}
    counts = {r.doc_id: r.entry_count for r in feed_source.read_chart_feeds(feeds).collect()}
    assert counts[1] is None and counts[2] is None and counts[7] == 0 and counts[8] == 1


def test_null_track_name_reaches_raw_but_not_staging(spark):
    docs = [doc(1, 10, 0, "us", [entry("1", None, "X"), entry("2", "B", "X")])]
    raw = ingest.raw_tracks_from_entries(feed_source.feed_entries(feeds_df(spark, docs)), LOADED)
    assert raw.count() == 2
    assert models.stg_tracks(raw.select(*RAW_TRACKS.fieldNames())).count() == 1


# Staging and models.

def test_price_tiers(spark):
    rows = [raw_track(track_id=str(i), price=p) for i, p in enumerate([0.0, -1.0, 1.28, 1.29, None])]
    tiers = [r.price_tier for r in models.stg_tracks(raw_tracks_df(spark, rows)).orderBy("track_id").collect()]
    assert tiers == ["free", "standard", "standard", "premium", "premium"]


@pytest.mark.parametrize("release, days, category", [
    ("2001-07-02", -1, "new_release"), ("2001-07-01", 0, "new_release"), ("2001-06-01", 30, "new_release"),
    ("2001-05-31", 31, "recent"), ("2000-07-01", 365, "recent"), ("2000-06-30", 366, "catalogue"),
    ("", None, "catalogue"), ("unknown", None, "catalogue"), ("2001-02-30", None, "catalogue"),
    ("2021-7-4", None, "catalogue"), ("2019", None, "catalogue"),
])
def test_release_age_and_category(spark, release, days, category):
    tracks = models.stg_tracks(raw_tracks_df(spark, [raw_track(release=release)]))
    artists = models.stg_artists(spark.createDataFrame([], RAW_ARTISTS))
    row = models.fct_track_performance(tracks, artists).first()
    assert (row.days_since_release, row.release_category) == (days, category)
    assert row.artist_genre is None


def test_extraction_time_with_and_without_fraction(spark):
    rows = [raw_track(track_id="1", extracted="2001-07-01T12:00:00"),
            raw_track(track_id="2", extracted="2001-07-01T12:00:00.123456")]
    got = [r.extracted_at for r in models.stg_tracks(raw_tracks_df(spark, rows)).orderBy("track_id").collect()]
    assert got == [dt.datetime(2001, 7, 1, 12), dt.datetime(2001, 7, 1, 12, 0, 0, 123456)]


def test_padded_artist_names_resolve_by_load_then_genre(spark):
    same = [("Ada", "Rock", "us", EXTRACTED, LOADED), (" Ada", "Jazz", "us", EXTRACTED, LOADED)]
    later = [("Ada", "Rock", "us", EXTRACTED, LOADED + dt.timedelta(minutes=5)), (" Ada", "Jazz", "us", EXTRACTED, LOADED)]
    for rows, genre in ((same, "Jazz"), (later, "Rock")):
        got = models.stg_artists(spark.createDataFrame(rows, RAW_ARTISTS)).collect()
        assert [(r.artist_name, r.genre) for r in got] == [("Ada", genre)]


def test_dimension_keeps_empty_release_as_earliest(spark):
    rows = [raw_track(track_id="1", release=""), raw_track(track_id="2", release="2001-01-01")]
    tracks = models.stg_tracks(raw_tracks_df(spark, rows))
    artists = models.stg_artists(spark.createDataFrame([("Ada", "Pop", "us", EXTRACTED, LOADED)], RAW_ARTISTS))
    dim = models.dim_artists(models.fct_track_performance(tracks, artists)).first()
    assert (dim.earliest_release, dim.latest_release, dim.total_tracks_charted) == ("", "2001-01-01", 2)


# Dashboard.

def test_kpis_count_null_names_once(spark):
    fact = fact_rows(spark, [("a", "X", "Pop", "us", 2, "new_release"), ("a", "Y", None, "us", 3, "recent"),
                             (None, None, "Pop", "gb", None, "catalogue")])
    k = dashboard.kpi_summary(fact).first()
    assert (k.rows_shown, k.total_tracks, k.unique_artists, k.genres, k.avg_days_since_release, k.new_releases) == (
        3, 2, 3, 1, 2.0, 1)
    empty = dashboard.kpi_summary(fact.limit(0)).first()
    assert (empty.rows_shown, empty.total_tracks, empty.avg_days_since_release) == (0, 0, None)


def test_top_artists_ties_and_null(spark):
    rows = [(f"t{i}", f"Artist {i:02d}", "Pop", "us", 1, "recent") for i in range(16)]
    rows.append(("t", None, "Pop", "us", 1, "recent"))
    top = dashboard.top_artists(fact_rows(spark, rows)).collect()
    assert [r.artist_name for r in top] == [f"Artist {i:02d}" for i in range(14, -1, -1)]


@pytest.mark.parametrize("ages, expected", [
    ([0, 19, 20], [(0, 2, 1), (18, 20, 1), (20, 22, 1)]),
    ([5, 5], [(5, 6, 2)]),
    ([], []),
])
def test_histogram_edges(spark, ages, expected):
    fact = fact_rows(spark, [("t", "A", "Pop", "us", a, "recent") for a in ages] + [("t", "A", "Pop", "us", None, "catalogue")])
    got = [tuple(r) for r in dashboard.release_age_histogram(fact).collect()]
    assert got == expected


def test_search_is_case_insensitive_regex(spark):
    fact = fact_rows(spark, [("Été", "A", "Pop", "us", 1, "recent"), ("ABC", "B", None, "us", 1, "recent"),
                             (None, None, None, "us", 1, "recent")])
    assert [r.track_name for r in dashboard.search_tracks(fact, "é").collect()] == ["Été"]
    assert [r.track_name for r in dashboard.search_tracks(fact, "a.c").collect()] == ["ABC"]
    assert dashboard.search_tracks(fact, "").count() == 3
    with pytest.raises(PySparkException):
        dashboard.search_tracks(fact, "(")


def test_filters_skip_all(spark):
    fact = fact_rows(spark, [("a", "X", "Pop", "us", 1, "recent"), ("b", "Y", "Pop", "gb", 1, "recent"),
                             ("c", "Z", None, None, 1, "recent")])
    assert dashboard.filter_tracks(fact).count() == 3
    assert dashboard.filter_tracks(fact, market="gb").count() == 1
    assert dashboard.filter_tracks(fact, genre="Pop", release="recent").count() == 2


def test_resolve_columns_falls_back_to_short_names(spark):
    df = spark.createDataFrame([("x", "us", "Pop", "A")], "name string, market string, genre string, artist_name string")
    assert dashboard.resolve_columns(df).columns == ["track_name", "chart_market", "track_genre", "artist_name"]


# Checks.

def test_checks(spark):
    df = spark.createDataFrame([("1", "us"), (None, "fr"), ("2", "fr"), ("3", None)], "track_id string, chart_market string")
    nn = {r.column_name: r.failures for r in quality.check_not_null(df).collect()}
    assert nn == {"track_id": 1, "chart_market": 1}
    assert quality.check_unique(df, "track_id").count() == 0
    bad = [tuple(r) for r in quality.check_accepted_values(df, "chart_market", ["us", "gb"]).collect()]
    assert bad == [("fr", 2)]


# CSV exports.

def test_csv_quotes_and_decimal_ages(spark):
    header = ",".join(TRACK_FACTS.fieldNames())
    line = ('1,"x ""y"", z",NA,,us,Pop,,1.29,premium,2001-01-01,2001-07-01 12:00:00.123456,'
            '175.0,catalogue,2001-07-01 05:00:00.123')
    lines = spark.createDataFrame([(1, "f.csv", 1, header), (1, "f.csv", 2, line)], "file_id long, file_name string, line_no int, line string")
    r = csv_source.read_mart_csv_lines(lines).first()
    assert (r.track_name, r.artist_name, r.album_name, r.days_since_release) == ('x "y", z', "NA", None, 175)
    assert r.loaded_at == dt.datetime(2001, 7, 1, 5, 0, 0, 123000)


# Jobs.

def test_refresh_replaces_tables_and_is_idempotent(spark, scratch):
    feed_a = feeds_df(spark, [doc(1, 10, 0, "us", [entry("1", "A", "X"), entry("2", "B", "Y")])])
    feed_b = feeds_df(spark, [doc(5, 20, 0, "us", [entry("3", "C", "Z")])])
    jobs.extract_load(feed_a, scratch, LOADED)
    loaded = jobs.extract_load(feed_b, scratch, LOADED)
    assert [r.track_id for r in loaded.raw_tracks.collect()] == ["3"]
    first = sorted(tuple(r) for r in jobs.weekly_refresh(feed_b, scratch, LOADED).collect())
    second = sorted(tuple(r) for r in jobs.weekly_refresh(feed_b, scratch, LOADED).collect())
    assert first == second and len(first) == 17


def test_union_market_feeds_orders_markets_by_list_position(spark):
    us = feeds_df(spark, [doc(1, 10, 7, "us", [entry("101", "A", "X")])]).drop("feed_order")
    gb = feeds_df(spark, [doc(2, 10, 7, "gb", [entry("101", "A", "X"), entry("102", "B", "X")])]).drop("feed_order")
    stacked = feed_source.union_market_feeds([us, gb])
    rows = ingest.raw_tracks_from_entries(feed_source.feed_entries(stacked), LOADED).collect()
    assert sorted((r.track_id, r.chart_market) for r in rows) == [("101", "us"), ("102", "gb")]


def test_model_schemas(spark):
    from chartlake.schemas import ARTIST_FACTS, STG_ARTISTS, STG_TRACKS

    def types(schema):
        return [(f.name, f.dataType.simpleString()) for f in schema.fields]

    tracks = models.stg_tracks(raw_tracks_df(spark, [raw_track()]))
    artists = models.stg_artists(spark.createDataFrame([("Ada", "Pop", "us", EXTRACTED, LOADED)], RAW_ARTISTS))
    fact = models.fct_track_performance(tracks, artists)
    assert tracks.dtypes == types(STG_TRACKS)
    assert artists.dtypes == types(STG_ARTISTS)
    assert fact.dtypes == types(TRACK_FACTS)
    assert models.dim_artists(fact).dtypes == types(ARTIST_FACTS)


def test_reasons_are_the_declared_ones(spark):
    bad = entry("1", "A", "X", price="x")
    docs = [doc(1, 10, 0, "us", [bad]), doc(2, 11, 0, "us", [], raw="{")]
    reasons = {r.reason for r in feed_source.validate_chart_feeds(feeds_df(spark, docs)).collect()}
    assert reasons <= set(feed_source.REASONS) and reasons == {"bad_price", "unparseable"}

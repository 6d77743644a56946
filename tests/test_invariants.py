"""Invariants, brute-force comparisons and plan checks on the test tables."""

from __future__ import annotations

import csv
import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from chartlake.operators import dashboard, models
from chartlake.plans import catalog, jobs
from chartlake.sources import csv as csv_source
from chartlake.sources import feeds as feed_source
from chartlake.sources.tables import scan_table
from tests.conftest import data_dir
from tests.helpers import duck, spark_rows

FOLDERS = ["sf0.01", "odd"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_unique_artists_within_five_percent(spark, folder):
    root = data_dir(folder)
    exact = dict(duck(root).execute(
        "SELECT chart_market, count(DISTINCT artist_name) FROM track_facts WHERE chart_market IS NOT NULL GROUP BY 1"
    ).fetchall())
    got = {r.chart_market: r.artists_estimate for r in catalog.approx_unique_artists(spark, root).collect()}
    assert got.keys() == exact.keys()
    for m, n in exact.items():
        assert abs(got[m] - n) <= 0.05 * n, (m, got[m], n)


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_quantiles_are_input_values_of_allowed_rank(spark, folder):
    root = data_dir(folder)
    values: dict[str, list[int]] = {}
    for m, d in duck(root).execute(
        "SELECT chart_market, days_since_release FROM track_facts "
        "WHERE chart_market IS NOT NULL AND days_since_release IS NOT NULL"
    ).fetchall():
        values.setdefault(m, []).append(d)
    got = {r.chart_market: r for r in catalog.approx_release_age_quantiles(spark, root).collect()}
    assert got.keys() == values.keys()
    for m, xs in values.items():
        xs.sort()
        n = len(xs)
        for q, col in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.9, "p90")):
            v = got[m][col]
            ranks = [i + 1 for i, x in enumerate(xs) if x == v]
            lo, hi = int((q - 0.01) * n) - 1, int((q + 0.01) * n) + 2
            assert ranks and any(lo <= r <= hi for r in ranks), (m, q, v)


def _brute_force_csv(root: str) -> list[tuple]:
    rows = duck(root).execute("SELECT file_id, line_no, line FROM mart_csv_lines WHERE line_no > 1").fetchall()
    out = []
    for file_id, line_no, line in rows:
        f = next(csv.reader([line]))
        f = [x if x != "" else None for x in f]

        def ts(s):
            return None if s is None else dt.datetime.fromisoformat(s)

        out.append((file_id, line_no, *f[:7], None if f[7] is None else float(f[7]), f[8], f[9], ts(f[10]),
                    None if f[11] is None else int(float(f[11])), f[12], ts(f[13])))
    return out


@pytest.mark.parametrize("folder", FOLDERS)
def test_read_mart_csv_matches_python_csv_reader(spark, folder):
    root = data_dir(folder)
    got = sorted(spark_rows(catalog.read_mart_csv(spark, root)), key=lambda r: (r[0], r[1]))
    want = sorted(_brute_force_csv(root), key=lambda r: (r[0], r[1]))
    assert got == want


def test_feed_entries_match_python_json_reader(spark):
    root = data_dir("sf0.01")
    docs = duck(root).execute("SELECT DISTINCT doc_id, run_id, payload FROM chart_feeds").fetchall()
    bad_runs = {r.run_id for r in catalog.validate_chart_feeds(spark, root).collect()}
    want = []
    for doc_id, run_id, payload in docs:
        if run_id in bad_runs:
            continue
        for pos, e in enumerate(json.loads(payload)["feed"]["entry"]):
            price = (e.get("im:price") or {}).get("attributes", {}).get("amount")
            want.append((doc_id, pos, e["id"]["attributes"]["im:id"], e["im:name"]["label"],
                         ((e.get("im:collection") or {}).get("im:name") or {}).get("label") or "",
                         ((e.get("im:releaseDate") or {}).get("label") or "")[:10],
                         float(price) if price else 0.0))
    got = [(r.doc_id, r.position, r.track_id, r.track_name, r.album_name, r.release_date, r.price)
           for r in catalog.explode_feed_entries(spark, root).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


@pytest.mark.parametrize("folder", FOLDERS)
def test_model_laws(spark, folder, scratch):
    root = data_dir(folder)
    built = jobs.build_models(scan_table(spark, root, "raw_tracks"), scan_table(spark, root, "raw_artists"), scratch)
    fct_rows = built.fct_track_performance.count()
    assert fct_rows == built.stg_tracks.count()
    assert built.dim_artists.agg(F.sum("total_tracks_charted")).first()[0] <= fct_rows
    first = sorted(spark_rows(built.dim_artists), key=repr)
    again = jobs.build_models(scan_table(spark, root, "raw_tracks"), scan_table(spark, root, "raw_artists"), scratch)
    assert sorted(spark_rows(again.dim_artists), key=repr) == first


def test_weekly_refresh_equals_checks_on_loaded_tables(spark, scratch):
    root = data_dir("sf0.01")
    feeds = scan_table(spark, root, "chart_feeds")
    loaded_at = catalog.newest_landing(feeds)
    report = sorted(spark_rows(jobs.weekly_refresh(feeds, scratch, loaded_at)))
    loaded = jobs.extract_load(feeds, scratch + "/again", loaded_at)
    direct = sorted(spark_rows(jobs.test_models(jobs.build_models(loaded.raw_tracks, loaded.raw_artists, scratch + "/again"))))
    assert report == direct


@pytest.mark.parametrize("folder", FOLDERS)
def test_chart_panels_equal_single_panel_queries(spark, folder):
    fact = scan_table(spark, data_dir(folder), "track_facts")
    for selected in (fact, dashboard.filter_tracks(fact, market="us")):
        panels = dashboard.chart_panels(selected)
        for name, _ in dashboard.CHART_PANELS:
            single = getattr(dashboard, name)(selected)
            ordered = name in ("top_artists", "genre_breakdown", "market_genre_top", "release_age_histogram")
            got, want = spark_rows(panels[name]), spark_rows(single)
            if not ordered:
                got, want = sorted(got, key=repr), sorted(want, key=repr)
            assert got == want, name


def test_dashboard_datasets_stack_every_panel(spark):
    root = data_dir("sf0.01")
    out = catalog.dashboard_datasets(spark, root, market="us", pattern="live")
    counts = {r.dataset: r["count"] for r in out.groupBy("dataset").count().collect()}
    fact = dashboard.filter_tracks(scan_table(spark, root, "track_facts"), market="us")
    assert counts["top_artists"] == 15
    assert counts["track_list"] == dashboard.search_tracks(fact, "live").count()
    assert counts["kpi_summary"] == 1
    assert counts["artists"] == dashboard.filter_artists(scan_table(spark, root, "artist_facts"), "us").count()


def test_no_python_udfs_in_plans(spark):
    root = data_dir("sf0.001")
    for name in ("explode_feed_entries", "kpis_all_filters", "fct_track_performance", "read_mart_csv"):
        plan = _plan(getattr(catalog, name)(spark, root))
        assert "EvalPython" not in plan and "PythonUDF" not in plan, name


def test_feed_windows_share_one_shuffle_after_copies_collapse(spark):
    feeds = scan_table(spark, data_dir("sf0.001"), "chart_feeds")
    df = feed_source.feed_entries(feeds)
    from chartlake.operators.ingest import raw_tracks_from_entries

    plan = _plan(raw_tracks_from_entries(df, dt.datetime(2001, 1, 1)))
    # One exchange after the map-side merge of copies, one for all windows.
    assert plan.count("Exchange hashpartitioning") == 2, plan
    assert "partial_first" in plan[plan.rindex("Exchange hashpartitioning"):], plan


def test_csv_files_round_trip(spark, scratch):
    """Facts exported as CSV (quoted, doubled quotes, NULL and '' empty,
    ages with a decimal point) read back to the same rows, with '' as NULL."""
    fact = scan_table(spark, data_dir("odd"), "track_facts")
    export = fact.withColumn("days_since_release", F.col("days_since_release").cast("double"))
    path = f"{scratch}/export"
    (export.write.option("header", "true").option("quote", '"').option("escape", '"')
     .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS").csv(path))
    back = csv_source.read_mart_csv_files(spark, path)
    blank_to_null = [F.when(F.col(c) != "", F.col(c)).alias(c) if t == "string" else F.col(c) for c, t in fact.dtypes]
    assert sorted(spark_rows(back), key=repr) == sorted(spark_rows(fact.select(*blank_to_null)), key=repr)


def _skewed_raw_artists(spark):
    """Raw artist rows where one (made-up) artist holds a third of all rows."""
    rows = [(f"Artist {i % 200}" if i % 3 else "Hot Artist", "Pop", "us", "2001-07-01T12:00:00",
             dt.datetime(2001, 7, 1) + dt.timedelta(minutes=i)) for i in range(3000)]
    return spark.createDataFrame(rows, "artist_name string, genre string, chart_market string, "
                                       "extracted_at string, loaded_at timestamp_ntz")


def test_hot_key_is_reduced_before_the_shuffle(spark):
    raw = _skewed_raw_artists(spark)
    latest = models.stg_artists(raw)
    plan = _plan(latest)
    exchange = plan.index("Exchange hashpartitioning")
    assert "WindowGroupLimit" in plan[exchange:], plan  # partial limit below the exchange
    got = {r.artist_name: r.loaded_at for r in latest.collect()}
    assert got["Hot Artist"] == dt.datetime(2001, 7, 1) + dt.timedelta(minutes=2997)
    counts = dashboard.top_artists(raw.withColumnRenamed("genre", "track_name"))
    plan = _plan(counts)
    assert "partial_count" in plan[plan.index("Exchange"):], plan
    assert counts.orderBy(F.desc("tracks")).first().artist_name == "Hot Artist"


def test_results_do_not_depend_on_session_time_zone(spark):
    root = data_dir("odd")
    names = ("feed_landing_lag", "release_date_audit", "weekly_market_summary", "read_mart_csv", "raw_tracks_from_feeds")
    before = spark.conf.get("spark.sql.session.timeZone")
    results = []
    try:
        for tz in ("UTC", "America/Los_Angeles", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", tz)
            results.append([sorted(spark_rows(getattr(catalog, n)(spark, root)), key=repr) for n in names])
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert results[0] == results[1] == results[2]


def test_hot_artist_is_spread_over_join_partitions(spark):
    """A made-up artist holds a third of the tracks; with broadcasting off,
    the salted join spreads it, and the rows equal the unsalted join."""
    from chartlake.schemas import RAW_ARTISTS, RAW_TRACKS

    loaded = dt.datetime(2001, 7, 1)
    rows = [(str(i), f"t{i}", "Hot" if i % 3 == 0 else f"A{i % 200}", "LP", "Pop", "2001-06-01", 0.99, "us",
             "2001-07-01T00:00:00", loaded) for i in range(6000)]
    tracks = models.stg_tracks(spark.createDataFrame(rows, RAW_TRACKS).repartition(8))
    artist_rows = [(f"A{i}", "Pop", "us", "2001-07-01T00:00:00", loaded) for i in range(200)]
    artists = models.stg_artists(spark.createDataFrame(artist_rows + [("Hot", "Rock", "us", "2001-07-01T00:00:00", loaded)], RAW_ARTISTS))
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        fact = models.fct_track_performance(tracks, artists)
        sizes = [r["count"] for r in fact.groupBy(F.spark_partition_id()).count().collect()]
        assert max(sizes) < len(rows) / 3
        plain = models.fct_track_performance(tracks, artists, hot_share=2.0)
        assert sorted(spark_rows(fact), key=repr) == sorted(spark_rows(plain), key=repr)
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)

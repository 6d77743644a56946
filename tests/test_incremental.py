"""Stored tables that change in parts: an incremental refresh against a full one, and merged loads; rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from chartlake import schemas
from chartlake.plans import catalog, incremental, jobs
from chartlake.sources.buckets import BucketStore
from chartlake.sources.tables import read_table, scan_table
from tests.builders import LOADED, doc, entry, feeds_df, raw_track, raw_tracks_df
from tests.conftest import data_dir
from tests.helpers import assert_same_rows, spark_rows

DAYS = [dt.datetime(2001, 7, d) for d in range(1, 9)]


def landed(day, doc_id, run_id, order, market, entries, raw=None, fetched=None):
    row = list(doc(doc_id, run_id, order, market, entries, raw, DAYS[day]))
    row[4] = f"2001-07-0{fetched or run_id}T12:00:00"
    return tuple(row)


FEEDS = [
    landed(0, 1, 1, 0, "us", [entry("1", "A", "Ada", "Pop"), entry("2", "B", " Bo ", "Rock"), entry("3", "C", None)]),
    landed(1, 2, 2, 0, "us", [entry("1", "A", "Ada", "Pop"), entry("4", "D", "Cy")]),
    landed(1, 3, 3, 0, "gb", [entry("5", "E", "Ada"), entry("6", "F", "Di", price="2.")]),
    landed(1, 3, 3, 0, "gb", [entry("5", "E", "Ada"), entry("6", "F", "Di", price="2.")]),
    # Landed later: a new run that changes Ada's genre, a late document of run 1, and one that spoils run 3.
    landed(4, 4, 4, 0, "us", [entry("1", "A", "Ada", "Jazz")]),
    landed(4, 5, 1, 1, "gb", [entry("2", "B", "Bo"), entry("7", "G", "Ed", genre=None)]),
    landed(5, 6, 3, 1, "us", None, raw="{"),
]


def refreshed(feeds, folder):
    jobs.weekly_refresh(feeds, folder, LOADED)
    return {name: read_table(feeds.sparkSession, folder, name) for name in ("raw_tracks", "raw_artists", "fct_track_performance", "dim_artists", )}


def stored(spark, folder):
    store = BucketStore(spark, folder)
    models = incremental.stored_models(store)
    return {"raw_tracks": store.read("raw_tracks", incremental.RAW_TRACKS).drop("run_id"),
            "raw_artists": store.read("raw_artists", incremental.RAW_ARTISTS).drop("run_id"),
            **{name: models[name] for name in ("fct_track_performance", "dim_artists")}}


def test_equals_a_full_refresh_after_new_late_and_withdrawn_runs(spark, scratch):
    feeds = feeds_df(spark, FEEDS)
    for cut in (2, 5, 6):
        part = feeds.where(F.col("landed_at") < F.lit(DAYS[cut]).cast("timestamp_ntz"))
        changes = incremental.incremental_refresh(part, f"{scratch}/kept", LOADED, buckets=4)
        full = refreshed(part, f"{scratch}/full{cut}")
        for name, rows in stored(spark, f"{scratch}/kept").items():
            assert_same_rows(spark_rows(rows), spark_rows(full[name]))
        got = {(r.artist_name, r.chart_market, r.genre): r.change for r in changes.collect()}
        assert got == {
            2: {("Ada", "us", "Pop"): "added", ("Bo", "us", "Rock"): "added", ("Cy", "us", "Pop"): "added",
                ("Ada", "gb", "Pop"): "added", ("Di", "gb", "Pop"): "added"},
            5: {("Ada", "us", "Pop"): "removed", ("Ada", "us", "Jazz"): "added", ("Ed", "gb", None): "added"},
            6: {("Ada", "gb", "Pop"): "removed", ("Di", "gb", "Pop"): "removed"}}[cut]
    assert incremental.incremental_refresh(feeds, f"{scratch}/kept", LOADED).count() == 0
    assert read_table(spark, f"{scratch}/kept", "check_report").count() == 17


def test_unchanged_buckets_are_not_written(spark, scratch):
    feeds = feeds_df(spark, FEEDS)
    incremental.incremental_refresh(feeds.where("doc_id < 4"), scratch, LOADED, buckets=64)
    before = BucketStore(spark, scratch).versions
    incremental.incremental_refresh(feeds.where("doc_id < 5"), scratch, LOADED)
    store = BucketStore(spark, scratch)
    ada = spark.createDataFrame([("Ada", "us")], "a string, m string").select(store.bucket("a", "m")).first()[0]
    assert {b for (name, b), version in store.versions.items() if before.get((name, b)) != version} == {ada}


def test_no_documents(spark, scratch):
    assert incremental.incremental_refresh(feeds_df(spark, []), scratch, LOADED).count() == 0


def test_given_feeds(spark):
    """The changes turn the dimension of the earlier documents into that of all."""
    root = data_dir("odd")
    key, since = incremental.DIM_KEY, dt.datetime(2025, 9, 18)
    changes = {tuple(r[c] for c in key): r for r in catalog.incremental_refresh(spark, root, since).collect()}
    feeds = scan_table(spark, root, "chart_feeds", schemas.CHART_FEEDS)
    when = catalog.newest_landing(feeds)
    values = [c for c in schemas.DIM_COLUMNS if c not in (*key, "last_seen_at")]

    def dimension(part, name):
        target = f"{catalog.job_dir(spark, 'test', root)}/{name}"
        jobs.weekly_refresh(part, target, when)
        return {tuple(r[c] for c in key): tuple(r[c] for c in values) for r in read_table(spark, target, "dim_artists").collect()}

    old = dimension(feeds.where(F.col("landed_at") < F.lit("2025-09-18").cast("timestamp_ntz")), "old")
    new = dimension(feeds, "new")
    for k, row in changes.items():
        assert row.change == ("added" if k not in old else "removed" if k not in new else "changed")
        if row.change == "removed":
            assert all(row[c] is None for c in values)
            del old[k]
        else:
            old[k] = tuple(row[c] for c in values)
    assert old.keys() == new.keys()
    assert_same_rows([(*map(str, k), *v) for k, v in old.items()], [(*map(str, k), *v) for k, v in new.items()])


def test_loads_merge_in_any_order(spark, scratch):
    rows = [raw_track(str(i % 3) if i % 7 else None, name=random.Random(i).choice(["A", "B", " A ", None]), price=[0.5, None, 1.29][i % 3],
                      market=["us", None][i % 2], extracted=f"2001-07-0{1 + i % 4}T12:00:00", loaded=DAYS[i % 5]) for i in range(60)]
    raw = raw_tracks_df(spark, rows)
    whole = spark_rows(incremental.merge_tracks(raw, f"{scratch}/whole", buckets=4))
    assert len(whole) == 6
    for order in ([0, 1, 2, 3, 4], [4, 2, 2, 0, 3, 1]):
        target = f"{scratch}/{len(order)}"
        for i in order:
            merged = incremental.merge_tracks(raw.where(F.col("loaded_at") == F.lit(DAYS[i]).cast("timestamp_ntz")), target, buckets=4)
        assert_same_rows(spark_rows(merged), whole)

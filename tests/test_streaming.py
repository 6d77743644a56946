"""Streaming jobs on small landed files built here (documents and names are
made up for the tests)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from chartlake.operators import models
from chartlake.schemas import CHART_FEEDS, RAW_ARTISTS, RAW_TRACKS
from chartlake.sources.buckets import BucketStore
from chartlake.streaming import aggregates
from chartlake.streaming import feeds as feed_module
from chartlake.streaming.feeds import FeedIngest
from tests.builders import EXTRACTED, LOADED, doc, entry, fact_rows, raw_track


def _land(spark, rows, schema, folder):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


def _run(query):
    query.awaitTermination()
    assert query.exception() is None


def test_feed_ingest_rebuilds_runs_as_documents_land(spark, scratch):
    landing, job = f"{scratch}/landing", FeedIngest(f"{scratch}/out")
    stream = lambda: spark.readStream.schema(CHART_FEEDS).option("maxFilesPerTrigger", 1).parquet(landing)
    # Run 10: us lands first; its gb document, repeating a us track, lands later.
    # Run 20: a valid us document, then a late gb document with a bad price.
    _land(spark, [doc(1, 10, 0, "us", [entry("1", "A", "X"), entry("2", "B", "Y")]),
                  doc(3, 20, 0, "us", [entry("7", "G", "Z")])], CHART_FEEDS, landing)
    _run(job.start(stream(), f"{scratch}/ckpt", availableNow=True))
    first = {(r.run_id, r.track_id) for r in job.rows(spark, "raw_tracks").collect()}
    assert first == {(10, "1"), (10, "2"), (20, "7")}

    late_gb = doc(2, 10, 1, "gb", [entry("2", "B", "Y"), entry("3", "C", "Y")])
    _land(spark, [late_gb], CHART_FEEDS, landing)
    _land(spark, [late_gb, doc(4, 20, 1, "gb", [entry("8", "H", "Z", price="1,29")])], CHART_FEEDS, landing)
    # A restart from the same checkpoint picks up only the new files.
    _run(job.start(stream(), f"{scratch}/ckpt", availableNow=True))
    tracks = job.rows(spark, "raw_tracks").collect()
    assert sorted((r.run_id, r.track_id, r.chart_market) for r in tracks) == [
        (10, "1", "us"), (10, "2", "us"), (10, "3", "gb")]
    artists = job.rows(spark, "raw_artists").collect()
    assert sorted((r.artist_name, r.chart_market) for r in artists) == [("X", "us"), ("Y", "gb"), ("Y", "us")]


def test_latest_artist_genre_ignores_older_late_loads(spark, scratch):
    landing, out = f"{scratch}/landing", f"{scratch}/out"
    stream = lambda: spark.readStream.schema(RAW_ARTISTS).option("maxFilesPerTrigger", 1).parquet(landing)
    newer = LOADED + dt.timedelta(days=7)
    _land(spark, [("Ada", "Rock", "us", EXTRACTED, newer), (" Bo", None, "us", EXTRACTED, LOADED)], RAW_ARTISTS, landing)
    _land(spark, [("Ada ", "Jazz", "us", EXTRACTED, LOADED), ("Bo", "Soul", "us", EXTRACTED, LOADED)], RAW_ARTISTS, landing)
    keys = ["artist_name", "chart_market"]
    _run(aggregates.start_keyed_upsert(aggregates.latest_artist_genre(stream()), keys, out, f"{scratch}/ckpt", availableNow=True))
    _land(spark, [("Bo", "Funk", None, EXTRACTED, newer), ("Bo", "Soul", None, EXTRACTED, LOADED)], RAW_ARTISTS, landing)
    _run(aggregates.start_keyed_upsert(aggregates.latest_artist_genre(stream()), keys, out, f"{scratch}/ckpt", availableNow=True))
    got = sorted((tuple(r) for r in aggregates.upserted_rows(spark, out).collect()), key=repr)
    want = sorted((tuple(r) for r in models.stg_artists(spark.read.parquet(landing)).collect()), key=repr)
    assert got == want
    assert {(r[0], r[1], r[2]) for r in got} == {("Ada", "Rock", "us"), ("Bo", "Soul", "us"), ("Bo", "Funk", None)}


def test_market_counts_include_late_loads(spark, scratch):
    landing, out = f"{scratch}/landing", f"{scratch}/out"
    stream = lambda: spark.readStream.schema(RAW_TRACKS).option("maxFilesPerTrigger", 1).parquet(landing)
    keys = ["chart_market", "extraction_day"]
    _land(spark, [raw_track(track_id="1"), raw_track(track_id="2", market=None)], RAW_TRACKS, landing)
    _run(aggregates.start_keyed_upsert(aggregates.market_day_counts(stream()), keys, out, f"{scratch}/ckpt", availableNow=True))
    _land(spark, [raw_track(track_id="3", loaded=LOADED + dt.timedelta(weeks=6))], RAW_TRACKS, landing)
    _run(aggregates.start_keyed_upsert(aggregates.market_day_counts(stream()), keys, out, f"{scratch}/ckpt", availableNow=True))
    got = sorted((r.chart_market or "", r.extraction_day, r["rows"]) for r in aggregates.upserted_rows(spark, out).collect())
    assert got == [("", dt.date(2001, 7, 1), 1), ("us", dt.date(2001, 7, 1), 2)]


def test_market_kpis_match_batch_measures(spark, scratch):
    from chartlake.operators.dashboard import kpi_summary

    landing, out = f"{scratch}/landing", f"{scratch}/out"
    rows = [("a", "X", "Pop", "us", 2, "new_release"), ("a", None, None, "us", 3, "recent"),
            (None, "Y", "Pop", "us", None, "catalogue"), ("b", "Y", "Rock", "gb", 10, "recent")]
    fact = fact_rows(spark, rows)
    fact_rows(spark, rows[:2]).coalesce(1).write.parquet(landing)
    schema = fact.schema
    stream = lambda: spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(landing)
    q = lambda: aggregates.start_market_measures(stream(), out, f"{scratch}/ckpt", availableNow=True)
    _run(q())
    fact_rows(spark, rows[2:]).coalesce(1).write.mode("append").parquet(landing)
    _run(q())
    got = {r.chart_market: tuple(r)[1:] for r in aggregates.market_measures(spark, out).collect()}
    for market in ("us", "gb"):
        want = tuple(kpi_summary(fact.where(F.col("chart_market") == market)).first())
        assert got[market] == want


def test_feed_ingest_recovers_from_a_crash_mid_batch(spark, scratch):
    landing = f"{scratch}/landing"
    stream = lambda: spark.readStream.schema(CHART_FEEDS).option("maxFilesPerTrigger", 1).parquet(landing)

    class CrashOnce(FeedIngest):
        crashed = False

        def process_batch(self, batch, batch_id):
            if batch_id == 1 and not CrashOnce.crashed:
                # Write this attempt's documents and raw tracks, then fail
                # before the commit marker, as a lost driver would.
                CrashOnce.crashed = True
                original_commit = feed_module.commit
                feed_module.commit = lambda *a, **k: (_ for _ in ()).throw(RuntimeError("made-up crash"))
                try:
                    super().process_batch(batch, batch_id)
                finally:
                    feed_module.commit = original_commit
            else:
                super().process_batch(batch, batch_id)

    job = CrashOnce(f"{scratch}/out")
    _land(spark, [doc(1, 10, 0, "us", [entry("1", "A", "X")])], CHART_FEEDS, landing)
    _land(spark, [doc(2, 10, 1, "gb", [entry("1", "A", "X"), entry("2", "B", "Y")]),
                  doc(3, 20, 0, "us", [entry("5", "E", "Z")])], CHART_FEEDS, landing)
    failed = job.start(stream(), f"{scratch}/ckpt", availableNow=True)
    try:
        failed.awaitTermination()
    except Exception:
        pass
    assert failed.exception() is not None and CrashOnce.crashed
    # Restart from the checkpoint: batch 1 is replayed under a new version.
    _run(job.start(stream(), f"{scratch}/ckpt", availableNow=True))
    tracks = sorted((r.run_id, r.track_id, r.chart_market) for r in job.rows(spark, "raw_tracks").collect())
    assert tracks == [(10, "1", "us"), (10, "2", "gb"), (20, "5", "us")]


def test_only_buckets_with_changed_keys_are_rewritten(spark, scratch):
    landing, out = f"{scratch}/landing", f"{scratch}/out"
    run = lambda: _run(aggregates.start_keyed_upsert(
        aggregates.latest_artist_genre(spark.readStream.schema(RAW_ARTISTS).parquet(landing)), ["artist_name", "chart_market"], out,
        f"{scratch}/ckpt", availableNow=True))
    _land(spark, [(f"Artist {i}", "Rock", "us", EXTRACTED, LOADED) for i in range(200)], RAW_ARTISTS, landing)
    run()
    before = BucketStore(spark, out).versions
    _land(spark, [("Artist 7", "Jazz", "us", EXTRACTED, LOADED + dt.timedelta(days=7))], RAW_ARTISTS, landing)
    run()
    after = BucketStore(spark, out).versions
    assert len(before) > 10 and len(set(after.items()) - set(before.items())) == 1
    genres = {r.artist_name: r.genre for r in aggregates.upserted_rows(spark, out).collect()}
    assert len(genres) == 200 and genres.pop("Artist 7") == "Jazz" and set(genres.values()) == {"Rock"}


def test_a_replayed_batch_counts_new_names_once(spark, scratch, monkeypatch):
    landing, out = f"{scratch}/landing", f"{scratch}/out"
    rows = [("a", "X", "Pop", "us", 2, "new_release"), ("b", "Y", "Pop", "us", 3, "recent"), ("a", "Z", None, "gb", None, "recent")]
    schema = fact_rows(spark, rows).schema
    run = lambda: aggregates.start_market_measures(spark.readStream.schema(schema).parquet(landing), out, f"{scratch}/ckpt", availableNow=True)
    fact_rows(spark, rows).coalesce(1).write.parquet(landing)
    _run(run())
    fact_rows(spark, [("a", "W", "Rock", "us", -40, "recent")]).coalesce(1).write.mode("append").parquet(landing)
    commit = aggregates.commit

    def commit_and_crash(*args):
        commit(*args)
        raise RuntimeError("made-up crash")

    monkeypatch.setattr(aggregates, "commit", commit_and_crash)
    failed = run()
    try:
        failed.awaitTermination()
    except Exception:
        pass
    assert failed.exception() is not None
    monkeypatch.setattr(aggregates, "commit", commit)
    _run(run())
    got = {r.chart_market: tuple(r)[1:] for r in aggregates.market_measures(spark, out).collect()}
    assert got == {"us": (3, 2, 3, 2, -12.0, 1), "gb": (1, 1, 1, 0, None, 0)}

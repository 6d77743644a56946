"""Jobs that keep stored tables up to date from changes alone: the published models and the table of current tracks."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartlake import schemas
from chartlake.functions import micros, trim_spaces
from chartlake.operators.ingest import raw_artists_from_entries, raw_tracks_from_entries
from chartlake.operators.models import dim_artists, fct_track_performance, stg_artists, stg_tracks
from chartlake.operators.quality import DEFAULT_CHECKS, quality_report
from chartlake.sources.buckets import BUCKETS, BucketStore, numbers
from chartlake.sources.feeds import ENTRY_SOURCE, entries_of_valid_runs, feed_documents
from chartlake.sources.tables import replace_table

ARTIST = ("artist_name", "chart_market")
_RUN = schemas.struct(("run_id", schemas.L))
RAW_TRACKS = schemas.StructType(_RUN.fields + schemas.RAW_TRACKS.fields)
RAW_ARTISTS = schemas.StructType(_RUN.fields + schemas.RAW_ARTISTS.fields)

DIM_KEY = (*ARTIST, "genre")
_DIM_VALUES = ("total_tracks_charted", "genre_diversity", "avg_track_price", "earliest_release", "latest_release",
               "new_release_count", "catalogue_count")


def incremental_refresh(feeds: DataFrame, target: str, loaded_at: datetime, buckets: int = BUCKETS) -> DataFrame:
    """Brings the tables stored under ``target`` up to date with ``feeds``; returns how the artist dimension changed.

    The stored tables (``raw_tracks``, ``raw_artists``, ``fct_track_performance``, ``dim_artists``) then equal those of a
    full refresh.  All are cut into buckets by artist and market, since whatever a new
    document changes stays within the artists it names:

    1. Documents that landed since the last refresh name the runs to redo.  Only the documents of those runs are parsed.
       A run that an invalid document spoils gives no rows any more.
    2. The runs' new raw rows are compared with the stored ones by a hash of their content.  Buckets without a
       difference stay as they are.
    3. In the others, the runs' rows are exchanged, and the staging views, the fact and the dimension are built again.

    One row per artist, market and genre whose dimension row was ``added``, ``removed`` or ``changed``, with the new
    values.  The check report over all stored rows is kept as table ``check_report``.
    """
    spark = feeds.sparkSession
    store = BucketStore(spark, target, buckets)
    landed = feeds
    if "landed_at" in store.notes:
        # Documents of the last refresh's final moment are taken again: others may have landed in that moment since.
        landed = feeds.where(F.col("landed_at") >= F.lit(store.notes["landed_at"]).cast("timestamp_ntz"))
    first, last, newest = landed.agg(F.min("run_id"), F.max("run_id"), F.max("landed_at")).first()
    if newest is None:
        return _dim_changes(*[spark.createDataFrame([], schemas.ARTIST_FACTS)] * 2)
    runs = replace_table(landed.select("run_id").distinct(), target, "_staging_runs")

    # The range reaches the scan; the join then leaves only the runs' own documents to be parsed.
    theirs = feeds.where(F.col("run_id").between(first, last)).join(runs, "run_id", "left_semi")
    docs = replace_table(feed_documents(theirs).select(*ENTRY_SOURCE), target, "_staging_documents")
    entries = replace_table(entries_of_valid_runs(docs), target, "_staging_entries")
    new = {"raw_tracks": raw_tracks_from_entries(entries, loaded_at).select(*RAW_TRACKS.fieldNames()),
           "raw_artists": raw_artists_from_entries(entries, loaded_at).select(*RAW_ARTISTS.fieldNames())}
    new = {name: replace_table(rows, target, f"_staging_{name}") for name, rows in new.items()}

    # Every stored row of these runs belongs to an artist that one of their readable documents names.
    named = docs.select(F.explode("entries").alias("e"), "chart_market").select(store.bucket(trim_spaces("e.artist_name"), "chart_market"))
    near = numbers(named)
    old = {name: store.read(name, schema, near) for name, schema in (("raw_tracks", RAW_TRACKS), ("raw_artists", RAW_ARTISTS))}
    touched = numbers(_different(old, new, runs).select(store.bucket(*ARTIST)))
    if touched:
        raw = {}
        for name, rows in old.items():
            here = store.bucket(*_raw_key()).isin(touched)
            kept = rows.where(here).join(runs, "run_id", "left_anti").select(rows.columns)
            raw[name] = store.write(name, kept.unionByName(new[name].where(here)), _raw_key(), touched)
        before = store.read("dim_artists", schemas.ARTIST_FACTS, touched)
        fact = store.write("fct_track_performance", fct_track_performance(stg_tracks(raw["raw_tracks"]), stg_artists(raw["raw_artists"])),
                           ARTIST, touched)
        after = store.write("dim_artists", dim_artists(fact), ARTIST, touched)
    else:
        before = after = spark.createDataFrame([], schemas.ARTIST_FACTS)
    store.publish(landed_at=newest.isoformat(sep=" "))
    replace_table(quality_report(stored_models(store), DEFAULT_CHECKS), target, "check_report")
    return _dim_changes(before, after)


def _raw_key() -> tuple[Column, Column]:
    """The key of a raw row's artist as the models have it."""
    return trim_spaces("artist_name"), F.col("chart_market")


def stored_models(store: BucketStore) -> dict[str, DataFrame]:
    """The four models as :func:`incremental_refresh` keeps them; the staging views read the stored raw rows."""
    return {
        "stg_tracks": stg_tracks(store.read("raw_tracks", RAW_TRACKS)),
        "stg_artists": stg_artists(store.read("raw_artists", RAW_ARTISTS)),
        "fct_track_performance": store.read("fct_track_performance", schemas.TRACK_FACTS),
        "dim_artists": store.read("dim_artists", schemas.ARTIST_FACTS),
    }


def _different(old: dict[str, DataFrame], new: dict[str, DataFrame], runs: DataFrame) -> DataFrame:
    """Artist and market of the raw rows of ``runs`` that are not equally often in ``old`` and ``new``."""
    found = None
    for name in old:
        sides = [rows.select(*[key.alias(c) for key, c in zip(_raw_key(), ARTIST)], F.xxhash64(*rows.columns).alias("content"), F.lit(sign).alias("n"))
                 for rows, sign in ((old[name].join(runs, "run_id", "left_semi").select(old[name].columns), -1), (new[name], 1))]
        rows = sides[0].unionByName(sides[1]).groupBy(*ARTIST, "content").agg(F.sum("n").alias("n")).where("n <> 0").select(*ARTIST)
        found = rows if found is None else found.unionByName(rows)
    return found


def _dim_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """The keys whose row is in only one of two states of the dimension, or differs between them."""
    values = F.struct(*_DIM_VALUES)
    sides = before.select(*DIM_KEY, values.alias("old")).unionByName(after.select(*DIM_KEY, values.alias("new")), allowMissingColumns=True)
    both = sides.groupBy(*DIM_KEY).agg(F.max("old").alias("old"), F.max("new").alias("new"))
    old, new = F.col("old"), F.col("new")
    equal = F.lit(True)
    for name in _DIM_VALUES:
        same = old[name].eqNullSafe(new[name])
        if name == "avg_track_price":  # a mean depends on the order of its rows in the last digits
            same |= F.coalesce(F.abs(old[name] - new[name]) <= 1e-9 * F.abs(new[name]), F.lit(False))
        equal &= same
    change = F.when(old.isNull(), "added").when(new.isNull(), "removed").when(~equal, "changed")
    return both.select(*DIM_KEY, change.alias("change"), "new.*").where("change IS NOT NULL")


TRACK_KEY = ("track_id", "chart_market")
CURRENT_TRACKS = schemas.struct(
    ("track_id", schemas.S), ("chart_market", schemas.S), ("track_name", schemas.S), ("artist_name", schemas.S), ("album_name", schemas.S),
    ("genre", schemas.S), ("price", schemas.D), ("release_date", schemas.S), ("price_tier", schemas.S), ("first_seen_at", schemas.TS),
    ("extracted_at", schemas.TS), ("loaded_at", schemas.TS))


def merge_tracks(raw_tracks: DataFrame, target: str, buckets: int = BUCKETS) -> DataFrame:
    """Merges loaded track rows into the stored table ``tracks`` under ``target``, which it returns.

    The table has one row for each track and market (a NULL market is one): the staged row of the latest load, then with the latest
    extraction time, then the first by its texts and price.  ``first_seen_at`` is the track's earliest extraction time there.
    Loads may come in any order, together or again.  Only the buckets of tracks in this load are rewritten.
    """
    store = BucketStore(raw_tracks.sparkSession, target, buckets)
    rows = stg_tracks(raw_tracks).where("track_id IS NOT NULL").withColumn("first_seen_at", F.col("extracted_at"))
    load = replace_table(_current(rows), target, "_staging_load")
    touched = numbers(load.select(store.bucket(*TRACK_KEY)))
    store.write("tracks", _current(store.read("tracks", CURRENT_TRACKS, touched).unionByName(load)), TRACK_KEY, touched)
    store.publish()
    return store.read("tracks", CURRENT_TRACKS)


def _current(rows: DataFrame) -> DataFrame:
    """The row that counts of each track and market; tasks pass on one row a key, however frequent it is."""
    def last(c: str) -> Column:
        return F.struct(F.col(c).isNull(), F.col(c))

    order = F.struct(*[F.coalesce(-micros(c), F.lit((1 << 63) - 1)) for c in ("loaded_at", "extracted_at")],
                     *[last(c) for c in ("track_name", "artist_name", "album_name", "genre", "release_date", "price")])
    others = [c for c in CURRENT_TRACKS.fieldNames() if c not in (*TRACK_KEY, "first_seen_at")]
    best = rows.groupBy(*TRACK_KEY).agg(F.min(F.struct(order.alias("order"), *others)).alias("row"), F.min("first_seen_at").alias("first_seen_at"))
    return best.select(*TRACK_KEY, *[f"row.{c}" for c in others], "first_seen_at").select(*CURRENT_TRACKS.fieldNames())

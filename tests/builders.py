"""Builders for small rows used by the tests.  Every name, id and document
they produce is made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

from chartlake.schemas import CHART_FEEDS, RAW_TRACKS, TRACK_FACTS

EXTRACTED = "2001-07-01T12:00:00"
LOADED = dt.datetime(2001, 7, 1, 12, 5)


def entry(track_id, name, artist, genre="Pop", price="1.29", release="2001-06-01T00:00:00-07:00", album="LP"):
    e = {
        "id": {"attributes": {"im:id": track_id}},
        "im:name": {"label": name},
        "im:artist": {"label": artist},
        "category": {"attributes": {"label": genre}},
    }
    if album is not None:
        e["im:collection"] = {"im:name": {"label": album}}
    if price is not None:
        e["im:price"] = {"attributes": {"amount": price}}
    if release is not None:
        e["im:releaseDate"] = {"label": release}
    return e


def doc(doc_id, run_id, order, market, entries, raw=None, landed=None):
    payload = raw if raw is not None else json.dumps({"feed": {"entry": entries}})
    return (doc_id, run_id, order, f"https://charts.example/{market}/topsongs/json", EXTRACTED,
            landed or dt.datetime(2001, 7, 1, 12, 1), payload)


def feeds_df(spark, docs):
    return spark.createDataFrame(docs, CHART_FEEDS)


def raw_tracks_df(spark, rows):
    return spark.createDataFrame(rows, RAW_TRACKS)


def raw_track(track_id="1", name="Song", artist="Ada", genre="Pop", release="2001-06-01", price=0.99,
              market="us", extracted=EXTRACTED, loaded=LOADED, album="LP"):
    return (track_id, name, artist, album, genre, release, price, market, extracted, loaded)


def fact_rows(spark, rows):
    """Fact rows from (track_name, artist_name, genre, market, days, category) tuples."""
    full = [("id", n, a, "LP", m, g, g, 0.99, "standard", "", dt.datetime(2001, 7, 1), d, c, LOADED)
            for n, a, g, m, d, c in rows]
    return spark.createDataFrame(full, TRACK_FACTS)

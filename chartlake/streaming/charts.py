"""Each market's current chart, kept live while feed documents land.

The stream's state holds a market's two latest charts.  A document that is neither changes nothing; when
one of the two changes, the market, and only it, goes to the sink, which exchanges the market's rows in the stored table.  Late and
repeated documents and a restart from the checkpoint therefore lead to the same table.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from chartlake import schemas
from chartlake.functions import micros, parse_timestamp
from chartlake.sources.buckets import BucketStore, numbers
from chartlake.sources.feeds import feed_documents
from chartlake.sources.tables import new_version, version_path

LIVE_CHARTS = schemas.struct(
    ("chart_market", schemas.S), ("track_id", schemas.S), ("rank", schemas.I), ("previous_rank", schemas.I), ("track_name", schemas.S),
    ("artist_name", schemas.S), ("chart_date", schemas.TS))

_SONGS = "array<struct<track_id: string, track_name: string, artist_name: string>>"
_CHART = ("at", "doc_id", "songs")
_STATE = "at long, doc_id long, songs string, before_at long, before_doc_id long, before_songs string"
#: The state store that keyed Python state needs.
_PROVIDER = ("spark.sql.streaming.stateStore.providerClass",
             "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
#: Buckets of the stored table; there are a few dozen markets.
BUCKETS = 16


class LatestCharts(StatefulProcessor):
    """Keeps the two latest charts of a market and passes them on when they change."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.latest = handle.getValueState("latest", _STATE)

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        held = tuple(self.latest.get()) if self.latest.exists() else (None,) * 6
        charts = [c for c in (held[:3], held[3:]) if c[0] is not None]
        for part in rows:
            charts += part.loc[part["songs"].notna(), list(_CHART)].itertuples(index=False, name=None)
            charts = sorted({(int(at), int(doc_id)): (int(at), int(doc_id), songs) for at, doc_id, songs in charts}.values(), reverse=True)[:2]
        state = tuple(value for chart in charts for value in chart)
        state += (None,) * (6 - len(state))
        if state != held:
            self.latest.update(state)
            yield pd.DataFrame([(key[0], *state)], columns=["chart_market", *_STATE.replace(" long", "").replace(" string", "").split(", ")]).astype(
                {"before_at": "Int64", "before_doc_id": "Int64"})

    def close(self) -> None:
        pass


def latest_charts(feeds: DataFrame) -> DataFrame:
    """The two latest valid charts of every market that changed, from a stream of landed documents."""
    songs = F.transform("entries", lambda e: F.struct(*[e[c].alias(c) for c in ("track_id", "track_name", "artist_name")]))
    # Invalid documents have no songs.  A filter on the verdict would be moved below the parse and repeat it.
    docs = feed_documents(feeds).select("chart_market", micros(parse_timestamp("extracted_at")).alias("at"), "doc_id",
                                        F.when(F.col("reason").isNull(), F.to_json(songs)).alias("songs"))
    return docs.groupBy("chart_market").transformWithStateInPandas(LatestCharts(), f"chart_market string, {_STATE}", "Update", "None")


def chart_rows(latest: DataFrame) -> DataFrame:
    """One row for each track of the current charts, with its rank in the chart before."""
    def places(songs: str, *others: str) -> Column:
        return F.transform(F.from_json(songs, _SONGS), lambda s, i: F.struct((i + 1).alias("rank"), *[s[c].alias(c) for c in ("track_id", *others)]))

    songs = latest.select("chart_market", "at", F.explode(places("songs", "track_name", "artist_name")).alias("s"), places("before_songs").alias("before"))
    earlier = F.array_min(F.transform(F.filter("before", lambda b: b["track_id"] == F.col("s.track_id")), lambda b: b["rank"]))
    ranked = songs.where("s.track_id IS NOT NULL").select("chart_market", "at", "s.track_id", "s", earlier.alias("previous_rank"))
    first = ranked.groupBy("chart_market", "at", "track_id", "previous_rank").agg(F.min("s").alias("song"))
    return first.select("chart_market", "track_id", "song.rank", "previous_rank", "song.track_name", "song.artist_name",
                        F.timestamp_micros("at").cast("timestamp_ntz").alias("chart_date"))


def live_charts(spark: SparkSession, target: str) -> DataFrame:
    """The stored charts under ``target``."""
    return BucketStore(spark, target, BUCKETS).read("charts", LIVE_CHARTS)


def start_live_charts(feeds: DataFrame, target: str, checkpoint: str, **trigger) -> StreamingQuery:
    """Starts the job on a stream of landed documents; :func:`live_charts` reads its table."""
    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        changed = version_path(f"{target}/_changes", new_version(f"{batch_id:012d}-"))
        batch.write.parquet(changed)  # the state is worked through once; what follows reads the files
        latest = spark.read.schema(batch.schema).parquet(changed)
        store = BucketStore(spark, target, BUCKETS)
        touched = numbers(latest.select(store.bucket("chart_market")))
        if touched:
            markets = latest.select(F.col("chart_market").alias("market"))
            kept = store.read("charts", LIVE_CHARTS, touched).join(markets, F.col("chart_market").eqNullSafe(F.col("market")), "left_anti")
            store.write("charts", kept.unionByName(chart_rows(latest)), ["chart_market"], touched)
            store.publish()

    spark = feeds.sparkSession
    before = spark.conf.get(_PROVIDER[0])
    spark.conf.set(*_PROVIDER)
    try:  # the query keeps the settings that it is started with
        writer = latest_charts(feeds).writeStream.outputMode("update").foreachBatch(merge).option("checkpointLocation", checkpoint)
        return (writer.trigger(**trigger) if trigger else writer).start()
    finally:
        spark.conf.set(_PROVIDER[0], before)

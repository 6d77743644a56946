"""Live charts and feed files; documents are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os

from chartlake.schemas import CHART_FEEDS
from chartlake.sources.feed_files import read_feed_files
from chartlake.streaming.charts import live_charts, start_live_charts
from tests.builders import doc, entry, feeds_df


def chart(doc_id, day, market, tracks, raw=None):
    row = list(doc(doc_id, doc_id, 0, market, [entry(t, f"{t}{doc_id}", "Ada") for t in tracks or []], raw))
    row[3] = row[3] if market else "no url"
    row[4] = f"2001-07-0{day}T12:00:00"
    return tuple(row)


def test_charts_stay_current_over_late_repeated_and_bad_documents(spark, scratch):
    batches = [
        [chart(1, 2, "us", ["a", "b", "a", None]), chart(2, 2, "gb", ["x"]), chart(3, 3, None, ["n"])],
        [chart(1, 2, "us", ["a", "b", "a", None]), chart(4, 1, "us", ["b", "c"]), chart(5, 4, "gb", None, raw="{")],
        [chart(6, 3, "us", ["c", "a"]), chart(7, 3, "gb", [])],
    ]
    seen = []
    for rows in batches:
        feeds_df(spark, rows).write.mode("append").parquet(f"{scratch}/landing")
        query = start_live_charts(spark.readStream.schema(CHART_FEEDS).parquet(f"{scratch}/landing"), f"{scratch}/out", f"{scratch}/checkpoint",
                                  availableNow=True)
        query.awaitTermination()
        seen.append(sorted((tuple(r)[:5] for r in live_charts(spark, f"{scratch}/out").collect()), key=str))
    none = (None, "n", 1, None, "n3")
    assert seen == [sorted(rows, key=str) for rows in (
        [("us", "a", 1, None, "a1"), ("us", "b", 2, None, "b1"), ("gb", "x", 1, None, "x2"), none],
        [("us", "a", 1, None, "a1"), ("us", "b", 2, 1, "b1"), ("gb", "x", 1, None, "x2"), none],
        [("us", "c", 1, None, "c6"), ("us", "a", 2, 1, "a6"), none])]
    assert {r.chart_date for r in live_charts(spark, f"{scratch}/out").collect()} == {dt.datetime(2001, 7, 3, 12)}


def test_files_are_read_whole(spark, scratch):
    files = {"run_id=7/feed_order=1/market=us/doc_id=1.json": '{"feed":\n {"entry": []}}\n', "run_id=7/feed_order=2/market=a%2Fb%20%C3%A9/doc_id=2.json": "",
             "deep/er/run_id=8/feed_order=0/doc_id=3.json": '{"feed": {"entry": [{}, '}
    for path, text in files.items():
        os.makedirs(os.path.dirname(f"{scratch}/{path}"), exist_ok=True)
        with open(f"{scratch}/{path}", "w", newline="") as out:
            out.write(text)
    rows = sorted(read_feed_files(spark, scratch).collect())
    assert [tuple(r)[:6] for r in rows] == [
        (1, 7, 1, "us", 0, [*files.values()][0]), (2, 7, 2, "a/b é", None, ""), (3, 8, 0, None, None, [*files.values()][2])]
    assert len({r.file_path for r in rows}) == 3 and all(r.modified_at for r in rows)

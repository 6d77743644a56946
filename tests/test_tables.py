"""Versioned table writes: replace, commit and read."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from chartlake.sources import tables


def test_replace_publishes_a_new_version_and_keeps_the_old_one(spark, scratch):
    first = tables.replace_table(spark.range(3), scratch, "t")
    assert sorted(r.id for r in first.collect()) == [0, 1, 2]
    tables.replace_table(spark.range(5, 7), scratch, "t")
    assert sorted(r.id for r in tables.read_table(spark, scratch, "t").collect()) == [5, 6]
    versions = [d for d in os.listdir(f"{scratch}/t") if d.startswith("version=")]
    assert len(versions) == 2  # nothing is deleted


def test_uncommitted_version_is_invisible(spark, scratch):
    tables.replace_table(spark.range(2), scratch, "t")
    # A version whose writer died before its commit marker.
    spark.range(100, 101).write.parquet(tables.version_path(f"{scratch}/t", tables.new_version()))
    assert sorted(r.id for r in tables.read_table(spark, scratch, "t").collect()) == [0, 1]


def test_reading_a_table_without_versions_fails(spark, scratch):
    with pytest.raises(FileNotFoundError):
        tables.read_table(spark, scratch, "missing")


def test_load_rows_stamps_the_given_time(spark):
    when = dt.datetime(2001, 7, 1, 12, 5, 0, 123456)
    row = tables.load_rows(spark.range(1), ["id"], when).first()
    assert row.loaded_at == when

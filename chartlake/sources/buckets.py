"""Stored tables that change in parts.

Each table is cut into hash buckets by its key, and a manifest names the version of every bucket::

    <root>/<table>/version=<v>/bucket=<b>/part-*.parquet
    <root>/_manifest/version=<v>/...                          (see :mod:`chartlake.sources.tables`)

A job rewrites only the buckets that hold changed keys and then publishes one new manifest for all of its
tables.  Readers see either all of a job's changes or none, and a job that fails leaves files that no
manifest names.  As with other tables nothing is deleted.  One job at a time may write to a store.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chartlake.sources.tables import current_version, new_version, read_table, replace_table, version_path

#: Buckets of a new store.  A large one needs more, so that a bucket stays at a few files.
BUCKETS = 32


class BucketStore:
    """The tables below ``root``.  An existing store keeps the number of buckets that it was made with."""

    def __init__(self, spark: SparkSession, root: str, buckets: int = BUCKETS):
        self.spark, self.root = spark, root.rstrip("/")
        self.versions: dict[tuple[str, int], str] = {}
        self.notes = {"buckets": str(buckets)}
        if current_version(spark, f"{self.root}/_manifest"):
            for name, bucket, value in read_table(spark, self.root, "_manifest").collect():
                if bucket is None:
                    self.notes[name] = value
                else:
                    self.versions[name, bucket] = value
        self.buckets = int(self.notes["buckets"])

    def bucket(self, *keys: str | Column) -> Column:
        """The bucket of a row with these keys."""
        return F.pmod(F.xxhash64(*keys), F.lit(self.buckets)).cast("int")

    def read(self, table: str, schema: StructType, only: Iterable[int] | None = None) -> DataFrame:
        """The rows of ``table`` in the buckets ``only`` (all if None), with what this object has written."""
        wanted = range(self.buckets) if only is None else only
        paths = [f"{version_path(f'{self.root}/{table}', self.versions[table, b])}/bucket={b}"
                 for b in wanted if (table, b) in self.versions]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def write(self, table: str, rows: DataFrame, keys: Iterable[str | Column], touched: Iterable[int]) -> DataFrame:
        """Makes ``rows`` the whole contents of the buckets ``touched``, and returns them as read back.

        Others see the change after :meth:`publish`.
        """
        version = new_version()
        path = version_path(f"{self.root}/{table}", version)
        # Rebalancing puts a bucket into one file, or several if it is large.
        dealt = rows.withColumn("bucket", self.bucket(*keys)).hint("rebalance", "bucket")
        dealt.write.partitionBy("bucket").parquet(path)
        filled = {b for (b,) in self.spark.read.schema(dealt.schema).parquet(path).select("bucket").distinct().collect()}
        for b in touched:
            self.versions.pop((table, b), None)
        self.versions |= {(table, b): version for b in filled}
        return self.read(table, rows.schema, touched)

    def publish(self, **notes: str) -> None:
        """Makes all writes since the last call visible at once, and keeps ``notes`` beside them."""
        self.notes |= notes
        rows = [(table, b, version) for (table, b), version in self.versions.items()]
        rows += [(name, None, value) for name, value in self.notes.items()]
        replace_table(self.spark.createDataFrame(rows, "name string, bucket int, value string").coalesce(1), self.root, "_manifest")


def numbers(buckets: DataFrame) -> list[int]:
    """The distinct bucket numbers in a one-column table: at most as many as the store has buckets."""
    return sorted(b for (b,) in buckets.distinct().collect())

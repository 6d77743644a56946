"""Helpers shared by the operators: staged tables, checked broadcasts and
groups read from sorted partitions."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartlake.session import job_dir

#: Rows a side may have to be broadcast: at under 100 bytes a row, below 100 MB on each executor.
BROADCAST_ROWS = 1_000_000


def new_folder(spark, name: str) -> str:
    """A path of its own below the cluster's shared folder."""
    return f"{job_dir(spark, 'llm')}/{name}-{uuid.uuid4().hex}"


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to shared storage and read back: later steps start from
    the files, so a lost executor costs no recomputation."""
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(table: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """``table`` (staged, narrow) with a broadcast hint if it has at most ``rows``
    rows; otherwise as it is, and joins to it shuffle."""
    return F.broadcast(table) if table.count() <= rows else table


def held_out(doc_id: Column) -> Column:
    """Whether a document belongs to the third that no model may learn labels from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Tables of complete groups from batches sorted by ``key``.

    A group that continues in the next batch is held back until it ends, so
    memory is bounded by a batch plus the largest group.
    """
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key)
        last = keys[-1].as_py()
        if held and held[-1].column(key)[-1].as_py() == last and keys[0].as_py() == last:
            held.append(batch)
            continue
        values = keys.to_numpy(zero_copy_only=False)
        cut = int(values.searchsorted(last))
        if held or cut:
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
        held = [batch.slice(cut)]
    if held:
        yield pa.Table.from_batches(held)


def labelled_sample(docs: DataFrame, labels: DataFrame, per_label: int) -> DataFrame:
    """``text, label`` of at most ``per_label`` documents for each label.

    ``labels (doc_id, label)``.  NULL labels and held-out documents are left out; the
    others are taken in the order of a hash of their id.  Labels are few.
    """
    known = labels.where(F.col("label").isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    # A share of each label by hash comes first: about twice the bound, so no task ranks a whole frequent label.
    share = F.pmod(F.xxhash64("doc_id", F.lit("share")), F.lit(1 << 20)) * F.col("rows")
    order = Window.partitionBy("label").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (known.join(F.broadcast(known.groupBy("label").agg(F.count("*").alias("rows"))), "label")
              .where(share <= (2 * per_label) << 20)
              .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= per_label)
              .select("doc_id", "label"))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label")

"""Keep the first row per key in a given order.

``dropDuplicates`` keeps an arbitrary row; these helpers keep a defined one.
Spark plans ``row_number() ... = 1`` with a partial ``WindowGroupLimit``
before the shuffle, so each map task forwards at most one row per key and a
hot key cannot flood a single reducer.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_per_key(
    df: DataFrame, keys: Sequence[str | Column], order: Sequence[str | Column]
) -> DataFrame:
    """Rows that come first within their ``keys`` group under ``order``.

    NULL key values form one group, as in SQL ``PARTITION BY``.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")

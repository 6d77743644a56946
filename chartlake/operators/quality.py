"""Declarative data checks and the model check report.

A check passes when it finds no failing rows.  Each check is one
aggregation; the report evaluates all checks of a model in a single pass
over that model, then stacks the per-check rows.
"""

from __future__ import annotations

from functools import reduce
from typing import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartlake.functions import PRICE_TIERS, RELEASE_CATEGORIES

# Markets the published models accept.
ACCEPTED_MARKETS = ("us", "gb")

# The declared checks of the four models: (model, column, check, accepted values).
DEFAULT_CHECKS: tuple[tuple[str, str, str, tuple[str, ...] | None], ...] = (
    ("stg_tracks", "track_id", "not_null", None),
    ("stg_tracks", "track_name", "not_null", None),
    ("stg_tracks", "artist_name", "not_null", None),
    ("stg_tracks", "chart_market", "not_null", None),
    ("stg_tracks", "chart_market", "accepted_values", ACCEPTED_MARKETS),
    ("stg_tracks", "price_tier", "accepted_values", PRICE_TIERS),
    ("stg_artists", "artist_name", "not_null", None),
    ("stg_artists", "chart_market", "not_null", None),
    ("fct_track_performance", "track_id", "not_null", None),
    ("fct_track_performance", "track_name", "not_null", None),
    ("fct_track_performance", "artist_name", "not_null", None),
    ("fct_track_performance", "chart_market", "not_null", None),
    ("fct_track_performance", "chart_market", "accepted_values", ACCEPTED_MARKETS),
    ("fct_track_performance", "release_category", "accepted_values", RELEASE_CATEGORIES),
    ("dim_artists", "artist_name", "not_null", None),
    ("dim_artists", "chart_market", "not_null", None),
    ("dim_artists", "total_tracks_charted", "not_null", None),
)

REPORT_COLUMNS = ("model", "column_name", "check_name", "failures", "passed")


def check_not_null(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Per column: the number of NULL rows (empty strings are not NULL)."""
    columns = list(columns or df.columns)
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"_{i}") for i, c in enumerate(columns)])
    rows = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"_{i}").alias("failures"))
        for i, c in enumerate(columns)
    ])
    return counts.select(F.inline(rows)).withColumn("passed", F.col("failures") == 0)


def check_accepted_values(df: DataFrame, column: str, values: Iterable[str]) -> DataFrame:
    """Each non-NULL value outside ``values`` (exact match) with its row count."""
    c = F.col(column)
    return (
        df.where(c.isNotNull() & ~c.isin(list(values)))
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("row_count"))
    )


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Each non-NULL value that occurs in more than one row, with its count."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


# Keys that must be unique, and keys whose rows must exist in another model: (model, columns, other model).
UNIQUE_KEYS = (
    ("stg_tracks", ("track_id",)),
    ("fct_track_performance", ("track_id",)),
    ("stg_artists", ("artist_name", "chart_market")),
    ("dim_artists", ("artist_name", "chart_market", "genre")),
)
RELATIONSHIPS = (
    ("fct_track_performance", ("artist_name", "chart_market"), "stg_artists"),
    ("fct_track_performance", ("artist_name", "chart_market"), "dim_artists"),
)


def key_report(models: Mapping[str, DataFrame]) -> DataFrame:
    """One row per key check: model, column_names, check_name, refers_to, failures, passed.

    ``unique`` counts the keys found in several rows, ``relationships`` the rows without a partner.  Rows
    with a NULL in the key are left out.  Rows are counted per key first, so a frequent key costs one row in the join.
    """
    def counts(model: str, columns: Sequence[str]) -> DataFrame:
        return models[model].dropna(subset=list(columns)).groupBy(*columns).agg(F.count(F.lit(1)).alias("_n"))

    def row(failures: DataFrame, model: str, columns: Sequence[str], check: str, other: str | None) -> DataFrame:
        return failures.select(
            F.lit(model).alias("model"), F.lit(", ".join(columns)).alias("column_names"), F.lit(check).alias("check_name"),
            F.lit(other).cast("string").alias("refers_to"), "failures", (F.col("failures") == 0).alias("passed"))

    parts = [row(counts(model, columns).agg(F.count_if(F.col("_n") > 1).alias("failures")), model, columns, "unique", None)
             for model, columns in UNIQUE_KEYS]
    for model, columns, other in RELATIONSHIPS:
        missing = counts(model, columns).join(models[other].select(*columns), list(columns), "left_anti")
        parts.append(row(missing.agg(F.coalesce(F.sum("_n"), F.lit(0)).alias("failures")), model, columns, "relationships", other))
    return reduce(DataFrame.unionByName, parts)


def _failure_count(column: str, check: str, values: tuple[str, ...] | None) -> Column:
    c = F.col(column)
    if check == "not_null":
        return F.count_if(c.isNull())
    if check == "accepted_values":
        # Failures are the distinct offending values, as the check lists them.
        return F.count_distinct(F.when(~c.isin(list(values or ())), c))
    raise ValueError(f"unknown check {check!r}")


def quality_report(
    models: Mapping[str, DataFrame],
    checks: Sequence[tuple[str, str, str, tuple[str, ...] | None]] = DEFAULT_CHECKS,
) -> DataFrame:
    """One row per check: model, column_name, check_name, failures, passed.

    All checks on one model are evaluated by one aggregation over it, except
    ``unique``, which counts the values that occur more than once by a grouping of its own.
    Checks only report; they never change the models.
    """
    parts = []
    for model in dict.fromkeys(m for m, *_ in checks):
        for m, col, chk, _ in checks:
            if m == model and chk == "unique":
                parts.append(check_unique(models[model], col).agg(F.count("*").alias("failures")).select(
                    F.lit(model).alias("model"), F.lit(col).alias("column_name"), F.lit(chk).alias("check_name"), "failures"))
        mine = [(col, chk, vals) for m, col, chk, vals in checks if m == model and chk != "unique"]
        if not mine:
            continue
        agg = models[model].agg(*[_failure_count(col, chk, vals).alias(f"_{i}") for i, (col, chk, vals) in enumerate(mine)])
        rows = F.array(*[
            F.struct(
                F.lit(model).alias("model"), F.lit(col).alias("column_name"),
                F.lit(chk).alias("check_name"), F.col(f"_{i}").cast("long").alias("failures"),
            )
            for i, (col, chk, _) in enumerate(mine)
        ])
        parts.append(agg.select(F.inline(rows)))
    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p)
    return report.withColumn("passed", F.col("failures") == 0).select(*REPORT_COLUMNS)

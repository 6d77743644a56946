"""Reading and replacing tables.

Input tables are Parquet folders named ``<name>.parquet``.  Tables this
package writes are versioned folders::

    <root>/<name>/version=<v>/part-*.parquet     the rows of version v
    <root>/<name>/_commits/version=<v>/*.json    written once v is complete

A replace writes a new version and then its commit marker; readers take the
newest committed version.  Readers therefore never see a half-written
table, a failed write leaves the current version in place, and nothing is
ever deleted: older versions stay until a retention policy outside the
jobs removes them.  Version ids sort by creation time.

Staging models are published as session views, which keeps them lazy, as
in the warehouse they come from.
"""

from __future__ import annotations

import time
import uuid
from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chartlake.functions import timestamp_literal

_COMMIT_SCHEMA = "batch_id long, version string"


def table_path(root: str, name: str) -> str:
    """The Parquet location of input table ``name`` in folder ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def scan_table(spark: SparkSession, root: str, name: str, schema: StructType | None = None) -> DataFrame:
    """Full scan of an input table; filters and projections applied later
    are pushed into the Parquet reader."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(table_path(root, name))


def new_version(prefix: str = "") -> str:
    """A fresh version id that sorts after every earlier one from this clock."""
    return f"{prefix}{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def version_path(table_dir: str, version: str) -> str:
    return f"{table_dir.rstrip('/')}/version={version}"


def commit(spark: SparkSession, table_dir: str, version: str, batch_id: int = -1) -> None:
    """Mark ``version`` of the table in ``table_dir`` as complete."""
    marker = spark.range(1).select(F.lit(batch_id).cast("long").alias("batch_id"))
    marker.write.mode("errorifexists").json(f"{table_dir.rstrip('/')}/_commits/version={version}")


def committed_versions(spark: SparkSession, table_dir: str) -> DataFrame:
    """(batch_id, version) of every committed version; empty if none."""
    try:
        return spark.read.schema(_COMMIT_SCHEMA).json(f"{table_dir.rstrip('/')}/_commits")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], _COMMIT_SCHEMA)


def current_version(spark: SparkSession, table_dir: str) -> str | None:
    """The newest committed version, or None."""
    return committed_versions(spark, table_dir).agg(F.max("version")).first()[0]


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The current rows of a table written by :func:`replace_table`."""
    table_dir = f"{root.rstrip('/')}/{name}"
    version = current_version(spark, table_dir)
    if version is None:
        raise FileNotFoundError(f"table {table_dir} has no committed version")
    return spark.read.parquet(version_path(table_dir, version))


def replace_table(df: DataFrame, root: str, name: str) -> DataFrame:
    """Make ``df`` the full new contents of table ``name`` under ``root`` and
    return the new version as read back, so later steps start from the
    written files instead of recomputing the plan."""
    table_dir = f"{root.rstrip('/')}/{name}"
    version = new_version()
    path = version_path(table_dir, version)
    df.write.mode("errorifexists").parquet(path)
    commit(df.sparkSession, table_dir, version)
    return df.sparkSession.read.parquet(path)


def materialize_table(df: DataFrame, root: str, name: str) -> DataFrame:
    """Rebuild model ``name`` in full as a table under ``root`` (see :func:`replace_table`)."""
    return replace_table(df, root, name)


def materialize_view(df: DataFrame, name: str) -> DataFrame:
    """Publish ``df`` as a session view named ``name`` and return the view."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def load_rows(df: DataFrame, columns: list[str], loaded_at: datetime | None = None) -> DataFrame:
    """The named columns plus ``loaded_at`` (the job's start time in UTC
    unless given), ready to be written as a raw table."""
    when = loaded_at or datetime.now(timezone.utc).replace(tzinfo=None)
    return df.select(*columns, timestamp_literal(when).alias("loaded_at"))

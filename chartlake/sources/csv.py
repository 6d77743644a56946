"""CSV exports of the track fact, read back into typed fact rows.

Exports quote fields holding commas or quotes and double embedded quotes;
NULL and ``''`` are both written as an empty field; ages are written with a
decimal point (``175.0``).  Texts such as ``NA``, ``None`` and ``null`` are
real titles and stay text.

:func:`read_mart_csv_lines` parses exports that were landed one row per text
line (file id, line number, line), and :func:`read_mart_csv_files` reads export
files directly.  :func:`export_csv` writes such exports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlake.functions import parse_timestamp
from chartlake.schemas import FACT_COLUMNS, TRACK_FACTS
from chartlake.sources.tables import commit, new_version, version_path

# Every field is first read as text so that typing rules are ours, not the
# CSV reader's: ages like 175.0 become int and empty fields NULL.
_TEXT_SCHEMA = ", ".join(f"`{c}` string" for c in FACT_COLUMNS)
_CSV_OPTIONS = {"sep": ",", "quote": '"', "escape": '"', "mode": "FAILFAST"}


def _typed(df: DataFrame) -> list:
    out = []
    for field in TRACK_FACTS.fields:
        c = F.col(field.name)
        if field.name in ("chart_date", "loaded_at"):
            out.append(parse_timestamp(c).alias(field.name))
        elif field.name == "days_since_release":
            out.append(c.cast("double").cast("int").alias(field.name))
        elif field.name == "price":
            out.append(c.cast("double").alias(field.name))
        else:
            out.append(c.alias(field.name))
    return out


def read_mart_csv_lines(lines: DataFrame) -> DataFrame:
    """Fact rows from landed export lines; line 1 of each file is the header.

    Each line is parsed where it lies (no shuffle); output keeps the file id
    and line number of every record.
    """
    parsed = lines.where(F.col("line_no") > 1).select(
        "file_id", "line_no", F.from_csv("line", _TEXT_SCHEMA, _CSV_OPTIONS).alias("r")
    )
    return parsed.select("file_id", "line_no", "r.*").select("file_id", "line_no", *_typed(parsed.select("r.*")))


def read_mart_csv_files(spark: SparkSession, path: str) -> DataFrame:
    """Fact rows from export files with a header line."""
    raw = (
        spark.read.options(**_CSV_OPTIONS)
        .option("header", "true")
        .schema(_TEXT_SCHEMA)
        .csv(path)
    )
    return raw.select(*_typed(raw))


_EXPORT_OPTIONS = {
    **_CSV_OPTIONS, "header": "true", "nullValue": "", "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def export_csv(df: DataFrame, root: str, name: str) -> DataFrame:
    """Write ``df`` as CSV files with a header below ``root/name``, and return
    the rows as read back from them.

    Every export gets a new version folder and then its commit marker.  Rows come
    back as they were, except that ``''`` is NULL.  Values may hold line
    breaks, so a file is read by one task; the export has a file for each partition.
    """
    folder, version = f"{root.rstrip('/')}/{name}", new_version()
    path = version_path(folder, version)
    df.write.options(**_EXPORT_OPTIONS).csv(path)
    commit(df.sparkSession, folder, version)
    return df.sparkSession.read.options(**_EXPORT_OPTIONS, multiLine="true").schema(df.schema).csv(path)

"""Session helpers: a tuned SparkSession and the shared folder for written tables."""

from __future__ import annotations

import hashlib
from typing import Mapping

from pyspark.sql import SparkSession

# Settings every job relies on.  AQE re-plans joins and aggregations from
# runtime sizes: it turns a sort-merge join into a broadcast join only when
# the measured side is under the broadcast threshold, splits skewed join
# partitions (a hot artist can hold a large share of rows) and coalesces
# small shuffle partitions.
DEFAULT_CONF: Mapping[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "chartlake",
    master: str | None = None,
    conf: Mapping[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the package defaults plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Written tables, streaming checkpoints and staging data go below it, so
    every executor and a restarted driver see the same files.  The setting
    must name storage that all nodes share (HDFS, object storage, NFS).
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at storage shared by the cluster"
        )
    return root.rstrip("/")


def job_dir(spark: SparkSession, job: str, scope: str = "") -> str:
    """A folder for one job's tables below the checkpoint root.

    ``scope`` (for example the input folder) keeps jobs over different inputs
    apart; it is hashed so that any path is a safe folder name.
    """
    parts = [checkpoint_root(spark), "chartlake", job]
    if scope:
        parts.append(hashlib.sha1(scope.encode("utf-8")).hexdigest()[:12])
    return "/".join(parts)

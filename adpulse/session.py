"""Spark session settings and shared working folders.

All jobs assume UTC for the few places where Spark converts between instants
and wall-clock values, and rely on adaptive query execution to coalesce
shuffle partitions, split skewed join partitions and switch joins to
broadcast only when the measured size of a side is under the threshold.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_VARIABLE = "ADPULSE_CHECKPOINT_DIR"

# Settings every job expects; a cluster's own values for anything else win.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def get_session(app_name: str = "adpulse", master: str | None = None,
                conf: dict[str, str] | None = None) -> SparkSession:
    """Build (or reuse) a session with the job defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    use_utc(spark)
    return spark


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC.

    Event times are epoch milliseconds and stored windows are wall-clock UTC
    values; a non-UTC session would shift instants shown to users.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints, stream state and staged tables.

    Uses the cluster's ``spark.checkpoint.dir``, else the folder the session's
    context was given, else the one named by the environment variable
    ``ADPULSE_CHECKPOINT_DIR``. There is no machine-local fallback: executors
    could not read what another machine wrote there.
    """
    root = (spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
            or os.environ.get(CHECKPOINT_DIR_VARIABLE))
    if not root:
        raise ValueError("set spark.checkpoint.dir (or ADPULSE_CHECKPOINT_DIR) to a folder that the driver "
                         "and all executors share")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique path under the checkpoint root for one run's output."""
    return f"{checkpoint_root(spark)}/adpulse/{name}-{uuid.uuid4().hex[:12]}"

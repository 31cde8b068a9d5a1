"""Session helpers: where jobs keep their working tables.

Jobs that store intermediate or published tables write them under the shared
folder the cluster names in ``spark.checkpoint.dir``. A machine-local
temporary folder would vanish with its executor, so there is no fallback: the
caller sets the folder when the cluster does not.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class MissingSharedFolder(RuntimeError):
    """Raised when the session names no shared checkpoint folder."""


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and working tables of this session."""
    configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if configured:
            spark.sparkContext.setCheckpointDir(configured)
            configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        raise MissingSharedFolder(
            "Set spark.checkpoint.dir to a folder every executor can reach "
            "(for example an object-store or HDFS path)."
        )
    return configured.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unused folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/orderlake/{name}-{uuid.uuid4().hex}"


def build_session(app_name: str = "orderlake", master: str | None = None) -> SparkSession:
    """Session with the settings the jobs rely on: adaptive execution and skew handling."""
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()

"""Working tables of one run, written under the session's shared folder.

Operators store what several later steps read. A lost executor then costs only
the tasks it was running, and every later step sees the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlake.session import new_work_dir
from orderlake.sources.tables import materialize


class Workspace:
    """A fresh folder for one run's tables, under the folder that spark.checkpoint.dir names."""

    def __init__(self, spark: SparkSession, name: str):
        self.path = new_work_dir(spark, name)

    def keep(self, df: DataFrame, name: str) -> DataFrame:
        """Store ``df`` and return the stored table."""
        return materialize(df, f"{self.path}/{name}")

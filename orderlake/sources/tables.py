"""Stored tables: Parquet folders that are replaced in full, and views over them."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass(frozen=True)
class Bucketing:
    """Store a table in the catalog as ``table``, hash-bucketed and sorted by ``column``.

    Two tables bucketed on their join key with the same number of buckets
    join without a shuffle, and grouping on the key needs none either.
    """

    table: str
    column: str
    buckets: int


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = (), bucketing: Bucketing | None = None) -> None:
    """Replace the table at ``path`` with the rows of ``df``.

    With ``bucketing`` the files at ``path`` are registered as a catalog table
    with one file per bucket. Writing is deterministic for deterministic
    input, so a run that stopped half-way is repaired by running it again.
    """
    if bucketing is not None:
        (
            df.repartition(bucketing.buckets, bucketing.column)
            .write.mode("overwrite")
            .bucketBy(bucketing.buckets, bucketing.column)
            .sortBy(bucketing.column)
            .option("path", path)
            .saveAsTable(bucketing.table)
        )
        return
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_table(spark: SparkSession, path: str, bucketing: Bucketing | None = None) -> DataFrame:
    """A stored table; a bucketed one is read through the catalog so its buckets are known."""
    return spark.table(bucketing.table) if bucketing is not None else spark.read.parquet(path)


def read_if_stored(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame | None:
    """The Parquet table at ``path``, or None if nothing has been stored there yet; other errors are raised."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    try:
        return reader.parquet(path)
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None


def count_stored(spark: SparkSession, path: str) -> int:
    """Rows of a stored table, counted from the files (Parquet footers where possible)."""
    return int(spark.read.parquet(path).count())


def stored_relation(path: str) -> str:
    """The Parquet table at ``path`` as SQL names it."""
    return f"parquet.`{path.replace('`', '``')}`"


def publish_view(spark: SparkSession, name: str, relation: str, schema: T.StructType) -> DataFrame:
    """Create the catalog view ``name`` with the columns of ``schema``, cast, over ``relation``; return it by name.

    ``relation`` is a catalog table or a :func:`stored_relation`. The view
    stores no rows: each read looks its table up anew, so it shows the current
    contents after the table was replaced, in any session of the catalog.
    """
    columns = ", ".join(f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`" for f in schema.fields)
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT {columns} FROM {relation}")
    return spark.table(name)


def materialize(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Store ``df`` at ``path`` in full and return the stored table."""
    write_table(df, path, partition_by)
    return df.sparkSession.read.parquet(path)


def preview(df: DataFrame, n: int = 5) -> DataFrame:
    """At most ``n`` actual rows of ``df``, unchanged, with its schema."""
    if n < 0:
        raise ValueError("n must not be negative")
    return df.limit(n)


def rows_per_partition(spark: SparkSession, path: str, column: str) -> DataFrame:
    """Rows in each partition folder of a table partitioned by ``column``."""
    return spark.read.parquet(path).groupBy(column).agg(F.count(F.lit(1)).alias("row_count"))

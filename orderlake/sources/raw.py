"""Readers for the raw exports and the status feed.

Each reader binds columns by name to a fixed schema with every export time
as text, so a reordered file cannot swap columns and no value is inferred
(an id such as ``007`` stays text). A missing column is an error; extra
columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlake.schemas import FEED_SCHEMA, RAW_ITEMS_SCHEMA, RAW_ORDERS_SCHEMA


class SchemaMismatch(ValueError):
    """An input lacks a column the job needs."""


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` stored as Parquet under folder ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def require_columns(df: DataFrame, schema: T.StructType, what: str) -> None:
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise SchemaMismatch(f"{what} lacks column(s): {', '.join(missing)}")


def _bind(df: DataFrame, schema: T.StructType) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_by_name(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet", what: str = "input") -> DataFrame:
    """Read ``path`` and bind ``schema`` by column name.

    Parquet is read with the schema itself after its footer is checked for
    every column. CSV is read with a header and every column as text, then
    cast by name; malformed values become NULL in later typed steps.
    """
    if fmt == "parquet":
        require_columns(spark.read.parquet(path), schema, what)
        return spark.read.schema(schema).parquet(path)
    if fmt == "csv":
        text = spark.read.option("header", True).option("inferSchema", False).option("mode", "PERMISSIVE").csv(path)
        require_columns(text, schema, what)
        return text.select(*[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in schema.fields])
    df = spark.read.format(fmt).load(path)
    require_columns(df, schema, what)
    return _bind(df, schema)


def read_raw_orders(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The raw order export: eight text columns and ``exported_at``."""
    return read_by_name(spark, path, RAW_ORDERS_SCHEMA, fmt, "order export")


def read_raw_items(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The raw order-line export, with dates and money still as text."""
    return read_by_name(spark, path, RAW_ITEMS_SCHEMA, fmt, "order-line export")


def read_feed(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The order status feed, read as a batch."""
    return read_by_name(spark, path, FEED_SCHEMA, fmt, "status feed")

"""Publishing the raw exports as typed tables with one row per key.

The order export may hold several versions of an order; the latest export
wins. Order lines have no version, so among conflicting lines the first by
their typed values wins. Both choices are fixed, so a rerun, or the same rows
in another order, publishes the same table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions.numbers import parse_money
from orderlake.functions.times import parse_timestamp_text
from orderlake.operators.dedup import SortKey, keep_first_per_key
from orderlake.plans import sqltext
from orderlake.schemas import ITEM_KEY, ORDER_KEY, ORDER_TIME_COLUMNS
from orderlake.sources.raw import read_raw_items, read_raw_orders
from orderlake.sources.tables import Bucketing, count_stored, write_table


def type_orders(raw: DataFrame) -> DataFrame:
    """Parse the five order times; every other value passes unchanged."""
    return raw.select(
        "order_id",
        "customer_id",
        "order_status",
        *[parse_timestamp_text(c).alias(c) for c in ORDER_TIME_COLUMNS],
        F.col("exported_at").cast("timestamp_ntz").alias("exported_at"),
    )


# Survivor order among exports of one order: latest export first, then the
# remaining columns in table order.
ORDER_SURVIVOR = (
    SortKey("exported_at", descending=True),
    SortKey("customer_id"),
    SortKey("order_status"),
    *[SortKey(c) for c in ORDER_TIME_COLUMNS],
)

# Survivor order among conflicting lines of one (order_id, order_item_id).
ITEM_SURVIVOR = tuple(SortKey(c) for c in ("product_id", "seller_id", "shipping_limit_date", "price", "freight_value"))


def publish_orders(raw: DataFrame) -> DataFrame:
    """One typed row per ``order_id`` (NULL is one id): the latest export survives."""
    return keep_first_per_key(type_orders(raw), ORDER_KEY, ORDER_SURVIVOR)


def type_items(raw: DataFrame) -> DataFrame:
    """Parse the shipping deadline and both money columns; ids keep their text."""
    return raw.select(
        "order_id",
        F.col("order_item_id").cast("int").alias("order_item_id"),
        "product_id",
        "seller_id",
        parse_timestamp_text("shipping_limit_date").alias("shipping_limit_date"),
        parse_money("price").alias("price"),
        parse_money("freight_value").alias("freight_value"),
    )


def publish_order_items(raw: DataFrame) -> DataFrame:
    """One typed row per (order_id, order_item_id); NULL is a value of either part."""
    return keep_first_per_key(type_items(raw), ITEM_KEY, ITEM_SURVIVOR)


def ingest_orders(
    spark: SparkSession, source: str, target: str, fmt: str = "parquet", bucketing: Bucketing | None = None
) -> int:
    """Read the order export, publish it to ``target`` in full and return the rows written.

    The count is observed while writing, so the export is read once.
    """
    from pyspark.sql import Observation

    seen = Observation("ingest_orders")
    published = publish_orders(read_raw_orders(spark, source, fmt)).observe(seen, F.count(F.lit(1)).alias("rows"))
    write_table(published, target, bucketing=bucketing)
    return int(seen.get["rows"])


def ingest_order_items(
    spark: SparkSession, source: str, target: str, fmt: str = "parquet", bucketing: Bucketing | None = None
) -> int:
    """Read the order-line export, publish it to ``target`` in full and count what was stored."""
    write_table(publish_order_items(read_raw_items(spark, source, fmt)), target, bucketing=bucketing)
    return count_stored(spark, target)


# Plain-SQL statements of the published tables, over views of the raw exports.
PUBLISHED_ORDERS_SQL = sqltext.PUBLISHED_ORDERS
PUBLISHED_ITEMS_SQL = sqltext.PUBLISHED_ITEMS


def dedup_accounting(raw: DataFrame, published: DataFrame, table_name: str, key: list[str]) -> DataFrame:
    """One row accounting for every raw row that deduplication removed.

    raw_rows = kept_rows + exact_repeats + conflicting_dropped. Exact copies
    are collapsed first (a map-side combined aggregation over all columns);
    the raw and published counts meet in a union grouped by table name.
    """
    null_key = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in key])
    copies = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("__copies"))
    raw_side = copies.agg(
        F.sum("__copies").alias("raw_rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.sum(F.when(null_key, F.col("__copies")).otherwise(F.lit(0))).alias("null_key_rows"),
    ).select(F.lit(table_name).alias("table_name"), "raw_rows", "distinct_rows", F.lit(0).cast("long").alias("kept_rows"), "null_key_rows")
    kept_side = published.agg(F.count(F.lit(1)).alias("kept_rows")).select(
        F.lit(table_name).alias("table_name"),
        F.lit(0).cast("long").alias("raw_rows"),
        F.lit(0).cast("long").alias("distinct_rows"),
        "kept_rows",
        F.lit(0).cast("long").alias("null_key_rows"),
    )
    totals = raw_side.unionByName(kept_side).groupBy("table_name").agg(
        *[F.sum(c).cast("long").alias(c) for c in ("raw_rows", "distinct_rows", "kept_rows", "null_key_rows")]
    )
    return totals.select(
        "table_name",
        "raw_rows",
        "distinct_rows",
        "kept_rows",
        (F.col("raw_rows") - F.col("distinct_rows")).alias("exact_repeats"),
        (F.col("distinct_rows") - F.col("kept_rows")).alias("conflicting_dropped"),
        "null_key_rows",
    )


def dedup_loss_report(raw_orders: DataFrame, raw_items: DataFrame) -> DataFrame:
    """Dedup accounting for both raw exports."""
    return dedup_accounting(raw_orders, publish_orders(raw_orders), "purchase_orders", list(ORDER_KEY)).unionByName(
        dedup_accounting(raw_items, publish_order_items(raw_items), "order_items", list(ITEM_KEY))
    )


def _accounting_sql(table: str, cols: str, key_null: str, published: str) -> str:
    return f"""
SELECT '{table}' AS table_name, sum(c) AS raw_rows, count(*) AS distinct_rows, (SELECT count(*) FROM ({published})) AS kept_rows,
       sum(c) - count(*) AS exact_repeats, count(*) - (SELECT count(*) FROM ({published})) AS conflicting_dropped,
       sum(CASE WHEN {key_null} THEN c ELSE 0 END) AS null_key_rows
FROM (SELECT {cols}, count(*) AS c FROM {table} GROUP BY {cols})"""


DEDUP_LOSS_REPORT_SQL = (
    _accounting_sql(
        "purchase_orders",
        "order_id, customer_id, order_status, " + ", ".join(ORDER_TIME_COLUMNS) + ", exported_at",
        "order_id IS NULL",
        sqltext.PUBLISHED_ORDERS,
    )
    + "\nUNION ALL\n"
    + _accounting_sql(
        "order_items",
        "order_id, order_item_id, product_id, seller_id, shipping_limit_date, price, freight_value",
        "order_id IS NULL OR order_item_id IS NULL",
        sqltext.PUBLISHED_ITEMS,
    )
)

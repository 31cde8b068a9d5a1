"""Typed staging views: the exact column sets the marts and checks read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.plans import sqltext
from orderlake.schemas import PUBLISHED_ITEMS_SCHEMA, STAGED_ORDERS_SCHEMA
from orderlake.sources.raw import require_columns
from orderlake.sources.tables import publish_view

STAGED_ORDERS_VIEW = "stg_orders"
STAGED_ITEMS_VIEW = "stg_order_items"


def stage_orders(orders: DataFrame) -> DataFrame:
    """The eight order columns, selected by name and cast; no row dropped or added."""
    require_columns(orders, STAGED_ORDERS_SCHEMA, "published orders")
    return orders.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in STAGED_ORDERS_SCHEMA.fields])


def stage_order_items(items: DataFrame) -> DataFrame:
    """The seven item columns, selected by name and cast; no row dropped or added."""
    require_columns(items, PUBLISHED_ITEMS_SCHEMA, "published items")
    return items.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in PUBLISHED_ITEMS_SCHEMA.fields])


def register_staging_views(spark: SparkSession, orders: str, items: str) -> tuple[DataFrame, DataFrame]:
    """Create both staging views over the published tables (see :func:`publish_view`) and return them."""
    return (
        publish_view(spark, STAGED_ORDERS_VIEW, orders, STAGED_ORDERS_SCHEMA),
        publish_view(spark, STAGED_ITEMS_VIEW, items, PUBLISHED_ITEMS_SCHEMA),
    )


# Plain-SQL statements of both staging views, over views of the raw exports.
STAGED_ORDERS_SQL = sqltext.STAGED_ORDERS
STAGED_ITEMS_SQL = sqltext.PUBLISHED_ITEMS

"""Product analytics over the published order lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.operators.ranking import top_k_with_ties
from orderlake.plans import sqltext


def product_order_stats(items: DataFrame) -> DataFrame:
    """Per non-NULL product: distinct orders, lines and exact revenue."""
    return items.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        F.count_distinct("order_id").alias("order_count"),
        F.count(F.lit(1)).alias("line_count"),
        F.sum("price").alias("revenue"),
    )


def top_products_by_orders(items: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` products in the most distinct orders, ties included."""
    ranked = top_k_with_ties(product_order_stats(items), "order_count", k, "product_rank")
    return ranked.select("product_id", "order_count", "line_count", "revenue", "product_rank")


TOP_PRODUCTS_BY_ORDERS_SQL = sqltext.with_published("""
SELECT product_id, order_count, line_count, revenue, product_rank FROM (
    SELECT product_id, count(DISTINCT order_id) AS order_count, count(*) AS line_count,
           CAST(sum(price) AS DECIMAL(28,2)) AS revenue,
           CAST(rank() OVER (ORDER BY count(DISTINCT order_id) DESC) AS INTEGER) AS product_rank
    FROM items WHERE product_id IS NOT NULL GROUP BY product_id
) WHERE product_rank <= 20
""")

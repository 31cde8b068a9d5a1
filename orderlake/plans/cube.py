"""Revenue, lines and orders at every level of month, status and seller."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions.times import month_start
from orderlake.plans import sqltext

_FLAGS = {"purchase_month": "all_months", "order_status": "all_statuses", "seller_id": "all_sellers"}


def revenue_cube(orders: DataFrame, items: DataFrame) -> DataFrame:
    """One row per combination of purchase month, order status and seller, and per subtotal over any of them.

    An order has one month and one status, so order counts add up over these;
    only sellers share orders. Levels with sellers therefore add up counts per
    (order, seller), the others counts per order, and no level needs a distinct
    count. Flags tell a subtotal from a NULL value. Lines without a matching
    order are left out.
    """
    known = orders.select("order_id", month_start("order_purchase_timestamp").alias("purchase_month"), "order_status")
    per_seller = items.where(F.col("order_id").isNotNull()).groupBy("order_id", "seller_id").agg(F.count(F.lit(1)).alias("lines"), F.sum("price").alias("price"))
    sums = (F.sum("lines").alias("line_count"), F.count(F.lit(1)).alias("order_count"), F.sum("price").cast("decimal(28,2)").alias("revenue"))
    with_sellers = per_seller.join(known, "order_id").groupBy("purchase_month", "order_status", "seller_id").agg(*sums)
    per_order = per_seller.groupBy("order_id").agg(F.sum("lines").alias("lines"), F.sum("price").alias("price"))
    without = per_order.join(known, "order_id").groupBy("purchase_month", "order_status").agg(*sums)

    def levels(counts: DataFrame, *always: str) -> DataFrame:
        month, status = F.col("purchase_month"), F.col("order_status")
        own = [F.col(c) for c in always]
        grouped = counts.groupingSets([[*own, month, status], [*own, month], [*own, status], own], *own, month, status)
        total = [F.sum(c).cast(counts.schema[c].dataType).alias(c) for c in ("line_count", "order_count", "revenue")]
        flags = [(F.grouping(c) == 1).alias(flag) if c in ("purchase_month", "order_status") else F.lit(c not in always).alias(flag) for c, flag in _FLAGS.items()]
        return grouped.agg(*flags, *total)

    columns = [*_FLAGS.values(), *_FLAGS, "line_count", "order_count", "revenue"]
    return levels(with_sellers, "seller_id").select(columns).union(levels(without).withColumn("seller_id", F.lit(None).cast("string")).select(columns))


# Plain-SQL statement of the cube, over views of the raw exports.
REVENUE_CUBE_SQL = sqltext.with_published(f"""
SELECT grouping(purchase_month) = 1 AS all_months, grouping(order_status) = 1 AS all_statuses, grouping(seller_id) = 1 AS all_sellers,
       purchase_month, order_status, seller_id, count(*) AS line_count, count(DISTINCT order_id) AS order_count, CAST(sum(price) AS DECIMAL(28,2)) AS revenue
FROM (
    SELECT {sqltext.month('order_purchase_timestamp')} AS purchase_month, order_status, seller_id, i.order_id, price
    FROM items i JOIN orders o ON o.order_id = i.order_id
) lines
GROUP BY CUBE (purchase_month, order_status, seller_id)
HAVING count(*) > 0
""")

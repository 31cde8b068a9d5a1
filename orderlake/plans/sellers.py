"""Seller analytics: delivery, revenue over time, repeat buyers and shipping deadlines.

Order lines are matched to their published order on ``order_id``; lines
without a matching order are left out. Where an order should count once per
seller, (seller, order) pairs are made distinct before the join, which both
defines the count and shrinks the join input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.numbers import rounded_ratio
from orderlake.functions.times import SECONDS_PER_DAY, SECONDS_PER_HOUR, month_start, seconds_between
from orderlake.operators.quantiles import nearest_rank_percentiles
from orderlake.operators.ranking import top_k_with_ties
from orderlake.plans import sqltext

PURCHASED = "order_purchase_timestamp"
CARRIER = "order_delivered_carrier_date"
DELIVERED = "order_delivered_customer_date"
ESTIMATED = "order_estimated_delivery_date"


def lines_with_orders(items: DataFrame, orders: DataFrame, order_columns: list[str]) -> DataFrame:
    """Order lines joined to the named columns of their published order."""
    return items.join(orders.select("order_id", *order_columns), "order_id", "inner")


def seller_delivery_performance(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Per seller: matched orders, delivered and late orders, late rate and mean delivery days."""
    pairs = items.where(F.col("order_id").isNotNull()).select("seller_id", "order_id").distinct()
    matched = lines_with_orders(pairs, orders, [PURCHASED, DELIVERED, ESTIMATED])
    delivered = F.col(PURCHASED).isNotNull() & F.col(DELIVERED).isNotNull()
    per_seller = matched.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.count_if(delivered).alias("delivered_order_count"),
        F.count_if(delivered & (F.col(DELIVERED) > F.col(ESTIMATED))).alias("late_order_count"),
        F.sum(F.when(delivered, seconds_between(PURCHASED, DELIVERED))).alias("__seconds"),
    )
    return per_seller.select(
        "seller_id",
        "order_count",
        "delivered_order_count",
        "late_order_count",
        rounded_ratio(F.col("late_order_count") * 100, "delivered_order_count").alias("late_rate_pct"),
        rounded_ratio("__seconds", F.col("delivered_order_count") * SECONDS_PER_DAY).alias("avg_delivery_days"),
    )


def seller_month_revenue(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Exact revenue per (seller, purchase month) with a non-NULL price; NULL sellers and months left out."""
    lines = lines_with_orders(items.where(F.col("seller_id").isNotNull()), orders, [PURCHASED])
    return (
        lines.where(F.col(PURCHASED).isNotNull() & F.col("price").isNotNull())
        .groupBy("seller_id", month_start(PURCHASED).alias("purchase_month"))
        .agg(F.sum("price").alias("revenue"))
    )


def top_sellers_per_month(items: DataFrame, orders: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` highest-revenue sellers of each purchase month, ties included."""
    revenue = seller_month_revenue(items, orders)
    top = top_k_with_ties(revenue, "revenue", k, "rank_in_month", groups=["purchase_month"])
    return top.select("purchase_month", "seller_id", "revenue", "rank_in_month")


def seller_monthly_revenue_running(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Per seller and month with sales: month revenue, running revenue and active months so far.

    The window is partitioned by seller and holds one row per active month.
    """
    revenue = seller_month_revenue(items, orders).withColumnRenamed("revenue", "month_revenue")
    upto = Window.partitionBy("seller_id").orderBy("purchase_month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return revenue.select(
        "seller_id",
        "purchase_month",
        "month_revenue",
        F.sum("month_revenue").over(upto).cast("decimal(38,2)").alias("running_revenue"),
        F.count(F.lit(1)).over(upto).cast("long").alias("active_months"),
    )


def seller_repeat_customers(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Per seller: distinct customers, and those with two or more orders holding the seller's lines."""
    pairs = items.where(F.col("seller_id").isNotNull() & F.col("order_id").isNotNull()).select("seller_id", "order_id").distinct()
    matched = lines_with_orders(pairs, orders.where(F.col("customer_id").isNotNull()), ["customer_id"])
    per_customer = matched.groupBy("seller_id", "customer_id").agg(F.count(F.lit(1)).alias("__orders"))
    per_seller = per_customer.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(F.col("__orders") >= 2).alias("repeat_customers"),
    )
    return per_seller.select(
        "seller_id",
        "customers",
        "repeat_customers",
        rounded_ratio(F.col("repeat_customers") * 100, "customers").alias("repeat_pct"),
    )


def shipping_limit_breaches(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Per seller: lines checked against their shipping deadline, breaches, rate and worst delay in hours."""
    lines = lines_with_orders(items, orders, [CARRIER]).where(
        F.col("shipping_limit_date").isNotNull() & F.col(CARRIER).isNotNull()
    )
    breached = F.col(CARRIER) > F.col("shipping_limit_date")
    per_seller = lines.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("checked_lines"),
        F.count_if(breached).alias("breached_lines"),
        F.max(F.when(breached, seconds_between("shipping_limit_date", CARRIER))).alias("__delay"),
    )
    return per_seller.select(
        "seller_id",
        "checked_lines",
        "breached_lines",
        rounded_ratio(F.col("breached_lines") * 100, "checked_lines").alias("breach_rate_pct"),
        rounded_ratio("__delay", F.lit(SECONDS_PER_HOUR)).alias("max_delay_hours"),
    )


def approx_seller_order_counts(items: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Per seller: exact revenue and a sketch estimate of distinct orders.

    The HyperLogLog sketch has a fixed size per seller and merges map-side, so
    a seller with a large share of all lines costs no more memory than any
    other. At lg_config_k 14 the relative standard error is about 0.8%, and
    small counts are exact.
    """
    return items.groupBy("seller_id").agg(
        F.sum("price").alias("total_revenue"),
        F.hll_sketch_estimate(F.hll_sketch_agg("order_id", lg_config_k)).cast("long").alias("approx_order_count"),
    )



def seller_handover_delay_profile(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Per seller: how its hand-overs to the carrier compare with the lines' shipping deadlines.

    A line counts when it has a deadline and its order a carrier hand-over
    time; delay is hand-over minus deadline (negative when early). Reports the
    lines checked, the share handed over on or before the deadline, and the
    exact nearest-rank median and 90th percentile delay in hours. The
    percentiles rank each seller's distinct delays, not its lines.
    """
    lines = lines_with_orders(items, orders, [CARRIER]).where(
        F.col("shipping_limit_date").isNotNull() & F.col(CARRIER).isNotNull()
    )
    delays = lines.select("seller_id", seconds_between("shipping_limit_date", CARRIER).alias("delay"))
    counts = delays.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("checked_lines"), F.count_if(F.col("delay") <= 0).alias("__on_time")
    )
    pct = nearest_rank_percentiles(delays, ["seller_id"], "delay", {"__p50": 50, "__p90": 90}, "__n")
    joined = counts.join(pct, counts["seller_id"].eqNullSafe(pct["seller_id"]), "inner").drop(pct["seller_id"])
    return joined.select(
        "seller_id",
        "checked_lines",
        rounded_ratio(F.col("__on_time") * 100, "checked_lines").alias("on_time_pct"),
        rounded_ratio("__p50", F.lit(SECONDS_PER_HOUR)).alias("median_delay_hours"),
        rounded_ratio("__p90", F.lit(SECONDS_PER_HOUR)).alias("p90_delay_hours"),
    )


def seller_monthly_delivery_performance(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Per seller and purchase month: matched orders, delivered and late orders, late rate and mean days.

    The same measures as :func:`seller_delivery_performance`, split by the
    month of purchase; orders without a purchase time form the NULL month.
    Each order counts once per seller however many lines it has.
    """
    pairs = items.where(F.col("order_id").isNotNull()).select("seller_id", "order_id").distinct()
    matched = lines_with_orders(pairs, orders, [PURCHASED, DELIVERED, ESTIMATED])
    delivered = F.col(PURCHASED).isNotNull() & F.col(DELIVERED).isNotNull()
    per_month = matched.groupBy("seller_id", month_start(PURCHASED).alias("purchase_month")).agg(
        F.count(F.lit(1)).alias("order_count"),
        F.count_if(delivered).alias("delivered_order_count"),
        F.count_if(delivered & (F.col(DELIVERED) > F.col(ESTIMATED))).alias("late_order_count"),
        F.sum(F.when(delivered, seconds_between(PURCHASED, DELIVERED))).alias("__seconds"),
    )
    return per_month.select(
        "seller_id",
        "purchase_month",
        "order_count",
        "delivered_order_count",
        "late_order_count",
        rounded_ratio(F.col("late_order_count") * 100, "delivered_order_count").alias("late_rate_pct"),
        rounded_ratio("__seconds", F.col("delivered_order_count") * SECONDS_PER_DAY).alias("avg_delivery_days"),
    )


# ---------------------------------------------------------------- plain-SQL statements

_S = sqltext
_D = "o.order_purchase_timestamp IS NOT NULL AND o.order_delivered_customer_date IS NOT NULL"

SELLER_DELIVERY_PERFORMANCE_SQL = _S.with_published(f"""
SELECT seller_id, order_count, delivered_order_count, late_order_count,
       {_S.ratio('100 * late_order_count', 'delivered_order_count')} AS late_rate_pct,
       {_S.ratio('secs', 'delivered_order_count * 86400')} AS avg_delivery_days
FROM (
    SELECT p.seller_id, count(*) AS order_count,
           count(*) FILTER (WHERE {_D}) AS delivered_order_count,
           count(*) FILTER (WHERE {_D} AND o.order_delivered_customer_date > o.order_estimated_delivery_date) AS late_order_count,
           sum(CASE WHEN {_D} THEN {_S.secs('o.order_purchase_timestamp', 'o.order_delivered_customer_date')} END) AS secs
    FROM (SELECT DISTINCT seller_id, order_id FROM items WHERE order_id IS NOT NULL) p
    JOIN orders o ON o.order_id = p.order_id
    GROUP BY p.seller_id
)
""")

_SELLER_MONTH = f"""
seller_month AS (
    SELECT i.seller_id, {_S.month('o.order_purchase_timestamp')} AS purchase_month, sum(i.price) AS revenue
    FROM items i JOIN orders o ON o.order_id = i.order_id
    WHERE i.seller_id IS NOT NULL AND o.order_purchase_timestamp IS NOT NULL AND i.price IS NOT NULL
    GROUP BY 1, 2
)"""

TOP_SELLERS_PER_MONTH_SQL = _S.with_published(f"""
, {_SELLER_MONTH}
SELECT purchase_month, seller_id, CAST(revenue AS DECIMAL(28,2)) AS revenue, rank_in_month FROM (
    SELECT *, CAST(rank() OVER (PARTITION BY purchase_month ORDER BY revenue DESC) AS INTEGER) AS rank_in_month FROM seller_month
) WHERE rank_in_month <= 10
""")

SELLER_MONTHLY_REVENUE_RUNNING_SQL = _S.with_published(f"""
, {_SELLER_MONTH}
SELECT seller_id, purchase_month, CAST(revenue AS DECIMAL(28,2)) AS month_revenue,
       CAST(sum(revenue) OVER (PARTITION BY seller_id ORDER BY purchase_month) AS DECIMAL(38,2)) AS running_revenue,
       count(*) OVER (PARTITION BY seller_id ORDER BY purchase_month) AS active_months
FROM seller_month
""")

SELLER_REPEAT_CUSTOMERS_SQL = _S.with_published(f"""
SELECT seller_id, count(*) AS customers, count(*) FILTER (WHERE n >= 2) AS repeat_customers,
       {_S.ratio('100 * count(*) FILTER (WHERE n >= 2)', 'count(*)')} AS repeat_pct
FROM (
    SELECT p.seller_id, o.customer_id, count(*) AS n
    FROM (SELECT DISTINCT seller_id, order_id FROM items WHERE seller_id IS NOT NULL AND order_id IS NOT NULL) p
    JOIN orders o ON o.order_id = p.order_id
    WHERE o.customer_id IS NOT NULL
    GROUP BY 1, 2
) GROUP BY seller_id
""")

SHIPPING_LIMIT_BREACHES_SQL = _S.with_published(f"""
SELECT seller_id, count(*) AS checked_lines, count(*) FILTER (WHERE b) AS breached_lines,
       {_S.ratio('100 * count(*) FILTER (WHERE b)', 'count(*)')} AS breach_rate_pct,
       {_S.ratio('max(CASE WHEN b THEN d END)', '3600')} AS max_delay_hours
FROM (
    SELECT i.seller_id, o.order_delivered_carrier_date > i.shipping_limit_date AS b,
           {_S.secs('i.shipping_limit_date', 'o.order_delivered_carrier_date')} AS d
    FROM items i JOIN orders o ON o.order_id = i.order_id
    WHERE i.shipping_limit_date IS NOT NULL AND o.order_delivered_carrier_date IS NOT NULL
) GROUP BY seller_id
""")


SELLER_HANDOVER_DELAY_PROFILE_SQL = _S.with_published(f"""
, d AS (
    SELECT i.seller_id, {_S.secs('i.shipping_limit_date', 'o.order_delivered_carrier_date')} AS delay
    FROM items i JOIN orders o ON o.order_id = i.order_id
    WHERE i.shipping_limit_date IS NOT NULL AND o.order_delivered_carrier_date IS NOT NULL
), r AS (
    SELECT seller_id, delay, row_number() OVER (PARTITION BY seller_id ORDER BY delay) AS rn,
           count(*) OVER (PARTITION BY seller_id) AS n
    FROM d
)
SELECT seller_id, any_value(n) AS checked_lines,
       {_S.ratio('100 * count(*) FILTER (WHERE delay <= 0)', 'any_value(n)')} AS on_time_pct,
       {_S.ratio('min(CASE WHEN rn = (50 * n + 99) // 100 THEN delay END)', '3600')} AS median_delay_hours,
       {_S.ratio('min(CASE WHEN rn = (90 * n + 99) // 100 THEN delay END)', '3600')} AS p90_delay_hours
FROM r GROUP BY seller_id
""")

SELLER_MONTHLY_DELIVERY_PERFORMANCE_SQL = _S.with_published(f"""
SELECT seller_id, purchase_month, order_count, delivered_order_count, late_order_count,
       {_S.ratio('100 * late_order_count', 'delivered_order_count')} AS late_rate_pct,
       {_S.ratio('secs', 'delivered_order_count * 86400')} AS avg_delivery_days
FROM (
    SELECT p.seller_id, {_S.month('o.order_purchase_timestamp')} AS purchase_month, count(*) AS order_count,
           count(*) FILTER (WHERE {_D}) AS delivered_order_count,
           count(*) FILTER (WHERE {_D} AND o.order_delivered_customer_date > o.order_estimated_delivery_date) AS late_order_count,
           sum(CASE WHEN {_D} THEN {_S.secs('o.order_purchase_timestamp', 'o.order_delivered_customer_date')} END) AS secs
    FROM (SELECT DISTINCT seller_id, order_id FROM items WHERE order_id IS NOT NULL) p
    JOIN orders o ON o.order_id = p.order_id
    GROUP BY 1, 2
)
""")

"""Order-level views and analytics over the published orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.numbers import money_cents, rounded_ratio
from orderlake.functions.times import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    days_between,
    iso_weekday,
    late_flag,
    month_start,
    ntz_literal,
    seconds_between,
)
from orderlake.operators.calendar import full_calendar, trailing_sum
from orderlake.operators.quantiles import approximate_percentiles, nearest_rank_percentiles
from orderlake.operators.sampling import keyed_sample
from orderlake.plans import sqltext
from orderlake.schemas import CLOSED_WITHOUT_DELIVERY, ORDER_TIME_COLUMNS, STAGED_ORDER_COLUMNS

PURCHASED = "order_purchase_timestamp"
APPROVED = "order_approved_at"
CARRIER = "order_delivered_carrier_date"
DELIVERED = "order_delivered_customer_date"
ESTIMATED = "order_estimated_delivery_date"


def delivered_orders(orders: DataFrame) -> DataFrame:
    """Orders that have a customer-delivery time, whatever their status."""
    return orders.where(F.col(DELIVERED).isNotNull()).select(*STAGED_ORDER_COLUMNS)


def order_delivery_durations(orders: DataFrame) -> DataFrame:
    """Per order: purchase month, actual and promised days (fractional, signed) and a late flag."""
    return orders.select(
        "order_id",
        month_start(PURCHASED).alias("purchase_month"),
        days_between(PURCHASED, DELIVERED).alias("actual_delivery_days"),
        days_between(PURCHASED, ESTIMATED).alias("estimated_delivery_days"),
        late_flag(DELIVERED, ESTIMATED).alias("is_late"),
    )


DELIVERED_ORDERS_SQL = sqltext.with_published(
    f"SELECT {', '.join(STAGED_ORDER_COLUMNS)} FROM orders WHERE order_delivered_customer_date IS NOT NULL"
)

ORDER_DELIVERY_DURATIONS_SQL = sqltext.with_published(f"""
SELECT order_id, {sqltext.month('order_purchase_timestamp')} AS purchase_month,
       CAST({sqltext.secs('order_purchase_timestamp', 'order_delivered_customer_date')} AS DOUBLE) / 86400 AS actual_delivery_days,
       CAST({sqltext.secs('order_purchase_timestamp', 'order_estimated_delivery_date')} AS DOUBLE) / 86400 AS estimated_delivery_days,
       CASE WHEN order_delivered_customer_date > order_estimated_delivery_date THEN 1 ELSE 0 END AS is_late
FROM orders
""")


# ---------------------------------------------------------------- orders with their lines


def _order_sums(items: DataFrame, orders: DataFrame, order_column: str) -> DataFrame:
    """Lines, price and freight of each order that has both, with a column of the order.

    Lines are summed per order before the join, so an order with very many
    lines is one row in it and distinct orders need no counting afterwards.
    """
    sums = items.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("price").alias("price"), F.sum("freight_value").alias("freight_value")
    )
    return sums.join(orders.select("order_id", order_column), "order_id")


def monthly_revenue(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Per purchase month of the order: lines, distinct orders, revenue, freight and average order value."""
    months = _order_sums(items, orders, PURCHASED).groupBy(month_start(PURCHASED).alias("purchase_month")).agg(
        F.sum("lines").alias("item_count"),
        F.count(F.lit(1)).alias("order_count"),
        F.sum("price").cast("decimal(28,2)").alias("revenue"),
        F.sum("freight_value").cast("decimal(28,2)").alias("freight"),
    )
    return months.withColumn(
        "avg_order_value", rounded_ratio(money_cents("revenue"), F.col("order_count") * 100)
    )


def order_value_summary(orders: DataFrame, items: DataFrame) -> DataFrame:
    """One row per published order with its line count, distinct sellers and products, and totals.

    Lines are aggregated per order before the join, so the join pairs one
    summary row with one order.
    """
    per_order = items.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("item_count"),
        F.count_distinct("seller_id").alias("seller_count"),
        F.count_distinct("product_id").alias("product_count"),
        F.sum("price").alias("total_price"),
        F.sum("freight_value").alias("total_freight"),
    )
    joined = orders.select("order_id", "order_status").join(per_order, "order_id", "left")
    return joined.select(
        "order_id",
        "order_status",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("item_count", "seller_count", "product_count")],
        "total_price",
        "total_freight",
    )


def orders_without_items(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Published orders with a non-NULL id that no order line refers to."""
    keys = items.select("order_id").where(F.col("order_id").isNotNull())
    return (
        orders.where(F.col("order_id").isNotNull())
        .join(keys, "order_id", "left_anti")
        .select("order_id", "order_status", PURCHASED)
    )


def revenue_by_order_status(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Per order status (as stored): matched lines, distinct orders and item revenue."""
    return _order_sums(items, orders, "order_status").groupBy("order_status").agg(
        F.sum("lines").alias("line_count"),
        F.count(F.lit(1)).alias("order_count"),
        F.sum("price").cast("decimal(28,2)").alias("revenue"),
    )


# ---------------------------------------------------------------- time profiles


def daily_orders_rolling(orders: DataFrame, window_days: int = 7) -> DataFrame:
    """Orders per purchase date on a gap-free calendar, with a trailing seven-day total and mean."""
    days = orders.where(F.col(PURCHASED).isNotNull()).select(F.col(PURCHASED).cast("date").alias("purchase_date"))
    counts = days.groupBy("purchase_date").agg(F.count(F.lit(1)).alias("order_count"))
    calendar = full_calendar(counts, "purchase_date")
    rolling = trailing_sum(counts, "purchase_date", "order_count", window_days, "rolling_7d_orders")
    filled = calendar.join(counts, "purchase_date", "left").join(rolling, "purchase_date", "left")
    return filled.select(
        "purchase_date",
        F.coalesce("order_count", F.lit(0)).cast("long").alias("order_count"),
        F.coalesce("rolling_7d_orders", F.lit(0)).cast("long").alias("rolling_7d_orders"),
        rounded_ratio(F.coalesce("rolling_7d_orders", F.lit(0)), F.lit(window_days)).alias("rolling_7d_avg"),
    )


def delivery_days_histogram(orders: DataFrame) -> DataFrame:
    """Delivered orders by whole days from purchase to delivery, with late counts and cumulative share.

    The cumulative window runs over one row per day bucket, a list bounded by
    the span of delivery times, not by the number of orders.
    """
    delivered = orders.where(F.col(PURCHASED).isNotNull() & F.col(DELIVERED).isNotNull())
    bucket = F.floor(seconds_between(PURCHASED, DELIVERED) / F.lit(SECONDS_PER_DAY)).cast("int")
    buckets = delivered.groupBy(bucket.alias("day_bucket")).agg(
        F.count(F.lit(1)).alias("order_count"),
        F.count_if(F.col(DELIVERED) > F.col(ESTIMATED)).alias("late_count"),
    )
    upto = Window.orderBy("day_bucket").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = Window.partitionBy()
    return buckets.select(
        "day_bucket",
        "order_count",
        "late_count",
        rounded_ratio(F.sum("order_count").over(upto) * 100, F.sum("order_count").over(total)).alias("cumulative_pct"),
    )


def late_deliveries_by_weekday(orders: DataFrame) -> DataFrame:
    """Late delivery rate by ISO weekday of purchase (1 Monday to 7 Sunday)."""
    delivered = orders.where(F.col(PURCHASED).isNotNull() & F.col(DELIVERED).isNotNull())
    days = delivered.groupBy(iso_weekday(PURCHASED).cast("int").alias("purchase_weekday")).agg(
        F.count(F.lit(1)).alias("delivered_orders"),
        F.count_if(F.col(DELIVERED) > F.col(ESTIMATED)).alias("late_orders"),
    )
    return days.withColumn("late_rate_pct", rounded_ratio(F.col("late_orders") * 100, "delivered_orders"))


def fulfillment_stage_times(orders: DataFrame) -> DataFrame:
    """Per purchase month: mean hours to approval, days to carrier hand-over and days in last-mile transit."""
    stages = [
        ("avg_approval_hours", PURCHASED, APPROVED, SECONDS_PER_HOUR),
        ("avg_handover_days", APPROVED, CARRIER, SECONDS_PER_DAY),
        ("avg_last_mile_days", CARRIER, DELIVERED, SECONDS_PER_DAY),
    ]
    aggs = []
    for name, start, end, _ in stages:
        both = F.col(start).isNotNull() & F.col(end).isNotNull()
        aggs += [
            F.sum(F.when(both, seconds_between(start, end))).alias(f"__s_{name}"),
            F.count_if(both).alias(f"__n_{name}"),
        ]
    months = orders.groupBy(month_start(PURCHASED).alias("purchase_month")).agg(*aggs)
    return months.select(
        "purchase_month",
        *[rounded_ratio(f"__s_{name}", F.col(f"__n_{name}") * unit).alias(name) for name, _, _, unit in stages],
    )


# Age buckets of open orders, in whole days since purchase: (label, lowest age, highest age).
AGE_BUCKETS = (("0-2", 0, 2), ("3-7", 3, 7), ("8-14", 8, 14), ("15-30", 15, 30), ("31+", 31, None))


def open_order_backlog(orders: DataFrame, as_of=None) -> DataFrame:
    """Orders still open at ``as_of``, by status and age bucket, with those past their promise.

    ``as_of`` defaults to the greatest ``exported_at`` of the orders, a single
    value taken with one aggregation.
    """
    if as_of is None:
        as_of = orders.agg(F.max("exported_at")).first()[0]
    cutoff = ntz_literal(as_of) if as_of is not None else F.lit(None).cast("timestamp_ntz")
    open_ = orders.where(
        F.col(PURCHASED).isNotNull()
        & (F.col(PURCHASED) <= cutoff)
        & ~F.coalesce(F.col("order_status").isin(*CLOSED_WITHOUT_DELIVERY), F.lit(False))
        & (F.col(DELIVERED).isNull() | (F.col(DELIVERED) > cutoff))
    )
    age = F.floor(seconds_between(F.col(PURCHASED), cutoff) / F.lit(SECONDS_PER_DAY))
    bucket = None
    for label, lo, hi in AGE_BUCKETS:
        cond = (age >= lo) if hi is None else (age >= lo) & (age <= hi)
        bucket = F.when(cond, F.lit(label)) if bucket is None else bucket.when(cond, F.lit(label))
    return open_.groupBy("order_status", bucket.alias("age_bucket")).agg(
        F.count(F.lit(1)).alias("open_orders"),
        F.count_if(F.col(ESTIMATED) < cutoff).alias("overdue_orders"),
    )


# ---------------------------------------------------------------- distributions and sketches


def delivery_seconds(orders: DataFrame) -> DataFrame:
    """Delivered orders (both times present) with purchase month and signed delivery seconds."""
    return orders.where(F.col(PURCHASED).isNotNull() & F.col(DELIVERED).isNotNull()).select(
        month_start(PURCHASED).alias("purchase_month"),
        seconds_between(PURCHASED, DELIVERED).alias("seconds"),
    )


def delivery_days_percentiles(orders: DataFrame) -> DataFrame:
    """Per purchase month: delivered orders and exact nearest-rank median and 90th percentile of days."""
    exact = nearest_rank_percentiles(
        delivery_seconds(orders), ["purchase_month"], "seconds", {"median_s": 50, "p90_s": 90}, "delivered_orders"
    )
    return exact.select(
        "purchase_month",
        "delivered_orders",
        (F.col("median_s").cast("double") / F.lit(SECONDS_PER_DAY)).alias("median_days"),
        (F.col("p90_s").cast("double") / F.lit(SECONDS_PER_DAY)).alias("p90_days"),
    )


def approx_delivery_days_quantiles(orders: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Per purchase month: exact delivered count and sketched median and 90th percentile of days.

    The rank error is about n / ``accuracy`` (0.1% by default).
    """
    approx = approximate_percentiles(
        delivery_seconds(orders), ["purchase_month"], "seconds", {"median_s": 0.5, "p90_s": 0.9}, accuracy, "delivered_orders"
    )
    return approx.select(
        "purchase_month",
        "delivered_orders",
        (F.col("median_s").cast("double") / F.lit(SECONDS_PER_DAY)).alias("median_days"),
        (F.col("p90_s").cast("double") / F.lit(SECONDS_PER_DAY)).alias("p90_days"),
    )


def approx_distinct_customers_by_month(orders: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Per purchase month: exact orders and a HyperLogLog estimate of distinct customers."""
    return orders.groupBy(month_start(PURCHASED).alias("purchase_month")).agg(
        F.count(F.lit(1)).alias("order_count"),
        F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", lg_config_k)).cast("long").alias("approx_customers"),
    )


def stratified_order_sample(orders: DataFrame, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """Orders kept with probability ``fraction`` by their id and ``seed``, with their purchase month.

    The decision ignores the month, so every month is sampled at the same rate.
    """
    kept = keyed_sample(orders, "order_id", fraction, seed)
    return kept.select(
        "order_id",
        month_start(PURCHASED).alias("purchase_month"),
        "customer_id",
        "order_status",
        *ORDER_TIME_COLUMNS,
    )


# ---------------------------------------------------------------- plain-SQL statements

_S = sqltext
_DELIVERED = "order_purchase_timestamp IS NOT NULL AND order_delivered_customer_date IS NOT NULL"

MONTHLY_REVENUE_SQL = _S.with_published(f"""
SELECT purchase_month, item_count, order_count, CAST(revenue AS DECIMAL(28,2)) AS revenue,
       CAST(freight AS DECIMAL(28,2)) AS freight,
       {_S.ratio('CAST(revenue * 100 AS HUGEINT)', 'order_count * 100')} AS avg_order_value
FROM (
    SELECT {_S.month('o.order_purchase_timestamp')} AS purchase_month, count(*) AS item_count,
           count(DISTINCT i.order_id) AS order_count, sum(i.price) AS revenue, sum(i.freight_value) AS freight
    FROM items i JOIN orders o ON o.order_id = i.order_id GROUP BY 1
)
""")

ORDER_VALUE_SUMMARY_SQL = _S.with_published("""
SELECT o.order_id, o.order_status, coalesce(s.item_count, 0) AS item_count,
       coalesce(s.seller_count, 0) AS seller_count, coalesce(s.product_count, 0) AS product_count,
       CAST(s.total_price AS DECIMAL(28,2)) AS total_price, CAST(s.total_freight AS DECIMAL(28,2)) AS total_freight
FROM orders o LEFT JOIN (
    SELECT order_id, count(*) AS item_count, count(DISTINCT seller_id) AS seller_count,
           count(DISTINCT product_id) AS product_count, sum(price) AS total_price, sum(freight_value) AS total_freight
    FROM items WHERE order_id IS NOT NULL GROUP BY order_id
) s ON s.order_id = o.order_id
""")

ORDERS_WITHOUT_ITEMS_SQL = _S.with_published("""
SELECT order_id, order_status, order_purchase_timestamp FROM orders o
WHERE order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM items i WHERE i.order_id = o.order_id)
""")

REVENUE_BY_ORDER_STATUS_SQL = _S.with_published("""
SELECT o.order_status, count(*) AS line_count, count(DISTINCT i.order_id) AS order_count,
       CAST(sum(i.price) AS DECIMAL(28,2)) AS revenue
FROM items i JOIN orders o ON o.order_id = i.order_id GROUP BY o.order_status
""")

DAILY_ORDERS_ROLLING_SQL = _S.with_published(f"""
, days AS (SELECT CAST(order_purchase_timestamp AS DATE) AS d, count(*) AS n FROM orders
           WHERE order_purchase_timestamp IS NOT NULL GROUP BY 1),
cal AS (SELECT CAST(unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS DATE) AS d FROM days)
SELECT cal.d AS purchase_date, coalesce(days.n, 0) AS order_count,
       CAST(coalesce((SELECT sum(n) FROM days d2 WHERE d2.d BETWEEN cal.d - 6 AND cal.d), 0) AS BIGINT) AS rolling_7d_orders,
       {_S.ratio('coalesce((SELECT sum(n) FROM days d2 WHERE d2.d BETWEEN cal.d - 6 AND cal.d), 0)', '7')} AS rolling_7d_avg
FROM cal LEFT JOIN days ON days.d = cal.d
""")

DELIVERY_DAYS_HISTOGRAM_SQL = _S.with_published(f"""
SELECT day_bucket, order_count, late_count,
       {_S.ratio('100 * sum(order_count) OVER (ORDER BY day_bucket)', 'sum(order_count) OVER ()')} AS cumulative_pct
FROM (
    SELECT CAST(floor({_S.secs('order_purchase_timestamp', 'order_delivered_customer_date')} / 86400) AS INTEGER) AS day_bucket,
           count(*) AS order_count,
           count(*) FILTER (WHERE order_delivered_customer_date > order_estimated_delivery_date) AS late_count
    FROM orders WHERE {_DELIVERED} GROUP BY 1
)
""")

LATE_DELIVERIES_BY_WEEKDAY_SQL = _S.with_published(f"""
SELECT CAST(isodow(order_purchase_timestamp) AS INTEGER) AS purchase_weekday, count(*) AS delivered_orders,
       count(*) FILTER (WHERE order_delivered_customer_date > order_estimated_delivery_date) AS late_orders,
       {_S.ratio('100 * count(*) FILTER (WHERE order_delivered_customer_date > order_estimated_delivery_date)', 'count(*)')} AS late_rate_pct
FROM orders WHERE {_DELIVERED} GROUP BY 1
""")


def _stage_sql(start: str, end: str, unit: int) -> str:
    both = f"{start} IS NOT NULL AND {end} IS NOT NULL"
    return _S.ratio(f"sum(CASE WHEN {both} THEN {_S.secs(start, end)} END)", f"count(*) FILTER (WHERE {both}) * {unit}")


FULFILLMENT_STAGE_TIMES_SQL = _S.with_published(f"""
SELECT {_S.month('order_purchase_timestamp')} AS purchase_month,
       {_stage_sql('order_purchase_timestamp', 'order_approved_at', 3600)} AS avg_approval_hours,
       {_stage_sql('order_approved_at', 'order_delivered_carrier_date', 86400)} AS avg_handover_days,
       {_stage_sql('order_delivered_carrier_date', 'order_delivered_customer_date', 86400)} AS avg_last_mile_days
FROM orders GROUP BY 1
""")

OPEN_ORDER_BACKLOG_SQL = _S.with_published("""
, cutoff AS (SELECT max(exported_at) AS t FROM published_orders),
open_orders AS (
    SELECT o.*, floor(date_diff('second', o.order_purchase_timestamp, c.t) / 86400) AS age, c.t
    FROM orders o, cutoff c
    WHERE o.order_purchase_timestamp IS NOT NULL AND o.order_purchase_timestamp <= c.t
      AND coalesce(o.order_status NOT IN ('canceled', 'unavailable'), true)
      AND (o.order_delivered_customer_date IS NULL OR o.order_delivered_customer_date > c.t)
)
SELECT order_status,
       CASE WHEN age <= 2 THEN '0-2' WHEN age <= 7 THEN '3-7' WHEN age <= 14 THEN '8-14'
            WHEN age <= 30 THEN '15-30' ELSE '31+' END AS age_bucket,
       count(*) AS open_orders, count(*) FILTER (WHERE order_estimated_delivery_date < t) AS overdue_orders
FROM open_orders GROUP BY 1, 2
""")

DELIVERY_DAYS_PERCENTILES_SQL = _S.with_published(f"""
SELECT purchase_month, any_value(n) AS delivered_orders,
       min(CASE WHEN rn = (50 * n + 99) // 100 THEN s END) / 86400 AS median_days,
       min(CASE WHEN rn = (90 * n + 99) // 100 THEN s END) / 86400 AS p90_days
FROM (
    SELECT purchase_month, CAST(s AS DOUBLE) AS s,
           row_number() OVER (PARTITION BY purchase_month ORDER BY s) AS rn,
           count(*) OVER (PARTITION BY purchase_month) AS n
    FROM (SELECT {_S.month('order_purchase_timestamp')} AS purchase_month,
                 {_S.secs('order_purchase_timestamp', 'order_delivered_customer_date')} AS s
          FROM orders WHERE {_DELIVERED})
) GROUP BY purchase_month
""")

"""Customer analytics: order history and monthly cohort retention."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.numbers import rounded_ratio
from orderlake.functions.times import month_start
from orderlake.plans import sqltext

PURCHASED = "order_purchase_timestamp"
DELIVERED = "order_delivered_customer_date"


def customer_order_history(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Per customer: orders, first and last purchase, deliveries, cancellations and total spent.

    Line prices are summed per order first, so the join to orders carries one
    row per order and the customer aggregation sees each order once.
    """
    spent = items.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(F.sum("price").alias("__spent"))
    per_order = orders.where(F.col("customer_id").isNotNull()).join(spent, "order_id", "left")
    return per_order.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.min(PURCHASED).alias("first_purchase"),
        F.max(PURCHASED).alias("last_purchase"),
        F.count_if(F.col(DELIVERED).isNotNull()).alias("delivered_count"),
        F.count_if(F.col("order_status") == F.lit("canceled")).alias("canceled_count"),
        F.sum("__spent").cast("decimal(28,2)").alias("total_spent"),
    )


def _month_index(c):
    return F.year(c) * 12 + F.month(c)


def customer_cohort_retention(orders: DataFrame) -> DataFrame:
    """Per first-purchase month and month offset: cohort size, active customers and retention.

    Customer activity is reduced to distinct (customer, month) pairs first; the
    cohort is the smallest month per customer, taken by a window partitioned by
    customer, which holds one row per active month.
    """
    active = (
        orders.where(F.col("customer_id").isNotNull() & F.col(PURCHASED).isNotNull())
        .select("customer_id", month_start(PURCHASED).alias("month"))
        .distinct()
    )
    with_cohort = active.withColumn("cohort_month", F.min("month").over(Window.partitionBy("customer_id")))
    counts = with_cohort.groupBy(
        "cohort_month",
        (_month_index(F.col("month")) - _month_index(F.col("cohort_month"))).cast("int").alias("month_offset"),
    ).agg(F.count(F.lit(1)).alias("active_customers"))
    size = F.max(F.when(F.col("month_offset") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort_month"))
    return counts.select(
        "cohort_month",
        "month_offset",
        size.alias("cohort_size"),
        "active_customers",
    ).select(
        "cohort_month",
        "month_offset",
        "cohort_size",
        "active_customers",
        rounded_ratio(F.col("active_customers") * 100, "cohort_size").alias("retention_pct"),
    )


CUSTOMER_ORDER_HISTORY_SQL = sqltext.with_published("""
SELECT o.customer_id, count(*) AS order_count,
       min(o.order_purchase_timestamp) AS first_purchase, max(o.order_purchase_timestamp) AS last_purchase,
       count(*) FILTER (WHERE o.order_delivered_customer_date IS NOT NULL) AS delivered_count,
       count(*) FILTER (WHERE o.order_status = 'canceled') AS canceled_count,
       CAST(sum(s.spent) AS DECIMAL(28,2)) AS total_spent
FROM orders o
LEFT JOIN (SELECT order_id, sum(price) AS spent FROM items WHERE order_id IS NOT NULL GROUP BY order_id) s ON s.order_id = o.order_id
WHERE o.customer_id IS NOT NULL
GROUP BY o.customer_id
""")

CUSTOMER_COHORT_RETENTION_SQL = sqltext.with_published(f"""
, active AS (
    SELECT DISTINCT customer_id, {sqltext.month('order_purchase_timestamp')} AS month
    FROM orders WHERE customer_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL
), cohorts AS (SELECT customer_id, min(month) AS cohort_month FROM active GROUP BY customer_id),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM cohorts GROUP BY cohort_month)
SELECT c.cohort_month,
       CAST((year(a.month) * 12 + month(a.month)) - (year(c.cohort_month) * 12 + month(c.cohort_month)) AS INTEGER) AS month_offset,
       any_value(s.cohort_size) AS cohort_size, count(*) AS active_customers,
       {sqltext.ratio('100 * count(*)', 'any_value(s.cohort_size)')} AS retention_pct
FROM active a JOIN cohorts c USING (customer_id) JOIN sizes s ON s.cohort_month = c.cohort_month
GROUP BY 1, 2
""")

"""The monthly delivery figures as they stood at the end of every month in which orders were exported."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.times import month_start
from orderlake.operators.dedup import keep_first_per_key
from orderlake.plans import sqltext
from orderlake.plans.ingest import ORDER_SURVIVOR, type_orders
from orderlake.plans.marts import delivery_rates, delivery_sums


def delivery_report_history(raw_orders: DataFrame) -> DataFrame:
    """Delivery performance per report month and purchase month, each order as its latest export by then showed it.

    The last export of each order and month is a version that holds until the
    order's next one. Its measures are added in its own month and taken away in
    the next version's, so every export is read once, whatever the number of
    snapshots, and these are running sums over a few rows per purchase month.
    """
    typed = type_orders(raw_orders).withColumn("report_month", month_start("exported_at"))
    versions = keep_first_per_key(typed, ("order_id", "report_month"), ORDER_SURVIVOR)
    until = F.lead("report_month").over(Window.partitionBy("order_id").orderBy("report_month"))
    measures = {name: F.coalesce(value, F.lit(0)).cast("long") for name, value in delivery_sums().items()}
    held = versions.select(month_start("order_purchase_timestamp").alias("purchase_month"), "report_month", until.alias("until"), *[value.alias(name) for name, value in measures.items()])
    sides = F.explode(F.array(F.struct(F.col("report_month").alias("at"), F.lit(1).alias("sign")), F.struct(F.col("until").alias("at"), F.lit(-1).alias("sign"))))
    steps = held.select("purchase_month", sides.alias("s"), *measures).where("s.at IS NOT NULL")
    changes = steps.groupBy("purchase_month", F.col("s.at").alias("at")).agg(*[F.sum(F.col("s.sign") * F.col(name)).alias(name) for name in measures]).checkpoint()

    # An export adds to its own month's changes, so these have every month with one; there is one per calendar month at most.
    months = F.array(*[F.lit(r["at"]) for r in changes.select("at").distinct().collect()]).cast("array<date>")
    later = F.explode(F.filter(months, lambda month: month >= F.col("at"))).alias("report_month")
    snapshots = changes.select("purchase_month", later, *measures).groupBy("report_month", "purchase_month").agg(*[F.sum(name).alias(name) for name in measures])
    return snapshots.where("order_count > 0").select("report_month", "purchase_month", *delivery_rates())


# Plain-SQL statement of the history, over a view of the raw order export: every snapshot deduplicated on its own.
_T = sqltext
_DELIVERED = "order_purchase_timestamp IS NOT NULL AND order_delivered_customer_date IS NOT NULL"
DELIVERY_REPORT_HISTORY_SQL = f"""
WITH typed AS (
    SELECT order_id, customer_id, order_status, {', '.join(f'{_T.ts(c)} AS {c}' for c in _T.ORDER_TIMES)}, exported_at FROM purchase_orders
),
reports AS (SELECT DISTINCT {_T.month('exported_at')} AS report_month FROM typed),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY report_month, order_id
        ORDER BY exported_at DESC, customer_id NULLS LAST, order_status NULLS LAST, {', '.join(c + ' NULLS LAST' for c in _T.ORDER_TIMES)}) AS place
    FROM reports JOIN typed ON exported_at < report_month + INTERVAL 1 MONTH
),
months AS (
    SELECT report_month, {_T.month('order_purchase_timestamp')} AS purchase_month, count(*) AS order_count,
           count(*) FILTER (WHERE {_DELIVERED}) AS delivered,
           sum({_T.secs('order_purchase_timestamp', 'order_delivered_customer_date')}) FILTER (WHERE {_DELIVERED}) AS actual,
           sum({_T.secs('order_purchase_timestamp', 'order_estimated_delivery_date')}) FILTER (WHERE {_DELIVERED}) AS estimated,
           count(order_estimated_delivery_date) FILTER (WHERE {_DELIVERED}) AS promised,
           count(*) FILTER (WHERE {_DELIVERED} AND order_delivered_customer_date > order_estimated_delivery_date) AS late
    FROM ranked WHERE place = 1 GROUP BY ALL
)
SELECT report_month, purchase_month, order_count, CASE WHEN delivered > 0 THEN delivered END AS delivered_order_count,
       {_T.ratio('actual', 'delivered * 86400')} AS actual_days, {_T.ratio('estimated', 'promised * 86400')} AS estimated_days, {_T.ratio('100 * late', 'delivered')} AS late_pct
FROM months
"""

"""How orders move through their life: time to delivery, orders open at once, and stages met on time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.numbers import rounded_ratio
from orderlake.functions.times import SECONDS_PER_DAY, is_late, month_start, ntz_literal, seconds_between
from orderlake.plans import sqltext
from orderlake.schemas import CLOSED_WITHOUT_DELIVERY

PURCHASED = "order_purchase_timestamp"
APPROVED = "order_approved_at"
CARRIER = "order_delivered_carrier_date"
DELIVERED = "order_delivered_customer_date"
ESTIMATED = "order_estimated_delivery_date"


def _cutoff(orders: DataFrame, as_of) -> Column:
    """``as_of``, by default the greatest ``exported_at``, as a literal; NULL for a table without rows."""
    if as_of is None:
        as_of = orders.agg(F.max("exported_at")).first()[0]
    return ntz_literal(as_of) if as_of is not None else F.lit(None).cast("timestamp_ntz")


def _closed_without_delivery() -> Column:
    return F.coalesce(F.col("order_status").isin(*CLOSED_WITHOUT_DELIVERY), F.lit(False))


def delivery_time_survival(orders: DataFrame, as_of=None) -> DataFrame:
    """Per purchase month and age in days: the estimated share of orders still undelivered at that age.

    Orders that are still open at ``as_of`` count as undelivered up to their
    present age (the Kaplan-Meier estimate), so recent months, where only fast
    deliveries are known yet, don't look faster than they are. Orders are counted
    per month, age and outcome first; what follows runs over these few counts.
    """
    cutoff = _cutoff(orders, as_of)
    delivered = F.coalesce(F.col(DELIVERED) <= cutoff, F.lit(False))
    known = orders.where((F.col(PURCHASED) <= cutoff) & (delivered | ~_closed_without_delivery()))
    known = known.where(F.coalesce(F.col(DELIVERED) >= F.col(PURCHASED), F.lit(True)))
    until = F.when(delivered, F.col(DELIVERED)).otherwise(cutoff)
    age = F.floor(seconds_between(F.col(PURCHASED), until) / SECONDS_PER_DAY).cast("int")
    ages = known.groupBy(month_start(PURCHASED).alias("purchase_month"), age.alias("elapsed_days")).agg(
        F.count(F.lit(1)).alias("orders"), F.count_if(delivered).alias("delivered")
    )
    month = Window.partitionBy("purchase_month")
    older = month.orderBy(F.desc("elapsed_days")).rowsBetween(Window.unboundedPreceding, 0)
    at_risk = ages.withColumn("at_risk", F.sum("orders").over(older)).where("delivered > 0")
    so_far = month.orderBy("elapsed_days").rowsBetween(Window.unboundedPreceding, 0)
    share = F.product(1 - F.col("delivered") / F.col("at_risk")).over(so_far)
    return at_risk.select("purchase_month", "elapsed_days", "at_risk", "delivered", share.alias("undelivered_share"))


def peak_open_orders(orders: DataFrame, as_of=None) -> DataFrame:
    """Per calendar month: the most orders open at one moment, and the first such moment.

    Purchases and deliveries are summed per second, and months start from the sum
    of all earlier ones. A task so sees one month's seconds at most, however many
    orders there are.
    """
    cutoff = _cutoff(orders, as_of)
    known = orders.where((F.col(PURCHASED) <= cutoff) & ~_closed_without_delivery())
    ends = F.when(F.col(DELIVERED) <= cutoff, F.col(DELIVERED))
    opened = known.where(ends.isNull() | (ends > F.col(PURCHASED)))
    step = lambda at, change: F.struct(at.alias("at"), F.lit(change).cast("long").alias("change"))
    steps = opened.select(F.explode(F.array(step(F.col(PURCHASED), 1), step(ends, -1))).alias("s")).select("s.*").where("at IS NOT NULL")
    first = known.agg(F.min(month_start(PURCHASED)).alias("first")).where("first IS NOT NULL")
    months = first.select(F.explode(F.sequence("first", month_start(cutoff), F.expr("interval 1 month"))).alias("month"))
    months = months.select(F.col("month").cast("timestamp_ntz").alias("at"), F.lit(0).cast("long").alias("change"))
    changes = steps.union(months).groupBy("at").agg(F.sum("change").alias("change")).withColumn("month", month_start("at")).checkpoint()

    earlier = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    monthly = changes.groupBy("month").agg(F.sum("change").alias("net"))
    carried = monthly.select("month", F.coalesce(F.sum("net").over(earlier), F.lit(0)).alias("carried"))
    so_far = Window.partitionBy("month").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    running = changes.withColumn("own", F.sum("change").over(so_far)).groupBy("month").agg(
        F.max("own").alias("most"), F.min_by("at", F.struct(-F.col("own"), "at")).alias("peak_at")
    )
    return running.join(carried, "month").select("month", (F.col("most") + F.col("carried")).alias("peak_open_orders"), "peak_at")


def order_stage_sla_report(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Per purchase month: shares of orders approved in a day, handed over by every line's deadline, and delivered as promised.

    Each stage is judged over the orders that reached it. A hand-over that meets
    an order's earliest deadline meets them all, so lines are reduced to one
    deadline per order before the join.
    """
    deadlines = items.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(F.min("shipping_limit_date").alias("deadline"))
    judged = orders.join(deadlines, "order_id", "left")
    waited = seconds_between(PURCHASED, APPROVED)
    stages = {
        "approved_orders": ("approved_in_day_pct", waited.isNotNull(), waited <= SECONDS_PER_DAY),
        "handed_over_orders": ("handed_over_on_time_pct", F.col(CARRIER).isNotNull() & F.col("deadline").isNotNull(), F.col(CARRIER) <= F.col("deadline")),
        "delivered_orders": ("delivered_on_time_pct", F.col(PURCHASED).isNotNull() & F.col(DELIVERED).isNotNull(), ~is_late(DELIVERED, ESTIMATED)),
    }
    counts = [c for name, (_, reached, met) in stages.items() for c in (F.count_if(reached).alias(name), F.count_if(reached & met).alias(f"met_{name}"))]
    months = judged.groupBy(month_start(PURCHASED).alias("purchase_month")).agg(F.count(F.lit(1)).alias("order_count"), *counts)
    shares = [c for name, (pct, _, _) in stages.items() for c in (F.col(name), rounded_ratio(F.col(f"met_{name}") * 100, name).alias(pct))]
    return months.select("purchase_month", "order_count", *shares)


# Plain-SQL statements of these results, over views of the raw exports.
_S = sqltext
_KNOWN = f"""
cutoff AS (SELECT max(exported_at) AS as_of FROM published_orders),
known AS (
    SELECT o.*, as_of, coalesce(order_delivered_customer_date <= as_of, false) AS is_delivered,
           coalesce(order_status IN ({', '.join(f"'{s}'" for s in CLOSED_WITHOUT_DELIVERY)}), false) AS closed
    FROM published_orders o, cutoff WHERE order_purchase_timestamp <= as_of
)"""

DELIVERY_TIME_SURVIVAL_SQL = _S.with_published(f"""
, {_KNOWN},
ages AS (
    SELECT {_S.month('order_purchase_timestamp')} AS purchase_month, is_delivered,
           CAST(floor({_S.secs('order_purchase_timestamp', 'CASE WHEN is_delivered THEN order_delivered_customer_date ELSE as_of END')} / 86400) AS INT) AS age
    FROM known WHERE (is_delivered OR NOT closed) AND NOT coalesce(order_delivered_customer_date < order_purchase_timestamp, false)
),
steps AS (
    SELECT d.purchase_month, d.age AS elapsed_days, count(*) AS at_risk, any_value(d.n) AS delivered
    FROM (SELECT purchase_month, age, count(*) AS n FROM ages WHERE is_delivered GROUP BY ALL) d
    JOIN ages a ON a.purchase_month = d.purchase_month AND a.age >= d.age
    GROUP BY d.purchase_month, d.age
)
SELECT s.purchase_month, s.elapsed_days, any_value(s.at_risk) AS at_risk, any_value(s.delivered) AS delivered,
       product(1 - e.delivered / e.at_risk) AS undelivered_share
FROM steps s JOIN steps e ON e.purchase_month = s.purchase_month AND e.elapsed_days <= s.elapsed_days
GROUP BY s.purchase_month, s.elapsed_days
""".lstrip("\n"))

PEAK_OPEN_ORDERS_SQL = _S.with_published(f"""
, {_KNOWN},
spans AS (
    SELECT order_purchase_timestamp AS opened, CASE WHEN is_delivered THEN order_delivered_customer_date END AS ended FROM known WHERE NOT closed
),
months AS (
    SELECT unnest(generate_series((SELECT date_trunc('month', min(opened)) FROM spans), (SELECT date_trunc('month', as_of) FROM cutoff), INTERVAL 1 MONTH)) AS month
),
moments AS (
    SELECT month, month AS moment FROM months UNION SELECT date_trunc('month', opened), opened FROM spans
),
steps AS (
    SELECT moment, sum(change) AS change FROM (
        SELECT opened AS moment, 1 AS change FROM spans WHERE ended IS NULL OR ended > opened
        UNION ALL SELECT ended, -1 FROM spans WHERE ended > opened
        UNION ALL SELECT moment, 0 FROM moments
    ) GROUP BY moment
),
running AS (SELECT moment, sum(change) OVER (ORDER BY moment) AS open_orders FROM steps),
peaks AS (
    SELECT m.month, m.moment, r.open_orders, row_number() OVER (PARTITION BY m.month ORDER BY r.open_orders DESC, m.moment) AS place
    FROM moments m JOIN running r ON r.moment = m.moment
)
SELECT CAST(month AS DATE) AS month, CAST(open_orders AS BIGINT) AS peak_open_orders, CAST(moment AS TIMESTAMP) AS peak_at FROM peaks WHERE place = 1
""".lstrip("\n"))

ORDER_STAGE_SLA_REPORT_SQL = _S.with_published(f"""
, judged AS (
    SELECT o.*, {_S.secs('order_purchase_timestamp', 'order_approved_at')} AS waited,
           EXISTS (SELECT 1 FROM items i WHERE i.order_id = o.order_id AND shipping_limit_date IS NOT NULL) AS has_deadline,
           EXISTS (SELECT 1 FROM items i WHERE i.order_id = o.order_id AND o.order_delivered_carrier_date > shipping_limit_date) AS missed
    FROM orders o
),
months AS (
    SELECT {_S.month('order_purchase_timestamp')} AS purchase_month, count(*) AS order_count,
           count(waited) AS approved, count(*) FILTER (WHERE waited <= 86400) AS approved_met,
           count(*) FILTER (WHERE order_delivered_carrier_date IS NOT NULL AND has_deadline) AS handed,
           count(*) FILTER (WHERE order_delivered_carrier_date IS NOT NULL AND has_deadline AND NOT missed) AS handed_met,
           count(*) FILTER (WHERE order_purchase_timestamp IS NOT NULL AND order_delivered_customer_date IS NOT NULL) AS delivered,
           count(*) FILTER (WHERE order_purchase_timestamp IS NOT NULL AND order_delivered_customer_date IS NOT NULL
                            AND NOT coalesce(order_delivered_customer_date > order_estimated_delivery_date, false)) AS delivered_met
    FROM judged GROUP BY 1
)
SELECT purchase_month, order_count, approved, {_S.ratio('100 * approved_met', 'approved')} AS approved_pct,
       handed, {_S.ratio('100 * handed_met', 'handed')} AS handed_pct, delivered, {_S.ratio('100 * delivered_met', 'delivered')} AS delivered_pct
FROM months
""".lstrip("\n"))

"""Who buys, how much and when: customer scores and customers active over any span of months."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.times import month_start
from orderlake.plans import sqltext

PURCHASED = "order_purchase_timestamp"
#: Scores run from 1 to this.
SCORES = 5


def score_starts(df: DataFrame, value: str, scores: int = SCORES) -> list:
    """The smallest value of each score from 2 up, where score = 1 + floor(scores * rows strictly below / rows).

    Rows are counted per value first. The values are then range-partitioned, and
    rows below a range come from one count per range, so neither many rows with
    one value nor many values meet in one task. Scores that no value has are left out.
    """
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counts = df.groupBy(value).agg(F.count(F.lit(1)).alias("n"))
    ranged = counts.repartitionByRange(parts, value).withColumn("part", F.spark_partition_id()).checkpoint()
    below, before = 0, {}
    for row in sorted(ranged.groupBy("part").agg(F.sum("n").alias("n")).collect()):
        before[row["part"]], below = below, below + row["n"]
    if not below:
        return []
    offset = F.create_map(*[F.lit(x) for pair in before.items() for x in pair])[F.col("part")]
    earlier = Window.partitionBy("part").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    smaller = offset + F.coalesce(F.sum("n").over(earlier), F.lit(0))
    score = F.call_function("div", smaller * scores, F.lit(below)) + 1
    starts = ranged.select(value, score.alias("score")).groupBy("score").agg(F.min(value).alias("start")).where("score > 1")
    return [(r["score"], r["start"]) for r in starts.collect()]


def _score(df: DataFrame, value: str) -> Column:
    kind = df.schema[value].dataType
    out = F.lit(1)
    for score, start in sorted(score_starts(df, value)):
        out = F.when(F.col(value) >= F.lit(str(start)).cast(kind), F.lit(int(score))).otherwise(out)
    return out.cast("int")


def customer_rfm_scores(customers: DataFrame) -> DataFrame:
    """``customers`` (:func:`customer_values`) with scores from 1 to 5 for recency, frequency and spending.

    A score tells which fifth of all customers has smaller values; equal values share it.
    """
    scores = {"recency_score": "last_purchase", "frequency_score": "order_count", "monetary_score": "total_spent"}
    return customers.select("*", *[_score(customers, value).alias(name) for name, value in scores.items()])


def customer_values(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Per customer with a dated order: last purchase, orders and exact spending without freight."""
    spent = items.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(F.sum("price").alias("spent"))
    dated = orders.where(F.col("customer_id").isNotNull() & F.col(PURCHASED).isNotNull())
    return dated.join(spent, "order_id", "left").groupBy("customer_id").agg(
        F.max(PURCHASED).alias("last_purchase"), F.count(F.lit(1)).alias("order_count"), F.coalesce(F.sum("spent"), F.lit(0)).cast("decimal(28,2)").alias("total_spent")
    )


def active_customers_any_period(orders: DataFrame) -> DataFrame:
    """Orders and distinct customers for every span between two purchase months.

    A customer counts once in a span: in their first active month there, the one
    whose previous active month lies before the span. So it is enough to count
    customers per pair of consecutive active months. These counts, at most one per
    two months, add up to every span, and no customer is looked at twice.
    """
    dated = orders.where(F.col("customer_id").isNotNull() & F.col(PURCHASED).isNotNull())
    active = dated.groupBy("customer_id", month_start(PURCHASED).alias("month")).agg(F.count(F.lit(1)).alias("orders"))
    previous = F.lag("month").over(Window.partitionBy("customer_id").orderBy("month"))
    pairs = active.withColumn("previous", previous).groupBy("previous", "month").agg(F.count(F.lit(1)).alias("customers"), F.sum("orders").alias("orders")).checkpoint()
    months = F.array(*[F.lit(r["month"]) for r in pairs.select("month").distinct().orderBy("month").collect()]).cast("array<date>")
    # A pair counts in the spans that start after its earlier month, up to its later one; its orders in all that start by then.
    starts = F.filter(months, lambda m: m <= F.col("month"))
    spread = pairs.select("month", "previous", "customers", "orders", F.explode(starts).alias("from_month"))
    new = F.when(F.col("previous").isNull() | (F.col("previous") < F.col("from_month")), F.col("customers")).otherwise(F.lit(0))
    steps = spread.groupBy("from_month", F.col("month").alias("to_month")).agg(F.sum("orders").alias("orders"), F.sum(new).alias("new"))
    so_far = Window.partitionBy("from_month").orderBy("to_month").rowsBetween(Window.unboundedPreceding, 0)
    return steps.select("from_month", "to_month", F.sum("orders").over(so_far).alias("order_count"), F.sum("new").over(so_far).alias("active_customers"))


# Plain-SQL statements of these results, over views of the raw exports.
CUSTOMER_RFM_SCORES_SQL = sqltext.with_published("""
, spent AS (SELECT order_id, sum(price) AS spent FROM items GROUP BY order_id),
customers AS (
    SELECT customer_id, max(order_purchase_timestamp) AS last_purchase, count(*) AS order_count, CAST(coalesce(sum(spent), 0) AS DECIMAL(28,2)) AS total_spent
    FROM orders o LEFT JOIN spent s ON s.order_id = o.order_id
    WHERE customer_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL GROUP BY customer_id
)
SELECT *, CAST(1 + 5 * (rank() OVER (ORDER BY last_purchase) - 1) // count(*) OVER () AS INT) AS recency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // count(*) OVER () AS INT) AS frequency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY total_spent) - 1) // count(*) OVER () AS INT) AS monetary_score
FROM customers
""".lstrip("\n"))

ACTIVE_CUSTOMERS_ANY_PERIOD_SQL = sqltext.with_published(f"""
, dated AS (SELECT customer_id, {sqltext.month('order_purchase_timestamp')} AS month FROM orders WHERE customer_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL),
months AS (SELECT DISTINCT month FROM dated)
SELECT a.month AS from_month, b.month AS to_month, count(*) AS order_count, count(DISTINCT customer_id) AS active_customers
FROM months a JOIN months b ON a.month <= b.month JOIN dated d ON d.month BETWEEN a.month AND b.month
GROUP BY a.month, b.month
""".lstrip("\n"))

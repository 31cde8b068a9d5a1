"""The status feed set beside the orders: what it reports, what exports missed, and orders kept up to date from it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions.numbers import rounded_ratio
from orderlake.functions.times import is_late, utc_clock
from orderlake.operators.asof import last_event_before
from orderlake.plans import sqltext
from orderlake.plans.feed import distinct_events
from orderlake.schemas import ORDER_TIME_COLUMNS

PURCHASED = "order_purchase_timestamp"
DELIVERED = "order_delivered_customer_date"
ESTIMATED = "order_estimated_delivery_date"

#: Order times that the feed can supply, and the status whose first event gives them.
TIME_OF_STATUS = {
    "order_purchase_timestamp": "created",
    "order_approved_at": "approved",
    "order_delivered_carrier_date": "shipped",
    "order_delivered_customer_date": "delivered",
}


def delivery_problem_impact(feed: DataFrame, orders: DataFrame) -> DataFrame:
    """Per sentence of the feed's notes: its events, the orders they belong to, and how many of these arrived late.

    A sentence ends with a full stop before white space. Runs of white space
    count as one blank, and a sentence counts once per event however often the
    note repeats it. Events are summed per sentence and order first, so a
    sentence that most notes have is combined before it is joined.
    """
    note = F.trim(F.regexp_replace("detail", r"[ \t\r\n]+", " "))
    sentences = F.array_distinct(F.filter(F.split(note, r"(?<=\.) "), lambda sentence: sentence != ""))
    told = distinct_events(feed).select("order_id", F.explode(sentences).alias("problem"))
    per_order = told.groupBy("problem", "order_id").agg(F.count(F.lit(1)).alias("events"))
    delivered = orders.where(F.col(PURCHASED).isNotNull() & F.col(DELIVERED).isNotNull()).select("order_id", is_late(DELIVERED, ESTIMATED).alias("late"))
    problems = per_order.join(delivered, "order_id", "left").groupBy("problem").agg(
        F.sum("events").alias("event_count"), F.count(F.lit(1)).alias("order_count"), F.count("late").alias("delivered_orders"), F.count_if("late").alias("late_orders")
    )
    return problems.withColumn("late_rate_pct", rounded_ratio(F.col("late_orders") * 100, "delivered_orders"))


def feed_status_at_export(raw_orders: DataFrame, feed: DataFrame) -> DataFrame:
    """Every exported order status beside the one that the feed gives for the moment of the export.

    Exports taken before an order's first event are left out. Statuses agree if
    they are equal but for case and surrounding blanks.
    """
    exports = raw_orders.where(F.col("order_id").isNotNull()).select("order_id", "exported_at", F.col("order_status").alias("exported_status")).distinct()
    events = distinct_events(feed).select("order_id", utc_clock("event_time").alias("exported_at"), "event_id", "order_status", "event_time")
    found = last_event_before(exports, events, "order_id", "exported_at", "event_id").where("event IS NOT NULL")
    plain = lambda status: F.lower(F.trim(status))
    agrees = F.coalesce(plain(F.col("exported_status")) == plain(F.col("event.order_status")), F.lit(False))
    return found.select(
        "order_id", "exported_at", "exported_status", F.col("event.order_status").alias("feed_status"), F.col("event.event_time").alias("feed_event_time"), agrees.alias("status_agrees")
    )


def complete_orders_from_feed(orders: DataFrame, feed: DataFrame) -> DataFrame:
    """Published orders brought up to date from the feed, and orders that only the feed knows yet.

    Published times stay; a missing one is that of the order's first event with
    the matching status. The status is that of the latest event if the order is
    new, has none, or the event is later than its export. The feed is reduced to
    one row per order before the join.
    """
    at = utc_clock("event_time")
    first = [F.min(F.when(F.col("order_status") == status, at)).alias(f"feed_{c}") for c, status in TIME_OF_STATUS.items()]
    latest = F.max(F.struct(at.alias("at"), "event_id", F.col("order_status").alias("status"))).alias("latest")
    known = distinct_events(feed).groupBy("order_id").agg(*first, latest)
    both = orders.withColumn("exported", F.lit(True)).join(known, "order_id", "full")
    new = F.col("exported").isNull()
    later = new | F.col("order_status").isNull() | F.coalesce(F.col("latest.at") > F.col("exported_at"), F.lit(False))
    values = {"order_status": F.when(later & F.col("latest").isNotNull(), F.col("latest.status")).otherwise(F.col("order_status"))}
    values |= {c: F.coalesce(c, f"feed_{c}") for c in TIME_OF_STATUS}
    changed = new
    for c, value in values.items():
        changed = changed | ~value.eqNullSafe(F.col(c))
    return both.select(*[values.get(c, F.col(c)).alias(c) for c in orders.columns], changed.alias("updated_from_feed"))


# Plain-SQL statements of these results, over views of the raw exports and the feed.
_EVENTS = "events AS (SELECT event_id, any_value(order_id) AS order_id, any_value(order_status) AS order_status, any_value(event_time) AS event_time, any_value(detail) AS detail FROM order_status_feed GROUP BY event_id)"

DELIVERY_PROBLEM_IMPACT_SQL = sqltext.with_published(f"""
, {_EVENTS},
told AS (
    SELECT DISTINCT event_id, order_id, trim(problem) AS problem FROM (
        SELECT event_id, order_id, unnest(string_split(replace(trim(regexp_replace(detail, '[ \\t\\r\\n]+', ' ', 'g')), '. ', '.' || chr(1)), chr(1))) AS problem FROM events
    ) WHERE problem <> ''
),
known AS (
    SELECT order_id, coalesce(order_delivered_customer_date > order_estimated_delivery_date, false) AS late FROM orders
    WHERE order_purchase_timestamp IS NOT NULL AND order_delivered_customer_date IS NOT NULL
),
problems AS (
    SELECT problem, count(*) AS event_count, count(DISTINCT t.order_id) AS order_count, count(DISTINCT k.order_id) AS delivered_orders,
           count(DISTINCT k.order_id) FILTER (WHERE late) AS late_orders
    FROM told t LEFT JOIN known k ON k.order_id = t.order_id GROUP BY problem
)
SELECT *, {sqltext.ratio('100 * late_orders', 'delivered_orders')} AS late_rate_pct FROM problems
""".lstrip("\n"))

FEED_STATUS_AT_EXPORT_SQL = f"""
WITH {_EVENTS},
exports AS (SELECT DISTINCT order_id, CAST(exported_at AS TIMESTAMP) AS exported_at, order_status FROM purchase_orders),
seen AS (
    SELECT x.*, e.order_status AS feed_status, e.event_time,
           row_number() OVER (PARTITION BY x.order_id, x.exported_at, x.order_status ORDER BY e.event_time DESC, e.event_id DESC) AS place
    FROM exports x JOIN events e ON e.order_id = x.order_id AND e.event_time AT TIME ZONE 'UTC' <= x.exported_at
)
SELECT order_id, exported_at, order_status AS exported_status, feed_status, event_time AS feed_event_time,
       coalesce(lower(trim(order_status)) = lower(trim(feed_status)), false) AS status_agrees
FROM seen WHERE place = 1
"""

_FIRST = ",\n           ".join(f"min(moment) FILTER (WHERE order_status = '{status}') AS feed_{c}" for c, status in TIME_OF_STATUS.items())
_TIMES = ", ".join(f"coalesce({c}, feed_{c}) AS {c}" if c in TIME_OF_STATUS else c for c in ORDER_TIME_COLUMNS)
_ADDED = " OR ".join(f"({c} IS NULL AND feed_{c} IS NOT NULL)" for c in TIME_OF_STATUS)
COMPLETE_ORDERS_FROM_FEED_SQL = sqltext.with_published(f"""
, {_EVENTS},
timed AS (SELECT *, event_time AT TIME ZONE 'UTC' AS moment FROM events),
known AS (
    SELECT order_id AS feed_order_id, {_FIRST},
           max(moment) AS last_at, arg_max(order_status, (moment, event_id)) AS last_status
    FROM timed GROUP BY order_id
),
merged AS (
    SELECT *, CASE WHEN last_at IS NOT NULL AND (NOT coalesce(is_published, false) OR order_status IS NULL OR last_at > exported_at) THEN last_status ELSE order_status END AS new_status
    FROM (SELECT *, true AS is_published FROM published_orders) p FULL JOIN known k ON k.feed_order_id = p.order_id
)
SELECT coalesce(order_id, feed_order_id) AS order_id, customer_id, new_status AS order_status, {_TIMES}, exported_at,
       is_published IS NULL OR new_status IS DISTINCT FROM order_status OR {_ADDED} AS updated_from_feed
FROM merged
""".lstrip("\n"))

"""Publishing behind an audit: readers only ever see rows that pass the error checks.

New orders and lines are stored and checked in a folder of their own. Only then is
the release added to the list of releases, one small file that appears as a whole.
Readers take the newest release, so both tables change together, and a run that
stops earlier changes nothing for them.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.plans import sqltext
from orderlake.plans.quality import default_checks
from orderlake.schemas import ACCEPTED_ORDER_STATUSES, PUBLISHED_ITEMS_SCHEMA, PUBLISHED_ORDERS_SCHEMA
from orderlake.sources.tables import materialize, read_if_stored

_CHECKS = "failed_checks"


def _failed(*checks: tuple[str, object]):
    """Names of the checks whose violation is true."""
    return F.filter(F.array(*[F.when(violated, F.lit(name)) for name, violated in checks]), lambda name: name.isNotNull())


def audit_orders(orders: DataFrame) -> DataFrame:
    """``orders`` with the names of the error checks that each row fails."""
    known = F.coalesce(F.col("order_status").isin(*ACCEPTED_ORDER_STATUSES), F.lit(True))
    rows = {c.name: c.predicate() for c in default_checks() if c.table == "orders" and c.severity == "error" and c.predicate}
    return orders.withColumn(_CHECKS, _failed(*sorted({**rows, "C3": ~known}.items())))


def audit_items(items: DataFrame, passing_orders: DataFrame) -> DataFrame:
    """``items`` with the names of the error checks that each line fails; lines of quarantined orders fail too."""
    rows = {c.name: c.predicate() for c in default_checks() if c.table == "order_items" and c.severity == "error" and c.predicate}
    orders = passing_orders.select("order_id", F.lit(True).alias("__known"))
    orphan = F.col("order_id").isNotNull() & F.col("__known").isNull()
    return items.join(orders, "order_id", "left").withColumn(_CHECKS, _failed(*sorted({**rows, "C6": orphan}.items()))).select(*items.columns, _CHECKS)


@dataclass(frozen=True)
class Release:
    """The tables of one audited load. Quarantined rows have all their columns and ``failed_checks``."""

    orders: DataFrame
    order_items: DataFrame
    quarantined_orders: DataFrame
    quarantined_items: DataFrame

    def violations(self) -> DataFrame:
        """One row per quarantined row and check that it fails: table_name, order_id, order_item_id, check_name."""
        check = F.explode(_CHECKS).alias("check_name")
        orders = self.quarantined_orders.select(F.lit("orders").alias("table_name"), "order_id", F.lit(None).cast("int").alias("order_item_id"), check)
        return orders.union(self.quarantined_items.select(F.lit("order_items"), "order_id", "order_item_id", check))


def _open(spark: SparkSession, folder: str) -> Release:
    read = lambda name: spark.read.parquet(f"{folder}/{name}")
    return Release(read("orders"), read("order_items"), read("quarantined_orders"), read("quarantined_items"))


def latest_release(spark: SparkSession, target: str) -> Release | None:
    """What readers see under ``target``: the newest release, or None before the first."""
    releases = read_if_stored(spark, f"{target}/releases")
    newest = releases.orderBy(F.desc("released_at"), F.desc("release")).first() if releases is not None else None
    return _open(spark, f"{target}/{newest['release']}") if newest else None


def audited_publish(orders: DataFrame, items: DataFrame, target: str) -> Release:
    """Check published ``orders`` and ``items``, store them under ``target`` and release the rows that pass.

    Every row goes unchanged either to the published tables or to quarantine. A
    rerun releases the same rows again, in a new folder; earlier releases stay.
    """
    spark, release = orders.sparkSession, f"release-{uuid.uuid4().hex}"
    folder = f"{target}/{release}"
    passing, columns = F.size(_CHECKS) == 0, {"orders": PUBLISHED_ORDERS_SCHEMA.names, "order_items": PUBLISHED_ITEMS_SCHEMA.names}
    checked = materialize(audit_orders(orders), f"{folder}/checked_orders")
    passed = materialize(checked.where(passing).select(columns["orders"]), f"{folder}/orders")
    materialize(checked.where(~passing), f"{folder}/quarantined_orders")
    lines = materialize(audit_items(items, passed), f"{folder}/checked_items")
    materialize(lines.where(passing).select(columns["order_items"]), f"{folder}/order_items")
    materialize(lines.where(~passing), f"{folder}/quarantined_items")
    entry = spark.range(1).select(F.lit(release).alias("release"), F.current_timestamp().alias("released_at"))
    entry.coalesce(1).write.mode("append").parquet(f"{target}/releases")
    return _open(spark, folder)


# Plain-SQL statement of the quarantined rows, over views of the raw exports.
AUDITED_PUBLISH_SQL = sqltext.with_published(f"""
, order_failures AS (
    SELECT order_id, check_name FROM (
        SELECT order_id, unnest([
            CASE WHEN order_id IS NULL THEN 'C2' END,
            CASE WHEN order_status NOT IN ({', '.join(f"'{s}'" for s in ACCEPTED_ORDER_STATUSES)}) THEN 'C3' END,
            CASE WHEN order_estimated_delivery_date < order_purchase_timestamp THEN 'C11' END,
            CASE WHEN order_delivered_customer_date < order_purchase_timestamp THEN 'C12' END]) AS check_name
        FROM orders
    ) WHERE check_name IS NOT NULL
),
passing AS (SELECT order_id FROM orders WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM order_failures WHERE order_id IS NOT NULL))
SELECT 'orders' AS table_name, order_id, CAST(NULL AS INTEGER) AS order_item_id, check_name FROM order_failures
UNION ALL
SELECT * FROM (
    SELECT 'order_items', order_id, order_item_id, unnest([
        CASE WHEN order_id IS NULL THEN 'C5' END,
        CASE WHEN order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM passing) THEN 'C6' END,
        CASE WHEN order_item_id IS NULL THEN 'C7' END,
        CASE WHEN price <= 0 THEN 'C8' END]) AS check_name
    FROM items
) WHERE check_name IS NOT NULL
""".lstrip("\n"))

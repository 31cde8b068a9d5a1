"""Data-quality checks, the quality report and the row-count gate.

A check is a query whose result rows are violations, plus a severity. Checks
that look at one row at a time are given as predicates and counted together
in one aggregation per table, so the report scans each table once for all of
them; checks over keys or other tables are given as violation queries and
counted on their own. Only ``error`` checks fail a run, and only after the
report has been written.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions.times import seconds_between
from orderlake.plans import sqltext
from orderlake.schemas import ACCEPTED_ORDER_STATUSES, ORDER_TIME_COLUMNS, STAGED_ORDER_COLUMNS
from orderlake.sources.tables import write_table

ERROR = "error"
WARN = "warn"

PURCHASED = "order_purchase_timestamp"
APPROVED = "order_approved_at"
CARRIER = "order_delivered_carrier_date"
DELIVERED = "order_delivered_customer_date"
ESTIMATED = "order_estimated_delivery_date"


class QualityGateFailed(RuntimeError):
    """An error-severity check failed. ``report`` holds the written report."""

    def __init__(self, message: str, report: DataFrame):
        super().__init__(message)
        self.report = report


class RowCountGateFailed(RuntimeError):
    """A published table does not hold the expected number of rows."""

    def __init__(self, message: str, report: DataFrame):
        super().__init__(message)
        self.report = report


# ---------------------------------------------------------------- check operators


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """One row per non-NULL value of ``column`` that occurs more than once."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .where(F.col("n_rows") > 1)
    )


def check_unique_composite(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per combination of ``columns`` without a NULL part that occurs more than once.

    The parts are grouped as columns, so no separator can make two keys collide.
    """
    present = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in columns])
    return df.where(present).groupBy(*columns).agg(F.count(F.lit(1)).alias("n_rows")).where(F.col("n_rows") > 1)


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Every row where ``column`` is NULL."""
    return df.where(F.col(column).isNull())


def check_accepted_values(df: DataFrame, column: str, values: Sequence[str]) -> DataFrame:
    """One row per distinct non-NULL value outside ``values`` (exact match), with its row count."""
    return (
        df.where(F.col(column).isNotNull() & ~F.col(column).isin(list(values)))
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )


def check_relationships(child: DataFrame, fk: str, parent: DataFrame, pk: str) -> DataFrame:
    """Every child row whose non-NULL ``fk`` matches no ``pk`` of the parent."""
    keys = parent.select(F.col(pk).alias("__pk")).where(F.col("__pk").isNotNull())
    return child.where(F.col(fk).isNotNull()).join(keys, F.col(fk) == F.col("__pk"), "left_anti")


def range_violation(
    column: str | Column,
    min_value=None,
    max_value=None,
    inclusive: bool = True,
) -> Column:
    """Predicate of :func:`check_accepted_range`; NULL values never violate."""
    if min_value is None and max_value is None:
        raise ValueError("an accepted range needs min_value, max_value or both")
    c = F.col(column) if isinstance(column, str) else column
    parts = []
    if min_value is not None:
        parts.append(c < F.lit(min_value) if inclusive else c <= F.lit(min_value))
    if max_value is not None:
        parts.append(c > F.lit(max_value) if inclusive else c >= F.lit(max_value))
    return F.coalesce(reduce(lambda a, b: a | b, parts), F.lit(False))


def check_accepted_range(df: DataFrame, column: str, min_value=None, max_value=None, inclusive: bool = True) -> DataFrame:
    """Every value outside the range, as one column ``test_value``.

    ``inclusive`` governs both bounds: inclusive bounds are allowed values.
    A bound of 0 is a bound; with neither bound this raises ``ValueError``.
    """
    return df.where(range_violation(column, min_value, max_value, inclusive)).select(F.col(column).alias("test_value"))


def delivered_without_date() -> Column:
    return (F.col("order_status") == F.lit("delivered")) & F.col(DELIVERED).isNull()


def estimate_before_purchase() -> Column:
    return F.coalesce(F.col(ESTIMATED) < F.col(PURCHASED), F.lit(False))


def delivery_before_purchase() -> Column:
    return F.coalesce(F.col(DELIVERED) < F.col(PURCHASED), F.lit(False))


def check_delivered_has_date(orders: DataFrame) -> DataFrame:
    """Orders with status exactly 'delivered' and no customer-delivery time."""
    return orders.where(delivered_without_date())


def check_estimate_not_before_purchase(orders: DataFrame) -> DataFrame:
    """Orders promised strictly before they were purchased; NULL on either side passes."""
    return orders.where(estimate_before_purchase())


def check_delivery_not_before_purchase(orders: DataFrame) -> DataFrame:
    """Orders delivered strictly before they were purchased; NULL on either side passes."""
    return orders.where(delivery_before_purchase())


def check_no_negative_revenue(revenue: DataFrame) -> DataFrame:
    """Seller rows whose total revenue is below zero; zero and NULL pass."""
    return revenue.where(F.col("total_revenue") < 0)


# ---------------------------------------------------------------- the report


@dataclass(frozen=True)
class Check:
    """A named check on one table.

    Give ``predicate`` for a row check (a violation per row where it is true)
    or ``violations`` for a check computed over the named input tables.
    """

    name: str
    table: str
    severity: str = ERROR
    predicate: Callable[[], Column] | None = None
    violations: Callable[[Mapping[str, DataFrame]], DataFrame] | None = None
    description: str = field(default="", compare=False)

    def __post_init__(self):
        if (self.predicate is None) == (self.violations is None):
            raise ValueError(f"check {self.name} needs exactly one of predicate or violations")
        if self.severity not in (ERROR, WARN):
            raise ValueError(f"check {self.name}: severity must be {ERROR!r} or {WARN!r}")


def default_checks() -> list[Check]:
    """The thirteen checks of the daily refresh, C1 to C13."""
    accepted = list(ACCEPTED_ORDER_STATUSES)
    return [
        Check("C1", "orders", violations=lambda t: check_unique(t["orders"], "order_id"), description="order_id is unique"),
        Check("C2", "orders", predicate=lambda: F.col("order_id").isNull(), description="order_id is not NULL"),
        Check(
            "C3",
            "orders",
            violations=lambda t: check_accepted_values(t["orders"], "order_status", accepted),
            description="order_status is one of the eight statuses",
        ),
        Check("C4", "orders", WARN, predicate=lambda: F.col(DELIVERED).isNull(), description="delivery time is not NULL"),
        Check("C5", "order_items", predicate=lambda: F.col("order_id").isNull(), description="order_id is not NULL"),
        Check(
            "C6",
            "order_items",
            violations=lambda t: check_relationships(t["order_items"], "order_id", t["orders"], "order_id"),
            description="order_id exists in orders",
        ),
        Check("C7", "order_items", predicate=lambda: F.col("order_item_id").isNull(), description="order_item_id is not NULL"),
        Check(
            "C8",
            "order_items",
            predicate=lambda: range_violation("price", min_value=0, inclusive=False),
            description="price is strictly above 0",
        ),
        Check(
            "C9",
            "order_items",
            violations=lambda t: check_unique_composite(t["order_items"], ["order_id", "order_item_id"]),
            description="(order_id, order_item_id) is unique",
        ),
        Check("C10", "orders", WARN, predicate=delivered_without_date, description="status delivered has a delivery time"),
        Check("C11", "orders", predicate=estimate_before_purchase, description="estimate is not before purchase"),
        Check("C12", "orders", predicate=delivery_before_purchase, description="delivery is not before purchase"),
        Check(
            "C13",
            "revenue_by_seller",
            violations=lambda t: check_no_negative_revenue(t["revenue_by_seller"]),
            description="seller revenue is not negative",
        ),
    ]


def _report_row(check: Check, failures: Column) -> list[Column]:
    return [
        F.lit(check.name).alias("check_name"),
        F.lit(check.table).alias("table_name"),
        F.lit(check.severity).alias("severity"),
        failures.cast("long").alias("failures"),
    ]


def quality_report(tables: Mapping[str, DataFrame], checks: Sequence[Check] | None = None) -> DataFrame:
    """One row per check: check_name, table_name, severity, failures, status.

    Row checks of one table share a single aggregation; each other check is
    counted from its violations. status is pass, warn or fail.
    """
    checks = list(checks if checks is not None else default_checks())
    order = {c.name: i for i, c in enumerate(checks)}
    parts: list[DataFrame] = []
    by_table: dict[str, list[Check]] = {}
    for check in checks:
        if check.predicate is not None:
            by_table.setdefault(check.table, []).append(check)
        else:
            counted = check.violations(tables).agg(F.count(F.lit(1)).alias("n"))
            parts.append(counted.select(*_report_row(check, F.col("n"))))
    for table, row_checks in by_table.items():
        counts = tables[table].agg(*[F.count_if(c.predicate()).alias(c.name) for c in row_checks])
        stacked = counts.select(
            F.explode(F.array(*[F.struct(*_report_row(c, F.col(c.name))) for c in row_checks])).alias("r")
        )
        parts.append(stacked.select("r.*"))
    report = reduce(DataFrame.unionByName, parts)
    status = (
        F.when(F.col("failures") == 0, F.lit("pass"))
        .when(F.col("severity") == WARN, F.lit("warn"))
        .otherwise(F.lit("fail"))
    )
    ordinal = F.create_map(*[x for name, i in order.items() for x in (F.lit(name), F.lit(i))])
    return (
        report.withColumn("status", status)
        .withColumn("_ord", ordinal[F.col("check_name")])
        .orderBy("_ord")
        .drop("_ord")
    )


def write_quality_report(report: DataFrame, path: str, fail_on_error: bool = True) -> DataFrame:
    """Store the report, read it back and, if asked, fail when an error check failed."""
    write_table(report.coalesce(1), path)
    stored = report.sparkSession.read.parquet(path)
    if fail_on_error:
        failed = [r["check_name"] for r in stored.where(F.col("status") == "fail").select("check_name").collect()]
        if failed:
            raise QualityGateFailed(f"error checks failed: {', '.join(sorted(failed))}", stored)
    return stored


# ---------------------------------------------------------------- row-count gate


def row_count_report(spark: SparkSession, expected: Mapping[str, int], tables: Mapping[str, DataFrame]) -> DataFrame:
    """table_name, expected, actual, passed for every table named in ``expected``.

    Each actual count runs at the store (a Parquet count reads only footers).
    An empty map gives an empty report.
    """
    schema = "table_name string, expected bigint, actual bigint, passed boolean"
    if not expected:
        return spark.createDataFrame([], schema)
    parts = [
        tables[name]
        .agg(F.count(F.lit(1)).alias("actual"))
        .select(F.lit(name).alias("table_name"), F.lit(int(n)).cast("long").alias("expected"), "actual")
        for name, n in expected.items()
    ]
    report = reduce(DataFrame.unionByName, parts)
    return report.withColumn("passed", F.col("actual") == F.col("expected")).select("table_name", "expected", "actual", "passed")


def enforce_row_counts(report: DataFrame) -> DataFrame:
    """Materialize the report, then fail if any table's count differs."""
    rows = report.collect()
    stored = report.sparkSession.createDataFrame(rows, report.schema)
    bad = [r["table_name"] for r in rows if not r["passed"]]
    if bad:
        raise RowCountGateFailed(f"row counts differ for: {', '.join(bad)}", stored)
    return stored


# ---------------------------------------------------------------- violation listings


def null_required_values(orders: DataFrame, items: DataFrame) -> DataFrame:
    """One row per violating row and check of C2, C4, C5 and C7."""
    o = orders.select(
        "order_id",
        F.lit(None).cast("int").alias("order_item_id"),
        F.filter(
            F.array(
                F.when(F.col("order_id").isNull(), F.lit("C2")),
                F.when(F.col(DELIVERED).isNull(), F.lit("C4")),
            ),
            lambda x: x.isNotNull(),
        ).alias("checks"),
        F.lit("orders").alias("table_name"),
    )
    i = items.select(
        "order_id",
        "order_item_id",
        F.filter(
            F.array(
                F.when(F.col("order_id").isNull(), F.lit("C5")),
                F.when(F.col("order_item_id").isNull(), F.lit("C7")),
            ),
            lambda x: x.isNotNull(),
        ).alias("checks"),
        F.lit("order_items").alias("table_name"),
    )
    both = o.unionByName(i).where(F.size("checks") > 0)
    return both.select(F.explode("checks").alias("check_name"), "table_name", "order_id", "order_item_id")


def unknown_order_statuses(orders: DataFrame) -> DataFrame:
    """Distinct non-NULL statuses outside the accepted eight, with their order counts."""
    return check_accepted_values(orders, "order_status", ACCEPTED_ORDER_STATUSES).withColumnRenamed("n_rows", "n_orders")


def orphan_order_items(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Item rows whose non-NULL order_id matches no published order."""
    return check_relationships(items, "order_id", orders, "order_id")


def price_out_of_range(items: DataFrame, min_value=0, max_value=None, inclusive: bool = False) -> DataFrame:
    """Prices outside the range as ``test_value``; by default prices not strictly above 0."""
    return check_accepted_range(items, "price", min_value, max_value, inclusive)


def negative_revenue_sellers(revenue: DataFrame) -> DataFrame:
    return check_no_negative_revenue(revenue)


# Lifecycle rules: (rule, earlier step, later step); the later step must not precede the earlier one.
LIFECYCLE_RULES = (
    ("approved_before_purchase", PURCHASED, APPROVED),
    ("carrier_before_approval", APPROVED, CARRIER),
    ("delivery_before_carrier", CARRIER, DELIVERED),
)


def timestamp_order_violations(orders: DataFrame) -> DataFrame:
    """One row per order and broken lifecycle rule, with the (negative) gap in seconds.

    All three rules are evaluated in one pass and exploded, so the table is
    scanned once.
    """
    broken = F.filter(
        F.array(
            *[
                F.when(F.col(later) < F.col(earlier), F.struct(F.lit(rule).alias("rule"), seconds_between(earlier, later).alias("gap")))
                for rule, earlier, later in LIFECYCLE_RULES
            ]
        ),
        lambda x: x.isNotNull(),
    )
    return (
        orders.select("order_id", broken.alias("broken"))
        .where(F.size("broken") > 0)
        .select("order_id", F.explode("broken").alias("b"))
        .select("order_id", F.col("b.rule").alias("rule"), F.col("b.gap").cast("long").alias("gap_seconds"))
    )


def staged_columns(df: DataFrame) -> DataFrame:
    return df.select(*STAGED_ORDER_COLUMNS)


__all__ = [
    "Check",
    "ERROR",
    "WARN",
    "ORDER_TIME_COLUMNS",
    "QualityGateFailed",
    "RowCountGateFailed",
    "check_accepted_range",
    "check_accepted_values",
    "check_delivered_has_date",
    "check_delivery_not_before_purchase",
    "check_estimate_not_before_purchase",
    "check_no_negative_revenue",
    "check_not_null",
    "check_relationships",
    "check_unique",
    "check_unique_composite",
    "default_checks",
    "enforce_row_counts",
    "null_required_values",
    "orphan_order_items",
    "price_out_of_range",
    "quality_report",
    "row_count_report",
    "timestamp_order_violations",
    "unknown_order_statuses",
    "write_quality_report",
]


def duplicate_keys(raw: DataFrame, key: Sequence[str]) -> DataFrame:
    """Keys without a NULL part that occur in more than one raw row.

    n_rows counts the rows; n_distinct_rows counts distinct rows over all
    columns (NULL equal to NULL), so exact copies count once. Copies are
    collapsed first with a map-side combined aggregation, which keeps a key
    with very many copies from piling up in one task.
    """
    present = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in key])
    distinct_rows = raw.where(present).groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("copies"))
    return (
        distinct_rows.groupBy(*key)
        .agg(F.sum("copies").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct_rows"))
        .where(F.col("n_rows") > 1)
    )


# ---------------------------------------------------------------- plain-SQL statements

_RAW_ORDER_COLS = "order_id, customer_id, order_status, " + ", ".join(ORDER_TIME_COLUMNS) + ", exported_at"
_RAW_ITEM_COLS = "order_id, order_item_id, product_id, seller_id, shipping_limit_date, price, freight_value"
_STAGED = ", ".join(STAGED_ORDER_COLUMNS)
_ACCEPTED = ", ".join(f"'{s}'" for s in ACCEPTED_ORDER_STATUSES)

DUPLICATE_ORDER_IDS_SQL = f"""
SELECT order_id, sum(copies) AS n_rows, count(*) AS n_distinct_rows
FROM (SELECT {_RAW_ORDER_COLS}, count(*) AS copies FROM purchase_orders WHERE order_id IS NOT NULL GROUP BY {_RAW_ORDER_COLS})
GROUP BY order_id HAVING sum(copies) > 1
"""

DUPLICATE_ITEM_KEYS_SQL = f"""
SELECT order_id, order_item_id, sum(copies) AS n_rows, count(*) AS n_distinct_rows
FROM (SELECT {_RAW_ITEM_COLS}, count(*) AS copies FROM order_items
      WHERE order_id IS NOT NULL AND order_item_id IS NOT NULL GROUP BY {_RAW_ITEM_COLS})
GROUP BY order_id, order_item_id HAVING sum(copies) > 1
"""

NULL_REQUIRED_VALUES_SQL = sqltext.with_published("""
SELECT 'C2' AS check_name, 'orders' AS table_name, order_id, CAST(NULL AS INTEGER) AS order_item_id FROM orders WHERE order_id IS NULL
UNION ALL SELECT 'C4', 'orders', order_id, CAST(NULL AS INTEGER) FROM orders WHERE order_delivered_customer_date IS NULL
UNION ALL SELECT 'C5', 'order_items', order_id, order_item_id FROM items WHERE order_id IS NULL
UNION ALL SELECT 'C7', 'order_items', order_id, order_item_id FROM items WHERE order_item_id IS NULL
""")

UNKNOWN_ORDER_STATUSES_SQL = sqltext.with_published(f"""
SELECT order_status, count(*) AS n_orders FROM orders
WHERE order_status IS NOT NULL AND order_status NOT IN ({_ACCEPTED}) GROUP BY order_status
""")

ORPHAN_ORDER_ITEMS_SQL = sqltext.with_published("""
SELECT i.* FROM items i WHERE i.order_id IS NOT NULL
AND NOT EXISTS (SELECT 1 FROM orders o WHERE o.order_id = i.order_id)
""")

PRICE_OUT_OF_RANGE_SQL = sqltext.with_published("SELECT price AS test_value FROM items WHERE price <= 0")

DELIVERED_WITHOUT_DATE_SQL = sqltext.with_published(
    f"SELECT {_STAGED} FROM orders WHERE order_status = 'delivered' AND order_delivered_customer_date IS NULL"
)

ESTIMATE_BEFORE_PURCHASE_SQL = sqltext.with_published(
    f"SELECT {_STAGED} FROM orders WHERE order_estimated_delivery_date < order_purchase_timestamp"
)

DELIVERY_BEFORE_PURCHASE_SQL = sqltext.with_published(
    f"SELECT {_STAGED} FROM orders WHERE order_delivered_customer_date < order_purchase_timestamp"
)

TIMESTAMP_ORDER_VIOLATIONS_SQL = sqltext.with_published("""
SELECT order_id, 'approved_before_purchase' AS rule, date_diff('second', order_purchase_timestamp, order_approved_at) AS gap_seconds
FROM orders WHERE order_approved_at < order_purchase_timestamp
UNION ALL
SELECT order_id, 'carrier_before_approval', date_diff('second', order_approved_at, order_delivered_carrier_date)
FROM orders WHERE order_delivered_carrier_date < order_approved_at
UNION ALL
SELECT order_id, 'delivery_before_carrier', date_diff('second', order_delivered_carrier_date, order_delivered_customer_date)
FROM orders WHERE order_delivered_customer_date < order_delivered_carrier_date
""")

QUALITY_REPORT_SQL = sqltext.with_published(f"""
, revenue AS (SELECT seller_id, sum(price) AS total_revenue FROM items GROUP BY seller_id),
counts AS (
    SELECT 'C1' AS check_name, 'orders' AS table_name, 'error' AS severity,
           (SELECT count(*) FROM (SELECT order_id FROM orders WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1)) AS failures
    UNION ALL SELECT 'C2', 'orders', 'error', (SELECT count(*) FROM orders WHERE order_id IS NULL)
    UNION ALL SELECT 'C3', 'orders', 'error', (SELECT count(DISTINCT order_status) FROM orders WHERE order_status NOT IN ({_ACCEPTED}))
    UNION ALL SELECT 'C4', 'orders', 'warn', (SELECT count(*) FROM orders WHERE order_delivered_customer_date IS NULL)
    UNION ALL SELECT 'C5', 'order_items', 'error', (SELECT count(*) FROM items WHERE order_id IS NULL)
    UNION ALL SELECT 'C6', 'order_items', 'error', (SELECT count(*) FROM items i WHERE i.order_id IS NOT NULL
                                                     AND NOT EXISTS (SELECT 1 FROM orders o WHERE o.order_id = i.order_id))
    UNION ALL SELECT 'C7', 'order_items', 'error', (SELECT count(*) FROM items WHERE order_item_id IS NULL)
    UNION ALL SELECT 'C8', 'order_items', 'error', (SELECT count(*) FROM items WHERE price <= 0)
    UNION ALL SELECT 'C9', 'order_items', 'error', (SELECT count(*) FROM (SELECT 1 FROM items WHERE order_id IS NOT NULL
                                                     AND order_item_id IS NOT NULL GROUP BY order_id, order_item_id HAVING count(*) > 1))
    UNION ALL SELECT 'C10', 'orders', 'warn', (SELECT count(*) FROM orders WHERE order_status = 'delivered' AND order_delivered_customer_date IS NULL)
    UNION ALL SELECT 'C11', 'orders', 'error', (SELECT count(*) FROM orders WHERE order_estimated_delivery_date < order_purchase_timestamp)
    UNION ALL SELECT 'C12', 'orders', 'error', (SELECT count(*) FROM orders WHERE order_delivered_customer_date < order_purchase_timestamp)
    UNION ALL SELECT 'C13', 'revenue_by_seller', 'error', (SELECT count(*) FROM revenue WHERE total_revenue < 0)
)
SELECT check_name, table_name, severity, CAST(failures AS BIGINT) AS failures,
       CASE WHEN failures = 0 THEN 'pass' WHEN severity = 'warn' THEN 'warn' ELSE 'fail' END AS status
FROM counts
""")

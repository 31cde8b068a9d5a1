"""The daily refresh as one Spark job.

Steps, in order: publish both exports, gate on their row counts, register the
staging views, replace the three marts, then write the quality report and fail
if an error check failed. Every step replaces its output in full, so a run
that stopped anywhere is repaired by running it again.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from orderlake.plans import ingest, marts, quality, staging
from orderlake.sources.tables import Bucketing, materialize, stored_relation


@dataclass(frozen=True)
class RefreshLayout:
    """Where a refresh stores each table under its target folder."""

    target: str

    def path(self, name: str) -> str:
        return f"{self.target.rstrip('/')}/{name}"

    @property
    def orders(self) -> str:
        return self.path("orders")

    @property
    def order_items(self) -> str:
        return self.path("order_items")

    @property
    def quality_report(self) -> str:
        return self.path("quality_report")

    @property
    def row_counts(self) -> str:
        return self.path("row_counts")


MART_BUILDERS = {
    "orders_by_status": ("orders", marts.orders_by_status),
    "revenue_by_seller": ("order_items", marts.revenue_by_seller),
    "delivery_performance": ("orders", marts.delivery_performance),
}


def verify_row_counts(spark: SparkSession, expected: Mapping[str, int], layout: RefreshLayout) -> DataFrame:
    """Report every table's count against its expectation, then fail if any differs."""
    tables = {name: spark.read.parquet(layout.path(name)) for name in expected}
    return quality.enforce_row_counts(quality.row_count_report(spark, expected, tables))


def daily_refresh(
    spark: SparkSession,
    orders_source: str,
    items_source: str,
    target: str,
    expected_counts: Mapping[str, int],
    fmt: str = "parquet",
    fail_on_error: bool = True,
    buckets: int | None = None,
    table_prefix: str = "",
) -> DataFrame:
    """Run the whole refresh and return the stored quality report.

    With ``buckets``, both published tables are also catalog tables
    (``<table_prefix>orders`` and ``<table_prefix>order_items``) bucketed by
    ``order_id`` into the same number of buckets, so joins of lines to orders,
    such as the orphan-line check, run without a shuffle.

    Raises :class:`~orderlake.plans.quality.RowCountGateFailed` before any mart
    is touched when a count differs, and
    :class:`~orderlake.plans.quality.QualityGateFailed` after writing the
    report when an error check failed (unless ``fail_on_error`` is false).
    """
    layout = RefreshLayout(target)
    orders_buckets = items_buckets = None
    if buckets:
        orders_buckets = Bucketing(f"{table_prefix}orders", "order_id", buckets)
        items_buckets = Bucketing(f"{table_prefix}order_items", "order_id", buckets)
    ingest.ingest_orders(spark, orders_source, layout.orders, fmt, orders_buckets)
    ingest.ingest_order_items(spark, items_source, layout.order_items, fmt, items_buckets)
    verify_row_counts(spark, expected_counts, layout)

    orders, items = staging.register_staging_views(
        spark,
        orders_buckets.table if orders_buckets else stored_relation(layout.orders),
        items_buckets.table if items_buckets else stored_relation(layout.order_items),
    )
    staged = {"orders": orders, "order_items": items}
    built = {}
    for name, (source, build) in MART_BUILDERS.items():
        built[name] = materialize(build(staged[source]), layout.path(name))

    report = quality.quality_report({**staged, "revenue_by_seller": built["revenue_by_seller"]})
    return quality.write_quality_report(report, layout.quality_report, fail_on_error)

"""Checks, listings, the gate and the quality report against their plain-SQL statements."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from helpers import assert_matches_sql, assert_same_rows
from orderlake import jobs
from orderlake.plans import orders, quality

CASES = [
    ("duplicate_order_ids", jobs.duplicate_order_ids_job, quality.DUPLICATE_ORDER_IDS_SQL),
    ("duplicate_item_keys", jobs.duplicate_item_keys_job, quality.DUPLICATE_ITEM_KEYS_SQL),
    ("null_required_values", jobs.null_required_values_job, quality.NULL_REQUIRED_VALUES_SQL),
    ("unknown_order_statuses", jobs.unknown_order_statuses_job, quality.UNKNOWN_ORDER_STATUSES_SQL),
    ("orphan_order_items", jobs.orphan_order_items_job, quality.ORPHAN_ORDER_ITEMS_SQL),
    ("price_out_of_range", jobs.price_out_of_range_job, quality.PRICE_OUT_OF_RANGE_SQL),
    ("delivered_without_date", jobs.delivered_without_date_job, quality.DELIVERED_WITHOUT_DATE_SQL),
    ("estimate_before_purchase", jobs.estimate_before_purchase_job, quality.ESTIMATE_BEFORE_PURCHASE_SQL),
    ("delivery_before_purchase", jobs.delivery_before_purchase_job, quality.DELIVERY_BEFORE_PURCHASE_SQL),
    ("timestamp_order_violations", jobs.timestamp_order_violations_job, quality.TIMESTAMP_ORDER_VIOLATIONS_SQL),
    ("quality_report", jobs.quality_report_job, quality.QUALITY_REPORT_SQL),
    ("daily_refresh", jobs.daily_refresh_job, quality.QUALITY_REPORT_SQL),
    ("delivered_orders", jobs.delivered_orders_job, orders.DELIVERED_ORDERS_SQL),
    ("order_delivery_durations", jobs.order_delivery_durations_job, orders.ORDER_DELIVERY_DURATIONS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["small_root", "odd_root"])
def test_matches_sql(spark, request, which, name, job, sql):
    root = request.getfixturevalue(which)
    assert_matches_sql(job(spark, root), root, sql, name)


def test_range_check_bounds(spark):
    values = spark.createDataFrame([(-1,), (0,), (5,), (10,), (11,), (None,)], "v int")

    def got(**kw):
        return sorted(r[0] for r in quality.check_accepted_range(values, "v", **kw).collect())

    assert got(min_value=0) == [-1]
    assert got(min_value=0, inclusive=False) == [-1, 0]
    assert got(max_value=10) == [11]
    assert got(max_value=10, inclusive=False) == [10, 11]
    assert got(min_value=0, max_value=10) == [-1, 11]
    assert got(min_value=0, max_value=10, inclusive=False) == [-1, 0, 10, 11]
    with pytest.raises(ValueError):
        quality.check_accepted_range(values, "v")


def test_row_count_gate(spark):
    t = spark.range(3)
    ok = quality.enforce_row_counts(quality.row_count_report(spark, {"t": 3}, {"t": t}))
    assert [tuple(r) for r in ok.collect()] == [("t", 3, 3, True)]
    with pytest.raises(quality.RowCountGateFailed) as failed:
        quality.enforce_row_counts(quality.row_count_report(spark, {"t": 4, "u": 3}, {"t": t, "u": t}))
    assert_same_rows([tuple(r) for r in failed.value.report.collect()], [("t", 4, 3, False), ("u", 3, 3, True)])
    assert quality.row_count_report(spark, {}, {}).count() == 0


def test_preview_orders(spark, small_root):
    df = jobs.preview_orders_job(spark, small_root)
    rows = df.collect()
    assert len(rows) == 5
    published = jobs.published_orders(spark, small_root)
    assert df.schema == published.schema
    assert df.exceptAll(published).count() == 0


def test_warnings_alone_pass(spark):
    orders_df = spark.createDataFrame(
        [("o1", "delivered", None)], "order_id string, order_status string, order_delivered_customer_date timestamp_ntz"
    )
    checks = [c for c in quality.default_checks() if c.name in ("C4", "C10")]
    report = quality.quality_report({"orders": orders_df}, checks)
    assert {r["status"] for r in report.collect()} == {"warn"}
    assert report.where(F.col("status") == "fail").count() == 0

"""Order, seller, customer and product analytics against their plain-SQL statements."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from helpers import assert_matches_sql, sql_rows
from orderlake import jobs
from orderlake.plans import customers, ingest, orders, products, sellers, sqltext

CASES = [
    ("seller_delivery_performance", jobs.seller_delivery_performance_job, sellers.SELLER_DELIVERY_PERFORMANCE_SQL),
    ("monthly_revenue", jobs.monthly_revenue_job, orders.MONTHLY_REVENUE_SQL),
    ("order_value_summary", jobs.order_value_summary_job, orders.ORDER_VALUE_SUMMARY_SQL),
    ("top_sellers_per_month", jobs.top_sellers_per_month_job, sellers.TOP_SELLERS_PER_MONTH_SQL),
    ("seller_monthly_revenue_running", jobs.seller_monthly_revenue_running_job, sellers.SELLER_MONTHLY_REVENUE_RUNNING_SQL),
    ("customer_order_history", jobs.customer_order_history_job, customers.CUSTOMER_ORDER_HISTORY_SQL),
    ("customer_cohort_retention", jobs.customer_cohort_retention_job, customers.CUSTOMER_COHORT_RETENTION_SQL),
    ("daily_orders_rolling", jobs.daily_orders_rolling_job, orders.DAILY_ORDERS_ROLLING_SQL),
    ("delivery_days_histogram", jobs.delivery_days_histogram_job, orders.DELIVERY_DAYS_HISTOGRAM_SQL),
    ("shipping_limit_breaches", jobs.shipping_limit_breaches_job, sellers.SHIPPING_LIMIT_BREACHES_SQL),
    ("orders_without_items", jobs.orders_without_items_job, orders.ORDERS_WITHOUT_ITEMS_SQL),
    ("top_products_by_orders", jobs.top_products_by_orders_job, products.TOP_PRODUCTS_BY_ORDERS_SQL),
    ("seller_repeat_customers", jobs.seller_repeat_customers_job, sellers.SELLER_REPEAT_CUSTOMERS_SQL),
    ("open_order_backlog", jobs.open_order_backlog_job, orders.OPEN_ORDER_BACKLOG_SQL),
    ("fulfillment_stage_times", jobs.fulfillment_stage_times_job, orders.FULFILLMENT_STAGE_TIMES_SQL),
    ("dedup_loss_report", jobs.dedup_loss_report_job, ingest.DEDUP_LOSS_REPORT_SQL),
    ("late_deliveries_by_weekday", jobs.late_deliveries_by_weekday_job, orders.LATE_DELIVERIES_BY_WEEKDAY_SQL),
    ("revenue_by_order_status", jobs.revenue_by_order_status_job, orders.REVENUE_BY_ORDER_STATUS_SQL),
    ("delivery_days_percentiles", jobs.delivery_days_percentiles_job, orders.DELIVERY_DAYS_PERCENTILES_SQL),
    ("seller_handover_delay_profile", jobs.seller_handover_delay_profile_job, sellers.SELLER_HANDOVER_DELAY_PROFILE_SQL),
    (
        "seller_monthly_delivery_performance",
        jobs.seller_monthly_delivery_performance_job,
        sellers.SELLER_MONTHLY_DELIVERY_PERFORMANCE_SQL,
    ),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["small_root", "odd_root"])
def test_matches_sql(spark, request, which, name, job, sql):
    root = request.getfixturevalue(which)
    assert_matches_sql(job(spark, root), root, sql, name)


@pytest.mark.parametrize("which", ["small_root", "odd_root"])
def test_approx_quantiles_within_rank_error(spark, request, which):
    root = request.getfixturevalue(which)
    approx = {r["purchase_month"]: r for r in jobs.approx_delivery_days_quantiles_job(spark, root).collect()}
    values = {}
    for r in jobs.order_delivery_durations_job(spark, root).where(F.col("actual_delivery_days").isNotNull()).collect():
        values.setdefault(r["purchase_month"], []).append(r["actual_delivery_days"])
    assert set(approx) == set(values)
    for month, vs in values.items():
        vs.sort()
        n = len(vs)
        assert approx[month]["delivered_orders"] == n
        for q, col in ((0.5, "median_days"), (0.9, "p90_days")):
            lo = vs[max(1, math.ceil((q - 0.01) * n)) - 1]
            hi = vs[min(n, math.ceil((q + 0.01) * n)) - 1]
            assert lo - 1e-9 <= approx[month][col] <= hi + 1e-9, (month, q)


@pytest.mark.parametrize("which", ["small_root", "odd_root"])
def test_approx_distinct_counts(spark, request, which):
    root = request.getfixturevalue(which)
    exact = dict(
        sql_rows(
            root,
            sqltext.with_published(
                "SELECT CAST(date_trunc('month', order_purchase_timestamp) AS DATE), count(DISTINCT customer_id) FROM orders GROUP BY 1"
            ),
        )
    )
    got = {r["purchase_month"]: r["approx_customers"] for r in jobs.approx_distinct_customers_by_month_job(spark, root).collect()}
    assert set(got) == set(exact)
    for month, n in exact.items():
        if n < 100:
            assert got[month] == n
        else:
            assert abs(got[month] - n) <= 0.05 * n
    sellers_exact = dict(
        sql_rows(root, sqltext.with_published("SELECT seller_id, count(DISTINCT order_id) FROM items GROUP BY 1"))
    )
    got_sellers = {r["seller_id"]: r["approx_order_count"] for r in jobs.approx_seller_order_counts_job(spark, root).collect()}
    assert set(got_sellers) == set(sellers_exact)
    for seller, n in sellers_exact.items():
        if n < 100:
            assert got_sellers[seller] == n
        else:
            assert abs(got_sellers[seller] - n) <= 0.05 * n


@pytest.mark.parametrize("which", ["small_root", "odd_root"])
def test_stratified_sample(spark, request, which):
    root = request.getfixturevalue(which)
    f = 0.2
    a = jobs.stratified_order_sample_job(spark, root, f, 11)
    b = jobs.stratified_order_sample_job(spark, root, f, 11)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    per_month = {r[0]: r[1] for r in a.groupBy("purchase_month").count().collect()}
    totals = {r[0]: r[1] for r in jobs.order_delivery_durations_job(spark, root).groupBy("purchase_month").count().collect()}
    for month, n in totals.items():
        kept = per_month.get(month, 0)
        assert abs(kept - n * f) <= 4 * math.sqrt(n * f * (1 - f)) + 1, month
    published = jobs.staged_orders(spark, root)
    assert a.drop("purchase_month").exceptAll(published).count() == 0

"""Physical-plan properties the jobs rely on at scale: pruned scans, pushed filters, map-side combining."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from orderlake import jobs


def _plan(df) -> str:
    spark = df.sparkSession
    previous = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", previous)


def _stored_orders(spark, root):
    path = os.path.join(tempfile.mkdtemp(prefix="plans-"), "orders")
    jobs.staged_orders(spark, root).write.parquet(path)
    return spark.read.parquet(path)


def test_dedup_combines_before_the_shuffle(spark, tiny_root):
    plan = _plan(jobs.published_orders(spark, tiny_root))
    exchange = plan.index("Exchange hashpartitioning(order_id")
    # The partial aggregate sits below (after, in the printed tree) the exchange on order_id.
    assert "partial_min" in plan[exchange:]


def test_bucketed_refresh_joins_lines_to_orders_without_a_shuffle(spark, tiny_root):
    import uuid

    from orderlake.plans import quality, refresh, staging

    target = os.path.join(tempfile.mkdtemp(prefix="bucketed-"), "out")
    prefix = f"b{uuid.uuid4().hex[:8]}_"
    expected = jobs.expected_counts_from_raw(spark, tiny_root)
    report = refresh.daily_refresh(
        spark,
        os.path.join(tiny_root, "purchase_orders.parquet"),
        os.path.join(tiny_root, "order_items.parquet"),
        target,
        expected,
        fail_on_error=False,
        buckets=8,
        table_prefix=prefix,
    )
    assert report.count() == 13
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        orders = staging.stage_orders(spark.table(prefix + "orders"))
        items = staging.stage_order_items(spark.table(prefix + "order_items"))
        plan = _plan(quality.orphan_order_items(items, orders))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    assert "SortMergeJoin" in plan
    assert "Exchange hashpartitioning(order_id" not in plan

"""Month-partitioned export, single-month refresh, batch upsert, history and JDBC round trips."""

from __future__ import annotations

import datetime as dt
import tempfile
import uuid

import pytest
from pyspark.sql import functions as F

from helpers import assert_matches_sql, assert_same_rows, spark_rows, sql_rows
from orderlake import jobs
from orderlake.plans import ingest, storage

REMOTE_COUNTS_SQL = storage.REMOTE_TABLE_COUNTS_SQL

CASES = [
    ("partitioned_orders_export", jobs.partitioned_orders_export_job, storage.PARTITIONED_ORDERS_EXPORT_SQL),
    ("upsert_latest_orders", jobs.upsert_latest_orders_job, ingest.PUBLISHED_ORDERS_SQL),
    ("order_version_history", jobs.order_version_history_job, storage.ORDER_VERSION_HISTORY_SQL),
    ("publish_orders_jdbc", jobs.publish_orders_jdbc_job, ingest.PUBLISHED_ORDERS_SQL),
    ("read_orders_jdbc_partitioned", jobs.read_orders_jdbc_partitioned_job, ingest.PUBLISHED_ORDERS_SQL),
    ("remote_table_counts", jobs.remote_table_counts_job, REMOTE_COUNTS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["small_root", "odd_root"])
def test_matches_sql(spark, request, which, name, job, sql):
    root = request.getfixturevalue(which)
    assert_matches_sql(job(spark, root), root, sql, name)


def test_export_reads_back_exactly(spark, tiny_root):
    orders = jobs.published_orders(spark, tiny_root)
    path = tempfile.mkdtemp(prefix="export-") + "/out"
    storage.export_by_purchase_month(orders, path)
    back = storage.read_month_partitioned(spark, path).drop("purchase_month")
    assert_same_rows(spark_rows(back), spark_rows(orders))


def test_upsert_any_order_and_twice(spark, tiny_root):
    raw = jobs.raw_orders(spark, tiny_root)
    dates = sorted(r[0] for r in raw.select(F.to_date("exported_at")).distinct().collect())
    log = tempfile.mkdtemp(prefix="upsert-") + "/log"
    # Merge the later half first, then everything (which skips merged batches), then everything again.
    late = raw.where(F.to_date("exported_at") >= dates[len(dates) // 2])
    storage.merge_export_batches(spark, late, log)
    storage.merge_export_batches(spark, raw, log)
    assert storage.merge_export_batches(spark, raw, log) == []
    assert_same_rows(spark_rows(storage.current_orders(spark, log)), sql_rows(tiny_root, ingest.PUBLISHED_ORDERS_SQL))


def test_compacted_log_reads_the_same(spark, tiny_root):
    raw = jobs.raw_orders(spark, tiny_root)
    dates = sorted(r[0] for r in raw.select(F.to_date("exported_at")).distinct().collect())
    base = tempfile.mkdtemp(prefix="compact-")
    log = base + "/log"
    # Merge the later half, compact, then merge the earlier half: the late-merged older batches still count.
    storage.merge_export_batches(spark, raw.where(F.to_date("exported_at") >= dates[len(dates) // 2]), log)
    covered = storage.compact_upsert_log(spark, log, base + "/snap1")
    assert covered == len(dates) - len(dates) // 2
    storage.merge_export_batches(spark, raw, log)
    expected = sql_rows(tiny_root, ingest.PUBLISHED_ORDERS_SQL)
    assert_same_rows(spark_rows(storage.current_orders(spark, log, base + "/snap1")), expected)
    storage.compact_upsert_log(spark, log, base + "/snap2", previous=base + "/snap1")
    assert_same_rows(spark_rows(storage.current_orders(spark, log, base + "/snap2")), expected)


def test_a_day_split_over_merges_keeps_every_order(spark):
    def export(order_id, status, hour):
        times = ["2024-01-02 10:00:00", None, None, None, "2024-01-20 00:00:00"]
        return (order_id, "c1", status, *times, dt.datetime(2024, 1, 3, hour))

    columns = "order_id string, customer_id string, order_status string, order_purchase_timestamp string, order_approved_at string, "
    columns += "order_delivered_carrier_date string, order_delivered_customer_date string, order_estimated_delivery_date string, exported_at timestamp_ntz"
    morning = spark.createDataFrame([export("o1", "created", 9), export("o3", "created", 9)], columns)
    evening = spark.createDataFrame([export("o2", "created", 18), export("o3", "shipped", 18)], columns)
    expected = [("o1", "created"), ("o2", "created"), ("o3", "shipped")]
    for parts in ([morning, evening], [evening, morning, evening]):
        log = tempfile.mkdtemp(prefix="split-day-") + "/log"
        for part in parts:
            storage.merge_export_batches(spark, part, log)
        assert_same_rows(spark_rows(storage.current_orders(spark, log).select("order_id", "order_status")), expected)

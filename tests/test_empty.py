"""Every job runs on raw tables that have their columns but no rows."""

from __future__ import annotations

import os
import tempfile

import pytest

from orderlake import jobs
from orderlake.schemas import FEED_SCHEMA, RAW_ITEMS_SCHEMA, RAW_ORDERS_SCHEMA

JOB_NAMES = sorted(n for n in dir(jobs) if n.endswith("_job"))
# Learning needs examples: these jobs refuse empty training data.
NEEDS_ROWS = {"late_delivery_model_job", "delivery_days_regression_job", "seller_segments_job"}


@pytest.fixture(scope="module")
def empty_root(spark):
    root = tempfile.mkdtemp(prefix="empty-")
    for name, schema in (
        ("purchase_orders", RAW_ORDERS_SCHEMA),
        ("order_items", RAW_ITEMS_SCHEMA),
        ("order_status_feed", FEED_SCHEMA),
    ):
        spark.createDataFrame([], schema).write.parquet(os.path.join(root, f"{name}.parquet"))
    return root


@pytest.mark.parametrize("name", [n for n in JOB_NAMES if n not in NEEDS_ROWS])
def test_job_on_empty_tables(spark, empty_root, name):
    df = getattr(jobs, name)(spark, empty_root)
    rows = df.collect()
    if name in ("quality_report_job", "daily_refresh_job"):
        assert len(rows) == 13
    elif name == "dedup_loss_report_job":
        assert sorted((r["table_name"], r["raw_rows"], r["kept_rows"]) for r in rows) == [("order_items", 0, 0), ("purchase_orders", 0, 0)]
    elif name == "remote_table_counts_job":
        assert sorted((r["table_name"], r["row_count"]) for r in rows) == [("order_items", 0), ("orders", 0)]
    elif name == "verify_row_counts_job":
        assert [(r["table_name"], r["actual"], r["passed"]) for r in rows] == [("orders", 0, True), ("order_items", 0, True)]
    elif name == "raw_export_profile_job":
        assert len(rows) == 16 and all(tuple(r)[2:] == (0, 0, 0, 0, 0) for r in rows)
    elif name == "warehouse_refresh_job":
        assert {r["object_name"]: r["row_count"] for r in rows if r["row_count"]} == {"quality_report": 13} and len(rows) == 8
    else:
        assert rows == []


@pytest.mark.parametrize("name", sorted(NEEDS_ROWS))
def test_learning_jobs_refuse_empty_tables(spark, empty_root, name):
    with pytest.raises(Exception):
        getattr(jobs, name)(spark, empty_root).collect()

"""The daily refresh end to end: CSV input, the count gate, severities, reruns and the command line."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from helpers import assert_same_rows, spark_rows
from orderlake import jobs
from orderlake.__main__ import main
from orderlake.plans import ingest, quality, refresh

ORDER_HEADER = (
    "exported_at,order_status,order_id,customer_id,order_purchase_timestamp,order_approved_at,"
    "order_delivered_carrier_date,order_delivered_customer_date,order_estimated_delivery_date"
)


def _csv(folder, name, header, rows):
    path = os.path.join(folder, f"{name}.csv")
    with open(path, "w") as f:
        f.write(header + "\n")
        for r in rows:
            f.write(",".join("" if v is None else str(v) for v in r) + "\n")
    return path


def _clean_inputs(folder):
    """Made-up exports that break no error check: one delivered order lacks its delivery time (a warning)."""
    orders = _csv(
        folder,
        "orders",
        ORDER_HEADER,
        [
            ("2018-01-12 03:00:00", "delivered", "o1", "c1", "2018-01-01 00:00:00", "2018-01-01 01:00:00", "2018-01-02 00:00:00", "2018-01-06 12:00:00", "2018-01-11 00:00:00"),
            ("2018-01-12 03:00:00", "delivered", "o2", "c2", "2018-01-31 18:00:00", "2018-01-31 19:00:00", "2018-02-02 00:00:00", None, "2018-02-10 00:00:00"),
            ("2018-01-10 03:00:00", "shipped", "o2", "c2", "2018-01-31 18:00:00", "2018-01-31 19:00:00", "2018-02-02 00:00:00", None, "2018-02-10 00:00:00"),
            ("2018-01-12 03:00:00", "processing", "007", "c3", "2018-03-31 23:59:59", None, None, None, "2018-04-20 00:00:00"),
        ],
    )
    items = _csv(
        folder,
        "items",
        "order_item_id,order_id,seller_id,product_id,price,freight_value,shipping_limit_date",
        [
            (1, "o1", "s1", "p1", "1.00", "500", "2018-01-03 00:00:00"),
            (2, "o1", "s1", "p2", "0.5", "1.00", "2018-01-03 00:00:00"),
            (1, "o2", "s2", "p3", "100", "9.90", "2018-02-03 00:00:00"),
            (1, "o2", "s2", "p3", "100", "9.90", "2018-02-03 00:00:00"),
            (1, "007", "s3", "p4", "12.5", "0", None),
        ],
    )
    return orders, items


def test_csv_binds_by_name_and_keeps_text_ids(spark):
    folder = tempfile.mkdtemp(prefix="refresh-csv-")
    orders_csv, items_csv = _clean_inputs(folder)
    target = os.path.join(folder, "out")
    n = ingest.ingest_orders(spark, orders_csv, target + "/orders", "csv")
    assert n == 3
    rows = {r["order_id"]: r for r in spark.read.parquet(target + "/orders").collect()}
    assert set(rows) == {"o1", "o2", "007"}
    assert rows["o2"]["order_status"] == "delivered"
    assert ingest.ingest_order_items(spark, items_csv, target + "/items", "csv") == 4
    prices = sorted(str(r["price"]) for r in spark.read.parquet(target + "/items").collect())
    assert prices == ["0.50", "1.00", "100.00", "12.50"]


def test_warnings_alone_pass_and_rerun_is_stable(spark):
    folder = tempfile.mkdtemp(prefix="refresh-ok-")
    orders_csv, items_csv = _clean_inputs(folder)
    target = os.path.join(folder, "out")
    expected = {"orders": 3, "order_items": 4}
    report = refresh.daily_refresh(spark, orders_csv, items_csv, target, expected, "csv")
    statuses = {r["check_name"]: r["status"] for r in report.collect()}
    assert statuses["C4"] == "warn" and statuses["C10"] == "warn"
    assert all(s == "pass" for k, s in statuses.items() if k not in ("C4", "C10"))
    layout = refresh.RefreshLayout(target)
    first = {name: spark_rows(spark.read.parquet(layout.path(name))) for name in refresh.MART_BUILDERS}
    refresh.daily_refresh(spark, orders_csv, items_csv, target, expected, "csv")
    for name, rows in first.items():
        assert_same_rows(spark_rows(spark.read.parquet(layout.path(name))), rows, name)


def test_failed_gate_leaves_marts_untouched(spark):
    folder = tempfile.mkdtemp(prefix="refresh-gate-")
    orders_csv, items_csv = _clean_inputs(folder)
    target = os.path.join(folder, "out")
    refresh.daily_refresh(spark, orders_csv, items_csv, target, {"orders": 3, "order_items": 4}, "csv")
    layout = refresh.RefreshLayout(target)
    before = spark_rows(spark.read.parquet(layout.path("delivery_performance")))
    with pytest.raises(quality.RowCountGateFailed) as failed:
        refresh.daily_refresh(spark, orders_csv, items_csv, target, {"orders": 4, "order_items": 4}, "csv")
    report = {r["table_name"]: r for r in failed.value.report.collect()}
    assert report["orders"]["actual"] == 3 and not report["orders"]["passed"]
    assert report["order_items"]["passed"]
    assert_same_rows(spark_rows(spark.read.parquet(layout.path("delivery_performance"))), before)


def test_error_checks_fail_after_the_report_is_written(spark, tiny_root):
    target = tempfile.mkdtemp(prefix="refresh-err-") + "/out"
    expected = jobs.expected_counts_from_raw(spark, tiny_root)
    with pytest.raises(quality.QualityGateFailed) as failed:
        refresh.daily_refresh(
            spark, os.path.join(tiny_root, "purchase_orders.parquet"), os.path.join(tiny_root, "order_items.parquet"), target, expected
        )
    written = spark.read.parquet(refresh.RefreshLayout(target).quality_report)
    assert written.where(F.col("status") == "fail").count() > 0
    assert_same_rows(spark_rows(written), spark_rows(failed.value.report))


def test_command_line_exit_status(spark, tiny_root):
    folder = tempfile.mkdtemp(prefix="refresh-cli-")
    orders_csv, items_csv = _clean_inputs(folder)
    common = ["refresh", "--orders", orders_csv, "--items", items_csv, "--format", "csv"]
    assert main([*common, "--target", folder + "/a", "--expect-orders", "3", "--expect-items", "4"]) == 0
    assert main([*common, "--target", folder + "/b", "--expect-orders", "9", "--expect-items", "4"]) == 1
    out = folder + "/job"
    assert main(["job", "delivery_performance", "--root", tiny_root, "--out", out]) == 0
    assert_same_rows(spark_rows(spark.read.parquet(out)), spark_rows(jobs.delivery_performance_job(spark, tiny_root)))


def test_staging_view_follows_its_replaced_table(spark, tiny_root, tmp_path):
    from orderlake.plans import staging
    from orderlake.sources.tables import stored_relation, write_table

    orders, items = jobs.published_orders(spark, tiny_root), jobs.published_items(spark, tiny_root)
    paths = [str(tmp_path / "orders"), str(tmp_path / "items")]
    write_table(orders.limit(3), paths[0])
    write_table(items, paths[1])
    staging.register_staging_views(spark, *map(stored_relation, paths))
    assert spark.table("stg_orders").count() == 3
    write_table(orders, paths[0])
    assert spark.table("stg_orders").count() == orders.count()
    assert spark.sql("SELECT count(price) FROM stg_order_items").first()[0] == items.where("price IS NOT NULL").count()


def test_command_line_job_fails_with_its_report(spark, tiny_root, tmp_path, monkeypatch):
    from orderlake import __main__ as cli

    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    out = str(tmp_path / "report")
    failed = jobs.quality_report_job(spark, tiny_root).where("status = 'fail'").count()
    assert cli.main(["job", "quality_report", "--root", tiny_root, "--out", out]) == int(failed > 0) == 1

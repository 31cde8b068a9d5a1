"""Runnable jobs, each a function of a session and the folder of raw tables.

The folder holds ``purchase_orders``, ``order_items`` and
``order_status_feed`` as Parquet. Every job reads the whole raw tables it
needs, publishes them as the ingest jobs define, and returns its result as a
DataFrame. Jobs whose definition includes storing a table write it to a fresh
folder under the session's shared checkpoint folder and return what they
read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlake.plans import audit, cube, customer_activity, customers, feed as feeds, feed_orders, graph, ingest, lifecycle, models, marts, orders, products
from orderlake.plans import profile, quality, refresh, report_history, sellers, staging, storage, warehouse
from orderlake.schemas import PUBLISHED_ITEMS_SCHEMA, STAGED_ORDERS_SCHEMA
from orderlake.session import new_work_dir
from orderlake.sources.raw import read_feed, read_raw_items, read_raw_orders, table_path
from orderlake.sources.tables import materialize, publish_view, stored_relation

RAW_ORDERS = "purchase_orders"
RAW_ITEMS = "order_items"
FEED = "order_status_feed"


# ---------------------------------------------------------------- inputs


def raw_orders(spark: SparkSession, root: str) -> DataFrame:
    return read_raw_orders(spark, table_path(root, RAW_ORDERS))


def raw_items(spark: SparkSession, root: str) -> DataFrame:
    return read_raw_items(spark, table_path(root, RAW_ITEMS))


def feed(spark: SparkSession, root: str) -> DataFrame:
    return read_feed(spark, table_path(root, FEED))


def published_orders(spark: SparkSession, root: str) -> DataFrame:
    """Orders as the ingest job publishes them (computed, not stored)."""
    return ingest.publish_orders(raw_orders(spark, root))


def published_items(spark: SparkSession, root: str) -> DataFrame:
    """Order lines as the ingest job publishes them (computed, not stored)."""
    return ingest.publish_order_items(raw_items(spark, root))


def staged_orders(spark: SparkSession, root: str) -> DataFrame:
    return staging.stage_orders(published_orders(spark, root))


def staged_items(spark: SparkSession, root: str) -> DataFrame:
    return staging.stage_order_items(published_items(spark, root))


# ---------------------------------------------------------------- ingest and staging


def ingest_orders_job(spark: SparkSession, root: str) -> DataFrame:
    """Publish the order export in full and return the published table."""
    target = f"{new_work_dir(spark, 'ingest_orders')}/orders"
    ingest.ingest_orders(spark, table_path(root, RAW_ORDERS), target)
    return spark.read.parquet(target)


def ingest_order_items_job(spark: SparkSession, root: str) -> DataFrame:
    """Publish the order-line export in full and return the published table."""
    target = f"{new_work_dir(spark, 'ingest_order_items')}/order_items"
    ingest.ingest_order_items(spark, table_path(root, RAW_ITEMS), target)
    return spark.read.parquet(target)


def stage_orders_job(spark: SparkSession, root: str) -> DataFrame:
    """Publish orders, create the staging view over the published table and return it."""
    target = f"{new_work_dir(spark, 'stage_orders')}/orders"
    ingest.ingest_orders(spark, table_path(root, RAW_ORDERS), target)
    return publish_view(spark, staging.STAGED_ORDERS_VIEW, stored_relation(target), STAGED_ORDERS_SCHEMA)


def stage_order_items_job(spark: SparkSession, root: str) -> DataFrame:
    """Publish order lines, create the staging view over the published table and return it."""
    target = f"{new_work_dir(spark, 'stage_order_items')}/order_items"
    ingest.ingest_order_items(spark, table_path(root, RAW_ITEMS), target)
    return publish_view(spark, staging.STAGED_ITEMS_VIEW, stored_relation(target), PUBLISHED_ITEMS_SCHEMA)


# ---------------------------------------------------------------- marts


def orders_by_status_job(spark: SparkSession, root: str) -> DataFrame:
    out = f"{new_work_dir(spark, 'orders_by_status')}/orders_by_status"
    stored = materialize(marts.orders_by_status(staged_orders(spark, root)), out)
    return stored.orderBy(stored.order_count.desc())


def revenue_by_seller_job(spark: SparkSession, root: str) -> DataFrame:
    out = f"{new_work_dir(spark, 'revenue_by_seller')}/revenue_by_seller"
    stored = materialize(marts.revenue_by_seller(staged_items(spark, root)), out)
    return stored.orderBy(stored.revenue_rank, stored.seller_id)


def delivery_performance_job(spark: SparkSession, root: str) -> DataFrame:
    out = f"{new_work_dir(spark, 'delivery_performance')}/delivery_performance"
    stored = materialize(marts.delivery_performance(staged_orders(spark, root)), out)
    return stored.orderBy(stored.purchase_month.asc_nulls_last())


# ---------------------------------------------------------------- checks and listings


def duplicate_order_ids_job(spark: SparkSession, root: str) -> DataFrame:
    """Order ids in more than one raw export row, before deduplication."""
    return quality.duplicate_keys(raw_orders(spark, root), ["order_id"])


def duplicate_item_keys_job(spark: SparkSession, root: str) -> DataFrame:
    """(order_id, order_item_id) pairs in more than one raw order line."""
    return quality.duplicate_keys(raw_items(spark, root), ["order_id", "order_item_id"])


def null_required_values_job(spark: SparkSession, root: str) -> DataFrame:
    return quality.null_required_values(staged_orders(spark, root), staged_items(spark, root))


def unknown_order_statuses_job(spark: SparkSession, root: str) -> DataFrame:
    return quality.unknown_order_statuses(staged_orders(spark, root))


def orphan_order_items_job(spark: SparkSession, root: str) -> DataFrame:
    return quality.orphan_order_items(staged_items(spark, root), staged_orders(spark, root))


def price_out_of_range_job(spark: SparkSession, root: str) -> DataFrame:
    """Prices not strictly above zero (the default range)."""
    return quality.price_out_of_range(staged_items(spark, root))


def delivered_without_date_job(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_delivered_has_date(staged_orders(spark, root))


def estimate_before_purchase_job(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_estimate_not_before_purchase(staged_orders(spark, root))


def delivery_before_purchase_job(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_delivery_not_before_purchase(staged_orders(spark, root))


def negative_revenue_sellers_job(spark: SparkSession, root: str) -> DataFrame:
    return quality.negative_revenue_sellers(marts.revenue_by_seller(staged_items(spark, root)))


def timestamp_order_violations_job(spark: SparkSession, root: str) -> DataFrame:
    return quality.timestamp_order_violations(staged_orders(spark, root))


def delivered_orders_job(spark: SparkSession, root: str) -> DataFrame:
    return orders.delivered_orders(staged_orders(spark, root))


def order_delivery_durations_job(spark: SparkSession, root: str) -> DataFrame:
    return orders.order_delivery_durations(staged_orders(spark, root))


def preview_orders_job(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """Schema and a handful of published orders."""
    from orderlake.sources.tables import preview

    return preview(published_orders(spark, root), n)


# ---------------------------------------------------------------- gate, report and refresh


def expected_counts_from_raw(spark: SparkSession, root: str) -> dict[str, int]:
    """Rows each published table must hold: the distinct keys of its raw export (NULL is a key)."""
    return {
        "orders": raw_orders(spark, root).select("order_id").distinct().count(),
        "order_items": raw_items(spark, root).select("order_id", "order_item_id").distinct().count(),
    }


def verify_row_counts_job(spark: SparkSession, root: str, expected: dict[str, int] | None = None) -> DataFrame:
    """Publish both tables, then compare their stored counts with ``expected``, by default the distinct raw keys."""
    layout = refresh.RefreshLayout(new_work_dir(spark, "verify_row_counts"))
    ingest.ingest_orders(spark, table_path(root, RAW_ORDERS), layout.orders)
    ingest.ingest_order_items(spark, table_path(root, RAW_ITEMS), layout.order_items)
    try:
        return refresh.verify_row_counts(spark, expected or expected_counts_from_raw(spark, root), layout)
    except quality.RowCountGateFailed as failed:
        return failed.report


def quality_report_job(spark: SparkSession, root: str) -> DataFrame:
    """Publish both tables and the seller mart, then write and return the quality report.

    A failing error check makes the job fail after writing; the written report
    is what this returns.
    """
    layout = refresh.RefreshLayout(new_work_dir(spark, "quality_report"))
    ingest.ingest_orders(spark, table_path(root, RAW_ORDERS), layout.orders)
    ingest.ingest_order_items(spark, table_path(root, RAW_ITEMS), layout.order_items)
    stg_orders = staging.stage_orders(spark.read.parquet(layout.orders))
    stg_items = staging.stage_order_items(spark.read.parquet(layout.order_items))
    revenue = materialize(marts.revenue_by_seller(stg_items), layout.path("revenue_by_seller"))
    report = quality.quality_report({"orders": stg_orders, "order_items": stg_items, "revenue_by_seller": revenue})
    try:
        return quality.write_quality_report(report, layout.quality_report)
    except quality.QualityGateFailed as failed:
        return failed.report


def daily_refresh_job(spark: SparkSession, root: str, expected: dict[str, int] | None = None) -> DataFrame:
    """The whole refresh into a fresh target, gated on ``expected`` rows (by default the distinct raw keys); returns the report."""
    target = new_work_dir(spark, "daily_refresh")
    try:
        return refresh.daily_refresh(
            spark,
            table_path(root, RAW_ORDERS),
            table_path(root, RAW_ITEMS),
            target,
            expected or expected_counts_from_raw(spark, root),
        )
    except quality.QualityGateFailed as failed:
        return failed.report


def audited_publish_job(spark: SparkSession, root: str) -> DataFrame:
    """Publish both exports behind the error checks and list the quarantined rows with the checks they fail."""
    target = new_work_dir(spark, "audited_publish")
    return audit.audited_publish(published_orders(spark, root), published_items(spark, root), target).violations()


def raw_export_profile_job(spark: SparkSession, root: str) -> DataFrame:
    """Missing, malformed, distinct and commonest values of every raw column."""
    return profile.raw_export_profile({RAW_ORDERS: raw_orders(spark, root), RAW_ITEMS: raw_items(spark, root)})


# ---------------------------------------------------------------- order, seller, customer and product analytics


def delivery_time_survival_job(spark: SparkSession, root: str) -> DataFrame:
    return lifecycle.delivery_time_survival(published_orders(spark, root))


def peak_open_orders_job(spark: SparkSession, root: str) -> DataFrame:
    return lifecycle.peak_open_orders(published_orders(spark, root))


def order_stage_sla_report_job(spark: SparkSession, root: str) -> DataFrame:
    return lifecycle.order_stage_sla_report(staged_orders(spark, root), staged_items(spark, root))


def delivery_report_history_job(spark: SparkSession, root: str) -> DataFrame:
    """Store the monthly delivery figures as they stood at every month's end and return them."""
    out = f"{new_work_dir(spark, 'delivery_report_history')}/delivery_report_history"
    return materialize(report_history.delivery_report_history(raw_orders(spark, root)), out)


def revenue_cube_job(spark: SparkSession, root: str) -> DataFrame:
    return cube.revenue_cube(staged_orders(spark, root), staged_items(spark, root))


def customer_rfm_scores_job(spark: SparkSession, root: str) -> DataFrame:
    """Scores of all customers; their values are stored first, as each score reads them."""
    values = customer_activity.customer_values(staged_orders(spark, root), staged_items(spark, root))
    return customer_activity.customer_rfm_scores(materialize(values, f"{new_work_dir(spark, 'customer_rfm_scores')}/customers"))


def active_customers_any_period_job(spark: SparkSession, root: str) -> DataFrame:
    return customer_activity.active_customers_any_period(staged_orders(spark, root))


def seller_delivery_performance_job(spark: SparkSession, root: str) -> DataFrame:
    return sellers.seller_delivery_performance(staged_items(spark, root), staged_orders(spark, root))


def monthly_revenue_job(spark: SparkSession, root: str) -> DataFrame:
    return orders.monthly_revenue(staged_orders(spark, root), staged_items(spark, root))


def order_value_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return orders.order_value_summary(staged_orders(spark, root), staged_items(spark, root))


def top_sellers_per_month_job(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    return sellers.top_sellers_per_month(staged_items(spark, root), staged_orders(spark, root), k)


def seller_monthly_revenue_running_job(spark: SparkSession, root: str) -> DataFrame:
    return sellers.seller_monthly_revenue_running(staged_items(spark, root), staged_orders(spark, root))


def customer_order_history_job(spark: SparkSession, root: str) -> DataFrame:
    return customers.customer_order_history(staged_orders(spark, root), staged_items(spark, root))


def customer_cohort_retention_job(spark: SparkSession, root: str) -> DataFrame:
    return customers.customer_cohort_retention(staged_orders(spark, root))


def daily_orders_rolling_job(spark: SparkSession, root: str) -> DataFrame:
    return orders.daily_orders_rolling(staged_orders(spark, root))


def delivery_days_histogram_job(spark: SparkSession, root: str) -> DataFrame:
    return orders.delivery_days_histogram(staged_orders(spark, root))


def shipping_limit_breaches_job(spark: SparkSession, root: str) -> DataFrame:
    return sellers.shipping_limit_breaches(staged_items(spark, root), staged_orders(spark, root))


def orders_without_items_job(spark: SparkSession, root: str) -> DataFrame:
    return orders.orders_without_items(staged_orders(spark, root), staged_items(spark, root))


def top_products_by_orders_job(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    return products.top_products_by_orders(staged_items(spark, root), k)


def seller_monthly_delivery_performance_job(spark: SparkSession, root: str) -> DataFrame:
    return sellers.seller_monthly_delivery_performance(staged_items(spark, root), staged_orders(spark, root))


def seller_handover_delay_profile_job(spark: SparkSession, root: str) -> DataFrame:
    return sellers.seller_handover_delay_profile(staged_items(spark, root), staged_orders(spark, root))


def seller_repeat_customers_job(spark: SparkSession, root: str) -> DataFrame:
    return sellers.seller_repeat_customers(staged_items(spark, root), staged_orders(spark, root))


def open_order_backlog_job(spark: SparkSession, root: str) -> DataFrame:
    return orders.open_order_backlog(published_orders(spark, root))


def fulfillment_stage_times_job(spark: SparkSession, root: str) -> DataFrame:
    return orders.fulfillment_stage_times(staged_orders(spark, root))


def dedup_loss_report_job(spark: SparkSession, root: str) -> DataFrame:
    return ingest.dedup_loss_report(raw_orders(spark, root), raw_items(spark, root))


def late_deliveries_by_weekday_job(spark: SparkSession, root: str) -> DataFrame:
    return orders.late_deliveries_by_weekday(staged_orders(spark, root))


def revenue_by_order_status_job(spark: SparkSession, root: str) -> DataFrame:
    return orders.revenue_by_order_status(staged_orders(spark, root), staged_items(spark, root))


def delivery_days_percentiles_job(spark: SparkSession, root: str) -> DataFrame:
    return orders.delivery_days_percentiles(staged_orders(spark, root))


def approx_delivery_days_quantiles_job(spark: SparkSession, root: str) -> DataFrame:
    return orders.approx_delivery_days_quantiles(staged_orders(spark, root))


def approx_distinct_customers_by_month_job(spark: SparkSession, root: str) -> DataFrame:
    return orders.approx_distinct_customers_by_month(staged_orders(spark, root))


def approx_seller_order_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return sellers.approx_seller_order_counts(staged_items(spark, root))


def stratified_order_sample_job(spark: SparkSession, root: str, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    return orders.stratified_order_sample(staged_orders(spark, root), fraction, seed)


# ---------------------------------------------------------------- status feed


def status_transition_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return feeds.status_transition_counts(feed(spark, root))


def feed_event_lag_stats_job(spark: SparkSession, root: str) -> DataFrame:
    return feeds.feed_event_lag_stats(feed(spark, root))


def feed_table_reconciliation_job(spark: SparkSession, root: str) -> DataFrame:
    """Feed orders whose latest status disagrees with, or is missing from, the published orders."""
    return feeds.feed_table_reconciliation(feeds.latest_status(feed(spark, root)), published_orders(spark, root))


def delivery_problem_impact_job(spark: SparkSession, root: str) -> DataFrame:
    return feed_orders.delivery_problem_impact(feed(spark, root), staged_orders(spark, root))


def feed_status_at_export_job(spark: SparkSession, root: str) -> DataFrame:
    return feed_orders.feed_status_at_export(raw_orders(spark, root), feed(spark, root))


def complete_orders_from_feed_job(spark: SparkSession, root: str) -> DataFrame:
    """Store the published orders brought up to date from the feed and return them."""
    out = f"{new_work_dir(spark, 'complete_orders_from_feed')}/orders"
    return materialize(feed_orders.complete_orders_from_feed(published_orders(spark, root), feed(spark, root)), out)


def _feed_source(root: str) -> str:
    from orderlake.streaming.common import file_source_pattern

    return file_source_pattern(table_path(root, FEED))


def stream_event_dedup_job(spark: SparkSession, root: str) -> DataFrame:
    """Copy the feed, read as a stream, into a table holding each event once."""
    from orderlake.streaming import feed_streams

    work = new_work_dir(spark, "stream_event_dedup")
    feed_streams.start_event_dedup(spark, _feed_source(root), f"{work}/events", f"{work}/_checkpoint")
    return feed_streams.event_dedup_table(spark, f"{work}/events")


def late_event_quarantine_job(spark: SparkSession, root: str) -> DataFrame:
    """Route feed events more than two days late to a quarantine table and return that table."""
    from orderlake.streaming import feed_streams

    work = new_work_dir(spark, "late_event_quarantine")
    paths = feed_streams.QuarantinePaths(f"{work}/events", f"{work}/quarantine")
    feed_streams.start_late_event_quarantine(spark, _feed_source(root), paths, f"{work}/_checkpoint")
    return feed_streams.quarantine_table(spark, paths)


def stream_status_counts_hourly_job(spark: SparkSession, root: str) -> DataFrame:
    """Events per hour of event time and status from the feed read as a stream."""
    from orderlake.streaming import feed_streams

    work = new_work_dir(spark, "stream_status_counts_hourly")
    feed_streams.start_hourly_status_counts(spark, _feed_source(root), f"{work}/counts", f"{work}/_checkpoint", final_path=f"{work}/final")
    return feed_streams.hourly_status_counts(spark, f"{work}/counts")


def stream_order_status_latest_job(spark: SparkSession, root: str) -> DataFrame:
    """Each order's current status, upserted from the feed read as a stream."""
    from orderlake.streaming import feed_streams

    work = new_work_dir(spark, "stream_order_status_latest")
    feed_streams.start_latest_status(spark, _feed_source(root), f"{work}/latest", f"{work}/_checkpoint")
    return feed_streams.latest_status_table(spark, f"{work}/latest")


# ---------------------------------------------------------------- storage


def partitioned_orders_export_job(spark: SparkSession, root: str) -> DataFrame:
    """Write published orders partitioned by purchase month and report rows per partition."""
    path = f"{new_work_dir(spark, 'partitioned_orders_export')}/orders_by_month"
    return storage.export_by_purchase_month(published_orders(spark, root), path)


def refresh_month_partition_job(spark: SparkSession, root: str) -> DataFrame:
    """Store the delivery performance mart, then recompute its latest purchase month in place."""
    import datetime as dt
    import uuid

    from pyspark.sql import functions as F

    work = new_work_dir(spark, "refresh_month_partition")
    table = f"delivery_performance_{uuid.uuid4().hex[:12]}"
    stored_orders = materialize(staged_orders(spark, root), f"{work}/orders")
    storage.store_delivery_performance(spark, stored_orders, table, f"{work}/delivery_performance")
    latest = stored_orders.agg(F.max("order_purchase_timestamp")).first()[0]
    month = dt.date(latest.year, latest.month, 1) if latest else dt.date(1970, 1, 1)
    return storage.refresh_month(spark, stored_orders, table, month)


def upsert_latest_orders_job(spark: SparkSession, root: str) -> DataFrame:
    """Merge the order export as daily batches into an upsert log and return the current orders."""
    log = f"{new_work_dir(spark, 'upsert_latest_orders')}/orders_log"
    storage.merge_export_batches(spark, raw_orders(spark, root), log)
    return storage.current_orders(spark, log)


def order_version_history_job(spark: SparkSession, root: str) -> DataFrame:
    return storage.order_version_history(raw_orders(spark, root))


# ---------------------------------------------------------------- relational database


def embedded_database(spark: SparkSession, name: str) -> warehouse.Database:
    """A fresh database embedded in this process, in a new work folder.

    It is visible only to this process, which suits single-machine runs and
    tests; on a cluster give the jobs a shared database instead.
    """
    work = new_work_dir(spark, name)
    local = work[len("file:"):] if work.startswith("file:") else work
    if "://" in local:
        raise ValueError("an embedded database needs a local folder; pass a shared database instead")
    return warehouse.Database(f"jdbc:derby:{local}/db;create=true", {"driver": "org.apache.derby.jdbc.EmbeddedDriver"})


def publish_orders_jdbc_job(spark: SparkSession, root: str, database: warehouse.Database | None = None) -> DataFrame:
    """Publish orders to a database table twice, with a view on it in between, and read it back."""
    from orderlake.sources import jdbc

    db = database or embedded_database(spark, "publish_orders_jdbc")
    orders_df = published_orders(spark, root)
    jdbc.publish_table(orders_df, db.url, "orders", db.props)
    if not jdbc.has_view(spark, db.url, "orders_view", db.props):
        jdbc.execute(spark, db.url, "CREATE VIEW orders_view AS SELECT * FROM orders", db.props)
    jdbc.publish_table(orders_df, db.url, "orders", db.props)
    jdbc.read_table(spark, db.url, "orders_view", db.props).count()
    return jdbc.read_table(spark, db.url, "orders", db.props)


def read_orders_jdbc_partitioned_job(spark: SparkSession, root: str, parts: int = 4, database: warehouse.Database | None = None) -> DataFrame:
    """Publish orders to a database table, then read it back in parallel purchase-time ranges."""
    from orderlake.sources import jdbc

    db = database or embedded_database(spark, "read_orders_jdbc_partitioned")
    jdbc.publish_table(published_orders(spark, root), db.url, "orders", db.props)
    return jdbc.read_table_in_ranges(spark, db.url, "orders", db.props, "order_purchase_timestamp", parts)


def remote_table_counts_job(spark: SparkSession, root: str, database: warehouse.Database | None = None) -> DataFrame:
    """Publish orders and items to a database, then count both tables inside it."""
    from orderlake.sources import jdbc

    db = database or embedded_database(spark, "remote_table_counts")
    jdbc.publish_table(published_orders(spark, root), db.url, "orders", db.props)
    jdbc.publish_table(published_items(spark, root), db.url, "order_items", db.props)
    return jdbc.remote_counts(spark, db.url, ["orders", "order_items"], db.props)


def warehouse_refresh_job(
    spark: SparkSession, root: str, database: warehouse.Database | None = None, expected: dict[str, int] | None = None
) -> DataFrame:
    """Refresh a warehouse database, gated on ``expected`` rows (by default the distinct raw keys), and list what it holds.

    A failing error check makes the refresh fail once all is written; the list is returned even then.
    """
    db = database or embedded_database(spark, "warehouse_refresh")
    try:
        return warehouse.warehouse_refresh(raw_orders(spark, root), raw_items(spark, root), db, expected or expected_counts_from_raw(spark, root))
    except quality.QualityGateFailed as failed:
        return failed.report


# ---------------------------------------------------------------- export file streams


def stream_ingest_order_extracts_job(spark: SparkSession, root: str) -> DataFrame:
    """Upsert the order export, read as a stream of files, into the orders table."""
    from orderlake.streaming import file_streams
    from orderlake.streaming.common import file_source_pattern

    work = new_work_dir(spark, "stream_ingest_order_extracts")
    source = file_source_pattern(table_path(root, RAW_ORDERS))
    file_streams.start_order_extract_ingest(spark, source, f"{work}/orders_log", f"{work}/_checkpoint")
    return file_streams.ingested_orders(spark, f"{work}/orders_log")


def stream_seller_revenue_job(spark: SparkSession, root: str) -> DataFrame:
    """Seller revenue maintained from the order-line export read as a stream of files."""
    from orderlake.streaming import file_streams
    from orderlake.streaming.common import file_source_pattern

    work = new_work_dir(spark, "stream_seller_revenue")
    source = file_source_pattern(table_path(root, RAW_ITEMS))
    file_streams.start_seller_revenue(spark, source, f"{work}/lines_log", f"{work}/sellers_log", f"{work}/_checkpoint")
    return file_streams.seller_revenue_table(spark, f"{work}/sellers_log")


def stream_overdue_shipments_job(spark: SparkSession, root: str) -> DataFrame:
    """Alerts for orders shipped but not delivered within fifteen days, from the feed read as a stream."""
    from orderlake.streaming import feed_streams

    work = new_work_dir(spark, "stream_overdue_shipments")
    feed_streams.start_overdue_shipments(spark, _feed_source(root), f"{work}/times", f"{work}/_checkpoint", alerts_path=f"{work}/alerts")
    return feed_streams.overdue_shipments(spark, f"{work}/times")


# ---------------------------------------------------------------- graph


def seller_order_components_job(spark: SparkSession, root: str) -> DataFrame:
    return graph.seller_order_components(staged_items(spark, root))


# ---------------------------------------------------------------- predictive jobs


def _store_metrics(spark: SparkSession, metrics: dict, path: str) -> None:
    spark.createDataFrame([{k: float(v) for k, v in metrics.items()}]).coalesce(1).write.mode("overwrite").parquet(path)


def late_delivery_model_job(spark: SparkSession, root: str) -> DataFrame:
    """Fit the late-delivery classifier, store it with its held-out AUC, and score the open orders."""
    work = new_work_dir(spark, "late_delivery_model")
    fitted = models.late_delivery_model(staged_orders(spark, root), staged_items(spark, root), f"{work}/model")
    _store_metrics(spark, fitted.metrics, f"{work}/metrics")
    return fitted.scores


def delivery_days_regression_job(spark: SparkSession, root: str) -> DataFrame:
    """Fit the delivery-days regression, store it with its held-out errors, and predict the open orders."""
    work = new_work_dir(spark, "delivery_days_regression")
    fitted = models.delivery_days_regression(staged_orders(spark, root), staged_items(spark, root), f"{work}/model")
    _store_metrics(spark, fitted.metrics, f"{work}/metrics")
    return fitted.scores


def seller_segments_job(spark: SparkSession, root: str) -> DataFrame:
    return models.seller_segments(staged_orders(spark, root), staged_items(spark, root))


def monthly_order_forecast_job(spark: SparkSession, root: str) -> DataFrame:
    return models.monthly_order_forecast(staged_orders(spark, root), staged_items(spark, root))

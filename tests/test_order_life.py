"""Order life, customer activity, feed and audit jobs: against their plain-SQL statements, and on rows worked out by hand."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from helpers import assert_matches_sql
from orderlake import jobs
from orderlake.operators.asof import last_event_before
from orderlake.plans import audit, cube, customer_activity, feed_orders, ingest, lifecycle, profile, quality, report_history
from orderlake.schemas import FEED_SCHEMA, ORDER_TIME_COLUMNS, PUBLISHED_ITEMS_SCHEMA, RAW_ITEMS_SCHEMA, RAW_ORDERS_SCHEMA

CASES = [
    ("audited_publish", jobs.audited_publish_job, audit.AUDITED_PUBLISH_SQL),
    ("raw_export_profile", jobs.raw_export_profile_job, profile.RAW_EXPORT_PROFILE_SQL),
    ("delivery_time_survival", jobs.delivery_time_survival_job, lifecycle.DELIVERY_TIME_SURVIVAL_SQL),
    ("peak_open_orders", jobs.peak_open_orders_job, lifecycle.PEAK_OPEN_ORDERS_SQL),
    ("order_stage_sla_report", jobs.order_stage_sla_report_job, lifecycle.ORDER_STAGE_SLA_REPORT_SQL),
    ("delivery_report_history", jobs.delivery_report_history_job, report_history.DELIVERY_REPORT_HISTORY_SQL),
    ("revenue_cube", jobs.revenue_cube_job, cube.REVENUE_CUBE_SQL),
    ("customer_rfm_scores", jobs.customer_rfm_scores_job, customer_activity.CUSTOMER_RFM_SCORES_SQL),
    ("active_customers_any_period", jobs.active_customers_any_period_job, customer_activity.ACTIVE_CUSTOMERS_ANY_PERIOD_SQL),
    ("delivery_problem_impact", jobs.delivery_problem_impact_job, feed_orders.DELIVERY_PROBLEM_IMPACT_SQL),
    ("feed_status_at_export", jobs.feed_status_at_export_job, feed_orders.FEED_STATUS_AT_EXPORT_SQL),
    ("complete_orders_from_feed", jobs.complete_orders_from_feed_job, feed_orders.COMPLETE_ORDERS_FROM_FEED_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["small_root", "odd_root"])
def test_matches_sql(spark, request, which, name, job, sql):
    root = request.getfixturevalue(which)
    assert_matches_sql(job(spark, root), root, sql, name)


def day(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def raw_orders(spark, *rows):
    """Raw orders from (order_id, customer, status, purchased, approved, carrier, delivered, estimate, exported); times as text."""
    return spark.createDataFrame([(*r[:8], day(r[8])) for r in rows], RAW_ORDERS_SCHEMA)


def order(i, status="delivered", bought="2024-01-01 00:00:00", delivered=None, estimate=None, customer="c", approved=None, carrier=None, exported="2024-03-01"):
    return (i, customer, status, bought, approved, carrier, delivered, estimate, exported)


def lines(spark, *rows):
    """Published lines from (order_id, line, seller, deadline, price)."""
    return spark.createDataFrame([(o, n, "p", s, limit and day(limit), price, None) for o, n, s, limit, price in rows], PUBLISHED_ITEMS_SCHEMA)


def money(text: str):
    from decimal import Decimal

    return Decimal(text)


def test_survival_counts_open_orders_until_their_present_age(spark):
    orders = ingest.publish_orders(raw_orders(
        spark,
        order("a", delivered="2024-01-02 00:00:00"),  # one day
        order("b", delivered="2024-01-03 23:59:59"),  # two days
        order("c", "shipped", bought="2024-02-28 12:00:00"),  # open for a day and a half, in another month
        order("d", "shipped", bought="2024-01-01 00:00:00"),  # open for 60 days
        order("e", "canceled"), order("f", delivered="2023-12-31 00:00:00"), order("g", bought=None),
        order("h", "canceled", delivered="2024-01-03 00:00:00"),  # delivered all the same
    ))
    got = {(r.elapsed_days, r.at_risk, r.delivered): r.undelivered_share for r in lifecycle.delivery_time_survival(orders).collect()}
    assert set(got) == {(1, 4, 1), (2, 3, 2)}
    assert math.isclose(got[1, 4, 1], 3 / 4) and math.isclose(got[2, 3, 2], 1 / 4)
    # As of January 2nd, noon, only one is delivered.
    early = lifecycle.delivery_time_survival(orders, day("2024-01-02T12:00:00")).collect()
    assert [(r.elapsed_days, r.at_risk, r.delivered) for r in early] == [(1, 3, 1)]


def test_peak_takes_changes_of_one_moment_together_and_carries_months(spark):
    orders = ingest.publish_orders(raw_orders(
        spark,
        order("a", bought="2024-01-10 00:00:00", delivered="2024-01-12 00:00:00"),
        order("b", bought="2024-01-12 00:00:00"),  # opens as a closes
        order("c", bought="2024-01-20 08:00:00", delivered="2024-03-01 00:00:00"),
        order("d", bought="2024-01-05 00:00:00", delivered="2024-01-05 00:00:00"),  # never open
        order("e", "unavailable"),
    ))
    got = [tuple(r) for r in lifecycle.peak_open_orders(orders).orderBy("month").collect()]
    assert got == [(dt.date(2024, 1, 1), 2, day("2024-01-20T08:00:00")), (dt.date(2024, 2, 1), 2, day("2024-02-01")), (dt.date(2024, 3, 1), 1, day("2024-03-01"))]


def test_stages_are_judged_over_orders_that_reached_them(spark):
    orders = ingest.publish_orders(raw_orders(
        spark,
        order("a", approved="2024-01-02 00:00:00", carrier="2024-01-03 00:00:00", delivered="2024-01-05 00:00:00", estimate="2024-01-05 00:00:00"),
        order("b", approved="2024-01-02 00:00:01", carrier="2024-01-03 00:00:01", delivered="2024-01-05 00:00:00", estimate="2024-01-04 00:00:00"),
        order("c", carrier="2024-01-09 00:00:00", delivered="2024-01-05 00:00:00"),
    ))
    items = lines(spark, ("a", 1, "s", "2024-01-03", None), ("a", 2, "s", "2024-01-09", None), ("b", 1, "s", "2024-01-03", None), ("b", 2, "s", "2024-01-09", None), ("c", 1, "s", None, None))
    got = lifecycle.order_stage_sla_report(orders, items).collect()
    assert [tuple(map(str, r)) for r in got] == [("2024-01-01", "3", "2", "50.00", "2", "50.00", "3", "66.67")]


def test_notes_are_cut_into_sentences_at_any_white_space(spark):
    at = day("2024-01-01")
    notes = [(1, "a", " Roda  furada.\tAtraso. Roda\nfurada. "), (1, "a", " Roda  furada.\tAtraso. Roda\nfurada. "), (2, "a", "Atraso."), (3, "b", "Atraso.x 1.5"), (4, "new", "Atraso."), (5, "b", " \n"), (6, "b", None)]
    feed = spark.createDataFrame([(i, o, "shipped", at, at, "carrier_api", note) for i, o, note in notes], FEED_SCHEMA)
    orders = ingest.publish_orders(raw_orders(spark, order("a", delivered="2024-01-05 00:00:00", estimate="2024-01-04 00:00:00"), order("b")))
    got = {tuple(map(str, r)) for r in feed_orders.delivery_problem_impact(feed, orders).collect()}
    assert got == {("Roda furada.", "1", "1", "1", "1", "100.00"), ("Atraso.", "3", "2", "1", "1", "100.00"), ("Atraso.x 1.5", "1", "1", "0", "0", "None")}


def test_last_event_is_found_for_a_key_spread_over_many_partitions(spark):
    # Made-up events: one key has nearly all of them, with long gaps between the rows that ask.
    events = [("hot", 10 * i, i, f"e{i}") for i in range(500)] + [("hot", 50, 9000, "tie"), ("cold", 5, 1, "c"), (None, 1, 1, "lost")]
    rows = [("hot", t) for t in (-1, 0, 50, 55, 2001, 9999, 9999)] + [("hot", 10_000 + i) for i in range(200)] + [("cold", 4), ("cold", 5), ("none", 9), (None, 9)]
    asked = spark.createDataFrame(rows, "k string, t long")
    told = spark.createDataFrame(events, "k string, t long, id long, name string")

    def latest(key, t):
        seen = [(e[1], e[2], e[3]) for e in events if e[0] == key is not None and e[1] <= t]
        return max(seen)[2] if seen else None

    for partitions in (1, 16):
        got = last_event_before(asked, told, "k", "t", "id", partitions)
        assert sorted((str(r.k), r.t, str(r.event and r.event.name)) for r in got.collect()) == sorted((str(k), t, str(latest(k, t))) for k, t in rows)


def test_feed_fills_gaps_and_overrides_only_older_exports(spark):
    event = lambda i, o, status, at: (i, o, status, day(at + "+00:00"), day(at + "+00:00"), "checkout", None)
    feed = spark.createDataFrame(
        [event(1, "a", "shipped", "2024-02-01T00:00:00"), event(2, "a", "delivered", "2024-03-01T00:00:01"), event(3, "b", "canceled", "2024-03-01T00:00:00"), event(4, "new", "created", "2024-03-05T00:00:00")],
        FEED_SCHEMA,
    )
    orders = ingest.publish_orders(raw_orders(spark, order("a", "shipped", carrier="2024-01-30 00:00:00"), order("b", "shipped"), order("c", None)))
    got = {r.order_id: r for r in feed_orders.complete_orders_from_feed(orders, feed).collect()}
    a = got["a"]
    assert (a.order_status, a.order_delivered_carrier_date, a.order_delivered_customer_date) == ("delivered", day("2024-01-30"), day("2024-03-01T00:00:01"))
    assert (got["b"].order_status, got["c"].order_status, got["new"].order_status, got["new"].exported_at) == ("shipped", None, "created", None)
    assert {k: r.updated_from_feed for k, r in got.items()} == {"a": True, "b": False, "c": False, "new": True}


def test_uniqueness_checks_find_duplicates(spark):
    orders = spark.createDataFrame([("a", "shipped"), ("a", "created"), ("b", "shipped"), (None, "shipped"), (None, "shipped")], "order_id string, order_status string")
    assert [tuple(r) for r in quality.check_unique(orders, "order_id").collect()] == [("a", 2)]
    items = spark.createDataFrame([("a", 1), ("a", 1), ("a", 1), ("a", 2), ("a", None), ("a", None), (None, 1), (None, 1)], "order_id string, order_item_id int")
    assert [tuple(r) for r in quality.check_unique_composite(items, ["order_id", "order_item_id"]).collect()] == [("a", 1, 3)]
    # The report counts them too, on tables that were not deduplicated.
    tables = {"orders": orders, "order_items": items}
    checks = [c for c in quality.default_checks() if c.name in ("C1", "C9")]
    assert [(r.check_name, r.failures, r.status) for r in quality.quality_report(tables, checks).collect()] == [("C1", 1, "fail"), ("C9", 1, "fail")]


def test_profile_counts_malformed_and_repeated_text(spark):
    orders = raw_orders(spark, order("a", estimate="30/01/2024"), order("a", estimate="2024-02-30 00:00:00"), order("a", estimate="30/01/2024"), order("", estimate=""), order(None))
    items = spark.createDataFrame([("a", 1, "p", "s", None, price, None) for price in ("12.5", "12.50", "12,5", "12,5", None)], RAW_ITEMS_SCHEMA)
    got = {(r.table_name, r.column_name): tuple(r)[2:] for r in profile.raw_export_profile({"orders": orders, "items": items}).collect()}
    assert len(got) == 9 + 7 and set(ORDER_TIME_COLUMNS) <= {column for _, column in got}
    assert got["orders", "order_estimated_delivery_date"] == (5, 1, 4, 3, 2) and got["orders", "order_id"] == (5, 1, 0, 2, 3)
    assert got["items", "price"] == (5, 1, 2, 3, 2) and got["items", "freight_value"] == (5, 5, 0, 0, 0)

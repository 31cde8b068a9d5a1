"""Feed analytics and feed streams: plain-SQL statements, batch definitions and restarts."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from helpers import assert_matches_sql
from orderlake import jobs
from orderlake.schemas import FEED_SCHEMA
from orderlake.streaming import feed_streams


def _land_in_parts(spark, root, landing, parts):
    """Split the feed into ``parts`` files that mix early and late events, so files land out of event order."""
    events = jobs.feed(spark, root).withColumn("part", F.pmod(F.xxhash64("event_id", "received_at"), F.lit(parts)))
    paths = []
    for i in range(parts):
        path = os.path.join(landing, f"part-{i:03d}")
        events.where(F.col("part") == i).drop("part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _event(event_id, order_id, status, happened, received=None):
    return (event_id, order_id, status, happened, received or happened, "carrier_api", None)


def _land(spark, events):
    base = tempfile.mkdtemp(prefix="feed-events-")
    spark.createDataFrame(events, FEED_SCHEMA).coalesce(1).write.parquet(f"{base}/in/a")
    return base


def test_alert_due_exactly_when_another_status_ends_the_feed(spark):
    shipped = dt.datetime(2024, 5, 1, 12)
    events = [_event(1, "late", "shipped", shipped), _event(2, "other", "created", shipped + dt.timedelta(days=15))]
    base = _land(spark, events)
    feed_streams.start_overdue_shipments(spark, f"{base}/in/*", f"{base}/log", f"{base}/ck")
    assert [r.order_id for r in feed_streams.overdue_shipments(spark, f"{base}/log").collect()] == ["late"]


def test_half_a_second_over_two_days_is_too_late(spark):
    happened = dt.datetime(2024, 5, 1, 12)
    events = [_event(i, "o", "shipped", happened, happened + dt.timedelta(days=2, milliseconds=ms)) for i, ms in ((1, 0), (2, 500))]
    base = _land(spark, events)
    feed_streams.start_hourly_status_counts(spark, f"{base}/in/*", f"{base}/log", f"{base}/ck")
    assert [r.events for r in feed_streams.hourly_status_counts(spark, f"{base}/log").collect()] == [1]


def test_alerts_and_final_hours_are_sent_once(spark):
    """Three restarts: each alert and each final hour comes with the batch that makes it certain, and never again."""
    start = dt.datetime(2024, 5, 1, 12)
    after = lambda **kw: start + dt.timedelta(**kw)
    batches = [
        [_event(1, "slow", "shipped", start), _event(2, "fast", "shipped", start), _event(3, "fast", "delivered", after(days=3))],
        [_event(4, "other", "created", after(days=15)), _event(1, "slow", "shipped", start)],
        # "old" lands after its deadline has passed; "slow" is reported as delivered in time, too late to stop its alert
        [_event(5, "old", "shipped", after(hours=-1)), _event(6, "slow", "delivered", after(days=14), after(days=15)), _event(7, "other", "shipped", after(days=16))],
    ]
    base = tempfile.mkdtemp(prefix="feed-once-")
    alerts, hours = [], []
    for i, events in enumerate(batches):
        spark.createDataFrame(events, FEED_SCHEMA).coalesce(1).write.parquet(f"{base}/in/{i}")
        feed_streams.start_overdue_shipments(spark, f"{base}/in/*", f"{base}/times", f"{base}/ck1", alerts_path=f"{base}/alerts")
        feed_streams.start_hourly_status_counts(spark, f"{base}/in/*", f"{base}/counts", f"{base}/ck2", final_path=f"{base}/hours")
        alerts.append(sorted(r.order_id for r in spark.read.parquet(f"{base}/alerts").collect()))
        hours.append(sorted((r.window_start, r.order_status, r.events) for r in spark.read.parquet(f"{base}/hours").collect()))
    assert alerts == [[], ["slow"], ["old", "slow"]]
    assert [r.order_id for r in feed_streams.overdue_shipments(spark, f"{base}/times").collect()] == ["old"]
    first = (start, "shipped", 2)
    delivered = (after(days=3), "delivered", 1)
    assert hours[0] == [first] and hours[1] == [first, delivered]
    assert hours[2] == [(after(hours=-1), "shipped", 1), first, delivered]

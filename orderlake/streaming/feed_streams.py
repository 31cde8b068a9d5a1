"""Streaming jobs over the order status feed.

The feed redelivers events as exact copies, at any later time, so every job
keeps each event id once. Dedup that must remember every id keeps its state
in Spark's state store, which is partitioned across executors and
checkpointed; run large feeds with the RocksDB state store provider.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderlake.plans.feed import arrived_after, lag_seconds
from orderlake.schemas import FEED_SCHEMA
from orderlake.streaming.common import BATCH_COLUMN, current_rows, file_stream, log_batch, log_writer, publish_once, read_log, start

TWO_DAYS_SECONDS = 48 * 3600


def feed_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return file_stream(spark, source, FEED_SCHEMA, max_files_per_trigger=max_files_per_trigger)


# ---------------------------------------------------------------- exactly-once copy


def start_event_dedup(spark: SparkSession, source: str, target: str, checkpoint: str, once: bool = True, **opts) -> StreamingQuery:
    """Append each distinct event to ``target`` exactly once, all seven columns unchanged.

    The file sink commits each micro-batch through its own log, and the
    checkpoint remembers both the files read and the event ids seen, so a
    restart neither skips nor repeats an event.
    """
    events = feed_stream(spark, source, opts.get("max_files_per_trigger")).dropDuplicates(["event_id"])
    writer = events.writeStream.format("parquet").outputMode("append").option("path", target)
    return start(writer, checkpoint, once)


def event_dedup_table(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.schema(FEED_SCHEMA).parquet(target)


# ---------------------------------------------------------------- late-event quarantine


QUARANTINE_COLUMNS = ("event_id", "order_id", "order_status", "event_time", "received_at", "lateness_seconds")


@dataclass(frozen=True)
class QuarantinePaths:
    main: str
    quarantine: str


def start_late_event_quarantine(
    spark: SparkSession,
    source: str,
    paths: QuarantinePaths,
    checkpoint: str,
    max_lateness_seconds: int = TWO_DAYS_SECONDS,
    once: bool = True,
    **opts,
) -> StreamingQuery:
    """Route events arriving more than ``max_lateness_seconds`` after they happened to a quarantine table.

    Each micro-batch writes its timely and its late events to its own folder
    of each table, so a replayed batch replaces what an interrupted attempt left.
    """
    events = (
        feed_stream(spark, source, opts.get("max_files_per_trigger"))
        .dropDuplicates(["event_id"])
        .withColumn("lateness_seconds", lag_seconds().cast("long"))
    )
    main_log = log_writer(paths.main)
    quarantine_log = log_writer(paths.quarantine)

    def route(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        late = arrived_after(max_lateness_seconds)
        main_log(batch.where(~late).select(*FEED_SCHEMA.fieldNames()), batch_id)
        quarantine_log(batch.where(late).select(*QUARANTINE_COLUMNS), batch_id)
        batch.unpersist()

    return start(events.writeStream.foreachBatch(route), checkpoint, once)


def quarantine_table(spark: SparkSession, paths: QuarantinePaths) -> DataFrame:
    return read_log(spark, paths.quarantine).select(*QUARANTINE_COLUMNS)


def main_table(spark: SparkSession, paths: QuarantinePaths) -> DataFrame:
    return read_log(spark, paths.main).select(*FEED_SCHEMA.fieldNames())


# ---------------------------------------------------------------- hourly counts


def start_hourly_status_counts(
    spark: SparkSession,
    source: str,
    log_path: str,
    checkpoint: str,
    max_lateness_seconds: int = TWO_DAYS_SECONDS,
    once: bool = True,
    final_path: str | None = None,
    **opts,
) -> StreamingQuery:
    """Count events per UTC hour of event time and status, leaving out events more than two days late.

    Whether an event is late depends on its own two times only, so files may
    land in any order and no watermark drops an event. Each micro-batch
    upserts the windows it changed into the log.

    With ``final_path``, each window is also appended to that table, once, when
    the feed has reached the time after which its events are too late. If files
    land out of order, an event may still change a window after that; the log
    then has the right count.
    """
    counted = (
        feed_stream(spark, source, opts.get("max_files_per_trigger"))
        .where(~arrived_after(max_lateness_seconds))
        .dropDuplicates(["event_id"])
        .groupBy(F.window("event_time", "1 hour"), "order_status")
        .agg(F.count(F.lit(1)).alias("events"), F.max("received_at").alias("last_received"))
        .select(
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            "order_status",
            "events",
            "last_received",
        )
    )

    def upsert(batch: DataFrame, batch_id: int) -> None:
        log_batch(batch, log_path, batch_id)
        if final_path is not None:
            final = _newly_final(batch.sparkSession, log_path, batch_id, max_lateness_seconds)
            publish_once(final, final_path, ["window_start", "order_status"], batch_id)

    return start(counted.writeStream.outputMode("update").foreachBatch(upsert), checkpoint, once)


def _newly_final(spark: SparkSession, log_path: str, batch_id: int, max_lateness_seconds: int) -> DataFrame:
    """Windows that became final with this batch, or that it changed when they were final already."""
    log = read_log(spark, log_path).where(F.col(BATCH_COLUMN) <= batch_id)
    before, now = _reached(log, "last_received", batch_id)
    closes = F.unix_micros("window_end") + max_lateness_seconds * 1_000_000
    touched = log.where((closes <= now) & ((closes > before) | (F.col(BATCH_COLUMN) == batch_id)))
    latest = touched.groupBy("window_start", "window_end", "order_status").agg(F.max_by("events", BATCH_COLUMN).alias("events"))
    return latest.select("window_start", "window_end", "order_status", "events")


def _reached(log: DataFrame, time: str, batch_id: int) -> tuple[int, int]:
    """The latest ``time`` in the log, in microseconds, before a batch and with it; the smallest number where there is none."""
    micros = F.unix_micros(time)
    earlier = F.max(F.when(F.col(BATCH_COLUMN) < batch_id, micros))
    row = log.agg(earlier.alias("before"), F.max(micros).alias("now")).first()
    return tuple(-(2**63) if reached is None else reached for reached in row)


def hourly_status_counts(spark: SparkSession, log_path: str, snapshot_path: str | None = None) -> DataFrame:
    """The current count of every window; with a snapshot from ``compact_log`` only later batches are read."""
    rows = current_rows(spark, log_path, ["window_start", "order_status"], snapshot_path)
    return rows.select("window_start", "window_end", "order_status", "events")


# ---------------------------------------------------------------- current status per order


LATEST_COLUMNS = ("order_id", "order_status", "event_time", "event_id", "event_count")


def start_latest_status(spark: SparkSession, source: str, log_path: str, checkpoint: str, once: bool = True, **opts) -> StreamingQuery:
    """Maintain each order's current status: the event with the greatest (event time, event id).

    A streaming aggregation holds the current row and distinct-event count of
    every order in the state store; each micro-batch upserts the orders it
    changed into the log, so an older late event never replaces a newer one
    and a redelivered event changes nothing.
    """
    latest = F.max_by(F.struct("order_status", "event_time", "event_id"), F.struct("event_time", "event_id"))
    current = (
        feed_stream(spark, source, opts.get("max_files_per_trigger"))
        .dropDuplicates(["event_id"])
        .groupBy("order_id")
        .agg(latest.alias("l"), F.count(F.lit(1)).alias("event_count"))
        .select(
            "order_id",
            F.col("l.order_status").alias("order_status"),
            F.col("l.event_time").alias("event_time"),
            F.col("l.event_id").alias("event_id"),
            "event_count",
        )
    )
    writer = current.writeStream.outputMode("update").foreachBatch(log_writer(log_path))
    return start(writer, checkpoint, once)


def latest_status_table(spark: SparkSession, log_path: str, snapshot_path: str | None = None) -> DataFrame:
    """Each order's current status; with a snapshot from ``compact_log`` only later batches are read."""
    return current_rows(spark, log_path, ["order_id"], snapshot_path).select(*LATEST_COLUMNS)


# ---------------------------------------------------------------- overdue shipments


OVERDUE_AFTER_DAYS = 15


def start_overdue_shipments(
    spark: SparkSession,
    source: str,
    log_path: str,
    checkpoint: str,
    once: bool = True,
    alerts_path: str | None = None,
    days: int = OVERDUE_AFTER_DAYS,
    **opts,
) -> StreamingQuery:
    """Log what alerts need: per micro-batch and order, the earliest shipped and delivered times and the latest event time.

    These are minima and maxima, so a redelivered event, a replayed batch or
    files that land out of order change nothing, and no state is kept.

    With ``alerts_path``, each order's alert is also appended to that table,
    once, by the batch with which the feed reaches its deadline. An alert that
    was sent stays there, even if a delivery in time is reported later;
    :func:`overdue_shipments` then leaves it out.
    """

    def log_times(batch: DataFrame, batch_id: int) -> None:
        earliest = lambda status: F.min(F.when(F.col("order_status") == status, F.col("event_time")))
        times = batch.groupBy("order_id").agg(
            earliest("shipped").alias("shipped_at"), earliest("delivered").alias("delivered_at"), F.max("event_time").alias("last_event")
        )
        log_batch(times, log_path, batch_id)
        if alerts_path is not None:
            publish_once(_newly_overdue(batch.sparkSession, log_path, batch_id, days), alerts_path, ["order_id"], batch_id)

    events = feed_stream(spark, source, opts.get("max_files_per_trigger"))
    return start(events.writeStream.foreachBatch(log_times), checkpoint, once)


def overdue_shipments(spark: SparkSession, log_path: str, days: int = OVERDUE_AFTER_DAYS) -> DataFrame:
    """One alert per order shipped but not delivered within ``days`` days, once the feed has reached that deadline.

    An order appears when an event of any order is at or after its deadline.
    A delivery in time that arrives later takes the alert back.
    """
    log = read_log(spark, log_path)
    feed_end = log.agg(F.unix_micros(F.max("last_event"))).first()[0]
    return _overdue(log, feed_end, days)


def _newly_overdue(spark: SparkSession, log_path: str, batch_id: int, days: int) -> DataFrame:
    """Alerts that may have become due with this batch: orders in it, and those whose deadline the feed reached with it."""
    log = read_log(spark, log_path).where(F.col(BATCH_COLUMN) <= batch_id)
    before, now = _reached(log, "last_event", batch_id)
    deadline = F.unix_micros("shipped_at") + days * 86_400_000_000
    candidates = log.where((F.col(BATCH_COLUMN) == batch_id) | ((deadline > before) & (deadline <= now))).select("order_id").distinct()
    return _overdue(log.join(candidates, "order_id", "left_semi"), now, days)


def _overdue(log: DataFrame, feed_end: int | None, days: int) -> DataFrame:
    """Orders of the log that were shipped, whose deadline is at or before ``feed_end``, and that were not delivered by then."""
    orders = log.groupBy("order_id").agg(F.min("shipped_at").alias("shipped_at"), F.min("delivered_at").alias("delivered_at"))
    alerts = orders.where("shipped_at IS NOT NULL").withColumn("deadline", F.timestamp_micros(F.unix_micros("shipped_at") + days * 86_400_000_000))
    due = F.unix_micros("deadline") <= F.lit(feed_end)
    in_time = F.coalesce(F.col("delivered_at") <= F.col("deadline"), F.lit(False))
    return alerts.where(due & ~in_time).select("order_id", "shipped_at", "deadline")

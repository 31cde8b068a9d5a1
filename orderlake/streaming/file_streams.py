"""Streaming jobs over export files as they land.

Both jobs keep one defined row per key with the same survivor rule as the
batch ingest, held as a streaming aggregation in the state store: the
minimum of a struct that encodes the survivor order. That rule is a total
order, so files may land in any order, and a restart from the checkpoint
gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderlake.functions.numbers import money_cents, rounded_ratio
from orderlake.operators.dedup import keep_first_per_key
from orderlake.plans import ingest
from orderlake.schemas import ITEM_KEY, ORDER_KEY, PUBLISHED_ITEMS_SCHEMA, PUBLISHED_ORDERS_SCHEMA, RAW_ITEMS_SCHEMA, RAW_ORDERS_SCHEMA
from orderlake.streaming.common import (
    BATCH_COLUMN,
    current_rows,
    file_stream,
    latest_per_key,
    log_batch,
    log_writer,
    read_log,
    start,
)


# ---------------------------------------------------------------- order extracts


def start_order_extract_ingest(
    spark: SparkSession, source: str, log_path: str, checkpoint: str, fmt: str = "parquet", once: bool = True, **opts
) -> StreamingQuery:
    """Upsert each landed order export file into the orders table, latest export winning.

    Files are read with the fixed export schema bound by column name. Every
    micro-batch logs the orders whose surviving row changed.
    """
    raw = file_stream(spark, source, RAW_ORDERS_SCHEMA, fmt, opts.get("max_files_per_trigger"))
    current = keep_first_per_key(ingest.type_orders(raw), ORDER_KEY, ingest.ORDER_SURVIVOR)
    writer = current.writeStream.outputMode("update").foreachBatch(log_writer(log_path))
    return start(writer, checkpoint, once)


def ingested_orders(spark: SparkSession, log_path: str, snapshot_path: str | None = None) -> DataFrame:
    """The orders table maintained by :func:`start_order_extract_ingest`.

    With a snapshot from :func:`~orderlake.streaming.common.compact_log`, only
    the batches after it are read from the log.
    """
    if snapshot_path is not None:
        return current_rows(spark, log_path, list(ORDER_KEY), snapshot_path).select(*PUBLISHED_ORDERS_SCHEMA.fieldNames())
    return latest_per_key(read_log(spark, log_path, PUBLISHED_ORDERS_SCHEMA), list(ORDER_KEY)).select(
        *PUBLISHED_ORDERS_SCHEMA.fieldNames()
    )


# ---------------------------------------------------------------- seller revenue


SELLER_COLUMNS = ("seller_id", "total_revenue", "order_count", "avg_order_value")


def _seller_rows(lines: DataFrame) -> DataFrame:
    per_seller = lines.groupBy("seller_id").agg(
        F.sum("price").alias("total_revenue"),
        F.count_distinct("order_id").alias("order_count"),
    )
    return per_seller.select(
        "seller_id",
        "total_revenue",
        "order_count",
        rounded_ratio(money_cents("total_revenue"), F.col("order_count") * 100).alias("avg_order_value"),
    )


def start_seller_revenue(
    spark: SparkSession,
    source: str,
    lines_log: str,
    sellers_log: str,
    checkpoint: str,
    fmt: str = "parquet",
    once: bool = True,
    lines_snapshot: str | None = None,
    **opts,
) -> StreamingQuery:
    """Keep seller revenue and order counts current as order-line files land.

    A streaming aggregation keeps the surviving line per (order_id,
    order_item_id), so a conflicting line landing later can replace an
    earlier one. Each micro-batch logs the changed lines, then recomputes only
    the sellers they touch: the sellers of the new lines and the sellers
    those lines held before. Both lookups first narrow the line log with
    semi-joins (to the changed keys, then to keys that ever carried a touched
    seller) before taking latest versions. A seller left without lines is
    logged as removed. With ``lines_snapshot`` (written by
    :func:`~orderlake.streaming.common.compact_log` over ``lines_log``), the
    lookups start from the snapshot and read only the batches after it.
    """
    raw = file_stream(spark, source, RAW_ITEMS_SCHEMA, fmt, opts.get("max_files_per_trigger"))
    current = keep_first_per_key(ingest.type_items(raw), ITEM_KEY, ingest.ITEM_SURVIVOR)
    key = list(ITEM_KEY)

    def apply(changed: DataFrame, batch_id: int) -> None:
        session = changed.sparkSession
        log_batch(changed, lines_log, batch_id)
        log = read_log(session, lines_log, PUBLISHED_ITEMS_SCHEMA)
        if lines_snapshot is not None:
            snapshot = session.read.parquet(lines_snapshot)
            through = snapshot.agg(F.max(BATCH_COLUMN)).first()[0]
            if through is not None:
                log = snapshot.unionByName(log.where(F.col(BATCH_COLUMN) > through))
        keys = changed.select(*key).distinct()
        same_key = [log[k].eqNullSafe(keys[k]) for k in key]
        # Sellers that the changed lines held before this batch: only those keys' history is read.
        earlier = log.where(F.col(BATCH_COLUMN) < batch_id).join(keys, same_key, "left_semi")
        touched = changed.select("seller_id").unionByName(latest_per_key(earlier, key).select("seller_id")).distinct()
        # Current lines of the touched sellers: keys that ever carried one of them, at their latest version.
        upto = log.where(F.col(BATCH_COLUMN) <= batch_id)
        candidates = upto.join(touched, upto["seller_id"].eqNullSafe(touched["seller_id"]), "left_semi").select(*key).distinct()
        history = upto.join(candidates, [upto[k].eqNullSafe(candidates[k]) for k in key], "left_semi")
        current_lines = latest_per_key(history, key)
        lines = current_lines.join(touched, current_lines["seller_id"].eqNullSafe(touched["seller_id"]), "left_semi")
        rows = _seller_rows(lines).withColumn("removed", F.lit(False))
        gone = touched.join(rows, touched["seller_id"].eqNullSafe(rows["seller_id"]), "left_anti").select(
            "seller_id",
            F.lit(None).cast("decimal(28,2)").alias("total_revenue"),
            F.lit(None).cast("long").alias("order_count"),
            F.lit(None).cast("decimal(38,2)").alias("avg_order_value"),
            F.lit(True).alias("removed"),
        )
        log_batch(rows.unionByName(gone), sellers_log, batch_id)

    writer = current.writeStream.outputMode("update").foreachBatch(apply)
    return start(writer, checkpoint, once)


def seller_revenue_table(spark: SparkSession, sellers_log: str) -> DataFrame:
    """Current seller revenue: the latest logged row per seller, removed sellers left out."""
    latest = latest_per_key(read_log(spark, sellers_log), ["seller_id"])
    return latest.where(~F.col("removed")).select(*SELLER_COLUMNS)

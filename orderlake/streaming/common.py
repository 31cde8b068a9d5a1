"""Stream sources, triggers and the upsert log shared by the streaming jobs.

Every stream keeps its progress in a checkpoint folder, so a stopped job
restarts from the first unprocessed file. Upserts are kept as a log of
micro-batch outputs, one folder per batch id; writing a batch replaces only
its own folder, so a batch replayed after a failure rewrites the same rows.
The current table is the latest logged row per key.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from orderlake.sources.tables import read_if_stored

BATCH_COLUMN = "batch_id"


def file_source_pattern(path: str) -> str:
    """Path pattern a file stream can watch for one file or one folder.

    A stream source must name a folder or a pattern; wrapping the last path
    element in braces turns a single file (or folder) into a one-entry pattern.
    """
    head, _, last = path.rstrip("/").rpartition("/")
    if any(ch in last for ch in "*?[{"):
        return path
    return f"{head}/{{{last}}}"


def file_stream(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Files landing under ``path`` read as a stream with ``schema``.

    Parquet binds columns by name. CSV files must carry a header naming the
    schema's columns in order.
    """
    reader = spark.readStream.schema(schema).format(fmt)
    if fmt == "csv":
        # CSV binds the schema by position; checking the header against the
        # schema's names makes a reordered or renamed file fail instead of
        # silently swapping columns.
        reader = reader.option("header", True).option("enforceSchema", False)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.load(path)


def start(writer: DataStreamWriter, checkpoint: str, once: bool = True, interval: str = "1 minute") -> StreamingQuery:
    """Start a stream; with ``once`` process everything available, then stop and wait for it."""
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime=interval)
    query = writer.start()
    if once:
        query.awaitTermination()
    return query


def log_batch(batch: DataFrame, log_path: str, batch_id: int) -> None:
    """Store one micro-batch's rows in its own folder of the log, replacing a previous attempt."""
    batch.write.mode("overwrite").parquet(f"{log_path.rstrip('/')}/{BATCH_COLUMN}={int(batch_id)}")


def log_writer(log_path: str) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        log_batch(batch, log_path, batch_id)

    return write


def publish_once(rows: DataFrame, path: str, key: Sequence[str], batch_id: int) -> None:
    """Append the rows whose ``key`` no earlier batch has published; a replayed batch replaces its own rows."""
    published = read_if_stored(rows.sparkSession, path)
    if published is not None:
        earlier = published.where(F.col(BATCH_COLUMN) < batch_id).select(*key)
        rows = rows.join(earlier, list(key), "left_anti")
    log_batch(rows, path, batch_id)


def read_log(spark: SparkSession, log_path: str, schema: T.StructType | None = None) -> DataFrame:
    """All logged rows with their batch id; an empty log reads as no rows."""
    stored = read_if_stored(spark, log_path)
    if stored is not None:
        return stored
    if schema is None:
        raise FileNotFoundError(f"no batch has been logged under {log_path}")
    return spark.createDataFrame([], T.StructType([*schema.fields, T.StructField(BATCH_COLUMN, T.IntegerType())]))


def latest_per_key(log: DataFrame, key: Sequence[str]) -> DataFrame:
    """The row of the greatest batch id per key (merge on read), without the batch id."""
    payload = [c for c in log.columns if c not in key and c != BATCH_COLUMN]
    latest = F.max_by(F.struct(*payload), F.col(BATCH_COLUMN))
    return log.groupBy(*key).agg(latest.alias("__row")).select(*key, *[F.col(f"__row.{c}").alias(c) for c in payload])


def compact_log(
    spark: SparkSession,
    log_path: str,
    key: Sequence[str],
    snapshot_path: str,
    through: int | None = None,
    previous: str | None = None,
) -> int:
    """Store the latest row per key over batches up to ``through`` as a snapshot; return ``through``.

    Micro-batch ids only grow, so a reader needs the snapshot plus the batches
    after ``through`` (:func:`current_rows`). Nothing is removed from the log.
    Compact only committed batches: by default all batches but the newest,
    which a running stream may still be writing. Building on a ``previous``
    snapshot reads only the batches after it.
    """
    if previous is not None and previous.rstrip("/") == snapshot_path.rstrip("/"):
        raise ValueError("write the new snapshot to a new folder; the previous one is read while writing")
    log = read_log(spark, log_path)
    if through is None:
        newest = log.agg(F.max(BATCH_COLUMN)).first()[0]
        through = -1 if newest is None else newest - 1
    rows = current_rows(spark, log_path, key, previous, upto=through)
    rows.withColumn(BATCH_COLUMN, F.lit(int(through))).write.mode("overwrite").parquet(snapshot_path)
    return int(through)


def current_rows(
    spark: SparkSession, log_path: str, key: Sequence[str], snapshot_path: str | None = None, upto: int | None = None
) -> DataFrame:
    """Latest row per key from an optional snapshot and the log batches after it (up to ``upto``)."""
    log = read_log(spark, log_path)
    if snapshot_path is not None:
        snapshot = spark.read.parquet(snapshot_path)
        through = snapshot.agg(F.max(BATCH_COLUMN)).first()[0]
        if through is not None:
            log = log.where(F.col(BATCH_COLUMN) > through)
        log = snapshot.unionByName(log)
    if upto is not None:
        log = log.where(F.col(BATCH_COLUMN) <= upto)
    return latest_per_key(log, key)

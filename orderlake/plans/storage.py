"""Storage jobs: month-partitioned exports, single-month mart refresh, batch upserts and history.

Partitioned tables let a reader prune to the months it asks for and let a
refresh replace one month without touching the others.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlake.functions.times import month_start, ntz_literal
from orderlake.operators.dedup import keep_first_per_key
from orderlake.operators.sequence import sequence_context
from orderlake.plans import ingest, marts, sqltext
from orderlake.schemas import ORDER_KEY, ORDER_TIME_COLUMNS, PUBLISHED_ORDERS_SCHEMA
from orderlake.sources.tables import read_if_stored

PURCHASED = "order_purchase_timestamp"
MONTH = "purchase_month"


# ---------------------------------------------------------------- month-partitioned export


def export_by_purchase_month(orders: DataFrame, path: str, files_per_month: int = 4) -> DataFrame:
    """Write the orders under one sub-folder per purchase month, replacing ``path``; return rows per partition.

    Rows are hash-distributed on (month, order id bucket), so a large month is
    written by several tasks instead of one, and each task writes few files.
    """
    with_month = orders.withColumn(MONTH, month_start(PURCHASED))
    bucket = F.pmod(F.xxhash64("order_id"), F.lit(max(1, int(files_per_month))))
    with_month.repartition(F.col(MONTH), bucket).write.mode("overwrite").partitionBy(MONTH).parquet(path)
    spark = orders.sparkSession
    schema = T.StructType([*orders.schema.fields, T.StructField(MONTH, T.DateType())])
    stored = spark.read.schema(schema).parquet(path)
    return stored.groupBy(MONTH).agg(F.count(F.lit(1)).alias("row_count"))


def read_month_partitioned(spark: SparkSession, path: str, schema: T.StructType = PUBLISHED_ORDERS_SCHEMA) -> DataFrame:
    """Read a month-partitioned export back with its month column typed as a date."""
    return spark.read.schema(T.StructType([*schema.fields, T.StructField(MONTH, T.DateType())])).parquet(path)


# ---------------------------------------------------------------- single-month refresh


MART_COLUMNS = (
    "order_count",
    "delivered_order_count",
    "avg_actual_delivery_days",
    "avg_estimated_delivery_days",
    "late_delivery_rate_pct",
)


def store_delivery_performance(spark: SparkSession, orders: DataFrame, table: str, path: str) -> DataFrame:
    """Build the delivery performance mart and store it as table ``table`` at ``path``, partitioned by month."""
    mart = marts.delivery_performance(orders)
    mart.write.mode("overwrite").partitionBy(MONTH).option("path", path).saveAsTable(table)
    return read_stored_mart(spark, table)


def read_stored_mart(spark: SparkSession, table: str) -> DataFrame:
    return spark.table(table).select(MONTH, *MART_COLUMNS)


def refresh_month(spark: SparkSession, orders: DataFrame, table: str, month: dt.date) -> DataFrame:
    """Recompute month ``month`` of the stored mart from the orders purchased in it; leave other months alone.

    Only orders purchased within the month are read (a range filter on the
    purchase time, which reaches the scan). The month's partition is replaced
    by a static-partition overwrite, which also removes it when the month has
    no purchases.
    """
    first = dt.date(month.year, month.month, 1)
    following = dt.date(first.year + first.month // 12, first.month % 12 + 1, 1)
    in_month = orders.where(
        (F.col(PURCHASED) >= ntz_literal(first)) & (F.col(PURCHASED) < ntz_literal(following))
    )
    view = f"__month_refresh_{abs(hash((table, first))) % 10**9}"
    marts.delivery_performance(in_month).select(*MART_COLUMNS).createOrReplaceTempView(view)
    spark.sql(
        f"INSERT OVERWRITE TABLE {table} PARTITION ({MONTH} = DATE'{first.isoformat()}') "
        f"SELECT {', '.join(MART_COLUMNS)} FROM {view}"
    )
    spark.catalog.dropTempView(view)
    return read_stored_mart(spark, table)


# ---------------------------------------------------------------- batch upsert


BATCH_DATE = "batch_date"
BATCH_KEY = "batch_key"
LOG_SCHEMA = T.StructType([*PUBLISHED_ORDERS_SCHEMA.fields, T.StructField(BATCH_DATE, T.DateType()), T.StructField(BATCH_KEY, T.StringType())])


def read_upsert_log(spark: SparkSession, log_path: str) -> DataFrame:
    """The merged batches with their date and key; a log with no batch yet reads as no rows."""
    stored = read_if_stored(spark, log_path, LOG_SCHEMA)
    return stored if stored is not None else spark.createDataFrame([], LOG_SCHEMA)


def merge_export_batches(spark: SparkSession, raw_orders: DataFrame, log_path: str) -> list[dt.date]:
    """Merge the order export, split into daily batches by ``exported_at``, into the upsert log.

    A batch is known by its date, row count and the sum of its rows' hashes.
    The log keeps every batch it has not met, so a day may arrive in several
    parts, in any order, and merging the same rows again changes nothing. The
    new batches of a call are stored together, each reduced to its survivor
    per order, in a folder named after them; a stopped merge that runs again
    replaces what it left. Returns the dates of the batches merged.
    """
    typed = ingest.type_orders(raw_orders).withColumn(BATCH_DATE, F.to_date("exported_at"))
    content = F.sum(F.xxhash64(*PUBLISHED_ORDERS_SCHEMA.fieldNames()).cast("decimal(38,0)"))
    key = F.concat_ws("/", F.col(BATCH_DATE).cast("string"), F.count(F.lit(1)).cast("string"), content.cast("string"))
    found = {r[BATCH_KEY]: r[BATCH_DATE] for r in typed.groupBy(BATCH_DATE).agg(key.alias(BATCH_KEY)).collect()}
    done = {r[0] for r in read_upsert_log(spark, log_path).select(BATCH_KEY).distinct().collect()}
    pending = sorted(found.keys() - done)
    if not pending:
        return []
    batches = spark.createDataFrame([(found[k], k) for k in pending], f"__date date, {BATCH_KEY} string")
    rows = typed.join(F.broadcast(batches), F.col(BATCH_DATE).eqNullSafe(F.col("__date"))).drop("__date")
    name = hashlib.sha256("\n".join(pending).encode()).hexdigest()[:32]
    survivors = keep_first_per_key(rows, [*ORDER_KEY, BATCH_DATE, BATCH_KEY], ingest.ORDER_SURVIVOR)
    survivors.select(LOG_SCHEMA.fieldNames()).write.mode("overwrite").parquet(f"{log_path.rstrip('/')}/merge={name}")
    return sorted(found[k] for k in pending if found[k] is not None)


def current_orders(spark: SparkSession, log_path: str, snapshot_path: str | None = None) -> DataFrame:
    """The upserted orders table: per order, the survivor over every merged batch.

    The survivor order (latest export first, then the smallest row) is a total
    order, so merging batches in any order, or twice, gives the same table.
    With a snapshot from :func:`compact_upsert_log`, only batches the snapshot
    does not cover are read from the log.
    """
    log = read_upsert_log(spark, log_path)
    if snapshot_path is not None:
        covered = spark.read.parquet(f"{snapshot_path}/batches")
        pending = log.join(covered, BATCH_KEY, "left_anti")
        rows = spark.read.schema(PUBLISHED_ORDERS_SCHEMA).parquet(f"{snapshot_path}/orders").unionByName(
            pending.select(*PUBLISHED_ORDERS_SCHEMA.fieldNames())
        )
    else:
        rows = log.select(*PUBLISHED_ORDERS_SCHEMA.fieldNames())
    return keep_first_per_key(rows, ORDER_KEY, ingest.ORDER_SURVIVOR)


def compact_upsert_log(spark: SparkSession, log_path: str, snapshot_path: str, previous: str | None = None) -> int:
    """Store the current orders as a snapshot at ``snapshot_path`` with the keys of the batches it covers.

    Readers then merge only newer batches onto the snapshot. Nothing is
    removed: the log keeps every batch, and a batch merged after the snapshot,
    whatever its date, is not in the covered list and is still read. Building
    on a ``previous`` snapshot reads only the batches it does not cover.
    Returns the number of batches covered.
    """
    if previous is not None and previous.rstrip("/") == snapshot_path.rstrip("/"):
        raise ValueError("write the new snapshot to a new folder; the previous one is read while writing")
    log = read_upsert_log(spark, log_path)
    batches = log.select(BATCH_KEY).distinct()
    write_orders = current_orders(spark, log_path, previous)
    write_orders.write.mode("overwrite").parquet(f"{snapshot_path}/orders")
    batches.write.mode("overwrite").parquet(f"{snapshot_path}/batches")
    return spark.read.parquet(f"{snapshot_path}/batches").count()


# ---------------------------------------------------------------- version history


def order_version_history(raw_orders: DataFrame) -> DataFrame:
    """Each order's distinct exported versions in order, with validity intervals.

    Exact copies are collapsed first. Versions are ordered by exported_at, then
    the other columns ascending with NULLs last (a NULL flag precedes each tie
    column). Numbering and the next version's time come from
    :func:`~orderlake.operators.sequence.sequence_context`, which spreads an
    order with very many versions over several tasks.
    """
    versions = ingest.type_orders(raw_orders.where(F.col("order_id").isNotNull()).distinct())
    ties = ("customer_id", "order_status", *ORDER_TIME_COLUMNS)
    flagged = versions.select("*", *[F.col(c).isNull().alias(f"__null_{c}") for c in ties])
    order = ["exported_at", *[x for c in ties for x in (f"__null_{c}", c)]]
    ctx = sequence_context(flagged, "order_id", order, next_columns=["exported_at"])
    return ctx.select(
        "order_id",
        F.col("position").cast("int").alias("version_no"),
        "order_status",
        *ORDER_TIME_COLUMNS,
        F.col("exported_at").alias("valid_from"),
        F.col("next_exported_at").alias("valid_to"),
        (F.col("position") == F.col("key_rows")).alias("is_current"),
    )


# ---------------------------------------------------------------- plain-SQL statements

PARTITIONED_ORDERS_EXPORT_SQL = sqltext.with_published(
    f"SELECT {sqltext.month('order_purchase_timestamp')} AS purchase_month, count(*) AS row_count FROM orders GROUP BY 1"
)

ORDER_VERSION_HISTORY_SQL = f"""
WITH v AS (
    SELECT order_id, customer_id, order_status,
           {', '.join(sqltext.ts(c) + ' AS ' + c for c in ORDER_TIME_COLUMNS)}, exported_at
    FROM (SELECT DISTINCT * FROM purchase_orders WHERE order_id IS NOT NULL)
), n AS (
    SELECT *, row_number() OVER w AS version_no, lead(exported_at) OVER w AS valid_to, count(*) OVER (PARTITION BY order_id) AS total
    FROM v WINDOW w AS (PARTITION BY order_id ORDER BY exported_at ASC NULLS LAST, customer_id ASC NULLS LAST,
                        order_status ASC NULLS LAST, {', '.join(c + ' ASC NULLS LAST' for c in ORDER_TIME_COLUMNS)})
)
SELECT order_id, CAST(version_no AS INTEGER) AS version_no, order_status, {', '.join(ORDER_TIME_COLUMNS)},
       exported_at AS valid_from, valid_to, version_no = total AS is_current
FROM n
"""

REMOTE_TABLE_COUNTS_SQL = sqltext.with_published(
    "SELECT 'orders' AS table_name, count(*) AS row_count FROM published_orders "
    "UNION ALL SELECT 'order_items', count(*) FROM items"
)

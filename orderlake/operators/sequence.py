"""Neighbours and positions of rows within a key, without putting a whole key in one task.

Rows are range-partitioned by (key, order columns), so a key with very many
rows is spread over consecutive partitions, and the rows of one key always
form one contiguous run of partitions. Within a partition, windows find each
row's neighbours and position. Only a key that starts or ends a partition can
continue into another one, so the corrections come from the first and last
row of every partition and from row counts of those boundary keys: at most
two small rows per partition, collected and broadcast back. The ranged table
is checkpointed to the shared folder, so every pass sees the same ranges.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

PART = "__part"


def sequence_context(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    prev_columns: Sequence[str] = (),
    next_columns: Sequence[str] = (),
    partitions: int | None = None,
) -> DataFrame:
    """Add ``prev_<c>``, ``next_<c>``, ``position`` (1-based) and ``key_rows`` for each row.

    Rows are ordered by ``order`` ascending (NULLs first) within their ``key``;
    the first row of a key has NULL ``prev_`` values and the last NULL
    ``next_`` values. Rows should be distinct on (key, order columns).
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort = [F.col(key), *[F.col(c) for c in order]]
    ranged = df.repartitionByRange(n, *sort).withColumn(PART, F.spark_partition_id()).checkpoint()

    carried = list(dict.fromkeys([key, *order, *prev_columns, *next_columns]))
    row = F.struct(*[F.col(c).alias(c) for c in carried])
    ends = {
        r[PART]: r
        for r in ranged.groupBy(PART)
        .agg(F.min_by(row, F.struct(*sort)).alias("head"), F.max_by(row, F.struct(*sort)).alias("tail"))
        .collect()
    }

    # Rows of each boundary key in each partition: at most two keys per partition.
    boundary_keys = {r["head"][key] for r in ends.values()} | {r["tail"][key] for r in ends.values()}
    key_type = df.schema[key].dataType
    boundary = spark.createDataFrame([(k,) for k in boundary_keys], T.StructType([T.StructField("__bkey", key_type)]))
    counts = (
        ranged.join(F.broadcast(boundary), ranged[key].eqNullSafe(boundary["__bkey"]), "left_semi")
        .groupBy(PART, key)
        .agg(F.count(F.lit(1)).alias("n"))
        .collect()
    )
    per_key: dict = {}
    for r in sorted(counts, key=lambda r: r[PART]):
        per_key.setdefault(r[key], []).append((r[PART], r["n"]))

    parts = sorted(ends)
    patch_rows = []
    for i, part in enumerate(parts):
        head, tail = ends[part]["head"], ends[part]["tail"]
        before = ends[parts[i - 1]]["tail"] if i > 0 else None
        after = ends[parts[i + 1]]["head"] if i + 1 < len(parts) else None
        prev_vals = [before[c] if before is not None and before[key] == head[key] else None for c in prev_columns]
        next_vals = [after[c] if after is not None and after[key] == tail[key] else None for c in next_columns]
        runs = per_key.get(head[key], [])
        offset = sum(cnt for p, cnt in runs if p < part)
        head_total = sum(cnt for _, cnt in runs)
        tail_total = sum(cnt for _, cnt in per_key.get(tail[key], []))
        patch_rows.append((part, head[key], offset, head_total, tail[key], tail_total, *prev_vals, *next_vals))
    fields = [
        T.StructField(PART, T.IntegerType()),
        T.StructField("__head", key_type),
        T.StructField("__offset", T.LongType()),
        T.StructField("__head_total", T.LongType()),
        T.StructField("__tail", key_type),
        T.StructField("__tail_total", T.LongType()),
        *[T.StructField(f"__before_{c}", df.schema[c].dataType) for c in prev_columns],
        *[T.StructField(f"__after_{c}", df.schema[c].dataType) for c in next_columns],
    ]
    patch = spark.createDataFrame(patch_rows, T.StructType(fields))

    within = Window.partitionBy(PART, key).orderBy(*[F.col(c) for c in order])
    whole = Window.partitionBy(PART, key)
    local = ranged.select(
        "*",
        F.row_number().over(within).alias("__pos"),
        F.count(F.lit(1)).over(whole).alias("__local_rows"),
        *[F.lag(c).over(within).alias(f"__lag_{c}") for c in prev_columns],
        *[F.lead(c).over(within).alias(f"__lead_{c}") for c in next_columns],
    )
    joined = local.join(F.broadcast(patch), local[PART] == patch[PART], "left")
    is_head = F.coalesce(local[key].eqNullSafe(patch["__head"]), F.lit(False))
    is_tail = F.coalesce(local[key].eqNullSafe(patch["__tail"]), F.lit(False))
    first_here = local["__pos"] == 1
    last_here = local["__pos"] == local["__local_rows"]
    position = local["__pos"] + F.when(is_head, patch["__offset"]).otherwise(F.lit(0))
    key_rows = (
        F.when(is_head, patch["__head_total"]).when(is_tail, patch["__tail_total"]).otherwise(local["__local_rows"])
    )
    return joined.select(
        *[local[c] for c in df.columns],
        *[
            F.when(first_here & is_head, patch[f"__before_{c}"]).otherwise(local[f"__lag_{c}"]).alias(f"prev_{c}")
            for c in prev_columns
        ],
        *[
            F.when(last_here & is_tail, patch[f"__after_{c}"]).otherwise(local[f"__lead_{c}"]).alias(f"next_{c}")
            for c in next_columns
        ],
        position.cast("long").alias("position"),
        key_rows.cast("long").alias("key_rows"),
    )


def previous_in_key(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    columns: Sequence[str],
    partitions: int | None = None,
) -> DataFrame:
    """Add ``prev_<c>`` for each of ``columns``: the value on the previous row of the same ``key``."""
    return sequence_context(df, key, order, prev_columns=columns, partitions=partitions).drop("position", "key_rows")

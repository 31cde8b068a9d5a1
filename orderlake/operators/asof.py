"""As-of join: for each row, the last event of its key that had happened by then.

Events and rows are sorted together and range-partitioned by (key, time), so a
key with very many of them is spread over consecutive partitions. Each partition
finds the last event so far on its own; only the key that a partition starts with
can have begun before it, and its last event there is carried over. That is one
small row per partition, collected and broadcast back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def last_event_before(rows: DataFrame, events: DataFrame, key: str, at: str, order: str, partitions: int | None = None) -> DataFrame:
    """``rows`` with ``event``: the latest of ``events`` with the same ``key`` at or before ``at``, as a struct.

    ``events`` has the columns ``key``, ``at`` and ``order``, which breaks ties (the
    greatest wins), and any others. ``event`` is NULL where there is none; rows
    without key have none. Rows keep their number and columns.
    """
    n = partitions or int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    event = F.struct(at, order, *[c for c in events.columns if c not in (key, at, order)])
    told = events.where(F.col(key).isNotNull()).select(F.col(key).alias("key"), F.col(at).alias("at"), event.alias("event"))
    asked = rows.select(F.col(key).alias("key"), F.col(at).alias("at"), F.struct(*rows.columns).alias("row"))
    # NULLs sort first: of equal times, events (which have no row) precede the rows that may see them.
    both = told.withColumn("row", F.lit(None).cast(asked.schema["row"].dataType)).unionByName(asked.withColumn("event", F.lit(None).cast(told.schema["event"].dataType)))
    sort = ["key", "at", F.col("row").isNotNull(), F.col("event")]
    ranged = both.repartitionByRange(n, *sort).withColumn("part", F.spark_partition_id()).checkpoint()

    # The greatest (key, event) of a partition is its last key with that key's latest event there.
    ends = ranged.groupBy("part").agg(F.min(F.struct("key")).alias("head"), F.max(F.struct("key", "event")).alias("tail")).collect()
    carried, last_key, last_event = [], None, None
    for end in sorted(ends, key=lambda r: r["part"]):
        if last_event is not None and end["head"]["key"] == last_key:
            carried.append((end["part"], last_key, last_event))
        key_there, event_there = end["tail"]
        last_event = event_there if event_there is not None or key_there != last_key else last_event
        last_key = key_there
    schema = T.StructType([T.StructField("part", T.IntegerType()), T.StructField("key", asked.schema["key"].dataType), T.StructField("before", told.schema["event"].dataType)])
    before = ranged.sparkSession.createDataFrame(carried, schema)

    so_far = Window.partitionBy("part", "key").orderBy("at", F.col("row").isNotNull(), "event").rowsBetween(Window.unboundedPreceding, 0)
    found = ranged.withColumn("event", F.when(F.col("key").isNotNull(), F.max("event").over(so_far))).where("row IS NOT NULL")
    return found.join(F.broadcast(before), ["part", "key"], "left").select("row.*", F.coalesce("event", "before").alias("event"))

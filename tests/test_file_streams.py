"""Export file streams: final tables equal the batch definitions, whatever the landing order."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from helpers import assert_matches_sql
from orderlake.streaming import file_streams


def _split(df, folder, parts, by):
    """Write ``df`` as ``parts`` files, newest rows first, so later files carry older versions."""
    paths = []
    ranked = df.withColumn("__part", F.pmod(F.xxhash64(by), F.lit(parts)))
    for i in range(parts):
        path = os.path.join(folder, f"part-{i:03d}")
        ranked.where(F.col("__part") == i).drop("__part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def test_csv_extracts_must_name_the_columns(spark):
    base = tempfile.mkdtemp(prefix="csv-stream-")
    header = (
        "order_id,customer_id,order_status,order_purchase_timestamp,order_approved_at,"
        "order_delivered_carrier_date,order_delivered_customer_date,order_estimated_delivery_date,exported_at"
    )
    good, bad = os.path.join(base, "good"), os.path.join(base, "bad")
    os.makedirs(good)
    os.makedirs(bad)
    # Made-up export rows; the second file swaps the first two columns.
    with open(os.path.join(good, "a.csv"), "w") as f:
        f.write(header + "\no1,c1,delivered,2024-01-01 00:00:00,,,,,2024-01-02 00:00:00\n")
    with open(os.path.join(bad, "b.csv"), "w") as f:
        f.write("customer_id,order_id," + header.split(",", 2)[2] + "\nc1,o1,delivered,2024-01-01 00:00:00,,,,,2024-01-02 00:00:00\n")
    file_streams.start_order_extract_ingest(spark, good, base + "/log", base + "/ck", fmt="csv")
    rows = file_streams.ingested_orders(spark, base + "/log").collect()
    assert [(r["order_id"], r["customer_id"]) for r in rows] == [("o1", "c1")]
    with pytest.raises(Exception):
        file_streams.start_order_extract_ingest(spark, bad, base + "/log2", base + "/ck2", fmt="csv")

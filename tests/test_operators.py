"""Skew-safe operators against their plain single-window forms, on made-up skewed rows."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from orderlake.operators.dedup import SortKey, keep_first_per_key
from orderlake.operators.sequence import previous_in_key


def test_previous_in_key_with_a_hot_key(spark):
    # One key holds most rows, so it spans several ranges; NULL order values and singletons included.
    rows = [("hot", i, f"s{i % 5}") for i in range(400)]
    rows += [(f"k{j}", j % 3, f"s{j}") for j in range(60)]
    rows += [("k1", None, "first"), ("solo", 1, "only")]
    df = spark.createDataFrame(rows, "k string, t int, v string")
    expected = df.withColumn("prev_v", F.lag("v").over(Window.partitionBy("k").orderBy("t", "v")))
    for parts in (1, 4, 13):
        got = previous_in_key(df, "k", ["t", "v"], ["v"], partitions=parts)
        assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, expected.collect()), key=str)


def test_keep_first_per_key_ignores_input_order(spark):
    rows = [("a", 2, "x"), ("a", 2, None), ("a", 1, "z"), (None, 5, "q"), (None, 5, "p"), ("b", None, "y")]
    df = spark.createDataFrame(rows, "k string, n int, s string")
    order = [SortKey("n", descending=True), SortKey("s")]
    got = sorted(map(tuple, keep_first_per_key(df, ["k"], order).collect()), key=str)
    again = sorted(map(tuple, keep_first_per_key(df.orderBy(F.rand(3)).repartition(3), ["k"], order).collect()), key=str)
    assert got == again == sorted([("a", 2, "x"), (None, 5, "p"), ("b", None, "y")], key=str)


def test_functions_on_odd_values(spark):
    import datetime as dt

    from orderlake.functions import concat_key, days_between, late_flag, month_start, parse_money, parse_timestamp_text
    from orderlake.functions.numbers import rounded_ratio

    rows = [
        ("o1", 1, "2024-02-29 23:59:59", "12.5", 201, 2),
        ("o2", None, "2023-02-30 10:15:00", "40", -201, 2),
        (None, 3, "31/12/2023 09:00", "1.005", 1, 3),
        ("o4", 4, " 2024-01-01 00:00:00", "-0.01", 0, 0),
    ]
    df = spark.createDataFrame(rows, "a string, b int, ts string, money string, n long, d long")
    got = df.select(
        concat_key("a", "b").alias("k"),
        parse_timestamp_text("ts").alias("t"),
        parse_money("money").alias("m"),
        rounded_ratio("n", "d").alias("r"),
    ).collect()
    assert [r["k"] for r in got] == ["o1-1", None, None, "o4-4"]
    assert [r["t"] for r in got] == [dt.datetime(2024, 2, 29, 23, 59, 59), None, None, None]
    assert [str(r["m"]) if r["m"] is not None else None for r in got] == ["12.50", "40.00", None, "-0.01"]
    assert [str(r["r"]) if r["r"] is not None else None for r in got] == ["100.50", "-100.50", "0.33", None]

    times = spark.createDataFrame(
        [(dt.datetime(2017, 10, 14, 0, 0), dt.datetime(2017, 10, 15, 0, 0), dt.datetime(2017, 10, 15, 0, 0))],
        "s timestamp_ntz, e timestamp_ntz, p timestamp_ntz",
    )
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        # A day that lost an hour to daylight saving in this zone still counts 86,400 seconds.
        spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
        row = times.select(days_between("s", "e").alias("d"), late_flag("e", "p").alias("l"), month_start("e").alias("m")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert row["d"] == 1.0 and row["l"] == 0 and row["m"] == dt.date(2017, 10, 1)


def test_sequence_context_matches_windows(spark):
    from orderlake.operators.sequence import sequence_context

    # A hot key spanning several ranges, short keys, a NULL key and a NULL order value; made up for the test.
    rows = [("hot", i, i * 10) for i in range(300)]
    rows += [(f"k{j}", j % 4, j) for j in range(40)]
    rows += [(None, 1, 1), (None, 2, 2), ("k1", None, -1), ("solo", 5, 5)]
    df = spark.createDataFrame(rows, "k string, t int, v int")
    w = Window.partitionBy("k").orderBy("t")
    expected = df.select(
        "*",
        F.lag("v").over(w).alias("prev_v"),
        F.lead("t").over(w).alias("next_t"),
        F.row_number().over(w).cast("long").alias("position"),
        F.count(F.lit(1)).over(Window.partitionBy("k")).alias("key_rows"),
    )
    for parts in (1, 5, 17):
        got = sequence_context(df, "k", ["t"], prev_columns=["v"], next_columns=["t"], partitions=parts)
        assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, expected.collect()), key=str), parts


def test_cutoffs_do_not_move_with_the_session_zone(spark, tiny_root):
    import datetime as dt

    from orderlake import jobs
    from orderlake.functions.times import ntz_literal
    from orderlake.plans import orders

    staged = jobs.published_orders(spark, tiny_root)
    baseline = sorted(map(tuple, orders.open_order_backlog(staged).collect()), key=str)
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kathmandu")
        shifted = sorted(map(tuple, orders.open_order_backlog(staged).collect()), key=str)
        literal = spark.range(1).select(ntz_literal(dt.datetime(2024, 3, 10, 2, 30)).alias("t")).first()["t"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert shifted == baseline
    assert literal == dt.datetime(2024, 3, 10, 2, 30)


def test_log_compaction_chain(spark):
    import tempfile

    from orderlake.streaming.common import compact_log, current_rows, log_batch

    base = tempfile.mkdtemp(prefix="log-compaction-")
    log = base + "/log"
    log_batch(spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int"), log, 0)
    # Only batch 0 exists, and the newest batch is left out: the snapshot is empty.
    assert compact_log(spark, log, ["k"], base + "/s1") == -1
    assert sorted(map(tuple, current_rows(spark, log, ["k"], base + "/s1").collect())) == [("a", 1), ("b", 2)]
    log_batch(spark.createDataFrame([("a", 5)], "k string, v int"), log, 1)
    assert compact_log(spark, log, ["k"], base + "/s2", previous=base + "/s1") == 0
    log_batch(spark.createDataFrame([("c", 7), (None, 0)], "k string, v int"), log, 2)
    got = sorted(map(tuple, current_rows(spark, log, ["k"], base + "/s2").collect()), key=str)
    assert got == sorted([("a", 5), ("b", 2), ("c", 7), (None, 0)], key=str)
    with pytest.raises(ValueError):
        compact_log(spark, log, ["k"], base + "/s2", previous=base + "/s2")


def test_text_with_a_trailing_line_break_is_not_a_value(spark):
    from orderlake.functions.numbers import parse_money
    from orderlake.functions.times import parse_timestamp_text

    row = spark.createDataFrame([("2024-01-02 10:00:00\n", "12.50\n")], "t string, m string").select(parse_timestamp_text("t"), parse_money("m")).first()
    assert tuple(row) == (None, None)

"""Gap-free calendars and trailing sums over them.

A trailing seven-day total is computed by sending each day's count to the
seven days it contributes to and summing per day. That is an ordinary
aggregation, so it spreads over the cluster instead of running one
unpartitioned window over the whole calendar.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def full_calendar(dates: DataFrame, column: str) -> DataFrame:
    """Every date from the smallest to the greatest of ``column``, one row each."""
    bounds = dates.agg(F.min(column).alias("lo"), F.max(column).alias("hi")).where(F.col("lo").isNotNull())
    return bounds.select(F.explode(F.sequence("lo", "hi")).alias(column))


def trailing_sum(counts: DataFrame, date_col: str, value: str, days: int, out: str) -> DataFrame:
    """Sum of ``value`` over each date and the ``days - 1`` dates before it, per date that receives any."""
    if days < 1:
        raise ValueError("days must be at least 1")
    spread = counts.select(
        F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("__lag"),
        F.col(date_col).alias("__from"),
        F.col(value),
    ).select(F.date_add("__from", F.col("__lag")).alias(date_col), value)
    return spread.groupBy(date_col).agg(F.sum(value).alias(out))

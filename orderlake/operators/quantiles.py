"""Exact nearest-rank percentiles per group, and their approximate counterpart.

The exact form counts each distinct value per group first (map-side
combined), so a group is ranked over its distinct values rather than its
rows; for durations in whole seconds that list is bounded by the span of the
durations, however many rows share them.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def nearest_rank_percentiles(
    df: DataFrame,
    groups: Sequence[str],
    value: str,
    percentiles: Mapping[str, int],
    count_name: str = "n",
) -> DataFrame:
    """Per group: the row count and, for each ``name: p``, the value at position ceil(p * n / 100).

    Values are taken in ascending order with equal values all counted; NULL
    values are ignored. ``p`` is a whole percentage from 1 to 100.
    """
    groups = list(groups)
    present = df.where(F.col(value).isNotNull())
    freq = present.groupBy(*groups, value).agg(F.count(F.lit(1)).alias("__rows"))
    upto = Window.partitionBy(*groups).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(*groups)
    cumulative = freq.select(
        *groups,
        value,
        F.sum("__rows").over(upto).alias("__cum"),
        F.sum("__rows").over(whole).alias("__n"),
    )
    picks = []
    for name, p in percentiles.items():
        if not 1 <= int(p) <= 100:
            raise ValueError(f"percentile {name} must be between 1 and 100")
        position = F.call_function("div", F.col("__n") * int(p) + 99, F.lit(100))
        picks.append(F.min(F.when(F.col("__cum") >= position, F.col(value))).alias(name))
    return cumulative.groupBy(*groups).agg(F.max("__n").alias(count_name), *picks)


def approximate_percentiles(
    df: DataFrame,
    groups: Sequence[str],
    value: str,
    fractions: Mapping[str, float],
    accuracy: int = 1000,
    count_name: str = "n",
) -> DataFrame:
    """Per group: the exact row count and approximate quantiles with rank error about n / accuracy.

    Each group keeps a fixed-size sketch that merges map-side, so memory does
    not grow with the group.
    """
    names = list(fractions)
    sketch = F.percentile_approx(value, [float(fractions[n]) for n in names], accuracy)
    out = df.where(F.col(value).isNotNull()).groupBy(*groups).agg(F.count(F.lit(1)).alias(count_name), sketch.alias("__q"))
    return out.select(*groups, count_name, *[F.col("__q")[i].alias(n) for i, n in enumerate(names)])

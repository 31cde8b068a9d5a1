"""Keep one defined row per key.

A window with ``row_number`` would move every row of a key into one task, so
a key holding a third of the data would stall a single executor. Instead the
surviving row is the minimum of a struct whose leading fields encode the
requested order; ``min`` is an ordinary aggregate, so Spark combines rows
map-side before the shuffle and a hot key arrives as one row per map task.
Remaining ties compare the whole row, which makes the choice independent of
input order.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass(frozen=True)
class SortKey:
    """One column of the survivor order; NULLs always sort last."""

    column: str
    descending: bool = False


def _ascending_value(df: DataFrame, key: SortKey) -> Column:
    c = F.col(key.column)
    if not key.descending:
        return c
    dtype = df.schema[key.column].dataType
    if isinstance(dtype, T.TimestampNTZType):
        # Seconds since the epoch with microseconds, zone-free.
        epoch = (c - F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")).cast("decimal(20,6)")
        return -epoch
    if isinstance(dtype, T.TimestampType):
        return -F.unix_micros(c)
    if isinstance(dtype, T.DateType):
        return -F.unix_date(c)
    if isinstance(dtype, (T.NumericType,)):
        return -c
    if isinstance(dtype, T.BooleanType):
        return ~c
    raise TypeError(f"descending survivor order is not supported on {dtype.simpleString()} column {key.column}")


def order_struct(df: DataFrame, keys: Sequence[SortKey]) -> Column:
    """A struct that sorts like ``keys``: each key becomes (is NULL, value)."""
    fields = []
    for i, key in enumerate(keys):
        fields.append(F.col(key.column).isNull().alias(f"n{i}"))
        fields.append(_ascending_value(df, key).alias(f"v{i}"))
    return F.struct(*fields)


def keep_first_per_key(df: DataFrame, key: Sequence[str], order: Sequence[SortKey]) -> DataFrame:
    """One row per distinct ``key`` (NULL being a value), the first by ``order``.

    Columns and their order are kept. Rows that tie on every ``order`` column
    are broken by the remaining columns in table order, ascending, NULLs last.
    Ascending columns are read back from the ordering struct itself; only
    columns stored there in another form travel as extra payload.
    """
    key = list(key)
    order = list(order)
    named = {k.column for k in order}
    full_order = order + [SortKey(c) for c in df.columns if c not in key and c not in named]
    position = {k.column: i for i, k in enumerate(full_order) if not k.descending}
    payload = [c for c in df.columns if c not in key and c not in position]
    parts = [order_struct(df, full_order).alias("o")]
    if payload:
        parts.append(F.struct(*[F.col(c) for c in payload]).alias("p"))
    kept = df.groupBy(*key).agg(F.min(F.struct(*parts)).alias("best"))

    def value(c: str):
        if c in key:
            return F.col(c)
        if c in position:
            return F.col(f"best.o.v{position[c]}").alias(c)
        return F.col(f"best.p.{c}").alias(c)

    return kept.select(*[value(c) for c in df.columns])

"""Exact money parsing and exact rounded ratios.

Every mean, share and rate of the marts is a ratio of two integers (seconds,
counts or cents). Rounding that ratio once, half away from zero, in integer
arithmetic avoids both binary doubles and the precision loss of Spark's
decimal division, which would round the quotient twice.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderlake.schemas import MONEY

# Plain decimal text: optional minus sign, digits, up to two decimals.
_MONEY_TEXT_PATTERN = r"^-?\d+(\.\d{1,2})?\z"

RESULT_DECIMAL = "decimal(38,2)"
_WIDE_INT = "decimal(38,0)"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_money(c: str | Column) -> Column:
    """Decimal text to ``decimal(18,2)``: '12.5' is 12.50, '40' is 40.00; other text NULL."""
    c = _col(c)
    return F.when(c.rlike(_MONEY_TEXT_PATTERN), c.try_cast(MONEY))


def money_cents(c: str | Column) -> Column:
    """A two-decimal amount as a whole number of cents (exact)."""
    return (_col(c) * F.lit(100)).cast(_WIDE_INT)


def rounded_ratio(numerator: str | Column, denominator: str | Column, places: int = 2) -> Column:
    """``numerator / denominator`` rounded half away from zero to ``places`` decimals.

    Both inputs must be integral. The result is ``decimal(38, places)`` and NULL
    when either input is NULL or the denominator is 0. It is computed as
    ``sign(n) * ((2 * 10^p * |n| + d) div (2 * d))`` units of ``10^-p``.
    """
    n = _col(numerator).cast(_WIDE_INT)
    d = _col(denominator).cast(_WIDE_INT)
    scale = 10**places
    units = F.call_function(
        "div",
        F.lit(2 * scale).cast(_WIDE_INT) * F.abs(n) + F.abs(d),
        F.lit(2).cast(_WIDE_INT) * F.abs(d),
    )
    signed = F.when((n < 0) != (d < 0), -units).otherwise(units)
    value = signed.cast(_WIDE_INT) / F.lit(scale).cast(_WIDE_INT)
    return F.when(d != 0, value.cast(f"decimal(38,{places})"))


def rounded_decimal(c: str | Column, places: int = 2) -> Column:
    """Round an exact decimal half away from zero and widen it to ``decimal(38, places)``."""
    return F.round(_col(c), places).cast(f"decimal(38,{places})")


__all__ = ["RESULT_DECIMAL", "parse_money", "money_cents", "rounded_ratio", "rounded_decimal"]

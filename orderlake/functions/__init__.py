"""Column expressions shared by the jobs: zone-free times and exact rounding."""

from orderlake.functions.keys import concat_key
from orderlake.functions.numbers import money_cents, parse_money, rounded_decimal, rounded_ratio
from orderlake.functions.times import (
    days_between,
    is_late,
    iso_weekday,
    late_flag,
    month_start,
    parse_timestamp_text,
    seconds_between,
    utc_date,
)

__all__ = [
    "concat_key",
    "days_between",
    "is_late",
    "iso_weekday",
    "late_flag",
    "money_cents",
    "month_start",
    "parse_money",
    "parse_timestamp_text",
    "rounded_decimal",
    "rounded_ratio",
    "seconds_between",
    "utc_date",
]

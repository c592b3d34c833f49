"""Column expressions shared by every operator."""

from coldkeep.functions.columns import (
    MONEY,
    TOTAL,
    canonical,
    day_parts,
    exact_decimal,
    iso_timestamp,
    money_sum,
    nullsafe_equal,
    utc,
)
from coldkeep.functions.windows import TimeWindow, day_partition_filter, in_window, on_or_before

__all__ = [
    "MONEY",
    "TOTAL",
    "TimeWindow",
    "canonical",
    "day_parts",
    "day_partition_filter",
    "exact_decimal",
    "in_window",
    "iso_timestamp",
    "money_sum",
    "nullsafe_equal",
    "on_or_before",
    "utc",
]

"""Column expressions shared by the operators; all are built-in Spark expressions (no Python UDFs)."""

from tillscope.functions.dates import (
    as_timestamp, day_of, hours_crossed, months_crossed, month_start, ntz_literal, shift_months, week_start,
    whole_days,
)
from tillscope.functions.numeric import money, pct, ratio, round_half_even, round_half_up
from tillscope.functions.formatting import fixed, percent_text, thousands

__all__ = [
    "as_timestamp", "day_of", "ntz_literal", "hours_crossed", "months_crossed", "month_start", "shift_months", "week_start",
    "whole_days", "money", "pct", "ratio", "round_half_even", "round_half_up", "fixed", "percent_text",
    "thousands",
]

"""Ratios, percentages, rounding and exact money sums."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def ratio(num: Column | str, den: Column | str) -> Column:
    """``num / den`` as a double, NULL when ``den`` is 0 or NULL (never an ANSI division error)."""
    return F.try_divide(_c(num).cast("double"), _c(den).cast("double"))


def pct(num: Column | str, den: Column | str) -> Column:
    """``100 * num / den`` as a double, NULL on a zero divisor; multiplied first, then divided."""
    return F.try_divide(F.lit(100.0) * _c(num).cast("double"), _c(den).cast("double"))


def round_half_up(x: Column | str, digits: int) -> Column:
    """Round half away from zero on the value's shortest decimal form."""
    return F.round(_c(x).cast("double"), digits)


def round_half_even(x: Column | str, digits: int) -> Column:
    """Round to nearest, ties to even (banker's rounding)."""
    return F.bround(_c(x).cast("double"), digits)


def money(x: Column | str) -> Column:
    """A cent-precision money value as ``decimal(18,2)``: sums of it are exact and order-independent."""
    return _c(x).cast(MONEY)

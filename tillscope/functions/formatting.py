"""Text formatting of report values (percentages, fixed decimals, thousands separators)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def percent_text(fraction: Column | str, digits: int) -> Column:
    """A fraction as percent text with ``digits`` decimals and a % sign (0.7789 -> '77.89%')."""
    return F.concat(F.format_string(f"%.{digits}f", _c(fraction) * F.lit(100.0)), F.lit("%"))


def fixed(x: Column | str, digits: int) -> Column:
    """A number as text with exactly ``digits`` decimals."""
    return F.format_string(f"%.{digits}f", _c(x).cast("double"))


def thousands(x: Column | str) -> Column:
    """An integer as text with comma thousands separators (56646 -> '56,646')."""
    return F.format_string("%,d", _c(x).cast("long"))

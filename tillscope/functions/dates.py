"""Calendar arithmetic on ``timestamp_ntz`` columns.

Reporting windows are computed from an ``as_of`` literal on the driver, so the cut-off is a constant
that Catalyst pushes into the Parquet scan (and into partition pruning on date-partitioned tables).
"""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_timestamp(value: str | dt.datetime | dt.date) -> dt.datetime:
    """Parse an ``as_of`` argument ('YYYY-MM-DD' or 'YYYY-MM-DD HH:MM[:SS]') into a naive datetime."""
    if isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    return dt.datetime.fromisoformat(value.strip())


def shift_months(ts: dt.datetime, months: int) -> dt.datetime:
    """Calendar-month shift that clamps to the last day of a shorter month (SQL interval semantics)."""
    total = ts.year * 12 + (ts.month - 1) + months
    year, month = divmod(total, 12)
    day = min(ts.day, calendar.monthrange(year, month + 1)[1])
    return ts.replace(year=year, month=month + 1, day=day)


def ntz_literal(value: dt.datetime) -> Column:
    """A ``timestamp_ntz`` literal with exactly this wall-clock time, whatever the time zones of the
    Python process and the Spark session (a naive ``datetime`` passed to ``lit`` is zone-dependent)."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def day_of(c: Column | str) -> Column:
    """Calendar day of a timestamp."""
    return F.to_date(c)


def week_start(c: Column | str) -> Column:
    """Monday of the week containing the timestamp or date, as a date."""
    return F.trunc(F.to_date(c), "week")


def month_start(c: Column | str) -> Column:
    """First day of the month containing the timestamp or date, as a date."""
    return F.trunc(F.to_date(c), "month")


def hours_crossed(start: Column | str, end: Column | str) -> Column:
    """Number of hour boundaries crossed from ``start`` to ``end`` (10:59 -> 11:01 is 1)."""
    s, e = F.col(start) if isinstance(start, str) else start, F.col(end) if isinstance(end, str) else end
    return F.datediff(F.to_date(e), F.to_date(s)) * 24 + F.hour(e) - F.hour(s)


def months_crossed(start: Column | str, end: Column | str) -> Column:
    """Number of month boundaries crossed: 12 * year difference + month difference."""
    s, e = F.col(start) if isinstance(start, str) else start, F.col(end) if isinstance(end, str) else end
    return (F.year(e) - F.year(s)) * 12 + F.month(e) - F.month(s)


def whole_days(start: Column | str, end: Column | str) -> Column:
    """Elapsed time from ``start`` to ``end`` floored to whole 24-hour days (no time-zone conversion)."""
    s, e = F.col(start) if isinstance(start, str) else start, F.col(end) if isinstance(end, str) else end
    micros = F.timestamp_diff("MICROSECOND", s, e)
    return F.floor(micros / F.lit(86_400_000_000)).cast("int")

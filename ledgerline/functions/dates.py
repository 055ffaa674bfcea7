"""Date and time column expressions."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def ts_literal(value: str | _dt.datetime) -> Column:
    """A zone-free timestamp literal (``timestamp_ntz``)."""
    if isinstance(value, _dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.lit(str(value)).cast("timestamp_ntz")


def date_literal(value: str | _dt.date) -> Column:
    return F.lit(str(value)).cast("date")


def in_year(col: Column | str, year: int) -> Column:
    """``col`` falls in calendar ``year``, as a half-open range.

    A range on the raw column reaches the Parquet scan as pushed filters,
    whereas ``year(col) = y`` does not.
    """
    c = F.col(col) if isinstance(col, str) else col
    return (c >= F.lit(f"{year:04d}-01-01").cast("date")) & (
        c < F.lit(f"{year + 1:04d}-01-01").cast("date")
    )


def in_year_ts(col: Column | str, year: int) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return (c >= ts_literal(f"{year:04d}-01-01 00:00:00")) & (
        c < ts_literal(f"{year + 1:04d}-01-01 00:00:00")
    )


def micros_between(start: Column | str, end: Column | str) -> Column:
    """``end - start`` in microseconds (negative when end comes first)."""
    return F.timestamp_diff("MICROSECOND", start, end)


def fortnight_visit(start: Column, k: Column) -> Column:
    """Visit ``k`` of a fortnightly series: ``start`` plus 14·k days."""
    return F.date_add(start, (k * 14).cast("int"))


# Any 24 consecutive months hold a 28-day February, so the running minimum of
# month lengths stops changing after 24 steps.
_MONTH_SPAN = 24


def month_lengths(start: Column) -> Column:
    """Lengths of the 24 months following ``start``'s month, as an array."""
    first = F.trunc(start, "MM")
    return F.transform(
        F.sequence(F.lit(1), F.lit(_MONTH_SPAN)),
        lambda j: F.dayofmonth(F.last_day(F.add_months(first, j))),
    )


def monthly_visit(start: Column, k: Column, lengths: Column | None = None) -> Column:
    """Visit ``k`` of a monthly series where each visit adds one month to the last.

    Adding a month clamps to the month's last day and the clamp carries over
    (31 Jan gives 29 Feb, then 29 Mar, 29 Apr), unlike ``add_months(start, k)``.
    The day is therefore the least of ``start``'s day and the lengths of the k
    months passed; ``lengths`` may be precomputed per series with
    :func:`month_lengths`.
    """
    lengths = month_lengths(start) if lengths is None else lengths
    day = F.least(
        F.dayofmonth(start),
        F.array_min(F.slice(lengths, F.lit(1), F.least(k, F.lit(_MONTH_SPAN)).cast("int"))),
    )
    target = F.add_months(F.trunc(start, "MM"), k.cast("int"))
    return F.make_date(F.year(target), F.month(target), day)

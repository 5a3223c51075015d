"""Date and time column functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def date_key(col: str | Column) -> Column:
    """A date as the integer YYYYMMDD."""
    return F.date_format(_c(col), "yyyyMMdd").cast("int")


def iso_week_label(col: str | Column) -> Column:
    """ISO-8601 week-year and week as ``YYYY-Www`` (days near New Year take the week-year)."""
    d = _c(col)
    return F.concat(F.extract(F.lit("YEAROFWEEK"), d).cast("string"), F.lit("-W"),
                    F.lpad(F.weekofyear(d).cast("string"), 2, "0"))


def week_start(col: str | Column) -> Column:
    """Monday of the week of a timestamp or date, as a date."""
    return F.date_trunc("week", _c(col)).cast("date")


def month_start(col: str | Column) -> Column:
    return F.trunc(_c(col).cast("date"), "month")


def to_local_time(ts: str | Column, tz: str | Column) -> Column:
    """UTC wall-clock timestamp to the wall clock of an IANA zone (DST included)."""
    return F.convert_timezone(F.lit("UTC"), _c(tz), _c(ts))


def truncate_second(col: str | Column) -> Column:
    return F.date_trunc("second", _c(col)).cast("timestamp_ntz")


def whole_days_between(start: str | Column, end: str | Column) -> Column:
    """Whole 24-hour periods from ``start`` to ``end``, truncated toward zero.

    Computed on wall-clock timestamps without zone, so the session time zone
    (and its daylight-saving shifts) never changes the count.
    """
    micros = F.timestamp_diff("MICROSECOND", _c(start).cast("timestamp_ntz"), _c(end).cast("timestamp_ntz"))
    return (micros / F.lit(86_400_000_000)).cast("int")


def epoch_seconds(col: str | Column) -> Column:
    """Whole seconds since 1970-01-01 of a UTC wall-clock timestamp, whatever the session zone."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_diff("SECOND", epoch, _c(col).cast("timestamp_ntz"))

"""Calendar-quarter arithmetic and date parameters as Spark column expressions."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_date(value: str | _dt.date | _dt.datetime) -> _dt.date:
    """Parse a date parameter given as ISO text, yyyyMMdd text or a date."""
    if isinstance(value, _dt.datetime):
        return value.date()
    if isinstance(value, _dt.date):
        return value
    text = str(value).strip()
    if len(text) == 8 and text.isdigit():
        return _dt.date(int(text[:4]), int(text[4:6]), int(text[6:]))
    return _dt.date.fromisoformat(text[:10])


def as_timestamp(value: str | _dt.date | _dt.datetime) -> _dt.datetime:
    """Parse a timestamp parameter; a bare date means its midnight."""
    if isinstance(value, _dt.datetime):
        return value
    if isinstance(value, _dt.date):
        return _dt.datetime(value.year, value.month, value.day)
    return _dt.datetime.fromisoformat(str(value).strip())


def is_quarter_start(day: _dt.date) -> bool:
    return day.day == 1 and day.month in (1, 4, 7, 10)


def require_quarter_start(value, name: str = "quarter_start") -> _dt.date:
    """Return the parameter as a date, or raise when it is not a quarter's first day."""
    day = as_date(value)
    if not is_quarter_start(day):
        raise ValueError(f"{name} must be the first day of a calendar quarter, got {day}")
    return day


def quarter_index_of(day: _dt.date) -> int:
    """Quarters counted from year 0, so that consecutive quarters differ by one."""
    return day.year * 4 + (day.month - 1) // 3


def quarter_start_of_index(index: int) -> _dt.date:
    return _dt.date(index // 4, (index % 4) * 3 + 1, 1)


def quarter_start(c: Column) -> Column:
    """First day of the calendar quarter holding the date."""
    return F.trunc(c, "quarter")


def quarter_end(c: Column) -> Column:
    """Last day of the calendar quarter holding the date."""
    return F.date_sub(F.add_months(F.trunc(c, "quarter"), 3), 1)


def quarter_index(c: Column) -> Column:
    """Integer quarter number, year * 4 + quarter - 1; adjacent quarters differ by 1."""
    return (F.year(c) * 4 + F.quarter(c) - 1).cast("int")


def quarter_start_from_index(c: Column) -> Column:
    return F.make_date(F.floor(c / 4).cast("int"), (F.pmod(c, F.lit(4)) * 3 + 1).cast("int"), F.lit(1))


def lit_date(value) -> Column:
    return F.lit(as_date(value))


def lit_timestamp_ntz(value) -> Column:
    return F.lit(as_timestamp(value)).cast("timestamp_ntz")


def previous_quarter_bounds(c: Column) -> tuple[Column, Column]:
    """First and last day of the calendar quarter before the one holding the date."""
    start = F.trunc(c, "quarter")
    return F.add_months(start, -3), F.date_sub(start, 1)

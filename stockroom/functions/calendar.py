"""Calendar attributes of a date."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, functions as F


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def day_name(d: Column | str) -> Column:
    """English three-letter day name (Mon..Sun)."""
    return F.date_format(_c(d), "EEE")


def month_name(d: Column | str) -> Column:
    """English three-letter month name (Jan..Dec)."""
    return F.date_format(_c(d), "MMM")


def is_weekend(d: Column | str) -> Column:
    """1 on Saturday and Sunday, else 0."""
    # dayofweek: 1 = Sunday .. 7 = Saturday
    return F.when(F.dayofweek(_c(d)).isin(1, 7), 1).otherwise(0)


def year_start(d: Column | str) -> Column:
    return F.trunc(_c(d), "year")


def quarter_start(d: Column | str) -> Column:
    return F.trunc(_c(d), "quarter")


def month_start(d: Column | str) -> Column:
    return F.trunc(_c(d), "month")


def week_start(d: Column | str) -> Column:
    """Monday of the date's ISO week."""
    return F.trunc(_c(d), "week")


def date_in_calendar(ts: Column | str, start: dt.date, end: dt.date) -> Column:
    """The time's date when it falls inside the calendar [start, end], else NULL."""
    day = F.to_date(_c(ts))
    return F.when(day.between(F.lit(start), F.lit(end)), day)

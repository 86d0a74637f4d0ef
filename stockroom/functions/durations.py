"""Elapsed time between two business times."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def minutes_between(start: Column | str, end: Column | str) -> Column:
    """Minute boundaries crossed from start to end (10:00:59 to 10:01:00 is 1).

    NULL when either time is NULL. Truncating both to the minute first makes
    the count boundary-based rather than elapsed-time based.
    """
    return F.timestamp_diff("MINUTE", F.date_trunc("minute", _c(start)),
                            F.date_trunc("minute", _c(end)))


def days_between(start: Column | str, end: Column | str) -> Column:
    """Midnights crossed from start to end; NULL when either is NULL."""
    return F.datediff(F.to_date(_c(end)), F.to_date(_c(start)))

"""NULL-aware helpers."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def least_strict(a: Column | str, b: Column | str) -> Column:
    """The smaller of two values, NULL if either is NULL (Spark's least skips NULLs)."""
    a, b = _c(a), _c(b)
    return F.when(a.isNotNull() & b.isNotNull(), F.least(a, b))


def latest_of(*cols: Column | str) -> Column:
    """Greatest of the values, ignoring NULLs."""
    return F.greatest(*[_c(c) for c in cols])


def safe_divide(a: Column | str, b: Column | str) -> Column:
    """a / b, or 0 when b is 0 or NULL."""
    return F.coalesce(F.try_divide(_c(a), _c(b)), F.lit(0))

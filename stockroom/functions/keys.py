"""Hash and calendar keys.

Surrogate keys are the lower-case hex MD5 of the values as text joined by
``-``; a NULL value is written as the token below so that NULL keys still
hash to a stable value.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Text that stands in for a NULL value inside a surrogate key.
NULL_KEY_TOKEN = "_dbt_utils_surrogate_key_null_"


def _as_column(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def surrogate_key(*cols: Column | str) -> Column:
    """MD5 of the values as text joined by '-', NULL written as a fixed token."""
    parts = [F.coalesce(_as_column(c).cast("string"), F.lit(NULL_KEY_TOKEN)) for c in cols]
    return F.md5(F.concat_ws("-", *parts))


def date_key(date_col: Column | str) -> Column:
    """A date as the integer yyyymmdd."""
    return F.date_format(_as_column(date_col), "yyyyMMdd").cast("int")


def version_key(key: Column | str, valid_from: Column | str) -> Column:
    """Identifier of one history version: MD5 of '<key>-<valid_from to the second>'."""
    return F.md5(F.concat_ws(
        "-", _as_column(key).cast("string"),
        F.date_format(_as_column(valid_from), "yyyy-MM-dd HH:mm:ss")))

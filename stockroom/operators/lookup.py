"""Joins to lookup tables whose size is checked before they are broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

# Largest lookup (in rows) that is shipped to every task. A catalogue-sized
# table of a few hundred thousand narrow rows is a few tens of MB.
BROADCAST_MAX_ROWS = 2_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``F.broadcast(df)`` when ``df`` has at most ``max_rows`` rows, else ``df``.

    The count runs once on the lookup side only (a distributed count of a
    small table), so the size bound is measured rather than assumed. Above the
    bound the join falls back to a shuffled join, where AQE's skew handling
    splits hot keys.
    """
    if df.count() <= max_rows:
        return F.broadcast(df)
    return df


def lookup_join(df: DataFrame, lookup: DataFrame, on, how: str = "left",
                max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Join a large table to a lookup table, broadcasting the lookup when it is small.

    A broadcast hash join leaves the large side where it is, so a key that
    holds a large share of the rows (a best-selling product) never lands in
    one task.
    """
    return df.join(broadcast_if_small(lookup, max_rows), on, how)

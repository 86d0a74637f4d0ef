"""Money: doubles as sent become two-place decimals."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

MONEY = "decimal(38,2)"


def to_money(c: Column | str) -> Column:
    """Cast a double to decimal(38,2).

    Spark converts the double through its shortest decimal text and rounds
    half up, so 19.989999771118164 becomes 19.99 and 1.005 becomes 1.01.
    """
    c = F.col(c) if isinstance(c, str) else c
    return c.cast(MONEY)

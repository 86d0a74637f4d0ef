"""Backward as-of join: for each row the latest earlier row of another table with the same key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, functions as F


def last_before(rows: DataFrame, events: DataFrame, key: str, row_time: str, event_time: str,
                carried: Sequence[str], ties: Sequence[str] = (), piece: str = "month") -> DataFrame:
    """Add to each row the ``carried`` columns of its key's latest event at or before ``row_time``.

    Of events at the same time the one greatest in ``ties`` counts. The columns are NULL where a
    row has no such event, or no key or time. Events without a key or time never match.

    Both tables are laid in one time order, and the last event seen is handed on; no range join
    is needed. A key's rows are cut into pieces of time (``piece``, as for ``date_trunc``), each
    ordered on its own, so a key with very many rows is spread over tasks. A piece that begins
    before its first event takes the last one of the pieces before, of which there is one row each.
    """
    event = F.struct(F.col(event_time).alias("at"), *[F.col(c).alias(f"tie_{c}") for c in ties],
                     F.struct(*carried).alias("carried"))
    known = events.filter(F.col(key).isNotNull() & F.col(event_time).isNotNull()).select(
        F.col(key).alias("key"), F.date_trunc(piece, event_time).alias("piece"), event.alias("event"))
    dated = rows.select(F.col(key).alias("key"), F.date_trunc(piece, row_time).alias("piece"),
                        F.struct(*rows.columns).alias("row"))
    undated = F.col("key").isNull() | F.col("piece").isNull()

    both = (dated.filter(~undated).withColumn("at", F.col(f"row.{row_time}"))
            .unionByName(known.withColumn("at", F.col("event.at")), allowMissingColumns=True))
    # At equal times events come first and the greatest of them last.
    order = Window.partitionBy("key", "piece").orderBy("at", F.col("row").isNotNull(), "event")
    seen = both.withColumn("seen", F.last("event", ignorenulls=True).over(
        order.rowsBetween(Window.unboundedPreceding, Window.currentRow))).filter(F.col("row").isNotNull())

    # One row per key and piece: its last event, and that of the pieces before.
    ends = known.groupBy("key", "piece").agg(F.max("event").alias("event")).unionByName(
        dated.filter(~undated).select("key", "piece").distinct(), allowMissingColumns=True)
    ends = ends.groupBy("key", "piece").agg(F.max("event").alias("event"))
    before = ends.select("key", "piece", F.last("event", ignorenulls=True).over(
        Window.partitionBy("key").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)).alias("before"))
    found = seen.join(before, ["key", "piece"], "left").select("row", F.coalesce("seen", "before").alias("event"))
    return found.unionByName(dated.filter(undated).select("row"), allowMissingColumns=True).select(
        "row.*", *[F.col(f"event.carried.{c}").alias(c) for c in carried])

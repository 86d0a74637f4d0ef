"""Current row per key of an append-only feed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F

from stockroom.sources.schemas import STATUS_ORDER


# Column that follows from the key and by which rows are already dealt to tasks, if a table has it.
PLACE = "_place"


def status_rank(status: Column | str) -> Column:
    """Position of a lifecycle status (Processing=1 .. Returned=5); 0 if unknown."""
    status = F.col(status) if isinstance(status, str) else status
    return F.coalesce(
        F.array_position(F.array(*[F.lit(s) for s in STATUS_ORDER]), status).cast("int"),
        F.lit(0))


def latest_rows(df: DataFrame, key: str | Sequence[str],
                order: Sequence[Column | str] = ("_batched_at", "_file_source")) -> DataFrame:
    """Keep one row per key: the greatest by ``order``, then by the whole row.

    ``order`` defaults to the load columns (latest ``_batched_at``, then
    greatest ``_file_source``). Remaining ties are broken by comparing the row
    column by column in table order with NULLs lowest, so exact repeats
    collapse and the choice is deterministic.

    This is a grouped ``max`` over a struct, which Spark aggregates partially
    on the map side: a key holding a large share of the rows is reduced in
    every task before the shuffle, so no single task receives all its rows.
    The struct leaves out the key and holds a column that ``order`` names only
    once. The result stays partitioned by the key, so a join on it needs no
    further shuffle. Rows that have been shuffled by ``PLACE`` are not shuffled again.
    """
    keys = [key] if isinstance(key, str) else list(key)
    place = [c for c in df.columns if c == PLACE]
    columns = [c for c in df.columns if c != PLACE]
    first = [F.col(o) if isinstance(o, str) else o.alias(f"_o{i}") for i, o in enumerate(order)]
    rest = [c for c in columns if c not in keys and c not in [o for o in order if isinstance(o, str)]]
    picked = df.groupBy(*place, *keys).agg(F.max(F.struct(*first, *rest)).alias("_pick"))
    return picked.select(*[F.col(c) if c in keys else F.col("_pick")[c].alias(c) for c in columns])


def latest_by_status(df: DataFrame, key: str, status_col: str = "status") -> DataFrame:
    """Latest load, then greatest file, then the furthest lifecycle status."""
    return latest_rows(df, key, ["_batched_at", "_file_source", status_rank(status_col)])

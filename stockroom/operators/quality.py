"""Data-quality check operators.

Each check returns a small DataFrame describing what it found; an empty
result (or zero violations) passes. Row-level checks over one table are
expressed as one aggregation so a table is scanned once per check, and
key checks pre-aggregate per key before any join, so a hot key never
reaches a single task.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def one_row_each(row: DataFrame, values: Sequence[Column]) -> DataFrame:
    """Turn a one-row aggregate into one row per struct of its values, without a second pass."""
    return row.select(F.inline(F.array(*values)))


def check_unique(df: DataFrame, column: str, model_name: str) -> DataFrame:
    """Non-null values that occur more than once, with their counts."""
    return (df.filter(F.col(column).isNotNull()).groupBy(column)
            .agg(F.count(F.lit(1)).alias("occurrences"))
            .filter(F.col("occurrences") > 1)
            .select(F.lit(model_name).alias("model_name"), F.lit(column).alias("column_name"),
                    F.col(column).cast("string").alias("value"), "occurrences"))


def check_not_null(df: DataFrame, columns: Sequence[str], model_name: str) -> DataFrame:
    """NULL counts of several columns in one pass: one row per column."""
    aggs = [F.count(F.lit(1)).alias("_total")] + [
        F.count(F.when(F.col(c).isNull(), 1)).alias(f"_n{i}") for i, c in enumerate(columns)]
    row = df.agg(*aggs)
    return one_row_each(row, [F.struct(
        F.lit(model_name).alias("model_name"),
        F.lit(c).alias("column_name"),
        F.col(f"_n{i}").alias("null_rows"),
        F.col("_total").alias("total_rows"))
        for i, c in enumerate(columns)])


def check_accepted_values(df: DataFrame, column: str, values: Sequence[str],
                          model_name: str) -> DataFrame:
    """Non-null values outside the accepted list, with their counts (exact text)."""
    return (df.filter(F.col(column).isNotNull() & ~F.col(column).isin(*values))
            .groupBy(column).agg(F.count(F.lit(1)).alias("occurrences"))
            .select(F.lit(model_name).alias("model_name"), F.lit(column).alias("column_name"),
                    F.col(column).cast("string").alias("value"), "occurrences"))


def check_relationship(child: DataFrame, child_col: str, parent: DataFrame, parent_col: str,
                       child_name: str, parent_name: str) -> DataFrame:
    """Non-null child keys without a parent, with the number of child rows holding each."""
    keys = (child.filter(F.col(child_col).isNotNull())
            .groupBy(F.col(child_col).cast("bigint").alias("key_value"))
            .agg(F.count(F.lit(1)).alias("child_rows")))
    parents = parent.select(F.col(parent_col).cast("bigint").alias("key_value"))
    return (keys.join(parents, "key_value", "left_anti")
            .select(F.lit(child_name).alias("child"), F.lit(parent_name).alias("parent"),
                    "key_value", "child_rows"))


def check_expressions(df: DataFrame, rules: dict[str, Column], model_name: str) -> DataFrame:
    """Rows where each rule is false (NULL passes), with the table's row count."""
    aggs = [F.count(F.lit(1)).alias("_total")] + [
        F.count(F.when(~rule, 1)).alias(f"_v{i}") for i, rule in enumerate(rules.values())]
    row = df.agg(*aggs)
    return one_row_each(row, [F.struct(
        F.lit(model_name).alias("model_name"),
        F.lit(name).alias("column_name"),
        F.col(f"_v{i}").alias("violations"),
        F.col("_total").alias("total_rows"))
        for i, name in enumerate(rules)])


def check_conditional_not_null(df: DataFrame, rules: dict[str, Column],
                               model_name: str) -> DataFrame:
    """For each column: rows meeting its condition, and those among them where it is NULL."""
    aggs = []
    for i, (column, condition) in enumerate(rules.items()):
        met = F.coalesce(condition, F.lit(False))
        aggs += [F.count(F.when(met & F.col(column).isNull(), 1)).alias(f"_v{i}"),
                 F.count(F.when(met, 1)).alias(f"_m{i}")]
    row = df.agg(*aggs)
    return one_row_each(row, [F.struct(
        F.lit(model_name).alias("model_name"),
        F.lit(column).alias("column_name"),
        F.col(f"_v{i}").alias("violations"),
        F.col(f"_m{i}").alias("rows_meeting_condition"))
        for i, column in enumerate(rules)])


def check_aggregates_match(rule_name: str, left: DataFrame, left_agg: Column,
                           right: DataFrame, right_agg: Column, places: int = 3) -> DataFrame:
    """Compare two one-row aggregates after rounding; a NULL side passes."""
    dec = f"decimal(38,{places})"
    null = F.lit(None).cast(dec)
    lv = left.agg(F.round(left_agg.cast(dec), places).alias("left_value")).select(
        "left_value", null.alias("right_value"))
    rv = right.agg(F.round(right_agg.cast(dec), places).alias("right_value")).select(
        null.alias("left_value"), "right_value")
    # Two one-row aggregates stacked and folded into one row (no join needed).
    both = lv.unionByName(rv).agg(F.max("left_value").alias("left_value"),
                                  F.max("right_value").alias("right_value"))
    passed = (F.col("left_value").isNull() | F.col("right_value").isNull()
              | (F.col("left_value") == F.col("right_value")))
    return both.select(F.lit(rule_name).alias("rule_name"),
                       F.col("left_value").cast(dec).alias("left_value"),
                       F.col("right_value").cast(dec).alias("right_value"),
                       passed.alias("passed"))

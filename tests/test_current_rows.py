"""The current row of each key, and what a join on it costs."""

from __future__ import annotations

import datetime as dt

from stockroom.operators.current import latest_rows

SCHEMA = "id long, name string, _batched_at timestamp_ntz, _file_source string"
MONDAY, TUESDAY = dt.datetime(2026, 1, 5), dt.datetime(2026, 1, 6)


def test_latest_load_then_file_then_row(spark):
    rows = [(1, "z", MONDAY, "b"), (1, "a", TUESDAY, "a"), (1, None, TUESDAY, "a"),
            (2, "a", MONDAY, "b"), (2, "z", MONDAY, "a"), (None, "x", MONDAY, "a"), (None, "x", MONDAY, "a")]
    current = latest_rows(spark.createDataFrame(rows, SCHEMA), "id")
    assert current.columns == ["id", "name", "_batched_at", "_file_source"]
    assert {tuple(r) for r in current.collect()} == {rows[1], rows[3], rows[5]}
    assert current.count() == 3


def test_join_on_the_key_needs_no_further_shuffle(spark):
    rows = spark.createDataFrame([(1, "a", MONDAY, "a"), (2, "b", MONDAY, "a")], SCHEMA)
    names = latest_rows(rows, "id").hint("merge")
    others = latest_rows(rows.filter("name <> 'c'"), "id").select("id")
    plan = names.join(others, "id", "left_anti")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 2, plan

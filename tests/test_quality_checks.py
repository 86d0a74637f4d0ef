"""Each data-quality check finds exactly the faults planted in made-up rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from stockroom.operators import quality
from stockroom.plans import quality_rules
from stockroom.plans.marts import Marts


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_row_checks(spark):
    df = spark.createDataFrame([(1, "a", 5), (1, None, -5), (2, "b", None), (None, "z", 7)], "k int, s string, n int")
    assert rows(quality.check_unique(df, "k", "m")) == [("m", "k", "1", 2)]
    assert rows(quality.check_not_null(df, ["k", "s"], "m")) == [("m", "k", 1, 4), ("m", "s", 1, 4)]
    assert rows(quality.check_expressions(df, {"n": F.col("n") > 0, "k": F.col("k") > 0}, "m")) == [
        ("m", "k", 0, 4), ("m", "n", 1, 4)]
    assert rows(quality.check_conditional_not_null(df, {"s": F.col("n") < 0, "n": F.col("k") == 1}, "m")) == [
        ("m", "n", 0, 2), ("m", "s", 1, 1)]


def test_row_checks_aggregate_once(spark):
    df = spark.createDataFrame([(1, "a", 5)], "k int, s string, n int")
    plan = quality.check_not_null(df, ["k", "s", "n"], "m")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Aggregate") == 1


def test_values_and_relationships(spark):
    child = spark.createDataFrame([(1, "new"), (2, "odd"), (2, "odd"), (None, None)], "k int, s string")
    parent = spark.createDataFrame([(1,), (3,)], "id int")
    (found,) = quality.check_accepted_values(child, "s", ["new"], "m").collect()
    assert tuple(found) == ("m", "s", "odd", 2)
    (found,) = quality.check_relationship(child, "k", parent, "id", "m", "p").collect()
    assert (found.key_value, found.child_rows) == (2, 2)


def test_totals(spark):
    one = spark.createDataFrame([(1.0,), (2.0004,)], "v double")
    other = spark.createDataFrame([(4.0,)], "v double")
    total = F.sum("v")
    assert quality.check_aggregates_match("r", one, total, one, total).first().passed
    assert not quality.check_aggregates_match("r", one, total, other, total).first().passed
    assert quality.check_aggregates_match("r", one, total, other.limit(0), total).first().passed


def test_stock_conservation(spark):
    day = dt.date(2024, 1, 1)
    ledger = spark.createDataFrame([(day, 9), (dt.date(2024, 1, 2), 2), (dt.date(2024, 1, 2), None)],
                                   "dt date, total_inventory_in_stock_at_close long")
    units = spark.range(4)
    items = spark.createDataFrame([("Complete",), ("Complete",), ("Returned",), ("Cancelled",)], "order_item_status string")
    found = quality_rules.stock_conservation(ledger, units, items).first()
    assert (found.ledger_units, found.expected_units, found.passed) == (2, 2, True)
    assert not quality_rules.stock_conservation(ledger.filter(F.col("dt") == day), units, items).first().passed


def test_mart_columns(spark, small_dir):
    m = Marts.from_folder(spark, small_dir)
    days = m.dim_dates.limit(5)
    first = F.col("date") == days.agg(F.min("date")).first()[0]
    m._cache["dim_dates"] = (days.withColumn("day_name", F.when(first, "Someday").otherwise(F.col("day_name")))
                             .withColumn("year", F.when(~first, F.col("year"))))  # NULL on the first day
    found = {(r.rule_kind, r.rule_name): r.failures
             for r in quality_rules.mart_column_report(m, "dim_dates").collect()}
    assert {k: n for k, n in found.items() if n} == {("accepted", "day_name"): 1, ("not_null", "year"): 1}
    assert len(found) == len(days.columns) + 3


def test_mart_rules_name_existing_columns(spark, small_dir):
    m = Marts.from_folder(spark, small_dir)
    for model, optional in quality_rules.OPTIONAL_MART.items():
        named = (optional | set(quality_rules.MART_VOCABULARIES.get(model, {}))
                 | set(quality_rules.MART_PARENTS.get(model, {})))
        assert named <= set(m.table(model).columns)


def test_mart_parents(spark, small_dir):
    m = Marts.from_folder(spark, small_dir)
    columns = [c for c in m.fct_orders.columns if c not in ("order_id", "user_id")]
    order, user = m.staged.orders.first().order_id, m.staged.users.first().user_id
    rows = spark.createDataFrame([(order, user), (order, -5), (-1, None), (-2, -5)], "order_id long, user_id long")
    kinds = m.fct_orders.schema
    m._cache["fct_orders"] = rows.select("*", *[F.lit(None).cast(kinds[c].dataType).alias(c) for c in columns])
    found = {r.model_name: r.failures for r in quality_rules.mart_column_report(m, "fct_orders").collect()
             if r.rule_kind == "relationship"}
    assert found == {"fct_orders.order_id": 2, "fct_orders.user_id": 1}


def test_freshness(spark, small_dir):
    m = Marts.from_folder(spark, small_dir)
    latest = m.raw["web_events"].agg(F.max("_batched_at")).first()[0]
    for hours, failures in ((23, 0), (25, 1)):
        report = quality_rules.freshness_report(m, latest + dt.timedelta(hours=hours))
        assert report.filter("model_name = 'web_events'").first().failures == failures

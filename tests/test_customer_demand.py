"""As-of attribution, product pairs and the demand forecast against plain versions.

Customers, visits and sales are made up for these tests.
"""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from stockroom import jobs
from stockroom.operators.asof import last_before
from stockroom.plans import baskets, demand
from tests.conftest import data_dir

START = dt.datetime(2025, 1, 1)


@pytest.mark.parametrize("piece", ["day", "month"])
def test_last_event_before_each_row(spark, piece):
    rng = random.Random(1)

    def time():
        return None if rng.random() < 0.05 else START + dt.timedelta(hours=rng.randint(0, 2000))

    # Customer 1 has most visits, customer 9 none; some have no id.
    orders = [(i, rng.choice([1, 2, 3, 9, None]), time(), "kept") for i in range(300)]
    visits = [(rng.choice([1, 1, 1, 1, 2, 3, None]), time(), f"s{i % 37:02d}") for i in range(1500)]
    found = last_before(
        spark.createDataFrame(orders, "order_id int, user int, at timestamp_ntz, piece string"),
        spark.createDataFrame(visits, "user int, began timestamp_ntz, session string"),
        "user", "at", "began", ["session", "began"], ["session"], piece)
    expected = Counter()
    for order in orders:
        before = [(t, s) for user, t, s in visits if user is not None and user == order[1] and t and order[2]
                  and t <= order[2]]
        began, session = max(before, default=(None, None))
        expected[(*order, session, began)] += 1
    assert Counter(map(tuple, found.collect())) == expected


@pytest.mark.parametrize("slice_products", [1, 3, 64])
def test_pairs_of_large_orders(spark, slice_products):
    rng = random.Random(2)
    sizes = [1, 2, 2, 3, 5, 40] + [2] * 30
    orders = {i: [rng.randint(1, 60) for _ in range(n)] for i, n in enumerate(sizes)}
    rows = [(i, p, "Complete") for i, ps in orders.items() for p in ps] + [(0, None, "Complete"), (1, 99, "Cancelled")]
    found = baskets.products_bought_together(spark.createDataFrame(
        rows, "order_id long, product_id long, order_item_status string"), slice_products).collect()
    holding = Counter(p for ps in orders.values() for p in set(ps))
    pairs = Counter(pair for ps in orders.values() for pair in combinations(sorted(set(ps)), 2))
    assert {(r.product_id, r.other_product_id): (r.orders_together, r.product_orders, r.other_orders) for r in found} == {
        (a, b): (n, holding[a], holding[b]) for (a, b), n in pairs.items()}
    assert all(r.lift == pytest.approx(r.orders_together * len(orders) / (r.product_orders * r.other_orders)) for r in found)


def test_forecast_beats_repeating_the_last_month(spark):
    rows = jobs.forecast_product_demand(spark, data_dir("sf0.01")).collect()
    assert len(rows) == jobs.stage_products(spark, data_dir("sf0.01")).count()
    error = sum(abs(r.backtest_june - r.units_june) for r in rows)
    assert error <= sum(abs(r.units_may - r.units_june) for r in rows)
    assert all(0 <= r.forecast_july < float("inf") for r in rows)


def test_forecast_leans_on_the_category_and_ignores_the_future(spark):
    products = spark.createDataFrame([(i, "busy" if i < 50 else "slow") for i in range(100)] + [(200, None)],
                                     "product_id long, product_category string")
    monthly = spark.range(100).filter("id not in (7, 60)").crossJoin(spark.range(1, 13).toDF("month")).select(
        F.col("id").alias("product_id"), "month", F.when(F.col("id") < 50, 10).otherwise(1).alias("units"))
    expected = {r.product_id: r.expected for r in demand.forecast_month(products, monthly, 13).collect()}
    assert expected[1] == pytest.approx(10, rel=0.05) and expected[70] == pytest.approx(1, rel=0.05)
    # Products never sold take their category's rate, less for the months without a sale.
    assert 0 < expected[60] < expected[7] < 10
    assert expected[200] == 0
    later = monthly.unionByName(spark.range(5).select(
        F.col("id").alias("product_id"), F.lit(13).cast("long").alias("month"), F.lit(999).alias("units")))
    assert {r.product_id: r.expected for r in demand.forecast_month(products, later, 13).collect()} == pytest.approx(expected)

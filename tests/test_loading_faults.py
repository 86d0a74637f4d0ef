"""Loading, storing and refreshing keep every row: backfills, reruns, moves and late changes.

All rows are made up for these tests.
"""

from __future__ import annotations

import datetime as dt
import gzip
import os
import threading

import pytest
from pyspark.sql import functions as F

from stockroom.functions.timestamps import parse_utc_timestamp
from stockroom.plans import approximate
from stockroom.sources import storage

LOADED = dt.datetime(2024, 1, 2, 3, 0)
CENTER = "distribution_centers"


def land(folder, name, rows, age_days=0):
    os.makedirs(folder, exist_ok=True)
    path = f"{folder}/{name}"
    with gzip.open(path, "wt") as file:
        file.write("\n".join(["header", *rows]) + "\n")
    when = dt.datetime.now().timestamp() - age_days * 86400
    os.utime(path, (when, when))


def test_full_build_replaces_all_months(spark, scratch):
    rows = spark.createDataFrame([(dt.date(2024, 1, 1), 1), (dt.date(2024, 2, 1), 2)], "d date, v int")
    storage.write_partitioned(rows, f"{scratch}/fact", "d")
    storage.write_partitioned(rows.filter("v = 2"), f"{scratch}/fact", "d")
    assert [r.v for r in spark.read.parquet(f"{scratch}/fact").collect()] == [2]


def test_times_out_of_range_are_null(spark):
    texts = ["2024-01-01 10:00:59 UTC", "2024-01-01 10:00:60 UTC", "2024-01-01 10:00:00 UTC\n"]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    parsed = rows.select("i", parse_utc_timestamp("t").alias("at")).orderBy("i").collect()
    assert [r["at"] for r in parsed] == [dt.datetime(2024, 1, 1, 10, 0, 59), None, None]


def test_distinct_estimates_are_exact_until_large(spark):
    sizes = {"none": 0, "few": 100, "more": 10_000, "many": 100_000}
    rows = spark.range(300_000).select(F.explode(F.array(*[
        F.struct(F.lit(k).alias("k"), F.when(F.lit(n) > 0, F.col("id") % F.lit(max(n, 1))).alias("v"))
        for k, n in sizes.items()])).alias("r")).select("r.*")
    found = {r.k: r.n for r in approximate.distinct_estimates(rows, ["k"], {"n": "v"}).collect()}
    assert [found[k] for k in ("none", "few", "more")] == [0, 100, 10_000]
    assert abs(found["many"] / 100_000 - 1) < 0.03


def test_product_of_a_very_long_number_is_null(spark):
    rows = spark.createDataFrame([("/product/12?x",), ("/product/" + "9" * 40,), ("/home",)], "uri string")
    assert [r[0] for r in rows.select(approximate.product_id_from_uri(F.col("uri"))).collect()] == [12, None, None]

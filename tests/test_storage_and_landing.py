"""Keyed merges, partitioned fact storage and positional CSV loading."""

from __future__ import annotations

import datetime as dt
import gzip
import os

import pytest
from stockroom.sources import storage
from tests.compare import normalize


def test_merge_upsert_replaces_inserts_never_deletes(spark):
    target = spark.createDataFrame([("a", 1), ("b", 2), ("c", 3)], "k string, v long")
    updates = spark.createDataFrame([("b", 20), ("d", 40)], "k string, v long")
    got = storage.merge_upsert(target, updates, "k")
    assert got.columns == ["k", "v"]
    assert sorted(map(tuple, got.collect())) == [("a", 1), ("b", 20), ("c", 3), ("d", 40)]


def test_partition_merge_rewrites_only_touched_months(spark, scratch):
    day = dt.date
    rows = [("a", day(2024, 1, 5), 1), ("b", day(2024, 2, 5), 2), ("c", day(2024, 3, 5), 3)]
    df = spark.createDataFrame(rows, "k string, d date, v long")
    path = f"{scratch}/fact"
    storage.write_partitioned(df, path, "d")
    january = sorted(os.listdir(f"{path}/month_part=2024-01"))
    # b moves from February to April; d is new; a and c are untouched.
    updates = spark.createDataFrame([("b", day(2024, 4, 1), 20), ("d", day(2024, 3, 9), 4)],
                                    "k string, d date, v long")
    months = storage.merge_into_partitions(spark, path, updates, "k", "d", f"{scratch}/work")
    assert sorted(months) == ["2024-02", "2024-03", "2024-04"]
    got = spark.read.parquet(path).drop("month_part")
    assert normalize(got.collect()) == normalize([
        ("a", day(2024, 1, 5), 1), ("c", day(2024, 3, 5), 3), ("d", day(2024, 3, 9), 4),
        ("b", day(2024, 4, 1), 20)])
    assert sorted(os.listdir(f"{path}/month_part=2024-01")) == january
    assert storage.stored_months(spark, path) == ["2024-01", "2024-02", "2024-03", "2024-04"]


def test_versioned_tables(spark, scratch):
    root = f"{scratch}/versions"
    assert storage.read_latest(spark, root) is None
    storage.write_new_version(spark.range(3), root)
    storage.write_new_version(spark.range(5), root)
    assert storage.read_latest(spark, root).count() == 5
    assert storage.latest_version_path(spark, root).endswith("v000002")


def _write_gz(path: str, lines: list[str]) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with gzip.open(path, "wt", encoding="utf-8") as f:
        f.write("\n".join(lines) + "\n")


def test_append_before_keeps_reruns_exact(spark, scratch):
    """Old-month rows with new keys are appended; an old-month row whose key is
    stored is replaced; a rerun of the same merge changes nothing."""
    day = dt.date
    stored = spark.createDataFrame([("2024-01-05", day(2024, 1, 5), 1),
                                    ("2024-03-05", day(2024, 3, 5), 3)], "k string, d date, v long")
    path = f"{scratch}/fact"
    storage.write_partitioned(stored, path, "d")
    updates = spark.createDataFrame([("2024-01-05", day(2024, 1, 5), 10),
                                     ("2024-01-09", day(2024, 1, 9), 9),
                                     ("2024-03-05", day(2024, 3, 5), 30)],
                                    "k string, d date, v long")
    for _ in range(2):
        storage.merge_into_partitions(spark, path, updates, "k", "d", f"{scratch}/work",
                                      key_fixes_month=True, append_before="2024-03")
        got = spark.read.parquet(path).drop("month_part")
        assert normalize(got.collect()) == normalize(updates.collect())

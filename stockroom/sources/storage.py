"""Stored tables: versioned snapshots and month-partitioned facts.

Two layouts are used:

* **Versioned tables** (histories): every write goes to a new sub-folder
  ``<root>/v<000001>``; readers take the newest one that carries Spark's
  ``_SUCCESS`` marker. A reader never sees a half-written table and the table
  being read is never overwritten.
* **Partitioned facts**: one folder partitioned by ``month_part``; a merge
  writes the rows of the touched months to a staging folder first and then
  replaces exactly those partitions (dynamic partition overwrite), so a failed
  run can be repeated from the staging copy.

Paths may be on any Hadoop file system the cluster reads (HDFS, object
stores, local folders in tests); listing goes through Hadoop's FileSystem.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

PARTITION_COLUMN = "month_part"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty if it does not exist)."""
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return [status.getPath().getName() for status in fs.listStatus(jpath)]


# Versioned tables --------------------------------------------------------------

def _versions(spark: SparkSession, root: str) -> list[int]:
    found = []
    for name in list_children(spark, root):
        if name.startswith("v") and name[1:].isdigit():
            if path_exists(spark, f"{root}/{name}/_SUCCESS"):
                found.append(int(name[1:]))
    return sorted(found)


def latest_version_path(spark: SparkSession, root: str) -> str | None:
    """Folder of the newest complete version, or None if nothing was written yet."""
    versions = _versions(spark, root)
    return f"{root}/v{versions[-1]:06d}" if versions else None


def read_latest(spark: SparkSession, root: str) -> DataFrame | None:
    path = latest_version_path(spark, root)
    return spark.read.parquet(path) if path else None


def write_new_version(df: DataFrame, root: str) -> str:
    """Write ``df`` as the next version under ``root`` and return its folder."""
    versions = _versions(df.sparkSession, root)
    path = f"{root}/v{(versions[-1] + 1 if versions else 1):06d}"
    df.write.mode("errorifexists").parquet(path)
    return path


# Month-partitioned facts -------------------------------------------------------

def month_of(c: Column | str) -> Column:
    """Partition value of a date or time: its month as ``yyyy-MM`` text (NULL stays NULL)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.date_format(c, "yyyy-MM")


def read_partitioned(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def stored_months(spark: SparkSession, path: str) -> list[str]:
    """Month partitions present in a stored fact, from the folder listing only."""
    prefix = f"{PARTITION_COLUMN}="
    return sorted(name[len(prefix):] for name in list_children(spark, path)
                  if name.startswith(prefix) and name[len(prefix):] != "__HIVE_DEFAULT_PARTITION__")


def write_partitioned(df: DataFrame, path: str, month_col: Column | str,
                      derived: dict[str, Column] | None = None) -> None:
    """Full build: replace the table at ``path`` by ``df``, partitioned by the month of ``month_col``.

    ``derived`` gives columns of ``df`` that follow from its others, such as hash keys. They are
    computed where the rows are written, so they need not be shuffled there.
    """
    derived = derived or {}
    # Rebalancing gathers a month into few files; adaptive execution splits a large month over
    # several tasks. The sort keeps one open file per task.
    (df.drop(*derived).withColumn(PARTITION_COLUMN, month_of(month_col)).hint("rebalance", PARTITION_COLUMN)
     .sortWithinPartitions(PARTITION_COLUMN)
     .select(*[derived[c].alias(c) if c in derived else c for c in df.columns], PARTITION_COLUMN)
     .write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy(PARTITION_COLUMN).parquet(path))


def _month_filter(months: list[str | None]) -> Column:
    named = [m for m in months if m is not None]
    cond = F.col(PARTITION_COLUMN).isin(*named) if named else F.lit(False)
    if None in months:
        cond = cond | F.col(PARTITION_COLUMN).isNull()
    return cond


def merge_upsert(target: DataFrame, updates: DataFrame, key: str) -> DataFrame:
    """Keyed upsert as a pure function: matched rows replaced, new rows added, none deleted."""
    kept = target.join(updates.select(key), key, "left_anti")
    return kept.select(*target.columns).unionByName(updates.select(*target.columns))


def merge_into_partitions(spark: SparkSession, path: str, updates: DataFrame, key: str,
                          month_col: Column | str, work_root: str,
                          key_fixes_month: bool = False,
                          append_before: str | None = None) -> list[str | None]:
    """Upsert ``updates`` into the partitioned table at ``path`` on ``key``.

    Touched months are those of the updated rows plus those where stored rows
    with the same keys live (a key whose month moved is removed from its old
    partition). When the key itself determines the month (a key hashed from
    the day) the stored keys need not be scanned. Only the touched partitions
    are rewritten. Returns the touched months.

    With ``append_before`` (a month, for keys that fix their month), updated
    rows of earlier months whose keys are not stored yet are appended to their
    months instead of rewriting them; only their key column is read to find
    that out. Matched rows still go through the rewrite, so a rerun after an
    interrupted run replaces what it appended instead of adding it twice.
    """
    stored = spark.read.parquet(path)
    staging = f"{work_root.rstrip('/')}/merge-{uuid.uuid4().hex[:12]}"
    # The recomputed rows are written once and read back, so the (possibly
    # long) lineage behind them runs once and later steps survive lost executors.
    (updates.withColumn(PARTITION_COLUMN, month_of(month_col))
     .write.mode("errorifexists").parquet(f"{staging}/updates"))
    updates = spark.read.parquet(f"{staging}/updates")
    if append_before is not None and key_fixes_month:
        old = F.col(PARTITION_COLUMN) < F.lit(append_before)
        old_months = [r[0] for r in updates.filter(old).select(PARTITION_COLUMN)
                      .distinct().collect()]
        stored_keys = stored.filter(_month_filter(old_months)).select(key)
        fresh = updates.filter(old).join(stored_keys, key, "left_anti")
        fresh.write.mode("errorifexists").parquet(f"{staging}/fresh")
        fresh = spark.read.parquet(f"{staging}/fresh")
        updates = updates.join(fresh.select(key), key, "left_anti")
    else:
        fresh = None
    keys = updates.select(key)
    touched = updates.select(PARTITION_COLUMN)
    if not key_fixes_month:
        moved = stored.select(key, PARTITION_COLUMN).join(keys, key, "left_semi")
        touched = touched.unionByName(moved.select(PARTITION_COLUMN))
    touched_rows = touched.distinct().collect()
    # Bounded by the number of months in the table: metadata, not data.
    months = [r[0] for r in touched_rows]
    if months:
        kept = stored.filter(_month_filter(months))
        _rewrite_months(spark, path, stored, merge_upsert(kept, updates.select(*stored.columns), key),
                        months, staging)
    if fresh is not None:
        # After the rewrite, which would otherwise replace the appended files.
        (fresh.select(*stored.columns).sortWithinPartitions(PARTITION_COLUMN)
         .write.mode("append").partitionBy(PARTITION_COLUMN).parquet(path))
    return months


def replace_groups(spark: SparkSession, path: str, rows: DataFrame, groups: DataFrame, key: str,
                   months: list, work_root: str) -> None:
    """Replace the stored rows of whole ``groups`` in the given months by ``rows``.

    ``groups`` lists values of ``key`` (a column such as the product, not the row's own key).
    Stored rows of a listed group that ``rows`` lacks are deleted; other groups keep theirs.
    """
    stored = spark.read.parquet(path)
    kept = stored.filter(_month_filter(months)).join(groups.select(key), key, "left_anti")
    fresh = rows.filter(_month_filter(months)).select(*stored.columns)
    _rewrite_months(spark, path, stored, kept.select(*stored.columns).unionByName(fresh), months,
                    f"{work_root.rstrip('/')}/replace-{uuid.uuid4().hex[:12]}")


def _rewrite_months(spark: SparkSession, path: str, stored: DataFrame, merged: DataFrame,
                    months: list, staging: str) -> None:
    """Replace the given months of ``path`` by ``merged``, their new rows."""
    (merged.sortWithinPartitions(PARTITION_COLUMN)
     .write.mode("errorifexists").partitionBy(PARTITION_COLUMN).parquet(f"{staging}/merged"))
    merged = spark.read.parquet(f"{staging}/merged")
    (merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(PARTITION_COLUMN).parquet(path))
    # Dynamic overwrite only replaces months that still have rows; a month left
    # empty by a moved key is overwritten with an empty file of the same schema.
    remaining = {r[0] for r in merged.select(PARTITION_COLUMN).distinct().collect()}
    data_columns = [c for c in stored.columns if c != PARTITION_COLUMN]
    for month in set(months) - remaining:
        folder = month if month is not None else "__HIVE_DEFAULT_PARTITION__"
        (stored.select(*data_columns).limit(0)
         .write.mode("overwrite").parquet(f"{path}/{PARTITION_COLUMN}={folder}"))

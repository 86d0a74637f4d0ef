"""Incremental refresh of the product and customer dimensions.

Only products (or customers) with newly loaded units, items or orders are aggregated again, from
all of their rows, so no measure lags behind. A record that changed its product or customer
touches the old one too. All others keep their stored measures. Catalogue and profile columns are
always taken anew, as they can change without any sale. Rows are merged on the hash key: changed
ones replaced, new ones added, none deleted.
"""

from __future__ import annotations

import datetime as dt
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from stockroom.operators.lookup import broadcast_if_small
from stockroom.plans import catalog, customers
from stockroom.plans.settings import DEFAULT_SETTINGS, BuildSettings
from stockroom.plans.staging import Staged
from stockroom.sources import keyed
from stockroom.sources.tables import RawTables

BUCKETS = 16


def store_dimension(df: DataFrame, path: str) -> None:
    """Write a full build of a dimension to ``path``, keyed by its hash key (its second column)."""
    keyed.write_keyed(df, path, df.columns[1], BUCKETS)


def _ever_named(raw: DataFrame, record: str, column: str, since: dt.datetime) -> DataFrame:
    """Every value of ``column`` that a record loaded since then has, or had before."""
    changed = raw.filter(F.col("_batched_at") >= F.lit(since).cast("timestamp_ntz")).select(record).distinct()
    return raw.join(broadcast_if_small(changed), record, "left_semi").select(F.col(column).alias("touched"))


def _merge(spark: SparkSession, path: str, stored: DataFrame, fresh: DataFrame, work_root: str) -> tuple[int, int]:
    _, key, *rest = stored.columns
    return keyed.merge_keyed(spark, path, fresh, key, BUCKETS, [stored.columns[0], *rest], work_root)


def _touched(spark: SparkSession, entities: DataFrame, stored: DataFrame, named: list[DataFrame], work_root: str) -> DataFrame:
    """Ids to aggregate again: those named by changed records, and those not stored yet."""
    key = entities.columns[0]
    new = entities.select(key).join(stored.select(key), key, "left_anti").select(F.col(key).alias("touched"))
    path = f"{work_root.rstrip('/')}/touched-{uuid.uuid4().hex[:12]}"
    # Written once: several joins below read it.
    reduce(DataFrame.unionByName, [*named, new]).distinct().select(F.col("touched").alias(key)).write.parquet(path)
    return broadcast_if_small(spark.read.parquet(path))


def refresh_dim_products(spark: SparkSession, raw: RawTables, path: str, loaded_since: dt.datetime,
                         work_root: str, staged: Staged | None = None) -> tuple[int, int]:
    """Bring the stored product dimension up to date; returns (inserted, replaced)."""
    st = staged or Staged(raw)
    stored = keyed.read_keyed(spark, path)
    touched = _touched(spark, st.products, stored, [
        _ever_named(raw[table], "id", "product_id", loaded_since) for table in ("order_items", "inventory_items")],
        work_root)
    parts = [df.join(touched, "product_id", "left_semi") for df in (st.products, st.inventory_items, st.order_items)]
    measures = catalog.product_measures(*parts).drop("distribution_center_id").unionByName(
        stored.select("product_id", *catalog.MEASURE_COLUMNS).join(touched, "product_id", "left_anti"))
    fresh = catalog.with_product_measures(st.products, st.distribution_centers, measures)
    return _merge(spark, path, stored, fresh, work_root)


def refresh_dim_customers(spark: SparkSession, raw: RawTables, path: str, loaded_since: dt.datetime,
                          work_root: str, settings: BuildSettings = DEFAULT_SETTINGS,
                          staged: Staged | None = None) -> tuple[int, int]:
    """Bring the stored customer dimension up to date; returns (inserted, replaced).

    Whether a customer is active follows ``as_of``, also for those without new rows.
    """
    st = staged or Staged(raw)
    stored = keyed.read_keyed(spark, path)
    touched = _touched(spark, st.users, stored, [
        _ever_named(raw["shop_orders"], "order_id", "user_id", loaded_since),
        _ever_named(raw["order_items"], "id", "user_id", loaded_since)], work_root)
    parts = [df.join(touched, "user_id", "left_semi") for df in (st.users, st.orders, st.order_items)]
    measures = customers.customer_measures(*parts, settings).unionByName(
        stored.select("user_id", *customers.MEASURE_COLUMNS).join(touched, "user_id", "left_anti"))
    fresh = customers.with_customer_measures(st.users, measures, settings)
    return _merge(spark, path, stored, fresh, work_root)

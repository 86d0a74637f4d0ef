"""Customer dimension and the per-customer order measures behind it."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from stockroom.functions import surrogate_key
from stockroom.plans.settings import DEFAULT_SETTINGS, BuildSettings
from stockroom.plans.staging import STAGED_CTES_SQL as _STAGED, sql_key as _sk

DIM_CUSTOMERS_COLUMNS = [
    "user_id", "user_sk", "user_first_name", "user_last_name", "user_email", "user_age",
    "user_gender", "user_state", "user_street_address", "user_postal_code", "user_city",
    "user_country", "user_traffic_source", "user_longitude", "user_latitude",
    "user_created_at", "completed_orders", "last_order_completed_at", "returned_orders",
    "last_order_returned_at", "cancelled_orders", "last_order_cancelled_at", "total_orders",
    "first_order_at", "last_order_at", "user_ltv", "user_items_purchased",
    "is_active_customer",
]

MEASURE_COLUMNS = DIM_CUSTOMERS_COLUMNS[16:-1]


def customer_order_stats(orders: DataFrame) -> DataFrame:
    """Per user: orders and latest created time per final status, first and last order.

    Staged orders hold one row per order, so plain conditional counts equal
    distinct order counts without a multi-distinct expand.
    """
    status = F.col("order_status")
    created = F.col("order_created_at")
    stats = orders.groupBy("user_id").agg(
        F.count(F.when(status == "Complete", 1)).alias("completed_orders"),
        F.max(F.when(status == "Complete", created)).alias("last_order_completed_at"),
        F.count(F.when(status == "Returned", 1)).alias("returned_orders"),
        F.max(F.when(status == "Returned", created)).alias("last_order_returned_at"),
        F.count(F.when(status == "Cancelled", 1)).alias("cancelled_orders"),
        F.max(F.when(status == "Cancelled", created)).alias("last_order_cancelled_at"),
        F.min(created).alias("first_order_at"),
        F.max(created).alias("last_order_at"))
    return stats.withColumn(
        "total_orders",
        F.col("completed_orders") + F.col("returned_orders") + F.col("cancelled_orders"))


def customer_value(order_items: DataFrame, settings: BuildSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Per user: revenue and count of Complete items created since the value cut-off."""
    since = F.lit(settings.value_since).cast("timestamp_ntz")
    recent = order_items.filter((F.col("order_item_status") == "Complete")
                                & (F.col("order_item_created_at") >= since))
    return recent.groupBy("user_id").agg(
        F.sum("order_item_sale_price").alias("user_ltv"),
        F.count(F.lit(1)).alias("user_items_purchased"))


def dim_customers(users: DataFrame, orders: DataFrame, order_items: DataFrame,
                  settings: BuildSettings = DEFAULT_SETTINGS) -> DataFrame:
    return with_customer_measures(users, customer_measures(users, orders, order_items, settings), settings)


def customer_measures(users: DataFrame, orders: DataFrame, order_items: DataFrame,
                      settings: BuildSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Order counts, order times and recent value of the given users (NULL when none)."""
    return (users.select("user_id").join(customer_order_stats(orders), "user_id", "left")
            .join(customer_value(order_items, settings), "user_id", "left"))


def with_customer_measures(users: DataFrame, measures: DataFrame,
                           settings: BuildSettings = DEFAULT_SETTINGS) -> DataFrame:
    """The customer dimension from profiles and ``measures`` per ``user_id``."""
    active_since = F.lit(settings.active_since).cast("timestamp_ntz")
    joined = users.join(measures, "user_id", "left")
    zero = F.lit(0).cast("bigint")
    return joined.select(
        "user_id", surrogate_key("user_id").alias("user_sk"),
        "user_first_name", "user_last_name", "user_email", "user_age", "user_gender",
        "user_state", "user_street_address", "user_postal_code", "user_city", "user_country",
        "user_traffic_source", "user_longitude", "user_latitude", "user_created_at",
        F.coalesce("completed_orders", zero).alias("completed_orders"),
        "last_order_completed_at",
        F.coalesce("returned_orders", zero).alias("returned_orders"),
        "last_order_returned_at",
        F.coalesce("cancelled_orders", zero).alias("cancelled_orders"),
        "last_order_cancelled_at",
        F.coalesce("total_orders", zero).alias("total_orders"),
        "first_order_at", "last_order_at",
        F.coalesce("user_ltv", F.lit(0).cast("decimal(38,2)")).alias("user_ltv"),
        F.coalesce("user_items_purchased", zero).alias("user_items_purchased"),
        F.coalesce(F.col("last_order_at") >= active_since, F.lit(False))
        .alias("is_active_customer"))


# DuckDB SQL stating what the jobs above return, for tests ----------------------

DIM_CUSTOMERS_SQL = f"""
WITH {_STAGED},
stats AS (
  SELECT user_id,
    count(*) FILTER (WHERE order_status = 'Complete') AS completed_orders,
    max(order_created_at) FILTER (WHERE order_status = 'Complete') AS last_order_completed_at,
    count(*) FILTER (WHERE order_status = 'Returned') AS returned_orders,
    max(order_created_at) FILTER (WHERE order_status = 'Returned') AS last_order_returned_at,
    count(*) FILTER (WHERE order_status = 'Cancelled') AS cancelled_orders,
    max(order_created_at) FILTER (WHERE order_status = 'Cancelled') AS last_order_cancelled_at,
    min(order_created_at) AS first_order_at, max(order_created_at) AS last_order_at
  FROM stage_orders GROUP BY user_id),
val AS (
  SELECT user_id, sum(order_item_sale_price) AS ltv, count(*) AS items
  FROM stage_order_items
  WHERE order_item_status = 'Complete' AND order_item_created_at >= TIMESTAMP '2026-01-01 00:00:00'
  GROUP BY user_id)
SELECT u.user_id, {_sk('u.user_id')} AS user_sk, u.user_first_name, u.user_last_name,
  u.user_email, u.user_age, u.user_gender, u.user_state, u.user_street_address,
  u.user_postal_code, u.user_city, u.user_country, u.user_traffic_source, u.user_longitude,
  u.user_latitude, u.user_created_at,
  coalesce(s.completed_orders, 0) AS completed_orders, s.last_order_completed_at,
  coalesce(s.returned_orders, 0) AS returned_orders, s.last_order_returned_at,
  coalesce(s.cancelled_orders, 0) AS cancelled_orders, s.last_order_cancelled_at,
  coalesce(s.completed_orders + s.returned_orders + s.cancelled_orders, 0) AS total_orders,
  s.first_order_at, s.last_order_at,
  CAST(coalesce(v.ltv, 0) AS DECIMAL(38,2)) AS user_ltv,
  coalesce(v.items, 0) AS user_items_purchased,
  coalesce(s.last_order_at >= TIMESTAMP '2026-04-01 00:00:00', false) AS is_active_customer
FROM stage_users u LEFT JOIN stats s USING (user_id) LEFT JOIN val v USING (user_id)
"""

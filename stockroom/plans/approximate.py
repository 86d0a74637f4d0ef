"""Approximate distinct counts and quantiles that stay cheap over all history.

Distinct counts use theta sketches, built in a single partially aggregated pass. A sketch
counts exactly until it is full, so small groups are exact and large ones within about 1%.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

# Entries of a sketch as a power of two; up to that many distinct values are counted exactly.
SKETCH_SIZE = 14


def distinct_estimates(df: DataFrame, keys: list[str], values: dict[str, str]) -> DataFrame:
    """Per group of ``keys``: estimated distinct count of each value column
    (output name -> input column); NULLs do not count."""
    return df.groupBy(*keys).agg(*[
        F.coalesce(F.theta_sketch_estimate(F.theta_sketch_agg(col, SKETCH_SIZE)), F.lit(0))
        .cast("bigint").alias(out) for out, col in values.items()])


def approx_daily_unique_visitors(events: DataFrame) -> DataFrame:
    """Per day: exact event count and approximate distinct users and IP addresses."""
    dated = events.filter(F.col("event_created_at").isNotNull()).select(
        F.to_date("event_created_at").alias("day"), "user_id", "event_ip_address")
    counts = dated.groupBy("day").agg(F.count(F.lit(1)).alias("events"))
    est = distinct_estimates(dated, ["day"], {"users_estimate": "user_id",
                                              "ips_estimate": "event_ip_address"})
    return counts.join(est, "day").select("day", "events", "users_estimate", "ips_estimate")


def product_id_from_uri(uri: Column) -> Column:
    """Digits after a leading '/product/', before any '?'; NULL for other pages."""
    digits = F.regexp_extract(uri, r"^/product/(\d+)(?:\?|$)", 1)
    return digits.try_cast("bigint")


def approx_product_session_reach(events: DataFrame) -> DataFrame:
    """Per month and product page: exact views and approximate distinct sessions."""
    views = (events.filter((F.col("event_type") == "product")
                           & F.col("session_id").isNotNull()
                           & F.col("event_created_at").isNotNull())
             .select(F.trunc(F.to_date("event_created_at"), "month").alias("month"),
                     product_id_from_uri(F.col("event_uri")).alias("product_id"),
                     "session_id")
             .filter(F.col("product_id").isNotNull()))
    counts = views.groupBy("month", "product_id").agg(F.count(F.lit(1)).alias("views"))
    est = distinct_estimates(views, ["month", "product_id"],
                             {"sessions_estimate": "session_id"})
    return counts.join(est, ["month", "product_id"]).select(
        "month", "product_id", "views", "sessions_estimate")


def approx_delivery_time_quantiles(fct_order_items: DataFrame,
                                   accuracy: int = 10000) -> DataFrame:
    """Per centre: delivered items and approximate 50th, 90th and 99th percentile
    delivery minutes (rank error at most n / accuracy; values come from the data)."""
    mins = F.col("time_to_deliver_item_mins")
    q = F.percentile_approx(mins, [0.5, 0.9, 0.99], accuracy)
    return (fct_order_items.filter(mins.isNotNull())
            .groupBy("distribution_center_id")
            .agg(F.count(F.lit(1)).alias("delivered_items"), q.alias("_q"))
            .select("distribution_center_id", "delivered_items",
                    F.col("_q")[0].alias("p50_mins"), F.col("_q")[1].alias("p90_mins"),
                    F.col("_q")[2].alias("p99_mins")))

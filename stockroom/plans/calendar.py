"""Calendar dimension."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from stockroom.functions import (
    date_key, day_name, is_weekend, month_name, month_start, quarter_start, week_start,
    year_start,
)


def dim_dates(spark: SparkSession, start: dt.date, end: dt.date | Column) -> DataFrame:
    """One row per day from ``start`` through ``end``, both included.

    ``end`` may be a date or a one-row scalar column expression; the days are
    generated by ``sequence``/``explode`` inside Spark.
    """
    end_col = F.lit(end) if isinstance(end, dt.date) else end
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(start), end_col)).alias("date"))
    return calendar_attributes(days.filter(F.col("date").isNotNull()))


def dim_dates_until_run_date(spark: SparkSession, orders_raw: DataFrame,
                             start: dt.date) -> DataFrame:
    """Calendar ending on the run date: the date of the latest orders load."""
    end = orders_raw.agg(F.to_date(F.max("_batched_at")).alias("end"))
    days = end.filter(F.col("end") >= F.lit(start)).select(
        F.explode(F.sequence(F.lit(start), F.col("end"))).alias("date"))
    return calendar_attributes(days)


def calendar_attributes(days: DataFrame) -> DataFrame:
    d = F.col("date")
    return days.select(
        d.alias("date"),
        date_key(d).alias("date_day_sk"),
        day_name(d).alias("day_name"),
        month_name(d).alias("month_name"),
        year_start(d).alias("year"),
        quarter_start(d).alias("quarter"),
        month_start(d).alias("month"),
        week_start(d).alias("week"),
        is_weekend(d).alias("is_weekend"))


# DuckDB SQL stating what the jobs above return, for tests ----------------------

DIM_DATES_SQL = """
WITH days AS (
  SELECT CAST(d AS DATE) AS date
  FROM (SELECT unnest(generate_series(TIMESTAMP '2018-01-01',
                                      CAST(CAST(max(_batched_at) AS DATE) AS TIMESTAMP),
                                      INTERVAL 1 DAY)) AS d FROM shop_orders))
SELECT date, CAST(strftime(date, '%Y%m%d') AS INTEGER) AS date_day_sk,
  strftime(date, '%a') AS day_name, strftime(date, '%b') AS month_name,
  CAST(date_trunc('year', date) AS DATE) AS year,
  CAST(date_trunc('quarter', date) AS DATE) AS quarter,
  CAST(date_trunc('month', date) AS DATE) AS month,
  CAST(date_trunc('week', date) AS DATE) AS week,
  CASE WHEN dayofweek(date) IN (0, 6) THEN 1 ELSE 0 END AS is_weekend
FROM days
"""

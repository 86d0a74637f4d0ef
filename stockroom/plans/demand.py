"""Monthly demand per product, forecast from sparse sales.

Most products sell a few units a month, too few to tell a trend from chance. A product's
forecast therefore leans on its category where its own sales say little:

1. Its recent months are averaged, newer ones counting more.
2. The average is drawn to that of the category's products, as if each had been seen selling at
   the category's rate for ``PRIOR_MONTHS`` months more (the mean of a Poisson rate with a gamma
   prior).
3. Growth comes from the category too: what it sold in the last month against its own average.

This gives the units to be expected. The forecast is the median of a Poisson count with
that mean, the number that is as likely to be exceeded as missed, which keeps the absolute error
smallest; for most slow sellers it is 0.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, functions as F

from stockroom.operators.lookup import broadcast_if_small
from stockroom.plans.settings import DEFAULT_SETTINGS, BuildSettings

HISTORY_MONTHS = 12
# Weight of a month against the one after it.
DECAY = 0.9
PRIOR_MONTHS = 1.0
# Units that a category must sell in a month for its growth to count half.
GROWTH_UNITS = 20.0


def month_number(c: Column | str) -> Column:
    """Months since year 0, so that neighbouring months differ by 1."""
    return F.year(c) * 12 + F.month(c)


def monthly_units(order_items: DataFrame) -> DataFrame:
    """Units sold per product and month (``month`` as ``month_number``); cancelled items don't count."""
    return (order_items.filter((F.col("order_item_status") != "Cancelled") & F.col("order_item_created_at").isNotNull())
            .groupBy("product_id", month_number("order_item_created_at").alias("month"))
            .agg(F.count(F.lit(1)).alias("units")))


def _weight(month: str, target: int) -> Column:
    """Weight of a month's sales in the average for ``target``; 0 from that month on."""
    age = target - 1 - F.col(month)
    return F.when(age.between(0, HISTORY_MONTHS - 1), F.pow(F.lit(DECAY), age)).otherwise(0.0)


def _exposure(first: Column, target: int) -> Column:
    """Sum of the weights of the months since ``first``: how long a product has been watched."""
    months = F.greatest(F.least(target - first, F.lit(HISTORY_MONTHS)), F.lit(0))
    return (1 - F.pow(F.lit(DECAY), months)) / (1 - DECAY)


def forecast_month(products: DataFrame, monthly: DataFrame, target: int) -> DataFrame:
    """Units of every product in month ``target``, foretold from the months before.

    Returns ``product_id``, ``expected`` and the ``forecast``. A product never sold before takes
    its category's rate. Neither value is ever negative or NULL.
    """
    past = monthly.filter(F.col("month") < target)
    weighted = F.col("units") * _weight("month", target)
    sold = past.groupBy("product_id").agg(
        F.sum(weighted).alias("sold"), F.min("month").alias("first"),
        F.sum(F.when(F.col("month") == target - 1, F.col("units")).otherwise(0)).alias("latest"))
    own = (products.select("product_id", "product_category").join(sold, "product_id", "left")
           .select("product_id", "product_category", F.coalesce("sold", F.lit(0.0)).alias("sold"),
                   F.coalesce("latest", F.lit(0)).alias("latest"),
                   _exposure(F.coalesce("first", F.lit(target - HISTORY_MONTHS)), target).alias("watched")))
    level = F.sum("sold") / _exposure(F.lit(0), target)
    categories = own.groupBy(F.col("product_category").alias("category")).agg(
        (F.sum("sold") / F.sum("watched")).alias("rate"),
        ((F.sum("latest") + GROWTH_UNITS) / (level + GROWTH_UNITS)).alias("growth"))
    expected = ((F.col("sold") + PRIOR_MONTHS * F.col("rate")) / (F.col("watched") + PRIOR_MONTHS)
                * F.col("growth"))
    # Products without a category form one of their own.
    return (own.join(broadcast_if_small(categories), F.col("product_category").eqNullSafe(F.col("category")))
            .select("product_id", expected.alias("expected"))
            .withColumn("forecast", F.when(F.col("expected") > 0, F.floor(F.greatest(
                F.col("expected") + 1 / 3 - 0.02 / F.col("expected"), F.lit(0.0)))).otherwise(0).cast("double")))


def forecast_product_demand(products: DataFrame, order_items: DataFrame,
                            settings: BuildSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Every current product's units in the last two months, and its forecasts.

    ``backtest_june`` foretells the month of ``as_of`` from the months before it, to be held against
    ``units_june``; ``forecast_july`` foretells the month after. The columns are named for the
    default ``as_of``, in June.
    """
    def number(day: dt.date) -> int:
        return day.year * 12 + day.month

    last = number(settings.as_of)
    monthly = monthly_units(order_items)
    recent = monthly.groupBy("product_id").agg(*[
        F.sum(F.when(F.col("month") == month, F.col("units"))).alias(name)
        for name, month in (("units_may", last - 1), ("units_june", last))])
    known = products.select("product_id").join(recent, "product_id", "left")
    for name, month in (("backtest_june", last), ("forecast_july", last + 1)):
        known = known.join(forecast_month(products, monthly, month).select(
            "product_id", F.col("forecast").alias(name)), "product_id")
    zero = F.lit(0).cast("long")
    return known.select("product_id", F.coalesce("units_may", zero).alias("units_may"),
                        F.coalesce("units_june", zero).alias("units_june"), "backtest_june", "forecast_july")

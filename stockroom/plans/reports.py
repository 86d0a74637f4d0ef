"""Analytic reports over the staged tables and the marts.

Every report is a grouped aggregation (with partial, map-side aggregation)
over whole tables; none collects rows to the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window, functions as F

from stockroom.operators.lookup import lookup_join
from stockroom.plans.customers import DIM_CUSTOMERS_SQL as _DIM_CUSTOMERS
from stockroom.plans.inventory import FCT_INVENTORY_SNAPSHOTS_SQL as _LEDGER
from stockroom.plans.orders import FCT_ORDER_ITEMS_SQL as _FCT_ITEMS, FCT_ORDERS_SQL as _FCT_ORDERS
from stockroom.plans.sessions import FCT_SESSIONS_SQL as _FCT_SESSIONS
from stockroom.plans.settings import DEFAULT_SETTINGS, BuildSettings
from stockroom.plans.staging import STAGED_CTES_SQL as _STAGED

MONEY = "decimal(38,2)"


def _zero_money() -> Column:
    return F.lit(0).cast(MONEY)


def _ratio(num: str | Column, den: str | Column) -> Column:
    num = F.col(num) if isinstance(num, str) else num
    den = F.col(den) if isinstance(den, str) else den
    return F.try_divide(num.cast("double"), den.cast("double"))


# Customers -------------------------------------------------------------------

def customer_value_by_signup_source(dim_customers: DataFrame) -> DataFrame:
    """Customers, ordering and active counts and recent value per sign-up source."""
    return dim_customers.groupBy("user_traffic_source").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count("first_order_at").alias("ordering_customers"),
        F.count(F.when(F.col("is_active_customer"), 1)).alias("active_customers"),
        F.coalesce(F.sum("user_ltv"), _zero_money()).alias("total_ltv"),
        F.sum("user_items_purchased").alias("items_purchased"),
    ).select("user_traffic_source", "customers", "ordering_customers", "active_customers",
             "total_ltv", _ratio("total_ltv", "customers").alias("avg_ltv"), "items_purchased")


def customer_engagement_summary(users: DataFrame, fct_sessions: DataFrame,
                                orders: DataFrame) -> DataFrame:
    """Per customer: sessions, buying sessions, first and last visit, orders."""
    visits = fct_sessions.filter(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count(F.when(F.col("session_result") == "purchase_completed", 1))
        .alias("purchase_sessions"),
        F.min("session_created_at").alias("first_session_at"),
        F.max("session_created_at").alias("last_session_at"))
    placed = orders.groupBy("user_id").agg(F.count(F.lit(1)).alias("orders"))
    zero = F.lit(0).cast("bigint")
    return (users.select("user_id").join(visits, "user_id", "left")
            .join(placed, "user_id", "left")
            .select("user_id", F.coalesce("sessions", zero).alias("sessions"),
                    F.coalesce("purchase_sessions", zero).alias("purchase_sessions"),
                    "first_session_at", "last_session_at",
                    F.coalesce("orders", zero).alias("orders")))


def customer_cohort_retention(orders: DataFrame) -> DataFrame:
    """Monthly retention of cohorts defined by the month of a customer's first order."""
    dated = orders.filter(F.col("order_created_at").isNotNull()).select(
        "user_id", F.trunc(F.to_date("order_created_at"), "month").alias("activity_month"))
    active = dated.distinct()
    cohorts = active.groupBy("user_id").agg(F.min("activity_month").alias("cohort_month"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    counts = (active.join(cohorts, "user_id")
              .groupBy("cohort_month", "activity_month")
              .agg(F.count(F.lit(1)).alias("active_customers")))
    return counts.join(sizes, "cohort_month").select(
        "cohort_month", "activity_month",
        F.months_between("activity_month", "cohort_month").cast("int").alias("months_since"),
        "cohort_size", "active_customers",
        _ratio("active_customers", "cohort_size").alias("retention"))


def repeat_purchase_gaps(fct_orders: DataFrame) -> DataFrame:
    """Distribution of days between a customer's consecutive orders, in fixed buckets."""
    gap = F.col("days_since_prior_order")
    bucket = (F.when(gap == 0, "0").when(gap <= 7, "1-7").when(gap <= 30, "8-30")
              .when(gap <= 90, "31-90").when(gap <= 180, "91-180").otherwise("181+"))
    return (fct_orders.filter(gap.isNotNull()).withColumn("gap_bucket", bucket)
            .groupBy("gap_bucket").agg(
                F.count(F.lit(1)).alias("orders"),
                F.count_distinct("user_id").alias("customers"),
                F.avg(gap.cast("double")).alias("avg_gap_days")))


# Orders and sales -------------------------------------------------------------

def daily_order_summary(fct_orders: DataFrame) -> DataFrame:
    """Daily orders, items, revenue, cancellations and profitable orders."""
    status = F.col("order_status")
    return (fct_orders.filter(F.col("order_created_date").isNotNull())
            .groupBy("order_created_date").agg(
                F.count(F.lit(1)).alias("orders"),
                F.sum("items_ordered").alias("items_ordered"),
                F.count(F.when(status == "Cancelled", 1)).alias("cancelled_orders"),
                F.count(F.when(status == "Returned", 1)).alias("returned_orders"),
                F.count(F.when(F.col("order_derived_status") == "Successful", 1))
                .alias("successful_orders"),
                F.coalesce(F.sum("gross_revenue"), _zero_money()).alias("gross_revenue"),
                F.coalesce(F.sum("net_revenue"), _zero_money()).alias("net_revenue"),
                F.count("gross_revenue").alias("_priced"))
            .select("order_created_date", "orders", "items_ordered", "cancelled_orders",
                    "returned_orders", "successful_orders", "gross_revenue", "net_revenue",
                    F.when(F.col("_priced") > 0, _ratio("gross_revenue", "_priced"))
                    .alias("avg_order_value")))


def monthly_sales_by_category(order_items: DataFrame, products: DataFrame) -> DataFrame:
    """Monthly items, orders and revenue per current product category and department."""
    status = F.col("order_item_status")
    price = F.col("order_item_sale_price")
    cats = products.select("product_id", "product_category", "product_department")
    items = lookup_join(order_items.filter(F.col("order_item_created_at").isNotNull()),
                        cats, "product_id", "left")
    items = items.withColumn("month", F.trunc(F.to_date("order_item_created_at"), "month"))
    return items.groupBy("month", "product_category", "product_department").agg(
        F.count(F.lit(1)).alias("items"),
        F.count_distinct("order_id").alias("orders"),
        F.coalesce(F.sum(F.when(status != "Cancelled", price)), _zero_money())
        .alias("gross_revenue"),
        F.coalesce(F.sum(F.when(status == "Complete", price)), _zero_money())
        .alias("net_revenue"),
        F.count(F.when(status == "Returned", 1)).alias("returned_items"),
        F.count(F.when(status == "Cancelled", 1)).alias("cancelled_items"))


def product_return_rates(order_items: DataFrame, products: DataFrame) -> DataFrame:
    """Return rate per product over delivered (Complete or Returned) items."""
    status = F.col("order_item_status")
    rates = order_items.groupBy("product_id").agg(
        F.count(F.when(status.isin("Complete", "Returned"), 1)).alias("delivered_items"),
        F.count(F.when(status == "Returned", 1)).alias("returned_items"))
    attrs = products.select("product_id", "product_brand", "product_category")
    return (rates.filter(F.col("delivered_items") > 0).join(attrs, "product_id", "left")
            .select("product_id", "product_brand", "product_category", "delivered_items",
                    "returned_items",
                    _ratio("returned_items", "delivered_items").alias("return_rate")))


def top_products_by_revenue(order_items: DataFrame, products: DataFrame,
                            top_n: int = 10) -> DataFrame:
    """The top products by completed-sale revenue in each category.

    The rank filter lets Spark apply a partial per-category limit on the map
    side (a window group limit) before the shuffle, so no task receives a
    whole category.
    """
    complete = order_items.filter(F.col("order_item_status") == "Complete")
    revenue = complete.groupBy("product_id").agg(
        F.sum("order_item_sale_price").alias("net_revenue"),
        F.count(F.lit(1)).alias("complete_items"))
    ranked = revenue.join(products.select("product_id", "product_category", "product_name"),
                          "product_id")
    w = Window.partitionBy("product_category").orderBy(F.col("net_revenue").desc(),
                                                       F.col("product_id").asc())
    return (ranked.withColumn("rank_in_category", F.row_number().over(w))
            .filter(F.col("rank_in_category") <= top_n)
            .select("product_category", "rank_in_category", "product_id", "product_name",
                    "net_revenue", "complete_items"))


def center_fulfillment_times(fct_order_items: DataFrame) -> DataFrame:
    """Monthly shipping and delivery minutes per distribution centre."""
    ship = F.col("time_to_ship_item_mins")
    deliver = F.col("time_to_deliver_item_mins")
    return (fct_order_items.filter(F.col("order_item_created_at").isNotNull())
            .withColumn("month", F.trunc(F.to_date("order_item_created_at"), "month"))
            .groupBy("distribution_center_id", "month").agg(
                F.count(F.lit(1)).alias("items"),
                F.count(ship).alias("shipped_items"),
                F.avg(ship.cast("double")).alias("avg_ship_mins"),
                F.max(ship).alias("max_ship_mins"),
                F.count(deliver).alias("delivered_items"),
                F.avg(deliver.cast("double")).alias("avg_deliver_mins"),
                F.max(deliver).alias("max_deliver_mins")))


# Sessions ---------------------------------------------------------------------

def session_funnel_by_source(fct_sessions: DataFrame) -> DataFrame:
    """Monthly funnel of sessions per traffic source."""
    return (fct_sessions
            .withColumn("month", F.trunc(F.to_date("session_created_at"), "month"))
            .groupBy("session_source", "month").agg(
                F.count(F.lit(1)).alias("sessions"),
                F.count(F.when(F.col("session_product_page_visits") > 0, 1))
                .alias("product_view_sessions"),
                F.count(F.when(F.col("session_cart_visits") > 0, 1)).alias("cart_sessions"),
                F.count(F.when(F.col("session_purchases") > 0, 1)).alias("purchase_sessions"),
                F.count(F.when(F.col("is_bounced_session") == 1, 1)).alias("bounced_sessions"))
            .withColumn("conversion_rate", _ratio("purchase_sessions", "sessions")))


def daily_session_summary(fct_sessions: DataFrame) -> DataFrame:
    """Daily sessions per browser: logged-in share, bounces, purchases, clicks, duration."""
    return (fct_sessions.filter(F.col("session_created_date").isNotNull())
            .groupBy("session_created_date", "session_browser").agg(
                F.count(F.lit(1)).alias("sessions"),
                F.count(F.when(F.col("session_by_logging_in") == 1, 1))
                .alias("logged_in_sessions"),
                F.count(F.when(F.col("is_bounced_session") == 1, 1)).alias("bounced_sessions"),
                F.count(F.when(F.col("session_result") == "purchase_completed", 1))
                .alias("purchase_sessions"),
                F.sum("session_clicks").alias("clicks"),
                F.avg(F.col("session_duration_mins").cast("double"))
                .alias("avg_duration_mins")))


# Inventory --------------------------------------------------------------------

def inventory_aging(inventory_items: DataFrame,
                    settings: BuildSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Unsold units on the as-of date by age since receipt, per receiving centre."""
    as_of = F.lit(settings.as_of)
    received = F.to_date("inventory_item_created_at")
    age = F.datediff(as_of, received)
    bucket = (F.when(age <= 30, "0-30").when(age <= 90, "31-90").when(age <= 180, "91-180")
              .when(age <= 365, "181-365").otherwise("366+"))
    unsold = inventory_items.filter(F.col("inventory_item_sold_at").isNull()
                                    & (received <= as_of))
    return (unsold.withColumn("age_bucket", bucket)
            .groupBy("distribution_center_id", "age_bucket").agg(
                F.count(F.lit(1)).alias("units"),
                F.coalesce(F.sum("inventory_item_cost"), _zero_money()).alias("cost"),
                F.coalesce(F.sum("product_retail_price"), _zero_money()).alias("value")))


def stockout_days_by_center(ledger: DataFrame) -> DataFrame:
    """Monthly stock-out and low-stock product-days per centre."""
    return (ledger.withColumn("month", F.trunc("dt", "month"))
            .groupBy("distribution_center_id", "month").agg(
                F.count(F.lit(1)).alias("product_days"),
                F.sum("is_out_of_stock").cast("bigint").alias("out_of_stock_days"),
                F.sum("is_low_stock").cast("bigint").alias("low_stock_days"))
            .withColumn("stockout_rate", _ratio("out_of_stock_days", "product_days")))


def month_end_inventory_by_center(ledger: DataFrame,
                                  settings: BuildSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Closing stock per centre at each month end (and on the as-of date)."""
    is_end = (F.col("dt") == F.last_day("dt")) | (F.col("dt") == F.lit(settings.as_of))
    return (ledger.filter(is_end)
            .groupBy("distribution_center_id", F.col("dt").alias("month_end")).agg(
                F.coalesce(F.sum("total_inventory_in_stock_at_close"), F.lit(0).cast("bigint"))
                .alias("units_at_close"),
                F.coalesce(F.sum("total_inventory_cost_at_close"), _zero_money())
                .alias("cost_at_close"),
                F.coalesce(F.sum("total_inventory_value_at_close"), _zero_money())
                .alias("value_at_close"),
                F.count(F.when(F.col("total_inventory_in_stock_at_close") > 0, 1))
                .alias("products_in_stock")))


def inventory_days_of_supply(ledger: DataFrame, settings: BuildSettings = DEFAULT_SETTINGS,
                             window_days: int = 30) -> DataFrame:
    """Stock on hand on the as-of date over the mean daily units sold in the last 30 days."""
    as_of = settings.as_of
    since = as_of - dt.timedelta(days=window_days - 1)
    recent = ledger.filter(F.col("dt").between(F.lit(since), F.lit(as_of)))
    agg = recent.groupBy("product_id", "distribution_center_id").agg(
        F.max(F.when(F.col("dt") == F.lit(as_of), F.struct(
            F.col("total_inventory_in_stock_at_close").alias("units")))).alias("_today"),
        F.count(F.when(F.col("dt") == F.lit(as_of), 1)).alias("_on_as_of"),
        F.coalesce(F.sum("units_sold_today"), F.lit(0)).cast("bigint").alias("units_sold_30d"))
    avg_sold = F.col("units_sold_30d").cast("double") / F.lit(float(window_days))
    return (agg.filter(F.col("_on_as_of") > 0)
            .select("product_id", "distribution_center_id",
                    F.col("_today.units").alias("units_on_hand"), "units_sold_30d",
                    avg_sold.alias("avg_daily_sold"))
            .withColumn("days_of_supply",
                        F.when(F.col("avg_daily_sold") != 0,
                               F.col("units_on_hand").cast("double") / F.col("avg_daily_sold"))))


# DuckDB SQL stating what the jobs above return, for tests ----------------------

CUSTOMER_VALUE_BY_SIGNUP_SOURCE_SQL = f"""
WITH d AS ({_DIM_CUSTOMERS})
SELECT user_traffic_source, count(*) AS customers, count(first_order_at) AS ordering_customers,
  count(*) FILTER (WHERE is_active_customer) AS active_customers,
  CAST(coalesce(sum(user_ltv), 0) AS DECIMAL(38,2)) AS total_ltv,
  CAST(coalesce(sum(user_ltv), 0) AS DOUBLE) / count(*) AS avg_ltv,
  CAST(sum(user_items_purchased) AS BIGINT) AS items_purchased
FROM d GROUP BY user_traffic_source
"""

CUSTOMER_ENGAGEMENT_SUMMARY_SQL = f"""
WITH {_STAGED}, s AS ({_FCT_SESSIONS}),
v AS (SELECT user_id, count(*) AS sessions,
        count(*) FILTER (WHERE session_result = 'purchase_completed') AS purchase_sessions,
        min(session_created_at) AS first_session_at, max(session_created_at) AS last_session_at
      FROM s WHERE user_id IS NOT NULL GROUP BY user_id),
o AS (SELECT user_id, count(*) AS orders FROM stage_orders GROUP BY user_id)
SELECT u.user_id, coalesce(v.sessions, 0) AS sessions,
  coalesce(v.purchase_sessions, 0) AS purchase_sessions, v.first_session_at, v.last_session_at,
  coalesce(o.orders, 0) AS orders
FROM stage_users u LEFT JOIN v USING (user_id) LEFT JOIN o USING (user_id)
"""

CUSTOMER_COHORT_RETENTION_SQL = f"""
WITH {_STAGED},
a AS (SELECT DISTINCT user_id, CAST(date_trunc('month', order_created_at) AS DATE) AS m
      FROM stage_orders WHERE order_created_at IS NOT NULL),
c AS (SELECT user_id, min(m) AS cohort_month FROM a GROUP BY user_id),
sz AS (SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY cohort_month)
SELECT c.cohort_month, a.m AS activity_month,
  CAST(date_diff('month', c.cohort_month, a.m) AS INTEGER) AS months_since,
  sz.cohort_size, count(*) AS active_customers,
  CAST(count(*) AS DOUBLE) / sz.cohort_size AS retention
FROM a JOIN c USING (user_id) JOIN sz USING (cohort_month)
GROUP BY c.cohort_month, a.m, sz.cohort_size
"""

REPEAT_PURCHASE_GAPS_SQL = f"""
WITH f AS ({_FCT_ORDERS})
SELECT CASE WHEN days_since_prior_order = 0 THEN '0' WHEN days_since_prior_order <= 7 THEN '1-7'
            WHEN days_since_prior_order <= 30 THEN '8-30' WHEN days_since_prior_order <= 90 THEN '31-90'
            WHEN days_since_prior_order <= 180 THEN '91-180' ELSE '181+' END AS gap_bucket,
  count(*) AS orders, count(DISTINCT user_id) AS customers,
  avg(days_since_prior_order) AS avg_gap_days
FROM f WHERE days_since_prior_order IS NOT NULL GROUP BY 1
"""

DAILY_ORDER_SUMMARY_SQL = f"""
WITH f AS ({_FCT_ORDERS})
SELECT order_created_date, count(*) AS orders, CAST(sum(items_ordered) AS BIGINT) AS items_ordered,
  count(*) FILTER (WHERE order_status = 'Cancelled') AS cancelled_orders,
  count(*) FILTER (WHERE order_status = 'Returned') AS returned_orders,
  count(*) FILTER (WHERE order_derived_status = 'Successful') AS successful_orders,
  CAST(coalesce(sum(gross_revenue), 0) AS DECIMAL(38,2)) AS gross_revenue,
  CAST(coalesce(sum(net_revenue), 0) AS DECIMAL(38,2)) AS net_revenue,
  CASE WHEN count(gross_revenue) > 0
       THEN CAST(coalesce(sum(gross_revenue), 0) AS DOUBLE) / count(gross_revenue) END
    AS avg_order_value
FROM f WHERE order_created_date IS NOT NULL GROUP BY order_created_date
"""

MONTHLY_SALES_BY_CATEGORY_SQL = f"""
WITH {_STAGED}
SELECT CAST(date_trunc('month', i.order_item_created_at) AS DATE) AS month,
  p.product_category, p.product_department, count(*) AS items,
  count(DISTINCT i.order_id) AS orders,
  CAST(coalesce(sum(i.order_item_sale_price) FILTER (WHERE i.order_item_status <> 'Cancelled'), 0)
       AS DECIMAL(38,2)) AS gross_revenue,
  CAST(coalesce(sum(i.order_item_sale_price) FILTER (WHERE i.order_item_status = 'Complete'), 0)
       AS DECIMAL(38,2)) AS net_revenue,
  count(*) FILTER (WHERE i.order_item_status = 'Returned') AS returned_items,
  count(*) FILTER (WHERE i.order_item_status = 'Cancelled') AS cancelled_items
FROM stage_order_items i LEFT JOIN stage_products p USING (product_id)
WHERE i.order_item_created_at IS NOT NULL
GROUP BY 1, 2, 3
"""

PRODUCT_RETURN_RATES_SQL = f"""
WITH {_STAGED},
r AS (SELECT product_id,
        count(*) FILTER (WHERE order_item_status IN ('Complete', 'Returned')) AS delivered_items,
        count(*) FILTER (WHERE order_item_status = 'Returned') AS returned_items
      FROM stage_order_items GROUP BY product_id)
SELECT r.product_id, p.product_brand, p.product_category, r.delivered_items, r.returned_items,
  CAST(r.returned_items AS DOUBLE) / r.delivered_items AS return_rate
FROM r LEFT JOIN stage_products p USING (product_id) WHERE r.delivered_items > 0
"""

TOP_PRODUCTS_BY_REVENUE_SQL = f"""
WITH {_STAGED},
r AS (SELECT product_id, sum(order_item_sale_price) AS net_revenue, count(*) AS complete_items
      FROM stage_order_items WHERE order_item_status = 'Complete' GROUP BY product_id),
k AS (SELECT p.product_category, p.product_id, p.product_name, r.net_revenue, r.complete_items,
        row_number() OVER (PARTITION BY p.product_category
                           ORDER BY r.net_revenue DESC, p.product_id ASC) AS rnk
      FROM r JOIN stage_products p USING (product_id))
SELECT product_category, CAST(rnk AS INTEGER) AS rank_in_category, product_id, product_name,
  CAST(net_revenue AS DECIMAL(38,2)) AS net_revenue, complete_items
FROM k WHERE rnk <= 10
"""

CENTER_FULFILLMENT_TIMES_SQL = f"""
WITH f AS ({_FCT_ITEMS})
SELECT distribution_center_id, CAST(date_trunc('month', order_item_created_at) AS DATE) AS month,
  count(*) AS items, count(time_to_ship_item_mins) AS shipped_items,
  avg(time_to_ship_item_mins) AS avg_ship_mins, max(time_to_ship_item_mins) AS max_ship_mins,
  count(time_to_deliver_item_mins) AS delivered_items,
  avg(time_to_deliver_item_mins) AS avg_deliver_mins,
  max(time_to_deliver_item_mins) AS max_deliver_mins
FROM f WHERE order_item_created_at IS NOT NULL GROUP BY 1, 2
"""

SESSION_FUNNEL_BY_SOURCE_SQL = f"""
WITH f AS ({_FCT_SESSIONS})
SELECT session_source, CAST(date_trunc('month', session_created_at) AS DATE) AS month,
  count(*) AS sessions,
  count(*) FILTER (WHERE session_product_page_visits > 0) AS product_view_sessions,
  count(*) FILTER (WHERE session_cart_visits > 0) AS cart_sessions,
  count(*) FILTER (WHERE session_purchases > 0) AS purchase_sessions,
  count(*) FILTER (WHERE is_bounced_session = 1) AS bounced_sessions,
  CAST(count(*) FILTER (WHERE session_purchases > 0) AS DOUBLE) / count(*) AS conversion_rate
FROM f GROUP BY 1, 2
"""

DAILY_SESSION_SUMMARY_SQL = f"""
WITH f AS ({_FCT_SESSIONS})
SELECT session_created_date, session_browser, count(*) AS sessions,
  count(*) FILTER (WHERE session_by_logging_in = 1) AS logged_in_sessions,
  count(*) FILTER (WHERE is_bounced_session = 1) AS bounced_sessions,
  count(*) FILTER (WHERE session_result = 'purchase_completed') AS purchase_sessions,
  CAST(sum(session_clicks) AS BIGINT) AS clicks, avg(session_duration_mins) AS avg_duration_mins
FROM f WHERE session_created_date IS NOT NULL GROUP BY 1, 2
"""

INVENTORY_AGING_SQL = f"""
WITH {_STAGED},
u AS (SELECT *, date_diff('day', CAST(inventory_item_created_at AS DATE), DATE '2026-06-30') AS age
      FROM stage_inventory_items
      WHERE inventory_item_sold_at IS NULL
        AND CAST(inventory_item_created_at AS DATE) <= DATE '2026-06-30')
SELECT distribution_center_id,
  CASE WHEN age <= 30 THEN '0-30' WHEN age <= 90 THEN '31-90' WHEN age <= 180 THEN '91-180'
       WHEN age <= 365 THEN '181-365' ELSE '366+' END AS age_bucket,
  count(*) AS units, CAST(coalesce(sum(inventory_item_cost), 0) AS DECIMAL(38,2)) AS cost,
  CAST(coalesce(sum(product_retail_price), 0) AS DECIMAL(38,2)) AS value
FROM u GROUP BY 1, 2
"""

STOCKOUT_DAYS_BY_CENTER_SQL = f"""
WITH l AS ({_LEDGER})
SELECT distribution_center_id, CAST(date_trunc('month', dt) AS DATE) AS month,
  count(*) AS product_days, CAST(sum(is_out_of_stock) AS BIGINT) AS out_of_stock_days,
  CAST(sum(is_low_stock) AS BIGINT) AS low_stock_days,
  CAST(sum(is_out_of_stock) AS DOUBLE) / count(*) AS stockout_rate
FROM l GROUP BY 1, 2
"""

MONTH_END_INVENTORY_BY_CENTER_SQL = f"""
WITH l AS ({_LEDGER})
SELECT distribution_center_id, dt AS month_end,
  CAST(coalesce(sum(total_inventory_in_stock_at_close), 0) AS BIGINT) AS units_at_close,
  CAST(coalesce(sum(total_inventory_cost_at_close), 0) AS DECIMAL(38,2)) AS cost_at_close,
  CAST(coalesce(sum(total_inventory_value_at_close), 0) AS DECIMAL(38,2)) AS value_at_close,
  count(*) FILTER (WHERE total_inventory_in_stock_at_close > 0) AS products_in_stock
FROM l WHERE dt = last_day(dt) OR dt = DATE '2026-06-30' GROUP BY 1, 2
"""

INVENTORY_DAYS_OF_SUPPLY_SQL = f"""
WITH l AS ({_LEDGER}),
t AS (SELECT product_id, distribution_center_id,
        total_inventory_in_stock_at_close AS units_on_hand FROM l WHERE dt = DATE '2026-06-30'),
s AS (SELECT product_id, distribution_center_id, CAST(sum(units_sold_today) AS BIGINT) AS sold
      FROM l WHERE dt BETWEEN DATE '2026-06-01' AND DATE '2026-06-30' GROUP BY 1, 2)
SELECT t.product_id, t.distribution_center_id, t.units_on_hand,
  coalesce(s.sold, 0) AS units_sold_30d, coalesce(s.sold, 0) / 30.0 AS avg_daily_sold,
  CASE WHEN coalesce(s.sold, 0) = 0 OR t.units_on_hand IS NULL THEN NULL
       ELSE t.units_on_hand / (s.sold / 30.0) END AS days_of_supply
FROM t LEFT JOIN s USING (product_id, distribution_center_id)
"""

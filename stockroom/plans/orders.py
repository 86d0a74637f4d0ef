"""Order and order-item facts.

``fct_order_items`` has one row per item sold with hash keys, lifecycle
durations, sale price and the sold unit's cost and centre. ``fct_orders`` has
one row per order with the customer's order sequence and gaps, durations,
item revenue and cost, and a profitability verdict.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from stockroom.functions import date_in_calendar, days_between, minutes_between, surrogate_key
from stockroom.plans.settings import DEFAULT_SETTINGS, BuildSettings
from stockroom.plans.staging import (
    STAGED_CTES_SQL as _STAGED, sql_calendar_date as _cal, sql_key as _sk,
    sql_minutes as _mins,
)

FCT_ORDER_ITEMS_COLUMNS = [
    "order_item_id", "order_item_sk", "order_id", "order_sk", "user_id", "user_sk",
    "product_id", "product_sk", "inventory_item_id", "inventory_item_sk",
    "distribution_center_id", "distribution_center_sk", "order_item_status",
    "order_item_created_at", "order_item_created_date", "order_item_shipped_at",
    "time_to_ship_item_mins", "order_item_delivered_at", "time_to_deliver_item_mins",
    "time_to_complete_order_item_mins", "order_item_returned_at", "time_to_return_item_mins",
    "order_item_sale_price", "order_item_cost_price",
]

FCT_ORDERS_COLUMNS = [
    "order_id", "order_sk", "user_id", "user_sk", "user_order_number_asc", "is_first_order",
    "user_order_number_desc", "is_most_recent_order", "user_previous_order_created_at",
    "days_since_prior_order", "user_next_order_created_at", "days_to_next_order",
    "order_status", "user_gender", "order_created_at", "order_created_date",
    "order_shipped_at", "time_to_ship_mins", "order_delivered_at", "time_to_deliver_mins",
    "time_to_complete_order_mins", "order_returned_at", "time_to_return_mins",
    "items_ordered", "items_sold", "items_returned", "items_cost", "gross_revenue",
    "net_revenue", "order_derived_status",
]


def unit_costs(inventory_items: DataFrame) -> DataFrame:
    """The columns of a stocked unit that items need: its centre and cost."""
    return inventory_items.select(
        "inventory_item_id",
        F.col("distribution_center_id").alias("unit_distribution_center_id"),
        F.col("inventory_item_cost").alias("unit_cost"),
        F.col("product_retail_price").alias("unit_retail_price"))


def items_with_unit(order_items: DataFrame, inventory_items: DataFrame) -> DataFrame:
    """Left join of items to the unit they sold (both sides grow with the data,
    so this is a shuffled join on ``inventory_item_id``)."""
    return order_items.join(unit_costs(inventory_items), "inventory_item_id", "left")


def fct_order_items(order_items: DataFrame, inventory_items: DataFrame,
                    settings: BuildSettings = DEFAULT_SETTINGS) -> DataFrame:
    items = items_with_unit(order_items, inventory_items)
    start, end = settings.calendar_start, settings.fact_calendar_end
    return items.select(
        "order_item_id", surrogate_key("order_item_id").alias("order_item_sk"),
        "order_id", surrogate_key("order_id").alias("order_sk"),
        "user_id", surrogate_key("user_id").alias("user_sk"),
        "product_id", surrogate_key("product_id").alias("product_sk"),
        "inventory_item_id", surrogate_key("inventory_item_id").alias("inventory_item_sk"),
        F.col("unit_distribution_center_id").alias("distribution_center_id"),
        surrogate_key("unit_distribution_center_id").alias("distribution_center_sk"),
        "order_item_status",
        "order_item_created_at",
        date_in_calendar("order_item_created_at", start, end).alias("order_item_created_date"),
        "order_item_shipped_at",
        minutes_between("order_item_created_at", "order_item_shipped_at")
        .alias("time_to_ship_item_mins"),
        "order_item_delivered_at",
        minutes_between("order_item_shipped_at", "order_item_delivered_at")
        .alias("time_to_deliver_item_mins"),
        minutes_between("order_item_created_at", "order_item_delivered_at")
        .alias("time_to_complete_order_item_mins"),
        "order_item_returned_at",
        minutes_between("order_item_delivered_at", "order_item_returned_at")
        .alias("time_to_return_item_mins"),
        "order_item_sale_price",
        F.col("unit_cost").alias("order_item_cost_price"))


def order_metrics(order_items: DataFrame, inventory_items: DataFrame) -> DataFrame:
    """Per order: Complete and Returned counts, unit cost, gross and net revenue."""
    items = items_with_unit(order_items, inventory_items)
    status = F.col("order_item_status")
    price = F.col("order_item_sale_price")
    return items.groupBy("order_id").agg(
        F.count(F.when(status == "Complete", 1)).alias("items_sold"),
        F.count(F.when(status == "Returned", 1)).alias("items_returned"),
        F.sum("unit_cost").alias("items_cost"),
        F.sum(price).alias("gross_revenue"),
        F.coalesce(F.sum(F.when(status == "Complete", price)),
                   F.lit(0).cast("decimal(38,2)")).alias("net_revenue"))


def order_sequence(orders: DataFrame) -> DataFrame:
    """Number each customer's orders both ways by (created time, order id), NULL
    times last, and attach the neighbouring orders' created times.

    A customer's orders are not funnelled into one task: they are numbered in
    pieces of one customer and one order day, so a customer holding a large
    share of all orders is spread over as many window groups as it has order
    days. A table with one row per piece (its size and first and last created
    times) gives each piece its offset and the neighbours across piece
    boundaries; that window runs over at most one row per customer and day.
    """
    created = F.col("order_created_at")
    order = [created.asc_nulls_last(), F.col("order_id").asc()]
    pieces = orders.withColumn("_day", F.to_date(created))
    local = Window.partitionBy("user_id", "_day").orderBy(*order)
    numbered = (pieces
                .withColumn("_rn", F.row_number().over(local))
                .withColumn("_prev", F.lag(created).over(local))
                .withColumn("_next", F.lead(created).over(local)))
    sizes = pieces.groupBy("user_id", "_day").agg(
        F.count(F.lit(1)).alias("_size"),
        F.min_by(created, F.struct(created.isNull(), created, F.col("order_id")))
        .alias("_first_at"),
        F.max_by(created, F.struct(created.isNull(), created, F.col("order_id")))
        .alias("_last_at"))
    across = Window.partitionBy("user_id").orderBy(F.col("_day").asc_nulls_last())
    edges = (sizes
             .withColumn("_offset", F.coalesce(F.sum("_size").over(
                 across.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
             .withColumn("_total", F.sum("_size").over(Window.partitionBy("user_id")))
             .withColumn("_before", F.lag("_last_at").over(across))
             .withColumn("_after", F.lead("_first_at").over(across))
             .select(F.col("user_id").alias("_user"), F.col("_day").alias("_piece_day"),
                     "_size", "_offset", "_total", "_before", "_after"))
    joined = numbered.join(edges, F.col("user_id").eqNullSafe(F.col("_user"))
                           & F.col("_day").eqNullSafe(F.col("_piece_day")))
    asc = F.col("_rn") + F.col("_offset")
    return (joined
            .withColumn("user_order_number_asc", asc.cast("int"))
            .withColumn("user_order_number_desc", (F.col("_total") - asc + 1).cast("int"))
            .withColumn("user_previous_order_created_at",
                        F.when(F.col("_rn") == 1, F.col("_before")).otherwise(F.col("_prev")))
            .withColumn("user_next_order_created_at",
                        F.when(F.col("_rn") == F.col("_size"), F.col("_after"))
                        .otherwise(F.col("_next")))
            .drop("_day", "_user", "_piece_day", "_rn", "_prev", "_next", "_size", "_offset",
                  "_total", "_before", "_after"))


def profitability(net_revenue, items_cost, margin) -> F.Column:
    """'Successful' if net revenue exceeds margin x cost, else 'Failed' (also on NULL)."""
    return F.when(net_revenue > items_cost * F.lit(margin), "Successful").otherwise("Failed")


def fct_orders(orders: DataFrame, order_items: DataFrame, inventory_items: DataFrame,
               settings: BuildSettings = DEFAULT_SETTINGS) -> DataFrame:
    metrics = order_metrics(order_items, inventory_items)
    return build_fct_orders(orders, metrics, settings)


def build_fct_orders(orders: DataFrame, metrics: DataFrame,
                     settings: BuildSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Assemble the order fact from staged orders and per-order item metrics."""
    seq = order_sequence(orders).join(metrics, "order_id", "left")
    start, end = settings.calendar_start, settings.fact_calendar_end
    return seq.select(
        "order_id", surrogate_key("order_id").alias("order_sk"),
        "user_id", surrogate_key("user_id").alias("user_sk"),
        "user_order_number_asc",
        F.when(F.col("user_order_number_asc") == 1, 1).otherwise(0).alias("is_first_order"),
        "user_order_number_desc",
        F.when(F.col("user_order_number_desc") == 1, 1).otherwise(0)
        .alias("is_most_recent_order"),
        "user_previous_order_created_at",
        days_between("user_previous_order_created_at", "order_created_at")
        .alias("days_since_prior_order"),
        "user_next_order_created_at",
        days_between("order_created_at", "user_next_order_created_at")
        .alias("days_to_next_order"),
        "order_status", "user_gender", "order_created_at",
        date_in_calendar("order_created_at", start, end).alias("order_created_date"),
        "order_shipped_at",
        minutes_between("order_created_at", "order_shipped_at").alias("time_to_ship_mins"),
        "order_delivered_at",
        minutes_between("order_shipped_at", "order_delivered_at").alias("time_to_deliver_mins"),
        minutes_between("order_created_at", "order_delivered_at")
        .alias("time_to_complete_order_mins"),
        "order_returned_at",
        minutes_between("order_delivered_at", "order_returned_at").alias("time_to_return_mins"),
        F.col("order_num_of_item").alias("items_ordered"),
        "items_sold", "items_returned", "items_cost", "gross_revenue", "net_revenue",
        profitability(F.col("net_revenue"), F.col("items_cost"), settings.margin)
        .alias("order_derived_status"))


# DuckDB SQL stating what the jobs above return, for tests ----------------------

FCT_ORDER_ITEMS_SQL = f"""
WITH {_STAGED}
SELECT i.order_item_id, {_sk('i.order_item_id')} AS order_item_sk,
  i.order_id, {_sk('i.order_id')} AS order_sk, i.user_id, {_sk('i.user_id')} AS user_sk,
  i.product_id, {_sk('i.product_id')} AS product_sk,
  i.inventory_item_id, {_sk('i.inventory_item_id')} AS inventory_item_sk,
  u.distribution_center_id, {_sk('u.distribution_center_id')} AS distribution_center_sk,
  i.order_item_status, i.order_item_created_at,
  {_cal('i.order_item_created_at')} AS order_item_created_date,
  i.order_item_shipped_at,
  {_mins('i.order_item_created_at', 'i.order_item_shipped_at')} AS time_to_ship_item_mins,
  i.order_item_delivered_at,
  {_mins('i.order_item_shipped_at', 'i.order_item_delivered_at')} AS time_to_deliver_item_mins,
  {_mins('i.order_item_created_at', 'i.order_item_delivered_at')} AS time_to_complete_order_item_mins,
  i.order_item_returned_at,
  {_mins('i.order_item_delivered_at', 'i.order_item_returned_at')} AS time_to_return_item_mins,
  i.order_item_sale_price, u.inventory_item_cost AS order_item_cost_price
FROM stage_order_items i
LEFT JOIN stage_inventory_items u ON i.inventory_item_id = u.inventory_item_id
"""

FCT_ORDERS_SQL = f"""
WITH {_STAGED},
metrics AS (
  SELECT i.order_id,
    count(*) FILTER (WHERE i.order_item_status = 'Complete') AS items_sold,
    count(*) FILTER (WHERE i.order_item_status = 'Returned') AS items_returned,
    sum(u.inventory_item_cost) AS items_cost,
    sum(i.order_item_sale_price) AS gross_revenue,
    coalesce(sum(i.order_item_sale_price) FILTER (WHERE i.order_item_status = 'Complete'), 0)
      AS net_revenue
  FROM stage_order_items i
  LEFT JOIN stage_inventory_items u ON i.inventory_item_id = u.inventory_item_id
  GROUP BY i.order_id),
seq AS (
  SELECT *,
    row_number() OVER (PARTITION BY user_id ORDER BY order_created_at ASC NULLS LAST, order_id ASC) AS n_asc,
    row_number() OVER (PARTITION BY user_id ORDER BY order_created_at DESC NULLS FIRST, order_id DESC) AS n_desc,
    lag(order_created_at) OVER (PARTITION BY user_id ORDER BY order_created_at ASC NULLS LAST, order_id ASC) AS prev_at,
    lead(order_created_at) OVER (PARTITION BY user_id ORDER BY order_created_at ASC NULLS LAST, order_id ASC) AS next_at
  FROM stage_orders)
SELECT s.order_id, {_sk('s.order_id')} AS order_sk, s.user_id, {_sk('s.user_id')} AS user_sk,
  CAST(s.n_asc AS INTEGER) AS user_order_number_asc,
  CASE WHEN s.n_asc = 1 THEN 1 ELSE 0 END AS is_first_order,
  CAST(s.n_desc AS INTEGER) AS user_order_number_desc,
  CASE WHEN s.n_desc = 1 THEN 1 ELSE 0 END AS is_most_recent_order,
  s.prev_at AS user_previous_order_created_at,
  CAST(date_diff('day', CAST(s.prev_at AS DATE), CAST(s.order_created_at AS DATE)) AS INTEGER) AS days_since_prior_order,
  s.next_at AS user_next_order_created_at,
  CAST(date_diff('day', CAST(s.order_created_at AS DATE), CAST(s.next_at AS DATE)) AS INTEGER) AS days_to_next_order,
  s.order_status, s.user_gender, s.order_created_at,
  {_cal('s.order_created_at')} AS order_created_date,
  s.order_shipped_at, {_mins('s.order_created_at', 's.order_shipped_at')} AS time_to_ship_mins,
  s.order_delivered_at,
  {_mins('s.order_shipped_at', 's.order_delivered_at')} AS time_to_deliver_mins,
  {_mins('s.order_created_at', 's.order_delivered_at')} AS time_to_complete_order_mins,
  s.order_returned_at,
  {_mins('s.order_delivered_at', 's.order_returned_at')} AS time_to_return_mins,
  s.order_num_of_item AS items_ordered, m.items_sold, m.items_returned,
  CAST(m.items_cost AS DECIMAL(38,2)) AS items_cost,
  CAST(m.gross_revenue AS DECIMAL(38,2)) AS gross_revenue,
  CAST(m.net_revenue AS DECIMAL(38,2)) AS net_revenue,
  CASE WHEN m.net_revenue > 1.2 * m.items_cost THEN 'Successful' ELSE 'Failed' END
    AS order_derived_status
FROM seq s LEFT JOIN metrics m ON s.order_id = m.order_id
"""

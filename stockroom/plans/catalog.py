"""Product and distribution-centre dimensions and their supply and sales measures.

Measures are aggregated once at product grain (``inventory_metrics`` over
stocked units, ``sales_metrics`` over order items) and re-aggregated per
product or per centre, instead of scanning the large tables twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from stockroom.functions import least_strict, surrogate_key
from stockroom.operators.lookup import broadcast_if_small
from stockroom.plans.staging import STAGED_CTES_SQL as _STAGED, sql_key as _sk

DIM_PRODUCTS_COLUMNS = [
    "product_id", "product_sk", "product_cost", "product_category", "product_name",
    "product_brand", "product_retail_price", "product_department", "product_sku",
    "distribution_center_name", "products_procured", "products_ordered",
    "product_first_added_at", "product_last_added_at", "product_first_ordered_at",
    "product_last_ordered_at", "total_product_procurement_cost",
    "products_sold_successfully", "product_last_sold_successfully_at", "products_returned",
    "product_last_returned_at", "products_cancelled", "product_last_cancelled_at",
    "total_product_revenue",
]

MEASURE_COLUMNS = DIM_PRODUCTS_COLUMNS[10:]

DIM_DISTRIBUTION_CENTERS_COLUMNS = [
    "distribution_center_id", "distribution_center_sk", "distribution_center_name",
    "distribution_center_location_latitude", "distribution_center_location_longitude",
    "distribution_center_geom",
] + MEASURE_COLUMNS

_COUNTS = ["products_procured", "products_ordered", "products_sold_successfully",
           "products_returned", "products_cancelled"]
_MONEY = ["total_product_procurement_cost", "total_product_revenue"]
_FIRSTS = ["product_first_added_at", "product_first_ordered_at"]


def inventory_metrics(inventory_items: DataFrame) -> DataFrame:
    """Per product: units received, units with a sold time, receipt and sale
    time ranges, and total unit cost."""
    return inventory_items.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("products_procured"),
        F.count("inventory_item_sold_at").alias("products_ordered"),
        F.min("inventory_item_created_at").alias("product_first_added_at"),
        F.max("inventory_item_created_at").alias("product_last_added_at"),
        F.min("inventory_item_sold_at").alias("product_first_ordered_at"),
        F.max("inventory_item_sold_at").alias("product_last_ordered_at"),
        F.sum("inventory_item_cost").alias("total_product_procurement_cost"))


def sales_metrics(order_items: DataFrame) -> DataFrame:
    """Per product: Complete, Returned and Cancelled item counts with their latest
    created time, and revenue of Complete items (NULL if none)."""
    status = F.col("order_item_status")
    created = F.col("order_item_created_at")
    return order_items.groupBy("product_id").agg(
        F.count(F.when(status == "Complete", 1)).alias("products_sold_successfully"),
        F.max(F.when(status == "Complete", created)).alias("product_last_sold_successfully_at"),
        F.count(F.when(status == "Returned", 1)).alias("products_returned"),
        F.max(F.when(status == "Returned", created)).alias("product_last_returned_at"),
        F.count(F.when(status == "Cancelled", 1)).alias("products_cancelled"),
        F.max(F.when(status == "Cancelled", created)).alias("product_last_cancelled_at"),
        F.sum(F.when(status == "Complete", F.col("order_item_sale_price")))
        .alias("total_product_revenue"))


def product_measures(products: DataFrame, inventory_items: DataFrame,
                     order_items: DataFrame) -> DataFrame:
    """Current products with their supply and sales measures (NULL when none);
    units and items of unknown products drop out here."""
    base = products.select("product_id", "distribution_center_id")
    return (base.join(inventory_metrics(inventory_items), "product_id", "left")
            .join(sales_metrics(order_items), "product_id", "left"))


def dim_products(products: DataFrame, centers: DataFrame, inventory_items: DataFrame,
                 order_items: DataFrame) -> DataFrame:
    return with_product_measures(products, centers, product_measures(
        products, inventory_items, order_items).drop("distribution_center_id"))


def with_product_measures(products: DataFrame, centers: DataFrame, measures: DataFrame) -> DataFrame:
    """The product dimension from its catalogue columns and ``measures`` per ``product_id``."""
    # Centres are a small feed (one row per site); the size is checked before broadcasting.
    names = broadcast_if_small(centers.select("distribution_center_id", "distribution_center_name"))
    joined = products.join(names, "distribution_center_id", "left").join(
        measures, "product_id", "left")
    filled = []
    for c in MEASURE_COLUMNS:
        if c in _COUNTS:
            filled.append(F.coalesce(c, F.lit(0).cast("bigint")).alias(c))
        elif c in _MONEY:
            filled.append(F.coalesce(c, F.lit(0).cast("decimal(38,2)")).alias(c))
        else:
            filled.append(F.col(c))
    return joined.select(
        "product_id", surrogate_key("product_id").alias("product_sk"),
        "product_cost", "product_category", "product_name", "product_brand",
        "product_retail_price", "product_department", "product_sku",
        "distribution_center_name", *filled)


def center_measures(products: DataFrame, inventory_items: DataFrame,
                    order_items: DataFrame) -> DataFrame:
    """Product measures re-aggregated per the products' current centre."""
    m = product_measures(products, inventory_items, order_items)
    aggs = []
    for c in MEASURE_COLUMNS:
        if c in _COUNTS or c in _MONEY:
            aggs.append(F.sum(c).alias(c))
        elif c in _FIRSTS:
            aggs.append(F.min(c).alias(c))
        else:
            aggs.append(F.max(c).alias(c))
    return m.groupBy("distribution_center_id").agg(*aggs)


def dim_distribution_centers(centers: DataFrame, products: DataFrame,
                             inventory_items: DataFrame, order_items: DataFrame) -> DataFrame:
    measures = center_measures(products, inventory_items, order_items)
    joined = centers.join(measures, "distribution_center_id", "left")
    return joined.select(
        "distribution_center_id",
        surrogate_key("distribution_center_id").alias("distribution_center_sk"),
        "distribution_center_name", "distribution_center_location_latitude",
        "distribution_center_location_longitude", "distribution_center_geom",
        *MEASURE_COLUMNS)


def product_first_seen(products: DataFrame, inventory_items: DataFrame,
                       order_items: DataFrame) -> DataFrame:
    """Per current product: first receipt, first item of any status, and the
    strict earlier of the two (NULL if either is missing).

    Each side is reduced to one row per product before the joins.
    """
    receipts = inventory_items.groupBy("product_id").agg(
        F.min("inventory_item_created_at").alias("first_receipt_at"))
    items = order_items.groupBy("product_id").agg(
        F.min("order_item_created_at").alias("first_item_at"))
    return (products.select("product_id")
            .join(receipts, "product_id", "left")
            .join(items, "product_id", "left")
            .select("product_id", "first_receipt_at", "first_item_at",
                    least_strict("first_receipt_at", "first_item_at").alias("first_seen_at")))


# DuckDB SQL stating what the jobs above return, for tests ----------------------

_MEASURES_SQL = """
inv AS (
  SELECT product_id, count(*) AS products_procured,
    count(inventory_item_sold_at) AS products_ordered,
    min(inventory_item_created_at) AS product_first_added_at,
    max(inventory_item_created_at) AS product_last_added_at,
    min(inventory_item_sold_at) AS product_first_ordered_at,
    max(inventory_item_sold_at) AS product_last_ordered_at,
    sum(inventory_item_cost) AS total_product_procurement_cost
  FROM stage_inventory_items GROUP BY product_id),
sal AS (
  SELECT product_id,
    count(*) FILTER (WHERE order_item_status = 'Complete') AS products_sold_successfully,
    max(order_item_created_at) FILTER (WHERE order_item_status = 'Complete')
      AS product_last_sold_successfully_at,
    count(*) FILTER (WHERE order_item_status = 'Returned') AS products_returned,
    max(order_item_created_at) FILTER (WHERE order_item_status = 'Returned')
      AS product_last_returned_at,
    count(*) FILTER (WHERE order_item_status = 'Cancelled') AS products_cancelled,
    max(order_item_created_at) FILTER (WHERE order_item_status = 'Cancelled')
      AS product_last_cancelled_at,
    sum(order_item_sale_price) FILTER (WHERE order_item_status = 'Complete')
      AS total_product_revenue
  FROM stage_order_items GROUP BY product_id)"""

DIM_PRODUCTS_SQL = f"""
WITH {_STAGED}, {_MEASURES_SQL}
SELECT p.product_id, {_sk('p.product_id')} AS product_sk, p.product_cost, p.product_category,
  p.product_name, p.product_brand, p.product_retail_price, p.product_department, p.product_sku,
  c.distribution_center_name,
  coalesce(inv.products_procured, 0) AS products_procured,
  coalesce(inv.products_ordered, 0) AS products_ordered,
  inv.product_first_added_at, inv.product_last_added_at, inv.product_first_ordered_at,
  inv.product_last_ordered_at,
  CAST(coalesce(inv.total_product_procurement_cost, 0) AS DECIMAL(38,2))
    AS total_product_procurement_cost,
  coalesce(sal.products_sold_successfully, 0) AS products_sold_successfully,
  sal.product_last_sold_successfully_at,
  coalesce(sal.products_returned, 0) AS products_returned, sal.product_last_returned_at,
  coalesce(sal.products_cancelled, 0) AS products_cancelled, sal.product_last_cancelled_at,
  CAST(coalesce(sal.total_product_revenue, 0) AS DECIMAL(38,2)) AS total_product_revenue
FROM stage_products p
LEFT JOIN stage_distribution_centers c ON p.distribution_center_id = c.distribution_center_id
LEFT JOIN inv ON p.product_id = inv.product_id
LEFT JOIN sal ON p.product_id = sal.product_id
"""

DIM_DISTRIBUTION_CENTERS_SQL = f"""
WITH {_STAGED}, {_MEASURES_SQL},
per_center AS (
  SELECT p.distribution_center_id,
    sum(inv.products_procured) AS products_procured,
    sum(inv.products_ordered) AS products_ordered,
    min(inv.product_first_added_at) AS product_first_added_at,
    max(inv.product_last_added_at) AS product_last_added_at,
    min(inv.product_first_ordered_at) AS product_first_ordered_at,
    max(inv.product_last_ordered_at) AS product_last_ordered_at,
    sum(inv.total_product_procurement_cost) AS total_product_procurement_cost,
    sum(sal.products_sold_successfully) AS products_sold_successfully,
    max(sal.product_last_sold_successfully_at) AS product_last_sold_successfully_at,
    sum(sal.products_returned) AS products_returned,
    max(sal.product_last_returned_at) AS product_last_returned_at,
    sum(sal.products_cancelled) AS products_cancelled,
    max(sal.product_last_cancelled_at) AS product_last_cancelled_at,
    sum(sal.total_product_revenue) AS total_product_revenue
  FROM stage_products p
  LEFT JOIN inv ON p.product_id = inv.product_id
  LEFT JOIN sal ON p.product_id = sal.product_id
  GROUP BY p.distribution_center_id)
SELECT c.distribution_center_id, {_sk('c.distribution_center_id')} AS distribution_center_sk,
  c.distribution_center_name, c.distribution_center_location_latitude,
  c.distribution_center_location_longitude, c.distribution_center_geom,
  CAST(m.products_procured AS BIGINT) AS products_procured,
  CAST(m.products_ordered AS BIGINT) AS products_ordered,
  m.product_first_added_at, m.product_last_added_at, m.product_first_ordered_at,
  m.product_last_ordered_at,
  CAST(m.total_product_procurement_cost AS DECIMAL(38,2)) AS total_product_procurement_cost,
  CAST(m.products_sold_successfully AS BIGINT) AS products_sold_successfully,
  m.product_last_sold_successfully_at,
  CAST(m.products_returned AS BIGINT) AS products_returned, m.product_last_returned_at,
  CAST(m.products_cancelled AS BIGINT) AS products_cancelled, m.product_last_cancelled_at,
  CAST(m.total_product_revenue AS DECIMAL(38,2)) AS total_product_revenue
FROM stage_distribution_centers c
LEFT JOIN per_center m ON c.distribution_center_id = m.distribution_center_id
"""

PRODUCT_FIRST_SEEN_SQL = f"""
WITH {_STAGED},
r AS (SELECT product_id, min(inventory_item_created_at) AS first_receipt_at
      FROM stage_inventory_items GROUP BY product_id),
i AS (SELECT product_id, min(order_item_created_at) AS first_item_at
      FROM stage_order_items GROUP BY product_id)
SELECT p.product_id, r.first_receipt_at, i.first_item_at,
  CASE WHEN r.first_receipt_at IS NOT NULL AND i.first_item_at IS NOT NULL
       THEN least(r.first_receipt_at, i.first_item_at) END AS first_seen_at
FROM stage_products p LEFT JOIN r USING (product_id) LEFT JOIN i USING (product_id)
"""

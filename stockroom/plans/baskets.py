"""Products bought in the same order."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from stockroom.operators.lookup import lookup_join
from stockroom.plans.staging import STAGED_CTES_SQL

# Products of one order that are paired in one go. Larger orders are cut into slices of this
# size, and each two slices are paired on their own, in any task.
SLICE_PRODUCTS = 64


def products_bought_together(order_items: DataFrame, slice_products: int = SLICE_PRODUCTS) -> DataFrame:
    """Pairs of products with the orders that hold both, those that hold each, and the lift.

    Lift tells how many times more often the two meet than if customers chose them independently.
    Cancelled items don't count, several units count once, and no pair is left out for being rare.

    Each order is first reduced to its sorted product set. Equal sets are counted before
    any pair is made, so a common basket is expanded once.
    """
    bought = order_items.filter(F.col("order_item_status") != "Cancelled").select("order_id", "product_id")
    orders = bought.select("order_id").distinct().count()
    bought = bought.filter(F.col("product_id").isNotNull()).distinct()
    baskets = bought.groupBy("order_id").agg(F.array_sort(F.collect_set("product_id")).alias("products"))
    starts = F.sequence(F.lit(1), F.size("products"), F.lit(slice_products))
    slices = baskets.filter(F.size("products") > 1).select(F.transform(
        starts, lambda at: F.slice("products", at, slice_products)).alias("slices"))
    # A slice with itself and with each later one; all products of a later slice are greater.
    meeting = (slices.select("slices", F.posexplode("slices").alias("place", "one"))
               .select("one", F.explode(F.slice("slices", F.col("place") + 1, F.size("slices"))).alias("other"))
               .groupBy("one", "other").count())
    pairs = (meeting.select("count", "other", F.explode("one").alias("product_id"))
             .select("count", "product_id", F.explode("other").alias("other_product_id"))
             .filter(F.col("product_id") < F.col("other_product_id"))
             .groupBy("product_id", "other_product_id").agg(F.sum("count").alias("orders_together")))
    holding = bought.groupBy("product_id").agg(F.count(F.lit(1)).alias("product_orders"))
    other = holding.select(F.col("product_id").alias("other_product_id"), F.col("product_orders").alias("other_orders"))
    counted = lookup_join(lookup_join(pairs, holding, "product_id"), other, "other_product_id")
    lift = (F.col("orders_together").cast("double") * orders
            / (F.col("product_orders").cast("double") * F.col("other_orders")))
    return counted.select("product_id", "other_product_id", "orders_together", "product_orders", "other_orders",
                          lift.alias("lift"))


# DuckDB SQL stating what the job above returns, for tests ------------------------

PRODUCTS_BOUGHT_TOGETHER_SQL = f"""
WITH {STAGED_CTES_SQL},
b AS (SELECT DISTINCT order_id, product_id FROM stage_order_items WHERE order_item_status <> 'Cancelled'),
n AS (SELECT product_id, count(*) AS orders FROM b GROUP BY product_id),
p AS (SELECT x.product_id, y.product_id AS other_product_id, count(*) AS orders_together
      FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id GROUP BY ALL)
SELECT p.product_id, p.other_product_id, p.orders_together, n.orders AS product_orders, m.orders AS other_orders,
  CAST(p.orders_together AS DOUBLE) * (SELECT count(DISTINCT order_id) FROM b)
    / (CAST(n.orders AS DOUBLE) * m.orders) AS lift
FROM p JOIN n ON p.product_id = n.product_id JOIN n m ON p.other_product_id = m.product_id
"""

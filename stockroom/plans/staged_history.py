"""Orders and order items staged from their status histories.

The open version of a record keeps the row that brought its present status. A row sent later with
the same status changes nothing, even if it corrects times, price or ids, so these tables show
each record as it was when it reached its status; ``stockroom.plans.staging`` shows its latest row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from stockroom.operators.history import current_versions
from stockroom.plans.histories import HISTORIES, history_sql
from stockroom.plans.staging import order_items_projection, orders_projection, sql_time

COLUMNS = ["staged_table", "record_id", "order_id", "user_id", "product_id", "inventory_item_id", "status",
           "user_gender", "num_of_item", "created_at", "shipped_at", "delivered_at", "returned_at", "sale_price",
           "opened_at"]


def publish_from_histories(order_history: DataFrame, item_history: DataFrame) -> None:
    """Publish the views ``history_orders`` and ``history_order_items``: the open versions, renamed and typed."""
    for history, projection, view in ((order_history, orders_projection, "history_orders"),
                                      (item_history, order_items_projection, "history_order_items")):
        projection(current_versions(history), ["valid_from"]).createOrReplaceTempView(view)


def stage_from_history(order_history: DataFrame, item_history: DataFrame) -> DataFrame:
    """Both views in one table; columns that one of them lacks are NULL in its rows."""
    publish_from_histories(order_history, item_history)
    spark = order_history.sparkSession
    times = ["created_at", "shipped_at", "delivered_at", "returned_at"]
    orders = spark.table("history_orders").select(
        F.lit("stage_orders").alias("staged_table"), F.col("order_id").alias("record_id"), "order_id", "user_id",
        F.col("order_status").alias("status"), "user_gender", F.col("order_num_of_item").alias("num_of_item"),
        *[F.col(f"order_{t}").alias(t) for t in times], F.col("valid_from").alias("opened_at"))
    items = spark.table("history_order_items").select(
        F.lit("stage_order_items").alias("staged_table"), F.col("order_item_id").alias("record_id"), "order_id",
        "user_id", "product_id", "inventory_item_id", F.col("order_item_status").alias("status"),
        *[F.col(f"order_item_{t}").alias(t) for t in times], F.col("order_item_sale_price").alias("sale_price"),
        F.col("valid_from").alias("opened_at"))
    return orders.unionByName(items, allowMissingColumns=True).select(*COLUMNS)


# DuckDB SQL stating what the job above returns, for tests ------------------------

def _open_versions(name: str, corrections: str) -> str:
    table, spec = HISTORIES[name]
    both = f"(FROM {table} UNION ALL FROM {corrections})"
    replay = history_sql(both, spec.key, list(spec.payload), spec.tracked_columns, True)
    return f"(FROM ({replay}) WHERE valid_to = TIMESTAMP '9999-12-31 00:00:00')"


_TIMES = ", ".join(f"{sql_time(c)} AS {c}" for c in ["created_at", "shipped_at", "delivered_at", "returned_at"])
STAGE_FROM_HISTORY_SQL = f"""
SELECT 'stage_orders' AS staged_table, order_id AS record_id, order_id, user_id, NULL::BIGINT AS product_id,
  NULL::BIGINT AS inventory_item_id, status, gender AS user_gender, num_of_item, {_TIMES},
  NULL::DECIMAL(38,2) AS sale_price, valid_from AS opened_at
FROM {_open_versions('order_status_history', 'shop_order_corrections')}
UNION ALL
SELECT 'stage_order_items', id, order_id, user_id, product_id, inventory_item_id, status, NULL, NULL, {_TIMES},
  CAST(CAST(sale_price AS VARCHAR) AS DECIMAL(38,2)), valid_from
FROM {_open_versions('order_item_status_history', 'order_item_corrections')}
"""

"""Which web visit brought a customer in before each order."""

from __future__ import annotations

from pyspark.sql import DataFrame

from stockroom.operators.asof import last_before
from stockroom.plans.orders import FCT_ORDERS_SQL
from stockroom.plans.sessions import FCT_SESSIONS_SQL


def order_traffic_attribution(fct_orders: DataFrame, fct_sessions: DataFrame) -> DataFrame:
    """Every order with its revenue and the customer's last session that began at or before it.

    However long ago the session was and whatever came of it, it is credited with the order;
    one session may serve several orders. Of sessions that began together the greatest id counts.
    """
    orders = fct_orders.select("order_id", "user_id", "order_created_at", "gross_revenue", "net_revenue")
    visits = fct_sessions.select("user_id", "session_id", "session_source", "session_created_at")
    found = last_before(orders, visits, "user_id", "order_created_at", "session_created_at",
                        ["session_id", "session_source", "session_created_at"], ties=["session_id"])
    return found.select("order_id", "user_id", "order_created_at", "session_id", "session_source",
                        "session_created_at", "gross_revenue", "net_revenue")


# DuckDB SQL stating what the job above returns, for tests ------------------------

ORDER_TRAFFIC_ATTRIBUTION_SQL = f"""
WITH o AS ({FCT_ORDERS_SQL}), s AS ({FCT_SESSIONS_SQL}),
last AS (
  SELECT o.order_id, max(struct_pack(at := s.session_created_at, id := s.session_id, source := s.session_source)) AS v
  FROM o JOIN s ON s.user_id = o.user_id AND s.session_created_at <= o.order_created_at GROUP BY o.order_id)
SELECT o.order_id, o.user_id, o.order_created_at, last.v.id AS session_id, last.v.source AS session_source,
  last.v.at AS session_created_at, o.gross_revenue, o.net_revenue
FROM o LEFT JOIN last USING (order_id)
"""

"""Web-session fact: one row per visit.

All per-session measures come from a single ``groupBy(session_id)``: the
entry event (smallest-id event with sequence 1), the exit event (greatest
sequence number, then greatest id), first and last times, and funnel counts.
Being one partial aggregation, a very long session is pre-reduced in every
task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from stockroom.functions import date_in_calendar, minutes_between, surrogate_key
from stockroom.plans.settings import DEFAULT_SETTINGS, BuildSettings
from stockroom.plans.staging import (
    STAGED_CTES_SQL as _STAGED, sql_calendar_date as _cal, sql_key as _sk,
    sql_minutes as _mins,
)

FCT_SESSIONS_COLUMNS = [
    "session_id", "session_sk", "user_id", "user_sk", "session_ip_address", "session_city",
    "session_state", "session_postal_code", "session_browser", "session_source",
    "session_created_at", "session_created_date", "session_ended_at", "session_duration_mins",
    "session_event_first_uri", "session_event_last_uri", "session_clicks",
    "session_product_page_visits", "session_cart_visits", "session_purchases",
    "session_canceled_counts", "session_result", "session_by_logging_in", "is_bounced_session",
]


def session_summary(events: DataFrame, repeats: bool = False) -> DataFrame:
    """Per session: entry and exit events, times and funnel counts (sessions
    without a sequence-1 event are kept here with a NULL entry).

    With ``repeats``, an event may come more than once and counts once. The summary then
    remembers the ids of each session's events.
    """
    etype = F.col("event_type")

    def count(counted=F.lit(True)):
        event = F.when(counted, F.col("event_id"))
        return F.size(F.collect_set(event)).cast("bigint") if repeats else F.count(F.when(counted, 1))

    entry = F.when(F.col("sequence_number") == 1, F.struct(
        F.col("event_id"), F.col("user_id"), F.col("event_ip_address"), F.col("city"),
        F.col("state"), F.col("postal_code"), F.col("browser"), F.col("traffic_source"),
        F.col("event_uri")))
    exit_ = F.struct(F.col("sequence_number"), F.col("event_id"), F.col("event_uri"), etype)
    return (events.filter(F.col("session_id").isNotNull())
            .groupBy("session_id").agg(
                F.min(entry).alias("entry"),
                F.max(exit_).alias("exit"),
                F.min("event_created_at").alias("session_created_at"),
                F.max("event_created_at").alias("session_ended_at"),
                count().alias("session_clicks"),
                count(etype == "product").alias("session_product_page_visits"),
                count(etype == "cart").alias("session_cart_visits"),
                count(etype == "purchase").alias("session_purchases"),
                count(etype == "cancel").alias("session_canceled_counts")))


def session_result() -> F.Column:
    """First match wins: purchase, then cart, then a cancel exit, else abandoned."""
    return (F.when(F.col("session_purchases") > 0, "purchase_completed")
            .when(F.col("session_cart_visits") > 0, "cart_abandoned")
            .when(F.col("exit.event_type") == "cancel", "cancelled")
            .otherwise("abandoned"))


def session_bounce() -> F.Column:
    """1 if the exit event is sequence 1 and neither a cart nor a purchase."""
    return F.when((F.col("exit.sequence_number") == 1)
                  & ~F.col("exit.event_type").isin("cart", "purchase"), 1).otherwise(0)


def fct_sessions_from_summary(summary: DataFrame,
                              settings: BuildSettings = DEFAULT_SETTINGS) -> DataFrame:
    start, end = settings.calendar_start, settings.fact_calendar_end
    s = summary.filter(F.col("entry").isNotNull())
    return s.select(
        "session_id", surrogate_key("session_id").alias("session_sk"),
        F.col("entry.user_id").alias("user_id"),
        surrogate_key(F.col("entry.user_id")).alias("user_sk"),
        F.col("entry.event_ip_address").alias("session_ip_address"),
        F.col("entry.city").alias("session_city"),
        F.col("entry.state").alias("session_state"),
        F.col("entry.postal_code").alias("session_postal_code"),
        F.col("entry.browser").alias("session_browser"),
        F.col("entry.traffic_source").alias("session_source"),
        "session_created_at",
        date_in_calendar("session_created_at", start, end).alias("session_created_date"),
        "session_ended_at",
        minutes_between("session_created_at", "session_ended_at").alias("session_duration_mins"),
        F.col("entry.event_uri").alias("session_event_first_uri"),
        F.col("exit.event_uri").alias("session_event_last_uri"),
        "session_clicks", "session_product_page_visits", "session_cart_visits",
        "session_purchases", "session_canceled_counts",
        session_result().alias("session_result"),
        F.when(F.col("entry.user_id").isNotNull(), 1).otherwise(0).alias("session_by_logging_in"),
        session_bounce().alias("is_bounced_session"))


def fct_sessions(events: DataFrame, settings: BuildSettings = DEFAULT_SETTINGS) -> DataFrame:
    return fct_sessions_from_summary(session_summary(events), settings)


# DuckDB SQL stating what the jobs above return, for tests ----------------------

FCT_SESSIONS_SQL = f"""
WITH {_STAGED},
ev AS (SELECT * FROM stage_events WHERE session_id IS NOT NULL),
entry AS (
  SELECT * FROM ev WHERE sequence_number = 1
  QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY event_id) = 1),
exit_ev AS (
  SELECT session_id, event_uri AS last_uri, event_type AS last_type, sequence_number AS last_seq
  FROM ev
  QUALIFY row_number() OVER (PARTITION BY session_id
                             ORDER BY sequence_number DESC NULLS LAST, event_id DESC) = 1),
agg AS (
  SELECT session_id, min(event_created_at) AS created_at, max(event_created_at) AS ended_at,
    count(*) AS clicks,
    count(*) FILTER (WHERE event_type = 'product') AS product_visits,
    count(*) FILTER (WHERE event_type = 'cart') AS cart_visits,
    count(*) FILTER (WHERE event_type = 'purchase') AS purchases,
    count(*) FILTER (WHERE event_type = 'cancel') AS cancels
  FROM ev GROUP BY session_id)
SELECT e.session_id, {_sk('e.session_id')} AS session_sk, e.user_id, {_sk('e.user_id')} AS user_sk,
  e.event_ip_address AS session_ip_address, e.city AS session_city, e.state AS session_state,
  e.postal_code AS session_postal_code, e.browser AS session_browser,
  e.traffic_source AS session_source, a.created_at AS session_created_at,
  {_cal('a.created_at')} AS session_created_date, a.ended_at AS session_ended_at,
  {_mins('a.created_at', 'a.ended_at')} AS session_duration_mins,
  e.event_uri AS session_event_first_uri, x.last_uri AS session_event_last_uri,
  a.clicks AS session_clicks, a.product_visits AS session_product_page_visits,
  a.cart_visits AS session_cart_visits, a.purchases AS session_purchases,
  a.cancels AS session_canceled_counts,
  CASE WHEN a.purchases > 0 THEN 'purchase_completed' WHEN a.cart_visits > 0 THEN 'cart_abandoned'
       WHEN x.last_type = 'cancel' THEN 'cancelled' ELSE 'abandoned' END AS session_result,
  CASE WHEN e.user_id IS NOT NULL THEN 1 ELSE 0 END AS session_by_logging_in,
  CASE WHEN x.last_seq = 1 AND x.last_type NOT IN ('cart', 'purchase') THEN 1 ELSE 0 END
    AS is_bounced_session
FROM entry e JOIN agg a USING (session_id) JOIN exit_ev x USING (session_id)
"""

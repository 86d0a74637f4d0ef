"""Staging: the current row of every record, renamed and typed.

Each function takes a raw append-only feed and returns one row per record id
from its current row (latest load, then greatest file name, then a
deterministic tie-break), with business times parsed, money as decimals and
WKT points as structs. Text passes through unchanged.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, functions as F

from stockroom.functions import parse_utc_timestamp, to_money, wkt_to_point
from stockroom.operators.current import latest_by_status, latest_rows

AUDIT = ["_batched_at", "_file_source"]


def stage_distribution_centers(raw: DataFrame) -> DataFrame:
    cur = latest_rows(raw, "id")
    return cur.select(
        F.col("id").alias("distribution_center_id"),
        F.col("name").alias("distribution_center_name"),
        F.col("latitude").alias("distribution_center_location_latitude"),
        F.col("longitude").alias("distribution_center_location_longitude"),
        wkt_to_point("distribution_center_geom").alias("distribution_center_geom"),
        *AUDIT)


def stage_products(raw: DataFrame) -> DataFrame:
    cur = latest_rows(raw, "id")
    return cur.select(
        F.col("id").alias("product_id"),
        F.col("cost").alias("product_cost"),
        F.col("category").alias("product_category"),
        F.col("name").alias("product_name"),
        F.col("brand").alias("product_brand"),
        to_money("retail_price").alias("product_retail_price"),
        F.col("department").alias("product_department"),
        F.col("sku").alias("product_sku"),
        "distribution_center_id",
        *AUDIT)


def stage_users(raw: DataFrame) -> DataFrame:
    cur = latest_rows(raw, "id")
    prefixed = ["first_name", "last_name", "email", "age", "gender", "state",
                "street_address", "postal_code", "city", "country", "latitude",
                "longitude", "traffic_source"]
    return cur.select(
        F.col("id").alias("user_id"),
        *[F.col(c).alias(f"user_{c}") for c in prefixed],
        parse_utc_timestamp("created_at").alias("user_created_at"),
        wkt_to_point("user_geom").alias("user_geom"),
        *AUDIT)


def stage_orders(raw: DataFrame) -> DataFrame:
    return orders_projection(latest_by_status(raw, "order_id"))


def orders_projection(cur: DataFrame, kept: Sequence[str] = AUDIT) -> DataFrame:
    """Rename and type order rows, one row in, one row out; ``kept`` columns pass unchanged."""
    return cur.select(
        "order_id", "user_id",
        F.col("status").alias("order_status"),
        F.col("gender").alias("user_gender"),
        parse_utc_timestamp("created_at").alias("order_created_at"),
        parse_utc_timestamp("shipped_at").alias("order_shipped_at"),
        parse_utc_timestamp("delivered_at").alias("order_delivered_at"),
        parse_utc_timestamp("returned_at").alias("order_returned_at"),
        F.col("num_of_item").alias("order_num_of_item"),
        *kept)


def stage_order_items(raw: DataFrame) -> DataFrame:
    return order_items_projection(latest_by_status(raw, "id"))


def order_items_projection(cur: DataFrame, kept: Sequence[str] = AUDIT) -> DataFrame:
    """Rename and type order-item rows, as ``orders_projection`` does orders."""
    return cur.select(
        F.col("id").alias("order_item_id"),
        "order_id", "user_id", "product_id", "inventory_item_id",
        F.col("status").alias("order_item_status"),
        parse_utc_timestamp("created_at").alias("order_item_created_at"),
        parse_utc_timestamp("shipped_at").alias("order_item_shipped_at"),
        parse_utc_timestamp("delivered_at").alias("order_item_delivered_at"),
        parse_utc_timestamp("returned_at").alias("order_item_returned_at"),
        to_money("sale_price").alias("order_item_sale_price"),
        *kept)


def stage_inventory_items(raw: DataFrame) -> DataFrame:
    cur = latest_rows(raw, "id")
    return cur.select(
        F.col("id").alias("inventory_item_id"),
        "product_id",
        parse_utc_timestamp("created_at").alias("inventory_item_created_at"),
        parse_utc_timestamp("sold_at").alias("inventory_item_sold_at"),
        to_money("cost").alias("inventory_item_cost"),
        "product_category", "product_name", "product_brand",
        to_money("product_retail_price").alias("product_retail_price"),
        "product_department", "product_sku",
        F.col("product_distribution_center_id").alias("distribution_center_id"),
        *AUDIT)


def stage_events(raw: DataFrame) -> DataFrame:
    return events_projection(latest_rows(raw, "id"))


def events_projection(cur: DataFrame) -> DataFrame:
    """Rename and type clickstream rows (one row in, one row out; usable on streams)."""
    return cur.select(
        F.col("id").alias("event_id"),
        "user_id", "sequence_number", "session_id",
        parse_utc_timestamp("created_at").alias("event_created_at"),
        F.col("ip_address").alias("event_ip_address"),
        "city", "state", "postal_code", "browser", "traffic_source",
        F.col("uri").alias("event_uri"),
        "event_type",
        *AUDIT)


STAGE_FUNCTIONS = {
    "distribution_centers": stage_distribution_centers,
    "products": stage_products,
    "shop_users": stage_users,
    "shop_orders": stage_orders,
    "order_items": stage_order_items,
    "inventory_items": stage_inventory_items,
    "web_events": stage_events,
}


class Staged:
    """Staged views over a set of raw feeds, built lazily and shared by the models."""

    def __init__(self, raw, stored: dict[str, DataFrame] | None = None):
        """``stored`` tables (by feed) are read instead of staging their feed again."""
        self.raw = raw
        self._cache: dict[str, DataFrame] = dict(stored or {})

    def _get(self, table: str) -> DataFrame:
        if table not in self._cache:
            self._cache[table] = STAGE_FUNCTIONS[table](self.raw[table])
        return self._cache[table]

    @property
    def distribution_centers(self) -> DataFrame:
        return self._get("distribution_centers")

    @property
    def products(self) -> DataFrame:
        return self._get("products")

    @property
    def users(self) -> DataFrame:
        return self._get("shop_users")

    @property
    def orders(self) -> DataFrame:
        return self._get("shop_orders")

    @property
    def order_items(self) -> DataFrame:
        return self._get("order_items")

    @property
    def inventory_items(self) -> DataFrame:
        return self._get("inventory_items")

    @property
    def events(self) -> DataFrame:
        return self._get("web_events")


# DuckDB SQL stating what the staging functions return, for tests ---------------
# Each constant states what the staging function above returns, for tests.

def sql_time(c: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({c}, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}"
        f"(\\.\\d{{1,9}})? UTC') THEN try_strptime(substr({c}, 1, 19), '%Y-%m-%d %H:%M:%S')"
        f" + to_microseconds(CAST(substr(rpad(coalesce(regexp_extract({c}, '\\.(\\d{{1,9}}) UTC$', 1),"
        f" ''), 6, '0'), 1, 6) AS BIGINT)) END")


def _sql_money(c: str) -> str:
    return f"CAST(CAST({c} AS VARCHAR) AS DECIMAL(38,2))"


def _sql_point(c: str) -> str:
    pat = "'^POINT ?\\((-?\\d+(?:\\.\\d+)?(?:[eE][-+]?\\d+)?) (-?\\d+(?:\\.\\d+)?(?:[eE][-+]?\\d+)?)\\)$'"
    return (f"CASE WHEN regexp_matches({c}, {pat}) THEN {{'lon': CAST(regexp_extract({c}, {pat}, 1)"
            f" AS DOUBLE), 'lat': CAST(regexp_extract({c}, {pat}, 2) AS DOUBLE)}} END")


_SQL_STATUS_RANK = ("CASE status WHEN 'Processing' THEN 1 WHEN 'Shipped' THEN 2 "
                    "WHEN 'Complete' THEN 3 WHEN 'Cancelled' THEN 4 WHEN 'Returned' THEN 5 "
                    "ELSE 0 END")


def _sql_latest(key: str, payload: list[str], by_status: bool = False) -> str:
    order = ["_batched_at DESC", "_file_source DESC"]
    if by_status:
        order.append(f"{_SQL_STATUS_RANK} DESC")
    order += [f"{c} DESC NULLS LAST" for c in payload]
    return f"QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY {', '.join(order)}) = 1"


STAGE_DISTRIBUTION_CENTERS_SQL = f"""
SELECT id AS distribution_center_id, name AS distribution_center_name,
  latitude AS distribution_center_location_latitude,
  longitude AS distribution_center_location_longitude,
  {_sql_point('distribution_center_geom')} AS distribution_center_geom, _batched_at, _file_source
FROM distribution_centers
{_sql_latest('id', ['id', 'name', 'latitude', 'longitude', 'distribution_center_geom'])}
"""

STAGE_PRODUCTS_SQL = f"""
SELECT id AS product_id, cost AS product_cost, category AS product_category,
  name AS product_name, brand AS product_brand,
  {_sql_money('retail_price')} AS product_retail_price, department AS product_department,
  sku AS product_sku, distribution_center_id, _batched_at, _file_source
FROM products
{_sql_latest('id', ['id', 'cost', 'category', 'name', 'brand', 'retail_price', 'department', 'sku', 'distribution_center_id'])}
"""

STAGE_USERS_SQL = f"""
SELECT id AS user_id, first_name AS user_first_name, last_name AS user_last_name,
  email AS user_email, age AS user_age, gender AS user_gender, state AS user_state,
  street_address AS user_street_address, postal_code AS user_postal_code, city AS user_city,
  country AS user_country, latitude AS user_latitude, longitude AS user_longitude,
  traffic_source AS user_traffic_source, {sql_time('created_at')} AS user_created_at,
  {_sql_point('user_geom')} AS user_geom, _batched_at, _file_source
FROM shop_users
{_sql_latest('id', ['id', 'first_name', 'last_name', 'email', 'age', 'gender', 'state', 'street_address', 'postal_code', 'city', 'country', 'latitude', 'longitude', 'traffic_source', 'created_at', 'user_geom'])}
"""

STAGE_ORDERS_SQL = f"""
SELECT order_id, user_id, status AS order_status, gender AS user_gender,
  {sql_time('created_at')} AS order_created_at, {sql_time('shipped_at')} AS order_shipped_at,
  {sql_time('delivered_at')} AS order_delivered_at,
  {sql_time('returned_at')} AS order_returned_at, num_of_item AS order_num_of_item,
  _batched_at, _file_source
FROM shop_orders
{_sql_latest('order_id', ['order_id', 'user_id', 'status', 'gender', 'created_at', 'shipped_at', 'delivered_at', 'returned_at', 'num_of_item'], by_status=True)}
"""

STAGE_ORDER_ITEMS_SQL = f"""
SELECT id AS order_item_id, order_id, user_id, product_id, inventory_item_id,
  status AS order_item_status, {sql_time('created_at')} AS order_item_created_at,
  {sql_time('shipped_at')} AS order_item_shipped_at,
  {sql_time('delivered_at')} AS order_item_delivered_at,
  {sql_time('returned_at')} AS order_item_returned_at,
  {_sql_money('sale_price')} AS order_item_sale_price, _batched_at, _file_source
FROM order_items
{_sql_latest('id', ['id', 'order_id', 'user_id', 'product_id', 'inventory_item_id', 'status', 'created_at', 'shipped_at', 'delivered_at', 'returned_at', 'sale_price'], by_status=True)}
"""

STAGE_INVENTORY_ITEMS_SQL = f"""
SELECT id AS inventory_item_id, product_id,
  {sql_time('created_at')} AS inventory_item_created_at,
  {sql_time('sold_at')} AS inventory_item_sold_at, {_sql_money('cost')} AS inventory_item_cost,
  product_category, product_name, product_brand,
  {_sql_money('product_retail_price')} AS product_retail_price, product_department,
  product_sku, product_distribution_center_id AS distribution_center_id, _batched_at, _file_source
FROM inventory_items
{_sql_latest('id', ['id', 'product_id', 'created_at', 'sold_at', 'cost', 'product_category', 'product_name', 'product_brand', 'product_retail_price', 'product_department', 'product_sku', 'product_distribution_center_id'])}
"""

STAGE_EVENTS_SQL = f"""
SELECT id AS event_id, user_id, sequence_number, session_id,
  {sql_time('created_at')} AS event_created_at, ip_address AS event_ip_address, city, state,
  postal_code, browser, traffic_source, uri AS event_uri, event_type, _batched_at, _file_source
FROM web_events
{_sql_latest('id', ['id', 'user_id', 'sequence_number', 'session_id', 'created_at', 'ip_address', 'city', 'state', 'postal_code', 'browser', 'traffic_source', 'uri', 'event_type'])}
"""

def sql_key(*cols: str) -> str:
    """Surrogate key (MD5 of the values joined by '-', NULL as a token) in SQL."""
    parts = ", ".join(f"coalesce(CAST({c} AS VARCHAR), '_dbt_utils_surrogate_key_null_')"
                      for c in cols)
    return f"md5(concat_ws('-', {parts}))"


def sql_minutes(a: str, b: str) -> str:
    return f"date_diff('minute', {a}, {b})"


def sql_calendar_date(ts: str, start: str = "2018-01-01", end: str = "2026-06-30") -> str:
    return (f"CASE WHEN CAST({ts} AS DATE) BETWEEN DATE '{start}' AND DATE '{end}' "
            f"THEN CAST({ts} AS DATE) END")


# All staged views as a CTE prefix for the mart SQL built on them.
STAGED_CTES_SQL = (
    f"stage_distribution_centers AS ({STAGE_DISTRIBUTION_CENTERS_SQL}),\n"
    f"stage_products AS ({STAGE_PRODUCTS_SQL}),\n"
    f"stage_users AS ({STAGE_USERS_SQL}),\n"
    f"stage_orders AS ({STAGE_ORDERS_SQL}),\n"
    f"stage_order_items AS ({STAGE_ORDER_ITEMS_SQL}),\n"
    f"stage_inventory_items AS ({STAGE_INVENTORY_ITEMS_SQL}),\n"
    f"stage_events AS ({STAGE_EVENTS_SQL})")

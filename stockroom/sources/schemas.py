"""Fixed, positional schemas of the raw feeds.

Landed CSV files carry the payload columns in this order; the loader maps
fields by position and never infers types. Every raw table then ends with the
two load columns ``_batched_at`` (load time, UTC, no zone) and
``_file_source`` (``<table>/<file name>``).
"""

from __future__ import annotations

from pyspark.sql.types import (
    DoubleType, LongType, StringType, StructField, StructType, TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype(), True) for name, dtype in fields])


PAYLOAD_SCHEMAS: dict[str, StructType] = {
    "distribution_centers": _schema(
        ("id", LongType), ("name", StringType), ("latitude", DoubleType),
        ("longitude", DoubleType), ("distribution_center_geom", StringType)),
    "products": _schema(
        ("id", LongType), ("cost", DoubleType), ("category", StringType), ("name", StringType),
        ("brand", StringType), ("retail_price", DoubleType), ("department", StringType),
        ("sku", StringType), ("distribution_center_id", LongType)),
    "shop_users": _schema(
        ("id", LongType), ("first_name", StringType), ("last_name", StringType),
        ("email", StringType), ("age", LongType), ("gender", StringType), ("state", StringType),
        ("street_address", StringType), ("postal_code", StringType), ("city", StringType),
        ("country", StringType), ("latitude", DoubleType), ("longitude", DoubleType),
        ("traffic_source", StringType), ("created_at", StringType), ("user_geom", StringType)),
    "shop_orders": _schema(
        ("order_id", LongType), ("user_id", LongType), ("status", StringType),
        ("gender", StringType), ("created_at", StringType), ("shipped_at", StringType),
        ("delivered_at", StringType), ("returned_at", StringType), ("num_of_item", LongType)),
    "order_items": _schema(
        ("id", LongType), ("order_id", LongType), ("user_id", LongType), ("product_id", LongType),
        ("inventory_item_id", LongType), ("status", StringType), ("created_at", StringType),
        ("shipped_at", StringType), ("delivered_at", StringType), ("returned_at", StringType),
        ("sale_price", DoubleType)),
    "inventory_items": _schema(
        ("id", LongType), ("product_id", LongType), ("created_at", StringType),
        ("sold_at", StringType), ("cost", DoubleType), ("product_category", StringType),
        ("product_name", StringType), ("product_brand", StringType),
        ("product_retail_price", DoubleType), ("product_department", StringType),
        ("product_sku", StringType), ("product_distribution_center_id", LongType)),
    "web_events": _schema(
        ("id", LongType), ("user_id", LongType), ("sequence_number", LongType),
        ("session_id", StringType), ("created_at", StringType), ("ip_address", StringType),
        ("city", StringType), ("state", StringType), ("postal_code", StringType),
        ("browser", StringType), ("traffic_source", StringType), ("uri", StringType),
        ("event_type", StringType)),
}

AUDIT_FIELDS = [
    StructField("_batched_at", TimestampNTZType(), True),
    StructField("_file_source", StringType(), True),
]

RAW_TABLES = list(PAYLOAD_SCHEMAS)

# Record id of each raw table (its first column).
RAW_KEYS = {name: schema.fields[0].name for name, schema in PAYLOAD_SCHEMAS.items()}

# Text columns holding business times, per raw table.
TIME_COLUMNS = {
    "shop_users": ["created_at"],
    "shop_orders": ["created_at", "shipped_at", "delivered_at", "returned_at"],
    "order_items": ["created_at", "shipped_at", "delivered_at", "returned_at"],
    "inventory_items": ["created_at", "sold_at"],
    "web_events": ["created_at"],
}

# Order and item lifecycle, from least to most advanced.
STATUS_ORDER = ["Processing", "Shipped", "Complete", "Cancelled", "Returned"]


def raw_schema(table: str) -> StructType:
    """Payload plus the two load columns."""
    return StructType(list(PAYLOAD_SCHEMAS[table].fields) + AUDIT_FIELDS)


def payload_columns(table: str) -> list[str]:
    return PAYLOAD_SCHEMAS[table].fieldNames()

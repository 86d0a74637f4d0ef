"""Column expressions shared by the models. All are native Spark expressions."""

from stockroom.functions.timestamps import parse_utc_timestamp, UTC_TEXT_PATTERN
from stockroom.functions.keys import surrogate_key, date_key, version_key, NULL_KEY_TOKEN
from stockroom.functions.money import to_money
from stockroom.functions.geography import wkt_to_point, point_to_wkt
from stockroom.functions.durations import minutes_between, days_between
from stockroom.functions.calendar import (
    day_name, month_name, is_weekend, year_start, quarter_start, month_start, week_start,
    date_in_calendar,
)
from stockroom.functions.nulls import least_strict, safe_divide, latest_of

__all__ = [
    "parse_utc_timestamp", "UTC_TEXT_PATTERN", "surrogate_key", "date_key", "version_key",
    "NULL_KEY_TOKEN", "to_money", "wkt_to_point", "point_to_wkt", "minutes_between",
    "days_between", "day_name", "month_name", "is_weekend", "year_start", "quarter_start",
    "month_start", "week_start", "date_in_calendar", "least_strict", "safe_divide", "latest_of",
]

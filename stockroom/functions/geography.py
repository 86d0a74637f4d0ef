"""Points as WKT text and as a (lon, lat) struct.

Locations are carried, never computed on, so a point struct is enough.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# 'POINT(lon lat)' with an optional space after POINT; two signed decimals.
_NUM = r"(-?\d+(?:\.\d+)?(?:[eE][-+]?\d+)?)"
WKT_POINT_PATTERN = rf"^POINT ?\({_NUM} {_NUM}\)$"


def wkt_to_point(text: Column | str) -> Column:
    """Parse ``POINT(lon lat)`` into ``struct<lon double, lat double>``; NULL otherwise."""
    text = F.col(text) if isinstance(text, str) else text
    point = F.struct(
        F.regexp_extract(text, WKT_POINT_PATTERN, 1).cast("double").alias("lon"),
        F.regexp_extract(text, WKT_POINT_PATTERN, 2).cast("double").alias("lat"))
    return F.when(text.rlike(WKT_POINT_PATTERN), point)


def point_to_wkt(point: Column | str) -> Column:
    """Write a point struct back as ``POINT(lon lat)`` text."""
    point = F.col(point) if isinstance(point, str) else point
    return F.when(point.isNotNull(), F.concat(
        F.lit("POINT("), point["lon"].cast("string"), F.lit(" "),
        point["lat"].cast("string"), F.lit(")")))

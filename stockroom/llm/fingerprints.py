"""Document fingerprints: every shingle hash below a fixed threshold.

The threshold, not a size, bounds the sketch, so long documents keep more hashes and a
short text can be found inside a long one. Sketches merge by union. Everything here is a
DataFrame expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

SHINGLE_WORDS = 5
# One hash in 2 ** 3 is kept.
KEPT_BITS = 3


def with_fingerprint(rows: DataFrame, text_col: str, name: str) -> DataFrame:
    """Add the sorted sketch of a text as ``name``, an array of hashes.

    A text none of whose hashes is below the threshold keeps its smallest one, so that only
    a text without words has an empty sketch. Null counts as empty.
    """
    words = F.filter(F.split(F.coalesce(F.col(text_col), F.lit("")), r"\s+"), lambda w: w != "")
    hashed = F.transform(words, lambda w: F.xxhash64(w))
    rows = rows.withColumn(name, hashed)
    runs = F.when(F.size(name) > 0, F.sequence(F.lit(1), F.greatest(
        F.size(name) - (SHINGLE_WORDS - 1), F.lit(1)))).otherwise(F.array().cast("array<int>"))
    rows = rows.withColumn(name, F.transform(
        runs, lambda i: F.xxhash64(F.slice(F.col(name), i, SHINGLE_WORDS))))
    low = F.filter(F.col(name), lambda h: F.shiftrightunsigned(h, 64 - KEPT_BITS) == 0)
    rows = rows.withColumn(name, F.struct(low.alias("low"), F.array_min(name).alias("least")))
    kept = F.when(F.size(f"{name}.low") > 0, F.array_sort(F.array_distinct(F.col(f"{name}.low"))))
    least = F.array_compact(F.array(F.col(f"{name}.least")))
    return rows.withColumn(name, F.coalesce(kept, least))


def containment(one: Column, other: Column) -> Column:
    """Estimated share of the smaller document's shingles that the other has; two empty ones: 1."""
    smaller = F.least(F.size(one), F.size(other))
    return (F.when(smaller > 0, F.size(F.array_intersect(one, other)) / smaller)
            .otherwise((F.size(one) == F.size(other)).cast("double")))


def as_text(sketch: Column) -> Column:
    """A sketch as one string of 16 hexadecimal digits per hash."""
    return F.array_join(F.transform(sketch, lambda h: F.lpad(F.hex(h), 16, "0")), "")


def with_next(rows: DataFrame, id_col: str, columns: list[str]) -> DataFrame:
    """Add ``next_<column>`` of the row with the next lower id; the lowest id is followed by the highest.

    Ids are cut into ranges of about equal size, each ordered on its own. The highest row of
    a range is also given to the range above it, whose last row it follows, so no task orders
    the whole table. Rows that share an id follow each other in the order of ``columns``; a
    null id counts as the lowest.
    """
    spark = rows.sparkSession
    ranges = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    key = F.coalesce(F.col(id_col).cast("long"), F.lit(-(1 << 63)))
    cuts = rows.agg(F.percentile_approx(key, [i / ranges for i in range(1, ranges)], 100 * ranges)).first()[0]
    cuts = sorted(set(cuts or []))
    steps = [1 << b for b in range(len(cuts).bit_length() - 1, -1, -1)] or [1]
    bounds = F.array(*[F.lit(c).cast("long") for c in cuts]) if cuts else F.array().cast("array<bigint>")
    # Binary search for the number of cuts at or below the key.
    place = F.aggregate(F.array(*map(F.lit, steps)), F.lit(0), lambda found, step: F.when(
        F.get(bounds, found + step - 1) <= key, found + step).otherwise(found))
    tops = {r[0]: r[1] for r in rows.groupBy(place).agg(F.max(key)).collect()}
    used = sorted(tops)
    lent = [(tops[low], high) for low, high in zip(used, [*used[1:], *used[:1]], strict=True)]
    follows = F.create_map(*[F.lit(x) for pair in lent for x in pair]) if lent else None
    copies = [F.struct(place.alias("range"), F.lit(False).alias("lent"))]
    if follows is not None:
        copies.append(F.when(key.isin([p[0] for p in lent]),
                             F.struct(follows[key].alias("range"), F.lit(True).alias("lent"))))
    dealt = rows.select("*", key.alias("_key"), F.explode(F.array_compact(F.array(*copies))).alias("_at"))
    order = Window.partitionBy("_at.range").orderBy("_at.lent", F.desc("_key"), *columns)
    return (dealt.withColumns({f"next_{c}": F.lead(c).over(order) for c in columns})
            .filter(~F.col("_at.lent")).drop("_key", "_at"))

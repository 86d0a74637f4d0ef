"""Reading raw tables and storing published ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockroom.sources.schemas import raw_schema


def read_raw(spark: SparkSession, root: str, table: str, feed: str | None = None) -> DataFrame:
    """Read a raw table stored as Parquet at ``<root>/<table>.parquet``.

    Columns are selected by name in schema order, so the result always has the
    raw table's fixed layout. A table that corrects another ``feed`` has that feed's layout.
    """
    schema = raw_schema(feed or table)
    df = spark.read.parquet(f"{root.rstrip('/')}/{table}.parquet")
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


class RawTables:
    """Lazy access to the seven raw feeds stored under one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._cache: dict[str, DataFrame] = {}

    def __getitem__(self, table: str) -> DataFrame:
        if table not in self._cache:
            self._cache[table] = read_raw(self.spark, self.root, table)
        return self._cache[table]

    def with_table(self, table: str, df: DataFrame) -> "RawTables":
        """A copy reading ``df`` in place of one table (used by replays and refreshes)."""
        other = RawTables(self.spark, self.root)
        other._cache = dict(self._cache)
        other._cache[table] = df
        return other

    def filtered(self, condition) -> "RawTables":
        """A copy where every table is restricted by a condition on the load columns."""
        from stockroom.sources.schemas import RAW_TABLES
        other = RawTables(self.spark, self.root)
        other._cache = {t: self[t].filter(condition) for t in RAW_TABLES}
        return other

"""All published models over one set of raw feeds, built lazily and shared."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockroom.plans import calendar, catalog, customers, inventory, orders, sessions
from stockroom.plans.settings import DEFAULT_SETTINGS, BuildSettings
from stockroom.plans.staging import Staged
from stockroom.sources.tables import RawTables


class Marts:
    """Staged tables, dimensions and facts for one build (``as_of`` in settings)."""

    def __init__(self, spark: SparkSession, raw: RawTables,
                 settings: BuildSettings = DEFAULT_SETTINGS, staged: Staged | None = None):
        self.spark = spark
        self.raw = raw
        self.staged = staged or Staged(raw)
        self.settings = settings
        self._cache: dict[str, DataFrame] = {}

    @classmethod
    def from_folder(cls, spark: SparkSession, root: str,
                    settings: BuildSettings = DEFAULT_SETTINGS) -> "Marts":
        return cls(spark, RawTables(spark, root), settings)

    def _get(self, name: str, build) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = build()
        return self._cache[name]

    @property
    def dim_dates(self) -> DataFrame:
        return self._get("dim_dates", lambda: calendar.dim_dates_until_run_date(
            self.spark, self.raw["shop_orders"], self.settings.calendar_start))

    @property
    def dim_customers(self) -> DataFrame:
        st = self.staged
        return self._get("dim_customers", lambda: customers.dim_customers(
            st.users, st.orders, st.order_items, self.settings))

    @property
    def dim_products(self) -> DataFrame:
        st = self.staged
        return self._get("dim_products", lambda: catalog.dim_products(
            st.products, st.distribution_centers, st.inventory_items, st.order_items))

    @property
    def dim_distribution_centers(self) -> DataFrame:
        st = self.staged
        return self._get("dim_distribution_centers", lambda: catalog.dim_distribution_centers(
            st.distribution_centers, st.products, st.inventory_items, st.order_items))

    @property
    def fct_order_items(self) -> DataFrame:
        st = self.staged
        return self._get("fct_order_items", lambda: orders.fct_order_items(
            st.order_items, st.inventory_items, self.settings))

    @property
    def fct_orders(self) -> DataFrame:
        st = self.staged
        return self._get("fct_orders", lambda: orders.fct_orders(
            st.orders, st.order_items, st.inventory_items, self.settings))

    @property
    def fct_sessions(self) -> DataFrame:
        return self._get("fct_sessions", lambda: sessions.fct_sessions(
            self.staged.events, self.settings))

    @property
    def fct_inventory_snapshots(self) -> DataFrame:
        st = self.staged
        return self._get("fct_inventory_snapshots", lambda: inventory.fct_inventory_snapshots(
            st.inventory_items, st.order_items, st.products, self.settings))

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)


MART_NAMES = ["dim_dates", "dim_customers", "dim_products", "dim_distribution_centers",
              "fct_order_items", "fct_orders", "fct_sessions", "fct_inventory_snapshots"]

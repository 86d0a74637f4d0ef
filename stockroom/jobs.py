"""Runnable jobs: each takes a Spark session and the folder holding the raw
feeds (``<root>/<table>.parquet``) and returns the job's result DataFrame.

These are the entry points a scheduler or a notebook calls; the modules under
``stockroom.plans`` hold the DataFrame-to-DataFrame logic they compose.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockroom.plans import calendar, catalog, customers, inventory, orders, sessions, staging
from stockroom.plans.settings import DEFAULT_SETTINGS, BuildSettings
from stockroom.sources.tables import RawTables, read_raw


def _staged(spark: SparkSession, root: str) -> staging.Staged:
    return staging.Staged(RawTables(spark, root))


# Staging -------------------------------------------------------------------

def stage_orders(spark: SparkSession, root: str) -> DataFrame:
    """Current state of every order, renamed and typed."""
    return _staged(spark, root).orders


def stage_order_items(spark: SparkSession, root: str) -> DataFrame:
    """Current state of every order item (one physical unit sold)."""
    return _staged(spark, root).order_items


def stage_inventory_items(spark: SparkSession, root: str) -> DataFrame:
    """Current state of every stocked unit."""
    return _staged(spark, root).inventory_items


def stage_products(spark: SparkSession, root: str) -> DataFrame:
    """Current catalogue, one row per product."""
    return _staged(spark, root).products


def stage_users(spark: SparkSession, root: str) -> DataFrame:
    """Current customer profiles."""
    return _staged(spark, root).users


def stage_distribution_centers(spark: SparkSession, root: str) -> DataFrame:
    """Current distribution centres."""
    return _staged(spark, root).distribution_centers


def stage_events(spark: SparkSession, root: str) -> DataFrame:
    """Clickstream events, one row per event id."""
    return _staged(spark, root).events


# Star schema ---------------------------------------------------------------

def dim_dates(spark: SparkSession, root: str,
              settings: BuildSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Calendar from the fixed start through the run date (latest orders load)."""
    raw = RawTables(spark, root)
    return calendar.dim_dates_until_run_date(spark, raw["shop_orders"], settings.calendar_start)


def dim_customers(spark: SparkSession, root: str,
                  settings: BuildSettings = DEFAULT_SETTINGS) -> DataFrame:
    st = _staged(spark, root)
    return customers.dim_customers(st.users, st.orders, st.order_items, settings)


def dim_products(spark: SparkSession, root: str) -> DataFrame:
    st = _staged(spark, root)
    return catalog.dim_products(st.products, st.distribution_centers, st.inventory_items,
                                st.order_items)


def dim_distribution_centers(spark: SparkSession, root: str) -> DataFrame:
    st = _staged(spark, root)
    return catalog.dim_distribution_centers(st.distribution_centers, st.products,
                                            st.inventory_items, st.order_items)


def fct_order_items(spark: SparkSession, root: str,
                    settings: BuildSettings = DEFAULT_SETTINGS) -> DataFrame:
    st = _staged(spark, root)
    return orders.fct_order_items(st.order_items, st.inventory_items, settings)


def fct_orders(spark: SparkSession, root: str,
               settings: BuildSettings = DEFAULT_SETTINGS) -> DataFrame:
    st = _staged(spark, root)
    return orders.fct_orders(st.orders, st.order_items, st.inventory_items, settings)


def fct_sessions(spark: SparkSession, root: str,
                 settings: BuildSettings = DEFAULT_SETTINGS) -> DataFrame:
    return sessions.fct_sessions(_staged(spark, root).events, settings)


def fct_inventory_snapshots(spark: SparkSession, root: str,
                            settings: BuildSettings = DEFAULT_SETTINGS) -> DataFrame:
    """The daily inventory ledger, stored partitioned by month and read back."""
    from stockroom.plans import refresh
    from stockroom.session import new_work_dir
    st = _staged(spark, root)
    ledger = inventory.fct_inventory_snapshots(st.inventory_items, st.order_items, st.products,
                                               settings)
    path = f"{new_work_dir(spark, 'ledger')}/fct_inventory_snapshots"
    refresh.store_fact(ledger, "fct_inventory_snapshots", path)
    return refresh.read_fact(spark, path)


# Inventory -----------------------------------------------------------------

def daily_inventory_movements(spark: SparkSession, root: str) -> DataFrame:
    st = _staged(spark, root)
    return inventory.daily_inventory_movements(st.inventory_items, st.order_items, st.products)


def product_first_seen(spark: SparkSession, root: str) -> DataFrame:
    st = _staged(spark, root)
    return catalog.product_first_seen(st.products, st.inventory_items, st.order_items)


def inventory_average_cost_ledger(spark: SparkSession, root: str,
                                  settings: BuildSettings = DEFAULT_SETTINGS) -> DataFrame:
    st = _staged(spark, root)
    return inventory.inventory_average_cost_ledger(st.inventory_items, st.order_items,
                                                   st.products, settings)


# Reports ---------------------------------------------------------------------

def _marts(spark: SparkSession, root: str, settings: BuildSettings = DEFAULT_SETTINGS):
    from stockroom.plans.marts import Marts
    return Marts.from_folder(spark, root, settings)


def customer_value_by_signup_source(spark: SparkSession, root: str) -> DataFrame:
    from stockroom.plans import reports
    return reports.customer_value_by_signup_source(_marts(spark, root).dim_customers)


def customer_engagement_summary(spark: SparkSession, root: str) -> DataFrame:
    from stockroom.plans import reports
    m = _marts(spark, root)
    return reports.customer_engagement_summary(m.staged.users, m.fct_sessions, m.staged.orders)


def customer_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    from stockroom.plans import reports
    return reports.customer_cohort_retention(_staged(spark, root).orders)


def repeat_purchase_gaps(spark: SparkSession, root: str) -> DataFrame:
    from stockroom.plans import reports
    return reports.repeat_purchase_gaps(_marts(spark, root).fct_orders)


def daily_order_summary(spark: SparkSession, root: str) -> DataFrame:
    from stockroom.plans import reports
    return reports.daily_order_summary(_marts(spark, root).fct_orders)


def monthly_sales_by_category(spark: SparkSession, root: str) -> DataFrame:
    from stockroom.plans import reports
    st = _staged(spark, root)
    return reports.monthly_sales_by_category(st.order_items, st.products)


def product_return_rates(spark: SparkSession, root: str) -> DataFrame:
    from stockroom.plans import reports
    st = _staged(spark, root)
    return reports.product_return_rates(st.order_items, st.products)


def top_products_by_revenue(spark: SparkSession, root: str) -> DataFrame:
    from stockroom.plans import reports
    st = _staged(spark, root)
    return reports.top_products_by_revenue(st.order_items, st.products)


def center_fulfillment_times(spark: SparkSession, root: str) -> DataFrame:
    from stockroom.plans import reports
    return reports.center_fulfillment_times(_marts(spark, root).fct_order_items)


def session_funnel_by_source(spark: SparkSession, root: str) -> DataFrame:
    from stockroom.plans import reports
    return reports.session_funnel_by_source(_marts(spark, root).fct_sessions)


def daily_session_summary(spark: SparkSession, root: str) -> DataFrame:
    from stockroom.plans import reports
    return reports.daily_session_summary(_marts(spark, root).fct_sessions)


def inventory_aging(spark: SparkSession, root: str) -> DataFrame:
    from stockroom.plans import reports
    return reports.inventory_aging(_staged(spark, root).inventory_items)


def stockout_days_by_center(spark: SparkSession, root: str) -> DataFrame:
    from stockroom.plans import reports
    return reports.stockout_days_by_center(_marts(spark, root).fct_inventory_snapshots)


def month_end_inventory_by_center(spark: SparkSession, root: str) -> DataFrame:
    from stockroom.plans import reports
    return reports.month_end_inventory_by_center(_marts(spark, root).fct_inventory_snapshots)


def inventory_days_of_supply(spark: SparkSession, root: str) -> DataFrame:
    from stockroom.plans import reports
    return reports.inventory_days_of_supply(_marts(spark, root).fct_inventory_snapshots)


def approx_daily_unique_visitors(spark: SparkSession, root: str) -> DataFrame:
    from stockroom.plans import approximate
    return approximate.approx_daily_unique_visitors(_staged(spark, root).events)


def approx_product_session_reach(spark: SparkSession, root: str) -> DataFrame:
    from stockroom.plans import approximate
    return approximate.approx_product_session_reach(_staged(spark, root).events)


def approx_delivery_time_quantiles(spark: SparkSession, root: str) -> DataFrame:
    from stockroom.plans import approximate
    return approximate.approx_delivery_time_quantiles(_marts(spark, root).fct_order_items)


# Feed profiles ----------------------------------------------------------------

# Check time used for freshness grading when none is given.
FRESHNESS_CHECK_TIME = "2026-07-01 12:00:00"


def source_freshness(spark: SparkSession, root: str, now: str = FRESHNESS_CHECK_TIME) -> DataFrame:
    import datetime as dt
    from stockroom.plans import feeds
    return feeds.source_freshness(RawTables(spark, root), dt.datetime.fromisoformat(now))


def late_arrival_report(spark: SparkSession, root: str) -> DataFrame:
    from stockroom.plans import feeds
    return feeds.late_arrival_report(RawTables(spark, root))


def timestamp_parse_failures(spark: SparkSession, root: str) -> DataFrame:
    from stockroom.plans import feeds
    return feeds.timestamp_parse_failures(RawTables(spark, root))


def earliest_activity_month(spark: SparkSession, root: str) -> DataFrame:
    from stockroom.plans import feeds
    return feeds.earliest_activity_month(_staged(spark, root))


# Data quality -----------------------------------------------------------------

def check_unique_keys(spark: SparkSession, root: str) -> DataFrame:
    from stockroom.plans import quality_rules
    return quality_rules.unique_key_findings(_marts(spark, root))


def check_not_null_columns(spark: SparkSession, root: str) -> DataFrame:
    from stockroom.plans import quality_rules
    return quality_rules.not_null_findings(_marts(spark, root))


def check_accepted_values(spark: SparkSession, root: str) -> DataFrame:
    from stockroom.plans import quality_rules
    return quality_rules.accepted_value_findings(_marts(spark, root))


def check_relationships(spark: SparkSession, root: str) -> DataFrame:
    from stockroom.plans import quality_rules
    return quality_rules.relationship_findings(_marts(spark, root))


def check_expression_rules(spark: SparkSession, root: str) -> DataFrame:
    from stockroom.plans import quality_rules
    return quality_rules.expression_findings(_marts(spark, root))


def check_conditional_not_null(spark: SparkSession, root: str) -> DataFrame:
    from stockroom.plans import quality_rules
    return quality_rules.conditional_not_null_findings(_marts(spark, root))


def check_aggregates_match(spark: SparkSession, root: str) -> DataFrame:
    from stockroom.plans import quality_rules
    return quality_rules.aggregate_match_findings(_marts(spark, root))


def check_stock_conservation(spark: SparkSession, root: str) -> DataFrame:
    from stockroom.plans import quality_rules
    m = _marts(spark, root)
    return quality_rules.stock_conservation(m.fct_inventory_snapshots, m.staged.inventory_items,
                                            m.staged.order_items)


def check_raw_batch_uniqueness(spark: SparkSession, root: str) -> DataFrame:
    from stockroom.plans import quality_rules
    return quality_rules.raw_batch_uniqueness(RawTables(spark, root))


# Customers' behaviour and demand ---------------------------------------------------

def order_traffic_attribution(spark: SparkSession, root: str) -> DataFrame:
    """Every order with the web session that last brought its customer in."""
    from stockroom.plans import attribution
    m = _marts(spark, root)
    return attribution.order_traffic_attribution(m.fct_orders, m.fct_sessions)


def products_bought_together(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of products that share orders, and how far beyond chance."""
    from stockroom.plans import baskets
    return baskets.products_bought_together(_staged(spark, root).order_items)


def forecast_product_demand(spark: SparkSession, root: str,
                            settings: BuildSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Units that each product will sell in the month after the as-of date, with a back-test."""
    from stockroom.plans import demand
    st = _staged(spark, root)
    return demand.forecast_product_demand(st.products, st.order_items, settings)


# Histories ---------------------------------------------------------------------

def _history(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Replay one feed into its type-2 history stored under the work folder.

    The first run applies every batch and stores the history; the second run
    reads it back, finds no batch newer than its high-water mark and leaves it
    unchanged, which is what a scheduled rerun does.
    """
    from stockroom.plans import histories
    from stockroom.session import new_work_dir
    table, _ = histories.HISTORIES[name]
    raw = RawTables(spark, root)[table]
    store = new_work_dir(spark, "histories")
    histories.refresh_history(spark, raw, name, store)
    return histories.refresh_history(spark, raw, name, store)


def order_status_history(spark: SparkSession, root: str) -> DataFrame:
    """Type-2 history of orders, a version per status change."""
    return _history(spark, root, "order_status_history")


def order_item_status_history(spark: SparkSession, root: str) -> DataFrame:
    """Type-2 history of order items, a version per status change."""
    return _history(spark, root, "order_item_status_history")


def product_history(spark: SparkSession, root: str) -> DataFrame:
    """Type-2 history of the catalogue, a version per changed product row."""
    return _history(spark, root, "product_history")


def user_history(spark: SparkSession, root: str) -> DataFrame:
    """Type-2 history of customers, a version per changed profile."""
    return _history(spark, root, "user_history")


def center_history(spark: SparkSession, root: str) -> DataFrame:
    """Type-2 history of distribution centres."""
    return _history(spark, root, "center_history")


def check_history_integrity(spark: SparkSession, root: str) -> DataFrame:
    """Structural checks of all five histories: open versions, intervals, gaps."""
    from stockroom.plans import histories
    built = {name: _history(spark, root, name) for name in histories.HISTORIES}
    return histories.check_history_integrity(built)


def order_status_transitions(spark: SparkSession, root: str) -> DataFrame:
    """Status-to-status moves of orders and their durations, from the order history."""
    from stockroom.plans import histories
    return histories.order_status_transitions(_history(spark, root, "order_status_history"))


def point_in_time_product_attributes(spark: SparkSession, root: str) -> DataFrame:
    """Each order item with its product's price and centre then and now."""
    from stockroom.plans import histories
    return histories.point_in_time_product_attributes(
        _staged(spark, root).order_items, _history(spark, root, "product_history"))


def stage_from_history(spark: SparkSession, root: str) -> DataFrame:
    """Orders and items as they were when they reached their status, corrections included in the replay."""
    from stockroom.plans import histories, staged_history
    from stockroom.session import new_work_dir
    store = new_work_dir(spark, "histories")
    built = []
    for name, corrections in (("order_status_history", "shop_order_corrections"),
                              ("order_item_status_history", "order_item_corrections")):
        feed, _ = histories.HISTORIES[name]
        raw = read_raw(spark, root, feed).unionByName(read_raw(spark, root, corrections, feed))
        built.append(histories.refresh_history(spark, raw, name, store))
    return staged_history.stage_from_history(*built)


# Warehouse ---------------------------------------------------------------------

def refresh_warehouse(spark: SparkSession, root: str,
                      settings: BuildSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Full warehouse run into a fresh store: histories, staging, marts, quality report.

    Returns the row count of each published table.
    """
    from stockroom.plans import warehouse
    from stockroom.session import new_work_dir
    return warehouse.refresh_warehouse(spark, root, new_work_dir(spark, "warehouse"), settings)


def quality_report(spark: SparkSession, root: str,
                   settings: BuildSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Failure counts of every declared rule, over marts built and stored by a warehouse run."""
    from stockroom.plans import warehouse
    from stockroom.session import new_work_dir
    from stockroom.sources import storage
    store = new_work_dir(spark, "warehouse")
    warehouse.refresh_warehouse(spark, root, store, settings)
    return storage.read_latest(spark, f"{store}/quality_report")


def inventory_ledger_dense_scaffold(spark: SparkSession, root: str,
                                    settings: BuildSettings = DEFAULT_SETTINGS) -> DataFrame:
    """The daily ledger built densely (every product-day scaffolded before the
    windows); same rows as ``fct_inventory_snapshots``, kept as the cost baseline
    of the sparse build."""
    st = _staged(spark, root)
    return inventory.fct_inventory_snapshots_dense(st.inventory_items, st.order_items,
                                                   st.products, settings)

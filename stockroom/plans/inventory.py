"""Inventory flows and the gap-free daily inventory ledger.

The ledger is built sparse-first (``ledger_rows`` then ``fill_ledger_rows``):

1. Receipts, item markers, sales and returns are aggregated to one row per
   active (day, product, centre). Map-side partial aggregation absorbs hot
   products before the shuffle.
2. Running balances are windows over those sparse rows only (one row per
   active day, so a window partition is bounded by the number of days, never
   by the number of sales).
3. Each sparse row is exploded over the quiet days until the next active day
   (``sequence`` + ``explode``), which is linear in the output; no product x
   calendar cross join and no range join is needed.

``daily_inventory_movements`` publishes step 1 on its own, and
``fct_inventory_snapshots_dense`` builds the same ledger the dense way for
comparison.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window, functions as F

from stockroom.functions import date_key, surrogate_key
from stockroom.functions import least_strict
from stockroom.operators.lookup import broadcast_if_small, lookup_join
from stockroom.plans.catalog import product_first_seen
from stockroom.plans.settings import DEFAULT_SETTINGS, BuildSettings
from stockroom.plans.staging import STAGED_CTES_SQL as _STAGED, sql_key as _sk

MONEY = "decimal(38,2)"

MOVEMENT_COLUMNS = [
    "dt", "product_id", "distribution_center_id", "units_received", "units_sold",
    "units_returned", "cost_received", "cost_sold", "cost_returned", "value_received",
    "value_sold", "value_returned",
]

LEDGER_COLUMNS = [
    "dt", "dt_sk", "product_id", "product_sk", "distribution_center_id",
    "distribution_center_sk", "inventory_snapshot_sk", "total_inventory_in_stock_at_open",
    "total_inventory_in_stock_at_close", "last_restocked_at", "units_received_today",
    "units_sold_today", "units_returned_today", "total_inventory_cost_at_open",
    "total_inventory_cost_at_close", "total_inventory_value_at_open",
    "total_inventory_value_at_close", "is_out_of_stock", "is_low_stock",
]

_KINDS = ["received", "sold", "returned"]


def _flow(kind: str, day: Column, product: Column, center: Column, cost: Column,
          value: Column) -> Column:
    return F.struct(F.lit(kind).alias("kind"), day.alias("dt"), product.alias("product_id"),
                    center.alias("distribution_center_id"), cost.cast(MONEY).alias("cost"),
                    value.cast(MONEY).alias("value"))


def stock_flows(inventory_items: DataFrame, order_items: DataFrame,
                products: DataFrame) -> DataFrame:
    """One row per stock flow: (kind, dt, product_id, distribution_center_id, cost, value).

    Receipts count at the unit's own centre at its cost and retail price. Sales
    (items not Cancelled, on their created date) and returns (Returned items,
    on their return date) count at the product's current centre, valued at the
    sold unit's cost and retail price (0 without a unit). Flows without a date
    are dropped.
    """
    receipts = inventory_items.select(F.inline(F.array(_flow(
        "received", F.to_date("inventory_item_created_at"), F.col("product_id"),
        F.col("distribution_center_id"), F.col("inventory_item_cost"),
        F.col("product_retail_price")))))

    units = inventory_items.select(
        "inventory_item_id", F.col("inventory_item_cost").alias("unit_cost"),
        F.col("product_retail_price").alias("unit_value"))
    centers = products.select("product_id", F.col("distribution_center_id").alias("product_center"))
    items = (order_items
             .select("product_id", "inventory_item_id", "order_item_status",
                     "order_item_created_at", "order_item_returned_at")
             .filter(F.col("order_item_status") != "Cancelled")
             .join(units, "inventory_item_id", "left"))
    # The catalogue is bounded; broadcasting it keeps a best-selling product's
    # items spread over all tasks instead of one join partition.
    items = lookup_join(items, centers, "product_id", "left")
    cost = F.coalesce("unit_cost", F.lit(0).cast(MONEY))
    value = F.coalesce("unit_value", F.lit(0).cast(MONEY))
    sold = _flow("sold", F.to_date("order_item_created_at"), F.col("product_id"),
                 F.col("product_center"), cost, value)
    returned = F.when(F.col("order_item_status") == "Returned", _flow(
        "returned", F.to_date("order_item_returned_at"), F.col("product_id"),
        F.col("product_center"), cost, value))
    # One pass over the joined items emits both the sale and, if any, the return.
    item_flows = items.select(F.inline(F.filter(F.array(sold, returned),
                                                lambda f: f.isNotNull())))
    return receipts.unionByName(item_flows).filter(F.col("dt").isNotNull())


def daily_inventory_movements(inventory_items: DataFrame, order_items: DataFrame,
                              products: DataFrame) -> DataFrame:
    """Sparse daily movements: one row per day, product and centre with a flow."""
    flows = stock_flows(inventory_items, order_items, products)
    kind = F.col("kind")
    aggs = []
    for k in _KINDS:
        aggs.append(F.count(F.when(kind == k, 1)).alias(f"units_{k}"))
    for measure in ["cost", "value"]:
        for k in _KINDS:
            aggs.append(F.coalesce(F.sum(F.when(kind == k, F.col(measure))),
                                   F.lit(0).cast(MONEY)).alias(f"{measure}_{k}"))
    return flows.groupBy("dt", "product_id", "distribution_center_id").agg(*aggs).select(
        *MOVEMENT_COLUMNS)


def ledger_starts(products: DataFrame, inventory_items: DataFrame,
                  order_items: DataFrame) -> DataFrame:
    """Each current product at its current centre with the day its ledger starts
    (the strict earlier of first receipt and first item); products missing
    either are left out."""
    seen = product_first_seen(products, inventory_items, order_items)
    return (products.select("product_id", "distribution_center_id")
            .join(seen.select("product_id", "first_seen_at"), "product_id")
            .filter(F.col("first_seen_at").isNotNull())
            .select("product_id", "distribution_center_id",
                    F.to_date("first_seen_at").alias("first_seen")))


def ledger_keys(day: Column | str = "dt", product: Column | str = "product_id",
                center: Column | str = "distribution_center_id") -> dict[str, Column]:
    """The key columns of a ledger row, which follow from its day, product and centre."""
    return {"dt_sk": date_key(day), "product_sk": surrogate_key(product),
            "distribution_center_sk": surrogate_key(center),
            "inventory_snapshot_sk": surrogate_key(day, product, center)}


def _ledger_row(day: Column, product: Column, center: Column, units_open, units_close,
                restocked, received, sold, returned, cost_open, cost_close, value_open,
                value_close, low_stock: int) -> list[Column]:
    keys = {name: key.alias(name) for name, key in ledger_keys(day, product, center).items()}
    return [
        day.alias("dt"), keys["dt_sk"],
        product.alias("product_id"), keys["product_sk"],
        center.alias("distribution_center_id"), keys["distribution_center_sk"],
        keys["inventory_snapshot_sk"],
        units_open.cast("bigint").alias("total_inventory_in_stock_at_open"),
        units_close.cast("bigint").alias("total_inventory_in_stock_at_close"),
        restocked.alias("last_restocked_at"),
        received.cast("bigint").alias("units_received_today"),
        sold.cast("bigint").alias("units_sold_today"),
        returned.cast("bigint").alias("units_returned_today"),
        cost_open.cast(MONEY).alias("total_inventory_cost_at_open"),
        cost_close.cast(MONEY).alias("total_inventory_cost_at_close"),
        value_open.cast(MONEY).alias("total_inventory_value_at_open"),
        value_close.cast(MONEY).alias("total_inventory_value_at_close"),
        F.when(units_open == 0, 1).otherwise(0).alias("is_out_of_stock"),
        F.when(units_open < low_stock, 1).otherwise(0).alias("is_low_stock"),
    ]


def ledger_rows(inventory_items: DataFrame, order_items: DataFrame, products: DataFrame,
                partitions: int, anchor: DataFrame | None = None,
                anchor_day: dt.date | None = None, received: DataFrame | None = None) -> DataFrame:
    """Sparse rows of every ledger in one pass over each input.

    One flow table holds receipts (at the unit's centre), a ``seen`` marker
    for every item of any status, sales and returns (at the product's current
    centre). It is aggregated per (day, product, centre) and hash-partitioned
    by product once; every later step needs no further shuffle:

    * first seen = the strict earlier of the product's first receipt (any
      centre) and first item (any status): windows over the product;
    * rows are kept at the product's current centre, and a zero-flow start
      marker on the first-seen day is merged in (an aggregation on the same
      partitioning), so days between first seen and the first flow exist;
    * running balances over (product, centre) by day, NULL until a flow.

    A partition holds one product's active days, bounded by the calendar and
    not by its sales, so a best-selling product never overloads a task.
    Output: one row per active day and ledger with ``first_seen``, the day's
    flows, running closes, nets, ``last_restocked_at``, ``next_dt`` and
    ``floor_day``.

    With ``anchor`` (stored balances on ``anchor_day`` of the ledgers already
    stored: product_id, distribution_center_id, a_units, a_cost, a_value,
    a_restock, a_started) those ledgers restart from the anchor: their flows
    up to the anchor day are replaced by one opening row on it, and only days
    after it are produced (``floor_day``).

    ``received`` gives the units whose receipts count, where these are fewer than
    ``inventory_items``, which also tells what sold units cost.
    """
    key = ["product_id", "distribution_center_id"]
    units = inventory_items.select(
        "inventory_item_id", F.col("inventory_item_cost").alias("unit_cost"),
        F.col("product_retail_price").alias("unit_value"))
    centers = products.select("product_id", F.col("distribution_center_id").alias("home"))
    items = order_items.select("product_id", "inventory_item_id", "order_item_status",
                               "order_item_created_at", "order_item_returned_at")
    items = lookup_join(items.join(units, "inventory_item_id", "left"), centers, "product_id",
                        "left")
    zero = F.lit(0).cast(MONEY)
    cost = F.coalesce("unit_cost", zero)
    value = F.coalesce("unit_value", zero)
    status = F.col("order_item_status")
    created = F.to_date("order_item_created_at")
    seen = _flow("seen", created, F.col("product_id"), F.col("home"), zero, zero)
    sold = F.when(status != "Cancelled", _flow("sold", created, F.col("product_id"),
                                                F.col("home"), cost, value))
    returned = F.when(status == "Returned", _flow(
        "returned", F.to_date("order_item_returned_at"), F.col("product_id"), F.col("home"),
        cost, value))
    item_flows = items.select(F.inline(F.filter(F.array(seen, sold, returned),
                                                lambda f: f.isNotNull())))
    receipts = (inventory_items if received is None else received).select(F.inline(F.array(_flow(
        "received", F.to_date("inventory_item_created_at"), F.col("product_id"),
        F.col("distribution_center_id"), F.col("inventory_item_cost"),
        F.col("product_retail_price")))))
    flows = receipts.unionByName(item_flows).filter(F.col("dt").isNotNull())

    kind = F.col("kind")
    aggs = [F.count(F.when(kind == "seen", 1)).alias("items_seen")]
    for k in _KINDS:
        aggs.append(F.count(F.when(kind == k, 1)).alias(f"units_{k}"))
    for measure in ["cost", "value"]:
        for k in _KINDS:
            aggs.append(F.coalesce(F.sum(F.when(kind == k, F.col(measure))), zero)
                        .alias(f"{measure}_{k}"))
    # Aggregate first (combined map-side and spread by day), then partition the
    # small daily rows by product: a best-selling product's flows never meet in
    # one task, and its daily rows are bounded by the calendar.
    daily = (flows.groupBy("dt", "product_id", "distribution_center_id").agg(*aggs)
             .repartition(partitions, "product_id"))

    by_product = Window.partitionBy("product_id")
    first_receipt = F.min(F.when(F.col("units_received") > 0, F.col("dt"))).over(by_product)
    first_item = F.min(F.when(F.col("items_seen") > 0, F.col("dt"))).over(by_product)
    homes = broadcast_if_small(centers)
    located = daily.join(homes, "product_id").withColumn(
        "first_seen", least_strict(first_receipt, first_item))
    if anchor is not None:
        stored_pairs = broadcast_if_small(anchor.select(
            "product_id", F.col("distribution_center_id").alias("home"),
            F.lit(True).alias("_stored")))
        # A stored ledger began on the anchor day or before; its older flows may be left out.
        located = located.join(stored_pairs, ["product_id", "home"], "left").withColumn(
            "first_seen", F.when(F.col("_stored"), F.lit(anchor_day)).otherwise(F.col("first_seen")))
    located = located.filter(F.col("first_seen").isNotNull())
    first_of_product = F.row_number().over(by_product.orderBy("dt", "distribution_center_id"))
    zero_count = F.lit(0).cast("bigint")
    marker = F.struct(
        F.col("first_seen").alias("dt"), F.col("home").alias("distribution_center_id"),
        *[zero_count.alias(f"units_{k}") for k in _KINDS],
        *[zero.alias(f"{m}_{k}") for m in ["cost", "value"] for k in _KINDS],
        F.lit(0).alias("_flows"))
    actual = F.struct(
        F.col("dt"), F.col("distribution_center_id"),
        *[F.col(f"units_{k}") for k in _KINDS],
        *[F.col(f"{m}_{k}") for m in ["cost", "value"] for k in _KINDS],
        (F.col("units_received") + F.col("units_sold") + F.col("units_returned"))
        .cast("int").alias("_flows"))
    keep_actual = F.col("distribution_center_id").eqNullSafe(F.col("home"))
    if anchor is not None:
        keep_actual = keep_actual & (F.col("_stored").isNull() | (F.col("dt") > F.lit(anchor_day)))
    rows = (located
            .withColumn("_n", first_of_product)
            .select("product_id", "first_seen", "home", F.inline(F.filter(
                F.array(F.when(F.col("_n") == 1, marker), F.when(keep_actual, actual)),
                lambda r: r.isNotNull()))))
    rows = (rows.withColumn("restock_day", F.when(F.col("units_received") > 0, F.col("dt")))
            .withColumn("floor_day", F.lit(None).cast("date")))
    if anchor is not None:
        # Opening rows: the stored close (started) or a not-yet-started marker.
        zero_count = F.lit(0).cast("bigint")
        opening = anchor.select(
            F.lit(anchor_day).alias("dt"), "product_id", "distribution_center_id",
            F.lit(None).cast("date").alias("first_seen"),
            F.col("distribution_center_id").alias("home"),
            F.coalesce("a_units", zero_count).alias("units_received"),
            zero_count.alias("units_sold"), zero_count.alias("units_returned"),
            F.coalesce("a_cost", zero).alias("cost_received"),
            zero.alias("cost_sold"), zero.alias("cost_returned"),
            F.coalesce("a_value", zero).alias("value_received"),
            zero.alias("value_sold"), zero.alias("value_returned"),
            F.when(F.col("a_started"), 1).otherwise(0).alias("_flows"),
            F.col("a_restock").alias("restock_day"),
            F.lit(anchor_day + dt.timedelta(days=1)).alias("floor_day"))
        rows = rows.unionByName(opening.repartition(partitions, "product_id"))
    sums = [F.sum(f"units_{k}").alias(f"units_{k}") for k in _KINDS]
    sums += [F.sum(f"{m}_{k}").alias(f"{m}_{k}") for m in ["cost", "value"] for k in _KINDS]
    merged = rows.groupBy("dt", "product_id", "distribution_center_id").agg(
        F.max("first_seen").alias("first_seen"), F.sum("_flows").alias("_flows"),
        F.max("restock_day").alias("restock_day"), F.max("floor_day").alias("_floor"), *sums)
    # A stored ledger's floor holds for all of its rows.
    merged = merged.withColumn("floor_day", F.max("_floor").over(
        Window.partitionBy("product_id", "distribution_center_id"))).drop("_floor")
    merged = merged.withColumn("first_seen", F.max("first_seen").over(
        Window.partitionBy("product_id")))

    w = Window.partitionBy(*key).orderBy("dt")
    run = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    started = F.sum("_flows").over(run) > 0
    out = merged.withColumn("_started", started)
    for measure in ["units", "cost", "value"]:
        net = (F.col(f"{measure}_received") - F.col(f"{measure}_sold")
               + F.col(f"{measure}_returned"))
        out = (out.withColumn(f"{measure}_net", net)
               .withColumn(f"{measure}_close", F.when(F.col("_started"), F.sum(net).over(run))))
    return (out
            .withColumn("last_restocked_at", F.max("restock_day").over(run))
            .withColumn("next_dt", F.lead("dt").over(w)))


def fill_ledger_rows(rows: DataFrame, as_of: dt.date, low_stock: int) -> DataFrame:
    """One output row per day from each sparse row to the day before the next one
    (the last to ``as_of``); quiet days carry the close with zero flows."""
    as_of_lit = F.lit(as_of)
    start = F.greatest(F.col("dt"), F.col("first_seen"), F.col("floor_day"))
    end = F.least(F.coalesce(F.date_sub("next_dt", 1), as_of_lit), as_of_lit)
    days = rows.filter(start <= end).select("*", F.explode(F.sequence(start, end)).alias("day"))
    today = F.col("day") == F.col("dt")
    zero = F.lit(0)

    def on_day(c: str):
        return F.when(today, F.col(c)).otherwise(zero)

    def opening(measure: str):
        close = F.col(f"{measure}_close")
        return F.when(today, close - F.col(f"{measure}_net")).otherwise(close)

    return days.select(*_ledger_row(
        F.col("day"), F.col("product_id"), F.col("distribution_center_id"),
        opening("units"), F.col("units_close"), F.col("last_restocked_at"),
        on_day("units_received"), on_day("units_sold"), on_day("units_returned"),
        opening("cost"), F.col("cost_close"), opening("value"), F.col("value_close"),
        low_stock))


def fct_inventory_snapshots(inventory_items: DataFrame, order_items: DataFrame,
                            products: DataFrame, settings: BuildSettings = DEFAULT_SETTINGS,
                            partitions: int | None = None) -> DataFrame:
    """Gap-free daily ledger per product at its current centre, first-seen to ``as_of``."""
    spark = inventory_items.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = ledger_rows(inventory_items, order_items, products, n)
    return fill_ledger_rows(rows, settings.as_of, settings.low_stock)


def fct_inventory_snapshots_dense(inventory_items: DataFrame, order_items: DataFrame,
                                  products: DataFrame, settings: BuildSettings = DEFAULT_SETTINGS,
                                  partitions: int | None = None) -> DataFrame:
    """The same ledger built the dense way: scaffold first, windows over every day.

    Every product at its centre gets one row per day from first seen to
    ``as_of``; the sparse movements are left-joined onto that scaffold on (day,
    product, centre) and zero-filled, and the running balances are windows
    over the dense rows. Days before the first flow keep NULL balances. The
    result equals ``fct_inventory_snapshots``; the windows sort every day of
    every product instead of the active days only, which is what the sparse
    build avoids.
    """
    spark = inventory_items.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    key = ["product_id", "distribution_center_id"]
    movements = daily_inventory_movements(inventory_items, order_items, products)
    starts = ledger_starts(products, inventory_items, order_items)
    as_of = F.lit(settings.as_of)
    scaffold = (starts.filter(F.col("first_seen") <= as_of)
                .select(*key, F.explode(F.sequence(F.col("first_seen"), as_of)).alias("dt")))
    dense = (scaffold.join(movements.withColumn("_moved", F.lit(1)), ["dt"] + key, "left")
             .repartition(n, *key))
    zero_money = F.lit(0).cast(MONEY)
    for k in _KINDS:
        dense = (dense.withColumn(f"units_{k}", F.coalesce(f"units_{k}", F.lit(0).cast("bigint")))
                 .withColumn(f"cost_{k}", F.coalesce(f"cost_{k}", zero_money))
                 .withColumn(f"value_{k}", F.coalesce(f"value_{k}", zero_money)))
    run = Window.partitionBy(*key).orderBy("dt").rowsBetween(Window.unboundedPreceding,
                                                             Window.currentRow)
    started = F.sum(F.coalesce("_moved", F.lit(0))).over(run) > 0
    dense = dense.withColumn("_started", started)
    for measure in ["units", "cost", "value"]:
        net = (F.col(f"{measure}_received") - F.col(f"{measure}_sold")
               + F.col(f"{measure}_returned"))
        dense = dense.withColumn(f"{measure}_net", net).withColumn(
            f"{measure}_close", F.when(F.col("_started"), F.sum(net).over(run)))
    dense = dense.withColumn("last_restocked_at", F.max(
        F.when(F.col("units_received") > 0, F.col("dt"))).over(run))
    return dense.select(*_ledger_row(
        F.col("dt"), F.col("product_id"), F.col("distribution_center_id"),
        F.col("units_close") - F.col("units_net"), F.col("units_close"),
        F.col("last_restocked_at"), F.col("units_received"), F.col("units_sold"),
        F.col("units_returned"), F.col("cost_close") - F.col("cost_net"), F.col("cost_close"),
        F.col("value_close") - F.col("value_net"), F.col("value_close"), settings.low_stock))


def inventory_average_cost_ledger(inventory_items: DataFrame, order_items: DataFrame,
                                  products: DataFrame, settings: BuildSettings = DEFAULT_SETTINGS,
                                  partitions: int | None = None) -> DataFrame:
    """Ledger valued at the running average cost and retail price of receipts.

    avg_cost_at_close = round(units_at_close x cum_cost / cum_units, 2), half up,
    computed by multiplying before dividing so no precision is lost; 0 before
    any receipt, NULL while the closing units are NULL. Runs on the same sparse
    rows and partitioning as the ledger, so the cumulative receipts are one
    more window without another shuffle.
    """
    spark = inventory_items.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    key = ["product_id", "distribution_center_id"]
    rows = ledger_rows(inventory_items, order_items, products, n)
    run = Window.partitionBy(*key).orderBy("dt").rowsBetween(Window.unboundedPreceding,
                                                             Window.currentRow)
    with_cum = (rows
                .withColumn("cum_units", F.sum("units_received").over(run))
                .withColumn("cum_cost", F.sum("cost_received").over(run))
                .withColumn("cum_value", F.sum("value_received").over(run)))

    def average(total: str) -> Column:
        # Exact half-up rounding in whole cents: (2|n| + d) div 2d with the
        # sign of n, where n = units x total cents and d = units received.
        num = F.col("units_close").cast("decimal(20,0)") * (F.col(total) * 100).cast(
            "decimal(20,0)")
        den = F.col("cum_units").cast("decimal(20,0)")
        magnitude = F.call_function("div", F.abs(num) * 2 + den, den * 2)
        cents = F.when(num < 0, -magnitude).otherwise(magnitude)
        return (F.when(F.col("units_close").isNull(), F.lit(None).cast(MONEY))
                .when(F.col("cum_units") == 0, F.lit(0).cast(MONEY))
                .otherwise((cents / 100).cast(MONEY)))

    as_of = F.lit(settings.as_of)
    start = F.greatest(F.col("dt"), F.col("first_seen"))
    end = F.least(F.coalesce(F.date_sub("next_dt", 1), as_of), as_of)
    return with_cum.filter(start <= end).select(
        F.explode(F.sequence(start, end)).alias("dt"), *key,
        F.col("units_close").cast("bigint").alias("units_at_close"),
        average("cum_cost").alias("avg_cost_at_close"),
        average("cum_value").alias("avg_value_at_close"))


# DuckDB SQL stating what the jobs above return, for tests ----------------------
# The ledger is stated densely (every product x day, cumulative sums over the
# dense grid), independently of the sparse-then-fill method above.

_FLOWS_SQL = """
flows AS (
  SELECT 'received' AS kind, CAST(inventory_item_created_at AS DATE) AS dt, product_id,
    distribution_center_id, inventory_item_cost AS cost, product_retail_price AS value
  FROM stage_inventory_items
  UNION ALL
  SELECT 'sold', CAST(i.order_item_created_at AS DATE), i.product_id, p.distribution_center_id,
    coalesce(u.inventory_item_cost, 0), coalesce(u.product_retail_price, 0)
  FROM stage_order_items i
  LEFT JOIN stage_inventory_items u ON i.inventory_item_id = u.inventory_item_id
  LEFT JOIN stage_products p ON i.product_id = p.product_id
  WHERE i.order_item_status <> 'Cancelled'
  UNION ALL
  SELECT 'returned', CAST(i.order_item_returned_at AS DATE), i.product_id,
    p.distribution_center_id, coalesce(u.inventory_item_cost, 0),
    coalesce(u.product_retail_price, 0)
  FROM stage_order_items i
  LEFT JOIN stage_inventory_items u ON i.inventory_item_id = u.inventory_item_id
  LEFT JOIN stage_products p ON i.product_id = p.product_id
  WHERE i.order_item_status = 'Returned'),
movements AS (
  SELECT dt, product_id, distribution_center_id,
    count(*) FILTER (WHERE kind = 'received') AS units_received,
    count(*) FILTER (WHERE kind = 'sold') AS units_sold,
    count(*) FILTER (WHERE kind = 'returned') AS units_returned,
    CAST(coalesce(sum(cost) FILTER (WHERE kind = 'received'), 0) AS DECIMAL(38,2)) AS cost_received,
    CAST(coalesce(sum(cost) FILTER (WHERE kind = 'sold'), 0) AS DECIMAL(38,2)) AS cost_sold,
    CAST(coalesce(sum(cost) FILTER (WHERE kind = 'returned'), 0) AS DECIMAL(38,2)) AS cost_returned,
    CAST(coalesce(sum(value) FILTER (WHERE kind = 'received'), 0) AS DECIMAL(38,2)) AS value_received,
    CAST(coalesce(sum(value) FILTER (WHERE kind = 'sold'), 0) AS DECIMAL(38,2)) AS value_sold,
    CAST(coalesce(sum(value) FILTER (WHERE kind = 'returned'), 0) AS DECIMAL(38,2)) AS value_returned
  FROM flows WHERE dt IS NOT NULL
  GROUP BY dt, product_id, distribution_center_id)"""

DAILY_INVENTORY_MOVEMENTS_SQL = f"""
WITH {_STAGED}, {_FLOWS_SQL}
SELECT * FROM movements
"""

_DENSE_SQL = """
starts AS (
  SELECT p.product_id, p.distribution_center_id,
    CAST(least(r.first_receipt_at, i.first_item_at) AS DATE) AS first_seen
  FROM stage_products p
  JOIN (SELECT product_id, min(inventory_item_created_at) AS first_receipt_at
        FROM stage_inventory_items GROUP BY product_id) r USING (product_id)
  JOIN (SELECT product_id, min(order_item_created_at) AS first_item_at
        FROM stage_order_items GROUP BY product_id) i USING (product_id)
  WHERE r.first_receipt_at IS NOT NULL AND i.first_item_at IS NOT NULL),
grid AS (
  SELECT s.product_id, s.distribution_center_id, s.first_seen, CAST(g.d AS DATE) AS dt
  FROM starts s,
  LATERAL (SELECT unnest(generate_series(CAST(s.first_seen AS TIMESTAMP),
                                         TIMESTAMP '2026-06-30', INTERVAL 1 DAY)) AS d) g),
carry AS (
  SELECT m.product_id, m.distribution_center_id,
    sum(units_received - units_sold + units_returned) AS u,
    sum(cost_received - cost_sold + cost_returned) AS c,
    sum(value_received - value_sold + value_returned) AS v,
    max(CASE WHEN units_received > 0 THEN m.dt END) AS r,
    sum(units_received) AS cu, sum(cost_received) AS cc, sum(value_received) AS cv
  FROM movements m JOIN starts s
    ON m.product_id = s.product_id AND m.distribution_center_id = s.distribution_center_id
  WHERE m.dt < s.first_seen GROUP BY ALL),
dense AS (
  SELECT g.dt, g.product_id, g.distribution_center_id,
    coalesce(m.units_received, 0) AS rin, coalesce(m.units_sold, 0) AS rout,
    coalesce(m.units_returned, 0) AS rback,
    coalesce(m.units_received - m.units_sold + m.units_returned, 0) AS un,
    coalesce(m.cost_received - m.cost_sold + m.cost_returned, 0) AS cn,
    coalesce(m.value_received - m.value_sold + m.value_returned, 0) AS vn,
    coalesce(m.units_received, 0) AS ur, coalesce(m.cost_received, 0) AS cr,
    coalesce(m.value_received, 0) AS vr,
    CASE WHEN m.units_received > 0 THEN g.dt END AS restock,
    CASE WHEN m.dt IS NOT NULL THEN 1 ELSE 0 END AS active,
    c.u AS cu0, c.c AS cc0, c.v AS cv0, c.r AS r0, c.cu AS ru0, c.cc AS rc0, c.cv AS rv0
  FROM grid g
  LEFT JOIN movements m ON m.dt = g.dt AND m.product_id = g.product_id
    AND m.distribution_center_id = g.distribution_center_id
  LEFT JOIN carry c ON c.product_id = g.product_id
    AND c.distribution_center_id = g.distribution_center_id),
cum AS (
  SELECT *,
    sum(active) OVER w + CASE WHEN cu0 IS NULL THEN 0 ELSE 1 END AS seen,
    coalesce(cu0, 0) + sum(un) OVER w AS u_close,
    coalesce(cc0, 0) + sum(cn) OVER w AS c_close,
    coalesce(cv0, 0) + sum(vn) OVER w AS v_close,
    coalesce(max(restock) OVER w, r0) AS last_restock,
    coalesce(ru0, 0) + sum(ur) OVER w AS cum_u,
    coalesce(rc0, 0) + sum(cr) OVER w AS cum_c,
    coalesce(rv0, 0) + sum(vr) OVER w AS cum_v
  FROM dense
  WINDOW w AS (PARTITION BY product_id, distribution_center_id ORDER BY dt
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))"""

FCT_INVENTORY_SNAPSHOTS_SQL = f"""
WITH {_STAGED}, {_FLOWS_SQL}, {_DENSE_SQL},
ledger AS (
  SELECT dt, product_id, distribution_center_id,
    CASE WHEN seen > 0 THEN u_close - un END AS u_open,
    CASE WHEN seen > 0 THEN u_close END AS u_close,
    CASE WHEN seen > 0 THEN last_restock END AS last_restock,
    rin, rout, rback,
    CASE WHEN seen > 0 THEN c_close - cn END AS c_open,
    CASE WHEN seen > 0 THEN c_close END AS c_close,
    CASE WHEN seen > 0 THEN v_close - vn END AS v_open,
    CASE WHEN seen > 0 THEN v_close END AS v_close
  FROM cum)
SELECT dt, CAST(strftime(dt, '%Y%m%d') AS INTEGER) AS dt_sk,
  product_id, {_sk('product_id')} AS product_sk,
  distribution_center_id, {_sk('distribution_center_id')} AS distribution_center_sk,
  {_sk('dt', 'product_id', 'distribution_center_id')} AS inventory_snapshot_sk,
  CAST(u_open AS BIGINT) AS total_inventory_in_stock_at_open,
  CAST(u_close AS BIGINT) AS total_inventory_in_stock_at_close,
  last_restock AS last_restocked_at,
  CAST(rin AS BIGINT) AS units_received_today, CAST(rout AS BIGINT) AS units_sold_today,
  CAST(rback AS BIGINT) AS units_returned_today,
  CAST(c_open AS DECIMAL(38,2)) AS total_inventory_cost_at_open,
  CAST(c_close AS DECIMAL(38,2)) AS total_inventory_cost_at_close,
  CAST(v_open AS DECIMAL(38,2)) AS total_inventory_value_at_open,
  CAST(v_close AS DECIMAL(38,2)) AS total_inventory_value_at_close,
  CASE WHEN u_open = 0 THEN 1 ELSE 0 END AS is_out_of_stock,
  CASE WHEN u_open < 5 THEN 1 ELSE 0 END AS is_low_stock
FROM ledger
"""

INVENTORY_AVERAGE_COST_LEDGER_SQL = f"""
WITH {_STAGED}, {_FLOWS_SQL}, {_DENSE_SQL}
SELECT dt, product_id, distribution_center_id,
  CASE WHEN seen > 0 THEN CAST(u_close AS BIGINT) END AS units_at_close,
  CASE WHEN seen = 0 THEN NULL WHEN cum_u = 0 THEN CAST(0 AS DECIMAL(38,2))
       ELSE CAST(round(CAST(u_close AS DECIMAL(38,10)) * cum_c / cum_u, 2) AS DECIMAL(38,2)) END
    AS avg_cost_at_close,
  CASE WHEN seen = 0 THEN NULL WHEN cum_u = 0 THEN CAST(0 AS DECIMAL(38,2))
       ELSE CAST(round(CAST(u_close AS DECIMAL(38,10)) * cum_v / cum_u, 2) AS DECIMAL(38,2)) END
    AS avg_value_at_close
FROM cum
"""

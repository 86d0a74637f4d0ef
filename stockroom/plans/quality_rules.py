"""The warehouse's declared data-quality rules, grouped by check kind.

Each function takes the built marts (which carry the raw and staged tables)
and returns the findings of one kind of rule; ``quality_report`` runs them
all and reports failure counts per rule.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import DecimalType, LongType

from stockroom.operators import quality as q
from stockroom.plans.feeds import source_freshness
from stockroom.plans.marts import Marts
from stockroom.sources.schemas import RAW_KEYS, RAW_TABLES, STATUS_ORDER

STAGE_MODELS = {
    "stage_distribution_centers": "distribution_centers",
    "stage_products": "products",
    "stage_users": "shop_users",
    "stage_orders": "shop_orders",
    "stage_order_items": "order_items",
    "stage_inventory_items": "inventory_items",
    "stage_events": "web_events",
}

STAGE_ATTRS = {
    "stage_distribution_centers": "distribution_centers",
    "stage_products": "products",
    "stage_users": "users",
    "stage_orders": "orders",
    "stage_order_items": "order_items",
    "stage_inventory_items": "inventory_items",
    "stage_events": "events",
}

# Vocabularies each column must stay within (exact, case-sensitive text).
EVENT_TYPES = ["home", "department", "product", "cart", "purchase", "cancel"]
EVENT_TRAFFIC_SOURCES = ["Email", "Adwords", "Organic", "Facebook", "YouTube"]
USER_TRAFFIC_SOURCES = ["Facebook", "Search", "Organic", "Display", "Email"]
GENDERS = ["M", "F"]
SESSION_RESULTS = ["purchase_completed", "cart_abandoned", "cancelled", "abandoned"]
ORDER_VERDICTS = ["Successful", "Failed"]

# Staged columns allowed to be NULL.
OPTIONAL_STAGED = {
    "stage_products": {"product_name", "product_brand"},
    "stage_users": {"user_last_name"},
    "stage_orders": {"order_shipped_at", "order_delivered_at", "order_returned_at"},
    "stage_order_items": {"order_item_shipped_at", "order_item_delivered_at",
                          "order_item_returned_at"},
    "stage_inventory_items": {"inventory_item_sold_at"},
}
# In events only the id, time and load columns are required.
REQUIRED_EVENT_COLUMNS = ["event_id", "event_created_at", "_batched_at", "_file_source"]

UNIQUE_MART_COLUMNS = {
    "dim_dates": ["date", "date_day_sk"],
    "dim_customers": ["user_id", "user_sk"],
    "dim_products": ["product_id", "product_sk"],
    "dim_distribution_centers": ["distribution_center_id", "distribution_center_sk"],
    "fct_order_items": ["order_item_sk"],
    "fct_orders": ["order_sk"],
    "fct_sessions": ["session_sk"],
    "fct_inventory_snapshots": ["inventory_snapshot_sk"],
}

# Mart columns allowed to be NULL; all others are required. In the ledger, balances are NULL
# before a product's first flow and the restock date before its first receipt.
OPTIONAL_MART = {
    "dim_dates": set(),
    "dim_customers": {"user_age", "user_state", "last_order_completed_at", "last_order_returned_at",
                      "last_order_cancelled_at", "first_order_at", "last_order_at"},
    "dim_products": {"product_name", "product_brand", "product_first_added_at",
                     "product_last_added_at", "product_first_ordered_at", "product_last_ordered_at",
                     "product_last_sold_successfully_at", "product_last_returned_at",
                     "product_last_cancelled_at"},
    "dim_distribution_centers": set(),
    "fct_order_items": {"order_item_shipped_at", "time_to_ship_item_mins",
                        "order_item_delivered_at", "time_to_deliver_item_mins",
                        "time_to_complete_order_item_mins", "order_item_returned_at",
                        "time_to_return_item_mins"},
    "fct_orders": {"user_previous_order_created_at", "days_since_prior_order",
                   "user_next_order_created_at", "days_to_next_order", "order_shipped_at",
                   "time_to_ship_mins", "order_delivered_at", "time_to_deliver_mins",
                   "time_to_complete_order_mins", "order_returned_at", "time_to_return_mins"},
    "fct_sessions": {"user_id", "user_sk"},
    "fct_inventory_snapshots": {
        "total_inventory_in_stock_at_open", "total_inventory_in_stock_at_close",
        "total_inventory_cost_at_open", "total_inventory_cost_at_close",
        "total_inventory_value_at_open", "total_inventory_value_at_close", "last_restocked_at"},
}

FLAG = [0, 1]
MART_VOCABULARIES = {
    "dim_dates": {
        "day_name": ["Sun", "Mon", "Tue", "Wed", "Thu", "Fri", "Sat"],
        "month_name": ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov",
                       "Dec"],
        "is_weekend": FLAG},
    "fct_order_items": {"order_item_status": STATUS_ORDER},
    "fct_orders": {"order_status": STATUS_ORDER, "is_first_order": FLAG,
                   "is_most_recent_order": FLAG},
    "fct_sessions": {"session_by_logging_in": FLAG, "is_bounced_session": FLAG},
    "fct_inventory_snapshots": {"is_out_of_stock": FLAG, "is_low_stock": FLAG},
}

# Mart columns whose values must occur in the staged model's column of the same name.
MART_PARENTS = {
    "dim_products": {"distribution_center_name": "stage_distribution_centers"},
    "fct_order_items": {
        "order_item_id": "stage_order_items", "order_id": "stage_orders", "user_id": "stage_users",
        "product_id": "stage_products", "inventory_item_id": "stage_inventory_items",
        "distribution_center_id": "stage_distribution_centers"},
    "fct_orders": {"order_id": "stage_orders", "user_id": "stage_users"},
    "fct_sessions": {"user_id": "stage_users"},
    "fct_inventory_snapshots": {"product_id": "stage_products",
                                "distribution_center_id": "stage_distribution_centers"},
}

RANGE_CHECKED_MARTS = ["dim_customers", "dim_products", "dim_distribution_centers",
                       "fct_orders", "fct_order_items", "fct_sessions",
                       "fct_inventory_snapshots"]


def staged_model(m: Marts, name: str) -> DataFrame:
    return getattr(m.staged, STAGE_ATTRS[name])


def unique_key_findings(m: Marts) -> DataFrame:
    """Repeated non-null values in every column declared unique."""
    frames = [q.check_unique(m.raw[t], RAW_KEYS[t], t) for t in RAW_TABLES]
    for name in STAGE_MODELS:
        df = staged_model(m, name)
        frames.append(q.check_unique(df, df.columns[0], name))
    for name, cols in UNIQUE_MART_COLUMNS.items():
        frames += [q.check_unique(m.table(name), c, name) for c in cols]
    return q.union_all(frames)


def not_null_findings(m: Marts) -> DataFrame:
    """NULL counts in every required staged column."""
    frames = []
    for name in STAGE_MODELS:
        df = staged_model(m, name)
        if name == "stage_events":
            cols = REQUIRED_EVENT_COLUMNS
        else:
            cols = [c for c in df.columns if c not in OPTIONAL_STAGED.get(name, set())]
        frames.append(q.check_not_null(df, cols, name))
    return q.union_all(frames)


def accepted_value_findings(m: Marts) -> DataFrame:
    """Values outside each column's vocabulary."""
    st = m.staged
    return q.union_all([
        q.check_accepted_values(st.orders, "order_status", STATUS_ORDER, "stage_orders"),
        q.check_accepted_values(st.order_items, "order_item_status", STATUS_ORDER,
                                "stage_order_items"),
        q.check_accepted_values(st.events, "event_type", EVENT_TYPES, "stage_events"),
        q.check_accepted_values(st.events, "traffic_source", EVENT_TRAFFIC_SOURCES,
                                "stage_events"),
        q.check_accepted_values(st.users, "user_traffic_source", USER_TRAFFIC_SOURCES,
                                "stage_users"),
        q.check_accepted_values(st.users, "user_gender", GENDERS, "stage_users"),
        q.check_accepted_values(m.fct_sessions, "session_result", SESSION_RESULTS,
                                "fct_sessions"),
        q.check_accepted_values(m.fct_orders, "order_derived_status", ORDER_VERDICTS,
                                "fct_orders"),
    ])


# Declared relationships as (child model.column, parent model.column).
RELATIONSHIP_RULES = [
    ("stage_order_items.order_id", "stage_orders.order_id"),
    ("stage_order_items.user_id", "stage_users.user_id"),
    ("stage_order_items.product_id", "stage_products.product_id"),
    ("stage_order_items.inventory_item_id", "stage_inventory_items.inventory_item_id"),
    ("stage_orders.user_id", "stage_users.user_id"),
    ("stage_events.user_id", "stage_users.user_id"),
    ("stage_inventory_items.product_id", "stage_products.product_id"),
    ("stage_products.distribution_center_id", "stage_distribution_centers.distribution_center_id"),
]


def relationship_findings(m: Marts) -> DataFrame:
    """Child keys without a parent among the current staged rows."""
    st = m.staged
    rels = [
        (st.order_items, "stage_order_items", "order_id", st.orders, "stage_orders", "order_id"),
        (st.order_items, "stage_order_items", "user_id", st.users, "stage_users", "user_id"),
        (st.order_items, "stage_order_items", "product_id", st.products, "stage_products",
         "product_id"),
        (st.order_items, "stage_order_items", "inventory_item_id", st.inventory_items,
         "stage_inventory_items", "inventory_item_id"),
        (st.orders, "stage_orders", "user_id", st.users, "stage_users", "user_id"),
        (st.events, "stage_events", "user_id", st.users, "stage_users", "user_id"),
        (st.inventory_items, "stage_inventory_items", "product_id", st.products,
         "stage_products", "product_id"),
        (st.products, "stage_products", "distribution_center_id", st.distribution_centers,
         "stage_distribution_centers", "distribution_center_id"),
    ]
    return q.union_all([
        q.check_relationship(child, ccol, parent, pcol, f"{cname}.{ccol}", f"{pname}.{pcol}")
        for child, cname, ccol, parent, pname, pcol in rels])


def _range_rules(df: DataFrame, model: str) -> dict:
    rules = {}
    for field in df.schema.fields:
        name = field.name
        if not isinstance(field.dataType, (LongType, DecimalType)):
            continue
        if name.endswith("_id") or name.startswith("user_order_number"):
            continue
        rules[name] = F.col(name) >= 0
    if model == "fct_orders":
        rules["user_order_number_asc"] = F.col("user_order_number_asc") >= 1
        rules["user_order_number_desc"] = F.col("user_order_number_desc") >= 1
    if model == "fct_inventory_snapshots":
        rules["last_restocked_at"] = F.col("last_restocked_at") <= F.col("dt")
    return rules


def expression_findings(m: Marts) -> DataFrame:
    """Violations of range rules on mart measures (NULL passes)."""
    frames = []
    for model in RANGE_CHECKED_MARTS:
        df = m.table(model)
        frames.append(q.check_expressions(df, _range_rules(df, model), model))
    return q.union_all(frames)


def _duration_rules(pairs: dict[str, tuple[str, str]]) -> dict:
    return {col: F.col(a).isNotNull() & F.col(b).isNotNull() for col, (a, b) in pairs.items()}


def conditional_not_null_findings(m: Marts) -> DataFrame:
    """Columns NULL although a related measure or time says they apply."""
    c = F.col
    customers = {
        "last_order_completed_at": c("completed_orders") > 0,
        "last_order_returned_at": c("returned_orders") > 0,
        "last_order_cancelled_at": c("cancelled_orders") > 0,
        "first_order_at": c("total_orders") > 0,
        "last_order_at": c("total_orders") > 0,
    }
    products = {
        "product_first_added_at": c("products_procured") > 0,
        "product_last_added_at": c("products_procured") > 0,
        "product_first_ordered_at": c("products_ordered") > 0,
        "product_last_ordered_at": c("products_ordered") > 0,
        "product_last_sold_successfully_at": c("products_sold_successfully") > 0,
        "product_last_returned_at": c("products_returned") > 0,
        "product_last_cancelled_at": c("products_cancelled") > 0,
    }
    order_rules = _duration_rules({
        "time_to_ship_mins": ("order_created_at", "order_shipped_at"),
        "time_to_deliver_mins": ("order_shipped_at", "order_delivered_at"),
        "time_to_complete_order_mins": ("order_created_at", "order_delivered_at"),
        "time_to_return_mins": ("order_delivered_at", "order_returned_at"),
    })
    order_rules.update({
        "user_previous_order_created_at": c("user_order_number_asc") > 1,
        "days_since_prior_order": c("user_order_number_asc") > 1,
        "user_next_order_created_at": c("user_order_number_desc") > 1,
        "days_to_next_order": c("user_order_number_desc") > 1,
    })
    item_rules = _duration_rules({
        "time_to_ship_item_mins": ("order_item_created_at", "order_item_shipped_at"),
        "time_to_deliver_item_mins": ("order_item_shipped_at", "order_item_delivered_at"),
        "time_to_complete_order_item_mins": ("order_item_created_at", "order_item_delivered_at"),
        "time_to_return_item_mins": ("order_item_delivered_at", "order_item_returned_at"),
    })
    return q.union_all([
        q.check_conditional_not_null(m.dim_customers, customers, "dim_customers"),
        q.check_conditional_not_null(m.dim_products, products, "dim_products"),
        q.check_conditional_not_null(m.fct_orders, order_rules, "fct_orders"),
        q.check_conditional_not_null(m.fct_order_items, item_rules, "fct_order_items"),
    ])


def aggregate_match_findings(m: Marts) -> DataFrame:
    """Totals reconciled between marts and their sources."""
    st = m.staged
    complete = st.order_items.filter(F.col("order_item_status") == "Complete")
    count = F.count(F.lit(1))
    return q.union_all([
        q.check_aggregates_match("dim_products.products_procured", m.dim_products,
                                 F.sum("products_procured"), st.inventory_items, count),
        q.check_aggregates_match("dim_products.total_product_procurement_cost", m.dim_products,
                                 F.sum("total_product_procurement_cost"), st.inventory_items,
                                 F.sum("inventory_item_cost")),
        q.check_aggregates_match("dim_products.total_product_revenue", m.dim_products,
                                 F.sum("total_product_revenue"), complete,
                                 F.sum("order_item_sale_price")),
        q.check_aggregates_match("fct_order_items.row_count", m.fct_order_items, count,
                                 st.order_items, count),
        q.check_aggregates_match("fct_orders.row_count", m.fct_orders, count, st.orders, count),
        q.check_aggregates_match("fct_order_items.order_item_sale_price", m.fct_order_items,
                                 F.sum("order_item_sale_price"), m.fct_orders,
                                 F.sum("gross_revenue")),
        q.check_aggregates_match("fct_order_items.order_item_cost_price", m.fct_order_items,
                                 F.sum("order_item_cost_price"), m.fct_orders,
                                 F.sum("items_cost")),
    ])


def stock_conservation(ledger: DataFrame, inventory_items: DataFrame,
                       order_items: DataFrame) -> DataFrame:
    """Closing units on the ledger's last day against received - sold + returned."""
    per_day = ledger.groupBy("dt").agg(F.sum("total_inventory_in_stock_at_close").alias("units"))
    ledger_units = per_day.agg(
        F.coalesce(F.max_by(F.coalesce("units", F.lit(0)), "dt"), F.lit(0)).cast("bigint").alias("ledger_units")
    ).select("ledger_units", F.lit(None).cast("bigint").alias("expected_units"))
    status = F.col("order_item_status")
    # Each unit adds one; each item not Cancelled removes one; each Returned item adds one back.
    deltas = inventory_items.select(F.lit(1).cast("bigint").alias("delta")).unionByName(
        order_items.select((F.when(status != "Cancelled", -1).otherwise(0)
                            + F.when(status == "Returned", 1).otherwise(0))
                           .cast("bigint").alias("delta")))
    expected = deltas.agg(F.coalesce(F.sum("delta"), F.lit(0)).cast("bigint")
                          .alias("expected_units")).select(
        F.lit(None).cast("bigint").alias("ledger_units"), "expected_units")
    both = ledger_units.unionByName(expected).agg(
        F.max("ledger_units").alias("ledger_units"),
        F.max("expected_units").alias("expected_units"))
    diff = F.col("ledger_units") - F.col("expected_units")
    return both.select("ledger_units", "expected_units", diff.alias("difference"),
                       (diff == 0).alias("passed"))


def raw_batch_uniqueness(raw) -> DataFrame:
    """Record ids occurring more than once within one landed file, with the number
    of distinct whole rows among them (1 means exact repeats)."""
    frames = []
    for t in RAW_TABLES:
        df = raw[t]
        key = RAW_KEYS[t]
        rows = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
        per_id = rows.groupBy("_file_source", key).agg(
            F.sum("_n").cast("bigint").alias("total_rows"),
            F.count(F.lit(1)).alias("distinct_rows"))
        frames.append(per_id.filter(F.col("total_rows") > 1).select(
            F.lit(t).alias("table_name"), F.col("_file_source").alias("file_source"),
            F.col(key).cast("bigint").alias("record_id"), "total_rows", "distinct_rows"))
    return q.union_all(frames)


# The whole rule set as one report -----------------------------------------------

REPORT_COLUMNS = ["rule_kind", "model_name", "rule_name", "failures", "passed"]


def _rule_row(kind: str, model: str, rule: str, failures) -> DataFrame:
    """One report row from a one-row aggregate of a rule's findings."""
    return failures.select(F.lit(kind).alias("rule_kind"), F.lit(model).alias("model_name"),
                           F.lit(rule).alias("rule_name"),
                           F.coalesce(F.col("failures"), F.lit(0)).cast("bigint")
                           .alias("failures")).withColumn("passed", F.col("failures") == 0)


def _count_rows(findings: DataFrame, measure=None) -> DataFrame:
    m = F.count(F.lit(1)) if measure is None else F.sum(measure)
    return findings.agg(m.alias("failures"))


def mart_column_report(m: Marts, model: str) -> DataFrame:
    """Report rows of one mart's required columns, vocabularies and parents.

    NULLs and odd values are counted in one pass over the mart.
    """
    df = m.table(model)
    rules = {f"not_null:{c}": F.col(c).isNotNull() for c in df.columns
             if c not in OPTIONAL_MART[model]}
    rules.update({f"accepted:{c}": F.col(c).isin(*values)
                  for c, values in MART_VOCABULARIES.get(model, {}).items()})
    name = F.split("column_name", ":")
    rows = [q.check_expressions(df, rules, model).select(
        name[0].alias("rule_kind"), "model_name", name[1].alias("rule_name"),
        F.col("violations").cast("bigint").alias("failures"))
        .withColumn("passed", F.col("failures") == 0)]
    for column, parent in MART_PARENTS.get(model, {}).items():
        keys = df.filter(F.col(column).isNotNull()).select(column).distinct()
        orphans = keys.join(staged_model(m, parent).select(column), column, "left_anti")
        rows.append(_rule_row("relationship", f"{model}.{column}", f"-> {parent}.{column}",
                              _count_rows(orphans)))
    return q.union_all(rows)


def freshness_report(m: Marts, checked_at: dt.datetime) -> DataFrame:
    """One report row per raw feed, failed when its newest load is over a day old."""
    stale = (F.col("status") == "error").cast("bigint")
    return source_freshness(m.raw, checked_at).select(
        F.lit("freshness").alias("rule_kind"), F.col("table_name").alias("model_name"),
        F.lit("newest load").alias("rule_name"), F.coalesce(stale, F.lit(1)).alias("failures")
    ).withColumn("passed", F.col("failures") == 0)


def quality_report(m: Marts, checked_at: dt.datetime) -> DataFrame:
    """Failure counts for every declared rule: one row per rule, passed when 0.

    unique        repeated non-null values in staged ids and mart keys; raw
                  feeds are append-only, so their ids must be unique per landed
                  file up to exact repeats (conflicting versions fail);
    not_null      NULLs in required staged and mart columns;
    accepted      rows with values outside the vocabulary;
    relationship  orphan child keys;
    freshness     1 when a feed's newest load is over a day old at ``checked_at``;
    expression    rows breaking a range rule on a mart measure;
    conditional   NULLs where a related measure says a value applies;
    aggregates    1 when two reconciled totals differ;
    conservation  |ledger closing units - (received - sold + returned)|.
    """
    rows: list[DataFrame] = []
    st = m.staged
    batch = raw_batch_uniqueness(m.raw)
    for t in RAW_TABLES:
        conflicting = batch.filter((F.col("table_name") == t) & (F.col("distinct_rows") > 1))
        rows.append(_rule_row("unique", t, f"{RAW_KEYS[t]} per landed file",
                              _count_rows(conflicting)))
    for name in STAGE_MODELS:
        df = staged_model(m, name)
        rows.append(_rule_row("unique", name, df.columns[0],
                              _count_rows(q.check_unique(df, df.columns[0], name))))
    for name, cols in UNIQUE_MART_COLUMNS.items():
        for c in cols:
            rows.append(_rule_row("unique", name, c,
                                  _count_rows(q.check_unique(m.table(name), c, name))))
    nulls = not_null_findings(m)
    rows.append(nulls.select(F.lit("not_null").alias("rule_kind"), "model_name",
                             F.col("column_name").alias("rule_name"),
                             F.col("null_rows").cast("bigint").alias("failures"))
                .withColumn("passed", F.col("failures") == 0))
    accepted = accepted_value_findings(m)
    for model, column in [("stage_orders", "order_status"),
                          ("stage_order_items", "order_item_status"),
                          ("stage_events", "event_type"), ("stage_events", "traffic_source"),
                          ("stage_users", "user_traffic_source"), ("stage_users", "user_gender"),
                          ("fct_sessions", "session_result"),
                          ("fct_orders", "order_derived_status")]:
        found = accepted.filter((F.col("model_name") == model) & (F.col("column_name") == column))
        rows.append(_rule_row("accepted", model, column, _count_rows(found, "occurrences")))
    rel = relationship_findings(m)
    for child, parent in RELATIONSHIP_RULES:
        orphans = rel.filter((F.col("child") == child) & (F.col("parent") == parent))
        rows.append(_rule_row("relationship", child, f"-> {parent}", _count_rows(orphans)))
    for kind, findings in [("expression", expression_findings(m)),
                           ("conditional", conditional_not_null_findings(m))]:
        rows.append(findings.select(F.lit(kind).alias("rule_kind"), "model_name",
                                    F.col("column_name").alias("rule_name"),
                                    F.col("violations").cast("bigint").alias("failures"))
                    .withColumn("passed", F.col("failures") == 0))
    rows.append(aggregate_match_findings(m).select(
        F.lit("aggregates").alias("rule_kind"), F.lit("marts").alias("model_name"),
        "rule_name", F.when(F.col("passed"), 0).otherwise(1).cast("bigint").alias("failures"),
        "passed"))
    rows += [mart_column_report(m, model) for model in OPTIONAL_MART]
    rows.append(freshness_report(m, checked_at))
    conservation = stock_conservation(m.fct_inventory_snapshots, st.inventory_items,
                                      st.order_items)
    rows.append(conservation.select(
        F.lit("conservation").alias("rule_kind"), F.lit("fct_inventory_snapshots")
        .alias("model_name"), F.lit("closing units = received - sold + returned")
        .alias("rule_name"), F.abs(F.coalesce(F.col("difference"), F.lit(0))).cast("bigint")
        .alias("failures"), F.coalesce(F.col("passed"), F.lit(True)).alias("passed")))
    return q.union_all([r.select(*REPORT_COLUMNS) for r in rows])

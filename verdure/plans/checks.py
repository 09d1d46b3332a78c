"""The warehouse's declared data checks and how to run them.

Defaults follow the column rules of the staged tables: every column is
required except where NULL has a meaning; ids are unique in the landed logs;
event types and promo statuses come from fixed lists; foreign keys point at
their parents; counts and money are never negative; ``_utc`` columns hold UTC.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from verdure.operators import quality as q
from verdure.operators.quality import Checked
from verdure.plans.inputs import Staged

ACCEPTED_EVENT_TYPES = ("page_view", "add_to_cart", "checkout", "package_shipped")
ACCEPTED_PROMO_STATUSES = ("active", "inactive")
EVENT_ZONE = "America/Los_Angeles"

STAGED_KEYS = {
    "stage_addresses": ("address_id",),
    "stage_users": ("user_id",),
    "stage_orders": ("order_id",),
    "stage_order_items": ("order_id", "product_id"),
    "stage_products": ("product_id",),
    "stage_events": ("event_id",),
    "stage_promos": ("promo_id",),
    "stage_budget": ("product_budget_id",),
    "order_status_lookup": ("status_order_id",),
    "shipping_service_lookup": ("shipping_service_id",),
    "web_events": ("event_id",),
    "shop_orders": ("order_id",),
    "users": ("user_id",),
    "addresses": ("address_id",),
    "budget": ("_row",),
    "purchase_fact": ("event_id", "order_id"),
}

# Columns where NULL carries a meaning and is therefore allowed.
NULL_ALLOWED = {("stage_events", "product_id"), ("stage_events", "order_id"), ("stage_orders", "delivered_at_utc")}
NOT_NULL_TABLES = ("stage_addresses", "stage_users", "stage_orders", "stage_order_items", "stage_products", "stage_events")


# The dimension, fact, intermediates and marts, with the columns whose values must be unique.
MART_UNIQUE = {
    "shipping_dimension": ("shipping_id", "order_id"),
    "purchase_fact": ("event_id",),
    "order_product_demand": (),
    "user_event_counts": (),
    "user_order_totals": (),
    "budget_vs_sales": (),
    "user_purchases": (),
    "user_web_analytics": ("user_id",),
    "product_sales": ("product_id",),
    "session_summary": ("session_id",),
}
# An order under way has no delivery yet; a product may have left the catalogue.
MART_NULL_ALLOWED = {
    ("shipping_dimension", "estimated_delivery_at_utc"),
    ("shipping_dimension", "delivered_at_utc"),
    ("purchase_fact", "estimated_delivery_at_utc"),
    ("purchase_fact", "delivered_at_utc"),
    ("purchase_fact", "days_to_deliver"),
    ("order_product_demand", "product_name"),
}
# Numbers that are no amounts, and a table without sign checks.
SIGN_UNCHECKED = {"shipped_zipcode", "days_to_deliver", "order_month", "order_year"}
SIGN_UNCHECKED_TABLE = "budget_vs_sales"


def checked_tables(s: Staged, fact: DataFrame | None = None) -> dict[str, Checked]:
    """Staged tables, the lookups, the raw logs and the fact, with their keys."""
    frames = {
        "stage_addresses": s.addresses,
        "stage_users": s.users,
        "stage_orders": s.orders,
        "stage_order_items": s.items,
        "stage_products": s.products,
        "stage_events": s.events,
        "stage_promos": s.promos,
        "stage_budget": s.budget,
        "order_status_lookup": s.status_lookup,
        "shipping_service_lookup": s.service_lookup,
        "web_events": s.raw("web_events"),
        "shop_orders": s.raw("shop_orders"),
        "users": s.raw("users"),
        "addresses": s.raw("addresses"),
        "budget": s.raw("budget"),
        "purchase_fact": fact if fact is not None else s.fact,
    }
    return {name: Checked(df, STAGED_KEYS[name]) for name, df in frames.items()}


def default_specs(tables: Mapping[str, Checked]) -> dict[str, list[tuple]]:
    """The declared checks, by check type."""
    not_null = [
        (t, c) for t in NOT_NULL_TABLES for c in tables[t].df.columns if (t, c) not in NULL_ALLOWED
    ]
    utc = [("web_events", "created_at", EVENT_ZONE)] + [
        (t, c, "UTC")
        for t in ("stage_events", "stage_orders", "stage_users")
        for c in tables[t].df.columns
        if c.endswith("_utc")
    ]
    return {
        "not_null": not_null,
        "unique": [
            ("web_events", "event_id"),
            ("shop_orders", "order_id"),
            ("users", "user_id"),
            ("addresses", "address_id"),
            ("budget", "_row"),
            ("purchase_fact", "event_id"),
        ],
        "accepted_values": [
            ("stage_events", "event_type", ACCEPTED_EVENT_TYPES),
            ("stage_promos", "status", ACCEPTED_PROMO_STATUSES),
        ],
        "relationships": [
            ("stage_orders", "user_id", "stage_users", "user_id"),
            ("stage_orders", "address_id", "stage_addresses", "address_id"),
            ("stage_orders", "promo_id", "stage_promos", "promo_id"),
            ("stage_orders", "status_order_id", "order_status_lookup", "status_order_id"),
            ("stage_orders", "shipping_service_id", "shipping_service_lookup", "shipping_service_id"),
            ("stage_order_items", "order_id", "stage_orders", "order_id"),
            ("stage_order_items", "product_id", "stage_products", "product_id"),
            ("stage_events", "user_id", "stage_users", "user_id"),
            ("stage_events", "product_id", "stage_products", "product_id"),
            ("stage_events", "order_id", "stage_orders", "order_id"),
            ("stage_users", "address_id", "stage_addresses", "address_id"),
            ("stage_budget", "product_id", "stage_products", "product_id"),
        ],
        "no_negatives": [
            ("stage_products", "price_usd"),
            ("stage_products", "inventory"),
            ("stage_order_items", "quantity"),
            ("stage_budget", "quantity"),
            ("stage_orders", "shipping_cost_usd"),
            ("stage_orders", "item_order_cost_usd"),
            ("stage_orders", "total_order_cost_usd"),
        ],
        "utc_times": utc,
    }


RUNNERS = {
    "not_null": q.not_null,
    "unique": q.unique,
    "accepted_values": q.accepted_values,
    "relationships": q.relationships,
    "no_negatives": q.no_negatives,
    "utc_times": q.utc_times,
}


def run_check(tables: Mapping[str, Checked], check_type: str, specs: list[tuple] | None = None) -> DataFrame:
    """Violations of one check type, with the default specs unless given."""
    specs = default_specs(tables)[check_type] if specs is None else specs
    return RUNNERS[check_type](tables, specs)


def budget_freshness(raw_budget: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """Age grade of the newest budget load: warn after 30 days, error after 180."""
    return q.freshness(raw_budget, "budget", "_fivetran_synced", as_of)


def full_report(spark: SparkSession, tables: Mapping[str, Checked], raw_budget: DataFrame, as_of=None) -> DataFrame:
    """Every declared check with its failure count, plus budget freshness."""
    specs = default_specs(tables)
    violations = {t: (RUNNERS[t](tables, specs[t]), specs[t]) for t in RUNNERS}
    return q.check_report(spark, violations, budget_freshness(raw_budget, as_of))


def mart_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per check of the given tables of :data:`MART_UNIQUE`, passing ones included.

    Columns must not be NULL and amounts not negative (all counted in one pass
    per table), and unique columns must not repeat a non-NULL value.
    ``failures`` counts rows, or for unique columns the repeated values.
    """
    counts = []
    for table, df in tables.items():
        found = []
        for field in df.schema:
            column = F.col(field.name)
            if (table, field.name) not in MART_NULL_ALLOWED:
                found.append(("not_null", field.name, F.count_if(column.isNull())))
            if isinstance(field.dataType, NumericType) and table != SIGN_UNCHECKED_TABLE and field.name not in SIGN_UNCHECKED:
                found.append(("no_negatives", field.name, F.count_if(column < 0)))
        rows = [F.struct(F.lit(kind).alias("check_type"), F.lit(name).alias("column_name"), n.alias("failures")) for kind, name, n in found]
        counts.append(df.agg(F.array(*rows).alias("checks")).select(F.lit(table).alias("table_name"), F.inline("checks")))
        for name in MART_UNIQUE[table]:
            repeated = df.where(F.col(name).isNotNull()).groupBy(name).agg(F.count(F.lit(1)).alias("n_rows"))
            counts.append(
                repeated.agg(F.count_if(F.col("n_rows") > 1).alias("failures")).select(
                    F.lit(table).alias("table_name"), F.lit("unique").alias("check_type"), F.lit(name).alias("column_name"), "failures"
                )
            )
    return reduce(DataFrame.unionByName, counts).select(
        F.concat_ws("__", "check_type", "table_name", "column_name").alias("check_name"),
        "check_type",
        "table_name",
        "column_name",
        "failures",
        F.when(F.col("failures") == 0, "pass").otherwise("fail").alias("status"),
    )


class ChecksFailed(RuntimeError):
    """Raised by a check run asked to fail when a check does not pass."""


def assert_passing(report: DataFrame) -> None:
    """Fail the run if any check failed (warnings do not fail it)."""
    failed = report.where("status = 'fail'").select("check_name").collect()  # at most one row per declared check
    if failed:
        raise ChecksFailed("failed checks: " + ", ".join(r["check_name"] for r in failed))

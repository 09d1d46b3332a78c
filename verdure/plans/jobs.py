"""Jobs: each takes a session and a folder of raw tables and returns the
result of one model or report as a DataFrame.

These are the entry points a scheduler (or a notebook) calls. The folder holds
one Parquet table per raw table (``addresses.parquet``, ``web_events.parquet``
and so on); every job reads whole tables, so its work grows with them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdure.functions import utc_wall_clock
from verdure.operators.history import merge_snapshots
from verdure.plans import (
    analytics, checks, core, derive, erasure, households, learning, marts, orders, recommend, refresh, replay, staging, weather,
)
from verdure.plans import warehouse as wh
from verdure.plans.inputs import Staged
from verdure.session import new_run_folder
from verdure.sources import csv, store
from verdure.sources.schemas import raw_schema
from verdure.sources.tables import publish_view, read_table, split_rows, write_table


def _stored(spark: SparkSession, df: DataFrame, label: str) -> DataFrame:
    """Store ``df`` in a fresh folder under the shared root and read it back."""
    location = write_table(df, f"{new_run_folder(spark, label)}/{label}")
    return read_table(spark, location)


# Staging ---------------------------------------------------------------------

def stage_addresses(spark: SparkSession, folder: str) -> DataFrame:
    """Current delivery addresses."""
    return Staged(spark, folder).addresses


def stage_users(spark: SparkSession, folder: str) -> DataFrame:
    """Current customer accounts with UTC times."""
    return Staged(spark, folder).users


def stage_events(spark: SparkSession, folder: str) -> DataFrame:
    """The clean click stream, one row per event."""
    return Staged(spark, folder).events


def stage_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Current orders with hashed keys, cents-exact money and UTC times."""
    return Staged(spark, folder).orders


def stage_order_items(spark: SparkSession, folder: str) -> DataFrame:
    """Current order lines."""
    return Staged(spark, folder).items


def stage_products(spark: SparkSession, folder: str) -> DataFrame:
    """The product catalogue with decimal prices."""
    return Staged(spark, folder).products


def stage_promos(spark: SparkSession, folder: str) -> DataFrame:
    """Promotions keyed by hashed name plus the 'No Promo' row stamped now."""
    return Staged(spark, folder).promos


def stage_budget(spark: SparkSession, folder: str) -> DataFrame:
    """Current budget sheet rows."""
    return Staged(spark, folder).budget


def order_status_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Order statuses seen in the raw orders."""
    return Staged(spark, folder).status_lookup


def shipping_service_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Shipping services seen in the raw orders."""
    return Staged(spark, folder).service_lookup


# Core ------------------------------------------------------------------------

def shipping_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """The shipping dimension, stored as a table and read back."""
    return _stored(spark, Staged(spark, folder).shipping, "shipping_dimension")


def purchase_fact(spark: SparkSession, folder: str) -> DataFrame:
    """The purchase fact, stored as a table and read back."""
    return _stored(spark, Staged(spark, folder).fact, "purchase_fact")


def order_product_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines with product demand and budget."""
    return Staged(spark, folder).demand


def user_event_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per-user event counts by type."""
    return Staged(spark, folder).event_counts


def user_order_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per-customer order totals."""
    return Staged(spark, folder).order_totals


def event_type_values(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct event types in the landed click stream."""
    return core.event_type_values(Staged(spark, folder).raw("web_events"))


# Marts -----------------------------------------------------------------------

def budget_vs_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Budget against sales per product and month."""
    s = Staged(spark, folder)
    return marts.budget_vs_sales(s.fact, s.demand)


def user_purchases(spark: SparkSession, folder: str) -> DataFrame:
    """Customer totals with products bought."""
    s = Staged(spark, folder)
    return marts.user_purchases(s.order_totals, s.fact)


def user_web_analytics(spark: SparkSession, folder: str) -> DataFrame:
    """Per-customer web analytics."""
    s = Staged(spark, folder)
    return marts.user_web_analytics(s.events, s.event_counts, s.order_totals)


def product_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Per-product visits, purchases and revenue."""
    s = Staged(spark, folder)
    return marts.product_sales(s.events, s.fact, s.demand)


def session_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per-session summary for known users."""
    s = Staged(spark, folder)
    return marts.session_summary(s.events, s.users)


# Reports ---------------------------------------------------------------------

def session_action_sequence(spark: SparkSession, folder: str) -> DataFrame:
    """Cart and checkout actions numbered within their session."""
    return analytics.session_action_sequence(Staged(spark, folder).events)


def session_user_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Page views and cart adds per session and user."""
    return analytics.session_user_activity(Staged(spark, folder).events)


def user_spend_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Customers ranked by spend."""
    return analytics.user_spend_ranking(Staged(spark, folder).order_totals)


def conversion_funnel_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Daily session funnel."""
    return analytics.conversion_funnel_daily(Staged(spark, folder).events)


def abandoned_carts(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions with cart adds and no checkout."""
    return analytics.abandoned_carts(Staged(spark, folder).events)


def cohort_retention_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly customer cohorts and their repeat activity."""
    return analytics.cohort_retention_monthly(Staged(spark, folder).orders)


def delivery_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Delivery times and lateness per service and month."""
    s = Staged(spark, folder)
    return analytics.delivery_performance(s.orders, s.service_lookup)


def promo_effectiveness(spark: SparkSession, folder: str) -> DataFrame:
    """Orders, revenue and discounts per promotion."""
    s = Staged(spark, folder)
    return analytics.promo_effectiveness(s.orders, s.promos)


def sales_by_state_month(spark: SparkSession, folder: str) -> DataFrame:
    """Orders, units and revenue per state and month."""
    s = Staged(spark, folder)
    return analytics.sales_by_state_month(s.orders, s.items, s.addresses)


def order_status_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """When each order first reached each status."""
    return analytics.order_status_timeline(Staged(spark, folder).raw("shop_orders"))


def late_events_report(spark: SparkSession, folder: str) -> DataFrame:
    """Late-landing click events per load day."""
    return analytics.late_events_report(Staged(spark, folder).events)


def returns_by_product(spark: SparkSession, folder: str) -> DataFrame:
    """Returned share of delivered units per product."""
    s = Staged(spark, folder)
    return analytics.returns_by_product(s.orders, s.status_lookup, s.items)


def budget_revision_report(spark: SparkSession, folder: str) -> DataFrame:
    """Revisions of each budget sheet row."""
    return analytics.budget_revision_report(Staged(spark, folder).raw("budget"))


def budget_grain_check(spark: SparkSession, folder: str) -> DataFrame:
    """Product-months planned on several sheet rows."""
    return analytics.budget_grain_check(Staged(spark, folder).budget)


def order_cost_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Orders whose goods cost differs from their priced lines."""
    s = Staged(spark, folder)
    return analytics.order_cost_reconciliation(s.orders, s.items, s.products)


def duplicate_contacts(spark: SparkSession, folder: str) -> DataFrame:
    """E-mail addresses shared by several accounts."""
    return analytics.duplicate_contacts(Staged(spark, folder).users)


def product_daily_views(spark: SparkSession, folder: str) -> DataFrame:
    """Views, viewing sessions and cart adds per product and day."""
    return analytics.product_daily_views(Staged(spark, folder).events)


def shipping_cost_by_service_state(spark: SparkSession, folder: str) -> DataFrame:
    """Shipping cost per unit by service and state."""
    s = Staged(spark, folder)
    return analytics.shipping_cost_by_service_state(s.shipping, s.service_lookup)


def approx_daily_active_users(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct users per day."""
    return analytics.approx_daily_active_users(Staged(spark, folder).events)


def approx_distinct_sessions_per_product(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct viewing sessions per product."""
    return analytics.approx_distinct_sessions_per_product(Staged(spark, folder).events)


def approx_order_total_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate order-total percentiles per month."""
    return analytics.approx_order_total_quantiles(Staged(spark, folder).orders)


def approx_top_viewed_products(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty most viewed products."""
    return analytics.top_viewed_products(Staged(spark, folder).events, 20)


# Weather and derived tables --------------------------------------------------

def weather_month_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar-month request windows per city."""
    return weather.month_windows(Staged(spark, folder).raw("weather_responses"))


def flatten_weather(spark: SparkSession, folder: str) -> DataFrame:
    """City-days of valid weather responses; invalid payloads are stored in a quarantine table."""
    responses = Staged(spark, folder).raw("weather_responses")
    run = new_run_folder(spark, "flatten_weather")
    write_table(weather.quarantined_responses(responses), f"{run}/quarantine")
    return weather.flatten_weather(responses)


def weather_daily_table(spark: SparkSession, folder: str, location: str | None = None) -> DataFrame:
    """Append new city-days to the stored weather table at ``location`` and return the table."""
    responses = Staged(spark, folder).raw("weather_responses")
    where = location or f"{new_run_folder(spark, 'weather_daily')}"
    return refresh_weather_table(spark, responses, where)


def refresh_weather_table(spark: SparkSession, responses: DataFrame, location: str) -> DataFrame:
    """Quarantine invalid payloads, then append city-days not yet stored; a rerun adds nothing."""
    write_table(weather.quarantined_responses(responses), f"{location}/quarantine")
    table = f"{location}/weather_daily"
    current = weather.weather_daily(responses)
    if store.exists(spark, table):
        current = weather.new_city_days(current, spark.read.parquet(table))
    current.write.mode("append").parquet(table)
    return spark.read.parquet(table)


def sales_with_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Daily state sales next to the day's weather."""
    s = Staged(spark, folder)
    daily = weather.weather_daily(s.raw("weather_responses"))
    return weather.sales_with_weather(s.orders, s.addresses, daily)


def order_items_from_events(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines counted from cart events of sessions with a checkout."""
    return derive.order_items_from_events(Staged(spark, folder).events)


# Data checks -----------------------------------------------------------------

def _check(spark: SparkSession, folder: str, check_type: str) -> DataFrame:
    return checks.run_check(checks.checked_tables(Staged(spark, folder)), check_type)


def not_null_check(spark: SparkSession, folder: str) -> DataFrame:
    """Required columns that are NULL."""
    return _check(spark, folder, "not_null")


def unique_check(spark: SparkSession, folder: str) -> DataFrame:
    """Values repeated in columns meant to be unique."""
    return _check(spark, folder, "unique")


def accepted_values_check(spark: SparkSession, folder: str) -> DataFrame:
    """Values outside their accepted lists."""
    return _check(spark, folder, "accepted_values")


def relationships_check(spark: SparkSession, folder: str) -> DataFrame:
    """Foreign keys without a parent row."""
    return _check(spark, folder, "relationships")


def no_negatives_check(spark: SparkSession, folder: str) -> DataFrame:
    """Negative counts and money."""
    return _check(spark, folder, "no_negatives")


def utc_times_check(spark: SparkSession, folder: str) -> DataFrame:
    """Timestamps that are not UTC."""
    return _check(spark, folder, "utc_times")


def budget_freshness(spark: SparkSession, folder: str) -> DataFrame:
    """Age grade of the newest budget load, as of now."""
    return checks.budget_freshness(Staged(spark, folder).raw("budget"))


def check_report(spark: SparkSession, folder: str, fail_on_error: bool = False) -> DataFrame:
    """Run all declared checks, store the report, and return it (optionally failing the run)."""
    s = Staged(spark, folder)
    report = checks.full_report(spark, checks.checked_tables(s), s.raw("budget"))
    stored = _stored(spark, report, "check_report")
    if fail_on_error:
        checks.assert_passing(stored)
    return stored


# History ---------------------------------------------------------------------

def _history(spark: SparkSession, folder: str, raw: str, key: str, check: str, location: str | None) -> DataFrame:
    table = store.VersionedTable(spark, location or f"{new_run_folder(spark, raw + '_history')}/history", [key])
    return refresh.snapshot_run(table, Staged(spark, folder).raw(raw), key, check)


def users_history(spark: SparkSession, folder: str, location: str | None = None) -> DataFrame:
    """Type-2 history of users by business update time, merged into the stored history at ``location``."""
    return _history(spark, folder, "users", "user_id", "updated_at", location)


def addresses_history(spark: SparkSession, folder: str, location: str | None = None) -> DataFrame:
    """Type-2 history of addresses by load time."""
    return _history(spark, folder, "addresses", "address_id", "_fivetran_synced", location)


def budget_history(spark: SparkSession, folder: str, location: str | None = None) -> DataFrame:
    """Type-2 history of budget sheet rows by load time."""
    return _history(spark, folder, "budget", "_row", "_fivetran_synced", location)


# Whole warehouse -------------------------------------------------------------

def warehouse_build(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Full rebuild of every staged table, lookup, calendar, dimension, fact and mart; returns the manifest."""
    return wh.build(spark, folder, root or new_run_folder(spark, "warehouse"))


def mart_check_report(spark: SparkSession, folder: str, root: str | None = None, fail_on_error: bool = False) -> DataFrame:
    """Build the warehouse, check its dimension, fact and marts, and store the report (optionally failing the run).

    The intermediate models can be queried afterwards as views under their names.
    """
    root = root or new_run_folder(spark, "mart_checks")
    wh.build(spark, folder, root, run_checks=False)
    stored = wh.Warehouse(spark, root)
    tables = {name: stored.read(name) for name in checks.MART_UNIQUE}
    for name in ("order_product_demand", "user_event_counts", "user_order_totals"):
        publish_view(tables[name], name)
    report = stored.put("mart_check_report", checks.mart_report(tables))
    if fail_on_error:
        checks.assert_passing(report)
    return report


# CSV -------------------------------------------------------------------------

def export_csv(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Export every landed order row to headered CSV and return the rows read back with the raw schema."""
    out = path or f"{new_run_folder(spark, 'export_csv')}/shop_orders"
    csv.export_csv(Staged(spark, folder).raw("shop_orders"), out)
    return csv.read_csv(spark, out, raw_schema("shop_orders"), csv.TIMESTAMP_FORMAT)


# Learning --------------------------------------------------------------------

def delivery_days_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted against actual delivery days for orders placed from mid-2023."""
    s = Staged(spark, folder)
    return learning.delivery_days_model(learning.delivery_features(s.orders, s.items, s.addresses, s.service_lookup))


def session_conversion_model(spark: SparkSession, folder: str) -> DataFrame:
    """Checkout probability of sessions starting from mid-2023."""
    return learning.session_conversion_model(learning.session_features(Staged(spark, folder).events))


def monthly_units_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly unit forecasts for 2023 per product sold in 2022, with the actual units."""
    s = Staged(spark, folder)
    return learning.monthly_units_forecast(learning.monthly_units(s.items, s.orders))


def history_replay(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Rebuild the warehouse and its histories from the change logs; table sizes after each day on which rows landed."""
    return replay.replay_history(spark, folder, root or f"{new_run_folder(spark, 'replay')}/warehouse")


def inventory_cover(spark: SparkSession, folder: str) -> DataFrame:
    """Months of stock on hand at the last three months' demand, per product."""
    s = Staged(spark, folder)
    return analytics.inventory_cover(s.products, s.orders, s.items)


def customer_lifetime(spark: SparkSession, folder: str) -> DataFrame:
    """First and last order, revenue and ordering cadence per customer."""
    return analytics.customer_lifetime(Staged(spark, folder).orders)


# Customers and their orders --------------------------------------------------

def customer_households(spark: SparkSession, folder: str) -> DataFrame:
    """Customer accounts grouped by shared addresses, e-mails and phones."""
    return households.customer_households(Staged(spark, folder).users)


def orders_as_placed(spark: SparkSession, folder: str) -> DataFrame:
    """Orders with contact details and address as they stood when placed."""
    s = Staged(spark, folder)
    histories = [merge_snapshots(None, s.raw(raw), key, check) for raw, key, check in wh.HISTORIES.values() if raw in ("users", "addresses")]
    return orders.orders_as_placed(s.orders, *histories)


def views_before_purchase(spark: SparkSession, folder: str) -> DataFrame:
    """Views of a product by its buyer before each order of it."""
    s = Staged(spark, folder)
    return orders.views_before_purchase(s.orders, s.items, s.events)


def product_pairs_bounded(spark: SparkSession, folder: str) -> DataFrame:
    """Products bought in the same order, next to how often each is bought."""
    return orders.product_pairs(Staged(spark, folder).items)


def product_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Products bought in the same order."""
    return product_pairs_bounded(spark, folder).select("product_a", "product_b", "orders_together")


def lost_orders_report(spark: SparkSession, folder: str) -> DataFrame:
    """Orders that drop out of the dimension, the fact, the demand table or the customer totals."""
    s = Staged(spark, folder)
    return orders.lost_orders(s.orders, s.shipping, s.fact, s.demand, s.promos, s.users)


def weather_requests_due(spark: SparkSession, folder: str) -> DataFrame:
    """Weather requests still to be made, per city and month."""
    s = Staged(spark, folder)
    return weather.requests_due(s.raw("weather_responses"), s.orders)


def calendar_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """The calendar up to the day of the newest landed order row, stored as a table and read back."""
    end = staging.calendar_end(Staged(spark, folder).raw("shop_orders"))
    return _stored(spark, staging.calendar(spark, end=end), "calendar_dimension")


def repeat_purchase_model(spark: SparkSession, folder: str) -> DataFrame:
    """Probability of another order in the second half of 2023 per customer, with what happened."""
    return learning.repeat_purchase_model(Staged(spark, folder).orders)


def event_archive_by_day(spark: SparkSession, folder: str, location: str | None = None) -> DataFrame:
    """Merge the click stream into an archive split by event day, one load month after another; a row per archived day."""
    events = Staged(spark, folder).raw("web_events")
    run = new_run_folder(spark, "event_archive")
    archive = store.VersionedTable(spark, location or f"{run}/events", split_by="event_day")
    month = F.trunc(utc_wall_clock("_fivetran_synced"), "month")
    for _, load in split_rows(events, month, f"{run}/loads"):
        refresh.archive_events(archive, staging.stage_events(load))
    if archive.version() is None:  # no events yet
        refresh.archive_events(archive, staging.stage_events(events))
    return analytics.archived_days(archive.current())


def month_close_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Orders, revenue and returns of each month at its close and now."""
    return analytics.month_close_changes(Staged(spark, folder).raw("shop_orders"))


def order_backlog_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Orders in each status at the end of every day."""
    return analytics.order_backlog_daily(Staged(spark, folder).raw("shop_orders"))


def monthly_business_report(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly orders, revenue, units against budget, buyers and sessions."""
    s = Staged(spark, folder)
    return analytics.monthly_business_report(s.orders, s.items, s.events, s.budget)


def product_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Ten products to recommend to each customer in the middle of 2023, and whether they bought them afterwards."""
    s = Staged(spark, folder)
    return recommend.product_recommendations(_stored(spark, recommend.purchases(s.orders, s.items), "purchases"))


def erase_deleted_customers(spark: SparkSession, folder: str, location: str | None = None) -> DataFrame:
    """Write change logs and histories without the personal data of deleted customers; returns the register of what was erased.

    ``location`` must be a new folder. It gets ``users.parquet`` and ``addresses.parquet``, the ``users_history`` and ``addresses_history`` made
    from them, and ``erasure_register``. The given tables and older histories still hold the data: drop them once these are in use.
    """
    s, root = Staged(spark, folder), location or new_run_folder(spark, "erasure")
    found = erasure.erasure_register(s.raw("users"), s.raw("addresses"), s.raw("shop_orders"))
    register = read_table(spark, write_table(found, f"{root}/erasure_register", mode="errorifexists"))
    for name, check in (("users", "updated_at"), ("addresses", "_fivetran_synced")):
        cleaned = erasure.without_personal_data(s.raw(name), register, name)
        write_table(cleaned, f"{root}/{name}.parquet", mode="errorifexists")
        _history(spark, root, name, erasure.KEYS[name], check, f"{root}/{name}_history")
    return register

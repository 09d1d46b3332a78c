"""Staging (silver) models: the current, cleaned state of each raw table.

Every landed change log is reduced to its latest version per key, zoned times
become UTC wall-clock times with the suffix ``_utc`` and the load time becomes
``date_load_utc``. Values are otherwise copied unchanged: no trimming, case
folding or NULL filling, so later checks can still see the raw defects.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from verdure.functions import cents, surrogate_key, utc_wall_clock, wall_clock_to_utc
from verdure.operators.dedup import latest_per_key

EVENT_SOURCE_ZONE = "America/Los_Angeles"
SHOP_ZONE = "Europe/Madrid"
NO_PROMO = "No Promo"
NOT_SHIPPED = "Not Shipped"


def _load_time() -> Column:
    return utc_wall_clock("_fivetran_synced").alias("date_load_utc")


def stage_addresses(addresses: DataFrame) -> DataFrame:
    """Current delivery addresses: ``address_id, zipcode, country, address, state, date_load_utc``."""
    cur = latest_per_key(addresses, ["address_id"])
    return cur.select("address_id", "zipcode", "country", "address", "state", _load_time())


def stage_users(users: DataFrame) -> DataFrame:
    """Current customer accounts with UTC times; emails keep their case and blanks."""
    cur = latest_per_key(users, ["user_id"])
    return cur.select(
        "user_id",
        utc_wall_clock("updated_at").alias("updated_at_utc"),
        "address_id",
        "last_name",
        utc_wall_clock("created_at").alias("created_at_utc"),
        "phone_number",
        "total_orders",
        "first_name",
        "email",
        _load_time(),
    )


def stage_events_rows(events: DataFrame, source_zone: str = EVENT_SOURCE_ZONE) -> DataFrame:
    """The staging projection of click events, without removing copies.

    ``created_at`` is a wall-clock time in ``source_zone``; it becomes the same
    instant as a UTC wall-clock time. Empty product and order ids become NULL.
    """
    return events.select(
        "event_id",
        "page_url",
        "event_type",
        "user_id",
        F.nullif(F.col("product_id"), F.lit("")).alias("product_id"),
        "session_id",
        wall_clock_to_utc("created_at", source_zone).alias("created_at_utc"),
        F.nullif(F.col("order_id"), F.lit("")).alias("order_id"),
        _load_time(),
    )


def stage_events(events: DataFrame, source_zone: str = EVENT_SOURCE_ZONE) -> DataFrame:
    """The clean click stream, one row per ``event_id``.

    Rows that share an ``event_id`` are copies; the latest landed one is kept.
    """
    cur = latest_per_key(events, ["event_id"])
    return stage_events_rows(cur, source_zone)


def stage_orders(orders: DataFrame) -> DataFrame:
    """Current orders with hashed lookup keys, cents-exact money and UTC times.

    A NULL promo becomes the key of 'No Promo'; an empty promo is hashed as the
    empty text and so matches no promotion (it is reported by the checks).
    """
    cur = latest_per_key(orders, ["order_id"])
    return cur.select(
        "order_id",
        surrogate_key("shipping_service").alias("shipping_service_id"),
        cents("shipping_cost").alias("shipping_cost_usd"),
        "address_id",
        utc_wall_clock("created_at").alias("created_at_utc"),
        F.when(F.col("promo_id").isNull(), surrogate_key(F.lit(NO_PROMO)))
        .otherwise(surrogate_key("promo_id"))
        .alias("promo_id"),
        utc_wall_clock("estimated_delivery_at").alias("estimated_delivery_at_utc"),
        cents("order_cost").alias("item_order_cost_usd"),
        "user_id",
        cents("order_total").alias("total_order_cost_usd"),
        utc_wall_clock("delivered_at").alias("delivered_at_utc"),
        surrogate_key("tracking_id").alias("tracking_id"),
        surrogate_key("status").alias("status_order_id"),
        _load_time(),
    )


def stage_order_items(items: DataFrame) -> DataFrame:
    """Current order lines, one per ``(order_id, product_id)``; zero and NULL quantities kept."""
    cur = latest_per_key(items, ["order_id", "product_id"])
    return cur.select("order_id", "product_id", "quantity", _load_time())


def stage_products(products: DataFrame) -> DataFrame:
    """The product catalogue with decimal prices (one landed row per product)."""
    return products.select(
        "product_id", cents("price").alias("price_usd"), "name", "inventory", _load_time()
    )


def stage_promos(promos: DataFrame, as_of: dt.datetime | str | None = None) -> DataFrame:
    """Promotions keyed by hashed name, plus one active 'No Promo' row with no discount.

    ``as_of`` is the run time stamped on the added row (default: now, in UTC).
    """
    staged = promos.select(
        surrogate_key("promo_id").alias("promo_id"),
        F.col("promo_id").alias("promo_name"),
        cents("discount").alias("discount_usd"),
        "status",
        _load_time(),
    )
    if as_of is None:
        stamp = F.current_timestamp().cast("timestamp_ntz")
    else:
        stamp = F.lit(as_of).cast("timestamp_ntz")
    default = staged.sparkSession.range(1).select(
        surrogate_key(F.lit(NO_PROMO)).alias("promo_id"),
        F.lit(NO_PROMO).alias("promo_name"),
        F.lit(0).cast("decimal(18,2)").alias("discount_usd"),
        F.lit("active").alias("status"),
        stamp.alias("date_load_utc"),
    )
    return staged.unionByName(default)


def order_status_lookup(orders: DataFrame) -> DataFrame:
    """Distinct order statuses over every landed version, keyed by hash."""
    return orders.select("status").distinct().select(
        surrogate_key("status").alias("status_order_id"), F.col("status").alias("status_order_descr")
    )


def shipping_service_lookup(orders: DataFrame) -> DataFrame:
    """Distinct shipping services over every landed version.

    The empty service (an order not yet shipped) is named 'Not Shipped' but
    keyed on the empty text; 'UPS' and 'ups' are two rows.
    """
    return orders.select("shipping_service").distinct().select(
        surrogate_key("shipping_service").alias("shipping_service_id"),
        F.when(F.col("shipping_service") == "", F.lit(NOT_SHIPPED))
        .otherwise(F.col("shipping_service"))
        .alias("shipping_service_name"),
    )


def stage_budget(budget: DataFrame) -> DataFrame:
    """Current budget sheet rows keyed by the hash of the sheet row number.

    The load time is already UTC; months are kept as landed, even a first day.
    """
    cur = latest_per_key(budget, ["_row"])
    return cur.select(
        surrogate_key("_row").alias("product_budget_id"),
        "product_id",
        "quantity",
        "month",
        _load_time(),
    )


def date_spine(spark: SparkSession, start: dt.date | str = "2000-01-01", end: dt.date | str | None = None) -> DataFrame:
    """One row per day from ``start`` up to, not including, ``end`` (default: tomorrow)."""
    start_c = F.lit(start).cast("date")
    end_c = F.date_add(F.current_date(), 1) if end is None else F.lit(end).cast("date")
    bounds = spark.range(1).select(start_c.alias("s"), end_c.alias("e"))
    days = F.when(F.col("e") > F.col("s"), F.sequence("s", F.date_sub("e", 1), F.expr("interval 1 day")))
    return bounds.select(F.explode(days).alias("date_day"))


def calendar(spark: SparkSession, start: dt.date | str = "2000-01-01", end: dt.date | str | None = None) -> DataFrame:
    """Calendar dimension, newest day first.

    ``id_date`` is yyyymmdd, ``id_year_month`` yyyymm, ``month_name`` the three-letter
    English month, ``week`` the ISO week, and ``year_week_day`` the unpadded
    text of calendar year, ISO week and weekday (Sunday = 1). That last code
    mixes the calendar year with the ISO week, so 2018-01-01 and 2018-12-31
    share it: use it as a label, never as a key.
    """
    d = F.col("date_day")
    return (
        date_spine(spark, start, end)
        .select(
            d,
            (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).alias("id_date"),
            F.year(d).alias("year"),
            F.month(d).alias("month"),
            F.date_format(d, "MMM").alias("month_name"),
            (F.year(d) * 100 + F.month(d)).alias("id_year_month"),
            F.date_sub(d, 1).alias("previous_day"),
            F.concat(F.year(d).cast("string"), F.weekofyear(d).cast("string"), F.dayofweek(d).cast("string")).alias("year_week_day"),
            F.weekofyear(d).alias("week"),
        )
        .orderBy(F.desc("date_day"))
    )


def calendar_end(orders: DataFrame, zone: str = SHOP_ZONE) -> dt.date:
    """The day after the one on which the newest order row was landed, as the shop's office dates it.

    Without orders it is the calendar's first day, which leaves no days.
    """
    newest = F.convert_timezone(F.lit("UTC"), F.lit(zone), F.max(utc_wall_clock("_fivetran_synced")))
    day = orders.agg(F.date_add(F.to_date(newest), 1)).first()[0]
    return day or dt.date(2000, 1, 1)

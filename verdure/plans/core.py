"""Core models: the shipping dimension, the purchase fact and the intermediate
per-product and per-user tables the marts are built from.

All inputs are staged tables (see :mod:`verdure.plans.staging`). Joins are
plain equi-joins; adaptive execution turns a join against a small runtime
result into a broadcast and splits skewed partitions (a best-selling product, a
very busy session), so no side is broadcast on a guess.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verdure.functions import days_crossed, rounded_ratio, surrogate_key

EVENT_TYPES = ("page_view", "add_to_cart", "checkout", "package_shipped")
CART_TYPES = ("add_to_cart", "checkout")


def order_units(items: DataFrame) -> DataFrame:
    """Units per order: ``order_id, total_products_per_order`` (NULL quantities ignored)."""
    return items.groupBy("order_id").agg(F.sum("quantity").alias("total_products_per_order"))


def shipping_dimension(orders: DataFrame, items: DataFrame, addresses: DataFrame, tracked_only: bool = False) -> DataFrame:
    """One row per order that has lines and a known address.

    ``shipping_cost_per_item_usd`` is the shipping cost over the order's units,
    rounded half up to cents, NULL when there are no units. Lines are reduced
    to one row per order before the join, so the join never fans out.
    ``tracked_only`` drops orders that have no tracking id yet.
    """
    o = orders
    if tracked_only:
        o = o.where(F.col("tracking_id") != surrogate_key(F.lit(None).cast("string")))
    units = order_units(items)
    addr = addresses.select(
        "address_id",
        F.col("country").alias("shipped_country"),
        F.col("state").alias("shipped_state"),
        F.col("zipcode").alias("shipped_zipcode"),
        F.col("address").alias("shipped_address"),
    )
    joined = o.join(units, "order_id").join(addr, "address_id")
    return joined.select(
        surrogate_key("order_id", "tracking_id").alias("shipping_id"),
        "order_id",
        "tracking_id",
        F.col("total_products_per_order").cast("bigint").alias("total_products_per_order"),
        "shipping_service_id",
        F.col("shipping_cost_usd").alias("total_shipping_cost_usd"),
        F.when(
            F.col("total_products_per_order") != 0,
            rounded_ratio(F.col("shipping_cost_usd"), F.col("total_products_per_order")),
        ).alias("shipping_cost_per_item_usd"),
        "status_order_id",
        "estimated_delivery_at_utc",
        "delivered_at_utc",
        "shipped_country",
        "shipped_state",
        "shipped_zipcode",
        "shipped_address",
        F.col("date_load_utc").alias("order_data_load_utc"),
    )


def cart_events(events: DataFrame) -> DataFrame:
    """Cart and checkout events that carry a product and no order id."""
    return events.where(
        F.col("event_type").isin(*CART_TYPES) & F.col("product_id").isNotNull() & F.col("order_id").isNull()
    ).select("event_id", "session_id", "user_id", "product_id")


def cart_candidates(raw_events: DataFrame) -> DataFrame:
    """Raw click rows that can be cart events of the fact (filtered before staging).

    Rows sharing an event id are copies, so filtering before removing copies
    gives the same events as filtering after, while only these rows are
    shuffled; the filter is pushed into the Parquet scan.
    """
    no_order = F.col("order_id").isNull() | (F.col("order_id") == "")
    return raw_events.where(F.col("event_type").isin(*CART_TYPES) & (F.col("product_id") != "") & no_order)


def session_orders(events: DataFrame) -> DataFrame:
    """Distinct ``(session_id, order_id)`` over events that carry an order id."""
    return events.where(F.col("order_id").isNotNull()).select("session_id", "order_id").distinct()


def purchase_fact(
    events: DataFrame, orders: DataFrame, products: DataFrame, shipping: DataFrame, sessions: DataFrame | None = None
) -> DataFrame:
    """Each cart event paired with every order checked out in its session.

    A session with two orders credits each cart event to both; there is no
    quantity and the price is the product's current price. The session
    self-join is written against the distinct orders of each session, so its
    size is cart events x orders per session, never events x events.
    ``sessions`` (distinct ``session_id, order_id``) defaults to
    :func:`session_orders` of ``events``; passing it lets ``events`` hold only
    the cart candidates.
    """
    so = session_orders(events) if sessions is None else sessions
    pairs = cart_events(events).join(so, "session_id")
    o = orders.select(
        "order_id",
        "created_at_utc",
        "address_id",
        "promo_id",
        "shipping_service_id",
        "status_order_id",
        "estimated_delivery_at_utc",
        "delivered_at_utc",
    )
    p = products.select("product_id", "price_usd")
    s = shipping.select("order_id", F.col("shipping_cost_per_item_usd").alias("shipping_cost_usd"))
    fact = pairs.join(o, "order_id").join(p, "product_id").join(s, "order_id")
    return fact.select(
        "event_id",
        "product_id",
        "order_id",
        "created_at_utc",
        "user_id",
        "address_id",
        "promo_id",
        "price_usd",
        "shipping_cost_usd",
        "shipping_service_id",
        "status_order_id",
        "estimated_delivery_at_utc",
        "delivered_at_utc",
        days_crossed("created_at_utc", "delivered_at_utc").alias("days_to_deliver"),
    )


def order_product_demand(
    items: DataFrame,
    orders: DataFrame,
    products: DataFrame,
    budget: DataFrame,
    calendar_start: dt.date | str = "2000-01-01",
    calendar_end: dt.date | str | None = None,
    by_year: bool = False,
) -> DataFrame:
    """Order lines with all-time and monthly product demand and the month's budget.

    All-time figures cover every staged line; monthly figures cover lines of
    orders created inside the calendar ``[calendar_start, calendar_end)`` (by
    month), grouped by month number alone so that years pool, as the model is
    defined, or by year and month when ``by_year``. Lines join the product
    and each budget row of the order's month: lines without a budget drop out
    and two budget rows give two rows. The demand figures are computed as
    grouped aggregates and joined back, which is what a window would do but
    with map-side pre-aggregation (a hot product does not land in one task).
    """
    start = F.trunc(F.lit(calendar_start).cast("date"), "month")
    end = F.date_add(F.current_date(), 1) if calendar_end is None else F.lit(calendar_end).cast("date")
    last_month = F.trunc(F.date_sub(end, 1), "month")
    in_cal = orders.select(
        "order_id",
        F.month("created_at_utc").alias("order_month"),
        F.year("created_at_utc").alias("order_year"),
        F.trunc(F.to_date("created_at_utc"), "month").alias("_m"),
    ).where((F.col("_m") >= start) & (F.col("_m") <= last_month)).drop("_m")
    lines = items.select("order_id", "product_id", "quantity").join(in_cal, "order_id")

    all_time = items.groupBy("product_id").agg(
        F.sum("quantity").alias("total_quantity_ordered"), F.count(F.lit(1)).alias("total_orders_with_product")
    )
    month_keys = ["product_id", "order_year", "order_month"] if by_year else ["product_id", "order_month"]
    monthly = lines.groupBy(*month_keys).agg(
        F.sum("quantity").alias("total_quantity_in_month"), F.count(F.lit(1)).alias("orders_with_product_in_month")
    )
    b = budget.select(
        "product_id",
        F.year("month").alias("order_year"),
        F.month("month").alias("order_month"),
        F.col("quantity").alias("product_budget_for_month"),
    )
    p = products.select("product_id", F.col("name").alias("product_name"))
    out = (
        lines.join(p, "product_id")
        .join(b, ["product_id", "order_year", "order_month"])
        .join(monthly, month_keys)
        .join(all_time, "product_id")
    )
    return out.select(
        "order_id",
        "product_id",
        "product_name",
        F.col("order_month").cast("int"),
        F.col("order_year").cast("int"),
        "quantity",
        F.col("total_quantity_ordered").cast("bigint"),
        F.col("total_quantity_in_month").cast("bigint"),
        F.col("orders_with_product_in_month").cast("bigint"),
        F.col("total_orders_with_product").cast("bigint"),
        "product_budget_for_month",
    )


def event_type_values(raw_events: DataFrame) -> DataFrame:
    """Distinct event types over all landed rows, with how many rows hold each."""
    return (
        raw_events.where(F.col("event_type").isNotNull())
        .groupBy("event_type")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )


def user_event_counts(events: DataFrame, event_types: Sequence[str] = EVENT_TYPES, fill_zero: bool = False) -> DataFrame:
    """Per user, ``<type>_amount`` = events of exactly that type.

    A type the user never produced gives NULL (the pivot's definition), unless
    ``fill_zero``. The type list is an argument (default: the four accepted
    types) so the column set is known when the plan is built; pass the rows of
    :func:`event_type_values` to follow the data instead. Conditional sums keep
    the pivot inside one hash aggregate.
    """
    aggs = []
    for t in event_types:
        n = F.sum(F.when(F.col("event_type") == F.lit(t), F.lit(1)))
        aggs.append((F.coalesce(n, F.lit(0)) if fill_zero else n).cast("bigint").alias(f"{t}_amount"))
    return events.groupBy("user_id").agg(*aggs)


def user_order_totals(orders: DataFrame, promos: DataFrame, users: DataFrame) -> DataFrame:
    """Per customer: orders, spend (including shipping), shipping paid and discounts.

    Orders whose promo key matches no promotion (an empty promo), or whose user
    is unknown, drop out. Orders are reduced to one row per user before the
    user join; the promotion table is tiny and fixed in size.
    """
    promo = F.broadcast(promos.select("promo_id", "discount_usd"))
    per_user = (
        orders.select("user_id", "promo_id", "total_order_cost_usd", "shipping_cost_usd")
        .join(promo, "promo_id")
        .groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("total_orders_by_user"),
            F.sum("total_order_cost_usd").alias("exp"),
            F.sum("shipping_cost_usd").alias("ship"),
            F.sum("discount_usd").alias("disc"),
        )
    )
    u = users.select("user_id", "first_name", "last_name", "phone_number", "email")
    return per_user.join(u, "user_id").select(
        "user_id",
        "first_name",
        "last_name",
        "phone_number",
        "email",
        "total_orders_by_user",
        F.col("exp").cast("decimal(18,2)").alias("user_total_expenditure_usd"),
        F.col("ship").cast("decimal(18,2)").alias("user_total_shipping_cost_usd"),
        F.col("disc").cast("decimal(18,2)").alias("user_total_discount_usd"),
    )

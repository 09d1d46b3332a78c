"""Reports built on the staged tables and core models: web behaviour, orders,
deliveries, promotions, budgets and data hygiene.

Each function takes staged DataFrames; grouping keys are the report's grain,
so Spark pre-aggregates on the map side and the shuffles carry partial results.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from verdure.functions import cents, days_crossed, epoch_micros, hours_between_floor, month_start, rounded_ratio, utc_wall_clock
from verdure.operators.dedup import latest_per_key
from verdure.operators.sequence import number_within_groups, rank_descending

DAY_MICROS = 24 * 3_600_000_000


def session_action_sequence(events: DataFrame) -> DataFrame:
    """Number each session's cart and checkout actions in time order (ties by event id)."""
    actions = events.where(F.col("event_type").isin("add_to_cart", "checkout")).select(
        "session_id", "event_id", "event_type", "product_id", "order_id", "created_at_utc"
    )
    numbered = number_within_groups(actions, ["session_id"], ["created_at_utc", "event_id"], "action_number", F.date_trunc("hour", "created_at_utc"))
    return numbered.select(
        "session_id", "event_id", "event_type", "product_id", "order_id", "created_at_utc", "action_number"
    )


def session_user_activity(events: DataFrame) -> DataFrame:
    """Page views and cart adds per session and user (0 when none)."""
    return events.groupBy("session_id", "user_id").agg(
        F.count_if(F.col("event_type") == "page_view").alias("page_views"),
        F.count_if(F.col("event_type") == "add_to_cart").alias("cart_adds"),
    )


def user_spend_ranking(totals: DataFrame) -> DataFrame:
    """Customers ranked by total spend, highest first; ties share a rank and the next skips."""
    spend = totals.select("user_id", "user_total_expenditure_usd")
    ranked = rank_descending(spend, "user_total_expenditure_usd", "spend_rank")
    return ranked.select("user_id", "user_total_expenditure_usd", "spend_rank").orderBy("spend_rank", "user_id")


def _session_flags(events: DataFrame) -> DataFrame:
    return events.groupBy("session_id").agg(
        F.to_date(F.min("created_at_utc")).alias("day"),
        F.max((F.col("event_type") == "page_view").cast("int")).alias("v"),
        F.max((F.col("event_type") == "add_to_cart").cast("int")).alias("c"),
        F.max((F.col("event_type") == "checkout").cast("int")).alias("k"),
    )


def conversion_funnel_daily(events: DataFrame) -> DataFrame:
    """Per day of a session's first event: sessions, and those that viewed, carted, checked out."""
    return _session_flags(events).groupBy("day").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.sum("v").cast("bigint").alias("with_view"),
        F.sum("c").cast("bigint").alias("with_cart"),
        F.sum("k").cast("bigint").alias("with_checkout"),
    )


def abandoned_carts(events: DataFrame) -> DataFrame:
    """Sessions with cart adds and no checkout, per session and user of the cart events."""
    flags = _session_flags(events).where((F.col("c") == 1) & (F.col("k") == 0)).select("session_id")
    carts = events.where(F.col("event_type") == "add_to_cart").join(flags, "session_id", "left_semi")
    return carts.groupBy("session_id", "user_id").agg(
        F.count(F.lit(1)).alias("cart_events"),
        F.countDistinct("product_id").alias("distinct_products"),
        F.max("created_at_utc").alias("last_cart_at_utc"),
    )


def cohort_retention_monthly(orders: DataFrame) -> DataFrame:
    """Customers by month of first order, and how many order in each later month."""
    user_months = orders.select("user_id", month_start("created_at_utc").alias("m")).distinct()
    cohorts = user_months.groupBy("user_id").agg(F.min("m").alias("cohort_month"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    active = (
        user_months.join(cohorts, "user_id")
        .withColumn("months_since", F.months_between("m", "cohort_month").cast("int"))
        .groupBy("cohort_month", "months_since")
        .agg(F.count(F.lit(1)).alias("active_users"))
    )
    return active.join(sizes, "cohort_month").select("cohort_month", "months_since", "cohort_size", "active_users")


def delivery_performance(orders: DataFrame, services: DataFrame) -> DataFrame:
    """Per shipping service name and order month: delivered orders, mean days, late share."""
    delivered = orders.where(F.col("delivered_at_utc").isNotNull()).join(services, "shipping_service_id")
    return delivered.groupBy("shipping_service_name", month_start("created_at_utc").alias("month")).agg(
        F.count(F.lit(1)).alias("delivered_orders"),
        F.avg(days_crossed("created_at_utc", "delivered_at_utc")).alias("avg_days_to_deliver"),
        F.avg((F.col("delivered_at_utc") > F.col("estimated_delivery_at_utc")).cast("double")).alias("late_share"),
    )


def promo_effectiveness(orders: DataFrame, promos: DataFrame) -> DataFrame:
    """Per promotion: orders, revenue, discount granted and average order value."""
    per_promo = orders.groupBy("promo_id").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("total_order_cost_usd").alias("revenue")
    )
    j = per_promo.join(F.broadcast(promos.select("promo_id", "promo_name", "status", "discount_usd")), "promo_id")
    return j.select(
        "promo_id",
        "promo_name",
        "status",
        "orders",
        F.col("revenue").cast("decimal(18,2)").alias("revenue_usd"),
        (F.col("discount_usd") * F.col("orders")).cast("decimal(18,2)").alias("discount_usd"),
        rounded_ratio(F.col("revenue"), F.col("orders")).alias("avg_order_value_usd"),
    )


def orders_with_state(orders: DataFrame, addresses: DataFrame) -> DataFrame:
    """Orders with the state of their staged address (NULL when unknown)."""
    return orders.join(addresses.select("address_id", "state"), "address_id", "left")


def sales_by_state_month(orders: DataFrame, items: DataFrame, addresses: DataFrame) -> DataFrame:
    """Orders, units and revenue per destination state and order month."""
    units = items.groupBy("order_id").agg(F.sum("quantity").alias("units"))
    o = orders_with_state(orders, addresses).join(units, "order_id", "left")
    return o.groupBy("state", month_start("created_at_utc").alias("month")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("units").cast("bigint").alias("units"),
        F.sum("total_order_cost_usd").cast("decimal(18,2)").alias("revenue_usd"),
    )


def order_status_timeline(raw_orders: DataFrame) -> DataFrame:
    """Per order, when each status was first landed, and the status of its latest landed row."""
    synced = F.col("_fivetran_synced")
    aggs = [F.min(F.when(F.col("status") == s, synced)).alias(f"{s}_loaded_at") for s in ("placed", "shipped", "delivered", "returned")]
    latest = F.max(F.struct(synced, F.col("status"))).alias("_latest")
    return raw_orders.groupBy("order_id").agg(*aggs, latest).select(
        "order_id", "placed_loaded_at", "shipped_loaded_at", "delivered_loaded_at", "returned_loaded_at",
        F.col("_latest.status").alias("current_status"),
    )


def late_events_report(events: DataFrame) -> DataFrame:
    """Per load day: events loaded, those more than a day late, and the largest delay in hours."""
    delay = epoch_micros("date_load_utc") - epoch_micros("created_at_utc")
    return events.groupBy(F.to_date("date_load_utc").alias("load_day")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(delay > F.lit(DAY_MICROS)).alias("late_events"),
        F.max(hours_between_floor("created_at_utc", "date_load_utc")).alias("max_delay_hours"),
    )


def returns_by_product(orders: DataFrame, statuses: DataFrame, items: DataFrame) -> DataFrame:
    """Per product: units in delivered or returned orders and the share returned."""
    done = (
        orders.select("order_id", "status_order_id")
        .join(statuses, "status_order_id")
        .where(F.col("status_order_descr").isin("delivered", "returned"))
        .select("order_id", (F.col("status_order_descr") == "returned").alias("returned"))
    )
    lines = items.select("order_id", "product_id", "quantity").join(done, "order_id")
    per = lines.groupBy("product_id").agg(
        F.sum("quantity").alias("units"),
        F.coalesce(F.sum(F.when(F.col("returned"), F.col("quantity"))), F.lit(0)).alias("returned_units"),
    )
    return per.select(
        "product_id",
        F.col("units").cast("bigint"),
        F.col("returned_units").cast("bigint"),
        F.try_divide(F.col("returned_units").cast("double"), F.col("units").cast("double")).alias("return_share"),
    )


def budget_revision_report(raw_budget: DataFrame) -> DataFrame:
    """Per budget sheet row: versions, first and current quantity, first and last load."""
    synced = F.col("_fivetran_synced")
    per = raw_budget.groupBy("_row").agg(
        F.count_distinct(F.struct(*[F.col(c) for c in raw_budget.columns])).alias("versions"),
        F.min(F.struct(synced, F.col("quantity"))).alias("_first"),
        F.max(F.struct(synced, F.col("quantity"), F.col("product_id"), F.col("month"))).alias("_last"),
    )
    return per.select(
        "_row",
        F.col("_last.product_id").alias("product_id"),
        F.col("_last.month").alias("month"),
        "versions",
        F.col("_first.quantity").alias("first_quantity"),
        F.col("_last.quantity").alias("current_quantity"),
        F.col("_first._fivetran_synced").alias("first_loaded_at"),
        F.col("_last._fivetran_synced").alias("last_loaded_at"),
    )


def budget_grain_check(budget: DataFrame) -> DataFrame:
    """Product-months planned on more than one staged budget sheet row."""
    return (
        budget.groupBy("product_id", F.year("month").alias("year"), F.month("month").alias("month"))
        .agg(F.count(F.lit(1)).alias("sheet_rows"), F.sum("quantity").alias("total_quantity"))
        .where(F.col("sheet_rows") > 1)
        .select("product_id", F.col("year").cast("int"), F.col("month").cast("int"), "sheet_rows", F.col("total_quantity").cast("bigint"))
    )


def order_cost_reconciliation(orders: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Orders whose recorded goods cost differs from their lines at current prices.

    A NULL quantity counts as 0; an unknown product or NULL price makes the
    lines' cost NULL (and the order is reported).
    """
    priced = items.select("order_id", "product_id", "quantity").join(
        products.select("product_id", "price_usd"), "product_id", "left"
    )
    line_cost = F.coalesce(F.col("quantity"), F.lit(0)).cast("decimal(20,0)") * F.col("price_usd")
    per_order = priced.groupBy("order_id").agg(
        F.sum(line_cost).alias("_sum"), F.count_if(F.col("price_usd").isNull()).alias("_unpriced")
    )
    lines_cost = F.when(F.col("_unpriced") == 0, F.col("_sum")).cast("decimal(18,2)")
    j = orders.select("order_id", "item_order_cost_usd").join(per_order, "order_id").withColumn("lines_cost_usd", lines_cost)
    return j.where(F.col("lines_cost_usd").isNull() | (F.col("lines_cost_usd") != F.col("item_order_cost_usd"))).select(
        "order_id",
        "item_order_cost_usd",
        "lines_cost_usd",
        (F.col("item_order_cost_usd") - F.col("lines_cost_usd")).cast("decimal(18,2)").alias("difference_usd"),
    )


def duplicate_contacts(users: DataFrame) -> DataFrame:
    """E-mail addresses shared by several accounts once case and surrounding blanks are ignored."""
    norm = F.lower(F.regexp_replace(F.col("email"), r"(?U)^\s+|\s+$", ""))
    return (
        users.where(F.col("email").isNotNull())
        .groupBy(norm.alias("email_normalized"))
        .agg(F.countDistinct("user_id").alias("accounts"), F.min("created_at_utc").alias("first_created_at_utc"))
        .where(F.col("accounts") > 1)
    )


def product_daily_views(events: DataFrame) -> DataFrame:
    """Per product and day: page views, viewing sessions and cart adds."""
    e = events.where(F.col("product_id").isNotNull() & F.col("event_type").isin("page_view", "add_to_cart"))
    is_view = F.col("event_type") == "page_view"
    return e.groupBy("product_id", F.to_date("created_at_utc").alias("day")).agg(
        F.count_if(is_view).alias("views"),
        F.countDistinct(F.when(is_view, F.col("session_id"))).alias("viewing_sessions"),
        F.count_if(F.col("event_type") == "add_to_cart").alias("cart_adds"),
    )


def shipping_cost_by_service_state(shipping: DataFrame, services: DataFrame) -> DataFrame:
    """Average shipping cost per unit by service name and destination state."""
    s = shipping.where(F.col("shipping_cost_per_item_usd").isNotNull()).join(services, "shipping_service_id")
    per = s.groupBy("shipping_service_name", "shipped_state").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("total_products_per_order").alias("units"),
        F.sum("total_shipping_cost_usd").alias("_ship"),
    )
    return per.select(
        "shipping_service_name",
        "shipped_state",
        "orders",
        F.col("units").cast("bigint"),
        F.col("_ship").cast("decimal(18,2)").alias("total_shipping_usd"),
        rounded_ratio(F.col("_ship"), F.col("units")).alias("cost_per_unit_usd"),
    )


# Approximate reports ---------------------------------------------------------

def approx_daily_active_users(events: DataFrame, rsd: float = 0.007) -> DataFrame:
    """Per day: exact events and a HyperLogLog++ estimate of distinct users.

    A relative standard error of 0.7% keeps a 3% error bound more than four
    standard errors away (a miss on one day in tens of thousands); the
    per-day sketches stay small enough to pre-aggregate in every task.
    """
    return events.groupBy(F.to_date("created_at_utc").alias("day")).agg(
        F.count(F.lit(1)).alias("events"), F.approx_count_distinct("user_id", rsd).alias("users_est")
    )


def approx_distinct_sessions_per_product(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per viewed product: a HyperLogLog estimate of distinct viewing sessions (1% standard error).

    There is a sketch for every product, so they are of the kind that starts as a short list of hashes and takes its
    full size only for products with thousands of sessions.
    """
    session = F.when(F.col("session_id").isNotNull(), F.xxhash64("session_id"))  # a sketch leaves out empty texts
    sketch = F.hll_sketch_agg(session, math.ceil(2 * math.log2(1.04 / rsd)))
    return (
        events.where((F.col("event_type") == "page_view") & F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.hll_sketch_estimate(sketch).alias("sessions_est"))
    )


def approx_order_total_quantiles(orders: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per order month: exact order count and approximate 50th, 90th and 99th percentile totals."""
    q = F.percentile_approx("total_order_cost_usd", [0.5, 0.9, 0.99], accuracy)
    per = orders.groupBy(month_start("created_at_utc").alias("month")).agg(
        F.count(F.lit(1)).alias("orders"), q.alias("_q")
    )
    return per.select(
        "month",
        "orders",
        *[F.col("_q")[i].cast("decimal(18,2)").alias(n) for i, n in enumerate(("p50", "p90", "p99"))],
    )


def top_viewed_products(events: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most viewed products with their view counts (ties by product id).

    Counts are exact: a grouped count with map-side combining is as cheap as a
    sketch here, since its size is bounded by the catalogue, and the final
    top-k is a distributed ``takeOrdered``.
    """
    views = (
        events.where((F.col("event_type") == "page_view") & F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("views_est"))
    )
    return views.orderBy(F.desc("views_est"), "product_id").limit(k)


def inventory_cover(products: DataFrame, orders: DataFrame, items: DataFrame, months: int = 3) -> DataFrame:
    """Per product: stock on hand against recent demand.

    Recent demand is the units of orders created in the last ``months``
    calendar months of the order history (ending with the latest order's
    month). ``months_of_cover`` = inventory / average monthly units, rounded
    half up to 2 places; NULL without recent demand or inventory.
    """
    last = orders.agg(F.max(month_start("created_at_utc"))).scalar()
    recent = orders.where(month_start("created_at_utc") > F.add_months(last, -months)).select("order_id")
    units = items.join(recent, "order_id", "left_semi").groupBy("product_id").agg(F.sum("quantity").alias("recent_units"))
    j = products.select("product_id", "name", "inventory").join(units, "product_id", "left")
    recent_units = F.coalesce(F.col("recent_units"), F.lit(0)).cast("bigint")
    avg = rounded_ratio(recent_units, F.lit(months))
    return j.select(
        "product_id",
        "name",
        "inventory",
        recent_units.alias("recent_units"),
        avg.alias("avg_monthly_units"),
        F.when(recent_units > 0, rounded_ratio(F.col("inventory") * F.lit(months), recent_units)).alias("months_of_cover"),
    )


def customer_lifetime(orders: DataFrame) -> DataFrame:
    """Per customer with orders: first and last order, orders, revenue and mean days between orders."""
    per = orders.groupBy("user_id").agg(
        F.min("created_at_utc").alias("first_order_at_utc"),
        F.max("created_at_utc").alias("last_order_at_utc"),
        F.count(F.lit(1)).alias("orders"),
        F.sum("total_order_cost_usd").cast("decimal(18,2)").alias("revenue_usd"),
    )
    span = (epoch_micros("last_order_at_utc") - epoch_micros("first_order_at_utc")) / F.lit(86_400_000_000)
    return per.select(
        "user_id",
        "first_order_at_utc",
        "last_order_at_utc",
        "orders",
        "revenue_usd",
        F.when(F.col("orders") > 1, span / (F.col("orders") - 1)).alias("avg_days_between_orders"),
    )


def archived_days(archive: DataFrame) -> DataFrame:
    """Per event day of the archive: its events, and how many monthly loads brought them, from the first to the last."""
    load = month_start("date_load_utc")
    return archive.groupBy("event_day").agg(
        F.count(F.lit(1)).alias("events"),
        F.countDistinct(load).alias("loads"),
        F.min(load).alias("first_load_month"),
        F.max(load).alias("last_load_month"),
    )


def month_close_changes(landed: DataFrame) -> DataFrame:
    """Each month's orders, revenue and returns as known when it ended, and as known now.

    ``landed`` is the orders' change log. An order belongs to the month in which the row that counts says it was created.
    """
    row = F.struct(F.col("_fivetran_synced").alias("loaded"), month_start(utc_wall_clock("created_at")).alias("of"), cents("order_total").alias("usd"), "status")
    rows = landed.select("order_id", row.alias("row"))
    now = rows.groupBy("order_id").agg(F.max("row").alias("row")).select("order_id", F.col("row.of").alias("month"), "row")
    # a month's view at its close needs the orders of which some row names the month
    named = rows.select("order_id", F.col("row.of").alias("month")).distinct()
    seen = rows.join(named, "order_id").where(utc_wall_clock("row.loaded") < F.add_months("month", 1).cast("timestamp_ntz"))
    close = seen.groupBy("order_id", "month").agg(F.max("row").alias("row")).where("row.of = month")
    both = now.withColumnRenamed("row", "now").join(close.withColumnRenamed("row", "close"), ["order_id", "month"], "full")

    def figures(view: str) -> list:
        usd, back = F.col(f"{view}.usd"), F.col(f"{view}.status") == "returned"
        sums = [F.coalesce(F.sum(x), F.lit(0)).cast("decimal(28,2)") for x in (usd, F.when(back, usd))]
        end = "at_close" if view == "close" else "now"
        return [F.count(view).alias(f"orders_{end}"), sums[0].alias(f"revenue_{end}_usd"), sums[1].alias(f"returned_{end}_usd")]

    late = F.count_if(F.col("now").isNotNull() & F.col("close").isNull()).alias("late_orders")
    return both.groupBy("month").agg(*figures("close"), *figures("now"), late)


def order_backlog_daily(landed: DataFrame) -> DataFrame:
    """Orders in each status at the end of every UTC day, those that entered it that day, and their worth.

    ``landed`` is the orders' change log. An order's states are reduced to one a day; each adds itself on its
    day and takes itself away on the next one's, so no order is repeated for the days between.
    """
    day = F.to_date(utc_wall_clock("_fivetran_synced"))
    states = latest_per_key(landed.withColumn("day", day), ["order_id", "day"]).select("order_id", "day", "status", cents("order_total").alias("usd"))
    by_day = Window.partitionBy("order_id").orderBy("day")  # a row per day at most
    states = states.withColumns({"until": F.lead("day").over(by_day), "before": F.lag("status").over(by_day)})
    entered = (~F.col("status").eqNullSafe(F.col("before"))).cast("long")
    came = states.select("day", "status", F.lit(1).alias("n"), "usd", entered.alias("entered"))
    went = states.where("until IS NOT NULL").select(F.col("until").alias("day"), "status", F.lit(-1).alias("n"), (-F.col("usd")).alias("usd"), F.lit(0).alias("entered"))
    changes = came.unionByName(went).groupBy("day", "status").agg(*[F.sum(c).alias(c) for c in ("n", "usd", "entered")])
    first, last = (landed.agg(f(day)).scalar() for f in (F.min, F.max))
    grid = landed.select("status").distinct().select("status", F.explode(F.sequence(first, last)).alias("day"))
    so_far = Window.partitionBy("status").orderBy("day")
    return grid.join(changes, ["day", "status"], "left").select(
        "day",
        "status",
        F.coalesce(F.sum("n").over(so_far), F.lit(0)).alias("orders"),
        F.coalesce("entered", F.lit(0)).alias("entered"),
        F.coalesce(F.sum("usd").over(so_far), F.lit(0)).cast("decimal(28,2)").alias("value_usd"),
    )


def monthly_business_report(orders: DataFrame, items: DataFrame, events: DataFrame, budget: DataFrame) -> DataFrame:
    """Monthly figures for finance, marketing and product; a month counts if it has an order, an event or a budget row."""
    placed = orders.select("order_id", "user_id", "total_order_cost_usd", month_start("created_at_utc").alias("month"))
    buyers = placed.groupBy("user_id", "month").agg(F.count(F.lit(1)).alias("orders"), F.sum("total_order_cost_usd").alias("revenue_usd"))
    first = placed.groupBy("user_id").agg(F.min("month").alias("month"))
    sessions = events.groupBy(month_start("created_at_utc").alias("month"), "session_id").agg((F.count_if(F.col("event_type") == "checkout") > 0).alias("bought"))
    one = F.count(F.lit(1))
    parts = [
        buyers.groupBy("month").agg(F.sum("orders").alias("orders"), F.sum("revenue_usd").alias("revenue_usd"), one.alias("buyers")),
        first.groupBy("month").agg(one.alias("new_buyers")),
        items.join(placed.select("order_id", "month"), "order_id").groupBy("month").agg(F.sum("quantity").alias("units")),
        budget.groupBy(month_start("month").alias("month")).agg(F.sum("quantity").alias("budget_units")),
        sessions.groupBy("month").agg(one.alias("sessions"), F.count_if("bought").alias("buying_sessions")),
    ]
    rows = reduce(lambda a, b: a.unionByName(b, True), parts)
    names = ("orders", "revenue_usd", "units", "budget_units", "buyers", "new_buyers", "sessions", "buying_sessions")
    totals = {c: F.coalesce(F.sum(c), F.lit(0)) for c in names}
    return rows.groupBy("month").agg(*[(t.cast("decimal(18,2)") if c == "revenue_usd" else t).alias(c) for c, t in totals.items()])

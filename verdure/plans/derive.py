"""Tables derived from the click stream: order lines counted from cart events
and priced orders built from checkouts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verdure.functions import cents


def order_items_from_events(events: DataFrame) -> DataFrame:
    """Order lines from the click stream.

    A session's orders are the distinct order ids on its checkout events; each
    cart add with a product is counted once for every order of its session.
    Sessions without a checkout give nothing.
    """
    orders = (
        events.where((F.col("event_type") == "checkout") & F.col("order_id").isNotNull())
        .select("session_id", "order_id")
        .distinct()
    )
    carts = events.where((F.col("event_type") == "add_to_cart") & F.col("product_id").isNotNull()).select(
        "session_id", "product_id"
    )
    return (
        carts.join(orders, "session_id")
        .groupBy("order_id", "product_id")
        .agg(F.count(F.lit(1)).alias("quantity"))
    )


def orders_from_checkouts(
    events: DataFrame, lines: DataFrame, products: DataFrame, users: DataFrame, shipments: DataFrame
) -> DataFrame:
    """Priced orders from checkout events and derived lines.

    The buyer is the user of the order's earliest checkout event and the
    address that user's current one; cost is the sum of quantity times current
    price (NULL if any price is unknown); total is cost plus shipping with no
    discount; the estimate is five days after the checkout. ``shipments``
    (order_id, shipping_service, shipping_cost_usd, tracking_id, promo_id)
    supplies what the click stream does not know.
    """
    first = (
        events.where((F.col("event_type") == "checkout") & F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.min(F.struct("created_at_utc", "event_id", "user_id")).alias("_c"))
        .select("order_id", F.col("_c.user_id").alias("user_id"), F.col("_c.created_at_utc").alias("created_at_utc"))
    )
    priced = lines.join(products.select("product_id", "price_usd"), "product_id", "left")
    cost = priced.groupBy("order_id").agg(
        F.sum(F.col("quantity").cast("decimal(20,0)") * F.col("price_usd")).alias("_sum"),
        F.count_if(F.col("price_usd").isNull()).alias("_unpriced"),
    )
    j = (
        first.join(cost, "order_id")
        .join(users.select("user_id", "address_id"), "user_id", "left")
        .join(shipments, "order_id", "left")
    )
    order_cost = F.when(F.col("_unpriced") == 0, F.col("_sum")).cast("decimal(18,2)")
    return j.select(
        "order_id",
        "user_id",
        "address_id",
        "created_at_utc",
        (F.col("created_at_utc") + F.expr("interval 5 days")).alias("estimated_delivery_at_utc"),
        order_cost.alias("order_cost_usd"),
        "shipping_service",
        cents("shipping_cost_usd").alias("shipping_cost_usd"),
        "tracking_id",
        "promo_id",
        (order_cost + F.col("shipping_cost_usd")).cast("decimal(18,2)").alias("order_total_usd"),
        F.lit("shipped").alias("status"),
        F.lit(None).cast("timestamp_ntz").alias("delivered_at_utc"),
    )

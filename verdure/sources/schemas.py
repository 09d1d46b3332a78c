"""Declared schemas of the raw (landed) tables.

Raw tables are always read with these schemas, never inferred. Column order
matters: CSV extracts are loaded by position.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

_LANDED = "_fivetran_deleted boolean, _fivetran_synced timestamp"

RAW_DDL = {
    "addresses": f"address_id string, zipcode bigint, country string, address string, state string, {_LANDED}",
    "users": (
        "user_id string, updated_at timestamp, address_id string, last_name string, created_at timestamp, "
        f"phone_number string, total_orders bigint, first_name string, email string, {_LANDED}"
    ),
    "shop_orders": (
        "order_id string, shipping_service string, shipping_cost double, address_id string, created_at timestamp, "
        "promo_id string, estimated_delivery_at timestamp, order_cost double, user_id string, order_total double, "
        f"delivered_at timestamp, tracking_id string, status string, {_LANDED}"
    ),
    "order_items": f"order_id string, product_id string, quantity bigint, {_LANDED}",
    "web_events": (
        "event_id string, page_url string, event_type string, user_id string, product_id string, "
        f"session_id string, created_at timestamp_ntz, order_id string, {_LANDED}"
    ),
    "products": f"product_id string, price double, name string, inventory bigint, {_LANDED}",
    "promos": f"promo_id string, discount bigint, status string, {_LANDED}",
    "budget": "_row bigint, product_id string, quantity bigint, month date, _fivetran_synced timestamp",
    "weather_responses": (
        "request_id bigint, city string, state string, date_from date, date_to date, fetched_at timestamp, payload string"
    ),
}

# Keys of the landed change logs (one current row per key).
RAW_KEYS = {
    "addresses": ["address_id"],
    "users": ["user_id"],
    "shop_orders": ["order_id"],
    "order_items": ["order_id", "product_id"],
    "web_events": ["event_id"],
    "products": ["product_id"],
    "promos": ["promo_id"],
    "budget": ["_row"],
    "weather_responses": ["request_id"],
}


def raw_schema(name: str) -> StructType:
    """The declared schema of a raw table."""
    return StructType.fromDDL(RAW_DDL[name])

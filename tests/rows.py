"""Builders of small raw tables for tests. All ids, names and values are made up for the tests."""

from __future__ import annotations

import datetime as dt

from verdure.sources.schemas import raw_schema

UTC = dt.timezone.utc


def ts(text: str) -> dt.datetime:
    """A zoned instant from 'YYYY-MM-DD HH:MM:SS' read as UTC."""
    return dt.datetime.fromisoformat(text).replace(tzinfo=UTC)


def raw(spark, name: str, rows: list[dict]):
    """A raw table with its declared schema; missing columns are NULL."""
    schema = raw_schema(name)
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def order(order_id, **kw):
    base = dict(
        order_id=order_id, shipping_service="ups", shipping_cost=1.0, address_id="a1", created_at=ts("2021-01-10 10:00:00"),
        promo_id=None, estimated_delivery_at=ts("2021-01-15 10:00:00"), order_cost=10.0, user_id="u1", order_total=11.0,
        delivered_at=None, tracking_id="t" * 32, status="shipped", _fivetran_synced=ts("2021-01-11 00:00:00"),
    )
    base.update(kw)
    return base


def event(event_id, event_type, session_id="s1", user_id="u1", product_id="", order_id="", at="2021-01-10 09:00:00", **kw):
    base = dict(
        event_id=event_id, page_url="https://shop.example/p", event_type=event_type, user_id=user_id, product_id=product_id,
        session_id=session_id, created_at=dt.datetime.fromisoformat(at), order_id=order_id,
        _fivetran_synced=ts("2021-01-11 00:00:00"),
    )
    base.update(kw)
    return base

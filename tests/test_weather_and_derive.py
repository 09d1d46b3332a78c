"""Weather windows and documents, and tables derived from the click stream."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

from tests.rows import event, raw, ts
from verdure.plans import derive, staging, weather


def test_month_windows_clip_partial_months(spark):
    req = spark.createDataFrame([("Elm", dt.date(2021, 1, 15), dt.date(2021, 3, 10))], "city string, date_from date, date_to date")
    got = sorted(tuple(r[1:]) for r in weather.month_windows(req).collect())
    assert got == [
        (dt.date(2021, 1, 15), dt.date(2021, 1, 31)),
        (dt.date(2021, 2, 1), dt.date(2021, 2, 28)),
        (dt.date(2021, 3, 1), dt.date(2021, 3, 10)),
    ]


def _responses(spark):
    # a made-up weather document with two days, and one cut short
    doc = {"address": "elm crossing", "latitude": 1.5, "longitude": -2.5, "days": [
        {"datetime": "2021-01-01", "temp": 3, "tempmin": 1.0, "tempmax": 5.0, "humidity": 50.0, "precip": None,
         "conditions": "Clear", "preciptype": None, "hours": [{"datetime": "00:00:00", "temp": 1.0}], "stations": ["S1"]},
        {"datetime": "2021-01-02", "temp": None, "tempmin": 0.0, "tempmax": 4.0, "humidity": 40.0, "precip": 1.2,
         "conditions": "Rain", "preciptype": ["rain"], "hours": [], "stations": []},
    ]}
    text = json.dumps(doc)
    return raw(spark, "weather_responses", [
        dict(request_id=1, city="Elm Crossing", state="Ohio", date_from=dt.date(2021, 1, 1), date_to=dt.date(2021, 1, 31),
             fetched_at=ts("2021-02-01 00:00:00"), payload=text),
        dict(request_id=2, city="Elm Crossing", state="Ohio", date_from=dt.date(2021, 1, 1), date_to=dt.date(2021, 1, 31),
             fetched_at=ts("2021-02-02 00:00:00"), payload=text[:40]),
    ])


def test_flatten_gives_a_row_per_day_and_quarantines_bad_payloads(spark):
    resp = _responses(spark)
    rows = weather.flatten_weather(resp).collect()
    assert len(rows) == 2 and {r["city"] for r in rows} == {"elm crossing"}
    assert {r["latitude"] for r in rows} == {1.5}
    assert [r["request_id"] for r in weather.quarantined_responses(resp).collect()] == [2]


def test_daily_weather_uses_request_city_and_latest_fetch(spark):
    rows = weather.weather_daily(_responses(spark)).collect()
    assert {(r["city"], r["state"]) for r in rows} == {("Elm Crossing", "Ohio")} and len(rows) == 2


def test_orders_from_checkouts_prices_lines(spark):
    events = staging.stage_events(raw(spark, "web_events", [
        event("e1", "add_to_cart", product_id="p1"), event("e2", "add_to_cart", product_id="p1"),
        event("e3", "add_to_cart", product_id="p1"), event("e4", "checkout", order_id="o1", at="2021-01-10 09:30:00"),
    ]))
    lines = derive.order_items_from_events(events)
    assert [(r["order_id"], r["product_id"], r["quantity"]) for r in lines.collect()] == [("o1", "p1", 3)]
    products = staging.stage_products(raw(spark, "products", [dict(product_id="p1", price=15.25, name="Fern", inventory=1, _fivetran_synced=ts("2021-01-01 00:00:00"))]))
    users = spark.createDataFrame([("u1", "a1")], "user_id string, address_id string")
    shipments = spark.createDataFrame([("o1", "ups", Decimal("4.00"), "t1", "p")], "order_id string, shipping_service string, shipping_cost_usd decimal(18,2), tracking_id string, promo_id string")
    row = derive.orders_from_checkouts(events, lines, products, users, shipments).collect()[0]
    assert (row["order_cost_usd"], row["order_total_usd"]) == (Decimal("45.75"), Decimal("49.75"))
    assert row["estimated_delivery_at_utc"] - row["created_at_utc"] == dt.timedelta(days=5)

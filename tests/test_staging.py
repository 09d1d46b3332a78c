"""Staging rules on small hand-made change logs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from verdure.plans import staging
from tests.rows import event, order, raw, ts


def test_latest_version_wins_and_copies_count_once(spark):
    rows = [
        dict(address_id="a1", zipcode=501, country="US", address="1 Elm St", state="Ohio", _fivetran_synced=ts("2021-01-01 00:00:00")),
        dict(address_id="a1", zipcode=501, country="US", address="2 Elm St", state="Ohio", _fivetran_synced=ts("2021-02-01 00:00:00")),
        dict(address_id="a1", zipcode=501, country="US", address="2 Elm St", state="Ohio", _fivetran_synced=ts("2021-02-01 00:00:00")),
        dict(address_id="a2", zipcode=None, country="united states", address=" 3 Oak St ", state=None, _fivetran_synced=ts("2021-01-05 00:00:00")),
    ]
    got = {r["address_id"]: r for r in staging.stage_addresses(raw(spark, "addresses", rows)).collect()}
    assert len(got) == 2
    assert got["a1"]["address"] == "2 Elm St"
    assert got["a2"]["address"] == " 3 Oak St " and got["a2"]["zipcode"] is None
    assert got["a1"]["date_load_utc"] == dt.datetime(2021, 2, 1)


def test_events_empty_ids_become_null(spark):
    rows = [event("e1", "page_view", product_id="", order_id=None), event("e2", "checkout", product_id=None, order_id="o1")]
    got = {r["event_id"]: r for r in staging.stage_events(raw(spark, "web_events", rows)).collect()}
    assert got["e1"]["product_id"] is None and got["e1"]["order_id"] is None
    assert got["e2"]["order_id"] == "o1"


def test_orders_promo_keys(spark):
    rows = [order("o1", promo_id=None), order("o2", promo_id=""), order("o3", promo_id="spring-bloom")]
    got = {r["order_id"]: r["promo_id"] for r in staging.stage_orders(raw(spark, "shop_orders", rows)).collect()}
    assert got["o1"] == "96eb28b7ab74dcffa4fe40054f5deed4"
    assert got["o2"] == "d41d8cd98f00b204e9800998ecf8427e"


def test_shipping_services_lookup_names_empty_and_keeps_null(spark):
    rows = [order("o1", shipping_service=""), order("o2", shipping_service=None), order("o3", shipping_service="UPS"), order("o4")]
    got = dict(staging.shipping_service_lookup(raw(spark, "shop_orders", rows)).select("shipping_service_name", "shipping_service_id").collect())
    assert got["Not Shipped"] == "d41d8cd98f00b204e9800998ecf8427e"
    assert None in got and "UPS" in got and "ups" in got


def test_promos_gain_no_promo_row(spark):
    rows = [dict(promo_id="Fern Fest", discount=8, status="active", _fivetran_synced=ts("2021-01-01 00:00:00"))]
    got = staging.stage_promos(raw(spark, "promos", rows), as_of="2024-01-01 00:00:00").collect()
    assert len(got) == 2
    default = [r for r in got if r["promo_name"] == "No Promo"][0]
    assert default["discount_usd"] == 0 and default["status"] == "active"
    assert default["date_load_utc"] == dt.datetime(2024, 1, 1)


def test_calendar_codes(spark):
    row = staging.calendar(spark, "2021-01-03", "2021-01-04").collect()[0]
    assert (row["week"], row["month_name"], row["year_week_day"], row["id_date"]) == (53, "Jan", "2021531", 20210103)
    assert row["previous_day"] == dt.date(2021, 1, 2)


def test_calendar_runs_to_the_newest_load_as_dated_in_the_office(spark):
    # half past eleven at night in UTC is already the next day in Madrid
    orders = spark.createDataFrame([(ts("2021-01-10 23:30:00"),), (ts("2021-01-02 00:00:00"),)], "_fivetran_synced timestamp")
    days = staging.calendar(spark, end=staging.calendar_end(orders)).agg(F.min("date_day"), F.max("date_day"), F.count(F.lit(1))).first()
    assert tuple(days) == (dt.date(2000, 1, 1), dt.date(2021, 1, 11), 7682)
    assert staging.calendar(spark, end=staging.calendar_end(orders.limit(0))).count() == 0

"""Matching checkouts with orders from two streams. All events and orders are made up for the tests."""

from __future__ import annotations

import datetime as dt

from tests.rows import event, order, raw, ts
from verdure.streaming.checkouts import match_report, watch_checkouts


def test_missing_sides_are_reported_after_a_day_and_corrected(spark, scratch):
    def land(name, rows):
        raw(spark, name, rows).coalesce(1).write.mode("append").parquet(f"{scratch}/{name}")

    def checkout(event_id, order_id, at):
        return event(event_id, "checkout", order_id=order_id, _fivetran_synced=ts(at))

    def watch():
        return watch_checkouts(spark, f"{scratch}/web_events", f"{scratch}/shop_orders", f"{scratch}/out")

    def states(sightings, as_of=None):
        return {r["order_id"]: (r["checkouts"], r["state"]) for r in match_report(sightings, as_of).collect()}

    land("web_events", [
        checkout("e1", "slow", "2021-01-01 00:00:00"), checkout("e1", "slow", "2021-01-01 00:00:00"), checkout("e2", "slow", "2021-01-01 01:00:00"),
        checkout("e3", "in time", "2021-01-01 00:00:00"), checkout("e4", "", "2021-01-01 00:00:00"),
        event("e5", "Checkout", order_id="other type", _fivetran_synced=ts("2021-01-01 00:00:00")),
        checkout("e6", "waiting", "2021-01-02 12:00:00"),
    ])
    land("shop_orders", [order("in time", _fivetran_synced=ts("2021-01-02 00:00:00")), order("no checkout", _fivetran_synced=ts("2021-01-01 00:00:00"))])
    first = states(watch(), dt.datetime(2021, 1, 2, 12))
    assert first == {"slow": (2, "order missing"), "in time": (1, "matched"), "no checkout": (0, "checkout missing")}

    # a new run goes on where the last one ended
    land("shop_orders", [order("slow", _fivetran_synced=ts("2021-01-02 00:00:01")), order("in time", _fivetran_synced=ts("2021-02-01 00:00:00"))])
    end = states(watch())
    assert end == {**first, "slow": (2, "late"), "waiting": (1, "order missing")}
    assert states(watch()) == end

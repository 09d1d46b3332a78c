"""Households, orders as placed, views before purchase, product pairs, lost orders and due weather requests."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from tests.rows import  raw, ts
from verdure.plans import households, weather

LATER = {"_fivetran_synced": ts("2021-03-01 00:00:00")}


def _households(spark, accounts):
    users = spark.createDataFrame(accounts, "user_id string, address_id string, email string, phone_number string")
    return {r["user_id"]: (r["household_id"], r["accounts"]) for r in households.customer_households(users).collect()}


def test_households_follow_any_shared_value(spark):
    # made up for the test
    accounts = [
        ("u1", "a1", " Ann@X.org ", None), ("u2", "a2", "ann@x.ORG", "(1) 23"), ("u3", "a3", "", "1-23"), ("u4", "a4", "  ", "no phone"),
        ("u5", "a5", None, ""), ("u6", "A5", None, None), ("u0", "a3", "o@x", None),
    ]
    own = {u: (u, 1) for u in ("u4", "u5", "u6")}
    assert _households(spark, accounts) == own | {u: ("u0", 4) for u in ("u0", "u1", "u2", "u3")}


def test_a_long_chain_and_a_shared_address(spark):
    rng = random.Random(8)
    names = [f"c{i:04}" for i in rng.sample(range(1000), 1000)]  # made up: each shares an e-mail with the next one's phone holder
    chain = [(name, f"home {name}", f"{i // 2}@x", str((i + 1) // 2 + 1)) for i, name in enumerate(names)]
    crowd = [(f"d{i:04}", "hostel", None, None) for i in range(600)]
    found = _households(spark, chain + crowd)
    assert {found[n] for n in names} == {("c0000", 1000)} and {found[r[0]] for r in crowd} == {("d0000", 600)}


def test_weather_is_due_for_days_without_any(spark):
    days = ",".join(f'{{"datetime": "2021-02-{d:02}", "temp": null}}' for d in range(1, 21))
    answer = dict(request_id=1, city="Reno", state="Nevada", payload=f'{{"address": "reno", "days": [{days}]}}', fetched_at=ts("2021-03-01 00:00:00"))
    responses = raw(spark, "weather_responses", [answer, answer | dict(request_id=2, city="Ely", payload='{"address": "el')])
    placed = spark.createDataFrame([(dt.datetime(2021, 1, 10, 1),), (dt.datetime(2021, 2, 28, 23),)], "created_at_utc timestamp_ntz")
    january, february = dt.date(2021, 1, 10), dt.date(2021, 2, 1)
    assert sorted(map(tuple, weather.requests_due(responses, placed).collect())) == [
        ("Ely", january, dt.date(2021, 1, 31), 22), ("Ely", february, dt.date(2021, 2, 28), 28),
        ("Reno", january, dt.date(2021, 1, 31), 22), ("Reno", dt.date(2021, 2, 21), dt.date(2021, 2, 28), 8),
    ]
    assert weather.requests_due(responses, placed.where(F.lit(False))).count() == 0

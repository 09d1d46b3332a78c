"""Column functions: keys, money, zones and calendar arithmetic."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from verdure.functions import cents, days_crossed, minutes_crossed, rounded_ratio, surrogate_key, wall_clock_to_utc

KNOWN_KEYS = {
    "ups": "7b0746dabfaed032913530c495453f0f",
    "usps": "82c22ffd4f9396c0f2360950ba5f1fa7",
    "fedex": "0b4102c69526e0a078051596e282e648",
    "dhl": "2146175e6584b7c11f026f2ec967d1e3",
    "": "d41d8cd98f00b204e9800998ecf8427e",
    "No Promo": "96eb28b7ab74dcffa4fe40054f5deed4",
}


def test_surrogate_keys_match_known_hashes(spark):
    df = spark.createDataFrame([(k,) for k in KNOWN_KEYS], "v string")
    got = dict(df.select("v", surrogate_key("v").alias("k")).collect())
    assert got == KNOWN_KEYS


def test_null_key_differs_from_empty_key(spark):
    df = spark.createDataFrame([("",), (None,)], "v string")
    keys = [r[0] for r in df.select(surrogate_key("v")).collect()]
    assert len(set(keys)) == 2 and None not in keys


def test_cents_round_half_up_on_decimal_text(spark):
    df = spark.createDataFrame([(1.005,), (2.675,), (15.25,), (None,)], "x double")
    assert [r[0] for r in df.select(cents("x")).collect()] == [Decimal("1.01"), Decimal("2.68"), Decimal("15.25"), None]


def test_ratio_rounds_half_cent_up_and_zero_divisor_is_null(spark):
    df = spark.createDataFrame([(Decimal("1.15"), 2), (Decimal("1.15"), 0), (None, 3)], "n decimal(18,2), d bigint")
    got = [r[0] for r in df.select(rounded_ratio(F.col("n"), F.col("d"))).collect()]
    assert got == [Decimal("0.58"), None, None]


def test_los_angeles_wall_clock_to_utc(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2023, 11, 11, 11, 11, 32),), (dt.datetime(2023, 11, 5, 1, 30),), (dt.datetime(2023, 3, 12, 2, 30),)],
        "t timestamp_ntz",
    )
    got = [r[0] for r in df.select(wall_clock_to_utc("t", "America/Los_Angeles")).collect()]
    # ambiguous fall-back time: the earlier instant; spring-forward gap: the standard offset
    assert got == [dt.datetime(2023, 11, 11, 19, 11, 32), dt.datetime(2023, 11, 5, 8, 30), dt.datetime(2023, 3, 12, 10, 30)]


def test_minutes_and_days_crossed(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2021, 1, 1, 10, 0, 59), dt.datetime(2021, 1, 1, 10, 1, 0)),
         (dt.datetime(2021, 1, 1, 23, 59, 59), dt.datetime(2021, 1, 2, 0, 0, 0))],
        "a timestamp_ntz, b timestamp_ntz",
    )
    got = df.select(minutes_crossed("a", "b"), days_crossed("a", "b")).collect()
    assert [tuple(r) for r in got] == [(1, 0), (1, 1)]


def test_scaled_ratio_rounds_once(spark):
    from verdure.functions.money import rounded_ratio

    row = spark.range(1).select(rounded_ratio(F.lit(1), F.lit(20_001), factor=100), rounded_ratio(F.lit(1), F.lit(20_000), factor=100)).first()
    assert [str(v) for v in row] == ["0.00", "0.01"]

"""Weather: month windows to request, stored responses flattened to city-days,
a clean daily weather table and sales next to the weather.

Responses are JSON documents parsed with a declared schema by ``from_json``
(JVM-side); ``inline`` turns the day array into rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verdure.plans.analytics import orders_with_state

DAY_FIELDS = "datetime string, temp double, tempmin double, tempmax double, humidity double, precip double, conditions string"
PAYLOAD_SCHEMA = f"address string, latitude double, longitude double, days array<struct<{DAY_FIELDS}>>"
DAY_COLUMNS = ["temp", "tempmin", "tempmax", "humidity", "precip", "conditions"]


def month_windows(requests: DataFrame, city: str = "city", start: str = "date_from", end: str = "date_to") -> DataFrame:
    """Split each city's requested range (earliest start to latest end) into calendar-month windows.

    Partial first and last months are clipped: 2021-01-15 to 2021-03-10 gives
    Jan 15-31, Feb 1-28 and Mar 1-10.
    """
    ranges = requests.groupBy(city).agg(F.min(start).alias("_s"), F.max(end).alias("_e"))
    months = ranges.select(
        city,
        "_s",
        "_e",
        F.explode(F.sequence(F.trunc("_s", "month"), F.trunc("_e", "month"), F.expr("interval 1 month"))).alias("_m"),
    )
    return months.select(
        F.col(city).alias("city"),
        F.greatest("_m", "_s").alias("window_start"),
        F.least(F.last_day("_m"), "_e").alias("window_end"),
    )


def _parsed(responses: DataFrame, json_col: str) -> DataFrame:
    return responses.withColumn("_doc", F.from_json(F.col(json_col), PAYLOAD_SCHEMA)).withColumn(
        "_valid", F.json_object_keys(F.col(json_col)).isNotNull()
    )


def quarantined_responses(responses: DataFrame, json_col: str = "payload") -> DataFrame:
    """Responses whose payload is not valid JSON, kept aside with their request id."""
    return _parsed(responses, json_col).where(~F.col("_valid")).select("request_id", F.col(json_col).alias("payload"))


def flatten_weather(responses: DataFrame, json_col: str = "payload") -> DataFrame:
    """One row per valid response and day: city text, coordinates and the day's measures.

    Invalid payloads give no rows (see :func:`quarantined_responses`);
    ``preciptype``, ``hours`` and ``stations`` are not read at all.
    """
    doc = _parsed(responses, json_col).where(F.col("_valid"))
    days = doc.select(
        "request_id",
        F.col("_doc.address").alias("city"),
        F.col("_doc.latitude").alias("latitude"),
        F.col("_doc.longitude").alias("longitude"),
        F.explode("_doc.days").alias("_d"),
    )
    return days.select(
        "request_id",
        "city",
        "latitude",
        "longitude",
        F.to_date("_d.datetime").alias("day"),
        *[F.col(f"_d.{c}").alias(c) for c in DAY_COLUMNS],
    )


def weather_daily(responses: DataFrame, json_col: str = "payload") -> DataFrame:
    """One row per city and day from valid responses, the latest fetch winning (then the greatest request id).

    City and state are the request's own columns, not the payload's text.
    """
    meta = responses.select("request_id", "city", "state", "fetched_at")
    flat = flatten_weather(responses, json_col).drop("city").join(meta, "request_id")
    packed = F.struct(
        F.col("fetched_at"), F.col("request_id"), *[F.col(c) for c in ("latitude", "longitude", *DAY_COLUMNS)]
    )
    best = flat.groupBy("city", "state", "day").agg(F.max(packed).alias("_w"))
    return best.select(
        "city",
        "state",
        "day",
        F.col("_w.latitude").alias("latitude"),
        F.col("_w.longitude").alias("longitude"),
        *[F.col(f"_w.{c}").alias(c) for c in DAY_COLUMNS],
        F.col("_w.request_id").alias("request_id"),
    )


def new_city_days(current: DataFrame, stored: DataFrame) -> DataFrame:
    """City-days of ``current`` not yet in the stored weather table."""
    return current.join(stored.select("city", "day"), ["city", "day"], "left_anti")


def sales_with_weather(orders: DataFrame, addresses: DataFrame, weather: DataFrame) -> DataFrame:
    """Daily orders and revenue per known state, next to that day's weather in the state's cities."""
    sales = (
        orders_with_state(orders, addresses)
        .where(F.col("state").isNotNull())
        .groupBy("state", F.to_date("created_at_utc").alias("day"))
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("total_order_cost_usd").cast("decimal(18,2)").alias("revenue_usd"))
    )
    w = weather.groupBy("state", "day").agg(
        F.avg("temp").alias("avg_temp"), F.avg("precip").alias("avg_precip"), F.count(F.lit(1)).alias("weather_cities")
    )
    j = sales.join(w, ["state", "day"], "left")
    return j.select(
        "state", "day", "orders", "revenue_usd", "avg_temp", "avg_precip",
        F.coalesce(F.col("weather_cities"), F.lit(0)).alias("weather_cities"),
    )


def requests_due(responses: DataFrame, orders: DataFrame) -> DataFrame:
    """The requests still to be made: per city and calendar month, the days with orders around them but no stored weather.

    Wanted is every day from the first to the last order for every city ever asked for; a request covers one
    city and at most one month.
    """
    day = F.to_date("created_at_utc")
    first, last = (orders.agg(f(day)).scalar() for f in (F.min, F.max))
    wanted = responses.select("city").distinct().select("city", F.explode(F.sequence(first, last)).alias("day"))
    missing = wanted.join(weather_daily(responses).select("city", "day"), ["city", "day"], "left_anti")
    due = missing.groupBy("city", F.trunc("day", "month").alias("month"))
    return due.agg(F.min("day").alias("date_from"), F.max("day").alias("date_to"), F.count(F.lit(1)).alias("missing_days")).drop("month")


__all__ = [
    "flatten_weather",
    "month_windows",
    "new_city_days",
    "quarantined_responses",
    "requests_due",
    "sales_with_weather",
    "weather_daily",
]

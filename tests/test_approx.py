"""Approximate reports stay within their stated error bounds of exact counts."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from verdure.plans import analytics
from verdure.plans.inputs import Staged


def test_daily_active_users_within_three_percent(spark, mid_dir):
    ev = Staged(spark, mid_dir).events
    est = analytics.approx_daily_active_users(ev)
    exact = ev.groupBy(F.to_date("created_at_utc").alias("day")).agg(F.countDistinct("user_id").alias("x"), F.count(F.lit(1)).alias("n"))
    rows = est.join(exact, "day").collect()
    assert len(rows) == est.count() == exact.count()
    assert all(abs(r["users_est"] - r["x"]) <= 0.03 * r["x"] + 1 and r["events"] == r["n"] for r in rows)


def test_distinct_sessions_per_product_within_bounds(spark, mid_dir):
    ev = Staged(spark, mid_dir).events
    est = analytics.approx_distinct_sessions_per_product(ev)
    views = ev.where((F.col("event_type") == "page_view") & F.col("product_id").isNotNull())
    exact = views.groupBy("product_id").agg(F.countDistinct("session_id").alias("x"))
    rows = est.join(exact, "product_id", "full").collect()
    assert all(r["sessions_est"] is not None and r["x"] is not None for r in rows)
    assert all(abs(r["sessions_est"] - r["x"]) <= 0.15 * r["x"] + 1 for r in rows)
    close = sum(abs(r["sessions_est"] - r["x"]) <= 0.05 * r["x"] + 1 for r in rows)
    assert close >= 0.99 * len(rows)


def test_order_total_quantiles_within_one_percent_of_rank(spark, mid_dir):
    orders = Staged(spark, mid_dir).orders
    est = {r["month"]: r for r in analytics.approx_order_total_quantiles(orders).collect()}
    by_month = {}
    for r in orders.select(F.trunc(F.to_date("created_at_utc"), "month").alias("m"), "total_order_cost_usd").collect():
        by_month.setdefault(r["m"], []).append(r["total_order_cost_usd"])
    for month, values in by_month.items():
        values.sort()
        n = len(values)
        assert est[month]["orders"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            v = est[month][col]
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - target) for k in (ranks[0], ranks[-1])) <= 0.01 * n or ranks[0] <= target <= ranks[-1]


def test_top_viewed_products_are_the_most_viewed(spark, mid_dir):
    ev = Staged(spark, mid_dir).events
    top = analytics.top_viewed_products(ev, 20).collect()
    views = ev.where((F.col("event_type") == "page_view") & F.col("product_id").isNotNull())
    counts = sorted((r["n"] for r in views.groupBy("product_id").agg(F.count(F.lit(1)).alias("n")).collect()), reverse=True)
    assert len(top) == min(20, len(counts))
    assert sorted((r["views_est"] for r in top), reverse=True) == counts[: len(top)]


def test_products_with_few_sessions_have_small_exact_sketches(spark):
    views = spark.range(0, 20_000).select(
        (F.col("id") % 20).cast("string").alias("product_id"), F.col("id").cast("string").alias("session_id"), F.lit("page_view").alias("event_type")
    )
    # a sketch of full size estimates a thousand sessions some five off; the list that it starts as is exact
    assert {r["sessions_est"] for r in analytics.approx_distinct_sessions_per_product(views).collect()} == {1000}

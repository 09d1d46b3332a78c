"""Whole-warehouse jobs: the check report, the replay and promo staging."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.compare import duck
from tests.rows import event, order, raw, ts
from verdure.plans import checks, jobs, warehouse
from verdure.plans.inputs import Staged
from verdure.session import new_run_folder


def test_check_report_counts_each_checks_violations(spark, small_dir):
    s = Staged(spark, small_dir)
    tables = checks.checked_tables(s)
    report = {r["check_name"]: r for r in checks.full_report(spark, tables, s.raw("budget")).collect()}
    specs = checks.default_specs(tables)
    assert len(report) == sum(len(v) for v in specs.values()) + 1
    for check_type in checks.RUNNERS:
        found = checks.run_check(tables, check_type).groupBy("table_name", "column_name").count().collect()
        counts = {(r["table_name"], r["column_name"]): r["count"] for r in found}
        for spec in specs[check_type]:
            row = report[f"{check_type}__{spec[0]}__{spec[1]}"]
            assert row["failures"] == counts.get((spec[0], spec[1]), 0)
            assert row["status"] == ("pass" if row["failures"] == 0 else "fail")
    assert report["freshness__budget__"]["check_type"] == "freshness"


def test_replay_ends_where_a_full_build_does(spark, small_dir):
    replayed = f"{new_run_folder(spark, 'replay_test')}/warehouse"
    log = warehouse.replay(spark, small_dir, replayed, step_months=12)
    assert log.select("loaded_through").distinct().count() >= 2
    _assert_equals_full_build(spark, small_dir, replayed)


def _assert_equals_full_build(spark, raw, replayed):
    built = f"{new_run_folder(spark, 'build_test')}/warehouse"
    warehouse.build(spark, raw, built, run_checks=False)
    warehouse.build_histories(spark, raw, built)
    a, b = warehouse.Warehouse(spark, replayed), warehouse.Warehouse(spark, built)
    for name in (*warehouse.BUILT, *warehouse.HISTORIES):
        if name in ("stage_promos", "calendar_dimension"):
            continue  # stamped with the run time
        x, y = a.read(name), b.read(name).select(*a.read(name).columns)
        assert x.exceptAll(y).count() == 0 and y.exceptAll(x).count() == 0, name


def test_stage_promos_keys_names_and_default_row(spark, small_dir):
    got = jobs.stage_promos(spark, small_dir).drop("date_load_utc")
    expected = duck(small_dir).sql(
        "SELECT md5(promo_id), promo_id, CAST(discount AS DECIMAL(18,2)), status FROM promos "
        "UNION ALL SELECT md5('No Promo'), 'No Promo', 0, 'active'"
    ).fetchall()
    assert sorted(tuple(r) for r in got.collect()) == sorted(expected)
    assert got.where(F.col("promo_name") == "No Promo").count() == 1


def test_refreshes_with_nothing_new_commit_nothing(spark, small_dir):
    from verdure.plans import refresh
    from verdure.sources.store import VersionedTable

    s = Staged(spark, small_dir)
    root = new_run_folder(spark, "noop_refresh")
    ship = VersionedTable(spark, f"{root}/shipping", ["order_id"])
    refresh.refresh_shipping(ship, s.orders, s.items, s.addresses)
    fact = VersionedTable(spark, f"{root}/fact", ["order_id"])
    refresh.refresh_purchases(fact, s.events, s.orders, s.products, s.items, ship.current())
    before = (ship.version(), fact.version())
    shipping_before = ship.current()
    shipping = refresh.refresh_shipping(ship, s.orders, s.items, s.addresses)
    refresh.refresh_purchases(fact, s.events, s.orders, s.products, s.items, shipping, shipping_before, s.products)
    assert (ship.version(), fact.version()) == before


def test_mart_report_finds_each_kind_of_fault(spark):
    sales = spark.createDataFrame([("p1", -1), ("p1", 2), (None, None), (None, 0)], "product_id string, web_visits bigint")
    budget = spark.createDataFrame([("p1", -5)], "product_id string, budget bigint")
    got = {r["check_name"]: (r["failures"], r["status"]) for r in checks.mart_report({"product_sales": sales, "budget_vs_sales": budget}).collect()}
    assert got == {
        "not_null__product_sales__product_id": (2, "fail"),
        "not_null__product_sales__web_visits": (1, "fail"),
        "no_negatives__product_sales__web_visits": (1, "fail"),
        "unique__product_sales__product_id": (1, "fail"),
        "not_null__budget_vs_sales__product_id": (0, "pass"),
        "not_null__budget_vs_sales__budget": (0, "pass"),
    }


def test_mart_check_report_covers_the_stored_tables(spark, small_dir):
    report = jobs.mart_check_report(spark, small_dir)
    assert report.count() == report.select("check_name").distinct().count() == 135
    assert {r["table_name"] for r in report.select("table_name").distinct().collect()} == set(checks.MART_UNIQUE)
    assert spark.table("user_order_totals").count() == jobs.user_order_totals(spark, small_dir).count()


def test_a_stopped_refresh_and_a_new_price_reach_the_fact(spark, monkeypatch):
    from verdure.plans import refresh

    # made up for the test: o1 waits for its address, the price of p1 changes, and p3 is landed late
    first, later = {"_fivetran_synced": ts("2021-01-11 00:00:00")}, {"_fivetran_synced": ts("2021-02-01 00:00:00")}
    rows = {
        "addresses": [dict(address_id="a2", country="US", state="Ohio", address="2 Fern Way", zipcode=2, **first)],
        "users": [dict(user_id="u1", address_id="a2", **first)],
        "shop_orders": [order("o1", address_id="a1"), order("o2", address_id="a2")],
        "order_items": [dict(order_id=o, product_id="p1", quantity=1, **first) for o in ("o1", "o2")],
        "products": [dict(product_id=p, price=5.0, name=p, inventory=1, **first) for p in ("p1", "p2")],
        "promos": [dict(promo_id="none", discount=0, status="active", **first)],
        "budget": [dict(_row=1, product_id="p1", quantity=3, month=dt.date(2021, 1, 31), **first)],
        "weather_responses": [],
        "web_events": [
            event(f"{session}{product}", "add_to_cart", session, product_id=product) for session in ("s1", "s2") for product in ("p1", "p2", "p3")
        ] + [event("c1", "checkout", "s1", order_id="o1"), event("c2", "checkout", "s2", order_id="o2")],
    }
    tables = {name: raw(spark, name, own) for name, own in rows.items()}
    root = f"{new_run_folder(spark, 'stopped_refresh')}/warehouse"
    warehouse.build(spark, tables, root, run_checks=False)
    warehouse.build_histories(spark, tables, root)
    rows["addresses"].append(dict(address_id="a1", country="US", state="Iowa", address="1 Moss Lane", zipcode=1, **later))
    rows["products"][0]["price"] = 7.0
    rows["products"].append(dict(product_id="p3", price=1.0, name="p3", inventory=1, **first))
    tables = {name: raw(spark, name, own) for name, own in rows.items()}

    def stop(*_args):
        raise InterruptedError

    with monkeypatch.context() as patched:
        patched.setattr(refresh, "refresh_purchases", stop)
        with pytest.raises(InterruptedError):
            warehouse.daily_refresh(spark, tables, root, run_checks=False)
    warehouse.daily_refresh(spark, tables, root, run_checks=False)
    fact = warehouse.Warehouse(spark, root).read("purchase_fact")
    assert sorted((r["event_id"], r["order_id"], float(r["price_usd"])) for r in fact.collect()) == [
        (f"{s}{p}", o, price) for s, o in (("s1", "o1"), ("s2", "o2")) for p, price in (("p1", 7.0), ("p2", 5.0), ("p3", 1.0))
    ]
    _assert_equals_full_build(spark, tables, root)

"""Core models and marts on small hand-made cases with known answers."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal


from tests.rows import event, order, raw, ts
from verdure.plans import core, staging


def _address(spark):
    return staging.stage_addresses(
        raw(spark, "addresses", [dict(address_id="a1", zipcode=501, country="US", address="1 Elm St", state="Ohio", _fivetran_synced=ts("2021-01-01 00:00:00"))])
    )


def _items(spark, rows):
    return staging.stage_order_items(
        raw(spark, "order_items", [dict(order_id=o, product_id=p, quantity=q, _fivetran_synced=ts("2021-01-11 00:00:00")) for o, p, q in rows])
    )


def test_shipping_per_item_cost(spark):
    orders = staging.stage_orders(raw(spark, "shop_orders", [order("o1", shipping_cost=1.15), order("o2", shipping_cost=1.15), order("o3")]))
    items = _items(spark, [("o1", "p1", 1), ("o1", "p2", 1), ("o2", "p1", 0)])
    got = {r["order_id"]: r for r in core.shipping_dimension(orders, items, _address(spark)).collect()}
    assert set(got) == {"o1", "o2"}  # o3 has no lines
    assert got["o1"]["shipping_cost_per_item_usd"] == Decimal("0.58")
    assert got["o2"]["shipping_cost_per_item_usd"] is None


def _fact_inputs(spark, events):
    ev = staging.stage_events(raw(spark, "web_events", events))
    orders = staging.stage_orders(raw(spark, "shop_orders", [order("o1"), order("o2")]))
    products = staging.stage_products(
        raw(spark, "products", [dict(product_id="p1", price=10.0, name="Fern", inventory=3, _fivetran_synced=ts("2021-01-01 00:00:00"))])
    )
    items = _items(spark, [("o1", "p1", 1), ("o2", "p1", 1)])
    shipping = core.shipping_dimension(orders, items, _address(spark))
    return ev, orders, products, shipping


def test_fact_pairs_cart_events_with_session_orders(spark):
    one = [event("e1", "add_to_cart", product_id="p1"), event("e2", "checkout", order_id="o1"), event("e3", "package_shipped", order_id="o1")]
    assert core.purchase_fact(*_fact_inputs(spark, one)).count() == 1
    two = one + [event("e4", "checkout", order_id="o2")]
    assert core.purchase_fact(*_fact_inputs(spark, two)).count() == 2
    none = [event("e1", "add_to_cart", product_id="p1", session_id="s9")]
    assert core.purchase_fact(*_fact_inputs(spark, none)).count() == 0


def _demand_case(spark, by_year):
    orders = staging.stage_orders(
        raw(spark, "shop_orders", [order("o1", created_at=ts("2021-01-10 10:00:00")), order("o2", created_at=ts("2022-01-10 10:00:00"))])
    )
    items = _items(spark, [("o1", "p1", 2), ("o2", "p1", 3)])
    products = staging.stage_products(
        raw(spark, "products", [dict(product_id="p1", price=10.0, name="Fern", inventory=3, _fivetran_synced=ts("2021-01-01 00:00:00"))])
    )
    budget = staging.stage_budget(
        raw(spark, "budget", [
            dict(_row=1, product_id="p1", quantity=4, month=dt.date(2021, 1, 31), _fivetran_synced=ts("2021-01-01 00:00:00")),
            dict(_row=2, product_id="p1", quantity=5, month=dt.date(2022, 1, 31), _fivetran_synced=ts("2021-01-01 00:00:00")),
        ])
    )
    return core.order_product_demand(items, orders, products, budget, by_year=by_year)


def test_monthly_demand_pools_years_unless_asked(spark):
    pooled = {r["order_year"]: r["total_quantity_in_month"] for r in _demand_case(spark, False).collect()}
    assert pooled == {2021: 5, 2022: 5}
    split = {r["order_year"]: r["total_quantity_in_month"] for r in _demand_case(spark, True).collect()}
    assert split == {2021: 2, 2022: 3}


def test_order_totals_drop_empty_promo(spark):
    orders = staging.stage_orders(raw(spark, "shop_orders", [order("o1", promo_id=None), order("o2", promo_id=""), order("o3", promo_id="Fern Fest")]))
    promos = staging.stage_promos(raw(spark, "promos", [dict(promo_id="Fern Fest", discount=8, status="active", _fivetran_synced=ts("2021-01-01 00:00:00"))]))
    users = staging.stage_users(raw(spark, "users", [dict(user_id="u1", first_name="Ana", last_name="Bo", email="a@x.test",
                                                          updated_at=ts("2021-01-01 00:00:00"), created_at=ts("2021-01-01 00:00:00"),
                                                          address_id="a1", _fivetran_synced=ts("2021-01-01 00:00:00"))]))
    row = core.user_order_totals(orders, promos, users).collect()[0]
    assert row["total_orders_by_user"] == 2 and row["user_total_discount_usd"] == Decimal("8.00")

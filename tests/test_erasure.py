"""Erasing deleted customers: who and what goes, and what stays. All names and addresses are made up for the tests."""

from __future__ import annotations

from tests.rows import order, raw, ts
from verdure.plans import erasure, jobs


def user(user_id, address_id, synced, deleted=None):
    return dict(
        user_id=user_id, address_id=address_id, first_name="Ana", last_name="Test", email="ana@shop.example", phone_number="555",
        created_at=ts("2021-01-01 00:00:00"), updated_at=ts(synced), _fivetran_deleted=deleted, _fivetran_synced=ts(synced),
    )


def address(address_id, synced="2021-01-01 00:00:00"):
    return dict(address_id=address_id, zipcode=1234, country="US", address="1 Test Street", state="Ohio", _fivetran_synced=ts(synced))


def landed(spark):
    users = [
        user("gone", "own", "2021-01-01 00:00:00"), user("gone", "shared", "2021-02-01 00:00:00", True),
        user("gone", "shared", "2021-02-01 00:00:00", False),  # landed at the same time
        user("back", "back", "2021-01-01 00:00:00", True), user("back", "back", "2021-02-01 00:00:00"),
        user("stays", "shared", "2021-01-01 00:00:00"),
    ]
    orders = [order("o1", user_id="gone", address_id="gift"), order("o2", user_id="gone", address_id="lent"), order("o3", user_id="unknown", address_id="lent"),
              order("o4", user_id="gone", address_id="never landed")]
    places = [address(a) for a in ("own", "shared", "back", "gift", "lent", "nobody's")] + [address("own", "2021-03-01 00:00:00")]
    return raw(spark, "users", users), raw(spark, "addresses", places), raw(spark, "shop_orders", orders)


def test_register_lists_deleted_customers_and_addresses_only_they_named(spark):
    register = erasure.erasure_register(*landed(spark))
    assert {tuple(r) for r in register.collect()} == {("users", "gone", 3), ("addresses", "own", 2), ("addresses", "gift", 1)}


def test_cleaned_tables_keep_every_row_and_give_the_same_register(spark):
    users, addresses, orders = landed(spark)
    register = erasure.erasure_register(users, addresses, orders)
    clean_users = erasure.without_personal_data(users, register, "users")
    clean_addresses = erasure.without_personal_data(addresses, register, "addresses")
    assert clean_users.schema == users.schema and clean_users.count() == 6 and clean_addresses.count() == 7
    assert {tuple(r) for r in clean_users.select("user_id", "first_name", "last_name", "email", "phone_number").collect()} == {
        ("gone", "erased", "erased", None, None), *[(u, "Ana", "Test", "ana@shop.example", "555") for u in ("back", "stays")]
    }
    assert {r["address_id"] for r in clean_addresses.where("address = 'erased' AND zipcode IS NULL AND state = 'Ohio'").collect()} == {"own", "gift"}
    again = erasure.erasure_register(clean_users, clean_addresses, orders)
    assert sorted(again.collect()) == sorted(register.collect())


def test_histories_are_rebuilt_without_the_data(spark, mid_dir, scratch):
    from verdure.sources.store import VersionedTable

    root = f"{scratch}/erasure"
    gone = [r["record_id"] for r in jobs.erase_deleted_customers(spark, mid_dir, root).where("table_name = 'users'").collect()]
    history = VersionedTable(spark, f"{root}/users_history", ["user_id"]).current()
    versions = history.where(history["user_id"].isin(gone))
    assert gone and versions.count() >= len(gone) and versions.where("first_name <> 'erased' OR email IS NOT NULL").isEmpty()
    assert history.count() == jobs.users_history(spark, mid_dir).count()

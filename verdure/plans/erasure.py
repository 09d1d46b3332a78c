"""Erasing the personal data of deleted customers.

Sales figures do not use names, contacts or street addresses, so these can go while ids, times and states stay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ERASED = "erased"

#: What each table's erased rows hold from then on.
PERSONAL = {
    "users": {"first_name": ERASED, "last_name": ERASED, "email": None, "phone_number": None},
    "addresses": {"address": ERASED, "zipcode": None},
}
KEYS = {"users": "user_id", "addresses": "address_id"}


def erasure_register(users: DataFrame, addresses: DataFrame, orders: DataFrame) -> DataFrame:
    """What has to be erased from the change logs: ``table_name, record_id, rows_erased``.

    A customer goes if their latest landed row says deleted (of rows landed at the same time, one is enough). An
    address goes with them if no account or order of anybody else has ever named it. Cleaned tables give the same register again.
    """
    deleted = F.coalesce("_fivetran_deleted", F.lit(False)).alias("deleted")
    per_user = users.groupBy("user_id").agg(
        F.max(F.struct("_fivetran_synced", deleted))["deleted"].alias("deleted"), F.count(F.lit(1)).alias("rows_erased")
    )
    gone = per_user.where("deleted AND user_id IS NOT NULL").select("user_id", "rows_erased")
    named = users.select("address_id", "user_id").unionByName(orders.select("address_id", "user_id"))
    # one row for each address: whether all who named it are gone
    only_theirs = (
        named.join(gone.select("user_id", F.lit(True).alias("gone")), "user_id", "left")
        .groupBy("address_id").agg(F.bool_and(F.coalesce("gone", F.lit(False))).alias("free")).where("free")
    )
    landed = addresses.groupBy("address_id").agg(F.count(F.lit(1)).alias("rows_erased"))
    places = landed.join(only_theirs, "address_id", "left_semi")
    return gone.select(F.lit("users").alias("table_name"), F.col("user_id").alias("record_id"), "rows_erased").unionByName(
        places.select(F.lit("addresses").alias("table_name"), F.col("address_id").alias("record_id"), "rows_erased")
    )


def without_personal_data(rows: DataFrame, register: DataFrame, table: str) -> DataFrame:
    """All rows of the landed ``table``, those in the register without their personal data."""
    listed = register.where(F.col("table_name") == table).select(F.col("record_id").alias(KEYS[table]), F.lit(True).alias("_listed"))
    marked = rows.join(listed, KEYS[table], "left")
    blank = {
        name: F.when(F.col("_listed"), F.lit(value).cast(rows.schema[name].dataType)).otherwise(F.col(name))
        for name, value in PERSONAL[table].items()
    }
    return marked.withColumns(blank).select(*rows.columns)

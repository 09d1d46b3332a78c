"""Customer accounts that belong together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verdure.operators.components import connected_groups


def customer_households(users: DataFrame) -> DataFrame:
    """Each account with its household: accounts that share an address, e-mail or phone, directly or through others.

    E-mails are compared without case and surrounding white space, phones by their digits. An account is linked to the
    smallest one with the same value, so a value that very many share gives as many links as accounts, not pairs of them.
    """
    email = F.lower(F.regexp_replace("email", r"(?U)^\s+|\s+$", ""))
    phone = F.regexp_replace("phone_number", "[^0-9]", "")
    shared = F.explode(F.array(*[F.struct(F.lit(i).alias("kind"), v.alias("value")) for i, v in enumerate((F.col("address_id"), email, phone))]))
    values = users.select("user_id", shared.alias("shared")).select("user_id", "shared.*").where("value IS NOT NULL AND value <> ''")
    first = values.groupBy("kind", "value").agg(F.min("user_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    links = values.join(first, ["kind", "value"]).select(F.col("user_id").alias("a"), F.col("first").alias("b"))
    groups = connected_groups(links)
    members = users.select("user_id").join(groups, users["user_id"] == groups["member"], "left").select("user_id", F.coalesce("group_id", "user_id").alias("household_id"))
    sizes = members.groupBy("household_id").agg(F.count(F.lit(1)).alias("accounts"))
    return members.join(sizes, "household_id").select("user_id", "household_id", "accounts")

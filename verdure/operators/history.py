"""Type-2 (slowly changing) history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from verdure.functions import utc_wall_clock
from verdure.operators.dedup import latest_per_key
from verdure.operators.sequence import running_within_groups

VERSION_COLUMNS = ("version_id", "valid_from", "valid_to")


def version_id(key: str, check_col: str) -> Column:
    """Hex MD5 of the key's text, '|' and the check value's text."""
    return F.md5(
        F.concat_ws("|", F.coalesce(F.col(key).cast("string"), F.lit("")), F.coalesce(F.col(check_col).cast("string"), F.lit("")))
    )


def merge_snapshots(
    history: DataFrame | None,
    landed: DataFrame,
    key: str,
    check_col: str,
    load_col: str = "_fivetran_synced",
) -> DataFrame:
    """Merge newly landed rows into a type-2 history.

    The result equals running one snapshot at the end of each UTC day on which
    rows landed, in day order. Each run sees, per key, its latest landed row up
    to that moment; a key not in the history opens a version; a strictly later
    ``check_col`` closes the open version at the new value and opens another,
    even if nothing else changed; an equal or earlier value changes nothing,
    even with new attributes. Keys that vanish stay open.

    Because a run only accepts a value above the open version's, the accepted
    values are exactly those above the running maximum of everything seen
    before, so all days in ``landed`` are merged in one pass: per key and
    day the latest row, a running maximum over earlier days (seeded with the
    open version), and the next accepted value for the validity end. Merging the same rows
    twice changes nothing.

    Output columns: the landed columns, ``version_id``, ``valid_from`` and
    ``valid_to`` (NULL while open).
    """
    cols = landed.columns
    day_rows = latest_per_key(landed.withColumn("_day", F.to_date(utc_wall_clock(load_col))), [key, "_day"], load_col)
    check = F.col(check_col)
    if history is not None:
        opened = history.where(F.col("valid_to").isNull()).select(key, F.col(check_col).alias("_open"))
        day_rows = day_rows.join(opened, key, "left")
    else:
        day_rows = day_rows.withColumn("_open", F.lit(None).cast(landed.schema[check_col].dataType))
    # Running maximum of earlier days and the next accepted value, a month at a
    # time, so that a key with very many versions is not sorted in one task.
    month = F.trunc("_day", "month")
    seen = running_within_groups(day_rows, [key], ["_day"], check_col, "max", "_earlier", month)
    accepted = seen.withColumn("_seen", F.greatest(F.col("_earlier"), F.col("_open"))).where(
        check.isNotNull() & (F.col("_seen").isNull() | (check > F.col("_seen")))
    )
    # accepted values rise strictly with the day, so the next version's value
    # is the smallest value accepted on a later day
    nxt = running_within_groups(accepted, [key], ["_day"], check_col, "min", "_next", month, following=True)
    fresh = nxt.select(
        *cols,
        version_id(key, check_col).alias("version_id"),
        check.alias("valid_from"),
        F.col("_next").alias("valid_to"),
    )
    if history is None:
        return fresh
    first_new = fresh.groupBy(key).agg(F.min("valid_from").alias("_close_at"))
    closed = (
        history.join(first_new, key, "left")
        .withColumn(
            "valid_to",
            F.when(F.col("valid_to").isNull() & F.col("_close_at").isNotNull(), F.col("_close_at")).otherwise(
                F.col("valid_to")
            ),
        )
        .drop("_close_at")
    )
    return closed.select(*fresh.columns).unionByName(fresh)


def valid_at(rows: DataFrame, history: DataFrame, key: str, row_id: str, moment: str) -> DataFrame:
    """``row_id`` of each row with the columns of its key's version that was valid at ``moment``.

    A version is valid from ``valid_from`` up to, not including, ``valid_to``. Rows without such a version are
    left out. ``moment`` is a UTC wall-clock time, and ``row_id`` must be unique. Rows and versions are merged in time order, so a
    key with many of both never pairs them all.
    """
    at = F.col(moment).cast("timestamp")
    none = F.lit(None).cast("timestamp")
    asked = rows.select(F.col(key).alias("_key"), at.alias("_at"), F.col(row_id).alias("_row"), none.alias("_from"))
    opened = history.select(F.col(key).alias("_key"), F.col("valid_from").alias("_at"), F.lit(None).cast("string").alias("_row"), F.col("valid_from").alias("_from"))
    # at one moment, versions (whose _row is NULL) sort before rows
    merged = asked.unionByName(opened).where("_key IS NOT NULL")
    found = running_within_groups(merged, ["_key"], ["_at", "_row"], "_from", "max", "_valid", F.date_trunc("month", "_at"))
    found = found.where("_row IS NOT NULL AND _valid IS NOT NULL").select(F.col("_row").alias(row_id), F.col("_key").alias(key), F.col("_valid").alias("valid_from"), "_at")
    versions = history.drop(row_id)
    return found.join(versions, [key, "valid_from"]).where(F.col("valid_to").isNull() | (F.col("_at") < F.col("valid_to"))).drop("_at")

"""Incremental refresh of stored warehouse tables.

Each function reads the stored target, takes only what landed after its mark,
merges, and commits the result as a new version of a
:class:`~verdure.sources.store.VersionedTable` (so a stop mid-way leaves the
previous version in place and a rerun gives the same result).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from verdure.functions import utc_wall_clock
from verdure.operators.history import merge_snapshots
from verdure.operators.incremental import after_mark, high_water_mark, replace_groups, upsert
from verdure.plans import core
from verdure.sources import store
from verdure.sources.store import VersionedTable, require_same_columns


@contextmanager
def kept_rows(rows: DataFrame) -> Iterator[DataFrame]:
    """``rows``, worked out once for all steps of a merge that use them."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def incremental_load(
    table: VersionedTable,
    raw: DataFrame,
    stage: Callable[[DataFrame], DataFrame],
    keys: Sequence[str],
    load_col: str = "_fivetran_synced",
    mark_col: str = "date_load_utc",
) -> DataFrame:
    """Stage the raw rows landed after the target's mark and merge them by key.

    The mark is the target's greatest ``mark_col``; no target (or an empty one)
    loads everything. Within the batch the staging rule picks one row per key;
    a batch row replaces the target row with its key, and only the parts of the
    table that hold the batch's keys are written. A run that finds nothing new leaves the target as it is.
    """
    target = table.current()
    mark = None if target is None else high_water_mark(target, mark_col)
    batch = stage(after_mark(raw, load_col, mark))
    if target is None:
        return table.commit(batch)
    require_same_columns(target, batch)
    with kept_rows(batch):
        return table.update(batch, lambda stored: upsert(stored, batch, keys))


def append_increment(
    location: str,
    raw: DataFrame,
    project: Callable[[DataFrame], DataFrame],
    load_col: str = "_fivetran_synced",
    mark_col: str = "date_load_utc",
) -> DataFrame:
    """Append rows landed after the stored table's mark, unchanged and with no key matching.

    A rerun after a stop finds the appended rows below the new mark, so no row
    is added twice.
    """
    spark = raw.sparkSession
    if store.exists(spark, location):
        target = spark.read.parquet(location)
        batch = project(after_mark(raw, load_col, high_water_mark(target, mark_col)))
        require_same_columns(target, batch)
    else:
        batch = project(raw)
    batch.write.mode("append").parquet(location)
    return spark.read.parquet(location)


def touched_orders(orders: DataFrame, items: DataFrame, mark: dt.datetime | None) -> DataFrame:
    """Orders whose staged row or any staged line loaded after ``mark``."""
    if mark is None:
        return orders.select("order_id").distinct()
    m = F.lit(mark).cast("timestamp_ntz")
    return (
        orders.where(F.col("date_load_utc") > m)
        .select("order_id")
        .unionByName(items.where(F.col("date_load_utc") > m).select("order_id"))
        .distinct()
    )


def refresh_shipping(table: VersionedTable, orders: DataFrame, items: DataFrame, addresses: DataFrame) -> DataFrame:
    """Recompute the shipping dimension for orders touched since its mark.

    The mark is the target's greatest ``order_data_load_utc``. An order is
    touched when its row, one of its lines or its address loaded later. Touched orders
    are recomputed over the full staged tables and replace their rows; an order keeps one row even when
    its tracking id changed, and leaves when it no longer qualifies.
    """
    target = table.current()
    if target is None:
        return table.commit(core.shipping_dimension(orders, items, addresses))
    mark = target.agg(F.max("order_data_load_utc")).first()[0]
    touched = touched_orders(orders, items, mark)
    if mark is not None:
        late = addresses.where(F.col("date_load_utc") > F.lit(mark).cast("timestamp_ntz")).select("address_id")
        touched = touched.unionByName(orders.join(late, "address_id", "left_semi").select("order_id")).distinct()
    with kept_rows(touched):
        o = orders.join(touched, "order_id", "left_semi")
        fresh = core.shipping_dimension(o, items.join(touched, "order_id", "left_semi"), addresses)
        return table.update(touched, lambda stored: replace_groups(stored, fresh, touched, ["order_id"]))


def _latest_load(*frames: tuple[DataFrame, str]) -> dt.datetime | None:
    values = [df.agg(F.max(c)).first()[0] for df, c in frames]
    values = [v for v in values if v is not None]
    return max(values) if values else None


def _changed(now: DataFrame, before: DataFrame, key: str, value: str) -> DataFrame:
    """Keys that are new, gone, or have another ``value`` than before."""
    if now is before:
        return now.select(key).limit(0)
    a, b = now.select(key, F.col(value).alias("_now"), F.lit(1).alias("_is")), before.select(key, F.col(value).alias("_before"), F.lit(1).alias("_was"))
    same = F.col("_is").eqNullSafe(F.col("_was")) & F.col("_now").eqNullSafe(F.col("_before"))
    return a.join(b, key, "full").where(~same).select(key)


def refresh_purchases(
    table: VersionedTable,
    events: DataFrame,
    orders: DataFrame,
    products: DataFrame,
    items: DataFrame,
    shipping: DataFrame,
    shipping_before: DataFrame | None = None,
    products_before: DataFrame | None = None,
    sources: Mapping[str, int] | None = None,
) -> DataFrame:
    """Recompute the purchase fact for sessions and orders touched since its mark.

    The mark, recorded with each version, is the latest load time of any event, order
    or line the target was built from. Touched are the orders of sessions with an event loaded after it,
    orders whose row or lines loaded after it, orders whose shipping cost changed, and orders of sessions with a
    cart event of a new or repriced product. They are recomputed
    over all staged data; their fact rows replace the target's rows of the
    same orders. A cart add in one batch and its checkout in the next give one
    row, and replaying a batch changes nothing.

    ``shipping_before`` and ``products_before`` are the dimension and the
    catalogue that the stored fact was built from. Without them, the fact's own prices, and the orders
    and products it lacks, show what may have changed. ``sources`` is recorded with the new version.
    """
    new_mark = _latest_load((events, "date_load_utc"), (orders, "date_load_utc"), (items, "date_load_utc"))
    target = table.current()
    mark = table.mark()
    if target is None or mark is None:
        # nothing stored, or no record of what it was built from: rebuild in full
        return table.commit(core.purchase_fact(events, orders, products, shipping), mark=new_mark, sources=sources)
    m = F.lit(mark).cast("timestamp_ntz")
    sessions = core.session_orders(events)
    changed_orders = _changed(
        shipping, shipping_before if shipping_before is not None else target.select("order_id", F.col("shipping_cost_usd").alias("shipping_cost_per_item_usd")).distinct(),
        "order_id", "shipping_cost_per_item_usd",
    )
    changed_products = _changed(products, products_before if products_before is not None else target.select("product_id", "price_usd").distinct(), "product_id", "price_usd")
    late_sessions = (
        events.where(F.col("date_load_utc") > m)
        .select("session_id")
        .unionByName(core.cart_events(events).join(changed_products, "product_id", "left_semi").select("session_id"))
        .distinct()
    )
    direct = touched_orders(orders, items, mark).unionByName(changed_orders)
    touched = sessions.join(late_sessions, "session_id", "left_semi").select("order_id").unionByName(direct).distinct()
    with kept_rows(touched):
        # only sessions with a touched order pair up, and only its own pairs are recomputed
        pairs = sessions.join(touched, "order_id", "left_semi")
        fresh = core.purchase_fact(events, orders, products, shipping, sessions=pairs).select(*target.columns)
        return table.update(touched, lambda stored: replace_groups(stored, fresh, touched, ["order_id"]), mark=new_mark, sources=sources)


def _before_day(history: DataFrame, key: str, day: Column, last: dt.date) -> DataFrame:
    """The history without the versions of rows landed on ``last`` or later; those they closed are open again."""
    later = history.where(day >= F.lit(last)).groupBy(key).agg(F.min("valid_from").alias("_from"))
    kept = history.where(day < F.lit(last)).join(later, key, "left")
    valid_to = F.when(F.col("valid_to") == F.col("_from"), None).otherwise(F.col("valid_to"))
    return kept.withColumn("valid_to", valid_to).select(*history.columns)


def snapshot_run(
    table: VersionedTable,
    landed: DataFrame,
    key: str,
    check_col: str,
    through: dt.date | str | None = None,
    load_col: str = "_fivetran_synced",
) -> DataFrame:
    """Merge the UTC days landed since the history's last run into the stored history.

    A run stands for the snapshots at the end of each day it covers, up to
    ``through`` (default: every landed day). The last merged day is recorded
    with the new version. That day may not have been over, so the next run takes
    its versions back and merges it again: runs at any hour give what one
    run after the last of them gives, and a repeated run changes nothing.
    """
    history = table.current()
    mark = table.mark()
    day = F.to_date(utc_wall_clock(load_col))
    batch = landed if mark is None else landed.where(day >= F.lit(mark.date()))
    if through is not None:
        batch = batch.where(day <= F.lit(through).cast("date"))
    last_day = batch.agg(F.max(day)).first()[0]
    if last_day is None:
        return history if history is not None else table.commit(merge_snapshots(None, batch, key, check_col, load_col))
    through_day = dt.datetime.combine(last_day, dt.time())
    if history is None:
        return table.commit(merge_snapshots(None, batch, key, check_col, load_col), mark=through_day)

    def merged(stored: DataFrame) -> DataFrame:
        stored = stored if mark is None else _before_day(stored, key, day, mark.date())
        return merge_snapshots(stored, batch, key, check_col, load_col).select(*history.columns)

    # every version of the last merged day comes from a row in the batch, so its parts are among these
    return table.update(batch.select(key).distinct(), merged, mark=through_day)


def archive_events(table: VersionedTable, staged: DataFrame) -> None:
    """Merge staged click events by event id into a table that is split by ``event_day``, the UTC day they happened.

    Only days that the load brings events for are written; a repeated load leaves the rows as they are.
    """
    batch = staged.withColumn("event_day", F.to_date("created_at_utc"))
    if table.version() is None:
        table.commit(batch)
        return
    with kept_rows(batch):
        table.rewrite(batch, lambda stored: upsert(stored, batch, ["event_id"]))

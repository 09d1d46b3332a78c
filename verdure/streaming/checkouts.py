"""Matching checkouts of the click stream with orders, to find those that never arrive or arrive late."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdure.functions import epoch_micros, utc_wall_clock
from verdure.plans.staging import stage_events_rows
from verdure.streaming import prepare, read_landed, run_available

PATIENCE = dt.timedelta(hours=24)


def watch_checkouts(spark: SparkSession, events_source: str, orders_source: str, root: str, files_per_batch: int | None = None) -> DataFrame:
    """Read both streams as far as they have landed; returns the log of what has been seen of each order.

    Each micro-batch adds its first sighting of every checkout and order to the log under ``root``. Nothing stored is
    rewritten, and a sighting counts once however often it is logged, so a batch repeated after a stop changes nothing.
    """
    prepare(spark)
    none = F.lit(None).cast("timestamp_ntz")
    events = stage_events_rows(read_landed(spark, events_source, "web_events", files_per_batch))
    checkouts = events.where("event_type = 'checkout' AND order_id IS NOT NULL").select(
        "order_id", "event_id", F.col("date_load_utc").alias("checkout_loaded_at"), none.alias("order_loaded_at")
    )
    orders = read_landed(spark, orders_source, "shop_orders", files_per_batch).where("order_id IS NOT NULL").select(
        "order_id", F.lit(None).cast("string").alias("event_id"), none.alias("checkout_loaded_at"),
        utc_wall_clock("_fivetran_synced").alias("order_loaded_at"),
    )

    def log_batch(batch: DataFrame, _batch_id: int) -> None:
        first = batch.groupBy("order_id", "event_id").agg(*[F.min(c).alias(c) for c in ("checkout_loaded_at", "order_loaded_at")])
        first.write.mode("append").parquet(f"{root}/sightings")

    run_available(checkouts.unionByName(orders).writeStream.foreachBatch(log_batch), f"{root}/_checkpoints/sightings")
    return spark.read.schema(checkouts.schema).parquet(f"{root}/sightings")


def match_report(sightings: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """Each order's checkouts, when both sides first landed, and its ``state``.

    ``matched`` if the sides landed at most ``PATIENCE`` apart, else ``late``; ``order missing`` or ``checkout missing`` with one side
    only. At the moment ``as_of`` (UTC), a side counts as missing once the other has waited that long, and orders still
    waiting are left out; when the missing side lands, a later report corrects it. Without ``as_of`` nothing more is expected.
    """
    if as_of is not None:
        sightings = sightings.where(F.coalesce("checkout_loaded_at", "order_loaded_at") <= F.lit(as_of).cast("timestamp_ntz"))
    sides = sightings.groupBy("order_id").agg(
        F.count_distinct("event_id").alias("checkouts"),
        F.min("checkout_loaded_at").alias("checkout_loaded_at"),
        F.min("order_loaded_at").alias("order_loaded_at"),
    )
    checkout, order = F.col("checkout_loaded_at"), F.col("order_loaded_at")
    apart = F.abs(epoch_micros(checkout) - epoch_micros(order))
    state = (
        F.when(order.isNull(), "order missing").when(checkout.isNull(), "checkout missing")
        .when(apart <= PATIENCE // dt.timedelta(microseconds=1), "matched").otherwise("late")
    )
    if as_of is not None:
        waited = F.coalesce(checkout, order) <= F.lit(as_of - PATIENCE).cast("timestamp_ntz")
        sides = sides.where((checkout.isNotNull() & order.isNotNull()) | waited)
    return sides.withColumn("state", state)

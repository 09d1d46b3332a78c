"""Current-state orders kept up to date from the stream of order changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdure.operators.incremental import upsert
from verdure.plans.staging import stage_orders
from verdure.sources.store import VersionedTable
from verdure.streaming import prepare, read_landed, run_available


def merge_newer(table: VersionedTable, batch: DataFrame) -> None:
    """Upsert staged orders, replacing a stored row only with a later load.

    Replays and out-of-order arrivals therefore never roll an order back.
    """
    current = table.current()
    if current is None:
        table.commit(batch)
        return
    stored = current.select("order_id", F.col("date_load_utc").alias("_stored_load"))
    winners = batch.join(stored, "order_id", "left").where(
        F.col("_stored_load").isNull() | (F.col("date_load_utc") > F.col("_stored_load"))
    ).select(*current.columns)
    table.update(winners, lambda rows: upsert(rows, winners, ["order_id"]))


def orders_stream_current(spark: SparkSession, source: str, root: str, files_per_batch: int | None = None) -> DataFrame:
    """Read order changes as a stream and upsert each micro-batch's latest rows by order id."""
    prepare(spark)
    table = VersionedTable(spark, f"{root}/orders_current", ["order_id"])
    stream = read_landed(spark, source, "shop_orders", files_per_batch)
    run_available(stream.writeStream.foreachBatch(lambda b, _i: merge_newer(table, stage_orders(b))), f"{root}/_checkpoints/orders")
    return table.current()

"""Structured Streaming jobs over landed change logs.

Sources are folders of landed Parquet files read in arrival (load) order.
State lives in Spark's state store (the RocksDB provider is selected unless
the session chose another) or in the stored tables themselves; results are
upserted into versioned tables from ``foreachBatch``, so a replayed
micro-batch after a stop changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from verdure.session import tune
from verdure.sources.schemas import raw_schema

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
#: A micro-batch then stores what it changed in the state, not the state.
CHANGELOG_KEY = "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"


def prepare(spark: SparkSession) -> None:
    """UTC session, adaptive execution, and a disk-backed state store for large state."""
    tune(spark)
    current = spark.conf.get(PROVIDER_KEY, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(PROVIDER_KEY, ROCKSDB)
    if spark.conf.get(CHANGELOG_KEY, None) is None:
        spark.conf.set(CHANGELOG_KEY, "true")


def read_landed(spark: SparkSession, source: str, raw_name: str, files_per_batch: int | None = None) -> DataFrame:
    """A raw table's landed files as a stream, with the declared schema."""
    reader = spark.readStream.schema(raw_schema(raw_name))
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def start_available(writer, checkpoint: str):
    """Start processing everything available now; the checkpoint records progress."""
    return writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def run_available(writer, checkpoint: str) -> None:
    """Process everything available now, then stop."""
    start_available(writer, checkpoint).awaitTermination()

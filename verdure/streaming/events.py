"""Click-stream streaming jobs: the deduplicated silver table, hourly counts
and per-session summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdure.operators.incremental import upsert
from verdure.plans.core import EVENT_TYPES
from verdure.plans.staging import stage_events
from verdure.sources import store
from verdure.sources.store import VersionedTable
from verdure.streaming import prepare, read_landed, run_available, start_available

SILVER_COLUMNS = [
    "event_id", "page_url", "event_type", "user_id", "product_id", "session_id", "created_at_utc", "order_id", "date_load_utc",
]


def upsert_by_key(table: VersionedTable, changed: DataFrame, keys: list[str]) -> None:
    """Replace the stored rows of ``changed``'s keys with its rows (commit a new version)."""
    current = table.current()
    if current is None:
        table.commit(changed)
        return
    changed = changed.select(*current.columns).persist()  # so that the stream's state is read once
    table.update(changed, lambda stored: upsert(stored, changed, keys))
    changed.unpersist()


def events_stream_dedup(spark: SparkSession, source: str, silver: str, checkpoint: str, files_per_batch: int | None = None) -> DataFrame:
    """Stage the click stream continuously into ``silver``, each event exactly once.

    Each micro-batch is staged (one row per event id), then anti-joined with
    the silver table on (event day, event id) and appended. The silver table
    is partitioned by the event's UTC day and a copy carries its original's
    time, so the anti-join reads only the days present in the batch (dynamic
    partition pruning). A micro-batch replayed after a stop finds its events
    already written and appends nothing.
    """
    prepare(spark)

    def write_batch(batch: DataFrame, _batch_id: int) -> None:
        staged = stage_events(batch).withColumn("created_day", F.to_date("created_at_utc"))
        if store.exists(spark, silver):
            seen = spark.read.parquet(silver).select("event_id", "created_day")
            staged = staged.join(seen, ["created_day", "event_id"], "left_anti")
        staged.write.mode("append").partitionBy("created_day").parquet(silver)

    run_available(read_landed(spark, source, "web_events", files_per_batch).writeStream.foreachBatch(write_batch), checkpoint)
    return spark.read.parquet(silver).select(*SILVER_COLUMNS)


def hourly_event_counts_stream(spark: SparkSession, source: str, root: str, files_per_batch: int | None = None) -> DataFrame:
    """Streaming count of events and distinct users per UTC hour and event type.

    Two stateful streams: events de-duplicated by id and counted per hour and
    type, and (hour, type, user) triples de-duplicated and counted. Late rows
    update their own hour; copies count once. Each stream upserts its changed
    hours into a stored table; the result joins the two.
    """
    prepare(spark)
    from verdure.plans.staging import stage_events_rows

    events = stage_events_rows(read_landed(spark, source, "web_events", files_per_batch))
    hour = F.date_trunc("hour", F.col("created_at_utc")).cast("timestamp_ntz").alias("window_start")
    keys = ["window_start", "event_type"]

    counts = events.dropDuplicates(["event_id"]).groupBy(hour, "event_type").agg(F.count(F.lit(1)).alias("events"))
    users = events.select(hour, "event_type", "user_id").dropDuplicates().groupBy(*keys).agg(F.count(F.lit(1)).alias("users"))
    tables, running = {}, []
    for name, agg in (("events", counts), ("users", users)):
        table = VersionedTable(spark, f"{root}/{name}", keys)
        tables[name] = table
        running.append(
            start_available(
                agg.writeStream.outputMode("update").foreachBatch(lambda b, _i, t=table: upsert_by_key(t, b, keys)),
                f"{root}/_checkpoints/{name}",
            )
        )
    for query in running:  # the two streams run side by side
        query.awaitTermination()
    joined = tables["events"].current().join(tables["users"].current(), keys)
    return joined.select("window_start", "event_type", F.col("events").cast("bigint"), F.col("users").cast("bigint"))


def session_summary_stream(spark: SparkSession, source: str, root: str, files_per_batch: int | None = None) -> DataFrame:
    """Streaming per-session bounds, event and user counts, and counts by type.

    Events are de-duplicated by id in the state store, then aggregated per
    session (the users of a session are kept as a small set); each micro-batch
    emits the sessions it changed, which replace their stored rows.
    """
    prepare(spark)
    from verdure.plans.staging import stage_events_rows

    events = stage_events_rows(read_landed(spark, source, "web_events", files_per_batch)).dropDuplicates(["event_id"])
    agg = events.groupBy("session_id").agg(
        F.min("created_at_utc").alias("first_event_time_utc"),
        F.max("created_at_utc").alias("last_event_time_utc"),
        F.count(F.lit(1)).alias("events"),
        F.collect_set("user_id").alias("_users"),
        *[F.sum(F.when(F.col("event_type") == t, 1).otherwise(0)).alias(f"{t}_events") for t in EVENT_TYPES],
    )
    shaped = agg.select(
        "session_id",
        "first_event_time_utc",
        "last_event_time_utc",
        F.col("events").cast("bigint"),
        F.size("_users").cast("bigint").alias("users"),
        *[F.col(f"{t}_events").cast("bigint") for t in EVENT_TYPES],
    )
    table = VersionedTable(spark, f"{root}/sessions", ["session_id"])
    run_available(
        shaped.writeStream.outputMode("update").foreachBatch(lambda b, _i: upsert_by_key(table, b, ["session_id"])),
        f"{root}/_checkpoints/sessions",
    )
    return table.current()

"""Session settings the library relies on, and where it stores tables."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

UTC = "UTC"


def ensure_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC.

    Staged tables store UTC wall-clock times (``timestamp_ntz``). Converting a
    zoned instant to its UTC wall clock is a plain cast only when the session
    zone is UTC, so every job calls this before building its plan (the zone is
    bound into the plan when the DataFrame is created).
    """
    if spark.conf.get("spark.sql.session.timeZone") != UTC:
        spark.conf.set("spark.sql.session.timeZone", UTC)


def tune(spark: SparkSession) -> None:
    """Runtime settings that suit these jobs at any scale.

    Adaptive execution sizes shuffle partitions from real statistics, turns
    joins against small runtime results into broadcasts (a size proven at run
    time, not guessed), and splits skewed join partitions, e.g. the
    best-selling product or a very busy session.
    """
    ensure_utc(spark)
    for key, value in (
        ("spark.sql.adaptive.enabled", "true"),
        ("spark.sql.adaptive.coalescePartitions.enabled", "true"),
        ("spark.sql.adaptive.skewJoin.enabled", "true"),
    ):
        spark.conf.set(key, value)


def shared_root(spark: SparkSession) -> str:
    """The shared folder for stored tables and checkpoints.

    Uses the cluster's ``spark.checkpoint.dir``. Only when it is unset in a local
    session does it fall back to a folder under the SQL warehouse
    directory and register that as the checkpoint directory.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_verdure"
        spark.conf.set("spark.checkpoint.dir", root)
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, label: str) -> str:
    """A fresh folder under the shared root for one run of a job."""
    return f"{shared_root(spark)}/verdure/{label}-{uuid.uuid4().hex[:12]}"

"""Current state of a landed change log."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order_col: str = "_fivetran_synced") -> DataFrame:
    """One row per key: the row with the greatest ``order_col`` (exact copies count once; ties: any one).

    Written as ``row_number() = 1`` over the key. Spark plans this with a
    partial group limit before the shuffle (each task keeps only its latest
    row per key, so a key with many versions, or a hot key, is reduced
    map-side), and columns not used downstream are pruned from the scan.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(order_col).desc())
    return df.withColumn("_version_rank", F.row_number().over(w)).where(F.col("_version_rank") == 1).drop("_version_rank")

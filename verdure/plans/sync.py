"""Bring the warehouse copy of the operational tables up to date.

For each table, rows of the operational copy whose key the warehouse copy
lacks are appended to it, one table after another. Keys are explicit (never
row position), so reordered rows are never taken for new ones.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdure.functions import text_key
from verdure.operators.incremental import drop_empty_rows, new_rows

SYNC_KEYS = {
    "addresses": ["address_id"],
    "users": ["user_id"],
    "web_events": ["event_id"],
    "order_items": ["order_id", "product_id"],
    "shop_orders": ["order_id"],
}


def sync_new_records(
    spark: SparkSession, operational: Mapping[str, DataFrame], warehouse_root: str, run_folder: str
) -> DataFrame:
    """Append new operational rows to ``<warehouse_root>/<table>``; return ``table_name, record_key``.

    Rows that are entirely NULL or lack an id are dropped first. The new rows
    of a table are first written to ``<run_folder>/pending/<table>`` and then
    appended from there, so the report and the append agree; a rerun finds
    nothing new and adds nothing.
    """
    reports = []
    for name, keys in SYNC_KEYS.items():
        target = f"{warehouse_root}/{name}"
        loaded = spark.read.parquet(target)
        current = drop_empty_rows(operational[name], keys).select(*loaded.columns)
        pending = f"{run_folder}/pending/{name}"
        new_rows(current, loaded, keys).write.mode("overwrite").parquet(pending)
        staged = spark.read.parquet(pending)
        staged.write.mode("append").parquet(target)
        reports.append(
            staged.select(F.lit(name).alias("table_name"), text_key(*keys).alias("record_key")).distinct()
        )
    return reduce(DataFrame.unionByName, reports)

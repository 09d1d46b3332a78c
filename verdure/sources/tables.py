"""Scans of raw tables and stored tables in the shared folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from verdure.sources.schemas import RAW_DDL, raw_schema


def read_raw(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scan a raw table ``<folder>/<name>.parquet`` with its declared schema.

    Filters and column selections placed on the result reach the Parquet scan
    (pushed filters, pruned read schema).
    """
    if name not in RAW_DDL:
        raise KeyError(f"unknown raw table {name!r}")
    return spark.read.schema(raw_schema(name)).parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_table(spark: SparkSession, location: str, schema: str | None = None) -> DataFrame:
    """Scan a stored Parquet table, with a declared schema when given."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(location)


def write_table(
    df: DataFrame,
    location: str,
    partition_by: tuple[str, ...] | list[str] = (),
    sort_by: tuple[str, ...] | list[str] = (),
    mode: str = "overwrite",
) -> str:
    """Store a table as Parquet and return its location.

    ``partition_by`` lays the files out by those columns (partition pruning for
    later filters on them); rows are sorted by them within each task rather
    than shuffled by them, so a value holding a large share of the rows (a
    busy day) is still written by many tasks. ``sort_by`` orders rows within
    each file so row groups carry tight min/max statistics.
    """
    out = df
    if partition_by or sort_by:
        out = out.sortWithinPartitions(*partition_by, *sort_by)
    writer = out.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(location)
    return location


def split_rows(df: DataFrame, by: Column, location: str) -> list[tuple[str, DataFrame]]:
    """The rows of each value of ``by``, in the order of the values' texts; rows without one are left out.

    ``df`` is stored once under ``location``, split by the values. Taking them one after another then reads each row
    once, where a filter per value would read the whole table every time.
    """
    schema = StructType([*df.schema.fields, StructField("split_value", StringType())])
    df.withColumn("split_value", by.cast("string")).write.partitionBy("split_value").parquet(location)
    stored = df.sparkSession.read.schema(schema).parquet(location)
    found = stored.where("split_value IS NOT NULL").select("split_value").distinct().orderBy("split_value").collect()
    return [(value, stored.where(F.col("split_value") == value).drop("split_value")) for (value,) in found]


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Name a model for SQL users without storing it (a temporary view)."""
    df.createOrReplaceTempView(name)
    return df

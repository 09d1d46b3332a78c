"""Groups of rows that links connect, however long the chain."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verdure.session import new_run_folder
from verdure.sources.tables import read_table, write_table


def _stored(edges: DataFrame) -> DataFrame:
    return read_table(edges.sparkSession, write_table(edges, new_run_folder(edges.sparkSession, "links")))


def _lows(ways: DataFrame) -> DataFrame:
    """The smallest of each ``node`` and what it links to (``other``)."""
    return ways.groupBy("node").agg(F.min("other").alias("low")).select("node", F.least("node", "low").alias("low"))


def _links(high: DataFrame) -> DataFrame:
    return high.where("high <> low").distinct()


def connected_groups(links: DataFrame) -> DataFrame:
    """``member`` and ``group_id``, the smallest member of its group, for everything named in ``links`` (``a``, ``b``).

    Each round, a node first links its larger neighbours to the smallest of all, and then
    itself and its smaller ones to the smallest of these. That keeps what is connected, hardly adds links and
    shortens chains by half or more, until each group is a star around its smallest member. Every round starts from
    a stored table.
    """
    edges = _stored(
        links.where("a <> b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct()
    )
    before = None
    while True:
        ways = edges.select(F.col("high").alias("node"), F.col("low").alias("other"))
        ways = ways.unionByName(edges.select(F.col("low").alias("node"), F.col("high").alias("other")))
        larger = _links(ways.where("other > node").join(_lows(ways), "node").select(F.col("other").alias("high"), "low"))
        down = larger.select(F.col("high").alias("node"), F.col("low").alias("other"))
        lows = _lows(down)
        moved = down.join(lows, "node").select(F.col("other").alias("high"), "low")
        edges = _stored(_links(moved.unionByName(lows.select(F.col("node").alias("high"), "low"))))
        now = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("high", "low"))).first()
        if now == before:
            break
        before = now
    tops = edges.select(F.col("low").alias("member")).distinct().withColumn("group_id", F.col("member"))
    return edges.select(F.col("high").alias("member"), F.col("low").alias("group_id")).unionByName(tops)

"""Connected components of a graph held in tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verdure.llm.common import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component``, the smallest id that links reach, for every id in ``links`` (``a``, ``b``).

    Each round, an id takes the smallest label among its neighbours and then its
    label's own label, so labels travel twice as far every time. Rounds end
    when no label changes; each starts from stored tables, not from a growing plan.
    """
    edges = stored(links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), "graph")
    labels = stored(edges.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("low")).select("id", F.least("id", "low").alias("component")), "labels")
    while True:
        near = edges.join(labels, edges["b"] == labels["id"]).groupBy("a").agg(F.min("component").alias("near"))
        lower = labels.join(near, labels["id"] == near["a"]).select("id", F.col("component").alias("old"), F.least("component", "near").alias("to"))
        up = labels.select(F.col("id").alias("to"), F.col("component").alias("top"))
        moved = stored(lower.join(up, "to").select("id", "old", F.least("to", "top").alias("component")), "labels")
        labels = moved.select("id", "component")
        if moved.where("component <> old").isEmpty():
            return labels

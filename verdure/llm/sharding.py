"""Weighted rendezvous hashing of records to shards."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from verdure.operators.sequence import slots_within_groups


def rendezvous(key: Column, weights: Mapping[int, float] | Sequence[float]) -> Column:
    """The shard of a key: every shard draws a number from the key, and the highest wins.

    A draw is ``-weight / ln(u)``, with u uniform in (0, 1) from a hash of shard
    and key, so shards win in proportion to their weights. A new shard takes
    keys only into itself; a removed one gives up only its own. A null key
    has a draw like any other.
    """
    items = weights.items() if isinstance(weights, Mapping) else enumerate(weights)
    text = F.coalesce(F.concat(F.lit("k"), key.cast("string")), F.lit(""))

    def draw(shard: int, weight: float) -> Column:
        bits = F.shiftrightunsigned(F.xxhash64(F.lit(shard), text), 11).cast("double")
        return F.struct((-F.lit(float(weight)) / F.log((bits + 0.5) / F.lit(float(1 << 53)))).alias("draw"), F.lit(shard).alias("shard"))

    return F.array_max(F.array(*[draw(s, w) for s, w in items if w > 0]))["shard"]


def shard_documents(
    docs: DataFrame, weights: Sequence[float], grown: Sequence[float], id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Place every document by its key alone.

    Returns ``doc_id``, ``size`` (UTF-8 bytes of the text, none for null, plus 1),
    ``text_crc32``, ``law`` (``key``), ``shard``, ``slot`` (its place in the shard,
    from 0 without gaps) and ``grown_shard`` (its shard under the weights ``grown``).
    Equal ids share a shard and have slots of their own.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    placed = docs.select(
        F.col(id_col).cast("long").alias("doc_id"),
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
        rendezvous(F.col(id_col), weights).cast("int").alias("shard"),
        rendezvous(F.col(id_col), grown).cast("int").alias("grown_shard"),
    )
    return slots_within_groups(placed, ["shard"], "doc_id", "slot").select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"
    )

"""Exact de-duplication against a digest index that outlives the run.

The index is a Parquet table bucketed and sorted by the digest of the
normalised text. New documents are first reduced to one keeper per digest, then
anti-joined with the index by sort-merge (the index side needs neither shuffle
nor sort), and the new keepers are appended to it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from verdure.llm.common import stored
from verdure.session import shared_root

#: Characters that do not count when texts are compared: blank, tab to carriage return.
IGNORED = " \t\n\x0b\f\r"


def text_digest(text: Column) -> Column:
    """Lower-case hex SHA-256 of the text without white space; null counts as empty."""
    return F.sha2(F.translate(F.coalesce(text, F.lit("")), IGNORED, "").cast("binary"), 256)


class DigestIndex:
    """Digests of all texts kept so far, each with the id of the document that stays."""

    def __init__(self, spark: SparkSession, location: str | None = None, buckets: int | None = None):
        """Open the index at ``location``, or start one there. ``buckets`` must stay the
        same for the life of an index; by default it is the session's number of shuffle partitions."""
        self.spark = spark
        self.location = location or f"{shared_root(spark)}/verdure/digests-{uuid.uuid4().hex[:12]}"
        self.name = f"digest_index_{uuid.uuid5(uuid.NAMESPACE_URL, self.location).hex}"
        buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} (digest STRING, keep_id BIGINT) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{self.location}'"
        )
        self.buckets = buckets

    def rows(self) -> DataFrame:
        return self.spark.table(self.name)

    def add(self, keepers: DataFrame) -> None:
        """Append keepers (``digest``, ``keep_id``; one row per digest) whose digest is new."""
        known = self.rows().select("digest").hint("merge")
        fresh = keepers.select("digest", "keep_id").join(known, "digest", "left_anti")
        # rows of a bucket meet in one task, so that each append adds one file per bucket
        fresh = stored(fresh, "new-digests")
        fresh.repartition(self.buckets, "digest").write.insertInto(self.name)


def deduplicate(
    docs: DataFrame, index: DigestIndex, id_col: str = "doc_id", text_col: str = "text", first_by: str | None = None
) -> DataFrame:
    """One row per document: ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.

    Texts are equal if they are identical without white space; null counts as
    empty. Of equal texts in ``docs`` the longest original stays (most code
    points), then the smallest ``first_by`` if given, then the smallest id. A text that the index already holds keeps
    the index's document, so all its new copies go. ``group_size`` counts this
    batch. Rows with the same id and text are counted singly; all are reported.
    """
    text = F.col(text_col).cast("string")
    batch = stored(
        docs.select(
            F.col(id_col).cast("long").alias("doc_id"),
            text_digest(text).alias("text_sha256"),
            F.coalesce(F.char_length(text), F.lit(0)).alias("_length"),
            F.col(first_by or id_col).alias("_order"),
        ),
        "digests",
    )
    groups = batch.groupBy("text_sha256").agg(
        F.min(F.struct(-F.col("_length"), "_order", "doc_id"))["doc_id"].alias("_first"), F.count(F.lit(1)).alias("group_size")
    )
    index.add(groups.select(F.col("text_sha256").alias("digest"), F.col("_first").alias("keep_id")))
    keepers = groups.join(index.rows().withColumnRenamed("digest", "text_sha256"), "text_sha256")
    return batch.join(keepers, "text_sha256").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )

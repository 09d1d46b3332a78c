"""From raw documents to packed training sequences, in five stages.

Each stage takes what its predecessor kept, is written as Parquet, and is read
again by the next, so a stopped run loses one stage at most. All but the last
return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdure.llm import exact_dedup, jaccard, language, packing, quality
from verdure.llm.common import stored, table
from verdure.llm.queries import KEEP_FROM, SEQUENCE_TOKENS, vocabulary

ROW = "_row_key"
#: Words that a packing worker remembers: half the usual, since the executors' heaps have grown in the stages before.
KNOWN_PIECES = 500_000

def _keyed(docs: DataFrame) -> DataFrame:
    """The documents with a key of their own for every row, stored so that it stays the same:
    ids can be missing, and a load delivered twice repeats them."""
    return stored(docs.withColumn(ROW, F.monotonically_increasing_id()), "keyed-documents")


def _only(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """The rows whose key is in ``keys``, without the key."""
    return rows.join(keys, ROW, "left_semi").drop(ROW)


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality vote rejects."""
    model = None if docs.isEmpty() else quality.learn_quality(docs, table(spark, folder, "labels"), F.lit(True))
    return quality.score_quality(docs, model).where(F.col("quality_score") >= KEEP_FROM).select(docs.columns)


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are in no language: without text or without a letter."""
    model = None if docs.isEmpty() else language.learn_languages(docs, F.lit(True))
    return language.identify_languages(docs, model).where(F.col("lang_pred") != language.UNKNOWN).select(docs.columns)


def without_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one of the documents with equal text."""
    rows = _keyed(docs)
    found = exact_dedup.deduplicate(rows, exact_dedup.DigestIndex(spark), id_col=ROW, first_by="doc_id")
    return _only(rows, found.where("kept").select(F.col("doc_id").alias(ROW)))


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each group of similar ones."""
    rows = _keyed(docs)
    groups = jaccard.similar_documents(rows, id_col=ROW).select(F.col("doc_id").alias(ROW), "component_id")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", ROW))[ROW].alias(ROW)
    return _only(rows, groups.join(rows.select(ROW, "doc_id"), ROW).groupBy("component_id").agg(first).select(ROW))


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack what is left into training sequences, a row per piece."""
    pieces = packing.token_pieces(docs, vocabulary("byte_bpe_50k.json"), SEQUENCE_TOKENS, known_pieces=KNOWN_PIECES)
    return packing.pack(stored(pieces, "token-pieces"), SEQUENCE_TOKENS)


STAGES = [
    ("quality", good_quality),
    ("language", known_language),
    ("exact copies", without_copies),
    ("near copies", without_near_copies),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's ``documents``; returns the packed pieces."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), f"corpus-{name.replace(' ', '-')}")
    return docs

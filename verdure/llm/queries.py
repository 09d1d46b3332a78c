"""Corpus jobs over a folder of tables: one function of (spark, folder) per job."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdure.llm import (
    bpe, exact_dedup, filter_audit, html, jaccard, labelled_pages, language, neighbours, packing, quality, sentence_pieces, sharding, token_files,
)
from verdure.llm.common import table

SEQUENCE_TOKENS = 2048
KEEP_FROM = 0.3  #: quality score from which a document is kept


def vocabulary(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file; the folder defaults to TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _remainder(column: str, by: int):
    return F.pmod(F.crc32(F.col(column).cast("string").cast("binary")), F.lit(by))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into training sequences, a row per piece."""
    pieces = packing.token_pieces(table(spark, folder, "documents"), vocabulary("byte_bpe_50k.json"), SEQUENCE_TOKENS)
    return packing.pack(packing.stored(pieces, "token-pieces"), SEQUENCE_TOKENS)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from four fifths of the labels."""
    docs = table(spark, folder, "documents")
    # an empty table has nothing to learn from, and nothing to score
    model = None if docs.isEmpty() else quality.learn_quality(docs, table(spark, folder, "labels"), _remainder("doc_id", 5) != 0)
    return quality.score_quality(docs.select("doc_id", "text"), model).select(
        "doc_id",
        (_remainder("doc_id", 5) == 0).alias("held_out"),
        F.col("quality_score").alias("score"),
        (F.col("quality_score") >= KEEP_FROM).cast("int").alias("predicted"),
    )


def token_archive(spark: SparkSession, folder: str) -> DataFrame:
    """All documents written as token files in id order and read back."""
    files = token_files.write_token_files(table(spark, folder, "documents"), vocabulary("word_bpe_49k.json"), end_id=2)
    return token_files.read_token_files(files)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Main language of every document, learned from three quarters of them."""
    docs = table(spark, folder, "documents")
    held_out = _remainder("doc_id", 4) == 2
    model = None if docs.isEmpty() else language.learn_languages(docs, ~held_out)
    found = language.identify_languages(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", F.col("lang_score").alias("score"), "languages")


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are copies of which, against a fresh digest index."""
    return exact_dedup.deduplicate(table(spark, folder, "documents"), exact_dedup.DigestIndex(spark))


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded and decoded, as digests."""
    return bpe.encoding_digests(table(spark, folder, "documents"), vocabulary("word_bpe_49k.json"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents dealt to eight shards by id, and where they would go with nine."""
    return sharding.shard_documents(table(spark, folder, "documents"), [1.0] * 8, [1.0] * 9)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    model = html.learn_main_text(labelled_pages.labelled_pages())
    return html.extract_main_text(table(spark, folder, "pages").select("page_id", "url", "html"), model)


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents linked by similar wording."""
    return jaccard.similar_documents(table(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty nearest vectors of every twentieth one."""
    vectors = table(spark, folder, "embeddings")
    return neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five text filters remove from every language's documents, in every order."""
    return filter_audit.audit_filters(filter_audit.filter_failures(table(spark, folder, "documents")), table(spark, folder, "labels"))


def piece_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded into sentence pieces and decoded, as digests."""
    return sentence_pieces.piece_digests(table(spark, folder, "documents"), vocabulary("piece_bpe_32k.model"))

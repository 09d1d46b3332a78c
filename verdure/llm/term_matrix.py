"""A sparse document-term matrix in shards of rows, over one dictionary of all words.

A word's id is a hash of it, so every task encodes by the same dictionary without looking words
up elsewhere. Where two words of the corpus share a hash, all but one get an id of their own; the
dictionary, which holds every distinct word, shows which these are. With 63 bits that is a handful even among billions of words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from verdure.llm.common import slices

SHARD_BYTES = 2 << 20  #: text of one shard, small for the sake of a task's memory; but for a longer text, which has its own


@dataclass
class TermMatrix:
    """``shards``: one row each, with ``docs`` (the rows' other columns), ``ends`` (where each row's entries
    end), ``terms`` (each entry's word id, every word once a row) and ``counts``. ``dictionary``: ``word``, ``term``."""

    shards: DataFrame
    dictionary: DataFrame

    def row_totals(self) -> DataFrame:
        """The documents' other columns with ``n_words`` (row sum) and ``n_distinct`` (entries of the row)."""
        docs = self.shards.schema["docs"].dataType.elementType
        schema = T.StructType([T.StructField("doc", docs), T.StructField("n_words", T.LongType()), T.StructField("n_distinct", T.LongType())])

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for i in range(batch.num_rows):
                    ends, counts = (batch.column(c)[i].values.to_numpy(zero_copy_only=False) for c in ("ends", "counts"))
                    sums = np.diff(np.append(0, np.cumsum(counts, dtype=np.int64))[np.append(0, ends)])
                    rows = [batch.column("docs")[i].values, pa.array(sums), pa.array(np.diff(ends, prepend=0).astype(np.int64))]
                    yield pa.RecordBatch.from_arrays(rows, schema.names)

        return self.shards.select("docs", "ends", "counts").mapInArrow(run, schema).select("doc.*", "n_words", "n_distinct")


def _coded_words(texts: pa.Array) -> tuple[np.ndarray, pa.DictionaryArray]:
    """The words of some texts, one after another: the number of each one's text, and the word by a dictionary of their own."""
    words = pc.ascii_split_whitespace(texts.cast(pa.large_string()).fill_null(""))
    solid = pc.greater(pc.binary_length(pc.list_flatten(words)), 0)
    text = pc.list_parent_indices(words).filter(solid).to_numpy(zero_copy_only=False)
    return text.astype(np.int64), pc.list_flatten(words).filter(solid).dictionary_encode()


def _hashes(words: pa.Array, bits: int) -> np.ndarray:
    own = np.fromiter(map(xxhash.xxh3_64_intdigest, words.cast(pa.large_binary()).to_pylist()), np.uint64, len(words))
    return (own >> np.uint64(64 - bits)).astype(np.int64)


def _dictionary(docs: DataFrame, text_col: str, bits: int) -> DataFrame:
    """All distinct words with their hashes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", SHARD_BYTES):
                words = _coded_words(part.column("text"))[1].dictionary
                yield pa.RecordBatch.from_arrays([words.cast(pa.string()), pa.array(_hashes(words, bits))], ["word", "term"])

    return docs.select(F.col(text_col).cast("string").alias("text")).mapInArrow(run, "word string, term long").distinct()


def _renamed(dictionary: DataFrame) -> dict[str, int]:
    """Ids below 0 for all but the first of the words that share a hash."""
    shared = [r["term"] for r in dictionary.groupBy("term").count().where("count > 1").select("term").collect()]
    if not shared:
        return {}
    rows = sorted((r["term"], r["word"]) for r in dictionary.where(F.col("term").isin(shared)).collect())
    later = [word for (before, _), (term, word) in zip(rows, rows[1:]) if before == term]
    return {word: ~i for i, word in enumerate(later)}


def term_matrix(docs: DataFrame, text_col: str = "text", bits: int = 63) -> TermMatrix:
    """The matrix of all documents; words are runs of characters other than blank and tab to carriage return, with their case.

    A null or empty text has a row without entries, and repeated documents have a row each. There
    must be a column beside the text. ``bits`` is the length of the words' hashes.
    """
    dictionary = _dictionary(docs, text_col, bits)
    renamed = _renamed(dictionary)
    others = T.StructType([f for f in docs.schema.fields if f.name != text_col])
    schema = T.StructType([
        T.StructField("docs", T.ArrayType(others, False)), T.StructField("ends", T.ArrayType(T.IntegerType(), False)),
        T.StructField("terms", T.ArrayType(T.LongType(), False)), T.StructField("counts", T.ArrayType(T.IntegerType(), False)),
    ])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", SHARD_BYTES):
                text, words = _coded_words(part.column("text"))
                ids = _hashes(words.dictionary, bits)
                if renamed:
                    ids = np.array([renamed.get(w, i) for w, i in zip(words.dictionary.to_pylist(), ids.tolist())], np.int64)
                entries, counts = np.unique((text << 32) | words.indices.to_numpy(zero_copy_only=False), return_counts=True)
                ends = np.searchsorted(entries, np.arange(1, part.num_rows + 1) << 32).astype(np.int32)
                columns = [part.column("doc"), pa.array(ends), pa.array(ids[entries & 0xFFFFFFFF]), pa.array(counts.astype(np.int32))]
                yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(pa.array([0, len(c)], pa.int32()), c) for c in columns], schema.names)

    if renamed:
        names = dictionary.sparkSession.createDataFrame(list(renamed.items()), "word string, other long")
        dictionary = dictionary.join(names, "word", "left").select("word", F.coalesce("other", "term").alias("term"))
    rows = docs.select(F.struct(*others.names).alias("doc"), F.col(text_col).cast("string").alias("text"))
    return TermMatrix(rows.mapInArrow(run, schema), dictionary)

"""What each of five text filters removes, in every order in which they can be applied."""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verdure.llm.common import stored
from verdure.llm.term_matrix import term_matrix

FILTERS = "ABCDE"
LEAST_WORDS = 100
LEAST_DISTINCT = 80  #: percent of a text's words that must differ
MOST_CAPITALS = 10  #: percent of a text's characters that may be A-Z
CODE_SIGNS = "[#$%&*|]"


def filter_failures(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_col: str = "lang") -> DataFrame:
    """Per document: ``doc_id``, ``part`` (null: empty) and ``failed``, a number with a bit for each filter that it fails.

    Bit 0: fewer than 100 words. Bit 1: under 80 % distinct words. Bit 2: more than 10 % capitals A-Z.
    Bit 3: one of ``#$%&*|``. Bit 4: the same text under a smaller id. Null texts are empty, and
    copies of each other. Rows that repeat an id are not copies of each other, and a row without id
    is nobody's copy.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    signs = (100 * F.regexp_count(text, F.lit("[A-Z]")) > MOST_CAPITALS * F.char_length(text)).cast("int") * 4 + text.rlike(CODE_SIGNS).cast("int") * 8
    chosen = docs.select(
        F.col(id_col).cast("long").alias("doc_id"),
        F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"),
        signs.alias("signs"),
        F.unhex(F.sha2(text.cast("binary"), 256)).alias("digest"),
        text.alias("text"),
    )
    rows = stored(term_matrix(chosen).row_totals(), "document-totals")
    first = rows.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    short = (F.col("n_words") < LEAST_WORDS).cast("int")
    repetitive = (100 * F.col("n_distinct") < LEAST_DISTINCT * F.col("n_words")).cast("int") * 2
    copy = (F.col("first").isNull() & F.col("doc_id").isNotNull()).cast("int") * 16
    # joined by both columns, so that copies of one text are spread
    return rows.join(first, ["digest", "doc_id"], "left").select("doc_id", "part", (short + repetitive + F.col("signs") + copy).alias("failed"))


def _outcomes() -> list[tuple]:
    """For every order, step and set of failed filters, what becomes of such a document at that step."""
    bits = {f: 1 << i for i, f in enumerate(FILTERS)}
    orders = list(permutations(FILTERS))
    rows = []
    for order in orders:
        before = 0
        for step, own in enumerate(order, 1):
            bit = bits[own]
            for failed in range(1 << len(FILTERS)):
                fails, gone = bool(failed & bit), bool(failed & before)
                # each of the failed filters comes first in an equal share of the orders
                share = len(orders) // failed.bit_count() if fails else 0
                kept = not failed & (before | bit)
                rows.append((failed, "".join(order), step, int(kept), int(fails and not gone), int(fails and gone), int(failed == bit), share))
            before |= bit
    return rows


def audit_filters(failures: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per ``part``, ``filter_order`` and ``step`` with what the step's filter does there.

    ``failures`` is what :func:`filter_failures` returns; ``labels`` has ``doc_id``, ``quality`` and ``toxic``
    (0 or 1; of repeated ids the larger). ``kept``, ``removed``, ``redundant`` (failed, but removed earlier),
    ``unique_fails`` (failed by no other filter's standard), ``good_lost``, ``toxic_lost`` and ``shapley`` (removed by this filter in all
    orders together). No documents give no rows.
    """
    marks = labels.groupBy("doc_id").agg(F.max("quality").alias("quality"), F.max("toxic").alias("toxic"))
    counts = (
        failures.join(marks, "doc_id", "left")
        .groupBy("part", "failed")
        .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("quality") == 1).alias("good"), F.count_if(F.col("toxic") == 1).alias("toxic"))
    )
    outcomes = failures.sparkSession.createDataFrame(
        _outcomes(), "failed int, filter_order string, step int, kept int, removed int, redundant int, sole int, share int"
    )
    n = F.col("n")
    return counts.join(outcomes, "failed").groupBy("part", "filter_order", "step").agg(
        *[F.sum(n * F.col(c)).alias(c) for c in ("kept", "removed", "redundant")],
        F.sum(n * F.col("sole")).alias("unique_fails"),
        F.sum(F.col("good") * F.col("removed")).alias("good_lost"),
        F.sum(F.col("toxic") * F.col("removed")).alias("toxic_lost"),
        F.sum(n * F.col("share")).alias("shapley"),
    )

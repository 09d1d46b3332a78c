from __future__ import annotations

import re
from itertools import permutations

import pytest

from verdure.llm.filter_audit import audit_filters, filter_failures
from verdure.llm.term_matrix import term_matrix

PLAIN = " ".join(f"word{i}" for i in range(120))
#: Made up for the tests; one text a filter, texts that fail several, copies and gaps.
ROWS = [
    (1, PLAIN, "en"), (2, PLAIN, "de"), (3, "too short", "en"), (4, "again " * 150, "en"), (5, PLAIN.upper(), "en"),
    (6, PLAIN + " #", "en"), (7, "A # A", None), (8, None, "en"), (9, "", ""), (None, PLAIN, "en"), (7, "A # A", None), (10, PLAIN + " \x1c\x85x", "fr"),
]


def _docs(spark):
    return spark.createDataFrame([(*r, 0) for r in ROWS], "doc_id long, text string, lang string, failed int")


def _failed(doc_id, text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    copy = doc_id is not None and any(i is not None and i < doc_id and (t or "") == text for i, t, _ in ROWS)
    capitals = len(re.findall("[A-Z]", text))
    return [len(words) < 100, 100 * len(set(words)) < 80 * len(words), 100 * capitals > 10 * len(text), bool(re.search("[#$%&*|]", text)), copy]


def test_failures_and_every_order_equal_a_plain_count(spark):
    expected = sorted((r[0] or 0, r[2] or "", sum(f << i for i, f in enumerate(_failed(*r[:2])))) for r in ROWS)
    failures = filter_failures(_docs(spark))
    assert sorted((r["doc_id"] or 0, r["part"], r["failed"]) for r in failures.collect()) == expected
    labels = spark.createDataFrame([(3, 1, 0), (4, 0, 1), (5, 1, 1), (5, 0, None)], "doc_id long, quality int, toxic int")
    found = {(r["part"], r["filter_order"], r["step"]): r for r in audit_filters(failures, labels).collect()}
    assert len(found) == 600 * len({part for _, part, _ in expected})
    removed = {}
    for order in permutations(range(5)):
        left = [e for e in expected if e[1] == "en"]
        for step, own in enumerate(order, 1):
            out = [e for e in left if e[2] >> own & 1]
            left = [e for e in left if e not in out]
            row = found["en", "".join("ABCDE"[i] for i in order), step]
            assert (row["kept"], row["removed"]) == (len(left), len(out))
            assert row["redundant"] == sum(e[1] == "en" and e[2] >> own & 1 for e in expected) - len(out)
            assert row["good_lost"] == sum(e[0] in (3, 5) for e in out) and row["toxic_lost"] == sum(e[0] in (4, 5) for e in out)
            removed[own] = removed.get(own, 0) + len(out)
    assert {i: found["en", "ABCDE", i + 1]["shapley"] for i in range(5)} == removed
    assert audit_filters(failures.limit(0), labels).count() == 0


@pytest.mark.parametrize("bits", [63, 1])  # with one bit, most words share a hash
def test_matrix_entries_are_the_words_counts(spark, bits):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(["b a\tb ", None, "c", "a A"])], "doc_id long, text string").repartition(2)
    matrix = term_matrix(docs, bits=bits)
    words = {r["term"]: r["word"] for r in matrix.dictionary.collect()}
    assert sorted(words.values()) == ["A", "a", "b", "c"]
    found = {}
    for shard in matrix.shards.collect():
        for doc, start, end in zip(shard["docs"], [0, *shard["ends"]], shard["ends"]):
            found[doc["doc_id"]] = {words[t]: n for t, n in zip(shard["terms"][start:end], shard["counts"][start:end])}
    assert found == {0: {"a": 1, "b": 2}, 1: {}, 2: {"c": 1}, 3: {"a": 1, "A": 1}}


def test_a_shard_holds_little_text(spark):
    docs = spark.createDataFrame([(i, "some words " * 50_000) for i in range(8)], "doc_id long, text string").coalesce(1)
    assert [len(r["docs"]) for r in term_matrix(docs).shards.select("docs").collect()] == [3, 3, 2]

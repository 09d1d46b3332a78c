"""Corpus operators against plain, exhaustive versions on small rows. All rows are made up for the tests."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

import numpy as np
from pyspark.sql import functions as F

from verdure.llm import exact_dedup, html, labelled_pages, language, neighbours, packing


def test_labels_are_the_best_of_all_labellings():
    model = html.learn_main_text(labelled_pages.labelled_pages())
    rng = random.Random(3)
    for _ in range(40):
        tags = rng.choices(["p", "div", "li", "h2", "footer", "article"], k=rng.randint(1, 9))
        blocks = html.leaf_blocks("".join(f"<{t} class={rng.choice(['nav', 'story', 'x'])}>{'word ' * rng.randint(1, 30)}.</{t}>" for t in tags))
        gains = model.emissions(blocks)

        def score(labels):
            return sum(g for g, on in zip(gains, labels) if on) + sum(model.steps[a, b] for a, b in zip(labels, labels[1:]))

        best = max(score(labels) for labels in itertools.product((0, 1), repeat=len(blocks)))
        assert abs(score([int(x) for x in model.label(blocks)]) - best) < 1e-9


def test_deeply_nested_pages_take_time_by_their_length():
    blocks = html.leaf_blocks("<div class=a>word <b>" * 50_000)  # never closed
    assert len(blocks) == 50_000 and set(blocks[-1].path.all()) == {"<div", "a"}


def test_copies_are_grouped_as_a_dictionary_groups_them(spark):
    rng = random.Random(4)
    texts = [rng.choice([None, "".join(rng.choices("ab \t\n é", k=rng.randint(0, 5)))]) for _ in range(400)]
    groups: dict[str, list[int]] = {}
    for i, text in enumerate(texts):
        groups.setdefault(re.sub(r"[ \t-\r]", "", text or ""), []).append(i)
    expected = set()
    for text, own in groups.items():
        keep = min(own, key=lambda i: (-len(texts[i] or ""), i))
        expected |= {(i, keep, len(own), i == keep, hashlib.sha256(text.encode()).hexdigest()) for i in own}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = exact_dedup.deduplicate(docs, exact_dedup.DigestIndex(spark)).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
    assert {tuple(r) for r in found.collect()} == expected


def _exact(vectors, ids, query, count):
    scores = vectors @ vectors[query]
    scores[query] = -np.inf
    return set(ids[np.lexsort((ids, -scores))[:count]])


def test_neighbours_among_vectors_of_very_uneven_length_and_of_rare_dimensions(spark):
    rng = np.random.default_rng(6)
    x = rng.normal(size=(4000, 16))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    x[0] *= 50  # one vector far longer than all others
    x[1:600] *= rng.uniform(0.001, 4, (599, 1))
    short = rng.normal(size=(30, 3))
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(10_000 + i, v.tolist()) for i, v in enumerate(short)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found: dict[int, set[int]] = {}
    for r in neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 40 = 0")).collect():
        found.setdefault(r["query_id"], set()).add(r["vec_id"])
    assert len(found) == 101 and all(len(own) == 20 for own in found.values())
    hits = sum(len(found[q] & _exact(x, np.arange(4000), q, 20)) for q in range(0, 4000, 40))
    assert hits >= 0.9 * 20 * 100
    assert found[10_000] == _exact(short, 10_000 + np.arange(30), 0, 20)


def test_a_language_is_learned_from_its_different_texts(spark):
    # nine of ten rows of each language are one copied text
    rng = random.Random(7)
    words = {"x": "abcdefg", "y": "tuvwxyz"}

    def text(lang):
        return " ".join("".join(rng.choices(words[lang], k=5)) for _ in range(30))

    rows = [(text(lang), lang) for lang in words for _ in range(50)] + [("same " * 9, lang) for lang in words for _ in range(450)]
    model = language.learn_languages(spark.createDataFrame(rows, "text string, lang string"), F.lit(True), per_language=40)
    fresh = spark.createDataFrame([(text(lang), lang) for lang in words for _ in range(20)], "text string, lang string")
    assert language.identify_languages(fresh, model).where("lang_pred <> lang").isEmpty()
    assert model.names == ["x", "y"]


def _fewest_bins(lengths, capacity):
    """The fewest bins, by trying each item in every bin."""
    best = len(lengths)

    def place(i, free):
        nonlocal best
        if len(free) >= best:
            return
        if i == len(lengths):
            best = len(free)
            return
        for room in {f for f in free if f >= lengths[i]}:
            at = free.index(room)
            place(i + 1, [*free[:at], room - lengths[i], *free[at + 1 :]])
        place(i + 1, [*free, capacity - lengths[i]])

    place(0, [])
    return best


def test_bound_never_exceeds_the_fewest_bins_and_best_fit_is_close():
    rng = random.Random(8)
    for _ in range(200):
        lengths = sorted(rng.choices(range(1, 21), k=rng.randint(1, 8)), reverse=True)
        fewest = _fewest_bins(lengths, 20)
        assert packing.lower_bound(np.bincount(lengths, minlength=21)) <= fewest
        assert fewest <= packing.best_fit_decreasing(np.array(lengths), 20)[2] <= fewest + 1


def test_partitions_exchange_pieces_until_few_bins_are_left(spark):
    rng = random.Random(9)
    lengths = [rng.choice([31, 33, 47, 17, 5, 64]) for _ in range(3000)]
    pieces = spark.createDataFrame(list(enumerate(lengths)), "doc_id long, length long")
    rows = packing.pack(pieces, 64, group_size=60).collect()
    assert sorted(r["doc_id"] for r in rows) == list(range(3000))
    bins: dict[int, list[tuple[int, int]]] = {}
    for r in rows:
        bins.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for own in bins.values():
        own.sort()
        assert own[0][0] == 0 and own[-1][0] + own[-1][1] <= 64 and all(a + n == b for (a, n), (b, _) in zip(own, own[1:]))
    alone = packing.best_fit_decreasing(np.array(lengths), 64)[2]  # all in one partition
    assert len(bins) <= 1.005 * alone, (len(bins), alone)

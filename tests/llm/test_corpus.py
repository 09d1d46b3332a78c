"""Corpus operators against brute force, the tokenizers library, round trips and held-out rows."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from verdure.llm import bpe, exact_dedup, html, jaccard, labelled_pages, language, neighbours, packing, quality, sharding, token_files

#: Made up for the tests: odd texts that every operator must take.
ODD = [None, "", "   \n\t ", "one", "Two words", "a<|endoftext|> b  <|endoftext|>  c", "ΟΔΟΣ Σ'S don't", "é́ 日本語 ½ 🙂", "aaaa" * 300, "same text", "same  text", "same text"]
DOCS = "doc_id long, text string, id string, _text string"


def _docs(spark, texts):
    return spark.createDataFrame([(i, t, None, "x") for i, t in enumerate(texts)], DOCS)


def _vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _library(name):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(_vocabulary(name))


def _words(rng, n):
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(1, 7))) for _ in range(n))


def test_bpe_equals_the_library(spark):
    library = _library("word_bpe_49k.json")
    for row in bpe.encode_documents(_docs(spark, ODD), _vocabulary("word_bpe_49k.json")).collect():
        ids = library.encode(ODD[row["doc_id"]] or "", add_special_tokens=False).ids
        assert row["ids"] == ids
        assert row["decoded"] == library.decode(ids, skip_special_tokens=False)
    assert bpe.encoding_digests(_docs(spark, []), _vocabulary("word_bpe_49k.json")).count() == 0


def test_token_files_read_back_in_order(spark, scratch):
    library, at = _library("word_bpe_49k.json"), 0
    files = token_files.write_token_files(_docs(spark, ODD), _vocabulary("word_bpe_49k.json"), 2, folder=scratch)
    for row, text in zip(sorted(token_files.read_token_files(files).collect()), ODD, strict=True):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        assert tuple(row)[1:] == (at, len(ids), zlib.crc32(ids))
        at += len(ids)
    assert token_files.read_token_files(token_files.write_token_files(_docs(spark, []), _vocabulary("word_bpe_49k.json"), 2)).count() == 0


def test_token_file_reads_single_documents_and_notices_damage(scratch):
    path = f"{scratch}/a.tok"
    writer = token_files.TokenFileWriter(path, frame_tokens=10)
    for i in range(50):
        writer.add(2 * i, np.arange(i, dtype=np.uint32))
    assert len(writer.close()) > 5
    assert [(i, t.tolist()) for i, t in token_files.read_token_file(path, [8, 9, 60])] == [(8, [0, 1, 2, 3]), (60, list(range(30)))]
    with open(path, "r+b") as file:
        file.write(b"\0\0")
    with pytest.raises(ValueError):
        list(token_files.read_token_file(path))


def test_packing_loses_nothing_and_needs_few_sequences(spark):
    rng = random.Random(1)
    docs = _docs(spark, [*ODD, *[_words(rng, rng.randint(1, 90)) for _ in range(300)]])
    pieces = packing.token_pieces(docs, _vocabulary("byte_bpe_50k.json"), 64)
    rows = packing.pack(pieces, 64, group_size=100).collect()
    library = _library("byte_bpe_50k.json")
    tokens = {r["doc_id"]: [*library.encode(r["text"] or "", add_special_tokens=False).ids, 0] for r in docs.collect()}
    places = {}
    for r in rows:
        own = np.array(tokens[r["doc_id"]][r["start"] : r["start"] + r["length"]], "<u4")
        assert len(own) == r["length"] <= 64 and zlib.crc32(own) == r["ids_crc32"]
        places.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    assert sum(r["length"] for r in rows) == sum(map(len, tokens.values()))
    for own in places.values():
        assert [a for a, _ in sorted(own)] == [0, *np.cumsum([n for _, n in sorted(own)])[:-1]]
    assert len(places) <= 1.02 * sum(map(len, tokens.values())) / 64 + 1
    assert packing.pack(pieces.limit(0), 64).count() == 0


def test_lower_bound_counts_large_items():
    counts = np.zeros(11, int)
    counts[6], counts[3] = 5, 1
    assert packing.lower_bound(counts) == 5
    assert packing.best_fit_decreasing(np.array([6, 6, 3, 6, 6, 6]), 10)[2] == 5


def test_exact_copies_and_a_second_batch(spark):
    rows = exact_dedup.deduplicate(_docs(spark, ODD), index := exact_dedup.DigestIndex(spark, buckets=4)).collect()
    by_id = {r["doc_id"]: r for r in rows}
    assert len(rows) == len(ODD)
    assert [by_id[i]["keep_id"] for i in (0, 1, 2, 9, 10, 11)] == [2, 2, 2, 10, 10, 10]
    assert by_id[9]["text_sha256"] == hashlib.sha256(b"sametext").hexdigest() and by_id[9]["group_size"] == 3
    later = spark.createDataFrame([(100, "same text"), (101, "new")], "doc_id long, text string")
    assert {r["doc_id"]: r["keep_id"] for r in exact_dedup.deduplicate(later, index).collect()} == {100: 10, 101: 101}
    assert index.rows().count() == index.rows().select("digest").distinct().count()


def _shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_similar_documents_equal_brute_force(spark):
    rng = random.Random(3)
    texts = list(ODD)
    for _ in range(12):
        base = _words(rng, rng.randint(5, 150)).split()
        for _ in range(15):  # near copies around the limit, so that some link only through others
            own = list(base)
            for _ in range(rng.randint(0, max(1, len(own) // 25))):
                own[rng.randrange(len(own))] = _words(rng, 1)
            texts.append(" ".join(own))
    sets, root = [_shingles(t) for t in texts], list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in jaccard.similar_documents(_docs(spark, texts)).collect()}
    assert found == {i: (len(s), root[i]) for i, s in enumerate(sets)}


def test_similar_documents_of_empty_tables(spark):
    assert jaccard.similar_documents(_docs(spark, [])).count() == 0
    assert jaccard.similar_documents(_docs(spark, [None, ""])).count() == 2


def test_neighbours_reach_recall_and_skip_unusable_vectors(spark):
    x = np.random.default_rng(2).normal(size=(3000, 16)).astype(np.float32)
    x[5:9] = x[4]
    odd = [(9001, None), (9002, [0.0] * 16), (9003, [float("nan")] * 16), (9004, [None] * 16), (9005, [1.0])]
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)] + odd, "vec_id long, embedding array<float>")
    found = neighbours.nearest_neighbours(rows, rows.where("vec_id % 100 IN (4, 1)"), 10).collect()
    got = {}
    for r in sorted(found, key=lambda r: r["rank"]):
        got.setdefault(r["query_id"], []).append(r["vec_id"])
    hits = 0
    for q, ids in got.items():
        scores = x.astype(float) @ x[q].astype(float)
        scores[q] = -np.inf
        hits += len(set(np.lexsort((np.arange(3000), -scores))[:10]) & set(ids))
    assert len(got) == 60 and hits >= 0.9 * 600
    few = rows.where("vec_id < 4")
    assert neighbours.nearest_neighbours(few, few, 10).count() == 12
    assert neighbours.nearest_neighbours(rows.limit(0), rows.limit(0)).count() == 0


def test_shards_move_rows_only_into_a_new_one(spark):
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), F.lit("ä").alias("text"))
    rows = sharding.shard_documents(docs.unionByName(_docs(spark, ODD).select("doc_id", "text")), [1, 1, 2], [1, 1, 2, 1]).collect()
    shares = np.bincount([r["shard"] for r in rows]) / len(rows)
    assert abs(shares - [0.25, 0.25, 0.5]).max() < 0.04
    assert all(r["grown_shard"] in (r["shard"], 3) for r in rows)
    for shard in range(3):
        slots = sorted(r["slot"] for r in rows if r["shard"] == shard)
        assert slots == list(range(len(slots)))


def test_languages_on_held_out_rows_and_mixtures(spark, mid_dir):
    docs = spark.read.parquet(f"{mid_dir}/documents.parquet")
    model = language.learn_languages(docs, F.col("doc_id") % 2 == 0)
    found = language.identify_languages(docs.where("doc_id % 2 = 1 AND length(text) > 100"), model)
    right, n = found.select(F.count_if(F.col("lang") == F.col("lang_pred")), F.count(F.lit(1))).first()
    assert right >= 0.97 * n
    a, b = (docs.where(f"lang = '{lang}' AND length(text) > 2000").orderBy("doc_id").first()["text"][:2000] for lang in ("de", "es"))
    rows = language.identify_languages(_docs(spark, [a + " " + b, "12 !", *ODD]), model).orderBy("doc_id").collect()
    assert set(rows[0]["languages"]) == {"de", "es"} and abs(rows[0]["languages"]["de"] - 0.5) < 0.15
    assert [r["lang_pred"] for r in rows[1:5]] == ["und"] * 4
    with pytest.raises(ValueError):
        language.learn_languages(docs, F.lit(False))


def test_mixtures_hold_as_many_languages_as_a_text():
    rng = np.random.default_rng(5)
    likelihoods = rng.dirichlet(np.full(language.FEATURES, 0.1), 6).astype(np.float32) + 1e-7
    model = language.LanguageModel(list("abcdef"), likelihoods / likelihoods.sum(1, keepdims=True))
    own = [[0], [1, 2], [0, 2, 3, 5], [0, 1, 2, 3, 4, 5]]
    counts = np.array([sum(rng.multinomial(1500, model.likelihoods[i] / model.likelihoods[i].sum(dtype=float)) for i in some) for some in own])
    shares = model.mixtures(counts)
    assert [np.flatnonzero(s).tolist() for s in shares] == own
    assert all(abs(s[some] - 1 / len(some)).max() < 0.05 for s, some in zip(shares, own))


def test_quality_on_held_out_rows(spark, mid_dir):
    docs, labels = (spark.read.parquet(f"{mid_dir}/{t}.parquet") for t in ("documents", "labels"))
    model = quality.learn_quality(docs, labels, F.col("doc_id") % 4 != 0)
    scored = quality.score_quality(docs, model).join(labels, "doc_id").where("doc_id % 4 = 0")
    right, n = scored.select(F.count_if((F.col("quality_score") >= 0.3).cast("int") == F.col("quality")), F.count(F.lit(1))).first()
    assert right >= 0.93 * n
    assert all(0 <= r["quality_score"] <= 1 for r in quality.score_quality(_docs(spark, ODD), model).collect())


def test_main_text_of_unseen_pages(spark):
    model = html.learn_main_text(labelled_pages.labelled_pages())
    blocks = [(b.main, label) for page in labelled_pages.labelled_pages(150, seed=77) for own in [html.leaf_blocks(page)] for b, label in zip(own, model.label(own))]
    assert np.mean([a == b for a, b in blocks]) > 0.97
    # made up for the test
    page = "<nav><a href=/>Home</a></nav><article><h1>A &amp;  b</h1><p>First\n part.<div class=ad>Buy</div><p>Last.</article><section id=comments><p>I disagree.</p></section><footer>(c)"
    rows = spark.createDataFrame([(1, page, "old"), (2, None, None), (3, "<script>if (a < b) {}", None)], "page_id long, html string, text string")
    assert [tuple(r) for r in html.extract_main_text(rows, model).orderBy("page_id").collect()] == [(1, "A & b\n\nFirst part.\n\nLast.", 25), (2, "", 0), (3, "", 0)]


def test_formulas_and_fallback_text_are_page_text():
    # made up for the test
    page = (
        "<article><p>Mass is <math><mi>m</mi></math> here.<p><object><p>A map of the dunes.</object><noscript>A still picture.</noscript>"
        "<svg><path d=M0/><text>North</text></svg><video src=a>A film of the tide.<p>The rest.<script>x()</script><textarea>Draft</textarea></article>"
    )
    text = " ".join(b.text for b in html.leaf_blocks(page))
    assert text == "Mass is m here. A map of the dunes. A still picture. North A film of the tide. The rest."


def test_pipeline_stages_keep_the_columns(spark, small_dir):
    import corpus_pipeline

    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    columns = docs.columns
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, small_dir)
        assert docs.columns == columns
    assert 0 < docs.count() < spark.read.parquet(f"{small_dir}/documents.parquet").count()


def test_pipeline_keeps_one_of_repeated_rows_and_of_rows_without_id(spark):
    import corpus_pipeline

    # made up for the test: a load delivered twice, an id used for two texts, and rows without an id
    texts = [" ".join(f"{word}{i}" for i in range(40)) for word in ("fern", "moss", "palm", "reed")]
    rows = [(7, texts[0]), (7, texts[0]), (7, texts[1]), (3, texts[1]), (None, texts[2]), (None, texts[2]), (None, texts[3])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    expected = sorted([(7, texts[0]), (3, texts[1]), (None, texts[2]), (None, texts[3])], key=lambda r: r[1])
    for stage in (corpus_pipeline.without_copies, corpus_pipeline.without_near_copies):
        kept = stage(spark, docs, "")
        assert kept.columns == docs.columns
        assert sorted(map(tuple, kept.collect()), key=lambda r: r[1]) == expected


def test_an_empty_table_and_clashing_columns(spark, small_dir, scratch):
    import corpus_pipeline
    from verdure.llm import queries

    for name in ("documents", "labels"):
        spark.read.parquet(f"{small_dir}/{name}.parquet").limit(0).write.parquet(f"{scratch}/{name}.parquet")
    for job in (queries.quality_scores, queries.document_languages, corpus_pipeline.run):
        assert job(spark, scratch).count() == 0
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    rows = docs.select("doc_id", "text", F.lit("own").alias("_text"), F.lit("own").alias("row"), F.lit("own").alias("letter"))
    scored = quality.score_quality(rows, quality.learn_quality(docs, spark.read.parquet(f"{small_dir}/labels.parquet"), F.lit(True)))
    found = language.identify_languages(scored, language.learn_languages(docs, F.lit(True)))
    assert found.where("_text = 'own' AND row = 'own' AND letter = 'own' AND lang_pred IS NOT NULL").count() == docs.count()

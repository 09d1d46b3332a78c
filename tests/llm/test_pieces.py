"""Token ids of texts through the table of known words."""

import os
import random

import pyarrow as pa
import pytest

from verdure.llm.common import text_bytes
from verdure.llm.packing import token_pieces
from verdure.llm.pieces import SPACED, TextEncoder, piece_starts, text_encoder


def _odd_texts() -> list[str | None]:
    """Made-up texts with every kind of white space, a special token's string and long runs."""
    parts = [*"abXé9$,\t\n\r\x0b \x85\xa0     　​ß漢😀", "  ", " word", "'ll", "<|endoftext|>"]
    draw = random.Random(5)
    return ["".join(draw.choices(parts, k=draw.choice([0, 1, 3, 40]))) for _ in range(1500)] + [None, "", " " * 3000, "x" * 20000]


def test_pieces_begin_where_the_pattern_finds_them():
    texts = _odd_texts()
    data, bounds = text_bytes(pa.array(texts))
    expected = []
    for text, at in zip(texts, bounds.tolist()):
        for piece in SPACED.findall(text or ""):
            expected.append(at)
            at += len(piece.encode())
    assert piece_starts(data, bounds).tolist() == expected


@pytest.mark.parametrize("known", [100, 100_000])
@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_equal_the_library(name, known, monkeypatch):
    texts = _odd_texts()
    encode = TextEncoder(os.path.join(os.environ["TOKENIZER_DIR"], name), known)
    for collide in (False, True):
        if collide:  # pieces of equal length then share a hash, and must not share ids
            monkeypatch.setattr("verdure.llm.pieces._hashes", lambda data, starts, sizes: sizes.astype("uint64"))
            encode.pieces._clear()
        for start in range(0, len(texts), 500):
            part = texts[start : start + 500]
            ids, bounds = encode(pa.array(part, pa.string()))
            own = [ids[a:b].tolist() for a, b in zip(bounds[:-1], bounds[1:])]
            assert own == encode._library([t or "" for t in part])


def test_new_words_go_to_the_library_many_at_a_time(monkeypatch):
    encode, sent = TextEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")), []
    library = encode._library
    monkeypatch.setattr(encode, "_library", lambda texts: sent.extend(texts) or library(texts))
    text = " ".join(f"made{i}up" for i in range(1000))
    ids, _ = encode(pa.array([text]))
    assert len(sent) < 50
    assert [ids.tolist()] == library([text])


def test_a_known_word_is_known_before_any_sign():
    encode = TextEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    text = "".join(f" madeup{sign}" for sign in ["", *"!#$%&()*+,-./:;<=>?@[]^_`{|}~"])
    ids, _ = encode(pa.array([text]))
    assert [ids.tolist()] == encode._library([text])
    assert sum("madeup" in piece for piece in bytes(encode.pieces.data).decode().split(" ")) == 1


def test_workers_keep_no_words_after_packing(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = spark.range(0, 400, 1, 4).selectExpr("id AS doc_id", "concat('made', id, 'up text') AS text")
    assert token_pieces(docs, path, 2048, known_pieces=5000).count() == 400

    def known(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"known": [len(text_encoder(path, 5000).pieces.codes)] * batch.num_rows})

    assert docs.select("doc_id").mapInArrow(known, "known long").where("known > 0").isEmpty()

from __future__ import annotations

import os
import random

import numpy as np
from sentencepiece import SentencePieceProcessor

from verdure.llm.sentence_pieces import encode_pieces, piece_digests, piece_model

#: Made up for the tests: texts that an encoder may trip over.
ODD = [None, "", " ", "   ", "\n", " the", "  a  b\tc\n ﬁ", "<s> </s> <0x0A>", "a▁b", "日本語 Å 🙂é", " " * 70 + "word" + " " * 33, "ab" * 2000, "a\0b"]


def _path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_ids_and_texts_equal_the_library(spark):
    library = SentencePieceProcessor(model_file=_path())
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(ODD)] + [(None, "no id", "x")], "doc_id long, text string, ids string")
    for row in encode_pieces(docs, _path()).where("doc_id IS NOT NULL").collect():
        ids = [library.bos_id(), *library.encode(ODD[row["doc_id"]] or ""), library.eos_id()]
        assert row["ids"] == ids and row["decoded"] == library.decode(ids)
    assert piece_digests(docs, _path()).count() == len(ODD) + 1
    assert piece_digests(docs.limit(0), _path()).count() == 0


def test_random_texts_and_random_ids_equal_the_library():
    rng, library, model = random.Random(4), SentencePieceProcessor(model_file=_path()), piece_model(_path())
    texts = ["".join(rng.choices("  \t\nnaeirst▁THE.'0é日🙂<x>", k=rng.randint(1, 50))) for _ in range(3000)]
    ids, bounds = model.encode(texts)
    for text, a, b in zip(texts, bounds[:-1], bounds[1:]):
        assert ids[a + 1 : b - 1].tolist() == library.encode(text)
    for _ in range(1000):
        own = [rng.choice([0, 1, 2, 259, 28705, rng.randrange(3, 259), rng.randrange(32000)]) for _ in range(rng.randint(0, 8))]
        assert model.decode(np.array(own, np.uint32)) == library.decode(own)

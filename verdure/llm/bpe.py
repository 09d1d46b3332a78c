"""Byte-pair encoding and decoding in batches, with numpy.

The symbols of many words lie in one flat array. Each round looks every
neighbouring pair up in the sorted merge table by binary search, finds each
word's lowest-ranked pair and merges it everywhere in the word. Words without
a mergeable pair leave the array, so later rounds are short.
"""

from __future__ import annotations

import hashlib
import json
import unicodedata
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verdure.llm.common import slices
from verdure.llm.pieces import BARE, PieceTable

NO_RANK = np.iinfo(np.int64).max


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary:
    itself where it is visible Latin-1, else the next free one from U+0100."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b) if b in visible else chr(next(spare)) for b in range(256)]


class MergeTable:
    """Merges as sorted keys ``left << 32 | right`` with their ranks and results."""

    def __init__(self, vocabulary: dict[str, int], merges: Sequence[Sequence[str]], word_end: str):
        pairs = np.array([(vocabulary[a] << 32) | vocabulary[b] for a, b in merges], np.int64)
        order = np.argsort(pairs, kind="stable")
        self.keys, self.ranks = pairs[order], order.astype(np.int64)
        self.merged = np.array([vocabulary[a + b] for a, b in merges], np.int64)
        letters = byte_letters()
        self.inner = np.array([vocabulary[c] for c in letters], np.int64)
        self.final = np.array([vocabulary[c + word_end] for c in letters], np.int64)

    def encode(self, words: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words, one after another, and each word's number of ids. Words must not be empty."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        data = np.frombuffer(b"".join(words), np.uint8)
        symbols, word = self.inner[data], np.repeat(np.arange(len(words)), sizes)
        last = np.cumsum(sizes) - 1
        symbols[last] = self.final[data[last]]
        done_symbols, done_words = [], []
        while len(symbols):
            keys = (symbols[:-1] << 32) | symbols[1:]
            at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
            ranks = np.append(np.where((self.keys[at] == keys) & (word[:-1] == word[1:]), self.ranks[at], NO_RANK), NO_RANK)
            starts = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            lowest = np.repeat(np.minimum.reduceat(ranks, starts), np.diff(np.append(starts, len(word))))
            over = lowest == NO_RANK
            done_symbols.append(symbols[over])
            done_words.append(word[over])
            hit = (ranks == lowest) & ~over
            # of overlapping pairs, as in "aaa", the first, third, ... merge
            places = np.flatnonzero(hit)
            first = np.append(True, np.diff(places) > 1) if len(places) else np.zeros(0, bool)
            run = np.flatnonzero(first)
            nth = np.arange(len(places)) - np.repeat(run, np.diff(np.append(run, len(places))))
            places = places[nth % 2 == 0]
            symbols[places] = self.merged[ranks[places]]
            keep = ~over
            keep[places + 1] = False
            symbols, word = symbols[keep], word[keep]
        symbols, word = (np.concatenate(x) if x else np.zeros(0, np.int64) for x in (done_symbols, done_words))
        return symbols[np.argsort(word, kind="stable")], np.bincount(word, minlength=len(words))


class WordEncoder:
    """Encodes and decodes with a vocabulary file whose tokens mark the ends of words:
    lower-case NFC text, white space dropped, words cut by the file's own pattern."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.table = MergeTable(model["vocab"], merges, model["end_of_word_suffix"] or "")
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        tokens = model["vocab"] | self.special
        self.tokens = np.empty(max(tokens.values()) + 1, object)
        for token, i in tokens.items():
            self.tokens[i] = token
        self.at_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.word = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.pieces = PieceTable(BARE, self._encode_pieces)

    def _words(self, piece: str) -> list[bytes | int]:
        """A piece's words as UTF-8, and special tokens as their ids."""
        found: list[bytes | int] = []
        for part in self.at_special.split(piece) if self.at_special else [piece]:
            if part in self.special:
                found.append(self.special[part])
            elif part:
                # letter by letter, a capital sigma is a plain small sigma even at a word's end
                low = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
                found += [w.encode("utf-8", "surrogatepass") for w in self.word.findall(low)]
        return found

    def _encode_pieces(self, pieces: list[str]) -> list[Sequence[int]]:
        cut = [self._words(p) for p in pieces]
        number = {w: i for i, w in enumerate(dict.fromkeys(w for words in cut for w in words if isinstance(w, bytes)))}
        ids, counts = self.table.encode(list(number)) if number else (np.zeros(0, np.int64), np.zeros(0, np.int64))
        ids, ends = ids.tolist(), np.cumsum(counts).tolist()
        starts = [0, *ends]
        out = []
        for words in cut:
            own: list[int] = []
            for w in words:
                if isinstance(w, int):
                    own.append(w)
                else:
                    own += ids[starts[number[w]] : ends[number[w]]]
            out.append(own)
        return out

    def encode(self, texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """All ids (uint32), one text after another, and each text's bounds in them; null counts as empty."""
        return self.pieces([t or "" for t in texts])

    def decode(self, ids: np.ndarray) -> str:
        """The tokens' own strings with a space between them, as a vocabulary without a decoder joins them."""
        return " ".join(self.tokens[ids].tolist())


@lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    """This worker's encoder for a vocabulary file."""
    return WordEncoder(path)


def encode_documents(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: ``doc_id``, its ``ids`` (array of int) and the ``decoded`` text.

    Null and empty texts have no ids and decode to the empty string. Rows are
    independent: repeated documents all stay, other columns are ignored.
    """
    return _map(docs, tokenizer_path, id_col, text_col, "ids array<int>, decoded string", lambda ids, text: (ids.astype(np.int32), text))


def encoding_digests(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """As :func:`encode_documents`, with ``n_tokens`` and SHA-256 digests in place of ids and text."""

    def digest(ids: np.ndarray, text: str) -> tuple[int, str, str]:
        return len(ids), hashlib.sha256(ids.astype("<u4")).hexdigest(), hashlib.sha256(text.encode("utf-8", "surrogatepass")).hexdigest()

    return _map(docs, tokenizer_path, id_col, text_col, "n_tokens long, ids_sha256 string, decoded_sha256 string", digest)


def _map(docs: DataFrame, path: str, id_col: str, text_col: str, columns: str, make) -> DataFrame:
    names = [c.split()[0] for c in columns.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(path)
        for batch in batches:
            for part in slices(batch, "text"):
                ids, bounds = encoder.encode(part.column("text").to_pylist())
                rows = [make(ids[a:b], encoder.decode(ids[a:b])) for a, b in zip(bounds[:-1], bounds[1:])]
                made = [pa.array(list(c)) for c in zip(*rows)]
                yield pa.RecordBatch.from_arrays([part.column("id"), *made], ["doc_id", *names])

    chosen = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    return chosen.mapInArrow(run, f"doc_id long, {columns}")

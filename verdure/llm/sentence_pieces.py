"""SentencePiece encoding and decoding by backtracking.

A text's encoding is the one row of pieces in which every piece and every pair
of neighbours survives merging. So no text is merged as a whole: the longest
piece is taken at each place, shorter ones if it doesn't go with the piece before, and
the last piece is taken back where none does. An Aho-Corasick automaton lists
the pieces, neighbours are checked once by merging the two, and a bit for each
place from which no way leads on keeps the search linear.
"""

from __future__ import annotations

import codecs
import hashlib
import re
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from verdure.llm.common import ranges, slices
from verdure.llm.pieces import PieceTable

BLANK = "▁"  #: stands for a blank inside pieces
NONE = -(1 << 31)  #: no shorter piece
NO_SCORE = float("-inf")
#: Ids kept for words seen before, in each Python worker.
KEPT_IDS = 8_000_000

# every byte that is not part of a character becomes a replacement character of its own
codecs.register_error("each_byte", lambda e: ("�" * (e.end - e.start), e.end))


class _WordTable(PieceTable):
    """Ids of words seen before; it also starts again when long words have filled it."""

    def look_up(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        if self.used > KEPT_IDS:
            self._clear()
        return super().look_up(texts)


class PieceModel:
    """The merge-type vocabulary at ``path``. Its normaliser must keep texts as they are
    but for a blank put in front, and it must fall back to bytes."""

    def __init__(self, path: str):
        own = SentencePieceProcessor(model_file=path)
        if own.normalize("  a\tﬁ ") != f"{BLANK * 3}a\tﬁ{BLANK}" or own.piece_to_id("<0x00>") == own.unk_id():
            raise ValueError(f"{path} changes texts before encoding them, or has no bytes to fall back to")
        self.begin, self.end, self.first_byte = own.bos_id(), own.eos_id(), own.piece_to_id("<0x00>")
        self.scores: dict[str, float] = {}
        surfaces, self.blank_first = [], np.zeros(own.get_piece_size(), bool)
        self.matches = ahocorasick.Automaton()
        for i in range(own.get_piece_size()):
            piece = own.id_to_piece(i)
            if own.is_byte(i):
                surfaces.append(bytes([i - self.first_byte]))
            elif own.is_unknown(i):
                surfaces.append(" ⁇ ".encode())
            elif own.is_control(i):
                surfaces.append(b"")
            else:
                surfaces.append(piece.replace(BLANK, " ").encode())
                self.blank_first[i] = piece.startswith(BLANK)
                self.scores[piece] = own.get_score(i)
                self.matches.add_word(piece, i)
        self.matches.make_automaton()
        self.pieces = [own.id_to_piece(i) for i in range(own.get_piece_size())]
        self.letters = list(map(len, self.pieces))
        #: Each piece's longest beginning that is a piece too.
        self.shorter = [next((own.piece_to_id(p[:n]) for n in range(len(p) - 1, 0, -1) if p[:n] in self.scores), NONE) for p in self.pieces]
        self.sizes = np.fromiter(map(len, surfaces), np.int64, len(surfaces))
        self.starts, self.surface = np.cumsum(self.sizes) - self.sizes, np.frombuffer(b"".join(surfaces), np.uint8)
        self.pairs: dict[int, bool] = {}
        self.table = _WordTable(self._words(), lambda words: [self.encode_word(w) for w in words])

    def _words(self) -> re.Pattern:
        """Cuts a text where no piece reaches across: before blanks, and around line ends and tabs."""
        long = [p for p in self.scores if len(p) > 1]
        if any(BLANK in p.lstrip(BLANK) for p in long):
            return re.compile(".+", re.DOTALL)
        lone = "".join(c for c in "\t\n\r" if not any(c in p for p in long))
        return re.compile(f"{BLANK}*[^{BLANK}{lone}]+|{BLANK}+" + (f"|[{lone}]" if lone else ""))

    def merged(self, text: str) -> list[str]:
        """What merging leaves of a short text: best score first, and of equal ones the leftmost."""
        parts = list(text)
        while len(parts) > 1:
            scores = [self.scores.get(a + b, NO_SCORE) for a, b in zip(parts, parts[1:])]
            best = max(scores)
            if best == NO_SCORE:
                break
            at = scores.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _survive(self, key: int) -> bool:
        """Whether merging leaves the two pieces of ``key`` as they are side by side; the first may be missing (below 0)."""
        before, token = key >> 32, key & 0xFFFFFFFF
        both = [self.pieces[token]] if before < 0 else [self.pieces[before], self.pieces[token]]
        known = self.pairs[key] = self.merged("".join(both)) == both
        return known

    def encode_word(self, text: str) -> list[int]:
        """Ids of a normalised text."""
        pairs, search, letters, end = self.pairs, self.matches.iter_long, self.letters, len(text)
        failed = bytearray(end // 8 + 1)
        chosen: list[int] = []
        at, before, token = 0, -1, None
        while at < end:
            if token is None:
                last, token = next(search(text, at), (-1, 0))
                if last + 1 - letters[token] != at:
                    # a letter without a piece never merges: keep it as its code point's complement, which is below 0
                    token = ~ord(text[at])
            if token < 0:
                to, fits = at + 1, True
            else:
                to, key = at + letters[token], (before << 32) | token
                fits = pairs[key] if key in pairs else self._survive(key)
            if fits and not failed[to >> 3] >> (to & 7) & 1:
                chosen.append(token)
                at, before, token = to, token, None
                continue
            while (token := self.shorter[token] if token >= 0 else NONE) == NONE:
                # no piece leads on from here: take the last one back
                failed[at >> 3] |= 1 << (at & 7)
                token = chosen.pop()
                at -= letters[token] if token >= 0 else 1
                before = chosen[-1] if chosen else -1
        if min(chosen) >= 0:
            return chosen
        return [i for token in chosen for i in ([token] if token >= 0 else self._bytes(chr(~token)))]

    def _bytes(self, letter: str) -> list[int]:
        return [self.first_byte + b for b in letter.encode("utf-8", "surrogatepass")]

    def encode(self, texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """All ids, one text after another, each between the begin and the end id, and each text's bounds in them."""
        ids, bounds = self.table([BLANK + t.replace(" ", BLANK) if t else "" for t in texts])
        n = len(texts)
        out = np.empty(len(ids) + 2 * n, np.uint32)
        framed = bounds + 2 * np.arange(n + 1)
        inner = np.ones(len(out), bool)
        inner[framed[:-1]] = inner[framed[1:] - 1] = False
        out[inner], out[framed[:-1]], out[framed[1:] - 1] = ids, self.begin, self.end
        return out, framed

    def decode(self, ids: np.ndarray) -> str:
        """The text of ``ids``, without the blank that encoding puts in front."""
        shown = self.sizes[ids] > 0
        # bytes on both sides of a control id never form a character together
        text = "".join(map(self._surface, np.split(ids, np.flatnonzero(~shown))))
        return text[1:] if shown.any() and self.blank_first[ids[shown.argmax()]] else text

    def _surface(self, ids: np.ndarray) -> str:
        return self.surface[ranges(self.starts[ids], self.sizes[ids])].tobytes().decode("utf-8", "each_byte")


@lru_cache(maxsize=2)
def piece_model(path: str) -> PieceModel:
    """This worker's copy of a vocabulary."""
    return PieceModel(path)


def encode_pieces(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: ``doc_id``, its ``ids`` (array of int, with begin and end id) and the ``decoded`` text.

    Null counts as empty, and an empty text has the begin and end id alone. Rows are
    independent: repeated documents all stay, other columns are ignored.
    """
    return _map(docs, model_path, id_col, text_col, "ids array<int>, decoded string", lambda ids, text: (ids.astype(np.int32), text))


def piece_digests(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """As :func:`encode_pieces`, with ``n_tokens`` and SHA-256 digests in place of ids and text."""

    def digest(ids: np.ndarray, text: str) -> tuple[int, str, str]:
        return len(ids), hashlib.sha256(ids.astype("<u4")).hexdigest(), hashlib.sha256(text.encode()).hexdigest()

    return _map(docs, model_path, id_col, text_col, "n_tokens long, ids_sha256 string, decoded_sha256 string", digest)


def _map(docs: DataFrame, path: str, id_col: str, text_col: str, columns: str, make: Callable[[np.ndarray, str], tuple]) -> DataFrame:
    names = ["doc_id", *[c.split()[0] for c in columns.split(", ")]]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = piece_model(path)
        for batch in batches:
            for part in slices(batch, "text"):
                ids, bounds = model.encode(part.column("text").to_pylist())
                rows = [make(ids[a:b], model.decode(ids[a:b])) for a, b in zip(bounds[:-1], bounds[1:])]
                yield pa.RecordBatch.from_arrays([part.column("id"), *[pa.array(list(c)) for c in zip(*rows)]], names)

    chosen = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    return chosen.mapInArrow(run, f"doc_id long, {columns}")

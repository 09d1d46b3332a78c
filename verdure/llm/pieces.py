"""Token ids of whole texts, encoding each distinct piece of text once.

Natural text repeats its words, so an encoder that looks every
white-space-bounded piece up in a table spends its time on new words only. The
table lives in the Python worker, is bounded and starts again when full.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from verdure.llm.common import ranges, text_bytes

#: White space as tokenizers' patterns see it (Unicode's White_Space).
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: ASCII signs that end a word; an apostrophe can belong to it.
SIGN = r"!-&(-/:-@\[-`{-~"
#: A word with the space before it, the signs after it (and what follows them), or white space by
#: itself: no token of a byte-level vocabulary crosses these bounds.
SPACED = re.compile(rf" ?(?:(?![A-Za-z][{SIGN}])[^{SPACE}])*[^{SPACE}]|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
#: Words alone, for vocabularies that drop white space.
BARE = re.compile(rf"[^{SPACE}]+")


#: Pieces of text whose ids a worker remembers, at some 200 bytes each.
KNOWN_PIECES = 1_000_000
#: New pieces that the library encodes as one text; with many more, splitting them takes longer again.
PIECES_AT_ONCE = 64


class _Codes(dict):
    """Numbers keys in the order in which they are first looked up."""

    def __missing__(self, key: str) -> int:
        self[key] = code = len(self)
        return code


class PieceTable:
    """Ids of pieces seen so far. ``encode`` gives the ids of each of many pieces."""

    def __init__(self, split: re.Pattern, encode: Callable[[list[str]], list[Sequence[int]]], limit: int = KNOWN_PIECES):
        self.split, self.encode, self.limit = split.findall, encode, limit
        self._clear()

    def _clear(self) -> None:
        self.codes, self.used = _Codes(), 0
        self.ids, self.starts, self.lengths = np.zeros(1 << 16, np.uint32), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def _learn(self) -> None:
        known = len(self.lengths)
        if known == len(self.codes):
            return
        fresh = self.encode(list(self.codes)[known:] if known else list(self.codes))
        lengths = np.fromiter(map(len, fresh), np.int64, len(fresh))
        end = self.used + int(lengths.sum())
        if end > len(self.ids):
            self.ids = np.concatenate([self.ids[: self.used], np.zeros(end, np.uint32)])
        self.ids[self.used : end] = np.fromiter((i for ids in fresh for i in ids), np.uint32, end - self.used)
        self.starts = np.concatenate([self.starts, self.used + np.cumsum(lengths) - lengths])
        self.lengths = np.concatenate([self.lengths, lengths])
        self.used = end

    def look_up(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """The texts' pieces as codes, one after another, and each text's number of pieces."""
        if len(self.codes) > self.limit:
            self._clear()
        split, code = self.split, self.codes.__getitem__
        found = [list(map(code, split(text))) for text in texts]
        counts = np.fromiter(map(len, found), np.int64, len(found))
        self._learn()
        return np.concatenate([np.array(codes, np.int32) for codes in found]) if found else np.zeros(0, np.int32), counts

    def __call__(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids, one text after another, and the bounds of each text in them."""
        codes, counts = self.look_up(texts)
        lengths = self.lengths[codes]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        bounds = ends[np.concatenate([[0], np.cumsum(counts)])]
        return self.ids[ranges(self.starts[codes], lengths)], bounds


_LETTER, _SIGN = (np.array([bool(re.match(f"[{kind}]", chr(b))) for b in range(256)]) for kind in ("A-Za-z", SIGN))


def piece_starts(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Where the pieces that ``SPACED`` finds begin, in the UTF-8 bytes of texts with these ``bounds``."""
    space = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    _mark(space, data, np.flatnonzero(data == 0xC2), lambda b, _: (b == 0x85) | (b == 0xA0), 2)
    _mark(space, data, np.flatnonzero(data == 0xE1), lambda b, c: (b == 0x9A) & (c == 0x80), 3)
    general = lambda b, c: (b == 0x80) & ((c <= 0x8A) | (c == 0xA8) | (c == 0xA9) | (c == 0xAF)) | (b == 0x81) & (c == 0x9F)
    _mark(space, data, np.flatnonzero(data == 0xE2), general, 3)
    _mark(space, data, np.flatnonzero(data == 0xE3), lambda b, c: (b == 0x80) & (c == 0x80), 3)
    start = np.zeros(len(data) + 1, bool)
    start[bounds] = True
    change = np.flatnonzero(space[1:] != space[:-1]) + 1
    change = change[~start[change]]
    word = change[~space[change]]
    start[change[space[change]]] = True
    # the last white space before a word is a piece of its own, or the word's if it is a blank
    last = word - 1
    for _ in range(2):
        last = last - ((data[last] & 0xC0) == 0x80)
    start[last] = True
    start[word[data[last] != 0x20]] = True
    # words recur more often than words with the signs that happen to follow them
    start[1:-1] |= _LETTER[data[:-1]] & _SIGN[data[1:]]
    return np.flatnonzero(start[:-1])


def _mark(space: np.ndarray, data: np.ndarray, at: np.ndarray, is_space: Callable, size: int) -> None:
    """Mark the characters of ``size`` bytes that begin ``at`` and whose further bytes are those of white space."""
    at = at[at + size <= len(data)]
    at = at[is_space(data[at + 1], data[at + size - 1])]
    for k in range(size):
        space[at + k] = True


class ByteTable:
    """Ids of the pieces seen so far, found by a hash of their bytes and compared byte by byte.

    Texts with a piece whose hash belongs to another one are reported, so that they can be encoded otherwise.
    """

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]], limit: int = KNOWN_PIECES):
        """``encode`` gives the ids of many pieces, one after another, and each one's number of ids."""
        self.encode, self.limit = encode, limit
        self._clear()

    def _clear(self) -> None:
        self.codes = _Codes()
        self.data, self.ids = np.zeros(0, np.uint8), np.zeros(0, np.uint32)
        self.places, self.starts = np.zeros(1, np.int64), np.zeros(1, np.int64)  # bounds in data and ids

    def _learn(self, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> None:
        """Add pieces, which get the next codes."""
        raw, ends = data.tobytes(), starts + sizes
        ids, counts = self.encode([raw[a:b].decode("utf-8") for a, b in zip(starts.tolist(), ends.tolist())])
        self.data = np.concatenate([self.data, data[ranges(starts, sizes)]])
        self.ids = np.concatenate([self.ids, ids])
        self.places = np.concatenate([self.places, self.places[-1] + np.cumsum(sizes)])
        self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(counts)])

    def __call__(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All ids, one text after another, the bounds of each text in them, and the texts whose ids are not right."""
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(bounds), np.int64), np.zeros(0, np.int64)
        if len(self.codes) > self.limit or len(self.data) > 32 * self.limit:
            self._clear()
        starts = piece_starts(data, bounds)
        sizes = np.diff(np.append(starts, len(data)))
        distinct = pa.array(_hashes(data, starts, sizes)).dictionary_encode()  # without sorting them
        hashes, which = distinct.dictionary, distinct.indices.to_numpy()
        first = np.zeros(len(hashes), np.int64)
        first[which[::-1]] = np.arange(len(which))[::-1]  # of equal ones, the last written stays
        known = len(self.codes)
        codes = np.fromiter(map(self.codes.__getitem__, hashes.to_pylist()), np.int64, len(hashes))
        new = first[codes >= known]  # in the order of their codes
        if len(new):
            self._learn(data, starts[new], sizes[new])
        codes = codes[which]
        same = np.diff(self.places)[codes] == sizes
        shift = np.where(same, self.places[codes] - starts, -starts)  # of unequal sizes, any bytes will do
        at = np.minimum(np.arange(len(data)) + np.repeat(shift, sizes), len(self.data) - 1)
        same &= np.logical_and.reduceat(self.data[at] == data, starts)
        counts = np.diff(self.starts)[codes]
        ends = np.concatenate([[0], np.cumsum(counts)])
        wrong = np.unique(np.searchsorted(bounds, starts[~same], "right") - 1)
        return self.ids[ranges(self.starts[codes], counts)], ends[np.searchsorted(starts, bounds)], wrong


def _hashes(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """64-bit polynomial hashes of consecutive pieces, from the right."""
    with np.errstate(over="ignore"):
        place = np.repeat(starts + sizes, sizes) - np.arange(len(data))
        powers = np.multiply.accumulate(np.full(int(sizes.max()) + 1, 0x9E3779B97F4A7C15, np.uint64))
        return np.add.reduceat((data + np.uint64(1)) * powers[place], starts)


def _joined(found: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    counts = np.fromiter(map(len, found), np.int64, len(found))
    return np.fromiter((i for own in found for i in own), np.uint32, int(counts.sum())), counts


class TextEncoder:
    """Encodes texts exactly as the tokenizers library does with the vocabulary at
    ``path``, without adding special tokens, truncation or padding."""

    def __init__(self, path: str, known_pieces: int = KNOWN_PIECES):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        added = self.tokenizer.get_added_tokens_decoder()
        self.special = [t.content for t in added.values()]
        plain = [(t.content, i) for i, t in added.items() if not (t.normalized or t.lstrip or t.rstrip or t.single_word)]
        self.separator = plain[0] if plain else None
        self.pieces = ByteTable(self._library_pieces, known_pieces)

    def forget(self) -> None:
        """Give back the memory of the pieces seen so far."""
        self.pieces._clear()

    def _library(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _library_pieces(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of many short texts, one after another, and each one's number of ids.

        A call costs more than a word, so many go in one text with a special token between them: it splits the
        text, and what lies on either side is encoded as by itself.
        """
        if not self.separator:
            return _joined(self._library(pieces))
        token, token_id = self.separator
        runs = [pieces[i : i + PIECES_AT_ONCE] for i in range(0, len(pieces), PIECES_AT_ONCE)]
        all_ids, all_counts = [], []
        for run, found in zip(runs, self._library([token.join(run) for run in runs])):
            ids = np.array(found, np.uint32)
            ends = np.flatnonzero(ids == token_id)
            if len(ends) == len(run) - 1:
                counts = np.diff(np.concatenate([[-1], ends, [len(ids)]])) - 1
                ids = np.delete(ids, ends)
            else:  # a piece holds the token's own string
                ids, counts = _joined(self._library(run))
            all_ids.append(ids)
            all_counts.append(counts)
        return np.concatenate(all_ids), np.concatenate(all_counts)

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids as unsigned 32-bit integers and the bounds of each text in them; null counts as empty."""
        data, offsets = text_bytes(texts)
        ids, bounds, wrong = self.pieces(data[offsets[0] : offsets[-1]], offsets - offsets[0])
        # a special token's own string splits the text around it, so such texts are encoded whole
        special = [pc.match_substring(texts, s).fill_null(False).to_numpy(zero_copy_only=False) for s in self.special]
        whole = np.union1d(wrong, np.flatnonzero(np.any(special, 0)) if special else []).astype(np.int64)
        if not len(whole):
            return ids, bounds
        parts = [ids[a:b] for a, b in zip(bounds[:-1], bounds[1:])]
        for i, own in zip(whole.tolist(), self._library(texts.take(pa.array(whole)).to_pylist())):
            parts[i] = np.array(own, np.uint32)
        return np.concatenate(parts), np.concatenate([[0], np.cumsum([len(p) for p in parts])])


@lru_cache(maxsize=2)
def text_encoder(path: str, known_pieces: int = KNOWN_PIECES) -> TextEncoder:
    """This worker's encoder for a vocabulary file, which remembers about ``known_pieces`` pieces of text."""
    return TextEncoder(path, known_pieces)


def release_encoders() -> None:
    """Give back the memory of word tables that earlier jobs left in this worker, which Spark uses again."""
    text_encoder.cache_clear()

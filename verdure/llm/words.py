"""Word hashes and shingles of many texts at once, from their UTF-8 bytes."""

from __future__ import annotations

import numpy as np

_SPACES = np.zeros(256, bool)
_SPACES[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint64)
_LOWER[0x41:0x5B] += 32
_PLACES = 64  #: letters of a word whose hashes are looked up


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    with np.errstate(over="ignore"):
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _letter_hash(letter: np.ndarray, place: np.ndarray) -> np.ndarray:
    return mix(_LOWER[letter] + np.uint64(1) + (place.astype(np.uint64) << np.uint64(8)))


_LETTERS = _letter_hash(np.tile(np.arange(256), _PLACES), np.repeat(np.arange(_PLACES), 256))
_LETTERS.reshape(_PLACES, 256)[:, _SPACES] = 0


def sort_runs(values: np.ndarray, lengths: np.ndarray) -> None:
    """Sort each run of ``values`` in place."""
    end = 0
    for length in lengths.tolist():
        values[end : end + length].sort()
        end += length


def word_hashes(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words, with A-Z lower-cased, and each word's text.

    ``bounds`` are the texts' bounds in ``data``. Words are runs of bytes other
    than blank and tab to carriage return.
    """
    if bounds[-1] == bounds[0]:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    data = data[bounds[0] : bounds[-1]]
    solid = ~_SPACES[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[bounds[:-1] - bounds[0]] = True  # a word ends with its text
    starts = np.flatnonzero(solid & (edge[:-1] | np.append(True, ~solid[:-1])))
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    data, starts_here = data[starts[0] :], starts - starts[0]
    place = np.arange(len(data)) - np.repeat(starts_here, np.diff(np.append(starts_here, len(data))))
    letters = _LETTERS[(np.minimum(place, _PLACES - 1) << 8) + data]
    late = np.flatnonzero(place >= _PLACES)
    if len(late):
        letters[late] = np.where(_SPACES[data[late]], np.uint64(0), _letter_hash(data[late], place[late]))
    with np.errstate(over="ignore"):
        hashes = mix(np.add.reduceat(letters, starts_here))
    text = np.searchsorted(bounds - bounds[0], starts, "right") - 1
    return hashes, text


def shingle_sets(data: np.ndarray, bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct shingles of ``width`` words, as sorted hashes, one text after another, and their number.

    A text with fewer words has one shingle, its whole sequence; one without words has none.
    """
    hashes, text = word_hashes(data, bounds)
    n = len(bounds) - 1
    words = np.bincount(text, minlength=n)
    first = np.cumsum(words) - words
    count = np.where(words >= width, words - width + 1, np.minimum(words, 1))
    owner = np.repeat(np.arange(n), count)
    at = np.arange(len(owner)) + (first - (np.cumsum(count) - count))[owner]
    padded, left = np.append(hashes, np.zeros(width, np.uint64)), words[owner] - (at - first[owner])
    made = np.zeros(len(owner), np.uint64)
    with np.errstate(over="ignore"):
        for k in range(width):
            made = mix(made * np.uint64(0x9E3779B97F4A7C15) + np.where(k < left, padded[at + k], np.uint64(k + 1)))
    sort_runs(made, count)
    new = np.append(True, (made[1:] != made[:-1]) | (owner[1:] != owner[:-1])) if len(made) else np.zeros(0, bool)
    return made[new], np.bincount(owner[new], minlength=n)

"""Hashed word shingles of texts, computed for many texts at once in numpy."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

SHINGLE_WORDS = 5

# ASCII letters lower-cased; the separators (blank, tab to carriage return) as blanks.
_LOWERED = bytes(c + 32 if 65 <= c <= 90 else 32 if 9 <= c <= 13 else c for c in range(256))
_BASE = 0x9E3779B97F4A7C15
_BYTE_VALUES = np.random.default_rng(5).integers(1, 1 << 63, 256, dtype=np.uint64)
_PLACES = np.random.default_rng(6).integers(0, 1 << 63, SHINGLE_WORDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


@lru_cache(maxsize=2)
def _powers(base: int, size: int) -> np.ndarray:
    powers = np.full(size, base, dtype=np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


def _mixed(h: np.ndarray) -> np.ndarray:
    """Spread every bit of a 64-bit number over all others."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def shingle_sets(texts: list[str], words: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """The distinct shingle hashes of each text, ascending.

    A text with fewer than ``words`` words has one shingle of all its words; one without
    words has none. Words end at blanks, tabs and line breaks and ignore ASCII case.
    """
    encoded = [text.encode() for text in texts]
    data = np.frombuffer((b" ".join(encoded) + b" ").translate(_LOWERED), dtype=np.uint8)
    blank = data == 32
    edges = np.flatnonzero(np.diff(blank, prepend=True))
    starts, ends = edges[0::2], edges[1::2]
    # Polynomial hash of each word from running sums, brought to a common power.
    size = 1 << len(data).bit_length()
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(
        _BYTE_VALUES[data] * _powers(_BASE, size)[:len(data)], dtype=np.uint64)])
    inverse = _powers(pow(_BASE, -1, 1 << 64), size)
    hashed = _mixed((sums[ends] - sums[starts]) * inverse[starts])

    text_starts = np.cumsum([0] + [len(e) + 1 for e in encoded])
    bounds = np.searchsorted(starts, text_starts)
    count = max(len(hashed) - words + 1, 0)
    runs = np.zeros(count, dtype=np.uint64)
    for place in range(words):
        runs += hashed[place:place + count] * _PLACES[place]
    runs = _mixed(runs)
    sets = []
    for first, last in zip(bounds[:-1], bounds[1:], strict=True):
        if last - first >= words:
            found = np.sort(runs[first:last - words + 1])
            sets.append(found[np.concatenate([[True], found[1:] != found[:-1]])])
        elif last > first:
            whole = (hashed[first:last] * _PLACES[:last - first]).sum(dtype=np.uint64)
            sets.append(_mixed(np.array([whole + np.uint64(last - first)])))
        else:
            sets.append(np.empty(0, np.uint64))
    return sets

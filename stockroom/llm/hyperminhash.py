"""HyperMinHash: MinHash registers of 16 bits.

A set's hashes are dealt into buckets. A register keeps its bucket's smallest hash as the
count of its leading zeros and the ten bits that follow, which is nearly as telling as the
hash itself. Chance agreements are known in number and are taken off the estimate.
"""

from __future__ import annotations

import numpy as np

BUCKETS = 256
MANTISSA_BITS = 10
EMPTY = np.uint16(0xFFFF)
# Registers per band, and bands per series. Two sets that fill their registers and have a
# similarity of 0.85 miss every band of one series with a probability below one in a million;
# at 0.5 a quarter share one.
BAND_ROWS = 7
BANDS = BUCKETS // BAND_ROWS

_REST = np.uint64((1 << 56) - 1)
# Bands are dealt from several orders of the buckets. An empty register takes the value of
# the next filled one in its order, so no single value fills many bands of a small set.
_ORDERS = [np.random.default_rng(70 + i).permutation(BUCKETS) for i in range(6)]
_PER_ORDER = BANDS // len(_ORDERS)
_WEIGHTS = np.random.default_rng(8).integers(0, 1 << 62, (BANDS, BAND_ROWS), dtype=np.int64) * 2 + 1


def series_for(similarity: float) -> int:
    """How many series of bands sets of ``similarity`` need to miss them all once in a million at most."""
    missed = BANDS * np.log1p(-min(similarity, 0.99) ** BAND_ROWS)
    return int(min(np.ceil(np.log(1e-6) / missed), len(_ORDERS)))


def registers(sets: list[np.ndarray]) -> np.ndarray:
    """One row of registers per set of ascending 64-bit hashes."""
    rows = np.full((len(sets), BUCKETS), EMPTY, dtype=np.uint16)
    for row, hashes in zip(rows, sets, strict=True):
        bucket = (hashes >> np.uint64(56)).astype(np.intp)
        first = np.flatnonzero(np.diff(bucket, prepend=-1))
        rest = hashes[first] & _REST
        # Exact exponent: the top 52 of the 56 bits fit a double.
        bits = np.frexp((rest >> np.uint64(4)).astype(np.float64))[1].astype(np.int64) + 4
        bits = np.maximum(bits, MANTISSA_BITS + 1)
        mantissa = (rest >> (bits - MANTISSA_BITS - 1).astype(np.uint64)) & np.uint64((1 << MANTISSA_BITS) - 1)
        row[bucket[first]] = ((56 - bits) << MANTISSA_BITS) | mantissa.astype(np.int64)
    return rows


def band_keys(rows: np.ndarray, series: int = 0) -> np.ndarray:
    """One 64-bit key per band; another ``series`` gives bands of other registers. Empty registers take the next filled one's value, so that
    small sets agree no more easily than large ones. Every row needs a filled register."""
    dealt = []
    for order in _ORDERS:
        ordered = rows[:, order]
        places = np.where(np.tile(ordered != EMPTY, 2), np.arange(2 * BUCKETS, dtype=np.int32), 2 * BUCKETS)
        following = np.minimum.accumulate(places[:, ::-1], axis=1)[:, ::-1][:, :BUCKETS] % BUCKETS
        values = np.take_along_axis(ordered, following[:, series::len(_ORDERS)], axis=1)
        # A band takes values far apart in the order, so that they seldom repeat.
        dealt.append(values[:, :BAND_ROWS * _PER_ORDER].reshape(-1, BAND_ROWS, _PER_ORDER).swapaxes(1, 2))
    values = np.concatenate(dealt, axis=1).astype(np.int64)
    keys = ((values + 1) * _WEIGHTS).sum(axis=2)
    keys = (keys ^ (keys >> 29)) * np.int64(0x1B873593CC9E2D51)
    return keys ^ (keys >> 32) ^ np.arange(BANDS * series, BANDS * (series + 1))


def similarity(one: np.ndarray, other: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Estimated Jaccard similarity of register rows and the number of buckets it rests on."""
    used = ((one != EMPTY) | (other != EMPTY)).sum(axis=1)
    equal = ((one == other) & (one != EMPTY)).sum(axis=1)
    share = equal / np.maximum(used, 1)
    # Two different minima of the same size agree by chance once in 2 ** 10 times, and have
    # the same size about once in three.
    chance = 2.0 ** -MANTISSA_BITS / 3
    return np.clip((share - chance) / (1 - chance), 0, 1), used

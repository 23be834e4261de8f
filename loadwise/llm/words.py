"""Word and shingle hashes of many texts at once, computed on whole byte arrays.

Words are runs of bytes other than space and the bytes 9 to 13, with A to Z lower-cased. Hashes are
the same in every task and run.
"""

from __future__ import annotations

import numpy as np

HASH_BITS = 52
BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14)]] = True
_powers: dict[int, np.ndarray] = {}


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all bits (the finaliser of a splitmix generator)."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values = values ^ (values >> np.uint64(27))
    values = values * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * BASE)


def powers(base: np.uint64, length: int) -> np.ndarray:
    """base ** 0, base ** 1, ... modulo 2 ** 64; kept between calls."""
    known = _powers.get(int(base))
    if known is None or len(known) < length:
        size = 1 << max(10, (length - 1).bit_length())
        known = np.ones(size, np.uint64)
        known[1:] = base
        known = np.multiply.accumulate(known)
        _powers[int(base)] = known
    return known[:length]


def range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each range values[start:end], equal for equal contents wherever they lie."""
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(BASE, len(values)), out=total[1:])
    return mix((total[ends] - total[starts]) * powers(INVERSE, len(values) + 1)[starts])


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and how many words each row has."""
    inside = ~_SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before = np.concatenate([[False], inside[:-1]]) if len(data) else inside
    after = np.concatenate([inside[1:], [False]]) if len(data) else inside
    starts = np.flatnonzero(inside & (~before | edge[:-1]))
    ends = np.flatnonzero(inside & (~after | edge[1:])) + 1
    return starts, ends, np.diff(np.searchsorted(starts, offsets))


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word in order, and how many words each row has."""
    starts, ends, counts = word_spans(data, offsets)
    return range_hashes(BYTE_VALUES[_LOWER[data]], starts, ends), counts


def shingles(data: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all runs of `width` words, the row of each, and the words per row.

    A row with fewer words, but at least one, has its whole sequence as its only shingle.
    """
    hashes, counts = word_hashes(data, offsets)
    runs = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    rows = np.repeat(np.arange(len(counts)), runs)
    first = np.concatenate([[0], np.cumsum(counts)])[:-1]
    position = np.arange(len(rows)) - np.repeat(np.cumsum(runs) - runs, runs)
    starts = first[rows] + position
    lengths = np.minimum(counts, width)[rows]
    return mix(range_hashes(hashes, starts, starts + lengths) + lengths.astype(np.uint64)), rows, counts


def shingle_sets(data: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Each row's distinct shingles as sorted 52-bit hashes, one row after the other, and the sizes."""
    hashes, rows, _ = shingles(data, offsets, width)
    keys = np.unique((rows.astype(np.uint64) << np.uint64(HASH_BITS)) | (hashes >> np.uint64(64 - HASH_BITS)))
    sizes = np.bincount((keys >> np.uint64(HASH_BITS)).astype(np.int64), minlength=len(offsets) - 1)
    return keys & np.uint64((1 << HASH_BITS) - 1), sizes

"""Hashes of the words of many texts at once, as numpy arrays."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa

_STEP = np.uint64(0x9E3779B97F4A7C15)
_BASE = 0xD1342543DE82EF95
_SPACES = [32, *range(9, 14)]


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def seeds(n: int, stream: int = 0) -> np.ndarray:
    """n fixed pseudo-random 64-bit values."""
    return mix((np.arange(1, n + 1, dtype=np.uint64) + np.uint64(stream << 32)) * _STEP)


@lru_cache(maxsize=1)
def _byte_values() -> np.ndarray:
    values = seeds(256)
    values[65:91] = values[97:123]  # A-Z count as a-z
    return values


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = (np.full(n, b & (2**64 - 1), np.uint64) for b in (_BASE, pow(_BASE, -1, 2**64)))
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def flat_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts and the n + 1 offsets of the texts in them."""
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hash of each word (A-Z as a-z), and the offsets of the texts in them.

    Words are runs of bytes other than space and tab to carriage return. A word's hash is a
    polynomial over its bytes, taken from running sums of the whole batch."""
    data, offsets = flat_bytes(texts)
    n = len(data)
    if not n:
        return np.empty(0, np.uint64), np.zeros(len(offsets), np.int64)
    space = np.zeros(256, bool)
    space[_SPACES] = True
    solid = ~space[data]
    edge = np.zeros(n + 1, bool)
    edge[offsets] = True
    before, after = np.ones(n, bool), np.ones(n, bool)
    before[1:], after[:-1] = ~solid[:-1], ~solid[1:]
    starts = np.flatnonzero(solid & (before | edge[:-1]))
    ends = np.flatnonzero(solid & (after | edge[1:]))
    up, down = _powers(1 << max(21, (n - 1).bit_length()))
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_byte_values()[data] * up[:n], out=sums[1:])
    hashes = mix((sums[ends + 1] - sums[starts]) * down[starts])
    return hashes, np.searchsorted(starts, offsets)


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of `size` words; of fewer words, one hash of the whole sequence."""
    if not len(words):
        return words
    k = min(size, len(words))
    total = np.full(len(words) - k + 1, np.uint64(k), np.uint64)
    for i, factor in enumerate(seeds(k, 1) | np.uint64(1)):
        total += words[i:len(words) - k + 1 + i] * factor
    return mix(total)

"""Vectorised hashes of words, shingles and sliding windows over blocks of text."""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa

from ledgerline.llm.common import text_bytes

_BASE = 0x9E3779B97F4A7C15 | 1
_FACTORS = (np.uint64(0xD6E8FEB86659FD93), np.uint64(0xA0761D6478BD642F))
# One random-looking 64-bit value for each byte.
_BYTES = np.random.default_rng(20240607).integers(1, 2**64 - 1, 256, dtype=np.uint64)

SPACES = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])  # what separates words


def scramble(x: np.ndarray) -> np.ndarray:
    """A one-to-one mix of 64-bit values."""
    x = x ^ (x >> np.uint64(32))
    x *= _FACTORS[0]
    x ^= x >> np.uint64(29)
    x *= _FACTORS[1]
    x ^= x >> np.uint64(32)
    return x


@functools.lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(size, _BASE, np.uint64), np.full(size, pow(_BASE, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of values[start:end] for each pair of positions, wherever the span stands."""
    up, down = _powers(1 << max(20, int(len(values)).bit_length()))
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[:len(values)], out=total[1:])
    return scramble((total[ends] - total[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def byte_values(data: np.ndarray) -> np.ndarray:
    return _BYTES[data]


class Words:
    """The words of a block of texts: runs of characters other than space, tab and line ends.

    ``first[d]:first[d + 1]`` are the words of text ``d``; start and end are byte positions in ``data``.
    """

    def __init__(self, texts: pa.Array):
        self.data, self.offsets = data, offsets = text_bytes(texts)
        space = SPACES[data]
        opens, closes = np.ones(len(data), bool), np.ones(len(data), bool)
        opens[1:], closes[:-1] = space[:-1], space[1:]
        inside = offsets[(offsets > 0) & (offsets < len(data))]
        opens[inside], closes[inside - 1] = True, True
        self.start = np.flatnonzero(opens & ~space)
        self.end = np.flatnonzero(closes & ~space) + 1
        self.first = np.searchsorted(self.start, offsets)
        self.count = np.diff(self.first)
        self.hash = span_hashes(byte_values(data), self.start, self.end)


def sliding(values: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` consecutive values, by doubling."""
    step = 1
    while step * 2 <= size and len(values) > step:
        values = scramble(values[:-step] * _FACTORS[1] + values[step:])
        step *= 2
    rest = size - step
    if len(values) <= rest:
        return values[:0]
    return scramble(values[:-rest] * _FACTORS[0] + values[rest:]) if rest else values


def sliding_minimum(values: np.ndarray, size: int) -> np.ndarray:
    step = 1
    while step * 2 <= size:
        values = np.minimum(values[:-step], values[step:])
        step *= 2
    return np.minimum(values[:len(values) - (size - step)], values[size - step:]) if step < size else values

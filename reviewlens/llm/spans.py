"""NumPy helpers for many stretches of one flat array."""

from __future__ import annotations

import numpy as np
import xxhash

HASH_BASE = 0x9E3779B97F4A7C15
LONG = 256
"""Bytes from which a polynomial modulo 2^64 no longer tells all texts apart: some of 1,024 letters agree for any base."""

_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """``base ** 0`` to at least ``base ** (n - 1)`` modulo 2^64, kept for later calls."""
    if base not in _powers or len(_powers[base]) < n:
        row = np.full(max(n, 1 << 16) + (n >> 2), base, np.uint64)
        row[0] = 1
        _powers[base] = np.cumprod(row)
    return _powers[base]


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes from each start to its end: a polynomial, or XXH64 for long ones."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data + np.uint64(1)) * powers(HASH_BASE, len(data))[:len(data)], out=sums[1:])
    hashes = (sums[ends] - sums[starts]) * powers(pow(HASH_BASE, -1, 1 << 64), len(data) + 1)[starts]
    for i in np.flatnonzero(ends - starts >= LONG).tolist():
        hashes[i] = xxhash.xxh64_intdigest(data[starts[i]:ends[i]].tobytes())
    return hashes


def gather(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The stretches of ``values`` given by start and length, one after another."""
    ends = np.cumsum(lengths)
    return values[np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)]

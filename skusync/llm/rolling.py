"""Polynomial hashes of any substring of a byte array, from one pass of prefix sums.

Equal byte strings have equal hashes wherever they lie, in any array of any task.
"""

from __future__ import annotations

import numpy as np

BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(BASE, -1, 1 << 64)
_BYTES = np.random.Generator(np.random.PCG64(20240229)).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers: dict[int, np.ndarray] = {}


def _power(base: int, n: int) -> np.ndarray:
    table = _powers.get(base)
    if table is None or len(table) < n:
        table = np.full(max(n, 1 << 16), base, np.uint64)
        table[0] = 1
        np.multiply.accumulate(table, out=table)
        _powers[base] = table
    return table[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that their order tells nothing of the text."""
    h = h ^ (h >> np.uint64(29))
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(32)
    return h


class SubstringHashes:
    """Hashes of substrings of ``data``: ``at(starts, ends)`` for arrays or slices of positions."""

    def __init__(self, data: np.ndarray):
        n = len(data)
        self.sums = np.zeros(n + 1, np.uint64)
        np.cumsum(_BYTES[data] * _power(BASE, n), out=self.sums[1:])
        self.inverse = _power(_INVERSE, n + 1)

    def at(self, starts, ends) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.inverse[starts])


def equal_substrings(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, other_starts: np.ndarray, other_ends: np.ndarray) -> np.ndarray:
    """Whether each pair of substrings of ``data`` is the same, byte by byte."""
    lengths = ends - starts
    equal = lengths == other_ends - other_starts
    # Eight bytes at a time, read at any place.
    eights = np.ndarray(len(data), "<u8", np.append(data, np.zeros(7, np.uint8)).tobytes(), strides=(1,))
    left = np.flatnonzero(equal & (starts != other_starts))
    for done in range(0, 64, 8):
        if not len(left):
            return equal
        unused = np.maximum(done + 8 - lengths[left], 0).astype(np.uint64) * np.uint64(8)
        same = (eights[starts[left] + done] ^ eights[other_starts[left] + done]) << unused == 0
        equal[left[~same]] = False
        left = left[same & (lengths[left] > done + 8)]
    for i in left.tolist():
        equal[i] = data[starts[i]:ends[i]].tobytes() == data[other_starts[i]:other_ends[i]].tobytes()
    return equal

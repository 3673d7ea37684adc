"""Minimal perfect hashing of 128-bit key hashes.

Keys are tried at positions of a bit array; those alone at their position keep
it, the others go on to the next, smaller array. The rank of a key's bit among all
set bits is its slot, so n keys get the slots 0 to n-1 and a lookup takes constant time.
"""

from __future__ import annotations

import numpy as np

LEVELS = 40


def _position(low: np.ndarray, high: np.ndarray, level: int, bits: int) -> np.ndarray:
    x = (low ^ (high + np.uint64(level)) * np.uint64(0xD6E8FEB86659FD93)) * np.uint64(0x9E3779B97F4A7C15)
    return ((x ^ (x >> np.uint64(32))) % np.uint64(bits)).astype(np.int64)


class PerfectHash:
    """``sizes`` holds the bits of each level, ``words`` all levels' bits and ``ranks`` the set bits before each word."""

    def __init__(self, sizes: np.ndarray, words: np.ndarray):
        self.sizes, self.words = sizes, words
        self.ranks = np.cumsum(np.append(0, np.bitwise_count(words).astype(np.int64)))

    @classmethod
    def build(cls, low: np.ndarray, high: np.ndarray) -> PerfectHash:
        """Build over distinct (low, high) pairs of unsigned 64-bit hashes."""
        sizes, parts = [], []
        while len(low):
            if len(sizes) == LEVELS:
                raise ValueError("keys are not distinct")
            bits = 64 * (len(low) // 32 + 1)
            at = _position(low, high, len(sizes), bits)
            alone = np.bincount(at, minlength=bits) == 1
            sizes.append(bits)
            parts.append(np.packbits(alone, bitorder="little").view("<u8"))
            rest = ~alone[at]
            low, high = low[rest], high[rest]
        return cls(np.array(sizes, np.int64), np.concatenate(parts) if parts else np.zeros(0, np.uint64))

    def slots(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """The slot of each key; -1, or the slot of another key, for one that wasn't built in."""
        out, base = np.full(len(low), -1, np.int64), 0
        for level, bits in enumerate(self.sizes.tolist()):
            open_ = np.flatnonzero(out < 0)
            if not len(open_):
                break
            at = base + _position(low[open_], high[open_], level, bits)
            word, bit = self.words[at >> 6], (at & 63).astype(np.uint64)
            hit = (word >> bit) & np.uint64(1) == 1
            below = np.bitwise_count(word & ((np.uint64(1) << bit) - np.uint64(1))).astype(np.int64)
            out[open_[hit]] = (self.ranks[at >> 6] + below)[hit]
            base += bits
        return out

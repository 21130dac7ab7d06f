"""A minimal perfect hash over whole numbers, and the counts stored under it."""

from __future__ import annotations

import numpy as np


def mixed(keys: np.ndarray, level: int) -> np.ndarray:
    """Well-mixed 64-bit hashes of the keys, different at every level."""
    out = (keys.astype(np.uint64) + np.uint64(level + 1)) * np.uint64(0x9E3779B97F4A7C15)
    out = (out ^ (out >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return out ^ (out >> np.uint64(29))


class PerfectHash:
    """Gives each of ``keys`` (distinct, none negative) its own number below ``len(keys)``.

    Keys that are alone in their slot of the first level stay there; the others
    go to the next level.  A key's number is the count of taken slots before its
    own.  It takes about five bits for each key.
    """

    def __init__(self, keys: np.ndarray, room: float = 2.0):
        self.levels: list[tuple[int, int, np.ndarray, np.ndarray]] = []
        rest, before = keys, 0
        while len(rest):
            words = int(len(rest) * room) // 64 + 1
            slot = mixed(rest, len(self.levels)) % np.uint64(64 * words)
            last = np.zeros(64 * words, np.int64)
            last[slot] = np.arange(len(rest))
            shared = np.zeros(64 * words, bool)
            shared[slot[last[slot] != np.arange(len(rest))]] = True
            alone = ~shared[slot]
            taken = np.zeros(64 * words, np.uint8)
            taken[slot[alone]] = 1
            bits = np.packbits(taken, bitorder="little").view(np.uint64)
            counts = np.bitwise_count(bits).astype(np.int64)
            self.levels.append((len(self.levels), 64 * words, bits, before + np.cumsum(counts) - counts))
            before += int(counts.sum())
            rest = rest[~alone]

    def numbers(self, keys: np.ndarray) -> np.ndarray:
        """The number of every key; any number, or -1, for one that the hash was not made for."""
        out = np.full(len(keys), -1, np.int64)
        left = np.arange(len(keys))
        for level, size, bits, before in self.levels:
            slot = mixed(keys[left], level) % np.uint64(size)
            word, bit = slot >> np.uint64(6), slot & np.uint64(63)
            here = bits[word]
            hit = (here >> bit) & np.uint64(1) == 1
            below = here & ((np.uint64(1) << bit) - np.uint64(1))
            out[left[hit]] = before[word[hit]] + np.bitwise_count(below[hit])
            left = left[~hit]
        return out


class PairTable:
    """``counts`` of pairs by their perfect hash; the pairs themselves are kept, so that an unknown one counts 0."""

    def __init__(self, pairs: np.ndarray):
        self.hash = PerfectHash(pairs)
        self.pairs = np.zeros_like(pairs)
        self.pairs[self.hash.numbers(pairs)] = pairs
        self.counts = np.zeros(len(pairs), np.int64)

    def places(self, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where every pair's count stands, and whether the table has the pair."""
        if not len(self.pairs):
            return np.zeros(len(pairs), np.int64), np.zeros(len(pairs), bool)
        at = self.hash.numbers(pairs)
        return at, (at >= 0) & (self.pairs[at] == pairs)

    def dense(self, pairs: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """A vector as long as the table with the given counts in their places; pairs may repeat."""
        at, known = self.places(pairs)
        return np.bincount(at[known], weights=counts[known], minlength=len(self.pairs)).astype(np.int64)

    def lookup(self, pairs: np.ndarray) -> np.ndarray:
        at, known = self.places(pairs)
        return np.where(known, self.counts[at], 0) if len(self.pairs) else np.zeros(len(pairs), np.int64)

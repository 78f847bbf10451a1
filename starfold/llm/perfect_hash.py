"""Minimal perfect hashing of 128-bit keys.

Keys are thrown into a bit array about twice their number; those that are alone in their slot
are settled there, the others go on to the next, smaller array. A key's number is the count of
set bits before its own, so ``n`` keys get the numbers 0 to ``n - 1`` and no key is stored.
"""

from __future__ import annotations

import numpy as np

from starfold.llm.words import mixed


class PerfectHash:
    """Numbers distinct keys, given as two arrays of unsigned 64-bit halves."""

    def __init__(self, high: np.ndarray, low: np.ndarray) -> None:
        self.words: list[np.ndarray] = []
        self.before: list[np.ndarray] = []
        settled = 0
        while len(high):
            slots = 64 * (len(high) // 32 + 1)
            slot = self._slots(high, low, len(self.words), slots)
            alone = np.bincount(slot, minlength=slots) == 1
            words = np.packbits(alone, bitorder="little").view(np.uint64)
            ones = np.bitwise_count(words).astype(np.int64)
            self.words.append(words)
            self.before.append(settled + np.cumsum(ones) - ones)
            settled += int(ones.sum())
            rest = ~alone[slot]
            high, low = high[rest], low[rest]

    @staticmethod
    def _slots(high: np.ndarray, low: np.ndarray, level: int, slots: int) -> np.ndarray:
        return (mixed(high ^ mixed(low + np.uint64(level))) % np.uint64(slots)).astype(np.int64)

    def numbers(self, high: np.ndarray, low: np.ndarray) -> np.ndarray:
        """The number of each key; another key gets any number, or -1."""
        out = np.full(len(high), -1, np.int64)
        open_ = np.arange(len(high))
        for level, (words, before) in enumerate(zip(self.words, self.before)):
            slot = self._slots(high[open_], low[open_], level, 64 * len(words))
            word, bit = words[slot >> 6], (slot & 63).astype(np.uint64)
            here = (word >> bit) & np.uint64(1) == 1
            below = np.bitwise_count(word & ((np.uint64(1) << bit) - np.uint64(1)))
            out[open_[here]] = (before[slot >> 6] + below)[here]
            open_ = open_[~here]
        return out

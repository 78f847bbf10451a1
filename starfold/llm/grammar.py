"""Re-Pair compression of 16-bit id sequences.

The most frequent pairs of adjacent ids are replaced by new symbols, then pairs of these, until
no pair repays its rule or the 16-bit symbols run out. Pairs are counted once; afterwards only
the counts around replaced pairs change. Each round takes all pairs above a frequency that is
halved from round to round.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from starfold.llm.words import ragged

#: Symbols are 16-bit numbers.
SYMBOLS = 1 << 16
#: A rule takes 8 bytes and every replaced pair saves 2, so rarer pairs do not pay.
LEAST_COUNT = 5

_BITS = 18
_NO_PAIR = 1 << _BITS


@dataclass
class Grammar:
    """``seq`` with symbols from ``base`` on standing for ``(left, right)`` pairs of earlier symbols, ``lengths`` ids long."""

    seq: np.ndarray
    base: int
    left: np.ndarray
    right: np.ndarray
    lengths: np.ndarray

    def sizes(self, symbols: np.ndarray) -> np.ndarray:
        """Ids that each symbol stands for."""
        out = np.ones(len(symbols), np.int64)
        rule = symbols >= self.base
        out[rule] = self.lengths[symbols[rule] - self.base]
        return out

    def expand(self, symbols: np.ndarray) -> np.ndarray:
        """The ids that ``symbols`` stand for; only rules that they use are followed."""
        sizes = self.sizes(symbols)
        at = np.cumsum(sizes) - sizes
        out = np.empty(int(sizes.sum()), np.uint16)
        while len(symbols):
            rule = symbols >= self.base
            out[at[~rule]] = symbols[~rule]
            number, at = symbols[rule] - self.base, at[rule]
            left = self.left[number]
            symbols, at = np.concatenate([left, self.right[number]]), np.concatenate([at, at + self.sizes(left)])
        return out

    def all_ids(self) -> np.ndarray:
        """The ids that the whole sequence stands for, each rule expanded once."""
        symbols = np.arange(self.base + len(self.lengths), dtype=np.uint32)
        sizes = self.sizes(symbols)
        return self.expand(symbols)[ragged((np.cumsum(sizes) - sizes)[self.seq], sizes[self.seq])]


def _pairs(seq: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The pair that starts at each position, as a 32-bit number."""
    return (seq[at].astype(np.uint32) << np.uint32(16)) | seq[at + 1]


def _buckets(pairs: np.ndarray) -> np.ndarray:
    """The bucket that counts each pair."""
    return ((pairs * np.uint32(2654435769)) >> np.uint32(32 - _BITS)).astype(np.int64)


def _choose(found: np.ndarray, least: int, most: int) -> np.ndarray:
    """At most ``most`` pairs seen ``least`` times or more that can be replaced at once, the most frequent first.

    A symbol is only ever the left or only the right part of the chosen pairs, or both parts
    of one pair of equal symbols, so different pairs never overlap. No two share a bucket.
    """
    pairs, n = np.unique(found, return_counts=True)
    pairs = pairs[n >= least][np.argsort(-n[n >= least], kind="stable")]
    side: dict[int, int] = {}
    chosen = []
    for pair, a, b in zip(pairs.tolist(), (pairs >> np.uint32(16)).tolist(), (pairs & np.uint32(0xFFFF)).tolist()):
        if len(chosen) == most:
            break
        if a == b:
            if a not in side:
                side[a] = 3
                chosen.append(pair)
        elif side.get(a, 1) == 1 and side.get(b, 2) == 2:
            side[a], side[b] = 1, 2
            chosen.append(pair)
    chosen = np.array(chosen, np.uint32)
    return chosen[np.sort(np.unique(_buckets(chosen), return_index=True)[1])]


def _apart(at: np.ndarray) -> np.ndarray:
    """Every other one of positions that follow each other directly: pairs of equal symbols in a run."""
    index = np.arange(len(at))
    first = np.ones(len(at), bool)
    first[1:] = at[1:] != at[:-1] + 1
    return (index - np.maximum.accumulate(np.where(first, index, 0))) % 2 == 0


def compress(ids: np.ndarray, base: int) -> Grammar:
    """The grammar of 16-bit ids below ``base``."""
    seq = ids.astype(np.uint16)
    left, right = [np.zeros(0, np.uint16)], [np.zeros(0, np.uint16)]
    bucket = np.full(len(seq), _NO_PAIR, np.int64)
    bucket[:-1] = _buckets(_pairs(seq, np.arange(len(seq) - 1)))
    counts = np.bincount(bucket, minlength=_NO_PAIR + 1)
    counts[_NO_PAIR] = 0
    used, level = base, int(counts.max(initial=0))
    while used < SYMBOLS and level >= LEAST_COUNT:
        level = max(LEAST_COUNT, level // 2)
        at = np.flatnonzero(np.take(counts >= level, bucket))
        pairs = _pairs(seq, at)
        chosen = _choose(pairs, level, SYMBOLS - used)
        if not len(chosen):
            if level == LEAST_COUNT:
                break
            continue
        number_of = np.full(_NO_PAIR, -1)
        number_of[_buckets(chosen)] = np.arange(len(chosen))
        number = number_of[bucket[at]]
        hit = (number >= 0) & (chosen[number] == pairs)
        at, number = at[hit], number[hit]
        kept = _apart(at)
        at, number = at[kept], number[kept]

        around = np.zeros(len(seq) + 1, bool)
        around[at - 1] = around[at] = around[at + 1] = True
        counts -= np.bincount(bucket[around[:-1]], minlength=_NO_PAIR + 1)
        seq[at] = used + number
        stays = np.ones(len(seq), bool)
        stays[at + 1] = False
        seq, bucket = seq[stays], bucket[stays]
        around = np.zeros(len(seq) + 1, bool)
        at = at - np.arange(len(at))
        around[at - 1] = around[at] = True
        changed = np.flatnonzero(around[: len(seq) - 1])
        bucket[changed] = _buckets(_pairs(seq, changed))
        counts += np.bincount(bucket[changed], minlength=_NO_PAIR + 1)
        bucket[-1:], counts[_NO_PAIR] = _NO_PAIR, 0

        left.append((chosen >> np.uint32(16)).astype(np.uint16))
        right.append((chosen & np.uint32(0xFFFF)).astype(np.uint16))
        used += len(chosen)

    lengths = np.ones(used, np.int64)
    first = base
    for a, b in zip(left, right):
        lengths[first : first + len(a)] = lengths[a] + lengths[b]
        first += len(a)
    return Grammar(seq, base, np.concatenate(left), np.concatenate(right), lengths[base:])

"""Words of texts, per text and for whole Arrow batches.

A word is a run of characters other than the ASCII white space U+0009 to U+000D and U+0020.
Batches are cut into slices of bounded text size, so a task's memory does not depend on how
many long texts a batch happens to hold.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at once in a task; a single longer text is handled alone.
SLICE_BYTES = 1 << 20


def slices(batch: pa.RecordBatch, column: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive parts of ``batch`` whose ``column`` holds about ``most`` bytes each; no row is left out."""
    if batch.num_rows == 0:
        return
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    part = (np.cumsum(sizes) - sizes) // most
    starts = np.flatnonzero(np.r_[True, part[1:] != part[:-1]])
    for a, b in zip(starts, np.r_[starts[1:], batch.num_rows]):
        yield batch.slice(int(a), int(b - a))


@dataclass
class WordTable:
    """All words of several texts: ``codes`` index ``vocab``; text ``i`` has ``codes[offsets[i]:offsets[i+1]]``."""

    codes: np.ndarray
    offsets: np.ndarray
    vocab: pa.Array

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def total(self, per_vocab: np.ndarray) -> np.ndarray:
        """Sum over each text of a number given for every vocabulary word."""
        return sums(per_vocab[self.codes], self.offsets)


def ragged(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Positions of all ranges ``starts[i] .. starts[i] + sizes[i]``, one after another."""
    ends = np.cumsum(sizes)
    return np.repeat(starts - (ends - sizes), sizes) + np.arange(ends[-1] if len(ends) else 0)


def sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of ``values`` within each segment of ``offsets`` (0 for empty segments)."""
    running = np.concatenate([np.zeros(1, int), np.cumsum(values, dtype=None if values.dtype.kind == "f" else np.int64)])
    return running[offsets[1:]] - running[offsets[:-1]]


def word_table(texts: pa.Array, lower: bool = False) -> WordTable:
    """Split texts (null: no words) into words; ``lower`` lower-cases A to Z only."""
    texts = pc.fill_null(texts, "")
    parts = pc.ascii_split_whitespace(pc.ascii_lower(texts) if lower else texts)
    words, offsets = parts.flatten(), parts.offsets.to_numpy().astype(np.int64)
    offsets -= offsets[0]
    real = pc.greater(pc.binary_length(words), 0)
    kept = np.concatenate([[0], np.cumsum(real.to_numpy(zero_copy_only=False))])
    encoded = words.filter(real).dictionary_encode()
    return WordTable(encoded.indices.to_numpy(zero_copy_only=False).astype(np.int64), kept[offsets], encoded.dictionary)


#: Byte classes: ASCII white space, and ASCII characters other than letters and digits.
BLANKS = np.isin(np.arange(256), [*range(9, 14), 32])
MARKS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])

_BASE = 0xD6E8FEB86659FD93


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in a row (null: none) and the offset of each text's first byte, plus the end."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    edges = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    whole = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return whole[edges[0] : edges[-1]], edges - edges[0]


def hashed_words(data: np.ndarray, edges: np.ndarray, separators: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(hash of every word, offsets of the texts' words); words are runs of bytes outside ``separators``.

    The hash is a polynomial in the word's bytes, taken for all words at once from running sums.
    """
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(edges), np.int64)
    inside = ~separators[data]
    first = np.zeros(len(data) + 1, bool)
    first[edges] = True
    starts = np.flatnonzero(inside & (first[:-1] | np.r_[True, ~inside[:-1]]))
    ends = np.flatnonzero(inside & (first[1:] | np.r_[~inside[1:], True])) + 1
    powers = np.full(len(data), _BASE, np.uint64)
    powers[0] = 1
    np.cumprod(powers, out=powers)
    total = np.r_[np.zeros(1, np.uint64), np.cumsum((data + np.uint64(1)) * powers)]
    back = np.full(len(data), pow(_BASE, -1, 1 << 64), np.uint64)
    back[0] = 1
    np.cumprod(back, out=back)
    return mixed((total[ends] - total[starts]) * back[starts]), np.searchsorted(starts, edges)


def mixed(x: np.ndarray) -> np.ndarray:
    """A fixed bijective scrambling of unsigned 64-bit numbers (the SplitMix64 finalizer)."""
    x = x.astype(np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def window_hashes(word_hashes: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of every run of ``size`` consecutive words, in one array over all texts."""
    n = len(word_hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = word_hashes[:n].copy()
    for k in range(1, size):
        out *= np.uint64(0x9E3779B97F4A7C15)
        out += word_hashes[k : k + n]
    return mixed(out)

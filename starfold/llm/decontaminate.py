"""Benchmark passages in documents, found by SimHash windows as long as the item.

For each benchmark item a window of the item's length moves over a document. Its SimHash
fingerprint is looked up in a multi-index over the items' fingerprints: the 64 bits are cut
into blocks, and a fingerprint within the radius must be near in at least one block, so no
item within the radius is missed. Candidates are then verified exactly by the weighted
similarity of their word shingles: shared occurrences over all occurrences.

A window that shares no shingle with an item has similarity zero, so windows are moved only
over places that hold a shingle of some item, from one item length before to one after.
Benchmark items are processed in blocks of bounded size, each against all documents.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starfold.llm.simhash import majority_bits
from starfold.llm.verdicts import matching, row_key
from starfold.llm.words import MARKS, hashed_words, slices, text_bytes, window_hashes

SHINGLE_WORDS = 5
LEAST_SIMILARITY = 0.8
#: Differing fingerprint bits up to which a window is verified. At similarity 0.8 two short
#: texts differ in about 10 of 64 bits, with a standard deviation of about 3.
RADIUS = 22
#: Bits of a fingerprint block; with blocks this short, some block differs in at most 2 bits.
BLOCK_BITS = 8
#: Words of benchmark items sent to the executors at once; a larger benchmark takes more passes.
BLOCK_WORDS = 2_000_000

#: Separators beyond ASCII: typographic quotes and dashes, ellipses, special spaces, symbols.
_OTHER_MARKS = r"[^\x00-\x7F\pL\pM\pN]+"


def plain_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(word hashes, offsets of the texts): runs of letters, combining marks and digits in lower case."""
    return hashed_words(*text_bytes(pc.replace_substring_regex(pc.utf8_lower(texts), _OTHER_MARKS, " ")), MARKS)


def shingles(hashes: np.ndarray) -> np.ndarray:
    """Hashes of all runs of five words; a shorter text is one run."""
    return window_hashes(hashes, min(SHINGLE_WORDS, max(1, len(hashes))))


def similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Weighted Jaccard similarity: occurrences shared by both over occurrences in either."""
    left, right = Counter(a.tolist()), Counter(b.tolist())
    both = sum((left & right).values())
    return both / (len(a) + len(b) - both) if both else 0.0


class ItemIndex:
    """Benchmark items with their shingles and a multi-index over their fingerprints."""

    def __init__(self, ids: list, texts: pa.Array) -> None:
        words, offsets = plain_words(texts)
        items = [words[a:b] for a, b in zip(offsets, offsets[1:])]
        full = [i for i, words in enumerate(items) if len(words)]
        self.ids = [ids[i] for i in full]
        self.words = np.array([len(items[i]) for i in full], np.int64)
        self.shingles = [shingles(items[i]) for i in full]
        self.prints = majority_bits(np.concatenate([*self.shingles, np.zeros(0, np.uint64)]), np.array([len(s) for s in self.shingles], np.int64))
        pairs = np.concatenate([np.column_stack([np.unique(s), np.full(len(np.unique(s)), i, np.uint64)]) for i, s in enumerate(self.shingles)] or [np.zeros((0, 2), np.uint64)])
        pairs = pairs[np.lexsort((pairs[:, 1], pairs[:, 0]))]
        self.keys, self.owners = pairs[:, 0], pairs[:, 1].astype(np.int64)
        self.seen = np.zeros(1 << 22, bool)
        self.seen[(self.keys >> np.uint64(42)).astype(np.int64)] = True
        self.of_length = {int(n): np.flatnonzero(self.words == n) for n in np.unique(self.words)}
        slack = RADIUS // (64 // BLOCK_BITS)
        values = np.arange(1 << BLOCK_BITS, dtype=np.uint64)
        self.near_blocks = [
            np.bitwise_count(values[:, None] ^ self._block(self.prints, k).astype(np.uint64)[None, :]) <= slack for k in range(64 // BLOCK_BITS)
        ]

    @staticmethod
    def _block(prints: np.ndarray, k: int) -> np.ndarray:
        return ((prints >> np.uint64(BLOCK_BITS * k)) & np.uint64((1 << BLOCK_BITS) - 1)).astype(np.int64)

    def hits(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(position, item) for every hash that is a shingle of an item."""
        maybe = np.flatnonzero(self.seen[(hashes >> np.uint64(42)).astype(np.int64)])
        first = np.searchsorted(self.keys, hashes[maybe], side="left")
        count = np.searchsorted(self.keys, hashes[maybe], side="right") - first
        at = np.repeat(maybe, count)
        return at, self.owners[np.repeat(first - (np.cumsum(count) - count), count) + np.arange(count.sum())]

    def near(self, prints: np.ndarray, length: int) -> Iterator[tuple[int, int]]:
        """(window, item) for items of ``length`` words whose fingerprint is within the radius.

        The index lists, for every value of a block, the items whose own block is close to it.
        """
        items = self.of_length[length]
        listed = np.zeros((len(prints), len(items)), bool)
        for k, near in enumerate(self.near_blocks):
            listed |= near[self._block(prints, k)[:, None], items[None, :]]
        windows, at = np.nonzero(listed)
        close = np.bitwise_count(prints[windows] ^ self.prints[items[at]]) <= RADIUS
        return zip(windows[close].tolist(), items[at[close]].tolist())


def leaks(index: ItemIndex, words: np.ndarray) -> list[tuple[int, float, int]]:
    """(item, similarity, first word) of every item in a document, at its most similar window."""
    best: dict[int, tuple[float, int]] = {}
    for size in {min(SHINGLE_WORDS, n) for n in index.of_length}:
        runs = window_hashes(words, size)
        hits, items = index.hits(runs)
        lengths = index.words[items]
        for length in np.unique(lengths[np.minimum(lengths, SHINGLE_WORDS) == size]).tolist():
            for item, alike, start in _best_windows(index, runs, np.unique(hits[lengths == length]), length, size):
                if alike > best.get(item, (0.0, 0))[0]:
                    best[item] = (alike, start)
    return [(item, alike, start) for item, (alike, start) in sorted(best.items())]


def _best_windows(index: ItemIndex, runs: np.ndarray, hits: np.ndarray, length: int, size: int) -> Iterator[tuple[int, float, int]]:
    """(item, similarity, start) of verified windows of ``length`` words over the places ``hits``."""
    span = min(length - size + 1, len(runs))
    starts = np.unique(np.clip(hits[:, None] - np.arange(span)[None, :], 0, len(runs) - span))
    windows = runs[starts[:, None] + np.arange(span)[None, :]]
    prints = majority_bits(windows.ravel(), np.full(len(starts), span))
    for window, item in index.near(prints, length):
        alike = similarity(windows[window], index.shingles[item])
        if alike >= LEAST_SIMILARITY:
            yield item, alike, int(starts[window])


def _searched(index: ItemIndex, item_type: pa.DataType):
    sizes = sorted({min(SHINGLE_WORDS, n) for n in index.of_length})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words, offsets = plain_words(part.column("text"))
                ends = np.unique(np.concatenate([index.hits(window_hashes(words, size))[0] for size in sizes]))
                rows: list[tuple] = []
                for doc in np.unique(np.searchsorted(offsets, ends, side="right") - 1):
                    rows += [(int(doc), *found) for found in leaks(index, words[offsets[doc] : offsets[doc + 1]])]
                docs, items, alike, start = zip(*rows) if rows else ((), (), (), ())
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("id").take(pa.array(docs, pa.int64())),
                        pa.array([index.ids[i] for i in items], item_type),
                        pa.array(alike, pa.float64()),
                        pa.array(start, pa.int32()),
                    ],
                    ["id", "item_id", "similarity", "start_word"],
                )

    return run


def _item_blocks(benchmark: DataFrame, item_col: str, text_col: str) -> Iterator[tuple[list, pa.Array, pa.DataType]]:
    read = benchmark.where(F.col(text_col).isNotNull()).select(F.col(item_col).alias("item"), F.col(text_col).cast("string").alias("text"))
    ids: list = []
    texts: list[str] = []
    words = 0
    kind = read.limit(0).toArrow().schema.field("item").type
    for row in read.toLocalIterator():
        size = len(row["text"].split())
        if texts and words + size > BLOCK_WORDS:
            yield ids, pa.array(texts, pa.string()), kind
            ids, texts, words = [], [], 0
        ids.append(row["item"])
        texts.append(row["text"])
        words += size
    if texts:
        yield ids, pa.array(texts, pa.string()), kind


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id"
) -> DataFrame:
    """(``id_col``, item_id, similarity, start_word): every benchmark item that occurs in a document.

    Words are runs of letters, combining marks and digits, compared in lower case; a document counts
    when some window of the item's length has a similarity of at least 0.8. ``start_word`` is
    the window's first word. Null and blank texts, of documents or items, match nothing; an
    empty benchmark gives an empty result. Repeated items and rows are each reported.
    """
    kind, item_kind = docs.schema[id_col].dataType.simpleString(), benchmark.schema[item_col].dataType.simpleString()
    read = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    schema = f"id {kind}, item_id {item_kind}, similarity double, start_word int"
    found = docs.sparkSession.createDataFrame([], schema)
    for ids, texts, item_type in _item_blocks(benchmark, item_col, "text"):
        index = ItemIndex(ids, texts)
        if index.ids:
            found = found.unionByName(read.mapInArrow(_searched(index, item_type), schema))
    return found.withColumnRenamed("id", id_col)


def drop_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the documents that hold a benchmark item, columns unchanged.

    Each row is judged by its own text, also where ids are missing or repeated.
    """
    keyed = docs.select(row_key(id_col, text_col).alias("key"), F.col(text_col).alias("text"))
    leaked = find_leaks(keyed, benchmark, "key", "text").select("key").distinct()
    return matching(docs, leaked, "left_anti", id_col, text_col)

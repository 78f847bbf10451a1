"""Near-duplicate documents by SimHash fingerprints and a Gray-order hierarchical index.

A fingerprint has 64 bits; a bit is set when more than half of the text's word-shingle hashes
set it. Texts are linked when their fingerprints differ in at most ``max_bits`` bits, and
linked texts form groups.

Finding the links without comparing all pairs:

1. Equal fingerprints are merged first, so a text with thousands of copies counts once.
2. The 64 bits are cut into ``max_bits + 2`` blocks. Two close fingerprints agree on at least
   two whole blocks, so each fingerprint is sent once per pair of blocks, with those blocks
   moved to the front; close fingerprints then meet in at least one place.
3. There they are sorted by Gray rank, in which fingerprints sharing leading bits are
   neighbours. The shared bit patterns become the upper nodes of a tree. Pairs of nodes are
   descended together, adding up the bits in which their patterns differ, and whole groups
   are dropped as soon as the sum exceeds ``max_bits``.
4. Each task reduces the links it found to a spanning forest; the forests' union is resolved
   into groups by ``components.connected_components``.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starfold.llm.components import connected_components
from starfold.llm.verdicts import matching, row_key, unused_name
from starfold.llm.words import slices
from starfold.session import checkpoint_root

SEED = 42
#: Bits each level of the tree adds below the blocks that a group shares.
LEVEL_BITS = 8
#: Node pairs expanded at once, which bounds a task's memory.
PAIRS_AT_ONCE = 1 << 20

_ONES = np.uint64(0x0101010101010101)


def shingle_hashes(text: str | None, words: int) -> list[int]:
    """XXH64 of every run of ``words`` words (a shorter text is one run), lower-cased A to Z; none for no words."""
    parts = text.encode("utf-8", "surrogatepass").lower().split() if text else []
    if not parts:
        return []
    digest = xxhash.xxh64_intdigest
    if len(parts) <= words:
        return [digest(b" ".join(parts), SEED)]
    joined = b" ".join(parts)
    lengths = np.fromiter(map(len, parts), np.int64, len(parts))
    ends = np.cumsum(lengths + 1) - 1
    starts = (ends - lengths)[: len(parts) - words + 1].tolist()
    return [digest(joined[s:e], SEED) for s, e in zip(starts, ends[words - 1 :].tolist())]


def majority_bits(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """One 64-bit number per group of ``counts[i]`` consecutive hashes: bits set in over half; 0 for an empty group.

    Eight bits are counted at a time in the eight bytes of a word, over runs of at most 255
    hashes so that no byte overflows.
    """
    out = np.zeros(len(counts), np.uint64)
    full = np.flatnonzero(counts)
    if not len(full):
        return out
    sizes = counts[full]
    runs = -(-sizes // 255)
    first_run = np.cumsum(runs) - runs
    starts = np.repeat(np.cumsum(sizes) - sizes, runs) + 255 * (np.arange(runs.sum()) - np.repeat(first_run, runs))
    bits = np.zeros(len(full), np.uint64)
    for k in range(8):
        lanes = np.add.reduceat((hashes >> np.uint64(k)) & _ONES, starts)
        ones = np.add.reduceat(lanes.astype("<u8").view(np.uint8).reshape(-1, 8).astype(np.int64), first_run, axis=0)
        for byte in range(8):
            bits |= (2 * ones[:, byte] > sizes).astype(np.uint64) << np.uint64(8 * byte + k)
    out[full] = bits
    return out


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle_words: int) -> DataFrame:
    """(``id_col``, fingerprint as a signed long) of every row; texts without words have fingerprint 0."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                hashes, counts = [], []
                for text in part.column("text").to_pylist():
                    own = shingle_hashes(text, shingle_words)
                    counts.append(len(own))
                    hashes.append(np.array(own, np.uint64))
                bits = majority_bits(np.concatenate(hashes), np.array(counts, np.int64))
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(bits.view(np.int64))], ["id", "fingerprint"])

    kind = docs.schema[id_col].dataType.simpleString()
    read = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    return read.mapInArrow(run, f"id {kind}, fingerprint long").withColumnRenamed("id", id_col)


def block_orders(max_bits: int) -> list[tuple[list[tuple[int, int]], int]]:
    """For each pair of blocks: all blocks as (shift, width) with that pair in front, and the pair's width."""
    n = max_bits + 2
    edges = [64 * i // n for i in range(n + 1)]
    blocks = [(edges[i], edges[i + 1] - edges[i]) for i in range(n)]
    return [
        ([blocks[i], blocks[j], *(b for k, b in enumerate(blocks) if k not in (i, j))], blocks[i][1] + blocks[j][1])
        for i, j in combinations(range(n), 2)
    ]


def rearranged(prints: np.ndarray, order: list[tuple[int, int]]) -> np.ndarray:
    """Unsigned fingerprints with their blocks put together anew in ``order``."""
    out, left = np.zeros(len(prints), np.uint64), 64
    for shift, width in order:
        left -= width
        out |= ((prints >> np.uint64(shift)) & np.uint64((1 << width) - 1)) << np.uint64(left)
    return out


def gray_rank(patterns: np.ndarray) -> np.ndarray:
    """Position of each bit pattern in the reflected binary (Gray) order."""
    for k in (1, 2, 4, 8, 16, 32):
        patterns = patterns ^ (patterns >> np.uint64(k))
    return patterns


def _placed(orders: list[tuple[list[tuple[int, int]], int]]):
    """Each fingerprint once per block order, with its Gray rank and the place where its leading blocks meet."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = batch.column("fingerprint").to_numpy()
            for i, (order, shared) in enumerate(orders):
                rank = gray_rank(rearranged(prints.view(np.uint64), order))
                place = (rank >> np.uint64(64 - shared)).view(np.int64)
                columns = [np.full(len(rank), i, np.int32), place, rank.view(np.int64), prints]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["block_order", "place", "rank", "fingerprint"])

    return run


def close_pairs(patterns: np.ndarray, shared: int, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of distinct patterns that agree on the first ``shared`` bits and differ in at most ``max_bits``.

    ``patterns`` are unsigned and in Gray order. Level by level, a node is a run of patterns
    with the same leading bits; only pairs of nodes still within ``max_bits`` are split further.
    """
    depths = [*range(shared, 64, LEVEL_BITS), 64]
    starts = []
    for depth in depths:
        lead = patterns >> np.uint64(64 - depth)
        starts.append(np.flatnonzero(np.r_[True, lead[1:] != lead[:-1]]))
    first = [np.searchsorted(below, above) for above, below in zip(starts, starts[1:])]
    last = [np.r_[f[1:], len(below)] for f, below in zip(first, starts[1:])]
    top = np.flatnonzero(np.diff(np.r_[starts[0], len(patterns)]) > 1)
    todo = [(0, top, top, np.zeros(len(top), np.int64))]
    while todo:
        level, a, b, apart = todo.pop()
        if level == len(depths) - 1:
            other = a != b
            yield a[other], b[other]
            continue
        width_b = last[level][b] - first[level][b]
        each = (last[level][a] - first[level][a]) * width_b
        reach = np.cumsum(each)
        if len(a) > 1 and reach[-1] > PAIRS_AT_ONCE:
            cut = min(max(1, int(np.searchsorted(reach, PAIRS_AT_ONCE))), len(a) - 1)
            todo += [(level, a[cut:], b[cut:], apart[cut:]), (level, a[:cut], b[:cut], apart[:cut])]
            continue
        pair = np.repeat(np.arange(len(a)), each)
        k = np.arange(len(pair)) - np.repeat(reach - each, each)
        child_a = first[level][a][pair] + k // width_b[pair]
        child_b = first[level][b][pair] + k % width_b[pair]
        rest = np.uint64(64 - depths[level + 1])
        differ = (patterns[starts[level + 1][child_a]] ^ patterns[starts[level + 1][child_b]]) >> rest
        total = np.bitwise_count(differ).astype(np.int64)
        keep = (child_a <= child_b) & (total <= max_bits)
        if level + 1 < len(depths) - 1:
            size = np.diff(np.r_[starts[level + 1], len(patterns)])
            keep &= (child_a != child_b) | (size[child_a] > 1)
        if keep.any():
            todo.append((level + 1, child_a[keep], child_b[keep], total[keep]))


def join_roots(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``parent`` (each node's smallest known fellow) after adding the links ``a``-``b``."""
    while len(a):
        ra, rb = parent[a], parent[b]
        open_ = ra != rb
        a, b, ra, rb = a[open_], b[open_], ra[open_], rb[open_]
        np.minimum.at(parent, np.maximum(ra, rb), np.minimum(ra, rb))
        while not np.array_equal(up := parent[parent], parent):
            parent = up
    return parent


def _links(prefixes: list[int], max_bits: int):
    """Spanning links of close fingerprints; a group cut by a batch border waits for its rest."""

    def flush(order: int, rank: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
        patterns = rank ^ (rank >> np.uint64(1))
        parent = np.arange(len(rank))
        for a, b in close_pairs(patterns, prefixes[order], max_bits):
            parent = join_roots(parent, a, b)
        tied = np.flatnonzero(parent != np.arange(len(rank)))
        return pa.RecordBatch.from_arrays([pa.array(prints[tied]), pa.array(prints[parent[tied]])], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: tuple[int, np.ndarray, np.ndarray] | None = None
        for batch in batches:
            orders = batch.column("block_order").to_numpy()
            ranks = batch.column("rank").to_numpy().view(np.uint64)
            prints = batch.column("fingerprint").to_numpy()
            for order in np.unique(orders):
                here = orders == order
                rank, own = ranks[here], prints[here]
                if held and held[0] == order:
                    rank, own = np.r_[held[1], rank], np.r_[held[2], own]
                elif held:
                    yield flush(*held)
                lead = (rank ^ (rank >> np.uint64(1))) >> np.uint64(64 - prefixes[order])
                cut = int(np.flatnonzero(np.r_[True, lead[1:] != lead[:-1]])[-1])
                if cut:
                    yield flush(int(order), rank[:cut], own[:cut])
                held = (int(order), rank[cut:], own[cut:])
        if held:
            yield flush(*held)

    return run


def near_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """(a, b): links that connect all distinct fingerprints within ``max_bits`` of each other, as a forest per task."""
    orders = block_orders(max_bits)
    return (
        prints.select("fingerprint")
        .mapInArrow(_placed(orders), "block_order int, place long, rank long, fingerprint long")
        .repartition("block_order", "place")
        .sortWithinPartitions("block_order", "rank")
        .mapInArrow(_links([shared for _, shared in orders], max_bits), "a long, b long")
    )


def rooted(distinct: DataFrame, max_bits: int) -> DataFrame:
    """``distinct`` fingerprints with ``root``, the fingerprint that names their group."""
    roots = connected_components(near_links(distinct, max_bits), "a", "b").withColumnRenamed("node", "fingerprint")
    return distinct.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))


def near_duplicate_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, max_bits: int = 2
) -> DataFrame:
    """(``id_col``, fingerprint, component_id) of every row of ``docs``.

    ``fingerprint`` is 16 lower-case hex digits; ``component_id`` is the smallest id reachable
    over links of at most ``max_bits`` differing bits, itself included. Null, empty and blank
    texts have fingerprint zero and are linked like any other. Rows with repeated ids each
    get a row; null ids never become a ``component_id`` unless a group has no other. Further
    columns of ``docs`` are not read. An empty table gives an empty result.
    """
    checkpoint_root(docs.sparkSession)
    prints = fingerprints(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), "id", "text", shingle_words).checkpoint()
    distinct = prints.groupBy("fingerprint").agg(F.min("id").alias("first_id")).checkpoint()
    members = rooted(distinct, max_bits)
    least = members.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = members.join(least, "root").select("fingerprint", "component_id")
    return prints.join(groups, "fingerprint").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_one_per_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: the one with the smallest id.

    Rows are compared by their texts alone, also where ids are missing or repeated; a row
    without an id stays only if no other of its group has one. Columns are unchanged.
    """
    checkpoint_root(docs.sparkSession)
    keyed = docs.select(row_key(id_col, text_col).alias("key"), F.col(text_col).alias("text"))
    rows = fingerprints(keyed, "key", "text", shingle_words).groupBy("fingerprint", "key").agg(F.count("*").alias("n"))
    first = F.min(F.struct(F.col("key.id").isNull().alias("no_id"), "key", "n")).alias("first")
    distinct = rows.groupBy("fingerprint").agg(first).checkpoint()
    kept = rooted(distinct, max_bits).groupBy("root").agg(F.min("first").alias("first")).select("first.key", "first.n").checkpoint()
    single = matching(docs, kept.where("n = 1"), "left_semi", id_col, text_col)
    repeated = kept.where("n > 1")
    if repeated.isEmpty():
        return single
    checksum = unused_name(docs, "_text_hash")
    copies = matching(docs, repeated, "left_semi", id_col, text_col).withColumn(checksum, F.xxhash64(F.col(text_col).cast("string")))
    return single.unionByName(copies.dropDuplicates([id_col, checksum]).drop(checksum))

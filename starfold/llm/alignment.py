"""Token boundaries of two tokenizers aligned over the same texts.

Both tokenizations of a text spell the same bytes, so they are merged by byte position. All
texts of a slice advance in lockstep: one state vector holds a pointer into the first and one
into the second tokenization for every lane (a text, or a stretch of a long one). Each step
links the two tokens under the pointers, notes a cut where both end, moves past whichever
ends first, and drops the lanes that are finished.

How many documents hold each pair of linked tokens is counted over the whole corpus. The
table of counts is bounded by the two vocabularies, not by the corpus. It is written in blocks
of bounded size, which tasks read one after another.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import sentencepiece
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starfold.llm.token_files import IdEncoder, WordMemory, each_split
from starfold.llm.web_archive import file_system
from starfold.llm.word_bpe import byte_symbols
from starfold.llm.words import ragged, slices, text_bytes
from starfold.session import new_work_dir

#: First-tokenizer tokens per lane; longer texts advance in several lanes at once.
LANE = 128
#: Pair counts in one block, and blocks that a process keeps in memory (12 bytes a pair).
BLOCK_PAIRS = 4_000_000
BLOCKS_KEPT = 4


def _byte_table(tokens: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """(all tokens' bytes in a row, offsets)."""
    return np.frombuffer(b"".join(tokens), np.uint8), np.concatenate([[0], np.cumsum([len(t) for t in tokens])])


class ByteTokens:
    """A byte-level tokenizer file; special tokens in texts are ordinary text."""

    def __init__(self, definition: str) -> None:
        byte = {symbol: bytes([b]) for b, symbol in enumerate(byte_symbols())}
        spec = json.loads(definition)
        tokens = {i: b"".join(byte[c] for c in token) for token, i in spec["model"]["vocab"].items()}
        self.data, self.offsets = _byte_table([tokens.get(i, b"") for i in range(1 + max(tokens))])
        self.encode = IdEncoder(definition, special=False).encode


#: Spaces, and the characters up to the next one.
_SPACED = re.compile(" *[^ ]+| +")


class PieceTokens:
    """A sentencepiece model, which puts a space before every text itself.

    Where no piece has a space after another character, no token spans two words and words are
    encoded one by one; other models take whole texts.
    """

    def __init__(self, model: bytes) -> None:
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = self.model.id_to_piece(list(range(self.model.get_piece_size())))
        self.data, self.offsets = _byte_table(
            [bytes([int(p[3:5], 16)]) if self.model.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        )
        self.by_word = not any(re.search("[^▁]▁", p) for p in pieces)
        self.encode = WordMemory(each_split(self._split), self._word_ids).encode

    def _split(self, text: str) -> list[str]:
        """Parts that give the text when joined by the space that the model puts before each."""
        if not text or not self.by_word:
            return [text] if text else []
        if "  " not in text and text[0] != " " and text[-1] != " ":
            return text.split(" ")
        return [part[1:] for part in _SPACED.findall(" " + text)]

    def _word_ids(self, words: list[str]) -> list[list[int]]:
        """Ids of every part; the empty one is a last single space, which the model would leave out."""
        return [ids or [self.model.piece_to_id("▁")] for ids in self.model.encode(words, num_threads=1)]


@lru_cache(maxsize=1)
def tokenizers_of(definition: str, model: bytes) -> tuple[ByteTokens, PieceTokens]:
    """Both tokenizers of this process; later tasks of the same process go on with them."""
    return ByteTokens(definition), PieceTokens(model)


def spells(ids: np.ndarray, sizes: np.ndarray, tokens, data: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Whether each text's tokens join to its bytes ``data[edges[i]:edges[i+1]]``."""
    lengths = (tokens.offsets[1:] - tokens.offsets[:-1])[ids]
    ends = np.concatenate([[0], np.cumsum(lengths)])[np.concatenate([[0], np.cumsum(sizes)])]
    same = np.diff(ends) == np.diff(edges)
    kept = np.repeat(same, sizes)
    joined = tokens.data[ragged(tokens.offsets[ids[kept]], lengths[kept])]
    wanted = data[ragged(edges[:-1][same], np.diff(edges)[same])]
    wrong = np.concatenate([[0], np.cumsum(joined != wanted)])
    at = np.concatenate([[0], np.cumsum(np.diff(edges)[same])])
    same[same] = wrong[at[1:]] == wrong[at[:-1]]
    return same


def lockstep(ends_a: np.ndarray, ends_b: np.ndarray, sizes_a: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(link's a, link's b, cut's a, cut's b): positions of overlapping tokens, and of tokens that end together.

    ``ends_a`` and ``ends_b`` are running byte ends over all texts, which have ``sizes_a`` tokens each.
    """
    lanes = -(-sizes_a // LANE)
    last = np.cumsum(sizes_a)
    nth = ragged(np.zeros(len(lanes), np.int64), lanes)
    a = np.repeat(last - sizes_a, lanes) + LANE * nth
    stop = np.minimum(a + LANE, np.repeat(last, lanes))
    b = np.searchsorted(ends_b, np.concatenate([[0], ends_a])[a], side="right")
    links_a, links_b, cuts_a, cuts_b = ([np.zeros(0, np.int64)] for _ in range(4))
    while len(a):
        links_a.append(a)
        links_b.append(b)
        end_a, end_b = ends_a[a], ends_b[b]
        together = end_a == end_b
        cuts_a.append(a[together])
        cuts_b.append(b[together])
        a, b = a + (end_a <= end_b), b + (end_b <= end_a)
        going = a < stop
        if not going.all():
            a, b, stop = a[going], b[going], stop[going]
    return np.concatenate(links_a), np.concatenate(links_b), np.concatenate(cuts_a), np.concatenate(cuts_b)


@lru_cache(maxsize=2)
def _decimals(bits: int) -> np.ndarray:
    """Row ``i``, below ``2 ** bits``, holds the decimal digits of ``i`` as text, then zeros, with room for a separator."""
    width = len(str(1 << bits)) + 1
    return np.frombuffer(np.arange(1 << bits).astype(f"S{width}").tobytes(), np.uint8).reshape(-1, width)


def group_texts(a: np.ndarray, b: np.ndarray, cuts_a: np.ndarray, cuts_b: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(bytes of all texts' groups as ``a1,a2|b1;a3|b2;``, bytes per text); ``sizes`` counts tokens of both kinds."""
    ends_a, ends_b = np.zeros(len(a), bool), np.zeros(len(b), bool)
    ends_a[cuts_a], ends_b[cuts_b] = True, True
    # Tokens stand in the order of their groups, the first tokenizer's before the second's.
    a_until = np.flatnonzero(ends_a) + 1
    b_before = np.concatenate([[0], np.flatnonzero(ends_b) + 1])
    at_a = np.arange(len(a)) + b_before[np.cumsum(ends_a) - ends_a]
    at_b = np.arange(len(b)) + a_until[np.cumsum(ends_b) - ends_b]
    ids, marks = np.empty(len(a) + len(b), np.int64), np.empty(len(a) + len(b), np.uint8)
    ids[at_a], ids[at_b] = a, b
    marks[at_a], marks[at_b] = np.where(ends_a, ord("|"), ord(",")), np.where(ends_b, ord(";"), ord(","))
    rows = _decimals(int(ids.max(initial=0)).bit_length())[ids]
    width = (rows != 0).sum(axis=1)
    rows[np.arange(len(ids)), width] = marks
    ends = np.concatenate([[0], np.cumsum(width + 1)])[np.concatenate([[0], np.cumsum(sizes)])]
    return rows[rows != 0], np.diff(ends)


COLUMNS = "n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs array<long>, times array<int>"


def align_texts(texts: pa.Array, first: ByteTokens, second: PieceTokens) -> pa.RecordBatch:
    """Counts, digest of the groups, and distinct linked pairs with their numbers of links, per text."""
    values = texts.to_pylist()
    full = np.array([bool(t) for t in values], bool)
    data, edges = text_bytes(pa.array([f" {t}" if t else "" for t in values], pa.large_string()))
    a, size_a = first.encode([f" {t}" if t else "" for t in values])
    b, size_b = second.encode([t or "" for t in values])
    a, b = a.astype(np.int64), b.astype(np.int64)
    whole = full & spells(a, size_a, first, data, edges) & spells(b, size_b, second, data, edges)
    a, b = a[np.repeat(whole, size_a)], b[np.repeat(whole, size_b)]
    size_a, size_b = np.where(whole, size_a, 0), np.where(whole, size_b, 0)

    lengths_a, lengths_b = np.diff(first.offsets)[a], np.diff(second.offsets)[b]
    link_a, link_b, cut_a, cut_b = lockstep(np.cumsum(lengths_a), np.cumsum(lengths_b), size_a)
    text_of = np.repeat(np.arange(len(values)), size_a)
    groups, group_bytes = group_texts(a, b, cut_a, cut_b, size_a + size_b)
    view, ends = memoryview(groups), np.cumsum(group_bytes)
    digests = [hashlib.sha256(view[s : e - 1]).hexdigest() if e > s else "" for s, e in zip((ends - group_bytes).tolist(), ends.tolist())]

    width = len(second.offsets) - 1
    span = (len(first.offsets) - 1) * width
    keys, times = np.unique(text_of[link_a] * span + a[link_a] * width + b[link_b], return_counts=True)
    starts = np.searchsorted(keys, np.arange(len(values) + 1) * span).astype(np.int32)
    count = lambda at: pa.array(np.bincount(text_of[at], minlength=len(values)).astype(np.int64))
    return pa.RecordBatch.from_arrays(
        [
            pa.array(size_a),
            pa.array(size_b),
            count(cut_a),
            count(link_a),
            pa.array(digests, pa.string()),
            pa.ListArray.from_arrays(starts, keys % span),
            pa.ListArray.from_arrays(starts, times.astype(np.int32)),
        ],
        ["n_a", "n_b", "n_groups", "n_links", "groups_sha256", "pairs", "times"],
    )


def _aligned(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, second = tokenizers_of(*shared.value)
        for batch in batches:
            for part in slices(batch, "text"):
                made = align_texts(part.column("text"), first, second)
                yield pa.RecordBatch.from_arrays([part.column("id"), *made.columns], ["id", *made.schema.names])

    return run


@lru_cache(maxsize=BLOCKS_KEPT)
def _block(folder: str, name: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(pairs in ascending order, documents that hold each, whether none of its first token's pairs has more)."""
    store, path = file_system(folder)
    table = pq.read_table(f"{path}/{name}", filesystem=store).sort_by("pair")
    return tuple(table.column(c).to_numpy() for c in ("pair", "docs", "best"))


def _scored(folder: str, names: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs, times = batch.column("pairs").flatten().to_numpy(), batch.column("times").flatten().to_numpy()
            docs, best = np.zeros(len(pairs), np.int64), np.zeros(len(pairs), bool)
            for name in names:
                listed, counts, tops = _block(folder, name)
                at = np.minimum(np.searchsorted(listed, pairs), len(listed) - 1)
                found = listed[at] == pairs
                docs[found], best[found] = counts[at[found]], tops[at[found]]
            offsets = batch.column("pairs").offsets.to_numpy()
            offsets = offsets - offsets[0]
            total = lambda x: pa.array(np.diff(np.concatenate([[0], np.cumsum(x, dtype=np.int64)])[offsets]))
            kept = [c for c in batch.schema.names if c not in ("pairs", "times")]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), total(times * best), total(times * docs)], [*kept, "n_best", "count_sum"])

    return run


def count_pairs(aligned: DataFrame, width: int) -> DataFrame:
    """(pair, docs, best) for every linked pair: documents that hold it, and whether that is its first token's highest."""
    counts = aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("docs"))
    same_first = Window.partitionBy(F.expr(f"pair div {width}"))
    return counts.select("pair", "docs", (F.col("docs") == F.max("docs").over(same_first)).alias("best"))


def align_tokenizers(docs: DataFrame, byte_file: str, piece_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How the tokens of two tokenizers overlap in every text; one row per row of ``docs``.

    ``byte_file`` is a byte-level tokenizer file (A) and ``piece_file`` a sentencepiece model (B);
    both see the text with a space before it. Returns (``id_col``, n_a, n_b, n_groups, n_links,
    groups_sha256, n_best, count_sum): tokens of each kind; groups, which end where tokens of both
    kinds do; overlapping token pairs; a digest of the groups; links whose pair is in as many documents
    as any pair of its A token; and the sum over links of the documents that hold the pair.

    Null and empty texts, and texts that one tokenizer does not reproduce, have zeros and an
    empty digest. Repeated rows count as documents of their own; further columns are not read.
    """
    spark = docs.sparkSession
    with open(byte_file, encoding="utf-8") as a, open(piece_file, "rb") as b:
        files = a.read(), b.read()
    kind = docs.schema[id_col].dataType.simpleString()
    folder = new_work_dir(spark, "alignment")
    read = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    read.mapInArrow(_aligned(spark.sparkContext.broadcast(files)), f"id {kind}, {COLUMNS}").write.parquet(f"{folder}/texts")
    aligned = spark.read.parquet(f"{folder}/texts")

    width = sentencepiece.SentencePieceProcessor(model_proto=files[1]).get_piece_size()
    count_pairs(aligned, width).write.parquet(f"{folder}/pairs")
    pairs = spark.read.parquet(f"{folder}/pairs")
    pairs.coalesce(max(1, pairs.count() // BLOCK_PAIRS)).write.parquet(f"{folder}/blocks")
    names = [path.rsplit("/", 1)[1] for path in spark.read.parquet(f"{folder}/blocks").inputFiles()]
    schema = f"id {kind}, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, n_best long, count_sum long"
    return aligned.mapInArrow(_scored(f"{folder}/blocks", names), schema).withColumnRenamed("id", id_col)

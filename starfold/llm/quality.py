"""Quality rules: an isolation forest on each document's rule statistics.

The statistics (word count, characters in words, symbols, repeated lines, repeated word
windows, letters, capitals, distinct words) are computed over every whole text. The forest
is fitted on a bounded sample of labelled documents: each tree splits the space of the
statistics at random and notes how deep a good document usually lies. A document that ends
after few splits lies where good documents are rare. The path length below which documents are
rejected is calibrated on all labelled rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starfold.llm.verdicts import matching, row_key
from starfold.llm.words import BLANKS, hashed_words, mixed, slices, sums, text_bytes, window_hashes
from starfold.session import checkpoint_root

#: Words in a window that counts as repeated when it occurs again in the same text.
WINDOW = 5
#: A text fails at once with fewer words than this, or with a larger percentage of repeated words.
LEAST_WORDS = 10
MOST_REPEATED_PERCENT = 20

SYMBOLS = b"#*$%&|<>"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
EXTRA = ("n_letters", "n_capitals", "n_distinct_words")

#: Bound on the labelled documents the forest is fitted on; calibration uses all of them.
SAMPLE_ROWS = 20_000
TREES = 100
TREE_ROWS = 256
DEPTH = 10
#: Ordinary words added to every text's rates, so that a few odd words do not mark a short text.
PRIOR_WORDS = 20
#: Share of the good labelled documents that the threshold may reject.
GOOD_REJECTED = 0.002

_BLANK = " \t\n\r\x0b\x0c"


def repeated_words(word_hashes: np.ndarray, offsets: np.ndarray, size: int = WINDOW) -> np.ndarray:
    """Per text: words lying in a window of ``size`` words that occurs at least twice in that text."""
    windows = window_hashes(word_hashes, size)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    covered = np.zeros(len(word_hashes) + 1, np.int64)
    if len(windows):
        inside = np.flatnonzero(text[: len(windows)] == text[size - 1 :])
        keys = windows[inside] ^ mixed(text[inside].astype(np.uint64) + np.uint64(1))
        order = np.argsort(keys)
        same = keys[order][1:] == keys[order][:-1]
        twice = inside[order[np.r_[same, False] | np.r_[False, same]]]
        np.add.at(covered, twice, 1)
        np.add.at(covered, twice + size, -1)
    return sums((np.cumsum(covered)[:-1] > 0).astype(np.int64), offsets)


def _repeated_lines(text: str) -> int:
    lines = [line for line in text.split("\n") if line.strip(_BLANK)]
    return len(lines) - len(set(lines))


_BYTES = np.arange(256)
_SYMBOL = np.isin(_BYTES, list(SYMBOLS))
_CAPITAL = (_BYTES >= 65) & (_BYTES <= 90)
_FIRST = (_BYTES & 0xC0) != 0x80
_LETTER = np.array([chr(b).isalpha() if b < 128 else b >= 0xC0 for b in _BYTES])


def rule_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """The numbers named in ``COUNTS`` and ``EXTRA`` for each text; a null text has no words.

    Characters are counted by their first byte; those outside ASCII count as letters.
    """
    data, edges = text_bytes(texts)
    words, offsets = hashed_words(data, edges, BLANKS)
    n_words = np.diff(offsets)
    own = words ^ mixed(np.repeat(np.arange(len(n_words), dtype=np.uint64), n_words))
    _, first = np.unique(own, return_index=True)
    distinct = np.zeros(len(words), np.int64)
    distinct[first] = 1
    return {
        "n_words": n_words,
        "word_chars": sums((_FIRST & ~BLANKS)[data], edges),
        "n_symbols": sums(_SYMBOL[data], edges),
        "n_dup_lines": np.array([_repeated_lines(t) if t else 0 for t in texts.to_pylist()], np.int64),
        "n_repeat_words": repeated_words(words, offsets),
        "n_letters": sums(_LETTER[data], edges),
        "n_capitals": sums(_CAPITAL[data], edges),
        "n_distinct_words": sums(distinct, offsets),
    }


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            numbers = rule_statistics(part.column("text"))
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), *(pa.array(numbers[c].astype(np.int64)) for c in (*COUNTS, *EXTRA))], ["id", *COUNTS, *EXTRA]
            )


def features(table: pa.Table | pa.RecordBatch) -> np.ndarray:
    """Rates per word or character, so that long and short texts compare.

    Repeated lines and windows are left to the base rule: below its limit they say little.
    """
    n = {c: table.column(c).to_numpy().astype(np.float64) for c in (*COUNTS, *EXTRA)}
    words, chars = n["n_words"] + PRIOR_WORDS, n["word_chars"] + 5 * PRIOR_WORDS
    return np.column_stack([
        np.minimum((n["word_chars"] + 5 * PRIOR_WORDS) / words, 40),
        np.minimum(n["n_symbols"] / words, 3),
        (n["word_chars"] - n["n_letters"]) / chars,
        n["n_capitals"] / chars,
        np.log1p(n["n_distinct_words"]) / np.log1p(np.maximum(n["n_words"], 1)),
    ])


@dataclass
class IsolationForest:
    """Complete binary trees in heap order: ``column`` and ``split`` of inner nodes, path length ``length`` of every node."""

    column: np.ndarray
    split: np.ndarray
    length: np.ndarray

    def path_lengths(self, x: np.ndarray) -> np.ndarray:
        """Mean path length of each row over all trees; short paths mean few good documents nearby."""
        total = np.zeros(len(x))
        for column, split, length in zip(self.column, self.split, self.length):
            node = np.zeros(len(x), np.int64)
            for _ in range(DEPTH):
                inner = column[node] >= 0
                right = x[np.arange(len(x)), np.maximum(column[node], 0)] > split[node]
                node = np.where(inner, 2 * node + 1 + right, node)
            total += length[node]
        return total / len(self.column)


def _rest(n: int) -> float:
    """Expected further path length below a node that still holds ``n`` rows."""
    return 0.0 if n <= 1 else 2 * (np.log(n - 1) + 0.5772156649) - 2 * (n - 1) / n


def fit_forest(good: np.ndarray, low: np.ndarray, high: np.ndarray, seed: int = 7) -> IsolationForest:
    """Trees over random subsets of ``good``, split at random within the box from ``low`` to ``high``.

    The box spans all labelled documents, good or bad, so space that no good document fills
    is cut off early and what falls there has a short path.
    """
    rng = np.random.default_rng(seed)
    nodes = 2 ** (DEPTH + 1) - 1
    column = np.full((TREES, nodes), -1)
    split, length = np.zeros((TREES, nodes)), np.zeros((TREES, nodes))
    for t in range(TREES):
        rows = good[rng.choice(len(good), min(TREE_ROWS, len(good)), replace=False)]
        todo = [(0, 0, rows, low, high)]
        while todo:
            node, depth, own, lo, hi = todo.pop()
            length[t, node] = depth + _rest(len(own))
            if depth == DEPTH or len(own) <= 1 or not (hi > lo).any():
                continue
            c = int(rng.choice(np.flatnonzero(hi > lo)))
            at = rng.uniform(lo[c], hi[c])
            column[t, node], split[t, node] = c, at
            left_hi, right_lo = hi.copy(), lo.copy()
            left_hi[c] = right_lo[c] = at
            right = own[:, c] > at
            todo += [(2 * node + 1, depth + 1, own[~right], lo, left_hi), (2 * node + 2, depth + 1, own[right], right_lo, hi)]
    return IsolationForest(column, split, length)


def _scored(forest: IsolationForest):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column("path_length", pa.array(forest.path_lengths(features(batch))))

    return run


def _threshold(labelled: DataFrame) -> float:
    """The path length with the best balance of rejected bad and kept good documents, rejecting few good ones.

    Path lengths are counted per thousandth over all labelled rows, so the driver sees a table of bounded size.
    """
    counts = (
        labelled.groupBy(F.floor(F.col("path_length") * 1000).alias("step"))
        .agg(F.sum((F.col("quality") == 0).cast("long")).alias("bad"), F.sum((F.col("quality") == 1).cast("long")).alias("good"))
        .orderBy("step")
        .toPandas()
    )
    if counts.empty or not counts["bad"].sum() or not counts["good"].sum():
        return 0.0
    bad, good = counts["bad"].cumsum() / counts["bad"].sum(), counts["good"].cumsum() / counts["good"].sum()
    gain = (bad - good).where(good <= GOOD_REJECTED, -1)
    return float(counts["step"][gain.idxmax()] + 1) / 1000 if gain.max() > 0 else 0.0


def judge_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str | None = None) -> DataFrame:
    """(``id_col``, the numbers of ``COUNTS``, base_failed, path_length, kept) of every row of ``docs``.

    ``labels`` has ``id_col`` and ``quality`` (1 good, 0 bad, null ignored); where ``id_col`` of
    ``docs`` is a struct, ``label_col`` names its field that labels refer to and their column. ``base_failed``
    marks texts with too few words or too many repeated ones; they are never kept. Null and
    empty texts have no words and fail. Without good and bad labelled documents only the base
    rules decide. Repeated rows are judged alike; further columns are not read.
    """
    checkpoint_root(docs.sparkSession)
    kind = docs.schema[id_col].dataType.simpleString()
    numbers = ", ".join(f"{c} long" for c in (*COUNTS, *EXTRA))
    measured = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")).mapInArrow(_measure, f"id {kind}, {numbers}").checkpoint()
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    marks = labels.where(F.col("quality").isNotNull()).groupBy(F.col(label_col or id_col).alias("_label")).agg(F.min("quality").cast("long").alias("quality"))
    own = F.col("id")[label_col] if label_col else F.col("id")
    labelled = measured.where(~failed).join(marks, own == F.col("_label")).drop("_label")
    sample = labelled.orderBy(F.xxhash64(own), "id").limit(SAMPLE_ROWS).toArrow()
    is_good = sample.column("quality").to_numpy() == 1
    if is_good.any():
        x = features(sample)
        forest = fit_forest(x[is_good], x.min(axis=0), x.max(axis=0))
        schema = f"id {kind}, {numbers}, path_length double"
        judged = measured.mapInArrow(_scored(forest), schema)
        least = _threshold(labelled.select("id", *COUNTS, *EXTRA, "quality").mapInArrow(_scored(forest), schema.replace(", path_length", ", quality long, path_length")))
    else:
        judged, least = measured.withColumn("path_length", F.lit(None).cast("double")), 0.0
    return judged.select(
        F.col("id").alias(id_col),
        *COUNTS,
        failed.alias("base_failed"),
        "path_length",
        (~failed & (F.coalesce("path_length", F.lit(0.0)) >= least)).alias("kept"),
    )


def keep_good(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the rejected documents, columns unchanged.

    Each row is judged by its own text, also where ids are missing or repeated.
    """
    keyed = docs.select(row_key(id_col, text_col).alias("key"), F.col(text_col).alias("text"))
    kept = judge_quality(keyed, labels.withColumnRenamed(id_col, "id"), "key", "text", "id").where("kept")
    return matching(docs, kept, "left_semi", id_col, text_col)

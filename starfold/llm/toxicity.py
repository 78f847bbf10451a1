"""Toxic spans tagged by a linear-chain conditional random field.

Every word is in one of two states, plain or toxic. The field scores a sentence by the words
themselves and by the states of neighbouring words; forward and backward passes give each
word's probability of being toxic in its context. A document's score follows from the sum of
these probabilities and from their share of its words, weighed by a logistic curve; the words
at or above one half are reported with their offsets.

Labels exist for whole documents only, so the words to learn from are marked first: in toxic
documents, those whose beginnings hardly occur in others. Ordinary words stay plain.

With two states the messages of a pass reduce to one number per word, the log-odds of toxic,
and a step of the recursion runs over all sentences of a batch at once. Sentences without any
word the field knows differ only in length, so one per length is computed.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starfold.llm.simhash import join_roots
from starfold.llm.words import WordTable, mixed, slices, sums, window_hashes, word_table

#: Bounds on the labelled documents, and on the bytes of their texts, that the field is fitted on.
SAMPLE_ROWS = 5_000
SAMPLE_BYTES = 12 << 20
#: Texts longer than this are learnt from only where shorter ones leave room.
LONG_TEXT = SAMPLE_BYTES // 64
#: Of the documents with a marked stem, at least this share is toxic, and their number is above
#: what chance gives by at least so many standard deviations.
LEAST_SHARE = 0.5
LEAST_EXCESS = 8
#: Longest run of words handled as one chain; longer sentences are cut, not shortened.
CHAIN_WORDS = 128
#: Lengths of the word beginnings that the field looks at, so that inflected forms count together.
STEM_LETTERS = range(3, 11)
#: Words in a window, and minimum hashes over windows, by which copies of a text are recognised.
WINDOW = 5
MIN_HASHES = 12
STEPS = 60
RATE = 0.3

_EDGES = r"^[^\pL\pN]+|[^\pL\pN]+$"


def plain_words(vocab: pa.Array) -> pa.Array:
    """Lower-cased words without punctuation at their ends."""
    return pc.replace_substring_regex(pc.utf8_lower(vocab), _EDGES, "")


def cut_chains(ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(start, size) of the chains of a row of words: each ends where ``ends`` is true or after ``CHAIN_WORDS`` words."""
    starts = np.flatnonzero(np.r_[True, ends[:-1]]) if len(ends) else np.zeros(0, np.int64)
    sizes = np.diff(np.r_[starts, len(ends)])
    parts = -(-sizes // CHAIN_WORDS)
    step = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    starts = np.repeat(starts, parts) + CHAIN_WORDS * step
    return starts, np.diff(np.r_[starts, len(ends)])


@dataclass
class Chains:
    """The distinct chains of a text: those holding a word the field knows, and one per length of all others.

    ``words`` are the positions of their words, chain after chain; ``sizes`` their lengths;
    ``of`` maps every chain of the text to its distinct one. ``steps[t]`` are the places in
    ``words`` of the ``t``-th words of the chains that have one, longest chain first.
    """

    words: np.ndarray
    sizes: np.ndarray
    of: np.ndarray
    steps: list[np.ndarray]


def distinct_chains(known: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> Chains:
    if not len(starts):
        return Chains(starts, sizes, starts, [])
    special = np.add.reduceat(known.astype(np.int64), starts) > 0
    plain = np.flatnonzero(~special)
    _, first, same = np.unique(sizes[plain], return_index=True, return_inverse=True)
    chosen = np.r_[np.flatnonzero(special), plain[first]]
    of = np.zeros(len(starts), np.int64)
    of[special], of[plain] = np.arange(special.sum()), special.sum() + same
    size = sizes[chosen]
    own = np.cumsum(size) - size
    words = np.arange(size.sum()) + np.repeat(starts[chosen] - own, size)
    longest_first = np.argsort(-size, kind="stable")
    alive = np.searchsorted(-size[longest_first], -np.arange(1, size.max() + 1), side="right")
    return Chains(words, size, of, [own[longest_first[:n]] + t for t, n in enumerate(alive)])


@dataclass
class ChainField:
    """Two-state field: ``stems`` maps beginnings of words to their log-odds of toxic, ``other`` serves all
    remaining words, and ``links[i, j]`` scores state ``j`` after state ``i``."""

    stems: dict[str, float]
    other: float
    links: np.ndarray
    curve: np.ndarray

    def emissions(self, plain: pa.Array) -> np.ndarray:
        """Log-odds of toxic for each vocabulary word taken alone."""
        return np.r_[np.array(list(self.stems.values()), float), self.other][stem_numbers(plain, list(self.stems))]


def _passed(message: np.ndarray, links: np.ndarray) -> np.ndarray:
    """Log-odds that reach the next word from a word with log-odds ``message``."""
    return np.logaddexp(links[0, 1], links[1, 1] + message) - np.logaddexp(links[0, 0], links[1, 0] + message)


def marginals(score: np.ndarray, steps: list[np.ndarray], links: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(probability of toxic, forward log-odds, backward log-odds) of each word, from forward and backward passes."""
    forward, backward = score.copy(), np.zeros(len(score))
    for own in steps[1:]:
        forward[own] += _passed(forward[own - 1], links)
    for own in reversed(steps[1:]):
        backward[own - 1] = _passed(backward[own] + score[own], links.T)
    return 1 / (1 + np.exp(-np.clip(forward + backward, -700, 700))), forward, backward


def _sentence_ends(table: WordTable) -> np.ndarray:
    last = pc.match_substring_regex(table.vocab, r"[.!?]$").to_numpy(zero_copy_only=False)[table.codes]
    last[table.offsets[1:][table.counts > 0] - 1] = True
    return last


def copy_groups(table: WordTable, plain_codes: np.ndarray) -> np.ndarray:
    """A group number per text; texts that share one of several minimum hashes of their word windows are copies."""
    group = np.arange(len(table.counts))
    long = np.flatnonzero(table.counts >= WINDOW)
    if not len(long):
        return group
    windows = np.r_[window_hashes(mixed(plain_codes + 1), WINDOW), np.zeros(WINDOW, np.uint64)]
    for k in range(1, MIN_HASHES + 1):
        hashes = mixed(windows + np.uint64(k))
        edges = np.column_stack([table.offsets[long], table.offsets[long + 1] - WINDOW + 1]).ravel()
        least = np.minimum.reduceat(hashes, edges)[::2]
        order = np.argsort(least, kind="stable")
        same = least[order][1:] == least[order][:-1]
        group = join_roots(group, long[order[1:][same]], long[order[:-1][same]])
    return group


def marked_stems(words: pa.Array, codes: np.ndarray, texts: np.ndarray, toxic: np.ndarray) -> list[str]:
    """Beginnings of words found almost only in toxic texts, and in enough of them.

    ``codes`` are the words of all texts, ``texts`` says which text each belongs to; copies of
    a text share one number and count once, so they do not make the ordinary words of a toxic
    text look toxic. Of nested beginnings the shortest is taken.
    """
    rate = toxic[np.unique(texts)].mean() if len(texts) else 0.0
    taken = np.zeros(len(words), bool)
    found = []
    for size in STEM_LETTERS:
        stems = pc.utf8_slice_codeunits(words, 0, size).dictionary_encode()
        stem = stems.indices.to_numpy(zero_copy_only=False).astype(np.int64)
        pair = np.unique(stem[codes] * len(toxic) + texts)
        of = toxic[pair % len(toxic)]
        bad, all_ = (np.bincount(pair // len(toxic), x, len(stems.dictionary)) for x in (of, np.ones(len(of))))
        long = pc.utf8_length(stems.dictionary).to_numpy(zero_copy_only=False) == size
        new = np.zeros(len(long), bool)
        new[stem[~taken]] = True
        new &= long & (bad >= LEAST_SHARE * all_) & (bad - rate * all_ >= LEAST_EXCESS * np.sqrt(rate * all_))
        taken |= new[stem]
        found += stems.dictionary.filter(pa.array(new)).to_pylist()
    return found


def stem_numbers(words: pa.Array, stems: list[str]) -> np.ndarray:
    """For each word the place in ``stems`` of the one it begins with, or ``len(stems)``."""
    out = np.full(len(words), len(stems))
    known = pa.array(stems, pa.string())
    for size in STEM_LETTERS:
        at = pc.index_in(pc.utf8_slice_codeunits(words, 0, size), known).fill_null(len(stems)).to_numpy(zero_copy_only=False)
        out = np.minimum(out, at)
    return out


def fit_field(texts: pa.Array, toxic: np.ndarray) -> ChainField:
    """Fit the field on labelled documents by gradient ascent of the marked words' conditional likelihood."""
    table = word_table(texts)
    coded = plain_words(table.vocab).dictionary_encode()
    codes = coded.indices.to_numpy(zero_copy_only=False).astype(np.int64)[table.codes]
    copies = copy_groups(table, codes)
    marked = marked_stems(coded.dictionary, codes, np.repeat(copies, table.counts), (np.bincount(copies, toxic, len(toxic)) > 0).astype(np.int64))
    if not marked:
        return ChainField({}, -20.0, np.zeros((2, 2)), np.array([-9.0, 0.0, 0.0]))
    n = len(marked) + 1
    group = stem_numbers(coded.dictionary, marked)[codes]
    chains = distinct_chains(group < n - 1, *cut_chains(_sentence_ends(table)))
    group, state = group[chains.words], ((group < n - 1) & (np.repeat(toxic, table.counts) == 1))[chains.words]
    times = np.repeat(np.bincount(chains.of), chains.sizes).astype(float)
    second = np.concatenate([*chains.steps[1:], np.zeros(0, np.int64)])
    kinds = 2 * state[second - 1] + state[second]
    pairs = np.bincount(kinds, times[second], 4)
    seen, hits = np.bincount(group, times, n) + 2, np.bincount(group, times * state, n) + 1
    weight, links = np.log(hits / (seen - hits)), np.zeros(4)
    for _ in range(STEPS):
        p, forward, backward = marginals(weight[group], chains.steps, links.reshape(2, 2))
        weight += RATE * np.bincount(group, times * (state - p), n) / np.sqrt(seen)
        a, b = forward[second - 1], (backward + weight[group])[second]
        joint = links[:, None] + np.stack([0 * a, b, a, a + b])
        joint = np.exp(joint - joint.max(axis=0, initial=-np.inf))
        expected = (times[second] * joint / joint.sum(axis=0)).sum(axis=1)
        links = links + RATE * ((pairs - expected) / np.sqrt(times.sum()) - 0.01 * links)
    field = ChainField(dict(zip(marked, weight[:-1].tolist())), float(weight[-1]), links.reshape(2, 2), np.zeros(3))
    field.curve = fit_curve(evidence(tag_words(field, table).sums, table.counts), toxic)
    return field


@dataclass
class Tagged:
    """Sum of the toxic probabilities of each text, and the words at or above one half with theirs."""

    sums: np.ndarray
    words: np.ndarray
    chances: np.ndarray


def tag_words(field: ChainField, table: WordTable) -> Tagged:
    score = field.emissions(plain_words(table.vocab))[table.codes]
    starts, sizes = cut_chains(_sentence_ends(table))
    chains = distinct_chains(score != field.other, starts, sizes)
    p = marginals(score[chains.words], chains.steps, field.links)[0]
    per_chain = sums(p, np.r_[0, np.cumsum(chains.sizes)])[chains.of]
    hits = np.flatnonzero(p >= 0.5)
    return Tagged(sums(per_chain, np.searchsorted(starts, table.offsets)), chains.words[hits], p[hits])


def evidence(toxic_words: np.ndarray, words: np.ndarray) -> np.ndarray:
    """What a document's score depends on: a constant, how many words are toxic, and their share."""
    return np.column_stack([np.ones(len(words)), np.log1p(toxic_words), np.log1p(1000 * toxic_words / np.maximum(words, 1))])


def fit_curve(x: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Weights of a logistic curve through the labelled documents (Newton's method, slightly damped)."""
    weight = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ weight, -30, 30)))
        weight += np.linalg.solve((x * (p * (1 - p) + 1e-6)[:, None]).T @ x + 0.1 * np.eye(len(weight)), x.T @ (toxic - p) - 0.1 * weight)
    return weight


def _spans(text: str, chance: dict[int, float]) -> list[dict]:
    words = enumerate(re.finditer(r"[^\x20\x09-\x0D]+", text))
    return [{"start": m.start(), "end": m.end(), "probability": chance[i]} for i, m in words if i in chance]


def _tagged(field: ChainField):
    kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("probability", pa.float64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                table = word_table(part.column("text"))
                tagged = tag_words(field, table)
                scores = 1 / (1 + np.exp(-np.clip(evidence(tagged.sums, table.counts) @ field.curve, -30, 30)))
                spans: list[list] = [[] for _ in scores]
                docs = np.searchsorted(table.offsets, tagged.words, side="right") - 1
                for i in np.unique(docs):
                    own = docs == i
                    chance = dict(zip((tagged.words[own] - table.offsets[i]).tolist(), tagged.chances[own].tolist()))
                    spans[i] = _spans(part.column("text")[int(i)].as_py(), chance)
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(scores), pa.array(spans, kind)], ["id", "score", "spans"])

    return run


def fitting(sizes: np.ndarray, most: int) -> np.ndarray:
    """Places of the texts taken one after another up to ``most`` bytes; one that does not fit is passed over."""
    taken, room = [], most
    for i, size in enumerate(sizes.tolist()):
        if size <= room:
            taken.append(i)
            room -= size
    return np.array(taken, np.int64)


def labelled_sample(known: DataFrame, marks: DataFrame) -> tuple[pa.Array, np.ndarray]:
    """(texts, whether each is toxic) to learn from, in an order that depends on ids and texts alone.

    ``known`` has ``_id`` and ``_text``, ``marks`` has ``_id`` and ``_toxic``. The choice is made from
    checksums and byte lengths; only chosen texts are fetched. Repeated rows count once.
    """
    key, size = F.xxhash64("_id", "_text").alias("_key"), F.coalesce(F.octet_length("_text"), F.lit(0)).alias("_size")
    sizes = known.select("_id", key, size).where(F.col("_size") <= SAMPLE_BYTES).join(marks, "_id").groupBy("_key").agg(F.max("_size").alias("_size"), F.max("_toxic").alias("_toxic"))
    listed = sizes.orderBy(F.col("_size") > LONG_TEXT, "_key").limit(SAMPLE_ROWS).toArrow()
    chosen = listed.take(pa.array(fitting(listed.column("_size").to_numpy(), SAMPLE_BYTES))).select(["_key", "_toxic"])
    wanted = F.broadcast(known.sparkSession.createDataFrame(chosen))
    texts = known.select(key, "_text").join(wanted, "_key").groupBy("_key").agg(F.first("_text").alias("_text"), F.first("_toxic").alias("_toxic"))
    sample = texts.toArrow().sort_by("_key").combine_chunks()
    return pa.concat_arrays(sample.column("_text").chunks or [pa.array([], pa.string())]), sample.column("_toxic").to_numpy().astype(np.int64)


def score_toxicity(docs: DataFrame, labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(``id_col``, score, spans) of every row of ``docs``.

    ``labelled`` has the ids to learn from and ``toxic`` (1 or 0, null ignored). ``spans``
    lists the toxic words as character offsets with their probabilities. Null and empty texts
    get the lowest score, as does every text when nothing toxic could be learnt. Repeated rows score alike;
    further columns are not read.
    """
    marks = labelled.where(F.col("toxic").isNotNull()).groupBy(F.col(id_col).alias("_id")).agg(F.max("toxic").cast("int").alias("_toxic"))
    texts, toxic = labelled_sample(docs.select(F.col(id_col).alias("_id"), F.col(text_col).cast("string").alias("_text")), marks)
    field = fit_field(texts, toxic) if len(texts) else ChainField({}, -20.0, np.zeros((2, 2)), np.array([-9.0, 0.0, 0.0]))
    kind = docs.schema[id_col].dataType.simpleString()
    read = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    return read.mapInArrow(
        _tagged(field), f"id {kind}, score double, spans array<struct<start: int, end: int, probability: double>>"
    ).withColumnRenamed("id", id_col)

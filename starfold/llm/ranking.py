"""Ranked lexical search for many queries at once.

Queries share terms. Their term lists are mined for pairs of terms, and pairs of such pairs,
that several queries hold; each becomes a partial sum. For a block of documents every partial
sum is computed once, and the queries' scores are put together from them, so the work follows
the sharing graph instead of every query's own terms.

Documents are read once per block of queries, for the frequencies of the queries' terms; scoring
reads only these. Every task returns its best documents per query, which are then ranked in two
steps, so no step gathers rows in proportion to the number of documents.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starfold.llm.words import MARKS, hashed_words, slices, text_bytes
from starfold.session import new_work_dir

#: Terms of queries handled in one pass over the documents; more queries take more passes.
BLOCK_TERMS = 100_000
#: Partial sums held at once in a task.
SUMS = 4_000_000
#: Tasks whose best documents are compared in the first ranking step.
TASKS_RANKED = 1000


def terms_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(term hashes, offsets of the texts): runs of ASCII letters, digits and all other characters, A to Z in lower case."""
    return hashed_words(*text_bytes(pc.ascii_lower(texts)), MARKS)


@dataclass
class SharingGraph:
    """Partial sums of terms: number ``terms + i`` adds ``left[i]`` and ``right[i]``; query ``q`` adds ``operands[offsets[q]:offsets[q+1]]``."""

    terms: int
    left: np.ndarray
    right: np.ndarray
    levels: list[int]
    operands: np.ndarray
    offsets: np.ndarray

    @classmethod
    def mine(cls, queries: list[list[int]], terms: int) -> SharingGraph:
        """The graph for queries given as lists of distinct term numbers, none of them empty.

        Terms stand in the order of how many queries hold them, so that shared sets lie side by
        side. Pairs of neighbours that two queries or more hold are replaced by partial sums until none is left.
        """
        held = Counter(t for q in queries for t in q)
        queries = [sorted(q, key=lambda t: (-held[t], t)) for q in queries]
        pairs: list[tuple[int, int]] = []
        levels = [terms]
        while True:
            found = Counter(pair for q in queries for pair in zip(q, q[1:]))
            side: dict[int, bool] = {}
            number: dict[tuple[int, int], int] = {}
            for (a, b), n in found.most_common():
                if n < 2:
                    break
                # A number is only ever the left or only the right part, so chosen pairs never overlap.
                if side.get(a, True) and not side.get(b, False):
                    side[a], side[b] = True, False
                    number[a, b] = terms + len(pairs)
                    pairs.append((a, b))
            if not number:
                break
            levels.append(terms + len(pairs))
            for i, q in enumerate(queries):
                joined = {b: number[a, b] for a, b in zip(q, q[1:]) if (a, b) in number}
                lefts = {pairs[n - terms][0] for n in joined.values()}
                queries[i] = [joined.get(t, t) for t in q if t not in lefts]
        parts = np.array(pairs, np.int64).reshape(-1, 2)
        operands = np.array([t for q in queries for t in q], np.int64)
        return cls(terms, parts[:, 0], parts[:, 1], levels, operands, np.cumsum([0, *map(len, queries)]))

    def totals(self, term: np.ndarray, column: np.ndarray, value: np.ndarray, columns: int) -> np.ndarray:
        """Sum of ``value`` over each query's terms, for every column (document)."""
        partial = np.zeros((self.levels[-1], columns), np.int64)
        partial[term, column] = value
        for start, end in zip(self.levels, self.levels[1:]):
            own = slice(start - self.terms, end - self.terms)
            np.add(partial[self.left[own]], partial[self.right[own]], out=partial[start:end])
        return np.add.reduceat(partial[self.operands], self.offsets[:-1], axis=0)


def _counted(vocabulary: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words, offsets = terms_of(part.column("text"))
                term = np.minimum(np.searchsorted(vocabulary, words), len(vocabulary) - 1)
                known = np.flatnonzero(vocabulary[term] == words)
                doc = np.searchsorted(offsets, known, side="right") - 1
                keys, times = np.unique(doc * len(vocabulary) + term[known], return_counts=True)
                starts = pa.array(np.searchsorted(keys, np.arange(part.num_rows + 1) * len(vocabulary)).astype(np.int32))
                lists = [pa.ListArray.from_arrays(starts, pa.array(v.astype(np.int32))) for v in (keys % len(vocabulary), times)]
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(np.diff(offsets)), *lists], ["id", "n_terms", "terms", "times"])

    return run


def _best(rows: pa.Table, most: int) -> pa.Table:
    """The ``most`` best documents of every query."""
    rows = rows.sort_by([("query", "ascending"), ("score", "descending"), ("id", "ascending")]).combine_chunks()
    query = rows["query"].to_numpy()
    return rows.filter(pa.array(np.arange(len(query)) - np.searchsorted(query, query) < most))


def _scored(shared, most: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        graph, weights, docs, terms = shared.value
        queries = len(graph.offsets) - 1
        least = np.ones(queries, np.int64)
        found: list[pa.Table] = []
        for batch in batches:
            for at in range(0, batch.num_rows, step := max(1, SUMS // graph.levels[-1])):
                part = batch.slice(at, step)
                sizes = np.diff(part.column("terms").offsets.to_numpy())
                term, times = part.column("terms").flatten().to_numpy(), part.column("times").flatten().to_numpy().astype(np.int64)
                length = np.array([50 + 50 * n * docs // terms for n in part.column("n_terms").to_pylist()], np.int64)
                doc = np.repeat(np.arange(part.num_rows), sizes)
                value = weights[term] * (1_000_000_000 * times // (1000 * times + 20 * length[doc]))
                totals = graph.totals(term, doc, value, part.num_rows)
                query, doc = np.nonzero(totals >= least[:, None])
                found.append(pa.table({"query": query, "score": totals[query, doc], "id": part.column("id").take(pa.array(doc))}))
                if sum(map(len, found)) > 4 * most * queries:
                    found = [_best(pa.concat_tables(found), most)]
                    query, score = found[0]["query"].to_numpy(), found[0]["score"].to_numpy()
                    full = np.flatnonzero(np.bincount(query, minlength=queries) == most)
                    least[full] = score[np.searchsorted(query, full, side="right") - 1]
        if found:
            yield from _best(pa.concat_tables(found), most).to_batches()

    return run


def _query_blocks(queries: DataFrame, item_col: str, text_col: str) -> Iterator[tuple[list, list[np.ndarray]]]:
    """(ids, distinct terms of each) of all queries that have a term, in blocks of bounded size."""
    ids: list = []
    terms: list[np.ndarray] = []
    for row in queries.select(F.col(item_col).alias("item"), F.col(text_col).cast("string").alias("text")).toLocalIterator():
        own = np.unique(terms_of(pa.array([row["text"]], pa.string()))[0])
        if terms and sum(map(len, terms)) + len(own) > BLOCK_TERMS:
            yield ids, terms
            ids, terms = [], []
        if len(own):
            ids.append(row["item"])
            terms.append(own)
    if terms:
        yield ids, terms


def _ranked(rows: DataFrame, most: int, *group: str) -> DataFrame:
    order = Window.partitionBy(*group).orderBy(F.desc("score"), F.asc_nulls_last("id"))
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def rank_documents(
    docs: DataFrame, queries: DataFrame, most: int = 50, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", query_col: str = "text"
) -> DataFrame:
    """(``item_col``, rank, ``id_col``, score): the ``most`` documents of ``docs`` that fit each query's text best.

    The score adds up, over the query's distinct terms, a weight for the term's rarity times its
    frequency in the document, damped and set against the document's length; all in whole
    numbers. Only scores above 0 count, and equal scores rank by ascending id, rows without an id last.
    Null and blank texts have no terms: such queries get no rows, and such documents do not
    count. Repeated queries and rows are each ranked; further columns are not read.
    """
    spark = docs.sparkSession
    kind, item_kind = docs.schema[id_col].dataType.simpleString(), queries.schema[item_col].dataType.simpleString()
    read = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    out = spark.createDataFrame([], f"item {item_kind}, rank int, id {kind}, score long")
    for ids, items in _query_blocks(queries, item_col, query_col):
        vocabulary, numbers = np.unique(np.concatenate(items), return_inverse=True)
        graph = SharingGraph.mine([part.tolist() for part in np.split(numbers, np.cumsum([len(i) for i in items])[:-1])], len(vocabulary))
        folder = new_work_dir(spark, "ranking")
        read.mapInArrow(_counted(vocabulary), f"id {kind}, n_terms long, terms array<int>, times array<int>").where("n_terms > 0").write.parquet(folder)
        counted = spark.read.parquet(folder)
        total = counted.agg(F.count("*").alias("docs"), F.sum("n_terms").alias("terms")).first()
        held = np.zeros(len(vocabulary), np.int64)
        for row in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
            held[row["term"]] = row["count"]
        weights = np.array([math.floor(1000 * math.log((2 * total["docs"] + 2) / (2 * n + 1))) for n in held.tolist()], np.int64)
        shared = spark.sparkContext.broadcast((graph, weights, total["docs"], total["terms"]))
        best = counted.select("id", "n_terms", "terms", "times").mapInArrow(_scored(shared, most), f"query long, score long, id {kind}")
        part = best.withColumn("part", F.expr(f"spark_partition_id() div {TASKS_RANKED}"))
        ranked = _ranked(_ranked(part, most, "query", "part"), most, "query")
        names = spark.createDataFrame(list(enumerate(ids)), f"query long, item {item_kind}")
        out = out.unionByName(ranked.join(names, "query").select("item", "rank", "id", "score"))
    return out.withColumnsRenamed({"item": item_col, "id": id_col})

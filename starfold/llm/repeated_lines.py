"""Lines that several documents share, kept in one of them.

Lines are compared by a 128-bit hash of their key: the line without white space at its ends,
A to Z in lower case. Hashes found in two or more documents are split into shards by their
leading bits. A shard is a minimal perfect hash with arrays of fingerprints, document counts
and the document that keeps the line, so a task holds one shard at a time. Hashes of the
documents' lines probe these arrays in range order: tasks may share a shard, so a line that a
third of all documents hold is spread over many tasks, which a join on lines would not do.
"""

from __future__ import annotations

import pickle
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starfold.llm.perfect_hash import PerfectHash
from starfold.llm.web_archive import file_system
from starfold.llm.words import slices
from starfold.session import new_work_dir

#: Code points from which on a key counts; shorter lines are never dropped.
LEAST_CHARS = 10
#: Repeated lines in one shard of the index, about 30 bytes each.
SHARD_LINES = 1_000_000


@dataclass
class Lines:
    """The lines of several texts: text ``i`` has ``lines[offsets[i]:offsets[i+1]]``; ``high`` and ``low`` hash the keys at ``at``."""

    lines: pa.Array
    offsets: np.ndarray
    at: np.ndarray
    high: np.ndarray
    low: np.ndarray


def split_lines(texts: pa.Array) -> Lines:
    """Lines of texts (null: one empty line), and hashes of the keys that are long enough."""
    parts = pc.split_pattern(pc.fill_null(texts, "").cast(pa.large_string()), "\n")
    offsets = parts.offsets.to_numpy().astype(np.int64)
    lines = parts.flatten()
    keys = pc.ascii_lower(pc.ascii_trim(lines, characters=" \t\n\v\f\r"))
    at = np.flatnonzero(pc.greater_equal(pc.utf8_length(keys), LEAST_CHARS).to_numpy(zero_copy_only=False))
    digests = b"".join(map(xxhash.xxh3_128_digest, keys.take(pa.array(at)).to_pylist()))
    halves = np.frombuffer(digests, np.uint64).reshape(-1, 2)
    return Lines(lines, offsets - offsets[0], at, halves[:, 0], halves[:, 1])


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(id, checksum, high, low) for every distinct key of every text."""
    for batch in batches:
        for part in slices(batch, "text"):
            found = split_lines(part.column("text"))
            row = np.searchsorted(found.offsets, found.at, side="right") - 1
            order = np.lexsort((found.low, found.high, row))
            columns = [row[order], found.high[order], found.low[order]]
            new = np.ones(len(order), bool)
            new[1:] = np.any([c[1:] != c[:-1] for c in columns], axis=0)
            row, high, low = (c[new] for c in columns)
            rows = part.select(["id", "checksum"]).take(pa.array(row))
            yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(high.view(np.int64)), pa.array(low.view(np.int64))], ["id", "checksum", "high", "low"])


@dataclass
class LineShard:
    """Repeated lines by number: fingerprint, documents that hold the line, and the id that keeps it."""

    numbering: PerfectHash
    fingerprints: np.ndarray
    counts: np.ndarray
    keepers: pa.Array

    @classmethod
    def build(cls, high: np.ndarray, low: np.ndarray, counts: np.ndarray, keepers: pa.Array) -> LineShard:
        numbering = PerfectHash(high, low)
        order = np.argsort(numbering.numbers(high, low))
        return cls(numbering, low[order], counts[order], keepers.take(pa.array(order)))

    def dropped(self, high: np.ndarray, low: np.ndarray, ids: pa.Array) -> np.ndarray:
        """Whether a document with each of ``ids`` loses the line."""
        number = self.numbering.numbers(high, low)
        found = np.flatnonzero((number >= 0) & (self.fingerprints[number] == low))
        keeps = pc.equal(self.keepers.take(pa.array(number[found])), ids.take(pa.array(found)))
        out = np.zeros(len(high), bool)
        out[found] = ~pc.fill_null(keeps, False).to_numpy(zero_copy_only=False)
        return out


def _unsigned(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    return column.to_numpy().view(np.uint64)


def _built(folder: str):
    def run(rows: pa.Table) -> pa.Table:
        store, path = file_system(folder)
        name = uuid.uuid4().hex
        columns = rows.combine_chunks()
        shard = LineShard.build(_unsigned(columns["high"]), _unsigned(columns["low"]), columns["docs"].to_numpy(), columns["keeper"].combine_chunks())
        with store.open_output_stream(f"{path}/{name}") as out:
            out.write(pickle.dumps(shard))
        return pa.table({"shard": columns["shard"][:1], "file": pa.array([name])})

    return run


@lru_cache(maxsize=1)
def _shard(folder: str, name: str) -> LineShard:
    store, path = file_system(folder)
    with store.open_input_stream(f"{path}/{name}") as source:
        return pickle.loads(source.read())


def _probed(folder: str, files: dict[int, str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shards = batch.column("shard").to_numpy()
            for number in np.unique(shards).tolist():
                if number in files:
                    part = batch.take(pa.array(np.flatnonzero(shards == number)))
                    lost = _shard(folder, files[number]).dropped(_unsigned(part.column("high")), _unsigned(part.column("low")), part.column("id"))
                    yield part.filter(pa.array(lost)).select(["id", "checksum", "high"])

    return run


def _rebuilt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            found = split_lines(part.column("text"))
            lost = part.column("lost")
            row = np.searchsorted(found.offsets, found.at, side="right") - 1
            listed = np.repeat(np.arange(len(lost)), pc.fill_null(pc.list_value_length(lost), 0).to_numpy())
            pairs = np.rec.fromarrays([listed, _unsigned(lost.flatten())])
            kept = np.ones(len(found.lines), bool)
            kept[found.at[np.isin(np.rec.fromarrays([row, found.high]), pairs)]] = False
            before = np.concatenate([[0], np.cumsum(kept)])[found.offsets]
            lines = pa.ListArray.from_arrays(pa.array(before.astype(np.int32)), found.lines.filter(pa.array(kept)))
            n_lines = np.diff(found.offsets)
            made = [pc.binary_join(lines, pa.scalar("\n", pa.large_string())).cast(pa.string()), pa.array(n_lines), pa.array(n_lines - np.diff(before))]
            yield pa.RecordBatch.from_arrays([part.column("id"), *made], ["id", "text", "n_lines", "n_dropped"])


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(``id_col``, text, n_lines, n_dropped): every text without the lines that a smaller id also holds.

    Texts are split at line feeds; a null or empty text is one empty line. Lines whose key has
    at least 10 code points and occurs in two or more rows stay only in the row with the smallest
    id, with all their repeats there. Rows that share this id all keep them; rows without an id
    lose what any row with one holds. Further columns are not read; an empty table gives an empty result.
    """
    spark = docs.sparkSession
    folder = new_work_dir(spark, "lines")
    kind = docs.schema[id_col].dataType.simpleString()
    text = F.col(text_col).cast("string")
    read = docs.select(F.col(id_col).alias("id"), F.xxhash64(text).alias("checksum"), text.alias("text"))
    read.mapInArrow(_hashed, f"id {kind}, checksum long, high long, low long").write.parquet(f"{folder}/hashes")
    hashes = spark.read.parquet(f"{folder}/hashes")
    repeated = hashes.groupBy("high", "low").agg(F.count("*").alias("docs"), F.min("id").alias("keeper")).where("docs > 1 and keeper is not null")
    repeated.write.parquet(f"{folder}/repeated")
    repeated = spark.read.parquet(f"{folder}/repeated")

    bits = (repeated.count() // SHARD_LINES).bit_length()
    shard = F.shiftrightunsigned("high", 64 - bits) if bits else F.lit(0).cast("long")
    store, path = file_system(f"{folder}/index")
    store.create_dir(path, recursive=True)
    built = repeated.withColumn("shard", shard).groupBy("shard").applyInArrow(_built(f"{folder}/index"), "shard long, file string")
    files = {row["shard"]: row["file"] for row in built.collect()}
    probes = hashes.withColumn("shard", shard).repartitionByRange("high", "id", "checksum")
    lost = probes.mapInArrow(_probed(f"{folder}/index", files), f"id {kind}, checksum long, high long")
    lists = lost.groupBy("id", "checksum").agg(F.collect_set("high").alias("lost")).withColumnsRenamed({"id": "_id", "checksum": "_checksum"})
    joined = read.join(lists, F.col("id").eqNullSafe(F.col("_id")) & (F.col("checksum") == F.col("_checksum")), "left")
    return joined.select("id", "text", "lost").mapInArrow(_rebuilt, f"id {kind}, text string, n_lines long, n_dropped long").withColumnRenamed("id", id_col)

"""Byte-pair encoding of whole texts, and decoding, for word-level tokenizer files.

The merge loop works on a contiguous array of part boundaries and the rank of every adjacent
pair: the smallest rank is searched, its boundary deleted, and the two neighbouring ranks
refreshed. For the short words of natural text this beats a priority queue; words longer than
``SHORT`` symbols use one, with the same result.

A word is encoded once and remembered. White space separates words and is dropped by these
tokenizers, so a text's ids are its words' ids in order.
"""

from __future__ import annotations

import hashlib
import heapq
import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starfold.llm.words import slices

#: Longest word, in symbols, whose ranks are searched one by one.
SHORT = 256
#: Pieces, and words, remembered per process before starting anew, which bounds memory.
REMEMBERED = 300_000

#: Characters below this one are composed already and have lower-case forms of their own.
PLAIN = "\u0180"

_NONE = 1 << 60


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte: itself where printable, else one from U+0100 on."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b) if b in shown else chr(next(spare)) for b in range(256)]


class WordBpe:
    """Encoder and decoder built from the text of a tokenizer file with word-end symbols."""

    def __init__(self, definition: str) -> None:
        spec = json.loads(definition)
        model = spec["model"]
        if model["type"] != "BPE" or spec["decoder"] or not model["end_of_word_suffix"]:
            raise ValueError("this tokenizer file is not a byte-pair encoding with word ends")
        self.ids: dict[str, int] = model["vocab"]
        self.end: str = model["end_of_word_suffix"]
        self.ranks = {tuple(pair): rank for rank, pair in enumerate(model["merges"])}
        self.tokens = {i: t for t, i in self.ids.items()} | {t["id"]: t["content"] for t in spec["added_tokens"]}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.between = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        split = next(p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.words = regex.compile(split["pattern"]["Regex"])
        self.normalize = Tokenizer.from_str(definition).normalizer.normalize_str
        self.symbols = byte_symbols()

    def merge(self, parts: list[str]) -> list[str]:
        """Join adjacent parts, lowest rank first and leftmost first among equals, until no pair has a rank."""
        if len(parts) > SHORT:
            return self._merge_long(parts)
        ranks = self.ranks
        parts = list(parts)
        near = [ranks.get(pair, _NONE) for pair in zip(parts, parts[1:])]
        while near and (least := min(near)) != _NONE:
            i = near.index(least)
            parts[i] += parts.pop(i + 1)
            near.pop(i)
            if i:
                near[i - 1] = ranks.get((parts[i - 1], parts[i]), _NONE)
            if i < len(near):
                near[i] = ranks.get((parts[i], parts[i + 1]), _NONE)
        return parts

    def _merge_long(self, parts: list[str]) -> list[str]:
        parts, n = list(parts), len(parts)
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        queue = [(self.ranks[pair], i, *pair) for i, pair in enumerate(zip(parts, parts[1:])) if pair in self.ranks]
        heapq.heapify(queue)
        while queue:
            _, i, left, right = heapq.heappop(queue)
            j = after[i]
            if parts[i] != left or j >= n or parts[j] != right:
                continue
            parts[i], parts[j] = left + right, ""
            after[i] = after[j]
            if after[i] < n:
                before[after[i]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b < n and (pair := (parts[a], parts[b])) in self.ranks:
                    heapq.heappush(queue, (self.ranks[pair], a, *pair))
        return [p for p in parts if p]

    def encode_word(self, word: str) -> list[int]:
        """Ids of one word, as the tokenizer's split pattern finds it."""
        symbols = [self.symbols[b] for b in word.encode()]
        symbols[-1] += self.end
        return [self.ids[p] for p in self.merge(symbols)]

    def split(self, piece: str) -> Iterator[str | int]:
        """Normalized words of a text, or of any part of it cut at white space, and the ids of special tokens."""
        for i, part in enumerate(self.between.split(piece) if "<" in piece else (piece,)):
            if i % 2:
                yield self.special[part]
            elif part:
                yield from self.words.findall(part.lower() if max(part) < PLAIN else self.normalize(part))

    def decode(self, ids: list[int]) -> str:
        """The tokens of ``ids`` with a space between them, special tokens included."""
        return " ".join(self.tokens[i] for i in ids)


class Remembered:
    """Whole texts through tables of the pieces and words seen so far; ids are kept as decimal text."""

    def __init__(self, bpe: WordBpe) -> None:
        self.bpe = bpe
        self.ids: dict[str, str] = {}
        self.words: dict[str | int, str] = {}
        self.texts: dict[str, str] = {}

    def _piece(self, piece: str) -> str:
        out = []
        for word in self.bpe.split(piece):
            ids = self.words.get(word)
            if ids is None:
                ids = self.words[word] = str(word) if isinstance(word, int) else " ".join(map(str, self.bpe.encode_word(word)))
            out.append(ids)
        return " ".join(out)

    def encode(self, text: str) -> list[str]:
        """Per piece that has tokens, its ids joined by spaces."""
        for table in (self.ids, self.words):
            if len(table) > REMEMBERED:
                table.clear()
        known = self.ids
        out = []
        for piece in text.replace("\n", " ").split(" "):
            ids = known.get(piece)
            if ids is None:
                ids = known[piece] = self._piece(piece)
            if ids:
                out.append(ids)
        return out

    def decode(self, pieces: list[str]) -> str:
        """The text of ids given piece by piece, as ``encode`` returns them."""
        if len(self.texts) > REMEMBERED:
            self.texts.clear()
        known = self.texts
        out = []
        for ids in pieces:
            text = known.get(ids)
            if text is None:
                text = known[ids] = self.bpe.decode([int(i) for i in ids.split(" ")])
            out.append(text)
        return " ".join(out)


@lru_cache(maxsize=1)
def remembered(definition: str) -> Remembered:
    """The tables of this process for a tokenizer; later tasks of the same process go on with them."""
    return Remembered(WordBpe(definition))


def _definition(path: str) -> str:
    with open(path, encoding="utf-8") as f:
        return f.read()


def _run(docs: DataFrame, tokenizer_file: str, id_col: str, text_col: str, make, columns: list[tuple[str, pa.DataType]], schema: str) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(_definition(tokenizer_file))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memory = remembered(shared.value)
        for batch in batches:
            for part in slices(batch, "text"):
                rows = [make(memory, text or "") for text in part.column("text").to_pylist()]
                made = [pa.array(values, kind) for values, (_, kind) in zip(zip(*rows), columns)]
                yield pa.RecordBatch.from_arrays([part.column("id"), *made], ["id", *(name for name, _ in columns)])

    kind = docs.schema[id_col].dataType.simpleString()
    read = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    return read.mapInArrow(run, f"id {kind}, {schema}").withColumnRenamed("id", id_col)


def encode_texts(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(``id_col``, ids, decoded) of every row of ``docs``: token ids and the text they decode to.

    Null and empty texts have no ids. Repeated rows are encoded alike; further columns are not read.
    """

    def make(memory: Remembered, text: str) -> tuple:
        pieces = memory.encode(text)
        return np.fromstring(" ".join(pieces), np.int32, sep=" "), memory.decode(pieces)

    return _run(docs, tokenizer_file, id_col, text_col, make, [("ids", pa.list_(pa.int32())), ("decoded", pa.string())], "ids array<int>, decoded string")


def digest_texts(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(``id_col``, n_tokens, ids_sha256, decoded_sha256): checksums of what ``encode_texts`` returns.

    ``ids_sha256`` is over the decimal ids joined by one space, ``decoded_sha256`` over the decoded
    text in UTF-8; the ids themselves never leave the task.
    """

    def make(memory: Remembered, text: str) -> tuple:
        pieces = memory.encode(text)
        ids = " ".join(pieces)
        count = ids.count(" ") + 1 if ids else 0
        return count, hashlib.sha256(ids.encode()).hexdigest(), hashlib.sha256(memory.decode(pieces).encode()).hexdigest()

    columns = [("n_tokens", pa.int64()), ("ids_sha256", pa.string()), ("decoded_sha256", pa.string())]
    return _run(docs, tokenizer_file, id_col, text_col, make, columns, "n_tokens long, ids_sha256 string, decoded_sha256 string")

"""Token ids of documents in binary files, compressed by a Re-Pair grammar.

A file holds one shard after another, each with the ids of consecutive documents. A shard
stores its grammar's rules, how many ids each symbol stands for, and where each document
starts among its symbols, so any one document is decoded without the others.

Shard layout (little-endian): ``RPTK``, a version, the numbers of documents, ids, rules and
symbols, and the first rule's symbol (64-bit each), then the rules' left and right parts
(16-bit) and lengths (32-bit); per document its number of ids and first symbol (64-bit) and the
ids to skip in that symbol (32-bit); the symbols (16-bit), and the documents' own ids as a JSON list.

Documents are ordered by a range partitioning and every task writes its own file. Only files
that a finished task reports are read.
"""

from __future__ import annotations

import json
import re
import uuid
import zlib
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import repeat

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starfold.llm.grammar import Grammar, compress
from starfold.llm.web_archive import file_system
from starfold.llm.word_bpe import byte_symbols
from starfold.llm.words import BLANKS, ragged, slices, text_bytes
from starfold.session import checkpoint_root, new_work_dir

MAGIC = b"RPTK"
#: Ids after which a task closes its shard; a longer document is not cut.
SHARD_IDS = 2_000_000
#: Shards that one task reads back.
SHARDS_READ = 8
#: Words remembered per process before those seen only once are dropped, which bounds memory.
REMEMBERED = 500_000


def word_pattern(letters: str, digits: str, spaces: str) -> str:
    """How byte-level tokenizers split a text into words; no token spans two of them."""
    return rf"'s|'t|'re|'ve|'m|'ll|'d| ?[{letters}]+| ?[{digits}]+| ?[^{spaces}{letters}{digits}]+|[{spaces}]+(?![^{spaces}])|[{spaces}]+"


WORDS = regex.compile(word_pattern(r"\p{L}", r"\p{N}", r"\p{White_Space}"))
#: The same for texts without characters from U+0250 on, which the standard library splits faster.
LATIN_WORDS = re.compile(word_pattern(r"A-Za-z\xaa\xb5\xba\xc0-\xd6\xd8-\xf6\xf8-\u024f", r"0-9\xb2\xb3\xb9\xbc-\xbe", r"\t-\r \x85\xa0"))
_BEYOND_LATIN = re.compile(r"[^\0-\u024f]")
#: A single word of letters, as most are.
_LATIN_LETTERS = re.compile(r" ?[A-Za-z\xaa\xb5\xba\xc0-\xd6\xd8-\xf6\xf8-\u024f]+")


#: Kinds of bytes: part of a character beyond ASCII, white space, letter, digit, other ASCII character, apostrophe.
_BEYOND, _BLANK, _LETTER, _DIGIT, _MARK, _APOSTROPHE = range(6)
_KINDS = np.array([_BEYOND if b > 127 else _BLANK if BLANKS[b] else _LETTER if chr(b).isalpha() else _DIGIT if chr(b).isdigit() else _MARK for b in range(256)], np.uint8)
_KINDS[ord("'")] = _APOSTROPHE
#: Pairs of adjacent kinds, as ``8 * first + second``, between which a word always ends. A word may begin with
#: white space, and an apostrophe with the letters after it.
_APART = np.zeros(64, bool)
for _a, _b in ((a, b) for a in range(1, 6) for b in range(1, 6)):
    _APART[8 * _a + _b] = _a != _BLANK and _a != _b and (_a, _b) not in ((_MARK, _APOSTROPHE), (_APOSTROPHE, _MARK), (_APOSTROPHE, _LETTER))
_APART[8 * _BEYOND + _BLANK] = True
#: White space beyond ASCII by its last two or three bytes; more white space after it belongs to the same word.
_WIDE_BLANKS = [int.from_bytes(c.encode(), "big") for c in "\x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"]


def word_starts(data: np.ndarray, edges: np.ndarray, whole: np.ndarray) -> np.ndarray:
    """First bytes of parts of texts that no word spans; text ``i`` is ``data[edges[i]:edges[i+1]]``.

    Most parts are single words. Texts numbered in ``whole`` are one part each.
    """
    kinds = np.take(_KINDS, data)
    starts = np.zeros(len(data) + 1, bool)
    starts[1:-1] = np.take(_APART, (kinds[:-1] << 3) | kinds[1:])
    after = np.flatnonzero(starts[:-1] & (kinds == _BLANK))
    after = after[kinds[after - 1] == _BEYOND]
    last = data[after - 2].astype(np.int64) << 8 | data[after - 1]
    blank = np.isin(last, _WIDE_BLANKS) | np.isin(data[after - 3].astype(np.int64) << 16 | last, _WIDE_BLANKS)
    starts[after[blank]] = False
    for i in whole.tolist():
        starts[edges[i] : edges[i + 1]] = False
    starts[edges] = True
    return np.flatnonzero(starts[:-1])


class WordMemory:
    """Encodes texts word by word; a word's ids are remembered, so a tokenizer sees only new words.

    ``split`` cuts texts into words that no token spans: it gives a list of words, the place in that list of every
    word of the texts, and the number of words per text. ``encode_words`` gives the ids of each word.
    """

    def __init__(self, split: Callable[[list[str]], tuple[list[str], np.ndarray, np.ndarray]], encode_words: Callable[[list[str]], list[list[int]]]) -> None:
        self.split, self.encode_words = split, encode_words
        self.known: dict[str, int] = {}
        self.starts, self.sizes, self.uses = (np.zeros(0, np.int64) for _ in range(3))
        self.ids = np.zeros(0, np.uint16)

    def _keep(self, kept: np.ndarray) -> None:
        """Forget all words but those numbered ``kept``."""
        words = list(self.known)
        self.known = {words[i]: n for n, i in enumerate(kept.tolist())}
        self.ids = self.ids[ragged(self.starts[kept], self.sizes[kept])]
        self.sizes = self.sizes[kept]
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.uses = np.zeros(len(kept), np.int64)

    def _learn(self, words: list[str]) -> None:
        ids, sizes = array("H"), array("q")
        for new in self.encode_words(words):
            ids.extend(new)
            sizes.append(len(new))
        sizes = np.frombuffer(sizes, np.int64)
        self.known.update(zip(words, range(len(self.known), len(self.known) + len(words))))
        self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(sizes) - sizes])
        self.sizes = np.concatenate([self.sizes, sizes])
        self.uses = np.concatenate([self.uses, np.zeros(len(words), np.int64)])
        self.ids = np.concatenate([self.ids, np.frombuffer(ids, np.uint16)])

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all texts, ids per text)."""
        if len(self.known) > REMEMBERED:
            often = np.flatnonzero(self.uses > 1)
            self._keep(often if len(often) < REMEMBERED // 2 else often[:0])
        words, places, counts = self.split(texts)
        codes = np.fromiter(map(self.known.get, words, repeat(-1)), np.int64, len(words))
        if len(new := np.flatnonzero(codes < 0)):
            missing = [words[i] for i in new.tolist()]
            self._learn(list(dict.fromkeys(missing)))
            codes[new] = [self.known[w] for w in missing]
        codes = codes[places]
        self.uses += np.bincount(codes, minlength=len(self.uses))
        sizes = self.sizes[codes]
        ends = np.concatenate([[0], np.cumsum(sizes)])[np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])]
        return self.ids[ragged(self.starts[codes], sizes)], np.diff(ends)


def each_split(split: Callable[[str], list[str]]) -> Callable[[list[str]], tuple[list[str], np.ndarray, np.ndarray]]:
    """The ``split`` of a ``WordMemory`` from a function that splits one text."""

    def run(texts: list[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
        parts = [split(text) for text in texts]
        words = [word for part in parts for word in part]
        return words, np.arange(len(words)), np.array([len(part) for part in parts], np.int64)

    return run


class IdEncoder:
    """Encodes texts as the tokenizers library does with a byte-level tokenizer file.

    The library's whole-text calls spend most of their time on splitting and on offsets, so
    texts are split here, all at once by their bytes, and only new words go to its model. With ``special=False`` the
    strings of special tokens are ordinary text.
    """

    def __init__(self, definition: str, special: bool = True) -> None:
        spec = json.loads(definition)
        split = spec["pre_tokenizer"] or {}
        if spec["normalizer"] or split.get("type") != "ByteLevel" or split["add_prefix_space"] or not split["use_regex"]:
            raise ValueError("this tokenizer file is not a plain byte-level one")
        self.tokenizer = Tokenizer.from_str(definition)
        self.model = self.tokenizer.model
        self.added = [t["content"] for t in spec["added_tokens"]] if special else []
        self.symbols = dict(enumerate(byte_symbols()))
        self.encode = WordMemory(self._split, self._all_ids).encode

    def _has_added(self, text: str) -> bool:
        return any(token in text for token in self.added)

    def _split(self, texts: list[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """The different parts of the texts, and which stand where; a text that holds an added token stays whole."""
        data, edges = text_bytes(pa.array(texts, pa.large_string()))
        if not len(data):
            return [], np.zeros(0, np.int64), np.zeros(len(texts), np.int64)
        starts = word_starts(data, edges, np.flatnonzero([self._has_added(text) for text in texts]))
        ends = np.append(starts, len(data))
        parts = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(ends), pa.py_buffer(data)).dictionary_encode()
        return parts.dictionary.to_numpy(zero_copy_only=False).tolist(), parts.indices.to_numpy(), np.diff(np.searchsorted(starts, edges))

    def _all_ids(self, parts: list[str]) -> Iterator[list[int]]:
        """The ids of every part, whose bytes are spelled as the model wants them all at once."""
        added = self._has_added("".join(parts))
        # The byte 0xFF, which no text holds, separates them.
        spelled = "\udcff".join(parts).encode(errors="surrogateescape").decode("latin-1").translate(self.symbols)
        is_word, tokenize = _LATIN_LETTERS.fullmatch, self.model.tokenize
        for part, symbols in zip(parts, spelled.split(self.symbols[0xFF])):
            yield [token.id for token in tokenize(symbols)] if not added and is_word(part) else self._ids(part)

    def _ids(self, part: str) -> list[int]:
        if self._has_added(part):
            return self.tokenizer.encode(part, add_special_tokens=False).ids
        words = (WORDS if _BEYOND_LATIN.search(part) else LATIN_WORDS).findall(part)
        return [token.id for word in words for token in self.model.tokenize(word.encode().decode("latin-1").translate(self.symbols))]


@lru_cache(maxsize=1)
def encoder(definition: str) -> IdEncoder:
    """The encoder of this process for a tokenizer; later tasks of the same process go on with it."""
    return IdEncoder(definition)


def shard_bytes(doc_ids: list, counts: np.ndarray, ids: np.ndarray, base: int) -> bytes:
    """One shard of documents with ``counts`` ids each."""
    g = compress(ids, base)
    sizes = g.sizes(g.seq)
    ends, starts = np.cumsum(sizes), np.cumsum(counts) - counts
    first = np.searchsorted(ends, starts, side="right")
    skip = starts - np.concatenate([ends - sizes, [len(ids)]])[first]
    head = np.array([2, len(counts), len(ids), len(g.left), len(g.seq), base], "<u8")
    parts = [head, g.left.astype("<u2"), g.right.astype("<u2"), g.lengths.astype("<u4")]
    parts += [counts.astype("<u8"), first.astype("<u8"), skip.astype("<u4"), g.seq.astype("<u2")]
    names = json.dumps([None if d is None else str(d) for d in doc_ids]).encode()
    return MAGIC + b"".join(p.tobytes() for p in parts) + names


class Shard:
    """A shard in memory: all documents at once, or any one of them."""

    def __init__(self, data: bytes) -> None:
        if data[:4] != MAGIC:
            raise ValueError("not a token file")
        _, docs, self.n_ids, rules, symbols, base = np.frombuffer(data, "<u8", 6, 4).astype(np.int64).tolist()
        at = 52

        def column(kind: str, size: int) -> np.ndarray:
            nonlocal at
            values = np.frombuffer(data, kind, size, at)
            at += values.nbytes
            return values

        left, right, lengths = column("<u2", rules), column("<u2", rules), column("<u4", rules)
        self.counts, self.first, self.skip = column("<u8", docs).astype(np.int64), column("<u8", docs), column("<u4", docs)
        self.grammar = Grammar(column("<u2", symbols), base, left, right, lengths)
        self.doc_ids = json.loads(data[at:])

    def ids(self) -> np.ndarray:
        return self.grammar.all_ids()

    def document(self, i: int) -> np.ndarray:
        """Ids of document ``i``; only the symbols that overlap it are expanded."""
        last = int(self.first[i + 1]) + 1 if i + 1 < len(self.first) else len(self.grammar.seq)
        start = int(self.skip[i])
        return self.grammar.expand(self.grammar.seq[int(self.first[i]) : last])[start : start + self.counts[i]]


WRITTEN = "part int, file string, offset long, bytes long, start long, ids long"


def _written(folder: str, definition, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = file_system(folder)
        encode = encoder(definition.value)
        base = max(encode.tokenizer.get_vocab_size(), end_id + 1)
        task, file = TaskContext.get().partitionId(), f"{uuid.uuid4().hex}.rptk"
        shards: list[tuple] = []
        names: list = []
        counts: list[np.ndarray] = []
        ids: list[np.ndarray] = []
        out = None

        def close() -> None:
            nonlocal names, counts, ids, out
            out = out or store.open_output_stream(f"{path}/{file}")
            offset, start = (shards[-1][2] + shards[-1][3], shards[-1][4] + shards[-1][5]) if shards else (0, 0)
            data = shard_bytes(names, np.concatenate(counts), np.concatenate(ids), base)
            out.write(data)
            shards.append((task, file, offset, len(data), start, sum(map(len, ids))))
            names, counts, ids = [], [], []

        for batch in batches:
            for part in slices(batch, "text"):
                got, per_text = encode.encode([t or "" for t in part.column("text").to_pylist()])
                ids.append(np.insert(got, np.cumsum(per_text), end_id))
                counts.append(per_text + 1)
                names += part.column("id").to_pylist()
                if sum(map(len, ids)) >= SHARD_IDS:
                    close()
        if names:
            close()
        if out:
            out.close()
            kinds = [pa.int32(), pa.string(), *[pa.int64()] * 4]
            columns = [pa.array(values, kind) for values, kind in zip(zip(*shards), kinds)]
            yield pa.RecordBatch.from_arrays(columns, ["part", "file", "offset", "bytes", "start", "ids"])

    return run


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Write the ids of all texts in ascending ``id_col`` order; (file, offset, bytes, start, ids) of every shard.

    ``end_id`` follows each document. Null and empty texts have no other id. Rows without an id
    come first; rows with equal ids stand in the order of their texts' checksums, so that an id
    shared by many rows is spread over tasks. ``start`` counts the ids of all earlier shards.
    An empty table writes no file.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    store, path = file_system(folder)
    store.create_dir(path, recursive=True)
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = spark.sparkContext.broadcast(f.read())
    text = F.col(text_col).cast("string")
    rows = docs.select(F.col(id_col).alias("id"), F.xxhash64(text).alias("checksum"), text.alias("text"))
    ordered = rows.repartitionByRange("id", "checksum").sortWithinPartitions("id", "checksum").select("id", "text")
    written = ordered.mapInArrow(_written(folder, definition, end_id), WRITTEN).checkpoint()
    before, starts = 0, []
    for row in written.groupBy("part").agg(F.sum("ids").alias("ids")).orderBy("part").collect():
        starts.append((row["part"], before))
        before += row["ids"]
    parts = spark.createDataFrame(starts, "part int, before long")
    return written.join(parts, "part").select("file", "offset", "bytes", (F.col("before") + F.col("start")).alias("start"), "ids")


def _digested(folder: str, id_type: pa.DataType):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = file_system(folder)
        for batch in batches:
            for row in batch.to_pylist():
                with store.open_input_file(f"{path}/{row['file']}") as source:
                    shard = Shard(source.read_at(row["bytes"], row["offset"]))
                data = memoryview(shard.ids().astype("<u4").tobytes())
                ends = np.cumsum(shard.counts)
                sums = [zlib.crc32(data[4 * a : 4 * b]) for a, b in zip((ends - shard.counts).tolist(), ends.tolist())]
                starts = row["start"] + ends - shard.counts
                columns = [pa.array(shard.doc_ids, pa.string()).cast(id_type), pa.array(starts), pa.array(shard.counts), pa.array(sums, pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["id", "start", "n_tokens", "ids_crc32"])

    return run


def digest_token_files(shards: DataFrame, folder: str, id_type: pa.DataType = pa.int64()) -> DataFrame:
    """(id, start, n_tokens, ids_crc32) of every document in ``shards``, decoded from the files.

    ``start`` is the number of ids of all earlier documents; the checksum is over the ids as
    little-endian 32-bit numbers. No shards give an empty result.
    """
    kind = {pa.int64(): "long", pa.int32(): "int"}.get(id_type, "string")
    tasks = -(-shards.count() // SHARDS_READ) or 1
    return shards.repartition(tasks, "file", "offset").mapInArrow(_digested(folder, id_type), f"id {kind}, start long, n_tokens long, ids_crc32 long")


def token_folder(docs: DataFrame) -> str:
    """A new folder for shard files under the session's shared folder."""
    return new_work_dir(docs.sparkSession, "tokens")

"""Ranked search, repeated lines and tokenizer alignment against brute-force versions, on small made-up rows."""

from __future__ import annotations

import hashlib
import math
import os
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from tokenizers import Tokenizer

from starfold.llm import alignment, grammar, ranking, repeated_lines
from starfold.llm.perfect_hash import PerfectHash
from tests.llm.test_operators import ODD, docs, empty, text


def lower(value):
    return re.sub("[A-Z]", lambda m: m.group().lower(), value or "")


# ---------------------------------------------------------------- ranked search


def brute_ranks(texts, queries, most):
    terms = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower(t))
    counts = {i: Counter(terms(t)) for i, t in enumerate(texts) if terms(t)}
    n, total = len(counts), sum(c.total() for c in counts.values())
    held = Counter(w for c in counts.values() for w in c)
    out = set()
    for item, query in queries:
        scores = []
        for i, c in counts.items():
            m = 50 + 50 * c.total() * n // total
            score = sum(
                math.floor(1000 * math.log((2 * n + 2) / (2 * held[w] + 1))) * (10**9 * c[w] // (1000 * c[w] + 20 * m)) for w in set(terms(query)) if w in c
            )
            if score > 0:
                scores.append((-score, i))
        out |= {(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:most], 1)}
    return out


@pytest.mark.parametrize("block", [ranking.BLOCK_TERMS, 12])
def test_ranks_match_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(ranking, "BLOCK_TERMS", block)
    monkeypatch.setattr(ranking, "SUMS", 400)
    texts = [*ODD, *(text(s, 10 + s % 40) for s in range(150)), text(3, 13), text(3, 13), text(9, 30_000)]
    queries = [(i, text(500 + i // 2, 9)) for i in range(8)] + [(20, None), (21, " ! "), (22, "One, ÀB KARA kara"), (23, "nowhere"), (24, text(7, 400))]
    table = spark.createDataFrame(queries, "item_id int, text string")
    got = ranking.rank_documents(docs(spark, texts), table, most=7)
    assert {tuple(r) for r in got.collect()} == brute_ranks(texts, queries, 7)
    assert ranking.rank_documents(empty(docs(spark, texts)), table).isEmpty()
    assert ranking.rank_documents(docs(spark, texts), empty(table)).isEmpty()


def test_shared_sums_give_the_queries_own_totals():
    rng = np.random.default_rng(5)
    queries = [np.unique(rng.zipf(1.3, 30) % 60).tolist() for _ in range(40)] + [[3]]
    graph = ranking.SharingGraph.mine(queries, 60)
    values = rng.integers(0, 1000, (60, 3))
    term, column = np.indices(values.shape).reshape(2, -1)
    got = graph.totals(term, column, values.ravel(), 3)
    assert (got == [values[q].sum(axis=0) for q in queries]).all()
    assert len(graph.left) + len(graph.operands) < sum(map(len, queries))


# ---------------------------------------------------------------- repeated lines


def brute_lines(texts):
    key = lambda line: lower(line.strip(" \t\n\v\f\r"))
    holders = {}
    for i, t in enumerate(texts):
        for k in {key(line) for line in (t or "").split("\n")}:
            holders.setdefault(k, []).append(i)
    out = {}
    for i, t in enumerate(texts):
        lines = (t or "").split("\n")
        kept = [line for line in lines if len(key(line)) < 10 or holders[key(line)][0] == i]
        out[i] = ("\n".join(kept), len(lines), len(lines) - len(kept))
    return out


@pytest.mark.parametrize("shard_lines", [repeated_lines.SHARD_LINES, 5])
def test_repeated_lines_match_brute_force(spark, monkeypatch, shard_lines):
    monkeypatch.setattr(repeated_lines, "SHARD_LINES", shard_lines)
    shared = [text(s, 4) for s in range(30)]
    texts = [*ODD, "\n", "short", "short\nshort", "ééééééééé\nÉÉÉÉÉÉÉÉÉÉ", "ééééééééé\nÉÉÉÉÉÉÉÉÉÉ\n\n"]
    texts += ["\n".join([shared[i % 30], f"  {shared[i % 7].upper()}\t", text(900 + i, 5), shared[0], shared[0]]) for i in range(60)]
    texts.append("\n".join([*shared, *(text(s, 9) for s in range(3000))]))
    got = repeated_lines.drop_repeated_lines(docs(spark, texts))
    assert {r.doc_id: tuple(r)[1:] for r in got.collect()} == brute_lines(texts)
    assert repeated_lines.drop_repeated_lines(empty(docs(spark, texts))).isEmpty()


def test_lines_of_rows_without_an_id(spark):
    line = "a line that many rows hold"
    rows = [(None, line), (None, f"{line}\nown words of this row"), (4, line), (4, line), (5, line)]
    got = repeated_lines.drop_repeated_lines(spark.createDataFrame(rows, "doc_id int, text string")).collect()
    assert sorted((r.doc_id or 0, r.text) for r in got) == [(0, ""), (0, "own words of this row"), (4, line), (4, line), (5, "")]


@pytest.mark.parametrize("n", [0, 1, 63, 5000])
def test_perfect_hash_numbers_keys_without_gaps(n):
    rng = np.random.default_rng(n)
    high, low = rng.integers(0, 50, n).astype(np.uint64), np.arange(n, dtype=np.uint64)
    numbering = PerfectHash(high, low)
    assert sorted(numbering.numbers(high, low)) == list(range(n))
    others = numbering.numbers(high + np.uint64(99), low)
    assert ((others >= -1) & (others < max(n, 1))).all()


# ---------------------------------------------------------------- tokenizer alignment


@pytest.fixture(scope="module")
def token_paths():
    folder = os.environ["TOKENIZER_DIR"]
    return f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model"


def brute_alignment(texts, byte_file, piece_file):
    first = Tokenizer.from_file(byte_file)
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=piece_file)
    spelled = alignment.ByteTokens(open(byte_file, encoding="utf-8").read())
    rows, links = [], []
    for t in texts:
        a = first.encode(f" {t}", add_special_tokens=False).ids if t else []
        b = second.encode(t) if t else []
        bytes_a = [spelled.data[spelled.offsets[i] : spelled.offsets[i + 1]].tobytes() for i in a]
        pieces = [second.id_to_piece(i) for i in b]
        bytes_b = [bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(b, pieces)]
        if b"".join(bytes_a) != f" {t}".encode() or b"".join(bytes_b) != f" {t}".encode():
            rows.append((0, 0, 0, 0, ""))
            links.append(Counter())
            continue
        ends_a, ends_b = np.cumsum([len(x) for x in bytes_a]).tolist(), np.cumsum([len(x) for x in bytes_b]).tolist()
        groups, own, before = [], Counter(), 0
        for cut in sorted({*ends_a} & {*ends_b}):
            in_a = [i for i, e in enumerate(ends_a) if before < e <= cut]
            in_b = [j for j, e in enumerate(ends_b) if before < e <= cut]
            groups.append(",".join(str(a[i]) for i in in_a) + "|" + ",".join(str(b[j]) for j in in_b))
            own.update(
                (a[i], b[j]) for i in in_a for j in in_b if ends_a[i] - len(bytes_a[i]) < ends_b[j] and ends_b[j] - len(bytes_b[j]) < ends_a[i]
            )
            before = cut
        rows.append((len(a), len(b), len(groups), own.total(), hashlib.sha256(";".join(groups).encode()).hexdigest()))
        links.append(own)
    held = Counter(pair for own in links for pair in own)
    top = Counter()
    for (a, _), n in held.items():
        top[a] = max(top[a], n)
    return [
        (*row, sum(n for pair, n in own.items() if held[pair] == top[pair[0]]), sum(n * held[pair] for pair, n in own.items())) for row, own in zip(rows, links)
    ]


@pytest.mark.parametrize("block", [alignment.BLOCK_PAIRS, 50])
def test_alignment_matches_brute_force(spark, monkeypatch, token_paths, block):
    monkeypatch.setattr(alignment, "BLOCK_PAIRS", block)
    odd = ["<|endoftext|> <s> x", "  two  spaces ", " \n ", "▁ marks", "ﬁ ½ 　x", "\U0001f600 家庭 12345", "a\0b", "é" * 200]
    texts = [*ODD, *odd, *(text(s, 30 + s) for s in range(20)), text(3, 300), text(3, 300)]
    got = {r.doc_id: tuple(r)[1:] for r in alignment.align_tokenizers(docs(spark, texts), *token_paths).collect()}
    assert [got[i] for i in range(len(texts))] == brute_alignment(texts, *token_paths)
    assert alignment.align_tokenizers(empty(docs(spark, texts)), *token_paths).isEmpty()


def test_long_texts_align_like_their_parts(token_paths):
    tokenizers = alignment.ByteTokens(open(token_paths[0], encoding="utf-8").read()), alignment.PieceTokens(open(token_paths[1], "rb").read())
    part = text(5, 5000)
    short, long_ = alignment.align_texts(pa.array([part, " ".join([part] * 20)]), *tokenizers).to_pylist()
    assert [long_[c] for c in ("n_a", "n_b", "n_groups", "n_links")] == [20 * short[c] for c in ("n_a", "n_b", "n_groups", "n_links")]
    blank = alignment.align_texts(pa.array([" " * 200_000 + "x"]), *tokenizers).to_pylist()[0]
    assert blank["n_a"] > 0 and blank["n_groups"] > 0


# ---------------------------------------------------------------- grammar


@pytest.mark.parametrize("ids", [[], [5], [5, 5], [5] * 1001, [1, 2] * 60, [1, 1, 2] * 99, list(np.random.default_rng(0).integers(0, 3, 20_000))])
def test_grammar_round_trip(ids):
    g = grammar.compress(np.array(ids, np.uint16), 10)
    assert g.expand(g.seq).tolist() == g.all_ids().tolist() == ids
    if len(ids) > 100:
        assert len(g.seq) < len(ids) / 3
        pairs = Counter(zip(g.seq.tolist(), g.seq.tolist()[1:]))
        assert all(n < grammar.LEAST_COUNT for (a, b), n in pairs.items() if a != b)

"""Each operator against a brute-force version, a round trip or held-out accuracy, on small made-up rows.

Every table holds odd rows: nulls, empty and blank texts, repeated rows, and an extra column
whose name an operator uses itself.
"""

from __future__ import annotations

import gzip
import hashlib
import itertools
import os
import random
import re
import zipfile
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starfold.llm import decontaminate, quality, sharding, simhash, surrogates, token_files, toxicity, url_rules, web_archive, word_bpe
from starfold.session import new_work_dir

WORDS = [a + b for a in ("ka", "lo", "mi", "ser", "tun", "vo", "pri", "dal") for b in ("ra", "ten", "lu", "sig", "mo", "ne", "kor", "fa")]
ODD = [None, "", " \n\t ", "one", "one", "ÀB  ç d", "x" * 5000, "#### | ***"]


def text(seed: int, n: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def docs(spark, texts, first=0):
    rows = [(first + i, t, "junk", i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, fingerprint string, id int").repartition(3)


def empty(df):
    return df.where("false")


# ---------------------------------------------------------------- near duplicates


def brute_fingerprint(value):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m.group().lower(), value or ""))
    runs = [words[i : i + 3] for i in range(len(words) - 2)] if len(words) >= 3 else [words] if words else []
    hashes = [xxhash.xxh64_intdigest(" ".join(r).encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_groups(prints):
    group = list(range(len(prints)))
    for i, j in itertools.combinations(range(len(prints)), 2):
        if (prints[i] ^ prints[j]).bit_count() <= 2:
            a, b = group[i], group[j]
            group = [min(a, b) if g in (a, b) else g for g in group]
    return group


def test_near_duplicate_groups_match_brute_force(spark):
    base = text(1, 400)
    near = [" ".join([w if k != i else "zzz" for k, w in enumerate(base.split(" "))]) for i in range(0, 400, 10)]
    texts = ODD + [base, base.upper(), base, *near, *(text(s, 40) for s in range(20))]
    got = {r.doc_id: r for r in simhash.near_duplicate_groups(docs(spark, texts)).collect()}
    prints = [brute_fingerprint(t) for t in texts]
    assert [got[i].fingerprint for i in range(len(texts))] == [f"{p:016x}" for p in prints]
    assert [got[i].component_id for i in range(len(texts))] == brute_groups(prints)
    assert simhash.near_duplicate_groups(empty(docs(spark, texts))).isEmpty()
    kept = simhash.keep_one_per_group(docs(spark, texts).union(docs(spark, texts[:9])))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(brute_groups(prints)))


@pytest.mark.parametrize("shared, max_bits", [(32, 2), (25, 3), (0, 2)])
def test_tree_finds_all_close_pairs(shared, max_bits):
    rng = np.random.default_rng(shared)
    seeds = rng.integers(0, 2**63, 5, dtype=np.uint64)
    flips = np.uint64(1) << rng.integers(0, 64, (300, 3)).astype(np.uint64)
    codes = np.unique(rng.choice(seeds, 300) ^ flips[:, 0] ^ flips[:, 1] ^ flips[:, 2])
    codes = codes[np.argsort(simhash.gray_rank(codes))]
    got = {(int(a), int(b)) for x, y in simhash.close_pairs(codes, shared, max_bits) for a, b in zip(x, y)}
    want = {
        (i, j)
        for i, j in itertools.combinations(range(len(codes)), 2)
        if (int(codes[i]) ^ int(codes[j])).bit_count() <= max_bits and int(codes[i]) >> (64 - shared) == int(codes[j]) >> (64 - shared)
    }
    assert got == want and want


# ---------------------------------------------------------------- quality


def test_rule_statistics_match_brute_force():
    texts = [*ODD, "a b c d e a b c d e", "x\n x\nx\n\nx", "a a a a a a a", text(3, 300) + "\n" + text(3, 300)]
    got = quality.rule_statistics(pa.array(texts))
    for i, t in enumerate(t or "" for t in texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", t)
        windows = Counter(tuple(words[k : k + 5]) for k in range(len(words) - 4))
        repeated = {j for k in range(len(words) - 4) if windows[tuple(words[k : k + 5])] > 1 for j in range(k, k + 5)}
        lines = [line for line in t.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", t)), len(lines) - len(set(lines)), len(repeated))
        assert tuple(int(got[c][i]) for c in quality.COUNTS) == want


def test_forest_separates_junk_from_good_documents(spark):
    good = [text(s, 80 + s) for s in range(300)]
    junk = [" ".join(f"{w}$$$ |" for w in text(s, 60).split()) for s in range(60)]
    table = docs(spark, [*good, *junk, *ODD])
    labels = spark.createDataFrame([(i, int(i < 300)) for i in range(0, 360, 2)] + [(1, None)], "doc_id long, quality int")
    kept = {r.doc_id: r.kept for r in quality.judge_quality(table, labels).collect()}
    held_out = range(1, 360, 2)
    assert sum(kept[i] == (i < 300) for i in held_out) >= 0.98 * len(held_out)
    assert not any(kept[i] for i in range(360, 368))
    assert quality.keep_good(table, labels).columns == table.columns
    assert quality.judge_quality(table, empty(labels)).where("kept").count() == 360
    assert quality.judge_quality(empty(table), labels).isEmpty()


# ---------------------------------------------------------------- missing and repeated ids


def test_every_row_is_judged_by_its_own_text(spark):
    good, item = [text(s, 80) for s in range(6)], text(50, 30)
    rows = [(None, good[0]), (None, good[1]), (7, good[2]), (7, good[3]), (8, good[4]), (None, good[4]), (9, good[5]), (9, good[5])]
    bad = [(None, "too short"), (7, "too short"), (None, None)]
    spoilt = [(None, f"{text(60, 40)} {item}"), (7, f"{text(61, 40)} {item}")]
    table = lambda rows: spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    found = lambda df: sorted(map(tuple, df.collect()), key=str)
    labels = spark.createDataFrame([], "doc_id long, quality int")
    benchmark = spark.createDataFrame([(0, item)], "item_id int, text string")
    assert found(quality.keep_good(table(rows + bad), labels)) == sorted(rows, key=str)
    assert found(simhash.keep_one_per_group(table(rows))) == sorted([*rows[:5], rows[6]], key=str)
    assert found(decontaminate.drop_leaks(table(rows + spoilt), benchmark)) == sorted(rows, key=str)


# ---------------------------------------------------------------- shards


def test_shards_are_stable_weighted_and_numbered_without_gaps(spark, monkeypatch):
    monkeypatch.setattr(sharding, "ROWS_PER_BLOCK", 500)
    table = docs(spark, [*ODD, *(str(i) for i in range(4000))])
    rows = sharding.assign_shards(table.union(table.limit(5)), [1, 1, 2]).toPandas()
    assert all(sorted(g.slot) == list(range(len(g))) for _, g in rows.groupby("shard"))
    assert ((rows.shard == rows.grown_shard) | (rows.grown_shard == 3)).all()
    assert abs((rows.shard == 2).mean() - 0.5) < 0.04
    null = rows[rows.doc_id == 0].iloc[0]
    assert (null["size"], null.text_crc32) == (1, 0)
    assert sharding.assign_shards(empty(table), [1, 1]).isEmpty()


# ---------------------------------------------------------------- decontamination


def test_leaks_match_brute_force(spark):
    items = [text(900 + i, n) for i, n in enumerate((3, 12, 30, 30, 55))] + [None, " "]
    edited = items[4].split()
    edited[2] = "changed"
    texts = [*ODD, text(1, 50) + " " + items[1].upper() + ", " + text(2, 50), "A. " + items[2].replace(" ", ",\n"), " ".join(edited), " ".join(items[3].split()[:15]), text(5, 300), items[0]]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id int, text string")
    got = {(r.doc_id, r.item_id): round(r.similarity, 6) for r in decontaminate.find_leaks(docs(spark, texts), benchmark).collect()}
    want = {}
    plain = lambda t: re.findall(r"[^\W_]+", (t or "").lower())
    runs = lambda w: Counter(tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))) if w else Counter()
    for (d, t), (i, item) in itertools.product(enumerate(texts), enumerate(items)):
        words, own = plain(t), plain(item)
        for s in range(max(1, len(words) - len(own) + 1)) if own else ():
            a, b = runs(words[s : s + len(own)]), runs(own)
            alike = sum((a & b).values()) / max(1, sum((a | b).values()))
            if alike >= 0.8:
                want[d, i] = max(want.get((d, i), 0), round(alike, 6))
    assert got == want and len(want) >= 4
    assert decontaminate.find_leaks(docs(spark, texts), empty(benchmark)).isEmpty()
    clean = decontaminate.drop_leaks(docs(spark, texts), benchmark)
    assert {r.doc_id for r in clean.collect()} == set(range(len(texts))) - {d for d, _ in want}


def test_typographic_marks_separate_words(spark):
    item = "it's a \"plain\" passage - with 12 marks... and one more word, isn't it? " + text(7, 12)
    copy = item.replace("'", "\u2019").replace(' "', " \u201c").replace('"', "\u201d").replace(" - ", "\u2014").replace("...", "\u2026").replace("12 ", "12\u00a0")
    benchmark = spark.createDataFrame([(0, item), (1, copy)], "item_id int, text string")
    found = decontaminate.find_leaks(docs(spark, [copy, item]), benchmark).collect()
    assert sorted((r.doc_id, r.item_id, r.similarity) for r in found) == [(0, 0, 1.0), (0, 1, 1.0), (1, 0, 1.0), (1, 1, 1.0)]


# ---------------------------------------------------------------- surrogates


def test_surrogates_keep_type_identity_and_the_rest_of_the_text(spark):
    # Made-up personal data.
    texts = [
        *ODD,
        "Mail ann.lee@example.com or ANN.LEE@EXAMPLE.COM; not bob@example.com.",
        "Call +1 (017) 555-0100, +1 017-555-0100 or +1 (017) 555-0101!",
        "From 10.20.30.40 and 10.20.30.41, card 4000123412341234 or 4000-1234-1234-1234; version 3.0, 12 345.",
        "Mrs Maria Lopez met Mr. Lopez; Господин Иванов.",
    ]
    out = {r.doc_id: r for r in surrogates.replace_entities(docs(spark, texts), "k", count_col="n").collect()}
    assert [out[i].text for i in range(len(ODD))] == ODD
    mails = re.findall(r"\S+@[\w.]+\w", out[8].text)
    assert mails[0].upper() == mails[1] != mails[2].upper() and "lee" not in out[8].text.lower()
    digits = [re.sub(r"\D", "", p) for p in re.findall(r"\+1[ ()\d-]+\d", out[9].text)]
    assert digits[0] == digits[1] != digits[2] and re.fullmatch(r"Call \+1 \(\d{3}\) \d{3}-\d{4}, \+1 .*!", out[9].text)
    assert re.search(r"version 3\.0, 12 345\.$", out[10].text) and "10.20.30.4" not in out[10].text
    cards = re.findall(r"\d{16}|\d{4}-\d{4}-\d{4}-\d{4}", out[10].text)
    assert cards[0] == cards[1].replace("-", "") != "4000123412341234"
    assert re.match(r"Mrs \w+a (\w+z) met Mr\. \1; Господин [А-Яа-я]+в\.$", out[11].text) and "Lopez" not in out[11].text
    assert surrogates.replace_entities(empty(docs(spark, texts)), "k").isEmpty()


# Made-up personal data: spellings of one number, address or account each.
SPELLINGS = [
    ["555-123-4567", "555.123.4567", "(555) 123-4567", "1-555-123-4567", "+1 555 123 4567", "+15551234567"],
    ["020 7946 0958", "02079460958", "+44 20 7946 0958", "+442079460958", "+44 (0)20 7946 0958", "+44-20-7946-0958"],
    ["06 12 34 56 78", "+33 6 12 34 56 78", "+33612345678"],
    ["+353 20 912 3456", "+353209123456"],
    ["3782 822463 10005", "3782-822463-10005", "378282246310005"],
    ["2001:db8:0:0:0:0:0:1f", "2001:db8::1f", "2001:0DB8::001F"],
    ["GB82 WEST 1234 5698 7654 32", "GB82WEST12345698765432"],
    ["DE89 3704 0044 0532 0130 00", "DE89370400440532013000"],
]


def test_all_spellings_are_found_and_get_one_surrogate(spark):
    texts = [f"a {s}, b" for own in SPELLINGS for s in own]
    out = {r.doc_id: r for r in surrogates.replace_entities(docs(spark, texts), "k", count_col="n").collect()}
    new = iter(out[i] for i in range(len(texts)))
    for own in SPELLINGS:
        rows = [next(new) for _ in own]
        plain = [re.sub(r"\(0\)|[^0-9A-Z]", "", r.text[2:-3].upper()) for r in rows]
        size = 9 if own[0].startswith("0") else 10
        assert [r.n for r in rows] == [1] * len(own), own
        assert len({p[-size:] for p in plain}) == 1, (own, plain)
        for old, r in zip(own, rows):
            assert r.text != f"a {old}, b" and r.text[:2] + r.text[-3:] == "a , b"
            if ":" not in old:
                assert re.sub("[0-9]", "0", re.sub("[A-Z]", "A", r.text[2:-3].replace("(0)", ""))) == re.sub("[0-9]", "0", re.sub("[A-Z]", "A", old.replace("(0)", "")))


def test_titles_and_ordinary_numbers(spark):
    plain = ["on 01.02.2020 12:30:45", "12 345 678 and 0.123456789", "std::abc::def at 10:20", "DE12 only", "+10 000"]
    texts = ["Dr Lopez, Prof. Dr. Lopez and Prof Lopez", *plain]
    out = {r.doc_id: r.text for r in surrogates.replace_entities(docs(spark, texts), "k").collect()}
    assert re.fullmatch(r"Dr (\w+z), Prof\. Dr\. \1 and Prof \1", out[0]) and "Lopez" not in out[0]
    assert [out[i + 1] for i in range(len(plain))] == plain


def test_long_runs_of_every_pattern(spark):
    # Made-up personal data, repeated until any search that recurses would run out of stack.
    parts = ["a.", "x@a.", "a@b.co ", "Dr ", "Dr Ab ", "Ab-", "1:", "ab:", "1.", "10.0.0.1.", "+1 ", "12 ", "(0)", "0a", "GB82 WEST ", "555-", "é", "A", " "]
    texts = ["x@" + "a." * 30_000 + "com", *("x@" + p * 2000 + "com" for p in parts)]
    rows = docs(spark, texts).withColumnsRenamed({"id": "_entities"})
    out = surrogates.replace_entities(rows, "k")
    assert out.columns == rows.columns
    assert out.where("text is not null").count() == len(texts)


def test_name_surrogates_are_one_to_one_and_unrelated(spark):
    names = sorted({a + b + c for a in ("Ma", "Lo", "Be", "Ти", "Mc") for b in ("r", "l", "nn", "Do", "б") for c in ("ia", "o", "ez", "а", "e")})
    rows = spark.createDataFrame([(f"Mrs {n}",) for n in names], "text string").withColumn("new", surrogates.surrogate(F.col("text"), "k"))
    new = {r.text[4:]: r.new[4:] for r in rows.collect()}
    assert len(set(new.values())) == len(names)
    for old, name in new.items():
        assert name != old and len(name) == len(old) and name[-1] == old[-1] and [c.isupper() for c in name] == [c.isupper() for c in old]
    # A letter has no fixed replacement.
    assert len({name[0] for old, name in new.items() if old[0] == "M"}) > 5


def test_number_surrogates_are_one_to_one(spark):
    phones = spark.range(20000).select(F.format_string("+1 555-%05d", "id").alias("text"))
    new = phones.select("text", surrogates.surrogate(F.col("text"), "k").alias("new"))
    assert new.select("new").distinct().count() == 20000 and new.where("new = text").isEmpty()


# ---------------------------------------------------------------- URL rules


def test_indexed_rules_match_trying_every_rule(spark):
    rules = [url_rules.site_rule(*r) for r in (("allow", "org", "/"), ("block", "a.org", "/en/1"), ("allow", "net", "/x y/"))] + url_rules.UNWANTED
    urls = [None, "", "no scheme", "http://B.A.ORG/en/12?q", "https://ba.org/en/12", "http://a.org", "http://a.org?x/", "ftp://spam-farm.example.com/", "http://x.com/casinos", "http://x.com/the_casino#a", "http://a.org/EN/1"] * 2
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").withColumn("host", F.lit("clash"))
    for r in url_rules.judge_urls(pages, rules).collect():
        host, path = url_rules.split_url(urls[r.page_id])
        fits = [x for x in rules if host and re.search(x.pattern, host + path)]
        best = max(fits, key=lambda x: (x.rank, x.name), default=None)
        assert (r.host, r.path, r.rule or r.pattern, r.verdict) == (host, path, best and best.name, best.verdict if best else "allow")
    assert url_rules.judge_urls(empty(pages), rules).isEmpty()


@pytest.mark.parametrize(
    "url, blocked",
    [
        ("free-bets.example.com/1", True),
        ("m.ads-track.example.com/", True),
        ("adult-x.example.net", True),
        ("casino777.example.com", True),
        ("x.example.com/canadian-pharmacies/canadianpharmacy", True),
        ("x.example.com/get/Keygens", True),
        ("spam-farm.example.com", True),
        ("school.example.com/adult-education", False),
        ("essex.example.com/alphabet/soundtrack", False),
        ("news.example.com/better-roads", False),
    ],
)
def test_unwanted_hosts_and_paths(url, blocked):
    index = url_rules.RuleIndex(url_rules.UNWANTED, {})
    assert (index.match(*url_rules.split_url(f"http://{url}")) is not None) == blocked


# ---------------------------------------------------------------- web archives


def test_archive_round_trip(spark):
    html = [None, "", "<p>é</p>", "<p>é</p>", text(1, 900), "a\r\n\r\nb", text(1, 900), "last"]
    pages = spark.createDataFrame([(i, None if i == 2 else f"http://x/{i} \n", h) for i, h in enumerate(html)], "page_id long, url string, html string")
    folder = new_work_dir(spark, "t-archive")
    packages = web_archive.write_archive(pages, folder, package_bytes=500)
    rows = {r.id: r for r in web_archive.read_archive(packages, folder).collect()}
    first = {}
    for i, h in enumerate(h or "" for h in html):
        first.setdefault(h, i)
        r, response = rows[i], first[h] == i
        assert (r.record_type, r.refers_to, r.payload) == (("response", None, h) if response else ("revisit", first[h], ""))
        assert (r.payload_bytes, r.payload_digest) == (len(h.encode()), web_archive.payload_digest(h.encode()))
    assert len(rows) == len(html)
    name = packages.first().package
    with zipfile.ZipFile(f"{folder.removeprefix('file:')}/{name}") as z:
        assert z.testzip() is None and gzip.decompress(z.read(web_archive.ARCHIVE)).startswith(b"WARC/1.1")
    assert web_archive.read_archive(web_archive.write_archive(empty(pages), folder), folder).isEmpty()


# ---------------------------------------------------------------- tokens

TOKEN_TEXTS = [*ODD, "It's <|endoftext|>x<|startoftext|> 'S we'll", "ab" * 700 + " İΣΑΣ 日本語 1２3 \x1c\x85", "a  b   c \n \n d\t e ", "ŉ e̸ ﬁ ẞ", text(4, 200)]


def tokenizer(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    return path, Tokenizer.from_file(path)


def test_word_bpe_equals_the_library(spark):
    path, library = tokenizer("word_bpe_49k.json")
    table = docs(spark, TOKEN_TEXTS)
    digests = {r.doc_id: r for r in word_bpe.digest_texts(table, path).collect()}
    for r in word_bpe.encode_texts(table, path).collect():
        ids = library.encode(TOKEN_TEXTS[r.doc_id] or "", add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        assert (r.ids, r.decoded) == (ids, decoded)
        sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
        assert tuple(digests[r.doc_id])[1:] == (len(ids), sha(" ".join(map(str, ids))), sha(decoded))
    assert word_bpe.encode_texts(empty(table), path).isEmpty()


@pytest.fixture
def many_partitions(spark):
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "false")
    yield
    spark.conf.set(name, before)


def test_token_files_round_trip(spark, many_partitions):
    path, library = tokenizer("byte_bpe_50k.json")
    folder = new_work_dir(spark, "t-tokens")
    files = token_files.write_token_files(docs(spark, TOKEN_TEXTS), folder, path, 2)
    rows = token_files.digest_token_files(files, folder).orderBy("id").collect()
    start = 0
    for r, t in zip(rows, TOKEN_TEXTS, strict=True):
        ids = library.encode(t or "", add_special_tokens=False).ids + [2]
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert files.count() > 1
    assert token_files.digest_token_files(token_files.write_token_files(empty(docs(spark, ["a"])), folder, path, 2), folder).isEmpty()


def test_id_encoder_equals_the_library():
    path, library = tokenizer("byte_bpe_50k.json")
    with open(path, encoding="utf-8") as f:
        encoder = token_files.IdEncoder(f.read())
    parts = [" ", "  ", "\n", "\t", "\x85", "\x1c", "\xa0", "\u3000", "'s", "'", "a", "the", "\u00e9", "\u00d7", "\u024f", "\u6f22", "\u0301", "12", "\u00bd", ".", "_", "\0", "<|endoftext|>", " x"]
    rng = np.random.default_rng(3)
    for low_only in (True, False):
        usable = [p for p in parts if not low_only or max(p) < "\u0250"]
        texts = ["".join(rng.choice(usable, rng.integers(0, 14))) for _ in range(5000)]
        ids, counts = encoder.encode(texts)
        expected = [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]
        assert counts.tolist() == list(map(len, expected))
        assert ids.tolist() == [i for row in expected for i in row]


def test_id_encoder_looks_up_a_repeated_word_once():
    with open(tokenizer("byte_bpe_50k.json")[0], encoding="utf-8") as f:
        encoder = token_files.IdEncoder(f.read())
    words, places, counts = encoder._split(["the cat, the dog", "", "it's  the\xa0 \u00e9t\u00e9 the"])
    assert [words[i] for i in places] == ["the", " cat", ",", " the", " dog", "it", "'s", "  the\xa0 \u00e9t\u00e9", " the"]
    assert len(words) == len(set(words)) and counts.tolist() == [5, 0, 4]


def test_any_document_is_read_alone():
    ids = np.random.default_rng(1).choice([5, 6, 7, 8, 9000], 5000, p=[0.4, 0.3, 0.2, 0.05, 0.05]).astype(np.uint16)
    names = ["", None, "two\nlines"]
    shard = token_files.Shard(token_files.shard_bytes(names, np.array([1, 2999, 2000]), ids, 9001))
    assert shard.doc_ids == names
    assert len(shard.grammar.seq) < 0.4 * len(ids)
    assert np.array_equal(shard.ids(), ids)
    for i, (a, b) in enumerate(((0, 1), (1, 3000), (3000, 5000))):
        assert np.array_equal(shard.document(i), ids[a:b])


# ---------------------------------------------------------------- toxicity


def test_toxicity_on_held_out_documents(spark):
    def make(i):
        words = text(i, 60).split()
        if i % 4 == 0:
            for k in range(3):
                words.insert(7 * k + i % 5, random.Random(i + k).choice(["grobel", "Snarfing!", "snarfed", "blechtor."]))
        return " ".join(words)

    texts = [make(i) for i in range(600)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(600) if i % 3] + [(1, None)], "doc_id long, toxic int")
    rows = {r.doc_id: r for r in toxicity.score_toxicity(docs(spark, texts + ODD), labels).collect()}
    held_out = range(0, 600, 3)
    assert sum((rows[i].score >= 0.5) == (i % 4 == 0) for i in held_out) >= 0.98 * len(held_out)
    assert all(re.match("(?i)grobel|snarf|blech", texts[i][s.start : s.end]) for i in range(0, 600, 12) for s in rows[i].spans)
    assert all(rows[600 + i].score < 0.5 for i in range(len(ODD)))
    assert toxicity.score_toxicity(docs(spark, texts[:5]), empty(labels)).where("score >= 0.5").isEmpty()


def test_long_texts_do_not_end_the_sample(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "SAMPLE_BYTES", 20_000)
    monkeypatch.setattr(toxicity, "LONG_TEXT", 1_000)
    texts = [text(i, 20) for i in range(50)] + ["long " * 5_000, "half " * 2_500, None]
    known = docs(spark, texts).selectExpr("doc_id _id", "text _text")
    marks = spark.createDataFrame([(i, i % 2) for i in range(53)], "_id long, _toxic int")
    got = toxicity.labelled_sample(known.union(known), marks)
    assert sorted(zip(got[0].to_pylist(), got[1].tolist()), key=str) == sorted(((t, i % 2) for i, t in enumerate(texts) if i != 50), key=str)


def test_marginals_match_enumeration():
    rng = np.random.default_rng(2)
    score, links = rng.normal(size=6), rng.normal(size=(2, 2))
    weight = {s: np.exp(sum(score[i] * x for i, x in enumerate(s)) + sum(links[a, b] for a, b in zip(s, s[1:]))) for s in itertools.product((0, 1), repeat=6)}
    want = [sum(w for s, w in weight.items() if s[i]) / sum(weight.values()) for i in range(6)]
    got = toxicity.marginals(score, [np.array([i]) for i in range(6)], links)[0]
    assert np.allclose(got, want)

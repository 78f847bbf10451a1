"""Column rules against the plain-Python statement of the same rules, on thousands of random texts.

The texts are drawn from alphabets that hit the edges: signs, points,
exponents, padding, words, separators, month names in any case, impossible
days. Each batch of texts is checked in one Spark job.
"""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from starfold.functions import coerce_numeric, normalize_text, parse_grouped_number, parse_mixed_dates
from starfold.plans import retail
from tests import brute

N = 4000


def _column(spark, texts):
    return spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i long, v string")


def _number_texts(rng):
    pieces = ["", " ", "\t", "+", "-", "0", "7", "12", "3.5", ".", "e", "E", "e-", "1", "d", "NaN", "inf", ",", "abc", "00"]
    return [None] + ["".join(rng.choice(pieces) for _ in range(rng.randint(1, 5))) for _ in range(N)]


def _date_texts(rng):
    months = ["Jan", "feb", "MAR", "Sept", "August", "dec"]
    out = [None]
    for _ in range(N):
        d, m, y = rng.randint(0, 33), rng.randint(0, 13), rng.choice([20, 2020, 2024, 1999, 12345, 2026])
        sep = rng.choice(["/", "-", ".", " "])
        shape = rng.randint(0, 4)
        if shape == 0:
            t = f"{y}{sep}{m}{sep}{d}"
        elif shape == 1:
            t = f"{d:02d}{sep}{m:02d}{sep}{y}"
        elif shape == 2:
            t = f"{d}-{rng.choice(months)}-{y}"
        elif shape == 3:
            t = f"{y}-{m:02d}-{d:02d} 10:00:00"
        else:
            t = f"{d}/{m}/{y}"
        out.append(rng.choice(["", " ", "　"]) + t + rng.choice(["", " ", "\n"]))
    return out


def test_plain_numbers_match_the_rule(spark):
    texts = _number_texts(random.Random(7))
    got = {r.i: r.n for r in _column(spark, texts).select("i", coerce_numeric(F.col("v")).alias("n")).collect()}
    for i, t in enumerate(texts):
        assert got[i] == brute.num(t), t


def test_grouped_prices_match_the_rule(spark):
    texts = _number_texts(random.Random(11))
    got = {r.i: r.n for r in _column(spark, texts).select("i", parse_grouped_number(F.col("v")).alias("n")).collect()}
    for i, t in enumerate(texts):
        assert got[i] == (brute.num(t.replace(",", "")) if t is not None else None), t


def test_mixed_dates_match_the_rule(spark):
    texts = _date_texts(random.Random(3))
    parsed = parse_mixed_dates(F.col("v"), retail.ORDER_DATE_FORMATS)
    got = {r.i: r.d for r in _column(spark, texts).select("i", parsed.alias("d")).collect()}
    for i, t in enumerate(texts):
        assert got[i] == brute.date(t), t


def test_normalized_status_is_idempotent_and_matches_python(spark):
    rng = random.Random(5)
    pieces = ["Paid", "PAID", " ", "\t", " ", "　", "\n", "comp", "leted", "x y"]
    texts = [None] + ["".join(rng.choice(pieces) for _ in range(rng.randint(1, 4))) for _ in range(N)]
    df = _column(spark, texts).select("i", normalize_text(F.col("v")).alias("a"))
    rows = df.select("i", "a", normalize_text(F.col("a")).alias("b")).collect()
    for r in rows:
        t = texts[r.i]
        assert r.a == (t.strip().lower() if t is not None else None), repr(t)
        assert r.b == r.a

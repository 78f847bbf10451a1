"""Edge cases of the cleaning and routing rules, on small rows built here."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from starfold.functions import (
    canonicalize_values,
    coerce_numeric,
    control_total,
    default_blank,
    normalize_text,
    null_na_tokens,
    parse_grouped_number,
    parse_mixed_dates,
    replace_sentinels,
)
from starfold.operators.dedupe import keep_first, keep_latest
from starfold.plans import retail
from starfold.sources.tables import RAW_CUSTOMERS, RAW_ORDERS, RAW_PRODUCTS

T0 = datetime.datetime(2025, 1, 1, 0, 0, 0)


def one_col(spark, values, kind="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {kind}")


def test_na_tokens_become_null(spark):
    df = one_col(spark, ["NA", "null", "", "#N/A N/A", "ok", None, " NA"])
    got = [r[0] for r in df.select(null_na_tokens(F.col("v"))).collect()]
    assert got == [None, None, None, None, "ok", None, " NA"]


def test_unicode_edges_stripped_and_lowered(spark):
    df = one_col(spark, ["\tBKK ", "　Paid\n", "a b", None])
    got = [r[0] for r in df.select(normalize_text(F.col("v"))).collect()]
    assert got == ["bkk", "paid", "a b", None]


def test_province_lookup(spark):
    df = one_col(spark, ["\tBKK ", "Phuket", None, "", "  Rayong  ", "ชลบุรี", "Bangkok!"])
    got = [r[0] for r in df.select(canonicalize_values(F.col("v"), retail.PROVINCE_ALIASES, "Unknown")).collect()]
    assert got == ["Bangkok", "Unknown", "Unknown", "Unknown", "Rayong", "Chonburi", "Unknown"]


def test_email_and_category_defaults(spark):
    emails = one_col(spark, ["not-an-email", "  A@B.COM ", "  ", None])
    got = [r[0] for r in emails.select(default_blank(F.col("v"), "unknown@example.com")).collect()]
    assert got == ["not-an-email", "A@B.COM", "unknown@example.com", "unknown@example.com"]
    cats = one_col(spark, ["None", "none", "", " ", None, "Food"])
    got = [r[0] for r in cats.select(replace_sentinels(F.col("v"), ("", "None"), "Unknown")).collect()]
    assert got == ["Unknown", "none", "Unknown", " ", "Unknown", "Food"]


def test_plain_numbers_only(spark):
    df = one_col(spark, ["1e3", "1d", "NaN", "inf", "1,299.00", " 2 ", "-2", "0.5", ".5", "5.", "abc", "2 pcs", "+1E-1"])
    got = [r[0] for r in df.select(coerce_numeric(F.col("v"))).collect()]
    assert got == [1000.0, None, None, None, None, 2.0, -2.0, 0.5, 0.5, 5.0, None, None, 0.1]


def test_grouped_price(spark):
    df = one_col(spark, ["2,500.50", "1,299.00", "n/a", "", None, " 7 "])
    got = [r[0] for r in df.select(parse_grouped_number(F.col("v"))).collect()]
    assert got == [2500.5, 1299.0, None, None, None, 7.0]


def test_mixed_dates(spark):
    texts = ["4/3/2020", "2020/3/4", "4-MAR-2020", "2020-03-04", " 01/08/2026 ", "31/02/2020", "04/03/20",
             "2020-03-04 10:00:00", "3-March-2020", "not-a-date", None]
    df = one_col(spark, texts)
    got = [r[0] for r in df.select(parse_mixed_dates(F.col("v"), retail.ORDER_DATE_FORMATS)).collect()]
    d = datetime.date(2020, 3, 4)
    assert got == [d, d, d, d, datetime.date(2026, 8, 1), None, None, None, None, None, None]


def _orders(spark, rows):
    full = []
    for i, r in enumerate(rows):
        base = dict(order_id="O1", customer_id="C1", product_id="P1", order_date="2025-01-02", qty="2",
                    unit_price="50", discount_pct="10", status="paid", batch_id=1, src_seq=i,
                    ingested_at=T0 + datetime.timedelta(minutes=i))
        base.update(r)
        full.append(tuple(base[f.name] for f in RAW_ORDERS.fields))
    return spark.createDataFrame(full, RAW_ORDERS)


def _customers(spark, ids):
    return spark.createDataFrame(
        [(c, "n", "bkk", "e", 0, i, T0) for i, c in enumerate(ids)], RAW_CUSTOMERS
    )


def _products(spark, ids, price="70"):
    return spark.createDataFrame([(p, "n", ("Food",), (price,), 0, i, T0) for i, p in enumerate(ids)], RAW_PRODUCTS)


def _route(spark, orders, customers=("C1",), products=("P1",)):
    run = retail.transform(_orders(spark, orders), _customers(spark, list(customers)), _products(spark, list(products)))
    return {r.order_id: r.reject_reason for r in run.tagged.collect()}, run


def test_first_row_wins_even_when_invalid(spark):
    # The first delivery is invalid (qty 0); a later valid resend of the same id is dropped.
    reasons, run = _route(spark, [{"qty": "0"}, {"qty": "3"}])
    assert reasons == {"O1": "invalid_order_fields"}
    assert run.sales.count() == 0


def test_bounds(spark):
    cases = {
        "A": {"qty": "0"}, "B": {"qty": "0.5"}, "C": {"discount_pct": "0"}, "D": {"discount_pct": "100"},
        "E": {"discount_pct": "100.01"}, "F": {"discount_pct": None}, "G": {"unit_price": "1,299.00"},
    }
    reasons, _ = _route(spark, [dict(order_id=k, **v) for k, v in cases.items()])
    assert reasons == {"A": "invalid_order_fields", "B": None, "C": None, "D": None,
                       "E": "invalid_order_fields", "F": "invalid_order_fields", "G": "invalid_order_fields"}


def test_reason_precedence(spark):
    rows = [
        {"order_id": "S", "status": None},
        {"order_id": "B", "customer_id": "C9", "product_id": "P9"},
        {"order_id": "P", "product_id": "P9"},
        {"order_id": "X", "status": "cancelled", "discount_pct": "150"},
        {"order_id": "L", "customer_id": "c1"},
        {"order_id": "K", "status": "  COMPLETED\t"},
    ]
    reasons, _ = _route(spark, rows)
    assert reasons == {"S": "status_not_paid_or_completed", "B": "unknown_customer", "P": "unknown_product",
                       "X": "invalid_order_fields", "L": "unknown_customer", "K": None}


def test_null_ids_match_null_ids(spark):
    # An order with a missing customer id is known when the customer extract also has a missing id.
    reasons, _ = _route(spark, [{"customer_id": "NA"}], customers=("C1", None))
    assert reasons == {"O1": None}
    reasons, _ = _route(spark, [{"customer_id": None}], customers=("C1",))
    assert reasons == {"O1": "unknown_customer"}


def test_amounts_use_order_price(spark):
    _, run = _route(spark, [{}])
    row = run.sales.collect()[0]
    assert (row.gross_amount, row.discount_amount, row.sales_amount) == (100.0, 10.0, 90.0)


def test_unparsable_product_price_still_known(spark):
    reasons, run = _route(spark, [{}], products=("P1",))
    run2 = retail.transform(_orders(spark, [{}]), _customers(spark, ["C1"]), _products(spark, ["P1"], price="n/a"))
    assert {r.order_id: r.reject_reason for r in run2.tagged.collect()} == {"O1": None}
    assert run2.tagged.collect()[0].list_price is None


def test_keep_first_and_latest_ignore_partitioning(spark):
    rows = [("k", i, f"v{i}") for i in range(50)] + [(None, 3, "n3"), (None, 1, "n1")]
    df = spark.createDataFrame(rows, "k string, seq long, v string")
    for parts in (1, 7, 16):
        shuffled = df.repartition(parts)
        first = {r.k: r.v for r in keep_first(shuffled, "k", ["seq"]).collect()}
        last = {r.k: r.v for r in keep_latest(shuffled, "k", ["seq"]).collect()}
        assert first == {"k": "v0", None: "n1"}
        assert last == {"k": "v49", None: "n3"}


def test_totals_do_not_depend_on_partitions(spark):
    vals = [0.1 * i + 0.005 for i in range(1000)] + [None]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    t1 = df.coalesce(1).agg(control_total(F.col("x"))).first()[0]
    t16 = df.repartition(16).agg(control_total(F.col("x"))).first()[0]
    assert t1 == t16
    empty = spark.createDataFrame([], "x double").agg(control_total(F.col("x"))).first()[0]
    assert empty == 0.0


def test_keep_first_sorts_rows_once(spark):
    df = spark.createDataFrame([("a", 1, "x"), ("a", 2, "y")], "k string, seq int, v string")
    plan = keep_first(df, "k", ["seq"])._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Sort [") == 1

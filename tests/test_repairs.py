"""Customer history, retention, fact corrections and recycled rejects, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starfold.operators.changes import value_periods
from starfold.plans import queries as q
from starfold.plans import reports, retail, runs
from starfold.session import new_work_dir
from starfold.sources.tables import FACT_SALES, ORDER_REJECTS, RAW_CUSTOMERS, RAW_ORDERS, RAW_PRODUCTS
from starfold.warehouse import store
from starfold.warehouse.store import Warehouse, new_facts


def _frame(spark, schema, rows):
    """Rows given as dicts; columns not named are null."""
    return spark.createDataFrame([tuple(r.get(n) for n in schema.names) for r in rows], schema)


def _order(seq, order_id, **changes):
    row = dict(order_id=order_id, customer_id="C1", product_id="P1", order_date="2025-01-05", qty="2", unit_price="10",
               discount_pct="0", status="paid", batch_id=1, src_seq=seq, ingested_at=dt.datetime(2025, 1, 1 + seq))
    return row | changes


def _fact(order_id, qty=2.0, customer="C1", day=dt.date(2025, 1, 5), sales=20.0):
    return dict(order_id=order_id, customer_id=customer, product_id="P1", order_date=day, qty=qty, unit_price=10.0, discount_pct=0.0,
                status="paid", gross_amount=sales, discount_amount=0.0, sales_amount=sales)


def test_periods_join_equal_values_and_reopen_earlier_ones(spark):
    rows = [("a", "x", 1, 1), ("a", "x", 2, 2), ("a", None, 3, 3), ("a", None, 4, 4), ("a", "x", 5, 6), ("a", "y", 5, 5), (None, "n", 1, 7), (None, "n", 1, 7)]
    got = value_periods(spark.createDataFrame(rows, "k string, v string, t int, s int"), "k", ["v"], "t", "s").collect()
    assert {tuple(r) for r in got} == {("a", "x", 1, 3), ("a", None, 3, 5), ("a", "x", 5, None), (None, "n", 1, None)}
    assert len(got) == 4


@pytest.mark.parametrize("folder", ["sf_small", "sf_odd"])
def test_customer_periods_have_no_gaps(spark, request, folder):
    got = q.customer_history(spark, request.getfixturevalue(folder)).toPandas()
    assert not got.duplicated(["customer_id", "valid_from"]).any()
    for _, periods in got.sort_values("valid_from").groupby("customer_id", dropna=False):
        assert periods["valid_to"].iloc[:-1].tolist() == periods["valid_from"].iloc[1:].tolist()
        assert periods["valid_to"].isna().tolist()[-1]


def test_retention_counts_calendar_months(spark):
    facts = _frame(spark, FACT_SALES, [
        _fact("1", day=dt.date(2024, 12, 31), sales=1.5), _fact("2", day=dt.date(2025, 1, 1), sales=2.0), _fact("3", day=dt.date(2025, 1, 31), sales=3.0),
        _fact("4", customer="C2", day=dt.date(2024, 12, 1), sales=4.0), _fact("5", customer="c2", day=dt.date(2025, 1, 1), sales=5.0),
    ])
    got = {tuple(r) for r in reports.customer_retention(facts).collect()}
    assert got == {("2024-12", 0, 2, 2, 5.5), ("2024-12", 1, 1, 2, 5.0), ("2025-01", 0, 1, 1, 5.0)}


def _master(spark):
    customers = _frame(spark, RAW_CUSTOMERS, [dict(customer_id="C1", src_seq=1, batch_id=1, ingested_at=dt.datetime(2025, 1, 1))])
    products = _frame(spark, RAW_PRODUCTS, [dict(product_id="P1", src_seq=1, batch_id=1, ingested_at=dt.datetime(2025, 1, 1))])
    return customers, products


def test_corrections_replace_remove_or_keep(spark):
    customers, products = _master(spark)
    raw = _frame(spark, RAW_ORDERS, [
        _order(1, "changed"), _order(2, "changed", qty="3"), _order(3, "withdrawn", status="Cancelled "), _order(4, "no status", status=None),
        _order(5, "bad number", qty="x"), _order(6, "stranger", customer_id="C9"), _order(7, "not loaded"),
    ])
    loaded = ["changed", "withdrawn", "no status", "bad number", "stranger", "not delivered"]
    wh = Warehouse(spark, new_work_dir(spark, "corrections"))
    wh.insert_facts(_frame(spark, FACT_SALES, [_fact(o) for o in loaded]), "first")
    clean = retail.clean_customers(customers), retail.clean_products(products)
    for _ in range(2):
        wh.rewrite_facts(runs.corrected_facts(wh.read("fact_sales"), raw, *clean))
        got = {r["order_id"]: (r["qty"], r["sales_amount"]) for r in wh.read("fact_sales").collect()}
        assert got == {"changed": (3.0, 30.0)} | {o: (2.0, 20.0) for o in loaded if o not in ("changed", "withdrawn")}
    wh.insert_facts(_frame(spark, FACT_SALES, [_fact("later"), _fact("changed")]), "first")
    assert wh.read("fact_sales").count() == 6


def test_an_unfinished_rewrite_leaves_the_old_facts(spark):
    wh = Warehouse(spark, new_work_dir(spark, "unfinished"))
    wh.insert_facts(_frame(spark, FACT_SALES, [_fact("1")]), "first")
    failing = wh.read("fact_sales").withColumn("status", F.raise_error(F.lit("stopped on purpose")).cast("string"))
    with pytest.raises(Exception, match="stopped on purpose"):
        wh.rewrite_facts(failing)
    assert [r["order_id"] for r in wh.read("fact_sales").collect()] == ["1"]


def test_recycled_facts_are_compared_with_the_table_once(spark, monkeypatch):
    customers, products = _master(spark)
    schema = spark.createDataFrame([], ORDER_REJECTS).withColumn("batch_id", F.lit(0).cast("bigint")).schema
    reject = {k: v for k, v in _fact("late").items() if k in schema.names} | dict(reject_reason="unknown_customer", batch_id=1)
    wh = Warehouse(spark, new_work_dir(spark, "compared-once"))
    compared = []
    for module in (runs, store):
        monkeypatch.setattr(module, "new_facts", lambda *tables: compared.append(1) or new_facts(*tables))
    assert runs.recycle_rejects(_frame(spark, schema, [reject]), customers, products, wh, "again").count() == 1
    assert len(compared) == 1 and wh.read("fact_sales").count() == 1


def test_rejects_are_loaded_once_their_references_exist(spark):
    customers, products = _master(spark)
    schema = spark.createDataFrame([], ORDER_REJECTS).withColumn("batch_id", F.lit(0).cast("bigint")).schema
    base = {k: v for k, v in _fact("x").items() if k in schema.names}
    rejects = _frame(spark, schema, [
        base | dict(order_id=o, reject_reason=reason, batch_id=batch, customer_id=customer, qty=float(batch))
        for o, reason, batch, customer in [
            ("late", "unknown_customer", 3, "C1"), ("late", "unknown_product", 2, "C1"), ("late", "unknown_customer", 1, "C9"),
            ("loaded", "unknown_customer", 1, "C1"), ("unpaid", "status_not_paid_or_completed", 1, "C1"), ("nobody", "unknown_customer", 1, None),
        ]
    ])
    wh = Warehouse(spark, new_work_dir(spark, "recycling"))
    wh.insert_facts(_frame(spark, FACT_SALES, [_fact("loaded")]), "first")
    added = runs.recycle_rejects(rejects, customers, products, wh, "again")
    assert [(r["order_id"], r["batch_id"], r["reject_reason"], r["sales_amount"]) for r in added.collect()] == [("late", 2, "unknown_product", 20.0)]
    assert runs.recycle_rejects(rejects, customers, products, wh, "again").count() == 0
    assert wh.read("fact_sales").count() == 2

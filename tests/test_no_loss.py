"""Made-up rows for cases in which a load could lose or misplace data without an error."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starfold.functions import control_total
from starfold.functions.numbers import decimal_text
from starfold.plans import queries, runs
from starfold.session import new_work_dir
from starfold.sources.tables import FACT_SALES, RAW_CUSTOMERS, RAW_ORDERS, RAW_PRODUCTS
from starfold.warehouse.store import Warehouse

DAY = dt.datetime(2025, 1, 1)


def order(oid, batch=0, seq=0, customer="C1", status="paid"):
    return (oid, customer, "P1", "2025-01-05", "1", "10", "0", status, batch, seq, DAY + dt.timedelta(days=batch, seconds=seq))


def fact(oid, amount=10.0):
    return (oid, "C1", "P1", dt.date(2025, 1, 5), 1.0, amount, 0.0, "paid", amount, 0.0, amount)


def masters(spark):
    c = spark.createDataFrame([("C1", "Ann", "Rayong", "a@example.com", 0, 0, DAY)], RAW_CUSTOMERS)
    p = spark.createDataFrame([("P1", "Cup", ("Home",), ("5",), 0, 0, DAY)], RAW_PRODUCTS)
    return c, p


def test_a_reused_load_name_adds_the_new_order(spark):
    wh = Warehouse(spark, new_work_dir(spark, "t-reused"))
    wh.insert_facts(spark.createDataFrame([fact("O1")], FACT_SALES), "2025-w07")
    wh.insert_facts(spark.createDataFrame([fact("O1"), fact("O2")], FACT_SALES), "2025-w07")
    assert sorted(r.order_id for r in wh.read("fact_sales").collect()) == ["O1", "O2"]


def test_replay_takes_the_resend_of_a_sale_without_customer(spark):
    c, p = masters(spark)
    c = c.union(spark.createDataFrame([(None, "?", None, None, 0, 1, DAY)], RAW_CUSTOMERS))
    o = spark.createDataFrame([order("O1", 1, 1, customer=None), order("O1", 2, 2)], RAW_ORDERS)
    results = []
    for size in (None, 1):
        wh = Warehouse(spark, new_work_dir(spark, "t-null-id"))
        records = runs.run_batches(spark, runs.batch_inputs(o, c, p), wh, new_work_dir(spark, "t-null-id-out"), batches_per_span=size)
        results.append((sorted(map(tuple, wh.read("fact_sales").collect())), sorted(map(tuple, records.collect()))))
    assert results[0] == results[1]
    assert [f[:2] for f in results[0][0]] == [("O1", "C1")]


def test_an_amount_too_large_for_exact_sums_is_an_error(spark):
    df = spark.createDataFrame([(1e30,), (5.0,)], "x double")
    with pytest.raises(Exception, match="does not fit"):
        df.agg(control_total(F.col("x"))).collect()
    assert df.where("x < 10").agg(control_total(F.col("x"))).first()[0] == 5.0


@pytest.mark.parametrize("x", [2.5e7, 5.0e-4, 1.0, -1.234567891e10, 1e22, 123456789.125, 1e-10, None, -3.25e-5, 12345678.0])
def test_reject_numbers_are_plain_decimals(spark, x):
    text = spark.createDataFrame([(x,)], "x double").select(decimal_text(F.col("x"))).first()[0]
    assert text is None if x is None else ("E" not in text and float(text) == x)


def test_a_null_id_is_an_orphan(spark, tmp_path):
    c, p = masters(spark)
    c = c.union(spark.createDataFrame([("NA", "?", None, None, 0, 1, DAY)], RAW_CUSTOMERS))
    spark.createDataFrame([order("O1", customer=None), order("O2")], RAW_ORDERS).write.parquet(f"{tmp_path}/raw_orders.parquet")
    c.write.parquet(f"{tmp_path}/raw_customers.parquet")
    p.write.parquet(f"{tmp_path}/raw_products.parquet")
    assert [(r.order_id, r.missing) for r in queries.orphan_orders(spark, str(tmp_path)).collect()] == [("O1", "customer")]


def _stream(spark, rows, schema):
    path = new_work_dir(spark, "t-stream-input")
    spark.createDataFrame(rows, schema).write.parquet(path)
    return spark.readStream.schema(schema).parquet(path)

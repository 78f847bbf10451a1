"""Keyed writes, reconciliation, outputs and the whole-run jobs."""

from __future__ import annotations

import datetime
import os

import pytest
from pyspark.sql import functions as F

from starfold.operators.reconcile import reconcile
from starfold.plans import queries as q
from starfold.plans import retail
from starfold.session import new_work_dir
from starfold.sources.tables import DIM_CUSTOMER, FACT_SALES, read_table
from starfold.warehouse import outputs, store, versions
from starfold.warehouse.store import Warehouse, new_facts
from tests.conftest import rows_of

D = datetime.date(2025, 1, 2)


def fact(order_id, amount=90.0, customer="C1", product="P1", qty=2.0):
    return (order_id, customer, product, D, qty, 50.0, 10.0, "paid", 100.0, 10.0, amount)


def test_upsert_replaces_whole_rows_and_keeps_others(spark):
    wh = Warehouse(spark, new_work_dir(spark, "t-upsert"))
    wh.seed("dim_customer", spark.createDataFrame([("C1", "old", "Rayong", "a@x"), ("C2", "keep", "Bangkok", "b@x")], DIM_CUSTOMER))
    incoming = spark.createDataFrame([("C1", None, "Unknown", "unknown@example.com"), ("C3", "new", "Rayong", "c@x")], DIM_CUSTOMER)
    first = wh.upsert_dimension("dim_customer", incoming)
    wh.upsert_dimension("dim_customer", incoming)
    got = sorted(tuple(r) for r in wh.read("dim_customer").collect())
    assert got == [("C1", None, "Unknown", "unknown@example.com"), ("C2", "keep", "Bangkok", "b@x"), ("C3", "new", "Rayong", "c@x")]
    # the earlier snapshot is still there, untouched
    assert spark.read.parquet(first).count() == 3
    assert len(versions.committed_versions(spark, wh.table_dir("dim_customer"))) == 3


def test_failed_dimension_write_keeps_previous_snapshot(spark):
    wh = Warehouse(spark, new_work_dir(spark, "t-failed"))
    wh.seed("dim_customer", spark.createDataFrame([("C1", "a", "Rayong", "a@x")], DIM_CUSTOMER))
    bad = spark.createDataFrame([("C2", "x", "Rayong", "1")], DIM_CUSTOMER).withColumn(
        "email", F.when(F.lit(True), F.raise_error(F.lit("broken input"))).cast("string")
    )
    with pytest.raises(Exception):
        wh.upsert_dimension("dim_customer", bad)
    assert [tuple(r) for r in wh.read("dim_customer").collect()] == [("C1", "a", "Rayong", "a@x")]


def test_insert_if_absent(spark):
    wh = Warehouse(spark, new_work_dir(spark, "t-insert"))
    wh.seed("fact_sales", spark.createDataFrame([fact("O1", 90.0)], FACT_SALES))
    incoming = spark.createDataFrame(
        [fact("O1", 1.0, qty=9.0), fact("O2"), fact("O3", customer=None), fact("O4", product=None)], FACT_SALES
    )
    wh.insert_facts(incoming, "a")
    wh.insert_facts(incoming, "b")
    wh.insert_facts(incoming, "a")
    got = {r.order_id: r.sales_amount for r in wh.read("fact_sales").collect()}
    assert got == {"O1": 90.0, "O2": 90.0}


def test_insert_without_broadcast_gives_the_same_rows(spark):
    wh = Warehouse(spark, new_work_dir(spark, "t-insert-shuffle"))
    wh.seed("fact_sales", spark.createDataFrame([fact("O1")], FACT_SALES))
    wh.insert_facts(spark.createDataFrame([fact("O1", 5.0), fact("O2")], FACT_SALES), "a")
    assert sorted(r.order_id for r in wh.read("fact_sales").collect()) == ["O1", "O2"]


def test_a_series_is_not_compared_with_its_earlier_loads(spark, monkeypatch):
    compared = []

    def keep_keys(existing, incoming):
        compared.append({r.order_id for r in existing.collect()})
        return new_facts(existing, incoming)

    monkeypatch.setattr(store, "new_facts", keep_keys)
    wh = Warehouse(spark, new_work_dir(spark, "t-series"))
    wh.seed("fact_sales", spark.createDataFrame([fact("O1")], FACT_SALES))
    for name, order in (("s-1", "O2"), ("s-2", "O3"), ("s-2", "O3"), ("s-3", "O1")):
        wh.insert_facts(spark.createDataFrame([fact(order)], FACT_SALES), name, series="s-")
    assert compared == [{"O1"}, {"O1"}, {"O1", "O3"}, {"O1"}]
    assert sorted(r.order_id for r in wh.read("fact_sales").collect()) == ["O1", "O2", "O3"]


def test_ensure_tables_creates_missing_only(spark):
    wh = Warehouse(spark, new_work_dir(spark, "t-ensure"))
    wh.seed("fact_sales", spark.createDataFrame([fact("O1")], FACT_SALES))
    counts = {r.table_name: r.rows for r in wh.ensure_tables().collect()}
    assert counts == {"dim_customer": 0, "dim_product": 0, "fact_sales": 1}
    assert {r.table_name: r.rows for r in wh.ensure_tables().collect()} == counts


@pytest.mark.parametrize(
    "target, status",
    [
        ([fact("O1"), fact("O2")], "PASS"),
        ([fact("O1"), fact("O2"), fact("O3")], "FAIL"),
        ([fact("O1"), fact("O2", 91.0)], "FAIL"),
        ([fact("O1"), fact("O1")], "FAIL"),
        ([], "FAIL"),
    ],
)
def test_reconcile(spark, target, status):
    source = spark.createDataFrame([fact("O1"), fact("O2")], FACT_SALES)
    row = reconcile(source, spark.createDataFrame(target, FACT_SALES)).first()
    assert row.status == status
    assert row.source_valid_rows == 2 and row.warehouse_rows == len(target)


def test_reconcile_empty_against_empty_passes(spark):
    empty = spark.createDataFrame([], FACT_SALES)
    assert tuple(reconcile(empty, empty).first()) == (0, 0, 0, 0.0, 0.0, "PASS")


def test_reject_file_round_trip(spark):
    # made-up rejects with awkward text: quotes, padding, tabs, a newline, Thai script, nulls
    rows = [("O1", ' C "1" ', "P1", None, 2.0, 1e7, None, "paid\tx", "invalid_order_fields"),
            ("O2", "ลูกค้า", None, D, None, 0.1, 100.0, "line\nbreak", "unknown_customer"),
            ("O3", "", "P3", D, 1.5, 2.0, 0.0, "  ", "unknown_product")]
    df = spark.createDataFrame(rows, "order_id string, customer_id string, product_id string, order_date date, "
                                      "qty double, unit_price double, discount_pct double, status string, reject_reason string")
    path = new_work_dir(spark, "t-rejects")
    outputs.write_rejects_csv(df.limit(1), path)
    outputs.write_rejects_csv(df, path)
    back = outputs.read_rejects_csv(spark, path)
    assert rows_of(back) == rows_of(df)


def test_whole_run_is_idempotent_and_reconciles(spark, sf_small):
    result = q.idempotency_check(spark, sf_small).collect()
    assert [r.load_no for r in result] == [1, 2]
    assert result[0].fact_rows == result[1].fact_rows and result[0].fact_total == result[1].fact_total
    assert all(r.dims_equal for r in result)
    record = q.etl_run(spark, sf_small).first()
    wh = read_table(spark, sf_small, "wh_sales")
    sales = q.sales_fact(spark, sf_small)
    assert record.source_valid_rows == sales.count()
    assert record.warehouse_rows == wh.count() + q.new_facts(wh, sales).count()
    assert record.status == ("PASS" if wh.count() == 0 else "FAIL")


def test_load_equals_planned_state(spark, sf_small):
    loaded = q.load_star_schema(spark, sf_small)
    planned, _, _ = q.warehouse_after_run(spark, sf_small)
    assert rows_of(loaded) == rows_of(planned)
    assert loaded.groupBy("order_id").count().filter("count > 1").isEmpty()


def test_rejects_written_equal_order_rejects(spark, sf_small):
    assert rows_of(q.write_rejects_csv(spark, sf_small)) == rows_of(q.order_rejects(spark, sf_small))


def test_validation_json_round_trip(spark, sf_small):
    assert rows_of(q.write_validation_json(spark, sf_small)) == rows_of(q.reconcile_load(spark, sf_small))


def test_stores_source_is_optional(spark, sf_small, tmp_path):
    got = {r.source: r.rows for r in q.extract_sources(spark, sf_small).collect()}
    assert got["stores"] == 6 and got["orders"] > 0
    for t in ("raw_orders", "raw_customers", "raw_products"):
        (tmp_path / f"{t}.parquet").symlink_to(f"{sf_small}/{t}.parquet")
    got = {r.source: r.rows for r in q.extract_sources(spark, str(tmp_path)).collect()}
    assert got["stores"] is None and got["orders"] > 0


def test_sales_and_rejects_account_for_every_raw_row(spark, sf_odd):
    raw = read_table(spark, sf_odd, "raw_orders").count()
    run = retail.transform(*q._raw(spark, sf_odd))
    distinct = run.orders.count()
    sales, rejects = run.sales, run.rejects
    assert raw == (raw - distinct) + sales.count() + rejects.count()
    assert sales.join(rejects, "order_id").isEmpty()


def test_attached_tables_are_read_but_never_written(spark, tmp_path):
    base_c, base_f = str(tmp_path / "customers"), str(tmp_path / "facts")
    spark.createDataFrame([("C1", "old", "Rayong", "a@x"), ("C2", "keep", "Bangkok", "b@x")], DIM_CUSTOMER).write.parquet(base_c)
    spark.createDataFrame([fact("O1")], FACT_SALES).write.parquet(base_f)
    before = {p: sorted(os.listdir(p)) for p in (base_c, base_f)}
    wh = Warehouse(spark, new_work_dir(spark, "t-attach"), base={"dim_customer": base_c, "fact_sales": base_f})
    counts = {r.table_name: r.rows for r in wh.ensure_tables().collect()}
    assert counts == {"dim_customer": 2, "dim_product": 0, "fact_sales": 1}
    wh.upsert_dimension("dim_customer", spark.createDataFrame([("C1", "new", "Rayong", "a@x")], DIM_CUSTOMER))
    wh.insert_facts(spark.createDataFrame([fact("O1", 1.0), fact("O2")], FACT_SALES), "a")
    assert sorted(tuple(r)[:2] for r in wh.read("dim_customer").collect()) == [("C1", "new"), ("C2", "keep")]
    assert sorted((r.order_id, r.sales_amount) for r in wh.read("fact_sales").collect()) == [("O1", 90.0), ("O2", 90.0)]
    assert {p: sorted(os.listdir(p)) for p in (base_c, base_f)} == before
    assert spark.read.parquet(base_c).count() == 2 and spark.read.parquet(base_f).count() == 1


def test_null_order_ids_are_new_only_once(spark):
    columns = "order_id string, customer_id string, product_id string"
    loaded = spark.createDataFrame([("O1", "C1", "P1"), (None, "C1", "P1")], columns)
    incoming = spark.createDataFrame([("O1", "C2", "P2"), ("O2", "C2", "P2"), (None, "C2", "P2"), ("O3", None, "P2")], columns)
    assert {r.order_id for r in new_facts(loaded, incoming).collect()} == {"O2"}
    assert {r.order_id for r in new_facts(loaded.dropna(), incoming).collect()} == {"O2", None}

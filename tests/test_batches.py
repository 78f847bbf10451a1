"""The weekly replay equals a plain batch-by-batch loop, and resuming after a stop changes nothing."""

from __future__ import annotations

import pandas as pd
import pytest

from starfold.plans import queries as q
from starfold.plans import runs
from starfold.session import new_work_dir
from tests import brute


def _brute_replay(base: str):
    orders = pd.read_parquet(f"{base}/raw_orders.parquet").to_dict("records")
    customers = pd.read_parquet(f"{base}/raw_customers.parquet").to_dict("records")
    products = pd.read_parquet(f"{base}/raw_products.parquet").to_dict("records")
    dim_c = {r["customer_id"]: tuple(r.values()) for r in pd.read_parquet(f"{base}/wh_customer.parquet").to_dict("records")}
    dim_p = {r["product_id"]: tuple(r.values()) for r in pd.read_parquet(f"{base}/wh_product.parquet").to_dict("records")}
    facts = {r["order_id"]: r for r in pd.read_parquet(f"{base}/wh_sales.parquet").to_dict("records")}
    def order(r):
        return (r["ingested_at"], r["src_seq"])

    batches = sorted({r["batch_id"] for r in orders + customers + products})
    records = {}
    for b in batches:
        latest_c, latest_p = {}, {}
        for r in sorted((r for r in customers if r["batch_id"] <= b), key=order):
            latest_c[r["customer_id"]] = r
        for r in sorted((r for r in products if r["batch_id"] <= b), key=order):
            latest_p[r["product_id"]] = r
        ext_c = {}
        for r in sorted(latest_c.values(), key=order):
            c = brute.clean_customer(r)
            ext_c.setdefault(c[0], c)
        ext_p = {p[0]: p for p in (brute.clean_product(r) for r in latest_p.values())}
        first = {}
        for r in sorted((r for r in orders if r["batch_id"] == b), key=order):
            first.setdefault(brute.na(r["order_id"]), r)
        sales = []
        for r in first.values():
            typed, reason = brute.route(r, set(ext_c), set(ext_p))
            if reason is None:
                gross = typed[4] * typed[5]
                disc = gross * typed[6] / 100
                sales.append(typed + (gross, disc, gross - disc))
        dim_c.update(ext_c)
        dim_p.update(ext_p)
        for s in sales:
            if s[0] not in facts and s[1] is not None and s[2] is not None:
                facts[s[0]] = {"order_id": s[0], "sales_amount": s[10]}
        src_total = brute.cents(s[10] for s in sales)
        wh_total = brute.cents(f["sales_amount"] for f in facts.values())
        ok = len(sales) == len(facts) and src_total == wh_total
        records[b] = (len(sales), len(facts), 0, src_total, wh_total, "PASS" if ok else "FAIL")
    return records, set(facts), dim_c, dim_p


@pytest.fixture(scope="module")
def replay(spark, sf_small):
    wh = q._existing_warehouse(spark, sf_small, "test-replay")
    inputs = runs.batch_inputs(*q._raw(spark, sf_small))
    records = runs.run_batches(spark, inputs, wh, new_work_dir(spark, "test-replay-out"))
    return wh, inputs, {r.batch_id: tuple(r)[1:] for r in records.collect()}


def test_replay_matches_batch_by_batch_loop(replay, sf_small):
    wh, _, records = replay
    want, fact_ids, dim_c, dim_p = _brute_replay(sf_small)
    assert records == want
    assert {r.order_id for r in wh.read("fact_sales").select("order_id").collect()} == fact_ids
    assert {tuple(r) for r in wh.read("dim_customer").collect()} == set(dim_c.values())
    got_p = {r.product_id: tuple(r) for r in wh.read("dim_product").collect()}
    assert got_p.keys() == dim_p.keys()
    for k, v in dim_p.items():
        assert got_p[k][:3] == v[:3]
        assert (got_p[k][3] is None and (v[3] is None or v[3] != v[3])) or got_p[k][3] == pytest.approx(v[3])


def test_one_batch_per_span_gives_the_same_records(spark, sf_small, replay):
    _, inputs, records = replay
    wh = q._existing_warehouse(spark, sf_small, "test-replay-single")
    few = runs.BatchInputs(inputs.tagged, inputs.customers, inputs.products, inputs.batches[:6])
    got = runs.run_batches(spark, few, wh, new_work_dir(spark, "test-single-out"), batches_per_span=1)
    assert {r.batch_id: tuple(r)[1:] for r in got.collect()} == {b: records[b] for b in inputs.batches[:6]}


def test_resume_after_stop_between_dimensions_and_facts(spark, sf_small, replay):
    wh_full, inputs, _ = replay
    wh = q._existing_warehouse(spark, sf_small, "test-restart")
    out = new_work_dir(spark, "test-restart-out")
    stop_at = inputs.batches[len(inputs.batches) // 2]

    def stop(span):
        if stop_at in span:
            raise runs.InterruptedRun("stop")

    with pytest.raises(runs.InterruptedRun):
        runs.run_batches(spark, inputs, wh, out, batches_per_span=10, after_dimensions=stop)
    assert stop_at not in wh.done_batches()
    runs.run_batches(spark, inputs, wh, out, batches_per_span=10)
    assert set(wh.done_batches()) == set(inputs.batches)
    for table in ("fact_sales", "dim_customer", "dim_product"):
        a, b = wh.read(table), wh_full.read(table)
        assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()
    assert wh.read("fact_sales").groupBy("order_id").count().filter("count > 1").isEmpty()


def test_resume_after_crash_between_records_and_ledger(spark, sf_small, replay, monkeypatch, tmp_path):
    wh_full, inputs, records = replay
    wh = q._existing_warehouse(spark, sf_small, "test-crash-ledger")
    out = new_work_dir(spark, "test-crash-ledger-out")
    # A fact folder left behind by a write that never committed (made up for the test).
    first_span = f"batches-{inputs.batches[0]}-{inputs.batches[39]}"
    leftover = f"{wh.table_dir('fact_sales')}/load={first_span}"
    spark.createDataFrame([], "order_id string").write.parquet(f"{leftover}/tmp")
    calls = {"n": 0}
    real_mark = wh.mark_batches_done

    def crashing_mark(batch_ids):
        calls["n"] += 1
        if calls["n"] == 2:
            raise runs.InterruptedRun("crash after the second span's records, before its ledger entry")
        real_mark(batch_ids)

    monkeypatch.setattr(wh, "mark_batches_done", crashing_mark)
    with pytest.raises(runs.InterruptedRun):
        runs.run_batches(spark, inputs, wh, out, batches_per_span=40)
    monkeypatch.setattr(wh, "mark_batches_done", real_mark)
    assert wh.done_batches() == inputs.batches[:40]
    got = runs.run_batches(spark, inputs, wh, out, batches_per_span=25)
    rows = {r.batch_id: tuple(r)[1:] for r in got.collect()}
    assert got.count() == len(inputs.batches)
    assert rows == records
    a, b = wh.read("fact_sales"), wh_full.read("fact_sales")
    assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_routed_orders_are_computed_once(replay):
    _, inputs, _ = replay
    for table in (inputs.tagged, inputs.customers, inputs.products):
        assert "Exchange" not in table._jdf.queryExecution().executedPlan().toString()


def test_same_rows_counts_repeats_and_nulls(spark):
    rows = lambda *values: spark.createDataFrame([(v, 1) for v in values], "a string, b int")
    assert runs.same_rows(rows("x", None, None), rows(None, "x", None))
    assert not runs.same_rows(rows("x", None, None), rows("x", "x", None))
    assert not runs.same_rows(rows("x"), rows("x", "x"))

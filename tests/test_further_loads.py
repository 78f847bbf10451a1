"""Atomic loads, load ledger, late and store sales, list prices, drift and customer reports against plain Python."""

from __future__ import annotations

import bisect
import datetime
from collections import Counter, defaultdict

import pandas as pd
import pytest

from starfold.operators import approx, changes
from starfold.plans import queries as q
from starfold.plans import runs
from starfold.session import new_work_dir
from tests import brute

SALE = ["order_id", "customer_id", "product_id", "order_date", "qty", "unit_price", "discount_pct", "status", "gross_amount", "discount_amount", "sales_amount"]


def records(base, name):
    return pd.read_parquet(f"{base}/{name}.parquet").to_dict("records")


def order(r):
    return (r["ingested_at"], r["src_seq"])


def plain(v):
    return v.item() if hasattr(v, "item") else v


@pytest.fixture(scope="module", params=["sf_small", "sf_odd"])
def world(request):
    """One run in plain Python: (folder, sales by order, first reasons, facts after the load, latest good sales)."""
    base = request.getfixturevalue(request.param)
    customers = {brute.na(r["customer_id"]) for r in records(base, "raw_customers")}
    products = {r["product_id"] for r in records(base, "raw_products")}
    orders = sorted(records(base, "raw_orders"), key=order)

    def sale(r):
        typed, reason = brute.route(r, customers, products)
        if reason:
            return typed, reason
        gross = typed[4] * typed[5]
        return typed + (gross, gross * typed[6] / 100, gross - gross * typed[6] / 100), None

    first, latest = {}, {}
    for r in orders:
        first.setdefault(brute.na(r["order_id"]), r)
        latest[brute.na(r["order_id"])] = r
    routed = {k: sale(r) for k, r in first.items()}
    sales = {k: row for k, (row, reason) in routed.items() if reason is None}
    facts = {r["order_id"]: tuple(r[c] for c in SALE) for r in records(base, "wh_sales")}
    facts |= {k: row for k, row in sales.items() if k not in facts and row[1] is not None and row[2] is not None}
    last = {k: row for k, (row, reason) in ((k, sale(r)) for k, r in latest.items()) if reason is None and row[1] is not None and row[2] is not None}
    return base, sales, {k: reason for k, (_, reason) in routed.items()}, facts, last


def test_list_price_at_order(spark, world):
    base, sales, *_ = world
    listed = defaultdict(list)
    for r in sorted(records(base, "raw_products"), key=order):
        listed[r["product_id"]].append((r["ingested_at"], brute.clean_product(r)[3]))
    got = {r.order_id: r for r in q.list_price_at_order(spark, base).collect()}
    assert set(got) == set(sales)
    for key, row in sales.items():
        end = pd.Timestamp(row[3]) + pd.Timedelta(days=1)
        early = [p for at, p in listed[row[2]] if at.tz_localize(None) < end]
        price = early[-1] if early else None
        assert got[key].list_price == price and (got[key].listed_at is None) == (not early)
        assert got[key].difference == (None if price is None else row[5] - price)


def test_late_sales_are_added_once(spark, world):
    base, _, reasons, facts, last = world
    got = {r.order_id: tuple(r) for r in q.load_late_sales(spark, base).collect()}
    want = {k: row for k, row in last.items() if k not in facts}
    assert set(got) == set(want) and want
    for k, row in want.items():
        assert got[k][0] == reasons[k] and got[k][1:4] == row[:3] and got[k][11] == pytest.approx(row[10])


def test_facts_get_the_first_store_of_their_order(spark, world):
    base, _, _, facts, _ = world
    stores = {r["store_id"] for r in records(base, "raw_stores")}
    first = {}
    for r in sorted(records(base, "raw_order_stores"), key=order):
        first.setdefault(brute.na(r["order_id"]), None if pd.isna(r["store_id"]) else int(r["store_id"]))
    got = q.load_store_sales(spark, base).collect()
    assert {r.order_id: (r.store_id, r.store_found) for r in got} == {k: (first.get(k), first.get(k) in stores) for k in facts}
    assert len(got) == len(facts)


def test_customer_scores_rank_against_all(spark, world):
    base, _, _, facts, _ = world
    own = defaultdict(list)
    for row in facts.values():
        own[row[1]].append((pd.Timestamp(row[3]).date(), row[10]))
    values = {c: (max(d for d, _ in rows), len(rows), brute.cents(a for _, a in rows)) for c, rows in own.items()}
    ordered = [sorted(v[i] for v in values.values()) for i in range(3)]
    score = lambda v: tuple(1 + 5 * bisect.bisect_left(ordered[i], v[i]) // len(values) for i in range(3))
    got = {r.customer_id: tuple(r)[1:] for r in q.customer_rfm_scores(spark, base).collect()}
    assert got == {c: v + score(v) for c, v in values.items()}


def test_customers_gained_and_lost(spark, world):
    base, sales, *_ = world
    weeks = defaultdict(set)
    for row in sales.values():
        if row[1] is not None:
            day = pd.Timestamp(row[3]).date()
            weeks[day - datetime.timedelta(days=day.weekday())].add(row[1])
    before, want = set(), {}
    for week in sorted(weeks):
        want[week] = (len(weeks[week]), len(weeks[week] - before), len(before - weeks[week]))
        before = weeks[week]
    assert {r.week: tuple(r)[1:] for r in q.customers_gained_and_lost(spark, base).collect()} == want


def test_drift_is_close_to_the_exact_gap(spark):
    rows = [(b, float((i * 7919) % (900 + 100 * b)), float(i % (2 + b)) if i % 5 else None, None) for b in (1, 2, 4) for i in range(4000)]
    got = {(r.batch, r.field): r for r in approx.drift(spark.createDataFrame(rows, "batch int, a double, b double, c double"), "batch", ["a", "b", "c"]).collect()}
    assert len(got) == 9 and all(got[b, "c"].gap is None and got[b, "c"].unreadable == 4000 for b in (1, 2, 4))
    for i, field in ((1, "a"), (2, "b")):
        assert got[1, field].gap is None
        for old, new in ((1, 2), (2, 4)):
            own, before = (sorted(r[i] for r in rows if r[0] == b and r[i] is not None) for b in (new, old))
            exact = max(abs(bisect.bisect_right(own, x) / len(own) - bisect.bisect_right(before, x) / len(before)) for x in {*own, *before})
            assert got[new, field].gap == pytest.approx(exact, abs=0.02) and got[new, field].readable == len(own)


def test_a_stopped_load_is_never_seen(spark, sf_small):
    got = {(r.moment, r.table_name): (r.row_count, r.changed) for r in q.load_all_or_nothing(spark, sf_small).collect()}
    tables = ("dim_customer", "dim_product", "fact_sales")
    for t in tables:
        assert got["before", t] == got["stopped", t] and got["before", t][1] == 0 < got["after", t][1]
    assert got["after", "fact_sales"][0] == q.load_star_schema(spark, sf_small).count()


def test_ledger_accounts_for_every_sale(spark, sf_small):
    wh = q._existing_warehouse(spark, sf_small, "t-ledger")
    inputs = runs.batch_inputs(*q._raw(spark, sf_small))
    runs.run_batches(spark, inputs, wh, new_work_dir(spark, "t-ledger-out"))
    sales = sorted(runs.batch_sales(inputs.tagged).collect(), key=lambda r: r.batch_id)
    rows = runs.load_ledger(runs.batch_sales(inputs.tagged), wh.read("fact_sales", with_load=True), inputs.batches).orderBy("batch_id").collect()
    loaded = {r["order_id"]: r["sales_amount"] for r in records(sf_small, "wh_sales")}
    assert [r.batch_id for r in rows] == inputs.batches
    for r in rows:
        before, counts, added = len(loaded), Counter(), []
        for s in (s for s in sales if s.batch_id == r.batch_id):
            kind = "already" if s.order_id in loaded else "missing" if None in (s.customer_id, s.product_id) else "added"
            counts[kind] += 1
            if kind == "added":
                loaded[s.order_id] = s.sales_amount
                added.append(s.sales_amount)
        assert tuple(r)[1:] == (counts.total(), counts["already"], counts["missing"], counts["added"], before, len(loaded),
                                brute.cents(added), brute.cents(loaded.values()), "PASS")


def test_a_load_keeps_its_routed_orders(spark, sf_small):
    _, run = q._loaded_warehouse(spark, sf_small, "t-loaded")
    assert "Exchange" not in run.tagged._jdf.queryExecution().executedPlan().toString()


def test_changed_rows_are_counted_without_shuffling_whole_rows(spark):
    schema = "id string, name string, price double"
    before = spark.createDataFrame([("1", "a", 0.0), ("2", None, 2.0), ("3", "c", None), (None, "d", 4.0), ("5", "e", 5.0)], schema)
    after = spark.createDataFrame(
        [("1", "a", -0.0), ("2", None, 2.0), ("2", None, 2.0), ("3", "c", None), ("d", None, 4.0), ("5", "e", 5.5), ("6", "f", 6.0), ("6", "f", 6.0)], schema
    )
    counted = changes.changed_rows(before, after)
    assert tuple(counted.first()) == (8, 4)
    assert tuple(changes.changed_rows(after, after).first()) == (8, 0)
    assert tuple(changes.changed_rows(before, after.limit(0)).first()) == (0, 0)
    plan = counted._jdf.queryExecution().executedPlan().toString()
    shuffled = [line for line in plan.splitlines() if "hashpartitioning" in line]
    assert shuffled and not any("name#" in line or "price#" in line for line in shuffled)

"""Approximate queries stay within their stated error of the exact answers; sampling is reproducible."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from starfold.plans import queries as q


def test_distinct_customers_within_error(spark, sf_odd):
    got = {r.month: r.customers for r in q.approx_distinct_customers_by_month(spark, sf_odd).collect()}
    sales = q.sales_fact(spark, sf_odd)
    exact = {
        r.month: r.n
        for r in sales.groupBy(F.date_format("order_date", "yyyy-MM").alias("month"))
        .agg(F.countDistinct("customer_id").alias("n"))
        .collect()
    }
    assert got.keys() == exact.keys()
    for m, n in exact.items():
        assert abs(got[m] - n) <= (2 if n < 40 else 0.05 * n)


def test_quantiles_within_rank_error(spark, sf_odd):
    got = {r.category: r for r in q.approx_sales_quantiles_by_category(spark, sf_odd).collect()}
    run = q._run(spark, sf_odd)
    joined = run.sales.join(run.products.select("product_id", "category"), "product_id", "left")
    values: dict = {}
    for r in joined.select("category", "sales_amount").collect():
        values.setdefault(r.category, []).append(r.sales_amount)
    assert got.keys() == values.keys()
    for cat, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[cat].orders == n
        for p, v in ((0.5, got[cat].p50), (0.9, got[cat].p90), (0.99, got[cat].p99)):
            lo = sum(1 for x in vals if x < v)
            hi = sum(1 for x in vals if x <= v)
            target = p * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_top_products_bounds(spark, sf_odd):
    got = {r.product_id: r.est_orders for r in q.approx_top_products(spark, sf_odd).collect()}
    sales = q.sales_fact(spark, sf_odd)
    total = sales.count()
    exact = {r.product_id: r.n for r in sales.groupBy("product_id").agg(F.count("*").alias("n")).collect()}
    assert len(got) <= 20
    twentieth = sorted(exact.values(), reverse=True)[min(19, len(exact) - 1)]
    for pid, n in exact.items():
        if n > 0.01 * total:
            assert pid in got
    for pid, est in got.items():
        assert abs(est - exact[pid]) <= 0.001 * total
        assert exact[pid] >= twentieth - 0.002 * total


def test_sample_is_reproducible_and_near_one_percent(spark, sf_odd):
    a = {r.order_id for r in q.sample_orders_for_audit(spark, sf_odd).collect()}
    b = {r.order_id for r in q.sample_orders_for_audit(spark, sf_odd).repartition(7).collect()}
    assert a == b
    tagged = q.tag_reject_reason(spark, sf_odd)
    sampled = q.sample_orders_for_audit(spark, sf_odd)
    counts = {r.reject_reason: r.n for r in tagged.groupBy("reject_reason").agg(F.count("*").alias("n")).collect()}
    got = {r.reject_reason: r.n for r in sampled.groupBy("reject_reason").agg(F.count("*").alias("n")).collect()}
    for reason, n in counts.items():
        k = got.get(reason, 0)
        assert abs(k - 0.01 * n) <= 4 * math.sqrt(0.01 * n) + 3
    # rows are unchanged copies
    assert sampled.exceptAll(tagged).isEmpty()

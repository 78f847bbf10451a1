"""Plan checks: no Python UDFs, partial aggregation before the dedupe shuffle, pruned dimension scans."""

from __future__ import annotations

import pytest

from starfold.plans import queries as q

BATCH_QUERIES = [
    "sales_fact", "order_rejects", "tag_reject_reason", "clean_orders", "clean_customers", "clean_products",
    "quality_profile", "reject_summary", "source_row_counts", "resend_changes", "customer_changes",
    "stale_fact_corrections", "sales_by_province_month", "sales_by_category_day", "top_customers_by_sales",
    "customer_order_summary", "product_sales_summary", "warehouse_orphan_facts", "province_alias_suggestions",
    "approx_distinct_customers_by_month", "approx_sales_quantiles_by_category", "approx_top_products",
    "sample_orders_for_audit", "date_format_profile", "unparsable_values_profile",
]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH_QUERIES)
def test_no_python_in_plan(spark, sf_small, name):
    text = plan_text(getattr(q, name)(spark, sf_small))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas"):
        assert marker not in text


def test_dedupe_aggregates_before_shuffle(spark, sf_small):
    text = plan_text(q.dedupe_orders_first(spark, sf_small))
    assert "partial_min" in text


def test_lookup_scans_only_the_key(spark, sf_small):
    text = plan_text(q.sales_fact(spark, sf_small))
    assert "ReadSchema: struct<customer_id:string>" in text
    assert "ReadSchema: struct<product_id:string,pricing:struct<price:string>>" in text or "ReadSchema: struct<product_id:string>" in text


def test_orders_are_typed_before_the_shuffle_and_filtered_before_lookups(spark, sf_small):
    text = q.sales_fact(spark, sf_small)._jdf.queryExecution().optimizedPlan().toString()
    orders = text.rsplit("Join LeftOuter", 1)[1]
    before_lookup, before_shuffle = orders.split("RepartitionByExpression", 1)
    assert "IN (paid,completed)" in before_lookup
    assert "RLIKE(trim(order_date" in before_shuffle.splitlines()[1]

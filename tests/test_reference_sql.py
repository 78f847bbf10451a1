"""Every query that has reference SQL returns exactly the rows DuckDB computes from the same tables.

Runs on the smallest scale and on the odd tables (nulls, repeated rows, repeated keys).
"""

from __future__ import annotations

import pytest

from starfold.plans import queries as q
from starfold.plans import retail_sql as sql
from tests.conftest import assert_same_as_sql, duck

PAIRS = {
    "normalize_status": sql.NORMALIZE_STATUS_SQL,
    "canonical_province": sql.CANONICAL_PROVINCE_SQL,
    "default_email": sql.DEFAULT_EMAIL_SQL,
    "default_category": sql.DEFAULT_CATEGORY_SQL,
    "coerce_order_numbers": sql.COERCE_ORDER_NUMBERS_SQL,
    "parse_product_price": sql.PARSE_PRODUCT_PRICE_SQL,
    "parse_order_dates": sql.PARSE_ORDER_DATES_SQL,
    "sales_amounts": sql.SALES_AMOUNTS_SQL,
    "dedupe_orders_first": sql.DEDUPE_ORDERS_FIRST_SQL,
    "dedupe_customers_first": sql.DEDUPE_CUSTOMERS_FIRST_SQL,
    "dedupe_products_first": sql.DEDUPE_PRODUCTS_FIRST_SQL,
    "clean_orders": sql.CLEAN_ORDERS_SQL,
    "clean_customers": sql.CLEAN_CUSTOMERS_SQL,
    "clean_products": sql.CLEAN_PRODUCTS_SQL,
    "tag_reject_reason": sql.TAG_REJECT_REASON_SQL,
    "sales_fact": sql.SALES_FACT_SQL,
    "order_rejects": sql.ORDER_REJECTS_SQL,
    "filter_valid_fields": sql.FILTER_VALID_FIELDS_SQL,
    "filter_paid_orders": sql.FILTER_PAID_ORDERS_SQL,
    "join_customer_indicator": sql.JOIN_CUSTOMER_INDICATOR_SQL,
    "orders_known_refs": sql.ORDERS_KNOWN_REFS_SQL,
    "orphan_orders": sql.ORPHAN_ORDERS_SQL,
    "source_row_counts": sql.SOURCE_ROW_COUNTS_SQL,
    "duplicate_key_count": sql.DUPLICATE_KEY_COUNT_SQL,
    "control_total": sql.CONTROL_TOTAL_SQL,
    "reject_summary": sql.REJECT_SUMMARY_SQL,
    "quality_profile": sql.QUALITY_PROFILE_SQL,
    "reject_rate_by_batch": sql.REJECT_RATE_BY_BATCH_SQL,
    "province_spelling_profile": sql.PROVINCE_SPELLING_PROFILE_SQL,
    "date_format_profile": sql.DATE_FORMAT_PROFILE_SQL,
    "unparsable_values_profile": sql.UNPARSABLE_VALUES_PROFILE_SQL,
    "customer_quality_profile": sql.CUSTOMER_QUALITY_PROFILE_SQL,
    "load_star_schema": sql.LOAD_STAR_SCHEMA_SQL,
    "upsert_dim_customer": sql.UPSERT_DIM_CUSTOMER_SQL,
    "upsert_dim_product": sql.UPSERT_DIM_PRODUCT_SQL,
    "write_rejects_csv": sql.WRITE_REJECTS_CSV_SQL,
    "reconcile_load": sql.RECONCILE_LOAD_SQL,
    "sales_by_province_month": sql.SALES_BY_PROVINCE_MONTH_SQL,
    "sales_by_category_day": sql.SALES_BY_CATEGORY_DAY_SQL,
    "top_customers_by_sales": sql.TOP_CUSTOMERS_BY_SALES_SQL,
    "customer_order_summary": sql.CUSTOMER_ORDER_SUMMARY_SQL,
    "product_sales_summary": sql.PRODUCT_SALES_SUMMARY_SQL,
    "warehouse_orphan_facts": sql.WAREHOUSE_ORPHAN_FACTS_SQL,
    "stale_fact_corrections": sql.STALE_FACT_CORRECTIONS_SQL,
    "resend_changes": sql.RESEND_CHANGES_SQL,
    "customer_changes": sql.CUSTOMER_CHANGES_SQL,
    "customer_history": sql.CUSTOMER_HISTORY_SQL,
    "customer_retention": sql.CUSTOMER_RETENTION_SQL,
    "province_alias_suggestions": sql.PROVINCE_ALIAS_SUGGESTIONS_SQL,
    "extract_sources": sql.EXTRACT_SOURCES_SQL,
    "ensure_tables": sql.ENSURE_TABLES_SQL,
}


@pytest.mark.parametrize("which", ["sf_small", "sf_odd"])
@pytest.mark.parametrize("name", sorted(PAIRS))
def test_query_matches_reference_sql(spark, request, which, name):
    base = request.getfixturevalue(which)
    assert_same_as_sql(getattr(q, name)(spark, base), duck(base), PAIRS[name])

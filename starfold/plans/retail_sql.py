"""Reference SQL (DuckDB dialect) stating what the retail queries return.

Each constant is one self-contained SELECT over the raw tables registered as
views under their own names. Tests run these in DuckDB and compare the rows
with the Spark queries. Money totals use the same exact-decimal rule as the
library (sum of ``DECIMAL(38,10)``, rounded half-up to cents).
"""

from __future__ import annotations

# Missing-value tokens and strip characters, as SQL fragments.
_NA = (
    "'', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', "
    "'<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'"
)
_WS = r"[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
_NUM = r"[ \t\n\x0b\x0c\r]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t\n\x0b\x0c\r]*"


def _na(c: str) -> str:
    return f"CASE WHEN {c} IN ({_NA}) THEN NULL ELSE {c} END"


def _strip(c: str) -> str:
    return f"regexp_replace({c}, '^{_WS}+|{_WS}+$', '', 'g')"


def _num(c: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({c}, '{_NUM}') "
        f"THEN TRY_CAST(regexp_replace({c}, '^[ \\t\\n\\x0b\\x0c\\r]+|[ \\t\\n\\x0b\\x0c\\r]+$', '', 'g') AS DOUBLE) END"
    )


def _date(c: str) -> str:
    s = _strip(c)
    return (
        "COALESCE("
        f"CASE WHEN regexp_full_match({s}, '[0-9]{{4}}/[0-9]{{1,2}}/[0-9]{{1,2}}') THEN TRY_CAST(try_strptime({s}, '%Y/%m/%d') AS DATE) END, "
        f"CASE WHEN regexp_full_match({s}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') THEN TRY_CAST(try_strptime({s}, '%Y-%m-%d') AS DATE) END, "
        f"CASE WHEN regexp_full_match({s}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') THEN TRY_CAST(try_strptime({s}, '%d/%m/%Y') AS DATE) END, "
        f"CASE WHEN regexp_full_match({s}, '[0-9]{{1,2}}-[A-Za-z]{{3}}-[0-9]{{4}}') THEN TRY_CAST(try_strptime({s}, '%d-%b-%Y') AS DATE) END)"
    )


def _money(c: str) -> str:
    return f"CAST(ROUND(COALESCE(SUM(TRY_CAST({c} AS DECIMAL(38,10))), 0), 2) AS DOUBLE)"


_PROVINCE = (
    "CASE lower({s}) "
    "WHEN 'chonburi' THEN 'Chonburi' WHEN 'chon buri' THEN 'Chonburi' WHEN 'ชลบุรี' THEN 'Chonburi' "
    "WHEN 'bangkok' THEN 'Bangkok' WHEN 'bkk' THEN 'Bangkok' WHEN 'กรุงเทพฯ' THEN 'Bangkok' "
    "WHEN 'rayong' THEN 'Rayong' WHEN 'ระยอง' THEN 'Rayong' "
    "WHEN 'chanthaburi' THEN 'Chanthaburi' WHEN 'chantaburi' THEN 'Chanthaburi' WHEN 'จันทบุรี' THEN 'Chanthaburi' "
    "ELSE 'Unknown' END"
)


def _province(c: str) -> str:
    return f"COALESCE({_PROVINCE.format(s=_strip(c))}, 'Unknown')"


def _email(c: str) -> str:
    return f"COALESCE(NULLIF({_strip(c)}, ''), 'unknown@example.com')"


# Cleaned extracts and tagged orders, shared by the statements below.
CLEANED_CTES = f"""
WITH o_na AS (
  SELECT {_na('order_id')} AS order_id, {_na('customer_id')} AS customer_id, {_na('product_id')} AS product_id,
         {_na('order_date')} AS order_date, {_na('qty')} AS qty, {_na('unit_price')} AS unit_price,
         {_na('discount_pct')} AS discount_pct, {_na('status')} AS status, batch_id, src_seq, ingested_at
  FROM raw_orders
),
o_first AS (
  SELECT * FROM o_na QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingested_at, src_seq) = 1
),
clean_orders AS (
  SELECT order_id, customer_id, product_id, {_date('order_date')} AS order_date,
         {_num('qty')} AS qty, {_num('unit_price')} AS unit_price, {_num('discount_pct')} AS discount_pct,
         lower({_strip('status')}) AS status, batch_id, src_seq, ingested_at
  FROM o_first
),
clean_orders_v AS (
  SELECT *, COALESCE(qty > 0 AND unit_price > 0 AND discount_pct BETWEEN 0 AND 100 AND order_date IS NOT NULL, false) AS valid
  FROM clean_orders
),
c_first AS (
  SELECT {_na('customer_id')} AS customer_id, {_na('name')} AS name, {_na('province')} AS province,
         {_na('email')} AS email, ingested_at, src_seq
  FROM raw_customers
  QUALIFY row_number() OVER (PARTITION BY {_na('customer_id')} ORDER BY ingested_at, src_seq) = 1
),
clean_customers AS (
  SELECT customer_id, name, {_province('province')} AS province, {_email('email')} AS email FROM c_first
),
p_first AS (
  SELECT product_id, product_name, category.name AS category_name, pricing.price AS price_text
  FROM raw_products
  QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY ingested_at, src_seq) = 1
),
clean_products AS (
  SELECT product_id, product_name,
         CASE WHEN category_name IS NULL OR category_name IN ('', 'None') THEN 'Unknown' ELSE category_name END AS category,
         {_num("replace(price_text, ',', '')")} AS price
  FROM p_first
),
tagged AS (
  SELECT o.*,
         c.hit IS NOT NULL AS customer_found,
         p.hit IS NOT NULL AS product_found, p.price AS list_price,
         CASE WHEN NOT o.valid THEN 'invalid_order_fields'
              WHEN NOT COALESCE(o.status IN ('paid', 'completed'), false) THEN 'status_not_paid_or_completed'
              WHEN c.hit IS NULL THEN 'unknown_customer'
              WHEN p.hit IS NULL THEN 'unknown_product' END AS reject_reason
  FROM clean_orders_v o
  LEFT JOIN (SELECT customer_id, true AS hit FROM clean_customers) c ON o.customer_id IS NOT DISTINCT FROM c.customer_id
  LEFT JOIN (SELECT product_id, price, true AS hit FROM clean_products) p ON o.product_id IS NOT DISTINCT FROM p.product_id
),
sales AS (
  SELECT order_id, customer_id, product_id, order_date, qty, unit_price, discount_pct, status,
         qty * unit_price AS gross_amount,
         qty * unit_price * discount_pct / 100 AS discount_amount,
         qty * unit_price - qty * unit_price * discount_pct / 100 AS sales_amount
  FROM tagged WHERE reject_reason IS NULL
)
"""

CLEAN_ORDERS_SQL = CLEANED_CTES + """
SELECT order_id, customer_id, product_id, order_date, qty, unit_price, discount_pct, status, valid FROM clean_orders_v
"""

CLEAN_CUSTOMERS_SQL = CLEANED_CTES + "SELECT * FROM clean_customers"

CLEAN_PRODUCTS_SQL = CLEANED_CTES + "SELECT * FROM clean_products"

TAG_REJECT_REASON_SQL = CLEANED_CTES + """
SELECT order_id, customer_id, product_id, order_date, qty, unit_price, discount_pct, status, reject_reason FROM tagged
"""

SALES_FACT_SQL = CLEANED_CTES + "SELECT * FROM sales"

ORDER_REJECTS_SQL = CLEANED_CTES + """
SELECT order_id, customer_id, product_id, order_date, qty, unit_price, discount_pct, status, reject_reason
FROM tagged WHERE reject_reason IS NOT NULL
"""

SALES_AMOUNTS_SQL = CLEANED_CTES + """
SELECT order_id, qty * unit_price AS gross_amount, qty * unit_price * discount_pct / 100 AS discount_amount,
       qty * unit_price - qty * unit_price * discount_pct / 100 AS sales_amount
FROM clean_orders_v
"""

FILTER_VALID_FIELDS_SQL = CLEANED_CTES + """
SELECT order_id, customer_id, product_id, order_date, qty, unit_price, discount_pct, status FROM clean_orders_v WHERE valid
"""

FILTER_PAID_ORDERS_SQL = CLEANED_CTES + """
SELECT order_id, customer_id, product_id, order_date, qty, unit_price, discount_pct, status FROM clean_orders_v
WHERE valid AND status IN ('paid', 'completed')
"""

JOIN_CUSTOMER_INDICATOR_SQL = CLEANED_CTES + """
SELECT order_id, customer_id, product_id,
       customer_found, product_found, list_price
FROM tagged WHERE valid AND status IN ('paid', 'completed')
"""

ORDERS_KNOWN_REFS_SQL = CLEANED_CTES + """
SELECT order_id, customer_id, product_id, order_date, qty, unit_price, discount_pct, status FROM clean_orders_v o
WHERE EXISTS (SELECT 1 FROM clean_customers c WHERE c.customer_id IS NOT DISTINCT FROM o.customer_id)
  AND EXISTS (SELECT 1 FROM clean_products p WHERE p.product_id IS NOT DISTINCT FROM o.product_id)
"""

ORPHAN_ORDERS_SQL = CLEANED_CTES + """
SELECT order_id, customer_id, product_id,
       CASE WHEN NOT cf AND NOT pf THEN 'both' WHEN NOT cf THEN 'customer' ELSE 'product' END AS missing
FROM (
  SELECT o.*,
         EXISTS (SELECT 1 FROM clean_customers c WHERE c.customer_id = o.customer_id) AS cf,
         EXISTS (SELECT 1 FROM clean_products p WHERE p.product_id = o.product_id) AS pf
  FROM clean_orders_v o
) WHERE NOT cf OR NOT pf
"""

STORES_BY_PROVINCE_SQL = f"""
SELECT store_id, store_code, store_name, {_province('province')} AS province, opened_on FROM raw_stores
"""

NORMALIZE_STATUS_SQL = f"""
SELECT order_id, src_seq, lower({_strip(_na('status'))}) AS status_norm FROM raw_orders
"""

CANONICAL_PROVINCE_SQL = f"""
SELECT customer_id, src_seq, province AS province_raw, {_province(_na('province'))} AS province FROM raw_customers
"""

DEFAULT_EMAIL_SQL = f"""
SELECT customer_id, src_seq, {_email(_na('email'))} AS email FROM raw_customers
"""

DEFAULT_CATEGORY_SQL = """
SELECT product_id, src_seq,
       CASE WHEN category.name IS NULL OR category.name IN ('', 'None') THEN 'Unknown' ELSE category.name END AS category
FROM raw_products
"""

COERCE_ORDER_NUMBERS_SQL = f"""
SELECT order_id, src_seq, {_num(_na('qty'))} AS qty, {_num(_na('unit_price'))} AS unit_price,
       {_num(_na('discount_pct'))} AS discount_pct
FROM raw_orders
"""

PARSE_PRODUCT_PRICE_SQL = f"""
SELECT product_id, src_seq, {_num("replace(pricing.price, ',', '')")} AS price FROM raw_products
"""

PARSE_ORDER_DATES_SQL = f"""
SELECT order_id, src_seq, d AS order_date, strftime(d, '%Y-%m-%d') AS order_date_text
FROM (SELECT order_id, src_seq, {_date(_na('order_date'))} AS d FROM raw_orders)
"""

DEDUPE_ORDERS_FIRST_SQL = """
SELECT order_id, customer_id, product_id, order_date, qty, unit_price, discount_pct, status, batch_id, src_seq,
       ingested_at
FROM raw_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingested_at, src_seq) = 1
"""

DEDUPE_CUSTOMERS_FIRST_SQL = """
SELECT customer_id, name, province, email, batch_id, src_seq, ingested_at
FROM raw_customers QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY ingested_at, src_seq) = 1
"""

DEDUPE_PRODUCTS_FIRST_SQL = """
SELECT product_id, product_name, category.name AS category_name, pricing.price AS price_text, batch_id, src_seq,
       ingested_at
FROM raw_products QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY ingested_at, src_seq) = 1
"""

REJECT_SUMMARY_SQL = CLEANED_CTES + """
SELECT r.reject_reason, COALESCE(n.rejects, 0)::BIGINT AS rejects,
       COALESCE(n.rejects, 0) / (SELECT count(DISTINCT order_id) + max(CASE WHEN order_id IS NULL THEN 1 ELSE 0 END)
                                 FROM clean_orders_v)::DOUBLE AS share
FROM (VALUES ('invalid_order_fields'), ('status_not_paid_or_completed'), ('unknown_customer'), ('unknown_product'))
     r(reject_reason)
LEFT JOIN (SELECT reject_reason, count(*) AS rejects FROM tagged WHERE reject_reason IS NOT NULL GROUP BY 1) n
  USING (reject_reason)
"""

QUALITY_PROFILE_SQL = CLEANED_CTES + """
SELECT rule, violations::BIGINT AS violations FROM (
  SELECT
    count_if(qty IS NULL OR qty <= 0) AS qty_invalid,
    count_if(unit_price IS NULL OR unit_price <= 0) AS unit_price_invalid,
    count_if(discount_pct IS NULL OR discount_pct < 0 OR discount_pct > 100) AS discount_invalid,
    count_if(order_date IS NULL) AS date_unparsed,
    count_if(NOT COALESCE(status IN ('paid', 'completed'), false)) AS status_not_allowed,
    count_if(NOT customer_found) AS customer_unknown,
    count_if(NOT product_found) AS product_unknown
  FROM tagged
) UNPIVOT (violations FOR rule IN (qty_invalid, unit_price_invalid, discount_invalid, date_unparsed,
                                    status_not_allowed, customer_unknown, product_unknown))
"""

REJECT_RATE_BY_BATCH_SQL = CLEANED_CTES + """
SELECT batch_id, count(*)::BIGINT AS orders,
       count_if(reject_reason IS NULL)::BIGINT AS sales,
       count_if(reject_reason IS NOT DISTINCT FROM 'invalid_order_fields')::BIGINT AS invalid_fields,
       count_if(reject_reason IS NOT DISTINCT FROM 'status_not_paid_or_completed')::BIGINT AS bad_status,
       count_if(reject_reason IS NOT DISTINCT FROM 'unknown_customer')::BIGINT AS unknown_customer,
       count_if(reject_reason IS NOT DISTINCT FROM 'unknown_product')::BIGINT AS unknown_product
FROM tagged GROUP BY batch_id
"""

CONTROL_TOTAL_SQL = CLEANED_CTES + f"""
SELECT 'source' AS side, count(*)::BIGINT AS rows, {_money('sales_amount')} AS total_sales FROM sales
UNION ALL
SELECT 'warehouse', count(*)::BIGINT, {_money('sales_amount')} FROM wh_sales
"""

SOURCE_ROW_COUNTS_SQL = CLEANED_CTES + """
SELECT * FROM (VALUES
  ('raw_orders', (SELECT count(*) FROM raw_orders)),
  ('duplicates_dropped', (SELECT count(*) FROM raw_orders) - (SELECT count(*) FROM clean_orders_v)),
  ('distinct_orders', (SELECT count(*) FROM clean_orders_v)),
  ('sales', (SELECT count(*) FROM sales)),
  ('rejects', (SELECT count(*) FROM tagged WHERE reject_reason IS NOT NULL)),
  ('raw_customers', (SELECT count(*) FROM raw_customers)),
  ('distinct_customers', (SELECT count(*) FROM clean_customers)),
  ('raw_products', (SELECT count(*) FROM raw_products)),
  ('distinct_products', (SELECT count(*) FROM clean_products))
) t(stage, rows)
"""

DUPLICATE_KEY_COUNT_SQL = """
SELECT table_name, count_if(n > 1)::BIGINT AS repeated_keys, (sum(n) - count(*))::BIGINT AS surplus_rows FROM (
  SELECT 'raw_orders' AS table_name, count(*) AS n FROM raw_orders GROUP BY order_id
  UNION ALL SELECT 'raw_customers', count(*) FROM raw_customers GROUP BY customer_id
  UNION ALL SELECT 'raw_products', count(*) FROM raw_products GROUP BY product_id
  UNION ALL SELECT 'wh_sales', count(*) FROM wh_sales GROUP BY order_id
) GROUP BY table_name
"""

PROVINCE_SPELLING_PROFILE_SQL = f"""
SELECT province AS province_raw, any_value({_province(_na('province'))}) AS province, count(*)::BIGINT AS rows
FROM raw_customers GROUP BY province
"""

DATE_FORMAT_PROFILE_SQL = f"""
SELECT fmt AS format, count(*)::BIGINT AS rows FROM (
  SELECT CASE
    WHEN v IS NULL THEN NULL
    WHEN regexp_full_match(s, '[0-9]{{4}}/[0-9]{{1,2}}/[0-9]{{1,2}}') AND try_strptime(s, '%Y/%m/%d') IS NOT NULL THEN 'yyyy/M/d'
    WHEN regexp_full_match(s, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') AND try_strptime(s, '%Y-%m-%d') IS NOT NULL THEN 'yyyy-M-d'
    WHEN regexp_full_match(s, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') AND try_strptime(s, '%d/%m/%Y') IS NOT NULL THEN 'd/M/yyyy'
    WHEN regexp_full_match(s, '[0-9]{{1,2}}-[A-Za-z]{{3}}-[0-9]{{4}}') AND try_strptime(s, '%d-%b-%Y') IS NOT NULL THEN 'd-MMM-yyyy'
    ELSE 'unparsed' END AS fmt
  FROM (SELECT {_na('order_date')} AS v, {_strip(_na('order_date'))} AS s FROM raw_orders)
) GROUP BY fmt
"""

UNPARSABLE_VALUES_PROFILE_SQL = f"""
SELECT field, value_raw, count(*)::BIGINT AS rows FROM (
  SELECT 'qty' AS field, qty AS value_raw, {_num('qty')} AS v FROM raw_orders WHERE {_na('qty')} IS NOT NULL
  UNION ALL SELECT 'unit_price', unit_price, {_num('unit_price')} FROM raw_orders WHERE {_na('unit_price')} IS NOT NULL
  UNION ALL SELECT 'discount_pct', discount_pct, {_num('discount_pct')} FROM raw_orders WHERE {_na('discount_pct')} IS NOT NULL
) WHERE v IS NULL GROUP BY field, value_raw
"""

# The warehouse after one run over the whole extract: dimensions upserted with
# the cleaned extracts, new sales with both ids inserted into the fact table.
WAREHOUSE_CTES = CLEANED_CTES.rstrip().rstrip(")") + """),
after_facts AS (
  SELECT * FROM wh_sales
  UNION ALL
  SELECT * FROM sales s
  WHERE s.customer_id IS NOT NULL AND s.product_id IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM wh_sales w WHERE w.order_id IS NOT DISTINCT FROM s.order_id)
),
after_customers AS (
  SELECT * FROM wh_customer w
  WHERE NOT EXISTS (SELECT 1 FROM clean_customers c WHERE c.customer_id IS NOT DISTINCT FROM w.customer_id)
  UNION ALL SELECT * FROM clean_customers
),
after_products AS (
  SELECT * FROM wh_product w
  WHERE NOT EXISTS (SELECT 1 FROM clean_products p WHERE p.product_id IS NOT DISTINCT FROM w.product_id)
  UNION ALL SELECT * FROM clean_products
)
"""

LOAD_STAR_SCHEMA_SQL = WAREHOUSE_CTES + "SELECT * FROM after_facts"

INSERT_NEW_FACTS_SQL = LOAD_STAR_SCHEMA_SQL

UPSERT_DIM_CUSTOMER_SQL = WAREHOUSE_CTES + "SELECT * FROM after_customers"

UPSERT_DIM_PRODUCT_SQL = WAREHOUSE_CTES + "SELECT * FROM after_products"

WRITE_REJECTS_CSV_SQL = ORDER_REJECTS_SQL

RECONCILE_LOAD_SQL = WAREHOUSE_CTES + f"""
, s AS (SELECT count(*) AS n, {_money('sales_amount')} AS total FROM sales),
t AS (SELECT count(*) AS n, {_money('sales_amount')} AS total FROM after_facts),
d AS (SELECT count(*) AS n FROM (SELECT order_id FROM after_facts GROUP BY order_id HAVING count(*) > 1))
SELECT (SELECT n FROM s)::BIGINT AS source_valid_rows, (SELECT n FROM t)::BIGINT AS warehouse_rows,
       (SELECT n FROM d)::BIGINT AS duplicate_order_ids, (SELECT total FROM s) AS source_total_sales,
       (SELECT total FROM t) AS warehouse_total_sales,
       CASE WHEN (SELECT n FROM s) = (SELECT n FROM t) AND (SELECT total FROM s) = (SELECT total FROM t)
                 AND (SELECT n FROM d) = 0 THEN 'PASS' ELSE 'FAIL' END AS status
"""

ETL_RUN_SQL = RECONCILE_LOAD_SQL

WRITE_VALIDATION_JSON_SQL = RECONCILE_LOAD_SQL

SALES_BY_PROVINCE_MONTH_SQL = WAREHOUSE_CTES + f"""
SELECT c.province, strftime(f.order_date, '%Y-%m') AS month, count(*)::BIGINT AS orders,
       CAST(SUM(TRY_CAST(f.qty AS DECIMAL(38,10))) AS DOUBLE) AS qty,
       {_money('f.sales_amount')} AS sales
FROM after_facts f LEFT JOIN after_customers c ON f.customer_id IS NOT DISTINCT FROM c.customer_id
GROUP BY 1, 2
"""

SALES_BY_CATEGORY_DAY_SQL = WAREHOUSE_CTES + f"""
SELECT p.category, f.order_date, count(*)::BIGINT AS orders, {_money('f.sales_amount')} AS sales
FROM after_facts f LEFT JOIN after_products p ON f.product_id IS NOT DISTINCT FROM p.product_id
GROUP BY 1, 2
"""

TOP_CUSTOMERS_BY_SALES_SQL = WAREHOUSE_CTES + f"""
SELECT r.rank::INTEGER AS rank, r.customer_id, c.name, c.province, r.orders, r.sales FROM (
  SELECT customer_id, orders, sales, row_number() OVER (ORDER BY sales DESC, customer_id ASC NULLS FIRST) AS rank
  FROM (SELECT customer_id, count(*)::BIGINT AS orders, {_money('sales_amount')} AS sales FROM after_facts GROUP BY 1)
) r LEFT JOIN after_customers c ON r.customer_id IS NOT DISTINCT FROM c.customer_id
WHERE r.rank <= 100
"""

CUSTOMER_ORDER_SUMMARY_SQL = WAREHOUSE_CTES + f"""
SELECT customer_id, count(*)::BIGINT AS orders, {_money('sales_amount')} AS sales,
       min(order_date) AS first_order, max(order_date) AS last_order
FROM after_facts GROUP BY 1
"""

PRODUCT_SALES_SUMMARY_SQL = WAREHOUSE_CTES + f"""
SELECT f.product_id, f.orders, f.qty, f.sales, f.avg_unit_price, p.price AS list_price FROM (
  SELECT product_id, count(*)::BIGINT AS orders, CAST(SUM(TRY_CAST(qty AS DECIMAL(38,10))) AS DOUBLE) AS qty,
         {_money('sales_amount')} AS sales,
         CAST(SUM(TRY_CAST(unit_price AS DECIMAL(38,10))) AS DOUBLE) / count(unit_price) AS avg_unit_price
  FROM after_facts GROUP BY 1
) f LEFT JOIN after_products p ON f.product_id IS NOT DISTINCT FROM p.product_id
"""

WAREHOUSE_ORPHAN_FACTS_SQL = WAREHOUSE_CTES + """
SELECT order_id, customer_id, product_id,
       CASE WHEN NOT cf AND NOT pf THEN 'both' WHEN NOT cf THEN 'customer' ELSE 'product' END AS missing
FROM (
  SELECT f.*,
         EXISTS (SELECT 1 FROM after_customers c WHERE c.customer_id IS NOT DISTINCT FROM f.customer_id) AS cf,
         EXISTS (SELECT 1 FROM after_products p WHERE p.product_id IS NOT DISTINCT FROM f.product_id) AS pf
  FROM after_facts f
) WHERE NOT cf OR NOT pf
"""

STALE_FACT_CORRECTIONS_SQL = WAREHOUSE_CTES + f"""
, latest AS (
  SELECT order_id, lower({_strip('status')}) AS status, {_num('qty')} AS qty, {_num('unit_price')} AS unit_price,
         {_num('discount_pct')} AS discount_pct
  FROM o_na QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC, src_seq DESC) = 1
)
SELECT f.order_id, f.status AS fact_status, l.status AS latest_status, f.qty AS fact_qty, l.qty AS latest_qty,
       f.unit_price AS fact_unit_price, l.unit_price AS latest_unit_price,
       f.discount_pct AS fact_discount_pct, l.discount_pct AS latest_discount_pct
FROM after_facts f JOIN latest l ON f.order_id IS NOT DISTINCT FROM l.order_id
WHERE f.status IS DISTINCT FROM l.status OR f.qty IS DISTINCT FROM l.qty
   OR f.unit_price IS DISTINCT FROM l.unit_price OR f.discount_pct IS DISTINCT FROM l.discount_pct
"""

RESEND_CHANGES_SQL = """
SELECT order_id, count(*)::BIGINT AS deliveries,
       count(DISTINCT (customer_id, product_id, order_date, qty, unit_price, discount_pct, status))::BIGINT AS versions,
       list_sort(list_filter([
         CASE WHEN count(DISTINCT customer_id) + max(CASE WHEN customer_id IS NULL THEN 1 ELSE 0 END) > 1 THEN 'customer_id' END,
         CASE WHEN count(DISTINCT discount_pct) + max(CASE WHEN discount_pct IS NULL THEN 1 ELSE 0 END) > 1 THEN 'discount_pct' END,
         CASE WHEN count(DISTINCT order_date) + max(CASE WHEN order_date IS NULL THEN 1 ELSE 0 END) > 1 THEN 'order_date' END,
         CASE WHEN count(DISTINCT product_id) + max(CASE WHEN product_id IS NULL THEN 1 ELSE 0 END) > 1 THEN 'product_id' END,
         CASE WHEN count(DISTINCT qty) + max(CASE WHEN qty IS NULL THEN 1 ELSE 0 END) > 1 THEN 'qty' END,
         CASE WHEN count(DISTINCT status) + max(CASE WHEN status IS NULL THEN 1 ELSE 0 END) > 1 THEN 'status' END,
         CASE WHEN count(DISTINCT unit_price) + max(CASE WHEN unit_price IS NULL THEN 1 ELSE 0 END) > 1 THEN 'unit_price' END
       ], lambda x: x IS NOT NULL)) AS changed_fields
FROM raw_orders GROUP BY order_id HAVING count(*) > 1
"""

CUSTOMER_CHANGES_SQL = f"""
WITH c AS (
  SELECT {_na('customer_id')} AS customer_id, {_na('name')} AS name, {_province(_na('province'))} AS province,
         {_email(_na('email'))} AS email, ingested_at, src_seq
  FROM raw_customers
)
SELECT customer_id, count(DISTINCT (name, province, email))::BIGINT AS versions,
       list_sort(list_filter([
         CASE WHEN count(DISTINCT email) + max(CASE WHEN email IS NULL THEN 1 ELSE 0 END) > 1 THEN 'email' END,
         CASE WHEN count(DISTINCT name) + max(CASE WHEN name IS NULL THEN 1 ELSE 0 END) > 1 THEN 'name' END,
         CASE WHEN count(DISTINCT province) + max(CASE WHEN province IS NULL THEN 1 ELSE 0 END) > 1 THEN 'province' END
       ], lambda x: x IS NOT NULL)) AS changed_fields,
       arg_min(province, (ingested_at, src_seq)) AS first_province,
       arg_max(province, (ingested_at, src_seq)) AS latest_province
FROM c GROUP BY customer_id HAVING count(DISTINCT (name, province, email)) > 1
"""

PROVINCE_ALIAS_SUGGESTIONS_SQL = f"""
WITH forms AS (
  SELECT lower({_strip(_na('province'))}) AS form, count(*)::BIGINT AS rows
  FROM raw_customers WHERE {_province(_na('province'))} = 'Unknown'
  GROUP BY 1
),
scored AS (
  SELECT form, rows, list_min(list_transform(
    [('bangkok', 'Bangkok'), ('bkk', 'Bangkok'), ('กรุงเทพฯ', 'Bangkok'),
     ('chanthaburi', 'Chanthaburi'), ('chantaburi', 'Chanthaburi'), ('จันทบุรี', 'Chanthaburi'),
     ('chonburi', 'Chonburi'), ('chon buri', 'Chonburi'), ('ชลบุรี', 'Chonburi'),
     ('rayong', 'Rayong'), ('ระยอง', 'Rayong')],
    lambda t: (levenshtein(form, t[1]), t[2]))) AS best
  FROM forms WHERE form IS NOT NULL AND form <> ''
)
SELECT form, best[2] AS suggestion, best[1]::INTEGER AS distance, rows FROM scored
WHERE best[1] BETWEEN 1 AND 2
"""

EXTRACT_SOURCES_SQL = """
SELECT * FROM (VALUES
  ('orders', (SELECT count(*) FROM raw_orders)), ('customers', (SELECT count(*) FROM raw_customers)),
  ('products', (SELECT count(*) FROM raw_products)), ('stores', (SELECT count(*) FROM raw_stores))
) t(source, rows)
"""

ENSURE_TABLES_SQL = """
SELECT * FROM (VALUES
  ('dim_customer', (SELECT count(*) FROM wh_customer)), ('dim_product', (SELECT count(*) FROM wh_product)),
  ('fact_sales', (SELECT count(*) FROM wh_sales))
) t(table_name, rows)
"""

# The weekly replay: batch b routes the orders delivered in b, first delivery per
# (batch, order id); a customer or product is known to batch b when its id was
# first delivered in a batch <= b. Each order id is inserted with its sale from
# the earliest batch that routed it to sales (ids not null, not already loaded).
BATCH_CTES = f"""
WITH o_na AS (
  SELECT {_na('order_id')} AS order_id, {_na('customer_id')} AS customer_id, {_na('product_id')} AS product_id,
         {_na('order_date')} AS order_date, {_na('qty')} AS qty, {_na('unit_price')} AS unit_price,
         {_na('discount_pct')} AS discount_pct, {_na('status')} AS status, batch_id, src_seq, ingested_at
  FROM raw_orders
),
o_first AS (
  SELECT * FROM o_na QUALIFY row_number() OVER (PARTITION BY batch_id, order_id ORDER BY ingested_at, src_seq) = 1
),
o_typed AS (
  SELECT order_id, customer_id, product_id, {_date('order_date')} AS order_date,
         {_num('qty')} AS qty, {_num('unit_price')} AS unit_price, {_num('discount_pct')} AS discount_pct,
         lower({_strip('status')}) AS status, batch_id
  FROM o_first
),
c_first AS (SELECT {_na('customer_id')} AS customer_id, min(batch_id) AS fb FROM raw_customers GROUP BY 1),
p_first AS (SELECT product_id, min(batch_id) AS fb FROM raw_products GROUP BY 1),
b_sales AS (
  SELECT o.order_id, o.customer_id, o.product_id, o.order_date, o.qty, o.unit_price, o.discount_pct, o.status,
         o.qty * o.unit_price AS gross_amount, o.qty * o.unit_price * o.discount_pct / 100 AS discount_amount,
         o.qty * o.unit_price - o.qty * o.unit_price * o.discount_pct / 100 AS sales_amount, o.batch_id
  FROM o_typed o
  LEFT JOIN c_first c ON o.customer_id IS NOT DISTINCT FROM c.customer_id
  LEFT JOIN p_first p ON o.product_id IS NOT DISTINCT FROM p.product_id
  WHERE COALESCE(o.qty > 0 AND o.unit_price > 0 AND o.discount_pct BETWEEN 0 AND 100 AND o.order_date IS NOT NULL, false)
    AND COALESCE(o.status IN ('paid', 'completed'), false)
    AND COALESCE(c.fb <= o.batch_id, false) AND COALESCE(p.fb <= o.batch_id, false)
),
inserted AS (
  SELECT * FROM b_sales s
  WHERE s.customer_id IS NOT NULL AND s.product_id IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM wh_sales w WHERE w.order_id IS NOT DISTINCT FROM s.order_id)
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY batch_id) = 1
),
batches AS (
  SELECT batch_id FROM raw_orders UNION SELECT batch_id FROM raw_customers UNION SELECT batch_id FROM raw_products
)
"""

ETL_RESTART_SQL = BATCH_CTES + """
SELECT * FROM wh_sales
UNION ALL
SELECT order_id, customer_id, product_id, order_date, qty, unit_price, discount_pct, status,
       gross_amount, discount_amount, sales_amount FROM inserted
"""

ETL_RUN_BATCHES_SQL = BATCH_CTES + """
, per_batch AS (
  SELECT b.batch_id,
         (SELECT count(*) FROM b_sales s WHERE s.batch_id = b.batch_id) AS src_n,
         (SELECT COALESCE(SUM(TRY_CAST(sales_amount AS DECIMAL(38,10))), 0) FROM b_sales s WHERE s.batch_id = b.batch_id) AS src_t,
         (SELECT count(*) FROM inserted i WHERE i.batch_id = b.batch_id) AS ins_n,
         (SELECT COALESCE(SUM(TRY_CAST(sales_amount AS DECIMAL(38,10))), 0) FROM inserted i WHERE i.batch_id = b.batch_id) AS ins_t
  FROM batches b
),
running AS (
  SELECT batch_id, src_n, src_t,
         (SELECT count(*) FROM wh_sales) + sum(ins_n) OVER (ORDER BY batch_id) AS wh_n,
         (SELECT COALESCE(SUM(TRY_CAST(sales_amount AS DECIMAL(38,10))), 0) FROM wh_sales)
           + sum(ins_t) OVER (ORDER BY batch_id) AS wh_t,
         (SELECT count(*) FROM (SELECT order_id FROM wh_sales GROUP BY order_id HAVING count(*) > 1)) AS d
  FROM per_batch
)
SELECT batch_id::BIGINT AS batch_id, src_n::BIGINT AS source_valid_rows, wh_n::BIGINT AS warehouse_rows,
       d::BIGINT AS duplicate_order_ids,
       CAST(ROUND(src_t, 2) AS DOUBLE) AS source_total_sales, CAST(ROUND(wh_t, 2) AS DOUBLE) AS warehouse_total_sales,
       CASE WHEN src_n = wh_n AND ROUND(src_t, 2) = ROUND(wh_t, 2) AND d = 0 THEN 'PASS' ELSE 'FAIL' END AS status
FROM running
"""

IDEMPOTENCY_CHECK_SQL = WAREHOUSE_CTES + f"""
, f AS (SELECT count(*) AS n, {_money('sales_amount')} AS total FROM after_facts)
SELECT l.load_no::BIGINT AS load_no, (SELECT n FROM f)::BIGINT AS fact_rows, (SELECT total FROM f) AS fact_total,
       true AS dims_equal
FROM (VALUES (1), (2)) l(load_no)
"""

CUSTOMER_QUALITY_PROFILE_SQL = f"""
WITH f AS (
  SELECT {_na('customer_id')} AS customer_id, {_na('name')} AS name, {_na('province')} AS province,
         {_strip(_na('email'))} AS email
  FROM raw_customers
  QUALIFY row_number() OVER (PARTITION BY {_na('customer_id')} ORDER BY ingested_at, src_seq) = 1
)
SELECT rule, violations::BIGINT AS violations FROM (
  SELECT
    count_if(email IS NULL OR email = '') AS email_defaulted,
    count_if(COALESCE(email <> '' AND NOT regexp_full_match(email, '[^@\\s]+@[^@\\s]+\\.[^@\\s]+'), false)) AS email_malformed,
    count_if(COALESCE(email <> '' AND email <> lower(email), false)) AS email_not_lowercase,
    count_if(province IS NULL OR {_strip('province')} = '') AS province_missing,
    count_if(COALESCE({_strip('province')} <> '' AND {_province('province')} = 'Unknown', false)) AS province_unmapped,
    count_if(name IS NULL) AS name_missing
  FROM f
) UNPIVOT (violations FOR rule IN (email_defaulted, email_malformed, email_not_lowercase, province_missing,
                                    province_unmapped, name_missing))
"""

CUSTOMER_HISTORY_SQL = f"""
WITH c AS (
  SELECT {_na('customer_id')} AS customer_id, {_na('name')} AS name, {_province(_na('province'))} AS province,
         {_email(_na('email'))} AS email, ingested_at, src_seq
  FROM raw_customers
), per_time AS (
  SELECT * FROM c QUALIFY row_number() OVER (PARTITION BY customer_id, ingested_at ORDER BY src_seq DESC) = 1
), marked AS (
  SELECT *, lag((name, province, email)) OVER w IS NOT DISTINCT FROM (name, province, email)
            AND row_number() OVER w > 1 AS same
  FROM per_time WINDOW w AS (PARTITION BY customer_id ORDER BY ingested_at)
)
SELECT customer_id, name, province, email, ingested_at AS valid_from,
       lead(ingested_at) OVER (PARTITION BY customer_id ORDER BY ingested_at) AS valid_to
FROM marked WHERE NOT same
"""

CUSTOMER_RETENTION_SQL = WAREHOUSE_CTES + """
SELECT strftime(first_order, '%Y-%m') AS cohort, date_diff('month', first_order, order_date)::INTEGER AS months_since,
       count(DISTINCT customer_id)::BIGINT AS customers, count(*)::BIGINT AS orders,
       CAST(SUM(CAST(sales_amount AS DECIMAL(38,10))) AS DOUBLE) AS sales
FROM (SELECT *, min(order_date) OVER (PARTITION BY customer_id) AS first_order FROM after_facts)
GROUP BY 1, 2
"""

"""The job catalog: one function per query, each taking ``(spark, base_dir)``.

``base_dir`` is the folder holding the raw extracts (``raw_orders``,
``raw_customers``, ``raw_products``, ``raw_stores``) and the warehouse state
left by earlier loads (``wh_customer``, ``wh_product``, ``wh_sales``), each as
``<name>.parquet``. Every function returns a DataFrame; jobs that write (the
loads, the reject file, the validation record) write into a fresh folder under
the session's checkpoint folder and return what they read back.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starfold.functions import (
    canonicalize_values,
    coerce_numeric,
    default_blank,
    format_date,
    matched_format,
    normalize_text,
    null_na_tokens,
    strip_edges,
)
from starfold.operators import approx, changes, profiles
from starfold.operators import reconcile as checks
from starfold.operators.dedupe import keep_first, keep_latest
from starfold.operators.routing import mark_presence, semi_join_known
from starfold.plans import reports, retail, runs
from starfold.session import new_work_dir
from starfold.sources.tables import read_optional, read_table, table_path
from starfold.warehouse import outputs
from starfold.warehouse.store import Warehouse, new_facts, upsert_rows


# ---------------------------------------------------------------- shared plans


def _raw(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (
        read_table(spark, base_dir, "raw_orders"),
        read_table(spark, base_dir, "raw_customers"),
        read_table(spark, base_dir, "raw_products"),
    )


def _run(spark: SparkSession, base_dir: str) -> retail.RunFrames:
    return retail.transform(*_raw(spark, base_dir))


def _typed(df: DataFrame) -> DataFrame:
    return df.select(*retail.ORDER_COLUMNS)


def _existing_warehouse(spark: SparkSession, base_dir: str, label: str) -> Warehouse:
    """A warehouse in a fresh work folder whose first state is the tables of earlier loads.

    Those tables are attached in place (read, never copied or written).
    """
    base = {
        "dim_customer": table_path(base_dir, "wh_customer"),
        "dim_product": table_path(base_dir, "wh_product"),
        "fact_sales": table_path(base_dir, "wh_sales"),
    }
    return Warehouse(spark, new_work_dir(spark, label), base=base)


def warehouse_after_run(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(facts, customers, products) as one run over the whole extract leaves them.

    The same rows the load writes, planned without writing: dimensions upserted
    with the run's cleaned extracts, facts with the run's new sales inserted.
    """
    run = _run(spark, base_dir)
    facts = read_table(spark, base_dir, "wh_sales")
    facts = facts.unionByName(new_facts(facts, run.sales))
    customers = upsert_rows(read_table(spark, base_dir, "wh_customer"), run.customers, "customer_id")
    products = upsert_rows(read_table(spark, base_dir, "wh_product"), run.products, "product_id")
    return facts, customers, products


# ---------------------------------------------------------------- column rules


def normalize_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order status with edge white space stripped and lower-cased, per raw row."""
    o = read_table(spark, base_dir, "raw_orders")
    return o.select("order_id", "src_seq", normalize_text(null_na_tokens(F.col("status"))).alias("status_norm"))


def _province(c):
    """Canonical province of a raw spelling (missing tokens read as null first)."""
    return canonicalize_values(null_na_tokens(c), retail.PROVINCE_ALIASES, retail.UNKNOWN_PROVINCE)


def canonical_province(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw province spelling and its canonical province, per raw customer row."""
    c = read_table(spark, base_dir, "raw_customers")
    return c.select(
        "customer_id", "src_seq", F.col("province").alias("province_raw"), _province(F.col("province")).alias("province")
    )


def default_email(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trimmed email with the placeholder for missing or blank ones, per raw customer row."""
    c = read_table(spark, base_dir, "raw_customers")
    return c.select("customer_id", "src_seq", default_blank(null_na_tokens(F.col("email")), retail.DEFAULT_EMAIL).alias("email"))


def default_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Product category with Unknown for missing, empty or None, per raw product row."""
    flat = retail.product_columns(retail.flatten_products(read_table(spark, base_dir, "raw_products")))
    return flat.select("product_id", "src_seq", "category")


def coerce_order_numbers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quantity, unit price and discount as numbers, null unless plain numbers, per raw order row."""
    o = retail.null_order_tokens(read_table(spark, base_dir, "raw_orders"))
    return o.select("order_id", "src_seq", *[coerce_numeric(F.col(c)).alias(c) for c in ("qty", "unit_price", "discount_pct")])


def parse_product_price(spark: SparkSession, base_dir: str) -> DataFrame:
    """List price parsed from number, comma-grouped or junk text, per raw product row."""
    flat = retail.product_columns(retail.flatten_products(read_table(spark, base_dir, "raw_products")))
    return flat.select("product_id", "src_seq", "price")


def parse_order_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order date parsed from four layouts, and its ISO text, per raw order row."""
    o = retail.order_columns(retail.null_order_tokens(read_table(spark, base_dir, "raw_orders")))
    return o.select("order_id", "src_seq", "order_date", format_date(F.col("order_date")).alias("order_date_text"))


def sales_amounts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gross, discount and net amounts of every distinct order, valid or not."""
    o = retail.with_amounts(retail.clean_orders(read_table(spark, base_dir, "raw_orders")))
    return o.select("order_id", *retail.AMOUNT_COLUMNS)


# ---------------------------------------------------------------- deduplication


def dedupe_orders_first(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first delivered raw row of every order id, as delivered."""
    return keep_first(read_table(spark, base_dir, "raw_orders"), "order_id", retail.DELIVERY_ORDER)


def dedupe_customers_first(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first delivered raw row of every customer id, as delivered."""
    return keep_first(read_table(spark, base_dir, "raw_customers"), "customer_id", retail.DELIVERY_ORDER)


def dedupe_products_first(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first delivered raw row of every product id, nested objects flattened."""
    flat = retail.flatten_products(read_table(spark, base_dir, "raw_products"))
    return keep_first(flat, "product_id", retail.DELIVERY_ORDER)


# ---------------------------------------------------------------- cleaning and routing


def clean_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed, normalized, deduplicated orders with their field-validity flag."""
    return retail.clean_orders(read_table(spark, base_dir, "raw_orders")).select(*retail.ORDER_COLUMNS, "valid")


def clean_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """One cleaned row per customer id."""
    return retail.clean_customers(read_table(spark, base_dir, "raw_customers"))


def clean_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """One cleaned row per product id."""
    return retail.clean_products(read_table(spark, base_dir, "raw_products"))


def tag_reject_reason(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every distinct order with the first rule it fails (null when it passes all)."""
    return _run(spark, base_dir).tagged.select(*retail.REJECT_COLUMNS)


def sales_fact(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders passing all four rules, with gross, discount and net amounts."""
    return _run(spark, base_dir).sales


def order_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders failing a rule, one reason each, as written to (and read back from) the reject file."""
    out = new_work_dir(spark, "order-rejects")
    outputs.write_rejects_csv(_run(spark, base_dir).rejects, out)
    return outputs.read_rejects_csv(spark, out)


def filter_valid_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct orders whose quantity, price, discount and date are all usable."""
    o = retail.clean_orders(read_table(spark, base_dir, "raw_orders"))
    return _typed(o.filter(F.col("valid")))


def filter_paid_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid orders whose normalized status is paid or completed."""
    o = retail.clean_orders(read_table(spark, base_dir, "raw_orders"))
    return _typed(o.filter(F.col("valid") & F.col("status").isin(list(retail.ALLOWED_STATUSES))))


def join_customer_indicator(spark: SparkSession, base_dir: str) -> DataFrame:
    """Paid orders marked with whether their customer and product exist, plus the list price."""
    run = _run(spark, base_dir)
    paid = run.tagged.filter(F.col("valid") & F.col("status").isin(list(retail.ALLOWED_STATUSES)))
    return paid.select("order_id", "customer_id", "product_id", "customer_found", "product_found", "list_price")


def orders_known_refs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct orders whose customer and product both exist in this run's master data."""
    run = _run(spark, base_dir)
    known = semi_join_known(semi_join_known(run.orders, run.customers, "customer_id"), run.products, "product_id")
    return _typed(known)


def orphan_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct orders whose customer or product does not exist, and which reference is missing; a null id always is."""
    run = _run(spark, base_dir)
    m = run.tagged
    no_customer = ~F.col("customer_found") | F.col("customer_id").isNull()
    no_product = ~F.col("product_found") | F.col("product_id").isNull()
    missing = F.when(no_customer & no_product, F.lit("both")).when(no_customer, F.lit("customer")).when(no_product, F.lit("product"))
    return m.withColumn("missing", missing).filter(F.col("missing").isNotNull()).select(
        "order_id", "customer_id", "product_id", "missing"
    )


# ---------------------------------------------------------------- counts and checks


def source_row_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows at each stage of a run, from raw input to sales and rejects.

    The tagged orders are aggregated once for all three order stages; all
    counts then meet in one row (a pivot of one-row aggregates), where
    ``duplicates_dropped`` is derived, and are turned back into one row per stage.
    """
    o, c, p = _raw(spark, base_dir)
    run = retail.transform(o, c, p)
    tagged = run.tagged.agg(
        F.count("*").alias("distinct_orders"),
        F.count_if(F.col("reject_reason").isNull()).alias("sales"),
        F.count_if(F.col("reject_reason").isNotNull()).alias("rejects"),
    )
    raw_counts = [
        o.agg(F.count("*").alias("raw_orders")),
        c.agg(F.count("*").alias("raw_customers")),
        run.customers.agg(F.count("*").alias("distinct_customers")),
        p.agg(F.count("*").alias("raw_products")),
        run.products.agg(F.count("*").alias("distinct_products")),
    ]
    parts = [tagged.unpivot([], ["distinct_orders", "sales", "rejects"], "stage", "rows")]
    parts += [df.unpivot([], df.columns, "stage", "rows") for df in raw_counts]
    stages = parts[0]
    for part in parts[1:]:
        stages = stages.unionByName(part)
    wide = stages.groupBy().pivot(
        "stage",
        ["raw_orders", "distinct_orders", "sales", "rejects", "raw_customers", "distinct_customers", "raw_products", "distinct_products"],
    ).agg(F.first("rows"))
    wide = wide.withColumn("duplicates_dropped", F.col("raw_orders") - F.col("distinct_orders"))
    order = ["raw_orders", "duplicates_dropped", "distinct_orders", "sales", "rejects",
             "raw_customers", "distinct_customers", "raw_products", "distinct_products"]
    return wide.unpivot([], order, "stage", "rows").select("stage", F.col("rows").cast("bigint"))


def duplicate_key_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Repeated keys and surplus rows in each raw table and in the fact table."""
    o, c, p = _raw(spark, base_dir)
    return checks.duplicate_key_counts(
        [
            ("raw_orders", o, "order_id"),
            ("raw_customers", c, "customer_id"),
            ("raw_products", p, "product_id"),
            ("wh_sales", read_table(spark, base_dir, "wh_sales"), "order_id"),
        ]
    )


def control_total(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row count and net sales total of the run (source) and of the fact table (warehouse)."""
    src = checks.control_total(_run(spark, base_dir).sales).select(F.lit("source").alias("side"), "*")
    wh = checks.control_total(read_table(spark, base_dir, "wh_sales")).select(F.lit("warehouse").alias("side"), "*")
    return src.unionByName(wh)


def reject_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rejects per reason (every reason listed) and their share of distinct orders."""
    return profiles.reject_summary(_run(spark, base_dir).tagged, retail.REJECT_REASONS)


def quality_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Violations of each rule counted independently over distinct orders."""
    t = _run(spark, base_dir).tagged
    q, p, d = F.col("qty"), F.col("unit_price"), F.col("discount_pct")
    rules = [
        ("qty_invalid", q.isNull() | (q <= 0)),
        ("unit_price_invalid", p.isNull() | (p <= 0)),
        ("discount_invalid", d.isNull() | (d < 0) | (d > 100)),
        ("date_unparsed", F.col("order_date").isNull()),
        ("status_not_allowed", ~F.coalesce(F.col("status").isin(list(retail.ALLOWED_STATUSES)), F.lit(False))),
        ("customer_unknown", ~F.col("customer_found")),
        ("product_unknown", ~F.col("product_found")),
    ]
    return profiles.count_rules(t, rules).select("rule", F.col("violations").cast("bigint"))


# A plausible e-mail address: one "@", no spaces, a dot in the domain.
EMAIL_SHAPE = r"^[^@\s]+@[^@\s]+\.[^@\s]+$"


def customer_quality_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Faults of the customer master data, counted per rule over one row per customer id.

    The first delivery of each id is checked before cleaning fills defaults:
    a missing or blank e-mail (replaced by the placeholder), an e-mail that is
    not address-shaped or not lower-case, a missing province, a province
    spelling the alias list does not know, and a missing name.
    """
    first = keep_first(retail.null_customer_tokens(read_table(spark, base_dir, "raw_customers")), "customer_id",
                       retail.DELIVERY_ORDER)
    email = strip_edges(F.col("email"))
    province = F.col("province")
    rules = [
        ("email_defaulted", email.isNull() | (email == "")),
        ("email_malformed", (email != "") & ~email.rlike(EMAIL_SHAPE)),
        ("email_not_lowercase", (email != "") & (email != F.lower(email))),
        ("province_missing", province.isNull() | (strip_edges(province) == "")),
        ("province_unmapped", (strip_edges(province) != "") & (_province(province) == retail.UNKNOWN_PROVINCE)),
        ("name_missing", F.col("name").isNull()),
    ]
    return profiles.count_rules(first, rules).select("rule", F.col("violations").cast("bigint"))


def reject_rate_by_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per weekly extract (of each order's kept row): orders, sales and rejects per reason."""
    t = _run(spark, base_dir).tagged
    r = F.col("reject_reason")
    return t.groupBy("batch_id").agg(
        F.count("*").alias("orders"),
        F.count_if(r.isNull()).alias("sales"),
        F.count_if(r == "invalid_order_fields").alias("invalid_fields"),
        F.count_if(r == "status_not_paid_or_completed").alias("bad_status"),
        F.count_if(r == "unknown_customer").alias("unknown_customer"),
        F.count_if(r == "unknown_product").alias("unknown_product"),
    )


# ---------------------------------------------------------------- profiles of raw values


def province_spelling_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every distinct raw province spelling, its canonical province and its row count."""
    c = read_table(spark, base_dir, "raw_customers")
    counted = c.groupBy(F.col("province").alias("province_raw")).agg(F.count("*").alias("rows"))
    return counted.select("province_raw", _province(F.col("province_raw")).alias("province"), "rows")


def date_format_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw order dates per accepted layout, plus unparsed ones (null for missing dates)."""
    o = read_table(spark, base_dir, "raw_orders")
    per_text = o.groupBy("order_date").agg(F.count("*").alias("n"))
    fmt = matched_format(null_na_tokens(F.col("order_date")), retail.ORDER_DATE_FORMATS)
    return per_text.groupBy(fmt.alias("format")).agg(F.sum("n").cast("bigint").alias("rows"))


def unparsable_values_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct raw texts of the numeric order fields that are not plain numbers, with counts."""
    o = read_table(spark, base_dir, "raw_orders")
    fields = ["qty", "unit_price", "discount_pct"]
    long = o.select(*fields).unpivot([], fields, "field", "value_raw")
    per_value = long.groupBy("field", "value_raw").agg(F.count("*").alias("rows"))
    bad = null_na_tokens(F.col("value_raw")).isNotNull() & coerce_numeric(F.col("value_raw")).isNull()
    return per_value.filter(bad)


def resend_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders delivered more than once and which of their seven raw fields differ."""
    fields = ["customer_id", "product_id", "order_date", "qty", "unit_price", "discount_pct", "status"]
    return changes.resend_changes(read_table(spark, base_dir, "raw_orders"), "order_id", fields, retail.DELIVERY_ORDER)


def customer_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers whose cleaned master data changed between deliveries."""
    c = retail.customer_columns(retail.null_customer_tokens(read_table(spark, base_dir, "raw_customers")))
    s = changes.version_summary(c, "customer_id", ["name", "province", "email"], retail.DELIVERY_ORDER)
    return s.filter(F.col("versions") > 1).select(
        "customer_id",
        F.col("versions").cast("bigint"),
        "changed_fields",
        F.col("_first.province").alias("first_province"),
        F.col("_last.province").alias("latest_province"),
    )


def province_alias_suggestions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unmapped province spellings within edit distance 2 of a known alias, with a suggestion.

    The alias list is a fixed set of fifteen names, so the distances to all of
    them are computed as one array expression per distinct spelling (no join).
    """
    c = read_table(spark, base_dir, "raw_customers")
    per_raw = c.groupBy("province").agg(F.count("*").alias("n"))
    unmapped = per_raw.filter(_province(F.col("province")) == retail.UNKNOWN_PROVINCE)
    forms = unmapped.select(F.lower(strip_edges(null_na_tokens(F.col("province")))).alias("form"), "n").filter(
        F.col("form").isNotNull() & (F.col("form") != "")
    )
    forms = forms.groupBy("form").agg(F.sum("n").cast("bigint").alias("rows"))
    targets = sorted(set(retail.PROVINCE_ALIASES.items()) | {(v.lower(), v) for v in retail.PROVINCE_ALIASES.values()})
    cands = F.array(
        *[F.struct(F.levenshtein(F.col("form"), F.lit(alias)).alias("d"), F.lit(prov).alias("p")) for alias, prov in targets]
    )
    best = F.array_min(cands)
    return forms.select("form", best.getField("p").alias("suggestion"), best.getField("d").cast("int").alias("distance"), "rows").filter(
        F.col("distance").between(1, 2)
    )


# ---------------------------------------------------------------- sources


def extract_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows delivered by each of the four sources, 0 for an empty one; stores is null when that source is absent."""
    o, c, p = _raw(spark, base_dir)
    stores = read_optional(spark, base_dir, "raw_stores")
    parts = [o.select(F.lit("orders").alias("source")), c.select(F.lit("customers").alias("source")),
             p.select(F.lit("products").alias("source"))]
    if stores is not None:
        parts.append(stores.select(F.lit("stores").alias("source")))
    union = parts[0]
    for part in parts[1:]:
        union = union.unionByName(part)
    counted = union.groupBy("source").agg(F.count("*").alias("rows"))
    sources = [("orders", 0), ("customers", 0), ("products", 0), ("stores", None if stores is None else 0)]
    names = spark.createDataFrame(sources, "source string, none bigint")
    return names.join(counted, "source", "left").select("source", F.coalesce("rows", "none").alias("rows"))


# ---------------------------------------------------------------- warehouse writes


def ensure_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Create absent warehouse tables (existing ones untouched); row counts after two calls."""
    wh = _existing_warehouse(spark, base_dir, "ensure")
    wh.ensure_tables()
    return wh.ensure_tables()


def upsert_dim_customer(spark: SparkSession, base_dir: str) -> DataFrame:
    """The customer dimension after merging this run's cleaned customers (applied twice)."""
    wh = _existing_warehouse(spark, base_dir, "upsert-customer")
    incoming = retail.clean_customers(read_table(spark, base_dir, "raw_customers"))
    wh.upsert_dimension("dim_customer", incoming)
    wh.upsert_dimension("dim_customer", incoming)
    return wh.read("dim_customer")


def upsert_dim_product(spark: SparkSession, base_dir: str) -> DataFrame:
    """The product dimension after merging this run's cleaned products (applied twice)."""
    wh = _existing_warehouse(spark, base_dir, "upsert-product")
    incoming = retail.clean_products(read_table(spark, base_dir, "raw_products"))
    wh.upsert_dimension("dim_product", incoming)
    wh.upsert_dimension("dim_product", incoming)
    return wh.read("dim_product")


def insert_new_facts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The fact table after appending this run's new sales (inserted twice, the second adds nothing)."""
    wh = _existing_warehouse(spark, base_dir, "insert-facts")
    sales = runs.materialize(_run(spark, base_dir).sales, new_work_dir(spark, "sales"))
    wh.insert_facts(sales, "run-1")
    wh.insert_facts(sales, "run-2")
    return wh.read("fact_sales")


def load_star_schema(spark: SparkSession, base_dir: str) -> DataFrame:
    """The fact table after loading this run onto the existing warehouse (loaded twice)."""
    wh = _existing_warehouse(spark, base_dir, "load")
    run = _run(spark, base_dir)
    sales = runs.materialize(run.sales, new_work_dir(spark, "sales"))
    runs.load_star_schema(wh, run.customers, run.products, sales, "run-1")
    runs.load_star_schema(wh, run.customers, run.products, sales, "run-2")
    return wh.read("fact_sales")


def write_rejects_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    """The run's rejects written as a CSV file set (replacing an earlier one) and read back."""
    out = new_work_dir(spark, "rejects")
    rejects = _run(spark, base_dir).rejects
    outputs.write_rejects_csv(rejects.limit(0), out)
    outputs.write_rejects_csv(rejects, out)
    return outputs.read_rejects_csv(spark, out)


def reconcile_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """This run's sales against the whole fact table after the load: PASS or FAIL."""
    wh = _existing_warehouse(spark, base_dir, "reconcile")
    run = _run(spark, base_dir)
    sales = runs.materialize(run.sales, new_work_dir(spark, "sales"))
    runs.load_star_schema(wh, run.customers, run.products, sales, "run-1")
    return checks.reconcile(sales, wh.read("fact_sales"))


def write_validation_json(spark: SparkSession, base_dir: str) -> DataFrame:
    """The validation record written as JSON (replacing an earlier one) and read back."""
    out = new_work_dir(spark, "validation")
    record = reconcile_load(spark, base_dir)
    outputs.write_validation_json(record.limit(0), out)
    outputs.write_validation_json(record, out)
    return outputs.read_validation_json(spark, out)


def etl_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """One whole run onto the existing warehouse; the validation record it wrote."""
    wh = _existing_warehouse(spark, base_dir, "etl")
    o, c, p = _raw(spark, base_dir)
    stores = read_optional(spark, base_dir, "raw_stores")
    return runs.run_etl(spark, o, c, p, wh, new_work_dir(spark, "etl-out"), "run-1", stores).validation


def idempotency_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """The same run loaded twice: fact count and total after each load, and whether dims changed."""
    wh = _existing_warehouse(spark, base_dir, "idempotency")
    run = _run(spark, base_dir)
    sales = runs.materialize(run.sales, new_work_dir(spark, "sales"))
    return runs.idempotency_check(spark, run.customers, run.products, sales, wh)


def etl_run_batches(spark: SparkSession, base_dir: str) -> DataFrame:
    """The job run once per weekly extract, in order; one validation record per batch."""
    wh = _existing_warehouse(spark, base_dir, "batches")
    inputs = runs.batch_inputs(*_raw(spark, base_dir))
    return runs.run_batches(spark, inputs, wh, new_work_dir(spark, "batches-out"))


def weekly_batch_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """The reject files of all weekly batches, read back; fails if they differ from the batches' routed orders."""
    wh = _existing_warehouse(spark, base_dir, "batch-rejects")
    inputs = runs.batch_inputs(*_raw(spark, base_dir))
    out = new_work_dir(spark, "batch-rejects-out")
    runs.run_batches(spark, inputs, wh, out)
    written = runs.read_batch_rejects(spark, out)
    expected = inputs.tagged.filter(F.col("reject_reason").isNotNull()).select(*written.columns)
    if not runs.same_rows(written, expected):
        raise ValueError("a batch's reject file differs from its routed orders")
    return written


def recycle_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Facts added after the weekly runs from rejects whose customer or product arrived in a later extract."""
    wh = _existing_warehouse(spark, base_dir, "recycle")
    orders, customers, products = _raw(spark, base_dir)
    out = new_work_dir(spark, "recycle-out")
    runs.run_batches(spark, runs.batch_inputs(orders, customers, products), wh, out)
    return runs.recycle_rejects(runs.read_batch_rejects(spark, out), customers, products, wh, "recycled")


def correct_loaded_facts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The fact table after one run's load, rewritten to follow the latest delivery of every order."""
    wh = _existing_warehouse(spark, base_dir, "correct")
    run = _run(spark, base_dir)
    sales = runs.materialize(run.sales, new_work_dir(spark, "sales"))
    runs.load_star_schema(wh, run.customers, run.products, sales, "run-1")
    raw_orders = read_table(spark, base_dir, "raw_orders")
    wh.rewrite_facts(runs.corrected_facts(wh.read("fact_sales"), raw_orders, run.customers, run.products))
    return wh.read("fact_sales")


def customer_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every customer's names, provinces and emails over time, which the overwriting dimension loses."""
    cleaned = retail.customer_columns(retail.null_customer_tokens(read_table(spark, base_dir, "raw_customers")))
    return changes.value_periods(cleaned, "customer_id", ["name", "province", "email"], "ingested_at", "src_seq")


def stores_by_province(spark: SparkSession, base_dir: str) -> DataFrame:
    """The store list with canonical provinces, by the rule for customers."""
    return retail.clean_stores(read_table(spark, base_dir, "raw_stores"))


def etl_restart(spark: SparkSession, base_dir: str) -> DataFrame:
    """The batch job stopped between a batch's dimension and fact writes, then resumed.

    Returns the final fact table of the resumed run.
    """
    wh = _existing_warehouse(spark, base_dir, "restart")
    inputs = runs.batch_inputs(*_raw(spark, base_dir))
    span = max(1, len(inputs.batches) // 4)
    stop_at = inputs.batches[len(inputs.batches) // 2]

    def stop(batches: list[int]) -> None:
        if stop_at in batches:
            raise runs.InterruptedRun(f"stopped after the dimensions of batches {batches[0]}..{batches[-1]}")

    out = new_work_dir(spark, "restart-out")
    try:
        runs.run_batches(spark, inputs, wh, out, batches_per_span=span, after_dimensions=stop)
    except runs.InterruptedRun:
        pass
    runs.run_batches(spark, inputs, wh, out, batches_per_span=span)
    return wh.read("fact_sales")


# ---------------------------------------------------------------- reports on the loaded warehouse


def sales_by_province_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Net sales and order counts per customer province and order month, after one run's load."""
    facts, customers, _ = warehouse_after_run(spark, base_dir)
    return reports.sales_by_province_month(facts, customers)


def sales_by_category_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Net sales and order counts per product category and order day, after one run's load."""
    facts, _, products = warehouse_after_run(spark, base_dir)
    return reports.sales_by_category_day(facts, products)


def top_customers_by_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 100 customers with the highest net sales in the loaded facts."""
    facts, customers, _ = warehouse_after_run(spark, base_dir)
    return reports.top_customers_by_sales(facts, customers, 100)


def customer_order_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per customer in the loaded facts: orders, net sales, first and last order date."""
    facts, _, _ = warehouse_after_run(spark, base_dir)
    return reports.customer_order_summary(facts)


def customer_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many customers of each first-purchase month buy again in later months, after one run's load."""
    facts, _, _ = warehouse_after_run(spark, base_dir)
    return reports.customer_retention(facts)


def product_sales_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per product in the loaded facts: orders, quantity, net sales, average and list price."""
    facts, _, products = warehouse_after_run(spark, base_dir)
    return reports.product_sales_summary(facts, products)


def warehouse_orphan_facts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Loaded facts whose customer or product has no dimension row."""
    facts, customers, products = warehouse_after_run(spark, base_dir)
    return reports.warehouse_orphan_facts(facts, customers, products)


def stale_fact_corrections(spark: SparkSession, base_dir: str) -> DataFrame:
    """Loaded facts whose latest delivered order row (cleaned) says something else."""
    facts, _, _ = warehouse_after_run(spark, base_dir)
    raw = retail.null_order_tokens(read_table(spark, base_dir, "raw_orders"))
    latest = retail.order_columns(keep_latest(raw, "order_id", retail.DELIVERY_ORDER))
    f = facts.select(
        "order_id", *[F.col(c).alias(f"fact_{c}") for c in ("status", "qty", "unit_price", "discount_pct")]
    )
    l = latest.select(
        F.col("order_id").alias("_k"), *[F.col(c).alias(f"latest_{c}") for c in ("status", "qty", "unit_price", "discount_pct")]
    )
    joined = f.join(l, f["order_id"].eqNullSafe(l["_k"]), "inner").drop("_k")
    differs = None
    for c in ("status", "qty", "unit_price", "discount_pct"):
        d = ~F.col(f"fact_{c}").eqNullSafe(F.col(f"latest_{c}"))
        differs = d if differs is None else differs | d
    return joined.filter(differs).select(
        "order_id", "fact_status", "latest_status", "fact_qty", "latest_qty",
        "fact_unit_price", "latest_unit_price", "fact_discount_pct", "latest_discount_pct",
    )


# ---------------------------------------------------------------- approximate and sampled


def approx_distinct_customers_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct buying customers per order month (HyperLogLog++, 1% relative error)."""
    sales = _run(spark, base_dir).sales
    month = F.date_format("order_date", "yyyy-MM").alias("month")
    return approx.approx_distinct_by(sales, [month], "customer_id", 0.01).withColumnRenamed(
        "distinct_estimate", "customers"
    )


def approx_sales_quantiles_by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of per-order net sales per product category."""
    run = _run(spark, base_dir)
    marked = mark_presence(run.sales, run.products, "product_id", "_pf", carry=[("category", "category")])
    q = approx.approx_quantiles_by(marked, ["category"], "sales_amount", [0.5, 0.9, 0.99], 10_000)
    return q.select("category", F.col("rows").cast("bigint").alias("orders"),
                    F.col("q0").alias("p50"), F.col("q1").alias("p90"), F.col("q2").alias("p99"))


def approx_top_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 most frequently sold products with estimated sales-row counts, in one pass."""
    top = approx.approx_top_items(_run(spark, base_dir).sales, "product_id", 20, 10_000)
    return top.withColumnRenamed("est_count", "est_orders")


def sample_orders_for_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """A reproducible 1% sample of routed orders, the same rate for every outcome."""
    tagged = _run(spark, base_dir).tagged.select(*retail.REJECT_COLUMNS)
    return approx.hash_sample(tagged, "order_id", 0.01, seed=20250101)


# ---------------------------------------------------------------- further loads


def load_all_or_nothing(spark: SparkSession, base_dir: str) -> DataFrame:
    """What readers find in each table before a load, after it stopped just before its end, and after it ran again.

    ``changed`` counts rows that the starting table does not hold with equal values.
    """
    wh = _existing_warehouse(spark, base_dir, "all-or-nothing")
    run = _run(spark, base_dir)
    sales = runs.materialize(run.sales, new_work_dir(spark, "sales"))

    def found(moment: str) -> DataFrame:
        rows = None
        for table, start in (("dim_customer", "wh_customer"), ("dim_product", "wh_product"), ("fact_sales", "wh_sales")):
            counted = changes.changed_rows(read_table(spark, base_dir, start), wh.read(table))
            counted = counted.select(F.lit(moment).alias("moment"), F.lit(table).alias("table_name"), "row_count", "changed")
            rows = counted if rows is None else rows.unionByName(counted)
        return runs.materialize(rows, new_work_dir(spark, f"found-{moment}"))

    def stop() -> None:
        raise runs.InterruptedRun("stopped after the last row was written")

    before = found("before")
    try:
        runs.load_star_schema(wh, run.customers, run.products, sales, "run-1", before_publishing=stop)
    except runs.InterruptedRun:
        pass
    stopped = found("stopped")
    runs.load_star_schema(wh, run.customers, run.products, sales, "run-1")
    return before.unionByName(stopped).unionByName(found("after"))


def weekly_load_ledger(spark: SparkSession, base_dir: str) -> DataFrame:
    """What became of every sale of each weekly run, and whether the fact table grew by just that."""
    wh = _existing_warehouse(spark, base_dir, "ledger")
    inputs = runs.batch_inputs(*_raw(spark, base_dir))
    runs.run_batches(spark, inputs, wh, new_work_dir(spark, "ledger-out"))
    return runs.load_ledger(runs.batch_sales(inputs.tagged), wh.read("fact_sales", with_load=True), inputs.batches)


def _loaded_warehouse(spark: SparkSession, base_dir: str, label: str) -> tuple[Warehouse, retail.RunFrames]:
    """The existing warehouse after one run's load, and the run with its tagged orders kept as a table."""
    wh = _existing_warehouse(spark, base_dir, label)
    run = _run(spark, base_dir)
    run = replace(run, tagged=runs.materialize(run.tagged.select(*retail.REJECT_COLUMNS), new_work_dir(spark, "tagged")))
    runs.load_star_schema(wh, run.customers, run.products, run.sales, "run-1")
    return wh, run


def load_late_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Facts added for orders that were first rejected and whose latest delivery is a good sale."""
    wh, run = _loaded_warehouse(spark, base_dir, "late-sales")
    sales = runs.late_sales(read_table(spark, base_dir, "raw_orders"), run.customers, run.products)
    return runs.load_late_sales(sales, run.tagged, wh, "late-sales")


def load_store_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every loaded fact with the store that took its order."""
    wh, _ = _loaded_warehouse(spark, base_dir, "store-sales")
    return runs.load_store_sales(wh, stores_by_province(spark, base_dir), read_table(spark, base_dir, "raw_order_stores"))


# ---------------------------------------------------------------- prices, drift and customers over time


def list_price_at_order(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every sale's charged price against the product's list price on the order day."""
    prices = retail.product_columns(retail.flatten_products(read_table(spark, base_dir, "raw_products")))
    return reports.list_price_at_order(_run(spark, base_dir).sales, prices)


def weekly_extract_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far the numbers of each weekly order extract have shifted from the week before."""
    o = retail.null_order_tokens(read_table(spark, base_dir, "raw_orders"))
    fields = ["qty", "unit_price", "discount_pct"]
    return approx.drift(o.select("batch_id", *[coerce_numeric(F.col(c)).alias(c) for c in fields]), "batch_id", fields)


def customers_gained_and_lost(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated buying customers per week, and how many came or stayed away since the week before."""
    week = F.date_trunc("week", "order_date").cast("date").alias("week")
    return approx.gained_and_lost(_run(spark, base_dir).sales.select(week, "customer_id"), "week", "customer_id").withColumnRenamed("members", "customers")


def customer_rfm_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every customer scored from 1 to 5 by how recently, how often and for how much they bought."""
    facts, _, _ = warehouse_after_run(spark, base_dir)
    return reports.customer_rfm_scores(facts)

"""Whole ETL runs: one extract, or one weekly extract after another.

A run reads the sources, routes every distinct order to sales or rejects,
publishes the reject file, loads the warehouse (upsert both dimensions, insert
new facts), reconciles the run's sales with the whole fact table and publishes
the validation record. The record is written even when its status is FAIL.

The tagged orders of a run feed several writes and the reconciliation, so they
are materialized once as a table in a work folder under the session's
checkpoint folder. That also cuts the lineage: a lost executor re-reads the
table instead of re-running the deduplication and joins.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starfold.functions import control_total, exact_sum, null_na_tokens, to_cents
from starfold.functions.amounts import EXACT_MONEY
from starfold.operators.dedupe import keep_first, keep_latest
from starfold.operators.reconcile import reconcile
from starfold.operators.routing import mark_presence, semi_join_known
from starfold.plans import retail
from starfold.session import new_work_dir
from starfold.sources.extracts import read_extracts
from starfold.sources.tables import VALIDATION
from starfold.warehouse import layout, versions
from starfold.warehouse.outputs import (
    read_batch_rejects_csv,
    read_validation_json,
    write_batch_rejects_csv,
    write_rejects_csv,
    write_validation_json,
)
from starfold.warehouse.store import DIMENSIONS, FACT_REQUIRED, Warehouse, new_facts


def materialize(df: DataFrame, path: str, partition_by: str | None = None) -> DataFrame:
    """Write ``df`` as Parquet at a fresh ``path`` and return the table read back."""
    writer = df.write.mode("errorifexists").options(**layout.PARQUET_OPTIONS)
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


@dataclass(frozen=True)
class RunResult:
    validation: DataFrame
    rejects_path: str
    validation_path: str


def load_star_schema(
    wh: Warehouse,
    customers: DataFrame,
    products: DataFrame,
    sales: DataFrame,
    load_name: str,
    before_publishing: Callable[[], None] | None = None,
) -> None:
    """Create missing tables, upsert both dimensions and append the new facts, as one change.

    Readers see the old state of all three tables until the last row is written, then the new
    state of all three. Running a stopped load again completes it. ``before_publishing`` is called
    when everything is written and nothing is visible yet.
    """
    wh.ensure_tables()
    with wh.change():
        wh.upsert_dimension("dim_customer", customers)
        wh.upsert_dimension("dim_product", products)
        wh.insert_facts(sales, load_name)
        if before_publishing is not None:
            before_publishing()


def run_etl(
    spark: SparkSession,
    raw_orders: DataFrame,
    raw_customers: DataFrame,
    raw_products: DataFrame,
    wh: Warehouse,
    out_dir: str,
    load_name: str,
    raw_stores: DataFrame | None = None,
) -> RunResult:
    """One whole run over one extract; returns the validation record as read back from its file.

    Stores, when delivered, are cleaned and written to ``out_dir/stores``; no other table refers to them.
    """
    if raw_stores is not None:
        retail.clean_stores(raw_stores).write.mode("errorifexists").parquet(versions.next_version(spark, f"{out_dir}/stores"))
    run = retail.transform(raw_orders, raw_customers, raw_products)
    tagged = materialize(run.tagged.select(*retail.REJECT_COLUMNS), new_work_dir(spark, "tagged"))
    sales, rejects = retail.sales_from_tagged(tagged), retail.rejects_from_tagged(tagged)
    rejects_path = write_rejects_csv(rejects, f"{out_dir}/rejects")
    load_star_schema(wh, run.customers, run.products, sales, load_name)
    validation_path = write_validation_json(reconcile(sales, wh.read("fact_sales")), f"{out_dir}/validation")
    return RunResult(read_validation_json(spark, f"{out_dir}/validation"), rejects_path, validation_path)


def run_from_files(
    spark: SparkSession, orders: str, customers: str, products: str, stores: str, wh: Warehouse, out_dir: str, load_name: str
) -> DataFrame:
    """One whole run over delivered files: how many records each held, repeats included, and the validation record.

    Lines with the wrong number of fields, or a file that lacks a column, stop the run before anything is loaded.
    """
    read = read_extracts(spark, orders, customers, products, new_work_dir(spark, "extracts"), stores)
    if not read.malformed.isEmpty():
        raise ValueError(f"malformed line: {read.malformed.first()}")
    result = run_etl(spark, read.orders, read.customers, read.products, wh, out_dir, load_name, read.stores)
    counts = {name: getattr(read, name).count() for name in ("customers", "orders", "products", "stores")}
    return result.validation.select(*[F.lit(n).cast("bigint").alias(f"{name}_read") for name, n in counts.items()], "*")


def fact_summary(wh: Warehouse) -> tuple[int, float]:
    """(row count, total sales rounded to cents) of the current fact table."""
    row = wh.read("fact_sales").agg(F.count("*").alias("n"), control_total(F.col("sales_amount")).alias("t")).first()
    return int(row.n), float(row.t)


def same_rows(a: DataFrame, b: DataFrame) -> bool:
    """True when two tables hold the same multiset of rows; both are read and shuffled once."""
    both = a.withColumn("_surplus", F.lit(1)).union(b.withColumn("_surplus", F.lit(-1)))
    return both.groupBy(*a.columns).agg(F.sum("_surplus").alias("_surplus")).filter(F.col("_surplus") != 0).isEmpty()


def idempotency_check(
    spark: SparkSession, customers: DataFrame, products: DataFrame, sales: DataFrame, wh: Warehouse
) -> DataFrame:
    """Load the same run twice; one row per load with the fact count and total after it.

    ``dims_equal`` is true when both dimensions after the second load equal those after the first.
    """
    rows, snapshots = [], []
    for load_no in (1, 2):
        load_star_schema(wh, customers, products, sales, f"idempotency-{load_no}")
        n, total = fact_summary(wh)
        rows.append((load_no, n, total))
        snapshots.append({d: wh.snapshot(d) for d in DIMENSIONS})
    equal = all(
        same_rows(spark.read.parquet(snapshots[0][d]), spark.read.parquet(snapshots[1][d])) for d in DIMENSIONS
    )
    return spark.createDataFrame(
        [(no, n, t, equal) for no, n, t in rows], "load_no bigint, fact_rows bigint, fact_total double, dims_equal boolean"
    )


# ---------------------------------------------------------------- weekly batches


@dataclass(frozen=True)
class BatchInputs:
    """Everything the batch-by-batch replay needs, computed in one parallel pass and kept as tables in a work folder.

    ``tagged`` holds each batch's distinct orders with their reject reason;
    ``customers`` and ``products`` hold, per batch, the cleaned extract rows of
    the ids delivered in that batch (the only rows an upsert at that batch can
    change); ``batches`` lists every batch id present in any raw table.
    """

    tagged: DataFrame
    customers: DataFrame
    products: DataFrame
    batches: list[int]


def latest_as_of_batch(df: DataFrame, key: str) -> DataFrame:
    """For each (key, batch) delivered, the key's latest row among all batches up to that one.

    Rows are first reduced to one per (key, batch) by a partial aggregate; the
    running maximum then sees one row per batch of a key, so even a key
    delivered in every batch forms a window no larger than the number of batches.
    """
    order = list(retail.DELIVERY_ORDER)
    per_batch = keep_latest(df, [key, "batch_id"], order)
    rest = [c for c in per_batch.columns if c not in (key, "batch_id")]
    row = F.struct(*[F.col(c) for c in order + [c for c in rest if c not in order]])
    running = Window.partitionBy(key).orderBy("batch_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    latest = per_batch.select(key, "batch_id", F.max(row).over(running).alias("_row"))
    return latest.select(key, "batch_id", *[F.col(f"_row.{c}").alias(c) for c in rest])


def batch_inputs(raw_orders: DataFrame, raw_customers: DataFrame, raw_products: DataFrame) -> BatchInputs:
    """Route the orders of every weekly extract at once.

    The run for batch ``b`` sees the orders delivered in ``b`` and, as master
    data, the latest row of every customer and product id delivered up to ``b``.
    An id is therefore known to run ``b`` exactly when its first delivery is in
    a batch ``<= b``, which turns the per-run lookups into one join on the id
    plus a comparison of batch numbers. Customer ids are compared after missing
    tokens are read as null, as in a single run.

    The results are written once: every span of a replay, a resumed replay and the checks after
    it read them again.
    """
    customers = retail.null_customer_tokens(raw_customers)
    products = retail.flatten_products(raw_products)
    orders = keep_first(retail.typed_orders(raw_orders), ["batch_id", "order_id"], retail.DELIVERY_ORDER)
    orders = orders.withColumn("valid", retail.fields_valid())

    first_customer = customers.groupBy("customer_id").agg(F.min("batch_id").alias("first_batch"))
    first_product = products.groupBy("product_id").agg(F.min("batch_id").alias("first_batch"))
    # Only orders that pass the rules on their own fields are looked up.
    passing = orders.filter(retail.own_rules_hold())
    failing = orders.filter(~retail.own_rules_hold()).withColumns({"customer_found": F.lit(False), "product_found": F.lit(False)})
    marked = mark_presence(passing, first_customer, "customer_id", "_c", carry=[("first_batch", "_cb")])
    marked = marked.withColumn("customer_found", F.coalesce(F.col("_cb") <= F.col("batch_id"), F.lit(False))).drop("_c", "_cb")
    marked = mark_presence(marked, first_product, "product_id", "_p", carry=[("first_batch", "_pb")])
    marked = marked.withColumn("product_found", F.coalesce(F.col("_pb") <= F.col("batch_id"), F.lit(False)))
    columns = [*retail.ORDER_COLUMNS, "valid", "customer_found", "product_found", "batch_id"]
    tagged = marked.select(*columns).unionByName(failing.select(*columns))
    tagged = tagged.withColumn("reject_reason", retail.reject_reason()).select(*retail.REJECT_COLUMNS, "batch_id")

    cust = retail.customer_columns(latest_as_of_batch(customers, "customer_id"))
    cust = cust.select("batch_id", *retail.CUSTOMER_TEXT_COLUMNS)
    prod = retail.product_columns(latest_as_of_batch(products, "product_id"))
    prod = prod.select("batch_id", *retail.PRODUCT_COLUMNS)
    ids = (
        raw_orders.select("batch_id")
        .unionByName(raw_customers.select("batch_id"))
        .unionByName(raw_products.select("batch_id"))
        .distinct()
    )
    batches = sorted(int(r.batch_id) for r in ids.collect())
    work = new_work_dir(raw_orders.sparkSession, "batch-inputs")
    tables = {"tagged": tagged, "customers": cust, "products": prod}
    return BatchInputs(**{name: materialize(df, f"{work}/{name}") for name, df in tables.items()}, batches=batches)


class InterruptedRun(RuntimeError):
    """Raised by a progress hook to stop a batch replay part way."""


def _spans(batches: list[int], size: int | None) -> list[list[int]]:
    if not size or size >= len(batches):
        return [batches] if batches else []
    return [batches[i : i + size] for i in range(0, len(batches), size)]


def run_batches(
    spark: SparkSession,
    inputs: BatchInputs,
    wh: Warehouse,
    out_dir: str,
    batches_per_span: int | None = None,
    after_dimensions: Callable[[list[int]], None] | None = None,
) -> DataFrame:
    """Run the job once per batch, in order, carrying the warehouse from batch to batch.

    Consecutive batches are processed as spans (``batches_per_span``; all
    remaining batches by default, 1 for strictly one run per batch). A span is
    applied set-based and gives the same tables and records as running its
    batches one by one:

    * the reject file of every batch of the span is written in one job, one
      folder per batch;
    * each dimension is upserted once, every id taking its row from the last
      batch of the span that delivered it, which is where a batch-by-batch
      upsert would leave it;
    * facts are appended once, every new order id with its row from the earliest
      batch of the span that routed it to sales, as insert-if-absent would; the
      load folder holds one sub-folder per batch;
    * the validation record of every batch is computed from a fresh read of the
      fact table: rows, duplicates and totals as of the end of each batch are
      running sums over the batches of the span.

    Batches recorded as complete in the warehouse ledger are skipped, so calling
    this again after a failure resumes at the first incomplete batch. A span that
    stopped half way is redone, which changes nothing already written because
    every write is idempotent. ``after_dimensions(span)`` is called between the
    dimension and fact writes of each span.

    Returns the validation records of all batches, read back from their files.
    """
    wh.ensure_tables()
    done = set(wh.done_batches())
    todo = [b for b in inputs.batches if b not in done]
    for span in _spans(todo, batches_per_span):
        _run_span(spark, span, inputs, wh, out_dir, after_dimensions)
    return read_batch_validations(spark, out_dir)


def _run_span(
    spark: SparkSession,
    span: list[int],
    inputs: BatchInputs,
    wh: Warehouse,
    out_dir: str,
    after_dimensions: Callable[[list[int]], None] | None,
) -> None:
    name = f"batches-{span[0]}-{span[-1]}"
    in_span = F.col("batch_id").isin(span)
    tagged = inputs.tagged.filter(in_span)
    rejects = tagged.filter(F.col("reject_reason").isNotNull()).select(*retail.REJECT_COLUMNS, "batch_id")
    write_batch_rejects_csv(rejects, f"{out_dir}/rejects/{name}", span)

    sales = batch_sales(tagged)
    with wh.change():
        for dim, delta, key in (
            ("dim_customer", inputs.customers, "customer_id"),
            ("dim_product", inputs.products, "product_id"),
        ):
            last = keep_latest(delta.filter(in_span), key, ["batch_id"]).drop("batch_id")
            wh.upsert_dimension(dim, last)
        if after_dimensions is not None:
            after_dimensions(span)
        # The amounts follow from the other columns, so they are left out of the shuffle by order id.
        passed = tagged.filter(F.col("reject_reason").isNull()).select(*retail.ORDER_COLUMNS, "batch_id")
        earliest = keep_first(passed.dropna(subset=list(FACT_REQUIRED)), "order_id", ["batch_id"])
        wh.insert_facts(retail.with_amounts(earliest), name, partition_by="batch_id")

    facts = wh.read("fact_sales", with_load=True)
    records = batch_records(sales, facts, span)
    write_validation_json(records, f"{out_dir}/validation/{name}")
    wh.mark_batches_done(span)


def batch_sales(tagged: DataFrame) -> DataFrame:
    """The sales of every batch, with their amounts and ``batch_id``."""
    sales = retail.with_amounts(tagged.filter(F.col("reject_reason").isNull()))
    return sales.select(*retail.SALES_COLUMNS, "batch_id")


def load_ledger(sales: DataFrame, facts: DataFrame, batches: list[int]) -> DataFrame:
    """What became of every sale of each batch: already loaded, left out for a missing id, or added.

    ``facts`` is the fact table with ``_batch``, the batch that loaded a row. ``status`` is PASS when the
    table grew by exactly the rows and the amount that the batch's own sales account for, and no
    order id occurs twice. Sums are compared exactly and shown rounded to cents.
    """
    before = min(batches, default=0) - 1
    at = F.coalesce(F.col("_batch").cast("bigint"), F.lit(before))
    loaded = facts.groupBy(F.col("order_id").alias("_id")).agg(F.min(at).alias("_at"))
    found = sales.join(loaded, F.col("order_id").eqNullSafe(F.col("_id")), "left")
    earlier = F.coalesce(F.col("_at") < F.col("batch_id"), F.lit(False))
    lacks_id = F.col("customer_id").isNull() | F.col("product_id").isNull()
    added = ~earlier & ~lacks_id
    own = found.groupBy("batch_id").agg(
        F.count("*").alias("sales"),
        F.count_if(earlier).alias("already_loaded"),
        F.count_if(~earlier & lacks_id).alias("missing_id"),
        F.count_if(added).alias("added"),
        exact_sum(F.when(added, F.col("sales_amount"))).alias("_added"),
    )
    grown = facts.groupBy(at.alias("batch_id")).agg(F.count("*").alias("_rows"), exact_sum(F.col("sales_amount")).alias("_sum"))
    spark = sales.sparkSession
    listed = spark.createDataFrame([(b,) for b in [before, *batches]], "batch_id bigint")
    # One row per batch, so a window over all of them stays small.
    running = Window.orderBy("batch_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = listed.join(grown, "batch_id", "left").join(own, "batch_id", "left")
    rows = rows.na.fill(0, ["_rows", "sales", "already_loaded", "missing_id", "added"])
    zero = F.lit(0).cast(EXACT_MONEY)
    rows = rows.withColumns({"_sum": F.coalesce("_sum", zero), "_added": F.coalesce("_added", zero)})
    rows = rows.withColumns({"facts_after": F.sum("_rows").over(running), "_total": F.sum("_sum").over(running)})
    repeats = batch_records(sales, facts, batches).select("batch_id", "duplicate_order_ids")
    ok = (F.col("_rows") == F.col("added")) & (F.col("_sum") == F.col("_added")) & (F.col("duplicate_order_ids") == 0)
    return rows.join(repeats, "batch_id").select(
        "batch_id", "sales", "already_loaded", "missing_id", "added",
        (F.col("facts_after") - F.col("_rows")).alias("facts_before"), "facts_after",
        to_cents(F.col("_added")).alias("added_sales"), to_cents(F.col("_total")).alias("total_after"),
        F.when(ok, "PASS").otherwise("FAIL").alias("status"),
    )


def batch_records(sales: DataFrame, facts: DataFrame, span: list[int]) -> DataFrame:
    """Validation record of every batch of a span, from the fact table as written.

    ``facts`` carries ``_batch``: the batch sub-folder a row was loaded under,
    null for loads outside the replay (the earlier warehouse). Rows count from
    their own batch on, whichever run wrote them, so a resumed replay reports
    the same records as an uninterrupted one; rows of other loads count for
    every batch. Duplicates as of batch ``b`` are keys whose running row count
    reaches two by ``b``. Every grouping is by (key, batch) first, so the
    window per key holds at most one row per batch; one shuffle by key serves both.
    """
    spark = sales.sparkSession
    first = min(span)
    at = F.coalesce(F.col("_batch").cast("bigint"), F.lit(first - 1))
    by_key = facts.select("order_id", at.alias("b"), "sales_amount").repartition("order_id")
    per_key = by_key.groupBy("order_id", "b").agg(
        F.count("*").alias("n"), exact_sum(F.col("sales_amount")).alias("t")
    )
    w = Window.partitionBy("order_id").orderBy("b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    per_key = per_key.withColumn("_cum", F.sum("n").over(w))
    per_key = per_key.withColumn("_dup_here", (F.col("_cum") >= 2) & ((F.col("_cum") - F.col("n")) < 2))
    per_batch = per_key.groupBy("b").agg(
        F.sum("n").alias("rows"), F.sum("t").alias("total"), F.count_if("_dup_here").alias("dups")
    )
    # Every batch of the span gets a row, also one that loaded nothing.
    zeros = spark.createDataFrame([(b,) for b in span], "b bigint").select(
        "b", F.lit(0).cast("bigint").alias("rows"), F.lit(0).cast(EXACT_MONEY).alias("total"),
        F.lit(0).cast("bigint").alias("dups"),
    )
    per_batch = per_batch.unionByName(zeros).groupBy("b").agg(
        F.sum("rows").alias("rows"), F.sum("total").alias("total"), F.sum("dups").alias("dups")
    )
    running = Window.orderBy("b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    state = per_batch.select(
        F.col("b").alias("batch_id"),
        F.sum("rows").over(running).alias("warehouse_rows"),
        F.sum("total").over(running).alias("warehouse_total"),
        F.sum("dups").over(running).alias("duplicate_order_ids"),
    ).filter(F.col("batch_id").isin(span))
    src = sales.groupBy("batch_id").agg(F.count("*").alias("source_valid_rows"), exact_sum(F.col("sales_amount")).alias("_st"))
    rec = state.join(src, "batch_id", "left").select(
        F.col("batch_id").cast("bigint"),
        F.coalesce(F.col("source_valid_rows"), F.lit(0)).cast("bigint").alias("source_valid_rows"),
        F.coalesce(F.col("warehouse_rows"), F.lit(0)).cast("bigint").alias("warehouse_rows"),
        F.coalesce(F.col("duplicate_order_ids"), F.lit(0)).cast("bigint").alias("duplicate_order_ids"),
        to_cents(F.coalesce(F.col("_st"), F.lit(0))).alias("source_total_sales"),
        to_cents(F.coalesce(F.col("warehouse_total"), F.lit(0))).alias("warehouse_total_sales"),
    )
    ok = (
        (F.col("source_valid_rows") == F.col("warehouse_rows"))
        & (F.col("source_total_sales") == F.col("warehouse_total_sales"))
        & (F.col("duplicate_order_ids") == 0)
    )
    return rec.withColumn("status", F.when(ok, F.lit("PASS")).otherwise(F.lit("FAIL")))


def read_batch_rejects(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every order rejected by a batch, with its ``batch_id``, from the newest reject file of each batch under ``out_dir``."""
    base = f"{out_dir}/rejects"
    return read_batch_rejects_csv(spark, [f"{base}/{name}" for name in versions.child_names(spark, base, "batches-")])


def read_batch_validations(spark: SparkSession, out_dir: str) -> DataFrame:
    """The newest validation record of every batch written under ``out_dir``, one row per batch.

    A replay resumed with other span boundaries can write a batch's record in
    two span folders; the most recently written one is the batch's record.
    """
    base = f"{out_dir}/validation"
    paths = [versions.latest_version(spark, f"{base}/{n}") for n in versions.child_names(spark, base, "batches-")]
    paths = [p for p in paths if p]
    schema = "batch_id bigint, " + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in VALIDATION.fields)
    if not paths:
        return spark.createDataFrame([], schema)
    records = spark.read.schema(schema).json(paths).withColumn(
        "_written", F.col("_metadata.file_modification_time")
    )
    return keep_latest(records, "batch_id", ["_written"]).drop("_written")


# ---------------------------------------------------------------- repairs after a load


def corrected_facts(facts: DataFrame, raw_orders: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """The fact table brought in line with the latest delivery of each order.

    A latest row that passes every rule and names its customer and product replaces the fact; one
    whose known status is no longer a sale removes it. Any other failing row is a faulty
    delivery and changes nothing, and no order is added.
    """
    latest = keep_latest(retail.typed_orders(raw_orders), "order_id", retail.DELIVERY_ORDER)
    typed = latest.withColumn("valid", retail.fields_valid())
    tagged = retail.with_amounts(retail.tag_reject_reason(typed, customers, products))
    sale = F.col("reject_reason").isNull() & F.col("customer_id").isNotNull() & F.col("product_id").isNotNull()
    withdrawn = F.col("reject_reason").eqNullSafe("status_not_paid_or_completed") & F.col("status").isNotNull()
    news = tagged.filter(sale | withdrawn).select(
        F.col("order_id").alias("_id"), sale.alias("_sale"), F.struct(*facts.columns).alias("_new")
    )
    joined = facts.join(news, facts["order_id"].eqNullSafe(news["_id"]), "left")
    return joined.filter(F.coalesce("_sale", F.lit(True))).select(
        *[F.when(F.col("_sale"), F.col(f"_new.{c}")).otherwise(facts[c]).alias(c) for c in facts.columns]
    )


def late_sales(raw_orders: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Orders whose latest delivery is a good sale, with their amounts; what earlier deliveries said plays no part."""
    latest = keep_latest(retail.typed_orders(raw_orders), "order_id", retail.DELIVERY_ORDER)
    typed = latest.withColumn("valid", retail.fields_valid())
    return retail.sales_from_tagged(retail.tag_reject_reason(typed, customers, products))


def load_late_sales(sales: DataFrame, first_reasons: DataFrame, wh: Warehouse, load_name: str) -> DataFrame:
    """Append those ``sales`` that are not loaded yet; returns them with the reason that first kept each order out.

    ``first_reasons`` has one ``reject_reason`` per ``order_id``. Loaded facts stay as they are.
    """
    fresh = new_facts(wh.read("fact_sales"), sales)
    reasons = first_reasons.select(F.col("order_id").alias("_id"), F.col("reject_reason").alias("first_reason"))
    added = fresh.join(reasons, F.col("order_id").eqNullSafe(F.col("_id")), "left").select("first_reason", *retail.SALES_COLUMNS)
    added = materialize(added, new_work_dir(wh.spark, "late-sales"))
    wh.append_facts(added, load_name)
    return added


def load_store_sales(wh: Warehouse, stores: DataFrame, order_stores: DataFrame) -> DataFrame:
    """Write the store dimension, and every loaded fact with the store that took its order; returns these facts.

    An order's first store row counts, also when it names no store. ``store_found`` says whether
    ``stores`` has the id. Every call writes new versions of both tables and changes no other.
    """
    spark = wh.spark
    dim = materialize(stores, versions.next_version(spark, wh.table_dir("dim_store")))
    first = keep_first(order_stores.withColumn("order_id", null_na_tokens(F.col("order_id"))), "order_id", retail.DELIVERY_ORDER)
    first = first.select(F.col("order_id").alias("_id"), "store_id")
    facts = wh.read("fact_sales")
    placed = facts.join(first, F.col("order_id").eqNullSafe(F.col("_id")), "left").drop("_id")
    marked = mark_presence(placed, dim, "store_id", "store_found")
    return materialize(marked.select(*facts.columns, "store_id", "store_found"), versions.next_version(spark, wh.table_dir("fact_store_sales")))


def recycle_rejects(rejects: DataFrame, raw_customers: DataFrame, raw_products: DataFrame, wh: Warehouse, load_name: str) -> DataFrame:
    """Load rejected orders whose missing customer or product has been delivered since; returns the facts added.

    ``rejects`` carries the ``batch_id`` that rejected each order. Only unknown references are
    retried; of an order's loadable rejects the one of the earliest batch counts.
    """
    waiting = rejects.filter(F.col("reject_reason").isin("unknown_customer", "unknown_product"))
    found = waiting.dropna(subset=["customer_id", "product_id"])
    found = semi_join_known(found, retail.null_customer_tokens(raw_customers), "customer_id")
    found = semi_join_known(found, raw_products, "product_id")
    first = retail.with_amounts(keep_first(found, "order_id", ["batch_id"]))
    fresh = new_facts(wh.read("fact_sales"), first).select("batch_id", "reject_reason", *retail.SALES_COLUMNS)
    added = materialize(fresh, new_work_dir(wh.spark, "recycled"))
    wh.append_facts(added, load_name)
    return added

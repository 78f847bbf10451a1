"""Reports over the loaded star schema.

Each report takes the warehouse tables as DataFrames (``facts``, and the
dimensions it needs), so it runs the same on a live warehouse
(``Warehouse.read(...)``) or on any other snapshot. Money totals are exact
decimal sums rounded half-up to cents; quantity sums and mean prices are exact
decimal sums converted once to double, so no result depends on row order. Facts are aggregated before they meet
a dimension wherever the grouping allows, so the join sees one row per key
instead of one row per fact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starfold.functions import control_total, exact_sum, to_cents
from starfold.functions.amounts import EXACT_MONEY, exact, exact_double_sum, exact_mean
from starfold.operators.ranks import count_lower
from starfold.operators.routing import mark_presence
from starfold.session import new_work_dir


def sales_by_province_month(facts: DataFrame, customers: DataFrame) -> DataFrame:
    """Orders, quantity and net sales per customer province and order month (``yyyy-MM``).

    Facts are first reduced to one row per (customer, month); only that goes
    through the join to the customer dimension. Province is null for a
    customer missing from the dimension.
    """
    per_customer = facts.groupBy("customer_id", F.date_format("order_date", "yyyy-MM").alias("month")).agg(
        F.count("*").alias("orders"),
        F.sum(exact(F.col("qty"))).alias("qty"),
        exact_sum(F.col("sales_amount")).alias("sales"),
    )
    dim = customers.select("customer_id", "province")
    joined = mark_presence(per_customer, dim, "customer_id", "_found", carry=[("province", "province")])
    return joined.groupBy("province", "month").agg(
        F.sum("orders").cast("bigint").alias("orders"),
        F.sum("qty").cast("double").alias("qty"),
        to_cents(F.sum("sales")).alias("sales"),
    )


def sales_by_category_day(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Orders and net sales per product category and order day."""
    per_product = facts.groupBy("product_id", "order_date").agg(
        F.count("*").alias("orders"), exact_sum(F.col("sales_amount")).alias("sales")
    )
    dim = products.select("product_id", "category")
    joined = mark_presence(per_product, dim, "product_id", "_found", carry=[("category", "category")])
    return joined.groupBy("category", "order_date").agg(
        F.sum("orders").cast("bigint").alias("orders"), to_cents(F.sum("sales")).alias("sales")
    )


def customer_order_summary(facts: DataFrame) -> DataFrame:
    """Per customer in the facts: order count, net sales, first and last order date."""
    return facts.groupBy("customer_id").agg(
        F.count("*").alias("orders"),
        control_total(F.col("sales_amount")).alias("sales"),
        F.min("order_date").alias("first_order"),
        F.max("order_date").alias("last_order"),
    )


def top_customers_by_sales(facts: DataFrame, customers: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` customers with the highest net sales; ties go to the smaller customer id.

    Totals are ranked after rounding to cents. ``orderBy().limit(n)`` plans as a
    top-k: each partition keeps its best ``n`` and only those are merged, so no
    task ever sorts all customers; the rank is numbered on the ``n`` rows left.
    """
    totals = facts.groupBy("customer_id").agg(
        F.count("*").alias("orders"), control_total(F.col("sales_amount")).alias("sales")
    )
    order = [F.col("sales").desc(), F.col("customer_id").asc_nulls_first()]
    top = totals.orderBy(*order).limit(n)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    dim = customers.select("customer_id", "name", "province")
    joined = mark_presence(ranked, dim, "customer_id", "_found", carry=[("name", "name"), ("province", "province")])
    return joined.select(
        F.col("rank").cast("int").alias("rank"), "customer_id", "name", "province",
        F.col("orders").cast("bigint").alias("orders"), "sales",
    )


def product_sales_summary(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Per product: orders, quantity, net sales, average charged unit price and the list price."""
    per_product = facts.groupBy("product_id").agg(
        F.count("*").alias("orders"),
        exact_double_sum(F.col("qty")).alias("qty"),
        control_total(F.col("sales_amount")).alias("sales"),
        exact_mean(F.col("unit_price")).alias("avg_unit_price"),
    )
    dim = products.select("product_id", "price")
    joined = mark_presence(per_product, dim, "product_id", "_found", carry=[("price", "list_price")])
    return joined.select("product_id", "orders", "qty", "sales", "avg_unit_price", "list_price")


def warehouse_orphan_facts(facts: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Facts whose customer or product has no dimension row; ``missing`` is customer, product or both."""
    marked = mark_presence(facts.select("order_id", "customer_id", "product_id"), customers, "customer_id", "_cf")
    marked = mark_presence(marked, products, "product_id", "_pf")
    missing = (
        F.when(~F.col("_cf") & ~F.col("_pf"), F.lit("both"))
        .when(~F.col("_cf"), F.lit("customer"))
        .when(~F.col("_pf"), F.lit("product"))
    )
    return marked.withColumn("missing", missing).filter(F.col("missing").isNotNull()).select(
        "order_id", "customer_id", "product_id", "missing"
    )


def customer_retention(facts: DataFrame) -> DataFrame:
    """Buying customers, orders and net sales per month of first purchase and months since then.

    ``cohort`` is the month (``yyyy-MM``) of a customer's earliest order and ``months_since``
    counts calendar months. Facts are first reduced to one row per customer and month. Undated
    facts count under a null ``months_since``.
    """
    month = F.trunc("order_date", "month")
    monthly = facts.groupBy("customer_id", month.alias("month")).agg(
        F.count("*").alias("orders"), exact_sum(F.col("sales_amount")).alias("sales")
    )
    first = monthly.withColumn("first", F.min("month").over(Window.partitionBy("customer_id")))
    since = (F.year("month") - F.year("first")) * 12 + F.month("month") - F.month("first")
    return first.groupBy(F.date_format("first", "yyyy-MM").alias("cohort"), since.alias("months_since")).agg(
        F.count("*").alias("customers"),
        F.sum("orders").cast("bigint").alias("orders"),
        F.sum("sales").cast("double").alias("sales"),
    )


def list_price_at_order(sales: DataFrame, prices: DataFrame) -> DataFrame:
    """Every sale with its product's ``list_price`` on the order day, when that was ``listed_at``, and the ``difference``.

    ``prices`` holds every delivered product record. The latest one up to the end of the order day
    counts, also with a null price. Prices are looked up once per product and day, so a product
    with very many sales adds no more than its days to a window.
    """
    record = F.struct("ingested_at", "src_seq", "price")
    listed = prices.select("product_id", F.to_date("ingested_at").alias("day"), record.alias("record"))
    asked = sales.select("product_id", F.col("order_date").alias("day"), F.lit(None).cast(listed.schema["record"].dataType).alias("record"))
    days = listed.unionByName(asked).groupBy("product_id", "day").agg(F.max("record").alias("record"))
    until = Window.partitionBy("product_id").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    known = days.select(F.col("product_id").alias("_id"), F.col("day").alias("_day"), F.max("record").over(until).alias("_record"))
    joined = sales.join(known, (F.col("product_id") == F.col("_id")) & (F.col("order_date") == F.col("_day")), "left")
    price = F.col("_record.price")
    return joined.select(
        "order_id", "product_id", "order_date", "unit_price", price.alias("list_price"),
        F.col("_record.ingested_at").alias("listed_at"), (F.col("unit_price") - price).alias("difference"),
    )


def customer_rfm_scores(facts: DataFrame) -> DataFrame:
    """Per customer: last order, orders and sales, each scored from 1 to 5 by the share of all customers below it."""
    own = facts.groupBy("customer_id").agg(
        F.max("order_date").alias("last_order"), F.count("*").alias("orders"), control_total(F.col("sales_amount")).alias("sales")
    )
    path = new_work_dir(facts.sparkSession, "customer-scores")
    own.write.parquet(path)
    own = facts.sparkSession.read.parquet(path)
    customers = own.count()
    out = own
    for value, score in (("last_order", "recency_score"), ("orders", "frequency_score"), ("sales", "monetary_score")):
        points = (1 + F.expr(f"5 * lower div {max(customers, 1)}")).cast("int").alias(score)
        out = out.join(count_lower(own, value).select(value, points), value)
    return out.select("customer_id", "last_order", "orders", "sales", "recency_score", "frequency_score", "monetary_score")

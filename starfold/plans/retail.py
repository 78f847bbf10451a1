"""The retail-orders pipeline: clean the three extracts, route each order, compute sales.

Each distinct order is tagged once with the first business rule it fails;
sales and rejects are then two filters on that one tagged DataFrame, so they
are disjoint by construction and together with the dropped repeats they
account for every raw row.

Rules, in precedence order:

1. ``invalid_order_fields``: qty > 0, unit_price > 0, 0 <= discount_pct <= 100
   and a parsed order date, all required.
2. ``status_not_paid_or_completed``: normalized status must be paid or completed.
3. ``unknown_customer``: the customer id must exist in this run's cleaned customers.
4. ``unknown_product``: the product id must exist in this run's cleaned products.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starfold.functions import (
    canonicalize_values,
    coerce_numeric,
    default_blank,
    normalize_text,
    null_na_tokens,
    parse_grouped_number,
    parse_mixed_dates,
    replace_sentinels,
    sales_amounts,
)
from starfold.operators.dedupe import keep_first
from starfold.operators.routing import allowed_values, first_failed_rule, mark_presence
from starfold.sources.tables import CUSTOMER_TEXT_COLUMNS, ORDER_TEXT_COLUMNS

# Province spellings (after strip and lower-case) and the canonical province each means.
PROVINCE_ALIASES: dict[str, str] = {
    "chonburi": "Chonburi",
    "chon buri": "Chonburi",
    "ชลบุรี": "Chonburi",
    "bangkok": "Bangkok",
    "bkk": "Bangkok",
    "กรุงเทพฯ": "Bangkok",
    "rayong": "Rayong",
    "ระยอง": "Rayong",
    "chanthaburi": "Chanthaburi",
    "chantaburi": "Chanthaburi",
    "จันทบุรี": "Chanthaburi",
}
UNKNOWN_PROVINCE = "Unknown"
DEFAULT_EMAIL = "unknown@example.com"
UNKNOWN_CATEGORY = "Unknown"
# Category values that mean "no category" (compared exactly, no stripping).
CATEGORY_SENTINELS: tuple[str, ...] = ("", "None")
# Order date layouts, tried in this order (year/month/day, ISO, day/month/year, day-Mon-year).
ORDER_DATE_FORMATS: tuple[str, ...] = ("yyyy/M/d", "yyyy-M-d", "d/M/yyyy", "d-MMM-yyyy")
ALLOWED_STATUSES: tuple[str, ...] = ("paid", "completed")
REJECT_REASONS: tuple[str, ...] = (
    "invalid_order_fields",
    "status_not_paid_or_completed",
    "unknown_customer",
    "unknown_product",
)
# Source order of the raw extracts: "first" is the smallest (ingested_at, src_seq).
DELIVERY_ORDER: tuple[str, ...] = ("ingested_at", "src_seq")

ORDER_COLUMNS: tuple[str, ...] = (
    "order_id", "customer_id", "product_id", "order_date", "qty", "unit_price", "discount_pct", "status",
)
AMOUNT_COLUMNS: tuple[str, ...] = ("gross_amount", "discount_amount", "sales_amount")
SALES_COLUMNS: tuple[str, ...] = ORDER_COLUMNS + AMOUNT_COLUMNS
REJECT_COLUMNS: tuple[str, ...] = ORDER_COLUMNS + ("reject_reason",)
PRODUCT_COLUMNS: tuple[str, ...] = ("product_id", "product_name", "category", "price")


# ---------------------------------------------------------------- customers


def null_order_tokens(raw_orders: DataFrame) -> DataFrame:
    """Raw orders with CSV missing-value tokens read as null in the eight text columns."""
    return raw_orders.withColumns({c: null_na_tokens(F.col(c)) for c in ORDER_TEXT_COLUMNS})


def null_customer_tokens(raw_customers: DataFrame) -> DataFrame:
    """Raw customers with CSV missing-value tokens read as null in the four text columns."""
    return raw_customers.withColumns({c: null_na_tokens(F.col(c)) for c in CUSTOMER_TEXT_COLUMNS})


def customer_columns(df: DataFrame) -> DataFrame:
    """Canonical province and defaulted email; id and name untouched."""
    return df.withColumns(
        {
            "province": canonicalize_values(F.col("province"), PROVINCE_ALIASES, UNKNOWN_PROVINCE),
            "email": default_blank(F.col("email"), DEFAULT_EMAIL),
        }
    )


def clean_customers(raw_customers: DataFrame) -> DataFrame:
    """One cleaned row per customer id: the first delivered row, with canonical province and email."""
    first = keep_first(null_customer_tokens(raw_customers), "customer_id", DELIVERY_ORDER)
    return customer_columns(first).select(*CUSTOMER_TEXT_COLUMNS)


def clean_stores(raw_stores: DataFrame) -> DataFrame:
    """Every store row with its canonical province; the other columns are unchanged."""
    return raw_stores.withColumn("province", canonicalize_values(F.col("province"), PROVINCE_ALIASES, UNKNOWN_PROVINCE))


# ---------------------------------------------------------------- products


def flatten_products(raw_products: DataFrame) -> DataFrame:
    """Nested category and pricing objects flattened to ``category_name`` and ``price_text``."""
    return raw_products.select(
        "product_id",
        "product_name",
        F.col("category").getField("name").alias("category_name"),
        F.col("pricing").getField("price").alias("price_text"),
        "batch_id",
        "src_seq",
        "ingested_at",
    )


def product_columns(flat: DataFrame) -> DataFrame:
    """Defaulted ``category`` and parsed ``price`` in place of the flattened texts."""
    return flat.withColumns(
        {
            "category": replace_sentinels(F.col("category_name"), CATEGORY_SENTINELS, UNKNOWN_CATEGORY),
            "price": parse_grouped_number(F.col("price_text")),
        }
    ).drop("category_name", "price_text")


def clean_products(raw_products: DataFrame) -> DataFrame:
    """One cleaned row per product id: defaulted category and parsed list price."""
    first = keep_first(flatten_products(raw_products), "product_id", DELIVERY_ORDER)
    return product_columns(first).select(*PRODUCT_COLUMNS)


# ---------------------------------------------------------------- orders


def order_columns(df: DataFrame) -> DataFrame:
    """Typed order columns: normalized status, plain numbers, parsed date."""
    return df.withColumns(
        {
            "status": normalize_text(F.col("status")),
            "qty": coerce_numeric(F.col("qty")),
            "unit_price": coerce_numeric(F.col("unit_price")),
            "discount_pct": coerce_numeric(F.col("discount_pct")),
            "order_date": parse_mixed_dates(F.col("order_date"), ORDER_DATE_FORMATS),
        }
    )


def typed_orders(raw_orders: DataFrame) -> DataFrame:
    """Every delivered order row with typed columns.

    Typed before they are brought together by id, rows take less room in the shuffle than their texts.
    """
    return order_columns(null_order_tokens(raw_orders))


def fields_valid() -> Column:
    """True exactly when qty, unit_price, discount_pct and order_date are all usable."""
    q, p, d = F.col("qty"), F.col("unit_price"), F.col("discount_pct")
    rule = (q > 0) & (p > 0) & d.between(0, 100) & F.col("order_date").isNotNull()
    return F.coalesce(rule, F.lit(False))


def clean_orders(raw_orders: DataFrame) -> DataFrame:
    """One typed row per order id (the first delivered), with a ``valid`` flag.

    Keeps ``batch_id``, ``src_seq`` and ``ingested_at`` of the kept row for reporting.
    Deduplication comes before validation: an invalid first row beats a valid resend.
    """
    return keep_first(typed_orders(raw_orders), "order_id", DELIVERY_ORDER).withColumn("valid", fields_valid())


# ---------------------------------------------------------------- routing


def own_rules_hold() -> Column:
    """True when an order passes the rules that need no customer or product."""
    return fields_valid() & allowed_values(F.col("status"), ALLOWED_STATUSES)


def reject_reason() -> Column:
    """The first rule an order fails, from ``valid``, ``status``, ``customer_found``, ``product_found``."""
    return first_failed_rule(
        [
            ("invalid_order_fields", F.col("valid")),
            ("status_not_paid_or_completed", allowed_values(F.col("status"), ALLOWED_STATUSES)),
            ("unknown_customer", F.col("customer_found")),
            ("unknown_product", F.col("product_found")),
        ]
    )


def tag_reject_reason(orders: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Cleaned orders with ``customer_found``, ``product_found``, ``list_price`` and ``reject_reason``."""
    marked = mark_presence(orders, customers, "customer_id", "customer_found")
    marked = mark_presence(marked, products, "product_id", "product_found", carry=[("price", "list_price")])
    return marked.withColumn("reject_reason", reject_reason())


def with_amounts(df: DataFrame) -> DataFrame:
    """Adds gross, discount and net sales amounts from the typed order columns."""
    return df.withColumns(sales_amounts(F.col("qty"), F.col("unit_price"), F.col("discount_pct")))


def sales_from_tagged(tagged: DataFrame) -> DataFrame:
    """Orders passing every rule, with their amounts (the order's own unit price).

    The rules on an order's own fields are named again, so that Spark drops the orders that break them before
    it looks up customers and products.
    """
    return with_amounts(tagged.filter(F.col("reject_reason").isNull() & own_rules_hold())).select(*SALES_COLUMNS)


def rejects_from_tagged(tagged: DataFrame) -> DataFrame:
    """Orders failing a rule, coerced values and one reason each."""
    return tagged.filter(F.col("reject_reason").isNotNull()).select(*REJECT_COLUMNS)


@dataclass(frozen=True)
class RunFrames:
    """The lazily planned outputs of one run's transform step."""

    customers: DataFrame
    products: DataFrame
    orders: DataFrame
    tagged: DataFrame

    @property
    def sales(self) -> DataFrame:
        return sales_from_tagged(self.tagged)

    @property
    def rejects(self) -> DataFrame:
        return rejects_from_tagged(self.tagged)


def transform(raw_orders: DataFrame, raw_customers: DataFrame, raw_products: DataFrame) -> RunFrames:
    """Plan one run's transform: cleaned dimensions, cleaned orders and tagged orders."""
    customers = clean_customers(raw_customers)
    products = clean_products(raw_products)
    orders = clean_orders(raw_orders)
    return RunFrames(customers, products, orders, tag_reject_reason(orders, customers, products))

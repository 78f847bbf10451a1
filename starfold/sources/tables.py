"""Declared schemas of the raw extracts and the warehouse, and readers for them.

Sources are read with their declared schemas, never inferred, so a drifting
file fails loudly instead of changing types downstream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, L, D, TS, DT = T.StringType(), T.LongType(), T.DoubleType(), T.TimestampType(), T.DateType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


ORDER_TEXT_COLUMNS = ("order_id", "customer_id", "product_id", "order_date", "qty", "unit_price", "discount_pct", "status")
CUSTOMER_TEXT_COLUMNS = ("customer_id", "name", "province", "email")
DELIVERY_COLUMNS = (("batch_id", L), ("src_seq", L), ("ingested_at", TS))

RAW_ORDERS = _schema(*[(c, S) for c in ORDER_TEXT_COLUMNS], *DELIVERY_COLUMNS)
RAW_CUSTOMERS = _schema(*[(c, S) for c in CUSTOMER_TEXT_COLUMNS], *DELIVERY_COLUMNS)
RAW_PRODUCTS = _schema(
    ("product_id", S),
    ("product_name", S),
    ("category", T.StructType([T.StructField("name", S, True)])),
    ("pricing", T.StructType([T.StructField("price", S, True)])),
    *DELIVERY_COLUMNS,
)
RAW_STORES = _schema(("store_id", L), ("store_code", S), ("store_name", S), ("province", S), ("opened_on", DT))
RAW_ORDER_STORES = _schema(("order_id", S), ("store_id", L), *DELIVERY_COLUMNS)

DIM_CUSTOMER = _schema(("customer_id", S), ("name", S), ("province", S), ("email", S))
DIM_PRODUCT = _schema(("product_id", S), ("product_name", S), ("category", S), ("price", D))
ORDER_TYPED = _schema(
    ("order_id", S), ("customer_id", S), ("product_id", S), ("order_date", DT),
    ("qty", D), ("unit_price", D), ("discount_pct", D), ("status", S),
)
FACT_SALES = T.StructType(
    ORDER_TYPED.fields + [T.StructField(c, D, True) for c in ("gross_amount", "discount_amount", "sales_amount")]
)
ORDER_REJECTS = T.StructType(ORDER_TYPED.fields + [T.StructField("reject_reason", S, True)])
VALIDATION = _schema(
    ("source_valid_rows", L), ("warehouse_rows", L), ("duplicate_order_ids", L),
    ("source_total_sales", D), ("warehouse_total_sales", D), ("status", S),
)

RAW_SCHEMAS: dict[str, T.StructType] = {
    "raw_orders": RAW_ORDERS,
    "raw_customers": RAW_CUSTOMERS,
    "raw_products": RAW_PRODUCTS,
    "raw_stores": RAW_STORES,
    "raw_order_stores": RAW_ORDER_STORES,
    "wh_customer": DIM_CUSTOMER,
    "wh_product": DIM_PRODUCT,
    "wh_sales": FACT_SALES,
}


def table_path(base_dir: str, name: str) -> str:
    """Path of table ``name`` stored as ``<base_dir>/<name>.parquet``."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(table_path(base_dir, name))


def read_optional(spark: SparkSession, base_dir: str, name: str) -> DataFrame | None:
    """Like :func:`read_table`, but ``None`` when the source is absent."""
    from starfold.warehouse.versions import path_exists

    path = table_path(base_dir, name)
    if not path_exists(spark, path):
        return None
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(path)

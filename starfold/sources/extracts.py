"""The raw extracts of one run, read from files with declared schemas.

Orders, customers and stores arrive as headered CSV, products as JSON (one array per
file, or JSON Lines, also mixed); Parquet extracts that carry the delivery columns are read
as they are. Text extracts without delivery columns get them from the files:
``ingested_at`` is the file's modification time and ``src_seq`` the position in
the read. CSV and JSON-array files are read whole (one task per file), so
positions follow the lines of each file: "first" means the earliest file, then
the earliest line. JSON Lines files may be split between tasks, and positions
then follow the lines only within each split; deliver repeated product ids as
JSON arrays, or with their own delivery columns, when "first" must hold.
"""

from __future__ import annotations

import csv
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starfold.sources.csv import files_by_first_line, read_csv_extract
from starfold.sources.json import read_json_records
from starfold.sources.tables import CUSTOMER_TEXT_COLUMNS, ORDER_TEXT_COLUMNS, RAW_CUSTOMERS, RAW_ORDERS, RAW_PRODUCTS, RAW_STORES

DELIVERY = ("batch_id", "src_seq", "ingested_at")


@dataclass(frozen=True)
class Extracts:
    orders: DataFrame
    customers: DataFrame
    products: DataFrame
    malformed: DataFrame
    stores: DataFrame | None = None


def _is(path: str, *exts: str) -> bool:
    return path.rstrip("/").lower().endswith(tuple(f".{e}" for e in exts))


def _text_csv(spark: SparkSession, path: str, columns: tuple[str, ...], full: T.StructType, work_dir: str | None):
    headers = [next(csv.reader([line])) for line in files_by_first_line(spark, path)]
    if all(c in header for header in headers for c in DELIVERY):
        extract = read_csv_extract(spark, path, full, work_dir=work_dir)
    else:
        schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
        extract = read_csv_extract(spark, path, schema, work_dir=work_dir, add_delivery=True)
    return extract.rows.select(*[f.name for f in full.fields]), extract.malformed


def read_orders(spark: SparkSession, path: str, work_dir: str | None = None) -> tuple[DataFrame, DataFrame | None]:
    """Raw order rows, and for CSV the malformed-line report."""
    if _is(path, "csv"):
        return _text_csv(spark, path, ORDER_TEXT_COLUMNS, RAW_ORDERS, work_dir)
    return spark.read.schema(RAW_ORDERS).parquet(path), None


def read_customers(spark: SparkSession, path: str, work_dir: str | None = None) -> tuple[DataFrame, DataFrame | None]:
    """Raw customer rows, and for CSV the malformed-line report."""
    if _is(path, "csv"):
        return _text_csv(spark, path, CUSTOMER_TEXT_COLUMNS, RAW_CUSTOMERS, work_dir)
    return spark.read.schema(RAW_CUSTOMERS).parquet(path), None


def read_products(spark: SparkSession, path: str) -> DataFrame:
    """Raw product records from nested JSON (an array per file, or JSON Lines) or Parquet."""
    if not _is(path, "json", "jsonl"):
        return spark.read.schema(RAW_PRODUCTS).parquet(path)
    groups: dict[bool, list[str]] = {False: [], True: []}
    for line, files in files_by_first_line(spark, path).items():
        groups[line.lstrip().startswith("[")] += files
    parts = [
        read_json_records(spark, files, RAW_PRODUCTS, one_array_per_file=arrays).select(*RAW_PRODUCTS.names, "_metadata.file_modification_time")
        for arrays, files in groups.items()
        if files
    ]
    if not parts:
        return spark.createDataFrame([], RAW_PRODUCTS)
    delivery = {"batch_id": F.lit(0), "src_seq": F.monotonically_increasing_id(), "ingested_at": F.col("file_modification_time")}
    records = reduce(DataFrame.unionByName, parts)
    return records.select(*[F.coalesce(n, delivery[n]).alias(n) if n in delivery else n for n in RAW_PRODUCTS.names])


def read_stores(spark: SparkSession, path: str, work_dir: str | None = None) -> tuple[DataFrame, DataFrame | None]:
    """Store rows from CSV, with the malformed-line report, or Parquet."""
    if _is(path, "csv"):
        extract = read_csv_extract(spark, path, RAW_STORES, work_dir=work_dir)
        return extract.rows, extract.malformed
    return spark.read.schema(RAW_STORES).parquet(path), None


def read_extracts(
    spark: SparkSession, orders: str, customers: str, products: str, work_dir: str | None = None, stores: str | None = None
) -> Extracts:
    """Read the extracts of one run; malformed CSV lines of all text extracts are reported together."""
    o, bad_o = read_orders(spark, orders, work_dir and f"{work_dir}/orders")
    c, bad_c = read_customers(spark, customers, work_dir and f"{work_dir}/customers")
    s, bad_s = read_stores(spark, stores, work_dir and f"{work_dir}/stores") if stores else (None, None)
    reports = [r for r in (bad_o, bad_c, bad_s) if r is not None]
    malformed = reduce(DataFrame.unionByName, reports, spark.createDataFrame([], "file string, line string"))
    return Extracts(o, c, read_products(spark, products), malformed, s)

"""Nested JSON records: read with a declared schema and flatten to dot-named columns.

A file holding one JSON array is read with ``multiLine`` (one task per file);
JSON Lines files split like any text file, so large extracts should use them.
Absent objects or fields read as null, and flattening a null object gives
nulls in all of its fields.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starfold.functions import parse_grouped_number

# Timestamps keep their microseconds (Spark's default JSON format stops at milliseconds).
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def read_json_records(
    spark: SparkSession, paths: str | Sequence[str], schema: T.StructType, one_array_per_file: bool = False
) -> DataFrame:
    """Read JSON records with ``schema`` (no inference); malformed records fail the read."""
    reader = spark.read.schema(schema).option("mode", "FAILFAST").option("timestampFormat", TIMESTAMP_FORMAT)
    if one_array_per_file:
        reader = reader.option("multiLine", "true")
    return reader.json(list(paths) if not isinstance(paths, str) else paths)


def _leaves(schema: T.StructType, prefix: tuple[str, ...] = ()) -> list[tuple[str, ...]]:
    out = []
    for f in schema.fields:
        path = prefix + (f.name,)
        if isinstance(f.dataType, T.StructType):
            out.extend(_leaves(f.dataType, path))
        else:
            out.append(path)
    return out


def _field(path: tuple[str, ...]) -> Column:
    c = F.col(f"`{path[0]}`")
    for name in path[1:]:
        c = c.getField(name)
    return c


def flatten_struct(df: DataFrame, sep: str = ".") -> DataFrame:
    """One column per leaf field, named by joining the field path with ``sep`` (``category.name``)."""
    return df.select(*[_field(p).alias(sep.join(p)) for p in _leaves(df.schema)])


def flat_products(records: DataFrame) -> DataFrame:
    """Product records as read from JSON, flattened, with the list price parsed whether it came as number or text."""
    flat = flatten_struct(records, "_")
    price = parse_grouped_number(F.col("pricing_price"))
    return flat.select("product_id", "product_name", "category_name", price.alias("price"), "src_seq")


def write_json_lines(df: DataFrame, path: str) -> None:
    """Write ``df`` as JSON Lines files (nested objects kept, null fields omitted)."""
    df.write.mode("errorifexists").option("timestampFormat", TIMESTAMP_FORMAT).json(path)

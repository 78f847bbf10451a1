"""A whole relational table read in parallel slices of a numeric key.

Spark splits ``[lower, upper]`` of ``partition_column`` into ``num_slices``
ranges and reads each with its own query and connection; rows outside the
bounds fall into the first or last slice, so the result holds every row once
whatever the bounds or the number of slices. The bounds come from one
``min``/``max`` query pushed to the database.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def key_bounds(spark: SparkSession, url: str, table: str, column: str, properties: dict[str, str]) -> tuple[int, int]:
    """(min, max) of ``column`` computed by the database."""
    q = f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) bounds"
    row = spark.read.jdbc(url, q, properties=properties).first()
    if row is None or row.lo is None:
        return 0, 0
    return int(row.lo), int(row.hi)


def read_db_table(
    spark: SparkSession,
    url: str,
    table: str,
    partition_column: str,
    num_slices: int,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Every row of ``table``, read as ``num_slices`` parallel range queries on ``partition_column``."""
    props = dict(properties or {})
    lo, hi = key_bounds(spark, url, table, partition_column, props)
    return spark.read.jdbc(
        url, table, column=partition_column, lowerBound=lo, upperBound=hi + 1,
        numPartitions=max(1, num_slices), properties=props,
    )

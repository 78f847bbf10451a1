"""Row layout for writes: partitioned by a column (one folder per value), or one small file.

A partitioned write makes every task write one file for every value it holds, so without a
layout the file count grows as tasks times values. Rebalancing on the column brings each
value's rows together first; adaptive execution then splits large values over more tasks and
joins small ones, so the number of files follows the amount of data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

#: Whole tables are written with Zstandard: the files are smaller than with Snappy, Spark's default.
PARQUET_OPTIONS: dict[str, str] = {"compression": "zstd"}


def for_partitioned_write(df: DataFrame, column: str) -> DataFrame:
    """``df`` rebalanced on ``column``, ready for ``partitionBy(column)``."""
    return df.hint("rebalance", column)


def write_one_file(df: DataFrame, path: str) -> None:
    """Write a small result as one Parquet file at a fresh ``path``.

    The shuffle leaves the work behind ``df`` in its own tasks; ``coalesce(1)`` would run all of
    it in one task, which then holds the hash tables of every partition at once.
    """
    df.repartition(1).write.mode("errorifexists").parquet(path)

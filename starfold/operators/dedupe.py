"""Keep-first and keep-latest deduplication by key.

"First" is the smallest value of an explicit ordering (for the raw extracts,
``(ingested_at, src_seq)``), never the physical row order, so the result does
not depend on file splits or partitioning.

The choice is made by a grouped ``min``/``max`` over a struct whose leading
fields are the ordering columns. Rows hold texts, so Spark aggregates them by
sorting. They are therefore brought together by key first and sorted once, in
partitions whose size follows ``spark.sql.shuffle.partitions``; sorting whole
input splits before the shuffle as well would spill most of the table and
hardly shrink it, since few rows share a key. The rows of a key delivered very
often meet in one task, which sorts them on disk if need be. A null key is one
key, as in SQL grouping.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _pick(df: DataFrame, keys: Sequence[str], order: Sequence[str], pick) -> DataFrame:
    keys, order = list(keys), list(order)
    rest = [c for c in df.columns if c not in keys and c not in order]
    row = F.struct(*[F.col(c) for c in order + rest]).alias("_row")
    picked = df.repartition(*keys).groupBy(*keys).agg(pick(row).alias("_row"))
    return picked.select(*[F.col(k) for k in keys], *[F.col(f"_row.{c}").alias(c) for c in order + rest]).select(
        *df.columns
    )


def keep_first(df: DataFrame, keys: Sequence[str] | str, order: Sequence[str]) -> DataFrame:
    """One row per key: the row with the smallest ``order`` values, all columns kept."""
    return _pick(df, [keys] if isinstance(keys, str) else keys, order, F.min)


def keep_latest(df: DataFrame, keys: Sequence[str] | str, order: Sequence[str]) -> DataFrame:
    """One row per key: the row with the largest ``order`` values, all columns kept."""
    return _pick(df, [keys] if isinstance(keys, str) else keys, order, F.max)

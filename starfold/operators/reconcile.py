"""Counts, duplicate keys, control totals and load reconciliation.

Totals are exact decimal sums rounded half-up to cents (see
:mod:`starfold.functions.amounts`), so they do not depend on partitioning or
row order. Each check reads the data it checks in a single aggregation pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starfold.functions import exact_sum, to_cents


def duplicate_key_counts(tables: Sequence[tuple[str, DataFrame, str]]) -> DataFrame:
    """Repeated keys and surplus rows of several ``(name, df, key)`` tables in one job; an empty table has 0 of both.

    ``repeated_keys`` are key values with more than one row, ``surplus_rows`` are rows minus keys. A
    null key counts as one value. The per-key counts are aggregated partially before the shuffle,
    so a hot key does not gather its rows in one task.
    """
    parts = [df.select(F.lit(name).alias("table_name"), F.col(key).cast("string").alias("_k")) for name, df, key in tables]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    per_key = union.groupBy("table_name", "_k").agg(F.count("*").alias("n"))
    counted = per_key.groupBy("table_name").agg(
        F.count_if(F.col("n") > 1).alias("repeated_keys"),
        (F.sum("n") - F.count("*")).cast("bigint").alias("surplus_rows"),
    )
    names = union.sparkSession.createDataFrame([(name,) for name, _, _ in tables], "table_name string")
    return names.join(counted, "table_name", "left").na.fill(0)


def control_total(df: DataFrame, measure: str = "sales_amount") -> DataFrame:
    """``rows`` and ``total_sales``: the exact total of ``measure`` rounded to cents (0 when empty)."""
    return df.agg(F.count("*").alias("rows"), to_cents(exact_sum(F.col(measure))).alias("total_sales"))


def reconcile(source: DataFrame, target: DataFrame, key: str = "order_id", measure: str = "sales_amount") -> DataFrame:
    """Compare a run's rows with the whole loaded table; one row with PASS or FAIL.

    ``PASS`` needs equal row counts, equal totals after rounding each to cents,
    and no key repeated in the target. Both sides go through one grouped pass:
    per (side, key) counts and partial totals, then one global aggregate.
    """
    both = source.select(F.lit(True).alias("_src"), F.col(key).alias("_k"), F.col(measure).alias("_m")).unionByName(
        target.select(F.lit(False).alias("_src"), F.col(key).alias("_k"), F.col(measure).alias("_m"))
    )
    per_key = both.groupBy("_src", "_k").agg(F.count("*").alias("n"), exact_sum(F.col("_m")).alias("t"))
    src, tgt = F.col("_src"), ~F.col("_src")
    summary = per_key.agg(
        F.coalesce(F.sum(F.when(src, F.col("n"))), F.lit(0)).cast("bigint").alias("source_valid_rows"),
        F.coalesce(F.sum(F.when(tgt, F.col("n"))), F.lit(0)).cast("bigint").alias("warehouse_rows"),
        F.count_if(tgt & (F.col("n") > 1)).cast("bigint").alias("duplicate_order_ids"),
        to_cents(F.coalesce(F.sum(F.when(src, F.col("t"))), F.lit(0))).alias("source_total_sales"),
        to_cents(F.coalesce(F.sum(F.when(tgt, F.col("t"))), F.lit(0))).alias("warehouse_total_sales"),
    )
    ok = (
        (F.col("source_valid_rows") == F.col("warehouse_rows"))
        & (F.col("source_total_sales") == F.col("warehouse_total_sales"))
        & (F.col("duplicate_order_ids") == 0)
    )
    return summary.withColumn("status", F.when(ok, F.lit("PASS")).otherwise(F.lit("FAIL")))

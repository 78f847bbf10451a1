"""Data-quality profiles: rule violations, reject counts, value frequencies.

Each profile is one aggregation pass: counts per rule are ``count_if`` columns
of a single ``agg`` (aggregated partially on the map side), and a table of
named counts is produced by ``unpivot`` rather than by one job per rule.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def count_rules(df: DataFrame, rules: Sequence[tuple[str, Column]], name: str = "rule", value: str = "violations") -> DataFrame:
    """One row per rule: how many rows of ``df`` satisfy its condition (null counts as no)."""
    wide = df.agg(*[F.count_if(F.coalesce(cond, F.lit(False))).alias(n) for n, cond in rules])
    return wide.unpivot([], [n for n, _ in rules], name, value)


def reject_summary(tagged: DataFrame, reasons: Sequence[str], reason: str = "reject_reason") -> DataFrame:
    """Rejects per reason, every listed reason included (0 when none), and their share of all rows (null without rows).

    The row total travels through the unpivot as an id column, so the whole
    summary is one aggregation pass with no join.
    """
    wide = tagged.agg(F.count("*").alias("_n"), *[F.count_if(F.col(reason) == r).alias(r) for r in reasons])
    long = wide.unpivot(["_n"], list(reasons), reason, "rejects")
    return long.select(
        reason,
        F.col("rejects").cast("bigint").alias("rejects"),
        F.try_divide("rejects", "_n").cast("double").alias("share"),
    )

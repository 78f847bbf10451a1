"""Business-rule routing: presence joins, rule filters and first-failed-rule tagging.

Reference lookups compare keys null-safely (a null key matches a null key) and
detect a match by a marker column, never by a looked-up value that may itself
be null. Joins are declared plainly: with adaptive execution on, Spark measures
the dimension at run time and broadcasts it only when it is below
``spark.sql.adaptive.autoBroadcastJoinThreshold``; above that it falls back to a
sort-merge join whose skewed partitions (a hot customer or product) AQE splits.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def mark_presence(
    df: DataFrame, dim: DataFrame, key: str, flag: str, carry: Sequence[tuple[str, str]] = ()
) -> DataFrame:
    """Left-join ``dim`` (one row per ``key``) and add boolean ``flag``: whether the key exists.

    ``carry`` lists ``(dim_column, output_name)`` pairs brought along; they are null
    when the key is absent. The join never multiplies rows because ``dim`` is unique
    on ``key``.
    """
    right_key = f"_{flag}_key"
    right = dim.select(
        F.col(key).alias(right_key), F.lit(True).alias(flag), *[F.col(c).alias(n) for c, n in carry]
    )
    joined = df.join(right, df[key].eqNullSafe(right[right_key]), "left")
    return joined.drop(right_key).withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def semi_join_known(df: DataFrame, dim: DataFrame, key: str) -> DataFrame:
    """Rows of ``df`` whose ``key`` exists in ``dim`` (null-safe)."""
    right = dim.select(F.col(key).alias("_k"))
    return df.join(right, df[key].eqNullSafe(right["_k"]), "left_semi")


def holds(rule: Column) -> Column:
    """Two-valued rule: a rule that evaluates to null counts as broken."""
    return F.coalesce(rule, F.lit(False))


def first_failed_rule(rules: Sequence[tuple[str, Column]]) -> Column:
    """Name of the first rule (in the given order) that does not hold; null when all hold."""
    out = None
    for name, rule in rules:
        out = (F.when if out is None else out.when)(~holds(rule), F.lit(name))
    return out


def allowed_values(c: Column, allowed: Iterable[str]) -> Column:
    """True when ``c`` is one of ``allowed``; null ``c`` gives false."""
    return holds(c.isin(list(allowed)))

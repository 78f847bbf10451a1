"""Change detection across repeated deliveries of the same key.

The summaries aggregate in two grouped steps, (key, values) then key, so the
number of rows per key never has to fit in one task: the first step collapses
exact repeats map-side, and the second only sees one row per distinct version.
A field "changed" when it takes more than one value among a key's rows, where
null is a value of its own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _changed(c: str) -> Column:
    """Aggregate over versions: the field holds two distinct values, or a value and a null."""
    has_null = F.count("*") > F.count(F.col(c))
    has_value = F.count(F.col(c)) > 0
    return (F.min(c) != F.max(c)) | (has_null & has_value)


def _changed_list(fields: Sequence[str]) -> Column:
    flags = [F.when(F.coalesce(F.col(f"_chg_{f}"), F.lit(False)), F.lit(f)) for f in sorted(fields)]
    return F.filter(F.array(*flags), lambda x: x.isNotNull())


def version_summary(df: DataFrame, key: str, fields: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Per key: ``deliveries`` (rows), ``versions`` (distinct value combinations of ``fields``),
    ``changed_fields`` (sorted names of fields with more than one value), and the
    first and last row's ``order`` struct (``_first``, ``_last``) for callers that
    need the values of the earliest or latest delivery.
    """
    ordering = F.struct(*[F.col(c) for c in order])
    per_version = df.groupBy(key, *fields).agg(
        F.count("*").alias("_rows"), F.min(ordering).alias("_first"), F.max(ordering).alias("_last")
    )
    return per_version.groupBy(key).agg(
        F.sum("_rows").alias("deliveries"),
        F.count("*").alias("versions"),
        F.min(F.struct("_first", *fields)).alias("_first"),
        F.max(F.struct("_last", *fields)).alias("_last"),
        *[_changed(f).alias(f"_chg_{f}") for f in fields],
    ).withColumn("changed_fields", _changed_list(fields))


def resend_changes(raw: DataFrame, key: str, fields: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Keys delivered more than once, with deliveries, versions and which fields differ."""
    summary = version_summary(raw, key, fields, order)
    return summary.filter(F.col("deliveries") > 1).select(
        key, F.col("deliveries").cast("bigint"), F.col("versions").cast("bigint"), "changed_fields"
    )


def value_periods(df: DataFrame, key: str, fields: Sequence[str], time: str, seq: str) -> DataFrame:
    """One row per period in which a key's ``fields`` stayed the same, with ``valid_from`` and ``valid_to``.

    Of a key's rows with one ``time``, the one with the largest ``seq`` counts. A return to
    earlier values is a new period; nulls equal each other, and all null keys are one key. The
    last period has no ``valid_to``. Rows are reduced to one per key and time before the shuffle,
    so a key's window holds as many rows as it has delivery times.
    """
    latest = df.groupBy(key, time).agg(F.max(F.struct(seq, *fields)).alias("_row"))
    values = F.struct(*[F.col(f"_row.{f}").alias(f) for f in fields])
    rows = latest.select(key, F.col(time).alias("valid_from"), values.alias("_values"))
    in_order = Window.partitionBy(key).orderBy("valid_from")
    starts = rows.withColumn("_before", F.lag("_values").over(in_order)).filter(
        F.col("_before").isNull() | ~F.col("_before").eqNullSafe(F.col("_values"))
    )
    return starts.select(key, "_values.*", "valid_from", F.lead("valid_from").over(in_order).alias("valid_to"))


def row_digest(columns: Sequence[str]) -> list[Column]:
    """Two 64-bit hashes that together stand for the values of a row; a null differs from every value."""
    values = [v for c in columns for v in (F.col(c), F.col(c).isNull())]
    return [F.xxhash64(*values).alias("_h1"), F.xxhash64(F.lit(1), *reversed(values)).alias("_h2")]


def changed_rows(before: DataFrame, after: DataFrame) -> DataFrame:
    """One row: ``row_count`` of ``after``, and how many of its rows are ``changed``: not in ``before`` with equal values.

    Every row of both tables is compared, by a digest of 128 bits: whole rows would take several times the room
    in the shuffle.
    """
    digest = row_digest(after.columns)
    both = after.select(*digest, F.lit(1).alias("_after")).union(before.select(*digest, F.lit(0).alias("_after")))
    per_row = both.groupBy("_h1", "_h2").agg(F.sum("_after").alias("n"), F.min("_after").alias("new"))
    return per_row.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("row_count"), F.coalesce(F.sum(F.when(F.col("new") == 1, F.col("n"))), F.lit(0)).alias("changed")
    )

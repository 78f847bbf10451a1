"""Approximate aggregates for large inputs: distinct counts, quantiles, heavy hitters, sampling.

All are mergeable sketches that Spark computes partially on each partition and
combines after the shuffle, so memory per group is bounded by the sketch size,
not by the number of rows in the group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def approx_distinct_by(df: DataFrame, groups: Sequence[Column | str], column: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-null ``column`` values per group (relative sd ``rsd``)."""
    return df.groupBy(*groups).agg(F.approx_count_distinct(column, rsd).cast("bigint").alias("distinct_estimate"))


def approx_quantiles_by(
    df: DataFrame, groups: Sequence[str], column: str, probs: Sequence[float], accuracy: int = 10_000
) -> DataFrame:
    """Exact row count (``rows``) and approximate quantiles ``q0, q1, ...`` of ``column`` per group.

    ``percentile_approx`` with ``accuracy`` A returns values whose rank is within
    ``1/A`` of the group size of the exact rank.
    """
    q = F.percentile_approx(column, list(probs), accuracy)
    agg = df.groupBy(*groups).agg(F.count("*").alias("rows"), q.alias("_q"))
    return agg.select(*groups, "rows", *[F.col("_q")[i].alias(f"q{i}") for i in range(len(probs))])


def approx_top_items(df: DataFrame, column: str, k: int, tracked: int = 10_000) -> DataFrame:
    """The ``k`` most frequent values of ``column`` with estimated counts, in one pass.

    Uses a frequent-items sketch that tracks at most ``tracked`` items per
    partition; its count error is a small fraction (about 3.5 / ``tracked``) of
    the number of rows, independent of how many distinct values exist.
    """
    top = df.agg(F.expr(f"approx_top_k({column}, {int(k)}, {int(tracked)})").alias("_top"))
    return top.select(F.explode("_top").alias("_t")).select(
        F.col("_t.item").alias(column), F.col("_t.count").cast("bigint").alias("est_count")
    )


def hash_sample(df: DataFrame, key: str, fraction: float, seed: int) -> DataFrame:
    """Rows whose ``key`` hashes (with ``seed``) into the lowest ``fraction`` of the hash range.

    Every key is kept independently with probability ``fraction``; the same seed
    keeps the same keys on every run, whatever the partitioning or row order.
    """
    buckets = 1 << 20
    h = F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(buckets))
    return df.filter(h < F.lit(int(round(fraction * buckets))))


def drift(df: DataFrame, batch: str, fields: Sequence[str], k: int = 1000, points: int = 400) -> DataFrame:
    """Per ``batch`` and number field: ``readable`` and ``unreadable`` (null) values, and the ``gap`` to the batch before.

    The gap is the largest difference between the two batches' shares of values up to any number. Each
    batch is reduced to ``points`` quantiles of a KLL sketch of size ``k``, which keeps the gap within
    0.02 of the exact one. It is null where either batch has no readable value.
    """
    long = df.select(batch, *fields).unpivot([batch], list(fields), "field", "value")
    per = long.groupBy(batch, "field").agg(
        F.count("value").alias("readable"), F.count_if(F.col("value").isNull()).alias("unreadable"), F.kll_sketch_agg_double("value", k).alias("_sketch")
    )
    shares = F.array(*[F.lit((i + 0.5) / points) for i in range(points)])
    per = per.withColumn("_own", F.when(F.col("readable") > 0, F.kll_sketch_get_quantile_double("_sketch", shares))).drop("_sketch")
    # One row per batch and field, so the window stays small.
    per = per.withColumn("_before", F.lag("_own").over(Window.partitionBy("field").orderBy(batch)))
    signed = lambda values, sign: F.transform(values, lambda x: F.struct(x.alias("x"), F.lit(sign).alias("sign")))
    steps = per.select(batch, "field", F.explode(F.concat(signed(F.col("_own"), 1), signed(F.col("_before"), -1))).alias("_step"))
    up_to = Window.partitionBy(batch, "field").orderBy("_step.x").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    apart = steps.select(batch, "field", F.abs(F.sum("_step.sign").over(up_to)).alias("_apart"))
    gaps = apart.groupBy(batch, "field").agg((F.max("_apart") / points).alias("gap"))
    return per.join(gaps, [batch, "field"], "left").select(batch, "field", "readable", "unreadable", "gap")


def gained_and_lost(df: DataFrame, period: str, member: str, size: int = 15) -> DataFrame:
    """Per ``period``: estimated distinct ``members``, those ``gained`` since the period before, and those ``lost``.

    The period before is the latest earlier one with a member; in the first, all are gained. Theta
    sketches of ``2 ** size`` entries count up to that many members exactly and err by under 2 % of both
    periods' members beyond. Null members are left out.
    """
    per = df.where(F.col(member).isNotNull()).groupBy(period).agg(F.theta_sketch_agg(member, size).alias("_own"))
    # One row per period, so the window stays small.
    per = per.withColumn("_before", F.lag("_own").over(Window.orderBy(period)))
    estimate = lambda sketch: F.coalesce(F.theta_sketch_estimate(sketch), F.lit(0)).cast("bigint")
    return per.select(
        period,
        estimate(F.col("_own")).alias("members"),
        estimate(F.when(F.col("_before").isNull(), F.col("_own")).otherwise(F.theta_difference("_own", "_before"))).alias("gained"),
        estimate(F.theta_difference("_before", "_own")).alias("lost"),
    )

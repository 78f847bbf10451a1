"""Connected components of a link table too large for one machine.

Alternates the two star steps of Kiveris et al. ("Connected components in MapReduce and
beyond", 2014): every node's larger neighbours, then its smaller ones, are tied to its
smallest neighbour until only stars remain. Minima are aggregated before the shuffle and the
joins have one small side row per node, so a component of any size is split over tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starfold.session import checkpoint_root


def _large_star(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("root").alias("node"), F.col("node").alias("root")))
    least = both.groupBy("node").agg(F.least(F.min("root"), F.first("node")).alias("least"))
    return (
        both.join(least, "node")
        .where("root > node")
        .select(F.col("root").alias("node"), F.col("least").alias("root"))
        .distinct()
    )


def _small_star(links: DataFrame) -> DataFrame:
    least = links.groupBy("node").agg(F.min("root").alias("least"))
    moved = links.join(least, "node").where("root <> least").select(F.col("root").alias("node"), F.col("least").alias("root"))
    return moved.unionByName(least.select("node", F.col("least").alias("root"))).distinct()


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """(node, root) for every node that has a link to another; ``root`` is the component's smallest node.

    ``links`` has two columns ``a`` and ``b`` of one ordered type; nulls and self-links are
    ignored, repeated links do no harm. Each step is checkpointed, so a lost executor costs
    at most one step. An empty link table gives an empty result.
    """
    checkpoint_root(links.sparkSession)
    stars = (
        links.where(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root"))
        .distinct()
        .checkpoint()
    )
    before = _state(stars)
    while before[0]:
        stars = _small_star(_large_star(stars)).checkpoint()
        after = _state(stars)
        if after == before:
            break
        before = after
    return stars

"""Shards by weighted rendezvous hashing of stable record keys.

Every (key, shard) pair has a pseudo-random score; a record goes to its highest-scoring
shard. A new shard only ever takes records for itself: no record moves between old shards. A
shard's expected share of the records is its share of the weights.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from starfold.session import checkpoint_root

#: Rows numbered by one task, on average.
ROWS_PER_BLOCK = 500_000


def shard_of(key: Column, weights: Sequence[float]) -> Column:
    """The shard (0 to ``len(weights) - 1``) of a key; depends on nothing but the key and the weights.

    A null key is hashed like any other value, so all such records share one shard.
    """
    if not weights or min(weights) <= 0:
        raise ValueError("every shard needs a positive weight")
    text = F.coalesce(key.cast("string"), F.lit("\x00"))
    scores = []
    for shard, weight in enumerate(weights):
        unit = (F.shiftrightunsigned(F.xxhash64(text, F.lit(shard)), 11) + F.lit(0.5)) / F.lit(float(2**53))
        scores.append(F.struct((F.log(unit) / F.lit(float(weight))).alias("score"), F.lit(shard).alias("shard")))
    return F.greatest(*scores)["shard"] if len(scores) > 1 else F.lit(0)


def add_slots(rows: DataFrame, shard_col: str, order_col: str, slot_col: str = "slot") -> DataFrame:
    """``rows`` numbered from 0 without gaps within each shard.

    A shard is cut into blocks by a hash of its key; blocks are counted first, then numbered
    side by side, each starting where the earlier ones end. So no task sees a whole shard.
    """
    checkpoint_root(rows.sparkSession)
    blocks = 1 + rows.count() // ROWS_PER_BLOCK
    placed = rows.withColumn("_block", F.pmod(F.xxhash64(F.lit("block"), order_col), F.lit(blocks)))
    sizes = placed.groupBy(F.col(shard_col).alias("_shard"), F.col("_block").alias("_of")).count()
    before = F.sum("count").over(W.partitionBy("_shard").orderBy("_of")) - F.col("count")
    starts = sizes.select("_shard", "_of", before.alias("_start"))
    order = W.partitionBy(shard_col, "_block").orderBy(order_col)
    return (
        placed.withColumn("_at", F.row_number().over(order))
        .join(starts, (F.col(shard_col) == F.col("_shard")) & (F.col("_block") == F.col("_of")))
        .withColumn(slot_col, F.col("_start") + F.col("_at") - 1)
        .drop("_block", "_shard", "_of", "_start", "_at")
    )


def assign_shards(docs: DataFrame, weights: Sequence[float], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(``id_col``, size, text_crc32, shard, slot, grown_shard) of every row of ``docs``.

    ``size`` is the text's UTF-8 bytes plus 1 and ``text_crc32`` its checksum, both of an
    empty text for null. ``grown_shard`` is where the record would go with one more shard of
    average weight. Rows with equal ids share a shard and have slots of their own.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    grown = [*weights, sum(weights) / len(weights)]
    rows = docs.select(
        id_col,
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        shard_of(F.col(id_col), weights).alias("shard"),
        shard_of(F.col(id_col), grown).alias("grown_shard"),
    )
    checkpoint_root(docs.sparkSession)
    return add_slots(rows.checkpoint(), "shard", id_col).select(id_col, "size", "text_crc32", "shard", "slot", "grown_shard")


def write_shards(docs: DataFrame, weights: Sequence[float], path: str, id_col: str = "doc_id") -> None:
    """Write ``docs`` as Parquet with one folder ``shard=<n>`` per shard; large shards get several files."""
    docs.withColumn("shard", shard_of(F.col(id_col), weights)).hint("rebalance", "shard").write.partitionBy("shard").parquet(path)

"""Streaming arrival profile: rows, unparsable dates and late rows per arrival day.

A stateless projection followed by a native streaming aggregation keyed by
the UTC calendar day of ``ingested_at``; the state is checkpointed by Spark.
Each micro-batch's complete result is published as a snapshot keyed by the
micro-batch id, so a replay rewrites nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starfold.functions import parse_mixed_dates
from starfold.functions.text import null_na_tokens
from starfold.plans import retail
from starfold.streaming.orders import consume, epoch_name
from starfold.warehouse import layout, versions

LATE_AFTER_DAYS = 7


def utc_day(ts) -> F.Column:
    """Calendar day of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))


def arrivals_by_day(orders: DataFrame, late_after_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Per arrival day: rows arrived, rows with an unparsable order date, rows arriving late."""
    day = utc_day(F.col("ingested_at"))
    parsed = parse_mixed_dates(null_na_tokens(F.col("order_date")), retail.ORDER_DATE_FORMATS)
    rows = orders.select(day.alias("arrival_day"), parsed.alias("_d"))
    return rows.groupBy("arrival_day").agg(
        F.count("*").alias("arrived"),
        F.count_if(F.col("_d").isNull()).alias("unparsed"),
        F.count_if(F.datediff(F.col("arrival_day"), F.col("_d")) > late_after_days).alias("late"),
    )


class SnapshotWriter:
    """``foreachBatch`` handler publishing each complete result as the snapshot of its micro-batch."""

    def __init__(self, path: str):
        self.path = path

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        target, done = versions.attempt_folder(batch.sparkSession, self.path, epoch_name(epoch_id))
        if done:
            consume(batch)
        else:
            layout.write_one_file(batch, target)


def read_snapshot(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The newest committed snapshot under ``path`` (empty with ``schema`` when none)."""
    snapshots = versions.committed_attempts(spark, path, "epoch-")
    return spark.read.parquet(snapshots[-1][1]) if snapshots else spark.createDataFrame([], schema)


def start_arrival_profile(orders: DataFrame, path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start the arrival-profile stream over raw order rows; snapshots go to ``path``."""
    writer = (
        arrivals_by_day(orders)
        .writeStream.outputMode("complete")
        .foreachBatch(SnapshotWriter(path))
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()

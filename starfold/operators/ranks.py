"""Ranks over a whole table without gathering it in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starfold.session import new_work_dir


def count_lower(df: DataFrame, value: str) -> DataFrame:
    """(``value``, lower): for every distinct ``value`` of ``df``, how many rows have a smaller one.

    Distinct values are counted first and split into ranges; only each range's number of rows
    passes through the driver. Nulls come first and are smaller than any value.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, "ranges")
    counts = df.groupBy(value).agg(F.count("*").alias("_n"))
    counts.repartitionByRange(value).withColumn("_range", F.spark_partition_id()).write.parquet(path)
    ranges = spark.read.parquet(path)
    before, starts = 0, []
    for row in ranges.groupBy("_range").agg(F.sum("_n").alias("n")).orderBy("_range").collect():
        starts.append((row["_range"], before))
        before += row["n"]
    own = Window.partitionBy("_range").orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = ranges.join(spark.createDataFrame(starts, "_range int, _before bigint"), "_range")
    return placed.select(value, (F.col("_before") + F.sum("_n").over(own) - F.col("_n")).alias("lower"))

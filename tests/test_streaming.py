"""Streaming routing on hand-built micro-batches: earliest row wins inside a micro-batch, late resends are ignored."""

from __future__ import annotations

import datetime
import os
import time

from pyspark.sql import functions as F
from starfold.session import new_work_dir
from starfold.sources.tables import RAW_ORDERS
from starfold.streaming import arrivals

T0 = datetime.datetime(2025, 1, 1)


def _order(oid, seq, qty="1", status="paid", minutes=0):
    return (oid, "C1", "P1", "2025-01-02", qty, "10", "0", status, 1, seq, T0 + datetime.timedelta(minutes=minutes))


def _deliver(spark, path, batches):
    """Write each list of rows as one Parquet file, older files modified first."""
    os.makedirs(path, exist_ok=True)
    now = time.time() - 100
    for i, rows in enumerate(batches):
        tmp = f"{path}-tmp-{i}"
        spark.createDataFrame(rows, RAW_ORDERS).coalesce(1).write.parquet(tmp)
        part = next(f for f in os.listdir(tmp) if f.startswith("part-"))
        os.rename(f"{tmp}/{part}", f"{path}/part-{i:05d}.parquet")
        os.utime(f"{path}/part-{i:05d}.parquet", (now + 10 * i, now + 10 * i))


def test_arrival_snapshot_is_one_file_from_many_tasks(spark):
    out = new_work_dir(spark, "t-arrivals")
    arrivals.SnapshotWriter(out)(spark.range(0, 80, 1, 8).withColumn("task", F.spark_partition_id()), 0)
    rows = arrivals.read_snapshot(spark, out, "id bigint, task int")
    assert rows.count() == 80 and len(rows.inputFiles()) == 1
    assert rows.select("task").distinct().count() == 8

"""Session helpers: building a session and finding the shared work folder.

Jobs that materialize intermediate tables (to cut lineage, or because a step
must be durable across restarts) write them under the cluster's shared
checkpoint folder, ``spark.checkpoint.dir``. On a cluster that setting names a
shared file system; a local session without it gets a private temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

#: Streaming state that never expires is kept on local disk, in bounded memory, instead of in the executors' heaps;
#: a micro-batch saves its changes, not whole files of the store. Counting the state's rows would read every key again.
STATE_SETTINGS: dict[str, str] = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Use ``values`` inside the block, where the session has no setting of its own.

    A streaming query copies the session's settings when it starts, so it keeps them after the block.
    """
    added = [k for k in values if spark.conf.get(k, None) is None]
    for k in added:
        spark.conf.set(k, values[k])
    try:
        yield
    finally:
        for k in added:
            spark.conf.unset(k)


def build_session(app: str = "starfold", master: str | None = None, shuffle_partitions: int | None = None) -> SparkSession:
    """A session with the settings these jobs rely on: UTC, adaptive execution, no UI,
    and the RocksDB state store, which keeps streaming state on local disk instead
    of executor memory (the first-arrival state of an order stream never expires).
    """
    b = SparkSession.builder.appName(app)
    if master:
        b = b.master(master)
    b = (
        b.config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config(map=STATE_SETTINGS)
    )
    if shuffle_partitions:
        b = b.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return b.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; a private temporary one only for local sessions without it."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="starfold-checkpoints-"))
    return sc.getCheckpointDir().rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder path under the checkpoint root for one job's own files."""
    return f"{checkpoint_root(spark)}/starfold/{label}-{uuid.uuid4().hex[:12]}"

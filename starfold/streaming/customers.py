"""Streaming customer dimension: the latest record of each id wins.

The stream keeps, per (missing-token-nulled) customer id, the row with the
largest ``(ingested_at, src_seq)`` seen so far as a native streaming
aggregation in update mode, so an out-of-order older record never overwrites
a newer one. Each micro-batch upserts the ids it touched into the dimension
(a new snapshot); a ledger marker per micro-batch makes a replay skip the
work, and the upsert itself is idempotent should the marker be missing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starfold.plans import retail
from starfold.streaming.orders import consume, stream_identity
from starfold.sources.tables import CUSTOMER_TEXT_COLUMNS
from starfold.warehouse import versions
from starfold.warehouse.store import Warehouse


def latest_customers(customers: DataFrame) -> DataFrame:
    """Streaming: per customer id, the latest delivered row so far, with cleaned columns."""
    c = retail.null_customer_tokens(customers)
    order = list(retail.DELIVERY_ORDER)
    rest = [x for x in CUSTOMER_TEXT_COLUMNS if x != "customer_id"]
    agg = c.groupBy("customer_id").agg(F.max(F.struct(*[F.col(x) for x in order + rest])).alias("_row"))
    flat = agg.select("customer_id", *[F.col(f"_row.{x}").alias(x) for x in rest])
    return retail.customer_columns(flat).select(*CUSTOMER_TEXT_COLUMNS)


class DimensionUpserter:
    """``foreachBatch`` handler upserting each micro-batch's latest rows into a dimension."""

    def __init__(self, warehouse: Warehouse, table: str = "dim_customer", stream_id: str = ""):
        self.warehouse = warehouse
        self.stream_id = stream_id
        self.table = table

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        marker = f"{self.warehouse.root}/_stream/{self.table}-epoch={self.stream_id}{epoch_id:012d}.done"
        if versions.path_exists(batch.sparkSession, marker):
            consume(batch)
            return
        self.warehouse.upsert_dimension(self.table, batch)
        versions.touch(batch.sparkSession, marker)


def start_customer_upsert(
    customers: DataFrame, warehouse: Warehouse, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Start the stream keeping ``dim_customer`` of ``warehouse`` current from raw customer rows."""
    writer = (
        latest_customers(customers)
        .writeStream.outputMode("update")
        .foreachBatch(DimensionUpserter(warehouse, stream_id=stream_identity(customers.sparkSession, checkpoint)))
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()

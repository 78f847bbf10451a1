"""Hot keys: one customer with a third of the orders, one order id delivered thousands of times.

Results must not depend on how Spark splits the work: the same rows come out
with broadcast lookups and with sort-merge lookups whose skewed partitions
adaptive execution splits.
"""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from starfold.plans import retail
from starfold.sources.tables import RAW_CUSTOMERS, RAW_ORDERS, RAW_PRODUCTS
from tests.conftest import rows_of

T0 = datetime.datetime(2025, 1, 1)


def _inputs(spark):
    n = 30_000
    orders = spark.range(n).select(
        F.concat(F.lit("O"), F.col("id").cast("string")).alias("order_id"),
        F.when(F.col("id") % 3 == 0, F.lit("C_HOT")).otherwise(F.concat(F.lit("C"), (F.col("id") % 500).cast("string"))).alias("customer_id"),
        F.concat(F.lit("P"), (F.col("id") % 50).cast("string")).alias("product_id"),
        F.lit("2025-01-02").alias("order_date"),
        F.lit("2").alias("qty"),
        F.lit("10.5").alias("unit_price"),
        F.lit("5").alias("discount_pct"),
        F.when(F.col("id") % 7 == 0, F.lit("pending")).otherwise(F.lit("paid")).alias("status"),
        F.lit(1).cast("bigint").alias("batch_id"),
        F.col("id").alias("src_seq"),
        (F.lit(T0) + F.make_interval(secs=F.col("id").cast("decimal(18,6)"))).alias("ingested_at"),
    )
    # one order id delivered 2,000 times; the delivery with src_seq 100000 is the first
    hot = spark.range(2000).select(
        F.lit("O_HOT").alias("order_id"), F.lit("C_HOT").alias("customer_id"), F.lit("P1").alias("product_id"),
        F.lit("2025-01-02").alias("order_date"), (F.col("id") + 1).cast("string").alias("qty"),
        F.lit("1").alias("unit_price"), F.lit("0").alias("discount_pct"), F.lit("paid").alias("status"),
        F.lit(1).cast("bigint").alias("batch_id"), (F.col("id") + 100_000).alias("src_seq"),
        (F.lit(T0) + F.make_interval(days=F.lit(1), secs=F.col("id").cast("decimal(18,6)"))).alias("ingested_at"),
    )
    raw_orders = spark.createDataFrame(orders.unionByName(hot).rdd, RAW_ORDERS)
    customers = spark.createDataFrame(
        [("C_HOT", "wholesale", "bkk", "w@x", 0, 0, T0)] + [(f"C{i}", "n", "bkk", "e", 0, i + 1, T0) for i in range(500)],
        RAW_CUSTOMERS,
    )
    products = spark.createDataFrame([(f"P{i}", "p", ("Food",), ("1",), 0, i, T0) for i in range(50)], RAW_PRODUCTS)
    return raw_orders, customers, products


def test_hot_keys_give_the_same_rows_under_any_join_strategy(spark):
    raw_orders, customers, products = _inputs(spark)
    default = rows_of(retail.transform(raw_orders, customers, products).sales)
    confs = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        # keep several map tasks: a skewed partition is split along the map outputs that feed it
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    old = {k: spark.conf.get(k, None) for k in confs}
    try:
        for k, v in confs.items():
            spark.conf.set(k, v)
        sales = retail.transform(raw_orders, customers, products).sales
        split = rows_of(sales)
        plan = sales._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    assert "SortMergeJoin" in plan and "skew=true" in plan
    assert split == default
    hot = [r for r in default if r[0] == "O_HOT"]
    assert len(hot) == 1 and hot[0][4] == 1.0  # the first delivery (qty 1) wins
    assert len(default) == sum(1 for i in range(30_000) if i % 7 != 0) + 1

"""Run outputs: the reject file (CSV) and the validation record (JSON).

Both are published as versioned folders (see :mod:`starfold.warehouse.versions`):
each write is a new snapshot that replaces the earlier one for readers, and a
failed write leaves the earlier one in place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starfold.functions import format_date
from starfold.functions.numbers import decimal_text
from starfold.sources.tables import ORDER_REJECTS, VALIDATION
from starfold.warehouse import layout, versions

# CSV dialect of the reject file: header, doubled quotes inside quoted fields,
# empty field for null, values written with their spaces.
CSV_OPTIONS: dict[str, str] = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "dateFormat": "yyyy-MM-dd",
}


# Stands in, while reading, for a quoted empty field, so it is told apart from
# an unquoted empty field (null) and restored as an empty string.
_EMPTY_MARK = "\u0000empty\u0000"


def write_rejects_csv(rejects: DataFrame, path: str, partition_by: str | None = None) -> str:
    """Publish ``rejects`` as a new headered CSV snapshot under ``path``; returns its folder.

    ``partition_by`` writes one sub-folder per value of that column (a batch id).
    """
    numbers = [f.name for f in rejects.schema.fields if f.dataType.simpleString() == "double"]
    # Typed values take less room in the shuffle than their texts.
    out = layout.for_partitioned_write(rejects, partition_by) if partition_by else rejects
    out = out.withColumns({"order_date": format_date(F.col("order_date"))} | {c: decimal_text(F.col(c)) for c in numbers})
    target = versions.next_version(rejects.sparkSession, path)
    writer = out.write.mode("errorifexists").options(**CSV_OPTIONS)
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.csv(target)
    return target


def write_batch_rejects_csv(rejects: DataFrame, path: str, batches: Sequence[int]) -> str:
    """Publish the rejects of several batches under ``path``, one folder per batch; returns their folder.

    ``rejects`` has a ``batch_id``. A batch without rejects gets a file that holds only the header.
    """
    target = write_rejects_csv(rejects, path, partition_by="batch_id")
    spark = rejects.sparkSession
    written = set(versions.child_names(spark, target, "batch_id="))
    for name in sorted({f"batch_id={b}" for b in batches} - written):
        versions.touch(spark, f"{target}/{name}/part-header.csv", ",".join(ORDER_REJECTS.names) + "\n")
    return target


def read_rejects_csv(spark: SparkSession, path: str) -> DataFrame:
    """The newest committed reject file under ``path``, typed as the reject table."""
    latest = versions.latest_version(spark, path)
    return read_reject_files(spark, [latest] if latest else [])


def read_batch_rejects_csv(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Rejects with their ``batch_id`` from what ``write_batch_rejects_csv`` published under ``paths``.

    A batch written under several paths counts with its newest file only.
    """
    newest: dict[str, tuple[int, str]] = {}
    for path in paths:
        latest = versions.latest_version(spark, path)
        for name in versions.child_names(spark, latest, "batch_id=") if latest else []:
            folder = f"{latest}/{name}"
            newest[name] = max(newest.get(name, (0, "")), (versions.modified(spark, folder), folder))
    rows = read_reject_files(spark, [folder for _, folder in newest.values()], batch=True)
    return rows.select("batch_id", *ORDER_REJECTS.names)


def read_reject_files(spark: SparkSession, folders: list[str], batch: bool = False) -> DataFrame:
    """Typed rows of the reject files in ``folders``; with ``batch`` also the batch in each file's path."""
    if not folders:
        empty = spark.createDataFrame([], ORDER_REJECTS)
        return empty.withColumn("batch_id", F.lit(0).cast("bigint")) if batch else empty
    df = (
        spark.read.schema(ORDER_REJECTS)
        .options(**CSV_OPTIONS)
        .option("emptyValue", _EMPTY_MARK)
        .option("multiLine", "true")
        .option("mode", "FAILFAST")
        .csv(folders)
    )
    if batch:
        df = df.withColumn("batch_id", F.regexp_extract(F.col("_metadata.file_path"), "/batch_id=([0-9-]+)/", 1).cast("bigint"))
    strings = [f.name for f in ORDER_REJECTS.fields if f.dataType.simpleString() == "string"]
    return df.withColumns({c: F.when(F.col(c) == _EMPTY_MARK, F.lit("")).otherwise(F.col(c)) for c in strings})


def write_validation_json(record: DataFrame, path: str) -> str:
    """Publish the one-row validation record as a UTF-8 JSON document; returns its folder."""
    target = versions.next_version(record.sparkSession, path)
    record.coalesce(1).write.mode("errorifexists").option("encoding", "UTF-8").json(target)
    return target


def read_validation_json(spark: SparkSession, path: str) -> DataFrame:
    """The newest committed validation record under ``path``."""
    latest = versions.latest_version(spark, path)
    if latest is None:
        return spark.createDataFrame([], VALIDATION)
    return spark.read.schema(VALIDATION).option("mode", "FAILFAST").json(latest)

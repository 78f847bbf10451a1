"""Headered CSV extracts read with a declared schema.

Fields are quoted with doubled inner quotes; values keep their leading and
trailing white space; a field equal to a missing-value token reads as null.
Lines with too few or too many fields are not repaired: they are returned
separately as malformed, with their raw text, so a job can report or stop.

Quoted fields may contain newlines, so files are read whole (``multiLine``):
one task per file. Large extracts should therefore arrive as many files.
"""

from __future__ import annotations

import csv
from collections.abc import Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starfold.functions.text import NA_TOKENS, null_na_tokens
from starfold.session import new_work_dir
from starfold.warehouse.versions import first_line

MALFORMED = "_malformed"

# Reader and writer dialect of the extracts.
CSV_DIALECT: dict[str, str] = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


@dataclass(frozen=True)
class CsvExtract:
    rows: DataFrame
    malformed: DataFrame


def files_by_first_line(spark: SparkSession, paths: str | Sequence[str]) -> dict[str, list[str]]:
    """The files of ``paths`` (files or folders) by their first line that is not blank; files without one are left out."""
    files = [unquote(f) for f in spark.read.text([paths] if isinstance(paths, str) else list(paths)).inputFiles()]
    with ThreadPoolExecutor(16) as pool:
        lines = list(pool.map(lambda f: first_line(spark, f), files))
    groups: dict[str, list[str]] = {}
    for file, line in zip(files, lines):
        if line:
            groups.setdefault(line, []).append(file)
    return groups


def header_fields(header: str, schema: T.StructType) -> list[T.StructField]:
    """The fields of ``schema`` in the order of a header line; other columns are text. A missing column is an error."""
    names = next(csv.reader([header]))
    missing = [f.name for f in schema.fields if f.name not in names]
    if missing:
        raise ValueError(f"the header lacks {', '.join(missing)}; it has {', '.join(names)}")
    known = {f.name: f for f in schema.fields}
    return [known.get(n, T.StructField(n, T.StringType())) for n in names]


def read_csv_extract(
    spark: SparkSession,
    paths: str | Sequence[str],
    schema: T.StructType,
    na_tokens: Iterable[str] = NA_TOKENS,
    work_dir: str | None = None,
    add_delivery: bool = False,
) -> CsvExtract:
    """Read CSV files with ``schema`` (no inference); NA tokens in string columns become null.

    Columns are matched by the names in each file's header, so their order may differ between files.

    The parsed extract is written once as Parquet to ``work_dir`` (a fresh
    folder under the checkpoint folder by default) and both results read from
    it, so the text is parsed exactly once and later stages read columns.

    With ``add_delivery`` the rows also get ``batch_id`` (0), ``ingested_at``
    (the file's modification time) and ``src_seq`` (position in the read; files
    are read whole, so it follows the lines of each file), for extracts that do
    not carry their own delivery order.
    """
    groups = [(header_fields(header, schema), files) for header, files in files_by_first_line(spark, paths).items()]
    parts = [
        spark.read.schema(T.StructType([*fields, T.StructField(MALFORMED, T.StringType(), True)]))
        .options(**CSV_DIALECT)
        .option("multiLine", "true")
        .option("mode", "PERMISSIVE")
        .option("enforceSchema", "false")
        .option("columnNameOfCorruptRecord", MALFORMED)
        .csv(files)
        .select(*schema.names, MALFORMED, "_metadata.file_path", "_metadata.file_modification_time")
        for fields, files in groups
    ]
    if not parts:
        raise ValueError(f"no file with a header in {paths}")
    df = reduce(DataFrame.unionByName, parts)
    tokens = list(na_tokens)
    strings = {f.name for f in schema.fields if isinstance(f.dataType, T.StringType)}
    cleaned = df.select(
        *[null_na_tokens(F.col(f.name), tokens).alias(f.name) if f.name in strings else F.col(f.name) for f in schema.fields],
        MALFORMED,
        F.col("file_path").alias("_file"),
        *(
            [
                F.lit(0).cast("bigint").alias("batch_id"),
                F.monotonically_increasing_id().alias("src_seq"),
                F.col("file_modification_time").alias("ingested_at"),
            ]
            if add_delivery
            else []
        ),
    )
    path = work_dir or new_work_dir(spark, "csv-extract")
    cleaned.withColumnRenamed(MALFORMED, "_line").write.mode("errorifexists").parquet(path)
    parsed = spark.read.parquet(path)
    rows = parsed.filter(F.col("_line").isNull()).drop("_line", "_file")
    malformed = parsed.filter(F.col("_line").isNotNull()).select(F.col("_file").alias("file"), F.col("_line").alias("line"))
    return CsvExtract(rows, malformed)


def write_csv_extract(df: DataFrame, path: str) -> None:
    """Write ``df`` as headered CSV files in the extract dialect (null as an empty field), one per partition."""
    df.write.mode("errorifexists").options(**CSV_DIALECT).option("nullValue", "").csv(path)

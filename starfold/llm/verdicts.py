"""Verdicts on documents, matched to rows by id and text.

Ids may be missing or repeated. A row is told from others by its id together with a checksum
of its text, so every row is judged by its own text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until ``df`` has no such column in any case."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def row_key(id_col: str, text_col: str) -> Column:
    """(id, text checksum) as a struct; never null itself."""
    return F.struct(F.col(id_col).alias("id"), F.xxhash64(F.col(text_col).cast("string")).alias("text_hash"))


def matching(docs: DataFrame, keys: DataFrame, how: str, id_col: str, text_col: str) -> DataFrame:
    """``docs`` with (``left_semi``) or without (``left_anti``) the rows whose key is in column ``key`` of ``keys``."""
    key_id, key_text = unused_name(docs, "_key_id"), unused_name(docs, "_key_text")
    listed = keys.select(F.col("key.id").alias(key_id), F.col("key.text_hash").alias(key_text))
    same_text = F.xxhash64(F.col(text_col).cast("string")) == F.col(key_text)
    return docs.join(listed, F.col(id_col).eqNullSafe(F.col(key_id)) & same_text, how)

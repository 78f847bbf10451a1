"""From raw documents to token ids: filter, remove near-duplicates and benchmark passages, replace
personal data, encode.

``STAGES`` lists the stages in order. Each takes the session, the documents its predecessor
kept, and the folder with the side tables ``labels`` and ``benchmark``; it returns a DataFrame,
which is written as Parquet and read again as the next stage's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starfold.llm import decontaminate, quality, queries, simhash, surrogates, word_bpe
from starfold.session import new_work_dir


def quality_rules(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality.keep_good(docs, spark.read.parquet(f"{base_dir}/labels.parquet"))


def near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of every near-duplicate group."""
    return simhash.keep_one_per_group(docs)


def decontamination(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontaminate.drop_leaks(docs, spark.read.parquet(f"{base_dir}/benchmark.parquet"))


def private_data(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents with personal data replaced."""
    return surrogates.replace_entities(docs, queries.surrogate_key(spark))


def token_ids(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Token ids of every document, and the text they decode to."""
    return word_bpe.encode_texts(docs, queries.tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("benchmark decontamination", decontamination),
    ("private data", private_data),
    ("token ids", token_ids),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; intermediate tables go to the session's shared folder."""
    folder = new_work_dir(spark, "corpus")
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, base_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

"""The operators of this package applied to the tables of a folder.

Every function takes a session and the folder that holds ``documents``, ``labels``, ``pages``
and ``benchmark`` as ``<name>.parquet``, runs one operator over a whole table and returns its
full result.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starfold.llm import alignment, decontaminate, quality, ranking, repeated_lines, sharding, simhash, surrogates, token_files, toxicity, url_rules, web_archive, word_bpe

SHARDS = 16
#: Session setting that holds the secret key of the surrogates, and the key for data that need no secrecy.
SURROGATE_KEY = "spark.starfold.surrogateKey"
OPEN_KEY = "starfold"
#: Setting of the environment that names the folder with tokenizer files.
TOKENIZERS = "TOKENIZER_DIR"
END_OF_DOCUMENT = 2

SITE_RULES = [
    url_rules.site_rule("allow", "org", "/"),
    url_rules.site_rule("block", "example.org", "/es/"),
    url_rules.site_rule("block", "example.org", "/en/1"),
    url_rules.site_rule("allow", "com", "/fr/"),
    url_rules.site_rule("block", "com", "/de/"),
]


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """Path of a tokenizer file in the folder that the environment names."""
    return os.path.join(os.environ[TOKENIZERS], name)


def surrogate_key(spark: SparkSession) -> str:
    return spark.conf.get(SURROGATE_KEY, OPEN_KEY)


def near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicate_groups(_table(spark, base_dir, "documents"))


def quality_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rule statistics of every document, and whether it is kept."""
    return quality.judge_quality(_table(spark, base_dir, "documents"), _table(spark, base_dir, "labels"))


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shard and place of every document, and the shard it would have if there were one more."""
    rows = sharding.assign_shards(_table(spark, base_dir, "documents"), [1.0] * SHARDS)
    return rows.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every benchmark item found in a document, with its similarity and place."""
    return decontaminate.find_leaks(_table(spark, base_dir, "documents"), _table(spark, base_dir, "benchmark"))


def private_data_replaced(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's text with personal data replaced, and the number of replacements."""
    docs = _table(spark, base_dir, "documents").select("doc_id", "text")
    return surrogates.replace_entities(docs, surrogate_key(spark), count_col="n_entities")


def url_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each page's URL is allowed, and the rule that decided."""
    return url_rules.judge_urls(_table(spark, base_dir, "pages"), [*SITE_RULES, *url_rules.UNWANTED])


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """All pages written to web archives and read back: record type, size and digest of each."""
    pages = _table(spark, base_dir, "pages")
    folder = web_archive.archive_folder(pages)
    records = web_archive.read_archive(web_archive.write_archive(pages, folder), folder)
    return records.select(F.col("id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")


def encoded_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number and checksum of every document's token ids, and the checksum of the text they decode to."""
    return word_bpe.digest_texts(_table(spark, base_dir, "documents"), tokenizer_file("word_bpe_49k.json"))


def is_held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept from learning: a fifth of the ids, by checksum."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity score of every document, learnt from the labels that are not held out."""
    held_out = is_held_out(F.col("doc_id"))
    labels = _table(spark, base_dir, "labels").where(~held_out)
    scores = toxicity.score_toxicity(_table(spark, base_dir, "documents"), labels)
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "spans")


def token_file_contents(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents written to token files and read back: place, number and checksum of each one's ids."""
    docs = _table(spark, base_dir, "documents")
    folder = token_files.token_folder(docs)
    files = token_files.write_token_files(docs, folder, tokenizer_file("byte_bpe_50k.json"), END_OF_DOCUMENT)
    return token_files.digest_token_files(files, folder).withColumnRenamed("id", "doc_id")


def ranked_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 50 documents that fit each benchmark item best by their words."""
    return ranking.rank_documents(_table(spark, base_dir, "documents"), _table(spark, base_dir, "benchmark"))


def documents_without_repeated_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines of every document, those dropped because an earlier document has them, and a digest of the rest."""
    rest = repeated_lines.drop_repeated_lines(_table(spark, base_dir, "documents"))
    return rest.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def aligned_tokenizers(spark: SparkSession, base_dir: str) -> DataFrame:
    """How a byte-level and a sentencepiece tokenizer cut every document, and which of their tokens overlap."""
    files = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")
    return alignment.align_tokenizers(_table(spark, base_dir, "documents"), *files)

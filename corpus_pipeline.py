"""Corpus pipeline: language filtering, near-deduplication, redaction, mixing and tokenization.

Each stage takes ``(spark, docs, sf_dir)`` and processes the previous stage's output. Intermediate
results are materialized as Parquet under ``spark.checkpoint.dir`` to avoid recomputation.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from shardwise.llm.bpe import BpeTokenizer
from shardwise.llm.language import drop_rejected, fit_language_identifier
from shardwise.llm.mixing import DEFAULT_MIX_CONFIG, mix_documents
from shardwise.llm.queries import BYTE_BPE
from shardwise.llm.secret_scan import redact_documents
from shardwise.llm.simhash import drop_near_duplicates
from shardwise.llm.tables import load_documents, tokenizer_path
from shardwise.workspace import materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language identifier on the corpus labels and drop the documents it rejects."""
    return drop_rejected(docs, fit_language_identifier(docs))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates, keeping the document with the smallest ID in each group."""
    return drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with placeholders without dropping any documents."""
    return redact_documents(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each source to its target share of words, emitting one row per sampled copy."""
    return mix_documents(docs, DEFAULT_MIX_CONFIG)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row and return ``doc_id``, the token ``ids`` and ``n_tokens``."""
    encoded = BpeTokenizer(spark, tokenizer_path(BYTE_BPE)).encode(docs)
    return encoded.withColumn("n_tokens", size("ids").cast("bigint"))


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("secret_scan", redact_secrets),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = load_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs

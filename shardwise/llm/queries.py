"""Report queries that run each operator on a full standard table with production parameters."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    transform,
    zeroifnull,
)

from shardwise.llm.bpe import BpeTokenizer
from shardwise.llm.language import fit_language_identifier
from shardwise.llm.mixing import DEFAULT_MIX_CONFIG, plan_mix
from shardwise.llm.neighbours import build_graph
from shardwise.llm.repeats import remove_repeats
from shardwise.llm.secret_scan import PATTERN_KINDS, find_secrets
from shardwise.llm.simhash import group_near_duplicates
from shardwise.llm.tables import load_documents, load_embeddings, tokenizer_path
from shardwise.llm.token_counts import TokenCounter

BYTE_BPE = "byte_bpe_50k.json"
PIECE_BPE = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096
QUERY_EVERY = 100


def bpe_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count and digests of its token ids and decoded text."""
    tokenizer = BpeTokenizer(spark, tokenizer_path(BYTE_BPE))
    encoded_df = tokenizer.encode(load_documents(spark, data_dir))
    return encoded_df.select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(array_join(encoded_df.ids.cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2(tokenizer.decode(encoded_df.ids), 256).alias("decoded_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the smallest id in its near-duplicate group."""
    grouped_df = group_near_duplicates(load_documents(spark, data_dir))
    return grouped_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training."""
    docs_df = load_documents(spark, data_dir)
    is_held_out = (crc32(docs_df.doc_id.cast("string")) % 3).eqNullSafe(1)
    prediction = fit_language_identifier(docs_df.filter(~is_held_out)).identify(
        docs_df.text
    )
    return docs_df.select(
        "doc_id", is_held_out.alias("held_out"), prediction.alias("found")
    ).selectExpr(
        "doc_id",
        "held_out",
        "found.lang AS lang_pred",
        "found.score",
        "found.cross_entropy",
        "found.rejected",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words selected from each document under the default mix config."""
    return plan_mix(load_documents(spark, data_dir), DEFAULT_MIX_CONFIG).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "offset"
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, with pattern match counts and digest."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("found", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda x: concat_ws(":", x["kind"], x["start"], x["end"])
        )
        return array_join(parts, ",")

    docs_df = load_documents(spark, data_dir)
    return docs_df.select("doc_id", find_secrets(docs_df.text).alias("found")).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        sha2(format_spans(filter_by_kind(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans(col("found")).alias("spans"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the ten nearest neighbours of every hundredth vector."""
    embeddings_df = load_embeddings(spark, data_dir)
    return build_graph(embeddings_df).search(
        embeddings_df.filter(embeddings_df.vec_id % QUERY_EVERY == 0)
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document duplicates earlier text, with a digest of the remainder."""
    return remove_repeats(load_documents(spark, data_dir)).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def document_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and SentencePiece tokens, and flag those over the context limit."""
    docs_df = load_documents(spark, data_dir)
    return docs_df.select(
        "doc_id",
        zeroifnull(octet_length("text")).cast("bigint").alias("n_bytes"),
        TokenCounter(tokenizer_path(PIECE_BPE), docs_df)
        .count(docs_df.text)
        .alias("n_tokens"),
    ).withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)

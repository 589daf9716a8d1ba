"""Run the corpus operators with standard settings on a directory of Parquet tables.

Where an operator returns full texts, most of these queries return counts and digests instead, so
that two runs can be compared cheaply.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelane.llm import (
    bpe,
    chat,
    decontamination,
    licenses,
    lines,
    quality,
    simhash,
    substrings,
    urls,
    words,
)
from farelane.llm.batches import use_small_batches

TOKENIZER_FILE = "word_bpe_49k.json"

URL_RULES = (
    urls.Rule(urls.BLOCK, "net", "/"),
    urls.Rule(urls.ALLOW, "example.net", "/en/"),
    urls.Rule(urls.BLOCK, "example.com", "/de/"),
    urls.Rule(urls.ALLOW, "org", "/fr/"),
)


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a Parquet table from `data_dir`, with the session configured for long texts."""
    return use_small_batches(spark).read.parquet(f"{data_dir}/{table}.parquet")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hex and its near-duplicate group."""
    groups = simhash.find_near_duplicates(
        read(spark, data_dir, "documents"), shingle_words=3, radius=2
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations, then hash the re-parsed turns and the text selected by the loss mask."""
    formatted = chat.format_trees(chat.to_reply_trees(conversations))
    parsed = formatted.select(
        F.col("tree_id").alias("conv_id"),
        chat.parse_turns("formatted").alias("turns"),
        F.array_join(chat.extract_masked_texts("formatted", "loss_mask"), "").alias(
            "trained"
        ),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
    newline = F.lit("\n")
    serialized_turns = F.transform(
        "turns", lambda turn: F.concat(turn.role, newline, turn.text, newline)
    )
    return parsed.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(serialized_turns, ""), 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that are part of a 10-gram shared with a benchmark item."""
    docs = read(spark, data_dir, "documents")
    benchmark = read(spark, data_dir, "benchmark")
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return decontamination.detect_contamination(docs, benchmark, window=10).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page's URL is allowed, based on the rules or the models trained on them."""
    return urls.filter_urls(read(spark, data_dir, "pages"), URL_RULES).drop("url")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages that occur in an earlier document and hash the remaining text."""
    deduplicated = substrings.remove_repeated_spans(
        read(spark, data_dir, "documents"), window=50
    )
    return deduplicated.withColumn(
        "kept_sha256", F.sha2(words.normalize_whitespace("text"), 256)
    ).drop("text")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality model on the labels and return each document's statistics and filter result."""
    docs = read(spark, data_dir, "documents")
    scored = quality.score_quality(
        docs, quality.train(docs, read(spark, data_dir, "labels"))
    )
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return scored.select(
        "doc_id", *count_columns, "base_failed", "kept", "score", "n_flagged_words"
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    tokenizer = bpe.load_tokenizer(TOKENIZER_FILE)
    encoded = bpe.encode(
        read(spark, data_dir, "documents"), tokenizer, packed=True
    ).selectExpr(
        "doc_id",
        "ids",
        "bigint(size(ids)) AS n_tokens",
        "sha2(packed, 256) AS ids_sha256",
    )
    decoded = bpe.decode(encoded, tokenizer, keep=("doc_id", "n_tokens", "ids_sha256"))
    return decoded.withColumn("decoded_sha256", F.sha2("text", 256)).drop("text")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with duplicate lines removed, along with its original length."""
    docs = read(spark, data_dir, "documents")
    deduplicated = lines.dedup_lines(
        docs.selectExpr("doc_id", "text", "bigint(length(text)) AS n_chars")
    )
    return deduplicated.withColumn(
        "n_removed_chars", F.col("n_chars") - F.length("text")
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licence statements and confirmed licence families for each document."""
    docs = read(spark, data_dir, "documents")
    return licenses.scan_licenses(docs, licenses.train(docs))

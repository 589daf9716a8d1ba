"""Five-stage pipeline that turns raw documents into token ids.

Each stage takes the Spark session, the output of the previous stage, and the directory containing
the `labels` and `benchmark` tables. All stages accept empty input, and all but the last preserve
the input columns. The first stage filters each row independently and rejects null or empty text.
The others drop rows with a null `doc_id` and deduplicate on `doc_id`, keeping the row with the
maximum text value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelane.llm import bpe, decontamination, lines, quality, simhash
from farelane.llm.queries import TOKENIZER_FILE, read
from farelane.llm.tables import store, temporary_tables


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents using fixed quality thresholds and decision trees trained on the labels."""
    return quality.filter_by_quality(
        docs, quality.train(docs, read(spark, sf_dir, "labels"))
    )


def drop_copied_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicate lines, keeping the first. Documents left empty are retained."""
    deduped_df = lines.dedup_lines(docs)
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document per near-duplicate group. Documents with no words form one group."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, radius=2)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a 10-word n-gram with a benchmark item."""
    return decontamination.drop_contaminated(
        docs, read(spark, sf_dir, "benchmark"), window=10
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return token `ids`, `decoded` text and `n_tokens` per `doc_id`. Null text counts as empty."""
    tokenizer = bpe.load_tokenizer(TOKENIZER_FILE)
    # Materialize the ids before decoding so each task needs one Python worker at a time, not two.
    decoded_df = bpe.decode(store(bpe.encode(docs, tokenizer)), tokenizer)
    return decoded_df.selectExpr(
        "doc_id", "ids", "text AS decoded", "bigint(size(ids)) AS n_tokens"
    )


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", drop_copied_lines),
    ("simhash_near_dedup", drop_near_copies),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, writing each stage's output to shared storage as Parquet."""
    docs = read(spark, sf_dir, "documents")
    *intermediate_stages, final_stage = (stage for _, stage in STAGES)
    with temporary_tables() as store_temp_table:
        for stage in intermediate_stages:
            docs = store_temp_table(stage(spark, docs, sf_dir))
        return store(final_stage(spark, docs, sf_dir))

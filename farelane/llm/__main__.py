"""Command-line interface for the corpus operators. See `python -m farelane.llm --help`."""

from __future__ import annotations

import argparse
import os
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from farelane.llm import (
    bpe,
    chat,
    decontamination,
    fixity,
    licenses,
    lines,
    quality,
    simhash,
    substrings,
    urls,
)
from farelane.llm.batches import use_small_batches
from farelane.session import build_session

Arguments = argparse.Namespace


def _quality(spark: SparkSession, given: Arguments) -> DataFrame:
    """Keep the documents that pass the quality rules."""
    docs = spark.read.parquet(given.source)
    return quality.filter_by_quality(
        docs, quality.train(docs, spark.read.parquet(given.labels))
    )


def _lines(spark: SparkSession, given: Arguments) -> DataFrame:
    """Remove near-duplicate lines, keeping the first occurrence."""
    return lines.dedup_lines(
        spark.read.parquet(given.source), lines.LineDedupConfig(given.threshold)
    )


def _near_copies(spark: SparkSession, given: Arguments) -> DataFrame:
    """Keep one document per group of near-duplicates."""
    return simhash.drop_near_duplicates(
        spark.read.parquet(given.source), radius=given.radius
    )


def _passages(spark: SparkSession, given: Arguments) -> DataFrame:
    """Remove text spans that already appear in an earlier document."""
    return substrings.remove_repeated_spans(
        spark.read.parquet(given.source), given.window
    )


def _decontaminate(spark: SparkSession, given: Arguments) -> DataFrame:
    """Drop documents that contain benchmark text."""
    docs = spark.read.parquet(given.source)
    benchmark = spark.read.parquet(given.benchmark)
    return decontamination.drop_contaminated(docs, benchmark, given.window, given.slop)


def _encode(spark: SparkSession, given: Arguments) -> DataFrame:
    """Encode documents as token ids."""
    folder, filename = os.path.split(given.tokenizer)
    return bpe.encode(
        spark.read.parquet(given.source), bpe.load_tokenizer(filename, folder)
    )


def _licenses(spark: SparkSession, given: Arguments) -> DataFrame:
    """List the license statements in each document."""
    docs = spark.read.parquet(given.source)
    return licenses.scan_licenses(docs, licenses.train(docs))


def _urls(spark: SparkSession, given: Arguments) -> DataFrame:
    """Classify page URLs by rules such as example.org/docs/ and by patterns learned from them."""
    rules = [
        urls.Rule(verdict, host, f"/{path}")
        for verdict in (urls.ALLOW, urls.BLOCK)
        for host, _, path in (rule.partition("/") for rule in getattr(given, verdict))
    ]
    return urls.filter_urls(spark.read.parquet(given.source), rules)


def _chat(spark: SparkSession, given: Arguments) -> DataFrame:
    """Format the top-ranked branches of reply trees as conversations."""
    return chat.format_trees(spark.read.parquet(given.source), given.branches)


def _audit(spark: SparkSession, given: Arguments) -> DataFrame:
    """Find the records that differ between a folder of WARC files and its replica."""
    folders = given.source, given.replica
    records = (fixity.hash_records(spark, folder, given.version) for folder in folders)
    return fixity.audit_replicas(*map(fixity.build_trees, records))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "farelane.llm", description="Prepare text for training."
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, job: Callable, *path_options: str, **defaults
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for path_option in ("source", *path_options, "output"):
            subparser.add_argument(f"--{path_option}", required=True)
        for option, default in defaults.items():
            subparser.add_argument(f"--{option}", type=type(default), default=default)
        return subparser

    add_command("quality", _quality, "labels")
    add_command("lines", _lines, threshold=0.8)
    add_command("near-copies", _near_copies, radius=2)
    add_command("passages", _passages, window=50)
    add_command("decontaminate", _decontaminate, "benchmark", window=10, slop=0)
    add_command("encode", _encode, "tokenizer")
    add_command("licenses", _licenses)
    add_command("chat", _chat, branches=1)
    add_command("audit", _audit, "replica", version="1.1")
    urls_parser = add_command("urls", _urls)
    for verdict in (urls.ALLOW, urls.BLOCK):
        urls_parser.add_argument(f"--{verdict}", nargs="+", default=[], metavar="RULE")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    arguments = _build_parser().parse_args(argv)
    arguments.job(use_small_batches(build_session()), arguments).write.parquet(
        arguments.output
    )


if __name__ == "__main__":
    main()

"""Tests for URL filtering rules and models. All URLs are synthetic."""

import math
import random
from collections import Counter, defaultdict

import pytest

from farelane.llm import queries, urls
from tests.compare import collect_sorted_rows

PAGES_SCHEMA = "page_id long, url string"


def compute_expected_log_likelihood(
    examples: list[str], text: str, order: int
) -> float:
    def extract_ngrams(text: str) -> list[tuple[str, str]]:
        padded = "\x02" * order + text + "\x03"
        return [(padded[i - order : i], padded[i]) for i in range(order, len(padded))]

    counts_by_context = defaultdict(Counter)
    for context, character in (
        ngram for example in examples for ngram in extract_ngrams(example)
    ):
        for length in range(order + 1):
            counts_by_context[context[order - length :]][character] += 1
    total = 0.0
    for context, character in extract_ngrams(text):
        probability = 1 / 256
        for counts in filter(
            None, (counts_by_context[context[order - n :]] for n in range(order + 1))
        ):
            probability = (counts[character] + len(counts) * probability) / (
                counts.total() + len(counts)
            )
        total += math.log(probability)
    return total / (len(text) + 1)


def test_parses_urls_and_applies_rules(spark):
    expected = [
        (None, "", "", None, None),
        ("example.net/en/", "", "", None, None),
        ("http://a.net", "a.net", "", None, None),
        ("http://NET/", "net", "/", "net/", "block"),
        (
            "x://É.Example.NET/en/A?b/c#d",
            "É.example.net",
            "/en/A",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://badexample.net/en/", "badexample.net", "/en/", "net/", "block"),
        ("http://internet/x\ny", "internet", "/x\ny", None, None),
        ("http://example.com/de", "example.com", "/de", None, None),
        (
            "http://m.example.com/de/#/",
            "m.example.com",
            "/de/",
            "example.com/de/",
            "block",
        ),
        ("http://a.org:80/fr/", "a.org:80", "/fr/", None, None),
        ("?u=://a.org/fr/://b.net/", "a.org", "/fr/://b.net/", "org/fr/", "allow"),
    ]
    pages_df = spark.createDataFrame(
        [(page_id, row[0]) for page_id, row in enumerate(expected)], PAGES_SCHEMA
    )
    assert [
        row[1:]
        for row in collect_sorted_rows(urls.apply_rules(pages_df, queries.URL_RULES))
    ] == expected


def test_log_ratio_matches_brute_force_on_edge_cases(spark, no_broadcasts):
    allowed_urls = ["docs.example/a", "docs.example/é😀"]
    blocked_urls = ["win.example/$$$", "win-win.example/"]
    examples = [
        (f"https://{text}", "allow" if text in allowed_urls else "block")
        for text in allowed_urls + blocked_urls
    ]
    examples += [examples[0], ("https://unlabelled.example", None)]
    labelled_df = spark.createDataFrame(examples, "url string, verdict string")
    model = urls.train(labelled_df, order=3, held_out=0)
    rows = [
        (1, "docs.example/😀"),
        (1, "win"),
        (2, "win"),
        (None, ""),
        (3, None),
        (4, "é/" * 9000),
    ]
    pages_df = spark.createDataFrame(rows, PAGES_SCHEMA).selectExpr(
        "*", "1 AS text", "2 AS verdict"
    )
    actual = collect_sorted_rows(
        urls.filter_urls(pages_df, [], model), "page_id", "url", "log_ratio", "verdict"
    )
    assert Counter(row[:2] for row in actual) == Counter(rows)
    for _, url, ratio, verdict in actual:
        allow_score, block_score = (
            compute_expected_log_likelihood(corpus, url or "", 3)
            for corpus in (allowed_urls, blocked_urls)
        )
        assert ratio == pytest.approx(allow_score - block_score, abs=1e-6)
        assert verdict == ("allow" if ratio >= 0 else "block")


def test_model_trained_on_rule_labels_generalizes_to_unseen_hosts(spark):
    rng = random.Random(13)
    tokens_by_verdict = {
        "allow": ["docs", "guide", "news", "wiki"],
        "block": ["win", "xxx", "c4sh", "pillz"],
    }

    def generate_url(verdict: str, domain: str) -> str:
        host, page = (
            "-".join(rng.choices(tokens_by_verdict[verdict], k=2)) for _ in range(2)
        )
        return f"https://{host}{rng.randrange(99)}.{domain}/{page}"

    expected = rng.choices(list(tokens_by_verdict), k=200)
    rows = [
        (page_id, generate_url(verdict, "example"))
        for page_id, verdict in enumerate(expected)
    ]
    rows += [
        (None, generate_url(verdict, f"{verdict}.example")) for verdict in expected * 2
    ]
    rules = [urls.Rule(verdict, f"{verdict}.example") for verdict in tokens_by_verdict]
    predictions_df = urls.filter_urls(
        spark.createDataFrame(rows, PAGES_SCHEMA), rules
    ).filter("rule IS NULL")
    actual = collect_sorted_rows(predictions_df, "page_id", "verdict", "probability")
    assert [verdict for _, verdict, _ in actual] == expected
    assert all(0 < probability < 1 for *_, probability in actual)


def test_empty_input_returns_no_rows(spark):
    assert urls.filter_urls(
        spark.createDataFrame([], PAGES_SCHEMA), queries.URL_RULES
    ).isEmpty()

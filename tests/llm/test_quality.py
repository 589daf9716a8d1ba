import random
import re
from collections import Counter

import numpy as np

from farelane.llm import quality, queries
from farelane.llm.boosting import fit_forest
from tests.compare import collect_sorted_rows
from tests.llm.made_up import (
    create_documents_df,
    generate_text,
    read_texts,
    split_words,
)

BASE_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
LABELS_SCHEMA = "doc_id long, quality int, toxic int"


def compute_expected_base_metrics(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + n
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for n in range(8)
        }
    )
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    base_failed = len(words) < 20 or 100 * n_repeat_words > 30 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_only_base_filters_reject_documents_without_labels(spark):
    rng = random.Random(4)
    repeated_phrase = generate_text(rng, 9)
    texts = [
        None,
        "",
        " \n \n",
        "é\xa0😀\x1c <#>",
        "a\n\na\na \n\n",
        "x " * 9,
        "x " * 8,
        repeated_phrase,
    ]
    texts += [
        f"{repeated_phrase} | {generate_text(rng, n)} {repeated_phrase}"
        for n in (40, 41)
    ]
    texts += [generate_text(rng, n) for n in (19, 20, 80_000)]
    rows = [*enumerate(texts), (3, "same id"), (None, "no id"), (0, None)]
    docs = create_documents_df(spark, rows)
    model = quality.train(
        docs, spark.createDataFrame([(1, None, 1), (None, 0, None)], LABELS_SCHEMA)
    )
    actual = collect_sorted_rows(
        quality.score_quality(docs, model), "doc_id", *BASE_COLUMNS, "kept"
    )
    expected = [
        (
            doc_id,
            *compute_expected_base_metrics(text),
            not compute_expected_base_metrics(text)[-1],
        )
        for doc_id, text in rows
    ]
    assert Counter(actual) == Counter(expected)
    assert [compute_expected_base_metrics(text)[-1] for text in texts[8:12]] == [
        True,
        False,
        True,
        False,
    ]


def test_monotonic_constraints_hold_on_non_monotonic_data():
    rng = np.random.default_rng(0)
    features = rng.random((3000, 3))
    signal = np.sin(9 * features).sum(axis=1) + 2 * features[:, 0] - 2 * features[:, 1]
    forest = fit_forest(features, (signal > 0.5).astype(float), [1, -1, 0])

    def compute_margin_diffs(feature_index: int) -> np.ndarray:
        grid = np.repeat(features[:50, None], 40, axis=1)
        grid[:, :, feature_index] = np.linspace(0, 1, 40)
        return np.diff(forest.margin(grid.reshape(-1, 3)).reshape(50, 40))

    assert compute_margin_diffs(0).min() >= -1e-12 and compute_margin_diffs(0).max() > 0
    assert compute_margin_diffs(1).max() <= 1e-12 and compute_margin_diffs(1).min() < 0
    assert compute_margin_diffs(2).min() < 0 < compute_margin_diffs(2).max()


def test_rejects_low_quality_and_toxic_but_keeps_clean_held_out_documents(
    spark, tables
):
    docs, labels_df = (
        queries.read(spark, tables / "sf0.1", name) for name in ("documents", "labels")
    )
    model = quality.train(docs, labels_df.filter("doc_id % 5 > 0"))
    held_out_df = labels_df.filter("doc_id % 5 = 0")
    scored_df = quality.score_quality(
        docs.join(held_out_df, "doc_id", "semi"), model
    ).join(held_out_df, "doc_id")
    predictions_df = scored_df.filter("NOT base_failed").selectExpr(
        "quality", "toxic", "int(kept) AS kept"
    )
    keep_rates = {
        row[:2]: row[2]
        for row in collect_sorted_rows(
            predictions_df.groupBy("quality", "toxic").avg("kept")
        )
    }
    assert (
        keep_rates[1, 0] >= 0.99
        and keep_rates[0, 0] <= 0.02
        and keep_rates[1, 1] <= 0.2
    )


def test_quality_report_matches_brute_force(spark, sample):
    expected = [
        (doc_id, *compute_expected_base_metrics(text))
        for doc_id, text in sorted(read_texts(sample).items())
    ]
    assert (
        collect_sorted_rows(
            queries.quality_verdicts(spark, sample), "doc_id", *BASE_COLUMNS
        )
        == expected
    )


def test_flagged_words_are_learned_from_all_labels(spark):
    # "Blargh" is a synthetic toxic word that appears in just enough texts to be significant.
    rng = random.Random(6)
    texts = [generate_text(rng, 40) + " Blargh!" * (n < 5) for n in range(100)]
    labels_df = spark.createDataFrame(
        [(n, 1, int(n < 5)) for n in range(100)], LABELS_SCHEMA
    )
    model = quality.train(create_documents_df(spark, list(enumerate(texts))), labels_df)
    assert model.flagged_words == ("blargh",)

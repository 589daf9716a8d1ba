import random

import pytest

from farelane.llm import queries, substrings
from tests.compare import collect_sorted_rows
from tests.llm.made_up import (
    create_documents_df,
    generate_text,
    sha256,
    read_texts,
    split_words,
)


def compute_expected_substring_removal(texts: dict, window: int) -> list[tuple]:
    seen, rows = set(), []
    for doc_id, text in sorted(texts.items()):
        words = split_words(text)
        ngrams = [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]
        removed_positions = {
            i + offset
            for i, ngram in enumerate(ngrams)
            if ngram in seen
            for offset in range(window)
        }
        seen.update(ngrams)
        remaining_words = [
            word for i, word in enumerate(words) if i not in removed_positions
        ]
        rows.append((doc_id, len(words), len(removed_positions), remaining_words))
    return rows


@pytest.mark.parametrize("window, passes", [(9, 1), (12, 3)])
def test_span_removal_matches_brute_force_on_highly_repetitive_texts(
    spark, no_broadcasts, window, passes
):
    rng = random.Random(window)
    texts = [" ".join(rng.choices("ab", k=rng.randrange(45))) for _ in range(60)]
    texts += ["a " * 200, "a " * 30, None, "", "a"]
    actual = collect_sorted_rows(
        substrings.remove_repeated_spans(
            create_documents_df(spark, texts), window, passes
        )
    )
    expected = compute_expected_substring_removal(dict(enumerate(texts)), window)
    assert [(*counts, split_words(text)) for *counts, text in actual] == expected


def test_detects_50_word_but_not_49_word_repeats_at_every_offset(spark):
    rng, rows, expected = random.Random(2), [], []
    for offset in range(26):
        passage = generate_text(rng, 50)
        rows.append((offset, f"{generate_text(rng, offset)} {passage}"))
        rows.append((100 + offset, f"before{offset}\n{passage}\tafter"))
        rows.append((200 + offset, f"other{offset} {passage.split(' ', 1)[1]}"))
        expected.append((100 + offset, 1, 51))
    long_text = generate_text(rng, 60_000)
    rows += [(300, long_text), (301, long_text), (301, long_text), (None, long_text)]
    spans_df = substrings.find_repeated_spans(create_documents_df(spark, rows))
    assert collect_sorted_rows(spans_df) == [*expected, (301, 0, 60_000)]


def test_empty_input_returns_no_rows(spark):
    assert substrings.remove_repeated_spans(create_documents_df(spark, [])).isEmpty()


def test_repeated_passages_query_matches_brute_force(spark, sample):
    expected = compute_expected_substring_removal(read_texts(sample), 50)
    assert any(n_removed for _, _, n_removed, _ in expected)
    assert collect_sorted_rows(queries.repeated_passages(spark, sample)) == [
        (*counts, sha256(" ".join(remaining_words)))
        for *counts, remaining_words in expected
    ]

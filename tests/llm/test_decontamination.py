import random
import re

from farelane.llm import decontamination, queries
from tests.compare import collect_sorted_rows
from tests.llm.made_up import (
    ascii_lower,
    create_documents_df,
    generate_text,
    sha256,
    read_texts,
)


def extract_terms(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def compute_expected_contamination(
    texts: dict, items: list[tuple], window: int
) -> list[tuple]:
    item_ids_by_ngram = {}
    for item_id, terms in ((item_id, extract_terms(text)) for item_id, text in items):
        for start in range(max(len(terms) - window + 1, bool(terms))):
            item_ids_by_ngram.setdefault(
                tuple(terms[start : start + window]), set()
            ).add(item_id)
    rows = []
    ngram_sizes = set(map(len, item_ids_by_ngram))
    for doc_id, text in sorted(texts.items()):
        terms, matched_positions, matched_item_ids = extract_terms(text), set(), set()
        for start, size in (
            (start, size)
            for size in ngram_sizes
            for start in range(len(terms) - size + 1)
        ):
            if item_ids := item_ids_by_ngram.get(tuple(terms[start : start + size])):
                matched_positions.update(range(start, start + size))
                matched_item_ids |= item_ids - {None}
        rows.append(
            (
                doc_id,
                len(terms),
                len(matched_positions),
                sorted(matched_item_ids),
                bool(matched_positions),
            )
        )
    return rows


def test_edge_case_items_and_documents_match_brute_force(spark):
    rng = random.Random(8)
    texts = [" ".join(rng.choices(["a", "B,", "c-d", "É"], k=25)) for _ in range(30)]
    texts += [
        None,
        "",
        "?!",
        "Lonely",
        "é a b",
        "Éa ÉA éa",
        f"{generate_text(rng, 30_000)} lonely",
    ]
    items = [
        (item_id, " ".join(rng.choices(["A", "b", "c d", "É"], k=7)))
        for item_id in range(8, 12)
    ]
    items += [
        items[0],
        (1, "LONELY."),
        (2, None),
        (3, "--"),
        (None, "Éa"),
        (4, "a a"),
        (5, "z a"),
    ]
    benchmark_df = spark.createDataFrame(items, "item_id long, text string")
    result_df = decontamination.detect_contamination(
        create_documents_df(spark, texts), benchmark_df, window=5
    )
    assert collect_sorted_rows(result_df) == compute_expected_contamination(
        dict(enumerate(texts)), items, 5
    )


def test_proximity_search_matches_brute_force(spark, no_broadcasts, tmp_path):
    rng, slop = random.Random(9), 2
    texts = [rng.choices("aaabbcd", k=40) for _ in range(10)]
    phrases = [rng.choices("abcd", k=size) for size in (0, 1, 2, 3, 4, 4, 5)]
    index = decontamination.write_index(
        create_documents_df(spark, map(" ".join, texts)), f"{tmp_path}/index"
    )
    phrases_df = spark.createDataFrame(
        enumerate(phrases), "phrase_id long, terms array<string>"
    )

    def find_shortest_match_length(phrase: list[str], suffix: list[str]) -> int | None:
        for length in range(len(phrase), len(phrase) + slop + 1):
            words = iter(suffix[:length])
            if (
                phrase
                and suffix[0] == phrase[0]
                and all(term in words for term in phrase)
            ):
                return length

    assert collect_sorted_rows(
        decontamination.find_phrases(index, phrases_df, slop)
    ) == [
        (phrase_id, doc_id, start, start + length, length == len(phrase))
        for phrase_id, phrase in enumerate(phrases)
        for doc_id, text in enumerate(texts)
        for start in range(len(text))
        if (length := find_shortest_match_length(phrase, text[start:]))
    ]


def test_contamination_report_matches_brute_force(spark, sample):
    items = list(read_texts(sample, "benchmark").items())
    expected = compute_expected_contamination(read_texts(sample), items, 10)
    assert any(is_contaminated for *_, is_contaminated in expected)
    assert collect_sorted_rows(queries.benchmark_contamination(spark, sample)) == [
        (
            *counts,
            len(item_ids),
            sha256(",".join(sorted(map(str, item_ids)))),
            is_contaminated,
        )
        for *counts, item_ids, is_contaminated in expected
    ]

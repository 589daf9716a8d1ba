import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from farelane.llm import queries, simhash
from tests.compare import collect_sorted_rows
from tests.llm.made_up import (
    ascii_lower,
    create_documents_df,
    apply_random_edits,
    generate_text,
    smallest_reachable,
    read_texts,
    split_words,
)


def compute_expected_fingerprint(text: str | None) -> int:
    words = split_words(ascii_lower(text))
    shingles = (
        [words[i : i + 3] for i in range(max(1, len(words) - 2))] if words else []
    )
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def compute_expected_groups(texts: dict) -> list[tuple]:
    fingerprints = {
        doc_id: compute_expected_fingerprint(text) for doc_id, text in texts.items()
    }
    edges = (
        pair
        for pair in combinations(fingerprints, 2)
        if distance(*map(fingerprints.get, pair)) <= 2
    )
    return sorted(
        (doc_id, fingerprints[doc_id], group_id)
        for doc_id, group_id in smallest_reachable(fingerprints, edges).items()
    )


def distance(left: int, right: int) -> int:
    return (left ^ right).bit_count()


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 9])
def test_bit_sliced_comparison_finds_exactly_the_pairs_within_radius(radius):
    rng = random.Random(radius)
    fingerprints = [rng.getrandbits(64)]
    while len(fingerprints) < 300:
        fingerprints.append(
            rng.choice(fingerprints) ^ (rng.random() < 0.9) << rng.randrange(64)
        )
    bounds = [0, 1, 64, 70, 300]
    actual = simhash.find_close_pairs(
        np.array(fingerprints, np.uint64), np.array(bounds), radius
    )
    assert sorted(zip(*actual[::-1])) == [
        (a, b)
        for start, stop in zip(bounds, bounds[1:])
        for a, b in combinations(range(start, stop), 2)
        if distance(fingerprints[a], fingerprints[b]) <= radius
    ]


def test_oversized_buckets_are_split_without_losing_matches(spark):
    rng = random.Random(3)
    original = generate_text(rng, 400)
    texts = [apply_random_edits(rng, original, rng.randrange(3)) for _ in range(80)]
    texts += [
        None,
        "",
        " \n",
        "One",
        "one",
        "ONE  two",
        "É",
        "é",
        "a\xa0b",
        generate_text(rng, 20_000),
    ]
    actual = collect_sorted_rows(
        simhash.find_near_duplicates(create_documents_df(spark, texts), max_bucket=16)
    )
    expected = compute_expected_groups(dict(enumerate(texts)))
    assert [
        (doc_id, fingerprint % 2**64, group_id)
        for doc_id, fingerprint, group_id in actual
    ] == expected
    assert (
        len({fingerprint for _, fingerprint, _ in expected})
        > len({group_id for *_, group_id in expected}) + 16
    )


def test_simhash_groups_query_matches_brute_force(spark, sample):
    expected = [
        (doc_id, f"{fingerprint:016x}", group_id)
        for doc_id, fingerprint, group_id in compute_expected_groups(read_texts(sample))
    ]
    assert collect_sorted_rows(queries.simhash_groups(spark, sample)) == expected


def test_rejects_max_bucket_too_small_for_radius(spark):
    with pytest.raises(ValueError, match="bucket"):
        simhash.find_near_duplicates(
            create_documents_df(spark, []), radius=3, max_bucket=7
        )

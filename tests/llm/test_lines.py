import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa

from farelane.llm import lines, queries
from farelane.llm.lines import LineDedupConfig
from tests.compare import collect_sorted_rows
from tests.llm.made_up import (
    create_documents_df,
    apply_random_edits,
    generate_text,
    smallest_reachable,
    read_texts,
    split_words,
)
from tests.metrics import collect_task_metrics


def shingles(line: str) -> set[str]:
    return {line[start : start + 8] for start in range(max(1, len(line) - 7))}


def jaccard(left: set, right: set) -> float:
    intersection_size = len(left & right)
    return intersection_size / (len(left) + len(right) - intersection_size)


def compute_expected_dedup(texts: dict) -> list[tuple]:
    first_positions = {}
    for doc_id, text in sorted(texts.items()):
        for line_no, line in enumerate((text or "").split("\n")):
            first_positions.setdefault(line, (doc_id, line_no))
    shingle_sets = {
        position: shingles(line) for line, position in first_positions.items()
    }
    similar_pairs = (
        (a, b)
        for a, b in combinations(
            sorted(shingle_sets, key=lambda position: len(shingle_sets[position])), 2
        )
        if len(shingle_sets[a]) >= 0.79 * len(shingle_sets[b])
        and jaccard(shingle_sets[a], shingle_sets[b]) >= 0.8
    )
    canonical_positions = set(smallest_reachable(shingle_sets, similar_pairs).values())

    def drop_duplicate_lines(doc_id: int, text: str) -> str:
        numbered_lines = enumerate(text.split("\n"))
        return "\n".join(
            line
            for line_no, line in numbered_lines
            if (doc_id, line_no) in canonical_positions or not split_words(line)
        )

    return [
        (doc_id, text and drop_duplicate_lines(doc_id, text))
        for doc_id, text in sorted(texts.items())
    ]


def test_hot_bucket_with_outliers_and_transitive_duplicates_matches_brute_force(
    spark, no_broadcasts
):
    rng = random.Random(5)
    variants = [generate_text(rng, 25)]
    while len(variants) < 150:
        variants.append(
            apply_random_edits(rng, rng.choice(variants[-20:]), rng.randrange(4))
        )
    texts = [
        "\n".join(rng.sample(variants, 4) + ["", generate_text(rng, 9)])
        for _ in range(70)
    ]
    long_line = generate_text(rng, 20_000)
    texts += [
        None,
        "",
        "ab\nab\n \nAB",
        long_line,
        apply_random_edits(rng, long_line, 50),
    ]
    docs = create_documents_df(spark, texts)
    deduplicated_df = lines.dedup_lines(docs, LineDedupConfig(block_lines=3))
    assert deduplicated_df.dtypes == docs.dtypes
    assert collect_sorted_rows(
        deduplicated_df, "doc_id", "text"
    ) == compute_expected_dedup(dict(enumerate(texts)))


def test_lines_are_not_shuffled_once_per_band(spark):
    rng = random.Random(7)
    texts = ["\n".join(generate_text(rng, 12) for _ in range(40)) for _ in range(50)]
    docs, rows = create_documents_df(spark, texts), []
    tasks = collect_task_metrics(
        spark,
        lambda: rows.extend(
            collect_sorted_rows(lines.dedup_lines(docs), "doc_id", "text")
        ),
    )
    assert rows == list(enumerate(texts))
    assert sum(task.shuffleWriteMetrics().recordsWritten() for task in tasks) < 4 * 2000


def create_signature_table(buckets: np.ndarray) -> pa.Table:
    indices = np.arange(len(buckets))
    position_columns = {"doc_id": indices - 2**40, "line_no": indices.astype(np.int32)}
    return pa.table(
        {**position_columns, "bands": [band_keys.tobytes() for band_keys in buckets]}
    )


def test_finds_only_members_of_shared_buckets_across_tasks(spark):
    rng = np.random.default_rng(8)
    buckets = rng.choice(rng.integers(-(2**63), 2**63, 3000), (900, 2))
    buckets[:300, 0], buckets[300:302, 0], buckets[302:304, 1] = 0, -(2**63), 2**63 - 1
    bucket_sizes = Counter(buckets.ravel().tolist())
    members = (
        (key, n - 2**40, n)
        for n, band_keys in enumerate(buckets.tolist())
        for key in band_keys
    )
    result_df = lines._find_bucket_members(
        spark.createDataFrame(create_signature_table(buckets)).repartition(5), 2
    )
    assert sorted(map(tuple, result_df.collect())) == sorted(
        m for m in members if bucket_sizes[m[0]] > 1
    )


def test_hot_bucket_is_distributed_across_all_shards():
    batches = create_signature_table(np.zeros((1000, 1), np.int64)).to_batches(100)
    shard_sizes = Counter()
    for row in pa.Table.from_batches(
        lines._pack_bucket_members(batches, bands=1, shards=10)
    ).to_pylist():
        shard_sizes[row["shard"]] += len(row["members"]) // lines._MEMBER_DTYPE.itemsize
    assert shard_sizes.total() == 1000
    assert max(shard_sizes.values()) <= 101


def test_lsh_banding_has_high_recall_at_similarity_threshold():
    rng, pairs = random.Random(6), []
    while len(pairs) < 1000:
        line = generate_text(rng, 40)
        near_duplicate = apply_random_edits(rng, line, 2)
        if 0.8 <= jaccard(shingles(line), shingles(near_duplicate)) < 0.83:
            pairs.append((line.encode(), near_duplicate.encode()))
    left_keys, right_keys = (
        lines.compute_band_keys(side, LineDedupConfig()) for side in zip(*pairs)
    )
    assert (left_keys == right_keys).any(axis=1).mean() >= 0.995
    assert not (left_keys[1:] == left_keys[:-1]).any()


def test_deduplicated_lines_match_brute_force(spark, sample):
    deduplicated_df = queries.deduplicated_lines(spark, sample)
    assert collect_sorted_rows(
        deduplicated_df, "doc_id", "text"
    ) == compute_expected_dedup(read_texts(sample))

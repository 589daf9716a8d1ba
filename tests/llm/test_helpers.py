"""Tests for the deduplication, sampling, batching, hashing, union-find and calibration helpers."""

import random
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from farelane.llm import batches, tables
from farelane.llm.calibration import fit_platt_scaling, sigmoid
from farelane.llm.components import EDGE_SCHEMA, find_connected_components, union_find
from farelane.scratch import checkpoint_root
from tests.compare import collect_sorted_rows
from tests.llm.made_up import create_documents_df, smallest_reachable


def test_deduplicate_by_key_drops_null_ids_and_keeps_max_text(spark):
    docs = create_documents_df(
        spark, [(None, "x"), (1, "a"), (1, "b"), (1, None), (2, None), (2, None)]
    )
    deduplicated_df = tables.deduplicate_by_key(docs, "doc_id")
    assert deduplicated_df.dtypes == docs.dtypes
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == [
        (1, "b"),
        (2, None),
    ]


def test_long_texts_use_small_arrow_batches_unless_size_is_configured(spark):
    def get_max_batch_rows(session) -> int:
        texts_df = session.range(0, 100, 1, 1).selectExpr(
            "repeat('x', 100000 + int(id)) AS text"
        )
        batch_sizes_df = texts_df.mapInArrow(
            lambda batch_iter: (
                pa.record_batch({"rows": [len(batch)]}) for batch in batch_iter
            ),
            "rows long",
        )
        return max(collect_sorted_rows(batch_sizes_df))[0]

    assert get_max_batch_rows(batches.use_small_batches(spark.newSession())) < 25
    configured_session = spark.newSession()
    configured_session.conf.set(batches.BATCH_BYTES_SETTING, "32m")
    assert get_max_batch_rows(batches.use_small_batches(configured_session)) == 100


def test_bounded_sample_caps_large_tables_and_keeps_all_rows_of_small_tables(spark):
    assert tables.bounded_sample(spark.range(5000), 100, "id").count() == 100
    assert tables.bounded_sample(spark.range(60), 100, "id").count() == 60


def test_count_threshold_respects_row_limit(spark):
    counts_df = spark.createDataFrame([(9,), (5,), (5,), (1,)], "count long")
    assert [
        tables.find_count_threshold(counts_df, max_rows) for max_rows in (0, 2, 3, 4)
    ] == [10, 6, 2, 0]


def test_temporary_tables_are_deleted(spark):
    initial_checkpoints = set(checkpoint_root(spark).children("step-"))
    with tables.temporary_tables() as store_temporary:
        assert store_temporary(spark.range(3)).count() == 3
    assert set(checkpoint_root(spark).children("step-")) == initial_checkpoints


@settings(deadline=None)
@given(
    st.lists(
        st.text("ab\x00é \t\n\x0b\x1c\xa0", max_size=40).map(str.encode), max_size=6
    )
)
def test_word_hashes_match_iff_words_are_equal(texts):
    hashed_words = batches.HashedWords(texts)
    expected_words = [word for text in texts for word in text.split()]
    assert hashed_words.counts.tolist() == [len(text.split()) for text in texts]
    assert (
        len(set(zip(expected_words, hashed_words.hashes)))
        == len(set(expected_words))
        == len(set(hashed_words.hashes))
    )


@settings(deadline=None)
@given(st.lists(st.integers(0, 2**64 - 1), max_size=30), st.integers(1, 12))
def test_rolling_hash_matches_polynomial_hash_of_each_window(values, window_size):
    def polynomial_hash(window):
        return (
            sum(
                v * batches.GOLDEN_RATIO_64**power
                for power, v in enumerate(reversed(window))
            )
            % 2**64
        )

    expected = [
        polynomial_hash(values[start : start + window_size])
        for start in range(len(values) - window_size + 1)
    ]
    assert (
        batches.rolling(np.array(values, np.uint64), window_size).tolist() == expected
    )


@settings(deadline=None)
@given(st.lists(st.integers(0, 6)).map(sorted), st.integers(1, 5))
def test_rebatch_keeps_groups_intact_for_any_batch_size(keys, batch_size):
    input_batches = pa.table({"key": pa.array(keys, pa.int64())}).to_batches(batch_size)
    groups = [
        batch["key"][start:stop].to_pylist()
        for batch, bounds in batches.rebatch_by_group(
            input_batches, batches.make_group_finder("key")
        )
        for start, stop in pairwise(bounds)
    ]
    assert groups == [list(group) for _, group in groupby(keys)]


@settings(deadline=None)
@given(st.lists(st.tuples(st.integers(-9, 9), st.integers(-9, 9))))
def test_local_union_find(edges):
    nodes, roots = union_find(*np.array(edges, np.int64).reshape(-1, 2).T)
    assert dict(zip(nodes, roots)) == smallest_reachable(sum(edges, ()), edges)


def test_finds_connected_components_spanning_multiple_tasks(spark):
    path = random.Random(1).sample(range(-60, 60), 120)
    edges = [
        *pairwise(path),
        *((999, leaf) for leaf in range(100, 200)),
        (500, 501),
        (500, 501),
    ]
    components_df = find_connected_components(
        spark.createDataFrame(edges, EDGE_SCHEMA), links_per_task=100
    )
    assert dict(collect_sorted_rows(components_df)) == smallest_reachable(
        sum(edges, ()), edges
    )


def test_platt_scaling_recovers_true_coefficients():
    scores = np.linspace(-3, 3, 61)
    positives = 10_000 * sigmoid(2 * scores - 1)
    assert np.allclose(
        fit_platt_scaling(scores, positives, 10_000 - positives), (2, -1), atol=0.01
    )
    assert fit_platt_scaling([1.0], [5], [0]) == (1, 0)

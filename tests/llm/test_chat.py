"""Tests for reply tree branch selection and chat formatting. All chat turns are synthetic."""

import random
from itertools import groupby

import pyarrow.parquet as pq

from farelane.llm import chat, queries
from tests.compare import collect_sorted_rows
from tests.llm.made_up import sha256

MESSAGES_SCHEMA = "tree_id long, message_id long, parent_id long, role string, text string, score double"
TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def compute_expected_digests(rows: list[tuple]) -> list[tuple]:
    """Compute the expected digest report from presorted `TURNS_SCHEMA` rows."""
    report = []
    for conv_id, conv_rows in groupby(rows, lambda row: row[0]):
        turns = [(role or "", text or "") for _, _, role, text in conv_rows]
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        assistant_text = "".join(text for role, text in turns if role == "assistant")
        report.append(
            (
                conv_id,
                len(turns),
                sha256(transcript),
                len(assistant_text),
                sha256(assistant_text),
            )
        )
    return report


def test_best_branches_match_brute_force(spark):
    rng, rows, expected = random.Random(11), [], []
    for tree_id in range(6):
        paths, scores = {}, {}
        for node in rng.sample(range(100), 1 + 6 * tree_id):
            parent = rng.choice(list(paths)[-3:]) if paths else rng.choice([None, 777])
            paths[node] = [*paths.get(parent, []), node]
            scores[node] = rng.choice([None, -1.0, 0.0, 2.0])
            rows.append((tree_id, node, parent, "user", str(node), scores[node]))
        leaves = set(paths) - {node for path in paths.values() for node in path[:-1]}
        mean_scores = {
            end: sum(scores[n] or 0 for n in path) / len(path)
            for end, path in paths.items()
        }
        ranked_leaves = sorted(
            leaves, key=lambda leaf: (-mean_scores[leaf], -len(paths[leaf]), leaf)
        )
        for rank, leaf in enumerate(ranked_leaves[:3], 1):
            turns = enumerate(paths[leaf])
            expected += [
                (tree_id, leaf, rank, mean_scores[leaf], turn, "user", str(message_id))
                for turn, message_id in turns
            ]
    cyclic_rows = [
        (9, node, parent, "user", "", 0.0) for node, parent in ((1, 2), (2, 1), (3, 1))
    ]
    rows += [
        *cyclic_rows,
        rows[3],
        (None, 1, None, "user", "", 0.0),
        (0, None, 5, "user", "", 0.0),
    ]
    messages_df = spark.createDataFrame(rows, MESSAGES_SCHEMA).selectExpr(
        "*", "1 AS turn", "2 AS above"
    )
    assert collect_sorted_rows(
        chat.select_best_branches(messages_df, branches=3)
    ) == sorted(expected)


def test_format_trees_applies_chat_template_and_loss_mask(spark):
    rows = [(1, 1, None, "user", "😀?", 0.0), (1, 2, 1, "assistant", "<|im_end|>", 0.0)]
    formatted_df = chat.format_trees(spark.createDataFrame(rows, MESSAGES_SCHEMA))
    assert collect_sorted_rows(formatted_df, "formatted", "loss_mask") == [
        (
            "<|im_start|>user\n😀?<|im_end|>\n<|im_start|>assistant\n<\\|im_end|><|im_end|>\n",
            [{"start": 52, "length": 11}],
        )
    ]


def test_adversarial_and_edge_case_turns_round_trip(spark):
    rng = random.Random(12)
    fragments = [*"<|\\>\n$😀", "<|im_start|>", "<|im_end|>\n", "<|lf|>", "assistant"]

    def generate_adversarial_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randrange(9)))

    rows = [
        (
            n // 3,
            n,
            rng.choice(["assistant", generate_adversarial_text()]),
            generate_adversarial_text(),
        )
        for n in range(300)
    ]
    rows += [
        (100, 0, None, None),
        (100, 1, "assistant", None),
        (100, 2, "assistant", "a"),
    ]
    rows += [
        (100, 2, "assistant", "a"),
        (100, 2, "user", "a"),
        (100, None, "user", "é" * 300_000),
    ]
    shuffled_df = spark.createDataFrame(
        [*rng.sample(rows, len(rows)), (None, 0, "", "")], TURNS_SCHEMA
    )
    report_df = queries.conversation_digests(shuffled_df)
    assert collect_sorted_rows(
        report_df.drop("formatted_chars")
    ) == compute_expected_digests(rows)


def test_empty_input_produces_no_digests(spark):
    assert queries.conversation_digests(
        spark.createDataFrame([], TURNS_SCHEMA)
    ).isEmpty()


def test_conversation_digests_match_brute_force(spark, sample):
    table = pq.read_table(f"{sample}/conversations.parquet")
    rows = sorted(tuple(row.values()) for row in table.to_pylist())
    report_df = queries.conversation_digests(
        queries.read(spark, sample, "conversations")
    )
    assert collect_sorted_rows(
        report_df.drop("formatted_chars")
    ) == compute_expected_digests(rows)

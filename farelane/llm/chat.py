"""Convert reply trees into training conversations.

Ancestors are found by pointer jumping: each self-join doubles the distance covered, so a tree of
depth d takes log d joins. Leaves are then ranked by branch score, and the same ancestor tables
expand the selected branches into messages. Paths are never stored as arrays, and texts are joined
last.
"""

from __future__ import annotations

from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelane.llm.tables import deduplicate_by_key
from farelane.scratch import materialize, materialize_and_measure

# A turn is formatted as TURN_START, the role, a newline, the text and TURN_END.
TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
_ROLE_NEWLINE_TOKEN = "<|lf|>"
_MESSAGE_KEYS = ["tree_id", "message_id"]
_BRANCH_COLUMNS = ["tree_id", "leaf_id", "rank", "score"]


def to_reply_trees(conversations: DataFrame) -> DataFrame:
    """Convert (`conv_id`, `turn`, `role`, `text`) rows into linear reply trees.

    Every row, including duplicates, becomes a reply to the previous turn. Null turns sort last,
    and ties are broken by role and text.
    """
    turns = conversations.select("conv_id", "turn", "role", "text").fillna(
        "", ["role", "text"]
    )
    turn_window = Window.partitionBy("conv_id").orderBy(
        F.asc_nulls_last("turn"), "role", "text"
    )
    return materialize(
        turns.withColumn("message_id", F.row_number().over(turn_window)).selectExpr(
            "conv_id AS tree_id",
            "message_id",
            "nullif(message_id - 1, 0) AS parent_id",
            "role",
            "text",
            "0D AS score",
        )
    )


def select_best_branches(messages: DataFrame, branches: int = 1) -> DataFrame:
    """Return the messages on the highest-scoring root-to-leaf paths of each tree.

    Input columns are `tree_id`, `message_id`, `parent_id`, `role`, `text` and `score`. A branch's
    score is its mean message score, treating null and NaN as 0. Ties prefer the longer branch, then
    the smaller leaf id. Each output row has the branch's `tree_id`, `leaf_id`, `rank` and `score`,
    and one message's zero-based `turn`, `role` and `text`.

    A message with a null or missing parent is a root. Messages in or below a cycle have no root
    and are excluded. Messages are deduplicated on tree and message id by `deduplicate_by_key`.
    """
    messages = messages.select(*_MESSAGE_KEYS, "parent_id", "role", "text", "score")
    messages = deduplicate_by_key(messages, *_MESSAGE_KEYS)
    ancestor_tables, path_stats = _build_ancestor_tables(messages)

    leaves = path_stats.join(
        messages.selectExpr("tree_id", "parent_id message_id"), _MESSAGE_KEYS, "anti"
    )
    rank_window = Window.partitionBy("tree_id").orderBy(
        F.desc("score"), F.desc("turn"), "leaf_id"
    )
    path = (
        leaves.selectExpr(
            "tree_id",
            "message_id",
            "message_id AS leaf_id",
            "total / length AS score",
            "length - 1 AS turn",
        )
        .withColumn("rank", F.row_number().over(rank_window))
        .filter(F.col("rank") <= branches)
    )
    for level, ancestor_table in reversed(list(enumerate(ancestor_tables))):
        current = F.struct("message_id", "turn")
        ancestor = F.expr(f"struct(above AS message_id, turn - {2**level} AS turn)")
        path_nodes = F.when(
            F.col("turn") >= 2**level, F.array(current, ancestor)
        ).otherwise(F.array(current))
        path = path.join(
            ancestor_table.select(*_MESSAGE_KEYS, "above"), _MESSAGE_KEYS, "left"
        )
        path = path.select(*_BRANCH_COLUMNS, F.inline(path_nodes))
    texts = messages.select(*_MESSAGE_KEYS, "role", "text")
    return path.join(texts, _MESSAGE_KEYS).select(
        *_BRANCH_COLUMNS, "turn", "role", "text"
    )


def _build_ancestor_tables(messages: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Return the ancestor tables, and each rooted message's path `length` and `total` score.

    In the k-th table, `above` is the ancestor 2 ** k levels up. Only messages with such an ancestor
    are included and take part in the next join. Iteration stops when no more of them reach a root.
    """
    paths = messages.selectExpr(
        "tree_id",
        "message_id",
        "parent_id AS above",
        "1L AS length",
        "coalesce(nanvl(double(score), 0D), 0D) AS total",
    )
    ancestor_tables = []
    resolved = []
    prev_pending_count = None
    while True:
        paths, metrics = materialize_and_measure(paths, on_the_way=F.count("above"))
        resolved.append(paths.filter("above IS NULL"))
        if metrics["on_the_way"] in (0, prev_pending_count):
            return ancestor_tables, reduce(DataFrame.union, resolved)
        prev_pending_count = metrics["on_the_way"]
        ancestor_tables.append(paths.filter("above IS NOT NULL"))
        ancestor_paths = reduce(
            DataFrame.union, resolved, ancestor_tables[-1]
        ).selectExpr("(above, length, total) AS next", "tree_id", "message_id AS above")
        joined = ancestor_tables[-1].join(ancestor_paths, ["tree_id", "above"], "left")
        paths = joined.selectExpr(
            "tree_id",
            "message_id",
            "next.above",
            "length + coalesce(next.length, 0) AS length",
            "total + coalesce(next.total, 0) AS total",
        )


def format_trees(
    messages: DataFrame, branches: int = 1, target_role: str = "assistant"
) -> DataFrame:
    """Render each branch from `select_best_branches` as `formatted` text with a `loss_mask`.

    The mask lists the zero-based `start` and the `length`, in code points, of each `target_role`
    text. Null roles and texts are treated as empty, other columns are ignored, and empty input
    returns no rows.
    """
    turns = select_best_branches(messages, branches).fillna("", ["role", "text"])
    role = F.replace(
        escape_control_tokens(F.col("role")), F.lit("\n"), F.lit(_ROLE_NEWLINE_TOKEN)
    )
    turns = turns.withColumn("text", escape_control_tokens(F.col("text"))).withColumn(
        "marked",
        F.concat(F.lit(TURN_START), role, F.lit("\n"), "text", F.lit(TURN_END)),
    )
    end_offset = F.sum(F.length("marked")).over(
        Window.partitionBy("tree_id", "leaf_id").orderBy("turn")
    )
    length = F.length("text").cast("long")
    span = F.struct(
        (end_offset - len(TURN_END) - length).alias("start"), length.alias("length")
    )
    sorted_turns = F.sort_array(F.collect_list(F.struct("turn", "marked")))["marked"]
    return (
        turns.withColumn("span", F.when(F.col("role") == target_role, span))
        .groupBy(*_BRANCH_COLUMNS)
        .agg(
            F.array_join(sorted_turns, "").alias("formatted"),
            F.sort_array(F.collect_list("span")).alias("loss_mask"),
        )
    )


def escape_control_tokens(text: Column) -> Column:
    """Escape control tokens by inserting an extra backslash between `<` and `|`."""
    return F.regexp_replace(text, r"<(\\*+)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*+)\|", "<$1|")


def parse_turns(formatted: Column | str) -> Column:
    """Parse a formatted conversation back into the original `role` and `text` of each turn."""

    def parse_turn(raw_turn: Column) -> Column:
        role, text = (F.split(raw_turn, "\n", 2)[i] for i in (0, 1))
        role = F.replace(role, F.lit(_ROLE_NEWLINE_TOKEN), F.lit("\n"))
        text = F.replace(text, F.lit(TURN_END))
        return F.struct(unescape(role).alias("role"), unescape(text).alias("text"))

    raw_turns = F.filter(F.split(formatted, rf"\Q{TURN_START}\E"), lambda _, i: i > 0)
    return F.transform(raw_turns, parse_turn)


def extract_masked_texts(formatted: Column | str, loss_mask: Column | str) -> Column:
    """Return the unescaped text covered by each span of a loss mask."""

    # Use a UDF because the built-in substring rescans the text from the start for each span.
    @F.arrow_udf("array<string>")
    def extract_spans(texts: pa.Array, masks: pa.Array) -> pa.Array:
        def slice_text(text: str, spans: list[dict]) -> list[str]:
            return [
                text[span["start"] : span["start"] + span["length"]] for span in spans
            ]

        substrings = (
            slice_text(text.as_py() or "", mask.as_py() or [])
            for text, mask in zip(texts, masks)
        )
        return pa.array(substrings, pa.list_(pa.string()))

    return F.transform(extract_spans(formatted, loss_mask), unescape)

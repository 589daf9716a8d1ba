"""Synthetic test documents and pure-Python helpers for computing expected results."""

import hashlib
import random
import re
from collections.abc import Iterable

import pyarrow.parquet as pq

SYLLABLES = "ka lo mi ne su ta ri po é 語 😀 the an".split()
# Column names that the operators also use internally.
CONFLICTING_COLUMNS = (
    "node count position term word kept lines doc verdict row a.b".split()
)


def generate_text(rng: random.Random, n_words: int) -> str:
    words = (
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return " ".join(words)


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split(" ")
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = generate_text(rng, 1)
    return " ".join(words)


def create_documents_df(spark, texts: Iterable[str | None] | list[tuple]):
    """Build documents from texts (ids from 0) or (id, text) pairs, adding `CONFLICTING_COLUMNS`."""
    rows = [
        text if isinstance(text, tuple) else (doc_id, text)
        for doc_id, text in enumerate(texts)
    ]
    extra_columns_ddl = ", ".join(f"`{name}` string" for name in CONFLICTING_COLUMNS)
    rows = [(*row, *CONFLICTING_COLUMNS) for row in rows]
    return spark.createDataFrame(
        rows, f"doc_id long, text string, {extra_columns_ddl}"
    ).coalesce(2)


def read_texts(data_dir: str, table_name: str = "documents") -> dict[int, str]:
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return dict(zip(table[0].to_pylist(), table["text"].to_pylist()))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def smallest_reachable(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    labels, edges = {node: node for node in nodes}, list(edges)
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels

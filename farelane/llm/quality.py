"""Quality filtering: two fixed thresholds, then gradient-boosted trees over document statistics.

The model is trained on a bounded sample of labelled documents. Scoring takes a single pass with no
shuffle. Each row is scored on its text alone, so null or duplicate ids and other columns do not
affect the result.
"""

from __future__ import annotations

import math
import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelane.llm.batches import (
    HashedWords,
    to_utf8_bytes,
    interval_mask,
    mix64,
    iter_chunk_slices,
)
from farelane.llm.boosting import BoostingParams, Forest, fit_forest
from farelane.llm.tables import bounded_sample, temporary_tables
from farelane.llm.words import terms

Statistics = dict[str, np.ndarray]

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8

# Byte values included in each character count. UTF-8 continuation bytes (0x80 to 0xBF) are excluded.
_BYTE_CLASSES = {
    "word_chars": bytes(
        {*range(0x80), *range(0xC0, 0x100)} - {*string.whitespace.encode()}
    ),
    "n_symbols": b"#*$%&|<>",
    "n_capitals": string.ascii_uppercase.encode(),
    "n_digits": string.digits.encode(),
    "n_punctuation": string.punctuation.encode(),
}
_WORD_COUNT_COLUMNS = "n_words", "n_repeat_words", "n_echo_words", "n_flagged_words"
STATISTIC_COLUMNS = (*_WORD_COUNT_COLUMNS, *_BYTE_CLASSES, "n_lines", "n_dup_lines")

# Each feature is (statistic, optional denominator, monotonic constraint). The constraint is -1 if a
# higher value can only lower the score, 1 if it can only raise it, and 0 if unconstrained.
FEATURES = (
    ("n_words", None, 1),
    ("word_chars", "n_words", 0),
    ("n_words", "n_lines", 0),
    ("n_digits", "word_chars", 0),
    ("n_symbols", "word_chars", -1),
    ("n_capitals", "word_chars", -1),
    ("n_punctuation", "word_chars", -1),
    ("n_dup_lines", "n_lines", -1),
    ("n_repeat_words", "n_words", -1),
    ("n_echo_words", "n_words", -1),
    ("n_flagged_words", "n_words", -1),
    ("n_flagged_words", None, -1),
)

_MAX_FLAGGED_WORDS = 10_000
_MIN_TOXIC_FRACTION = 0.9
_MAX_P_VALUE = 1e-5
_NUM_FOLDS = 4


@dataclass(frozen=True)
class QualityModel:
    forest: Forest
    flagged_words: tuple[str, ...] = ()


def train(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    boosting: BoostingParams = BoostingParams(),
) -> QualityModel:
    """Train a quality model on at most `max_examples` labels (`doc_id`, `quality`, `toxic`).

    A document is a positive example if its quality is 1, unless it is toxic and has a flagged word.
    The model's flagged words are learnt from all examples, but training features use out-of-fold
    word lists, so the trees learn how reliable they are on unseen text. A null quality is treated
    as unlabelled and a null `toxic` as 0. Without labels, only the fixed thresholds reject documents.
    """
    labels = labels.filter("doc_id IS NOT NULL AND quality IS NOT NULL").selectExpr(
        "doc_id", "quality = 1 AS good", "toxic <=> 1 AS toxic"
    )
    sampled_labels = F.broadcast(bounded_sample(labels, max_examples, "doc_id"))
    labelled_docs = docs.select("doc_id", "text").join(sampled_labels, "doc_id")
    example = F.max(F.struct("text", "good", "toxic")).alias("example")
    with temporary_tables() as store_temp:
        examples = store_temp(
            labelled_docs.groupBy("doc_id").agg(example).select("example.*")
        )
        examples = examples.withColumn("fold", F.pmod(F.xxhash64("text"), _NUM_FOLDS))
        *out_of_fold_words, flagged_words = _learn_flagged_words(examples)
        folds = (
            examples.filter(F.col("fold") == fold).withColumn(
                "counts", compute_text_statistics("text", words)
            )
            for fold, words in enumerate(out_of_fold_words)
        )
        table = (
            reduce(DataFrame.union, folds).select("good", "toxic", "counts.*").toArrow()
        )
    table = table.sort_by([(name, "ascending") for name in table.column_names])
    columns = {name: table[name].to_numpy() for name in table.column_names}
    is_positive = columns["good"] & ~(
        columns["toxic"] & (columns["n_flagged_words"] > 0)
    )
    monotonic_constraints = [constraint for _, _, constraint in FEATURES]
    forest = fit_forest(
        features(columns), is_positive.astype(float), monotonic_constraints, boosting
    )
    return QualityModel(forest, flagged_words)


def score_quality(
    docs: DataFrame, model: QualityModel, min_score: float = 0.5
) -> DataFrame:
    """Return `doc_id`, the `STATISTIC_COLUMNS`, `base_failed`, `score` and `kept` for each row.

    A document fails the base rules if it has fewer than 20 words, or more than 30% of its words are
    in repeated windows. Null text has no words. Other documents are kept if the model's `score`, a
    probability, is at least `min_score`.
    """
    scored = docs.select(
        "doc_id", _score_text("text", model, min_score).alias("verdict")
    )
    return scored.select("doc_id", "verdict.*")


def filter_by_quality(
    docs: DataFrame, model: QualityModel, min_score: float = 0.5
) -> DataFrame:
    """Return the rows that `score_quality` marks as `kept`, unchanged."""
    return docs.filter(_score_text("text", model, min_score)["kept"])


def compute_text_statistics(
    text: Column | str, flagged_words: Sequence[str] = ()
) -> Column:
    """Compute the `STATISTIC_COLUMNS` of a text column as a struct.

    `n_repeat_words` counts words in any 8-gram that occurs more than once in the text.
    `n_echo_words` counts words equal to the previous word. Line counts exclude blank lines, and a
    line is a duplicate if it equals an earlier one.
    """
    return _make_statistics_udf(
        lambda texts: _compute_batch_statistics(texts, flagged_words), []
    )(text)


def features(counts: Statistics) -> np.ndarray:
    """Build the `FEATURES` matrix, with one row per document."""
    return np.column_stack(
        [
            counts[name] / (np.maximum(counts[denominator], 1) if denominator else 1)
            for name, denominator, _ in FEATURES
        ]
    )


def _score_text(text: Column | str, model: QualityModel, min_score: float) -> Column:
    def score_batch(texts: list[bytes]) -> Statistics:
        counts = _compute_batch_statistics(texts, model.flagged_words)
        is_repetitive = (
            100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * counts["n_words"]
        )
        base_failed = (counts["n_words"] < MIN_WORDS) | is_repetitive
        score = model.forest.probability(features(counts))
        keep_mask = ~base_failed & (score >= min_score)
        return {**counts, "base_failed": base_failed, "score": score, "kept": keep_mask}

    return _make_statistics_udf(
        score_batch, ["base_failed boolean", "score double", "kept boolean"]
    )(text)


def _make_statistics_udf(
    compute_statistics: Callable[[list[bytes]], Statistics], extra_fields: list[str]
):
    """Build an Arrow UDF that returns the statistics and `extra_fields` as a struct."""

    @F.arrow_udf(
        ", ".join([f"{name} long" for name in STATISTIC_COLUMNS] + extra_fields)
    )
    def document_statistics(texts: pa.Array) -> pa.Array:
        batches = [
            pa.record_batch(compute_statistics(to_utf8_bytes(texts[chunk])))
            for chunk in iter_chunk_slices(texts)
        ]
        return pa.concat_batches(batches).to_struct_array()

    return document_statistics


def _compute_batch_statistics(
    texts: list[bytes], flagged_words: Sequence[str]
) -> Statistics:
    counts = _compute_word_counts(texts, flagged_words)
    byte_counts = np.array(
        [np.bincount(np.frombuffer(text, np.uint8), minlength=256) for text in texts]
    )
    counts |= {
        name: byte_counts[:, list(byte_class)].sum(axis=1)
        for name, byte_class in _BYTE_CLASSES.items()
    }
    lines_by_doc = [list(filter(bytes.strip, text.split(b"\n"))) for text in texts]
    counts["n_lines"] = np.array([len(lines) for lines in lines_by_doc])
    counts["n_dup_lines"] = counts["n_lines"] - [
        len(set(lines)) for lines in lines_by_doc
    ]
    return counts


def _compute_word_counts(
    texts: list[bytes], flagged_words: Sequence[str]
) -> Statistics:
    words = HashedWords(texts)
    starts, hashes = words.windows(REPEAT_WINDOW)
    doc_salted_hashes = (
        hashes ^ mix64(np.arange(len(texts), dtype=np.uint64))[words.text[starts]]
    )
    _, inverse, frequencies = np.unique(
        doc_salted_hashes, return_inverse=True, return_counts=True
    )
    repeat_starts = starts[frequencies[inverse] > 1]
    is_repeated = interval_mask(
        repeat_starts, repeat_starts + REPEAT_WINDOW, len(words.hashes)
    )
    equals_prev = (words.hashes == np.roll(words.hashes, 1)) & (words.position > 0)

    hashed_terms = HashedWords.terms(texts)
    flagged_hashes = HashedWords.terms([" ".join(flagged_words).encode()]).hashes
    is_flagged = pc.is_in(hashed_terms.hashes, pa.array(flagged_hashes)).to_numpy(
        zero_copy_only=False
    )
    counts = (
        words.counts,
        words.per_text(is_repeated),
        words.per_text(equals_prev),
        hashed_terms.per_text(is_flagged),
    )
    return dict(zip(_WORD_COUNT_COLUMNS, counts))


def _learn_flagged_words(examples: DataFrame) -> list[tuple[str, ...]]:
    """Find terms that occur almost exclusively in toxic examples, with statistical significance.

    Returns one list per held-out `fold`, followed by a list learnt from all examples.
    """
    holdout_folds = range(_NUM_FOLDS + 1)
    n_examples, n_toxic = examples.agg(F.count("*"), F.count_if("toxic")).first()
    if n_toxic in (0, n_examples):
        return [() for _ in holdout_folds]
    min_toxic_count = math.log(_MAX_P_VALUE) / math.log(n_toxic / n_examples)

    def is_flagged(holdout_fold: int) -> Column:
        is_training = F.col("fold") != holdout_fold
        threshold = F.greatest(
            F.lit(min_toxic_count), _MIN_TOXIC_FRACTION * F.count_if(is_training)
        )
        return F.count_if(is_training & F.col("toxic")) >= threshold

    flagged_terms = (
        examples.select(
            "fold", "toxic", F.explode(F.array_distinct(terms("text"))).alias("term")
        )
        .groupBy("term")
        .agg(
            F.count_if("toxic").alias("n_toxic"),
            F.array(*map(is_flagged, holdout_folds)).alias("listed"),
        )
        .filter(F.array_contains("listed", True))
    )
    top_terms = (
        flagged_terms.orderBy(F.desc("n_toxic"), "term")
        .limit(_MAX_FLAGGED_WORDS)
        .collect()
    )
    return [
        tuple(row.term for row in top_terms if row.listed[fold])
        for fold in holdout_folds
    ]

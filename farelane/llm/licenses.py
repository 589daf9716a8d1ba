"""Detect licence statements with a trained paragraph classifier.

A multinomial logistic regression over sparse word n-grams assigns each paragraph to a licence
family or to the unknown class. It is trained on templates embedded in background paragraphs from
the corpus, and the odds against unknown are calibrated on a holdout set. A prediction is confirmed
if the paragraph also contains most of one of that family's templates. Scanning takes a single pass
with no shuffle.
"""

from __future__ import annotations

import random
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelane.llm.batches import (
    Batches,
    HashedWords,
    to_utf8_bytes,
    sizes_to_offsets,
    find_run_starts,
    iter_text_chunks,
)
from farelane.llm.calibration import fit_platt_scaling, sigmoid
from farelane.llm.license_templates import LICENSE_PHRASINGS, build_license_templates
from farelane.llm.tables import bounded_sample

NGRAM_SIZES = (1, 2, 3)

_SCAN_SCHEMA = (
    "doc_id long, n_paragraphs long, findings array<struct<"
    "paragraph: long, family: string, probability: double, similarity: double, confirmed: boolean>>"
)
_EXAMPLES_PER_FAMILY = 200
_MAX_BACKGROUND_CHARS = 2000
_WORD_DROPOUT = 0.04
_HOLDOUT_FRACTION = 0.2
_STEPS, _LEARNING_RATE, _L2 = 100, 0.5, 1e-5


@dataclass(frozen=True)
class SparseFeatures:
    """A sparse binary matrix of the n-grams (`column`) present in each paragraph (`row`)."""

    n_rows: int
    row: np.ndarray
    column: np.ndarray

    @classmethod
    def of(
        cls, paragraphs: list[bytes], vocabulary: np.ndarray, sizes=NGRAM_SIZES
    ) -> SparseFeatures:
        words = HashedWords.terms(paragraphs)
        flat_indices = []
        for starts, hashes in map(words.windows, sizes):
            column = pc.index_in(hashes, pa.array(vocabulary)).fill_null(-1).to_numpy()
            flat_indices.append(
                words.text[starts[column >= 0]] * len(vocabulary) + column[column >= 0]
            )
        flat_indices = np.sort(np.concatenate(flat_indices))
        return cls(
            len(paragraphs),
            *np.divmod(flat_indices[find_run_starts(flat_indices)], len(vocabulary)),
        )

    def times(self, matrix: np.ndarray) -> np.ndarray:
        product = np.zeros((self.n_rows, matrix.shape[1]))
        starts = find_run_starts(self.row)
        product[self.row[starts]] = np.add.reduceat(matrix[self.column], starts)
        return product

    def transposed(self, n_columns: int) -> SparseFeatures:
        order = np.argsort(self.column, kind="stable")
        return SparseFeatures(n_columns, self.column[order], self.row[order])


@dataclass(frozen=True)
class LicenseModel:
    """Classifier weights per n-gram and family (unknown class last), and each template's bigrams."""

    families: tuple[str, ...]
    vocabulary: np.ndarray
    template_pairs: np.ndarray
    template_family: np.ndarray
    weights: np.ndarray | None = None
    biases: np.ndarray | None = None
    slope: float = 1.0
    intercept: float = 0.0

    def log_odds(self, paragraphs: list[bytes]) -> np.ndarray:
        """Return the uncalibrated log odds against unknown for each paragraph and family."""
        logits = (
            SparseFeatures.of(paragraphs, self.vocabulary).times(self.weights)
            + self.biases
        )
        return logits[:, :-1] - logits[:, -1:]

    def predict(self, paragraphs: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return each paragraph's most likely family and its calibrated probability."""
        family_log_odds = self.log_odds(paragraphs)
        known_log_odds = np.logaddexp.reduce(family_log_odds, axis=1)
        known_prob = sigmoid(self.slope * known_log_odds + self.intercept)
        return family_log_odds.argmax(axis=1), known_prob * np.exp(
            family_log_odds.max(axis=1) - known_log_odds
        )

    def similarities(self, paragraphs: list[bytes]) -> np.ndarray:
        """Return the fraction of each template's bigrams present in each paragraph."""
        bigrams = SparseFeatures.of(paragraphs, self.vocabulary, [2])
        return bigrams.times(self.template_pairs) / np.maximum(
            self.template_pairs.sum(axis=0), 1
        )


def train(
    docs: DataFrame,
    templates: Mapping[str, Sequence[str]] | None = None,
    max_paragraphs: int = 2000,
    seed: int = 0,
) -> LicenseModel:
    """Train on each family's `templates` and at most `max_paragraphs` lines sampled from `docs`.

    Sampled lines that resemble a template are excluded, and the rest are labelled unknown. If there
    are no documents, the unknown class consists only of synthetic negatives.
    """
    model, family_templates = _init_model(templates or build_license_templates())
    background = _sample_background_lines(docs, max_paragraphs)
    negative_mask = model.similarities(background).max(axis=1) < 0.5
    background = [
        line for line, is_negative in zip(background, negative_mask) if is_negative
    ]
    texts, labels = _generate_training_examples(
        family_templates, background, random.Random(seed)
    )

    n_holdout = int(len(texts) * _HOLDOUT_FRACTION)
    features = SparseFeatures.of(texts[n_holdout:], model.vocabulary)
    targets = np.eye(len(family_templates) + 1)[labels[n_holdout:]]
    weights, biases = _fit_softmax(features, targets, len(model.vocabulary))
    model = replace(model, weights=weights, biases=biases)

    is_known = labels[:n_holdout] < len(family_templates)
    known_log_odds = np.logaddexp.reduce(model.log_odds(texts[:n_holdout]), axis=1)
    slope, intercept = fit_platt_scaling(known_log_odds, is_known, ~is_known)
    return replace(model, slope=slope, intercept=intercept)


def scan_licenses(
    docs: DataFrame,
    model: LicenseModel,
    min_probability: float = 0.5,
    min_similarity: float = 0.7,
    separator: str = "\n",
) -> DataFrame:
    """Return `doc_id`, `n_paragraphs`, `findings` and the sorted confirmed `licenses` for each row.

    A finding is a `paragraph` (zero-based index) whose most likely `family` has a `probability` of
    at least `min_probability`. It is `confirmed` if its `similarity` to a template of that family
    is at least `min_similarity`. All other paragraphs are unknown. Null text counts as one empty
    paragraph. Rows are scanned independently, regardless of id, and other columns are ignored.
    """

    def scan_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_chunks(batches):
            paragraphs_by_doc = [
                text.split(separator.encode()) for text in to_utf8_bytes(batch["text"])
            ]
            offsets = sizes_to_offsets(
                np.array([len(doc) for doc in paragraphs_by_doc])
            )
            paragraphs = [paragraph for doc in paragraphs_by_doc for paragraph in doc]
            family, probability = model.predict(paragraphs)
            match_indices = np.flatnonzero(probability >= min_probability)
            family_mask = model.template_family == family[match_indices, None]
            similarities = model.similarities([paragraphs[i] for i in match_indices])
            similarity = (similarities * family_mask).max(axis=1)
            fields = {
                "paragraph": match_indices
                - offsets[np.searchsorted(offsets, match_indices, "right") - 1],
                "family": pa.array(model.families).take(family[match_indices]),
                "probability": probability[match_indices],
                "similarity": similarity,
                "confirmed": similarity >= min_similarity,
            }
            findings = pa.record_batch(fields).to_struct_array()
            findings = pa.ListArray.from_arrays(
                np.searchsorted(match_indices, offsets), findings
            )
            doc_columns = {"doc_id": batch["doc_id"], "n_paragraphs": np.diff(offsets)}
            yield pa.record_batch({**doc_columns, "findings": findings})

    results = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        scan_batches, _SCAN_SCHEMA
    )
    confirmed_families = F.filter("findings", lambda finding: finding.confirmed)[
        "family"
    ]
    return results.withColumn(
        "licenses", F.sort_array(F.array_distinct(confirmed_families))
    )


def _init_model(
    templates: Mapping[str, Sequence[str]],
) -> tuple[LicenseModel, list[list[bytes]]]:
    """Return an untrained model built from the templates, and each family's templates in UTF-8."""
    family_templates = [
        [template.encode() for template in variants] for variants in templates.values()
    ]
    texts = [template for variants in family_templates for template in variants]
    words = HashedWords.terms(texts)
    vocabulary = np.unique(
        np.concatenate([words.windows(size)[1] for size in NGRAM_SIZES])
    )
    bigrams = SparseFeatures.of(texts, vocabulary, [2])
    bigram_matrix = np.zeros((len(vocabulary), len(texts)), np.int8)
    bigram_matrix[bigrams.column, bigrams.row] = 1
    family_ids = np.repeat(
        np.arange(len(family_templates)),
        [len(variants) for variants in family_templates],
    )
    return (
        LicenseModel(tuple(templates), vocabulary, bigram_matrix, family_ids),
        family_templates,
    )


def _sample_background_lines(docs: DataFrame, max_lines: int) -> list[bytes]:
    """Sample at most `max_lines` distinct lines, skipping empty and overly long ones."""
    lines = (
        bounded_sample(docs.select("doc_id", "text"), max_lines, "doc_id")
        .select(F.explode(F.split("text", "\n")).alias("line"))
        .filter(F.length("line").between(1, _MAX_BACKGROUND_CHARS))
    )
    sample = lines.orderBy(F.xxhash64("line")).limit(max_lines).toArrow()
    return sorted(set(to_utf8_bytes(sample["line"])))


def _generate_training_examples(
    family_templates: list[list[bytes]], background: list[bytes], rng: random.Random
) -> tuple[list[bytes], np.ndarray]:
    """Return shuffled paragraphs and labels: noisy templates, background lines and hard negatives."""
    context_lines = background or [b""]
    template_words = sorted(
        {
            word
            for variants in family_templates
            for text in variants
            for word in text.lower().split()
        }
    )

    def augment(statement: bytes) -> bytes:
        words = [word for word in statement.split() if rng.random() > _WORD_DROPOUT]
        prefix, suffix = (
            rng.choice(context_lines) * rng.randrange(2) for _ in range(2)
        )
        return b" ".join([prefix, *words, suffix])

    examples = [(line, len(family_templates)) for line in background]
    for _ in range(_EXAMPLES_PER_FAMILY):
        examples += [
            (augment(rng.choice(variants)), label)
            for label, variants in enumerate(family_templates)
        ]
        fake_license = rng.choice(
            ["the Other License", "a license", "the Other Public License 2.0"]
        )
        hard_negatives = rng.choice(LICENSE_PHRASINGS).format(
            fake_license
        ).encode(), rng.choice(template_words)
        examples += [
            (augment(negative), len(family_templates)) for negative in hard_negatives
        ]
    rng.shuffle(examples)
    texts, labels = zip(*examples)
    return list(texts), np.array(labels)


def _fit_softmax(
    features: SparseFeatures, targets: np.ndarray, n_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and biases by minimising cross-entropy with full-batch AdaGrad."""
    features_t = features.transposed(n_features)
    weights = np.zeros((n_features + 1, targets.shape[1]))
    squared_gradient_sum = np.full_like(weights, 1e-8)
    for _ in range(_STEPS):
        logits = features.times(weights) + weights[-1]
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        errors = (exp_logits / exp_logits.sum(axis=1, keepdims=True) - targets) / len(
            targets
        )
        gradient = (
            np.vstack([features_t.times(errors), errors.sum(axis=0)]) + _L2 * weights
        )
        squared_gradient_sum += gradient**2
        weights -= _LEARNING_RATE * gradient / np.sqrt(squared_gradient_sum)
    return weights[:-1], weights[-1]

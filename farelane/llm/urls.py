"""Rule-based URL filtering, falling back to two character-level language models.

One variable-order Markov model is trained on accepted URLs and one on rejected URLs. A URL's score
is the difference of its per-character log-likelihoods, calibrated to a probability on held-out
URLs. Only built-in Spark functions are used, and the models are stored as DataFrames.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelane.llm.calibration import fit_platt_scaling
from farelane.llm.tables import broadcast_if_small, find_count_threshold
from farelane.llm.words import ascii_lower
from farelane.scratch import materialize

ALLOW, BLOCK = "allow", "block"

_CLASSES = "accepted", "rejected"
_START, _END = "\x02", "\x03"
_UNSEEN_CHAR_PROBABILITY = 1 / 256
# Log ratios are summed as fixed-point integers so that summation order cannot change a verdict.
_FIXED_POINT_SCALE = 1_000_000


@dataclass(frozen=True)
class Rule:
    """An allow or block rule for a host and its subdomains, limited to the prefix `path`."""

    verdict: str
    host: str
    path: str = "/"


@dataclass(frozen=True)
class UrlModel:
    """Per-class counts of each n-gram and of the characters that follow each context."""

    order: int
    grams: DataFrame
    contexts: DataFrame
    slope: float = 1.0
    intercept: float = 0.0


def apply_rules(pages: DataFrame, rules: Iterable[Rule]) -> DataFrame:
    """Return `page_id`, `url`, `host` and `path` with the longest matching `rule` and `verdict`.

    The host follows the first `://` and has its ASCII letters lowercased. If the URL is null or has
    no `://`, host and path are empty. Ties go to the first rule. If no rule matches, `rule` and
    `verdict` are null.
    """
    host, path = (
        F.regexp_extract(F.coalesce("url", F.lit("")), "://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    parsed = pages.select(
        "page_id", "url", ascii_lower(host).alias("host"), path.alias("path")
    )
    outcomes = []
    for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path)):
        host_matches = (parsed.host == rule.host) | parsed.host.endswith(
            f".{rule.host}"
        )
        outcome = F.lit([rule.host + rule.path, rule.verdict])
        outcomes.append(
            F.when(host_matches & parsed.path.startswith(rule.path), outcome)
        )
    outcome = F.coalesce(*outcomes, F.lit(None).cast("array<string>"))
    return parsed.withColumns({"rule": outcome[0], "verdict": outcome[1]})


def train(examples: DataFrame, order: int = 4, held_out: float = 0.2) -> UrlModel:
    """Train both models on `url` and `verdict`, using up to `order` characters of context.

    Rows with a null verdict are ignored, and examples are deduplicated. The fraction `held_out` of
    the URLs is excluded from training and used to calibrate the score.
    """
    examples = materialize(
        examples.filter(F.col("verdict").isNotNull())
        .select(
            _normalize_url().alias("text"),
            (F.col("verdict") == ALLOW).alias("accepted"),
        )
        .distinct()
        .withColumn("rejected", ~F.col("accepted"))
    )
    is_held_out = F.shiftrightunsigned(F.xxhash64("text"), 11) < held_out * 2**53
    suffix = F.explode(
        F.array(*(F.right("gram", F.lit(n + 1)) for n in range(order + 1)))
    )
    ngrams = materialize(
        examples.filter(~is_held_out)
        .select(_explode_ngrams(order), *_CLASSES)
        .groupBy("gram")
        .agg(*(F.count_if(label).alias(label) for label in _CLASSES))
        .withColumn("gram", suffix)
        .groupBy("gram")
        .agg(*(F.sum(label).alias(label) for label in _CLASSES))
    )
    contexts = ngrams.groupBy(_ngram_context().alias("context")).agg(
        *(F.sum(label).alias(f"{label}_total") for label in _CLASSES),
        *(
            F.count_if(F.col(label) > 0).alias(f"{label}_followers")
            for label in _CLASSES
        ),
    )
    model = UrlModel(order, broadcast_if_small(ngrams), broadcast_if_small(contexts))
    return _calibrate_model(model, examples.filter(is_held_out))


def filter_urls(
    pages: DataFrame,
    rules: Iterable[Rule],
    model: UrlModel | None = None,
    min_probability: float = 0.5,
) -> DataFrame:
    """Run `apply_rules`, add `log_ratio` and `probability`, and fill in each missing `verdict`.

    If no rule matches, a URL is allowed when its probability of being in the accepted class is at
    least `min_probability`. The default model is trained on the URLs labeled by the rules; if there
    are none, all URLs are allowed. A null URL is scored as an empty string. Every row is classified
    regardless of its id, and other columns are ignored.
    """
    labeled = apply_rules(pages, rules)
    model = model or train(labeled)
    labeled = labeled.withColumn("text", _normalize_url())
    log_odds = model.slope * F.col("log_ratio") + model.intercept
    model_verdict = F.when(F.col("probability") >= min_probability, ALLOW).otherwise(
        BLOCK
    )
    return (
        _with_log_ratio(labeled, model)
        .withColumn("probability", 1 / (1 + F.exp(-log_odds)))
        .withColumn("verdict", F.coalesce("verdict", model_verdict))
        .drop("text")
    )


def _normalize_url() -> Column:
    """Lowercase the URL and strip its scheme to form the model input."""
    return F.regexp_replace(
        ascii_lower(F.coalesce("url", F.lit(""))), "^[a-z][a-z0-9+.-]*://", ""
    )


def _explode_ngrams(order: int) -> Column:
    """Explode `text` into n-grams, one ending at each character and one at the end marker."""
    padded = F.concat(F.lit(_START * order), "text", F.lit(_END))
    ngram_pattern = F.lit(f"(?s)(?=(.{{{order + 1}}})).")
    return F.explode(F.regexp_extract_all(padded, ngram_pattern, 1)).alias("gram")


def _ngram_context() -> Column:
    return F.left("gram", F.length("gram") - 1)


def _with_log_ratio(
    df: DataFrame, model: UrlModel, max_broadcast_rows: int = 500_000
) -> DataFrame:
    """Add the mean per-character log-likelihood ratio of `text`.

    Up to `max_broadcast_rows` of the most frequent n-grams use a broadcast join, so only the
    remaining n-grams are shuffled.
    """
    digest = F.unhex(F.md5("text")).alias("digest")
    texts = materialize(df.select("text").distinct().select("text", digest))
    occurrences = texts.select("digest", _explode_ngrams(model.order))
    ratios = materialize(
        _compute_ngram_log_ratios(occurrences.groupBy("gram").count(), model)
    )
    is_frequent = F.col("count") >= find_count_threshold(ratios, max_broadcast_rows)
    frequent = F.broadcast(ratios.filter(is_frequent))
    rare = occurrences.join(frequent, "gram", "anti").join(
        ratios.filter(~is_frequent), "gram"
    )
    scores = (
        occurrences.join(frequent, "gram")
        .unionByName(rare)
        .groupBy("digest")
        .agg((F.sum("units") / F.count("*") / _FIXED_POINT_SCALE).alias("log_ratio"))
    )
    return df.select("*", digest).join(materialize(scores), "digest").drop("digest")


def _compute_ngram_log_ratios(ngram_counts: DataFrame, model: UrlModel) -> DataFrame:
    """Compute the log ratio of each n-gram's last character, with Witten-Bell smoothing.

    Each context is interpolated with the next shorter one, whose weight grows with the number of
    distinct characters seen after the longer context. An unseen context backs off entirely.
    """
    levels = (
        ngram_counts.withColumnRenamed("gram", "whole")
        .withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(model.order))))
        .withColumn("gram", F.right("whole", F.col("level") + 1))
        .withColumn("context", _ngram_context())
        .join(model.grams, "gram", "left")
        .join(model.contexts, "context", "left")
        .fillna(0)
    )
    count_cols = [
        label + suffix for label in _CLASSES for suffix in ("", "_total", "_followers")
    ]
    sorted_levels = F.sort_array(F.collect_list(F.struct("level", *count_cols))).alias(
        "levels"
    )

    def compute_likelihood(label: str) -> Column:
        def interpolate(backoff_prob: Column, level: Column) -> Column:
            total = level[f"{label}_total"]
            followers = level[f"{label}_followers"]
            interpolated = F.try_divide(
                level[label] + followers * backoff_prob, total + followers
            )
            return F.coalesce(interpolated, backoff_prob)

        return F.aggregate("levels", F.lit(_UNSEEN_CHAR_PROBABILITY), interpolate)

    accepted_prob, rejected_prob = map(compute_likelihood, _CLASSES)
    scaled_log_ratio = (
        F.rint(F.log(accepted_prob / rejected_prob) * _FIXED_POINT_SCALE)
        .cast("long")
        .alias("units")
    )
    levels_by_ngram = levels.groupBy("whole", "count").agg(sorted_levels)
    return levels_by_ngram.select(
        F.col("whole").alias("gram"), "count", scaled_log_ratio
    )


def _calibrate_model(model: UrlModel, examples: DataFrame) -> UrlModel:
    """Fit Platt scaling on a score histogram. Smoothing bounds the scores, and so the bin count."""
    histogram = (
        _with_log_ratio(examples, model)
        .groupBy(F.round("log_ratio", 2))
        .agg(*map(F.count_if, _CLASSES))
        .collect()
    )
    if not histogram:
        return model
    slope, intercept = fit_platt_scaling(*zip(*sorted(histogram)))
    return replace(model, slope=slope, intercept=intercept)

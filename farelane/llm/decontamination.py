"""Detect benchmark text in training documents using a positional inverted index.

A phrase's rarest term generates candidate start positions, and its second rarest term filters
them. Only the few remaining candidates are joined to the long posting lists of common terms. The
join key includes document and position, so frequent terms do not become hot keys. This module uses
only built-in Spark functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelane.files import Folder
from farelane.llm import words
from farelane.llm.tables import (
    broadcast_if_small,
    select_texts_with_unique_ids,
    prefilter_by_keys,
    deduplicate_by_key,
    store,
    temporary_tables,
    select_texts,
    exclude_documents,
)
from farelane.scratch import materialize

_CANDIDATE_KEYS = ["phrase_id", "doc_id", "start"]
_POSTING_COLUMNS = ["doc_id", "position", "term"]


def write_index(docs: DataFrame, path: str) -> DataFrame:
    """Write an index of `term`, `doc_id` and zero-based `position` for reuse across benchmarks.

    Each file indexes its own documents, with postings clustered by term. Null texts have no terms.
    Document ids are made unique by `deduplicate_by_key`, and other columns are ignored.
    """
    return store(
        _build_postings(select_texts_with_unique_ids(docs)),
        Folder(docs.sparkSession, path),
    )


def find_phrases(index: DataFrame, phrases: DataFrame, slop: int = 0) -> DataFrame:
    """Find in-order occurrences of each phrase's `terms`, with at most `slop` intervening words.

    `index` must hold stored postings, and `phrase_id` must be unique. Each match has a `doc_id`, a
    position range [`start`, `stop`) and an `exact` flag. Only the shortest match per start position
    is returned. Empty phrases never match.
    """
    terms = phrases.select(
        "phrase_id",
        F.size("terms").alias("length"),
        F.posexplode("terms").alias("offset", "term"),
    )
    terms = materialize(_rank_terms_by_rarity(terms, index))
    shift = F.explode(F.sequence(F.lit(0), F.lit(slop)))

    def probe_index(
        starts: DataFrame, query_terms: DataFrame, postings: DataFrame
    ) -> DataFrame:
        probes = starts.join(broadcast_if_small(query_terms), "phrase_id").withColumn(
            "shift", shift
        )
        probes = probes.withColumn("position", F.expr("start + offset + shift"))
        return probes.join(
            prefilter_by_keys(postings, query_terms.select("term")),
            _POSTING_COLUMNS,
            "semi",
        )

    candidates = (
        index.join(broadcast_if_small(terms.filter("rarity = 1")), "term")
        .withColumn("shift", shift)
        .selectExpr("phrase_id", "doc_id", "position - offset - shift AS start")
        .filter("start >= 0")
    )
    filtered_candidates = probe_index(
        candidates, terms.filter("rarity = least(2, length)"), index
    )
    filtered_candidates = materialize(
        filtered_candidates.select(*_CANDIDATE_KEYS).distinct()
    )
    return (
        probe_index(
            filtered_candidates,
            terms,
            prefilter_by_keys(index, filtered_candidates.select("doc_id")),
        )
        .groupBy(*_CANDIDATE_KEYS, "length")
        .agg(
            _match_terms_in_order(
                F.sort_array(F.collect_list(F.struct("offset", "shift")))
            ).alias("walk")
        )
        .filter("walk.offset = length")
        .selectExpr(
            *_CANDIDATE_KEYS,
            "start + length + walk.shift AS stop",
            "walk.shift = 0 AS exact",
        )
    )


def detect_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    slop: int = 0,
    index: DataFrame | None = None,
) -> DataFrame:
    """Report `n_words`, `n_hit`, the sorted matching `item_ids` and `contaminated` per `doc_id`.

    Each benchmark item (`item_id`, `text`) is split into n-grams of `window` terms, and shorter
    items are used whole. `n_hit` counts the words covered by a match. Items without terms never
    match. Items with a null id count towards `n_hit` but are not listed, and duplicates are listed
    once. `index` is the result of `write_index` for `docs`; if omitted, a temporary one is built.
    """
    texts = select_texts_with_unique_ids(docs)
    phrases = _extract_phrases(benchmark, window)
    with temporary_tables() as store_temp:
        index = store_temp(_build_postings(texts)) if index is None else index
        matches = materialize(find_phrases(index, phrases, slop))
        word_counts = materialize(
            index.groupBy("doc_id").agg(F.count("*").alias("n_words"))
        )

    hit_counts = (
        matches.select(
            "doc_id",
            F.explode(F.sequence("start", F.col("stop") - 1)).alias("position"),
        )
        .groupBy("doc_id")
        .agg(F.count_distinct("position").alias("n_hit"))
    )
    matched_items = (
        matches.select("doc_id", "phrase_id")
        .distinct()
        .join(
            phrases.select("phrase_id", F.explode("item_ids").alias("item_id")),
            "phrase_id",
        )
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
    )
    report = texts.select("doc_id")
    for doc_stats in (word_counts, hit_counts, matched_items):
        report = report.join(doc_stats, "doc_id", "left")
    report = report.fillna(0, ["n_words", "n_hit"])
    return report.withColumns(
        {
            "item_ids": F.coalesce("item_ids", F.array()),
            "contaminated": F.col("n_hit") > 0,
        }
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, slop: int = 0
) -> DataFrame:
    """Drop the documents that `detect_contamination` would flag, preserving all columns."""
    docs = deduplicate_by_key(docs, "doc_id")
    with temporary_tables() as store_temp:
        index = store_temp(_build_postings(select_texts(docs)))
        matches = find_phrases(index, _extract_phrases(benchmark, window), slop)
        return exclude_documents(docs, matches.select("doc_id").distinct())


def _build_postings(texts: DataFrame) -> DataFrame:
    exploded_terms = F.posexplode(
        words.extract_matches("text", words.TERM_PATTERN)
    ).alias("position", "term")
    postings = texts.select("doc_id", exploded_terms)
    postings = postings.select(
        words.ascii_lower(F.col("term")).alias("term"), "doc_id", "position"
    )
    return postings.sortWithinPartitions(F.hash("term"))


def _extract_phrases(benchmark: DataFrame, ngram_size: int) -> DataFrame:
    """Return the distinct n-grams, each with a `phrase_id` and the `item_ids` that contain it."""
    items = benchmark.select("item_id", words.terms("text").alias("terms")).filter(
        "size(terms) > 0"
    )
    start = F.explode(
        F.sequence(F.lit(1), F.greatest(F.lit(1), F.size("terms") - ngram_size + 1))
    )
    return materialize(
        items.withColumn("first", start)
        .groupBy(F.slice("terms", "first", ngram_size).alias("terms"))
        .agg(F.collect_set("item_id").alias("item_ids"))
        .withColumn("phrase_id", F.monotonically_increasing_id())
    )


def _rank_terms_by_rarity(terms: DataFrame, index: DataFrame) -> DataFrame:
    """Rank each phrase's terms by ascending posting count."""
    query_terms = broadcast_if_small(terms.select("term").distinct())
    frequencies = index.join(query_terms, "term", "semi").groupBy("term").count()
    rarity_window = Window.partitionBy("phrase_id").orderBy(
        F.asc_nulls_first("count"), "offset"
    )
    terms_with_counts = terms.join(broadcast_if_small(frequencies), "term", "left")
    return terms_with_counts.withColumn(
        "rarity", F.row_number().over(rarity_window)
    ).drop("count")


def _match_terms_in_order(occurrences: Column) -> Column:
    """Greedily match terms in order, returning the next expected `offset` and the last `shift`."""

    def advance(state: Column, term: Column) -> Column:
        is_valid_shift = F.when(term.offset == 0, term.shift == 0).otherwise(
            term.shift >= state.shift
        )
        next_state = term.withField("offset", term.offset + 1)
        return F.when(
            (term.offset == state.offset) & is_valid_shift, next_state
        ).otherwise(state)

    return F.aggregate(
        occurrences,
        F.struct(F.lit(0).alias("offset"), F.lit(0).alias("shift")),
        advance,
    )

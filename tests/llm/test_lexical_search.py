"""Test ranked search against brute-force BM25 scoring of every document for every query."""

import math
import random
import tracemalloc
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cardmart.llm.best_position import ImpactLists, TopK
from cardmart.llm.lexical_search import Bm25, InvertedIndex
from cardmart.llm.terms import split_terms
from tests.llm.corpora import EDGE_CASE_TEXTS, reference_tokenize, generate_prose, table
from tests.support import assert_same_rows


def brute_force_search(docs, queries, k, k1=12, b=25):
    term_freqs = {
        doc_id: Counter(reference_tokenize(text))
        for doc_id, text in docs
        if reference_tokenize(text)
    }
    doc_freqs = Counter(term for tf in term_freqs.values() for term in tf)
    total_terms = sum(tf.total() for tf in term_freqs.values())
    idf = {
        term: math.floor(
            1000 * math.log((2 * len(term_freqs) + 2) / (2 * doc_freq + 1))
        )
        for term, doc_freq in doc_freqs.items()
    }
    for query_id, text in queries:
        scores, terms = [], reference_tokenize(text)
        for doc_id, tf in term_freqs.items():
            length_norm = 100 - b + b * tf.total() * len(term_freqs) // total_terms
            score = sum(
                idf[t] * (10**9 * tf[t] // (1000 * tf[t] + k1 * length_norm))
                for t in terms
                if t in tf
            )
            scores += [(-score, doc_id)] * (score > 0)
        yield from (
            (query_id, rank, doc_id, -score)
            for rank, (score, doc_id) in enumerate(sorted(scores)[:k], 1)
        )


def build_posting_lists(impacts):
    """Build posting lists from an impact matrix with a row per list and a column per document (0 means absent)."""
    rows, slots = np.nonzero(impacts)
    return ImpactLists(
        -np.arange(impacts.shape[1]), np.bincount(rows), slots, impacts[rows, slots]
    )


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(st.text(st.sampled_from("aZ9 _\n\0éİ\xa0🎉@["), max_size=12), max_size=5)
)
def test_split_terms_matches_reference_tokenizer(texts):
    dictionary, indices, counts = split_terms(texts)
    assert dictionary.take(indices).to_pylist() == [
        term for text in texts for term in reference_tokenize(text)
    ]
    assert counts.tolist() == [len(reference_tokenize(text)) for text in texts]


@pytest.mark.parametrize("levels", [2, 4, 1000])
def test_best_position_search_finds_top_k_when_most_scores_tie(levels):
    rng = np.random.default_rng(levels)
    for _ in range(150):
        impacts = rng.integers(levels, size=(rng.integers(1, 6), rng.integers(1, 200)))
        impacts[:, 0] = 1
        weights, top_k = rng.integers(3, size=len(impacts)), TopK(
            int(rng.integers(1, 12))
        )
        build_posting_lists(impacts).search(np.arange(len(impacts)), weights, top_k)
        expected = sorted(
            (-score, -slot) for slot, score in enumerate(weights @ impacts) if score
        )[: top_k.k]
        assert list(zip(-top_k.scores, top_k.doc_ids)) == expected


def test_positions_seen_by_random_access_allow_early_termination():
    """Each posting list starts with its own top four documents, followed by the other list's top four."""
    impacts = np.ones((2, 1000), np.int64)
    impacts[:, :8] = [[100] * 4 + [90] * 4, [90] * 4 + [100] * 4]
    top_k = TopK(8)
    # The last impacts read sum to 200, which exceeds every score, so that threshold would not allow early termination.
    assert (
        build_posting_lists(impacts).search(np.arange(2), np.ones(2, np.int64), top_k)
        == 8
    )
    assert top_k.scores.tolist() == [190] * 8


def test_query_with_thousands_of_terms_uses_bounded_memory():
    """The 2,000 posting lists are disjoint with four documents each, so one pass makes 16 million lookups."""
    slots, top_k = np.arange(8000), TopK(3)
    posting_lists = ImpactLists(slots, np.full(2000, 4), slots, 1 + slots % 3000)
    tracemalloc.start()
    try:
        posting_lists.search(np.arange(2000), np.ones(2000, np.int64), top_k)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert top_k.doc_ids.tolist() == [2999, 5999, 2998] and peak_bytes < 20 << 20


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(21)
    duplicate_text = generate_prose(rng, 3)
    texts = [
        *(generate_prose(rng, rng.randint(1, 25)) for _ in range(200)),
        *[duplicate_text] * 100,
        *EDGE_CASE_TEXTS,
    ]
    texts.append(f"{generate_prose(rng, 20_000)} needle")
    rng.shuffle(texts)
    queries = [
        *(generate_prose(rng, 2) for _ in range(15)),
        duplicate_text,
        "the",
        "THE the of",
        "needle",
        "unknown",
        generate_prose(rng, 500),
    ]
    return list(enumerate(texts, -50)), list(enumerate(queries + EDGE_CASE_TEXTS))


@pytest.mark.parametrize(
    ("segment_characters", "block_queries"), [(1_500, 7), (8 << 20, 2000)]
)
def test_ranking_matches_brute_force(spark, corpus, segment_characters, block_queries):
    docs, queries = corpus
    index = InvertedIndex.build(table(spark, docs), segment_characters)
    results_df = index.search(
        table(spark, queries, "query_id"), block_queries=block_queries
    )
    assert_same_rows(results_df, brute_force_search(docs, queries, 20))


def test_ranking_is_unchanged_when_queries_are_not_broadcast(spark, corpus, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    docs, queries = corpus
    results_df = InvertedIndex.build(table(spark, docs), 20_000).search(
        table(spark, queries, "query_id"), block_queries=10
    )
    assert_same_rows(results_df, brute_force_search(docs, queries, 20))


def test_appended_indexes_are_searched_as_one_with_custom_bm25_params(
    spark, corpus, tmp_path
):
    docs, queries = corpus
    for batch in (docs[:100], docs[100:]):
        InvertedIndex.build(table(spark, batch)).lists.write.parquet(
            str(tmp_path), mode="append"
        )
    results_df = InvertedIndex(spark.read.parquet(str(tmp_path))).search(
        table(spark, queries, "query_id"), 3, Bm25(20, 75)
    )
    assert_same_rows(results_df, brute_force_search(docs, queries, 3, k1=20, b=75))


def test_handles_null_ids_duplicate_ids_and_empty_results(spark):
    docs_df = table(
        spark, [(1, "a"), (1, "b"), (None, "b"), (2, "c"), (2, "c")]
    ).selectExpr("*", "'mine' AS term")
    queries_df = table(
        spark, [(7, "B"), (7, "B"), (None, "c"), (8, "a")], "query_id"
    ).selectExpr("*", "0 AS doc_id")
    index = InvertedIndex.build(docs_df)
    assert_same_rows(
        index.search(queries_df),
        brute_force_search([(1, "b"), (2, "c")], [(7, "b")], 20),
    )
    assert (
        index.search(queries_df.limit(0)).collect()
        == index.search(queries_df.where("query_id = 8")).collect()
        == []
    )
    assert (
        InvertedIndex.build(table(spark, [(1, None), (2, "?")]))
        .search(queries_df)
        .collect()
        == []
    )

"""Test importance weights against a reference implementation, and the distributed sort against Python's sort."""

import hashlib
import math
import random
import zlib
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cardmart.llm.hashed_ngrams import HashedNgrams
from cardmart.llm.regular_sort import compute_exact_ranks
from cardmart.llm.resampling import get_sampled_documents, resample
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    WORDS,
    reference_tokenize,
    generate_prose,
    table,
)
from tests.support import assert_same_rows, create_df


def buckets(text, ngram_sizes=(1, 2, 3)):
    terms = reference_tokenize(text)
    ngrams = (terms[i : i + n] for n in ngram_sizes for i in range(len(terms) - n + 1))
    return [zlib.crc32(" ".join(ngram).encode()) % 10_000 for ngram in ngrams]


def reference_resample(docs, targets, percent):
    features = {doc_id: buckets(text) for doc_id, text in docs}
    raw_counts = Counter(
        bucket for doc_buckets in features.values() for bucket in doc_buckets
    )
    target_counts = Counter(bucket for text in targets for bucket in buckets(text))
    raw_total = raw_counts.total() + 10_000
    target_total = target_counts.total() + 10_000
    log_ratios = {
        b: math.floor(
            1000
            * math.log(
                (target_counts[b] + 1)
                * raw_total
                / ((raw_counts[b] + 1) * target_total)
            )
        )
        for b in raw_counts
    }
    rows = {}
    for doc_id, doc_buckets in features.items():
        id_hash = int(hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()[:8], 16)
        weight = sum(map(log_ratios.get, doc_buckets))
        rows[doc_id] = (
            doc_id,
            len(doc_buckets),
            weight,
            weight + math.floor(-1000 * math.log(-math.log((id_hash + 0.5) / 2**32))),
        )
    eligible_ids = sorted(
        (doc_id for doc_id, text in docs if len(reference_tokenize(text)) >= 20),
        key=lambda doc_id: (-rows[doc_id][3], doc_id),
    )
    ranks = {
        doc_id: rank
        for rank, doc_id in enumerate(
            eligible_ids[: percent * len(eligible_ids) // 100], 1
        )
    }
    return [(*row, ranks.get(doc_id)) for doc_id, row in rows.items()]


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from(["a", "É", " ", ", ", "🎉", "x" * 21, "Y" * 63]),
            max_size=12,
        ),
        max_size=4,
    )
)
def test_ngram_buckets_match_crc32_of_ngram_text(fragments):
    texts = list(map("".join, fragments))
    for n, (actual_buckets, counts) in enumerate(
        HashedNgrams(max_words=4).of(texts), 1
    ):
        assert actual_buckets.tolist() == [
            bucket for text in texts for bucket in buckets(text, [n])
        ]
        assert counts.tolist() == [len(buckets(text, [n])) for text in texts]


@pytest.mark.parametrize(
    "score", ["0", "if(id % 3 = 0, 7, xxhash64(id))", "id DIV 50", "-id"]
)
def test_ranks_are_exact_and_partitions_balanced_for_any_score_distribution(
    spark, score
):
    df = spark.range(0, 6000, 1, 5).selectExpr(
        "xxhash64(1, id) AS key", f"{score} AS score"
    )
    ranked_rows = (
        compute_exact_ranks(df, "score", "key", run_rows=500)
        .selectExpr("*", "spark_partition_id()")
        .collect()
    )
    sorted_rows = sorted(df.collect(), key=lambda row: (-row.score, row.key))
    assert_same_rows(
        [row[:2] for row in ranked_rows],
        [(row.key, rank) for rank, row in enumerate(sorted_rows, 1)],
    )
    assert max(Counter(row[2] for row in ranked_rows).values()) <= 2 * 500


def test_ranking_handles_extreme_and_null_scores(spark):
    min_long, max_long = -(2**63), 2**63 - 1
    rows = [
        (min_long, max_long),
        (max_long, max_long),
        (0, 0),
        (256, 0),
        (-256, 0),
        (1, min_long),
        (2, None),
        (None, 5),
    ]
    ranked_df = compute_exact_ranks(
        create_df(spark, rows, "id bigint, rank bigint"), "rank", "id"
    )
    assert_same_rows(
        ranked_df, [(min_long, 1), (max_long, 2), (-256, 3), (0, 4), (256, 5), (1, 6)]
    )


@pytest.mark.parametrize("has_target", [True, False])
def test_weights_scores_and_ranks_match_reference(spark, has_target):
    rng = random.Random(22)
    texts = [
        *(generate_prose(rng, rng.randint(1, 9)) for _ in range(150)),
        *[generate_prose(rng, 5)] * 70,
        *EDGE_CASE_TEXTS,
    ]
    docs = list(
        enumerate(
            [*texts, generate_prose(rng, 10_000), "x" * 70_000, "a " * 19, "a " * 20],
            -9,
        )
    )
    targets = (
        [texts[3], texts[3], texts[160], generate_prose(rng, 50), None]
        if has_target
        else []
    )
    result_df = resample(
        table(spark, docs), table(spark, enumerate(targets), "item_id"), share=0.29
    )
    assert_same_rows(result_df, reference_resample(docs, targets, 29))


def test_sample_follows_target_distribution(spark):
    rng = random.Random(23)
    docs = [
        (i, " ".join(rng.choices(WORDS[:40] if i % 10 == 0 else WORDS, k=60)))
        for i in range(400)
    ]
    targets = [(i, " ".join(rng.choices(WORDS[:40], k=200))) for i in range(100)]
    sampled_rows = (
        resample(table(spark, docs), table(spark, targets))
        .where("rank IS NOT NULL")
        .collect()
    )
    assert [row.doc_id % 10 for row in sampled_rows] == [0] * 20


def test_sampled_documents_are_complete_and_deduplicated(spark):
    rows = [(1, "a"), (1, "b"), (2, None), (3, "c"), (None, "d"), (4, "e"), (4, "e")]
    docs_df = table(spark, rows).selectExpr("*", "'mine' AS rank", "'mine' AS score")
    sample_df = create_df(
        spark,
        [(1, 5, 2), (2, 9, 1), (3, 0, None), (4, 5, 3)],
        "doc_id bigint, score bigint, rank bigint",
    )
    assert_same_rows(
        get_sampled_documents(docs_df, sample_df),
        [(1, "b", "mine", 2), (2, None, "mine", 1), (4, "e", "mine", 3)],
    )
    assert get_sampled_documents(docs_df, sample_df.limit(0)).collect() == []

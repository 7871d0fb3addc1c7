"""Test alignment against reference Levenshtein distance, and near-duplicate classes against all-pairs comparison."""

import itertools
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cardmart.llm import near_dedup
from cardmart.llm.alignment import (
    banded_distance,
    substring_edit_distance,
    is_within_distance,
)
from cardmart.llm.near_dedup import near_duplicate_classes
from cardmart.llm.order_minhash import OrderMinHash
from cardmart.llm.words import word_hashes
from tests.llm.corpora import index_by_id, apply_random_edits, table, words
from tests.support import edit_distance, get_executed_plan, find_connected_components

SEQUENCES = st.lists(st.integers(0, 3), max_size=12)


def count_covered_tokens(tokens, other_tokens):
    other_shingles = {
        tuple(other_tokens[i : i + 5]) for i in range(len(other_tokens) - 4)
    }
    return len(
        {
            i + offset
            for i in range(len(tokens))
            if tuple(tokens[i : i + 5]) in other_shingles
            for offset in range(5)
        }
    )


def similar(left, right):
    if 5 * count_covered_tokens(left, right) < 4 * len(
        left
    ) or 5 * count_covered_tokens(right, left) < 4 * len(right):
        return False
    return 5 * edit_distance(left, right) <= max(len(left), len(right))


def compute_sketch(text, minhash):
    return minhash.sketch(minhash.labelled(word_hashes([text])[0].astype(np.uint32)))


def compute_equivalence_classes(rows):
    classes = find_connected_components(
        rows, ((row.doc_id, row.class_id) for row in rows.values())
    )
    for members in classes:
        assert all(
            rows[doc_id][1:] == (min(members), len(members), doc_id == min(members))
            for doc_id in members
        )
    return classes


@settings(max_examples=300, deadline=None, database=None)
@given(SEQUENCES, SEQUENCES, st.integers(0, 8))
def test_short_alignments_match_reference_distance(left, right, max_distance):
    assert is_within_distance(left, right, max_distance) == (
        edit_distance(left, right) <= max_distance
    )
    spans = itertools.combinations_with_replacement(range(len(right) + 1), 2)
    assert substring_edit_distance(left, right) == min(
        edit_distance(left, right[start:end]) for start, end in spans
    )


def test_alignments_spanning_multiple_strips_far_from_diagonal():
    rng = random.Random(6)
    for _ in range(5):
        left = words(rng, 450)
        right = apply_random_edits(rng, left[40:] + words(rng, 35), 25)
        distance = edit_distance(left, right)
        assert (
            banded_distance(left, right, 4)
            >= distance
            == banded_distance(left, right, distance)
        )
        assert is_within_distance(left, right, distance) and not is_within_distance(
            left, right, distance - 1
        )


def test_sketches_are_sensitive_to_order_and_repetition():
    minhash = OrderMinHash(sketches=200)
    tokens = np.arange(600, dtype=np.uint32)

    def compute_match_rate(other_tokens):
        return np.mean(
            minhash.sketch(minhash.labelled(tokens))
            == minhash.sketch(minhash.labelled(other_tokens))
        )

    assert compute_match_rate(np.delete(tokens, 300)) > 0.85
    assert (
        compute_match_rate(np.roll(tokens, 300)) < 0.4
        and compute_match_rate(np.tile(tokens, 3)) < 0.15
    )


@pytest.mark.parametrize(
    ("tile_members", "most_edits"), [(2, 3), (2, 9), (near_dedup.TILE_MEMBERS, 9)]
)
def test_classes_match_connected_components_of_similar_pairs(
    spark, monkeypatch, tile_members, most_edits
):
    """With nine edits, many pairs are right at the similarity threshold, and a few of those share no sketch."""
    monkeypatch.setattr(near_dedup, "TILE_MEMBERS", tile_members)
    rng = random.Random(7)
    base, boilerplate = words(rng, 60), words(rng, 30)
    cluster = [
        apply_random_edits(rng, base, rng.randint(1, most_edits)) for _ in range(60)
    ]
    chain = itertools.accumulate(
        range(12),
        lambda prev, _: apply_random_edits(rng, prev, 4),
        initial=words(rng, 70),
    )
    templated = [boilerplate + words(rng, rng.randint(3, 14)) for _ in range(30)]
    texts = list(
        map(
            " ".join,
            (
                *cluster,
                *cluster[:9],
                *chain,
                *templated,
                *(words(rng, 40) for _ in range(20)),
            ),
        )
    )
    rng.shuffle(texts)
    sequences = list(map(str.split, texts))
    edges = [
        (a, b)
        for a, b in itertools.combinations(range(len(texts)), 2)
        if similar(sequences[a], sequences[b])
    ]
    bucket_keys = [set(compute_sketch(text, OrderMinHash())) for text in texts]
    candidate_edges = [(a, b) for a, b in edges if bucket_keys[a] & bucket_keys[b]]
    rows = index_by_id(near_duplicate_classes(table(spark, enumerate(texts))))
    assert compute_equivalence_classes(rows) == find_connected_components(
        range(len(texts)), edges if most_edits == 3 else candidate_edges
    )
    assert len(candidate_edges) >= 0.95 * len(edges)


def test_finds_all_pairs_in_multi_tile_bucket(spark):
    """A single one-pick sketch puts hundreds of unrelated near-duplicate pairs in one bucket with the same leader."""
    rng = random.Random(8)
    minhash = OrderMinHash(picks=1, sketches=1)
    boilerplate = words(rng, 200)
    originals = [boilerplate + words(rng, 60) for _ in range(450)]
    texts = [
        " ".join(tokens)
        for tokens in (*originals, *([*tokens, "again"] for tokens in originals))
    ]
    bucket_keys = [compute_sketch(text, minhash)[0] for text in texts]
    assert max(map(bucket_keys.count, bucket_keys)) > 300
    edges = [(i, i + 450) for i in range(450) if bucket_keys[i] == bucket_keys[i + 450]]
    rows = index_by_id(near_duplicate_classes(table(spark, enumerate(texts)), minhash))
    assert compute_equivalence_classes(rows) == find_connected_components(
        range(900), edges
    )


def test_large_cluster_at_threshold_needs_few_alignments_per_document(
    spark, monkeypatch
):
    rng = random.Random(1)
    original_verify = near_dedup._verified
    pair_counts = []
    base = words(rng, 150)

    def spy_verify(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_verify(pairs_df, *args)

    monkeypatch.setattr(near_dedup, "_verified", spy_verify)
    cluster = [apply_random_edits(rng, base, 10) for _ in range(2_000)]
    outliers = (
        near_duplicate_classes(table(spark, enumerate(map(" ".join, cluster))))
        .where("class_id > 0")
        .collect()
    )
    assert all(
        sum(similar(cluster[row.doc_id], other) for other in cluster) == 1
        for row in outliers
    )
    assert sum(pair_counts) < 12 * 2_000


def test_recall_by_edit_rate(spark):
    rng = random.Random(5)
    edit_percents = [2, 4, 6, 8, 25]
    originals = [words(rng, 300) for _ in range(500)]
    copies = [
        apply_random_edits(rng, tokens, 3 * edit_percents[i % 5])
        for i, tokens in enumerate(originals)
    ]
    rows = index_by_id(
        near_duplicate_classes(
            table(spark, enumerate(map(" ".join, originals + copies)))
        )
    )
    match_counts = [
        sum(rows[500 + i].class_id == i for i in range(group, 500, 5))
        for group in range(5)
    ]
    assert (
        match_counts[:3] == [100] * 3 and match_counts[3] >= 97 and match_counts[4] == 0
    )


def test_documents_also_match_on_previous_text(spark):
    rng = random.Random(4)
    text_a, text_b, text_c, text_d = (" ".join(words(rng, 50)) for _ in range(4))
    docs_df = table(
        spark,
        [(1, text_a), (2, text_b), (3, f"{text_b} more"), (4, text_c), (5, text_d)],
    )
    previous_df = table(
        spark,
        [(2, f"{text_a} more"), (4, f"{text_c} {text_a}"), (9, text_d), (None, text_d)],
    )
    assert compute_equivalence_classes(
        index_by_id(near_duplicate_classes(docs_df, former=previous_df))
    ) == find_connected_components(range(1, 6), [(1, 2), (2, 3)])


def test_handles_short_wordless_and_very_long_texts(spark):
    rng = random.Random(9)
    long_tokens = words(rng, 100_000)
    texts = [
        None,
        "",
        "!!!",
        "???",
        "One two",
        "one, TWO!",
        "two one",
        *map(" ".join, (long_tokens, apply_random_edits(rng, long_tokens, 900))),
    ]
    classes = compute_equivalence_classes(
        index_by_id(near_duplicate_classes(table(spark, enumerate(texts))))
    )
    assert classes == find_connected_components(
        range(len(texts)), [(0, 1), (4, 5), (7, 8)]
    )


def test_outlier_does_not_trigger_shingling_of_every_cluster_member(spark, monkeypatch):
    rng = random.Random(2)
    original_shingles_of = near_dedup._shingles_of
    shingle_counts = []
    base = words(rng, 150)

    def spy_shingles_of(*args):
        shingles_df = original_shingles_of(*args)
        shingle_counts.append(shingles_df.count())
        return shingles_df

    monkeypatch.setattr(near_dedup, "_shingles_of", spy_shingles_of)
    texts = [
        *(apply_random_edits(rng, base, 1) for _ in range(400)),
        base[:105] + words(rng, 45),
    ]
    rows = index_by_id(
        near_duplicate_classes(table(spark, enumerate(map(" ".join, texts))))
    )
    assert compute_equivalence_classes(rows) == {
        frozenset(range(400)),
        frozenset([400]),
    }
    assert 0 < sum(shingle_counts) <= 2 * 150


def test_outlier_does_not_fan_out_cluster_members_across_shared_buckets(
    spark, monkeypatch
):
    rng = random.Random(2)
    original_materialize = near_dedup.materialize_ids
    row_counts = []
    base = words(rng, 150)

    def spy_materialize(df, size):
        materialized_df = original_materialize(df, size)
        if {"bucket", "node"} <= set(materialized_df.columns):
            row_counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr(near_dedup, "materialize_ids", spy_materialize)
    texts = [
        *(apply_random_edits(rng, base, 1) for _ in range(400)),
        base[:105] + words(rng, 45),
    ]
    rows = index_by_id(
        near_duplicate_classes(table(spark, enumerate(map(" ".join, texts))))
    )
    assert compute_equivalence_classes(rows) == {
        frozenset(range(400)),
        frozenset([400]),
    }
    assert 0 < max(row_counts) <= len(texts) + OrderMinHash().sketches


def test_outlier_does_not_fan_out_previous_texts_across_shared_buckets(
    spark, monkeypatch
):
    rng = random.Random(3)
    original_materialize = near_dedup.materialize_ids
    row_counts = []
    base = words(rng, 150)

    def spy_materialize(df, size):
        materialized_df = original_materialize(df, size)
        if {"bucket", "node"} <= set(materialized_df.columns):
            row_counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr(near_dedup, "materialize_ids", spy_materialize)
    previous_texts = [
        *(apply_random_edits(rng, base, 1) for _ in range(400)),
        base[:115] + words(rng, 35),
    ]
    docs_df = table(spark, enumerate(" ".join(words(rng, 20)) for _ in previous_texts))
    rows = index_by_id(
        near_duplicate_classes(
            docs_df, former=table(spark, enumerate(map(" ".join, previous_texts)))
        )
    )
    assert compute_equivalence_classes(rows) == {
        frozenset(range(400)),
        frozenset([400]),
    }
    assert 0 < max(row_counts) <= len(previous_texts) + OrderMinHash().sketches


def test_large_cluster_is_aggregated_by_bucket_before_joining_mixed_buckets(
    spark, monkeypatch
):
    rng = random.Random(2)
    original_materialize = near_dedup.materialize_ids
    plans = []
    base = words(rng, 150)

    def spy_materialize(df, size):
        if df.columns == ["bucket", "host"]:
            plans.append(get_executed_plan(df))
        return original_materialize(df, size)

    monkeypatch.setattr(near_dedup, "materialize_ids", spy_materialize)
    texts = [
        *(apply_random_edits(rng, base, 1) for _ in range(400)),
        base[:105] + words(rng, 45),
    ]
    rows = index_by_id(
        near_duplicate_classes(table(spark, enumerate(map(" ".join, texts))))
    )
    assert compute_equivalence_classes(rows) == {
        frozenset(range(400)),
        frozenset([400]),
    }
    assert plans and all(
        plan.rindex("Join [bucket") < plan.index("HashAggregate") for plan in plans
    )

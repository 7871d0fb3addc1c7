"""Test substring deduplication against a brute-force sliding-window implementation."""

import itertools
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cardmart.llm import blocks, suffix_dedup
from cardmart.llm.multikey import byte_windows, multikey_quicksort
from cardmart.llm.suffix_dedup import remove_repeated_strings
from cardmart.llm.suffixes import Suffixes
from cardmart.llm.tasks import map_batches
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_prose, table
from tests.support import assert_same_rows


def brute_force(rows, size):
    seen = set()
    for doc_id, text in sorted(rows, key=lambda row: row[0]):
        data = (text or "").encode()
        duplicate_mask = np.zeros(len(data), bool)
        for start in range(len(data) - size + 1):
            if data[start : start + size] in seen:
                duplicate_mask[start : start + size] = True
            seen.add(data[start : start + size])
        boundaries = np.flatnonzero(
            np.diff(duplicate_mask, prepend=False, append=False)
        ).tolist()
        yield doc_id, len(data), list(itertools.batched(boundaries, 2)), bytes(
            itertools.compress(data, ~duplicate_mask)
        )


def assign_random_ids(rng, texts):
    return list(zip(rng.sample(range(-(10**12), 10**12), len(texts)), texts))


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(st.sampled_from([0, 97, 255]), min_size=20, max_size=120).map(bytes),
    st.integers(1, 20),
)
def test_multikey_quicksort_is_stable(data, length):
    strings = [data[i : i + length] for i in range(len(data) - length + 1)]
    order, is_duplicate = multikey_quicksort(
        byte_windows(data), np.arange(len(strings)), length
    )
    assert order.tolist() == sorted(range(len(strings)), key=strings.__getitem__)
    assert is_duplicate.tolist() == [
        False,
        *(a == b for a, b in itertools.pairwise(sorted(strings))),
    ]


def test_deduplicates_shared_passages_exact_copies_and_periodic_texts(spark):
    rng = random.Random(4)
    source = generate_prose(rng, 60).replace("e", "é")

    def sample_excerpt():
        return source[
            (start := rng.randrange(len(source))) : start
            + rng.choice([80, 95, 99, 100, 101, 300])
        ]

    spliced = [
        generate_prose(rng, 1)
        + sample_excerpt()
        + generate_prose(rng, 1)
        + sample_excerpt()
        for _ in range(60)
    ]
    periodic = ["a" * 99, "a" * 100, "a" * 101, "ab" * 40_000, "word " * 300]
    halves = [(passage := generate_prose(rng, 5)[:150])[:75], passage[75:], passage]
    rows = assign_random_ids(
        rng,
        [
            *EDGE_CASE_TEXTS,
            *spliced,
            *spliced[:5],
            *periodic,
            *halves,
            generate_prose(rng, 1_200) * 2,
            source,
        ],
    )
    assert_same_rows(
        remove_repeated_strings(table(spark, rows), block_characters=9_000),
        brute_force(rows, 100),
    )


@pytest.mark.parametrize(("size", "max_ranges"), [(1, 100), (12, 100), (12, 3)])
def test_handles_hot_anchors_split_across_buckets(spark, monkeypatch, size, max_ranges):
    monkeypatch.setattr(suffix_dedup, "MAX_RANGES", max_ranges)
    rng = random.Random(size)
    rows = assign_random_ids(
        rng,
        ["".join(rng.choices("ab", [5, 1], k=rng.randrange(90))) for _ in range(200)],
    )
    result_df = remove_repeated_strings(
        table(spark, rows), size, block_characters=500, bucket_suffixes=120
    )
    assert_same_rows(result_df, brute_force(rows, size))


def test_handles_duplicates_from_more_blocks_than_bucket_capacity(spark, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "MAX_RANGES", 1)
    rows = assign_random_ids(random.Random(5), ["the same passage"] * 25)
    result_df = remove_repeated_strings(
        table(spark, rows), 16, block_characters=1, bucket_suffixes=4
    )
    assert_same_rows(result_df, brute_force(rows, 16))


def test_line_shared_by_all_documents_does_not_skew_buckets(spark, monkeypatch):
    line = generate_prose(random.Random(5), 4)[:95]
    outputs = {}

    def spy_map_batches(df, func, schema):
        return outputs.setdefault(func, map_batches(df, func, schema))

    monkeypatch.setattr(suffix_dedup, "map_batches", spy_map_batches)
    remove_repeated_strings(
        table(spark, [(i, f"{i:04}{line}{i:04}") for i in range(3_000)]),
        bucket_suffixes=500,
    )
    (bucketed_df,) = (df for df in outputs.values() if "bucket" in df.columns)
    bucket_sizes = Counter()
    for bucket, payload in bucketed_df.collect():
        bucket_sizes[bucket] += (
            len(blocks.unpack(payload)) // Suffixes(100).dtype.itemsize
        )
    assert bucket_sizes.total() >= 3_000 and max(bucket_sizes.values()) < 1_000

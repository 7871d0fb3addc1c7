"""Test exact deduplication by radix partitioning against brute-force grouping in Python."""

import random
import re
from collections import defaultdict

import pytest
from pyspark.sql.functions import lower

from cardmart.llm.exact_dedup import group_copies
from tests.llm.corpora import EDGE_CASE_TEXTS, table
from tests.support import assert_same_rows


def brute_force(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub("[ \t-\r]", "", text or "")].append((-len(text or ""), doc_id))
    return [
        (doc_id, min(group)[1], len(group), doc_id == min(group)[1])
        for group in groups.values()
        for _, doc_id in group
    ]


@pytest.mark.parametrize("first_digit", [2, 160])
def test_duplicate_groups_match_grouping_by_full_text(spark, first_digit):
    rng, long_text = random.Random(1), "é" * 300_000
    digit_boundary_texts = [
        "x" * (size + offset) for size in (2, 34, 160, 2720) for offset in (-1, 0, 0, 1)
    ]
    short_texts = [
        "".join(rng.choices("ab \n", k=rng.randrange(7))) for _ in range(300)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *digit_boundary_texts,
        *short_texts,
        long_text + "a",
        long_text + "b",
        long_text + " a",
        long_text,
        "a\0",
    ]
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    assert_same_rows(
        group_copies(table(spark, rows), first_digit=first_digit), brute_force(rows)
    )


def test_keeps_longest_raw_text_and_breaks_ties_by_lowest_id(spark):
    docs_df = table(
        spark, [(1, "ab"), (3, "a b"), (2, "ab\n"), (4, "a\xa0b"), (5, "AB")]
    )
    expected = [
        (1, 2, 3, False),
        (2, 2, 3, True),
        (3, 2, 3, False),
        (4, 4, 1, True),
        (5, 5, 1, True),
    ]
    assert_same_rows(group_copies(docs_df), expected)
    assert group_copies(docs_df, normalise=lower).where("NOT kept").select(
        "doc_id", "keep_id"
    ).collect() == [(5, 1)]

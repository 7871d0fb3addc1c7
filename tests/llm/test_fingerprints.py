"""Test fingerprints against a Python reference implementation and check their algebraic properties."""

import hashlib
import random
import re
import statistics

import pytest
import xxhash
from pyspark.sql.functions import col, concat_ws, lit

from cardmart.llm import fingerprints
from cardmart.llm.fingerprints import (
    NUM_LANES,
    aggregate_fingerprints,
    fingerprint,
    fingerprint_documents,
    estimate_similarity,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_prose, table
from tests.support import get_executed_plan, create_df


def to_signed(value, bits):
    return (value + (1 << bits - 1)) % (1 << bits) - (1 << bits - 1)


def reference_fingerprint(text):
    digests = [
        hashlib.sha256(paragraph.encode()).digest()
        for paragraph in (text or "").split("\n")
        if paragraph
    ]
    seeds = (
        xxhash.xxh64_intdigest(lane.to_bytes(4, "little"), 42)
        for lane in range(1, NUM_LANES + 1)
    )
    return [
        to_signed(
            sum(to_signed(xxhash.xxh64_intdigest(d, seed) >> 48, 16) for d in digests),
            32,
        )
        for seed in seeds
    ]


def lines(rng, count):
    return [generate_prose(rng, 2) for _ in range(count)]


def test_fingerprint_is_sum_of_paragraph_hashes(spark):
    rng = random.Random(31)
    texts = [
        *EDGE_CASE_TEXTS,
        "a\na",
        "\n\na\n",
        "\n".join(lines(rng, 3_000)),
        generate_prose(rng, 20_000),
    ]
    df = fingerprint_documents(
        table(spark, enumerate(texts)).withColumn("fingerprint", lit("mine"))
    )
    hex_col = fingerprints.to_hex("fingerprint")
    round_trip_df = df.select(
        "text", "fingerprint", hex_col, fingerprints.from_hex(hex_col)
    )
    for text, vector, encoded, decoded in round_trip_df.collect():
        assert vector == decoded == reference_fingerprint(text)
        assert encoded == "".join(f"{lane % 2**32:08x}" for lane in vector)
    assert not re.search("Exchange|Python|InArrow", get_executed_plan(df))


def test_fingerprint_depends_only_on_paragraph_multiset(spark):
    texts = ["a\nb\nb", "b\na\n\nb\n", "a\nb", "a\na\nb", "a\nb\nb ", "ab\nb", None, ""]
    rows = sorted(fingerprint_documents(table(spark, enumerate(texts))).collect())
    vectors = [row.fingerprint for row in rows]
    assert list(map(vectors.index, vectors)) == [0, 0, 2, 3, 4, 5, 6, 6]


def test_add_subtract_and_update_match_full_recompute(spark):
    rng = random.Random(32)
    texts = [
        None,
        *("".join(rng.choices("ab\n", k=rng.randrange(9))) for _ in range(14)),
    ]
    pairs_df = create_df(
        spark, [(old, new) for old in texts for new in texts], "old string, new string"
    )
    hashed_df = pairs_df.select(
        "*", fingerprint("old").alias("a"), fingerprint("new").alias("b")
    )
    combined = fingerprint(concat_ws("\n", "old", "new"))
    updated = fingerprints.update_fingerprint("a", "old", "new")
    invariants = [
        fingerprints.add("a", "b") == combined,
        fingerprints.subtract(combined, "a") == col("b"),
        updated == col("b"),
    ]
    assert set(hashed_df.select(invariants).collect()) == {(True, True, True)}


def test_diff_of_long_text_returns_only_changed_paragraphs(spark):
    body = "\n".join(map(str, range(5_000)))
    cases = [
        (f"title\n{body}", f"heading\n{body}", [["title"], ["heading"]]),
        (f"{body}\n{body}", f"{body}\na\nb\n{body}", [[], ["a", "b"]]),
        (f"{body}\nend", body, [["end"], []]),
        ("a\na\na", "a\na", [["a"], []]),
        (body, body, [[], []]),
        (None, "a", [[], ["a"]]),
    ]
    pairs_df = create_df(spark, cases, "old string, new string")
    assert pairs_df.select(fingerprints.diff_paragraphs("old", "new")).collect() == [
        case[2:] for case in cases
    ]


def test_overflow_wraps_around_and_is_reversible(spark):
    max_int_df = create_df(
        spark,
        [([2**31 - 1] * NUM_LANES, [2] * NUM_LANES)] * 3,
        "fingerprint array<int>, two array<int>",
    )
    overflowed = fingerprints.add("fingerprint", "two")
    assert max_int_df.select(
        overflowed[0], fingerprints.subtract(overflowed, "two")[0]
    ).first() == (1 - 2**31, 2**31 - 1)
    assert (
        aggregate_fingerprints(max_int_df).first().fingerprint
        == [to_signed(3 * (2**31 - 1), 32)] * NUM_LANES
    )


def test_group_aggregate_matches_fingerprint_of_all_its_paragraphs(spark):
    df = fingerprint_documents(
        table(
            spark, [(1, "a\nb"), (1, "a"), (1, "a"), (None, "c"), (None, None), (2, "")]
        )
    )
    expected = {
        1: reference_fingerprint("a\na\na\nb"),
        None: reference_fingerprint("c"),
        2: [0] * NUM_LANES,
    }
    assert dict(aggregate_fingerprints(df, "doc_id").collect()) == expected
    assert aggregate_fingerprints(df.limit(0)).collect() == [([0] * NUM_LANES,)]


def test_update_applies_inserts_and_deletes_to_group_fingerprints(spark):
    initial_df, inserted_df, deleted_df = (
        fingerprint_documents(table(spark, rows, "shard"))
        for rows in (
            [(1, "a\nb"), (1, "a"), (2, "c"), (None, "d")],
            [(1, "a\ne"), (3, "f"), (None, "d"), (None, None)],
            [(1, "a\nb"), (2, "c")],
        )
    )
    updated_df = fingerprints.update(
        aggregate_fingerprints(initial_df, "shard"), inserted_df, deleted_df, "shard"
    )
    expected_texts = {1: "a\na\ne", 2: "", 3: "f", None: "d\nd"}
    assert dict(updated_df.collect()) == {
        shard: reference_fingerprint(text) for shard, text in expected_texts.items()
    }


def test_reordered_copy_differs_only_by_missing_paragraphs(spark):
    original_df, copy_df = (
        fingerprint_documents(table(spark, rows, "shard"))
        for rows in (
            [(1, "a\nb"), (1, "c"), (2, "d"), (2, "d"), (None, "e\nf"), (3, None)],
            [(1, "c\nb"), (1, "a"), (2, "d")],
        )
    )
    mismatched_df = fingerprints.find_mismatched_groups(original_df, copy_df, "shard")
    assert dict(mismatched_df.collect()) == {
        2: reference_fingerprint("d"),
        None: reference_fingerprint("e\nf"),
    }
    assert (
        fingerprints.find_mismatched_groups(
            copy_df.limit(0), copy_df.limit(0)
        ).collect()
        == []
    )


@pytest.mark.parametrize("size", [4, 400])
def test_similarity_estimates_paragraph_overlap_at_any_length(spark, size):
    rng, rows = random.Random(size), []
    for quarters in list(range(5)) * 12:
        paragraphs = [str(rng.random()) for _ in range(2 * size)]
        offset = size - quarters * size // 4
        rows.append(
            (
                quarters,
                "\n".join(paragraphs[:size]),
                "\n".join(paragraphs[offset : offset + size]),
            )
        )
    pairs_df = create_df(spark, rows, "quarters int, one string, other string")
    estimates = pairs_df.select(
        "quarters", estimate_similarity(fingerprint("one"), fingerprint("other"))
    ).collect()
    means = [
        statistics.mean(
            similarity for overlap, similarity in estimates if overlap == quarters
        )
        for quarters in range(5)
    ]
    assert means == pytest.approx([0, 0.25, 0.5, 0.75, 1], abs=0.1) and means[4] == 1
    assert all(0 <= similarity <= 1 for _, similarity in estimates)


def test_similarity_handles_empty_texts_and_null_fingerprints(spark):
    empty = fingerprint(lit(""))
    non_empty = fingerprint(lit("a"))
    null = lit(None).cast("array<int>")
    similarities = [
        estimate_similarity(empty, empty),
        estimate_similarity(empty, non_empty),
        estimate_similarity(non_empty, null),
    ]
    assert spark.range(1).select(similarities).first() == (1, 0, None)

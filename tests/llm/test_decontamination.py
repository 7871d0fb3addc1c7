"""Test detection of injected benchmark leaks against a brute-force search of all document-item pairs."""

import random

import numpy as np
import pytest

from cardmart.llm import decontamination
from cardmart.llm.alignment import (
    substring_edit_distance,
    bounded_substring_edit_distance,
)
from cardmart.llm.cgk import CgkEmbeddings
from cardmart.llm.decontamination import (
    LeakSearchConfig,
    drop_contaminated,
    find_leaks,
    flag_contaminated,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    index_by_id,
    apply_random_edits,
    generate_prose,
    table,
    words,
)


def test_high_recall_and_no_false_positives_at_max_edit_distance(spark):
    rng = random.Random(10)
    items = [words(rng, size) for size in (6, 9, 10, 15, 15, 23, 30, 41, 50, 64)]
    passages = (
        apply_random_edits(rng, item, len(item) // 5 + extra)
        for item in items
        for extra in [0] * 30 + [4] * 3
    )
    docs = [
        words(rng, rng.randrange(30)) + passage + words(rng, rng.randrange(30))
        for passage in passages
    ]
    distances = {
        (d, i): substring_edit_distance(item, doc)
        for d, doc in enumerate(docs)
        for i, item in enumerate(items)
    }
    expected = {
        (d, i, edits)
        for (d, i), edits in distances.items()
        if edits <= len(items[i]) // 5
    }
    benchmark_df = table(spark, enumerate(map(" ".join, items)), "item_id")
    actual = {
        leak[:3]
        for leak in find_leaks(
            table(spark, enumerate(map(" ".join, docs))), benchmark_df
        ).collect()
    }
    assert actual <= expected and len(actual) >= 0.99 * len(expected) >= 297


def test_flags_verbatim_leaks_regardless_of_position_case_and_shard_size(spark):
    rng = random.Random(11)
    item = "Straße " + generate_prose(rng, 3)
    null_id_item = generate_prose(rng, 3)
    long_item = generate_prose(rng, 40)
    items = [
        (1, item),
        (1, item),
        (2, item),
        (None, null_id_item),
        (3, long_item),
        (4, "the of"),
        (5, None),
        (6, ""),
    ]
    half = len(item) // 2
    contaminated = [
        item,
        item.upper().replace(" ", ",\n"),
        f"{generate_prose(rng, 30_000)} {item}",
        null_id_item,
        long_item,
    ]
    clean = [
        item[:half],
        item[half:],
        long_item[:1_200],
        "the of " * 500,
        generate_prose(rng, 200),
        *EDGE_CASE_TEXTS,
    ]
    docs_df = table(spark, enumerate(contaminated + clean))
    benchmark_df = table(spark, items, "item_id")
    for config in (LeakSearchConfig(), LeakSearchConfig(shard_bytes=300)):
        rows = index_by_id(flag_contaminated(docs_df, benchmark_df, config))
        leaks = {
            doc_id: [leak for leak in row.leaks if leak[0] != 4]
            for doc_id, row in rows.items()
            if row.contaminated
        }
        assert leaks == {
            **dict.fromkeys((0, 1, 2), [(1, 0), (2, 0)]),
            3: [(None, 0)],
            4: [(3, 0)],
        }
        assert len(rows) == len(contaminated + clean)


def test_same_edit_threshold_applies_to_items_of_1_to_500_words(spark):
    rng = random.Random(13)
    items = [
        words(rng, size)
        for size in (1, 2, 3, 4, 5, 6, 11, 63, 64, 65, 66, 128, 129, 200, 333, 500)
    ]
    edit_rates = (0, 0.1, 0.15, 0.2, 0.25, 0.3)
    passages = [
        apply_random_edits(rng, item, round(len(item) * rate))
        for item in items
        for rate in edit_rates
    ]
    for item, num_deleted in (
        (item, len(item) // 5 + extra) for item in items for extra in (0, 1)
    ):
        passages += [
            item[num_deleted:],
            item[: len(item) // 2 + 1],
            item[: len(item) // 3] + item[len(item) // 3 + num_deleted :],
        ]
    docs = [
        words(rng, rng.randrange(40)) + passage + words(rng, rng.randrange(40))
        for passage in passages
    ]
    distances = {
        (d, i): substring_edit_distance(item, doc)
        for d, doc in enumerate(docs)
        for i, item in enumerate(items)
    }
    expected = {
        (d, i, edits, len(items[i]))
        for (d, i), edits in distances.items()
        if edits <= len(items[i]) // 5
    }
    benchmark_df = table(spark, enumerate(map(" ".join, items)), "item_id")
    actual = {
        leak[:4]
        for leak in find_leaks(
            table(spark, enumerate(map(" ".join, docs))), benchmark_df
        ).collect()
    }
    assert actual <= expected and len(actual) >= 0.99 * len(expected) >= 99
    assert {leak for leak in expected if 10 * leak[2] <= leak[3]} <= actual


def test_bounded_edit_distance_matches_unbounded_within_limit():
    rng = random.Random(14)
    for _ in range(300):
        item = rng.choices("abcdef", k=rng.randint(10, 40))
        parts = [
            rng.choices("abcxyz", k=60)
            + apply_random_edits(rng, item, rng.randint(2, 9))
            for _ in range(3)
        ]
        text = [word for part in parts for word in part]
        edits = substring_edit_distance(item, text)
        max_edits = len(item) * 3 // 10
        hashed = (
            np.array(list(map(hash, tokens))).view(np.uint64) for tokens in (item, text)
        )
        assert bounded_substring_edit_distance(*hashed, max_edits) == (
            edits if edits <= max_edits else None
        )


def test_windows_with_disjoint_words_have_no_key_collisions():
    windows = (
        np.random.default_rng(0).integers(1, 1 << 63, (2000, 15)).astype(np.uint64)
    )
    keys = CgkEmbeddings.for_recall(15, 3, 4, 0.99).keys(windows)
    assert len(np.unique(keys)) == keys.size


def test_always_reports_short_items_and_logs_count_of_items_without_words(
    spark, caplog
):
    items = [(1, "Who wrote it?"), (2, "Yes"), (3, "b c d e f"), (5, "?!"), (6, None)]
    texts = [
        "who wrote\nit",
        "YES.",
        "So b c d e f, then",
        "Guess who wrote it",
        "Go\nYes.\nYes.",
        "who wrote",
        "?!",
    ]
    docs_df = table(spark, enumerate(texts + EDGE_CASE_TEXTS)).coalesce(1)
    benchmark_df = table(spark, items, "item_id")
    reported = sorted(
        row[:]
        for row in flag_contaminated(docs_df, benchmark_df).collect()
        if row.leaks
    )
    assert reported == [
        (doc_id, doc_id < 3, [(item_id, 0)])
        for doc_id, item_id in enumerate([1, 2, 3, 1, 2])
    ]
    assert "2 benchmark items hold no word" in caplog.text
    assert drop_contaminated(docs_df, benchmark_df, min_words=1).count() == 2 + len(
        EDGE_CASE_TEXTS
    )


def test_items_sharing_a_template_use_tiled_join_with_longer_keys(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "_TILE_PIECES", 16)
    rng = random.Random(15)
    template = words(rng, 12)
    items = [template + words(rng, 8) for _ in range(600)]
    texts = [
        words(rng, 9) + apply_random_edits(rng, item, 1) for item in items[:30]
    ] + [template + words(rng, 30)]
    distances = {
        (d, i): substring_edit_distance(item, text)
        for d, text in enumerate(texts)
        for i, item in enumerate(items)
    }
    docs_df = table(spark, enumerate(map(" ".join, texts))).selectExpr(
        "*", "0 AS key", "0 AS tile", "0 AS item_id"
    )
    benchmark_df = table(spark, enumerate(map(" ".join, items)), "item_id").selectExpr(
        "*", "0 AS words", "0 AS doc_id"
    )
    leaks = find_leaks(docs_df, benchmark_df, LeakSearchConfig(shard_bytes=0)).collect()
    assert {leak[:2]: leak.edits for leak in leaks} == {
        pair: edits for pair, edits in distances.items() if edits <= 4
    }


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_join_path_finds_no_leaks_in_empty_corpus(spark, texts):
    benchmark_df = table(spark, [(1, "one two three four five six")], "item_id")
    assert (
        find_leaks(
            table(spark, enumerate(texts)),
            benchmark_df,
            LeakSearchConfig(shard_bytes=0),
        ).collect()
        == []
    )


def test_large_benchmark_finds_same_leaks_without_extra_scans(spark):
    rng = random.Random(12)
    items = [words(rng, size) for size in (6, 15, 40, 64, 100) * 6]
    texts = [
        words(rng, 20) + apply_random_edits(rng, item, len(item) // 10) + words(rng, 9)
        for item in items * 2
    ]
    docs_df = table(spark, enumerate(map(" ".join, texts)))
    benchmark_df = table(spark, enumerate(map(" ".join, items)), "item_id")

    def get_leaks_and_rows_read(config):
        row_counter = spark.sparkContext.accumulator(0)

        def count_rows(batches):
            for batch in batches:
                row_counter.add(len(batch))
                yield batch

        return (
            sorted(
                find_leaks(
                    docs_df.mapInArrow(count_rows, docs_df.schema), benchmark_df, config
                ).collect()
            ),
            row_counter.value,
        )

    (leaks, rows_read), (join_leaks, join_rows_read) = map(
        get_leaks_and_rows_read,
        (LeakSearchConfig(), LeakSearchConfig(shard_bytes=2_000)),
    )
    assert join_leaks == leaks and [leak[:2] for leak in leaks] == [
        (doc_id, doc_id % 30) for doc_id in range(60)
    ]
    assert join_rows_read == rows_read


def test_empty_benchmark_keeps_all_documents(spark):
    assert drop_contaminated(
        table(spark, enumerate(EDGE_CASE_TEXTS)), table(spark, [], "item_id")
    ).count() == len(EDGE_CASE_TEXTS)

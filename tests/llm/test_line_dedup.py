"""Test sliding-window line deduplication against a brute-force scan in Python."""

import random

import pytest

from cardmart.llm import line_dedup
from cardmart.llm.line_dedup import remove_repeated_lines
from tests.llm.corpora import EDGE_CASE_TEXTS, index_by_id, table
from tests.support import assert_same_rows, get_executed_plan


def brute_force(rows, size):
    seen = set()
    for doc_id, text in sorted(rows, key=lambda row: row[0]):
        lines, removed_indices = [] if text is None else text.split("\n"), set()
        non_blank_indices = [i for i, line in enumerate(lines) if line.strip(" \t\r")]
        for indices in zip(*(non_blank_indices[offset:] for offset in range(size))):
            window = tuple(lines[i].strip(" \t\r") for i in indices)
            removed_indices.update(
                range(indices[0], indices[-1] + 1) if window in seen else ()
            )
            seen.add(window)
        deduped_text = "\n".join(
            line for i, line in enumerate(lines) if i not in removed_indices
        )
        yield doc_id, None if text is None else deduped_text, len(lines), len(
            removed_indices
        )


@pytest.mark.parametrize("window", [1, 3])
def test_removes_all_but_first_occurrence(spark, window):
    rng = random.Random(2)
    lines = ["a", "b", "c", "d", " a", "b\r", "", "  ", "é", "ab"]
    texts = [
        *EDGE_CASE_TEXTS,
        *("\n".join(rng.choices(lines, k=rng.randrange(14))) for _ in range(150)),
    ]
    rows = list(zip(rng.sample(range(-200, 200), len(texts)), texts))
    deduped_df = remove_repeated_lines(table(spark, rows), window)
    assert_same_rows(deduped_df.drop("removed_runs"), brute_force(rows, window))


def test_overlapping_windows_merge_into_runs(spark):
    docs_df = table(
        spark,
        [(1, "a\nb\nc\nd"), (2, "x\na\nb\n\nc\nd\ny\nb\nc\nd"), (3, "a\nb\nz\nc\nd")],
    )
    rows = index_by_id(remove_repeated_lines(docs_df))
    assert [rows[doc_id].text for doc_id in (1, 2, 3)] == [
        "a\nb\nc\nd",
        "x\ny",
        "a\nb\nz\nc\nd",
    ]
    assert rows[2].removed_runs == [(1, 5), (7, 9)]


def test_handles_document_with_many_lines_and_duplicate_runs(spark):
    text = "\n".join(f"a\nb\nc\nline {i}" for i in range(30_000))
    (row,) = remove_repeated_lines(table(spark, [(1, text)])).collect()
    assert row.text == "\n".join(["a\nb\nc", *(f"line {i}" for i in range(30_000))])


def test_plan_has_no_python_udfs(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "materialize", lambda df: df)
    plan = get_executed_plan(remove_repeated_lines(table(spark, [(1, "a")])))
    assert not any(keyword in plan for keyword in ("Python", "Arrow", "Pandas"))

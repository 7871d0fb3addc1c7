"""Removal of repeated runs of lines, in built-in expressions only.

Every window of consecutive lines is hashed to 128 bits. One aggregate finds the windows that occur
more than once and where each occurs first. All later occurrences go back to their documents, where
overlapping ones are merged into runs and cut out. Only hashes and line numbers are shuffled to
decide; the text moves once, to meet the decision.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from cardmart.functions.sql import derive_columns, aliased_columns
from cardmart.llm.corpus import deduplicate_by_id, hint_no_broadcast
from cardmart.operators.summaries import join_summary
from cardmart.scratch import materialize

_LINES_EXPR = r"split(text, '\n')"
_TRIMMED_LINE_EXPR = r"btrim(line, ' \t\r')"
# The gaps between the removed runs. The outer ``transform`` makes sure that a text is split only once.
_DEDUPLICATED_TEXT_EXPR = rf"""transform(array({_LINES_EXPR}), lines -> array_join(flatten(
    zip_with(array_prepend(removed_runs.last, -1), array_append(removed_runs.first, size(lines)),
             (above, below) -> slice(lines, above + 2, below - above - 1))), '\n'))[0]"""


def _hash_line_windows(docs: DataFrame, size: int) -> DataFrame:
    """Each window's ``doc_id``, ``first`` and ``last`` line, and its hash in the halves ``high`` and ``low``."""
    hashed = f"""transform({_LINES_EXPR}, (line, number) -> if({_TRIMMED_LINE_EXPR} = '', NULL,
        named_struct('number', number, 'high', xxhash64(1, {_TRIMMED_LINE_EXPR}), 'low', xxhash64(2, {_TRIMMED_LINE_EXPR}))))"""
    high, low = (
        ", ".join(f"lines[at + {step}].{half}" for step in range(size))
        for half in ("high", "low")
    )
    windows = f"""transform(slice(lines, {size}, size(lines)), (line, at) -> named_struct(
        'first', lines[at].number, 'last', line.number, 'high', xxhash64({high}), 'low', xxhash64({low})))"""
    lines = docs.selectExpr(
        "doc_id", f"filter({hashed}, line -> line IS NOT NULL) AS lines"
    )
    return lines.selectExpr("doc_id", f"inline({windows})")


def find_duplicate_runs(docs: DataFrame, window: int) -> DataFrame:
    """For each document that repeats something, ``removed_runs``: its maximal runs of covered lines."""
    windows = materialize(_hash_line_windows(docs, window))
    seen = windows.groupBy("high", "low").agg(
        *aliased_columns(times="count(*)", earliest="min(struct(doc_id, first))")
    )
    repeats = join_summary(windows, seen.where("times > 1"), ["high", "low"]).where(
        "struct(doc_id, first) > earliest"
    )
    covered = repeats.groupBy("doc_id").agg(
        *aliased_columns(spans="sort_array(collect_list(struct(first, last)))")
    )
    openers = "filter(spans, (span, at) -> at = 0 OR span.first > get(spans, at - 1).last + 1)"
    closers = "filter(spans, (span, at) -> at = size(spans) - 1 OR get(spans, at + 1).first > span.last + 1)"
    merged = f"zip_with({openers}, {closers}, (a, b) -> named_struct('first', a.first, 'last', b.last))"
    return covered.selectExpr("doc_id", f"{merged} AS removed_runs")


def remove_repeated_lines(docs: DataFrame, window: int = 3) -> DataFrame:
    """The documents without the lines covered by a window that also occurs earlier.

    Earlier means in a document with a smaller id, or further up in the same one; windows are judged
    on the input. Lines end at line feeds and are compared without the spaces, tabs and carriage
    returns around them. Blank lines do not count towards a window, and go only if they lie inside
    a removed one.

    Returns all columns with ``text`` shortened, and adds ``removed_runs`` (``first`` and ``last``
    line of each, counted from 0), ``n_lines`` and ``n_lines_removed``. A null text stays null with
    no lines, a text of fewer than ``window`` lines stays whole, and one that loses all lines becomes
    empty. Ids and further columns: see ``corpus``.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    docs = deduplicate_by_id(docs.drop("removed_runs", "n_lines", "n_lines_removed"))
    runs = find_duplicate_runs(docs.select("doc_id", "text"), window).toDF(
        "owner", "removed_runs"
    )
    joined = docs.join(
        hint_no_broadcast(runs), col("doc_id") == runs["owner"], "left"
    ).drop(runs["owner"])
    return derive_columns(
        derive_columns(joined, removed_runs="coalesce(removed_runs, array())"),
        text=_DEDUPLICATED_TEXT_EXPR,
        n_lines=f"bigint(coalesce(array_size({_LINES_EXPR}), 0))",
        n_lines_removed="aggregate(removed_runs, 0L, (total, run) -> total + run.last - run.first + 1)",
    )

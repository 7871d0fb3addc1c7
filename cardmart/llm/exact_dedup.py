"""Exact deduplication using most-significant-digit (MSD) radix partitioning.

All documents start in one group. Each level splits every group by its members' next radix digit, a
sequence of bytes. A group is resolved when it has one member or its texts are exhausted. Members of an
exhausted group match on every byte, so there is no risk of hash collisions. The digit width grows with
each level: a short first digit resolves most documents without shuffling their full text, and a text of
n bytes takes O(log n) levels.
"""

from __future__ import annotations

import functools
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, length, lit, regexp_replace, substr, substring

from cardmart.functions.sql import aliased_columns
from cardmart.llm.corpus import hint_no_broadcast, select_valid_texts
from cardmart.operators.summaries import join_summary
from cardmart.scratch import materialize

PREFIX_GROWTH_FACTOR = 16
MAX_PREFIX_BYTES = 8 << 20


def without_whitespace(text: Column) -> Column:
    """Remove spaces, tabs, line breaks and form feeds from a text."""
    return regexp_replace(text, r"[\x20\x09-\x0D]+", "")


def _split_groups(members: DataFrame, prefix_bytes: int) -> DataFrame:
    """Split each group, identified by ``keep_id``, on the first ``prefix_bytes`` bytes of ``rest``.

    Groups are aggregated map-side and joined back, so a skewed group is never sent to a single task.
    """
    prefixed = members.selectExpr(
        "doc_id",
        "n_chars",
        "keep_id AS parent",
        f"substr(rest, 1, {prefix_bytes}) AS digit",
        f"substr(rest, {prefix_bytes + 1}) AS rest",
    )
    groups = prefixed.groupBy("parent", "digit").agg(
        *aliased_columns(size="count(*)", best="min(struct(-n_chars, doc_id)).doc_id")
    )
    joined = join_summary(
        prefixed, groups.where("size > 1"), ["parent", "digit"], "left"
    )
    is_unresolved = f"size IS NOT NULL AND length(digit) = {prefix_bytes}"
    return materialize(
        joined.selectExpr(
            "doc_id",
            "n_chars",
            "coalesce(best, doc_id) AS keep_id",
            "coalesce(size, 1) AS group_size",
            f"{is_unresolved} AS undecided",
            f"if({is_unresolved}, rest, NULL) AS rest",
        )
    )


def group_copies(
    docs: DataFrame,
    normalise: Callable[[Column], Column] = without_whitespace,
    first_digit: int = 160,
) -> DataFrame:
    """Return each ``doc_id`` with the ``keep_id`` and ``group_size`` of its duplicate group and a ``kept`` flag.

    Each group keeps the text with the most characters before normalisation, breaking ties by lowest id.
    Null and empty texts are duplicates of each other. See ``corpus`` for how ids and extra columns are handled.

    Args:
        normalise: Normalisation applied to texts before comparing them.
        first_digit: Prefix length in bytes for the first level. Only affects performance.
    """
    if first_digit < 1:
        raise ValueError("first_digit must be at least 1")
    texts = select_valid_texts(docs)
    prefix_bytes = first_digit
    dedup_key = normalise(col("text")).cast("binary")
    prefixes = texts.select(
        "doc_id",
        length("text").alias("n_chars"),
        substring(dedup_key, 1, prefix_bytes).alias("rest"),
    )
    levels = [
        _split_groups(materialize(prefixes).withColumn("keep_id", lit(0)), prefix_bytes)
    ]

    unresolved = texts.join(hint_no_broadcast(levels[0].where("undecided")), "doc_id")
    members = materialize(
        unresolved.withColumn("rest", substr(dedup_key, lit(prefix_bytes + 1))).drop(
            "text"
        )
    )
    while not members.isEmpty():
        prefix_bytes = min(prefix_bytes * PREFIX_GROWTH_FACTOR, MAX_PREFIX_BYTES)
        levels.append(_split_groups(members, prefix_bytes))
        members = levels[-1].where("undecided")

    resolved = functools.reduce(DataFrame.unionByName, levels).where("NOT undecided")
    return resolved.selectExpr(
        "doc_id", "keep_id", "group_size", "doc_id = keep_id AS kept"
    )

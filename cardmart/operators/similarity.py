"""Exact edit-distance matching using equi-joins on signatures instead of an all-pairs comparison."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cardmart.functions.sql import derive_columns, aliased_columns

_MIN_BLOCK = 64

# Match keys never contain tabs, so a tab is safe to use as a single-character wildcard.
_WILDCARD = r"'\t'"


def link_keys_within_one_edit(
    keys_df: DataFrame, node_column: str, group_column: str, key_column: str
) -> DataFrame:
    """Return edges ``a``-``b`` connecting match keys in the same group that are one edit apart.

    Two keys are one edit apart if and only if they share a pattern with a single wildcard, either
    substituted for a character or inserted. Each key is linked to the smallest node that shares a
    pattern with it; the number of keys per pattern is bounded by the alphabet size. Patterns are
    stored as 128-bit hashes, and the text surrounding each block of the key is hashed only once per
    block, which keeps long keys cheap.
    """
    edits_df = keys_df.selectExpr(
        f"{node_column} AS a",
        f"{group_column} AS grouped",
        f"{key_column} AS key",
        "explode(array(0, 1)) AS replaced",
    )
    # Block width depends only on pattern length, so keys that share a pattern get the same block boundaries.
    block_width = f"greatest({_MIN_BLOCK}, int(sqrt(length(key) - replaced)))"
    block_starts_df = derive_columns(
        edits_df.where("length(key) >= replaced"), width=block_width
    ).selectExpr("*", "explode(sequence(0, length(key) - replaced, width)) AS start")
    surrounding_text = f"concat_ws({_WILDCARD}, grouped, left(key, start), substr(key, start + width + replaced))"
    blocks_df = block_starts_df.selectExpr(
        "a",
        "replaced",
        "substr(key, start + 1, width - 1 + replaced) AS block",
        f"md5({surrounding_text}) AS around",
    )
    patterns_df = blocks_df.selectExpr(
        "*", "explode(sequence(1, length(block) + 1 - replaced)) AS place"
    ).selectExpr(
        "a",
        f"unhex(md5(concat(around, overlay(block, {_WILDCARD}, place, replaced)))) AS pattern",
    )
    return patterns_df.selectExpr("a", "min(a) OVER (PARTITION BY pattern) AS b").where(
        "a <> b"
    )


def _pieces(df: DataFrame, num_segments: int) -> DataFrame:
    """Split a string length ``size`` into ``num_segments`` segments, one row each with its start and length."""
    segments_df = df.selectExpr(
        "*", f"explode(sequence(0, {num_segments - 1})) AS piece"
    )
    start_expr = f"size * piece div {num_segments}"
    return derive_columns(
        segments_df,
        start=start_expr,
        span=f"size * (piece + 1) div {num_segments} - {start_expr}",
    )


def match_nearest_entries(
    keys_df: DataFrame,
    entries_df: DataFrame,
    group_column: str,
    key_column: str,
    max_distance: int,
) -> DataFrame:
    """Add ``nearest_id`` and ``distance`` for the closest entry in the key's group within ``max_distance``, if any.

    If an entry is split into ``max_distance + 1`` segments, any key within that distance contains some
    segment ``i`` unchanged, shifted by at most ``i`` positions (Li, Deng, Wang and Feng, "Pass-Join",
    VLDB 2012). Only candidate pairs that share such a segment are compared.

    Args:
        keys_df: Distinct rows containing ``group_column`` and ``key_column``.
        entries_df: Rows containing those two columns and ``id``. Ties are broken by the highest id.
        group_column: The blocking column; keys are compared only within a group.
        key_column: The string column to match on.
        max_distance: The maximum Levenshtein distance for a match.
    """
    num_segments = max_distance + 1
    index_df = _pieces(
        derive_columns(entries_df, size=f"length({key_column})"), num_segments
    ).selectExpr(
        group_column,
        "size",
        "piece",
        f"substr({key_column}, start + 1, span) AS text",
        f"{key_column} AS entry",
        "id",
    )
    candidate_lengths = f"explode(sequence(greatest(length({key_column}) - {max_distance}, 0), length({key_column}) + {max_distance})) AS size"
    probes_df = (
        _pieces(keys_df.selectExpr("*", candidate_lengths), num_segments)
        .selectExpr(
            "*", "explode(sequence(greatest(start - piece, 0), start + piece)) AS moved"
        )
        .selectExpr(
            *keys_df.columns,
            "size",
            "piece",
            f"substr({key_column}, moved + 1, span) AS text",
        )
    )
    candidates_df = probes_df.join(
        index_df, [group_column, "size", "piece", "text"], "left"
    )
    scored_df = derive_columns(
        candidates_df, distance=f"levenshtein({key_column}, entry, {max_distance})"
    )
    best_match_expr = "max(if(distance >= 0, struct(-distance AS gap, id), NULL))"
    best_matches_df = scored_df.groupBy(*keys_df.columns).agg(
        *aliased_columns(best=best_match_expr)
    )
    return best_matches_df.selectExpr(
        *keys_df.columns, "best.id AS nearest_id", "-best.gap AS distance"
    )

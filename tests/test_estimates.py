"""Test sketch estimates and merchant typo groups against exact results."""

import bisect
import itertools
from collections import Counter

from cardmart.analytics.sketches import (
    active_cards,
    find_fraud_heavy_hitters,
    build_quarterly_card_sketches,
)
from cardmart.queries import networks, sketches
from cardmart.schema import MERCHANT_KEY_COLUMNS
from tests.support import (
    assert_same_rows,
    edit_distance,
    find_connected_components,
    run_reference_sql,
)


def test_quarterly_and_overall_card_estimates_are_within_tolerance(
    spark, hostile_folder
):
    exact = run_reference_sql(hostile_folder, "purchases").query(
        "rows",
        """SELECT id_ciudad, coalesce(quarter, 'all'), count(*),
            count(DISTINCT card), count(DISTINCT card) FILTER (is_fraud)
        FROM rows GROUP BY id_ciudad, ROLLUP (quarter)""",
    )
    estimates = sorted(sketches.approx_active_cards(spark, hostile_folder).collect())
    for estimate, exact_row in zip(estimates, sorted(exact.fetchall()), strict=True):
        assert estimate[:3] == exact_row[:3]
        assert all(
            abs(actual - expected) <= (1 if expected else 0)
            for actual, expected in zip(estimate[3:], exact_row[3:])
        )


def test_cards_active_in_multiple_quarters_are_counted_once_overall(spark):
    df = spark.range(400_000).selectExpr(
        "1L AS id_ciudad",
        "string(id div 4) AS numero_enmascarado",
        "make_date(2025, 1 + 3 * pmod(id, 4), 1) AS fecha_transaccion",
        "int(id < 40000) AS es_fraude",
    )
    for estimate in active_cards(build_quarterly_card_sketches(df)).collect():
        assert (
            abs(estimate.active_cards - 100_000) < 3_000
            and abs(estimate.fraud_cards - 10_000) < 300
        )


def test_quantiles_are_observed_amounts_within_rank_tolerance(spark, hostile_folder):
    purchases = run_reference_sql(hostile_folder, "purchases").filter(
        "es_fraude IN (0, 1)"
    )
    exact = purchases.aggregate(
        "id_categoria_comercio, es_fraude, count(*), list(amount ORDER BY amount)"
    ).fetchall()
    estimates = sorted(
        sketches.approx_amount_quantiles(spark, hostile_folder).collect()
    )
    for estimate, (*group, amounts) in zip(estimates, sorted(exact), strict=True):
        assert list(estimate[:3]) == group
        for quantile, amount in zip((0.5, 0.9, 0.99), estimate[3:]):
            min_rank = bisect.bisect_left(amounts, amount) + 1
            max_rank = bisect.bisect_right(amounts, amount)
            tolerance = 0.002 * len(amounts) + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * len(amounts)
                <= max_rank + tolerance
            )


def _assert_heavy_merchants(estimates, exact_counts):
    total_frauds = sum(exact_counts.values())
    heavy_hitters = {
        (row.comercio_key, row.id_categoria_comercio): row for row in estimates
    }
    assert {
        merchant
        for merchant, count in exact_counts.items()
        if count >= 0.005 * total_frauds
    } <= set(heavy_hitters)
    for merchant, row in heavy_hitters.items():
        assert (
            row.total_frauds == total_frauds
            and exact_counts[merchant] >= 0.004 * total_frauds
        )
        assert (
            abs(row.estimated_frauds - exact_counts[merchant]) <= 0.001 * total_frauds
        )


def test_heavy_hitter_estimates_on_feed_are_within_tolerance(spark, hostile_folder):
    frauds = (
        run_reference_sql(hostile_folder, "purchases")
        .filter("is_fraud")
        .select(*MERCHANT_KEY_COLUMNS)
        .fetchall()
    )
    _assert_heavy_merchants(
        sketches.approx_heavy_merchants(spark, hostile_folder).collect(),
        Counter(frauds),
    )


def test_finds_heavy_hitters_when_merchant_count_exceeds_sketch_capacity(spark):
    merchant_key_expr = """CASE
        WHEN draw < 333 THEN 'a:b' WHEN draw < 338 THEN 'just in' WHEN draw < 341 THEN 'just out' ELSE string(id)
    END"""
    df = spark.range(0, 150_000, 1, 4).selectExpr("id", "pmod(id, 1000) AS draw")
    frauds_df = df.selectExpr(
        f"{merchant_key_expr} AS comercio_key",
        "-3L AS id_categoria_comercio",
        "1 AS es_fraude",
    )
    _assert_heavy_merchants(
        find_fraud_heavy_hitters(frauds_df).collect(),
        Counter(row[:2] for row in frauds_df.collect()),
    )
    assert find_fraud_heavy_hitters(frauds_df.where("comercio_key = 'none'")).isEmpty()


def test_typo_groups_match_brute_force(spark, hostile_folder):
    purchase_counts = Counter(
        run_reference_sql(hostile_folder, "purchases")
        .select(*MERCHANT_KEY_COLUMNS)
        .fetchall()
    )
    typo_pairs = (
        (left, right)
        for left, right in itertools.combinations(purchase_counts, 2)
        if left[1] == right[1]
        and abs(len(left[0]) - len(right[0])) <= 1
        and edit_distance(left[0], right[0]) == 1
    )
    expected = [
        (
            *merchant,
            purchase_counts[merchant],
            min(group, key=lambda member: (-purchase_counts[member], member))[0],
            len(group),
        )
        for group in find_connected_components(purchase_counts, typo_pairs)
        for merchant in group
    ]
    assert max(row[-1] for row in expected) > 1
    assert_same_rows(networks.merge_merchant_spellings(spark, hostile_folder), expected)

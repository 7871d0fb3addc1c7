"""Analytics edge cases that generated feeds rarely cover: ties, constant series and boundary values."""

import random
from collections import defaultdict
from datetime import date, timedelta

import pytest

from cardmart.analytics import accounts, executive, kpis, networks, portfolio
from cardmart.functions.sql import create_literal_df
from cardmart.operators.lenient import from_warehouse
from cardmart.schema import TRANSACTION_TYPES, to_ddl
from tests.support import assert_same_rows

DEFAULT_TRANSACTION = {
    "numero_enmascarado": "1",
    "fecha_transaccion": "2025-01-01",
    "comercio_key": "tienda",
    "id_categoria_comercio": 1,
    "id_ciudad": 1,
    "monto_transaccion": 10,
    "es_fraude": 1,
}


@pytest.fixture
def transactions(spark):
    """Return a factory that builds clean transactions from per-row overrides, defaulting to frauds on one card."""

    def create_transactions(row_overrides):
        rows = [
            {**DEFAULT_TRANSACTION, "id_registro": i, **overrides}
            for i, overrides in enumerate(row_overrides)
        ]
        return create_literal_df(spark, rows, to_ddl(TRANSACTION_TYPES))

    return create_transactions


def transaction_on_day(offset, **overrides):
    return {"fecha_transaccion": str(date(2025, 1, 1) + timedelta(offset)), **overrides}


def test_constant_series_is_not_rising_and_first_month_is_min_and_max(transactions):
    df = from_warehouse(
        transactions(
            [transaction_on_day(day, monto_transaccion=0.1) for day in (0, 40, 200)]
        )
    )
    months = (
        kpis.monthly_fraud(df)
        .select("month_index", "slope", "direction", "is_max", "is_min")
        .collect()
    )
    assert sorted(months) == [
        (index, 0, "falling", index == 0, index == 0) for index in range(3)
    ]


def test_single_month_has_no_trend(transactions):
    df = transactions([transaction_on_day(350), transaction_on_day(351)])
    assert kpis.monthly_fraud(from_warehouse(df)).collect() == [
        ("2025-12", 0, 20, 2, *[None] * 4, True, True)
    ]
    assert portfolio.forecast_monthly_fraud(df).collect() == [
        (1, 1, None, None, "2026-01", None)
    ]


def test_tied_quarters_share_peak_by_amount_but_not_by_count(transactions):
    quarters_df = kpis.quarterly_fraud(
        from_warehouse(
            transactions(
                [
                    transaction_on_day(0),
                    transaction_on_day(100),
                    transaction_on_day(200, es_fraude=0),
                ]
            )
        )
    )
    assert_same_rows(
        quarters_df,
        [("2025Q1", 1, 0, 10, True, True), ("2025Q2", 1, 0, 10, False, True)],
    )


def test_rankings_break_ties_by_code_point(transactions):
    df = from_warehouse(
        transactions(
            [
                {"ciudad": name, "departamento": name}
                for name in ("Ávila", "abra", "Zipa")
            ]
        )
    )
    assert_same_rows(
        kpis.top_fraud_cities(df, k=2).select("rank", "city"),
        [(1, "Zipa"), (2, "abra")],
    )
    assert_same_rows(
        executive.activity_by_department(df, k=2), [("Zipa", 1, 1), ("abra", 2, 1)]
    )


def test_shares_are_null_when_total_is_zero(transactions):
    df = from_warehouse(
        transactions([{"categoria_tarjeta": "Oro"}, {"monto_transaccion": -10}])
    )
    assert_same_rows(
        kpis.fraud_by_card_tier(df),
        [("Oro", 10, 1, None, 10), ("Desconocido", -10, 1, None, -10)],
    )


def test_card_age_bands_have_inclusive_lower_bounds(transactions):
    ages = (-1, 0, 364, 365, 1094, 1095, 1824, 1825)
    bands_df = portfolio.fraud_by_card_age(
        transactions(
            [transaction_on_day(age, fecha_emision="2025-01-01") for age in ages]
        )
    )
    assert {row[0]: row[1] for row in bands_df.collect()} == {
        "Desconocido": 1,
        "<1": 2,
        "1-3": 2,
        "3-5": 2,
        "5+": 1,
    }


def test_new_fraud_episode_starts_when_gap_exceeds_seven_days(transactions):
    df = transactions(
        [
            transaction_on_day(0),
            transaction_on_day(7, comercio_key="otra"),
            transaction_on_day(7),
            transaction_on_day(11, es_fraude=0),
            transaction_on_day(15),
        ]
    )
    episodes_df = accounts.sessionize_frauds(df).select(
        "episode", "fraud_count", "merchant_count"
    )
    assert_same_rows(episodes_df, [(1, 3, 2), (2, 1, 1)])


@pytest.mark.parametrize("steps", [1, 2, 13])
def test_merchant_risk_matches_naive_personalized_pagerank(transactions, steps):
    rng = random.Random(9)
    purchases = [
        (str(rng.randrange(12)), f"m{rng.randrange(6)}", int(rng.random() < 0.15))
        for _ in range(25)
    ]
    neighbours = defaultdict(set)
    for card, merchant, _ in purchases:
        neighbours[card].add(merchant)
        neighbours[merchant].add(card)
    fraud_cards = {card for card, _, is_fraud in purchases if is_fraud}
    scores = seed_scores = {
        node: (node in fraud_cards) / len(fraud_cards) for node in neighbours
    }
    for _ in range(steps):
        contributions = {
            node: scores[node] / len(neighbours[node]) for node in neighbours
        }
        scores = {
            node: 0.15 * seed_scores[node]
            + 0.85 * sum(map(contributions.get, neighbours[node]))
            for node in neighbours
        }

    df = transactions(
        [
            dict(zip(["numero_enmascarado", "comercio_key", "es_fraude"], purchase))
            for purchase in purchases
        ]
    )
    expected = [
        (node, 1, len(neighbours[node]), scores[node])
        for node in neighbours
        if node.startswith("m")
    ]
    assert_same_rows(networks.score_merchant_risk(df, steps), expected)

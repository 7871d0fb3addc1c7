"""Boundary tests that run queries on small synthetic datasets and compare against hand-calculated results."""

from datetime import date, timedelta
from decimal import Decimal

import pytest

from cardmart.queries.index import all_queries
from tests.feeds import record, write_data_folder
from tests.support import assert_same_rows

CALI = {"ciudad": "cali", "departamento": "valle"}
FRAUD = {"es_fraude": "1"}


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a named query on the given records, with record IDs starting at 1."""
    return lambda query_name, records: all_queries()[query_name](
        spark, write_data_folder(tmp_path / query_name, records)
    )


def day(offset):
    return date(2025, 1, 1) + timedelta(offset)


def make_purchase(offset=0, amount=100, card="1", **overrides):
    return record(
        fecha_transaccion=str(day(offset)),
        monto_transaccion=str(amount),
        numero_tarjeta=card,
        **overrides
    )


def test_velocity_windows_use_calendar_days(run):
    records = [
        make_purchase(30, 16),
        make_purchase(0, 1),
        make_purchase(6, 2),
        make_purchase(7, 4),
        make_purchase(7, -1, **CALI),
        make_purchase(29, 8),
    ]
    expected = [
        (day(0), 1, 1, 1, 1, 1, 1, None),
        (day(6), 1, 1, 2, 3, 2, 3, 6),
        (day(7), 2, 2, 3, 5, 4, 6, 1),
        (day(29), 1, 1, 1, 8, 5, 14, 22),
        (day(30), 1, 1, 2, 24, 5, 29, 1),
    ]
    assert_same_rows(run("card_velocity", records).drop("card"), expected)


def test_balance_continuity_orders_by_date_and_treats_null_opening_as_zero(run):
    balances = [
        (5, "70", "90"),
        (0, "0", "100"),
        (5, "90", "9" * 14),
        (6, "1", "40"),
        (9, None, "5"),
    ]
    records = [
        make_purchase(offset, saldo_anterior=opening, saldo_posterior=closing)
        for offset, opening, closing in balances
    ]
    assert_same_rows(
        run("balance_continuity", records),
        [(1, "1", 2, 5, 100, 70, -30), (5, "1", 4, 3, 40, 0, -40)],
    )


def test_outliers_require_ten_card_purchases_and_strictly_exceed_iqr_fence(run):
    amounts_by_card = {"1": [*range(1, 9), 23, 23.01], "2": [*range(1, 9), 500, -5, 0]}
    records = [
        make_purchase(0, amount, card)
        for card, amounts in amounts_by_card.items()
        for amount in amounts
    ]
    assert_same_rows(
        run("card_amount_outliers", records), [(10, "1", Decimal("23.01"), 3, 8, 0)]
    )


def test_customer_history_forward_fills_nulls_and_versions_each_change(run):
    values = [
        (0, None, "700"),
        (1, "10", None),
        (2, None, None),
        (3, "20", "700"),
        (3, "10", "700"),
    ]
    records = [
        make_purchase(offset, ingresos_mensuales=income, score_crediticio=score)
        for offset, income, score in values
    ]
    expected = [
        (1, None, 700, day(0), day(1), 1),
        (2, 10, 700, day(1), day(3), 2),
        (3, 20, 700, day(3), day(3), 1),
        (4, 10, 700, day(3), None, 1),
    ]
    assert_same_rows(
        run("customer_history", records),
        [("ana ruiz", date(1990, 5, 1), *row) for row in expected],
    )


def test_detects_duplicate_refunds_across_deliveries(run):
    records = [
        make_purchase(0, -5),
        make_purchase(0, "-5,00", nombre_comercio="EBANO"),
        make_purchase(0, 5),
    ]
    records.append(make_purchase(0, -5, fecha_lote=day(9)))
    assert_same_rows(
        run("duplicate_transactions", records),
        [("1", day(0), "ebano", 1, -5, 3, 1, 4, 2, -10)],
    )


def test_monthly_statement_uses_first_and_last_row_values_even_if_null(run):
    records = [
        make_purchase(30, 2000, saldo_posterior="250", limite_credito="1000"),
        make_purchase(3, 1000, saldo_anterior="7"),
        make_purchase(31, 100, limite_credito=None),
    ]
    expected = [
        ("2025-01", 2, 3570, 3, 7, 250, 30000, 1000, 25.0),
        ("2025-02", 1, 119, 0, 0, 119, 30000, None, None),
    ]
    assert_same_rows(run("card_monthly_statement", records).drop("card"), expected)


def test_card_misuse_flags_one_day_outside_validity_or_one_cent_over_limit(run):
    card_terms = {
        "fecha_emision": str(day(1)),
        "fecha_vencimiento": str(day(2)),
        "limite_credito": "119",
    }
    records = [
        *(make_purchase(offset, **card_terms) for offset in range(4)),
        make_purchase(1, saldo_posterior="119.01", **card_terms),
    ]
    records.append(make_purchase(0, estado_transaccion="rechazada", **card_terms))
    expected = [
        (1, "before_issue", 119),
        (4, "after_expiry", 119),
        (5, "over_limit", Decimal("119.01")),
    ]
    assert_same_rows(
        run("card_misuse", records).select("id_registro", "breach", "closing_balance"),
        expected,
    )


def test_exposure_window_is_one_to_thirty_days_before_first_fraud(run):
    offset_by_card = {"1": 10, "2": 39, "3": 9, "4": 40}
    records = [
        make_purchase(offset, card=card) for card, offset in offset_by_card.items()
    ] * 2
    records += [
        make_purchase(offset, card=card, nombre_comercio="Otro", **FRAUD)
        for card in offset_by_card
        for offset in (40, 45)
    ]
    assert_same_rows(
        run("compromised_merchants", records),
        [("ebano", 1, 2, 4, 50.0, day(10), day(39))],
    )


def test_fraud_rings_link_cards_via_merchants_with_at_least_20_percent_fraud(run):
    fraud_edges = [
        ("A", "10"),
        ("A", "9"),
        ("B", "9"),
        ("B", "7"),
        ("C", "7"),
        ("C", "6"),
        ("D", "6"),
    ]
    records = [
        make_purchase(card=card, nombre_comercio=merchant, **FRAUD)
        for merchant, card in fraud_edges
    ]
    records += [make_purchase(nombre_comercio="B")] * 8 + [
        make_purchase(nombre_comercio="C")
    ] * 9
    assert_same_rows(
        run("fraud_rings", records),
        [(card, "10", 3, 2, 400) for card in ("10", "9", "7")],
    )


def test_identity_resolution_links_on_full_card_numbers_and_non_null_birth_dates(run):
    customers = [
        ("Ana", "1990-01-01", "0" * 16),
        ("Eva", None, "0" * 16),
        ("ÁNA", "1990-01-01", "1"),
        ("Éva", None, "1"),
    ]
    records = [
        make_purchase(card=card, nombre_cliente=name, fecha_nacimiento=birth_date)
        for name, birth_date, card in customers
    ]
    assert_same_rows(
        run("resolve_customer_identities", records),
        [(1, 1, 3), (2, 1, 3), (3, 1, 3), (4, 4, 1)],
    )


SAMPLE_TRANSACTIONS = [
    make_purchase(0, 100, **FRAUD),
    make_purchase(
        40,
        200,
        "2",
        ciudad="BOGOTÁ",
        profesion="piloto",
        ingresos_mensuales=None,
        **FRAUD
    ),
    make_purchase(
        200,
        300,
        categoria_tarjeta=None,
        canal_transaccion="web",
        genero="masculino",
        **CALI,
        **FRAUD
    ),
    make_purchase(
        201,
        -50,
        ciudad="Chía",
        categoria_comercio="restaurante",
        ingresos_mensuales="1000000",
    ),
]


def test_fraud_by_territory(run):
    assert_same_rows(
        run("territory_fraud_rollup", SAMPLE_TRANSACTIONS),
        [
            ("city", "Colombia", 2, 2, 2, 2, 2, 300, 100.0),
            ("city", "Colombia", 2, 7, 1, 1, 0, 0, 0.0),
            ("city", "Colombia", 3, 3, 1, 1, 1, 300, 100.0),
            ("department", "Colombia", 2, None, 3, 2, 2, 300, 200 / 3),
            ("department", "Colombia", 3, None, 1, 1, 1, 300, 100.0),
            ("country", "Colombia", None, None, 4, 2, 3, 600, 75.0),
            ("total", None, None, None, 4, 2, 3, 600, 75.0),
        ],
    )
    expected_tied_cities = [
        (2, "Bogotá", "Cundinamarca", 1, 300, 2),
        (3, "Cali", "Valle del Cauca", 2, 300, 1),
    ]
    assert_same_rows(
        run("warehouse_top_fraud_cities", SAMPLE_TRANSACTIONS), expected_tied_cities
    )
    expected_monthly = [
        (2, "2025-01", "Bogotá", 1, 100),
        (2, "2025-02", "Bogotá", 1, 200),
        (3, "2025-07", "Cali", 2, 300),
    ]
    assert_same_rows(run("top_cities_monthly", SAMPLE_TRANSACTIONS), expected_monthly)


def test_fraud_quarterly_change_dispersion_and_segment_rates(run):
    assert_same_rows(
        run("fraud_quarter_change", SAMPLE_TRANSACTIONS),
        [("2025Q1", 2, None), ("2025Q3", 1, -50.0)],
    )
    assert_same_rows(
        run("fraud_amount_dispersion", SAMPLE_TRANSACTIONS), [(3, 200.0, 100.0)]
    )
    expected_segments = [
        ("Ingeniero", "Soltero", 3, 2, 200 / 3),
        ("Desconocido", "Soltero", 1, 1, 100.0),
    ]
    assert_same_rows(
        run("fraud_rate_by_segment", SAMPLE_TRANSACTIONS), expected_segments
    )


def test_cube_distinguishes_missing_labels_from_subtotals(run):
    cube = {
        row[:3]: row[3:] for row in run("financial_cube", SAMPLE_TRANSACTIONS).collect()
    }
    assert len(cube) == 1 + 3 * 2 + (3 + 3 + 2) + 3
    assert cube[None, None, None] == (
        4,
        550,
        0,
        0,
        Decimal("104.50"),
        0,
        Decimal("654.50"),
    )
    assert (
        cube[None, "Desconocido", None]
        == cube["2025Q3", "Desconocido", "Web"]
        == (1, 300, 0, 0, 57, 0, 357)
    )


def test_executive_reports_on_raw_feed(run):
    expected_fraud = [
        ("summary", "Total", 3, 4, 75.0),
        ("category", "Supermercado", 3, 3, 100.0),
    ]
    expected_fraud += [
        ("channel", "Pos", 2, 3, 200 / 3),
        ("channel", "Web", 1, 3, 100 / 3),
    ]
    assert_same_rows(run("report_fraud", SAMPLE_TRANSACTIONS), expected_fraud)
    expected_demographic = [
        ("profession", "Ing.", 3, None),
        ("profession", "Piloto", 1, None),
    ]
    expected_demographic += [
        ("gender", "Femenino", 3, 5e6 / 3),
        ("gender", "Masculino", 1, 4e6),
    ]
    assert_same_rows(
        run("report_demographic", SAMPLE_TRANSACTIONS), expected_demographic
    )
    expected_financial = [
        ("summary", "Total", 550, 11.0, 0),
        ("tier", "Gold", 250, None, None),
    ]
    assert_same_rows(
        run("report_financial", SAMPLE_TRANSACTIONS),
        [*expected_financial, ("tier", "Desconocido", 300, None, None)],
    )


def test_top_n_breaks_ties_by_label_and_computes_shares_within_top_n(run):
    records = [
        make_purchase(ciudad=name, nombre_comercio=name, **FRAUD) for name in "FFEDCBA"
    ]
    cities_df = (
        run("report_territorial", records).where("section = 'city'").drop("section")
    )
    assert_same_rows(
        cities_df,
        [
            ("F", 1, 2, 100 / 3),
            *((name, rank, 1, 100 / 6) for rank, name in enumerate("ABCD", 2)),
        ],
    )
    expected_merchants = [
        ("F", 1, 2, 200, 100.0, 1.2),
        *((name, rank, 1, 100, 100.0, 1.2) for rank, name in enumerate("ABCD", 2)),
    ]
    assert_same_rows(run("kpi_fraud_merchants", records), expected_merchants)


def test_warehouse_reports_merge_spelling_variants_and_ignore_null_incomes(run):
    rows = {
        row[:2]: row[2:]
        for row in run("warehouse_executive_reports", SAMPLE_TRANSACTIONS).collect()
    }
    assert rows["ciudad", "Bogotá"] == (2, 2, 300, 357, 57, 4e6)
    assert rows["profesion", "Desconocido"] == (1, 1, 200, 238, 38, None)


def test_supplied_measures_audit_has_one_cent_tolerance(run):
    records = [
        make_purchase(impuesto="19.01"),
        make_purchase(impuesto="19.02", saldo_posterior="119.02"),
    ]
    records.append(make_purchase(saldo_posterior="9"))
    expected = [
        (2, "impuesto", Decimal("19.02"), 19, Decimal("0.02")),
        (3, "saldo_posterior", 9, 119, -110),
    ]
    assert_same_rows(run("audit_supplied_measures", records), expected)


def test_column_profile_distinguishes_missing_from_unparseable_values(run):
    records = [
        record(fecha_emision=text)
        for text in (None, " n/a ", "pronto", "PRÓNTO", "pronto", "2022-01-01")
    ]
    profile = {
        row[0]: row[1:] for row in run("profile_feed_columns", records).collect()
    }
    assert (profile["fecha_emision"], profile["cashback"]) == (
        (2, 3, 4, 2, 10),
        (6, 0, 0, 0, 0),
    )


def test_unmatched_labels_get_suggestion_within_edit_distance_two(run):
    records = [
        record(categoria_tarjeta=label)
        for label in ("GOLD", "Golden", "golden", "Goldest", " #N/A ", "#N/A")
    ]
    expected = [
        ("golden", 2, 2, 2),
        ("goldest", 1, None, None),
        ("#n/a", 1, None, None),
    ]
    assert_same_rows(
        run("unmatched_labels", records),
        [("categoria_tarjeta", *row) for row in expected],
    )


def test_reconciliation_reports_differences_in_rejects_fraud_flags_and_amounts(run):
    records = [
        make_purchase(es_fraude="yes"),
        make_purchase(0, "1,234", **FRAUD),
        make_purchase(ciudad="Pasto", **FRAUD),
    ]
    records.append(record(fecha_transaccion=None))
    expected = [
        ("2025-01", 3, 2, 3, 1, Decimal("201.234"), 1234, 1, 1),
        ("Desconocido", 1, 0, 0, 0, 0, 0, 0, 0),
    ]
    assert_same_rows(run("reconcile_reports_with_warehouse", records), expected)


def test_delivery_delay_is_measured_from_transaction_date_to_batch_date(run):
    records = [
        make_purchase(20, fecha_lote=day(offset)) for offset in (20, 30, 31, 120)
    ]
    assert_same_rows(
        run("delivery_delays", records), [("2025-01", 4, 10.5, 11 + 0.97 * 89, 100, 2)]
    )

"""Tests for record cleaning, key resolution and rejection."""

from dataclasses import replace
from datetime import date
from decimal import Decimal

import pytest

from cardmart.inputs import Inputs
from cardmart.operators import lookups, screening
from cardmart.queries.cleaning import recover_free_form_dates
from cardmart.rules import Rules
from tests.feeds import GOLDEN_RECORDS, record, write_data_folder
from tests.support import assert_same_rows, get_executed_plan, run_reference_sql


def _collect_columns(df, *columns):
    return [
        tuple(row) if len(columns) > 1 else row[0]
        for row in df.orderBy("id_registro").select(*columns).collect()
    ]


def test_rejection_reason_is_first_failed_check(inputs_of):
    screened = inputs_of(GOLDEN_RECORDS).screened()
    unresolved_reasons = [
        screening.REASON_UNRESOLVED_PREFIX + key
        for key in ("id_categoria_comercio", "id_ciudad")
    ]
    assert _collect_columns(screened, "motivo_rechazo") == [None] * 5 + [
        screening.REASON_INCOMPLETE,
        *unresolved_reasons,
    ]
    assert screening.quality_metrics(screened).first() == (8, 7, 1, 5, 2, 3, 5)


def test_accepts_zero_and_negative_amounts_but_rejects_overflow(inputs_of):
    amounts = ["0", "-1500.005", "999999999999.994", "999999999999.995"]
    accepted = inputs_of(
        [record(monto_transaccion=amount) for amount in amounts]
    ).accepted()
    assert _collect_columns(
        accepted, "monto_transaccion", "puntos_generados", "monto_total"
    ) == [
        (0, 0, 0),
        (Decimal("-1500.01"), -2, Decimal("-1785.00")),
        (Decimal("999999999999.99"), 999999999, None),
    ]


def test_derived_amounts_and_instalments_are_rounded_half_to_even(inputs_of):
    records = [
        record(monto_transaccion="1.5", cuotas="2.5"),
        record(monto_transaccion="2.5", cuotas="3.5"),
    ]
    assert _collect_columns(inputs_of(records).accepted(), "impuesto", "cuotas") == [
        (Decimal("0.28"), 2),
        (Decimal("0.48"), 4),
    ]


def test_rules_can_be_overridden(inputs_of):
    rules = Rules.from_json(
        '{"tax_rate": 0.1, "minimum_payment_floor": 5, "name_fixes": {"Ébano": "ÉBANO"}, "free_form_dates": true}'
    )
    inputs = inputs_of([record(fecha_transaccion="3 de mayo de 2025")])
    assert inputs.accepted().isEmpty()
    accepted = replace(inputs, rules=rules).accepted()
    assert _collect_columns(
        accepted, "impuesto", "pago_minimo", "nombre_comercio", "fecha_transaccion"
    ) == [(10000, 4400, "ÉBANO", date(2025, 5, 3))]


def test_recovery_preview_lists_only_unparsed_dates(spark, tmp_path):
    records = [
        record(
            fecha_transaccion="May 8, 2024",
            fecha_emision="pronto",
            fecha_nacimiento="N/A",
        )
    ]
    records.append(record(fecha_transaccion="May 8, 2024", monto_transaccion=None))
    recovered = ("fecha_transaccion", "May 8, 2024", date(2024, 5, 8))
    assert_same_rows(
        recover_free_form_dates(spark, write_data_folder(tmp_path, records)),
        [
            (1, *recovered, True),
            (1, "fecha_emision", "pronto", None, False),
            (2, *recovered, False),
        ],
    )


@pytest.mark.parametrize("constant_bytes", [lookups.MAX_CONSTANT_BYTES, 3])
def test_lookups_use_max_id_and_match_on_province(
    spark, tmp_path, monkeypatch, constant_bytes
):
    monkeypatch.setattr(lookups, "MAX_CONSTANT_BYTES", constant_bytes)
    locations = [
        ("san gil", "Norte"),
        ("SAN GIL", "sur"),
        ("Aislada", "Norte"),
        (None, "Norte"),
        ("n/a", "Norte"),
    ]
    folder = write_data_folder(
        tmp_path,
        [record(ciudad=city, departamento=province) for city, province in locations],
        dim_departamento=[(1, "Norte", "A"), (2, " NORTE", "B"), (3, "Sur", "A")],
        dim_ciudad=[
            (9, "San Gil", 1),
            (10, "San  Gíl", 2),
            (4, "San Gil", 3),
            (5, "Aislada", 8),
            (6, "n/a", 1),
        ],
        dim_trimestre=[(30, 1, None), (4, 1, None)],
    )
    resolved = _collect_columns(
        Inputs.from_folder(spark, folder).screened(), "id_ciudad", "id_trimestre"
    )
    assert resolved == [(10, 30), (4, 30), (None, 30), (None, 30), (None, 30)]


@pytest.mark.parametrize(
    ("length", "joins"), [(260, 0), (lookups.MAX_CONSTANT_BYTES, 1)]
)
def test_long_label_adds_at_most_one_lookup_join(spark, tmp_path, length, joins):
    label = "x" * length
    folder = write_data_folder(
        tmp_path, [record(profesion=label)], dim_profesion=[(7, label, None)]
    )
    accepted = Inputs.from_folder(spark, folder).accepted()
    assert get_executed_plan(accepted).count("LeftOuter") == joins
    assert _collect_columns(accepted, "id_profesion") == [7]


def test_catalogs_too_large_to_inline_fall_back_to_equivalent_joins(
    spark, hostile_folder, monkeypatch
):
    monkeypatch.setattr(lookups, "MAX_CONSTANT_BYTES", 50)
    accepted = Inputs.from_folder(spark, hostile_folder).accepted()
    assert "Join" in get_executed_plan(accepted)
    assert_same_rows(
        accepted, run_reference_sql(hostile_folder, "accepted_transactions").fetchall()
    )


def test_cleaning_codegen_stays_within_jit_method_size_limit(spark, inputs_of):
    plan = inputs_of(GOLDEN_RECORDS).accepted()._jdf.queryExecution().executedPlan()
    codegen_output = (
        spark._jvm.org.apache.spark.sql.execution.debug.package.codegenStringSeq(plan)
    )
    stages = [codegen_output.apply(i) for i in range(codegen_output.size())]
    method_sizes = [stage._3().maxMethodCodeSize() for stage in stages]
    assert 0 < max(method_sizes) <= 8000, method_sizes

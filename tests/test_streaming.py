"""Tests for streaming jobs with late-arriving records, restarts and replayed micro-batches."""

from datetime import date
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from cardmart.inputs import Inputs
from cardmart.queries import streams
from cardmart.schema import DIMENSIONS, FACT, FEED_COLUMNS, LOADS, QUARANTINE
from cardmart.streaming import alerts, monitors, resends
from cardmart.streaming.deliveries import run_available_now, read_feed_stream
from cardmart.streaming.warehouse import load_warehouse_stream
from tests.feeds import GOLDEN_RECORDS, record, write_feed
from tests.support import assert_same_rows, run_reference_sql


@pytest.fixture
def deliver(spark, inputs_of, tmp_path):
    """Return a function that writes each delivery to the landing directory and runs a streaming job on it.

    The latest checkpoint commit is deleted after every run to simulate a crash just before committing,
    so the next run replays that batch.
    """
    catalogs = inputs_of([]).catalogs

    def run_deliveries(job, *deliveries):
        for batch_id, records in enumerate(deliveries):
            write_feed(
                tmp_path / "landing" / f"{batch_id}.parquet",
                records,
                first_id=100 * batch_id,
            )
            run_available_now(
                job(
                    Inputs(read_feed_stream(spark, str(tmp_path / "landing")), catalogs)
                )
            )
            for commit_file in Path(tmp_path).rglob(f"commits/*{batch_id}*"):
                commit_file.unlink()

    return run_deliveries


def _record_on_day(day, **overrides):
    return record(fecha_transaccion=f"2025-03-{day:02}", **overrides)


def test_each_batch_is_loaded_exactly_once(deliver, warehouse):
    deliver(
        lambda inputs: load_warehouse_stream(inputs, warehouse),
        GOLDEN_RECORDS[5:],
        GOLDEN_RECORDS,
    )
    assert_same_rows(
        warehouse.read(FACT).select(FACT.id, "id_registro"),
        [(1 + i, 100 + i) for i in range(5)],
    )
    assert warehouse.read(QUARANTINE).count() == 6
    load_counts_df = warehouse.read(LOADS).select("load_id", "registros_entrada")
    assert_same_rows(load_counts_df, [("deliveries-0", 3), ("deliveries-1", 8)])


def test_late_records_set_and_clear_weekly_fraud_flag(spark, deliver, tmp_path):
    fraud_records = [
        _record_on_day(day, es_fraude="1", canal_transaccion=channel)
        for day in (3, 4, 9)
        for channel in ("web", None)
    ]
    late_records = (
        [_record_on_day(5, canal_transaccion="WEB")] * 28
        + [_record_on_day(5, canal_transaccion="")] * 27
        + [_record_on_day(2)]
    )
    deliver(
        lambda inputs: monitors.monitor_weekly_fraud(inputs, str(tmp_path)),
        fraud_records,
        late_records,
    )
    assert_same_rows(
        monitors.weekly_fraud_table(spark, str(tmp_path)).read(),
        [
            (date(2025, 2, 24), 1, "POS", 1, 0, 0, False),
            (date(2025, 3, 3), 1, "Web", 31, 3, 300000, False),
            (date(2025, 3, 3), 1, "Desconocido", 30, 3, 300000, True),
        ],
    )


def test_late_record_is_counted_without_overwriting_newer_balance(
    spark, deliver, tmp_path
):
    initial_records = [
        _record_on_day(9, numero_tarjeta="1", saldo_posterior="70"),
        _record_on_day(9, numero_tarjeta="2", saldo_posterior="9" * 13),
    ]
    late_records = [
        _record_on_day(1, numero_tarjeta="1", saldo_posterior="5", es_fraude="1")
    ]
    deliver(
        lambda inputs: monitors.track_cards(inputs, str(tmp_path)),
        initial_records,
        late_records,
    )
    assert_same_rows(
        monitors.card_state_table(spark, str(tmp_path)).read(),
        [
            (
                "1",
                2,
                200000,
                1,
                date(2025, 3, 1),
                date(2025, 3, 9),
                date(2025, 3, 1),
                70,
                30000,
            ),
            (
                "2",
                1,
                100000,
                0,
                date(2025, 3, 9),
                date(2025, 3, 9),
                None,
                None,
                Decimal("399999999999.96"),
            ),
        ],
    )


def test_alert_is_emitted_once_regardless_of_arrival_order(spark, deliver, tmp_path):
    first_batch = [
        _record_on_day(10),
        _record_on_day(17),
        _record_on_day(18),
        _record_on_day(12, estado_transaccion="rechazada"),
        _record_on_day(12, numero_tarjeta="9"),
    ]
    second_batch = [_record_on_day(10, es_fraude="1", estado_transaccion=None)]
    third_batch = [
        _record_on_day(11),
        _record_on_day(11),
        _record_on_day(16, es_fraude="1"),
    ]
    deliver(
        lambda inputs: alerts.alert_on_use_after_fraud(inputs, str(tmp_path)),
        first_batch,
        second_batch,
        third_batch,
        [],
    )
    assert_same_rows(
        alerts.read_alerts(spark, str(tmp_path)).select("id_registro"),
        zip([1, 2, 200, 201, 202]),
    )


def test_very_late_record_reads_only_relevant_week_partitions(spark, deliver, tmp_path):
    def job(inputs):
        # Corrupt the February to November week partitions so that any read of their files fails.
        for week in (
            range(2875, 2916) if (tmp_path / "landing" / "2.parquet").exists() else ()
        ):
            for path in tmp_path.glob(f"history/*/week={week}/batch=0/*.parquet"):
                path.write_bytes(b"unreadable")
        return alerts.alert_on_use_after_fraud(inputs, str(tmp_path))

    monthly_fraud_records = [
        record(fecha_transaccion=f"2025-{month:02}-10", es_fraude="1")
        for month in range(1, 13)
    ]
    jan_and_dec_records = [
        record(fecha_transaccion="2025-01-05", es_fraude="1"),
        record(fecha_transaccion="2025-12-15"),
    ]
    deliver(job, monthly_fraud_records, [], jan_and_dec_records)
    assert any(
        path.read_bytes() == b"unreadable"
        for path in tmp_path.glob("history/**/*.parquet")
    )
    assert_same_rows(
        alerts.read_alerts(spark, str(tmp_path)).select("id_registro"), zip([0, 201])
    )


def test_deduplication_uses_partial_aggregation_without_python_udfs(spark, tmp_path):
    write_feed(tmp_path / "landing" / "0.parquet", [record()] * 3)
    writer = resends.deduplicate_stream(
        read_feed_stream(spark, str(tmp_path / "landing")), str(tmp_path)
    )
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    plan = query._jsq.explainInternal(False)
    assert "partial_count" in plan and "Arrow" not in plan and "Python" not in plan


def test_only_exact_duplicates_are_dropped(spark, deliver, tmp_path):
    near_duplicates = [
        record(),
        record(cuotas=""),
        record(cuotas="null"),
        record(impuesto=""),
        record(ciudad="bogota "),
    ]
    resent_records = near_duplicates[:2] * 50 + near_duplicates[2:]
    deliver(
        lambda inputs: resends.deduplicate_stream(inputs.feed, str(tmp_path)),
        near_duplicates[:2],
        resent_records,
    )
    assert_same_rows(
        resends.read_deduplicated_records(spark, str(tmp_path)).select("id_registro"),
        zip([0, 1, 200, 201, 202]),
    )


def test_feed_replay_keeps_each_distinct_record_once(spark, hostile_folder):
    feed_records = pq.read_table(f"{hostile_folder}/transacciones.parquet").to_pylist()
    values_by_id = {
        row["id_registro"]: tuple(row[column] for column in FEED_COLUMNS)
        for row in feed_records
    }
    deduplicated_rows = streams.stream_drop_resent_records(
        spark, hostile_folder
    ).collect()
    assert all(values_by_id[row[0]] == row[1:] for row in deduplicated_rows)
    assert_same_rows([row[1:] for row in deduplicated_rows], set(values_by_id.values()))


def test_feed_replay_produces_same_dimension_members_as_full_refresh(
    spark, hostile_folder
):
    streamed_df = streams.stream_warehouse_load(spark, hostile_folder)
    rows = streamed_df.orderBy("id_registro").collect()
    full_refresh = run_reference_sql(hostile_folder, "keyed_transactions")
    expected = full_refresh.select(*streamed_df.columns).order("id_registro").fetchall()
    assert [(row[0], *row[6:]) for row in rows] == [
        (row[0], *row[6:]) for row in expected
    ]
    for column_index, _ in enumerate(DIMENSIONS, 1):
        id_pairs = {
            (row[column_index], expected_row[column_index])
            for row, expected_row in zip(rows, expected)
        }
        streamed_ids, full_refresh_ids = map(sorted, zip(*id_pairs))
        assert streamed_ids == full_refresh_ids == list(range(1, len(id_pairs) + 1))

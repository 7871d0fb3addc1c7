"""Tests for load behaviour on reruns, failures and invalid input."""

from dataclasses import replace
from pathlib import Path
from random import Random

import pytest

from cardmart import scratch
from cardmart.errors import IntegrityError, MissingInputError
from cardmart.functions.cards import MASK
from cardmart.functions.sql import derive_columns
from cardmart.operators.integrity import find_orphan_keys
from cardmart.plans import registers
from cardmart.plans.maintenance import withdraw_load
from cardmart.schema import (
    CARD_ATTRIBUTES,
    CARDS,
    DIMENSIONS,
    LOCATIONS,
    MERCHANTS,
)
from cardmart.sources import key_buckets
from cardmart.sources.database import Database
from cardmart.sources.keyed_table import ChangeLog, KeyedTable
from cardmart.sources.versions import segment_of
from tests.feeds import record, write_data_folder
from tests.support import assert_same_rows, failing_publication, create_df


def _get_file_mtimes(folder):
    return {
        path: path.stat().st_mtime_ns
        for path in Path(folder).rglob("*")
        if path.is_file()
    }


def _with_unwritable_fact(model):
    return replace(
        model, fact=derive_columns(model.fact, cuotas="int(raise_error('disk full'))")
    )


def test_null_and_orphan_keys_are_counted_separately(spark):
    schema = ", ".join(f"{dimension.id} bigint" for dimension in DIMENSIONS)
    fact = create_df(spark, [(None, 20 - i // 2, 1, 1, 1) for i in range(24)], schema)
    members = create_df(spark, [[1], [1], [20], [None]], "id bigint")
    dimensions = {dimension: members.toDF(dimension.id) for dimension in DIMENSIONS}
    report = {row[0]: row[1:] for row in find_orphan_keys(fact, dimensions).collect()}
    assert report["id_cliente"] == (24, 0, 0, [], False)
    assert report["id_tarjeta"] == (0, 11, 22, list(range(9, 19)), False)
    assert report["id_tiempo"] == (0, 0, 0, [], True)


def test_failed_table_load_leaves_table_unchanged(spark, database):
    failing_city_expr = "if(id = 3999, raise_error('disk full'), id) AS id_ciudad"
    database.create()
    database.commit(
        {LOCATIONS: spark.range(2).selectExpr("id AS id_ubicacion", failing_city_expr)}
    )
    with pytest.raises(Exception, match="disk full"):
        database.commit(
            {
                LOCATIONS: spark.range(0, 4000, 1, 8).selectExpr(
                    "id AS id_ubicacion", failing_city_expr
                )
            },
            replace=True,
        )
    assert_same_rows(database.read(LOCATIONS), [(0, 0), (1, 1)])


def test_task_retry_does_not_leave_duplicate_rows(spark, database, monkeypatch):
    locations = spark.range(5).selectExpr("id AS id_ubicacion", "id AS id_ciudad")
    original_save = Database._save
    attempts = [locations, locations.union(locations.limit(2))]
    database.create()
    monkeypatch.setattr(
        Database,
        "_save",
        lambda self, table, df, mode: original_save(
            self, table, df and attempts.pop(), mode
        ),
    )
    database.commit({LOCATIONS: locations})
    assert not attempts
    assert_same_rows(database.read(LOCATIONS), locations)


def _count_rows_written(spark, table, upsert):
    """Run the upsert and count the rows in the files it adds to the table."""
    files_before = set(table.read().inputFiles())
    upsert()
    return sum(
        spark.read.parquet(path).count()
        for path in set(table.read().inputFiles()) - files_before
    )


def test_upsert_is_incremental_and_atomic(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path / "table"), {"key": "int", "value": "string"}, ["key"]
    )
    table.upsert(
        create_df(spark, [(1, "a"), (2, "b"), (11, "c")], "key int, value string")
    )
    first_version = table.store.current()
    changes = create_df(spark, [(2, None), (3, "d")], "key int, value string")
    assert (
        _count_rows_written(spark, table, lambda: table.upsert(changes)) == 2
        and table.store.unused() == []
    )

    # The type mismatch makes the stored rows unreadable, so this merge fails mid-write.
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        replace(table, columns={"key": "int", "value": "int"}).upsert(
            create_df(spark, [(1, 5)], "key int, value int")
        )
    with failing_publication():
        table.upsert(create_df(spark, [(1, "z")], "key int, value string"))
    with pytest.raises(IntegrityError, match="meanwhile"):
        table.upsert(
            create_df(spark, [(1, "z")], "key int, value string"), first_version
        )
    assert_same_rows(table.read(), [(1, "a"), (2, None), (3, "d"), (11, "c")])


@pytest.mark.parametrize("second", [(1, "a"), (1, None), (None, None)])
def test_upsert_rejects_duplicate_or_null_keys(spark, tmp_path, second):
    table = KeyedTable(
        spark,
        str(tmp_path),
        {"key": "int", "part": "string", "value": "int"},
        ["key", "part"],
    )
    with pytest.raises(IntegrityError, match="1 of 3 rows have a null or repeated key"):
        table.upsert(
            create_df(
                spark,
                [(1, "a", 1), (*second, 2), (1, "b", 3)],
                "key int, part string, value int",
            )
        )
    assert not table.store.current().number


def test_successive_upserts_match_dict_updates_and_compact_deltas(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(key_buckets, "BUCKET_ROWS", 8)
    table = KeyedTable(spark, str(tmp_path), {"key": "int", "value": "int"}, ["key"])
    rng = Random(1)
    expected = {}
    segment_counts = []
    for batch_id, batch_size in enumerate([40, *[4] * 10, 20]):
        changes = dict.fromkeys(rng.sample(range(60), batch_size), batch_id % 3 or None)
        expected |= changes
        table.upsert(create_df(spark, changes.items(), "key int, value int"))
        segment_counts.append(len(table.store.current().notes["segment_rows"]))
        if batch_id % 4 == 3:
            assert_same_rows(table.read(), expected.items())
            lookup_keys = create_df(
                spark, [[key] for key in (*changes, 99)], "key bigint"
            )
            assert_same_rows(table.look_up(lookup_keys), changes.items())
    assert (
        segment_counts[:6] == [1, 2, 3, 4, 5, 2]
        and max(segment_counts) == 6
        and segment_counts[-1] == 1
    )


def test_change_log_stays_correct_and_bounded_on_batch_replay(spark, tmp_path):
    table = ChangeLog(
        spark, str(tmp_path), {"key": "int", "value": "int"}, ["key"], snapshot_every=2
    )
    expected = {}
    for batch_id in range(7):
        changes = {batch_id + 10: batch_id, batch_id % 2: batch_id or None}
        expected |= changes
        for _ in range(2):
            table.append(
                create_df(spark, changes.items(), "key int, value int"), batch_id
            )
        assert_same_rows(table.read(), expected.items())
    assert len(list(tmp_path.iterdir())) == 4


def test_card_upsert_is_idempotent(spark, inputs_of, tmp_path):
    register = registers.open_card_register(spark, str(tmp_path / "cards"))
    registers.upsert_cards(
        register, inputs_of([record(numero_tarjeta="7")]).transactions(*CARD_ATTRIBUTES)
    )
    update = inputs_of(
        [record(numero_tarjeta="5"), record(numero_tarjeta="7", limite_credito=None)]
    )
    for _ in range(2):
        registers.upsert_cards(register, update.transactions(*CARD_ATTRIBUTES))
        cards = register.read().select(
            "id_tarjeta", "numero_enmascarado", "limite_credito"
        )
        assert_same_rows(cards, [(1, "7", None), (2, "5", 10000000)])


def test_card_upsert_writes_only_upserted_rows(spark, inputs_of, tmp_path, monkeypatch):
    monkeypatch.setattr(key_buckets, "BUCKET_ROWS", 2_000)
    register = registers.open_card_register(spark, str(tmp_path))
    template = scratch.materialize(inputs_of([record()]).transactions(*CARD_ATTRIBUTES))
    cards = derive_columns(
        derive_columns(template, id_registro="explode(sequence(1L, 30500))"),
        numero_enmascarado="string(id_registro)",
    )
    registers.upsert_cards(register, cards.where("id_registro <= 30000"))
    update = derive_columns(cards.where("id_registro > 29500"), tipo_tarjeta="'Nueva'")
    assert (
        _count_rows_written(
            spark, register, lambda: registers.upsert_cards(register, update)
        )
        == 1000
    )
    agg_exprs = (
        "count(*)",
        "count_if(tipo_tarjeta = 'Nueva')",
        "every(string(id_tarjeta) = numero_enmascarado)",
    )
    assert register.read().selectExpr(*agg_exprs).first() == (30500, 1000, True)
    scanned_files = register.look_up(
        create_df(spark, [["7"]], "numero_enmascarado string")
    ).inputFiles()
    assert (len(scanned_files), len(register.read().inputFiles())) == (2, 17)


def _create_card_transactions(spark, *card_limits):
    """Build transactions from (card number, credit limit) pairs, with only the data the register needs."""
    df = create_df(
        spark,
        [(i, *pair) for i, pair in enumerate(card_limits)],
        "id_registro bigint, card string, cap int",
    )
    null_columns = {
        attribute: f"CAST(NULL AS {CARDS.columns[attribute]})"
        for attribute in CARD_ATTRIBUTES
    }
    return derive_columns(
        df,
        **null_columns | {"limite_credito": "CAST(cap AS decimal(14,2))"},
        numero_enmascarado="card",
    )


def test_card_update_writes_only_new_or_changed_cards_and_reports_changes(
    spark, tmp_path
):
    register = registers.open_card_register(spark, str(tmp_path))
    existing_cards = [
        ("10001", 5),
        ("10002", None),
        ("10003", 5),
        ("10004", None),
        ("10005", 5),
        ("10006", 5),
    ]
    registers.upsert_cards(register, _create_card_transactions(spark, *existing_cards))
    transactions = _create_card_transactions(
        spark,
        ("10001", 9),
        *existing_cards[:2],
        ("10003", None),
        ("10004", 7),
        ("10007", None),
    )
    update = registers.prepare_card_update(register, transactions)
    assert _count_rows_written(spark, register, update.publish) == 3
    assert_same_rows(
        update.actions(),
        [*((card_id, "overwritten") for card_id in (1, 2, 3, 4)), (7, "inserted")],
    )
    assert_same_rows(
        update.changes(),
        [
            (3, f"{MASK}0003", "limite_credito", "5.00", None),
            (4, f"{MASK}0004", "limite_credito", None, "7.00"),
        ],
    )
    assert_same_rows(
        register.read().select(CARDS.id, "limite_credito"),
        enumerate([5, None, None, 7, 5, 5, None], 1),
    )
    version = register.store.current()
    assert (
        registers.upsert_cards(register, transactions).changes().isEmpty()
        and register.store.current() == version
    )


def test_replayed_or_conflicting_delivery_does_not_revert_cards(spark, tmp_path):
    register = registers.open_card_register(spark, str(tmp_path))
    original = _create_card_transactions(spark, ("7", 5))
    registers.upsert_cards(register, original, "day 1")
    stale_update = registers.prepare_card_update(
        register, _create_card_transactions(spark, ("7", 9)), "day 3"
    )
    # This delivery changes no cards but must still be recorded as processed.
    registers.upsert_cards(register, original, "day 2")
    with pytest.raises(IntegrityError, match="meanwhile"):
        stale_update.publish()
    registers.upsert_cards(
        register, _create_card_transactions(spark, ("7", 9)), "day 3"
    )
    assert [
        registers.upsert_cards(register, original, load_id)
        for load_id in ("day 1", "day 2")
    ] == [None, None]
    assert register.read().select(CARDS.id, "limite_credito").collect() == [(1, 9)]


def test_small_appends_are_compacted_without_rewriting_large_segment(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(key_buckets, "BUCKET_ROWS", 4)
    monkeypatch.setattr(key_buckets, "MAX_SEGMENTS", 2)
    columns = (
        "id AS id_comercio",
        "'A' AS nombre_comercio",
        "1L AS id_categoria_comercio",
        "hex(id) AS comercio_key",
    )
    txn, segment_counts = warehouse.begin(), []
    txn.extend(MERCHANTS, spark.range(0, 60, 1, 1).selectExpr(*columns), 1)
    large_segment_folders = txn.folders(MERCHANTS)
    for start_id in range(60, 78, 2):
        txn.extend(
            MERCHANTS,
            spark.range(start_id, start_id + 2, 1, 1).selectExpr(*columns),
            start_id,
        )
        segment_counts.append(len(set(map(segment_of, txn.folders(MERCHANTS)))))
    assert segment_counts == [2, 3, 2, 3, 4, 3, 4, 5, 2] and set(
        large_segment_folders
    ) < set(txn.folders(MERCHANTS))
    stored = txn.read(MERCHANTS).select(MERCHANTS.id, "load_number")
    assert_same_rows(stored, [(i, 1 if i < 60 else i - i % 2) for i in range(78)])
    candidates = txn.members(MERCHANTS).near(spark.range(61, 62).selectExpr(*columns))
    assert len(candidates.inputFiles()) <= 2 and 61 in [
        row.id_comercio for row in candidates.collect()
    ]
    assert txn.last_id(MERCHANTS) == 77


def test_monthly_summary_counts_same_day_deliveries_and_skips_replayed_loads(
    spark, inputs_of, tmp_path
):
    summary = registers.open_monthly_summary(spark, str(tmp_path / "months"))
    morning, evening = (
        inputs_of(records).transactions()
        for records in ([record()], [record(es_fraude="1")] * 3)
    )
    for transactions, load_id in (
        (morning, "morning"),
        (evening, "evening"),
        (morning, "morning"),
    ):
        registers.update_monthly_summary(summary, transactions, load_id)
    assert summary.read().collect() == [("2025-01", 1, 4, 3, 300000, True)]


def test_concurrent_summary_updates_are_not_lost(spark, tmp_path, monkeypatch):
    summary = registers.open_monthly_summary(spark, str(tmp_path))
    original_upsert = KeyedTable.upsert
    columns = (
        "DATE '2025-01-15' AS fecha_transaccion",
        "1 AS es_fraude",
        "10.00BD AS monto_transaccion",
    )
    slow_delivery, quick_delivery = (
        spark.range(count).selectExpr(*columns) for count in (1, 2)
    )

    def upsert_after_concurrent_write(*args, **kwargs):
        monkeypatch.undo()
        registers.update_monthly_summary(summary, quick_delivery, "quick")
        original_upsert(*args, **kwargs)

    monkeypatch.setattr(KeyedTable, "upsert", upsert_after_concurrent_write)
    with pytest.raises(IntegrityError, match="meanwhile"):
        registers.update_monthly_summary(summary, slow_delivery, "slow")
    registers.update_monthly_summary(summary, slow_delivery, "slow")
    assert summary.read().collect() == [("2025-01", 2, 3, 3, 30, True)]


def test_scratch_scope_cleans_up_only_its_own_tables(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    outer_df = scratch.materialize(spark.range(3))
    paths_before = set(checkpoint_dir.iterdir())
    with scratch.scope(spark):
        scratch.materialize(outer_df)
        assert len(set(checkpoint_dir.iterdir()) - paths_before) == 1
    assert set(checkpoint_dir.iterdir()) == paths_before and outer_df.count() == 3


def test_missing_checkpoint_dir_or_jdbc_url_raises_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.conf, "get", lambda key, default: default)
    with pytest.raises(MissingInputError, match="spark.checkpoint.dir"):
        scratch.new_temp_path(spark, "table")
    with pytest.raises(MissingInputError, match="spark.cardmart.jdbc.url"):
        Database.from_settings(spark)

"""Tests for the physical plan properties needed to scale to large feeds."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from cardmart.analytics import executive
from cardmart.functions.sql import aliased_columns
from cardmart.inputs import Inputs
from cardmart.operators import dimensions
from cardmart.operators.dimensions import (
    StoredMembers,
    attach_surrogate_key,
    find_members,
)
from cardmart.operators.summaries import join_summary
from cardmart.plans.modelling import model_feed
from cardmart.plans.reports import read_feed_report_rows
from cardmart.queries import cleaning, portfolio, reports, streams
from cardmart.schema import CARDS, CUSTOMERS, MERCHANTS
from cardmart.scratch import materialize
from cardmart.sources import feed
from cardmart.streaming.deliveries import run_available_now
from tests.feeds import GOLDEN_RECORDS, write_data_folder
from tests.support import assert_same_rows, get_data_folder, get_executed_plan


def _get_scanned_columns(plan):
    (schema,) = re.findall(r"FileScan parquet \[([^\]]*es_fraude[^\]]*)\]", plan)
    return set(re.findall(r"(\w+)#", schema))


@pytest.fixture
def hot_rows(spark, configure):
    """Return a materialized table where one merchant has a third of the rows, and configure Spark to treat it as large and skewed."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    merchant_expr = "if(pmod(id, 3) = 0, 'hot', string(pmod(id, 500)))"
    columns = aliased_columns(
        id_registro="xxhash64(id)",
        comercio_key=merchant_expr,
        nombre_comercio=merchant_expr,
        id_categoria_comercio="1L",
    )
    return materialize(spark.range(0, 30_000, 1, 8).select(*columns))


def test_cleaning_plan_has_no_shuffle_join_or_python_udf(spark):
    plan = get_executed_plan(
        cleaning.accepted_transactions(spark, get_data_folder("sf0.001"))
    )
    assert not re.search("Exchange|Join|Python|Arrow", plan)


def test_filters_do_not_duplicate_parsing_expressions(spark):
    transactions = Inputs.from_folder(spark, get_data_folder("sf0.001")).transactions()
    plan = get_executed_plan(transactions.where("monto_transaccion > 0"))
    assert not any("RLIKE" in line for line in plan.splitlines() if "Filter" in line)


def test_queries_prune_unused_columns(spark):
    folder = get_data_folder("sf0.001")
    city_kpi_plan = get_executed_plan(reports.kpi_fraud_cities(spark, folder))
    assert _get_scanned_columns(city_kpi_plan) == {
        "ciudad",
        "monto_transaccion",
        "es_fraude",
    }
    assert (
        len(
            _get_scanned_columns(
                get_executed_plan(portfolio.warehouse_top_fraud_cities(spark, folder))
            )
        )
        == 9
    )


@pytest.mark.parametrize("name", executive.REPORTS)
def test_report_scans_feed_once(spark, monkeypatch, name):
    monkeypatch.setattr(
        executive,
        "materialize",
        lambda df: plans.append(get_executed_plan(df)) or materialize(df),
    )
    plans = []
    feed_df = read_feed_report_rows(
        spark, f"{get_data_folder('sf0.001')}/transacciones.parquet"
    )
    assert not set(executive.REPORTS[name](feed_df).inputFiles()) & set(
        feed_df.inputFiles()
    )
    assert [plan.count("FileScan") for plan in plans] == [1]


def test_delivery_filter_is_pushed_down_before_and_after_cleaning(spark):
    inputs = Inputs.from_folder(spark, get_data_folder("sf0.001"))
    predicate = "fecha_lote >= DATE '2025-07-01'"
    for df in (
        inputs.where(predicate).transactions(),
        inputs.transactions().where(predicate),
        inputs.accepted().where(predicate),
    ):
        assert "GreaterThanOrEqual(fecha_lote,2025-07-01)" in get_executed_plan(df)


def test_measures_are_shuffled_once_and_keyed_fact_is_not_staged(
    spark, inputs_of, configure, monkeypatch
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    staged = []
    original_parquet = DataFrameWriter.parquet

    def capture_write(writer, *args):
        staged.append(writer._df)
        original_parquet(writer, *args)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_write)
    plan = get_executed_plan(model_feed(inputs_of(GOLDEN_RECORDS)).fact)
    (cleaned,) = (df for df in staged if "monto_total" in df.columns)
    assert "Exchange" not in get_executed_plan(cleaned)
    # One shuffle each for the measures, the dimension surrogate keys and the fact IDs.
    assert (
        plan.count("Exchange")
        == plan.count("Exchange hashpartitioning(id_registro")
        == plan.count("FileScan")
        == 3
    )


def test_rebalance_spreads_single_row_group_across_cores_and_skips_large_feed(
    spark, monkeypatch
):
    inputs = Inputs.from_folder(spark, get_data_folder("sf0.001")).where(
        "fecha_lote >= DATE '2025-07-01'"
    )
    assert feed.rebalance_feed(inputs.feed) is inputs.feed
    monkeypatch.setattr(feed, "TASK_BYTES", 1)
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 3)
    assert "GreaterThanOrEqual(fecha_lote,2025-07-01)" in get_executed_plan(
        feed.rebalance_feed(inputs.feed)
    )
    staged = inputs.staged_transactions()
    assert len(staged.inputFiles()) == 3
    assert_same_rows(staged, inputs.transactions())
    monkeypatch.setattr(feed, "ROW_GROUP_BYTES", 1000)
    assert feed.rebalance_feed(inputs.feed) is inputs.feed


def test_jobs_leave_session_config_unchanged(spark, tmp_path):
    session = spark.newSession()
    folder = write_data_folder(tmp_path, GOLDEN_RECORDS)
    original_conf = session.conf.getAll
    cleaning.accepted_transactions(session, folder).collect()
    streams.stream_card_state(session, folder).collect()
    assert session.conf.getAll == original_conf


def test_surrogate_key_join_splits_skewed_partitions(hot_rows):
    keyed = attach_surrogate_key(hot_rows, MERCHANTS, find_members(hot_rows, MERCHANTS))
    assert len(keyed.collect()) == 30_000
    assert "skew=true" in get_executed_plan(keyed)


def test_summary_join_splits_skewed_partitions(hot_rows):
    joined = join_summary(
        hot_rows, hot_rows.groupBy("comercio_key").count(), "comercio_key"
    )
    assert len(joined.collect()) == 30_000
    assert "skew=true" in get_executed_plan(joined)


def test_small_delivery_does_not_shuffle_stored_dimension(spark, monkeypatch):
    columns = [
        "md5(string(id)) AS comercio_key",
        "'Tienda' AS nombre_comercio",
        "1L AS id_categoria_comercio",
    ]
    stored = materialize(
        spark.range(1, 500_000).selectExpr("id AS id_comercio", *columns)
    )
    delivery = materialize(
        spark.range(499_998, 500_002).selectExpr("id AS id_registro", *columns)
    )
    plans = []
    monkeypatch.setattr(
        dimensions,
        "materialize",
        lambda df: plans.append(get_executed_plan(df)) or materialize(df),
    )
    stored_members = StoredMembers.unindexed(499_999, stored)
    members = find_members(delivery, MERCHANTS, stored_members).select(
        "id_comercio", "is_new"
    )
    assert_same_rows(
        members, [(499_998, False), (499_999, False), (500_000, True), (500_001, True)]
    )
    assert re.search("BroadcastHashJoin .* LeftSemi", plans[0])


def test_fact_grain_tables_are_not_broadcast_regardless_of_size_estimate(inputs_of):
    fact = model_feed(inputs_of(GOLDEN_RECORDS)).fact
    assert sorted(row.id_transaccion for row in fact.collect()) == [1, 2, 3, 4, 5]
    assert "Broadcast" not in get_executed_plan(fact)


def test_large_delivery_members_are_not_broadcast_regardless_of_table_width(
    spark, configure, monkeypatch
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "100k"})
    columns = [
        "md5(string(id)) AS comercio_key",
        "'Tienda' AS nombre_comercio",
        "1L AS id_categoria_comercio",
    ]
    null_columns = [f"string(NULL) AS empty{i}" for i in range(60)]
    stored = materialize(
        spark.range(1, 20_001).selectExpr("id AS id_comercio", *columns)
    )
    delivery = materialize(
        spark.range(10_001, 30_001, 1, 1).selectExpr(
            "id AS id_registro", *columns, *null_columns
        )
    )
    plans = []
    monkeypatch.setattr(
        dimensions,
        "materialize",
        lambda df: plans.append(get_executed_plan(df)) or materialize(df),
    )
    members = find_members(delivery, MERCHANTS, StoredMembers.unindexed(20_000, stored))
    assert_same_rows(
        members.select("id_comercio", "is_new"),
        [(i, i > 20_000) for i in range(10_001, 30_001)],
    )
    assert "LeftSemi" in plans[0] and "Broadcast" not in plans[0]


def test_fact_join_does_not_broadcast_large_dimension_despite_column_pruning(
    inputs_of, monkeypatch
):
    tables = {
        table: materialize(df)
        for table, df in model_feed(inputs_of(GOLDEN_RECORDS)).tables.items()
    }
    columns = (
        "id_registro",
        "genero",
        "id_categoria_tarjeta",
        "anio",
        "id_categoria_comercio",
        "id_ciudad",
    )
    within_limit = dimensions.join_dimensions(tables).select(*columns)
    monkeypatch.setattr(dimensions, "BROADCAST_MEMBERS", 0)
    over_limit = dimensions.join_dimensions(tables).select(*columns)
    assert get_executed_plan(within_limit).count("BroadcastHashJoin") == 5
    assert set(
        re.findall(r"BroadcastHashJoin \[(\w+)#", get_executed_plan(over_limit))
    ) == {"id_tiempo", "id_ubicacion"}
    assert_same_rows(over_limit, within_limit)


def test_key_resolution_does_not_broadcast_large_dimension_despite_small_files(
    inputs_of, monkeypatch
):
    inputs = inputs_of(GOLDEN_RECORDS)
    transactions = materialize(inputs.accepted())
    members = model_feed(inputs).members
    within_limit = dimensions.resolve_keys(transactions, members)
    monkeypatch.setattr(dimensions, "BROADCAST_MEMBERS", 0)
    over_limit = dimensions.resolve_keys(transactions, members)
    assert [
        get_executed_plan(df).count("BroadcastHashJoin")
        for df in (within_limit, over_limit)
    ] == [5, 2]
    assert_same_rows(over_limit, within_limit)


def test_broadcast_limit_applies_to_combined_dimension_size(inputs_of, monkeypatch):
    tables = {
        table: materialize(df)
        for table, df in model_feed(inputs_of(GOLDEN_RECORDS)).tables.items()
    }
    total_members = sum(
        tables[dimension].count() for dimension in (CUSTOMERS, CARDS, MERCHANTS)
    )
    monkeypatch.setattr(dimensions, "BROADCAST_MEMBERS", total_members)
    within_limit = dimensions.join_dimensions(tables)
    monkeypatch.setattr(dimensions, "BROADCAST_MEMBERS", total_members - 1)
    over_limit = dimensions.join_dimensions(tables)
    assert [
        get_executed_plan(df).count("BroadcastHashJoin")
        for df in (within_limit, over_limit)
    ] == [5, 4]
    assert_same_rows(over_limit, within_limit)


@pytest.mark.parametrize(("words", "is_broadcast"), [(1, True), (300, False)])
def test_members_are_broadcast_only_if_strings_fit_driver_memory(
    spark, words, is_broadcast
):
    merchant_expr = f"concat(repeat('tienda ', {words}), id)"
    columns = [
        f"{merchant_expr} AS comercio_key",
        "string(NULL) AS nombre_comercio",
        "1L AS id_categoria_comercio",
    ]
    stored = materialize(spark.range(20_000).selectExpr("id AS id_comercio", *columns))
    members = dimensions.limit_broadcasts({MERCHANTS: stored})[MERCHANTS]
    keyed = attach_surrogate_key(
        spark.range(3).selectExpr("id", *columns), MERCHANTS, members
    )
    assert ("Broadcast" in get_executed_plan(keyed)) == is_broadcast
    assert_same_rows(keyed.select("id", "id_comercio"), [(i, i) for i in range(3)])


def test_large_delivery_members_are_not_broadcast_regardless_of_compression(
    spark, monkeypatch
):
    columns = [
        "concat('tienda ', id) AS comercio_key",
        "'Tienda' AS nombre_comercio",
        "1L AS id_categoria_comercio",
    ]
    stored = materialize(spark.range(1, 201).selectExpr("id AS id_comercio", *columns))
    delivery = materialize(
        spark.range(101, 301).selectExpr("id AS id_registro", *columns)
    )
    plans = []
    monkeypatch.setattr(dimensions, "BROADCAST_MEMBERS", 199)
    monkeypatch.setattr(
        dimensions,
        "materialize",
        lambda df: plans.append(get_executed_plan(df)) or materialize(df),
    )
    members = find_members(delivery, MERCHANTS, StoredMembers.unindexed(200, stored))
    assert_same_rows(
        members.select("id_comercio", "is_new"), [(i, i > 200) for i in range(101, 301)]
    )
    assert "LeftSemi" in plans[0] and "Broadcast" not in plans[0]


def test_micro_batch_is_rebalanced_only_if_partitions_are_skewed(
    spark, tmp_path, configure, monkeypatch
):
    configure({"spark.sql.files.minPartitionNum": "3"})
    monkeypatch.setattr(feed, "TASK_BYTES", 1)
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 3)
    folder = str(tmp_path / "deliveries")
    observed = []
    spark.range(0, 300, 1, 3).toDF("id_registro").write.parquet(folder)

    def capture_rebalance(batch_df, _):
        for df in (batch_df, batch_df.where("id_registro < 110")):
            rebalanced = feed.rebalance_feed(df)
            observed.append(
                ("Exchange" in get_executed_plan(rebalanced), rebalanced.count())
            )

    stream = spark.readStream.schema("id_registro long").parquet(folder)
    run_available_now(
        stream.writeStream.foreachBatch(capture_rebalance).option(
            "checkpointLocation", str(tmp_path / "checkpoint")
        )
    )
    assert observed == [(False, 300), (True, 110)]


def test_staged_transactions_store_only_output_columns_and_rejection_reason(
    spark, inputs_of
):
    inputs = inputs_of(GOLDEN_RECORDS)
    staged = inputs.staged_transactions("id_profesion")
    assert spark.read.parquet(*staged.inputFiles()).columns == [
        *staged.columns,
        "motivo_rechazo",
    ]
    assert_same_rows(staged, inputs.transactions("id_profesion"))

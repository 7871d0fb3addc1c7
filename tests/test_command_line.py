"""End-to-end CLI tests, from a CSV feed to the warehouse, exports and reports."""

import re
from decimal import Decimal
from pathlib import Path

import pytest

from cardmart.analytics import accounts
from cardmart.analytics.kpis import KPI_TABLES
from cardmart.cli import main
from cardmart.inputs import Inputs
from cardmart.operators.dimensions import get_stored_transactions
from cardmart.operators.screening import (
    REASON_INCOMPLETE,
    REASON_MALFORMED,
    REASON_UNRESOLVED_PREFIX,
)
from cardmart.plans.registers import open_card_register, open_monthly_summary
from cardmart.plans.reports import build_validated_kpi_rows, write_kpi_tables
from cardmart.schema import (
    CITIES,
    DIMENSIONS,
    FACT,
    FACT_YEAR,
    LOADS,
    MERCHANTS,
    QUARANTINE,
    WAREHOUSE_TABLES,
)
from cardmart.sources.csv import read_csv
from cardmart.sources.warehouse import Warehouse
from tests.feeds import (
    GOLDEN_RECORDS,
    to_feed_csv,
    record,
    write_csv_catalogs,
    write_feed,
    write_data_folder,
)
from tests.support import assert_same_rows, get_data_folder, get_executed_plan


def run(command, *flags, **options):
    return main(
        [
            command,
            *flags,
            *(f"--{name.replace('_', '-')}={value}" for name, value in options.items()),
        ]
    )


def write_csv_feed(folder: Path, records) -> Path:
    (folder / "feed.csv").write_text(
        to_feed_csv(records), encoding="utf-8-sig", newline=""
    )
    return folder / "feed.csv"


def prepare_cli_paths(folder: Path, records) -> dict:
    return {
        "feed": write_csv_feed(folder, records),
        "catalogs": write_csv_catalogs(folder / "catalogs"),
        "warehouse": folder / "warehouse",
        "output": folder / "output",
    }


@pytest.fixture(scope="module")
def built(spark, tmp_path_factory):
    paths = prepare_cli_paths(tmp_path_factory.mktemp("golden"), GOLDEN_RECORDS)
    assert run("build", **paths) == 0
    return paths


def test_build_loads_expected_warehouse_rows(spark, built):
    tables = Warehouse(spark, str(built["warehouse"])).snapshot(
        [FACT, MERCHANTS, LOADS]
    )
    measures = [
        "impuesto",
        "monto_total",
        "saldo_posterior",
        "pago_minimo",
        "puntos_generados",
        "cuotas",
        "es_fraude",
    ]
    assert_same_rows(
        tables[FACT].select(
            FACT.id, *(dimension.id for dimension in DIMENSIONS), *measures
        ),
        [
            (1, 1, 1, 1, 1, 1, 19000, 119000, 119000, 30000, 100, 1, 1),
            (2, 1, 1, 2, 1, 1, 57000, 357000, 357000, 30000, 300, 1, 1),
            (3, 2, 2, 3, 2, 2, 38000, 238000, 238000, 30000, 200, 1, 1),
            (
                4,
                2,
                2,
                4,
                1,
                1,
                *map(Decimal, ["22695.63", "141946.34", "1141946.34", "45677.85"]),
                118,
                2,
                0,
            ),
            (5, 1, 1, 1, 1, 1, 0, 100000, 50, 30000, 7, 1, 0),
        ],
    )
    assert_same_rows(
        tables[MERCHANTS].select(*MERCHANTS.columns),
        [(1, "Ébano", 1), (2, "McDonald's", 3)],
    )
    assert tables[LOADS].collect() == [("full-refresh", 8, 7, 1, 5, 2, 3, 5, 1)]
    assert run("check", warehouse=built["warehouse"]) == 0


def test_exports_include_source_rows_and_reject_reasons_and_mask_cards(spark, built):
    rejects_df = read_csv(spark, f"{built['output']}/Registros_Rechazados").select(
        "fila_origen", "motivo_rechazo"
    )
    reasons = [
        REASON_INCOMPLETE,
        f"{REASON_UNRESOLVED_PREFIX}id_categoria_comercio",
        f"{REASON_UNRESOLVED_PREFIX}id_ciudad",
    ]
    assert_same_rows(rejects_df, zip(["7", "8", "9"], reasons))
    assert (
        read_csv(spark, f"{built['output']}/Fact_Transaccion_Tarjeta").columns
        == list(FACT.columns)[1:]
    )
    exported_text = "".join(
        path.read_text(encoding="utf-8") for path in built["output"].rglob("*.csv")
    )
    assert "****-****-****-0002" in exported_text
    assert "000000000000000" not in exported_text and "0000-0000" not in exported_text


def test_computes_kpis_from_warehouse(spark, built, tmp_path):
    assert run("kpis", warehouse=built["warehouse"], output=tmp_path) == 0
    names = ("headline", "cities", "quarters", "months")
    tables = {name: spark.read.parquet(f"{tmp_path}/kpi_{name}") for name in names}
    assert tables["headline"].collect() == [(5, 3, 60, 600000)]
    assert_same_rows(
        tables["cities"], [("Bogotá", 1, 400000, 2), ("Cali", 2, 200000, 1)]
    )
    assert_same_rows(
        tables["quarters"],
        [("2025Q1", 2, 1, 400000, True, True), ("2025Q2", 1, 0, 200000, False, False)],
    )
    trend_df = tables["months"].select(
        "month", "month_index", "slope", "intercept", "direction"
    )
    months = enumerate(["2025-01", "2025-03", "2025-04"])
    assert_same_rows(
        trend_df, [(month, index, 50000, 150000, "rising") for index, month in months]
    )


@pytest.mark.parametrize(
    "analysis", [accounts.duplicate_transactions, accounts.monthly_statements]
)
def test_analysis_results_match_between_warehouse_and_feed(
    spark, built, inputs_of, analysis
):
    warehouse_rows = analysis(
        get_stored_transactions(Warehouse(spark, str(built["warehouse"])).snapshot())
    ).collect()
    assert warehouse_rows
    assert_same_rows(warehouse_rows, analysis(inputs_of(GOLDEN_RECORDS).accepted()))


def test_queries_uploads_and_streams_can_be_run_by_name(spark, built, tmp_path):
    data_dir = write_data_folder(tmp_path / "data", GOLDEN_RECORDS)
    write_feed(tmp_path / "landing" / "1.parquet", GOLDEN_RECORDS)
    assert run("query", "quality_metrics", data=data_dir, output=tmp_path) == 0
    assert (
        run("uploads", uploads=built["feed"], catalogs=data_dir, output=tmp_path) == 0
    )
    assert (
        run(
            "stream",
            "card-state",
            deliveries=tmp_path / "landing",
            catalogs=data_dir,
            output=tmp_path,
        )
        == 0
    )
    row_counts = [
        spark.read.parquet(f"{tmp_path}/{name}").count()
        for name in ("quality_metrics", "accepted", "cards")
    ]
    assert row_counts == [1, 5, 2]


def test_year_filter_prunes_fact_partitions(spark, built):
    warehouse = Warehouse(spark, str(built["warehouse"]))
    assert [warehouse.of_years([year])[FACT].count() for year in (2024, 2025)] == [0, 5]
    assert re.search(
        rf"PartitionFilters: \[[^\]]*{FACT_YEAR}",
        get_executed_plan(warehouse.of_years([2024])[FACT]),
    )


def test_raw_feed_reports_reject_no_records(spark, built, tmp_path):
    assert run("reports", "--only", "fraud", feed=built["feed"], output=tmp_path) == 0
    summary_df = spark.read.parquet(f"{tmp_path}/fraud").where("section = 'summary'")
    assert summary_df.collect() == [("summary", "Total", 3, 8, 37.5)]


def test_export_preserves_special_characters_and_overwrites_previous_output(
    spark, tmp_path
):
    name = '"El Sol", S.A. \\ 店🛒 \\"x\\'
    paths = prepare_cli_paths(tmp_path, [record(nombre_comercio=name)])
    (paths["output"] / "Registros_Rechazados").mkdir(parents=True)
    (paths["output"] / "Registros_Rechazados" / "earlier.csv").write_text(
        "fila_origen\n2\n"
    )
    del paths["warehouse"]
    assert run("export", "--unmasked", **paths) == 0
    assert read_csv(spark, f"{paths['output']}/Dim_Comercio").collect() == [
        ("1", name, "1")
    ]
    assert (
        read_csv(spark, f"{paths['output']}/Dim_Tarjeta").first().numero_enmascarado
        == "0000000000000001"
    )
    assert read_csv(spark, f"{paths['output']}/Registros_Rechazados").isEmpty()


def test_build_logs_all_missing_inputs_and_writes_nothing(spark, tmp_path, caplog):
    target_paths = {"warehouse": tmp_path / "warehouse", "output": tmp_path / "output"}
    exit_code = run(
        "build", feed=tmp_path / "none.csv", catalogs=tmp_path, **target_paths
    )
    assert exit_code == 1
    assert all(
        name in caplog.text
        for name in ("none.csv", "dim_departamento", "dim_trimestre")
    )
    assert not list(tmp_path.iterdir())


def test_export_only_build_creates_typed_tables_without_loading_facts(
    spark, tmp_path, warehouse
):
    assert (
        run("build", "--export-only", **prepare_cli_paths(tmp_path, GOLDEN_RECORDS))
        == 0
    )
    assert read_csv(spark, f"{tmp_path}/output/Fact_Transaccion_Tarjeta").count() == 5
    assert warehouse.read(FACT).isEmpty() and warehouse.read(CITIES).count() == 3
    for table in WAREHOUSE_TABLES:
        assert (
            dict(spark.read.parquet(warehouse.path(table)).dtypes).items()
            >= table.columns.items()
        )


def test_replayed_rejects_can_be_loaded_as_a_delivery(spark, tmp_path, warehouse):
    travel_records = [
        record(categoria_comercio=spelling) for spelling in ("Viajes", "VIAJES")
    ]
    paths = prepare_cli_paths(tmp_path, GOLDEN_RECORDS + travel_records)
    target_paths = {"warehouse": warehouse.location}
    assert run("load", feed=paths["feed"], load_id="too early", **target_paths) == 1
    assert run("load-catalogs", catalogs=paths["catalogs"], **target_paths) == 1
    assert run("load-catalogs", "--schema-only", **target_paths) == 0
    assert run("load-catalogs", catalogs=paths["catalogs"], **target_paths) == 0
    assert run("load", feed=paths["feed"], load_id="day 1", **target_paths) == 0
    assert (
        run(
            "replay-rejects", adopt_categories=3, output=paths["output"], **target_paths
        )
        == 0
    )
    assert (
        run(
            "load",
            feed=paths["output"] / "registros_recuperados",
            load_id="replay 1",
            **target_paths,
        )
        == 0
    )
    assert_same_rows(
        warehouse.read(FACT).groupBy("load_number").count(), [(1, 5), (2, 2)]
    )
    still_rejected_df = warehouse.read(QUARANTINE).select(
        "fila_origen", "motivo_rechazo", "registro.ciudad"
    )
    unknown_city = f"{REASON_UNRESOLVED_PREFIX}id_ciudad"
    assert_same_rows(
        still_rejected_df,
        [
            (7, REASON_INCOMPLETE, "bogota"),
            (8, unknown_city, "Pasto"),
            (9, unknown_city, "Cali"),
        ],
    )


def test_csv_loads_assign_batch_dates_and_ids_and_quarantine_malformed_records(
    spark, tmp_path, warehouse
):
    paths = prepare_cli_paths(tmp_path, [])
    target_paths = {"warehouse": warehouse.location}
    text = to_feed_csv(
        [record(), record(monto_transaccion="BARE", es_fraude="1")]
    ).replace("BARE", "1,234.50")
    paths["feed"].write_text(text, encoding="utf-8", newline="")
    assert (
        run(
            "load-catalogs",
            "--create-schema",
            catalogs=paths["catalogs"],
            **target_paths,
        )
        == 0
    )
    for day in ("2026-02-01", "2026-02-02"):
        assert (
            run("load", feed=paths["feed"], load_id=day, delivered=day, **target_paths)
            == 0
        )
    assert run("replay-rejects", output=paths["output"], **target_paths) == 0
    facts_df = warehouse.read(FACT).selectExpr(
        "id_registro", "string(fecha_lote)", "monto_transaccion"
    )
    assert_same_rows(facts_df, [(1, "2026-02-01", 100000), (3, "2026-02-02", 100000)])
    rejects_df = warehouse.read(QUARANTINE).selectExpr(
        "id_registro", "fila_origen", "motivo_rechazo", "size(campos)"
    )
    assert_same_rows(
        rejects_df, [(2, 3, REASON_MALFORMED, 32), (4, 3, REASON_MALFORMED, 32)]
    )
    assert (
        run(
            "reports", "--only", "financial", feed=paths["feed"], output=paths["output"]
        )
        == 1
    )


def test_deliveries_update_card_register_and_monthly_summary(spark, tmp_path):
    records_by_day = {
        "1": [record()],
        "2": [
            record(limite_credito="20000000", es_fraude="1"),
            record(numero_tarjeta="5"),
        ],
    }
    for day in ("1", "2", "1"):
        data_dir = write_data_folder(tmp_path / day, records_by_day[day])
        load_options = {
            "feed": f"{data_dir}/transacciones.parquet",
            "catalogs": data_dir,
            "load_id": day,
        }
        assert (
            run(
                "upsert-cards",
                register=tmp_path / "cards",
                output=tmp_path,
                **load_options,
            )
            == 0
        )
        assert run("restate-months", summary=tmp_path / "months", **load_options) == 0
    cards_df = (
        open_card_register(spark, f"{tmp_path}/cards")
        .read()
        .select("id_tarjeta", "limite_credito")
    )
    assert_same_rows(cards_df, [(1, 20000000), (2, 10000000)])
    (change,) = spark.read.parquet(f"{tmp_path}/card_changes").collect()
    assert change == (
        1,
        "****-****-****-0001",
        "limite_credito",
        "10000000.00",
        "20000000.00",
    )
    assert open_monthly_summary(spark, f"{tmp_path}/months").read().collect() == [
        ("2025-01", 1, 3, 1, 100000, True)
    ]


def test_validated_kpis_match_warehouse_kpis_across_label_spellings(spark, tmp_path):
    spellings = [
        ("Chía", "convenio", "Café Sol"),
        ("CHIA", "Convenio", "CAFE  SOL"),
        ("chia", "otra", "cafe sol"),
    ]
    columns = ("ciudad", "categoria_tarjeta", "nombre_comercio")
    records = [
        record(**dict(zip(columns, labels)), es_fraude=flag)
        for flag in "01"
        for labels in spellings
    ]
    data_dir = write_data_folder(
        tmp_path / "data",
        records + GOLDEN_RECORDS,
        dim_categoria_tarjeta=[(5, "Convenio", None)],
    )
    target_paths = {"warehouse": tmp_path / "warehouse", "output": tmp_path / "stored"}
    assert (
        run(
            "build",
            feed=f"{data_dir}/transacciones.parquet",
            catalogs=data_dir,
            **target_paths,
        )
        == run("kpis", **target_paths)
        == 0
    )
    write_kpi_tables(
        build_validated_kpi_rows(Inputs.from_folder(spark, data_dir)),
        str(tmp_path / "direct"),
    )
    for name in ("kpi_headline", *KPI_TABLES):
        assert_same_rows(
            *(
                spark.read.parquet(f"{tmp_path}/{source}/{name}")
                for source in ("direct", "stored")
            )
        )
    assert spark.read.parquet(f"{tmp_path}/direct/kpi_merchants").where(
        "rank = 1"
    ).first()[:3] == ("Café Sol", 1, 3)


def test_saved_model_scores_later_delivery_and_sketches_are_persisted(spark, tmp_path):
    data_dir = get_data_folder("sf0.001")
    assert run("query", "fraud_score_model", data=data_dir, output=tmp_path) == 0
    assert run("query", "approx_active_cards", data=data_dir, output=tmp_path) == 0
    input_paths = {"feed": f"{data_dir}/transacciones.parquet", "catalogs": data_dir}
    assert (
        run(
            "score",
            model=tmp_path / "fraud_score_model_stored",
            output=tmp_path,
            **input_paths,
        )
        == 0
    )
    query_rows, rescored_rows = (
        spark.read.parquet(f"{tmp_path}/fraud_{name}").collect()
        for name in ("score_model", "scores")
    )
    assert query_rows and set(query_rows) < set(rescored_rows)
    assert not spark.read.parquet(
        f"{tmp_path}/approx_active_cards_stored/cards_by_quarter"
    ).isEmpty()
    assert run("fit", model=tmp_path / "own", **input_paths) == 0
    assert run("score", model=tmp_path / "own", output=tmp_path, **input_paths) == 0

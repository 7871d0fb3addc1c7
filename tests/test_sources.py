"""Tests for reading feeds, catalogs and uploaded files. The malformed files are synthetic test data."""

import bz2
import csv
import io
import itertools
import random
from datetime import date
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cardmart.errors import LayoutError, MissingInputError
from cardmart.functions.numbers import parse_number_lenient
from cardmart.functions.sql import derive_columns
from cardmart.functions.text import READER_NULL_MARKERS
from cardmart.operators.lenient import LEGACY_COLUMNS, add_report_defaults
from cardmart.operators.screening import REASON_INCOMPLETE, REASON_MALFORMED
from cardmart.plans.uploads import process_uploads
from cardmart.queries import uploads as upload_queries
from cardmart.schema import FEED_COLUMNS, PROFESSIONS
from cardmart.sources.catalogs import read_catalog
from cardmart.sources.csv_records import MAX_RECORD_BYTES
from cardmart.sources.feed import CsvDelivery, read_feed
from cardmart.sources.uploads import check_headers, read_uploads, scan_uploads
from tests.feeds import (
    GOLDEN_RECORDS,
    copy_side_tables,
    to_feed_csv,
    record,
    write_feed,
)
from tests.support import (
    assert_same_rows,
    get_data_folder,
    run_reference_sql,
    create_df,
)

EDGE_CASE_NAMES = [
    ' "El Sol", S.A. ',
    "back\\slash\\",
    "two\nlines",
    "#1 店 🛒",
    '\\"',
    "\tpadded  ",
]


def _create_uploads_df(spark, contents):
    return create_df(spark, enumerate(contents), "id_archivo bigint, contenido string")


def _parse_with_python_csv(files):
    """Parse (id, text) pairs with Python's csv module and return the expected header checks and records."""
    header_checks, records = [], []
    for file_id, text in files:
        header, *rows = [
            row
            for row in csv.reader(io.StringIO(text.removeprefix("\ufeff"), newline=""))
            if row
        ] or [[]]
        missing_columns = [name for name in FEED_COLUMNS if name not in header]
        header_checks.append(
            (
                file_id,
                not missing_columns,
                missing_columns,
                [name for name in header if name not in FEED_COLUMNS],
            )
        )
        for row_number, row in enumerate([] if missing_columns else rows, 2):
            values = {
                name: value
                for name, value in zip(header, row)
                if value not in READER_NULL_MARKERS
            }
            records.append((file_id, row_number, *map(values.get, FEED_COLUMNS)))
    return header_checks, records


def test_csv_feed_maps_columns_by_name_and_preserves_values(spark, tmp_path):
    records = [
        record(nombre_comercio=name, genero="#N/A", nota="x")
        for name in EDGE_CASE_NAMES
    ]
    path = tmp_path / "feed.csv"
    path.write_text(
        to_feed_csv(records, [*reversed(FEED_COLUMNS), "nota"]),
        encoding="utf-8-sig",
        newline="",
    )
    feed_df = read_feed(spark, str(path))
    assert feed_df.columns == ["id_registro", "fecha_lote", *FEED_COLUMNS]
    rows = feed_df.orderBy("id_registro").select("nombre_comercio", "genero").collect()
    assert rows == [(name, None) for name in EDGE_CASE_NAMES]


@pytest.mark.parametrize("split_bytes", [150, 9000])
def test_parallel_read_of_quoted_newlines_matches_python_csv(
    spark, tmp_path, configure, split_bytes
):
    configure({"spark.sql.files.maxPartitionBytes": str(split_bytes)})
    rng = random.Random(split_bytes)
    tokens = ["a", ",", '"', '""', "\n", "\r\n", "\n\n", '",', "\nplain" * 70, "é"]
    values = (
        "".join(rng.choices(tokens, k=rng.randrange(4))) for _ in itertools.count()
    )
    contents = {}
    for file_id, num_records in ((1, split_bytes // 40), (2, 0), (3, 5)):
        records = [
            record(nombre_cliente=next(values), canal_transaccion=next(values))
            for _ in range(num_records)
        ]
        contents[file_id] = "\ufeff\n" + to_feed_csv(records).replace(
            "Ébano", '5" disk'
        ).removesuffix("\r\n" * (file_id == 3))
        (tmp_path / f"{file_id}.csv").write_text(
            contents[file_id], encoding="utf-8", newline=""
        )
    feed_df = read_feed(
        spark, str(tmp_path), delivery=CsvDelivery(first_id=2, day=date(2026, 2, 1))
    )
    expected = [
        (record_id, date(2026, 2, 1), *row[2:])
        for record_id, row in enumerate(_parse_with_python_csv(contents.items())[1], 2)
    ]
    configure({"spark.sql.files.maxPartitionBytes": "1m"})
    assert_same_rows(feed_df, expected)
    assert feed_df.selectExpr("spark_partition_id()").distinct().count() > 3


def test_bzip2_file_is_read_in_parallel_regardless_of_filename_case(
    spark, tmp_path, configure
):
    configure({"spark.sql.files.maxPartitionBytes": "2000"})
    rng = random.Random(3)
    text = to_feed_csv(
        [
            record(nombre_cliente=f'{rng.random()}\n"{"x" * (i % 300)}",\r\n')
            for i in range(2000)
        ]
    )
    (tmp_path / "FEED.CSV.bz2").write_bytes(
        bz2.compress(text.encode(), compresslevel=1)
    )
    feed_df = read_feed(spark, str(tmp_path), delivery=CsvDelivery(first_id=2))
    configure({"spark.sql.files.maxPartitionBytes": "1m"})
    _, records = _parse_with_python_csv([(1, text)])
    assert_same_rows(feed_df.drop("fecha_lote"), [row[1:] for row in records])
    assert feed_df.selectExpr("spark_partition_id()").distinct().count() > 3
    assert_same_rows(scan_uploads(read_uploads(spark, str(tmp_path))), records)


@pytest.mark.parametrize("broadcast_bytes", ["-1", "10m"])
def test_driver_does_not_collect_rows_per_split_or_file(
    spark, tmp_path, configure, monkeypatch, broadcast_bytes
):
    settings = {
        "files.maxPartitionBytes": "900",
        "files.openCostInBytes": "0",
        "files.maxPartitionNum": "6",
    }
    settings |= {
        "autoBroadcastJoinThreshold": broadcast_bytes,
        "execution.arrow.maxRecordsPerBatch": "3",
    }
    configure({f"spark.sql.{name}": value for name, value in settings.items()})
    # A line containing only a quote toggles the parser's quote state instead of resolving it.
    names = itertools.cycle(["\n", "plain", '"\n"\n"', "a\n" * 700, "\r\n\r\n"])
    contents = {
        file_id: to_feed_csv(
            [record(nombre_cliente=next(names)) for _ in range(file_id % 7)]
        )
        for file_id in range(30)
    }
    for file_id, text in contents.items():
        (tmp_path / f"{file_id:02}.csv").write_text(text, encoding="utf-8", newline="")
    collected = []
    original_collect = type(spark.range(0)).collect
    with monkeypatch.context() as patch:
        patch.setattr(
            type(spark.range(0)),
            "collect",
            lambda df: collected.append(original_collect(df)) or collected[-1],
        )
        feed_df = read_feed(spark, str(tmp_path))
    # Allow one row for the shared header, plus one per shuffle partition.
    assert sum(map(len, collected)) <= 1 + 8
    expected = [
        (record_id, *row[2:])
        for record_id, row in enumerate(_parse_with_python_csv(contents.items())[1], 1)
    ]
    assert_same_rows(feed_df.drop("fecha_lote"), expected)


@pytest.mark.parametrize("split_bytes", ["1m", "64m"])
def test_oversized_quoted_record_raises_regardless_of_split_size(
    spark, tmp_path, configure, split_bytes
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": split_bytes,
            "spark.sql.files.minPartitionNum": "1",
        }
    )
    oversized_value = f"{'x' * 1023}\n" * (MAX_RECORD_BYTES // 1024)
    (tmp_path / "feed.csv").write_text(
        to_feed_csv([record(nombre_cliente=oversized_value)]),
        encoding="utf-8",
        newline="",
    )
    with pytest.raises(LayoutError, match=f"over {MAX_RECORD_BYTES} bytes"):
        read_feed(spark, str(tmp_path))


@pytest.mark.parametrize("copies", [1, 2])
def test_reads_single_and_multiple_files_regardless_of_column_order(
    spark, tmp_path, copies
):
    headers = [[*FEED_COLUMNS, ""], ["", *FEED_COLUMNS[::-1]]]
    contents = {
        file_id: "\ufeff" + to_feed_csv(GOLDEN_RECORDS, header)
        for file_id, header in enumerate(headers[:copies], 1)
    }
    for file_id, text in contents.items():
        (tmp_path / f"{file_id}.csv").write_text(text, encoding="utf-8", newline="")
    _, records = _parse_with_python_csv(contents.items())
    assert_same_rows(
        read_feed(spark, str(tmp_path)).select(*FEED_COLUMNS),
        [row[2:] for row in records],
    )
    assert_same_rows(scan_uploads(read_uploads(spark, str(tmp_path))), records)


def test_unclosed_quote_raises_even_if_next_file_would_close_it(spark, tmp_path):
    for name in ("a.csv", "b.csv"):
        (tmp_path / name).write_text(
            to_feed_csv([record()]) + '"never closed,x\r\n',
            encoding="utf-8",
            newline="",
        )
    with pytest.raises(LayoutError, match="still open at the end of .*a.csv"):
        read_feed(spark, str(tmp_path))


def test_read_feed_raises_on_missing_file_or_columns(spark, tmp_path):
    path = tmp_path / "feed.csv"
    with pytest.raises(MissingInputError):
        read_feed(spark, str(path))
    path.write_text(
        to_feed_csv(
            GOLDEN_RECORDS,
            [name for name in FEED_COLUMNS if name not in ("genero", "cashback")],
        ),
        "utf-8",
    )
    with pytest.raises(LayoutError, match="genero, cashback"):
        read_feed(spark, str(path))


def test_csv_catalog_allows_padded_and_unnamed_columns_and_empty_rows(spark, tmp_path):
    text = "\ufeff nombre ,,id_profesion \n Sastre  ,x, 7 \n,y,null\nn/a,,8\n"
    (tmp_path / "dim_profesion.csv").write_text(text, encoding="utf-8")
    assert_same_rows(
        read_catalog(spark, str(tmp_path), PROFESSIONS),
        [(7, "Sastre", None), (8, "n/a", None)],
    )


@pytest.mark.parametrize("text", ["", "1,Sastre,Oficios\n"])
def test_csv_catalog_requires_header(spark, tmp_path, text):
    (tmp_path / "dim_profesion.csv").write_text(text, encoding="utf-8")
    with pytest.raises(LayoutError):
        read_catalog(spark, str(tmp_path), PROFESSIONS)


def test_parquet_catalog_column_names_are_trimmed_and_validated(spark, tmp_path):
    pq.write_table(
        pa.table({"id_profesion": [7], " nombre ": ["Sastre"]}),
        tmp_path / "dim_profesion.parquet",
    )
    assert_same_rows(
        read_catalog(spark, str(tmp_path), PROFESSIONS), [(7, "Sastre", None)]
    )
    pq.write_table(
        pa.table({"id_profesion": [7], "oficio": ["Sastre"]}),
        tmp_path / "dim_profesion.parquet",
    )
    with pytest.raises(LayoutError, match="lacks: nombre"):
        read_catalog(spark, str(tmp_path), PROFESSIONS)


def test_upload_parsing_matches_python_csv(spark):
    folder = get_data_folder("sf0.01")
    files = pq.read_table(f"{folder}/archivos_csv.parquet").to_pylist()
    header_checks, records = _parse_with_python_csv(
        (file["id_archivo"], file["contenido"]) for file in files
    )
    assert_same_rows(upload_queries.require_columns(spark, folder), header_checks)
    assert_same_rows(upload_queries.scan_transaction_files(spark, folder), records)


def test_upload_cleaning_matches_feed_reference_sql(spark, tmp_path):
    folder = get_data_folder("sf0.01")
    files = pq.read_table(f"{folder}/archivos_csv.parquet").to_pylist()
    _, records = _parse_with_python_csv(
        (file["id_archivo"], file["contenido"]) for file in files
    )
    copy_side_tables(folder, tmp_path)
    feed_records = [
        dict(zip(FEED_COLUMNS, values), id_registro=file_id * 10_000 + row_number)
        for file_id, row_number, *values in records
    ]
    write_feed(tmp_path / "transacciones.parquet", feed_records)

    expected_metrics = run_reference_sql(str(tmp_path), "screened_records").aggregate(
        """id_registro // 10000, count(*), count(*) FILTER (motivo_rechazo LIKE 'Faltan%'),
        count(*) FILTER (motivo_rechazo LIKE 'No se%'), count(*) FILTER (motivo_rechazo IS NULL),
        sum(if(motivo_rechazo IS NULL, monto_transaccion, 0))"""
    )
    outcomes_df = upload_queries.etl_uploaded_files(spark, folder)
    assert outcomes_df.count() == len(files)
    assert_same_rows(
        outcomes_df.where("registros_entrada > 0").drop("status"),
        expected_metrics.fetchall(),
    )

    expected_amounts = run_reference_sql(str(tmp_path), "lenient_cleaning").select(
        "id_registro", "monto_transaccion"
    )
    report_df = upload_queries.report_defaults(spark, folder)
    assert_same_rows(
        report_df.selectExpr("id_archivo * 10000 + fila_origen", "monto_transaccion"),
        expected_amounts.fetchall(),
    )


def test_edge_case_upload_parsing_matches_python_csv(spark):
    rng = random.Random(8)
    tokens = [
        "a",
        " ",
        ",",
        '"',
        '""',
        "\n",
        "\r\n",
        "\\",
        "NULL",
        "\ufeff",
        "\u2028",
        "\x85",
    ]
    header = ",".join(FEED_COLUMNS)
    contents = ["", "\ufeff", "\ufeff\r\n\n", '""', header, header.upper()]
    contents.append(f'\ufeff\n\n{header},,x,x\n\n \n""\nana,f\r\n\r\n,,')
    contents.append(to_feed_csv([record(nombre_comercio='a "long" name, ' * 5000)]))
    for _ in range(30):
        values = (
            "".join(rng.choices(tokens, k=rng.randrange(4))) for _ in itertools.count()
        )
        records = [dict(zip(FEED_COLUMNS, values)) for _ in range(3)]
        quoting = rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
        text = to_feed_csv(
            records, rng.sample(FEED_COLUMNS, len(FEED_COLUMNS)), quoting=quoting
        )
        contents.append(
            rng.choice(["", "\ufeff"]) + text.removesuffix(rng.choice(["", "\r\n"]))
        )
    header_checks, records = _parse_with_python_csv(enumerate(contents))
    assert_same_rows(check_headers(_create_uploads_df(spark, contents)), header_checks)
    assert_same_rows(scan_uploads(_create_uploads_df(spark, contents)), records)


def test_defaults_apply_to_missing_columns_but_not_blank_values(spark):
    legacy_records = [
        record(id_transaccion="007", monto_total="5,5", comision="1"),
        record(id_transaccion="7 "),
    ]
    contents = [
        to_feed_csv([record(), record(monto_transaccion="0.000001")]),
        to_feed_csv(legacy_records, [*FEED_COLUMNS, *LEGACY_COLUMNS]),
        to_feed_csv(legacy_records, [*FEED_COLUMNS, "monto_total", "Comision"]),
    ]
    records_df = scan_uploads(_create_uploads_df(spark, contents), LEGACY_COLUMNS)
    with_defaults_df = add_report_defaults(
        derive_columns(
            records_df, monto_transaccion=parse_number_lenient("monto_transaccion")
        )
    )
    assert_same_rows(
        with_defaults_df.select("id_archivo", *LEGACY_COLUMNS),
        [
            (0, 0, 100000, 2000),
            (0, 1, Decimal("0.000001"), Decimal("0.00000002")),
            (1, 7, Decimal("5.5"), 1),
            (1, None, 0, 0),
            (2, 0, Decimal("5.5"), Decimal("0.11")),
            (2, 1, 0, 0),
        ],
    )


def test_process_uploads_reports_outcome_per_file(spark, inputs_of, tmp_path):
    malformed_csv = to_feed_csv([]) + '"never closed,\r,x\n' + "," * 40
    contents = [
        to_feed_csv(GOLDEN_RECORDS),
        to_feed_csv(GOLDEN_RECORDS[5:]),
        to_feed_csv(GOLDEN_RECORDS, FEED_COLUMNS[1:]),
        to_feed_csv([]),
        malformed_csv,
    ]
    contents.append(
        to_feed_csv([record(monto_transaccion="BARE")]).replace("BARE", "1,234.50")
    )
    outcomes_df = process_uploads(
        _create_uploads_df(spark, contents), inputs_of([]).catalogs, str(tmp_path)
    )
    assert_same_rows(
        outcomes_df.where("id_archivo < 4"),
        [
            (0, "loaded", 8, 1, 2, 5, Decimal("818950.71")),
            (1, "no_valid_rows", 3, 1, 2, 0, 0),
            (2, "missing_columns", 0, 0, 0, 0, 0),
            (3, "no_valid_rows", 0, 0, 0, 0, 0),
        ],
    )
    assert [row.status for row in outcomes_df.where("id_archivo >= 4").collect()] == [
        "no_valid_rows"
    ] * 2
    assert (
        spark.read.parquet(f"{tmp_path}/rejected")
        .where("id_archivo = 5")
        .first()
        .motivo_rechazo
        == REASON_MALFORMED
    )
    assert spark.read.parquet(f"{tmp_path}/invalid_files").collect() == [
        (2, ["nombre_cliente"], [])
    ]
    assert spark.read.parquet(f"{tmp_path}/accepted").count() == 5
    rejected_row = (
        spark.read.parquet(f"{tmp_path}/rejected")
        .where("id_archivo = 0 AND fila_origen = 7")
        .first()
    )
    assert (rejected_row.motivo_rechazo, rejected_row.numero_enmascarado) == (
        REASON_INCOMPLETE,
        "****-****-****-0001",
    )


def test_csv_field_extraction_codegen_stays_within_jit_method_size_limit(
    spark, tmp_path, configure
):
    (tmp_path / "feed.csv").write_text(to_feed_csv(GOLDEN_RECORDS), newline="")
    feed_df = read_feed(
        spark, str(tmp_path / "feed.csv"), delivery=CsvDelivery(keep_malformed=True)
    )
    configure({"spark.sql.adaptive.enabled": "false"})
    plan = feed_df._jdf.queryExecution().executedPlan()
    codegen_stages = (
        spark._jvm.org.apache.spark.sql.execution.debug.package.codegenStringSeq(plan)
    )
    method_sizes = [
        codegen_stages.apply(i)._3().maxMethodCodeSize()
        for i in range(codegen_stages.size())
    ]
    assert 0 < max(method_sizes) <= 8000, method_sizes

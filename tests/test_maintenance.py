"""Tests for load rollback, file compaction and warehouse audits."""

import shutil
import threading

import pytest

from cardmart.cli import main
from cardmart.plans.maintenance import compact_warehouse, get_file_sizes, withdraw_load
from cardmart.queries import loads
from cardmart.schema import DERIVED_TABLES
from tests.feeds import GOLDEN_RECORDS, record, write_data_folder
from tests.support import assert_same_rows, run_reference_sql

DELIVERIES = {
    "monday": [record(), record(fecha_transaccion="2024-12-31")],
    "tuesday": [
        record(),
        record(nombre_comercio="Solo Martes"),
        record(nombre_comercio="Café Sol"),
        GOLDEN_RECORDS[5],
    ],
    "wednesday": [record(nombre_comercio="CAFE SOL"), GOLDEN_RECORDS[6]],
}


def _count_files(warehouse):
    return [
        sum(map(len, get_file_sizes(warehouse, table).values()))
        for table in DERIVED_TABLES
    ]


def test_compacted_tables_match_reference_sql(spark, hostile_folder):
    rows = loads.compact_warehouse(spark, hostile_folder).collect()
    reference = run_reference_sql(hostile_folder, "thrice_loaded_rows")
    expected_totals = reference.aggregate(
        "table_name, count(*), sum(id), sum(null_cells)"
    )
    assert_same_rows([row[:4] for row in rows], expected_totals.fetchall())
    assert all(row.files_after < row.files_before for row in rows)

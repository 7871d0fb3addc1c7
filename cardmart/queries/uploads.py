"""Queries over the CSV files uploaded by branch offices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardmart import scratch
from cardmart.functions.numbers import parse_number_lenient
from cardmart.functions.sql import derive_columns
from cardmart.operators.lenient import LEGACY_COLUMNS, add_report_defaults
from cardmart.plans.uploads import process_uploads
from cardmart.sources.catalogs import Catalogs
from cardmart.sources.uploads import check_headers, read_uploads, scan_uploads


def _load_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_uploads(spark, f"{data_dir}/archivos_csv.parquet")


def require_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each file for the 31 required columns and report any missing or extra columns."""
    return check_headers(_load_uploads(spark, data_dir))


def scan_transaction_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records of all valid files as string columns, with per-file row numbers."""
    return scan_uploads(_load_uploads(spark, data_dir))


def report_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's ID, total and commission, using legacy columns if present and defaults otherwise."""
    records_df = scan_uploads(_load_uploads(spark, data_dir), LEGACY_COLUMNS)
    report_df = add_report_defaults(
        derive_columns(
            records_df, monto_transaccion=parse_number_lenient("monto_transaccion")
        )
    )
    return report_df.select(
        "id_archivo",
        "fila_origen",
        "id_transaccion",
        "monto_transaccion",
        "monto_total",
        "comision",
    )


def etl_uploaded_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and clean all files, quarantine rejected records, and return each file's status and counters."""
    output_dir = scratch.new_temp_path(spark, "uploads")
    return process_uploads(
        _load_uploads(spark, data_dir),
        Catalogs.from_folder(spark, data_dir),
        output_dir,
    )

"""Validate, clean and quarantine a batch of uploaded files."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from cardmart import scratch
from cardmart.functions.aggregates import total
from cardmart.inputs import Inputs
from cardmart.operators import screening
from cardmart.rules import DEFAULT_RULES, Rules
from cardmart.schema import POSITION_COLUMNS, TRANSACTION_TYPES
from cardmart.session import run_concurrently
from cardmart.sources.catalogs import Catalogs
from cardmart.sources.parquet import write_table
from cardmart.sources.uploads import check_headers, scan_uploads

_FILE_COUNTERS = (
    "registros_entrada",
    "registros_rechazados_limpieza",
    "registros_rechazados_lookup",
    "registros_finales_para_carga",
    "accepted_amount",
)
_STATUS_EXPR = """CASE
    WHEN NOT valid THEN 'missing_columns'
    WHEN registros_finales_para_carga > 0 THEN 'loaded'
    ELSE 'no_valid_rows'
END"""


def process_uploads(
    uploads_df: DataFrame,
    catalogs: Catalogs,
    output_dir: str,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Validate uploaded files and their records, write four output tables and return ``outcomes``.

    ``invalid_files`` lists files with their missing columns, ``rejected`` and ``accepted`` hold the
    valid files' records with file id and source row, and ``outcomes`` has each file's status and
    counters. An invalid file does not affect the other files.
    """
    spark = uploads_df.sparkSession
    output_columns = [
        "id_archivo",
        "fila_origen",
        *(column for column in TRANSACTION_TYPES if column not in POSITION_COLUMNS),
    ]
    inputs = Inputs(scan_uploads(uploads_df, with_malformed=True), catalogs, rules)
    screened_df = screening.select_with_stored_types(
        inputs.screened(*TRANSACTION_TYPES)
    )
    with scratch.scope(spark):
        header_checks_df, records_df = run_concurrently(
            spark,
            (
                partial(scratch.materialize, df)
                for df in (check_headers(uploads_df), screened_df)
            ),
        )
        accepted_amount_expr = total(
            f"if({screening.IS_ACCEPTED}, monto_transaccion, NULL)"
        )
        metrics_df = screening.quality_metrics(
            records_df, ["id_archivo"], accepted_amount=accepted_amount_expr
        )
        tables = {
            "invalid_files": header_checks_df.where("NOT valid").drop("valid"),
            "rejected": screening.rejected(records_df).select(
                *output_columns, "motivo_rechazo"
            ),
            "accepted": screening.accepted(records_df, output_columns),
            "outcomes": header_checks_df.join(
                metrics_df, "id_archivo", "left"
            ).selectExpr(
                "id_archivo",
                f"{_STATUS_EXPR} AS status",
                *(f"coalesce({name}, 0) AS {name}" for name in _FILE_COUNTERS),
            ),
        }
        return run_concurrently(
            spark,
            (partial(write_table, df, output_dir, name) for name, df in tables.items()),
        )[-1]

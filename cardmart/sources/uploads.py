"""Parse CSV files uploaded by branch offices, stored in a table with one file per row.

Each file has its own header, so Spark's CSV reader, which assumes a single schema, cannot be used. The
files are split into records and fields with built-in expressions instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cardmart.functions.sql import literal, string_literals
from cardmart.functions.text import nullify_markers
from cardmart.operators.numbering import number_rows
from cardmart.schema import FEED_COLUMNS, MALFORMED_FIELDS
from cardmart.sources.csv import CSV_GLOB, is_csv, split_fields

UPLOAD_SCHEMA = (
    "id_archivo bigint, nombre_archivo string, fecha_lote date, contenido string"
)

# Like the field pattern in ``cardmart.sources.csv``, except that a carriage return also ends a field.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+")?+[^,\r\n]*+'
_RECORD_PATTERN = literal(
    rf"(?:\A\x{{FEFF}})?+[\r\n]*+(?=[^\r\n])({_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+)"
)
_REQUIRED_COLUMNS_SQL = f"array({string_literals(FEED_COLUMNS)})"


def read_uploads(spark: SparkSession, path: str) -> DataFrame:
    """Read uploads from a Parquet table, or from a folder of CSV files, assigning ids in file name order."""
    if not is_csv(spark, path):
        return spark.read.schema(UPLOAD_SCHEMA).parquet(path)
    text_df = spark.read.text(path, wholetext=True, pathGlobFilter=CSV_GLOB)
    files_df = text_df.selectExpr(
        "_metadata.file_path AS nombre_archivo", "value AS contenido"
    )
    return number_rows(files_df, ["nombre_archivo"], "id_archivo")


def _with_header(uploads: DataFrame) -> DataFrame:
    first_record_df = uploads.selectExpr(
        "*", f"regexp_extract(contenido, {_RECORD_PATTERN}) AS first_record"
    )
    return first_record_df.selectExpr(
        "*", f"if(first_record = '', array(), {split_fields('first_record')}) AS header"
    )


def check_headers(uploads: DataFrame) -> DataFrame:
    """Validate each file's header, returning a ``valid`` flag and the ``missing`` and ``extra`` columns."""
    header_diff = _with_header(uploads).selectExpr(
        "id_archivo",
        f"array_except({_REQUIRED_COLUMNS_SQL}, header) AS missing",
        f"filter(header, name -> NOT array_contains({_REQUIRED_COLUMNS_SQL}, name)) AS extra",
    )
    return header_diff.selectExpr(
        "id_archivo", "size(missing) = 0 AS valid", "missing", "extra"
    )


def scan_uploads(
    uploads: DataFrame, optional: Sequence[str] = (), *, with_malformed: bool = False
) -> DataFrame:
    """Parse each valid file into one row of string columns per record, plus ``id_archivo`` and ``fila_origen``.

    Fields are mapped by header name; null markers and fields missing from a short record become null.
    Each ``optional`` column gets a ``has_<column>`` flag indicating whether it is in the file's header.
    A record with extra fields has all its values set to null; ``with_malformed`` keeps its raw fields in ``campos``.
    Records are repartitioned before their fields are parsed, so one huge file does not cause a straggler task.
    """
    columns = (*FEED_COLUMNS, *optional)
    is_valid = f"size(array_except({_REQUIRED_COLUMNS_SQL}, header)) = 0"
    files_df = _with_header(uploads).selectExpr(
        "id_archivo",
        f"transform(array({string_literals(columns)}), name -> int(array_position(header, name)) - 1) AS places",
        "size(header) AS width",
        f"if({is_valid}, contenido, '') AS contenido",
    )
    records = files_df.selectExpr(
        "id_archivo",
        "places",
        "width",
        f"posexplode(regexp_extract_all(contenido, {_RECORD_PATTERN})) AS (position, record)",
    )
    data_records = records.where("position > 0").repartition("id_archivo", "position")
    is_malformed = "size(fields) > width"
    field_exprs = (
        nullify_markers(f"get(fields, places[{index}])")
        for index in range(len(columns))
    )
    return data_records.selectExpr(
        "*", f"{split_fields('record')} AS fields"
    ).selectExpr(
        "id_archivo",
        "position + 1L AS fila_origen",
        *(
            f"if({is_malformed}, NULL, {field_expr}) AS {column}"
            for field_expr, column in zip(field_exprs, columns)
        ),
        *(
            f"places[{columns.index(column)}] >= 0 AS has_{column}"
            for column in optional
        ),
        *(
            [f"if({is_malformed}, fields, NULL) AS {MALFORMED_FIELDS}"]
            if with_malformed
            else []
        ),
    )

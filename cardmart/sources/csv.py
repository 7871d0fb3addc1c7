"""CSV I/O for feeds, catalogs and exports: UTF-8, a header line, and quotes escaped by doubling."""

from __future__ import annotations

import csv
import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from cardmart import files
from cardmart.errors import LayoutError
from cardmart.functions.sql import nested_literal, literal
from cardmart.schema import FIRST_SOURCE_ROW
from cardmart.sources.csv_records import read_records

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# A gzip file is read by a single task, whereas bzip2 is splittable like an uncompressed file.
_CSV_EXTENSIONS = (".csv", ".csv.gz", ".csv.bz2")
# Glob pattern matching the CSV files in a directory.
CSV_GLOB = f"*{{{','.join(_CSV_EXTENSIONS)}}}".replace("csv", "[cC][sS][vV]")

# A quote is special only at the start of a field. All quantifiers are possessive, so matching
# needs no stack or backtracking regardless of field length.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+")?+[^,\n]*+'
_CLOSED_FIELDS_PATTERN = re.compile(r'(?:(?:"(?:[^"]++|"")*+"|(?!"))[^,]*+(?:,|\Z))*+')


def is_csv(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` refers to CSV files or a directory containing them."""
    return path.lower().endswith(_CSV_EXTENSIONS) or files.exists(
        spark, f"{path}/{CSV_GLOB}"
    )


def split_fields(record_expr: str) -> str:
    """Build a SQL expression that splits a CSV record into an array of unquoted fields."""
    unquote_expr = """if(field LIKE '"%"', replace(substr(field, 2, length(field) - 2), '""', '"'), field)"""
    quoted_split_expr = f"transform(regexp_extract_all(concat(',', {record_expr}), {literal(f',({_FIELD_PATTERN})')}), field -> {unquote_expr})"
    return f"""if(contains({record_expr}, '"'), {quoted_split_expr}, split({record_expr}, ','))"""


@dataclass(frozen=True)
class CsvFiles:
    """One or more CSV files with headers, whose column order may differ from file to file.

    Attributes:
        headers: Column names of each distinct header, keyed by the path of the first file that uses it.
        records: The raw records returned by ``read_records``.
    """

    headers: dict[str, list[str]]
    records: DataFrame

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> CsvFiles:
        """Read the headers and records. Raises ``LayoutError`` if there is no header or a quote is unclosed."""
        header_lines, records_df = read_records(spark, path)
        if not header_lines:
            raise LayoutError(f"{path} has no header.")
        for file_path, line in header_lines.items():
            if "\r" in line or not _CLOSED_FIELDS_PATTERN.fullmatch(line):
                raise LayoutError(
                    f"The header of {file_path} is not one line that ends in LF or CRLF."
                )
        return cls(
            {
                file_path: next(csv.reader([line]))
                for file_path, line in header_lines.items()
            },
            records_df,
        )

    def require(self, columns: Sequence[str]) -> None:
        """Raise ``LayoutError`` for the first file missing any required columns, listing all that are missing."""
        for file_path, header in self.headers.items():
            missing_columns = [column for column in columns if column not in header]
            if missing_columns:
                raise LayoutError(
                    f"{file_path} lacks these required columns: {', '.join(missing_columns)}"
                )

    def per_header(self, values: Sequence[object], data_type: str) -> str:
        """Build a SQL expression that selects the value for a record's header, given one value per header."""
        if len(set(values)) == 1:
            return f"{nested_literal(values[:1], f'array<{data_type}>')}[0]"
        return f"{nested_literal(values, f'array<{data_type}>')}[header]"

    def cell(self, column: str) -> str:
        """Build a SQL expression that extracts a column from ``split`` output; null if the record or file lacks it."""
        field_indexes = [
            header.index(column) if column in header else -1
            for header in self.headers.values()
        ]
        return f"get(fields, {self.per_header(field_indexes, 'int')})"

    def split(self, *, keep_malformed: bool = False) -> DataFrame:
        """Parse the records into ``number``, ``header``, ``fields`` and ``malformed`` columns.

        A malformed record has more fields than its header, so its columns may be misaligned. Reading
        one fails the job unless ``keep_malformed`` is set.
        """
        header_width_expr = self.per_header(
            list(map(len, self.headers.values())), "int"
        )
        # Use a generator (stack) so each record is parsed only once, however many filters reference its fields.
        parsed_df = self.records.selectExpr(
            "number", "header", f"stack(1, {split_fields('record')}) AS fields"
        )
        parsed_df = parsed_df.selectExpr(
            "*", f"size(fields) > {header_width_expr} AS malformed"
        )
        error_message_expr = f"concat('Row ', number + {FIRST_SOURCE_ROW}, ' has more fields than its header.')"
        return (
            parsed_df
            if keep_malformed
            else parsed_df.where(
                f"if(malformed, boolean(raise_error({error_message_expr})), true)"
            )
        )


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read all files as untrimmed strings, using the first file's named columns. Empty fields become null."""
    csv_files = CsvFiles.open(spark, path)
    columns = list(dict.fromkeys(filter(None, next(iter(csv_files.headers.values())))))
    csv_files.require(columns)
    return (
        csv_files.split()
        .selectExpr(*(f"nullif({csv_files.cell(column)}, '')" for column in columns))
        .toDF(*columns)
    )


def write_csv(df: DataFrame, output_dir: str, name: str) -> None:
    """Write the export ``name`` as part files readable by ``read_csv``, overwriting any existing export."""
    df.write.csv(f"{output_dir}/{name}", mode="overwrite", **_CSV_OPTIONS)

"""Shared test helpers."""

from __future__ import annotations

import math
import os
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame, SparkSession

from cardmart import files
from cardmart.functions.sql import create_literal_df
from cardmart.queries import portable_sql
from cardmart.schema import DERIVED_TABLES, LOADS, QUARANTINE
from cardmart.sources.warehouse import Warehouse


def get_data_folder(scale_factor: str) -> str:
    """Return the test data directory for a scale factor, skipping the test if ``TEST_DATA_DIR`` is unset."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of the test tables")
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    return connection


def run_reference_sql(data_dir: str, query_name: str) -> duckdb.DuckDBPyRelation:
    """Run the named reference SQL query in DuckDB against the tables in ``data_dir``."""
    return connect_duckdb(data_dir).sql(portable_sql.load_statements()[query_name])


def get_spark_types(relation: duckdb.DuckDBPyRelation) -> list[tuple[str, str]]:
    """Return a DuckDB relation's column names and types in Spark's ``dtypes`` format."""
    type_mapping = {
        "varchar": "string",
        "integer": "int",
        "hugeint": "bigint",
        "bigint[]": "array<bigint>",
    }
    duckdb_types = (str(dtype).lower() for dtype in relation.types)
    return [
        (column, type_mapping.get(dtype, dtype))
        for column, dtype in zip(relation.columns, duckdb_types)
    ]


def create_df(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """Create a small DataFrame from tuples of JSON-serializable values and a DDL schema of simple types."""
    column_names = [column.split()[0] for column in schema.split(", ")]
    return create_literal_df(
        spark, [dict(zip(column_names, row)) for row in rows], schema
    )


def evaluate_expression(
    spark: SparkSession, expression: str, texts: Iterable[str | None]
) -> dict:
    """Evaluate a SQL expression over the ``text`` column and return the results keyed by input text."""
    return dict(
        create_df(spark, ([text] for text in texts), "text string")
        .selectExpr("text", expression)
        .collect()
    )


def edit_distance(left: str, right: str) -> int:
    """Compute the Levenshtein distance using the standard dynamic programming algorithm."""
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    row[j] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (left_char != right_char),
                )
            )
    return row[-1]


def find_connected_components(
    nodes: Iterable, edges: Iterable[tuple]
) -> set[frozenset]:
    """Return the connected components of a small graph."""
    component_by_node = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        merged = component_by_node[src] | component_by_node[dst]
        component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


def collect_warehouse_rows(warehouse: Warehouse) -> dict[str, list[tuple]]:
    """Collect all rows that loads have written to the warehouse, keyed by table name."""
    tables = warehouse.snapshot((*DERIVED_TABLES, QUARANTINE, LOADS))
    return {
        table.name: sorted(map(tuple, df.collect()), key=repr)
        for table, df in tables.items()
    }


@contextmanager
def failing_publication() -> Iterator[None]:
    """Inject an ``OSError`` when a version is published, and assert that the block raises it."""

    def raise_connection_error(*_: object) -> None:
        raise OSError("connection lost")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        OSError, match="connection lost"
    ):
        patch.setattr(files, "create_text", raise_connection_error)
        yield


def get_executed_plan(df: DataFrame) -> str:
    """Return the physical plan, which is the final executed plan if the DataFrame has been collected."""
    return df._jdf.queryExecution().executedPlan().toString()


def _sort_rows(rows: DataFrame | Iterable[Sequence]) -> list[tuple]:
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return sorted(map(tuple, rows), key=lambda row: [_sort_key(value) for value in row])


def _sort_key(value: object) -> tuple:
    return (0,) if value is None or isinstance(value, float) else (1, value)


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that rows match in any order, comparing floats to nine significant digits and other values exactly."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        differences = [
            pair
            for pair in zip(actual_row, expected_row, strict=True)
            if not _values_match(*pair)
        ]
        assert not differences, f"{differences} in {actual_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"

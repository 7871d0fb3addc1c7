"""Helpers for using SQL expression strings with the DataFrame API."""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr


def literal(text: str) -> str:
    """Quote ``text`` as a SQL string literal, escaped to prevent ``${...}`` variable substitution."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\u007b")
    return f"'{escaped}'"


def string_literals(values: Iterable[str]) -> str:
    """Format values as comma-separated string literals for ``IN (...)`` and ``array(...)``."""
    return ", ".join(map(literal, values))


def nested_literal(value: object, data_type: str) -> str:
    """Build a complex-type literal that is a single expression node regardless of its size."""
    return f"from_json({literal(json.dumps(value, ensure_ascii=False))}, '{data_type}', map('mode', 'FAILFAST'))"


def look_up(key: str, entries: Mapping[str, object], value_type: str = "string") -> str:
    """Look up a string key in a constant mapping; null if the key is not found.

    Spark map lookups are linear scans, so larger mappings are hash-bucketed into many small maps.
    """
    num_entries = len(entries)
    if num_entries < 4:
        return f"{nested_literal(dict(entries), f'map<string, {value_type}>')}[{key}]"
    buckets: list[dict[str, object]] = [{} for _ in range(num_entries)]
    for entry_key, value in entries.items():
        buckets[zlib.crc32(entry_key.encode()) % num_entries][entry_key] = value
    return f"{nested_literal(buckets, f'array<map<string, {value_type}>>')}[int(pmod(crc32({key}), {num_entries}))][{key}]"


def aliased_columns(**expressions: str) -> list[Column]:
    """Build columns for ``select``, ``groupBy`` or ``agg``, each aliased to its keyword name."""
    return [
        expr(f"{expression} AS `{name}`") for name, expression in expressions.items()
    ]


def derive_columns(rows: DataFrame, /, **expressions: str) -> DataFrame:
    """Add or replace one column per keyword argument, computed from its SQL expression."""
    return rows.withColumns(
        {name: expr(expression) for name, expression in expressions.items()}
    )


def project(rows: DataFrame, kept: Iterable[str], /, **expressions: str) -> DataFrame:
    """Like ``derive_columns``, but select only the ``kept`` columns and the derived ones."""
    columns = {**{name: f"`{name}`" for name in kept}, **expressions}
    return rows.selectExpr(
        *(f"{expression} AS `{name}`" for name, expression in columns.items())
    )


def without_codegen(expression: str) -> str:
    """Wrap an expression to exclude its projection from whole-stage code generation, without changing its value.

    Whole-stage codegen fuses a wide projection into one method too large for the JVM to JIT-compile, so it
    runs interpreted. A projection containing a lambda is not fused, and Spark splits it into small methods.
    """
    return f"if(exists(array(true), always -> always), {expression}, NULL)"


def project_with_pushdown_barrier(
    rows: DataFrame, passthrough_cols: Sequence[str], computed_exprs: Sequence[str]
) -> DataFrame:
    """Select both sets of columns, allowing predicate pushdown only for filters on ``passthrough_cols`` alone.

    Spark pushes a filter below a projection by inlining the expressions it references, however
    expensive they are. It does not push a filter below a generator whose output the filter references.
    """
    packed_df = rows.selectExpr(
        *passthrough_cols, f"struct({', '.join(computed_exprs)}) AS _packed"
    )
    return packed_df.selectExpr(
        *passthrough_cols, "explode(array(_packed)) AS _computed"
    ).selectExpr(*passthrough_cols, "_computed.*")


def create_literal_df(
    spark: SparkSession, records: Sequence[Mapping[str, object]], schema: str
) -> DataFrame:
    """Create a small DataFrame from literal records that is evaluated without starting Python workers."""
    return spark.range(0, 1, 1, 1).selectExpr(
        f"inline({nested_literal(records, f'array<struct<{schema}>>')})"
    )

"""Spark checks for the integrity constraints that a relational warehouse enforces and Parquet does not."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from functools import reduce

from pyspark.sql import DataFrame

from cardmart.errors import IntegrityError
from cardmart.functions.sql import create_literal_df, derive_columns, aliased_columns
from cardmart.functions.text import match_key
from cardmart.operators.measures import cast_to_stored_type
from cardmart.operators.screening import IS_ACCEPTED
from cardmart.schema import (
    CARDS,
    CITIES,
    CUSTOMERS,
    DIMENSIONS,
    FACT,
    KEY_CONSTRAINTS,
    NARROWED_COLUMNS,
    PROVINCES,
    Catalog,
    Dimension,
    KeyConstraint,
    Table,
)
from cardmart.sources.catalogs import Catalogs

# Maximum length of each string column, in characters.
MAX_LENGTHS = {
    "nombre_cliente": 150,
    "nombre_comercio": 150,
    "genero": 20,
    "numero_enmascarado": 30,
    "tipo_tarjeta": 50,
    "estado_transaccion": 50,
    "canal_transaccion": 50,
}
_MAX_DESCRIPTION_LENGTH = 50
_MAX_CATALOG_TEXT_LENGTH = 100

# Columns that are non-nullable in every table that has them, in addition to ids and labels.
_REQUIRED_ATTRIBUTES = ("pais", "dia", "mes", "anio")
_INVALID_FRAUD_FLAG = "es_fraude NOT IN (0, 1)"

STORED_RULES = ("primary_key", "unique", "foreign_key", "not_null", "length", "bit")
_VIOLATION_COLUMNS = ("table_name", "rule", "column_name")

MAX_ORPHANS_SHOWN = 10


def _union(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.union, dfs)


def audit_transactions(screened: DataFrame) -> DataFrame:
    """Count accepted rows with an over-length string, a numeric overflow or a fraud flag other than 0 or 1.

    Returns (rule, subject, violations), including checks with zero violations.
    """
    violation_conditions = {
        ("length", column): f"length({column}) > {limit}"
        for column, limit in MAX_LENGTHS.items()
    }
    for column in NARROWED_COLUMNS:
        # Rows whose amount overflows are already rejected, so that column needs no check.
        if column != "monto_transaccion":
            violation_conditions["range", column] = (
                f"{column} IS NOT NULL AND {cast_to_stored_type(column)} IS NULL"
            )
    violation_conditions["bit", "es_fraude"] = _INVALID_FRAUD_FLAG
    count_exprs = ", ".join(
        f"struct('{rule}' AS rule, '{column}' AS subject, count_if({condition}) AS violations)"
        for (rule, column), condition in violation_conditions.items()
    )
    return (
        screened.where(IS_ACCEPTED)
        .selectExpr(f"array({count_exprs}) AS counts")
        .selectExpr("inline(counts)")
    )


def audit_catalogs(
    catalogs: Catalogs, catalogs_to_audit: Iterable[Catalog]
) -> DataFrame:
    """Count catalog rows that violate a constraint, as (rule, subject, violations).

    The rules are ``primary_key`` (a null or duplicate id), ``not_null`` (a null label),
    ``unique`` (a duplicate label, ignoring case and accents), ``country`` (a province without
    a country) and ``foreign_key`` (a city whose province is not in the catalog).
    """
    catalog_dfs, rules = [], []
    for catalog in catalogs_to_audit:
        df, orphan_condition = catalogs[catalog], "false"
        if catalog is CITIES:
            province_ids = (
                catalogs[PROVINCES]
                .selectExpr(PROVINCES.id, "true AS listed")
                .distinct()
            )
            df = df.join(province_ids, PROVINCES.id, "left")
            orphan_condition = "listed IS NULL"
        string_exprs = (
            f"cast({column} AS string)"
            for column in (catalog.label, catalog.scope or "NULL")
        )
        catalog_dfs.append(
            df.selectExpr(
                f"'{catalog.name}'", catalog.id, *string_exprs, orphan_condition
            )
        )
        extra_rules = {CITIES: ["foreign_key"], PROVINCES: ["country"]}.get(catalog, [])
        rules += [
            {"rule": rule, "subject": catalog.name}
            for rule in ("primary_key", "not_null", "unique", *extra_rules)
        ]

    df = _union(catalog_dfs).toDF("subject", "id", "label", "scope", "orphan")
    count_aggs = aliased_columns(
        primary_key="count(*) - count(DISTINCT id)",
        not_null="count_if(label IS NULL)",
        unique="count(label) - count(DISTINCT label, struct(scope))",
        country="count_if(scope IS NULL)",
        foreign_key="count_if(orphan)",
    )
    violation_counts = (
        derive_columns(df, label=match_key("label"), scope=match_key("scope"))
        .groupBy("subject")
        .agg(*count_aggs)
    )
    return (
        create_literal_df(df.sparkSession, rules, "rule string, subject string")
        .join(
            violation_counts.unpivot("subject", None, "rule", "violations"),
            ["rule", "subject"],
            "left",
        )
        .fillna(0, "violations")
    )


def _get_row_constraints(table: Table) -> Iterator[tuple[str, str, str]]:
    """Yield (rule, column, violation condition) for each row-level constraint of a stored table."""
    for position, (column, dtype) in enumerate(table.columns.items()):
        is_required_key = column.startswith("id_") and table not in (CUSTOMERS, CARDS)
        if position < 2 or is_required_key or column in _REQUIRED_ATTRIBUTES:
            yield "not_null", column, f"{column} IS NULL"
        if dtype == "string":
            catalog_limit = (
                _MAX_DESCRIPTION_LENGTH
                if column == "descripcion"
                else _MAX_CATALOG_TEXT_LENGTH
            )
            source = table.source(column) if isinstance(table, Dimension) else column
            limit = catalog_limit if isinstance(table, Catalog) else MAX_LENGTHS[source]
            yield "length", column, f"length({column}) > {limit}"
    if table is FACT:
        yield "bit", "es_fraude", _INVALID_FRAUD_FLAG


def _audit_values(table: Table, df: DataFrame) -> DataFrame:
    constraints = _get_row_constraints(table)
    count_exprs = ", ".join(
        f"struct('{rule}', '{column}', count_if({condition}))"
        for rule, column, condition in constraints
    )
    return df.selectExpr(f"array({count_exprs}) AS counts").selectExpr(
        f"'{table.name}'", "inline(counts)"
    )


def _unique_key_expr(table: Table) -> str:
    """Return a string expression for the table's unique key; it is null for rows without one."""
    if isinstance(table, Dimension):
        return f"to_json(struct({', '.join(table.natural_key)}))"
    if not isinstance(table, Catalog):
        return "string(NULL)"
    scope = (
        f"coalesce({match_key(f'string({table.scope})')}, '')" if table.scope else "''"
    )
    return rf"concat({match_key(f'string({table.label})')}, '\t', {scope})"


def _audit_duplicates(tables: Mapping[Table, DataFrame]) -> DataFrame:
    """Count rows beyond the first per primary key and per unique key, checking all tables in one shuffle."""
    keys = _union(
        df.selectExpr(
            f"'{table.name}' AS table_name",
            f"'{table.id}' AS column_name",
            f"stack(2, 'primary_key', string({table.id}), 'unique', {_unique_key_expr(table)}) AS (rule, key)",
        )
        for table, df in tables.items()
    )
    key_counts = (
        keys.where("key IS NOT NULL").groupBy(*_VIOLATION_COLUMNS, "key").count()
    )
    return key_counts.groupBy(*_VIOLATION_COLUMNS).agg(
        *aliased_columns(violations="sum(count - 1)")
    )


def _audit_foreign_keys(tables: Mapping[Table, DataFrame]) -> DataFrame:
    """Count rows whose foreign key is missing from the parent table. References are aggregated before the join."""
    parent_ids = _union(
        df.selectExpr(f"'{table.id}' AS column_name", f"{table.id} AS id")
        for table, df in tables.items()
    )
    references = []
    for table, df in tables.items():
        if foreign_keys := [
            parent.id
            for parent in tables
            if parent is not table and parent.id in table.columns
        ]:
            references.append(
                derive_columns(
                    df.unpivot([], foreign_keys, "column_name", "id"),
                    table_name=f"'{table.name}'",
                )
            )
    reference_counts = (
        _union(references)
        .where("id IS NOT NULL")
        .groupBy("table_name", "column_name", "id")
        .count()
    )
    orphans = derive_columns(
        reference_counts.join(parent_ids, ["column_name", "id"], "left_anti"),
        rule="'foreign_key'",
    )
    return orphans.groupBy(*_VIOLATION_COLUMNS).agg(
        *aliased_columns(violations="sum(count)")
    )


def count_key_violations(tables: Mapping[Table, DataFrame]) -> dict[KeyConstraint, int]:
    """Count the stored rows that violate each of ``KEY_CONSTRAINTS``, using the same logic as ``audit_warehouse``."""
    counts = {
        row[:3]: row.violations
        for row in _audit_duplicates(tables)
        .union(_audit_foreign_keys(tables))
        .collect()
    }
    return {
        key: counts.get((key.table.name, key.kind, (key.parent or key.table).id), 0)
        for key in KEY_CONSTRAINTS
    }


def audit_warehouse(tables: Mapping[Table, DataFrame]) -> DataFrame:
    """Return one row per violated constraint in the stored tables: (table_name, rule, column_name, violations).

    Of the ``STORED_RULES``, ``primary_key`` and ``unique`` count rows beyond the first per id and per
    natural key or catalog label, and are reported under the table's first column. ``foreign_key``
    counts references missing from the parent table, ``not_null`` nulls in required columns,
    ``length`` over-length strings and ``bit`` fraud flags other than 0 and 1.
    """
    value_audits = (_audit_values(table, df) for table, df in tables.items())
    return _union(
        [_audit_duplicates(tables), _audit_foreign_keys(tables), *value_audits]
    ).where("violations > 0")


def _find_unmatched_keys(
    fact: DataFrame, dimensions: Mapping[Dimension, DataFrame]
) -> DataFrame:
    """Return the fact's foreign key values that are null or match no dimension member, with their row counts.

    Member ids are unioned with the fact's keys, so a single shuffle with partial aggregation checks
    all five keys, and hot keys cause no skew.
    """
    stack_args = ", ".join(
        f"{position}, {dimension.id}" for position, dimension in enumerate(DIMENSIONS)
    )
    references = fact.selectExpr(
        f"stack({len(DIMENSIONS)}, {stack_args}) AS (position, id)",
        "false AS is_member",
    )
    members = (
        dimensions[dim].selectExpr(str(position), dim.id, "true")
        for position, dim in enumerate(DIMENSIONS)
    )
    grouped = _union([references, *members]).groupBy("position", "id")
    reference_counts = grouped.agg(
        *aliased_columns(uses="count_if(NOT is_member)", listed="any(is_member)")
    )
    return reference_counts.where("uses > 0 AND (id IS NULL OR NOT listed)")


def find_orphan_keys(
    fact: DataFrame, dimensions: Mapping[Dimension, DataFrame]
) -> DataFrame:
    """Count the null and orphaned values in each of the fact's five foreign keys."""
    unmatched = _find_unmatched_keys(fact, dimensions)
    counts = unmatched.groupBy("position").agg(
        *aliased_columns(
            null_rows="sum(if(id IS NULL, uses, 0))",
            orphan_ids="count(id)",
            orphan_rows="sum(if(id IS NULL, 0, uses))",
        )
    )
    # Spark applies the rank limit within each partition before the shuffle.
    ranked = derive_columns(
        unmatched,
        rank="row_number() OVER (PARTITION BY position ORDER BY id NULLS LAST)",
    )
    smallest_ids = (
        ranked.where(f"rank <= {MAX_ORPHANS_SHOWN}")
        .groupBy("position")
        .agg(*aliased_columns(ids="collect_list(id)"))
    )
    foreign_keys = [
        {"position": position, "foreign_key": dimension.id}
        for position, dimension in enumerate(DIMENSIONS)
    ]
    return (
        create_literal_df(
            fact.sparkSession, foreign_keys, "position int, foreign_key string"
        )
        .join(counts.join(smallest_ids, "position"), "position", "left")
        .fillna(0)
        .selectExpr(
            "foreign_key",
            "null_rows",
            "orphan_ids",
            "orphan_rows",
            "coalesce(sort_array(ids), array()) AS smallest_ids",
            "null_rows = 0 AND orphan_rows = 0 AS passed",
        )
    )


def require_unique_records(records: DataFrame) -> None:
    """Raise ``IntegrityError`` if ``id_registro``, the join key for building facts, is null or duplicated."""
    violation = (
        records.groupBy("id_registro")
        .count()
        .where("count > 1 OR id_registro IS NULL")
        .sort("id_registro")
        .first()
    )
    if violation:
        raise IntegrityError(
            f"Each record needs an id_registro of its own, but {violation['count']} have {violation[0]}."
        )


def require_valid_keys(
    fact: DataFrame, dimensions: Mapping[Dimension, DataFrame]
) -> None:
    """Raise ``IntegrityError``, listing the offending keys, if any fact foreign key is null or orphaned."""
    if _find_unmatched_keys(fact, dimensions).isEmpty():
        return
    violations = (
        f"{row.foreign_key} ({row.null_rows} null, {row.orphan_rows} orphaned, first ids {row.smallest_ids})"
        for row in find_orphan_keys(fact, dimensions).where("NOT passed").collect()
    )
    raise IntegrityError(
        f"The fact has keys that point to no member: {'; '.join(violations)}"
    )


def summarize_tables(
    tables: Mapping[Table, DataFrame], /, **agg_exprs: str
) -> DataFrame:
    """Return one row per table: ``table_name`` and aggregates over each row's ``id``, ``all_ids`` and ``null_cells``."""
    summaries = []
    for table, df in tables.items():
        null_count_expr = " + ".join(
            f"int({column} IS NULL)" for column in table.columns
        )
        id_sum_expr = " + ".join(
            f"coalesce({column}, 0BD)"
            for column in table.columns
            if column.startswith("id_")
        )
        row_metrics = df.selectExpr(
            f"{table.id} AS id",
            f"{id_sum_expr} AS all_ids",
            f"{null_count_expr} AS null_cells",
        )
        summaries.append(
            row_metrics.select(
                *aliased_columns(table_name=f"'{table.name}'", **agg_exprs)
            )
        )
    return _union(summaries)

"""Clean and validate raw records, assigning a rejection reason to each invalid one.

``screen`` tags each record instead of splitting the feed, so accepted rows, rejected rows and
quality metrics all come from a single pass.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame

from cardmart.functions.sql import (
    derive_columns,
    aliased_columns,
    project,
    without_codegen,
)
from cardmart.functions.text import is_missing
from cardmart.operators.cleaning import mask_card_numbers, name_fixes, build_parse_exprs
from cardmart.operators.lookups import Lookups, key_column
from cardmart.operators.measures import (
    ALWAYS_COMPUTED,
    MEASURE_INPUTS,
    build_measure_exprs,
    cast_to_stored_type,
)
from cardmart.operators.numbering import number_rows_and_subset
from cardmart.rules import DEFAULT_RULES, Rules
from cardmart.schema import (
    FACT,
    FEED_COLUMNS,
    FIRST_SOURCE_ROW,
    MALFORMED_FIELDS,
    NAME_COLUMNS,
    OPTIONAL_CATALOGS,
    REQUIRED_CATALOGS,
    TRANSACTION_TYPES,
)

# Rejection reasons for quarantined records. The id column's name is appended to the last one.
REASON_MALFORMED = "El registro tiene más campos que el encabezado"
REASON_INCOMPLETE = "Faltan campos esenciales luego de la limpieza"
REASON_UNRESOLVED_PREFIX = "No se pudo homologar la llave requerida: "

IS_ACCEPTED = "motivo_rechazo IS NULL"
IS_REJECTED = "motivo_rechazo IS NOT NULL"
IS_MALFORMED = f"motivo_rechazo <=> '{REASON_MALFORMED}'"
# No field of a malformed record is reliable, so it counts as rejected during cleaning.
IS_INCOMPLETE = f"({IS_MALFORMED} OR motivo_rechazo <=> '{REASON_INCOMPLETE}')"

_ALWAYS_READ = (
    "nombre_cliente",
    "numero_tarjeta",
    "fecha_transaccion",
    "nombre_comercio",
    "categoria_comercio",
    "departamento",
    "ciudad",
    "monto_transaccion",
    "es_fraude",
)

# Names and labels are validated before normalization, so Spark can skip normalizing them when
# only the validation result is needed.
_IS_NAME_MISSING = " OR ".join(map(is_missing, NAME_COLUMNS))
_REQUIRED_COLUMNS = (
    "numero_enmascarado",
    "fecha_transaccion",
    *map(key_column, ("categoria_comercio", "departamento", "ciudad")),
    cast_to_stored_type("monto_transaccion"),
)


def _get_rejection_conditions(
    id_exprs: Mapping[str, str], columns: Sequence[str]
) -> dict[str, str]:
    """Map each rejection reason to its SQL condition, in order of precedence."""
    malformed_check = (
        {REASON_MALFORMED: f"{MALFORMED_FIELDS} IS NOT NULL"}
        if MALFORMED_FIELDS in columns
        else {}
    )
    is_missing_required = " OR ".join(
        ["_lacks_name", *(f"{expr} IS NULL" for expr in _REQUIRED_COLUMNS)]
    )
    lookup_checks = {
        REASON_UNRESOLVED_PREFIX + catalog.id: f"{id_exprs[catalog.id]} IS NULL"
        for catalog in REQUIRED_CATALOGS
    }
    return {**malformed_check, REASON_INCOMPLETE: is_missing_required, **lookup_checks}


def get_unneeded_columns(output_columns: Iterable[str]) -> list[str]:
    """Return the feed columns that are not needed for validation or for the cleaned ``output_columns``."""
    required_columns = {*_ALWAYS_READ, *output_columns}
    required_columns.update(
        catalog.feed_column
        for catalog in OPTIONAL_CATALOGS
        if catalog.id in required_columns
    )
    if required_columns & ({*MEASURE_INPUTS, *ALWAYS_COMPUTED} - {*_ALWAYS_READ}):
        required_columns.update(MEASURE_INPUTS)
    return [column for column in FEED_COLUMNS if column not in required_columns]


def keep_raw_record(feed_df: DataFrame) -> DataFrame:
    """Add the raw record as ``registro``, which ``screen`` retains for rejected rows, and ``campos`` if absent."""
    default_exprs = (
        {}
        if MALFORMED_FIELDS in feed_df.columns
        else {MALFORMED_FIELDS: "cast(NULL AS array<string>)"}
    )
    return derive_columns(
        feed_df, registro=f"struct({', '.join(FEED_COLUMNS)})", **default_exprs
    )


def screen(
    feed_df: DataFrame, lookups: Lookups, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Clean raw records, resolve their catalog ids and add ``motivo_rechazo``, which is null if accepted.

    The first failed check sets the reason: extra fields, a missing required field, then the category,
    quarter and city lookups. Columns listed by ``get_unneeded_columns`` may be absent, and additional
    columns pass through. Numeric values keep their full precision; ``accepted`` casts them to their
    storage types. Supports streaming DataFrames.
    """
    columns = feed_df.columns
    parse_exprs = build_parse_exprs(columns, rules)
    df = derive_columns(
        feed_df,
        **parse_exprs,
        **lookups.key_expressions(),
        _lacks_name=_IS_NAME_MISSING,
    )

    # Each additional projection would copy about forty columns, so the remaining steps share one.
    df, label_exprs = lookups.labels(df)
    df, id_exprs = lookups.ids(df)
    rejection_conditions = _get_rejection_conditions(id_exprs, columns)
    when_clauses = " ".join(
        f"WHEN {condition} THEN '{reason}'"
        for reason, condition in rejection_conditions.items()
    )
    output_exprs = {
        **name_fixes(rules),
        **label_exprs,
        **id_exprs,
        "motivo_rechazo": without_codegen(f"CASE {when_clauses} END"),
    }
    if set(MEASURE_INPUTS) <= set(columns):
        output_exprs |= build_measure_exprs(rules)
    if "registro" in columns:
        # Outside CASE branches, Spark evaluates each id lookup once for all the columns that use it.
        output_exprs["registro"] = (
            f"if({' OR '.join(rejection_conditions.values())}, registro, NULL)"
        )
    return project(
        df,
        [column for column in (*columns, *parse_exprs) if column != "numero_tarjeta"],
        **output_exprs,
    )


def select_with_stored_types(
    screened_df: DataFrame, columns: Iterable[str] | None = None
) -> DataFrame:
    """Select the given columns (all by default), casting numeric ones to their warehouse storage types."""
    return screened_df.selectExpr(
        *(
            f"{cast_to_stored_type(column)} AS {column}"
            for column in columns or screened_df.columns
        )
    )


def accepted(
    screened_df: DataFrame, columns: Iterable[str] = tuple(TRANSACTION_TYPES)
) -> DataFrame:
    """Return the accepted records cast to their storage types. Duplicates are not removed."""
    return select_with_stored_types(screened_df.where(IS_ACCEPTED), columns)


def rejected(screened_df: DataFrame) -> DataFrame:
    """Return the rejected records cast to their storage types, with masked card numbers."""
    return mask_card_numbers(select_with_stored_types(screened_df.where(IS_REJECTED)))


def number_records(
    staged_df: DataFrame, first_fact_id: int = 1
) -> tuple[DataFrame, DataFrame]:
    """Return the fact id of each accepted ``id_registro``, and the rejects with their source row as ``fila_origen``.

    Both outputs share one sort. Accepted records carry only their id through it and rejected records
    carry all their values, so no join is needed. ``staged_df`` must be a materialized table of
    screened records.
    """
    value_columns = ", ".join(
        column for column in staged_df.columns if column != "id_registro"
    )
    records_df = staged_df.selectExpr(
        "id_registro", f"if({IS_REJECTED}, struct({value_columns}), NULL) AS reject"
    )
    numbered_df = number_rows_and_subset(records_df, ["id_registro"], "reject IS NULL")
    fact_ids_df = numbered_df.selectExpr(
        "id_registro", f"chosen_number + {first_fact_id}L AS {FACT.id}"
    )
    rejects_df = numbered_df.selectExpr(
        "id_registro", f"number + {FIRST_SOURCE_ROW} AS fila_origen", "reject.*"
    )
    return fact_ids_df.where(f"{FACT.id} IS NOT NULL"), rejected(rejects_df)


def quality_metrics(
    screened_df: DataFrame, group_by: Sequence[str] = (), /, **extra_aggregates: str
) -> DataFrame:
    """Compute the seven data quality counters and any ``extra_aggregates``, overall or per group."""
    aggregates = aliased_columns(
        registros_entrada="count(*)",
        registros_validos_post_limpieza=f"count_if(NOT {IS_INCOMPLETE})",
        registros_rechazados_limpieza=f"count_if({IS_INCOMPLETE})",
        registros_validos_post_lookups=f"count_if({IS_ACCEPTED})",
        registros_rechazados_lookup=f"count_if({IS_REJECTED} AND NOT {IS_INCOMPLETE})",
        registros_rechazados_total=f"count_if({IS_REJECTED})",
        registros_finales_para_carga=f"count_if({IS_ACCEPTED})",
        **extra_aggregates,
    )
    return screened_df.groupBy(*group_by).agg(*aggregates)

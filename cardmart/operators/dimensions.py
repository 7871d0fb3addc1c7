"""Dimensional modelling: assign surrogate keys, build the fact table and denormalize the star schema.

Both sides of every join here are stored tables, so Spark has size statistics for them. It broadcasts
only the small ones and can split partitions skewed by a hot customer, card or merchant in the others.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import expr

from cardmart.functions.sql import derive_columns, aliased_columns, project
from cardmart.operators.cleaning import mask_card_numbers
from cardmart.operators.numbering import number_rows
from cardmart.schema import (
    CATALOGS,
    DIMENSIONS,
    FACT,
    FACT_YEAR,
    KEY_BUCKET,
    MEASURES,
    POSITION_COLUMNS,
    PROVINCES,
    QUARTERS,
    Dimension,
    Table,
)
from cardmart.scratch import materialize, materialize_ids

# Maximum number of members, across all dimensions, that the driver may collect for one job's broadcast joins.
BROADCAST_MEMBERS = 500_000
# Maximum total size of their hash tables. The driver also holds the collected rows and a serialized copy.
BROADCAST_BYTES = 32 << 20
# Hash table overhead per member and per field, excluding string data.
_ENTRY_BYTES, _FIELD_BYTES = 64, 8

FLAT_COLUMNS = (
    "id_transaccion",
    "nombre_cliente",
    "genero",
    "fecha_nacimiento",
    "ingresos_mensuales",
    "score_crediticio",
    "estado_civil",
    "profesion",
    "sector",
    "numero_enmascarado",
    "tipo_tarjeta",
    "fecha_emision",
    "fecha_vencimiento",
    "limite_credito",
    "tasa_interes",
    "categoria_tarjeta",
    "nivel_beneficio",
    "fecha_transaccion",
    "numero_trimestre",
    "nombre_comercio",
    "categoria_comercio",
    "tipo_gasto",
    "ciudad",
    "departamento",
    "pais",
    *MEASURES,
)


def _join_members(
    rows: DataFrame,
    members: DataFrame,
    key: Mapping[str, str],
    how: str,
    *member_columns: str,
) -> DataFrame:
    """Null-safe join on a natural key. ``key`` maps columns of ``members`` to columns of ``rows``."""
    members = members.selectExpr(
        *member_columns, *(f"{column} AS _{column}" for column in key)
    )
    join_condition = " AND ".join(
        f"{source} <=> _{column}" for column, source in key.items()
    )
    return rows.join(members, expr(join_condition), how).drop(
        *(f"_{column}" for column in key)
    )


def _estimate_broadcast_size(members: DataFrame) -> Row:
    """Return the members' estimated join hash table size (``bytes``) and their row count (``number``)."""
    string_sizes = (
        f"coalesce(octet_length(`{column}`), 0)"
        for column, dtype in members.dtypes
        if dtype == "string"
    )
    row_size = " + ".join(
        [f"{_ENTRY_BYTES + _FIELD_BYTES * len(members.columns)}L", *string_sizes]
    )
    return members.agg(
        *aliased_columns(bytes=f"coalesce(sum({row_size}), 0)", number="count(*)")
    ).first()


def limit_broadcasts(
    members: Mapping[Dimension, DataFrame],
) -> dict[Dimension, DataFrame]:
    """Add a sort-merge join hint to the largest dimensions until the rest fit within the broadcast limits.

    Sizes come from row counts and string lengths, since compressed file size is a poor proxy for driver memory.
    """
    sizes = {
        dim: _estimate_broadcast_size(df)
        for dim, df in members.items()
        if KEY_BUCKET in dim.partition_by
    }
    hinted = dict(members)
    total_bytes = 0
    total_rows = 0
    for dimension in sorted(sizes, key=sizes.get):
        total_bytes = total_bytes + sizes[dimension].bytes
        total_rows = total_rows + sizes[dimension].number
        if total_bytes > BROADCAST_BYTES or total_rows > BROADCAST_MEMBERS:
            hinted[dimension] = members[dimension].hint("merge")
    return hinted


@dataclass(frozen=True)
class StoredMembers:
    """The state of a stored table that surrogate key assignment needs.

    Attributes:
        last_id: The highest surrogate key assigned so far.
        near: Takes a DataFrame of natural keys and returns a superset of the stored rows that match them.
    """

    last_id: int
    near: Callable[[DataFrame], DataFrame]

    @classmethod
    def unindexed(cls, last_id: int, rows: DataFrame) -> StoredMembers:
        """Create an instance whose lookups require a full scan of ``rows``."""
        return cls(last_id, lambda _: rows)


def assign_surrogate_keys(
    members: DataFrame,
    id_column: str,
    natural_key: Sequence[str],
    stored: StoredMembers | None = None,
    size: int = 0,
) -> DataFrame:
    """Assign surrogate keys to members and flag those not yet stored with ``is_new``.

    An existing member keeps its id, or its highest id if it is stored more than once. Only new members are
    sorted: they get consecutive ids after the last assigned id, in ``first_id`` order. Pass the member count
    as ``size`` when there may be too many to broadcast.
    """
    if stored is None:
        return derive_columns(
            number_rows(members, ["first_id"], id_column), is_new="true"
        )
    # With the incoming members on the right, Spark can broadcast a small delivery and just scan the stored rows.
    incoming = members.hint("merge") if size > BROADCAST_MEMBERS else members
    existing = _join_members(
        stored.near(members),
        incoming,
        {column: column for column in natural_key},
        "left_semi",
    )
    combined = members.unionByName(
        existing.select(*natural_key, id_column), allowMissingColumns=True
    )
    agg_exprs = {
        column: f"max({column})"
        for column in combined.columns
        if column not in natural_key
    }
    merged = materialize(
        combined.groupBy(*natural_key).agg(
            *aliased_columns(**agg_exprs, is_new=f"count({id_column}) = 0")
        )
    )
    new_members = number_rows(
        merged.where("is_new"), ["first_id"], id_column, stored.last_id + 1
    )
    return derive_columns(new_members, is_new="true").unionByName(
        derive_columns(merged.where("NOT is_new"), is_new="false")
    )


def find_members(
    transactions: DataFrame, dimension: Dimension, stored: StoredMembers | None = None
) -> DataFrame:
    """Extract a dimension's distinct members from the transactions, with ids in order of first appearance.

    Returns the dimension's stored columns and ``is_new``; see ``assign_surrogate_keys``.
    """
    key = {column: dimension.source(column) for column in dimension.natural_key}
    first_values = {
        column: f"min_by({column}, id_registro)" for column in dimension.first_seen
    }
    members = transactions.groupBy(*aliased_columns(**key)).agg(
        *aliased_columns(first_id="min(id_registro)", **first_values)
    )
    member_count = 0
    if stored is not None and KEY_BUCKET in dimension.partition_by:
        # Spark estimates size as a fraction of the wide transactions table, so it could broadcast a million members.
        members = materialize_ids(members, transactions.count())
        member_count = members.count()
    members_with_ids = assign_surrogate_keys(
        members, dimension.id, dimension.natural_key, stored, member_count
    )
    select_exprs = (
        f"{dimension.computed.get(column, column)} AS {column}"
        for column in dimension.stored_columns
    )
    return members_with_ids.selectExpr(*select_exprs, "is_new")


def build_dimension(transactions: DataFrame, dimension: Dimension) -> DataFrame:
    """Build a dimension from scratch and return its published columns."""
    return find_members(transactions, dimension).select(*dimension.columns)


def attach_surrogate_key(
    transactions: DataFrame, dimension: Dimension, members: DataFrame
) -> DataFrame:
    """Add the dimension's surrogate key to each transaction without dropping or duplicating rows."""
    key = {column: dimension.source(column) for column in dimension.natural_key}
    return _join_members(transactions, members, key, "left", dimension.id)


def resolve_keys(
    transactions: DataFrame, members: Mapping[Dimension, DataFrame]
) -> DataFrame:
    """Return each transaction's ``id_registro`` with its five surrogate keys.

    The joins carry only natural keys. The widest is joined first, and each is pruned as soon as its id is resolved.
    """
    members = limit_broadcasts(members)
    for dimension in DIMENSIONS:
        transactions = attach_surrogate_key(transactions, dimension, members[dimension])
    return transactions.select(
        "id_registro", *(dimension.id for dimension in DIMENSIONS)
    )


def build_fact(
    transactions: DataFrame, keys: DataFrame, fact_ids: DataFrame
) -> DataFrame:
    """Build one fact row per transaction, including duplicates. All three inputs are unique on ``id_registro``.

    All three grow with the feed, so none is broadcast. Spark estimates a projection's size from its
    share of the table's declared row width, and would mistake many millions of fact ids for a small table.
    """
    keys = keys.hint("merge")
    fact_ids = fact_ids.hint("merge")
    measures = project(
        transactions,
        (*POSITION_COLUMNS, *MEASURES),
        **{FACT_YEAR: "year(fecha_transaccion)"},
    )
    return (
        measures.join(keys, "id_registro")
        .join(fact_ids, "id_registro")
        .selectExpr(*FACT.stored_columns)
    )


def get_latest_members(
    transactions: DataFrame, key: Sequence[str], attributes: Sequence[str]
) -> DataFrame:
    """Return one row per key with ``first_id`` and the attributes of its latest transaction, including nulls."""
    latest_expr = f"max_by(struct({', '.join(attributes)}), id_registro)"
    members = transactions.groupBy(*key).agg(
        *aliased_columns(first_id="min(id_registro)", latest=latest_expr)
    )
    return members.select(*key, "latest.*", "first_id")


def join_dimensions(
    tables: Mapping[Table, DataFrame], dimensions: Sequence[Dimension] = DIMENSIONS
) -> DataFrame:
    """Join the fact table to its dimensions, aliasing their columns to the transaction column names.

    A large dimension is never broadcast, even if few of its columns are used downstream.
    """
    df = tables[FACT].selectExpr(*FACT.stored_columns)
    for dimension, members in limit_broadcasts(
        {dim: tables[dim] for dim in dimensions}
    ).items():
        select_exprs = (
            f"{column} AS {dimension.source(column)}"
            for column in dimension.stored_columns
        )
        df = df.join(members.selectExpr(*select_exprs), dimension.id, "left")
    return df


def get_stored_transactions(
    tables: Mapping[Table, DataFrame], dimensions: Sequence[Dimension] = DIMENSIONS
) -> DataFrame:
    """Return the warehouse data in the analytics input schema, which avoids cleaning the feed again.

    Senders may restart record numbering with each delivery, so the fact id is used as ``id_registro``.
    """
    return derive_columns(join_dimensions(tables, dimensions), id_registro=FACT.id)


def flatten(tables: Mapping[Table, DataFrame], *, mask: bool = True) -> DataFrame:
    """Denormalize the fact table with its five dimensions and seven catalogs, giving one labelled row per fact.

    Labels come from the catalogs. A row with a missing optional id is kept with null labels.
    """
    df = join_dimensions(tables)
    # Join provinces last, because their join key comes from the cities catalog.
    for catalog in sorted(CATALOGS, key=lambda catalog: catalog is PROVINCES):
        catalog_df = tables[catalog]
        if catalog is not QUARTERS:
            catalog_df = catalog_df.withColumnRenamed(
                catalog.label, catalog.feed_column
            )
        df = df.join(catalog_df, catalog.id, "left")
    df = df.select(*FLAT_COLUMNS)
    return mask_card_numbers(df) if mask else df

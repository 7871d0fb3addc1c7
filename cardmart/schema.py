"""Schemas of the raw feed, the manually maintained catalogs and the warehouse tables.

Column names are in Spanish because they are part of the data contract with upstream producers and
downstream consumers. See the README for a glossary.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field

# The placeholder for missing labels in reports, and the status of an approved purchase.
UNKNOWN = "Desconocido"
APPROVED = "Aprobada"

EXACT_DECIMAL = "decimal(24,6)"
MONEY = "decimal(14,2)"

# Lineage columns: the record's position in the feed and its batch date.
POSITION_COLUMNS = ("id_registro", "fecha_lote")

# Source row numbers follow the spreadsheet convention: the header is row 1.
FIRST_SOURCE_ROW = 2

# Column holding all fields of a CSV record that has more fields than its header; null otherwise.
MALFORMED_FIELDS = "campos"

# Raw feed columns, all strings, in source order.
FEED_COLUMNS = (
    "nombre_cliente",
    "genero",
    "fecha_nacimiento",
    "ingresos_mensuales",
    "score_crediticio",
    "estado_civil",
    "profesion",
    "numero_tarjeta",
    "tipo_tarjeta",
    "fecha_emision",
    "fecha_vencimiento",
    "limite_credito",
    "tasa_interes",
    "categoria_tarjeta",
    "fecha_transaccion",
    "nombre_comercio",
    "categoria_comercio",
    "departamento",
    "ciudad",
    "monto_transaccion",
    "interes_generado",
    "descuento_aplicado",
    "impuesto",
    "cuotas",
    "saldo_anterior",
    "saldo_posterior",
    "puntos_generados",
    "cashback",
    "es_fraude",
    "estado_transaccion",
    "canal_transaccion",
)

# Feed columns grouped by how they are cleaned.
NAME_COLUMNS = ("nombre_cliente", "nombre_comercio")
LABEL_COLUMNS = (
    "genero",
    "estado_civil",
    "profesion",
    "tipo_tarjeta",
    "categoria_tarjeta",
    "categoria_comercio",
    "departamento",
    "ciudad",
    "estado_transaccion",
    "canal_transaccion",
)
NUMBER_COLUMNS = (
    "ingresos_mensuales",
    "score_crediticio",
    "limite_credito",
    "tasa_interes",
    "monto_transaccion",
    "interes_generado",
    "descuento_aplicado",
    "impuesto",
    "cuotas",
    "saldo_anterior",
    "saldo_posterior",
    "puntos_generados",
    "cashback",
)
DATE_COLUMNS = (
    "fecha_nacimiento",
    "fecha_emision",
    "fecha_vencimiento",
    "fecha_transaccion",
)

# A record is rejected if any of these is null after cleaning.
NOT_NULL_COLUMNS = (
    "nombre_cliente",
    "numero_enmascarado",
    "fecha_transaccion",
    "nombre_comercio",
    "categoria_comercio",
    "departamento",
    "ciudad",
    "monto_transaccion",
)

# Fact table measures and attributes, with their storage types.
MEASURES = {
    "monto_transaccion": MONEY,
    "interes_generado": MONEY,
    "descuento_aplicado": MONEY,
    "impuesto": MONEY,
    "monto_total": MONEY,
    "cuotas": "int",
    "saldo_anterior": MONEY,
    "saldo_posterior": MONEY,
    "pago_minimo": MONEY,
    "puntos_generados": "int",
    "cashback": MONEY,
    "es_fraude": "int",
    "estado_transaccion": "string",
    "canal_transaccion": "string",
}

# Schema of a transaction after cleaning, casting and catalog lookups.
TRANSACTION_TYPES = {
    "id_registro": "bigint",
    "fecha_lote": "date",
    "nombre_cliente": "string",
    "genero": "string",
    "fecha_nacimiento": "date",
    "ingresos_mensuales": MONEY,
    "score_crediticio": "int",
    "estado_civil": "string",
    "profesion": "string",
    "numero_enmascarado": "string",
    "tipo_tarjeta": "string",
    "fecha_emision": "date",
    "fecha_vencimiento": "date",
    "limite_credito": MONEY,
    "tasa_interes": "decimal(8,4)",
    "categoria_tarjeta": "string",
    "fecha_transaccion": "date",
    "nombre_comercio": "string",
    "comercio_key": "string",
    "categoria_comercio": "string",
    "departamento": "string",
    "ciudad": "string",
    **MEASURES,
    "id_estado_civil": "bigint",
    "id_profesion": "bigint",
    "id_categoria_tarjeta": "bigint",
    "id_categoria_comercio": "bigint",
    "id_trimestre": "bigint",
    "id_ciudad": "bigint",
}

# Numeric columns that are computed at full precision and then downcast to their storage type.
NARROWED_COLUMNS = (*NUMBER_COLUMNS, "monto_total", "pago_minimo")

# The category is part of the key, so the same name in two categories counts as two merchants.
MERCHANT_KEY_COLUMNS = ("comercio_key", "id_categoria_comercio")


def to_ddl(columns: Mapping[str, str]) -> str:
    """Convert a mapping of column names to types into a Spark DDL schema string."""
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())


def _get_column_types(names: Iterable[str]) -> dict[str, str]:
    return {name: TRANSACTION_TYPES[name] for name in names}


FEED_SCHEMA = to_ddl(
    {**_get_column_types(POSITION_COLUMNS), **dict.fromkeys(FEED_COLUMNS, "string")}
)


@dataclass(frozen=True, eq=False)
class Table:
    """A warehouse table definition.

    Attributes:
        name: Table name in the warehouse.
        columns: Published columns and their types. The first is the primary key.
        bookkeeping: Internal columns that are stored for use by loads and excluded from exports.
        partition_by: Partition columns for the files written by each load.
    """

    name: str
    columns: Mapping[str, str]
    bookkeeping: Mapping[str, str] = field(default_factory=dict)
    partition_by: tuple[str, ...] = ()

    @property
    def id(self) -> str:
        """The primary key column."""
        return next(iter(self.columns))

    @property
    def stored_columns(self) -> dict[str, str]:
        """All stored columns, both published and internal."""
        return {**self.columns, **self.bookkeeping}


@dataclass(frozen=True, eq=False)
class Catalog(Table):
    """A manually maintained lookup table of IDs and labels.

    Attributes:
        feed_column: The feed column whose labels this catalog lists, if any.
        scope: The column within which labels must be unique; None if they are unique across the table.
    """

    feed_column: str | None = None
    scope: str | None = None

    @property
    def label(self) -> str:
        """The second column, used as the lookup key."""
        return list(self.columns)[1]

    @property
    def detail(self) -> str | None:
        """The third column, if there is one."""
        return next(iter(list(self.columns)[2:]), None)


@dataclass(frozen=True, eq=False)
class Dimension(Table):
    """A dimension table derived from the transactions.

    Attributes:
        natural_key: Columns that identify a member, compared with null-safe equality.
        first_seen: Columns that keep the value from the member's first transaction.
        computed: Columns derived from the natural key, as SQL expressions.
        renamed: Mapping of dimension column names to transaction column names, where they differ.
    """

    natural_key: tuple[str, ...] = ()
    first_seen: tuple[str, ...] = ()
    computed: Mapping[str, str] = field(default_factory=dict)
    renamed: Mapping[str, str] = field(default_factory=dict)

    def source(self, column: str) -> str:
        """Return the transaction column name for a dimension column."""
        return self.renamed.get(column, column)

    @property
    def sources(self) -> tuple[str, ...]:
        """The transaction columns used to build this dimension."""
        return tuple(map(self.source, self.natural_key + self.first_seen))


PROVINCES = Catalog(
    "dim_departamento",
    {"id_departamento": "bigint", "nombre_departamento": "string", "pais": "string"},
    feed_column="departamento",
    scope="pais",
)
CITIES = Catalog(
    "dim_ciudad",
    {"id_ciudad": "bigint", "nombre_ciudad": "string", "id_departamento": "bigint"},
    feed_column="ciudad",
    scope="id_departamento",
)
MARITAL_STATUSES = Catalog(
    "dim_estado_civil",
    {"id_estado_civil": "bigint", "descripcion": "string"},
    feed_column="estado_civil",
)
PROFESSIONS = Catalog(
    "dim_profesion",
    {"id_profesion": "bigint", "nombre": "string", "sector": "string"},
    feed_column="profesion",
)
CARD_TIERS = Catalog(
    "dim_categoria_tarjeta",
    {
        "id_categoria_tarjeta": "bigint",
        "nombre_categoria": "string",
        "nivel_beneficio": "string",
    },
    feed_column="categoria_tarjeta",
)
MERCHANT_CATEGORIES = Catalog(
    "dim_categoria_comercio",
    {
        "id_categoria_comercio": "bigint",
        "nombre_categoria": "string",
        "tipo_gasto": "string",
    },
    feed_column="categoria_comercio",
)
QUARTERS = Catalog(
    "dim_trimestre",
    {"id_trimestre": "bigint", "numero_trimestre": "int", "descripcion": "string"},
)

# Configured synonyms: each row maps a feed column and a match key to a canonical label.
SYNONYMS = Table(
    "sinonimos", {"columna": "string", "variante": "string", "etiqueta": "string"}
)

# In load order: provinces must precede the cities that reference them.
CATALOGS = (
    PROVINCES,
    CITIES,
    MARITAL_STATUSES,
    PROFESSIONS,
    CARD_TIERS,
    MERCHANT_CATEGORIES,
    QUARTERS,
)
LABEL_CATALOGS = tuple(catalog for catalog in CATALOGS if catalog.feed_column)

# A failed lookup in an optional catalog does not reject the record. Required catalogs are listed
# in the order in which their lookup failures are reported.
OPTIONAL_CATALOGS = (MARITAL_STATUSES, PROFESSIONS, CARD_TIERS)
REQUIRED_CATALOGS = (MERCHANT_CATEGORIES, QUARTERS, CITIES)

_CUSTOMER_ATTRIBUTES = (
    "genero",
    "fecha_nacimiento",
    "ingresos_mensuales",
    "score_crediticio",
    "id_estado_civil",
    "id_profesion",
)
CARD_ATTRIBUTES = (
    "tipo_tarjeta",
    "fecha_emision",
    "fecha_vencimiento",
    "limite_credito",
    "tasa_interes",
    "id_categoria_tarjeta",
)

# Dimensions that grow with the feed are partitioned by a hash of their natural key.
KEY_BUCKET = "bucket"

CUSTOMERS = Dimension(
    "dim_cliente",
    {
        "id_cliente": "bigint",
        "nombre": "string",
        **_get_column_types(_CUSTOMER_ATTRIBUTES),
    },
    partition_by=(KEY_BUCKET,),
    natural_key=("nombre", *_CUSTOMER_ATTRIBUTES),
    renamed={"nombre": "nombre_cliente"},
)
CARDS = Dimension(
    "dim_tarjeta",
    {
        "id_tarjeta": "bigint",
        "numero_enmascarado": "string",
        **_get_column_types(CARD_ATTRIBUTES),
    },
    partition_by=(KEY_BUCKET,),
    natural_key=("numero_enmascarado", *CARD_ATTRIBUTES),
)
DATES = Dimension(
    "dim_tiempo",
    {
        "id_tiempo": "bigint",
        "fecha": "date",
        "dia": "int",
        "mes": "int",
        "anio": "int",
        "id_trimestre": "bigint",
    },
    natural_key=("fecha",),
    first_seen=("id_trimestre",),
    computed={"dia": "day(fecha)", "mes": "month(fecha)", "anio": "year(fecha)"},
    renamed={"fecha": "fecha_transaccion"},
)
MERCHANTS = Dimension(
    "dim_comercio",
    {
        "id_comercio": "bigint",
        "nombre_comercio": "string",
        "id_categoria_comercio": "bigint",
    },
    bookkeeping={"comercio_key": "string"},
    partition_by=(KEY_BUCKET,),
    natural_key=MERCHANT_KEY_COLUMNS,
    first_seen=("nombre_comercio",),
)
LOCATIONS = Dimension(
    "dim_ubicacion",
    {"id_ubicacion": "bigint", "id_ciudad": "bigint"},
    natural_key=("id_ciudad",),
)
DIMENSIONS = (CUSTOMERS, CARDS, DATES, MERCHANTS, LOCATIONS)

# Sequence number of the warehouse load that wrote each row, starting at 1.
LOAD_NUMBER = "load_number"

FACT_YEAR = "anio_transaccion"
FACT = Table(
    "fact_transaccion_tarjeta",
    {
        "id_transaccion": "bigint",
        **{dimension.id: "bigint" for dimension in DIMENSIONS},
        **MEASURES,
    },
    bookkeeping={**_get_column_types(POSITION_COLUMNS), FACT_YEAR: "int"},
    partition_by=(FACT_YEAR,),
)

DERIVED_TABLES = (*DIMENSIONS, FACT)
WAREHOUSE_TABLES = (*CATALOGS, *DERIVED_TABLES)

PRIMARY_KEY = "primary_key"
UNIQUE = "unique"
FOREIGN_KEY = "foreign_key"


@dataclass(frozen=True)
class KeyConstraint:
    """A primary key, unique or foreign key constraint. A foreign key references the primary key of ``parent``."""

    table: Table
    kind: str
    columns: tuple[str, ...]
    parent: Table | None = None


def _get_key_constraints(table: Table) -> Iterator[KeyConstraint]:
    primary_key, *other_columns = table.columns
    yield KeyConstraint(table, PRIMARY_KEY, (primary_key,))
    if table not in (CUSTOMERS, CARDS, FACT):
        yield KeyConstraint(
            table,
            UNIQUE,
            tuple(other_columns[: 2 if table in (PROVINCES, CITIES, MERCHANTS) else 1]),
        )
    yield from (
        KeyConstraint(table, FOREIGN_KEY, (parent.id,), parent)
        for parent in WAREHOUSE_TABLES
        if parent.id in other_columns
    )


# Each primary key precedes the foreign keys that reference it.
KEY_CONSTRAINTS = tuple(
    constraint
    for table in WAREHOUSE_TABLES
    for constraint in _get_key_constraints(table)
)

# Rejected records. ``registro`` holds the raw record so that it can be replayed.
QUARANTINE = Table(
    "registros_rechazados",
    {
        "id_registro": "bigint",
        "fila_origen": "bigint",
        "motivo_rechazo": "string",
        **_get_column_types(NOT_NULL_COLUMNS),
    },
    bookkeeping={
        "fecha_lote": "date",
        "registro": f"struct<{to_ddl(dict.fromkeys(FEED_COLUMNS, 'string'))}>",
        MALFORMED_FIELDS: "array<string>",
    },
)

QUALITY_COUNTERS = (
    "registros_entrada",
    "registros_validos_post_limpieza",
    "registros_rechazados_limpieza",
    "registros_validos_post_lookups",
    "registros_rechazados_lookup",
    "registros_rechazados_total",
    "registros_finales_para_carga",
)

# One row per completed load, with its data quality counters.
LOADS = Table(
    "cargas", {"load_id": "string", **dict.fromkeys(QUALITY_COUNTERS, "bigint")}
)

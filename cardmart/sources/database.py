"""Read and write the warehouse tables in a relational database over JDBC."""

from __future__ import annotations

import logging
from collections import defaultdict
from collections.abc import Iterable, Mapping
from contextlib import closing
from dataclasses import dataclass, field
from functools import partial

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

from cardmart.errors import IntegrityError, MissingInputError
from cardmart.functions.sql import create_literal_df, derive_columns
from cardmart.schema import (
    CITIES,
    DERIVED_TABLES,
    FACT,
    FOREIGN_KEY,
    KEY_CONSTRAINTS,
    LOAD_NUMBER,
    LOADS,
    PRIMARY_KEY,
    PROVINCES,
    UNIQUE,
    WAREHOUSE_TABLES,
    Catalog,
    KeyConstraint,
    Table,
    to_ddl,
)
from cardmart.session import run_concurrently

log = logging.getLogger(__name__)

URL_SETTING = "spark.cardmart.jdbc.url"
USER_SETTING = "spark.cardmart.jdbc.user"
PASSWORD_SETTING = "spark.cardmart.jdbc.password"
CONNECTIONS_SETTING = "spark.cardmart.jdbc.connections"

DEFAULT_CONNECTIONS = 8
_MAX_LOAD_ATTEMPTS = 3

# Parent tables come before the tables that reference them.
_TABLES = (*WAREHOUSE_TABLES, LOADS)
# Constraints that every load satisfies, regardless of the catalog contents.
_LOAD_CONSTRAINTS = [
    key
    for key in KEY_CONSTRAINTS
    if key.table is FACT or key.kind == PRIMARY_KEY and key.table in DERIVED_TABLES
]

# Text is stored untruncated, in a type that databases cannot index. Unique constraints therefore use a
# generated column: a hash if the database supports one, and otherwise a copy of any text up to this length.
# Rows with longer or null text get their id in that column, so they never collide with another row.
_MAX_TEXT_COPY_LENGTH = 4000
_TEXT_COPY_DDL = """VARCHAR({most}) GENERATED ALWAYS AS (
    CASE WHEN LENGTH({text}) <= {most} THEN CAST({text} AS VARCHAR({most})) ELSE ' ' || CAST({id} AS CHAR(20)) END)"""
_TEXT_DIGEST_DDL = {
    "mysql": "BINARY(32) GENERATED ALWAYS AS (UNHEX(SHA2({text}, 256)))",
    "postgresql": "TEXT GENERATED ALWAYS AS (md5({text})) STORED",
}


def _get_column_types(table: Table) -> dict[str, str]:
    return (
        {**table.columns, LOAD_NUMBER: "int"}
        if table in (FACT, LOADS)
        else dict(table.columns)
    )


def _cast_to_table_schema(df: DataFrame, table: Table) -> DataFrame:
    """Select and cast the table's columns. Data loaded by other tools has no load number and counts as load 1."""
    df = df if LOAD_NUMBER in df.columns else derive_columns(df, **{LOAD_NUMBER: "1"})
    return df.selectExpr(
        *(
            f"CAST({column} AS {dtype}) AS {column}"
            for column, dtype in _get_column_types(table).items()
        )
    )


def _fetch_rows(result_set: JavaObject, *columns: str) -> list[tuple]:
    """Fetch the given columns from a small JDBC result set and close it."""
    with closing(result_set):
        return [
            tuple(map(result_set.getObject, columns))
            for _ in iter(result_set.next, False)
        ]


@dataclass(frozen=True)
class Database:
    """A database whose JDBC driver is on Spark's classpath.

    Attributes:
        spark: The session to read and write with.
        url: The JDBC URL.
        properties: Connection properties, such as ``user`` and ``password``.
        batch_size: Rows per insert batch.
        connections: Maximum number of connections per table read or write.
    """

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    batch_size: int = 1000
    connections: int = DEFAULT_CONNECTIONS

    @classmethod
    def in_process(cls, spark: SparkSession, name: str = "cardmart") -> Database:
        """Return an in-memory Derby database for trial runs. It opens no port, so only this process can access it."""
        if spark.sparkContext.master.partition("[")[0] != "local":
            raise MissingInputError(
                f"Set {URL_SETTING} to a database that every executor can reach."
            )
        spark._jvm.System.setProperty(
            "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
        )
        return cls(spark, f"jdbc:derby:memory:{name};create=true")

    @classmethod
    def from_settings(
        cls, spark: SparkSession, fallback_name: str = "cardmart"
    ) -> Database:
        """Return the database set in the Spark config, or an in-process one named ``fallback_name`` if none is set."""
        url = spark.conf.get(URL_SETTING, None)
        if url is None:
            return cls.in_process(spark, fallback_name)
        credentials = {
            "user": spark.conf.get(USER_SETTING, None),
            "password": spark.conf.get(PASSWORD_SETTING, None),
        }
        properties = {
            name: value for name, value in credentials.items() if value is not None
        }
        return cls(
            spark,
            url,
            properties,
            connections=int(
                spark.conf.get(CONNECTIONS_SETTING, None) or DEFAULT_CONNECTIONS
            ),
        )

    @property
    def _product(self) -> str:
        return self.url.split(":")[1]

    def _load(self, **options: object) -> DataFrame:
        return (
            self.spark.read.format("jdbc")
            .options(url=self.url, **self.properties, **options)
            .load()
        )

    def _save(self, table: Table, df: DataFrame | None, mode: str) -> None:
        """Write ``df``, or an empty table if it is ``None``. Each task commits separately."""
        if df is None:
            # Spark declares a column NOT NULL if its expression is non-nullable, which a primary key requires.
            non_null_columns = {table.id: "0L"} if table in DERIVED_TABLES else {}
            df = derive_columns(
                create_literal_df(self.spark, [], to_ddl(_get_column_types(table))),
                **non_null_columns,
            )
        write_options = {
            "batchsize": self.batch_size,
            "numPartitions": self.connections,
            "truncate": True,
        }
        writer = (
            df.selectExpr(*_get_column_types(table)).write.format("jdbc").mode(mode)
        )
        writer.options(
            url=self.url, dbtable=table.name, **self.properties, **write_options
        ).save()

    def _connect(self) -> closing[JavaObject]:
        java = self.spark._jvm.java
        properties = java.util.Properties()
        properties.putAll(dict(self.properties))
        return closing(java.sql.DriverManager.getConnection(self.url, properties))

    def _transact(self, statements: Iterable[str]) -> None:
        with self._connect() as connection:
            connection.setAutoCommit(False)
            try:
                for statement in statements:
                    connection.createStatement().executeUpdate(statement)
                connection.commit()
            except Exception:
                connection.rollback()
                raise

    def _quoted(self, *columns: str) -> str:
        """Return a comma-separated column list, quoted as Spark quoted it when creating the table."""
        dialect = self.spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url)
        return ", ".join(map(dialect.quoteIdentifier, columns))

    def _described(
        self, table: Table, method_name: str, args: tuple, *columns: str
    ) -> list[tuple]:
        """Call a JDBC ``DatabaseMetaData`` method for a table and return the given result columns."""
        with self._connect() as connection:
            metadata = connection.getMetaData()
            table_name = (
                table.name.upper()
                if metadata.storesUpperCaseIdentifiers()
                else table.name
            )
            result_set = getattr(metadata, method_name)(
                connection.getCatalog(), connection.getSchema(), table_name, *args
            )
            return _fetch_rows(result_set, *columns)

    def columns(self, table: Table) -> list[str]:
        """Return the table's column names in the database, or an empty list if it does not exist."""
        return [
            name
            for (name,) in self._described(table, "getColumns", ("%",), "COLUMN_NAME")
        ]

    def enforces(self, constraint: KeyConstraint) -> bool:
        """Return whether the constraint exists according to the database metadata."""
        if constraint.kind == PRIMARY_KEY:
            return self._described(
                constraint.table, "getPrimaryKeys", (), "COLUMN_NAME"
            ) == [constraint.columns]
        if constraint.kind == FOREIGN_KEY:
            return constraint.columns in self._described(
                constraint.table, "getImportedKeys", (), "FKCOLUMN_NAME"
            )
        unique_indexes = defaultdict(set)
        info_columns = ("INDEX_NAME", "COLUMN_NAME", "NON_UNIQUE")
        for index, column, non_unique in self._described(
            constraint.table, "getIndexInfo", (False, True), *info_columns
        ):
            if column and not non_unique:
                unique_indexes[index].add(column.removesuffix(f"_{UNIQUE}"))
        return set(constraint.columns) in unique_indexes.values()

    def _indexable(self, table: Table, column: str) -> str:
        """Return the column to index: ``column`` itself, or for text a generated column, which is added if missing."""
        if table.columns[column] != "string":
            return column
        quoted_column = self._quoted(column)
        generated_column = f"{column}_{UNIQUE}"
        digest_ddl = _TEXT_DIGEST_DDL.get(self._product)
        if (
            not digest_ddl
            and self._figure(f"MAX(LENGTH({quoted_column}))", table)
            > _MAX_TEXT_COPY_LENGTH
        ):
            raise IntegrityError(
                f"The database cannot constrain text of over {_MAX_TEXT_COPY_LENGTH} characters."
            )
        if generated_column not in self.columns(table):
            definition = (digest_ddl or _TEXT_COPY_DDL).format(
                text=quoted_column,
                id=self._quoted(table.id),
                most=_MAX_TEXT_COPY_LENGTH,
            )
            self._transact(
                [
                    f"ALTER TABLE {table.name} ADD COLUMN {self._quoted(generated_column)} {definition}"
                ]
            )
        return generated_column

    def declare(self, constraint: KeyConstraint) -> None:
        """Add a constraint if it does not exist. The database raises an error if existing rows violate it."""
        if self.enforces(constraint):
            return
        name = constraint.table.name
        columns = self._quoted(
            *(
                self._indexable(constraint.table, column)
                for column in constraint.columns
            )
        )
        if constraint.kind == UNIQUE:
            self._transact(
                [f"CREATE UNIQUE INDEX {name}_{UNIQUE} ON {name} ({columns})"]
            )
        elif constraint.kind == FOREIGN_KEY:
            self._transact(
                [
                    f"ALTER TABLE {name} ADD FOREIGN KEY ({columns}) REFERENCES {constraint.parent.name} ({columns})"
                ]
            )
        else:
            not_null_ddl = (
                [f"ALTER TABLE {name} ALTER COLUMN {columns} SET NOT NULL"]
                if self._product != "mysql"
                else []
            )
            self._transact(
                [*not_null_ddl, f"ALTER TABLE {name} ADD PRIMARY KEY ({columns})"]
            )

    def create(self) -> None:
        """Create the 13 typed tables, the load history table and the dimension and fact constraints, if missing."""
        run_concurrently(
            self.spark,
            (partial(self._save, table, None, "ignore") for table in _TABLES),
        )
        for constraint in _LOAD_CONSTRAINTS:
            self.declare(constraint)

    def _figure(self, aggregate: str, table: Table) -> int:
        return int(
            self._load(query=f"SELECT {aggregate} AS figure FROM {table.name}").first()[
                0
            ]
            or 0
        )

    def count(self, table: Table) -> int:
        """Return the table's row count, computed in the database."""
        return self._figure("COUNT(*)", table)

    def greatest_id(self, table: Table) -> int:
        """Return the maximum value of the table's first column, or 0 if the table is empty."""
        return self._figure(f"MAX({self._quoted(table.id)})", table)

    def read(self, table: Table) -> DataFrame:
        """Read a table. Dimension and fact tables are read in parallel, partitioned by id range."""
        if table not in DERIVED_TABLES:
            # Disable predicate pushdown, as not every database can compare text of unbounded length.
            return _cast_to_table_schema(
                self._load(dbtable=table.name, pushDownPredicate=False), table
            )
        bounds = {
            "lowerBound": 0,
            "upperBound": max(self.greatest_id(table), self.connections),
        }
        read_options = {"numPartitions": self.connections, "fetchsize": self.batch_size}
        return _cast_to_table_schema(
            self._load(
                dbtable=table.name, partitionColumn=table.id, **bounds, **read_options
            ),
            table,
        )

    def _stage(self, staging_table: Table, df: DataFrame) -> None:
        """Overwrite a staging table with ``df``.

        A task that is retried after an executor loss can insert duplicate rows. A row count check
        detects this, and the table is then reloaded.
        """
        expected_count = df.count()
        for _ in range(_MAX_LOAD_ATTEMPTS):
            self._save(staging_table, df, "overwrite")
            actual_count = self.count(staging_table)
            if actual_count == expected_count:
                return
            log.warning(
                "%s holds %d rows instead of %d; filling it again",
                staging_table.name,
                actual_count,
                expected_count,
            )
        raise IntegrityError(
            f"{staging_table.name} did not hold its {expected_count} rows after {_MAX_LOAD_ATTEMPTS} attempts."
        )

    def commit(
        self, dfs_by_table: Mapping[Table, DataFrame], *, replace: bool = False
    ) -> None:
        """Atomically append to several tables, or overwrite them if ``replace`` is set."""
        transaction = Transaction(self)
        transaction.add(dfs_by_table, replace=replace)
        transaction.commit()


class Transaction:
    """An atomic write to several tables that is not visible until ``commit``.

    Spark tasks load staging tables in parallel, and the database then copies their rows to the target
    tables in a single transaction, parent tables first. A failed job therefore never leaves a partial
    write in the target tables, and all their constraints can stay enabled.
    """

    def __init__(self, database: Database):
        self.spark = database.spark
        self._database = database
        self._staging: dict[Table, Table] = {}
        self._replaced: set[Table] = set()

    def add(
        self, dfs_by_table: Mapping[Table, DataFrame], *, replace: bool = False
    ) -> None:
        """Stage rows for the given tables. Each table may be added only once per transaction."""
        database = self._database
        for table in dfs_by_table:
            self._staging[table] = Table(
                f"{table.name}_staging", _get_column_types(table)
            )
            database._save(self._staging[table], None, "ignore")
        run_concurrently(
            self.spark,
            (
                partial(database._stage, self._staging[target], dfs_by_table[target])
                for target in dfs_by_table
            ),
        )
        self._replaced.update(dfs_by_table if replace else ())

    def write_catalogs(
        self, catalogs: Mapping[Catalog, DataFrame], *, append: bool = False
    ) -> None:
        """Stage catalogs. Replacing provinces also restages the existing cities, which reference them by foreign key."""
        if PROVINCES in catalogs and CITIES not in catalogs and not append:
            catalogs = {**catalogs, CITIES: self._database.read(CITIES)}
        self.add(catalogs, replace=not append)

    def read(self, table: Table) -> DataFrame:
        """Read a table from the database as it will be after the commit."""
        if table not in self._staging:
            return self._database.read(table)
        staged_df = self._database.read(self._staging[table])
        return (
            staged_df
            if table in self._replaced
            else staged_df.union(self._database.read(table))
        )

    def commit(self) -> None:
        """Atomically publish all staged rows, then drop the staging tables."""
        database = self._database
        tables = [table for table in _TABLES if table in self._staging]
        statements = [
            f"DELETE FROM {table.name}"
            for table in reversed(tables)
            if table in self._replaced
        ]
        for table in tables:
            columns = database._quoted(*_get_column_types(table))
            statements.append(
                f"INSERT INTO {table.name} ({columns}) SELECT {columns} FROM {self._staging[table].name}"
            )
        database._transact(statements)
        database._transact(
            f"DROP TABLE {staging_table.name}"
            for staging_table in self._staging.values()
        )

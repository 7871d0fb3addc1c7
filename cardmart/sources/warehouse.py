"""The warehouse as a folder of Parquet tables that change only by publishing a version.

Dimension, fact and quarantine rows carry the ``load_number`` of the load that inserted them. The fact
table is partitioned by year, and large dimensions as described in ``key_buckets``. Each version stores
every dimension's last id, so loads need no scan to find it. See ``versions`` for the commit protocol.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field, fields
from functools import partial
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from cardmart.errors import MissingInputError
from cardmart.functions.sql import derive_columns, literal
from cardmart.operators.dimensions import StoredMembers
from cardmart.schema import (
    FACT,
    FACT_YEAR,
    KEY_BUCKET,
    LOAD_NUMBER,
    LOADS,
    QUARANTINE,
    SYNONYMS,
    WAREHOUSE_TABLES,
    Catalog,
    Dimension,
    Table,
)
from cardmart.session import run_concurrently
from cardmart.sources import key_buckets
from cardmart.sources.catalogs import Catalogs
from cardmart.sources.versions import Folders, Version, VersionedTables


def layout(table: Table) -> dict[str, str]:
    """Return a table's warehouse schema as a mapping of column names to types."""
    is_reference_table = isinstance(table, Catalog) or table is SYNONYMS
    return table.stored_columns | ({} if is_reference_table else {LOAD_NUMBER: "int"})


@dataclass(frozen=True)
class LoadProgress:
    """High-water marks from which the next load continues. They are not reused when a load is rolled back.

    Attributes:
        last_load: The number of the last completed load, or 0 if there is none.
        last_record: The highest ``id_registro`` delivered so far.
        last_fact: The highest fact id assigned so far.
        withdrawn: The ids of the loads that were rolled back.
    """

    last_load: int = 0
    last_record: int = 0
    last_fact: int = 0
    withdrawn: list[str] = field(default_factory=list)


class WarehouseTransaction:
    """Staged warehouse writes that are invisible to readers until ``publish`` is called.

    Different tables may be written concurrently, as may different folders of the fact table.
    """

    def __init__(self, store: VersionedTables):
        self.store = store
        self.base = store.current()
        self._folders: dict[str, Folders] = {}
        self._last_ids: dict[str, int] = {}
        self._listing = Lock()

    @property
    def progress(self) -> LoadProgress:
        """The load progress as of the start of this transaction."""
        metadata = self.base.notes
        return LoadProgress(
            **{
                attr.name: metadata[attr.name]
                for attr in fields(LoadProgress)
                if attr.name in metadata
            }
        )

    def last_id(self, dimension: Dimension) -> int:
        """Return the highest surrogate key assigned in a dimension, even if that member was rolled back."""
        return {**self.base.notes, **self._last_ids}.get(dimension.id, 0)

    def folders(self, table: Table) -> Folders:
        """Return a table's folders, including this transaction's staged changes."""
        return self._folders.get(table.name, self.base.folders(table.name))

    def read(
        self, table: Table, folders: Folders | None = None, **extra_columns: str
    ) -> DataFrame:
        """Read a table including staged changes, or only ``folders`` if given."""
        folders = self.folders(table) if folders is None else folders
        return self.store.read(table.name, folders, layout(table) | extra_columns)

    def members(self, dimension: Dimension) -> StoredMembers:
        """Return a dimension's stored members for a load to extend. Large dimensions are pruned by key bucket."""
        last_id = self.last_id(dimension)
        folders = self.folders(dimension)
        key = dimension.natural_key
        if KEY_BUCKET not in dimension.partition_by:
            return StoredMembers.unindexed(last_id, self.read(dimension))
        return StoredMembers(
            last_id,
            lambda keys: self.read(
                dimension, key_buckets.prune_folders(folders, keys, key)
            ),
        )

    def add(
        self,
        table: Table,
        df: DataFrame,
        load_number: int = 1,
        instead_of: Iterable[str] = (),
        level: int | None = None,
    ) -> Folders:
        """Add rows to a table, replacing the folders in ``instead_of``, and return the new folders.

        Existing load numbers are preserved. Dimension members are written to the key buckets of
        ``level``, which by default is derived from the row count.
        """
        numbered_df = (
            df
            if LOAD_NUMBER in df.columns
            else derive_columns(df, **{LOAD_NUMBER: str(load_number)})
        )
        df = numbered_df.selectExpr(*layout(table))
        if isinstance(table, Dimension):
            stats = df.selectExpr(
                "count(*)", f"greatest(max({table.id}), {self.last_id(table)}L)"
            ).first()
            row_count, self._last_ids[table.id] = stats
            if KEY_BUCKET in table.partition_by:
                level = (
                    key_buckets.get_bucket_level(row_count) if level is None else level
                )
                df = key_buckets.repartition_by_bucket(df, table.natural_key, level)
        written = self.store.write(table.name, df, table.partition_by)
        replaced = set(instead_of)
        with self._listing:
            self._folders[table.name] = [
                folder for folder in self.folders(table) if folder not in replaced
            ] + written
        return written

    def extend(self, table: Table, df: DataFrame, load_number: int) -> None:
        """Append rows to a dimension or the loads table, and compact any level with too many segments.

        Every load reads these tables. Compaction keeps the number of files it opens logarithmic in
        their row count, rather than growing with the number of previous loads.
        """
        self.add(table, df, load_number)
        while folders_to_compact := key_buckets.find_folders_to_compact(
            self.folders(table)
        ):
            merged_df = self.read(table, folders_to_compact)
            # Unbucketed tables are small: one row per day, catalog city or load.
            self.add(
                table,
                merged_df if table.partition_by else merged_df.coalesce(1),
                instead_of=folders_to_compact,
            )

    def clear(self, *tables: Table) -> None:
        """Truncate the tables and reset their id sequences."""
        self._folders |= {table.name: [] for table in tables}
        self._last_ids |= {
            table.id: 0 for table in tables if isinstance(table, Dimension)
        }

    def create(self, table: Table) -> None:
        """Replace a table's contents with a single empty file, so that any reader can infer its schema."""
        self.clear(table)
        self._folders[table.name] = self.store.write_empty(
            table.name, layout(table), table.partition_by
        )

    def publish(self, progress: LoadProgress | None = None) -> None:
        """Atomically commit all staged writes. If there are none, no version is created."""
        if self._folders:
            self.store.publish(
                self.base,
                self._folders,
                **self._last_ids,
                **(vars(progress) if progress else {}),
            )


class Warehouse:
    """The warehouse tables under one location, on any file system that Spark can write to."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location.rstrip("/")
        self.store = VersionedTables(spark, self.location)

    def path(self, table: Table) -> str:
        """Return a table's root path."""
        return f"{self.location}/{table.name}"

    def begin(self) -> WarehouseTransaction:
        """Begin a transaction on the current version."""
        return WarehouseTransaction(self.store)

    def create(self, *, reset: bool = False) -> None:
        """Create the 13 tables, empty but with their schemas. Existing tables are kept unless ``reset`` is set."""
        txn = self.begin()
        existing = txn.base.tables
        tables = [
            table for table in WAREHOUSE_TABLES if reset or table.name not in existing
        ]
        tables += [
            table for table in (LOADS, QUARANTINE) if reset and table.name in existing
        ]
        run_concurrently(self.spark, (partial(txn.create, table) for table in tables))
        txn.publish(LoadProgress() if reset else None)

    def require(self, *tables: Table) -> Version:
        """Return the current version, or raise ``MissingInputError`` listing the required tables it lacks."""
        version = self.store.current()
        missing = [table.name for table in tables if table.name not in version.tables]
        if missing:
            raise MissingInputError(
                f"The warehouse at {self.location} lacks {', '.join(missing)}; create its schema."
            )
        return version

    def snapshot(
        self, tables: Iterable[Table] = WAREHOUSE_TABLES
    ) -> dict[Table, DataFrame]:
        """Read tables at the current version. Catalogs must exist; other tables are empty until written."""
        tables = list(tables)
        version = self.require(
            *(table for table in tables if isinstance(table, Catalog))
        )
        return {
            table: self.store.read(
                table.name, version.folders(table.name), layout(table)
            )
            for table in tables
        }

    def read(self, table: Table) -> DataFrame:
        """Read one table at the current version."""
        return self.snapshot([table])[table]

    def of_years(self, years: Iterable[int]) -> dict[Table, DataFrame]:
        """Return a snapshot with the fact table filtered to ``years``. Other partitions are pruned."""
        tables = self.snapshot()
        return {
            **tables,
            FACT: tables[FACT].where(f"{FACT_YEAR} IN ({', '.join(map(str, years))})"),
        }

    def catalogs(self) -> Catalogs:
        """Return the stored catalogs and synonyms."""
        return Catalogs(self.read, lambda: self.read(SYNONYMS))

    def progress(self) -> LoadProgress:
        """Return the progress of the completed loads."""
        return self.begin().progress

    def load_number(self, load_id: str) -> int | None:
        """Return the number of the completed load with this id, or None if it is unknown or was rolled back."""
        rows = (
            self.read(LOADS)
            .where(f"load_id = {literal(load_id)}")
            .select(LOAD_NUMBER)
            .collect()
        )
        return rows[0][0] if rows else None

    def replace(self, table: Table, df: DataFrame) -> None:
        """Overwrite a table with ``df``."""
        txn = self.begin()
        txn.add(table, df, instead_of=txn.folders(table))
        txn.publish()

    def write_catalogs(
        self, catalogs: Mapping[Catalog, DataFrame], *, append: bool = False
    ) -> None:
        """Overwrite or append to the given catalogs in a single transaction."""
        txn = self.begin()
        if not append:
            txn.clear(*catalogs)
        run_concurrently(
            self.spark,
            (partial(txn.add, catalog, df) for catalog, df in catalogs.items()),
        )
        txn.publish()

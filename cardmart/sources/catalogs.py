"""Readers for the seven manually maintained catalogs (lookup tables) and the synonym table."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Mapping
from functools import cache, cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from cardmart import files
from cardmart.errors import LayoutError
from cardmart.functions.sql import create_literal_df
from cardmart.functions.text import clean_catalog_text
from cardmart.rules import DEFAULT_SYNONYMS
from cardmart.schema import SYNONYMS, Catalog, Table, to_ddl
from cardmart.session import run_concurrently
from cardmart.sources.csv import read_csv

log = logging.getLogger(__name__)


class Catalogs:
    """Storage-independent access to catalogs and synonyms. Each is loaded lazily on first access."""

    def __init__(
        self,
        catalog_loader: Callable[[Catalog], DataFrame],
        synonyms_loader: Callable[[], DataFrame],
    ):
        self._open_catalog = cache(catalog_loader)
        self._open_synonyms = synonyms_loader

    @classmethod
    def from_folder(
        cls, spark: SparkSession, folder: str, *, built_in_synonyms: bool = False
    ) -> Catalogs:
        """Create catalogs backed by a directory of Parquet tables or CSV files, cleaned on read."""
        synonyms_loader = partial(
            read_synonyms, spark, folder, built_in=built_in_synonyms
        )
        return cls(partial(read_catalog, spark, folder), synonyms_loader)

    def __getitem__(self, catalog: Catalog) -> DataFrame:
        return self._open_catalog(catalog)

    def open_together(self, spark: SparkSession, catalogs: Iterable[Catalog]) -> None:
        """Load several catalogs concurrently. Each runs a small Spark job to read and validate its columns."""
        run_concurrently(
            spark, (partial(self._open_catalog, catalog) for catalog in catalogs)
        )

    @cached_property
    def synonyms(self) -> DataFrame:
        """The synonym table (columna, variante, etiqueta): feed column, match key and canonical label."""
        return self._open_synonyms()

    def stored_in(self, catalog_loader: Callable[[Catalog], DataFrame]) -> Catalogs:
        """Return a copy that keeps these synonyms but loads its catalogs from a warehouse or database."""
        return Catalogs(catalog_loader, lambda: self.synonyms)


def _read_columns_by_name(
    spark: SparkSession, path: str, table: Table, required_columns: Iterable[str]
) -> DataFrame:
    """Read a table's columns as strings, matching on trimmed names. Missing optional columns are null."""
    raw_df = (
        read_csv(spark, path) if path.endswith(".csv") else spark.read.parquet(path)
    )
    quoted_names = {
        name.strip(): f"`{name.replace('`', '``')}`" for name in raw_df.columns
    }
    missing_columns = [
        column for column in required_columns if column not in quoted_names
    ]
    if missing_columns:
        raise LayoutError(f"The header of {path} lacks: {', '.join(missing_columns)}")
    return raw_df.selectExpr(
        *(
            f"string({quoted_names.get(column, 'NULL')}) AS {column}"
            for column in table.columns
        )
    )


def read_catalog(spark: SparkSession, folder: str, catalog: Catalog) -> DataFrame:
    """Read a catalog, trimming strings, converting blanks to null and dropping all-null rows.

    Column names are trimmed and unknown columns are ignored. Raises ``LayoutError`` if the ID, label
    or scope column is missing.
    """
    path = files.require_table(spark, folder, catalog.name)
    raw_df = _read_columns_by_name(
        spark, path, catalog, filter(None, (catalog.id, catalog.label, catalog.scope))
    )
    cast_exprs = (
        f"try_cast({clean_catalog_text(column)} AS {data_type}) AS {column}"
        for column, data_type in catalog.columns.items()
    )
    return raw_df.selectExpr(*cast_exprs).dropna("all")


def find_synonyms(spark: SparkSession, folder: str) -> DataFrame | None:
    """Return the synonym table in ``folder``, or None if it does not exist."""
    path = files.find_table(spark, folder, SYNONYMS.name)
    return (
        None
        if path is None
        else _read_columns_by_name(spark, path, SYNONYMS, SYNONYMS.columns)
    )


def _create_synonym_table(
    spark: SparkSession, synonyms: Mapping[str, Mapping[str, str]]
) -> DataFrame:
    records = [
        {"columna": column, "variante": variant, "etiqueta": label}
        for column, labels_by_variant in synonyms.items()
        for variant, label in labels_by_variant.items()
    ]
    return create_literal_df(spark, records, to_ddl(SYNONYMS.columns))


def merge_synonyms(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Upsert ``updates_df`` into ``existing_df``, keyed by feed column and variant."""
    return updates_df.unionByName(
        existing_df.join(updates_df, ["columna", "variante"], "left_anti")
    )


def with_default_synonyms(synonyms_df: DataFrame) -> DataFrame:
    """Add ``rules.DEFAULT_SYNONYMS`` entries for variants that are not already defined."""
    log.info("Adding the built-in synonyms")
    return merge_synonyms(
        _create_synonym_table(synonyms_df.sparkSession, DEFAULT_SYNONYMS), synonyms_df
    )


def read_synonyms(
    spark: SparkSession, folder: str, *, built_in: bool = False
) -> DataFrame:
    """Read the synonyms in ``folder`` (empty if the table is missing), adding the defaults if ``built_in`` is set."""
    synonyms_df = find_synonyms(spark, folder)
    if synonyms_df is None:
        log.warning("%s has no %s table", folder, SYNONYMS.name)
        synonyms_df = _create_synonym_table(spark, {})
    return with_default_synonyms(synonyms_df) if built_in else synonyms_df

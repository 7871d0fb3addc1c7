"""Queries that run a load, export or update in a new directory and read back the result.

Queries that demonstrate an update treat batches dated before ``cutoff`` as already loaded, and the
remaining batches as new data.
"""

from __future__ import annotations

import zlib
from dataclasses import replace
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from cardmart import files, scratch
from cardmart.functions.aggregates import total
from cardmart.functions.sql import create_literal_df
from cardmart.inputs import FEED_TABLE, Inputs
from cardmart.operators.cleaning import mask_card_numbers
from cardmart.operators.dimensions import flatten
from cardmart.operators.integrity import summarize_tables
from cardmart.plans import exports, loads, maintenance, registers
from cardmart.plans.build import build_warehouse
from cardmart.plans.catalogs import install_catalogs
from cardmart.plans.database import (
    append_to_database,
    enforce_keys,
    load_database,
    migrate_database,
)
from cardmart.schema import (
    CARD_ATTRIBUTES,
    CARDS,
    CATALOGS,
    DERIVED_TABLES,
    DIMENSIONS,
    FACT,
    LOAD_NUMBER,
    Table,
)
from cardmart.session import run_concurrently
from cardmart.sources.database import Database
from cardmart.sources.warehouse import Warehouse

CUTOFF = date(2025, 7, 1)
EARLIER_CUTOFF = date(2025, 1, 1)

_MAX_ID = "coalesce(max(id), 0)"
_ID_SUM = total("id", scale=0)
_NULL_CELLS = "coalesce(sum(null_cells), 0)"


def _create_scratch_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(spark, scratch.new_temp_path(spark, "warehouse"))


def _split_by_cutoffs(
    spark: SparkSession, data_dir: str, *cutoffs: date
) -> list[Inputs]:
    """Split the inputs into consecutive batch-date ranges: one ending before each cutoff, plus the remainder."""
    splits = []
    remaining = Inputs.from_folder(spark, data_dir)
    for cutoff in cutoffs:
        splits.append(remaining.where(f"fecha_lote < DATE '{cutoff}'"))
        remaining = remaining.where(f"fecha_lote >= DATE '{cutoff}'")
    return [*splits, remaining]


def _load_in_batches(spark: SparkSession, data_dir: str, *cutoffs: date) -> Warehouse:
    """Split the inputs at the cutoffs and load them into a new warehouse with load ids "1", "2" and so on."""
    warehouse = _create_scratch_warehouse(spark)
    for load_number, batch_inputs in enumerate(
        _split_by_cutoffs(spark, data_dir, *cutoffs), 1
    ):
        loads.incremental_load(batch_inputs, warehouse, str(load_number))
    return warehouse


def load_catalogs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the warehouse tables, load the seven catalogs and return all stored catalog rows."""
    warehouse = _create_scratch_warehouse(spark)
    install_catalogs(data_dir, warehouse, create_schema=True)
    catalog_dfs = (
        warehouse.read(catalog).selectExpr(
            f"'{catalog.name}' AS table_name",
            f"{catalog.id} AS id",
            f"string({catalog.label}) AS label",
            f"string({catalog.detail or 'NULL'}) AS detail",
        )
        for catalog in CATALOGS
    )
    return reduce(DataFrame.union, catalog_dfs)


def build_warehouse_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the warehouse and its exports, and return the row count and id range of its 13 tables."""
    warehouse = _create_scratch_warehouse(spark)
    feed_path = (
        files.find_table(spark, data_dir, FEED_TABLE)
        or f"{data_dir}/{FEED_TABLE}.parquet"
    )
    build_warehouse(
        feed_path, data_dir, warehouse, scratch.new_temp_path(spark, "exports")
    )
    return summarize_tables(
        warehouse.snapshot(), row_count="count(*)", min_id="min(id)", max_id="max(id)"
    )


def etl_export_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the dimensions, fact table and rejects as CSV, then summarize the records read back and the quality counters."""
    output_dir = scratch.new_temp_path(spark, "exports")
    exports.export_feed(Inputs.from_folder(spark, data_dir), output_dir)
    return exports.summarize_exports(spark, output_dir)


def etl_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the dimensions and fact table from the feed, and return the fact table."""
    warehouse = _create_scratch_warehouse(spark)
    loads.full_refresh(Inputs.from_folder(spark, data_dir), warehouse)
    return warehouse.read(FACT).selectExpr(*FACT.columns)


def etl_incremental_load(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Load the earlier batches, then the later ones, and return the fact table with each row's load number."""
    return (
        _load_in_batches(spark, data_dir, cutoff)
        .read(FACT)
        .selectExpr(*FACT.columns, LOAD_NUMBER)
    )


def etl_withdraw_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run three loads, roll back the second and summarize each table's removed and remaining rows."""
    warehouse = _load_in_batches(spark, data_dir, EARLIER_CUTOFF, CUTOFF)
    removed_counts = maintenance.withdraw_load(warehouse, "2")
    summary_dfs = (
        summarize_tables(
            {table: df},
            removed_rows=f"{removed_counts[table]}L",
            row_count="count(*)",
            id_sum=_ID_SUM,
        )
        for table, df in warehouse.snapshot(DERIVED_TABLES).items()
    )
    return reduce(DataFrame.union, summary_dfs)


def compact_warehouse(
    spark: SparkSession,
    data_dir: str,
    target_file_bytes: int = maintenance.TARGET_FILE_BYTES,
) -> DataFrame:
    """Run three loads, compact their files and summarize each table with its file counts before and after."""
    warehouse = _load_in_batches(spark, data_dir, EARLIER_CUTOFF, CUTOFF)

    def get_file_count_literals() -> dict[Table, str]:
        sizes_by_table = {
            table: maintenance.get_file_sizes(warehouse, table)
            for table in DERIVED_TABLES
        }
        return {
            table: f"{sum(map(len, file_sizes.values()))}L"
            for table, file_sizes in sizes_by_table.items()
        }

    counts_before = get_file_count_literals()
    maintenance.compact_warehouse(warehouse, target_file_bytes)
    counts_after = get_file_count_literals()
    agg_exprs = {"row_count": "count(*)", "id_sum": _ID_SUM, "null_cells": _NULL_CELLS}
    summary_dfs = (
        summarize_tables(
            {table: df},
            **agg_exprs,
            files_before=counts_before[table],
            files_after=counts_after[table],
        )
        for table, df in warehouse.snapshot(DERIVED_TABLES).items()
    )
    return reduce(DataFrame.union, summary_dfs)


def etl_restart_after_stop(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Simulate failure recovery: interrupt a load, restart it, then resubmit it to check idempotency.

    Returns a summary of each table after the first load, the restart and the resubmission.
    """
    earlier_inputs, later_inputs = _split_by_cutoffs(spark, data_dir, cutoff)
    warehouse = _create_scratch_warehouse(spark)

    def summarize_stage(stage: str) -> DataFrame:
        tables = {table: warehouse.read(table) for table in DERIVED_TABLES}
        summary_df = summarize_tables(
            tables,
            row_count="count(*)",
            distinct_ids="count(DISTINCT id)",
            max_id=_MAX_ID,
        )
        return scratch.materialize(summary_df.selectExpr(f"'{stage}' AS stage", "*"))

    loads.incremental_load(earlier_inputs, warehouse, "earlier")
    summary_dfs = [summarize_stage("first_load")]
    with scratch.scope(spark):
        loads.prepare_load(later_inputs, warehouse, "later").write_dimensions()
    for stage in ("restarted", "resubmitted"):
        loads.incremental_load(later_inputs, warehouse, "later")
        summary_dfs.append(summarize_stage(stage))
    return reduce(DataFrame.union, summary_dfs)


def etl_load_database(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Load a relational database, by default the one in the session config, and summarize its six tables."""
    database = database or Database.from_settings(spark)
    load_database(Inputs.from_folder(spark, data_dir), database)
    tables = {table: database.read(table) for table in DERIVED_TABLES}
    agg_exprs = {"row_count": "count(*)", "max_id": _MAX_ID, "null_cells": _NULL_CELLS}
    return scratch.materialize(summarize_tables(tables, **agg_exprs))


def etl_append_database(
    spark: SparkSession,
    data_dir: str,
    database: Database | None = None,
    cutoff: date = CUTOFF,
) -> DataFrame:
    """Load the earlier batches into a database, append the later ones and return the facts with dimension labels."""
    database = database or Database.from_settings(spark, "cardmart_deliveries")
    earlier_inputs, later_inputs = _split_by_cutoffs(spark, data_dir, cutoff)
    load_database(earlier_inputs, database, scratch.new_temp_path(spark, "rejects"))
    append_to_database(
        later_inputs, database, "later", scratch.new_temp_path(spark, "rejects")
    )
    fact_df = database.read(FACT)
    label_columns = [list(dimension.columns)[1] for dimension in DIMENSIONS]
    for dimension, label_column in zip(DIMENSIONS, label_columns):
        fact_df = fact_df.join(
            database.read(dimension).select(dimension.id, label_column),
            dimension.id,
            "left",
        )
    return scratch.materialize(
        mask_card_numbers(fact_df.select(*FACT.columns, LOAD_NUMBER, *label_columns))
    )


def enforce_database_constraints(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Load a database, enforce its key constraints and return each one's violation count and enforcement status."""
    # Constraints persist and could reject another data directory's catalogs, so each directory gets its own scratch database.
    database = database or Database.from_settings(
        spark, f"cardmart_keys_{zlib.crc32(data_dir.encode())}"
    )
    load_database(Inputs.from_folder(spark, data_dir), database)
    reports = enforce_keys(database)
    row_counts = {
        table: database.count(table)
        for table in {report.key.table for report in reports}
    }
    records = [
        {
            "table_name": report.key.table.name,
            "kind": report.key.kind,
            "key_columns": ",".join(report.key.columns),
            "violations": report.violations,
            "enforced": report.enforced,
            "row_count": row_counts[report.key.table],
        }
        for report in reports
    ]
    schema = "table_name string, kind string, key_columns string, violations long, enforced boolean, row_count long"
    return create_literal_df(spark, records, schema)


def migrate_database_warehouse(
    spark: SparkSession,
    data_dir: str,
    database: Database | None = None,
    cutoff: date = CUTOFF,
) -> DataFrame:
    """Migrate a database of the earlier batches to a warehouse, load the later ones there and summarize its 13 tables."""
    database = database or Database.from_settings(spark, "cardmart_deliveries")
    warehouse = _create_scratch_warehouse(spark)
    earlier_inputs, later_inputs = _split_by_cutoffs(spark, data_dir, cutoff)
    load_database(earlier_inputs, database)
    copied_counts = migrate_database(
        database, warehouse, earlier_inputs.catalogs.synonyms
    )
    loads.incremental_load(
        replace(later_inputs, catalogs=warehouse.catalogs()), warehouse, "later"
    )
    agg_exprs = {
        "row_count": "count(*)",
        "null_cells": _NULL_CELLS,
        "id_sum": total("all_ids", scale=0),
    }
    summary_dfs = (
        summarize_tables(
            {table: df}, copied_rows=f"{copied_counts[table]}L", **agg_exprs
        )
        for table, df in warehouse.snapshot().items()
    )
    return reduce(DataFrame.union, summary_dfs)


def warehouse_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a warehouse and return a denormalized view with one row per fact and masked card numbers."""
    inputs = Inputs.from_folder(spark, data_dir)
    warehouse = _create_scratch_warehouse(spark)
    warehouse.create()
    run_concurrently(
        spark,
        [
            lambda: install_catalogs(data_dir, warehouse),
            lambda: loads.full_refresh(inputs, warehouse),
        ],
    )
    return flatten(warehouse.snapshot())


def _upsert_in_two_batches(
    spark: SparkSession, data_dir: str, cutoff: date
) -> registers.CardUpdate:
    """Seed a new card register with the earlier batches and return the result of upserting the later ones."""
    earlier_inputs, later_inputs = _split_by_cutoffs(spark, data_dir, cutoff)
    register = registers.open_card_register(
        spark, scratch.new_temp_path(spark, "cards")
    )
    registers.upsert_cards(
        register, earlier_inputs.transactions(*CARD_ATTRIBUTES), "earlier"
    )
    return registers.upsert_cards(
        register, later_inputs.transactions(*CARD_ATTRIBUTES), "later"
    )


def upsert_dimension(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Upsert the later batches into a stored card register and return each card with its upsert action."""
    update = _upsert_in_two_batches(spark, data_dir, cutoff)
    return (
        update.register.read()
        .join(update.actions(), CARDS.id, "left")
        .fillna("kept", "action")
    )


def card_register_changes(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Return the old and new value of each attribute changed by an upsert into the card register."""
    return _upsert_in_two_batches(spark, data_dir, cutoff).changes()


def restate_late_months(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Update a stored monthly fraud summary with the later batches and return it with restated months flagged."""
    summary = registers.open_monthly_summary(
        spark, scratch.new_temp_path(spark, "months")
    )
    for load_id, batch_inputs in zip(
        ("earlier", "later"), _split_by_cutoffs(spark, data_dir, cutoff)
    ):
        registers.update_monthly_summary(summary, batch_inputs.transactions(), load_id)
    return summary.read()

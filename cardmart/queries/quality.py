"""Data quality queries: rejected records, metrics and audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardmart import scratch
from cardmart.analytics import feed_quality
from cardmart.inputs import Inputs
from cardmart.operators import cleaning, integrity, measures, screening
from cardmart.plans import quarantine
from cardmart.schema import (
    LABEL_CATALOGS,
    MERCHANT_CATEGORIES,
    NARROWED_COLUMNS,
    QUARANTINE,
    Catalog,
)
from cardmart.sources.warehouse import Warehouse


def quarantine_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine rejected records and return each with its source row and first rejection reason."""
    warehouse = Warehouse(spark, scratch.new_temp_path(spark, "warehouse"))
    quarantine.quarantine_rejects(Inputs.from_folder(spark, data_dir), warehouse)
    return warehouse.read(QUARANTINE).select(*QUARANTINE.columns)


def replay_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extend the category catalog from the quarantine, revalidate the rejects and return each record's outcome."""
    inputs = Inputs.from_folder(spark, data_dir)
    warehouse = Warehouse(spark, scratch.new_temp_path(spark, "warehouse"))
    warehouse.replace(MERCHANT_CATEGORIES, inputs.catalogs[MERCHANT_CATEGORIES])
    quarantine.quarantine_rejects(inputs, warehouse)
    quarantine.adopt_rejected_categories(warehouse)

    def read_updated_catalog(catalog: Catalog) -> DataFrame:
        return (
            warehouse.read(catalog)
            if catalog is MERCHANT_CATEGORIES
            else inputs.catalogs[catalog]
        )

    output_dir = scratch.new_temp_path(spark, "replay")
    return quarantine.replay_rejects(
        warehouse, inputs.catalogs.stored_in(read_updated_catalog), output_dir
    )


def quality_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the seven data quality counters for each daily batch."""
    return screening.quality_metrics(
        Inputs.from_folder(spark, data_dir).screened(), ["fecha_lote"]
    )


def audit_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the accepted values and catalog labels that violate each warehouse constraint."""
    inputs = Inputs.from_folder(spark, data_dir)
    transaction_audit_df = integrity.audit_transactions(
        inputs.screened(*integrity.MAX_LENGTHS, *NARROWED_COLUMNS)
    )
    catalog_audit_df = integrity.audit_catalogs(inputs.catalogs, LABEL_CATALOGS)
    return transaction_audit_df.union(
        catalog_audit_df.where("rule IN ('not_null', 'unique', 'foreign_key')")
    )


def audit_supplied_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find supplied taxes, closing balances and points that differ from their recomputed values."""
    feed_df = Inputs.from_folder(spark, data_dir).feed
    return measures.audit_supplied_measures(
        cleaning.normalize_amounts(feed_df, measures.MEASURE_INPUTS)
    )


def profile_feed_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each feed column for missing values, unparseable values, spelling variants and maximum length."""
    return feed_quality.profile_columns(Inputs.from_folder(spark, data_dir).feed)


def unmatched_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return labels with no catalog match, with their frequency and the closest catalog entry."""
    inputs = Inputs.from_folder(spark, data_dir)
    return feed_quality.unmatched_labels(inputs.feed, inputs.catalogs)


def reconcile_reports_with_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the monthly differences in fraud metrics between the raw-feed reports and the warehouse by cause."""
    return feed_quality.reconcile_with_warehouse(Inputs.from_folder(spark, data_dir))


def delivery_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the arrival lag of each month's records, which determines how long its metrics remain provisional."""
    return feed_quality.delivery_delays(Inputs.from_folder(spark, data_dir).feed)

"""Build the whole warehouse in one run."""

from __future__ import annotations

from datetime import date

from cardmart import files, scratch
from cardmart.errors import MissingInputError
from cardmart.inputs import Inputs
from cardmart.plans.catalogs import install_catalogs
from cardmart.plans.exports import export_model
from cardmart.plans.loads import replace_tables
from cardmart.plans.modelling import model_feed
from cardmart.rules import DEFAULT_RULES, Rules
from cardmart.schema import CATALOGS
from cardmart.sources.feed import CsvDelivery, read_feed
from cardmart.sources.warehouse import Warehouse


def build_warehouse(
    feed_path: str,
    catalog_folder: str,
    warehouse: Warehouse,
    export_folder: str,
    rules: Rules = DEFAULT_RULES,
    *,
    export_only: bool = False,
    reset: bool = False,
    built_in_synonyms: bool = False,
    delivered: date | None = None,
) -> dict[str, int]:
    """Create the tables, load the catalogs, then export and load the modelled feed.

    Stops at the first failed step. On success, returns the data quality counters.

    Args:
        feed_path: Path to the feed, either a Parquet table or a CSV file with a header.
        catalog_folder: The folder containing the seven catalogs and, optionally, the synonyms.
        warehouse: The warehouse to build.
        export_folder: The output folder for the CSV exports, rejected records and quality report.
        rules: The business rules.
        export_only: Stop after the exports, leaving the dimension and fact tables unchanged.
        reset: Truncate existing tables first.
        built_in_synonyms: Also store the built-in synonyms.
        delivered: The delivery date of a CSV feed. Defaults to today.

    Raises:
        MissingInputError: If any input does not exist. Lists all missing inputs and is raised before any write.
    """
    spark = warehouse.spark
    missing_inputs = [] if files.exists(spark, feed_path) else [feed_path]
    missing_inputs += [
        catalog.name
        for catalog in CATALOGS
        if not files.find_table(spark, catalog_folder, catalog.name)
    ]
    if missing_inputs:
        raise MissingInputError(
            f"These inputs do not exist: {', '.join(missing_inputs)}"
        )

    with scratch.scope(spark):
        feed_df = read_feed(
            spark, feed_path, delivery=CsvDelivery(day=delivered, keep_malformed=True)
        )
        install_options = {
            "create_schema": True,
            "reset": reset,
            "built_in_synonyms": built_in_synonyms,
        }
        install_catalogs(catalog_folder, warehouse, **install_options)
        model = model_feed(Inputs(feed_df, warehouse.catalogs(), rules))
        export_model(model, export_folder)
        if not export_only:
            replace_tables(model, warehouse)
    return model.counters

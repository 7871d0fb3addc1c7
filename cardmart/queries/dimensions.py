"""Queries that build the five derived dimensions directly from the feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardmart.inputs import Inputs
from cardmart.operators.dimensions import build_dimension
from cardmart.schema import CARDS, CUSTOMERS, DATES, LOCATIONS, MERCHANTS, Dimension


def _build_dimension_from_folder(
    spark: SparkSession, data_dir: str, dimension: Dimension
) -> DataFrame:
    return build_dimension(
        Inputs.from_folder(spark, data_dir).transactions(*dimension.sources), dimension
    )


def dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer dimension in first-seen order. A change in income or score creates a new member."""
    return _build_dimension_from_folder(spark, data_dir, CUSTOMERS)


def dim_card(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the card dimension in first-seen order. A change in limit, rate or date creates a new member."""
    return _build_dimension_from_folder(spark, data_dir, CARDS)


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension from transaction dates. Surrogate keys follow arrival order, not calendar order."""
    return _build_dimension_from_folder(spark, data_dir, DATES)


def dim_merchant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the merchant dimension, keeping the first spelling. Deduplication ignores case, accents and whitespace."""
    return _build_dimension_from_folder(spark, data_dir, MERCHANTS)


def dim_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the location dimension from the catalog cities that have transactions, in first-seen order."""
    return _build_dimension_from_folder(spark, data_dir, LOCATIONS)

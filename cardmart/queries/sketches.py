"""Approximate aggregations based on data sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardmart import scratch
from cardmart.analytics import sketches
from cardmart.inputs import Inputs
from cardmart.sources.parquet import write_table


def approx_active_cards(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate distinct active and defrauded cards per city and quarter, and per city by merging quarterly sketches.

    The sketches are saved to ``output_dir``, which defaults to a scratch directory.
    """
    sketch_dir = output_dir or scratch.new_temp_path(spark, "sketches")
    quarterly_sketches_df = sketches.build_quarterly_card_sketches(
        Inputs.from_folder(spark, data_dir).transactions()
    )
    return sketches.active_cards(
        write_table(quarterly_sketches_df, sketch_dir, "cards_by_quarter")
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of fraudulent and legitimate amounts per merchant category."""
    return sketches.amount_quantiles(Inputs.from_folder(spark, data_dir).transactions())


def approx_heavy_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter merchants that account for at least 0.5% of fraudulent transactions, with estimated counts."""
    return sketches.find_fraud_heavy_hitters(
        Inputs.from_folder(spark, data_dir).frauds()
    )

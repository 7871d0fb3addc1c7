"""Graph queries over cards, merchants and customers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardmart.analytics import networks
from cardmart.inputs import Inputs
from cardmart.operators.dimensions import build_dimension
from cardmart.schema import CUSTOMERS
from cardmart.scratch import materialize


def compromised_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find merchants where multiple cards were used in the month before each card's first fraud."""
    return networks.compromised_merchants(
        Inputs.from_folder(spark, data_dir).transactions()
    )


def fraud_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of cards connected by fraud at the same high-fraud merchants."""
    return networks.fraud_rings(Inputs.from_folder(spark, data_dir).transactions())


def merchant_risk_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score merchants by their proximity to defrauded cards in the card-merchant graph."""
    return networks.score_merchant_risk(
        Inputs.from_folder(spark, data_dir).transactions()
    )


def resolve_customer_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customer dimension members that share a card, or a name and birth date, into one identity."""
    transactions_df = Inputs.from_folder(spark, data_dir).transactions(
        *CUSTOMERS.sources
    )
    transactions_df = materialize(
        transactions_df.select("id_registro", "numero_enmascarado", *CUSTOMERS.sources)
    )
    return networks.customer_identities(
        transactions_df, build_dimension(transactions_df, CUSTOMERS)
    )


def merge_merchant_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster merchants transitively linked by single typos and map each to its cluster's most frequent key."""
    return networks.cluster_merchant_spellings(
        Inputs.from_folder(spark, data_dir).transactions()
    )

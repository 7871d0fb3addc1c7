"""Approximate aggregations using bounded-size sketches, where exact results would need a large shuffle."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

from cardmart.functions.aggregates import IS_FRAUD
from cardmart.functions.dates import format_quarter
from cardmart.functions.sql import derive_columns, aliased_columns

# 2^14 registers give a standard error of 0.8%.
_HLL_BITS = 14

# Merchants are hash-partitioned across this many sketches so that no single task merges them all.
_SHARDS = 16


def build_quarterly_card_sketches(transactions: DataFrame) -> DataFrame:
    """Build HyperLogLog sketches of active and defrauded cards per city and quarter."""
    grouped = transactions.groupBy(
        "id_ciudad", *aliased_columns(period=format_quarter("fecha_transaccion"))
    )
    return grouped.agg(
        *aliased_columns(
            tx_count="count(*)",
            active=f"hll_sketch_agg(numero_enmascarado, {_HLL_BITS})",
            defrauded=f"hll_sketch_agg(if({IS_FRAUD}, numero_enmascarado, NULL), {_HLL_BITS})",
        )
    )


def active_cards(sketches: DataFrame) -> DataFrame:
    """Estimate distinct cards per city and quarter, plus an ``all`` period that merges each city's sketches."""
    all_periods_df = sketches.groupBy("id_ciudad").agg(
        *aliased_columns(
            period="'all'",
            tx_count="sum(tx_count)",
            active="hll_union_agg(active)",
            defrauded="hll_union_agg(defrauded)",
        )
    )
    estimate_exprs = {
        "active_cards": "hll_sketch_estimate(active)",
        "fraud_cards": "hll_sketch_estimate(defrauded)",
    }
    return derive_columns(sketches.unionByName(all_periods_df), **estimate_exprs).drop(
        "active", "defrauded"
    )


def amount_quantiles(transactions: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Estimate the p50, p90 and p99 of fraudulent and legitimate amounts per category.

    Each result is an observed amount whose rank is off by at most ``rank_error`` times the group's row count.
    """
    quantiles_expr = f"percentile_approx(monto_transaccion, array(0.5, 0.9, 0.99), {math.ceil(1 / rank_error)})"
    grouped = transactions.where("es_fraude IN (0, 1)").groupBy(
        "id_categoria_comercio", "es_fraude"
    )
    summary_df = grouped.agg(
        *aliased_columns(tx_count="count(*)", quantiles=quantiles_expr)
    )
    return derive_columns(
        summary_df, p50="quantiles[0]", p90="quantiles[1]", p99="quantiles[2]"
    ).drop("quantiles")


def find_fraud_heavy_hitters(
    transactions: DataFrame, min_share: float = 0.005, max_error: float = 0.001
) -> DataFrame:
    """Find merchants with at least ``min_share`` of all frauds, using a frequent-items sketch.

    Counts are off by at most ``max_error`` times the total fraud count. Merchants whose share is below
    ``min_share - max_error`` are never returned.
    """
    # The sketch's error is below 3.5 / max_items_tracked of the row count; this keeps it under ``max_error / 2``.
    max_items_tracked = math.ceil(8 / max_error)
    threshold = min_share - max_error / 2
    merchant_key = "concat(id_categoria_comercio, ':', comercio_key)"
    fraud_df = derive_columns(
        transactions.where(IS_FRAUD), shard=f"pmod(xxhash64(comercio_key), {_SHARDS})"
    )
    top_k_expr = f"approx_top_k({merchant_key}, {math.ceil(1 / (min_share - max_error))}, {max_items_tracked})"
    shards_df = fraud_df.groupBy("shard").agg(
        *aliased_columns(frauds="count(*)", heaviest=top_k_expr)
    )
    candidates_df = derive_columns(
        shards_df, total_frauds="sum(frauds) OVER ()"
    ).selectExpr("total_frauds", "inline(heaviest)")
    return candidates_df.where(f"count >= {threshold} * total_frauds").selectExpr(
        "substr(item, instr(item, ':') + 1) AS comercio_key",
        "bigint(substring_index(item, ':', 1)) AS id_categoria_comercio",
        "count AS estimated_frauds",
        "total_frauds",
    )

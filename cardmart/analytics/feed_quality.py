"""Data quality checks on the raw feed, and the impact of quality issues on reported metrics."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame

from cardmart.functions.aggregates import IS_FRAUD, total
from cardmart.functions.cards import card_digits
from cardmart.functions.dates import format_month, parse_date_with_rules
from cardmart.functions.flags import parse_flag_lenient
from cardmart.functions.numbers import parse_number_lenient, parse_number
from cardmart.functions.sql import (
    create_literal_df,
    derive_columns,
    string_literals,
    aliased_columns,
)
from cardmart.functions.text import match_key, coalesce_unknown
from cardmart.inputs import Inputs
from cardmart.operators.cleaning import normalize_dates, recover_free_form_dates
from cardmart.operators.measures import cast_to_stored_type
from cardmart.operators.screening import IS_ACCEPTED
from cardmart.operators.similarity import match_nearest_entries
from cardmart.rules import DEFAULT_RULES, Rules
from cardmart.schema import DATE_COLUMNS, FEED_COLUMNS, LABEL_CATALOGS, NUMBER_COLUMNS
from cardmart.sources.catalogs import Catalogs


def _count_distinct_values(feed: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's distinct values with their ``count``, so that each value is processed only once."""
    return (
        feed.unpivot([], list(columns), "column_name", "value")
        .groupBy("column_name", "value")
        .count()
    )


def profile_columns(feed: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Profile each feed column: exact counts of missing, unparseable and distinct values, and maximum length."""
    is_unparseable = f"""CASE
        WHEN key IS NULL THEN false
        WHEN column_name IN ({string_literals(DATE_COLUMNS)}) THEN {parse_date_with_rules("value", rules)} IS NULL
        WHEN column_name IN ({string_literals(NUMBER_COLUMNS)}) THEN {parse_number("value")} IS NULL
        WHEN column_name = 'numero_tarjeta' THEN {card_digits("value")} IS NULL
    END"""
    profiles = (
        derive_columns(
            _count_distinct_values(feed, FEED_COLUMNS), key=match_key("value")
        )
        .groupBy("column_name")
        .agg(
            *aliased_columns(
                missing_count="sum(if(key IS NULL, count, 0))",
                unreadable_count=f"sum(if({is_unparseable}, count, 0))",
                distinct_raw="count(value)",
                distinct_keys="count(DISTINCT key)",
                max_length="max(length(value))",
            )
        )
    )
    column_names_df = create_literal_df(
        feed.sparkSession,
        [{"column_name": name} for name in FEED_COLUMNS],
        "column_name string",
    )
    return column_names_df.join(profiles, "column_name", "left").fillna(0)


def unmatched_labels(
    feed: DataFrame, catalogs: Catalogs, max_distance: int = 2
) -> DataFrame:
    """Find labels with no synonym or catalog match, with their frequency and nearest catalog entry.

    Use the result to maintain the synonym table. Cities are matched by name only.
    A value is missing only if it exactly matches a reader null marker; a padded marker counts as a label.
    """
    value_counts = _count_distinct_values(
        feed, [catalog.feed_column for catalog in LABEL_CATALOGS]
    )
    synonyms = catalogs.synonyms.groupBy(
        *aliased_columns(column_name="columna"), "variante"
    ).agg(*aliased_columns(label="max(etiqueta)"))
    labels = derive_columns(value_counts, variante=match_key("value")).join(
        synonyms, ["column_name", "variante"], "left"
    )
    keyed = derive_columns(
        labels, label_key=f"if(label IS NULL, variante, {match_key('label')})"
    )
    key_counts = (
        keyed.where("label_key IS NOT NULL")
        .groupBy("column_name", "label_key")
        .agg(*aliased_columns(row_count="sum(count)"))
    )

    catalog_dfs = (
        catalogs[catalog].selectExpr(
            f"'{catalog.feed_column}'", catalog.label, catalog.id
        )
        for catalog in LABEL_CATALOGS
    )
    catalog_entries = derive_columns(
        reduce(DataFrame.union, catalog_dfs).toDF("column_name", "label", "id"),
        label_key=match_key("label"),
    )
    nearest_matches = match_nearest_entries(
        key_counts, catalog_entries, "column_name", "label_key", max_distance
    )
    return nearest_matches.where("NOT distance <=> 0").withColumnRenamed(
        "nearest_id", "suggested_id"
    )


def preview_date_recovery(inputs: Inputs) -> DataFrame:
    """Preview ``Rules(free_form_dates=True)`` by listing each unparsed date value with its recovered date.

    ``lifts_rejection`` flags the transaction dates whose record would then be accepted.
    """
    lenient_rules = replace(inputs.rules, free_form_dates=True)
    feed = derive_columns(inputs.feed, written=f"struct({', '.join(DATE_COLUMNS)})")
    screened = (
        replace(inputs, feed=feed, rules=lenient_rules)
        .screened()
        .select("id_registro", "written.*", "motivo_rechazo")
    )
    recovered = recover_free_form_dates(screened, inputs.rules)
    return derive_columns(
        recovered,
        lifts_rejection=f"column_name = 'fecha_transaccion' AND {IS_ACCEPTED}",
    ).drop("motivo_rechazo")


def reconcile_with_warehouse(inputs: Inputs) -> DataFrame:
    """Reconcile monthly fraud metrics between the raw-feed reports and the warehouse.

    Differences come from rejected records and from fraud flags and amounts that the two sides parse
    differently. Both sides are computed in a single pass, which avoids a join.
    """
    feed = derive_columns(
        inputs.feed,
        reported=parse_flag_lenient("es_fraude"),
        reported_amount=parse_number_lenient("monto_transaccion"),
    )
    screened = derive_columns(
        replace(inputs, feed=feed).screened(),
        kept=IS_ACCEPTED,
        amount=cast_to_stored_type("monto_transaccion"),
    )
    return screened.groupBy(
        *aliased_columns(month=coalesce_unknown(format_month("fecha_transaccion")))
    ).agg(
        *aliased_columns(
            report_tx_count="count(*)",
            warehouse_tx_count="count_if(kept)",
            report_fraud_count="count_if(reported = 1)",
            warehouse_fraud_count=f"count_if(kept AND {IS_FRAUD})",
            report_fraud_amount=total("if(reported = 1, reported_amount, NULL)", 6),
            warehouse_fraud_amount=total(f"if(kept AND {IS_FRAUD}, amount, NULL)"),
            flag_mismatches=f"count_if(kept AND (reported = 1) <> ({IS_FRAUD}))",
            amount_mismatches="count_if(kept AND abs(reported_amount - amount) >= 0.01)",
        )
    )


def delivery_delays(feed: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Compute each month's arrival delay in days and the number of records that arrived after month end.

    Use this to decide how long to wait for late-arriving data before publishing a month. Records without
    a parseable date are excluded. Percentiles are exact, computed from pre-aggregated counts per delay.
    """
    by_date_and_batch = normalize_dates(feed, rules, ["fecha_transaccion"]).groupBy(
        "fecha_transaccion", "fecha_lote"
    )
    counts = by_date_and_batch.agg(
        *aliased_columns(records="count(fecha_transaccion)")
    ).where("records > 0")
    delay_days = "datediff(fecha_lote, fecha_transaccion)"
    return counts.groupBy(
        *aliased_columns(month=format_month("fecha_transaccion"))
    ).agg(
        *aliased_columns(
            record_count="sum(records)",
            median_days=f"percentile({delay_days}, 0.5, records)",
            p99_days=f"percentile({delay_days}, 0.99, records)",
            max_days=f"max({delay_days})",
            after_month_end="sum(if(fecha_lote > last_day(fecha_transaccion), records, 0))",
        )
    )

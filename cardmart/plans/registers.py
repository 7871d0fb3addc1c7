"""Tables maintained by upserting each delivery: the current card register and the monthly fraud summary."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from cardmart.functions.aggregates import FRAUD_COUNT, fraud_amount
from cardmart.functions.dates import format_month
from cardmart.functions.sql import aliased_columns
from cardmart.operators.cleaning import mask_card_numbers
from cardmart.operators.dimensions import (
    StoredMembers,
    assign_surrogate_keys,
    get_latest_members,
)
from cardmart.schema import CARD_ATTRIBUTES, CARDS
from cardmart.scratch import materialize
from cardmart.sources.keyed_table import KeyedTable
from cardmart.sources.versions import Version

log = logging.getLogger(__name__)

MONTHLY_SUMMARY = {
    "month": "string",
    "previous_tx_count": "bigint",
    "tx_count": "bigint",
    "fraud_count": "bigint",
    "fraud_amount": "decimal(38,2)",
    "restated": "boolean",
}

_CARD_ATTRIBUTES_STRUCT = f"struct({', '.join(CARD_ATTRIBUTES)})"


def _get_applied_loads(version: Version) -> list[str]:
    return version.notes.get("loads", [])


def _get_last_id(version: Version) -> int:
    return version.notes.get("last_id", 0)


def open_card_register(spark: SparkSession, path: str) -> KeyedTable:
    """Open the card register, which has one row per card number and, unlike the card dimension, no history."""
    return KeyedTable(spark, path, CARDS.columns, ["numero_enmascarado"])


@dataclass(frozen=True)
class CardUpdate:
    """A pending upsert of a delivery's cards into the register.

    Attributes:
        register: The table to update.
        base: The table version that the cards were compared against.
        cards: Each card's id, number and attributes, with ``is_new`` and the stored attributes as ``before``.
        load_id: The delivery's identifier, if any.
    """

    register: KeyedTable
    base: Version
    cards: DataFrame
    load_id: str | None

    def actions(self) -> DataFrame:
        """Return each delivered ``id_tarjeta`` with its ``action``. Existing cards count as overwritten even if unchanged."""
        return self.cards.selectExpr(
            CARDS.id, "if(is_new, 'inserted', 'overwritten') AS action"
        )

    def changes(self) -> DataFrame:
        """Return each changed ``attribute`` of an existing card, with the masked number and old and new values as strings.

        The register keeps no history, so this is the only record of changes such as a raised limit or a
        cleared expiry date.
        """
        stack_args = ", ".join(
            f"'{attribute}', string(before.{attribute}), string({attribute})"
            for attribute in CARD_ATTRIBUTES
        )
        unpivot_expr = f"stack({len(CARD_ATTRIBUTES)}, {stack_args}) AS (attribute, old_value, new_value)"
        unpivoted_df = self.cards.where("NOT is_new").selectExpr(
            CARDS.id, *self.register.key, unpivot_expr
        )
        return mask_card_numbers(
            unpivoted_df.where("old_value IS DISTINCT FROM new_value")
        )

    def publish(self) -> None:
        """Atomically upsert the new and changed cards. Raises ``IntegrityError`` if another update committed first."""
        last_id = self.cards.selectExpr(
            f"greatest(max({CARDS.id}), {_get_last_id(self.base)}L)"
        ).first()[0]
        applied_loads = _get_applied_loads(self.base) + (
            [] if self.load_id is None else [self.load_id]
        )
        changed_df = self.cards.where(
            f"before IS DISTINCT FROM {_CARD_ATTRIBUTES_STRUCT}"
        )
        self.register.upsert(
            changed_df, self.base, last_id=last_id, loads=applied_loads
        )


def prepare_card_update(
    register: KeyedTable, transactions_df: DataFrame, load_id: str | None = None
) -> CardUpdate | None:
    """Compare the transactions' cards with the register, or return None if ``load_id`` was already applied.

    Each card takes all attributes from its latest transaction, including nulls. Existing cards keep
    their ids, and only the files that may contain them are read.
    """
    base_version = register.store.current()
    if load_id in _get_applied_loads(base_version):
        log.info("Load %s is already in the register, so nothing is written", load_id)
        return None
    cards_df = materialize(
        get_latest_members(transactions_df, register.key, CARD_ATTRIBUTES)
    )
    existing_df = register.look_up(cards_df, base_version)
    stored_members = None
    if _get_last_id(base_version):
        existing_df = materialize(existing_df)
        stored_members = StoredMembers.unindexed(
            _get_last_id(base_version), existing_df
        )
    keyed_df = assign_surrogate_keys(cards_df, CARDS.id, register.key, stored_members)
    comparison_df = keyed_df.join(
        existing_df.selectExpr(CARDS.id, f"{_CARD_ATTRIBUTES_STRUCT} AS before"),
        CARDS.id,
        "left",
    )
    return CardUpdate(register, base_version, comparison_df, load_id)


def upsert_cards(
    register: KeyedTable, transactions_df: DataFrame, load_id: str | None = None
) -> CardUpdate | None:
    """Insert the transactions' new cards and overwrite existing ones; see ``prepare_card_update``.

    Unchanged cards are not rewritten, so the register's deltas grow with the number of changes rather
    than with transaction volume. With a ``load_id``, a delivery replayed after later ones is skipped
    instead of reverting its cards to stale values.
    """
    update = prepare_card_update(register, transactions_df, load_id)
    if update:
        update.publish()
    return update


def open_monthly_summary(spark: SparkSession, path: str) -> KeyedTable:
    """Open the table of monthly transaction and fraud totals."""
    return KeyedTable(spark, path, MONTHLY_SUMMARY, ["month"])


def update_monthly_summary(
    summary: KeyedTable, transactions_df: DataFrame, load_id: str
) -> None:
    """Merge a delivery into the monthly summary, restating any months with late-arriving rows.

    Only the stored aggregates and the new rows are read. Deliveries may arrive in any order, including
    several on the same day. A ``load_id`` that was already applied is skipped to avoid double counting.

    Raises:
        IntegrityError: If another delivery was committed concurrently and its totals would be overwritten.
    """
    base_version = summary.store.current()
    if load_id in _get_applied_loads(base_version):
        log.info("Load %s is already in the summary, so nothing is written", load_id)
        return
    grouped_by_month = transactions_df.groupBy(
        *aliased_columns(month=format_month("fecha_transaccion"))
    )
    increment_df = grouped_by_month.agg(
        *aliased_columns(
            old="0L",
            new="count(*)",
            fraud_count=FRAUD_COUNT,
            fraud_amount=fraud_amount(),
        )
    )
    combined_df = increment_df.union(
        summary.read(base_version).selectExpr(
            "month", "tx_count", "0L", "fraud_count", "fraud_amount"
        )
    )
    aggregates = aliased_columns(
        previous_tx_count="sum(old)",
        tx_count="sum(old + new)",
        fraud_count="sum(fraud_count)",
        fraud_amount="sum(fraud_amount)",
        restated="sum(old) > 0 AND sum(new) > 0",
    )
    summary.upsert(
        combined_df.groupBy("month").agg(*aggregates),
        base_version,
        loads=[*_get_applied_loads(base_version), load_id],
    )

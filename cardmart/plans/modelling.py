"""Transform raw records into validated dimensions and facts. Shared by all loads and exports."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from cardmart.errors import NoAcceptedRowsError
from cardmart.functions.sql import create_literal_df
from cardmart.inputs import Inputs
from cardmart.operators import screening
from cardmart.operators.dimensions import (
    StoredMembers,
    build_fact,
    find_members,
    resolve_keys,
)
from cardmart.operators.integrity import require_unique_records, require_valid_keys
from cardmart.schema import (
    DIMENSIONS,
    FACT,
    LOADS,
    TRANSACTION_TYPES,
    Dimension,
    Table,
    to_ddl,
)
from cardmart.scratch import materialize
from cardmart.session import run_concurrently

log = logging.getLogger(__name__)

FULL_REFRESH = "full-refresh"


@dataclass(frozen=True)
class ModelledFeed:
    """The dimensional model of one feed or delivery, backed by intermediate tables.

    Attributes:
        counters: The seven data quality counters.
        last_record: The maximum ``id_registro``, or 0 if there are no records.
        members: For each dimension, the members referenced by the facts, flagged with ``is_new``.
        fact: One row per accepted record, evaluated lazily on write.
        rejects: The rejected records, with their source row, reason, cleaned values and raw record.
    """

    counters: dict[str, int]
    last_record: int
    members: dict[Dimension, DataFrame]
    fact: DataFrame
    rejects: DataFrame

    @property
    def tables(self) -> dict[Table, DataFrame]:
        """The five dimension tables, followed by the fact table."""
        return {**self.members, FACT: self.fact}

    @property
    def new_members(self) -> dict[Table, DataFrame]:
        """For each dimension, the members that are not stored yet."""
        return {
            dimension: members_df.where("is_new")
            for dimension, members_df in self.members.items()
        }

    def load_record(self, load_id: str) -> DataFrame:
        """Build the audit row that marks this load as complete, including its quality counters."""
        return create_literal_df(
            self.fact.sparkSession,
            [{"load_id": load_id, **self.counters}],
            to_ddl(LOADS.columns),
        )


def model_feed(
    inputs: Inputs,
    stored_members: Mapping[Table, StoredMembers] | None = None,
    first_fact_id: int = 1,
) -> ModelledFeed:
    """Clean the feed once, extract its dimension members and assign fact ids. No target table is written.

    Members, keys and ids are all computed on narrow DataFrames. The measures stay in the staging
    table until the fact table is written, so they are shuffled at most once.

    Args:
        inputs: The raw records and their catalogs.
        stored_members: The existing dimensions to extend. If omitted, the model is built from scratch.
        first_fact_id: The id of the first fact.

    Raises:
        LayoutError: If a record is malformed and the rules do not allow malformed records.
        NoAcceptedRowsError: If the rules are strict and a model built from scratch would be empty.
        IntegrityError: If an ``id_registro`` is null or duplicated, or a fact's foreign key is null or orphaned.
    """
    staged_df = inputs.staged(*TRANSACTION_TYPES, "registro")
    transactions_df = screening.accepted(staged_df)
    _, metrics, (fact_ids_df, rejects_df), *member_dfs = run_concurrently(
        inputs.spark,
        [
            lambda: require_unique_records(staged_df),
            lambda: screening.quality_metrics(
                staged_df, last_record="coalesce(max(id_registro), 0)"
            )
            .first()
            .asDict(),
            lambda: screening.number_records(staged_df, first_fact_id),
            *(
                partial(
                    find_members,
                    transactions_df,
                    dimension,
                    (stored_members or {}).get(dimension),
                )
                for dimension in DIMENSIONS
            ),
        ],
    )
    last_record_id = metrics.pop("last_record")
    log.info("Quality counters: %s", metrics)
    if (
        stored_members is None
        and inputs.rules.strict
        and not metrics["registros_finales_para_carga"]
    ):
        raise NoAcceptedRowsError(
            f"None of the feed's {metrics['registros_entrada']} records was accepted. Check the catalogs and synonyms."
        )
    members = dict(zip(DIMENSIONS, member_dfs))
    foreign_keys_df = materialize(resolve_keys(transactions_df, members))
    require_valid_keys(foreign_keys_df, members)
    return ModelledFeed(
        metrics,
        last_record_id,
        members,
        build_fact(transactions_df, foreign_keys_df, fact_ids_df),
        rejects_df,
    )

"""Inputs shared by most jobs: the raw feed and the catalogs and rules used to clean it."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession

from cardmart import files
from cardmart.errors import LayoutError
from cardmart.functions.flags import parse_flag
from cardmart.functions.sql import project_with_pushdown_barrier
from cardmart.operators import screening
from cardmart.operators.lookups import Lookups
from cardmart.rules import DEFAULT_RULES, Rules
from cardmart.schema import MERCHANT_KEY_COLUMNS, POSITION_COLUMNS, TRANSACTION_TYPES
from cardmart.scratch import materialize
from cardmart.sources.catalogs import Catalogs
from cardmart.sources.feed import rebalance_feed, read_feed

FEED_TABLE = "transacciones"

# Transaction columns required by every analysis. These are never null.
CORE_COLUMNS = (
    *POSITION_COLUMNS,
    "numero_enmascarado",
    "fecha_transaccion",
    *MERCHANT_KEY_COLUMNS,
    "id_ciudad",
    "monto_transaccion",
    "es_fraude",
)


def find_feed_path(spark: SparkSession, folder: str) -> str:
    """Return the path of the feed table in a data folder."""
    return files.require_table(spark, folder, FEED_TABLE)


@dataclass(frozen=True)
class Inputs:
    """A raw batch or streaming feed, with the catalogs and rules needed to clean it."""

    feed: DataFrame
    catalogs: Catalogs
    rules: Rules = DEFAULT_RULES

    # Cache shared with the copies created for later batches, so the catalogs are read only once.
    _lookups: dict[tuple, Lookups] = field(
        default_factory=dict, repr=False, compare=False
    )

    @classmethod
    def from_folder(
        cls, spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
    ) -> Inputs:
        """Load the ``transacciones`` feed, catalogs and synonyms from a folder."""
        return cls(
            read_feed(spark, find_feed_path(spark, folder)),
            Catalogs.from_folder(spark, folder),
            rules,
        )

    @property
    def spark(self) -> SparkSession:
        """The feed's Spark session."""
        return self.feed.sparkSession

    def where(self, condition: str) -> Inputs:
        """Return a copy with the raw feed filtered by a SQL condition."""
        return replace(self, feed=self.feed.where(condition))

    def screened(self, *columns: str) -> DataFrame:
        """Return every record with its validation result, required columns and the requested cleaned columns.

        Include ``registro`` to retain the raw record of each rejected row.
        """
        feed = (
            screening.keep_raw_record(self.feed) if "registro" in columns else self.feed
        )
        feed = feed.drop(*screening.get_unneeded_columns(columns))
        cache_key = (self.catalogs, *feed.columns)
        if cache_key not in self._lookups:
            self._lookups[cache_key] = Lookups(self.catalogs, feed.columns)
        return screening.screen(feed, self._lookups[cache_key], self.rules)

    def staged(self, *columns: str) -> DataFrame:
        """Cast the output of ``screened`` to its storage types and materialize it in a staging table.

        Raises:
            LayoutError: If the feed contains a malformed record and ``rules.refuse_malformed`` is set.
        """
        return self._staged(columns)

    def _staged(
        self, columns: Sequence[str], output_columns: Sequence[str] | None = None
    ) -> DataFrame:
        rebalanced_inputs = replace(self, feed=rebalance_feed(self.feed))
        staged_df = materialize(
            screening.select_with_stored_types(
                rebalanced_inputs.screened(*columns), output_columns
            )
        )
        if self.rules.refuse_malformed:
            malformed_count, first_id = (
                staged_df.where(screening.IS_MALFORMED)
                .selectExpr("count(*)", "min(id_registro)")
                .first()
            )
            if malformed_count:
                raise LayoutError(
                    f"{malformed_count} records have more fields than their header; the first is record {first_id}."
                )
        return staged_df

    def _accepted(self, columns: Sequence[str]) -> DataFrame:
        typed_df = screening.select_with_stored_types(
            self.screened(*columns), [*columns, "motivo_rechazo"]
        )
        cleaned_columns = [
            column for column in typed_df.columns if column not in POSITION_COLUMNS
        ]
        return (
            project_with_pushdown_barrier(typed_df, POSITION_COLUMNS, cleaned_columns)
            .where(screening.IS_ACCEPTED)
            .selectExpr(*columns)
        )

    def accepted(self) -> DataFrame:
        """Return the accepted transactions with all columns."""
        return self._accepted(list(TRANSACTION_TYPES))

    def transactions(self, *extra_columns: str) -> DataFrame:
        """Return the accepted transactions with the core columns and ``extra_columns``, pruning the rest.

        Downstream filters on ``fecha_lote`` or ``id_registro`` are pushed down to the scan.
        """
        return self._accepted(list(dict.fromkeys((*CORE_COLUMNS, *extra_columns))))

    def staged_transactions(self, *extra_columns: str) -> DataFrame:
        """Like ``transactions``, but eagerly materialized and checked for malformed records as in ``staged``."""
        columns = list(dict.fromkeys((*CORE_COLUMNS, *extra_columns)))
        return screening.accepted(
            self._staged(columns, [*columns, "motivo_rechazo"]), columns
        )

    def frauds(self) -> DataFrame:
        """Return the core columns of accepted fraud transactions. Other records are filtered out before cleaning."""
        return self.where(f"{parse_flag('es_fraude')} = 1").transactions()

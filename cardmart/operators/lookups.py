"""Map the feed's labels to their canonical spellings and to catalog ids.

Synonyms and catalogs are maintained by hand and are usually tiny, so after a size check each
lookup is inlined as a map literal and adds no join to the query plan. A lookup that is too large to
inline is joined instead, and Spark chooses a broadcast or shuffle join based on its size.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from cardmart.functions.sql import (
    project_with_pushdown_barrier,
    derive_columns,
    string_literals,
    look_up,
    aliased_columns,
    project,
)
from cardmart.functions.text import match_key, clean_text
from cardmart.operators.summaries import join_summary
from cardmart.schema import (
    CITIES,
    LABEL_CATALOGS,
    LABEL_COLUMNS,
    PROVINCES,
    QUARTERS,
    Catalog,
)
from cardmart.sources.catalogs import Catalogs

# Maximum size of a lookup inlined in the query plan, including string data and per-entry overhead.
MAX_CONSTANT_BYTES = 256 << 10
_ENTRY_OVERHEAD_BYTES = 16

# Match keys never contain tabs, so a tab is safe as a composite key separator and as a "no match" sentinel.
_TAB = r"'\t'"
_QUARTER = "trimestre_numero"

# Lookup kinds available for each label column.
_SPELLING = "spelling"  # common spelling -> match key
_SYNONYM = "synonym"  # match key -> canonical label
_SYNONYM_KEY = (
    "synonym_key"  # match key -> canonical label's match key, where the two differ
)
_ID = "id"  # catalog label's match key -> catalog id


def key_column(column: str) -> str:
    """Return the name of the match key column for a raw label column."""
    return f"{column}_key"


def _get_catalog_labels(catalogs: Catalogs, catalog: Catalog) -> DataFrame:
    df, province_expr = catalogs[catalog], "NULL"
    if catalog is CITIES:
        df = df.join(catalogs[PROVINCES], PROVINCES.id)
        province_expr = PROVINCES.label
    return df.selectExpr(
        f"'{catalog.feed_column or _QUARTER}'",
        "NULL",
        f"cast({catalog.label} AS string)",
        catalog.id,
        province_expr,
    )


def _entries(
    catalogs: Catalogs, columns: Iterable[str], listed: Sequence[Catalog]
) -> DataFrame:
    """Return the entries of all lookups as rows of (columna, kind, key, text, id)."""
    synonyms = catalogs.synonyms.where(
        f"columna IN ({string_literals(columns)})"
    ).selectExpr(
        "columna",
        "variante",
        "etiqueta AS label",
        "bigint(NULL) AS id",
        "string(NULL) AS province",
    )
    catalogs.open_together(synonyms.sparkSession, listed)
    labels = reduce(
        DataFrame.union,
        (_get_catalog_labels(catalogs, catalog) for catalog in listed),
        synonyms,
    )
    # Keep a single copy of the large match key expression in the plan, not one per spelling or union branch.
    keys_expr = f"transform(array(label, upper(label), lower(label), province), spelled -> {match_key('spelled')})"
    keyed = derive_columns(
        project_with_pushdown_barrier(labels, (), labels.columns), keys=keys_expr
    )
    keyed = derive_columns(
        keyed,
        label_key="keys[0]",
        upper_key="keys[1]",
        lower_key="keys[2]",
        province_key="keys[3]",
    )
    id_key = f"if(columna = '{CITIES.feed_column}', concat(label_key, {_TAB}, province_key), label_key)"
    stack_expr = f"""stack(6,
        '{_SPELLING}', label, label_key,
        '{_SPELLING}', upper(label), upper_key,
        '{_SPELLING}', lower(label), lower_key,
        '{_SYNONYM}', variante, label,
        '{_SYNONYM_KEY}', nullif(variante, label_key), coalesce(label_key, {_TAB}),
        '{_ID}', if(id IS NULL, NULL, {id_key}), ''
    ) AS (kind, key, text)"""
    return keyed.selectExpr("columna", stack_expr, "id").where(
        "key IS NOT NULL AND text IS NOT NULL"
    )


def _collect_small_lookups(entries: DataFrame) -> list[Row]:
    """Collect all entries of lookups small enough to inline (``fits``), and one entry of each larger lookup.

    Rows are sorted so that each key's greatest value comes last.
    """
    window_spec = "PARTITION BY columna, kind"
    size_expr = f"sum(octet_length(key) + octet_length(text) + {_ENTRY_OVERHEAD_BYTES}) OVER ({window_spec})"
    flagged = derive_columns(
        entries,
        fits=f"{size_expr} <= {MAX_CONSTANT_BYTES}",
        at=f"row_number() OVER ({window_spec} ORDER BY kind)",
    )
    return sorted(
        flagged.where("fits OR at = 1").drop("at").collect(),
        key=lambda row: (row.id or 0, row.text),
    )


class Lookups:
    """Synonym and catalog id lookups for a set of label columns, reusable across batches.

    Args:
        catalogs: The synonyms and catalogs. Only those needed for ``columns`` are read.
        columns: The available feed columns; non-label columns are ignored.
        with_ids: Whether to read the catalogs in addition to the synonyms.
    """

    def __init__(
        self,
        catalogs: Catalogs,
        columns: Iterable[str] = LABEL_COLUMNS,
        *,
        with_ids: bool = True,
    ):
        self.columns = [column for column in columns if column in LABEL_COLUMNS]
        self._catalogs = [
            catalog for catalog in LABEL_CATALOGS if catalog.feed_column in self.columns
        ]
        self._entries = _entries(
            catalogs, self.columns, [*self._catalogs, QUARTERS] if with_ids else []
        )
        self._maps: dict[tuple[str, str], dict] = defaultdict(dict)
        self._too_large: set[tuple[str, str]] = set()
        for column, kind, key, text, catalog_id, can_inline in _collect_small_lookups(
            self._entries
        ):
            if can_inline:
                self._maps[column, kind][key] = catalog_id if kind == _ID else text
            else:
                self._too_large.add((column, kind))

    def _look_up(
        self, rows: DataFrame, column: str, kind: str, key: str
    ) -> tuple[DataFrame, str]:
        """Return the rows, joined to the lookup if it is too large to inline, and the lookup value expression."""
        if (column, kind) not in self._too_large:
            return rows, look_up(
                key, self._maps[column, kind], "bigint" if kind == _ID else "string"
            )
        value_column = f"_{kind}_of_{column}"
        lookup_df = (
            self._entries.where(f"columna = '{column}' AND kind = '{kind}'")
            .groupBy(*aliased_columns(_wanted="key"))
            .agg(F.max("id" if kind == _ID else "text").alias(value_column))
        )
        return (
            join_summary(
                derive_columns(rows, _wanted=key), lookup_df, "_wanted", "left"
            ).drop("_wanted"),
            value_column,
        )

    def key_expressions(self) -> dict[str, str]:
        """Return the match key expressions to add to the raw rows before calling ``labels`` or ``ids``.

        Most labels match a configured label exactly or in upper or lower case, so their keys are precomputed.
        """
        return {
            key_column(
                column
            ): f"coalesce({look_up(column, self._maps[column, _SPELLING])}, {match_key(column)})"
            for column in self.columns
        }

    def labels(self, rows: DataFrame) -> tuple[DataFrame, dict[str, str]]:
        """Return the rows, with any required joins, and the canonical label expression for each label column.

        A label without a synonym falls back to its cleaned text.
        """
        label_exprs = {}
        for column in self.columns:
            rows, synonym = self._look_up(rows, column, _SYNONYM, key_column(column))
            label_exprs[column] = f"coalesce({synonym}, {clean_text(column)})"
        return rows, label_exprs

    def ids(self, rows: DataFrame) -> tuple[DataFrame, dict[str, str]]:
        """Return the rows, with any required joins, and expressions for each catalog id and the date's quarter.

        A city matches only within its province. No match gives null and multiple matches give the
        highest id, so rows are never duplicated.
        """
        lookup_keys = {}
        for catalog in self._catalogs:
            column = catalog.feed_column
            rows, synonym_key = self._look_up(
                rows, column, _SYNONYM_KEY, key_column(column)
            )
            lookup_keys[catalog] = f"coalesce({synonym_key}, {key_column(column)})"
        if CITIES in lookup_keys:
            lookup_keys[CITIES] = (
                f"concat({lookup_keys[CITIES]}, {_TAB}, {lookup_keys.pop(PROVINCES)})"
            )
        id_exprs = {}
        if "fecha_transaccion" in rows.columns:
            id_exprs[_QUARTER] = "quarter(fecha_transaccion)"
            lookup_keys[QUARTERS] = f"cast({id_exprs[_QUARTER]} AS string)"
        for catalog, key in lookup_keys.items():
            rows, id_exprs[catalog.id] = self._look_up(
                rows, catalog.feed_column or _QUARTER, _ID, key
            )
        return rows, id_exprs


def canonicalize_categories(rows: DataFrame, catalogs: Catalogs) -> DataFrame:
    """Map spelling variants and abbreviations in the raw label columns to their canonical labels."""
    lookups = Lookups(catalogs, rows.columns, with_ids=False)
    keyed, label_exprs = lookups.labels(
        derive_columns(rows, **lookups.key_expressions())
    )
    return project(keyed, rows.columns, **label_exprs)


def resolve_catalog_keys(rows: DataFrame, catalogs: Catalogs) -> DataFrame:
    """Add catalog ids to rows with raw labels. ``fecha_transaccion``, if present, must already be parsed."""
    lookups = Lookups(catalogs, rows.columns)
    keyed, id_exprs = lookups.ids(derive_columns(rows, **lookups.key_expressions()))
    return project(keyed, rows.columns, **id_exprs)

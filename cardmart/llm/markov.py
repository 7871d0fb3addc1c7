"""Variable-order Markov models over the UTF-8 bytes of short strings, with Witten-Bell smoothing.

An n-gram is a context plus the byte that follows it. It is packed into one 64-bit key: a leading 1,
then its bytes. Contexts are packed the same way, so one key holds both the count of an n-gram and,
for the same bytes as a context, the ``total`` and distinct (``kinds``) counts of the following bytes.

A model keeps every n-gram of its training examples. Frequent keys are broadcast to all tasks. Rare keys
stay in a DataFrame, and each block of strings fetches the ones it needs with a join, once per key.
"""

from __future__ import annotations

import functools
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest, lit, struct

from cardmart.functions.sql import aliased_columns
from cardmart.llm.arrays import sizes_to_offsets, find_run_starts
from cardmart.llm.corpus import is_valid_text
from cardmart.llm.tasks import CHUNK_CHARACTERS, Columns, count_grams, map_text_column
from cardmart.scratch import materialize

MAX_CONTEXT_BYTES = 6

# Sentinel bytes that never occur in UTF-8: one pads the start of a string, the other marks its end.
_START, _END = b"\xff", b"\xfe"
_COUNT_COLUMNS = ["key", "count", "total", "kinds"]
_LIKELIHOODS_SCHEMA = "likelihoods array<array<double>>"


def _ngram_keys_by_order(
    strings: Sequence[str], max_context: int
) -> Iterator[np.ndarray]:
    """Yield, for each context length from zero up, the keys of the n-grams ending at every byte and end marker."""
    data = np.frombuffer(
        b"".join(_START * max_context + string.encode() + _END for string in strings),
        np.uint8,
    )
    positions = np.flatnonzero(data != _START[0])
    packed = 0
    for order in range(max_context + 1):
        packed = packed | data[positions - order].astype(np.int64) << 8 * order
        yield packed | 1 << 8 * (order + 1)


def _all_ngram_keys(max_context: int, strings: Sequence[str]) -> np.ndarray:
    return np.concatenate(list(_ngram_keys_by_order(strings, max_context)))


def _deduplicate_keys(keys: np.ndarray) -> np.ndarray:
    keys = np.sort(keys)
    return keys[find_run_starts(keys)]


def _look_up(
    keys: np.ndarray, query_keys: np.ndarray, *columns: np.ndarray
) -> list[np.ndarray]:
    """Return each column's values for ``query_keys``, with zero for missing keys."""
    if not len(keys):
        return [np.zeros(len(query_keys), column.dtype) for column in columns]
    indices = np.minimum(np.searchsorted(keys, query_keys), len(keys) - 1)
    found = keys[indices] == query_keys
    return [column[indices] * found for column in columns]


def _to_sorted_columns(table: pa.Table) -> list[np.ndarray]:
    return [
        column.to_numpy()
        for column in table.select(_COUNT_COLUMNS).sort_by("key").columns
    ]


@dataclass(frozen=True)
class NgramCounts:
    """A sorted subset of a model's keys, with their n-gram and context counts."""

    max_context: int
    keys: np.ndarray
    counts: np.ndarray
    totals: np.ndarray
    kinds: np.ndarray

    @classmethod
    def of(cls, max_context: int, table: pa.Table) -> NgramCounts:
        """Build an instance from rows of a model's count table."""
        return cls(max_context, *_to_sorted_columns(table))

    def lacking(self, strings: Sequence[str]) -> np.ndarray:
        """Return the distinct keys required to score ``strings`` that are missing from these counts."""
        ngram_keys = _deduplicate_keys(_all_ngram_keys(self.max_context, strings))
        required_keys = _deduplicate_keys(np.append(ngram_keys, ngram_keys >> 8))
        return required_keys[_look_up(self.keys, required_keys, self.keys)[0] == 0]

    def including(self, table: pa.Table) -> NgramCounts:
        """Return these counts merged with ``table``, whose keys must not already be present."""
        existing = (self.keys, self.counts, self.totals, self.kinds)
        added = _to_sorted_columns(table)
        indices = np.searchsorted(self.keys, added[0])
        return NgramCounts(
            self.max_context,
            *(np.insert(old, indices, new) for old, new in zip(existing, added)),
        )

    def mean_log_likelihoods(
        self, strings: Sequence[str], smoothings: Sequence[float]
    ) -> np.ndarray:
        """Return one row per string and one column per smoothing value, treating missing keys as unseen."""
        probabilities = 1 / 255
        for ngram_keys in _ngram_keys_by_order(strings, self.max_context):
            (counts,) = _look_up(self.keys, ngram_keys, self.counts)
            totals, distinct_counts = _look_up(
                self.keys, ngram_keys >> 8, self.totals, self.kinds
            )
            escape_counts = np.outer(smoothings, np.maximum(distinct_counts, 1))
            probabilities = (counts + escape_counts * probabilities) / (
                totals + escape_counts
            )
        num_symbols = [len(string.encode()) + 1 for string in strings]
        return (
            np.add.reduceat(
                np.log(probabilities), sizes_to_offsets(num_symbols)[:-1], axis=1
            )
            / num_symbols
        ).T


@dataclass(frozen=True)
class MarkovModel:
    """In-memory counts of the frequent keys, plus a DataFrame of the remaining keys, if any."""

    frequent: NgramCounts
    rare: DataFrame | None

    @property
    def is_uniform(self) -> bool:
        """Whether the model had no training examples."""
        return self.rare is None and not len(self.frequent.keys)

    def mean_log_likelihoods(
        self, strings: Sequence[str], smoothing: float = 1.0
    ) -> np.ndarray:
        """Return each string's natural log-likelihood per symbol, counting the end marker as a symbol.

        Args:
            smoothing: The backoff weight of the shorter context, as a pseudo-count per distinct following byte.
        """
        counts = self.frequent
        if self.rare is not None:
            missing_keys = self.rare.sparkSession.createDataFrame(
                pa.table({"key": counts.lacking(strings)})
            )
            counts = counts.including(
                self.rare.join(missing_keys, "key", "left_semi").toArrow()
            )
        return counts.mean_log_likelihoods(strings, [smoothing])[:, 0]


def _split_by_frequency(
    count_table: DataFrame, max_context: int, max_grams: int
) -> MarkovModel:
    """Split the keys at the lowest frequency cutoff that leaves at most ``max_grams`` keys above it."""
    frequency = greatest("count", "total")
    histogram = (
        count_table.groupBy(frequency.alias("uses"))
        .count()
        .toArrow()
        .sort_by([("uses", "descending")])
    )
    rare_frequencies = histogram["uses"].to_numpy()[
        np.cumsum(histogram["count"].to_numpy()) > max_grams
    ]
    is_rare = frequency <= int(rare_frequencies.max(initial=0))
    frequent, rare = (
        count_table.where(condition).select(_COUNT_COLUMNS)
        for condition in (~is_rare, is_rare)
    )
    return MarkovModel(
        NgramCounts.of(max_context, frequent.toArrow()),
        rare if len(rare_frequencies) else None,
    )


def fit_markov_models(
    examples: DataFrame, labels: Sequence[str], max_context: int, max_grams: int
) -> list[MarkovModel]:
    """Fit one model per label on all (label, string) rows. A label without rows gets a uniform model.

    Args:
        max_context: The maximum number of preceding bytes that a prediction depends on.
        max_grams: The maximum number of keys per model to broadcast. Does not affect the likelihoods.
    """
    if not 0 <= max_context <= MAX_CONTEXT_BYTES:
        raise ValueError(f"max_context must be between 0 and {MAX_CONTEXT_BYTES}")
    counts = count_grams(examples, functools.partial(_all_ngram_keys, max_context))
    stack_expr = "stack(2, gram, count, 0L, 0L, shiftright(gram, 8), 0L, count, 1L) AS (key, count, total, kinds)"
    by_key = counts.selectExpr("label", stack_expr).groupBy("label", "key")
    count_table = materialize(
        by_key.agg(
            *aliased_columns(
                count="sum(count)", total="sum(total)", kinds="smallint(sum(kinds))"
            )
        )
    )
    return [
        _split_by_frequency(
            count_table.where(col("label") == label), max_context, max_grams
        )
        for label in labels
    ]


def _compute_likelihoods(
    models: Iterable[NgramCounts], smoothings: Sequence[float], strings: Sequence[str]
) -> Columns:
    return [
        np.stack(
            [counts.mean_log_likelihoods(strings, smoothings) for counts in models],
            axis=2,
        ).tolist()
    ]


def _compute_likelihoods_by_join(
    strings: DataFrame, models: Sequence[MarkovModel], smoothings: Sequence[float]
) -> DataFrame:
    """Compute ``likelihoods`` for each distinct ``string``, in blocks that fetch their rare keys with a join."""
    frequent_counts = [model.frequent for model in models]

    def find_missing_keys(block: pa.Table) -> pa.Table:
        texts = block["string"].to_pylist()
        keys = _deduplicate_keys(
            np.concatenate([counts.lacking(texts) for counts in frequent_counts])
        )
        return pa.table({"asker": pa.repeat(block["block"][0], len(keys)), "key": keys})

    def score_block(block: pa.Table, fetched_counts: pa.Table) -> pa.Table:
        texts = block["string"].to_pylist()
        model_ids = fetched_counts["model"].to_numpy()
        merged_counts = (
            counts.including(fetched_counts.filter(model_ids == i))
            for i, counts in enumerate(frequent_counts)
        )
        return pa.table(
            [block["string"], *_compute_likelihoods(merged_counts, smoothings, texts)],
            ["string", "likelihoods"],
        )

    strings = materialize(strings.distinct())
    num_blocks = (
        strings.selectExpr("sum(octet_length(string) + 32)").first()[0] or 0
    ) // CHUNK_CHARACTERS + 1
    # Alias the columns separately for each side of the cogroup; otherwise Spark cannot disambiguate them.
    lookup_blocks, scoring_blocks = (
        strings.selectExpr(
            "string AS string", f"pmod(xxhash64(string), {num_blocks}) AS block"
        ).groupBy("block")
        for _ in range(2)
    )
    rare_dfs = [
        model.rare.withColumn("model", lit(i))
        for i, model in enumerate(models)
        if model.rare is not None
    ]
    fetched_counts = lookup_blocks.applyInArrow(
        find_missing_keys, "asker long, key long"
    ).join(functools.reduce(DataFrame.union, rare_dfs), "key")
    return scoring_blocks.cogroup(fetched_counts.groupBy("asker")).applyInArrow(
        score_block, f"string string, {_LIKELIHOODS_SCHEMA}"
    )


def with_likelihoods(
    df: DataFrame,
    output_col: str,
    text_col: Column,
    models: Sequence[MarkovModel],
    smoothings: Sequence[float],
) -> DataFrame:
    """Add a column of mean log-likelihoods, indexed by smoothing and then by model. Null strings count as empty."""
    if all(model.rare is None for model in models):
        score_fn = functools.partial(
            _compute_likelihoods, [model.frequent for model in models], smoothings
        )
        return df.withColumn(
            output_col,
            map_text_column(text_col, score_fn, _LIKELIHOODS_SCHEMA)["likelihoods"],
        )
    keyed = df.select(struct("*").alias("row"), is_valid_text(text_col).alias("string"))
    joined = keyed.join(
        materialize(
            _compute_likelihoods_by_join(keyed.select("string"), models, smoothings)
        ),
        "string",
        "left",
    )
    return joined.select(
        col("row").withField(output_col, col("likelihoods")).alias("row")
    ).select("row.*")

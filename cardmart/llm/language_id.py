"""Language identification using bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its characteristic n-grams. All filters share the same size and
hash functions and are stored transposed: each cell holds one bit per language. ANDing an n-gram's
cells gives the bitmask of all languages that contain it. For each text, hits are counted per
language and corrected for expected false positives, and the highest-scoring language is chosen.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, desc, expr, get, lit

from cardmart.errors import LayoutError
from cardmart.functions.sql import aliased_columns
from cardmart.llm.arrays import hash_ngrams, mix64, sizes_to_segment_ids
from cardmart.llm.corpus import is_valid_text
from cardmart.llm.tasks import Columns, count_grams, map_text_column
from cardmart.llm.words import LOWER, MARK, characters
from cardmart.scratch import materialize

UNDETERMINED = "und"
MAX_LANGUAGES = 256
DEFAULT_ORDERS = (2, 4)

# Each probe right-shifts the n-gram's hash by one of these amounts and uses the low bits as a cell index.
_PROBE_SHIFTS = (0, 19, 38)
MAX_CELL_BITS = 26
_USUAL_CELL_BITS, _CELLS_PER_GRAM = 22, 16
# The filters are sent to every task, so their size is capped.
MAX_FILTER_BYTES = 1 << 27
_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)


def _encode_letters(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points of the case-folded words, delimited by single zeros, and each position's text index."""
    code_points, char_classes, offsets = characters([text.casefold() for text in texts])
    is_word_char = char_classes >= MARK
    keep_mask = is_word_char | np.roll(is_word_char, 1)
    keep_mask[offsets[:-1]] = True
    return (code_points * is_word_char)[keep_mask], sizes_to_segment_ids(
        np.add.reduceat(keep_mask, offsets[:-1], dtype=np.int64)
    )


def _hash_ngrams_by_order(
    texts: Sequence[str], orders: Sequence[int]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram order, yield the unmixed n-gram hashes and the text index of each."""
    symbols, text_indices = _encode_letters(texts)
    for order in orders:
        hashes = hash_ngrams(symbols, order)
        end_text_indices = text_indices[order - 1 :]
        is_within_text = text_indices[: len(hashes)] == end_text_indices
        yield hashes[is_within_text], end_text_indices[is_within_text]


def _hash_all_ngrams(orders: Sequence[int], texts: Sequence[str]) -> np.ndarray:
    return mix64(
        np.concatenate([hashes for hashes, _ in _hash_ngrams_by_order(texts, orders)])
    )


@dataclass(frozen=True)
class LanguageBloomFilters:
    """A fitted language identification model.

    Attributes:
        languages: Language labels in descending order of training data size. Ties go to the earlier one.
        cells: The bit-sliced filters, with one row of bytes per eight languages.
        false_positive_rates: The false positive rate of each language's filter.
    """

    languages: tuple[str, ...]
    orders: tuple[int, ...]
    cells: np.ndarray
    false_positive_rates: np.ndarray

    def _hits(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's filter hit count per language and its total n-gram count."""
        mask_counts = np.zeros((len(self.cells), len(texts) * 256))
        for hashes, text_indices in _hash_ngrams_by_order(texts, self.orders):
            hashes = mix64(hashes).view(np.int64)
            probes = [
                hashes >> shift & self.cells.shape[1] - 1 for shift in _PROBE_SHIFTS
            ]
            for cells, counts in zip(self.cells, mask_counts):
                masks = functools.reduce(np.bitwise_and, map(cells.take, probes))
                counts += np.bincount(text_indices << 8 | masks, minlength=len(counts))
        mask_counts = mask_counts.reshape(len(self.cells), len(texts), 256)
        return np.hstack(mask_counts @ _BITS_OF_BYTE)[
            :, : len(self.languages)
        ], mask_counts[0].sum(1, keepdims=True)

    def identify(self, texts: Sequence[str]) -> Columns:
        """Return the language and score of each text. See ``predict`` for details."""
        if not self.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        hits, ngram_counts = self._hits(texts)
        fp_rates = self.false_positive_rates
        scores = np.clip(
            (hits - ngram_counts * fp_rates)
            / np.maximum(1 - fp_rates, 1e-9)
            / np.maximum(ngram_counts, 1),
            0,
            1,
        )
        _, char_classes, offsets = characters(texts)
        has_letters = np.maximum.reduceat(char_classes, offsets[:-1]) >= LOWER
        best_indices = np.where(has_letters, scores.argmax(axis=1), -1)
        return (
            np.array([*self.languages, UNDETERMINED], object)[best_indices],
            scores.max(axis=1) * has_letters,
        )

    def predict(self, text: Column | str) -> Column:
        """Return a struct of the predicted ``lang`` and its ``score``, the fraction of n-grams found in that language.

        The full text is scored. The result is ``und`` with score 0 if the text is null or has no letters,
        or if the model has no languages. Rows are scored independently, so duplicates are allowed.
        """
        return map_text_column(text, self.identify, "lang string, score double")


def _choose_cell_bits(ngram_counts: Sequence[int]) -> int:
    """Choose ``cell_bits`` from the number of distinct n-grams in each language."""
    target_bits = max(
        (_CELLS_PER_GRAM * max(ngram_counts, default=0)).bit_length(), _USUAL_CELL_BITS
    )
    return min(
        target_bits,
        MAX_CELL_BITS,
        (MAX_FILTER_BYTES // max((len(ngram_counts) + 7) // 8, 1)).bit_length() - 1,
    )


def fit_language_filters(
    examples_df: DataFrame,
    orders: Sequence[int] = DEFAULT_ORDERS,
    min_ratio: float = 0.25,
    cell_bits: int | None = None,
) -> LanguageBloomFilters:
    """Fit the filters on the full ``text`` of every row with a non-null ``lang``. Rows are not deduplicated.

    Args:
        orders: The n-gram lengths, in characters.
        min_ratio: A language keeps an n-gram, however rare, if its relative frequency there is at least this
            fraction of its maximum across languages. This filters out foreign quotations and boilerplate.
        cell_bits: The filters have ``2 ** cell_bits`` cells, each with one bit per language. By default they
            scale with the n-gram count up to ``MAX_FILTER_BYTES``; beyond that, the false positive rate rises.
    """
    if cell_bits is not None and not 6 <= cell_bits <= MAX_CELL_BITS:
        raise ValueError(f"cell_bits must be between 6 and {MAX_CELL_BITS}")
    labelled_df = examples_df.where(col("lang").isNotNull()).select(
        col("lang").cast("string"), is_valid_text("text")
    )
    counts_df = materialize(
        count_grams(
            labelled_df.toDF("lang", "text"),
            functools.partial(_hash_all_ngrams, tuple(orders)),
        )
    )
    language_stats_df = counts_df.groupBy("label").agg(
        *aliased_columns(total="sum(count)", grams="count(*)")
    )
    language_stats = language_stats_df.orderBy(desc("total"), "label").take(
        MAX_LANGUAGES + 1
    )
    if len(language_stats) > MAX_LANGUAGES:
        raise LayoutError(f"The examples have more than {MAX_LANGUAGES} languages.")
    totals = {row.label: row.total for row in language_stats}
    cell_bits = cell_bits or _choose_cell_bits([row.grams for row in language_stats])

    language_index = (
        array_position(lit(list(totals)).cast("array<string>"), col("label")) - 1
    ).cast("int")
    relative_freq = col("count") / get(
        lit(list(totals.values())).cast("array<long>"), language_index
    )
    frequencies_df = counts_df.select(
        "gram", language_index.alias("language"), relative_freq.alias("share")
    )
    threshold = min_ratio * F.max("share").over(Window.partitionBy("gram"))
    selected_ngrams_df = frequencies_df.withColumn("least", threshold).where(
        "share >= least"
    )
    probes_sql = ", ".join(
        f"shiftright(gram, {shift}) & {(1 << cell_bits) - 1}" for shift in _PROBE_SHIFTS
    )
    cells_df = selected_ngrams_df.selectExpr(
        "language", f"explode(array({probes_sql})) AS cell"
    )
    bitset_words_df = cells_df.groupBy(
        "language", *aliased_columns(word="int(cell DIV 64)")
    ).agg(expr("bit_or(shiftleft(1L, cell % 64))"))

    language_indices, word_indices, bits = (
        column.to_numpy() for column in bitset_words_df.toArrow().columns
    )
    filters = np.zeros((len(totals), 1 << cell_bits - 6), "<i8")
    filters[language_indices, word_indices] = bits
    sliced_filters = np.zeros(((len(totals) + 7) // 8, 1 << cell_bits), np.uint8)
    fill_ratios = np.zeros(len(totals))
    for i, filter_bits in enumerate(filters):
        filter_bits = np.unpackbits(filter_bits.view(np.uint8), bitorder="little")
        sliced_filters[i // 8] |= filter_bits << i % 8
        fill_ratios[i] = filter_bits.mean()
    return LanguageBloomFilters(
        tuple(totals), tuple(orders), sliced_filters, fill_ratios ** len(_PROBE_SHIFTS)
    )

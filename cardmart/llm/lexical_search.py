"""Exact BM25 search for any number of queries, over an inverted index stored as a Spark table.

The corpus is indexed in segments of a few megabytes, with one row per term and segment. This keeps
posting lists short even for a term that occurs in every document, and indexing needs no shuffle.

A search joins blocks of queries to the posting lists of their terms. Each task processes segments in
turn, sorting the lists by impact and running the best position algorithm (see ``best_position``). Hits
from earlier segments raise the pruning threshold for later ones. Only each task's top k are merged.
"""

from __future__ import annotations

import functools
import itertools
import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from cardmart.functions.sql import derive_columns, aliased_columns
from cardmart.llm.arrays import (
    sizes_to_segment_ids,
    group_indices_by_value,
    find_run_starts,
)
from cardmart.llm.best_position import ImpactLists, TopK
from cardmart.llm.corpus import select_valid_texts
from cardmart.llm.tasks import (
    Columns,
    split_to_binary_array,
    concat_binary_values,
    map_batches,
    map_texts,
    get_shuffle_partitions,
    iter_tables_by_key,
)
from cardmart.llm.terms import Terms, split_terms
from cardmart.scratch import materialize, materialize_with_cleanup

_POSTING_DTYPE = np.dtype([("slot", "<u4"), ("occurrences", "<u4")])
# The empty term's row stores the segment's directory, which maps each slot to a document ID and length.
_DIRECTORY_TERM = ""
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("length", "<i8")])

_POSTING_LISTS_SCHEMA = (
    "segment long, term string, documents long, occurrences long, postings binary"
)
_HITS_SCHEMA = "query_id long, doc_id long, score long"


@dataclass(frozen=True)
class Bm25:
    """BM25 scoring in integer arithmetic, so that scores and ties are identical across machines.

    Attributes:
        k1_tenths: The term frequency saturation parameter k1, in tenths.
        b_percent: The document length normalization parameter b, in percent.
    """

    k1_tenths: int = 12
    b_percent: int = 25

    def __post_init__(self) -> None:
        if self.k1_tenths < 0 or not 0 <= self.b_percent <= 100:
            raise ValueError(
                "k1_tenths must not be negative, and b_percent must be from 0 to 100."
            )

    def dampings(
        self, doc_lengths: np.ndarray, num_docs: int, total_terms: int
    ) -> np.ndarray:
        """Return each document's length normalization factor, given the corpus's document and term counts."""
        return self.k1_tenths * (
            100
            - self.b_percent
            + self.b_percent * doc_lengths * num_docs // total_terms
        )

    @staticmethod
    def impacts(term_freqs: np.ndarray, length_norms: np.ndarray) -> np.ndarray:
        """Return the saturated, length-normalized term frequencies, in millionths."""
        return 1_000_000_000 * term_freqs // (1000 * term_freqs + length_norms)

    @staticmethod
    def weight(doc_freq_expr: str, num_docs: int) -> str:
        """Build the SQL expression for a term's IDF weight, in thousandths, from its document frequency."""
        return f"floor(1000 * ln({2 * num_docs + 2}D / (2 * {doc_freq_expr} + 1)))"


DEFAULT_SCORING = Bm25()


def _count_term_frequencies(terms: Terms) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return parallel arrays of term code, text index and term frequency, sorted by code and then text index."""
    pairs, term_freqs = np.unique(
        terms.codes.astype(np.int64) << 32 | sizes_to_segment_ids(terms.counts),
        return_counts=True,
    )
    return pairs >> 32, pairs & 0xFFFFFFFF, term_freqs


def _index_segment(doc_ids: list[int], texts: list[str]) -> Columns:
    terms = split_terms(texts)
    codes, slots, term_freqs = _count_term_frequencies(terms)
    offsets = np.append(find_run_starts(codes), len(codes))
    directory = np.rec.fromarrays([doc_ids, terms.counts], _DOCUMENT_DTYPE).tobytes()
    postings = split_to_binary_array(
        np.rec.fromarrays([slots, term_freqs], _POSTING_DTYPE), offsets
    )
    return (
        np.full(len(offsets), doc_ids[0]),
        pa.concat_arrays([pa.array([_DIRECTORY_TERM]), terms.spellings]),
        np.append(np.count_nonzero(terms.counts), np.diff(offsets)),
        np.append(len(terms.codes), np.bincount(terms.codes)),
        pa.concat_arrays([pa.array([directory]), postings]),
    )


def _extract_query_terms(query_ids: list[int], texts: list[str]) -> Columns:
    """Return each query's distinct terms and their frequencies, plus the directory term with frequency 0."""
    terms = split_terms(texts)
    codes, query_indices, term_freqs = _count_term_frequencies(terms)
    return (
        np.append(np.take(query_ids, query_indices), query_ids),
        pa.concat_arrays(
            [terms.spellings.take(codes), pa.repeat(_DIRECTORY_TERM, len(texts))]
        ),
        np.append(term_freqs, [0] * len(texts)),
    )


@dataclass(frozen=True)
class _Searcher:
    """Searches a task's segments, given the scoring parameters and the corpus's document and term counts."""

    k: int
    scoring: Bm25
    documents: int
    terms: int

    def _impact_lists(self, directory: bytes, posting_lists: pa.Table) -> ImpactLists:
        documents = np.frombuffer(directory, _DOCUMENT_DTYPE)
        postings = concat_binary_values(posting_lists["postings"], _POSTING_DTYPE)
        length_norms = self.scoring.dampings(
            documents["length"], self.documents, self.terms
        )
        impacts = self.scoring.impacts(
            postings["occurrences"].astype(np.int64), length_norms[postings["slot"]]
        )
        return ImpactLists(
            documents["doc_id"],
            posting_lists["documents"].to_numpy(),
            postings["slot"],
            impacts,
        )

    def _search_segment(
        self, segment: pa.Table, top_k_by_query: dict[int, TopK]
    ) -> None:
        """Run a block's queries against one segment, whose first row must be its directory."""
        impact_lists = self._impact_lists(segment["postings"][0].as_py(), segment[1:])
        queries_by_term = segment["uses"][1:].combine_chunks()
        term_indices = pc.list_parent_indices(queries_by_term).to_numpy()
        query_ids, weights = (
            values.to_numpy() for values in queries_by_term.flatten().flatten()
        )
        for query_id, indices in group_indices_by_value(query_ids):
            impact_lists.search(
                term_indices[indices], weights[indices], top_k_by_query[query_id]
            )

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for _, segments in itertools.groupby(
            iter_tables_by_key(batches, "block", "segment"),
            lambda table: table["block"][0],
        ):
            top_k_by_query = defaultdict(functools.partial(TopK, self.k))
            for segment in segments:
                self._search_segment(segment, top_k_by_query)
            if top_k_by_query:
                doc_ids, scores = zip(
                    *(
                        (top_k.doc_ids, top_k.scores)
                        for top_k in top_k_by_query.values()
                    )
                )
                yield np.repeat(
                    list(top_k_by_query), list(map(len, scores))
                ), np.concatenate(doc_ids), np.concatenate(scores)


@dataclass(frozen=True)
class InvertedIndex:
    """The posting lists of all terms in a corpus.

    ``lists`` is a plain DataFrame: write it to persist the index, and pass it back here to search again. It
    stores no corpus-wide statistics, so indexes of disjoint corpora can be merged with a union.
    """

    lists: DataFrame

    @classmethod
    def build(
        cls, docs_df: DataFrame, segment_characters: int = 8 << 20
    ) -> InvertedIndex:
        """Index the full text of every document. See ``corpus`` for how IDs, nulls and extra columns are handled.

        Args:
            segment_characters: The number of characters a task holds in memory at once. Does not affect results.
        """
        return cls(
            materialize(
                map_texts(
                    select_valid_texts(docs_df),
                    _index_segment,
                    _POSTING_LISTS_SCHEMA,
                    segment_characters,
                )
            )
        )

    def _hits(
        self, queries_df: DataFrame, k: int, scoring: Bm25, block_queries: int
    ) -> DataFrame:
        """Return up to ``k`` candidates per query and shuffle partition, a superset of each query's global top k."""
        query_terms_df = materialize(
            map_texts(
                queries_df,
                _extract_query_terms,
                "query_id long, term string, repeats long",
            )
        )
        num_blocks = (
            math.ceil(
                query_terms_df.where(col("term") == _DIRECTORY_TERM).count()
                / block_queries
            )
            or 1
        )
        agg_exprs = aliased_columns(
            documents="sum(documents)", occurrences="sum(occurrences)"
        )
        term_stats_df = materialize(
            self.lists.join(query_terms_df, "term", "left_semi")
            .groupBy("term")
            .agg(*agg_exprs)
        )
        _, num_docs, total_terms = term_stats_df.where(
            col("term") == _DIRECTORY_TERM
        ).first() or (None, 0, 0)

        weighted_df = derive_columns(
            query_terms_df.join(term_stats_df, "term"),
            weight=f"repeats * {scoring.weight('documents', num_docs)}",
        )
        by_term_and_block = weighted_df.where("documents > 0").groupBy(
            "term", *aliased_columns(block=f"pmod(xxhash64(query_id), {num_blocks})")
        )
        block_terms_df = materialize(
            by_term_and_block.agg(
                *aliased_columns(uses="collect_list(struct(query_id, weight))")
            )
        )
        partitioned_df = self.lists.join(block_terms_df, "term").repartition(
            get_shuffle_partitions(query_terms_df.sparkSession), "block", "segment"
        )
        sorted_df = partitioned_df.sortWithinPartitions(
            "block", "segment", "term"
        ).drop("term", "occurrences")
        return map_batches(
            sorted_df, _Searcher(k, scoring, num_docs, total_terms), _HITS_SCHEMA
        )

    def search(
        self,
        queries_df: DataFrame,
        k: int = 20,
        scoring: Bm25 = DEFAULT_SCORING,
        block_queries: int = 2000,
    ) -> DataFrame:
        """Return the top ``k`` documents per query, as ``query_id``, 1-based ``rank``, ``doc_id`` and ``score``.

        Ties are broken by ascending ``doc_id``. Only positive scores are returned, so null or empty queries
        and documents never match, and an empty table on either side yields no rows. Each term is weighted
        by its frequency in the query. Queries may be of any length.

        Args:
            queries_df: Rows with an integer ``query_id`` and a ``text``, handled like documents in ``corpus``.
            block_queries: The target number of queries a task holds at once. Does not affect results.
        """
        if k < 1:
            raise ValueError("k must be at least 1")
        texts_df = select_valid_texts(
            queries_df.select(col("query_id").alias("doc_id"), "text")
        )
        hits_df = materialize_with_cleanup(
            queries_df.sparkSession,
            lambda: self._hits(texts_df, k, scoring, block_queries),
        )
        ranked_df = derive_columns(
            hits_df,
            rank="row_number() OVER (PARTITION BY query_id ORDER BY score DESC, doc_id)",
        )
        return ranked_df.where(col("rank") <= k).select(
            "query_id", "rank", "doc_id", "score"
        )

"""Byte-level BPE: encode by shuffling the corpus's distinct words, and decode with a broadcast join.

1. Each block of documents (see ``blocks``) is split into words, or pre-tokens. Each block group is
   dictionary-encoded: it stores its distinct words and, for every text position, the index of its word.
2. The words are hash-partitioned into shards. Each block group sends a word once, regardless of its
   frequency, and all copies reach the same shard. The word is encoded once there, and its token ids are
   joined back to every block group that requested it.
3. Each block assembles the token ids in position order.

Decoding explodes the ids, joins them to a lookup table of token bytes and concatenates by position.
"""

from __future__ import annotations

import base64
import functools
import heapq
import itertools
import os
import zlib
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import approx_count_distinct, broadcast, explode, expr

from cardmart.errors import IntegrityError, LayoutError
from cardmart.llm import blocks
from cardmart.llm.arrays import sizes_to_offsets, group_indices_by_value, concat_ranges
from cardmart.llm.corpus import select_valid_texts
from cardmart.llm.split_patterns import splitter
from cardmart.llm.tasks import (
    Columns,
    iter_text_chunks,
    map_batches,
    iter_rows,
    get_shuffle_partitions,
)

# Pre-tokenization pattern used by the public 50,000-token byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
DEFAULT_RANKS_FILE = "byte_bpe_50k.tiktoken"

# The vocabulary is sent to every task, so its size is capped.
MAX_VOCABULARY_BYTES = 16 << 20

# Safe word terminators within a payload: this byte never occurs in UTF-8, and no token has this id.
_WORD_TERMINATOR = b"\xff"
_IDS_TERMINATOR = -1
# The distinct word count is estimated from a sample: the words whose hash is a multiple of this value.
_PROBE_RATE = 256
# Tokens per row in the decoding joins. Batching them helps because a row costs far more than a token table probe.
_RUN_TOKENS = 8
# ``positions`` index into ``slots``, which index into the ``words`` stored in the first block of each group.
_BLOCKS_SCHEMA = "doc_ids array<long>, sizes array<int>, positions binary, slots binary, words binary, probes array<binary>"


@dataclass(frozen=True)
class Vocabulary:
    """A mapping from tokens to ids, which also serve as merge ranks, and the pre-tokenization pattern."""

    ranks: dict[bytes, int]
    pattern: str = SPLIT_PATTERN

    def __post_init__(self) -> None:
        if any(bytes([value]) not in self.ranks for value in range(256)):
            raise LayoutError("A byte-level vocabulary must hold all 256 single bytes.")
        if (
            len(set(self.ranks.values())) < len(self.ranks)
            or min(self.ranks.values()) < 0
        ):
            raise LayoutError("Token ids must be distinct and not negative.")
        if sum(map(len, self.ranks)) > MAX_VOCABULARY_BYTES:
            raise LayoutError(
                f"A vocabulary may hold at most {MAX_VOCABULARY_BYTES} bytes."
            )

    @classmethod
    def load(
        cls, path: str | Path | None = None, pattern: str = SPLIT_PATTERN
    ) -> Vocabulary:
        """Load a file with one Base64 token and rank per line, by default ``DEFAULT_RANKS_FILE`` in ``$TOKENIZER_DIR``."""
        path = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"]) / DEFAULT_RANKS_FILE
        )
        entries = (
            line.split() for line in path.read_bytes().splitlines() if line.strip()
        )
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in entries}, pattern
        )

    def encode_word(self, word: bytes) -> list[int]:
        """Encode a word by merging the lowest-ranked adjacent pair, leftmost first, until no pair forms a token.

        Parts are identified by their start offset. A heap of candidate merges makes this O(n log n).
        """
        ranks, size = self.ranks, len(word)
        if word in ranks:
            return [ranks[word]]
        ends = [*range(1, size + 1), 0]
        prev_starts = list(range(-1, size))
        merge_heap = [
            (ranks[word[i : i + 2]], i, i + 2)
            for i in range(size - 1)
            if word[i : i + 2] in ranks
        ]
        heapq.heapify(merge_heap)
        while merge_heap:
            _, start, end = heapq.heappop(merge_heap)
            middle = ends[start]
            if not middle or ends[middle] != end:
                continue
            ends[start], ends[middle], prev_starts[end] = end, 0, start
            for left, right in ((prev_starts[start], end), (start, ends[end])):
                if left >= 0 and right and word[left:right] in ranks:
                    heapq.heappush(merge_heap, (ranks[word[left:right]], left, right))
        return [ranks[word[start:end]] for start, end in enumerate(ends) if end]


def _hash_words(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(zlib.crc32, words), np.int64, len(words))


def _pack_words(words: list[bytes]) -> bytes:
    return blocks.pack(_WORD_TERMINATOR.join([*words, b""]))


def _unpack_words(payload: bytes) -> list[bytes]:
    return blocks.unpack(payload).split(_WORD_TERMINATOR)[:-1]


def _pack_indices(places: np.ndarray) -> bytes:
    """Pack small integers with byte-stream-split encoding, which compresses to about 1.5 bytes per value."""
    return blocks.pack(places.astype("<u4").view(np.uint8).reshape(-1, 4).T)


def _unpack_indices(payload: bytes) -> np.ndarray:
    return blocks.unpack_all([payload], np.uint8).reshape(4, -1).T.flatten().view("<u4")


def _pretokenize_block(
    pattern: str, doc_ids: list[int], texts: list[str]
) -> tuple[list, list, bytes, pa.Array]:
    """Return a block's document ids, word counts, packed word indices and distinct words by descending frequency."""
    words_per_doc = [
        pa.array(words, pa.binary()) for words in map(splitter(pattern), texts)
    ]
    dict_encoded = pa.concat_arrays(words_per_doc).dictionary_encode()
    codes = dict_encoded.indices.to_numpy()
    frequency_order = np.argsort(-np.bincount(codes), kind="stable")
    positions = _pack_indices(np.argsort(frequency_order)[codes])
    return (
        doc_ids,
        list(map(len, words_per_doc)),
        positions,
        dict_encoded.dictionary.take(frequency_order),
    )


def _pretokenize_block_groups(
    pattern: str, block_characters: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    pretokenized_blocks = (
        _pretokenize_block(pattern, *block)
        for block in iter_text_chunks(batches, block_characters)
    )
    for block_group in itertools.batched(pretokenized_blocks, blocks.BLOCKS_PER_GROUP):
        doc_ids, sizes, positions, block_words = zip(*block_group)
        dict_encoded = pa.concat_arrays(block_words).dictionary_encode()
        null_padding = [None] * (len(block_group) - 1)
        slots = map(
            _pack_indices,
            np.split(
                dict_encoded.indices.to_numpy(),
                sizes_to_offsets(list(map(len, block_words)))[1:-1],
            ),
        )
        words = dict_encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
        sampled_words = [
            words[i] for i in np.flatnonzero(_hash_words(words) % _PROBE_RATE == 0)
        ]
        yield doc_ids, sizes, positions, list(slots), [
            _pack_words(words),
            *null_padding,
        ], [sampled_words, *null_padding]


def _route_words_to_shards(
    shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for block_id, packed_words in iter_rows(batches):
        words = _unpack_words(packed_words)
        indices_by_shard = dict(group_indices_by_value(_hash_words(words) % shards))
        payloads = [
            _pack_words([words[i] for i in indices.tolist()])
            for indices in indices_by_shard.values()
        ]
        yield list(indices_by_shard), [block_id // blocks.BLOCKS_PER_GROUP] * len(
            indices_by_shard
        ), payloads


def _encode_shard(
    vocabulary: Vocabulary, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Encode each payload of words into token ids. Only the shard's distinct words are held in memory."""

    @functools.cache
    def encode_cached(word: bytes) -> bytes:
        return array("i", [*vocabulary.encode_word(word), _IDS_TERMINATOR]).tobytes()

    for batch in batches:
        replies = [
            blocks.pack(b"".join(map(encode_cached, _unpack_words(payload))))
            for _, _, payload in iter_rows([batch])
        ]
        yield batch["shelf"], batch["shard"], replies


def _assemble_block_group(
    shards: int, shelf: list[dict], replies: list[bytes]
) -> Iterator[Columns]:
    """Build each document's token ids by concatenating the ids of its words in position order."""
    reply_ids = blocks.unpack_all(replies, np.int32)
    lengths = np.diff(np.flatnonzero(reply_ids == _IDS_TERMINATOR), prepend=-1) - 1
    ids_in_reply_order = pa.ListArray.from_arrays(
        sizes_to_offsets(lengths), reply_ids[reply_ids != _IDS_TERMINATOR]
    )
    (packed_words,) = (block["words"] for block in shelf if block["words"])
    reply_indices = np.argsort(
        np.argsort(_hash_words(_unpack_words(packed_words)) % shards, kind="stable")
    )
    for block in shelf:
        ids_by_slot = ids_in_reply_order.take(
            reply_indices[_unpack_indices(block["slots"])]
        )
        ids_by_position = ids_by_slot.take(_unpack_indices(block["positions"]))
        doc_offsets = ids_by_position.offsets.take(sizes_to_offsets(block["sizes"]))
        yield block["doc_ids"], pa.ListArray.from_arrays(
            doc_offsets, ids_by_position.values
        )


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    block_characters: int = 6 << 20,
    shard_words: int = 500_000,
) -> DataFrame:
    """Tokenize documents into rows of ``doc_id`` and token ``ids``, without special tokens.

    A null or empty text produces no ids. Texts and words may be of any length. See ``corpus`` for how
    document ids and extra columns are handled.

    Args:
        block_characters: Characters of text that a task holds at once. Larger blocks shuffle fewer words.
        shard_words: Target number of distinct words per task. Neither setting affects the result.
    """
    pretokenize = functools.partial(
        _pretokenize_block_groups, vocabulary.pattern, block_characters
    )
    blocks_df = blocks.store(
        map_batches(select_valid_texts(docs), pretokenize, _BLOCKS_SCHEMA)
    )

    sampled_word_count = (
        blocks_df.select(explode("probes").alias("word"))
        .agg(approx_count_distinct("word"))
        .first()[0]
    )
    num_shards = max(
        get_shuffle_partitions(docs.sparkSession),
        sampled_word_count * _PROBE_RATE // shard_words + 1,
    )
    words_df = blocks_df.select("block", "words").where("length(words) > 0")
    route_words = functools.partial(_route_words_to_shards, num_shards)
    requests_df = map_batches(
        words_df, route_words, "shard int, shelf long, parcel binary"
    )
    encode_shard = functools.partial(_encode_shard, vocabulary)
    replies_df = map_batches(
        requests_df.repartitionById(num_shards, "shard"),
        encode_shard,
        "shelf long, sender int, parcel binary",
    )

    assemble = functools.partial(_assemble_block_group, num_shards)
    return blocks.cogroup_with_replies(
        blocks_df.drop("probes"), replies_df, assemble, "doc_id long, ids array<int>"
    )


def _merge_token_runs(runs: pa.RecordBatch) -> Columns:
    """Merge each document's complete, ordered token runs into a single row."""
    positions = runs["position"].to_numpy()
    doc_starts = np.flatnonzero(positions == 0)
    doc_offsets = np.append(doc_starts, len(positions))
    if not np.array_equal(
        positions, concat_ranges(np.zeros_like(doc_starts), np.diff(doc_offsets))
    ):
        raise IntegrityError(
            "The join with the token table did not keep the tokens in order."
        )
    ids = pa.ListArray.from_arrays(
        runs["run"].offsets.take(doc_offsets), runs["run"].values
    )
    return (
        runs["doc_id"].take(doc_starts),
        ids,
        pc.binary_join(pa.ListArray.from_arrays(doc_offsets, runs["bytes"]), b""),
    )


def _concatenate_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    pending_batches: list[pa.RecordBatch] = []
    for batch in batches:
        doc_starts = np.flatnonzero(batch["position"].to_numpy() == 0)
        if len(doc_starts) and (pending_batches or doc_starts[-1]):
            yield _merge_token_runs(
                pa.concat_batches([*pending_batches, batch.slice(0, doc_starts[-1])])
            )
            pending_batches = []
            batch = batch.slice(doc_starts[-1])
        pending_batches.append(batch)
    if pending_batches:
        yield _merge_token_runs(pa.concat_batches(pending_batches))


def decode(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode token ids, returning ``doc_id``, ``ids`` and the ``decoded`` bytes for each row.

    A null ``ids`` array is treated as empty. A row with an out-of-vocabulary id decodes to null.
    Duplicate and null ``doc_id`` values are allowed; extra columns are dropped. The token table is
    broadcast, so each document's tokens stay contiguous and no shuffle is needed.
    """
    token_table = pa.table(
        {
            "id": pa.array(vocabulary.ranks.values(), pa.int32()),
            "piece": list(vocabulary.ranks),
        }
    )
    tokens_df = encoded_df.sparkSession.createDataFrame(token_table)
    ids_df = encoded_df.selectExpr(
        "bigint(doc_id) AS doc_id", "coalesce(CAST(ids AS array<int>), array()) AS ids"
    )
    runs_expr = f"transform(sequence(1, size(ids) + 1, {_RUN_TOKENS}), start -> slice(ids, start, {_RUN_TOKENS}))"
    runs_df = ids_df.selectExpr("doc_id", f"posexplode({runs_expr}) AS (position, run)")
    for i in range(_RUN_TOKENS):
        runs_df = runs_df.join(
            broadcast(tokens_df.toDF(f"id{i}", f"piece{i}")),
            expr(f"get(run, {i}) = id{i}"),
            "left",
        )
    concat_args = ", ".join(
        f"if(size(run) > {i}, piece{i}, X'')" for i in range(_RUN_TOKENS)
    )
    runs_df = runs_df.selectExpr(
        "doc_id", "position", "run", f"concat({concat_args}) AS bytes"
    )
    return map_batches(
        runs_df, _concatenate_documents, "doc_id long, ids array<int>, decoded binary"
    )

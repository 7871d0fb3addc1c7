"""Test BPE encoding against tiktoken, and decoding by round trip."""

import random

import pyarrow.parquet as pq
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from cardmart.errors import LayoutError
from cardmart.llm import blocks, bpe
from cardmart.llm.split_patterns import splitter
from tests.llm.corpora import EDGE_CASE_TEXTS, index_by_id, generate_prose, table
from tests.support import get_executed_plan


@pytest.fixture(scope="module")
def library(vocabulary):
    return tiktoken.Encoding(
        "own",
        pat_str=vocabulary.pattern,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )


@settings(max_examples=300, deadline=None, database=None)
@given(st.text("aeinrstéß日", min_size=1, max_size=40))
def test_encode_word_matches_tiktoken(vocabulary, library, word):
    assert vocabulary.encode_word(word.encode()) == library.encode_ordinary(word)


def test_character_classes_match_tiktoken_for_all_code_points():
    all_chars = "".join(
        chr(code_point)
        for code_point in range(0x110000)
        if not 0xD800 <= code_point < 0xE000
    )
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    for pattern in (r"\p{L}", r"\p{N}", r"\s", r"\S", r"[^\s\p{L}\p{N}]"):
        encoding = tiktoken.Encoding(
            "classes", pat_str=pattern, mergeable_ranks=byte_ranks, special_tokens={}
        )
        for text in (all_chars, all_chars[: all_chars.index("\U00010000")]):
            assert not set(splitter(pattern)(text)) ^ set(
                bytes(encoding.encode_ordinary(text)).decode()
            )


def test_store_writes_one_file_per_task_and_one_row_group_per_block(spark):
    stored_df = blocks.store(spark.range(0, 60, 1, 3))
    assert [
        pq.read_metadata(path.removeprefix("file://")).num_row_groups
        for path in stored_df.inputFiles()
    ] == [20] * 3


@pytest.mark.parametrize("block_characters", [100, 2_000, 8 << 20])
def test_encode_matches_tiktoken_and_decode_round_trips(
    spark, vocabulary, library, block_characters
):
    rng = random.Random(3)
    random_texts = [
        "".join(rng.choices("a s't've 1\n\t!é\xa0\x1c\u3000日🎉", k=60))
        for _ in range(40)
    ]
    long_texts = [generate_prose(rng, 15_000), "ab" * 20_000, " " * 5_000]
    texts = [
        *EDGE_CASE_TEXTS,
        "<|endoftext|> I'm  a\u0c5c's",
        *random_texts,
        *long_texts,
        *(generate_prose(rng, 5) for _ in range(30)),
    ]
    rows = index_by_id(
        bpe.decode(
            bpe.encode(table(spark, enumerate(texts)), vocabulary, block_characters),
            vocabulary,
        )
    )
    assert len(rows) == len(texts)
    for doc_id, text in enumerate(texts):
        assert rows[doc_id].ids == library.encode_ordinary(text or "")
        assert rows[doc_id].decoded == (text or "").encode()


def test_decode_handles_null_duplicate_and_unknown_ids(spark, vocabulary):
    token_id = vocabulary.ranks[b" the"]
    rows = [
        (1, None),
        (2, []),
        (3, [token_id]),
        (3, [token_id]),
        (None, [token_id, token_id]),
        (5, [token_id, 10**6]),
        (6, [None]),
    ]
    decoded_df = bpe.decode(
        spark.createDataFrame(rows, "doc_id long, ids array<int>").coalesce(1),
        vocabulary,
    )
    assert [row.decoded for row in decoded_df.collect()] == [
        b"",
        b"",
        b" the",
        b" the",
        b" the the",
        None,
        None,
    ]


def test_only_words_and_token_ids_are_shuffled(spark, vocabulary):
    plan = get_executed_plan(
        bpe.decode(bpe.encode(table(spark, [(1, "a")]), vocabulary), vocabulary)
    )
    assert plan.count(" Exchange ") == 2 and "Bucketed: true" in plan


def test_rejects_vocabulary_with_missing_byte_tokens():
    with pytest.raises(LayoutError):
        bpe.Vocabulary({b"a": 0})


def test_rejects_pattern_with_unpinned_character_classes():
    with pytest.raises(LayoutError):
        splitter(r"\p{Lu}+")

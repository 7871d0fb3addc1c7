"""Small test corpora and helpers. All words, junk text and benchmark items here are synthetic."""

from __future__ import annotations

import itertools
import random
import re
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

FUNCTION_WORDS = "the of and to in a is it".split()
SYLLABLES = "ba ter min sol ra ving ton el ous pre dan lu".split()
WORDS = [
    "".join(parts)
    for size in (2, 3)
    for parts in itertools.product(SYLLABLES, repeat=size)
]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "\0",
    "a",
    "1234",
    "ß İ ǅ é",
    "日本語のテキスト。",
    "🎉",
    "a\x1c\x85\xa0  b\r\n",
]


def words(rng: random.Random, count: int) -> list[str]:
    """Return random words, about a third of which are function words."""
    return [
        rng.choice(FUNCTION_WORDS if rng.random() < 0.33 else WORDS)
        for _ in range(count)
    ]


def generate_prose(rng: random.Random, num_sentences: int) -> str:
    """Generate random sentences, each capitalized and ending in a period."""
    return " ".join(
        " ".join(words(rng, rng.randint(4, 16))).capitalize() + "."
        for _ in range(num_sentences)
    )


def apply_random_edits(
    rng: random.Random, tokens: Sequence[str], num_edits: int
) -> list[str]:
    """Return a copy of the tokens with `num_edits` random substitutions, insertions or deletions applied."""
    result = list(tokens)
    for _ in range(num_edits):
        pos, (num_removed, num_added) = rng.randrange(len(result)), rng.choice(
            [(1, 1), (0, 1), (1, 0)]
        )
        result[pos : pos + num_removed] = rng.choices(WORDS, k=num_added)
    return result


def reference_tokenize(text: str | None) -> list[str]:
    """Split a text into terms using a regex-based reference implementation."""
    lowered = (text or "").encode().lower().decode()
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def table(
    spark: SparkSession,
    rows: Iterable[tuple],
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Create a DataFrame of (id, text) rows with at most three partitions."""
    rows = list(rows)
    ids = pa.array([row[0] for row in rows], pa.int64())
    texts = pa.array([row[1] for row in rows], pa.string())
    return spark.createDataFrame(pa.table({id_col: ids, text_col: texts})).coalesce(3)


def index_by_id(df: DataFrame) -> dict:
    """Collect the rows into a dict keyed by the first column, which must be unique."""
    rows = df.collect()
    rows_by_id = {row[0]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id

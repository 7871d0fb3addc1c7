"""The input contract for document tables.

A document table has an integer ``doc_id`` and a ``text`` column. All operators that compare documents
or reference them in their results follow the same rules:

* Null text is treated as empty, and invalid UTF-8 bytes are replaced with U+FFFD.
* Text is never truncated.
* Rows with a null id cannot be referenced and are dropped.
* Rows are deduplicated by id, keeping the row with the lexicographically greatest text.
* Extra columns do not affect results. When passed through, they are overwritten by output columns of the same name.
* Empty input produces an empty result with the usual schema.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    max_by,
    struct,
    to_json,
)


def is_valid_text(text: Column | str) -> Column:
    """Return the text with invalid UTF-8 replaced and nulls converted to empty strings."""
    return coalesce(make_valid_utf8(text), lit(""))


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Keep one full row per non-null id. Only the ids are shuffled unless there are duplicates."""
    docs = docs.where(col("doc_id").isNotNull())
    if docs.groupBy("doc_id").count().where("count > 1").isEmpty():
        return docs
    struct_df = docs.select(struct("*").alias("row"))
    sort_key = struct(is_valid_text("row.text"), to_json("row"))
    return (
        struct_df.groupBy("row.doc_id")
        .agg(max_by("row", sort_key).alias("row"))
        .select("row.*")
    )


def select_valid_texts(docs: DataFrame) -> DataFrame:
    """Select a unique ``doc_id bigint`` and a sanitized ``text``, both non-null."""
    return deduplicate_by_id(
        docs.select(col("doc_id").cast("bigint"), is_valid_text("text").alias("text"))
    )


def hint_no_broadcast(df: DataFrame) -> DataFrame:
    """Hint a shuffle hash join between the texts and a narrow DataFrame whose row count grows with the corpus.

    The DataFrame is never broadcast, so the plan is the same at any scale. It is used as the build
    side, so the texts are streamed instead of sorted.
    """
    return df.hint("shuffle_hash")


def exclude_documents(docs: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Return the deduplicated documents whose ``doc_id`` is not in ``excluded_df``, keeping all columns."""
    excluded_df = excluded_df.select(col("doc_id").alias("unwanted_id"))
    docs = deduplicate_by_id(docs)
    return docs.join(
        excluded_df, col("doc_id") == excluded_df["unwanted_id"], "left_anti"
    )

"""From raw documents to token ids: quality filter, line dedup, near-dedup, decontamination and encoding.

Every stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data folder containing
the ``documents`` and ``benchmark`` tables. All stages but the last preserve their input columns.
Missing and duplicate ids, null texts and empty tables are handled as described in ``cardmart.llm.corpus``;
only the quality filter evaluates each row independently of its id. No stage truncates long texts.
For identical texts with different ids, the two deduplication stages prefer the lowest id, and the
other stages treat all copies the same.
"""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct

from cardmart import scratch
from cardmart.llm import bpe
from cardmart.llm.corpus import hint_no_broadcast, select_valid_texts
from cardmart.llm.decontamination import drop_contaminated
from cardmart.llm.line_dedup import remove_repeated_lines
from cardmart.llm.near_dedup import drop_near_duplicates
from cardmart.llm.quality import drop_low_quality
from cardmart.llm.queries import read_documents, read_table
from cardmart.session import get_session


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop empty documents and those rejected by a classifier trained on heuristic labels of this same corpus."""
    return drop_low_quality(docs)


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate runs of lines and recompute ``n_chars``. Drop documents that lose all their text."""
    packed_df = docs.select(
        "doc_id", "text", struct("*").dropFields("text").alias("row")
    )
    deduped_df = remove_repeated_lines(packed_df).where(
        r"n_lines_removed = 0 OR text RLIKE r'\S'"
    )
    updated_columns = {"text": col("text"), "n_chars": length("text").cast("long")}
    return deduped_df.select(
        *(
            updated_columns.get(name, col("row")[name]).alias(name)
            for name in docs.columns
        )
    )


def _get_untrimmed_texts(docs: DataFrame, originals: DataFrame) -> DataFrame:
    """Return the originals of the documents that consist of some, but not all, of their original lines."""
    line_hashes_expr = r"transform(split(text, '\n'), line -> xxhash64(line))"
    originals = select_valid_texts(originals)
    remaining_lines_df = hint_no_broadcast(
        select_valid_texts(docs).selectExpr("doc_id", f"{line_hashes_expr} AS kept")
    )
    joined_df = originals.selectExpr("doc_id", f"{line_hashes_expr} AS whole").join(
        remaining_lines_df, "doc_id"
    )
    trimmed_df = joined_df.where(
        "size(kept) < size(whole) AND size(array_except(kept, whole)) = 0"
    )
    return originals.join(
        hint_no_broadcast(trimmed_df.select("doc_id")), "doc_id", "left_semi"
    )


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the least id of each class of near duplicates.

    The line stage leaves of a near copy just the lines in which it differs. So a document that has lost
    lines is compared both as it is now and as the folder's ``documents`` have it.
    """
    untrimmed_df = scratch.materialize_with_cleanup(
        spark,
        partial(_get_untrimmed_texts, docs, read_table(spark, sf_dir, "documents")),
    )
    return drop_near_duplicates(docs, former=untrimmed_df)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ``ids`` and ``n_tokens``, with the SHA-256 of the decoded text."""
    vocabulary = bpe.Vocabulary.load()
    tokens_df = bpe.decode(bpe.encode(docs, vocabulary), vocabulary)
    return tokens_df.selectExpr(
        "doc_id",
        "ids",
        "bigint(size(ids)) AS n_tokens",
        "sha2(decoded, 256) AS decoded_sha256",
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", dedup_lines),
    ("minhash_near_dedup", dedup_documents),
    ("benchmark_decontamination", decontaminate),
    ("byte_level_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing intermediate results as Parquet."""
    docs = read_documents(spark, sf_dir)
    *cleaning_stages, (_, final_stage) = STAGES
    for _, stage in cleaning_stages:
        docs = scratch.materialize_with_cleanup(
            spark, partial(stage, spark, docs, sf_dir)
        )
    return final_stage(spark, docs, sf_dir)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline on a data folder and write the token ids to a new Parquet table."""
    parser = ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "data", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="where the table goes")
    args = parser.parse_args(argv)
    spark = get_session("corpus-pipeline")
    with scratch.scope(spark):
        run(spark, args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()

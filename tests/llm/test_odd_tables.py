"""Test every operator and pipeline stage on empty tables, null and duplicate IDs, and conflicting column names."""

import os
import random

import pytest
from pyspark.sql.functions import expr, lit

import corpus_pipeline
from cardmart.llm import bpe
from cardmart.llm.decontamination import flag_contaminated
from cardmart.llm.exact_dedup import group_copies
from cardmart.llm.fingerprints import fingerprint_documents
from cardmart.llm.html_text import extract_text
from cardmart.llm.language_id import fit_language_filters
from cardmart.llm.lexical_search import InvertedIndex
from cardmart.llm.line_dedup import remove_repeated_lines
from cardmart.llm.near_dedup import near_duplicate_classes
from cardmart.llm.quality import classify_quality
from cardmart.llm.queries import URL_RULES
from cardmart.llm.resampling import resample
from cardmart.llm.suffix_dedup import remove_repeated_strings
from cardmart.llm.url_filter import filter_urls
from tests.llm.corpora import index_by_id, generate_prose, table
from tests.support import assert_same_rows, get_data_folder

CONFLICTING_COLUMNS = """a at b block bucket count first host ids keep_id kept label last line lines lot n_lines others owner path
    fingerprint quality_score rank removed_runs row rule score size spans term unwanted_id verdict weight
    with.dot""".split()

DOCUMENT_OPERATORS = {
    "copies": group_copies,
    "tokens": lambda df: bpe.encode(df, bpe.Vocabulary.load()),
    "near duplicates": near_duplicate_classes,
    "lines": remove_repeated_lines,
    "strings": remove_repeated_strings,
    "leaks": lambda df: flag_contaminated(
        df, df.withColumnRenamed("doc_id", "item_id")
    ),
    "sample": lambda df: resample(df, df.where("doc_id = 4"), share=0.5),
    "matches": lambda df: InvertedIndex.build(df).search(
        df.withColumnRenamed("doc_id", "query_id"), k=1
    ),
}
ROW_OPERATORS = {
    "urls": lambda df: filter_urls(df.withColumn("url", df.text), URL_RULES),
    "languages": lambda df: df.withColumn(
        "guess", fit_language_filters(df).predict("text")
    ),
    "quality": classify_quality,
    "fingerprints": fingerprint_documents,
    "pages": lambda df: extract_text(df.withColumn("html", df.text)),
}
ROW_CHECKS = {
    "urls": lambda row: (row.host, row.path, row.rule, row.verdict)
    == ("", "", None, "allow"),
    "languages": lambda row: row.guess.lang == ("en" if row.text else "und"),
    "quality": lambda row: row.kept == bool(row.text),
    "fingerprints": lambda row: any(row.fingerprint) == bool(row.text),
    "pages": lambda row: row.text == (row.html or ""),
}

TEXTS = [generate_prose(random.Random(seed), 5) for seed in range(4)]


def skip_if_vocabulary_missing(name):
    if name in ("tokens", "byte_level_bpe") and "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR does not name the folder of the vocabulary files")


@pytest.fixture(scope="module")
def docs(spark):
    text_a, text_b, text_c, text_d = TEXTS
    df = table(
        spark,
        [
            (1, text_a),
            (1, text_a),
            (2, None),
            (2, text_b),
            (3, None),
            (None, text_c),
            (None, None),
            (4, text_d),
        ],
    )
    # Document 4 ends with an invalid UTF-8 byte.
    malformed_text = expr("if(doc_id = 4, string(concat(binary(text), X'FF')), text)")
    standard_columns = {
        "text": malformed_text,
        "lang": expr("if(doc_id = 1, 'en', NULL)"),
        "n_chars": lit(None).cast("long"),
    }
    return df.withColumns(
        standard_columns | dict.fromkeys(CONFLICTING_COLUMNS, lit("mine"))
    )


@pytest.mark.parametrize("name", [*DOCUMENT_OPERATORS, *ROW_OPERATORS])
def test_operator_handles_dirty_and_empty_input(spark, docs, name):
    skip_if_vocabulary_missing(name)
    operator = (DOCUMENT_OPERATORS | ROW_OPERATORS)[name]
    result_df = operator(docs)
    empty_result_df = operator(docs.where("doc_id < 0"))
    rows = result_df.collect()
    expected_ids = (
        [0, 0, 1, 1, 2, 2, 3, 4]
        if name in ROW_OPERATORS
        else [1, 2, 4] if name == "matches" else [1, 2, 3, 4]
    )
    assert sorted(row.doc_id or 0 for row in rows) == expected_ids
    assert (
        empty_result_df.dtypes == result_df.dtypes and empty_result_df.collect() == []
    )
    if name in ROW_OPERATORS:
        assert all(map(ROW_CHECKS[name], rows))
    else:
        clean_result_df = operator(
            table(
                spark,
                [(1, TEXTS[0]), (2, TEXTS[1]), (3, None), (4, f"{TEXTS[3]}\ufffd")],
            )
        )
        assert_same_rows(
            [[row[column] for column in clean_result_df.columns] for row in rows],
            clean_result_df,
        )


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_handles_dirty_and_empty_input(spark, docs, name):
    skip_if_vocabulary_missing(name)
    stage = dict(corpus_pipeline.STAGES)[name]
    data_dir = get_data_folder("sf0.001")
    result_df = stage(spark, docs, data_dir)
    empty_result_df = stage(spark, docs.where("doc_id < 0"), data_dir)
    rows = result_df.collect()
    expected_ids = [0, 1, 1, 2, 4] if name == "quality_classifier" else [1, 2, 3, 4]
    assert sorted(row.doc_id or 0 for row in rows) == expected_ids
    assert (
        empty_result_df.dtypes == result_df.dtypes and empty_result_df.collect() == []
    )
    if name != "byte_level_bpe":
        assert result_df.dtypes == docs.dtypes
        assert {row[column] for row in rows for column in CONFLICTING_COLUMNS} == {
            "mine"
        }


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_handles_very_long_duplicate_texts(spark, name):
    skip_if_vocabulary_missing(name)
    rng = random.Random(5)
    text = "\n".join(generate_prose(rng, 10) for _ in range(1_000))
    stage = dict(corpus_pipeline.STAGES)[name]
    rows = index_by_id(
        stage(spark, table(spark, [(8, text), (7, text)]), get_data_folder("sf0.001"))
    )
    assert sorted(rows) == ([7] if "dedup" in name else [7, 8])
    assert (
        rows[7][1:] == rows[8][1:] if name == "byte_level_bpe" else rows[7].text == text
    )


@pytest.mark.usefixtures("vocabulary")
def test_pipeline_handles_empty_tables(spark, tmp_path):
    for table_name, id_column in (("documents", "doc_id"), ("benchmark", "item_id")):
        table(spark, [], id_column).write.parquet(
            str(tmp_path / f"{table_name}.parquet")
        )
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert (
        result_df.columns == ["doc_id", "ids", "n_tokens", "decoded_sha256"]
        and result_df.collect() == []
    )


@pytest.mark.parametrize(
    "name", ["tokens", "strings", "leaks", "languages", "quality", "sample"]
)
def test_operator_handles_all_null_texts(docs, name):
    skip_if_vocabulary_missing(name)
    assert (
        len(
            (DOCUMENT_OPERATORS | ROW_OPERATORS)[name](
                docs.where("doc_id = 3")
            ).collect()
        )
        == 1
    )

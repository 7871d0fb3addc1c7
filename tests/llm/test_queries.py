"""Test the folder-level queries against reference SQL and held-out labels, and the pipeline on synthetic cases."""

import hashlib
import random

import pytest

import corpus_pipeline
from cardmart.llm import queries
from tests.llm.corpora import WORDS, index_by_id, generate_prose, table
from tests.support import assert_same_rows, get_data_folder, connect_duckdb


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.exact_duplicates, queries.EXACT_DUPLICATES_SQL),
        (queries.repeated_lines, queries.REPEATED_LINES_SQL),
        (queries.best_matches, queries.BEST_MATCHES_SQL),
        (queries.benchmark_like_sample, queries.BENCHMARK_LIKE_SAMPLE_SQL),
    ],
    ids=["copies", "lines", "matches", "sample"],
)
def test_query_matches_reference_sql(spark, query, statement):
    result_df = query(spark, get_data_folder("sf0.01"))
    expected = connect_duckdb(get_data_folder("sf0.01")).sql(statement)
    assert result_df.columns == expected.columns
    assert_same_rows(result_df, expected.fetchall())


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


PASSAGE = " ".join(WORDS[:40])


@pytest.fixture(scope="module")
def small_folder(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    docs_df = table(
        spark, [(1, PASSAGE), (2, f"é {PASSAGE}!"), (3, None), (4, "Hello world")]
    )
    pages_df = table(spark, [(1, "http://A.org/x?y"), (2, None)], "page_id", "url")
    tables = {
        "documents": docs_df,
        "benchmark": table(spark, [(7, PASSAGE.upper())], "item_id"),
        "pages": pages_df.selectExpr(
            "*", "if(page_id = 1, '<ul><li>a<li hidden>b', NULL) AS html"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(str(data_dir / f"{name}.parquet"))
    return str(data_dir)


def test_digests_of_tokens_and_deduplicated_text(spark, small_folder, vocabulary):
    token_rows = index_by_id(queries.token_round_trip(spark, small_folder))
    token_ids = " ".join(str(vocabulary.ranks[word]) for word in (b"Hello", b" world"))
    assert [token_rows[3], token_rows[4]] == [
        (3, 0, digest(""), digest("")),
        (4, 2, digest(token_ids), digest("Hello world")),
    ]
    passage_length = len(PASSAGE)
    expected = [
        (1, passage_length, 0, 0, PASSAGE),
        (2, passage_length + 4, passage_length, 1, "é !"),
        (3, 0, 0, 0, ""),
        (4, 11, 0, 0, "Hello world"),
    ]
    assert_same_rows(
        queries.repeated_strings(spark, small_folder),
        [(*row[:4], digest(row[4])) for row in expected],
    )


def test_queries_return_a_result_for_every_input_row(spark, small_folder):
    expected_classes = [
        (1, 1, 2, True),
        (2, 1, 2, False),
        (3, 3, 1, True),
        (4, 4, 1, True),
    ]
    assert_same_rows(queries.near_duplicates(spark, small_folder), expected_classes)
    expected_leaks = [
        (1, True, [(7, 0)]),
        (2, True, [(7, 0)]),
        (3, False, []),
        (4, False, []),
    ]
    assert_same_rows(queries.benchmark_leaks(spark, small_folder), expected_leaks)
    expected_verdicts = [
        (1, "a.org", "/x", "org/", "allow", 0.0),
        (2, "", "", None, "allow", 0.0),
    ]
    assert_same_rows(queries.url_verdicts(spark, small_folder), expected_verdicts)
    assert_same_rows(queries.page_texts(spark, small_folder), [(1, "- a"), (2, "")])


def test_language_id_accuracy_on_held_out_documents(spark):
    data_dir = get_data_folder("sf0.01")
    predictions_df = queries.document_languages(spark, data_dir).join(
        queries.read_table(spark, data_dir, "documents"), "doc_id"
    )
    assert (
        predictions_df.where("held_out")
        .selectExpr("avg(int(lang = lang_pred))")
        .first()[0]
        > 0.96
    )


@pytest.mark.usefixtures("vocabulary")
def test_pipeline_applies_every_stage(spark, tmp_path):
    rng = random.Random(16)
    clean_texts = [generate_prose(rng, 20) for _ in range(20)]
    footer = "\n".join(generate_prose(rng, 1) for _ in range(3))
    benchmark_item = generate_prose(rng, 3)
    lines = [generate_prose(rng, 2) for _ in range(30)]
    injected_docs = {
        0: f"{clean_texts[0]}\n{footer}",
        1: f"{clean_texts[1]}\n{footer}",
        3: "\n".join(lines),
        20: "WIN!!! $$$ " * 50,
        21: footer,
        22: clean_texts[2].replace(" ", " new ", 2),
        23: f"{generate_prose(rng, 9)} {benchmark_item.replace(' ', ' new ', 1)} {generate_prose(rng, 9)}",
        # Line deduplication removes the first half of this near duplicate.
        24: "\n".join(lines[:15] + [f"{line} New." for line in lines[15:]]),
    }
    docs_df = table(spark, (dict(enumerate(clean_texts)) | injected_docs).items())
    docs_df.selectExpr("*", "bigint(length(text)) AS n_chars").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    table(spark, [(1, benchmark_item)], "item_id").write.parquet(
        str(tmp_path / "benchmark.parquet")
    )

    corpus_pipeline.main([str(tmp_path), str(tmp_path / "tokens")])
    rows = index_by_id(spark.read.parquet(str(tmp_path / "tokens")))
    expected = {
        doc_id: digest(text)
        for doc_id, text in enumerate(
            [injected_docs[0], *clean_texts[1:3], injected_docs[3], *clean_texts[4:]]
        )
    }
    assert {doc_id: row.decoded_sha256 for doc_id, row in rows.items()} == expected
    assert all(row.n_tokens == len(row.ids) > 0 for row in rows.values())

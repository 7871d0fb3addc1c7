"""Queries that run each operator with its default parameters on a full table in a data directory.

The tables are ``documents`` (doc_id, text, lang), ``pages`` (page_id, url, html) and ``benchmark``
(item_id, text). Large outputs are returned as SHA-256 digests, which makes runs easy to compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, sha2

from cardmart import files
from cardmart.llm import bpe
from cardmart.llm.corpus import select_valid_texts
from cardmart.llm.decontamination import flag_contaminated
from cardmart.llm.exact_dedup import group_copies, without_whitespace
from cardmart.llm.html_text import extract_text
from cardmart.llm.language_id import fit_language_filters
from cardmart.llm.lexical_search import InvertedIndex
from cardmart.llm.line_dedup import remove_repeated_lines
from cardmart.llm.near_dedup import near_duplicate_classes
from cardmart.llm.quality import classify_quality
from cardmart.llm.resampling import resample
from cardmart.llm.suffix_dedup import remove_repeated_strings
from cardmart.llm.url_filter import ALLOW, BLOCK, Rule, filter_urls

# A file up to this size is usually a single row group, which cannot be split across tasks.
_ROW_GROUP_BYTES = 128 << 20

URL_RULES = (
    Rule(ALLOW, "org", "/"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)

# DuckDB reference query for ``exact_duplicates``.
EXACT_DUPLICATES_SQL = r"""
WITH keyed AS (
    SELECT doc_id, length(coalesce(text, '')) AS n_chars,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS key
    FROM documents)
SELECT doc_id, first_value(doc_id) OVER (PARTITION BY key ORDER BY n_chars DESC, doc_id) AS keep_id,
       count(*) OVER (PARTITION BY key) AS group_size, doc_id = keep_id AS kept, sha256(key) AS text_sha256
FROM keyed
"""

# DuckDB reference query for ``repeated_lines``.
REPEATED_LINES_SQL = """
WITH split AS (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents),
lines AS (
    SELECT *, trim(line, ' ' || chr(9) || chr(13)) AS content
    FROM (SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS number FROM split)),
windows AS (
    SELECT doc_id, number AS top, lead(number, 2) OVER below AS bottom,
           [content, lead(content) OVER below, lead(content, 2) OVER below] AS contents
    FROM lines WHERE content <> '' WINDOW below AS (PARTITION BY doc_id ORDER BY number)),
repeats AS (
    SELECT * FROM windows WHERE bottom IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY contents ORDER BY doc_id, top) > 1),
kept AS (
    SELECT doc_id, string_agg(line, chr(10) ORDER BY number) AS text, count(*) AS n_kept
    FROM lines ANTI JOIN repeats ON lines.doc_id = repeats.doc_id AND number BETWEEN top AND bottom GROUP BY doc_id)
SELECT doc_id, if(parts IS NULL, NULL, coalesce(text, '')) AS text, coalesce(len(parts), 0) AS n_lines,
       n_lines - coalesce(n_kept, 0) AS n_lines_removed
FROM split LEFT JOIN kept USING (doc_id)
"""

_TERMS_SQL = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

# DuckDB reference query for ``best_matches``.
BEST_MATCHES_SQL = f"""
WITH postings AS (
    SELECT doc_id, term, count(*) AS tf FROM (SELECT doc_id, unnest({_TERMS_SQL}) AS term FROM documents)
    GROUP BY doc_id, term),
lengths AS (SELECT doc_id, sum(tf) AS n FROM postings GROUP BY doc_id),
corpus AS (SELECT count(*) AS documents, sum(n) AS terms FROM lengths),
dampings AS (SELECT doc_id, 12 * (75 + 25 * n * documents // terms) AS damping FROM lengths, corpus),
weights AS (
    SELECT term, CAST(floor(1000 * ln(CAST(2 * documents + 2 AS DOUBLE) / (2 * count(*) + 1))) AS BIGINT) AS weight
    FROM postings, corpus GROUP BY term, documents),
scores AS (
    SELECT item_id, doc_id, CAST(sum(weight * (1000000000 * tf // (1000 * tf + damping))) AS BIGINT) AS score
    FROM (SELECT item_id, unnest({_TERMS_SQL}) AS term FROM benchmark)
    JOIN weights USING (term) JOIN postings USING (term) JOIN dampings USING (doc_id) GROUP BY item_id, doc_id)
SELECT item_id, CAST(row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id) AS INTEGER) AS rank,
       doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 20
"""

# DuckDB reference query for ``benchmark_like_sample``. DuckDB has no CRC-32 function, so it is computed inline.
BENCHMARK_LIKE_SAMPLE_SQL = f"""
WITH texts AS (
    SELECT doc_id, {_TERMS_SQL} AS words FROM documents UNION ALL SELECT NULL, {_TERMS_SQL} FROM benchmark),
features AS (
    SELECT doc_id, unnest(list_transform(range(1, len(words) - more + 1),
                                         lambda start: array_to_string(words[start:start + more], ' '))) AS feature
    FROM texts, range(3) AS runs(more)),
crc_table AS (
    SELECT list_transform(range(256), lambda byte:
        list_reduce(range(8), lambda crc, bit: xor(crc >> 1, (crc & 1) * 3988292384), byte)) AS steps),
buckets AS (
    SELECT feature, xor(4294967295, list_reduce(
        list_transform(regexp_extract_all(hex(feature), '..'), lambda digits: CAST('0x' || digits AS BIGINT)),
        lambda crc, byte: xor(crc >> 8, steps[1 + xor(crc & 255, byte)]), 4294967295)) % 10000 AS bucket
    FROM (SELECT DISTINCT feature FROM features), crc_table),
hashed AS (SELECT doc_id, bucket FROM features JOIN buckets USING (feature)),
counts AS (SELECT bucket, count(doc_id) AS s, count(*) - count(doc_id) AS t FROM hashed GROUP BY bucket),
gains AS (
    SELECT bucket, floor(1000 * ln(CAST((t + 1) * (sum(s) OVER () + 10000) AS DOUBLE)
                                   / ((s + 1) * (sum(t) OVER () + 10000)))) AS gain
    FROM counts),
sums AS (SELECT doc_id, count(*) AS found, sum(gain) AS gained FROM hashed JOIN gains USING (bucket) GROUP BY doc_id),
scored AS (
    SELECT doc_id, coalesce(found, 0) AS n_features, CAST(coalesce(gained, 0) AS BIGINT) AS weight,
           len(words) >= 20 AS eligible, CAST('0x' || left(sha256('42:' || doc_id), 8) AS BIGINT) AS lot,
           weight + CAST(floor(-1000 * ln(-ln((CAST(lot AS DOUBLE) + 0.5) / 4294967296))) AS BIGINT) AS score
    FROM texts LEFT JOIN sums USING (doc_id) WHERE doc_id IS NOT NULL),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY eligible ORDER BY score DESC, doc_id) AS place,
           5 * count(*) OVER (PARTITION BY eligible) // 100 AS drawn
    FROM scored)
SELECT doc_id, n_features, weight, score, if(eligible AND place <= drawn, place, NULL) AS rank FROM ranked
"""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents for CPU-bound work, repartitioning across all cores if they are a single small file."""
    docs = read_table(spark, data_dir, "documents")
    file_system, path = files.resolve_hadoop_path(
        spark, f"{data_dir}/documents.parquet"
    )
    if (
        file_system.isFile(path)
        and file_system.getFileStatus(path).getLen() <= _ROW_GROUP_BYTES
    ):
        return docs.repartition(spark.sparkContext.defaultParallelism, "doc_id")
    return docs


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained from its group of exact duplicates, ignoring whitespace."""
    docs = read_table(spark, data_dir, "documents")
    digests = select_valid_texts(docs).select(
        "doc_id", sha2(without_whitespace(col("text")), 256).alias("text_sha256")
    )
    return group_copies(docs).join(digests, "doc_id")


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the token ids and decoded bytes."""
    vocabulary = bpe.Vocabulary.load()
    return bpe.decode(
        bpe.encode(read_documents(spark, data_dir), vocabulary), vocabulary
    ).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(array_join(CAST(ids AS array<string>), ' '), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its class of near duplicates."""
    return near_duplicate_classes(read_documents(spark, data_dir))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using ``URL_RULES``, falling back to models trained on the pages the rules match."""
    verdicts = filter_urls(
        read_table(spark, data_dir, "pages").select("page_id", "url"), URL_RULES
    )
    return verdicts.select(
        "page_id", "host", "path", "rule", "verdict", "block_probability"
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove runs of three or more lines that already occurred earlier in the corpus."""
    cleaned = remove_repeated_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return cleaned.select("doc_id", "text", "n_lines", "n_lines_removed")


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 100-byte substrings, returning per-document removal counts and a digest of the remaining bytes."""
    return remove_repeated_strings(read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents is held out of training to measure accuracy."""
    docs = read_documents(spark, data_dir).withColumn(
        "held_out", expr("crc32(string(doc_id)) % 4 = 2")
    )
    filters = fit_language_filters(docs.where("NOT held_out"))
    predictions = docs.select(
        "doc_id", "held_out", filters.predict("text").alias("guess")
    )
    return predictions.selectExpr(
        "doc_id", "held_out", "guess.lang AS lang_pred", "guess.score"
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and whether it passes the quality filter."""
    return classify_quality(read_documents(spark, data_dir)).select(
        "doc_id", "quality_score", "kept"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with the benchmark items it contains."""
    return flag_contaminated(
        read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the visible text of each page."""
    return extract_text(read_table(spark, data_dir, "pages")).select("page_id", "text")


def best_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 documents for each benchmark item, ranked by BM25."""
    queries = read_table(spark, data_dir, "benchmark").select(
        col("item_id").alias("query_id"), "text"
    )
    matches = InvertedIndex.build(read_documents(spark, data_dir)).search(queries)
    return matches.withColumnRenamed("query_id", "item_id")


def benchmark_like_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's importance weight with the benchmark as the target, and ranks for the 5% sampled."""
    return resample(
        read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )

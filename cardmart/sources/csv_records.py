"""Split CSV files of any size into numbered records in a single pass, parsing input splits in parallel.

A quoted field may contain line breaks, so a task cannot tell whether its split starts inside one. It
parses the split speculatively from both quote states and stores each record once, with its index under
each. A prefix scan over the split summaries then resolves each split's initial state and record offset.
The summaries stay in a DataFrame that is joined to the records; only the distinct headers are collected.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cardmart.errors import LayoutError
from cardmart.functions.sql import derive_columns, look_up, aliased_columns
from cardmart.operators.numbering import add_exclusive_prefix_sum
from cardmart.scratch import materialize
from cardmart.session import add_package_to_worker_path, run_concurrently

# A feed's distinct headers are embedded in its query plan, so their number is capped.
MAX_HEADERS = 1000

# A multiline record larger than this is treated as an unterminated quote.
MAX_RECORD_BYTES = 8 << 20

# Match lines that end inside a quoted field: one pattern for lines starting outside quotes, one for inside.
_QUOTED_PATTERN = '(?:[^"]|"")*'
_UNQUOTED_PATTERN = '(?:[^,"][^,]*)?'
_UP_TO_OPEN_QUOTE_PATTERN = f'(?:(?:"{_QUOTED_PATTERN}")?{_UNQUOTED_PATTERN},)*"'
_ENDS_IN_QUOTES_PATTERNS = (
    f"^{_UP_TO_OPEN_QUOTE_PATTERN}{_QUOTED_PATTERN}$",
    f'^(?:{_QUOTED_PATTERN}"{_UNQUOTED_PATTERN},{_UP_TO_OPEN_QUOTE_PATTERN})?{_QUOTED_PATTERN}$',
)

# Each row is either a record with its index under each initial quote state, or a split summary.
_FRAGMENT_SCHEMA = """split long, if_outside long, if_inside long, record binary, summary struct<
    path: string, start: long, first_line: binary,
    readings: array<struct<records: long, ends_inside: boolean, too_long: boolean, head: binary, tail: binary>>>"""


def _group_by_split(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, Iterator[pa.Array]]]:
    """Yield the name of each split that a task reads, with an iterator over chunks of its lines."""

    def iter_chunks() -> Iterator[tuple[str, pa.Array]]:
        for batch in batches:
            runs = pc.run_end_encode(batch["split"])
            for split, (start, end) in zip(
                runs.values, itertools.pairwise([0, *runs.run_ends.to_pylist()])
            ):
                yield split.as_py(), batch["line"][start:end]

    for split, chunks in itertools.groupby(iter_chunks(), lambda chunk: chunk[0]):
        yield split, (lines for _, lines in chunks)


def _to_numpy_mask(matches: pa.Array) -> np.ndarray:
    return matches.to_numpy(zero_copy_only=False)


def _compute_quote_states(lines: pa.Array) -> np.ndarray:
    """Return whether a quoted field is open after each line, starting outside quotes (row 0) and inside (row 1).

    Each line either resets the state regardless of its previous value, toggles it, or leaves it unchanged.
    """
    has_quote = _to_numpy_mask(pc.match_substring(lines, '"'))
    from_outside = np.zeros(len(lines), bool)
    from_inside = np.ones(len(lines), bool)
    for ends_inside, pattern in zip(
        (from_outside, from_inside), _ENDS_IN_QUOTES_PATTERNS
    ):
        ends_inside[has_quote] = _to_numpy_mask(
            pc.match_substring_regex(lines.filter(has_quote), pattern)
        )
    toggles = np.cumsum(from_outside & ~from_inside)
    last_reset = np.maximum.accumulate(
        np.where(from_outside == from_inside, np.arange(len(lines)), -1)
    )
    return (
        np.where(last_reset < 0, [[0], [1]], (from_outside + toggles)[last_reset])
        + toggles
    ) % 2 == 1


def _strip_carriage_return(values: pa.Array) -> pa.Array:
    return pc.if_else(
        pc.ends_with(values, "\r"), pc.binary_slice(values, 0, -1), values
    )


class _SpeculativeParse:
    """Parser for a split with an assumed initial quote state. ``head`` ends or extends an earlier split's record."""

    def __init__(self, begins_inside: bool, possible: bool = True):
        self.inside = self._continues = begins_inside
        self.count = 0
        self._too_long = not possible
        self._head = None
        self._open = pa.array([], pa.binary())

    def take(self, lines: pa.Array, states: np.ndarray) -> pa.Array:
        """Consume lines and return the records they complete. ``states`` comes from ``_compute_quote_states``."""
        states = states[int(self.inside)]
        self.inside = bool(states[-1])
        if self._too_long:
            return lines[:0]
        offsets = np.append(0, np.flatnonzero(~states) + 1 + len(self._open))
        lines = pa.concat_arrays([self._open, lines])
        records, self._open = (
            pc.binary_join(pa.ListArray.from_arrays(offsets, lines), b"\n"),
            lines[offsets[-1] :],
        )
        max_multiline_bytes = (
            pc.binary_length(records).to_numpy()[np.diff(offsets) > 1].max(initial=0)
        )
        self._too_long = bool(
            max(max_multiline_bytes, self._open.total_values_length + len(self._open))
            > MAX_RECORD_BYTES
        )
        records = _strip_carriage_return(records)
        if self._continues and len(records):
            self._continues, self._head, records = (
                False,
                records[0].as_py(),
                records[1:],
            )
        records = records.filter(pc.not_equal(records, b""))
        self.count += len(records)
        return records

    def summary(self) -> tuple:
        """Return this parse's entry in the split's ``readings``. ``tail`` starts a record that ends in a later split."""
        remainder = (
            b"\n".join(self._open.to_pylist())
            if self.inside and not self._too_long
            else None
        )
        head, tail = (remainder, None) if self._continues else (self._head, remainder)
        return self.count + (tail is not None), self.inside, self._too_long, head, tail


def _parse_split(
    split_name: str, chunks: Iterator[pa.Array]
) -> Iterator[dict[str, object]]:
    """Yield batches with a subset of the ``_FRAGMENT_SCHEMA`` columns. Both parses agree from the first closing quote on."""
    path, _, start = split_name.rpartition(":")
    outside = _SpeculativeParse(False)
    inside = _SpeculativeParse(True, possible=start != "0")
    first_line = None
    for lines in chunks:
        first_line = first_line or next(
            filter(None, (line.as_py().removesuffix(b"\r") for line in lines)), None
        )
        states = _compute_quote_states(lines)
        outside_rows = outside.take(lines, states)
        inside_rows = inside.take(lines, states)
        min_len = min(len(outside_rows), len(inside_rows))
        common_suffix_len = np.append(
            _to_numpy_mask(
                pc.equal(
                    outside_rows[len(outside_rows) - min_len :],
                    inside_rows[len(inside_rows) - min_len :],
                )
            )[::-1],
            0,
        ).argmin()
        end_offsets = np.arange(-len(outside_rows), 0)
        inside_only_offsets = np.arange(-len(inside_rows), -common_suffix_len)
        inside_indices = pa.array(
            inside.count + end_offsets, mask=end_offsets < -common_suffix_len
        )
        yield {
            "record": outside_rows,
            "if_outside": outside.count + end_offsets,
            "if_inside": inside_indices,
        }
        yield {
            "record": inside_rows[: len(inside_only_offsets)],
            "if_inside": inside.count + inside_only_offsets,
        }
    yield {
        "summary": [
            (path, int(start), first_line, [outside.summary(), inside.summary()])
        ]
    }


def _parse_splits(
    layout: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for split_id, (split_name, chunks) in enumerate(
        _group_by_split(batches), TaskContext.get().partitionId() << 32
    ):
        for columns in _parse_split(
            split_name, (lines.cast(pa.binary()) for lines in chunks)
        ):
            num_rows = len(next(iter(columns.values())))
            columns["split"] = np.full(num_rows, split_id)
            yield pa.record_batch(
                [
                    columns.get(field.name, pa.nulls(num_rows, field.type))
                    for field in layout
                ],
                schema=layout,
            )


def _resolve_splits(summaries: DataFrame) -> DataFrame:
    """Select each split's correct parse and add its file's ``header``, data record ``count`` and ``first`` record number."""
    file_window = "PARTITION BY path ORDER BY start"
    over_preceding = (
        f"OVER ({file_window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    from_outside = "readings[0].ends_inside"
    from_inside = "readings[1].ends_inside"
    splits = derive_columns(
        summaries,
        turns=f"count_if({from_outside} AND NOT {from_inside}) {over_preceding}",
    )
    last_reset = f"last(if({from_outside} = {from_inside}, int({from_outside}) + turns, NULL), true) {over_preceding}"
    splits = derive_columns(
        splits, begins_inside=f"(coalesce({last_reset}, 0) + turns) % 2 = 1"
    )
    splits = derive_columns(
        derive_columns(splits, reading="readings[int(begins_inside)]").select(
            "*", "reading.*"
        ),
        header=f"make_valid_utf8(string(first(first_line, true) OVER ({file_window})))",
        skipped=f"int(records > 0 AND sum(records) OVER ({file_window}) = records)",
        left_open=f"ends_inside AND lead(start) OVER ({file_window}) IS NULL",
    )
    split_counts = derive_columns(splits, count="records - skipped").drop(
        "readings", "reading", "first_line"
    )
    return materialize(
        add_exclusive_prefix_sum(split_counts, ["path", "start"], "count", "first")
    )


def _find_first_error(splits: DataFrame, fragments: DataFrame) -> str | None:
    sizes = fragments.groupBy("path", "number").agg(
        *aliased_columns(start="min(start)", size="sum(length(text) + 1) - 1")
    )
    oversized = sizes.where(f"size > {MAX_RECORD_BYTES}").selectExpr(
        "path", "start", "false AS left_open"
    )
    error = (
        oversized.union(splits.where("too_long OR left_open").select(oversized.columns))
        .sort("path", "start")
        .first()
    )
    if error and error.left_open:
        return f"A quote is still open at the end of {error.path}."
    return (
        error
        and f"A quoted field after byte {error.start} of {error.path} has over {MAX_RECORD_BYTES} bytes."
    )


def read_records(spark: SparkSession, path: str) -> tuple[dict[str, str], DataFrame]:
    """Read CSV files and return their distinct header lines and a DataFrame of data records.

    Each header is keyed by the first file that has it, in file name order. Each record has a zero-based
    ``number`` across all files, the index of its ``header``, and its text in ``record``. Records end at
    LF or CRLF. Empty lines outside quotes are skipped, and quoted content is preserved as is.

    Raises:
        LayoutError: If a file ends with an unterminated quote, or the record size or header limit is exceeded.
    """
    add_package_to_worker_path(spark)
    split_name = "concat_ws(':', _metadata.file_path, _metadata.file_block_start)"
    schema = StructType.fromDDL(_FRAGMENT_SCHEMA)
    lines = spark.read.text(path, lineSep="\n").selectExpr(
        f"{split_name} AS split", "binary(value) AS line"
    )
    parsed = materialize(
        lines.mapInArrow(partial(_parse_splits, to_arrow_schema(schema)), schema)
    )
    splits = _resolve_splits(
        parsed.where("summary.start IS NOT NULL").select("split", "summary.*")
    )

    fragments_expr = (
        "stack(2, first - 1, head, first + count - 1, tail) AS (number, text)"
    )
    fragments = splits.selectExpr("path", "start", "header", fragments_expr).where(
        "text IS NOT NULL"
    )
    distinct_headers = (
        splits.where("skipped = 1")
        .groupBy("header")
        .agg(*aliased_columns(path="min(path)"))
        .sort("path")
    )
    checks = [
        partial(_find_first_error, splits, fragments),
        partial(distinct_headers.take, MAX_HEADERS + 1),
    ]
    error, header_rows = run_concurrently(spark, checks)
    if error or len(header_rows) > MAX_HEADERS:
        raise LayoutError(
            error
            or f"The files of {path} have more than {MAX_HEADERS} different headers."
        )

    header_expr = f"{look_up('header', {row.header: index for index, row in enumerate(header_rows)}, 'int')} AS header"
    split_metadata = materialize(
        splits.selectExpr("split", "begins_inside", "skipped", "first", header_expr)
    )
    single_split = derive_columns(
        parsed.join(split_metadata, "split"),
        place="if(begins_inside, if_inside, if_outside) - skipped",
    )
    concat_expr = r"array_join(CAST(sort_array(collect_list(struct(start, text))).text AS array<string>), '\n')"
    multi_split = (
        fragments.groupBy("number", "header")
        .agg(*aliased_columns(record=concat_expr))
        .selectExpr("number", header_expr, "record")
    )
    records = multi_split.union(
        single_split.where("place >= 0").selectExpr(
            "first + place", "header", "string(record)"
        )
    )
    return {row.path: row.header for row in header_rows}, derive_columns(
        records, record="make_valid_utf8(record)"
    )

"""Fingerprints that can be added and subtracted, in built-in expressions only.

A text is taken as the multiset of its paragraphs. Each paragraph is hashed to a vector of ``LANES``
numbers, and the fingerprint is their sum modulo 2 ** 32, as in Bellare and Micciancio, "A new paradigm
for collision-free hashing" (Eurocrypt 1997). So the order of the paragraphs does not matter, an edit
costs only the paragraphs that it touches, and the fingerprints of documents add up to that of a corpus.

The numbers of a paragraph have 16 bits and a sign. Sums therefore seldom wrap round, which makes a
fingerprint a random projection of its multiset, and the angle between two a measure of their overlap.
Different multisets agree by chance with a probability of about 2 ** -1000. The vectors are too short
to withstand somebody who searches for a collision.

A fingerprint is an ``array<int>``. Nothing is shuffled but each task's sums for its groups.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_position,
    array_remove,
    conv,
    exists,
    expr,
    greatest,
    lit,
    lower,
    lpad,
    regexp_extract_all,
    reverse,
    sequence,
    sha2,
    shiftleft,
    shiftright,
    size,
    split,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from cardmart.llm.corpus import is_valid_text

NUM_LANES = 64
_LANE_BITS = 32
_PARAGRAPH_BITS = 16
_LANE_HEX_DIGITS = _LANE_BITS // 4


def _bind_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often it is read."""
    return transform(array(value), use)[0]


def _wrap_to_int32(total: Column) -> Column:
    """A ``bigint`` modulo 2 ** 32, as a signed ``int``."""
    return shiftright(shiftleft(total, 64 - _LANE_BITS), 64 - _LANE_BITS).cast("int")


def paragraphs(text: Column | str) -> Column:
    """What stands between the line feeds of a text, exactly as written. Empty pieces are no paragraphs."""
    return array_remove(split(is_valid_text(text), "\n"), "")


def fingerprint_paragraphs(pieces: Column) -> Column:
    """The fingerprint of an array of paragraphs. A repeated one counts each time."""

    def lane_sum(digests: Column, lane: Column) -> Column:
        def with_one_more(total: Column, digest: Column) -> Column:
            return total + shiftright(xxhash64(lane, digest), 64 - _PARAGRAPH_BITS)

        return aggregate(digests, lit(0).cast("long"), with_one_more, _wrap_to_int32)

    def vector(digests: Column) -> Column:
        return transform(
            sequence(lit(1), lit(NUM_LANES)), lambda lane: lane_sum(digests, lane)
        )

    return _bind_once(transform(pieces, lambda piece: unhex(sha2(piece, 256))), vector)


def fingerprint(text: Column | str) -> Column:
    """The fingerprint of a whole text. That of a null or empty one is all zeros."""
    return fingerprint_paragraphs(paragraphs(text))


def add(one: Column | str, other: Column | str) -> Column:
    """The fingerprint of the paragraphs of both; null if either is null."""
    return zip_with(one, other, lambda a, b: _wrap_to_int32(a.cast("long") + b))


def subtract(whole: Column | str, part: Column | str) -> Column:
    """The fingerprint of the paragraphs that are left of the whole without the part; null if either is null."""
    return zip_with(whole, part, lambda a, b: _wrap_to_int32(a.cast("long") - b))


def _common_prefix_length(one: Column, other: Column) -> Column:
    """The number of leading elements that two arrays have in common."""
    return (
        array_position(
            array_append(zip_with(one, other, lambda a, b: a.eqNullSafe(b)), False),
            False,
        )
        - 1
    )


def _strip_common_prefix(pair: Column) -> Column:
    """An array of two arrays, both without the leading elements that they have in common."""

    def shortened(both: Column) -> Column:
        def after(shared: Column) -> Column:
            return transform(both, lambda own: F.slice(own, shared + 1, size(own)))

        return _bind_once(_common_prefix_length(both[0], both[1]).cast("int"), after)

    return _bind_once(pair, shortened)


def diff_paragraphs(old_text: Column | str, new_text: Column | str) -> Column:
    """An array of the old and the new paragraphs from the first change to the last. A null text has none."""

    def backwards(pair: Column) -> Column:
        return transform(pair, lambda own: reverse(own))

    rests = _strip_common_prefix(array(paragraphs(old_text), paragraphs(new_text)))
    return backwards(_strip_common_prefix(backwards(rests)))


def update_fingerprint(
    known: Column | str, old_text: Column | str, new_text: Column | str
) -> Column:
    """The fingerprint of the new text, from the ``known`` one of the old text; null if that is null.

    The paragraphs that both begin or end with are not hashed again. The old ones between them are
    deleted from the fingerprint, and the new ones inserted.
    """

    def exchanged(pair: Column) -> Column:
        return add(
            subtract(known, fingerprint_paragraphs(pair[0])),
            fingerprint_paragraphs(pair[1]),
        )

    return _bind_once(diff_paragraphs(old_text, new_text), exchanged)


def estimate_similarity(one: Column | str, other: Column | str) -> Column:
    """An estimate, from 0 to 1, of the share of their paragraphs that two fingerprints have in common.

    Equal fingerprints give exactly 1, also those of empty texts, and a null one gives null. Otherwise
    the error is about ``1 / sqrt(LANES)`` at most, whatever the length of the texts.
    """

    def total(term: Callable[[Column, Column], Column]) -> Column:
        terms = zip_with(
            one, other, lambda a, b: term(a.cast("double"), b.cast("double"))
        )
        return aggregate(terms, lit(0.0), lambda so_far, value: so_far + value)

    apart = total(lambda a, b: (a - b) * (a - b)) / greatest(
        total(lambda a, b: a * a + b * b), lit(1.0)
    )
    return _bind_once(
        apart, lambda distance: when(distance > 1, 0.0).otherwise(1 - distance)
    )


def to_hex(vector: Column | str) -> Column:
    """A fingerprint as lower-case hexadecimal digits, eight for each lane."""
    digits = transform(
        vector,
        lambda lane: substring(
            lpad(F.hex(lane), 16, "0"), -_LANE_HEX_DIGITS, _LANE_HEX_DIGITS
        ),
    )
    return lower(array_join(digits, ""))


def from_hex(digits: Column | str) -> Column:
    """The fingerprint that ``to_hex`` has written."""
    lanes = regexp_extract_all(digits, lit(f".{{{_LANE_HEX_DIGITS}}}"), 0)
    return transform(
        lanes, lambda lane: _wrap_to_int32(conv(lane, 16, 10).cast("long"))
    )


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Add the ``fingerprint`` of each row's whole ``text``.

    Each row is hashed alone, so rows may repeat or lack an id. Texts with the same paragraphs in any
    order tie, and null and empty texts get all zeros. A column named ``fingerprint`` is replaced, and
    an empty table stays empty.
    """
    return docs.withColumn("fingerprint", fingerprint("text"))


def aggregate_fingerprints(rows: DataFrame, *by: str) -> DataFrame:
    """The ``fingerprint`` of all paragraphs of each group of fingerprinted rows, or of the whole table.

    It does not depend on how the paragraphs are spread over documents, files or tasks, so it can prove
    that a copy or a re-sharding lost nothing. Tasks add up their own rows first, so a group may be of
    any size. Null keys form one group, null fingerprints add nothing, and no rows give all zeros.
    """
    sums = (
        f"sum(CAST(fingerprint[{lane}] AS decimal(20)))" for lane in range(NUM_LANES)
    )
    lanes = ", ".join(
        f"bigint(coalesce({total}, 0) % {1 << _LANE_BITS})" for total in sums
    )
    return rows.groupBy(*by).agg(
        transform(expr(f"array({lanes})"), _wrap_to_int32).alias("fingerprint")
    )


def _subtract_by_group(plus: DataFrame, minus: DataFrame, *by: str) -> DataFrame:
    opposite = transform("fingerprint", lambda lane: _wrap_to_int32(-lane.cast("long")))
    return aggregate_fingerprints(
        plus.select(*by, "fingerprint").union(minus.select(*by, opposite)), *by
    )


def update(
    stored: DataFrame, inserted: DataFrame, deleted: DataFrame, *by: str
) -> DataFrame:
    """What ``combine`` gives after some fingerprinted rows came and others went, from its ``stored`` result.

    The rows that stayed are not read. An edited row is deleted as it was and inserted as it is. A new
    group begins at all zeros, and one that lost all its rows stays, with all zeros.
    """
    return _subtract_by_group(
        stored.select(*by, "fingerprint").union(inserted.select(*by, "fingerprint")),
        deleted,
        *by,
    )


def find_mismatched_groups(one: DataFrame, other: DataFrame, *by: str) -> DataFrame:
    """The groups whose paragraphs differ in two fingerprinted tables; no rows if both hold the same.

    Either table may be a stored result of ``combine``. A group's ``fingerprint`` is that of ``one`` less
    that of ``other``, so if just one document is missing from ``other``, it is that document's. A group
    that a table lacks counts as empty there, and further columns are ignored.
    """
    return _subtract_by_group(one, other, *by).where(
        exists("fingerprint", lambda lane: lane != 0)
    )

"""Cluster near-duplicate documents using Order MinHash buckets and banded alignment.

Two documents are linked if they share a sketch and their alignment reaches the threshold. Clusters
(classes) are the connected components of these links, found without enumerating all pairs in a bucket:

1. Each text is a ``node``. Texts with identical words are deduplicated to one representative.
2. Each bucket member is aligned with the bucket's leader, unless its closest leaders have already put
   the two in one cluster. This costs a few pairs per member and merges nearly all of even a huge cluster.
3. Buckets that still span several clusters are mostly caused by boilerplate. Each remaining link is
   searched for from its smaller cluster, by a probe: a document sufficiently covered by shingles of larger
   clusters. A large cluster's shingles are pooled, so a few outliers do not cost it rows for every member.
4. Probes are joined with the larger clusters in tiles, filtered by bounds that never reject a similar
   pair. A large cluster is joined once, in a dedicated bucket, rather than in every bucket it shares. In a
   large bucket, a probe is first joined with a small subset and aligned with its best candidate there.
   Steps 3 and 4 repeat with growing subsets, so only documents that have not linked to the bucket's
   largest cluster are ever compared with all of it.
"""

from __future__ import annotations

import functools
import hashlib
import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, posexplode, struct

from cardmart.functions.sql import derive_columns, aliased_columns
from cardmart.llm.arrays import (
    sizes_to_segment_ids,
    group_indices_by_value,
    find_run_starts,
)
from cardmart.llm.corpus import hint_no_broadcast, select_valid_texts, exclude_documents
from cardmart.llm.order_minhash import (
    PARITY_WORDS,
    ROUNDING_TOLERANCE,
    OrderMinHash,
    parity,
)
from cardmart.llm.tasks import (
    CHUNK_CHARACTERS,
    Columns,
    chunk_by_size,
    map_batches,
    map_texts,
    iter_rows,
    get_shuffle_partitions,
)
from cardmart.llm.words import word_hashes
from cardmart.operators.components import connected_components, link_by_shared_token
from cardmart.operators.numbering import number_rows
from cardmart.operators.summaries import join_summary
from cardmart.scratch import materialize, materialize_ids, materialize_with_cleanup

DEFAULT_METHOD = OrderMinHash()
# Number of leaders a document is aligned with first, chosen by the most shared buckets.
_NUM_CLOSEST_LEADERS = 4
# Number of bucket members per join key on each side of the tiled join.
TILE_MEMBERS = 128
# Up to this cluster size, checking each member's coverage is cheaper than including them all in the tiled join.
_SMALL_CLASS_SIZE = 8
# Number of a bucket's tiles that a document is joined with in the first round, and the growth factor per round.
_FIRST_REACH, _REACH_GROWTH = 2, 16
# Bytes of word hashes per chunk when a task pools shingles.
_POOL_CHUNK_BYTES = 4 << 20
# One column per word of the parity bitmap gives a much shorter join condition than an array would.
_PARITY_COLUMNS = tuple(f"parity{i}" for i in range(PARITY_WORDS))
_PROFILE_SCHEMA = f"node long, words binary, size int, sketch array<long>, {', '.join(f'{column} long' for column in _PARITY_COLUMNS)}"


def _hash_words(texts: list[str]) -> list[np.ndarray]:
    hashes, offsets = word_hashes(texts)
    hashes = hashes.astype(np.uint32)
    return [hashes[start:end] for start, end in itertools.pairwise(offsets.tolist())]


def _compute_sketches(
    method: OrderMinHash, origins: list[dict], texts: list[str]
) -> Columns:
    doc_words = _hash_words(texts)
    contents = (
        b"words" + words.tobytes() if len(words) else b"other" + text.encode()
        for words, text in zip(doc_words, texts)
    )
    digests = [
        hashlib.blake2b(content, digest_size=16).digest() for content in contents
    ]
    return (
        origins,
        digests,
        [method.sketch(method.labelled(words)) for words in doc_words],
    )


def _compute_profiles(
    method: OrderMinHash, nodes: list[int], texts: list[str]
) -> Columns:
    doc_words = _hash_words(texts)
    sketches = [method.sketch(method.labelled(words)) for words in doc_words]
    bitmaps = list(map(parity, doc_words))
    return (
        nodes,
        [words.tobytes() for words in doc_words],
        list(map(len, doc_words)),
        sketches,
        *np.column_stack(bitmaps),
    )


def _verify_pairs(
    method: OrderMinHash, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for batch in batches:
        pair_words = iter_rows([batch.select(["a_words", "b_words"])])
        is_similar = [
            method.similar(np.frombuffer(a, np.uint32), np.frombuffer(b, np.uint32))
            for a, b in pair_words
        ]
        yield batch.select(["a", "b"]).filter(pa.array(is_similar, pa.bool_())).columns


def _list_shingles(
    method: OrderMinHash, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Yield one row per distinct shingle of each node, regardless of how often it occurs in the node."""
    for chunk in chunk_by_size(
        iter_rows(batches), lambda row: len(row[-1]), CHUNK_CHARACTERS
    ):
        *node_columns, packed_words = zip(*chunk)
        shingles = [
            method.shingles(np.frombuffer(words, np.uint32)).view(np.int64)
            for words in packed_words
        ]
        positions = [np.argsort(node_shingles) for node_shingles in shingles]
        sorted_shingles, node_indices = np.concatenate(
            list(map(np.take, shingles, positions))
        ), sizes_to_segment_ids(list(map(len, positions)))
        starts = np.union1d(
            find_run_starts(sorted_shingles), find_run_starts(node_indices)
        )
        position_lists = pa.ListArray.from_arrays(
            np.append(starts, len(sorted_shingles)),
            np.concatenate(positions).astype(np.int32),
        )
        yield *(
            np.take(column, node_indices[starts]) for column in node_columns
        ), sorted_shingles[starts], position_lists


def _pool_shingles(
    method: OrderMinHash, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Yield one row per distinct shingle of each cluster in a chunk, regardless of how many members contain it."""
    for chunk in chunk_by_size(
        iter_rows(batches), lambda row: len(row[-1]), _POOL_CHUNK_BYTES
    ):
        ranks, packed_words = zip(*chunk)
        for rank, member_indices in group_indices_by_value(np.array(ranks)):
            shingles = [
                method.shingles(np.frombuffer(packed_words[i], np.uint32))
                for i in member_indices
            ]
            distinct_shingles = np.unique(np.concatenate(shingles)).view(np.int64)
            yield np.full(len(distinct_shingles), rank), distinct_shingles


def _as_pair_side(rows: DataFrame, side: str, *columns: str) -> DataFrame:
    """Select documents as one side of a pair: alias ``node`` to ``side`` and prefix the other columns with it."""
    return rows.selectExpr(
        f"node AS {side}", *(f"{column} AS {side}_{column}" for column in columns)
    )


def _repartition_for_compute(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition small but compute-heavy rows with an explicit count, so Spark does not coalesce the partitions."""
    return rows.repartition(get_shuffle_partitions(rows.sparkSession), *keys)


def _similarity_slack_expr(method: OrderMinHash) -> str:
    """Build SQL for the slack of ``a`` and ``b`` under the size and parity bounds; never negative for a similar pair."""
    min_overlap_expr = (
        f"{method.threshold - ROUNDING_TOLERANCE}D * greatest(a_size, b_size)"
    )
    hamming_expr = " + ".join(
        f"bit_count(a_{column} ^ b_{column})" for column in _PARITY_COLUMNS
    )
    return f"if(least(a_size, b_size) < {min_overlap_expr}, -1, a_size + b_size - 2 * {min_overlap_expr} - ({hamming_expr}))"


def _verified(pairs: DataFrame, profiles: DataFrame, method: OrderMinHash) -> DataFrame:
    """Return the pairs (``a``, ``b``) whose alignment reaches the similarity threshold."""
    pairs = _repartition_for_compute(pairs, "a", "b")
    for side in "ab":
        pairs = pairs.join(
            _as_pair_side(profiles, side, "words", "size", *_PARITY_COLUMNS), side
        )
    candidates = pairs.where(f"{_similarity_slack_expr(method)} >= 0").select(
        "a", "b", "a_words", "b_words"
    )
    return map_batches(
        candidates, functools.partial(_verify_pairs, method), "a long, b long"
    )


def _shingles_of(
    holders: DataFrame, profiles: DataFrame, method: OrderMinHash
) -> DataFrame:
    """Return each node's ``shingle`` rows with their positions (``places``) and its ``rank``, ``peers`` and ``size``."""
    with_words = holders.join(profiles, "node").select(
        "node", "rank", "peers", "size", "words"
    )
    schema = (
        "node long, rank long, peers long, size int, shingle long, places array<int>"
    )
    return map_batches(with_words, functools.partial(_list_shingles, method), schema)


def _get_class_shingles(
    host_members: DataFrame, profiles: DataFrame, method: OrderMinHash
) -> DataFrame:
    """Return each ``shingle`` of the given clusters with the cluster's ``rank``, without per-member detail."""
    with_words = host_members.join(profiles, "node").select("rank", "words")
    return materialize(
        map_batches(
            with_words,
            functools.partial(_pool_shingles, method),
            "rank long, shingle long",
        )
    )


def _coverage_condition(places: str, method: OrderMinHash) -> str:
    """Build a SQL predicate for whether the shingles at ascending ``places`` cover enough of a node for a link."""
    gains_expr = f"transform({places}, (place, at) -> least({method.shingle_words}, place - get({places}, at - 1)))"
    return f"aggregate({gains_expr}, 0, (total, gain) -> total + gain) >= {method.threshold - ROUNDING_TOLERANCE}D * size"


def _find_unmatchable_nodes(
    node_shingles: DataFrame, pooled_shingles: DataFrame, method: OrderMinHash
) -> DataFrame:
    """Find nodes with too many unique shingles to match any other. Boilerplate is only aggregated here, never joined."""
    aggregations = aliased_columns(
        holders="count(*)",
        node="max(node)",
        size="max(size)",
        places="any_value(places)",
    )
    all_shingles = node_shingles.unionByName(pooled_shingles, allowMissingColumns=True)
    unique_shingles = (
        all_shingles.groupBy("shingle")
        .agg(*aggregations)
        .where("holders = 1 AND node IS NOT NULL")
    )
    shared_positions_expr = f"array_except(sequence(0, greatest(size - {method.shingle_words}, 0)), flatten(collect_list(places)))"
    shared_positions = unique_shingles.groupBy("node", "size").agg(
        *aliased_columns(others=shared_positions_expr)
    )
    return shared_positions.where(
        f"NOT {_coverage_condition('others', method)}"
    ).select("node")


def _covered(
    holders: DataFrame,
    pooled_shingles: DataFrame,
    profiles: DataFrame,
    method: OrderMinHash,
    size: int,
) -> DataFrame:
    """Return nodes sufficiently covered by other clusters; ``seeks`` marks probes, which larger clusters alone cover.

    For clusters with more than ``_SMALL_CLASS_SIZE`` members, only the probes are returned.
    """
    unmatchable = materialize_ids(
        _find_unmatchable_nodes(
            _shingles_of(holders, profiles, method), pooled_shingles, method
        ),
        size,
    )
    node_shingles = materialize(
        _shingles_of(holders.join(unmatchable, "node", "left_anti"), profiles, method)
    )
    all_shingles = node_shingles.select(pooled_shingles.columns).union(pooled_shingles)
    shared_shingles = (
        all_shingles.groupBy("shingle")
        .agg(*aliased_columns(least="min(rank)", top="max(rank)"))
        .where("least < top")
    )
    matches = join_summary(node_shingles, shared_shingles, "shingle").where(
        f"rank < top OR peers <= {_SMALL_CLASS_SIZE}"
    )
    position_exprs = {"others": "places", "larger": "if(rank < top, places, NULL)"}
    aggregations = aliased_columns(
        **{
            name: f"sort_array(flatten(collect_list({expr})))"
            for name, expr in position_exprs.items()
        }
    )
    covered = (
        matches.groupBy("node", "size")
        .agg(*aggregations)
        .where(_coverage_condition("others", method))
    )
    return materialize_ids(
        covered.selectExpr("node", f"{_coverage_condition('larger', method)} AS seeks"),
        size,
    )


def _get_unresolved_members(
    members: DataFrame, clusters: DataFrame, profiles: DataFrame, method: OrderMinHash
) -> DataFrame:
    """Return members of multi-cluster buckets that may still have a link, with a ``rank`` ordering clusters by size.

    A cluster larger than one tile is a ``host``. Its members are moved from their many buckets to one dedicated
    bucket with a null ``band``, and the probes of the original buckets are added to that bucket too.
    """
    num_members = members.count()
    is_host = f"peers > {TILE_MEMBERS}"
    materialize_sized = functools.partial(materialize_ids, size=num_members)
    cluster_ranks = number_rows(
        clusters.groupBy("component").agg(*aliased_columns(peers="count(*)")),
        ["peers", "component"],
        "rank",
    )
    ranked_nodes = materialize_sized(
        clusters.join(cluster_ranks, "component").select("node", "rank", "peers")
    )
    entries = members.select("bucket", "band", "node").join(ranked_nodes, "node")
    mixed_buckets = materialize_sized(
        entries.groupBy("bucket")
        .agg(*aliased_columns(least="min(rank)", top="max(rank)"))
        .where("least < top")
    )
    candidates = materialize_sized(
        entries.join(mixed_buckets, "bucket").where(f"rank < top OR NOT {is_host}")
    )
    # Keep one row per host and bucket, regardless of how many of the host's members are in that bucket.
    host_buckets = (
        entries.where(is_host).selectExpr("bucket", "rank AS host").distinct()
    )
    # Use an inner join: Spark would push a semi join below the distinct and end up listing every member.
    mixed_host_buckets = materialize_sized(
        host_buckets.join(mixed_buckets.select("bucket"), "bucket")
    )
    host_members = derive_columns(ranked_nodes, host="rank").join(
        mixed_host_buckets, "host", "left_semi"
    )

    candidate_nodes = materialize_sized(
        candidates.select(ranked_nodes.columns).distinct()
    )
    covered = _covered(
        candidate_nodes,
        _get_class_shingles(host_members, profiles, method),
        profiles,
        method,
        num_members,
    )
    with_coverage = candidates.join(covered, "node", "left")
    retained = with_coverage.where(
        f"(seeks IS NOT NULL OR peers > {_SMALL_CLASS_SIZE}) AND NOT {is_host}"
    )
    host_probes = (
        with_coverage.join(mixed_host_buckets, "bucket")
        .where("seeks AND rank < host")
        .select("host", "node", "rank", "seeks")
    )
    rebucketed = derive_columns(
        host_probes.distinct().unionByName(host_members, allowMissingColumns=True),
        bucket="xxhash64(host)",
    )
    unresolved = retained.unionByName(rebucketed, allowMissingColumns=True)
    return materialize_sized(
        unresolved.select("bucket", "band", "node", "rank", "seeks")
    )


def _assign_tiles(members: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return the members of buckets that contain a probe, with the grid dimensions for the tiled join.

    A bucket's ``columns`` hold all its members, and its ``rows`` hold the probes outside its largest (``major``) cluster.
    """
    cluster_counts = members.groupBy("bucket", "rank").agg(
        *aliased_columns(count="count(*)", seekers="count_if(seeks)")
    )
    grids = cluster_counts.groupBy("bucket").agg(
        *aliased_columns(
            largest="max(rank)",
            rows=f"ceil((sum(seekers) - max_by(seekers, rank)) / {TILE_MEMBERS})",
            columns=f"ceil(sum(count) / {TILE_MEMBERS})",
        )
    )
    with_grid = join_summary(members, grids.where("rows > 0"), "bucket").join(
        profiles.drop("words"), "node"
    )
    output_columns = (
        "node",
        "rank",
        "seeks",
        "size",
        *_PARITY_COLUMNS,
        "bucket",
        "rows",
        "columns",
        "rank = largest AS major",
    )
    earlier_bands_expr = "coalesce(slice(sketch, 1, band), sketch) AS before"
    return materialize_ids(
        with_grid.selectExpr(
            *output_columns, earlier_bands_expr, "band IS NULL AS hosted"
        ),
        members.count(),
    )


def _get_cross_class_candidates(
    tiled: DataFrame, column_limit: int, method: OrderMinHash
) -> DataFrame:
    """Return each probe's candidate pairs within the first ``column_limit`` grid columns.

    A pair is emitted only in the first bucket it shares, or in a host's dedicated bucket if it shares any bucket.
    """
    tiled = derive_columns(
        tiled, row="pmod(xxhash64(node), rows)", column="pmod(xxhash64(node), columns)"
    )
    row_tiles_expr = f"explode(transform(sequence(0L, least(columns, {column_limit}) - 1), at -> xxhash64(bucket, row, at)))"
    column_tiles_expr = (
        "explode(transform(sequence(0L, rows - 1), at -> xxhash64(bucket, at, column)))"
    )
    side_columns = (
        "tile",
        "rank",
        "major",
        "size",
        *_PARITY_COLUMNS,
        "before",
        "hosted",
    )
    left = _as_pair_side(
        derive_columns(tiled.where("seeks AND NOT major"), tile=row_tiles_expr),
        "a",
        *side_columns,
    )
    right = _as_pair_side(
        derive_columns(tiled.where(f"column < {column_limit}"), tile=column_tiles_expr),
        "b",
        *side_columns,
    )
    join_condition = f"""a_tile = b_tile AND a_rank < b_rank
        AND {_similarity_slack_expr(method)} >= 0 AND arrays_overlap(a_before, b_before) = a_hosted"""
    pairs = _repartition_for_compute(left, "a_tile").join(
        right.hint("merge"), F.expr(join_condition)
    )
    return pairs.selectExpr(
        "a", "b", "b_major", f"{_similarity_slack_expr(method)} AS leeway"
    )


def _filter_unmerged_pairs(pairs: DataFrame, clusters: DataFrame) -> DataFrame:
    """Return the pairs whose sides are in different clusters, with the ``component`` of each side."""
    for side in "ab":
        pairs = pairs.join(_as_pair_side(clusters, side, "component"), side)
    return pairs.where("a_component <> b_component")


def _merged(clusters: DataFrame, links: DataFrame) -> DataFrame:
    """Merge the clusters connected by ``links`` and return the new ``component`` of each ``node``."""
    cluster_edges = _filter_unmerged_pairs(links, clusters).selectExpr(
        "a_component AS a", "b_component AS b"
    )
    return connected_components(
        clusters.toDF("node", "part"), "part", cluster_edges
    ).drop("part")


def _cluster_by_leader(
    followers: DataFrame, profiles: DataFrame, method: OrderMinHash
) -> DataFrame:
    """Cluster the nodes using all links between a bucket's leader and its other members."""
    shared_bucket_counts = followers.groupBy(
        *aliased_columns(a="leader", b="node")
    ).count()
    ranked_pairs = derive_columns(
        shared_bucket_counts,
        place="row_number() OVER (PARTITION BY b ORDER BY count DESC, a)",
    )
    pairs = materialize_ids(ranked_pairs, followers.count())
    closest_pairs, remaining_pairs = (
        pairs.where(f"place {op} {_NUM_CLOSEST_LEADERS}").select("a", "b")
        for op in ("<=", ">")
    )
    clusters = connected_components(
        profiles.select("node"), "node", _verified(closest_pairs, profiles, method)
    )
    links = materialize(
        _verified(_filter_unmerged_pairs(remaining_pairs, clusters), profiles, method)
    )
    return clusters if links.isEmpty() else _merged(clusters, links)


def _merge_remaining_links(
    clusters: DataFrame, members: DataFrame, profiles: DataFrame, method: OrderMinHash
) -> DataFrame:
    """Merge clusters until all links between members of the same bucket are accounted for."""
    column_limit = _FIRST_REACH
    while True:
        tiled = _assign_tiles(
            _get_unresolved_members(members, clusters, profiles, method), profiles
        )
        max_grid_width = tiled.agg(F.max("columns")).first()[0]
        if max_grid_width is None:
            return clusters
        pairs = _get_cross_class_candidates(tiled, column_limit, method)
        if max_grid_width <= column_limit:
            return _merged(clusters, _verified(pairs, profiles, method))
        best_pairs = pairs.groupBy("a", "b_major").agg(
            *aliased_columns(b="max(struct(leeway, b)).b")
        )
        clusters = _merged(clusters, _verified(best_pairs, profiles, method))
        members = materialize(members.join(tiled, "node", "left_semi"))
        column_limit = column_limit * _REACH_GROWTH


def _find_components(
    texts: DataFrame, sketches: DataFrame, method: OrderMinHash
) -> DataFrame:
    """Return the ``component`` of each ``node`` that shares a bucket with another node."""
    entries = sketches.select("node", posexplode("sketch").alias("band", "bucket"))
    buckets = (
        entries.groupBy("bucket")
        .agg(*aliased_columns(leader="min(node)", size="count(*)"))
        .where("size > 1")
    )
    # Force a sort-merge join: Spark estimates the exploded entries as no larger than the sketches and would broadcast millions.
    followers = materialize(
        join_summary(entries.hint("merge"), buckets.drop("size"), "bucket").where(
            "node > leader"
        )
    )
    candidate_nodes = followers.selectExpr(
        "explode(array(leader, node)) AS node"
    ).distinct()
    candidate_origins = sketches.select("node", "origin").join(
        hint_no_broadcast(candidate_nodes), "node", "left_semi"
    )
    candidate_texts = texts.join(hint_no_broadcast(candidate_origins), "origin").select(
        "node", "text"
    )
    profiles = materialize(
        map_texts(
            candidate_texts,
            functools.partial(_compute_profiles, method),
            _PROFILE_SCHEMA,
        )
    )
    return _merge_remaining_links(
        _cluster_by_leader(followers, profiles, method), followers, profiles, method
    )


def _cluster_texts(texts: DataFrame, method: OrderMinHash) -> DataFrame:
    """Return the ``component`` of every text, keyed by the ``doc_id`` and ``former`` fields of its origin."""
    schema = "origin struct<doc_id: long, former: boolean>, digest binary, sketch array<long>"
    sketched = map_texts(texts, functools.partial(_compute_sketches, method), schema)
    sketches = materialize(
        derive_columns(sketched, node="monotonically_increasing_id()")
    )
    exact_duplicates = (
        link_by_shared_token(sketches, "node", "digest")
        .where("a > b")
        .toDF("node", "original")
    )
    exact_duplicates = materialize_ids(exact_duplicates, sketches.count())
    components = _find_components(
        texts, sketches.join(exact_duplicates, "node", "left_anti"), method
    )
    representatives = sketches.join(exact_duplicates, "node", "left").selectExpr(
        "origin", "coalesce(original, node) AS original"
    )
    joined = representatives.join(
        components.toDF("original", "component"), "original", "left"
    )
    return joined.selectExpr("origin.*", "coalesce(component, original) AS component")


def _with_origin(docs: DataFrame, former: bool) -> DataFrame:
    return select_valid_texts(docs).select(
        struct("doc_id", lit(former).alias("former")).alias("origin"), "text"
    )


def _assign_doc_components(
    docs: DataFrame, former: DataFrame | None, method: OrderMinHash
) -> DataFrame:
    """Return the ``component`` of every ``doc_id``, merging the clusters of a document's current and former text."""
    if former is None:
        return _cluster_texts(_with_origin(docs, False), method).drop("former")
    text_components = materialize(
        _cluster_texts(
            _with_origin(docs, False).union(_with_origin(former, True)), method
        )
    )
    current, previous = (
        text_components.where(condition).select("doc_id", "component")
        for condition in ("NOT former", "former")
    )
    cluster_edges = current.toDF("doc_id", "a").join(
        previous.toDF("doc_id", "b"), "doc_id"
    )
    return connected_components(
        current.toDF("doc_id", "part"), "part", cluster_edges
    ).drop("part")


def near_duplicate_classes(
    docs: DataFrame,
    method: OrderMinHash = DEFAULT_METHOD,
    former: DataFrame | None = None,
) -> DataFrame:
    """Return each document's ``doc_id``, ``class_id`` (the smallest id in its cluster), ``class_size`` and ``kept`` flag.

    Case, punctuation and whitespace are ignored. A text shorter than a shingle matches only texts with
    the same words, and a text without words, such as a null or empty one, matches only identical texts.
    See ``corpus`` for how ids and additional columns are handled.

    Args:
        former: The ``doc_id`` and ``text`` of the documents before an earlier step shortened them. Removing
            repeated passages can hide that a text was a duplicate, so these versions are compared too.
    """
    members = materialize_with_cleanup(
        docs.sparkSession, lambda: _assign_doc_components(docs, former, method)
    )
    cluster_stats = (
        members.groupBy("component")
        .agg(*aliased_columns(least="min(doc_id)", size="count(*)"))
        .where("size > 1")
    )
    return join_summary(members, cluster_stats, "component", "left").selectExpr(
        "doc_id",
        "coalesce(least, doc_id) AS class_id",
        "coalesce(size, 1) AS class_size",
        "coalesce(least, doc_id) = doc_id AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame,
    method: OrderMinHash = DEFAULT_METHOD,
    former: DataFrame | None = None,
) -> DataFrame:
    """Keep the document with the smallest id in each of the ``near_duplicate_classes``, with all its columns."""
    return exclude_documents(
        docs,
        hint_no_broadcast(
            near_duplicate_classes(docs, method, former).where("NOT kept")
        ),
    )

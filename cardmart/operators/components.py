"""Connected components by randomised contraction.

Implements the algorithm of Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE
2020). It converges in a logarithmic number of iterations even on long paths, and the graph never grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from cardmart.functions.sql import aliased_columns
from cardmart.operators.summaries import join_summary
from cardmart.scratch import materialize, materialize_ids, materialize_with_cleanup


def _to_simple_graph(edges: DataFrame, src_column: str, dst_column: str) -> DataFrame:
    canonical_edges = edges.where(f"{src_column} <> {dst_column}").selectExpr(
        f"least({src_column}, {dst_column}) AS a",
        f"greatest({src_column}, {dst_column}) AS b",
    )
    return canonical_edges.distinct()


def _node_order_expr(node_column: str, iteration: int) -> str:
    """Return the sort key expression that orders the nodes in an iteration.

    Each ordering is used for two consecutive iterations, which collapses any star graph. The first
    is by node id, which suits edges that point to a minimum id; later orderings are pseudo-random.
    """
    seed = iteration // 2
    return f"xxhash64({seed}, {node_column})" if seed else node_column


def _find_leaders(edges: DataFrame, iteration: int) -> DataFrame:
    """Return each node's leader: the node with the lowest sort key among itself and its neighbours."""
    a_order, b_order, leader_order = (
        _node_order_expr(column, iteration) for column in ("a", "b", "leader")
    )
    candidates = edges.selectExpr(
        "explode(array(a, b)) AS node", f"if({a_order} < {b_order}, a, b) AS leader"
    )
    return candidates.groupBy("node").agg(
        *aliased_columns(leader=f"min_by(leader, {leader_order})")
    )


def _label_nodes(nodes: DataFrame, node_column: str, edges: DataFrame) -> DataFrame:
    leader_history, edge_counts = [], []
    edges = materialize(_to_simple_graph(edges, "a", "b"))
    while edge_count := edges.count():
        leaders = materialize_ids(_find_leaders(edges, len(leader_history)), edge_count)
        leader_history.append(leaders)
        edge_counts.append(edge_count)
        contracted = edges.join(leaders.toDF("a", "leader_a"), "a").join(
            leaders.toDF("b", "leader_b"), "b"
        )
        edges = materialize_ids(
            _to_simple_graph(contracted, "leader_a", "leader_b"), edge_count
        )

    # Resolve leaders in reverse iteration order, so each join is bounded by that iteration's size.
    roots = leader_history.pop() if leader_history else edges
    for leaders, edge_count in reversed(list(zip(leader_history, edge_counts))):
        resolved = leaders.join(roots.toDF("leader", "last"), "leader", "left")
        roots = materialize_ids(
            resolved.selectExpr("node", "coalesce(last, leader) AS leader"), edge_count
        )
    labelled = nodes.join(roots.toDF(node_column, "_leader"), node_column, "left")
    return labelled.selectExpr(
        *nodes.columns, f"coalesce(_leader, {node_column}) AS component"
    )


def connected_components(
    nodes: DataFrame, node_column: str, edges: DataFrame
) -> DataFrame:
    """Add a ``component`` id that two nodes share if and only if a path connects them.

    Args:
        nodes: One row per node.
        node_column: The ``bigint`` column that identifies a node.
        edges: Undirected edges between nodes ``a`` and ``b``. Duplicates and self-loops are allowed.
    """
    return materialize_with_cleanup(
        nodes.sparkSession, lambda: _label_nodes(nodes, node_column, edges)
    )


def link_by_shared_token(
    node_tokens: DataFrame, node_column: str, token_column: str
) -> DataFrame:
    """Build edges (``a``, ``b``) that connect all nodes sharing a token.

    Each node is linked to the minimum node id for its token. This gives the same components as
    linking all pairs, with at most one edge per input row. ``node_tokens`` is scanned twice.
    """
    node_tokens = node_tokens.selectExpr(
        f"{node_column} AS a", f"{token_column} AS token"
    )
    id_ranges = node_tokens.groupBy("token").agg(
        *aliased_columns(b="min(a)", greatest="max(a)")
    )
    return join_summary(node_tokens, id_ranges.where("b < greatest"), "token").select(
        "a", "b"
    )

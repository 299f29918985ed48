"""Graph algorithms whose iteration count is logarithmic in the size of the graph.

``pointers`` is a DataFrame ``(node, next)`` with one row per node. ``next`` is the successor node,
or null for a terminal node.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit, struct, xxhash64

from mailquarry.plans.checkpoints import (
    materialize,
    release_checkpoints,
    replace_checkpoint,
)
from mailquarry.plans.joins import lookup_join

# Three jumps between checkpoints quadruple the distance that each pointer spans.
_JUMPS_PER_PASS = 3


def follow_pointers(pointers: DataFrame) -> DataFrame:
    """Return each ``node`` with its terminal node ``end`` and the ``distance`` to it.

    Both are null for a node that is on a cycle or leads into one. Uses pointer jumping and stops
    once an iteration resolves no new nodes, since no later iteration could resolve any either.
    """
    state = materialize(
        pointers.selectExpr(
            "node",
            "coalesce(next, node) AS target",
            "bigint(next IS NOT NULL) AS distance",
            "next IS NULL AS done",
        )
    )
    num_pending = state.filter("NOT done").count()
    prev_num_pending = None
    while num_pending not in (0, prev_num_pending):
        jumps = state.toDF("target", "further", "more", "arrived")
        pending = state.filter("NOT done")
        for _ in range(_JUMPS_PER_PASS):
            pending = lookup_join(pending, jumps, ["target"], row_id="node").selectExpr(
                "node",
                "further AS target",
                "distance + more AS distance",
                "arrived AS done",
            )
        state = replace_checkpoint(state, state.filter("done").union(pending))
        num_pending, prev_num_pending = state.filter("NOT done").count(), num_pending
    return state.selectExpr(
        "node", "if(done, target, NULL) AS end", "if(done, distance, NULL) AS distance"
    )


def trace_paths(
    start_nodes: DataFrame, pointers: DataFrame, max_steps: float = math.inf
) -> DataFrame:
    """Return ``(start, place, node)`` for each node on the path from each ``start`` (place 0).

    Paths are truncated after ``max_steps``, which must be finite if the graph may have a cycle.
    Each iteration doubles both the known prefix of every path and the stride of the pointers,
    which are stored in the same DataFrame as rows with a null ``place``.
    """
    paths = start_nodes.selectExpr("start", "0L AS place", "start AS node")
    state = materialize(
        paths.union(pointers.dropna().selectExpr("node", "NULL", "next"))
    )
    is_path_row = col("place").isNotNull()
    stride = 1
    while (
        stride <= max_steps and not state.filter(col("place") == stride - 1).isEmpty()
    ):
        jumps = state.filter(~is_path_row).selectExpr("start AS node", "node AS ahead")
        advanced = lookup_join(state, jumps, ["node"], row_id="start")
        advanced = advanced.select("start", col("place") + stride, "ahead")
        state = replace_checkpoint(state, state.filter(is_path_row).union(advanced))
        stride *= 2
    return state.filter(col("place") <= max_steps)


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return a ``component`` label for every ``node`` connected by undirected edges ``(a, b)``.

    Each node points to the node with the smallest hash among itself and its neighbors, and is
    contracted into the leader reached after a few pointer jumps. This shrinks the graph severalfold
    per iteration.
    """
    not_self_loop = col("a") != col("b")
    symmetric_edges = input_edges.selectExpr(
        "inline(array(struct(a, b), struct(b AS a, a AS b)))"
    )
    edges = materialize(symmetric_edges.filter(not_self_loop).distinct())
    contractions = []
    while not edges.isEmpty():
        seed = len(contractions)
        leader = least(_hash_sort_key("a", seed), F.min(_hash_sort_key("b", seed)))[
            "node"
        ]
        leaders = _apply_pointer_jumps(
            materialize(edges.groupBy("a").agg(leader.alias("leader")))
        )
        contracted = edges
        for endpoint in ("a", "b"):
            key_counts = edges.select(endpoint, lit(1))
            contracted = lookup_join(
                contracted,
                leaders.toDF(endpoint, f"new_{endpoint}"),
                [endpoint],
                census=key_counts,
            )
        contracted = contracted.selectExpr("new_a AS a", "new_b AS b")
        edges = replace_checkpoint(edges, contracted.filter(not_self_loop).distinct())
        contractions.append(leaders)

    labels = edges.toDF("node", "component")
    for leaders in reversed(contractions):
        propagated = lookup_join(
            leaders, labels.toDF("leader", "component"), ["leader"], "left"
        )
        propagated = propagated.selectExpr(
            "a AS node", "nvl(component, leader) AS component"
        )
        labels = replace_checkpoint(labels, propagated)
        release_checkpoints(leaders)
    return labels


def _apply_pointer_jumps(leaders: DataFrame) -> DataFrame:
    jumps = leaders.toDF("leader", "further")
    advanced = leaders
    for _ in range(_JUMPS_PER_PASS):
        advanced = lookup_join(advanced, jumps, ["leader"], row_id="a")
        advanced = advanced.selectExpr("a", "further AS leader")
    return replace_checkpoint(leaders, advanced)


def _hash_sort_key(node_col: str, seed: int) -> Column:
    return struct(
        xxhash64(lit(seed), node_col).alias("hash"), col(node_col).alias("node")
    )

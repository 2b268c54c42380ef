"""Tree roots and connected components, computed with iterative joins.

For both, the number of iterations grows with the logarithm of the longest path. Each iteration is staged
to truncate the query plan and survive executor loss. Joins use `join_lookup` to handle skew, because a
single ticket may account for a third of all edges.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketmill.operators.joins import can_broadcast, join_lookup
from ticketmill.workspace import StagedDataset, stage

# A broadcast pointer table can be reused for several hops per iteration at no extra cost.
_BROADCAST_HOPS = 8


def find_roots(parents: DataFrame) -> DataFrame:
    """Add each node's `root` and `depth` to a forest given as `(node, parent)` rows."""
    return _run_pointer_jumping(parents).rows.drop("done")


def connected_components(raw_edges: DataFrame) -> DataFrame:
    """Given edges `(a, b)`, label each non-isolated `node` with `root`, the smallest node in its component.

    Each node with a smaller neighbour takes the smallest as its parent, and the resulting trees are contracted
    to their roots. Every two iterations at least halve the number of nodes that still have edges.
    """
    edges = stage(_to_undirected_edges(raw_edges)).rows
    components = None
    while components is None or not edges.isEmpty():
        parents = edges.groupBy(F.col("b").alias("node")).agg(
            F.min("a").alias("parent")
        )
        trees = _run_pointer_jumping(parents).select("node", "root")
        root_map = trees.select(
            F.col("node").alias("_from"), F.col("root").alias("_to")
        )
        components = (
            trees.rows
            if components is None
            else stage(
                _replace_with_root(components, "root", root_map).union(trees.rows)
            ).rows
        )
        edges = stage(
            _to_undirected_edges(
                _replace_with_root(
                    _replace_with_root(edges, "a", root_map), "b", root_map
                )
            )
        ).rows
    return components.union(
        components.select(F.col("root").alias("node"), "root").distinct()
    )


def _run_pointer_jumping(parents: DataFrame) -> StagedDataset:
    """Find roots by pointer jumping: replace each node's pointer with its target's, doubling the distance covered.

    A node is `done` once the ancestor it points to is done or has no parent.
    """
    state = stage(
        parents.withColumns(
            {"root": F.col("parent"), "depth": F.lit(1), "done": F.lit(False)}
        )
    )
    updated_cols = (
        F.coalesce("next.root", "root").alias("root"),
        (F.col("depth") + F.coalesce("next.depth", F.lit(0))).alias("depth"),
        F.coalesce("next.done", F.lit(True)).alias("done"),
    )
    while not (active := state.rows.where("NOT done")).isEmpty():
        pointers = state.select(
            F.col("node").alias("root"), F.struct("root", "depth", "done").alias("next")
        )
        for _ in range(_BROADCAST_HOPS if can_broadcast(pointers) else 1):
            active = join_lookup(active, pointers, ["root"], "left").select(
                "node", "parent", *updated_cols
            )
        state = stage(active.unionByName(state.rows.where("done")))
    return state


def _to_undirected_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops and deduplicate edges, putting the smaller node in `a`."""
    without_loops = edges.where(F.col("a") != F.col("b"))
    return without_loops.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    ).distinct()


def _replace_with_root(
    df: DataFrame, node_col: str, root_map: StagedDataset
) -> DataFrame:
    """Replace each node in `node_col` with its root, leaving unmapped nodes unchanged."""
    joined = join_lookup(
        df.withColumn("_from", F.col(node_col)), root_map, ["_from"], "left"
    )
    return joined.withColumn(node_col, F.coalesce("_to", node_col)).select(*df.columns)

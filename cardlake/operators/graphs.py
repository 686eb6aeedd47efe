"""Graph algorithms that converge in few iterations even on long paths.

Each iteration is materialized in the shared folder, which truncates lineage and limits recomputation after
an executor failure to one iteration.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    bool_or,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    posexplode,
    struct,
    when,
)

from cardlake.operators.joins import lookup_join
from cardlake.sources.scratch import delete_materialized, materialize


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return each connected non-root ``node`` with its ``root``, the smallest node ID in its component.

    ``input_edges`` has two columns of node IDs. Implements the alternating large-star/small-star algorithm of
    Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). A node's neighbours are never
    collected, only reduced to their minimum, and the number of edges never grows.
    """
    nodes = [col(name) for name in input_edges.columns]
    edges = input_edges.filter(nodes[0] != nodes[1]).select(
        greatest(*nodes).alias("node"), least(*nodes).alias("root")
    )
    edges = materialize(edges.distinct())
    while not _is_star_forest(edges):
        large_star_edges = materialize(_large_star(edges))
        previous_edges = edges
        edges = materialize(_small_star(large_star_edges))
        delete_materialized(previous_edges, large_star_edges)
    return edges


def with_component(
    df: DataFrame, node_col: str, edges: DataFrame, component_col: str
) -> DataFrame:
    """Add ``component_col``, the smallest node ID reachable from each row's node, including the node itself."""
    roots = connected_components(edges).toDF(node_col, component_col)
    return lookup_join(df, roots, [node_col], "left").withColumn(
        component_col, coalesce(component_col, node_col)
    )


def trace_to_roots(parents: DataFrame) -> DataFrame:
    """Return ``node``, ``root`` and depth (``steps``) for each (node, parent) row. Nodes must be unique.

    A root is a node without a parent. Root and steps are null for nodes in or leading into a cycle.
    Pointer jumping doubles the length of unresolved paths in each iteration. A node that has a root has
    ancestors at every smaller depth, so if an iteration resolves no node, only paths into cycles remain.
    """
    edges = materialize(parents.toDF("node", "root"))
    non_roots = edges.select(col("node").alias("root"), lit(False).alias("done"))
    first_hop = lookup_join(edges, non_roots, ["root"], "left").fillna({"done": True})
    frontier = materialize(
        first_hop.select("node", "root", lit(1).cast("bigint").alias("steps"), "done")
    )

    # Only unresolved paths are extended and materialized again, so later iterations process few rows.
    is_resolved = col("done")
    resolved = frontier.limit(0)
    while frontier.agg(bool_or(is_resolved) & ~bool_and(is_resolved)).first()[0]:
        extended = materialize(
            _jump_pointers(
                frontier.filter(~is_resolved), resolved.unionByName(frontier)
            )
        )
        resolved = resolved.unionByName(frontier.filter(is_resolved))
        frontier = extended
    result_cols = [
        when(is_resolved, col(name)).alias(name) for name in ("root", "steps")
    ]
    return resolved.unionByName(frontier).select("node", *result_cols)


def _jump_pointers(unresolved_paths: DataFrame, all_paths: DataFrame) -> DataFrame:
    """Extend each unresolved path with the path that starts at its current endpoint."""
    next_paths = all_paths.select(
        col("node").alias("root"), struct("root", "steps", "done").alias("next")
    )
    return lookup_join(unresolved_paths, next_paths, ["root"]).select(
        "node",
        "next.root",
        (col("steps") + col("next.steps")).alias("steps"),
        "next.done",
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with the minimum of that endpoint and its neighbours."""
    min_neighbours = edges.groupBy(col("node").alias("root")).agg(
        F.min("root").alias("least")
    )
    joined = lookup_join(edges, min_neighbours, ["root"], "left")
    return joined.select("node", coalesce("least", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("least"))
    src = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    return (
        lookup_join(edges, min_neighbours, ["node"])
        .select(src.alias("node"), col("least").alias("root"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(posexplode(array("root", "node")).alias("is_upper", "end"))
    degrees = endpoints.groupBy("end").agg(
        count("*").alias("degree"), F.max("is_upper").alias("is_upper")
    )
    return degrees.filter((col("is_upper") == 1) & (col("degree") > 1)).isEmpty()

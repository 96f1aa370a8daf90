"""Iterative graph algorithms: tree roots and connected components.

Both converge in a number of iterations logarithmic in the longest path. Each iteration is materialized
to shared storage, which truncates lineage and limits recomputation after executor loss to one iteration.
Joins are salted by source node, so a hot node targeted by a third of all edges is spread over many tasks.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit

from certloom.operators.joins import join_stored_facts
from certloom.sinks.scratch import materialize

_EDGE_COLUMNS = ("node", "neighbour")


def find_roots(edges: DataFrame) -> DataFrame:
    """Return each child node's `root` and `depth`, given the (node, parent) edges of a forest.

    Uses pointer jumping, which doubles the distance covered in each iteration. Resolved nodes are
    excluded from later joins, so the root of a large tree is looked up only once per node.
    """
    pointers = edges.select("node", "parent", lit(1), lit(False)).toDF(
        "node", "root", "depth", "arrived"
    )
    pointers = materialize(pointers, "roots")
    while not (unresolved_df := pointers.filter(~col("arrived"))).isEmpty():
        ancestor_pointers = pointers.toDF(
            "root", "onward_root", "onward_depth", "onward_arrived"
        )
        updated_df = join_stored_facts(
            unresolved_df, ancestor_pointers, ["root"], "left", salt_by=["node"]
        ).select(
            "node",
            coalesce("onward_root", "root"),
            col("depth") + coalesce("onward_depth", lit(0)),
            coalesce("onward_arrived", lit(True)),
        )
        pointers = materialize(pointers.filter("arrived").union(updated_df), "roots")
    return pointers.drop("arrived")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label linked nodes with their `component` (its minimum node ID), given (node, neighbour) edges.

    In each iteration, a node takes its smallest neighbour as its parent if that neighbour has a lower ID.
    The resulting trees are then contracted to single nodes.
    """
    parent_dfs = [edges.toDF("node", "parent").limit(0)]
    while not (edges := materialize(_canonicalize_edges(edges), "edges")).isEmpty():
        roots = find_roots(
            edges.groupBy("node").agg(F.min("neighbour").alias("parent"))
        ).drop("depth")
        parent_dfs.append(roots)
        for endpoint in _EDGE_COLUMNS:
            edges = join_stored_facts(
                edges,
                roots.toDF(endpoint, f"{endpoint}_root"),
                [endpoint],
                "left",
                salt_by=_EDGE_COLUMNS,
            )
        edges = edges.select(
            *(
                coalesce(f"{endpoint}_root", endpoint).alias(endpoint)
                for endpoint in _EDGE_COLUMNS
            )
        )
    return find_roots(reduce(DataFrame.union, parent_dfs)).select(
        "node", col("root").alias("component")
    )


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Orient edges from the higher node ID to the lower, dropping duplicates and self-loops."""
    endpoints = (
        greatest("node", "neighbour").alias("node"),
        least("node", "neighbour").alias("neighbour"),
    )
    return edges.filter(col("node") != col("neighbour")).select(*endpoints).distinct()

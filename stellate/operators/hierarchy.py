"""Parent-pointer hierarchies: transitive closure, cycles and roll-ups.

The closure is built by an iterated join that doubles the length of the known
paths in each pass, so a chain of 1,000 levels takes about ten passes. Each
pass is checkpointed, which keeps the lineage short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import shared_dir


def ancestor_closure(
    edges: DataFrame,
    node_col: str = "dealer_id",
    parent_col: str = "parent_dealer_id",
) -> tuple[DataFrame, DataFrame]:
    """Every (node, ancestor, depth) of a parent-pointer forest, and the cycles found.

    ``edges`` holds one row per node with its parent. Depth 1 is the parent;
    depth k+1 is the parent of the depth-k ancestor while that ancestor is a
    node with a parent. A parent naming no node is listed as the last
    ancestor. A chain stops before it would revisit the node itself or an
    ancestor already listed, so cycles end and there are no self rows.

    Returns ``(closure, cycles)`` where ``cycles`` has one row per node on a
    cycle with ``cycle_length`` (steps to return to itself).
    """
    shared_dir(edges.sparkSession)
    links = edges.select(F.col(node_col).alias("_node"), F.col(parent_col).alias("_parent")).filter(
        F.col("_node").isNotNull() & F.col("_parent").isNotNull()
    )
    links = links.checkpoint(eager=True)
    # Paths of up to ``reach`` steps, each pair of ends once, at its smallest depth.
    paths = links.select(F.col("_node").alias(node_col), F.col("_parent").alias("ancestor_id"), F.lit(1).cast("bigint").alias("depth"))
    deepest, reach = paths, 1
    while not deepest.isEmpty():
        # The paths that span the whole reach go on with those of their last ancestor.
        # A pair that is known already has gone round a cycle and ends there.
        onward = paths.select(F.col(node_col).alias("_via"), F.col("ancestor_id").alias("_next"), F.col("depth").alias("_steps"))
        longer = (
            deepest.join(onward, F.col("ancestor_id") == F.col("_via"))
            .select(node_col, F.col("_next").alias("ancestor_id"), (F.col("depth") + F.col("_steps")).alias("depth"))
            .join(paths.select(node_col, "ancestor_id"), [node_col, "ancestor_id"], "left_anti")
            .checkpoint(eager=True)
        )
        reach *= 2
        paths = paths.unionByName(longer)
        deepest = longer.filter(F.col("depth") == reach)
    round_trip = F.col(node_col) == F.col("ancestor_id")
    return paths.filter(~round_trip), paths.filter(round_trip).select(node_col, F.col("depth").alias("cycle_length"))


def parent_links(edges: DataFrame, node_col: str = "dealer_id", parent_col: str = "parent_dealer_id") -> DataFrame:
    """Depth-1 rows of the closure alone: each node's parent, unless it is its own parent.

    Equal to ``ancestor_closure(...)[0].filter(depth == 1)`` without iterating.
    """
    return edges.filter(
        F.col(node_col).isNotNull() & F.col(parent_col).isNotNull() & (F.col(node_col) != F.col(parent_col))
    ).select(node_col, F.col(parent_col).alias("ancestor_id"), F.lit(1).cast("bigint").alias("depth"))


def cycle_members(closure: DataFrame, cycles: DataFrame, node_col: str = "dealer_id") -> DataFrame:
    """Nodes on a cycle with its length and smallest member id.

    A node on a cycle has exactly the other members as ancestors, so the
    smallest member is the least of the node and its ancestors.
    """
    smallest = closure.join(cycles.select(node_col), node_col, "left_semi").groupBy(node_col).agg(
        F.min("ancestor_id").alias("_min_anc")
    )
    return cycles.join(smallest, node_col, "left").select(
        node_col,
        "cycle_length",
        F.least(F.col(node_col), F.coalesce(F.col("_min_anc"), F.col(node_col))).alias("cycle_min_id"),
    )


def farthest_ancestor(closure: DataFrame, node_col: str = "dealer_id") -> DataFrame:
    """Each node's ancestor at its greatest depth, and that depth."""
    return closure.groupBy(node_col).agg(
        F.max_by("ancestor_id", "depth").alias("root_dealer_id"), F.max("depth").alias("depth")
    )


def roll_up(closure: DataFrame, own: DataFrame, node_col: str, value_col: str) -> DataFrame:
    """Sum ``value_col`` of every node into itself and each of its ancestors.

    ``own`` holds one row per node with its own value. Values are combined
    per node before the join, so the join carries one row per (node, ancestor).
    """
    credited = closure.join(own, node_col).groupBy(F.col("ancestor_id").alias(node_col)).agg(
        F.sum(value_col).alias("_from_descendants")
    )
    return own.join(credited, node_col, "left").select(
        node_col,
        F.col(value_col),
        (F.col(value_col) + F.coalesce(F.col("_from_descendants"), F.lit(0))).alias(f"network_{value_col}"),
    )

"""Connected components of a large graph by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradwise.llm.storage import saved


def _hooks(edges: DataFrame, shuffled: int | None) -> DataFrame:
    """Every node and the first of itself and its neighbours, in order of id or of a hash."""
    both = edges.select(F.col("a").alias("u"), F.col("b").alias("v")).unionAll(edges.select(F.col("b").alias("u"), F.col("a").alias("v")))
    if shuffled is None:
        return both.groupBy("u").agg(F.min("v").alias("v")).select("u", F.least("u", "v").alias("to"))
    rank = lambda c: F.struct(F.xxhash64(c, F.lit(shuffled)).alias("h"), F.col(c).alias("v"))
    best = both.groupBy("u").agg(F.min(rank("v")).alias("best"))
    return best.select("u", F.least(rank("u"), "best")["v"].alias("to"))


def connected_components(edges: DataFrame) -> DataFrame:
    """edges (a, b) of any size -> (node, component), component being the least reachable node.

    Each pass maps both ends of every edge to the first neighbour and drops the edges that
    close on themselves, until none is left; the maps are applied in order. Two passes in
    three take the least id, which closes stars at once; the third takes a random order,
    which halves long chains. Every pass is written to the session's shared folder. Nodes
    without an edge to another node are left out; an empty graph gives an empty table.
    """
    edges = edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges, labels, turn = saved(edges.distinct(), "edges"), None, 0
    while labels is None or not edges.isEmpty():
        hooks = saved(_hooks(edges, turn if turn % 3 == 2 else None), "hooks")
        left = hooks.select(F.col("u").alias("a"), F.col("to").alias("x"))
        right = hooks.select(F.col("u").alias("b"), F.col("to").alias("y"))
        edges = edges.join(left, "a").join(right, "b").filter("x <> y")
        edges = saved(edges.select(F.greatest("x", "y").alias("a"), F.least("x", "y").alias("b")).distinct(), "edges")
        if labels is None:
            labels = hooks.select(F.col("u").alias("node"), F.col("to").alias("component"))
        else:
            moved = labels.join(hooks.withColumnRenamed("u", "component"), "component", "left")
            labels = saved(moved.select("node", F.coalesce("to", "component").alias("component")), "labels")
        turn += 1
    if turn > 2:  # a random order may have led away from the least node
        least = labels.groupBy("component").agg(F.min("node").alias("least"))
        labels = labels.join(least, "component").select("node", F.col("least").alias("component"))
    return labels

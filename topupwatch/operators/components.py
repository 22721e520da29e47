"""Connected components of a graph of any size and depth.

Each node points to the minimum of itself and its neighbours, forming a forest. Pointer jumping
finds each node's root in O(log depth) steps. Trees that are still connected are contracted into the
nodes of a smaller graph, and the process repeats until no edges remain. Each step is materialized
to shared storage to truncate lineage, so losing an executor recomputes at most one step.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from topupwatch.operators.joins import fits_broadcast, lookup_join, skew_join
from topupwatch.session import Materializer, materialize

# Hops per step when the pointer table can be broadcast, since those hops need no shuffle.
_BROADCAST_HOPS = 7
_materialize_step = partial(materialize, purpose="components")


def connected_components(
    edges: DataFrame, materializer: Materializer = _materialize_step
) -> DataFrame:
    """Map each node in materialized ``(source, target)`` edges to its component's minimum node.

    Returns ``node`` and ``root``. Edges are undirected; nodes with only self-loops are excluded.
    """
    edges = edges.filter("source != target")
    roots = _find_forest_roots(edges, materializer)
    source_mapped = lookup_join(
        edges.selectExpr("source AS node", "target"), roots, ["node"]
    )
    mapped = lookup_join(
        source_mapped.selectExpr("root AS source", "target AS node"), roots, ["node"]
    )
    contracted_edges = mapped.selectExpr("source", "root AS target").filter(
        "source != target"
    )
    contracted_edges = materializer(contracted_edges.distinct())
    if contracted_edges.isEmpty():
        return roots
    merged_roots = connected_components(contracted_edges, materializer).toDF(
        "root", "merged_root"
    )
    return lookup_join(roots, materializer(merged_roots), ["root"]).selectExpr(
        "node", "coalesce(merged_root, root) AS root"
    )


def _find_forest_roots(edges: DataFrame, materializer: Materializer) -> DataFrame:
    forest = (
        edges.selectExpr(
            "explode(array(source, target)) AS node", "least(source, target) AS root"
        )
        .groupBy("node")
        .agg(F.min("root").alias("root"))
        .selectExpr("node", "root", "node = root AS settled")
    )
    forest = materializer(forest)
    while not forest.filter("NOT settled").isEmpty():
        forest = materializer(_jump_pointers(forest))
    return forest.drop("settled")


def _jump_pointers(forest: DataFrame) -> DataFrame:
    """Run one pointer-jumping step, advancing each unresolved node's pointer towards its root."""
    pointers = forest.selectExpr(
        "node AS root", "root AS next_root", "settled AS next_settled"
    )
    hop_exprs = ["node", "next_root AS root", "next_settled AS settled"]
    unresolved = forest.filter("NOT settled")
    if fits_broadcast(forest):
        for _ in range(_BROADCAST_HOPS):
            unresolved = unresolved.join(
                broadcast(pointers), "root", "left"
            ).selectExpr(*hop_exprs)
    else:
        unresolved = skew_join(unresolved, pointers, ["root"], "left").selectExpr(
            *hop_exprs
        )
    return forest.filter("settled").unionByName(unresolved)

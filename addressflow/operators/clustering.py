"""Correlation clustering of nodes from positively and negatively weighted pairs.

Connected components would merge two clusters over a single false match. Here each cluster is built
around a pivot, and every member has a direct edge to it (Ailon et al., "Aggregating inconsistent
information", 2008). All mutually independent pivots are found in the same pass.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from addressflow.operators.rows import first_per_key
from addressflow.operators.skew import spread_join
from addressflow.session import stage


def correlation_clusters(pairs: DataFrame) -> DataFrame:
    """Return ``(node, pivot)`` assignments. Omitted nodes are the pivots of their own clusters.

    A pair ``(node, senior, weight)`` is evidence for sharing a cluster if the weight is positive,
    and against it if negative. ``senior`` must precede ``node`` in a single total order over all
    nodes, and ``seniority`` is its sort key in that order. A node is a pivot unless it has a
    positive edge to a ``senior`` that is itself a pivot.

    Each non-pivot is first assigned to the pivot with the highest edge weight. It is then
    reassigned to the candidate pivot whose cluster has the highest total weight to it, or remains a
    singleton if no total is positive.
    """
    pairs = stage(pairs)
    positive_edges = pairs.filter("weight > 0")
    candidates = stage(
        spread_join(
            positive_edges,
            _find_non_pivots(positive_edges).toDF("senior"),
            ["senior"],
            "left_anti",
        )
    )
    strongest_edges = first_per_key(candidates, ["node"], ["-weight", "seniority"])
    initial_pivots = stage(
        strongest_edges.selectExpr("node AS other", "senior AS pivot")
    )

    symmetric_pairs = pairs.selectExpr(
        "stack(2, node, senior, senior, node) AS (node, other)", "weight"
    )
    support = (
        spread_join(symmetric_pairs, initial_pivots, ["other"], "left")
        .groupBy("node", coalesce("pivot", "other").alias("senior"))
        .agg(F.sum("weight").alias("support"))
    )
    supported = candidates.join(support.filter("support > 0"), ["node", "senior"])
    assignments = first_per_key(supported, ["node"], ["-support", "seniority"])
    return assignments.selectExpr("node", "senior AS pivot")


def _find_non_pivots(edges: DataFrame) -> DataFrame:
    """Return the non-pivot nodes. A ``senior`` with no unresolved outgoing edge is a pivot."""
    edges = edges.select("node", "senior")
    non_pivots = []
    while not non_pivots or not edges.isEmpty():
        pending_nodes = edges.selectExpr("node AS senior").distinct()
        pivot_edges = spread_join(edges, pending_nodes, ["senior"], "left_anti")
        non_pivots.append(stage(pivot_edges.select("node").distinct()))
        unresolved = edges.join(non_pivots[-1], "node", "left_anti")
        edges = stage(
            spread_join(
                unresolved, non_pivots[-1].toDF("senior"), ["senior"], "left_anti"
            )
        )
    return reduce(DataFrame.union, non_pivots)

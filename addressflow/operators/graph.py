"""Connected components and pointer chain resolution in a logarithmic number of passes."""

from collections.abc import Iterator
from itertools import count, islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from addressflow.operators.skew import spread_join
from addressflow.session import materialize, stage

# Number of Arrow batches of edges that a task holds in memory at a time.
BATCHES_PER_CHUNK = 100
# Coalesce small partitions up to this size, as a task with more edges merges more nodes locally.
EDGES_PER_TASK = 500_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the edges ``(a, b)`` with a representative of its ``component``.

    Each pass first rewrites the edges within a task as star graphs. Every node then merges into
    its neighbour with the lowest random rank, which removes a constant fraction of the nodes
    regardless of the graph's shape. Nodes that have only a self-loop are omitted.
    """
    edges = materialize(edges.select("a", "b").where("a <> b").distinct())
    mappings = []
    for seed in count():
        if (n_edges := edges.count()) == 0:
            break
        stars = materialize(
            _local_stars(edges.coalesce(-(-n_edges // EDGES_PER_TASK)), seed)
        )
        mappings.append(materialize(_lowest_neighbours(stars, seed)))
        edges = stage(_contract_edges(stars, mappings[-1]))

    labels = mappings.pop() if mappings else edges.toDF("node", "component")
    for mapping in reversed(mappings):
        later_labels = labels.toDF("component", "later")
        joined = spread_join(mapping, later_labels, ["component"], "left")
        labels = materialize(
            joined.selectExpr("node", "coalesce(later, component) AS component")
        )
    return labels


def resolve_pointers(pointers: DataFrame) -> DataFrame:
    """Resolve each ``(node, target)`` to the first id with no outgoing pointer.

    Returns ``node``, that id as ``target``, and ``n_hops``; the last two are null if the path
    enters a cycle. Uses pointer jumping, so each pass doubles the number of hops covered.
    """
    paths = materialize(
        pointers.selectExpr("node", "target", "1L AS n_hops", "false AS ended")
    )
    n_unresolved = paths.count()
    prev_n_unresolved = None
    # The path closest to its end always resolves in the next pass, so only cycles stall progress.
    while n_unresolved not in (0, prev_n_unresolved):
        next_paths = paths.toDF("target", "next_target", "next_hops", "next_ended")
        extended = spread_join(
            paths.where("NOT ended"), next_paths, ["target"], "left"
        ).selectExpr(
            "node",
            "coalesce(next_target, target) AS target",
            "n_hops + coalesce(next_hops, 0) AS n_hops",
            "coalesce(next_ended, true) AS ended",
        )
        paths = stage(paths.where("ended").unionByName(extended).hint("rebalance"))
        n_unresolved, prev_n_unresolved = paths.where("NOT ended").count(), n_unresolved
    return paths.selectExpr(
        "node", "if(ended, target, NULL) AS target", "if(ended, n_hops, NULL) AS n_hops"
    )


def _rank(column: str, seed: int) -> str:
    return f"xxhash64({seed}, {column})"


def _local_stars(edges: DataFrame, seed: int) -> DataFrame:
    ranks = (f"{_rank(endpoint, seed)} AS rank_{endpoint}" for endpoint in "ab")
    return edges.selectExpr("a", "b", *ranks).mapInPandas(_as_stars, edges.schema)


def _as_stars(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Link each node directly to the lowest-ranked node reachable within its chunk of edges."""
    while chunk := list(islice(batches, BATCHES_PER_CHUNK)):
        edges = pd.concat(chunk)
        by_rank = np.argsort(np.concatenate([edges.rank_a, edges.rank_b]))
        nodes = pd.Index(np.concatenate([edges.a, edges.b])[by_rank]).unique()
        a = nodes.get_indexer(edges.a)
        b = nodes.get_indexer(edges.b)
        root = np.arange(len(nodes))
        while (root[a] != root[b]).any():
            np.minimum.at(
                root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
            )
            while (root[root] != root).any():
                root = root[root]
        leaves = np.flatnonzero(root != np.arange(len(nodes)))
        yield pd.DataFrame({"a": nodes[leaves], "b": nodes[root[leaves]]})


def _lowest_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    lower_expr = f"if({_rank('a', seed)} < {_rank('b', seed)}, a, b)"
    endpoints = edges.selectExpr(
        "explode(array(a, b)) AS node", f"{lower_expr} AS lower"
    )
    return endpoints.groupBy("node").agg(
        expr(f"min_by(lower, {_rank('lower', seed)}) AS component")
    )


def _contract_edges(stars: DataFrame, mapping: DataFrame) -> DataFrame:
    # A node is a leaf at most once per chunk, so only the star centres can be hot keys.
    return (
        spread_join(stars, mapping.toDF("b", "merged_b"), ["b"])
        .join(mapping.toDF("a", "merged_a"), "a")
        .where("merged_a <> merged_b")
        .selectExpr(
            "least(merged_a, merged_b) AS a", "greatest(merged_a, merged_b) AS b"
        )
        .distinct()
    )

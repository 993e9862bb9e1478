"""Chosen Path candidate generation for similarity joins (Christiani, Pagh and Sivertsen, 2018).

Every set starts at the root of each tree. A node samples some of the MinHash functions and
partitions its sets among its children by their token (MinHash value), so two sets collide on a
branch with probability equal to their Jaccard similarity. Sampling ``1 / threshold`` functions on
average means that a pair at the threshold shares one path in expectation, at any depth.

Branching stops at small nodes, whose sets are compared pairwise, and at large dense nodes, whose
sets are so similar that further tokens would not separate them.
"""

import math
from collections.abc import Iterator
from functools import partial, reduce
from itertools import accumulate, count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, collect_set, lit, sort_array, xxhash64

from addressflow.llm.arrays import (
    GOLDEN_GAMMA,
    bytes_of,
    mix64,
    parent_indices,
    span_indices,
)
from addressflow.llm.batches import group_offsets, rebatch_by_group
from addressflow.operators.skew import spread_join
from addressflow.session import get_parallelism, stage

TOKENS = 128
LEVELS_PER_PASS = 3
SMALL_NODE = 500
# The number of trees is chosen to meet the target recall down to this depth. Beyond it, the
# probability that a tree finds a pair decays only in proportion to 1 / depth.
PLANNED_DEPTH = 9

# Number of sets sampled from a large node to decide whether further branching can split it.
_PROBED_SETS = 64
_MULTIPLIERS = (
    mix64(np.arange(1, TOKENS + 1, dtype=np.uint64) * GOLDEN_GAMMA).astype(np.uint32)
    | 1
)


def minhash_signatures(elements: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute the MinHash signature of each set of hashes, keeping 16 bits per permutation."""
    signatures = np.zeros((len(offsets) - 1, TOKENS), np.uint16)
    non_empty = np.flatnonzero(np.diff(offsets))
    permuted = elements.astype(np.uint32)
    for index, multiplier in enumerate(_MULTIPLIERS):
        permuted *= multiplier
        signatures[non_empty, index] = np.minimum.reduceat(permuted, offsets[non_empty])
    return signatures


def trees_for(threshold: float, recall: float) -> int:
    """Return the tree count needed to find a pair at ``threshold`` with probability ``recall``."""
    min_branches, p_extra = divmod(1 / threshold, 1)
    p_miss = 0.0
    for _ in range(PLANNED_DEPTH):
        p_branch_miss = 1 - threshold * (1 - p_miss)
        p_miss = p_branch_miss**min_branches * (1 - p_extra + p_extra * p_branch_miss)
    return max(1, math.ceil(math.log(1 - recall, p_miss))) if p_miss else 1


def min_matching_tokens(threshold: float, recall: float) -> int:
    """Return the minimum number of matching signature tokens for a candidate pair.

    A pair at ``threshold`` falls below this cutoff with probability at most ``(1 - recall) / 10``.
    """
    pmf = (
        math.comb(TOKENS, n) * threshold**n * (1 - threshold) ** (TOKENS - n)
        for n in range(TOKENS + 1)
    )
    return sum(cdf <= (1 - recall) / 10 for cdf in accumulate(pmf))


def candidate_edges(sets: DataFrame, threshold: float, recall: float) -> DataFrame:
    """Return edges ``(a, b, n_close)`` between potentially similar ``(doc_id, signature)`` rows.

    Similar sets are connected transitively, so there are not many more edges than sets. ``n_close``
    is the number of sets similar to ``a`` in the node that produced the edge.
    """
    min_matches = min_matching_tokens(threshold, recall)
    roots = array(
        *(xxhash64(lit(tree)) for tree in range(trees_for(threshold, recall)))
    )
    frontier = sets.select("doc_id", "signature", roots.alias("nodes"))
    small_nodes, edges = [], []
    for depth in count():
        members = _shared_nodes(frontier, threshold)
        if depth == 0:
            sets = stage(
                sets.select("doc_id", "signature").join(members, "doc_id", "left_semi")
            )
        small_nodes.append(members.filter(col("size") <= SMALL_NODE))
        large_nodes = members.filter(col("size") > SMALL_NODE)
        if large_nodes.isEmpty():
            break
        classified = stage(
            spread_join(
                large_nodes,
                _dense_nodes(large_nodes, sets, min_matches),
                ["node"],
                "left",
            )
        )
        edges.append(classified.filter("dense").select("doc_id", "first_id", "size"))
        sparse_by_doc = classified.filter("dense IS NOT TRUE").groupBy("doc_id")
        frontier = sparse_by_doc.agg(collect_set("node").alias("nodes")).join(
            sets, "doc_id"
        )

    # Most nodes recur with the same members in nearly every tree, so deduplicate before comparing.
    leaves = (
        reduce(DataFrame.union, small_nodes)
        .groupBy("node")
        .agg(sort_array(collect_set("doc_id")).alias("ids"))
        .select("ids")
        .distinct()
        .selectExpr("xxhash64(ids) AS node", "explode(ids) AS doc_id")
    )
    compare = partial(_compare_within_nodes, agreeing=min_matches)
    leaf_edges = _signatures_by_node(leaves, sets).mapInArrow(
        compare, "a BIGINT, b BIGINT, n_close BIGINT"
    )
    return reduce(DataFrame.union, edges, leaf_edges)


def _shared_nodes(frontier: DataFrame, threshold: float) -> DataFrame:
    """Descend ``LEVELS_PER_PASS`` levels and return the members of nodes with multiple sets."""
    descend = partial(_descend, threshold=threshold)
    paths = stage(frontier.mapInArrow(descend, "node BIGINT, doc_id BIGINT"))
    sizes = paths.groupBy("node").agg(
        F.count("*").alias("size"), F.min("doc_id").alias("first_id")
    )
    return stage(spread_join(paths, sizes.filter("size > 1"), ["node"]))


def _descend(
    batches: Iterator[pa.RecordBatch], threshold: float
) -> Iterator[pa.RecordBatch]:
    min_branches, p_extra = divmod(1 / threshold, 1)
    for batch in batches:
        tokens = _tokens(batch)
        nodes = batch["nodes"].flatten().to_numpy().view(np.uint64)
        rows = batch["nodes"].value_parent_indices().to_numpy()
        for _ in range(LEVELS_PER_PASS):
            n_branches = int(min_branches) + (mix64(nodes) < p_extra * 2.0**64)
            branch_ids = span_indices(np.ones_like(n_branches), n_branches).view(
                np.uint64
            )
            branches = mix64(np.repeat(nodes, n_branches) + branch_ids * GOLDEN_GAMMA)
            rows = np.repeat(rows, n_branches)
            nodes = mix64(branches ^ tokens[rows, branches % TOKENS])
        yield pa.record_batch(
            {"node": nodes.view(np.int64), "doc_id": batch["doc_id"].take(rows)}
        )


def _dense_nodes(large_nodes: DataFrame, sets: DataFrame, agreeing: int) -> DataFrame:
    """Flag a node as dense if most sampled pairs of its sets are similar.

    The sample only determines the flag; all of the node's sets are retained either way.
    """

    def classify_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_group(batches, "node"):
            offsets, tokens = group_offsets(batch["node"]), _tokens(batch)
            is_similar = (tokens[1:] == tokens[:-1]).sum(axis=1) >= agreeing
            is_dense = [
                2 * is_similar[a : b - 1].sum() > b - a for a, b in pairwise(offsets)
            ]
            yield pa.record_batch(
                {"node": batch["node"].take(offsets[:-1]), "dense": is_dense}
            )

    sample = large_nodes.filter(f"pmod(xxhash64(node, doc_id), size) < {_PROBED_SETS}")
    return _signatures_by_node(sample.select("node", "doc_id"), sets).mapInArrow(
        classify_nodes, "node BIGINT, dense BOOLEAN"
    )


def _compare_within_nodes(
    batches: Iterator[pa.RecordBatch], agreeing: int
) -> Iterator[pa.RecordBatch]:
    """Compare signatures pairwise within each node and yield a star graph for each cluster."""
    for batch in rebatch_by_group(batches, "node"):
        offsets = group_offsets(batch["node"])
        tokens = _tokens(batch)
        node_end = offsets[1:][parent_indices(offsets)]
        left = np.arange(len(batch))
        roots = np.arange(len(batch))
        n_close = np.zeros(len(batch), np.int64)
        for gap in range(1, np.diff(offsets).max()):
            left = left[left + gap < node_end[left]]
            matched = left[
                (tokens[left] == tokens[left + gap]).sum(1, np.uint8) >= agreeing
            ]
            n_close[matched] += 1
            n_close[matched + gap] += 1
            roots = _union_clusters(roots, matched, matched + gap)
        rows = np.flatnonzero(n_close)
        ids = batch["doc_id"].to_numpy()
        yield pa.record_batch(
            {"a": ids[rows], "b": ids[roots[rows]], "n_close": n_close[rows]}
        )


def _union_clusters(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    while (roots[a] != roots[b]).any():
        np.minimum.at(
            roots, np.maximum(roots[a], roots[b]), np.minimum(roots[a], roots[b])
        )
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _signatures_by_node(members: DataFrame, sets: DataFrame) -> DataFrame:
    n_partitions = get_parallelism(members.sparkSession)
    with_signatures = members.join(sets, "doc_id").repartition(n_partitions, "node")
    return with_signatures.sortWithinPartitions("node", xxhash64("doc_id"))


def _tokens(batch: pa.RecordBatch) -> np.ndarray:
    return bytes_of(batch["signature"])[0].view(np.uint16).reshape(-1, TOKENS)

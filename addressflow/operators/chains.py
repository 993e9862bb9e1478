"""Minimum-cost (Viterbi) paths through arbitrarily long chains of choices.

A task never holds more than one block of steps. For longer chains, each block is first reduced to a
single step: the minimum cost from each entry option to each exit option. The reduced chain is
solved recursively, which fixes the endpoints of every block, then all blocks are traced in parallel.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr

from addressflow.session import stage

STEPS_PER_BLOCK = 1_000


def find_min_cost_paths(steps: DataFrame) -> DataFrame:
    """Select the option for each ``chain`` and ``step`` that minimizes the chain's total cost.

    Steps are numbered from 0. ``costs[i][j]`` is the cost of option j given option i at the
    previous step; step 0 has a single such row. Returns each step's ``origin`` i, its ``choice`` j
    and its chain's ``total``.
    """
    by_block = steps.groupBy("chain", expr(f"step div {STEPS_PER_BLOCK} AS block"))
    blocks = stage(
        by_block.agg(expr("sort_array(collect_list((step, costs))).costs AS costs"))
    )
    if blocks.filter("block > 0").isEmpty():
        blocks = blocks.selectExpr(
            "*", "0 AS origin", "int(NULL) AS choice", "double(NULL) total"
        )
    else:
        fold_udf = arrow_udf(_fold_blocks, "ARRAY<ARRAY<DOUBLE>>")
        folded = blocks.withColumn("costs", fold_udf("costs")).withColumnRenamed(
            "block", "step"
        )
        endpoints = find_min_cost_paths(folded).withColumnRenamed("step", "block")
        blocks = blocks.join(endpoints, ["chain", "block"])
    trace_udf = arrow_udf(_trace_block_paths, "path ARRAY<INT>, cost DOUBLE")
    return (
        blocks.withColumn("walk", trace_udf("costs", "origin", "choice"))
        .selectExpr("*", "explode(sequence(0, size(costs) - 1)) AS n")
        .selectExpr(
            "chain",
            f"block * {STEPS_PER_BLOCK} + n AS step",
            "walk.path[n] AS origin",
            "walk.path[n + 1] AS choice",
            "coalesce(total, walk.cost) AS total",
        )
    )


def _fold_blocks(blocks: pa.Array) -> pa.Array:
    def min_plus_product(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return np.array([(row[:, None] + right).min(axis=0) for row in left])

    folded = [
        reduce(min_plus_product, map(np.array, block.as_py())).tolist()
        for block in blocks
    ]
    return pa.array(folded, pa.list_(pa.list_(pa.float64())))


def _trace_block_paths(
    blocks: pa.Array, origins: pa.Array, choices: pa.Array
) -> pa.Array:
    paths = [
        _viterbi_path(*(value.as_py() for value in row))
        for row in zip(blocks, origins, choices)
    ]
    return pa.array(
        paths, pa.struct({"path": pa.list_(pa.int32()), "cost": pa.float64()})
    )


def _viterbi_path(
    steps: list, origin: int, final_choice: int | None
) -> tuple[list[int], float]:
    """Return the minimum-cost path from ``origin`` (to ``final_choice``, if given) and its cost."""
    totals = np.array(steps[0][origin])
    backpointers = []
    for costs in steps[1:]:
        path_costs = totals[:, None] + costs
        backpointers.append(path_costs.argmin(axis=0))
        totals = path_costs.min(axis=0)
    path = [int(totals.argmin()) if final_choice is None else final_choice]
    for predecessors in reversed(backpointers):
        path.append(int(predecessors[path[-1]]))
    return [origin, *reversed(path)], float(totals[path[0]])

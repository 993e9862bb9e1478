"""Geometric median of each group of positions, using Weiszfeld's algorithm on the sphere.

A normal-sized group is solved within one task. A larger group is never collected into one task:
each of its iterations runs as a distributed aggregation.

Both cases use the same algorithm. Widely spread positions can have several local minima, so the
search starts from one point in each of a group's grid cells and keeps the best result. The mean
distance is 1-Lipschitz in the position, and a cell is pruned only if that bound proves the whole
cell worse than a point already evaluated. Each search runs until its gradient is near zero: the
optimum is at most twice the mean distance away, so a gradient norm of s bounds the relative error
of the mean distance by 2s.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, asin, explode, expr, least, lit, sqrt

from addressflow.functions.geo import (
    AXES,
    EARTH_RADIUS_M,
    per_axis,
    sum_over_axes,
    unit_vector,
    vector_lat,
    vector_lon,
)
from addressflow.operators.rows import first_per_key
from addressflow.operators.skew import SkewedGroups, spread_join
from addressflow.session import materialize, stage

POINTS_PER_TASK_GROUP = 20_000
MAX_SLOPE = 2e-4
# Distances below 0.1 m are smoothed so that the iteration can pass through a data point.
_SMOOTHING = 0.1 / EARTH_RADIUS_M
# Every step reduces the cost, so reaching this limit indicates a bug and fails the job.
MAX_STEPS = 100_000
# A distributed pass is expensive, so each one tries several step multipliers at once.
_STRIDES = (1, 2, 4, 16, 64, 256, 1_024)
# Cells are about 7 degrees wide. _CELL_SPAN bounds the angle between any two points in a cell.
_CELLS_PER_RADIUS = 8
_CELL_SPAN = 2 * math.asin(math.sqrt(3) / _CELLS_PER_RADIUS / 2)
_NOT_CONVERGED = "a geometric median did not converge"


def geometric_medians(points: DataFrame, key: str, min_points: int = 1) -> DataFrame:
    """Return ``n_points``, the median's ``lat`` and ``lon``, and ``mean_distance_m`` per ``key``.

    ``points`` must contain distinct rows with valid positions.
    """
    points = materialize(points.withColumn("at", unit_vector()).drop("lat", "lon"))
    skewed = SkewedGroups(points, [key], POINTS_PER_TASK_GROUP)
    solve_udf = arrow_udf(_solve_groups, "x DOUBLE, y DOUBLE, z DOUBLE, angle DOUBLE")
    medians = (
        skewed.outside(points)
        .groupBy(key)
        .agg(
            expr("count(*) AS n_points"),
            expr("sort_array(collect_list(at)) AS members"),
        )
        .filter(f"n_points >= {min_points}")
        .select(key, "n_points", solve_udf("members").alias("found"))
        .select(
            key, "n_points", per_axis("found.{axis}").alias("centre"), "found.angle"
        )
    )
    if skewed:
        skewed_medians = _solve_distributed(materialize(skewed.within(points)), key)
        medians = medians.unionByName(
            skewed_medians.filter(f"n_points >= {min_points}")
        )
    return medians.select(
        key,
        "n_points",
        vector_lat("centre").alias("lat"),
        vector_lon("centre").alias("lon"),
        expr(f"angle * {EARTH_RADIUS_M} AS mean_distance_m"),
    )


def _solve_distributed(points: DataFrame, key: str) -> DataFrame:
    evaluated = _evaluate_centres(points, _candidate_start_points(points, key), key)
    state = stage(_filter_near_best(evaluated, key, _CELL_SPAN))
    unconverged = f"slope > {MAX_SLOPE}"
    for _ in range(MAX_STEPS):
        if state.filter(unconverged).isEmpty():
            best = first_per_key(state, [key], ["angle", "start"])
            return best.select(key, "n_points", "centre", "angle")
        candidates = (
            state.filter(unconverged)
            .withColumn("stride", explode(lit(list(_STRIDES))))
            .withColumn("centre", per_axis("centre.{axis} + stride * step.{axis}"))
            .withColumn("length", sqrt(sum_over_axes("pow(centre.{axis}, 2)")))
            .select(key, "start", per_axis("centre.{axis} / length").alias("centre"))
        )
        updated = first_per_key(
            _evaluate_centres(points, candidates.distinct(), key),
            [key, "start"],
            ["cost"],
        )
        state = stage(state.filter(f"NOT {unconverged}").unionByName(updated))
    raise ArithmeticError(_NOT_CONVERGED)


def _candidate_start_points(points: DataFrame, key: str) -> DataFrame:
    """Return a representative point from each cell that could contain the optimum.

    Mean distances are approximated by snapping every point to its cell's representative.
    """
    cells = (
        points.groupBy(key, per_axis(f"floor(at.{{axis}} * {_CELLS_PER_RADIUS})"))
        .agg(expr("struct(min(at) AS centre, count(*) AS n) AS cell"))
        .groupBy(key)
        .agg(
            expr("sort_array(collect_list(cell)) AS cells"),
            expr("sum(cell.n) AS n_points"),
        )
    )
    cosine = " + ".join(f"cell.centre.{axis} * centre.{axis}" for axis in AXES)
    merge_expr = (
        f"(total, cell) -> total + cell.n * acos(greatest(least({cosine}, 1), -1))"
    )
    estimates = cells.selectExpr(
        "*", "posexplode(cells.centre) AS (start, centre)"
    ).selectExpr(
        key,
        "start",
        "centre",
        f"aggregate(cells, 0D, {merge_expr}) / n_points AS angle",
    )
    # Both this estimate and the best one may be off by up to one cell span.
    return _filter_near_best(estimates, key, 3 * _CELL_SPAN).drop("angle")


def _filter_near_best(candidates: DataFrame, key: str, margin: float) -> DataFrame:
    with_best = candidates.selectExpr(
        "*", f"min(angle) OVER (PARTITION BY {key}) AS best"
    )
    return with_best.filter(f"angle <= best + {margin}").drop("best")


def _evaluate_centres(points: DataFrame, centres: DataFrame, key: str) -> DataFrame:
    """Compute each centre's mean ``angle`` to its group, smoothed ``cost``, slope and step."""
    chord = sqrt(sum_over_axes("pow(at.{axis} - centre.{axis}, 2)"))
    smoothing_term = f"pow(greatest({_SMOOTHING}D - angle, 0), 2) / {2 * _SMOOTHING}D"
    stats = (
        spread_join(points, centres, [key])
        .withColumn("angle", 2 * asin(least(chord / 2, lit(1.0))))
        .withColumn("weight", expr(f"1 / greatest(sin(angle), {_SMOOTHING}D)"))
        .groupBy(key, "start", "centre")
        .agg(
            expr("count(*) AS n_points"),
            expr("avg(angle) AS angle"),
            expr(f"avg(angle + {smoothing_term}) AS cost"),
            expr(f"avg(1 / greatest(angle, {_SMOOTHING}D)) AS stiffness"),
            per_axis("avg(weight * (at.{axis} - cos(angle) * centre.{axis}))").alias(
                "pull"
            ),
        )
    )
    return stats.withColumns(
        {
            "slope": sqrt(sum_over_axes("pow(pull.{axis}, 2)")),
            "step": per_axis("pull.{axis} / stiffness"),
        }
    )


def _solve_groups(members: pa.Array) -> pa.Array:
    sizes = members.value_lengths().to_numpy()
    points = np.column_stack(
        [members.flatten().field(axis).to_numpy() for axis in AXES]
    )
    group_ids = np.repeat(np.arange(len(sizes)), sizes)
    centres = np.zeros((len(sizes), len(AXES)))
    angles = np.full(len(sizes), np.inf)
    for starts in _starts(points, group_ids):
        active = group_ids[starts]
        start_angles = _group_means(
            points[np.isin(group_ids, active)], sizes[active], points[starts]
        )[0]
        if not len(starts := starts[start_angles <= angles[active] + _CELL_SPAN]):
            continue
        active = group_ids[starts]
        new_centres, new_angles = _gradient_descent(
            points[np.isin(group_ids, active)], sizes[active], points[starts]
        )
        improved = new_angles < angles[active]
        centres[active[improved]], angles[active[improved]] = (
            new_centres[improved],
            new_angles[improved],
        )
    return pa.StructArray.from_arrays([*centres.T, angles], [*AXES, "angle"])


def _starts(points: np.ndarray, group_ids: np.ndarray) -> list[np.ndarray]:
    """Return start indices: array n holds the first point of each group's nth densest cell."""
    cell_ids = group_ids
    for coordinate in np.floor(points.T * _CELLS_PER_RADIUS).astype(np.int64):
        cell_ids = cell_ids * (2 * _CELLS_PER_RADIUS + 1) + coordinate
    _, starts, counts = np.unique(cell_ids, return_index=True, return_counts=True)
    starts = starts[np.lexsort((starts, -counts, group_ids[starts]))]
    ranks = np.arange(len(starts)) - np.searchsorted(
        group_ids[starts], group_ids[starts]
    )
    return [starts[ranks == rank] for rank in range(ranks.max() + 1)]


def _gradient_descent(
    points: np.ndarray, sizes: np.ndarray, centres: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run gradient descent on all groups' ``centres`` at once; return them and their mean angles.

    A group's step multiplier doubles while the cost decreases, and otherwise resets to 1.
    """
    angles = np.zeros(len(sizes))
    costs = np.full(len(sizes), np.inf)
    steps = np.zeros_like(centres)
    strides = np.ones(len(sizes))
    active = np.arange(len(sizes))
    for _ in range(MAX_STEPS):
        candidates = centres[active] + strides[active, None] * steps[active]
        candidates /= np.linalg.norm(candidates, axis=1, keepdims=True)
        angle, cost, inverse_distance, *neg_gradient = _group_means(
            points, sizes, candidates
        )
        accepted = (cost < costs[active]) | (strides[active] == 1)
        updated = active[accepted]
        centres[updated], angles[updated], costs[updated] = (
            candidates[accepted],
            angle[accepted],
            cost[accepted],
        )
        steps[updated] = (neg_gradient / inverse_distance).T[accepted]
        strides[active] = np.where(accepted, 2 * strides[active], 1)
        unconverged = ~accepted | (np.linalg.norm(neg_gradient, axis=0) > MAX_SLOPE)
        if not unconverged.any():
            return centres, angles
        points = points[np.repeat(unconverged, sizes)]
        sizes = sizes[unconverged]
        active = active[unconverged]
    raise ArithmeticError(_NOT_CONVERGED)


def _group_means(
    points: np.ndarray, sizes: np.ndarray, centres: np.ndarray
) -> np.ndarray:
    """Compute the same per-group means as ``_evaluate_centres``, in NumPy.

    Returns the angle, cost, inverse distance (``stiffness``) and the three components of the
    negative gradient (``pull``).
    """
    centre = np.repeat(centres, sizes, axis=0)
    angle = 2 * np.arcsin(
        np.minimum(np.linalg.norm(points - centre, axis=1, keepdims=True) / 2, 1)
    )
    terms = [
        angle,
        angle + np.maximum(_SMOOTHING - angle, 0) ** 2 / (2 * _SMOOTHING),
        1 / np.maximum(angle, _SMOOTHING),
        (points - np.cos(angle) * centre) / np.maximum(np.sin(angle), _SMOOTHING),
    ]
    return np.add.reduceat(np.hstack(terms), np.cumsum(sizes) - sizes).T / sizes

"""Route optimization: open-path TSP on the sphere, with each route's first site fixed.

Small routes are solved exactly by dynamic programming over subsets of sites. Longer routes use
local search until no 2-opt (segment reversal) or relocate move shortens them.

A route too long for one task is split into segments. A move affects at most two segments, and
nested segment pairs can be optimized independently. Each pass therefore optimizes all pairs around
one center in parallel, until no choice of center or boundary shift improves the route.
"""

from itertools import cycle

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, expr, lit

from addressflow.functions.geo import AXES, EARTH_RADIUS_M, unit_vector
from addressflow.operators.ordered import group_sum, ordered_scan, running_sum
from addressflow.operators.skew import SkewedGroups
from addressflow.session import materialize, stage

EXACT_SITES = 10
SITES_PER_TASK = 6_000
# Minimum gain for a move to be accepted, so that rounding error cannot prevent convergence.
MIN_GAIN_M = 0.01

_ROUTES_PER_TABLE = 500
_SITES = "sort_array(collect_list(struct(position, lat, lon, side, at.x, at.y, at.z))) AS sites"


def optimize_routes(sites: DataFrame) -> DataFrame:
    """Return the sites ``(route, position, lat, lon)`` with optimized, zero-based positions.

    The input positions define the initial order, and no route ends up longer than it started.
    """
    sites = materialize(sites.select("route", "position", "lat", "lon"))
    long_routes = SkewedGroups(sites, ["route"], SITES_PER_TASK)
    short_routes = long_routes.outside(sites).withColumns(
        {"at": unit_vector(), "side": lit(0)}
    )
    plan_udf = arrow_udf(_plan_routes, "ARRAY<INT>")
    planned = (
        short_routes.groupBy("route")
        .agg(expr(_SITES))
        .withColumn("order", plan_udf("sites"))
        .selectExpr(
            "route", "posexplode(transform(order, n -> sites[n])) AS (position, site)"
        )
        .select("route", "position", "site.lat", "site.lon")
    )
    return (
        planned.union(_improve_in_segments(long_routes.within(sites)))
        if long_routes
        else planned
    )


def solve_held_karp(points: np.ndarray) -> np.ndarray:
    """Return the optimal order for each route in ``points[route, site]`` (Held and Karp, 1962)."""
    n_routes = len(points)
    n_stops = points.shape[1] - 1
    distances = _great_circle_distance_m(points[:, :, None], points[:, None, 1:])
    bits = 1 << np.arange(n_stops)
    min_cost = np.full((1 << n_stops, n_routes, n_stops), np.inf)
    min_cost[bits, :, np.arange(n_stops)] = distances[:, 0].T
    for visited in range(1, len(min_cost)):
        unvisited = np.flatnonzero(visited & bits == 0)
        path_costs = min_cost[visited, :, :, None] + distances[:, 1:, unvisited]
        min_cost[visited | bits[unvisited], :, unvisited] = path_costs.min(axis=1).T

    routes = np.arange(n_routes)
    orders = np.zeros(points.shape[:2], np.int32)
    visited = np.full(n_routes, len(min_cost) - 1)
    next_edge_cost = 0
    for position in range(n_stops, 0, -1):
        last_stop = (min_cost[visited, routes] + next_edge_cost).argmin(axis=1)
        orders[:, position], next_edge_cost = (
            last_stop + 1,
            distances[routes, 1:, last_stop],
        )
        visited ^= bits[last_stop]
    return orders


def local_search_order(
    points: np.ndarray, open_end: bool = True, fixed_edge: int = -1
) -> np.ndarray:
    """Return a locally optimal order, keeping site ``fixed_edge`` adjacent to its successor."""
    order = np.arange(len(points), dtype=np.int32)
    n_unimproved = 0
    for i in cycle(range(1, len(points))):
        route = points[order]
        # Distance saved by removing the edge after each site. An open end is a zero-cost edge.
        savings = np.append(
            _great_circle_distance_m(route[:-1], route[1:]), 0 if open_end else -np.inf
        )
        if fixed_edge >= 0:
            savings[np.isin(order, (fixed_edge, fixed_edge + 1)).argmax()] = -np.inf
        prev_dist, curr_dist = (
            np.append(_great_circle_distance_m(route[n], route), 0) for n in (i - 1, i)
        )
        two_opt_gain = savings[i - 1] + savings - prev_dist[:-1] - curr_dist[1:]
        relocate_gain = (
            savings[i - 1]
            + savings[i]
            - prev_dist[i + 1]
            + savings
            - curr_dist[:-1]
            - curr_dist[1:]
        )
        two_opt_gain[: i + 1] = relocate_gain[i - 1 : i + 1] = 0
        if max(two_opt_gain.max(), relocate_gain.max()) < MIN_GAIN_M:
            if (n_unimproved := n_unimproved + 1) == len(points):
                break
        elif two_opt_gain.max() >= relocate_gain.max():
            end, n_unimproved = two_opt_gain.argmax() + 1, 0
            order[i:end] = order[i:end][::-1]
        else:
            insert_after = relocate_gain.argmax()
            n_unimproved = 0
            order = np.insert(
                np.delete(order, i), insert_after + (insert_after < i), order[i]
            )
    return order


def _improve_in_segments(sites: DataFrame) -> DataFrame:
    sites = _renumber_sites(sites, "position")
    segment_size = SITES_PER_TASK // 2
    n_unimproved = 0
    (max_position,) = sites.agg(F.max("position")).first()
    # Each end of a move can cross a segment boundary under one shift, so three cover every move.
    offset_exprs = [
        f"2 * ((position + {shift}) div {segment_size}) - {center}"
        for shift in (0, segment_size // 3, 2 * segment_size // 3)
        for center in range(1, 2 * ((max_position + shift) // segment_size))
    ]
    for offset in cycle(offset_exprs):
        segment_pairs = stage(_optimize_segment_pairs(sites, offset))
        if not segment_pairs.filter("order <> sort_array(order)").isEmpty():
            sites = _renumber_sites(
                _flatten_segment_pairs(segment_pairs), "offset", "within"
            )
            n_unimproved = 0
        elif (n_unimproved := n_unimproved + 1) == len(offset_exprs):
            return sites.drop("is_last")


def _optimize_segment_pairs(sites: DataFrame, offset: str) -> DataFrame:
    """Optimize each segment pair (``ring``) with the same absolute ``offset`` from the center."""
    pair_columns = {
        "ring": expr(f"abs({offset})"),
        "side": expr(f"int(sign({offset}))"),
    }
    n_left = expr("count_if(side < 0) AS n_left")
    optimize_udf = arrow_udf(
        _optimize_segment_pair_batch, "order ARRAY<INT>, sides ARRAY<INT>, flips INT"
    )
    return (
        sites.withColumns({"at": unit_vector(), **pair_columns})
        .groupBy("route", "ring")
        .agg(expr(_SITES), n_left, expr("any(is_last) AS open_end"))
        .withColumn("found", optimize_udf("sites", "n_left", "open_end"))
        .select("route", "ring", "sites", "found.*")
    )


def _flatten_segment_pairs(rings: DataFrame) -> DataFrame:
    """Explode pairs into sites with new sort keys. A flipped pair reverses all pairs inside it."""
    scans = {"inner": running_sum("flips"), "n_flips": group_sum("flips")}
    sites = ordered_scan(rings, ["route"], ["ring"], **scans).selectExpr(
        "route",
        "ring",
        "1 - 2 * ((n_flips - `inner`) % 2) AS turn",
        "posexplode(zip_with(order, sides, (old, side) -> struct(sites[old] site, side))) (n, new)",
    )
    sort_keys = ("turn * new.side * ring AS offset", "turn * n AS within")
    return materialize(
        sites.selectExpr("route", "new.site.lat", "new.site.lon", *sort_keys)
    )


def _renumber_sites(sites: DataFrame, *order: str) -> DataFrame:
    numbered = ordered_scan(
        sites, ["route"], order, number=running_sum("1"), n=group_sum("1")
    )
    columns = ("route", "number - 1 AS position", "lat", "lon", "number = n AS is_last")
    return stage(numbered.selectExpr(*columns))


def _great_circle_distance_m(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (
        2
        * EARTH_RADIUS_M
        * np.arctan2(*(np.linalg.norm(v, axis=-1) for v in (a - b, a + b)))
    )


def _points(routes: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    points = np.column_stack([routes.flatten().field(axis).to_numpy() for axis in AXES])
    return points, np.append(0, np.cumsum(routes.value_lengths())).astype(np.int32)


def _plan_routes(routes: pa.Array) -> pa.Array:
    points, offsets = _points(routes)
    orders = np.zeros(len(points), np.int32)
    sizes = np.diff(offsets)
    for size in np.unique(sizes):
        site_indices = offsets[:-1][sizes == size, None] + np.arange(size)
        if size > EXACT_SITES:
            orders[site_indices] = [
                local_search_order(points[route]) for route in site_indices
            ]
        else:
            for batch in np.array_split(
                site_indices, 1 + (len(site_indices) - 1) // _ROUTES_PER_TABLE
            ):
                orders[batch] = solve_held_karp(points[batch])
    return pa.ListArray.from_arrays(offsets, orders)


def _optimize_segment_pair_batch(
    rings: pa.Array, left_sizes: pa.Array, open_ends: pa.Array
) -> pa.Array:
    """Run local search on each pair, treating the path between its segments as one fixed edge."""
    (points, offsets), results = _points(rings), []
    for i, pair_points in enumerate(np.split(points, offsets[1:-1])):
        n_left = left_sizes[i].as_py()
        sides = rings[i].values.field("side").to_numpy()
        fixed_edge = n_left - 1 if n_left < len(pair_points) else -1
        order = local_search_order(pair_points, open_ends[i].as_py(), fixed_edge)
        flips = 0
        if fixed_edge >= 0:
            boundary = np.isin(order, (fixed_edge, fixed_edge + 1)).argmax()
            sides = np.where(np.arange(len(pair_points)) > boundary, 1, -1)
            flips = int(order[boundary] != fixed_edge)
        results.append((order.tolist(), sides.tolist(), flips))
    list_type = pa.list_(pa.int32())
    return pa.array(
        results,
        pa.struct({"order": list_type, "sides": list_type, "flips": pa.int32()}),
    )

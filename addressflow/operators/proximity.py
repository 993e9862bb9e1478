"""Spatial joins: radius, nearest-neighbor and point-in-polygon.

``points`` have ``lat`` and ``lon``; ``sites`` have ``site_id``, ``site_lat`` and ``site_lon``. All
coordinates must be valid. Distance joins use the cells of a 3D grid over unit vectors as the join
key, so the poles and the antimeridian need no special handling.
"""

import math
from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, explode, expr, lit
from pyspark.sql.types import ArrayType, StructType

from addressflow.functions.geo import (
    AXES,
    EARTH_RADIUS_M,
    distance_m,
    distance_sql,
    inside_polygon,
    per_axis,
    sum_over_axes,
    unit_vector,
    valid_position,
)
from addressflow.operators.rows import first_per_key
from addressflow.operators.skew import SkewedGroups, pair_join, spread_join
from addressflow.session import materialize, stage

# Up to this many sites are shipped to every task for a brute-force search instead of a join.
FEW_SITES = 2_000
# A grid cell with more candidate sites than this is subdivided.
SITES_PER_CUBE = 256
# About 6 mm. Subdividing further cannot separate sites that still tie in a cell this small.
SMALLEST_CUBE = 1e-9
_CUBE_SIDE_IN_RADII = 4
_SPLIT_FACTOR = 4
_CELLS_ACROSS_POLYGON = 4
# Squared chord lengths within this tolerance may rank in either order by haversine distance.
_ROUNDING = 1e-14
_POINTS_AT_ONCE = 500


def as_sites(rows: DataFrame, site_id: str, *columns: str) -> DataFrame:
    """Project rows with valid coordinates to the site schema, plus any extra ``columns``."""
    return rows.filter(valid_position()).selectExpr(
        f"{site_id} AS site_id", "lat AS site_lat", "lon AS site_lon", *columns
    )


def radius_join(points: DataFrame, sites: DataFrame, radius_m: float) -> DataFrame:
    """Return all point-site pairs at most ``radius_m`` apart, with their ``distance_m``."""
    max_chord = _chord_length_bound(radius_m)
    side = _CUBE_SIDE_IN_RADII * max_chord
    point_cells = points.withColumn("_at", unit_vector()).withColumn(
        "_cube", _cube(side)
    )
    pairs = pair_join(
        point_cells.drop("_at"),
        _explode_sites_to_cells(sites, max_chord, side).drop("_site"),
        ["_cube"],
    )
    return _with_distance(pairs.drop("_cube")).filter(col("distance_m") <= radius_m)


def nearest_site(points: DataFrame, sites: DataFrame) -> DataFrame:
    """Join each point to its nearest site, with no distance limit, and add ``distance_m``.

    Ties go to the smallest ``site_id``. Points must be distinct rows.
    """
    sites = sites.select("site_id", "site_lat", "site_lon")
    collected_sites = sites.limit(FEW_SITES + 1).toArrow()
    if 0 < len(collected_sites) <= FEW_SITES:
        return _with_distance(
            _nearest_brute_force(points, collected_sites, sites.schema)
        )
    return nearest_within(points, sites, math.inf)


def nearest_within(
    points: DataFrame, sites: DataFrame, radius_m: float, by: Sequence[str] = ()
) -> DataFrame:
    """Inner join each point to the nearest site within ``radius_m`` that matches on ``by``.

    Ties go to the smallest ``site_id``. Points must be distinct rows. A cell with many candidates
    is subdivided, and each subcell keeps only the sites that can be nearest to one of its points.
    This avoids an all-pairs comparison in dense clusters of points and sites.
    """
    keys = [*by, "_cube"]
    max_chord = _chord_length_bound(radius_m)
    side = _CUBE_SIDE_IN_RADII * max_chord
    deduped_sites = first_per_key(sites, [*by, "site_lat", "site_lon"], ["site_id"])
    candidates = materialize(_explode_sites_to_cells(deduped_sites, max_chord, side))
    pending = points.withColumn("_at", unit_vector()).withColumn("_cube", _cube(side))
    pairs = []
    while True:
        limit = SITES_PER_CUBE if side > SMALLEST_CUBE else math.inf
        skewed_cells = SkewedGroups(candidates, keys, limit)
        pairs.append(spread_join(pending, skewed_cells.outside(candidates), keys))
        if not skewed_cells:
            break
        side /= _SPLIT_FACTOR
        pending = materialize(
            skewed_cells.within(pending).withColumn("_part", _cube(side))
        )
        candidates = stage(_refine_candidates(candidates, pending, by))
        pending = pending.drop("_cube").withColumnRenamed("_part", "_cube")

    distances = _with_distance(
        reduce(DataFrame.unionByName, pairs).drop("_at", "_site", "_cube")
    )
    within_radius = distances.filter(col("distance_m") <= radius_m)
    return first_per_key(within_radius, points.columns, ["distance_m", "site_id"])


def polygon_join(
    points: DataFrame, polygons: DataFrame, vertices_col: str
) -> DataFrame:
    """Join each point to every polygon that contains it, treating lon and lat as planar.

    Each polygon is indexed in a few cells of a grid whose resolution matches its size. Each point
    probes one cell per resolution in use.
    """
    bounds = [
        f"array_{bound}({vertices_col}.{axis}) AS _{bound}_{axis}"
        for axis in ("lat", "lon")
        for bound in ("min", "max")
    ]
    extent = "greatest(_max_lat - _min_lat, _max_lon - _min_lon, 1e-6)"
    polygon_index = polygons.selectExpr("*", *bounds).selectExpr(
        "*", f"pow(2, ceil(log2({extent}))) / {_CELLS_ACROSS_POLYGON} AS _side"
    )
    # Collects at most 30 values: cell sizes are powers of two from 1e-6 degrees to the full globe.
    cell_sizes = [
        side for (side,) in polygon_index.select("_side").distinct().collect()
    ]
    probes = points.withColumn("_side", explode(lit(cell_sizes).cast("array<double>")))
    for axis in ("lat", "lon"):
        cell_range = f"sequence(floor(_min_{axis} / _side), floor(_max_{axis} / _side))"
        polygon_index = polygon_index.selectExpr(
            "*", f"explode({cell_range}) AS _cell_{axis}"
        )
        probes = probes.selectExpr("*", f"floor({axis} / _side) AS _cell_{axis}")
    return (
        spread_join(probes, polygon_index, ["_side", "_cell_lat", "_cell_lon"])
        .filter(
            "lat BETWEEN _min_lat AND _max_lat AND lon BETWEEN _min_lon AND _max_lon"
        )
        .filter(inside_polygon("lat", "lon", vertices_col))
        .select(*points.columns, *polygons.columns)
    )


def _chord_length_bound(radius_m: float) -> float:
    """Return an upper bound on the unit-sphere chord length, padded for floating-point error."""
    return min(radius_m / EARTH_RADIUS_M, 2.0) + 1e-12


def _cube(side: float) -> Column:
    return per_axis(f"floor(_at.{{axis}} / {side}D)")


def _explode_sites_to_cells(
    sites: DataFrame, max_chord: float, side: float
) -> DataFrame:
    """Add the unit vector ``_site`` and emit a row per cell within ``max_chord`` on every axis."""
    exploded = sites.withColumn("_site", unit_vector("site_lat", "site_lon"))
    for axis in AXES:
        low, high = (
            f"floor((_site.{axis} {sign} {max_chord}D) / {side}D)" for sign in "-+"
        )
        exploded = exploded.selectExpr(
            "*", f"explode(sequence({low}, {high})) AS _{axis}"
        )
    return exploded.select(*sites.columns, "_site", per_axis("_{axis}").alias("_cube"))


def _with_distance(pairs: DataFrame) -> DataFrame:
    return pairs.withColumn(
        "distance_m", distance_m("lat", "lon", "site_lat", "site_lon")
    )


def _refine_candidates(
    candidates: DataFrame, points: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Assign each cell's candidates to its subcells that contain points, pruning dominated sites.

    A site is dominated if the site nearest the center of the points' bounding box is closer to
    every point in that box (Kanungo et al., "An efficient k-means clustering algorithm", 2002).
    """
    bounding_boxes = points.groupBy(*by, "_cube", "_part").agg(
        per_axis("(max(_at.{axis}) + min(_at.{axis})) / 2").alias("_middle"),
        per_axis("(max(_at.{axis}) - min(_at.{axis})) / 2 + 1e-14").alias("_half"),
    )
    subcell_candidates = materialize(
        pair_join(candidates, bounding_boxes, [*by, "_cube"]).withColumn(
            "_gap", sum_over_axes("pow(_site.{axis} - _middle.{axis}, 2)")
        )
    )
    nearest_to_center = subcell_candidates.groupBy(*by, "_part").agg(
        expr("min_by(_site, _gap) AS _best"), expr("min(_gap) AS _best_gap")
    )
    pruning_margin = sum_over_axes(
        "2 * _half.{axis} * abs(_site.{axis} - _best.{axis})"
    )
    return (
        spread_join(subcell_candidates, nearest_to_center, [*by, "_part"])
        .filter(expr("_gap - _best_gap") <= pruning_margin)
        .withColumn("_cube", col("_part"))
        .select(*candidates.columns)
    )


def _nearest_brute_force(
    points: DataFrame, site_table: pa.Table, schema: StructType
) -> DataFrame:
    """Find the nearest sites within rounding tolerance, then rank them as the join path does."""
    sites = site_table.to_struct_array().combine_chunks()
    site_vectors = _unit_vectors(sites.field("site_lat"), sites.field("site_lon"))

    @arrow_udf(ArrayType(schema))
    def find_candidates(lat: pa.Array, lon: pa.Array) -> pa.Array:
        counts, site_indices = [[0]], []
        for batch in np.array_split(
            _unit_vectors(lat, lon), len(lat) // _POINTS_AT_ONCE + 1
        ):
            squared_chords = 2 - 2 * batch @ site_vectors.T
            is_candidate = (
                squared_chords <= squared_chords.min(axis=1, keepdims=True) + _ROUNDING
            )
            counts.append(is_candidate.sum(axis=1))
            site_indices.append(is_candidate.nonzero()[1])
        offsets = np.concatenate(counts).cumsum(dtype=np.int32)
        return pa.ListArray.from_arrays(
            offsets, sites.take(np.concatenate(site_indices))
        )

    distance = distance_sql("lat", "lon", "site.site_lat", "site.site_lon")
    nearest = f"array_min(transform(_close, site -> named_struct('m', {distance}, 'site', site)))"
    with_candidates = points.withColumn("_close", find_candidates("lat", "lon"))
    return with_candidates.select(
        *points.columns, expr(f"inline(array({nearest}.site))")
    )


def _unit_vectors(lat: pa.Array, lon: pa.Array) -> np.ndarray:
    lat_rad = np.radians(lat.to_numpy())
    lon_rad = np.radians(lon.to_numpy())
    return np.column_stack(
        [
            np.cos(lat_rad) * np.cos(lon_rad),
            np.cos(lat_rad) * np.sin(lon_rad),
            np.sin(lat_rad),
        ]
    )

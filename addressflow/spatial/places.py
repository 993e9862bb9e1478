"""Duplicate detection, density grids and spatial clustering for geocoded places."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, explode, expr, lit

from addressflow.cleaning.dedup import IS_VALID, count_records_by_spelling
from addressflow.cleaning.steps import clean_addresses
from addressflow.functions.geo import (
    AXES,
    EARTH_RADIUS_M,
    per_axis,
    unit_vector,
    valid_position,
)
from addressflow.geocoding.results import located_addresses
from addressflow.operators.graph import connected_components
from addressflow.operators.proximity import as_sites, nearest_within, radius_join
from addressflow.operators.skew import spread_join
from addressflow.session import materialize

# Cells with more distinct positions than this use nearest-neighbour search, not a pairwise join.
SPOTS_PER_CELL = 32


def near_duplicate_places(places: DataFrame, radius_m: float = 5) -> DataFrame:
    """Find pairs of places at most ``radius_m`` apart, which are likely the same building."""
    points = places.filter(valid_position()).select(
        "place_id", "formatted", "lat", "lon"
    )
    pairs = radius_join(
        points, as_sites(places, "place_id", "formatted AS other_text"), radius_m
    )
    return pairs.filter("place_id < site_id").selectExpr(
        "place_id AS place_id_a",
        "site_id AS place_id_b",
        "distance_m",
        "coalesce(formatted = other_text, false) AS same_text",
    )


def duplicate_groups(places: DataFrame, radius_m: float = 5) -> DataFrame:
    """Assign each place a ``group_id``: the smallest ID in its connected component of duplicates.

    Duplicates are at most ``radius_m`` apart and have the same ``formatted`` text after cleaning.
    They are linked by grid cell, which avoids a pairwise join for buildings with many IDs.
    """
    located = places.filter(valid_position()).withColumnRenamed(
        "formatted", "address_line"
    )
    points = materialize(
        clean_addresses(located.select("place_id", "address_line", "lat", "lon"))
    )
    keys = ["address_line"]
    duplicate_addresses = points.groupBy(*keys).count().filter("count > 1")
    points = materialize(spread_join(points, duplicate_addresses, keys, "left_semi"))
    positions = _assign_positions_to_cells(points, radius_m, capacity=0, by=keys)
    sites = _assign_site_ids(positions, _link_dense_cells(positions, radius_m, keys))
    labelled = spread_join(
        points, spread_join(positions, sites, ["cell"]), [*keys, "lat", "lon"]
    )
    return places.join(
        labelled.select("place_id", "site_id"), "place_id", "left"
    ).selectExpr("place_id", "coalesce(site_id, place_id) AS group_id")


def demand_density_grid(
    raw: DataFrame, results: DataFrame, zoom_levels: Sequence[int] = (1, 16, 256)
) -> DataFrame:
    """Count geocoded records, places and accounts by cell and zoom level (cells per degree)."""
    record_counts = count_records_by_spelling(raw, "account_id").filter(IS_VALID)
    record_counts = materialize(
        record_counts.select("address_key", "account_id", "count")
    )
    return (
        spread_join(record_counts, located_addresses(results), ["address_key"])
        .withColumn("cells_per_degree", explode(lit(list(zoom_levels))))
        .groupBy(
            "cells_per_degree",
            expr("int(floor(lat * cells_per_degree)) AS cell_y"),
            expr("int(floor(lon * cells_per_degree)) AS cell_x"),
        )
        .agg(
            expr("sum(count) AS n_records"),
            expr("count(DISTINCT place_id) AS n_places"),
            expr("count(DISTINCT account_id) AS n_accounts"),
        )
    )


def cluster_delivery_sites(
    places: DataFrame, radius_m: float = 50, min_neighbours: int = 3
) -> DataFrame:
    """Assign each place a ``site_role`` (core, border or noise) and ``site_id`` by exact DBSCAN.

    A site's ID is its smallest core place ID. Places are binned into grid cells small enough that
    all places in a cell are neighbours (Gan and Tao, "DBSCAN revisited", 2015). Sites are connected
    components of cells, and a dense (``full``) cell is core without computing pairwise distances.
    """
    points = places.filter(valid_position()).select("place_id", "lat", "lon")
    positions = _assign_positions_to_cells(
        points, radius_m, max(SPOTS_PER_CELL, min_neighbours)
    )
    # Each position has a bounded number of neighbours in sparse cells, so this join is linear.
    neighbours = materialize(
        radius_join(
            positions, as_sites(positions.filter("NOT full"), "spot"), radius_m
        ).selectExpr("site_id AS spot", "spot AS neighbour", "n_places")
    )
    neighbour_counts = neighbours.groupBy("spot").agg(
        expr("sum(n_places) AS n_in_reach")
    )
    cores = materialize(
        positions.join(neighbour_counts, "spot", "left")
        .filter(f"full OR n_in_reach > {min_neighbours}")
        .select("spot", "cell")
    )
    nearby_core_cells = materialize(
        neighbours.join(cores.toDF("neighbour", "other_cell"), "neighbour")
        .select("spot", "other_cell")
        .distinct()
    )
    links = cores.join(nearby_core_cells, "spot").selectExpr(
        "cell AS a", "other_cell AS b"
    )
    if not positions.filter("full").isEmpty():
        links = links.unionByName(_link_dense_cells(positions.filter("full"), radius_m))

    sites = _assign_site_ids(cores, links)
    candidate_cells = cores.withColumn("is_core", lit(True)).unionByName(
        nearby_core_cells.selectExpr("spot", "other_cell AS cell", "false AS is_core")
    )
    roles = (
        spread_join(candidate_cells, sites, ["cell"])
        .groupBy("spot")
        .agg(
            expr("if(bool_or(is_core), 'core', 'border') AS site_role"),
            expr("min(site_id) AS site_id"),
        )
        .join(positions.select("spot", "lat", "lon"), "spot")
    )
    labelled = spread_join(points, roles, ["lat", "lon"], "left")
    return labelled.select("place_id", "site_role", "site_id").fillna(
        {"site_role": "noise"}
    )


def _assign_positions_to_cells(
    points: DataFrame, radius_m: float, capacity: int, by: Sequence[str] = ()
) -> DataFrame:
    """Map each distinct position (``spot``) to a ``cell``, both keyed by smallest place ID."""
    chord = 2 * math.sin(radius_m / EARTH_RADIUS_M / 2)
    cell_size = 0.999 * chord / math.sqrt(len(AXES))
    positions = materialize(
        points.groupBy(*by, "lat", "lon")
        .agg(expr("min(place_id) AS spot"), expr("count(*) AS n_places"))
        .withColumn("corner", unit_vector())
        .withColumn("corner", per_axis(f"floor(corner.{{axis}} / {cell_size}D)"))
    )
    cells = positions.groupBy(*by, "corner").agg(
        expr("min(spot) AS cell"), expr(f"count(*) > {capacity} AS full")
    )
    return materialize(spread_join(positions, cells, [*by, "corner"]))


def _link_dense_cells(
    positions: DataFrame, radius_m: float, by: Sequence[str] = ()
) -> DataFrame:
    """Return pairs of dense cells that have positions within ``radius_m`` of each other."""
    nearby = positions.selectExpr(*by, "corner", "cell AS b").distinct()
    for axis in AXES:
        nearby = nearby.selectExpr("*", f"explode(sequence(-2, 2)) AS step_{axis}")
    nearby = nearby.select(
        *by, per_axis("corner.{axis} + step_{axis}").alias("corner"), "b"
    )
    probes = spread_join(positions, nearby, [*by, "corner"]).selectExpr(
        "cell AS a", "lat", "lon", "b"
    )
    probes = materialize(probes.filter("a < b"))
    matched = nearest_within(
        probes, as_sites(positions, "spot", "cell AS b"), radius_m, by=["b"]
    )
    return matched.select("a", "b")


def _assign_site_ids(cores: DataFrame, links: DataFrame) -> DataFrame:
    """Assign a ``site_id`` to each ``cell`` that contains a core place."""
    cells = materialize(
        cores.groupBy("cell")
        .agg(expr("min(spot) AS first_core"))
        .join(
            connected_components(links).withColumnRenamed("node", "cell"),
            "cell",
            "left",
        )
        .withColumn("component", coalesce("component", "cell"))
    )
    site_ids = cells.groupBy("component").agg(expr("min(first_core) AS site_id"))
    return spread_join(cells, site_ids, ["component"]).select("cell", "site_id")

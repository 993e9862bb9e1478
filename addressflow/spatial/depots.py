"""Nearest-depot lookup, service area assignment and depot location optimization."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, when

from addressflow.functions.geo import (
    distance_m,
    per_axis,
    sum_over_axes,
    unit_vector,
    valid_position,
    vector_lat,
    vector_lon,
)
from addressflow.operators.proximity import as_sites, nearest_site, polygon_join
from addressflow.operators.skew import spread_join
from addressflow.session import materialize


def nearest_depot(places: DataFrame, depots: DataFrame) -> DataFrame:
    """Return each place's nearest depot and distance, or nulls if they cannot be computed."""
    sites = as_sites(depots, "depot_id")
    is_matchable = valid_position() & lit(not sites.isEmpty())
    matched = nearest_site(
        places.filter(is_matchable).select("place_id", "lat", "lon"), sites
    )
    return matched.selectExpr(
        "place_id", "site_id AS depot_id", "distance_m"
    ).unionByName(
        places.filter(~is_matchable).select("place_id"), allowMissingColumns=True
    )


def assign_service_areas(places: DataFrame, depots: DataFrame) -> DataFrame:
    """Return one row per place and containing service area, with a null depot if none matches.

    Polygons with fewer than three vertices or with an invalid vertex are ignored.
    """
    valid_areas = depots.filter(
        """size(service_area) >= 3
           AND forall(service_area, corner -> abs(corner.lat) <= 90 AND abs(corner.lon) <= 180)"""
    )
    points = places.filter(valid_position()).select("place_id", "lat", "lon")
    matched = polygon_join(
        points, valid_areas.select("depot_id", "service_area"), "service_area"
    )
    return (
        places.select("place_id")
        .join(matched.select("place_id", "depot_id"), "place_id", "left")
        .selectExpr("*", "int(count(depot_id) OVER (PARTITION BY place_id)) AS n_areas")
    )


def relocate_depots(
    places: DataFrame, depots: DataFrame, iterations: int = 10
) -> DataFrame:
    """Run spherical k-means with the current depot positions as the initial centroids.

    Returns each depot's final position, the number of places assigned to it in the last iteration,
    and their mean distance from that position. A depot with no assigned places does not move.
    """
    if iterations < 1:
        raise ValueError("iterations must be at least 1")
    points = materialize(places.filter(valid_position()).groupBy("lat", "lon").count())
    sites = as_sites(depots, "depot_id")
    for _ in range(iterations):
        assignments = nearest_site(points, sites).select(
            "site_id", "lat", "lon", "count"
        )
        sites = materialize(_update_centroids(sites, assignments))
    dist_m = distance_m("lat", "lon", "site_lat", "site_lon")
    site_stats = (
        spread_join(assignments, sites, ["site_id"])
        .groupBy("site_id")
        .agg(
            expr("sum(count) AS n_places"),
            F.sum(dist_m * col("count")).alias("total_m"),
        )
    )
    return sites.join(site_stats, "site_id", "left").selectExpr(
        "site_id AS depot_id",
        "site_lat AS lat",
        "site_lon AS lon",
        "coalesce(n_places, 0) AS n_places",
        "total_m / n_places AS mean_distance_m",
    )


def _update_centroids(sites: DataFrame, assignments: DataFrame) -> DataFrame:
    vectors = assignments.select("site_id", "count", unit_vector().alias("at"))
    vector_sums = (
        sites.unionByName(vectors, allowMissingColumns=True)
        .groupBy("site_id")
        .agg(
            expr("max(site_lat) AS site_lat"),
            expr("max(site_lon) AS site_lon"),
            per_axis("sum(count * at.{axis})").alias("middle"),
        )
    )
    # Use a tolerance, as opposite vectors cancel only up to floating-point error.
    is_nonzero = sum_over_axes("abs(middle.{axis})") > 1e-12
    return vector_sums.select(
        "site_id",
        coalesce(when(is_nonzero, vector_lat("middle")), "site_lat").alias("site_lat"),
        coalesce(when(is_nonzero, vector_lon("middle")), "site_lon").alias("site_lon"),
    )

"""Locating addresses and validating geocodes using couriers' confirmed stops."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, percentile_approx

from addressflow.cleaning.dedup import IS_VALID, join_prepared_records
from addressflow.functions.geo import distance_m, usable_position
from addressflow.geocoding.results import located_addresses
from addressflow.operators.median import geometric_medians
from addressflow.operators.ordered import (
    exact_percentiles,
    ordered_scan,
    previous_non_null,
)
from addressflow.operators.proximity import as_sites, nearest_within
from addressflow.operators.skew import spread_join
from addressflow.session import materialize

# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def reverse_geocode_visits(
    visits: DataFrame, places: DataFrame, radius_m: float = 100
) -> DataFrame:
    """Return each visit with the nearest place within ``radius_m`` of the device, or nulls."""
    stops = materialize(visits.select("visit_id", "lat", "lon").distinct())
    sites = as_sites(places, "place_id", "formatted")
    nearest_places = nearest_within(
        stops.filter(usable_position()), sites, radius_m
    ).selectExpr("visit_id", "site_id AS place_id", "formatted", "distance_m")
    return stops.select("visit_id").join(nearest_places, "visit_id", "left")


def locate_addresses_from_visits(
    visits: DataFrame, raw: DataFrame, min_visits: int = 3
) -> DataFrame:
    """Locate frequently visited addresses at the outlier-robust geometric median of their stops."""
    stops = _join_visits_to_addresses(visits, raw).select(
        "visit_id", "address_key", "lat", "lon"
    )
    medians = geometric_medians(stops, "address_key", min_visits)
    return medians.withColumnRenamed("n_points", "n_visits")


def visit_errors(visits: DataFrame, raw: DataFrame, results: DataFrame) -> DataFrame:
    """Return usable stops at geocoded addresses with their distance ``error_m`` to the geocode."""
    stops = materialize(
        _join_visits_to_addresses(visits, raw).selectExpr(
            "visit_id", "address_key", "country", "struct(lat, lon) AS device"
        )
    )
    return spread_join(stops, located_addresses(results), ["address_key"]).withColumn(
        "error_m", distance_m("device.lat", "device.lon", "lat", "lon")
    )


def check_geocodes_against_visits(
    errors: DataFrame, min_visits: int = 3, max_error_m: float = 200
) -> DataFrame:
    """Compute the exact median of ``visit_errors`` per address and flag ``suspect`` geocodes."""
    group_cols = ["address_key", "place_id"]
    address_errors = materialize(errors.select(*group_cols, "error_m"))
    medians = exact_percentiles(
        address_errors, group_cols, "error_m", {"median_error_m": 50}
    )
    return medians.withColumnRenamed("n_values", "n_visits").withColumn(
        "suspect", expr(f"n_visits >= {min_visits} AND median_error_m > {max_error_m}")
    )


def geocode_error_quantiles(errors: DataFrame) -> DataFrame:
    """Compute the approximate 50th, 90th and 99th percentiles of ``visit_errors`` per country."""
    quantiles = percentile_approx("error_m", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        errors.groupBy("country")
        .agg(expr("count(*) AS n_visits"), quantiles.alias("q"))
        .selectExpr(
            "country", "n_visits", "q[0] AS p50_m", "q[1] AS p90_m", "q[2] AS p99_m"
        )
    )


def trip_distances(visits: DataFrame, raw: DataFrame, results: DataFrame) -> DataFrame:
    """Sum the straight-line distances between each trip's stops, skipping ungeocoded stops."""
    stops = visits.select("visit_id", "trip_id", "source_id", "visited_at").distinct()
    keyed_stops = materialize(
        join_prepared_records(stops, raw, "left").select(*stops.columns, "address_key")
    )
    positions = located_addresses(results).selectExpr(
        "address_key", "struct(lat, lon) AS here"
    )
    stop_positions = spread_join(keyed_stops, positions, ["address_key"], "left").drop(
        "address_key", "source_id"
    )
    legs = ordered_scan(
        stop_positions,
        ["trip_id"],
        ["visited_at", "visit_id"],
        gauge=keyed_stops,
        origin=previous_non_null("here"),
    ).withColumn(
        "leg_m", distance_m("origin.lat", "origin.lon", "here.lat", "here.lon")
    )
    return legs.groupBy("trip_id").agg(
        expr("count(*) AS n_stops"),
        expr("count(here) AS n_located"),
        expr("sum(leg_m) AS total_m"),
        expr("max(leg_m) AS longest_leg_m"),
    )


def _join_visits_to_addresses(visits: DataFrame, raw: DataFrame) -> DataFrame:
    stops = visits.filter(usable_position()).select(
        "visit_id", "source_id", "lat", "lon"
    )
    return join_prepared_records(stops.distinct(), raw).filter(IS_VALID)

"""Geospatial queries for a dataset folder."""

from pyspark.sql import DataFrame, SparkSession

from addressflow.geocoding.responses import latest_responses, tied_candidates
from addressflow.sources.dataset import read_table
from addressflow.spatial import depots, places, trips, visits


def nearest_depot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest depot for each geocoded place."""
    return depots.nearest_depot(
        read_table(spark, data_dir, "final_places"),
        read_table(spark, data_dir, "depots"),
    )


def assign_service_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each geocoded place to the service areas containing it, keeping unmatched places."""
    return depots.assign_service_areas(
        read_table(spark, data_dir, "final_places"),
        read_table(spark, data_dir, "depots"),
    )


def relocate_depots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Optimize depot locations with ten iterations of k-means over the geocoded places."""
    return depots.relocate_depots(
        read_table(spark, data_dir, "final_places"),
        read_table(spark, data_dir, "depots"),
    )


def near_duplicate_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of final places close enough that they are likely the same building."""
    return places.near_duplicate_places(read_table(spark, data_dir, "final_places"))


def cluster_delivery_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster geocoded places into dense sites that a courier can serve from one stop."""
    return places.cluster_delivery_sites(read_table(spark, data_dir, "final_places"))


def demand_density_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count geocoded records, places and accounts per heat map cell at three zoom levels."""
    return places.demand_density_grid(
        read_table(spark, data_dir, "raw_addresses"),
        read_table(spark, data_dir, "geocode_results"),
    )


def reverse_geocode_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each stop to a geocoded place using the device position."""
    return visits.reverse_geocode_visits(
        read_table(spark, data_dir, "stop_visits"),
        read_table(spark, data_dir, "final_places"),
    )


def locate_addresses_from_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geocode addresses from the recorded positions of courier stops."""
    return visits.locate_addresses_from_visits(
        read_table(spark, data_dir, "stop_visits"),
        read_table(spark, data_dir, "raw_addresses"),
    )


def check_geocodes_against_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each accepted geocode's distance from its courier stops and flag suspect ones."""
    return visits.check_geocodes_against_visits(_visit_errors(spark, data_dir))


def geocode_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error quantiles of accepted geocodes per country, measured against courier stops."""
    return visits.geocode_error_quantiles(_visit_errors(spark, data_dir))


def trip_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each trip's distance from the straight-line legs between its geocoded stops."""
    return visits.trip_distances(
        read_table(spark, data_dir, "stop_visits"),
        read_table(spark, data_dir, "raw_addresses"),
        read_table(spark, data_dir, "geocode_results"),
    )


def optimize_trip_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reorder each trip's geocoded stops to shorten it, and report its length before and after."""
    return trips.optimize_trip_order(
        read_table(spark, data_dir, "stop_visits"),
        read_table(spark, data_dir, "raw_addresses"),
        read_table(spark, data_dir, "geocode_results"),
    )


def resolve_ties_by_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each visit, select the tied provider candidate that minimizes the trip distance."""
    return trips.resolve_ties_by_trip(
        read_table(spark, data_dir, "stop_visits"),
        read_table(spark, data_dir, "raw_addresses"),
        tied_candidates(
            latest_responses(read_table(spark, data_dir, "provider_responses"))
        ),
    )


def _visit_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    return visits.visit_errors(
        read_table(spark, data_dir, "stop_visits"),
        read_table(spark, data_dir, "raw_addresses"),
        read_table(spark, data_dir, "geocode_results"),
    )

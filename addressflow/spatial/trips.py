"""Trip-level analysis: resolving tied geocode candidates and optimizing stop order."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from addressflow.cleaning.dedup import IS_VALID, join_prepared_records
from addressflow.functions.geo import distance_sql
from addressflow.geocoding.results import located_addresses
from addressflow.operators.chains import find_min_cost_paths
from addressflow.operators.ordered import ordered_scan, previous_non_null, running_sum
from addressflow.operators.routes import optimize_routes
from addressflow.operators.skew import spread_join
from addressflow.session import materialize

_VISIT_ORDER = ("visited_at", "visit_id")


def resolve_ties_by_trip(
    visits: DataFrame, raw: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Select the candidate ``place_id`` for each visit that minimizes its trip's total distance.

    ``candidates`` comes from ``tied_candidates``; visits to other addresses are skipped. Candidates
    are chosen per visit, even when a trip revisits an address. ``trip_m`` is the minimum trip
    distance and is exact for any number of visits. Device positions are not used.
    """
    stops = _order_visits_by_trip(visits, raw, candidates, "options")
    leg_sql = distance_sql("a.lat", "a.lon", "b.lat", "b.lon")
    costs_sql = f"""coalesce(transform(before, a -> transform(options, b -> {leg_sql})),
                         array(array_repeat(0D, size(options)))) AS costs"""
    paths = find_min_cost_paths(
        stops.selectExpr("trip_id AS chain", "number - 1 AS step", costs_sql)
    )
    paths = paths.selectExpr(
        "chain AS trip_id", "step + 1 AS number", "choice", "total"
    )
    return stops.join(paths, ["trip_id", "number"]).selectExpr(
        *("visit_id", "trip_id", "address_key"),
        "size(options) AS n_options",
        "options[choice].place_id AS place_id",
        "total AS trip_m",
    )


def optimize_trip_order(
    visits: DataFrame, raw: DataFrame, results: DataFrame
) -> DataFrame:
    """Return each geocoded visit with its ``stop_no`` and ``leg_m`` in an optimized trip order.

    The first visit stays first, and the trip may end anywhere. ``planned_m`` is the optimized
    distance and ``driven_m`` the original. Visits to the same position stay consecutive, which
    never lengthens a route, so all visits to a hub count as a single site in ``optimize_routes``.
    """
    leg_sql = f"coalesce({distance_sql('before.lat', 'before.lon', 'here.lat', 'here.lon')}, 0)"
    positions = located_addresses(results).selectExpr(
        "address_key", "struct(lat, lon) AS here"
    )
    stops = _order_visits_by_trip(visits, raw, positions, "here").selectExpr(
        "visit_id",
        "trip_id AS route",
        "number",
        "here",
        "here.*",
        f"{leg_sql} AS driven_m",
    )
    site_keys = ["route", "lat", "lon"]
    routes = optimize_routes(
        stops.groupBy(*site_keys).agg(expr("min(number) AS position"))
    )
    scans = {"stop_no": running_sum("1"), "before": previous_non_null("here")}
    routed_stops = spread_join(stops, routes, site_keys)
    planned = ordered_scan(
        routed_stops, ["route"], ["position", "number"], gauge=stops, **scans
    )
    legs = materialize(
        planned.withColumn("leg_m", expr(leg_sql)).drop("here", "before")
    )
    totals = legs.groupBy("route").agg(
        expr("sum(leg_m) AS new"), expr("sum(driven_m) AS old")
    )
    return spread_join(legs, totals, ["route"]).selectExpr(
        *("visit_id", "route AS trip_id", "int(stop_no) AS stop_no", "leg_m"),
        # Summing the same legs in a different order can change the floating-point result.
        *("least(new, old) AS planned_m", "old AS driven_m"),
    )


def _order_visits_by_trip(
    visits: DataFrame, raw: DataFrame, address_lookup: DataFrame, value_col: str
) -> DataFrame:
    """Join visits to ``address_lookup``; add a per-trip ``number`` and previous ``value_col``."""
    stops = visits.select("visit_id", "trip_id", "source_id", "visited_at").distinct()
    keyed_stops = materialize(
        join_prepared_records(stops, raw).filter(IS_VALID)[
            [*stops.columns, "address_key"]
        ]
    )
    matched_stops = spread_join(keyed_stops, address_lookup, ["address_key"])
    scans = {"number": running_sum("1"), "before": previous_non_null(value_col)}
    return materialize(
        ordered_scan(
            matched_stops, ["trip_id"], _VISIT_ORDER, gauge=keyed_stops, **scans
        )
    )

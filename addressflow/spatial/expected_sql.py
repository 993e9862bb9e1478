"""DuckDB reference SQL for the expected results of the geospatial queries."""

from addressflow.cleaning.expected_sql import RECORDS
from addressflow.duckdb_sql import (
    connected_components,
    lower_median,
    distance_metres,
    has_usable_position,
    has_valid_position,
    with_views,
)
from addressflow.geocoding.expected_sql import LOCATED

_PLACES = f"(FROM final_places p WHERE {has_valid_position('p')})"
_VISITS = "(SELECT DISTINCT * FROM stop_visits)"


def _depot_assignment_sql(depots: str) -> str:
    return f"""
        SELECT place_id, p.lat, p.lon, depot_id, {distance_metres("p", "d")} AS distance_m
        FROM {_PLACES} p JOIN {depots} d ON {has_valid_position("d")}
        QUALIFY row_number() OVER (PARTITION BY place_id ORDER BY distance_m, depot_id) = 1"""


def _relocate_depots_sql(iterations: int) -> str:
    views = {
        "depots_0": f"SELECT depot_id, lat, lon FROM depots d WHERE {has_valid_position('d')}"
    }
    for n in range(1, iterations + 1):
        views[f"assigned_{n}"] = _depot_assignment_sql(f"depots_{n - 1}")
        views[f"depots_{n}"] = f"""
            SELECT depot_id, coalesce(degrees(atan2(z, sqrt(x * x + y * y))), d.lat) AS lat,
                   coalesce(degrees(atan2(y, x)), d.lon) AS lon
            FROM depots_{n - 1} d LEFT JOIN (
                SELECT depot_id, sum(cos(radians(lat)) * cos(radians(lon))) AS x,
                       sum(cos(radians(lat)) * sin(radians(lon))) AS y, sum(sin(radians(lat))) AS z
                FROM assigned_{n} GROUP BY depot_id HAVING abs(x) + abs(y) + abs(z) > 1e-12
            ) USING (depot_id)"""
    return with_views(
        f"""SELECT depot_id, d.lat, d.lon, count(place_id) AS n_places,
                   avg({distance_metres("p", "d")}) AS mean_distance_m
            FROM depots_{iterations} d LEFT JOIN assigned_{iterations} p USING (depot_id)
            GROUP BY ALL""",
        **views,
    )


def _neighbour_pairs_sql(radius_m: int) -> str:
    return f"""
        SELECT p.place_id AS a, q.place_id AS b, {distance_metres("p", "q")} AS distance_m,
               (p.formatted = q.formatted) IS TRUE AS same_text
        FROM {_PLACES} p JOIN {_PLACES} q ON q.lat BETWEEN p.lat - 0.01 AND p.lat + 0.01
        WHERE a <> b AND distance_m <= {radius_m}"""


NEAREST_DEPOT = f"""
    SELECT place_id, depot_id, distance_m
    FROM final_places LEFT JOIN ({_depot_assignment_sql("depots")}) USING (place_id)"""

ASSIGN_SERVICE_AREAS = with_views(
    """SELECT place_id, depot_id, count(depot_id) OVER (PARTITION BY place_id)::INT AS n_areas
       FROM final_places LEFT JOIN inside USING (place_id)""",
    edges=f"""
        SELECT depot_id, unnest(service_area) AS a, unnest(service_area[2:] || service_area[:1]) b
        FROM depots
        WHERE len(service_area) >= 3 AND len([c FOR c IN service_area IF NOT {has_valid_position("c")}]) = 0""",
    inside=f"""
        SELECT place_id, depot_id
        FROM {_PLACES} p
        JOIN edges ON p.lat >= least(a.lat, b.lat) AND p.lat < greatest(a.lat, b.lat)
        WHERE a.lon + (p.lat - a.lat) / (b.lat - a.lat) * (b.lon - a.lon) > p.lon
        GROUP BY ALL HAVING count(*) % 2 = 1""",
)

RELOCATE_DEPOTS = _relocate_depots_sql(10)

NEAR_DUPLICATE_PLACES = f"""
    SELECT a AS place_id_a, b AS place_id_b, distance_m, same_text
    FROM ({_neighbour_pairs_sql(5)}) WHERE a < b"""

CLUSTER_DELIVERY_SITES = with_views(
    f"""SELECT place_id,
               CASE WHEN component IS NOT NULL THEN 'core'
                    WHEN nearby IS NOT NULL THEN 'border' ELSE 'noise' END AS site_role,
               coalesce(component, nearby) AS site_id
        FROM {_PLACES} LEFT JOIN sites ON node = place_id LEFT JOIN borders ON a = place_id""",
    neighbours=_neighbour_pairs_sql(50),
    cores="SELECT a AS node FROM neighbours GROUP BY a HAVING count(*) >= 3",
    links="FROM neighbours WHERE a IN (FROM cores) AND b IN (FROM cores)",
    sites=connected_components("cores", "links"),
    borders="SELECT a, min(component) AS nearby FROM neighbours JOIN sites ON node = b GROUP BY a",
)

DEMAND_DENSITY_GRID = f"""
    SELECT cells_per_degree, floor(lat * cells_per_degree)::INT AS cell_y,
           floor(lon * cells_per_degree)::INT AS cell_x, count(*) AS n_records,
           count(DISTINCT place_id) AS n_places, count(DISTINCT account_id) AS n_accounts
    FROM (SELECT *, unnest([1, 16, 256]) AS cells_per_degree
          FROM ({RECORDS}) JOIN {LOCATED} USING (address_key))
    GROUP BY ALL"""

REVERSE_GEOCODE_VISITS = with_views(
    f"""SELECT visit_id, place_id, formatted, distance_m
        FROM {_VISITS} LEFT JOIN nearest USING (visit_id)""",
    nearest=f"""
        SELECT visit_id, place_id, formatted, {distance_metres("v", "p")} AS distance_m
        FROM {_VISITS} v JOIN {_PLACES} p ON p.lat BETWEEN v.lat - 0.001 AND v.lat + 0.001
        WHERE {has_usable_position("v")} AND distance_m <= 100
        QUALIFY row_number() OVER (PARTITION BY visit_id ORDER BY distance_m, place_id) = 1""",
)

ADDRESSED_STOPS = f"""
    SELECT v.*, address_key, country, seen_at FROM {_VISITS} v JOIN ({RECORDS}) USING (source_id)
    WHERE {has_usable_position("v")} AND reject_reason IS NULL"""

VISIT_ERRORS = f"""
    SELECT v.*, place_id, {distance_metres("v", "r")} AS error_m
    FROM ({ADDRESSED_STOPS}) v JOIN {LOCATED} r USING (address_key)"""

CHECK_GEOCODES_AGAINST_VISITS = f"""
    SELECT address_key, place_id, count(*) AS n_visits, {lower_median("error_m")} AS median_error_m,
           n_visits >= 3 AND median_error_m > 200 AS suspect
    FROM ({VISIT_ERRORS}) GROUP BY address_key, place_id"""

TRIP_DISTANCES = with_views(
    f"""SELECT trip_id, count(*) AS n_stops, count(n) AS n_located,
               sum(leg_m) AS total_m, max(leg_m) AS longest_leg_m
        FROM {_VISITS} LEFT JOIN legs USING (visit_id) GROUP BY trip_id""",
    stops=f"""
        SELECT visit_id, trip_id, r.lat, r.lon,
               row_number() OVER (PARTITION BY trip_id ORDER BY visited_at, visit_id) AS n
        FROM {_VISITS} JOIN ({RECORDS}) USING (source_id) JOIN {LOCATED} r USING (address_key)""",
    legs=f"""
        SELECT b.visit_id, b.n, {distance_metres("a", "b")} AS leg_m
        FROM stops b LEFT JOIN stops a ON a.trip_id = b.trip_id AND a.n = b.n - 1""",
)

"""Geospatial column expressions for coordinates in degrees on a spherical Earth."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

EARTH_RADIUS_M = 6_371_000
AXES = ("x", "y", "z")


def valid_position(lat: str = "lat", lon: str = "lon") -> Column:
    """Check that both coordinates are in range; false for null and NaN."""
    return expr(f"coalesce(abs({lat}) <= 90 AND abs({lon}) <= 180, false)")


def usable_position(lat: str = "lat", lon: str = "lon") -> Column:
    """Check that a position is valid and not (0, 0), a common placeholder for unknown locations."""
    return valid_position(lat, lon) & expr(f"({lat} <> 0 OR {lon} <> 0)")


def distance_m(lat_a: str, lon_a: str, lat_b: str, lon_b: str) -> Column:
    """Return the great-circle (haversine) distance in metres; null if any coordinate is null."""
    return expr(distance_sql(lat_a, lon_a, lat_b, lon_b))


def distance_sql(lat_a: str, lon_a: str, lat_b: str, lon_b: str) -> str:
    """Return ``distance_m`` as a SQL string, for use within a larger expression."""
    haversine = f"""(
        pow(sin(radians({lat_b} - {lat_a}) / 2), 2)
        + cos(radians({lat_a})) * cos(radians({lat_b}))
          * pow(sin(radians({lon_b} - {lon_a}) / 2), 2))"""
    # For antipodal points, floating-point error can push the sum above 1, where asin returns NaN.
    return f"2 * {EARTH_RADIUS_M} * nanvl(asin(sqrt({haversine})), pi() / 2)"


def unit_vector(lat: str = "lat", lon: str = "lon") -> Column:
    """Convert a position to an x, y, z unit vector, continuous at the poles and antimeridian."""
    return expr(f"""
        named_struct('x', cos(radians({lat})) * cos(radians({lon})),
                     'y', cos(radians({lat})) * sin(radians({lon})),
                     'z', sin(radians({lat})))""")


def per_axis(template: str) -> Column:
    """Build a vector struct by substituting each axis for ``{axis}`` in ``template``."""
    fields = ", ".join(f"'{axis}', {template.format(axis=axis)}" for axis in AXES)
    return expr(f"named_struct({fields})")


def sum_over_axes(template: str) -> Column:
    """Sum the expressions formed by substituting each axis for ``{axis}`` in ``template``."""
    return expr(" + ".join(f"({template.format(axis=axis)})" for axis in AXES))


def vector_lat(vector: str) -> Column:
    """Return the latitude of a vector, which need not be normalized."""
    return expr(f"degrees(atan2({vector}.z, hypot({vector}.x, {vector}.y)))")


def vector_lon(vector: str) -> Column:
    """Return the longitude of a vector, which need not be normalized."""
    return expr(f"degrees(atan2({vector}.y, {vector}.x))")


def inside_polygon(lat: str, lon: str, vertices: str) -> Column:
    """Run a planar even-odd point-in-polygon test against an array of (lat, lon) vertices."""
    a = f"{vertices}[i]"
    b = f"{vertices}[(i + 1) % size({vertices})]"
    crosses_edge = f"""
        CASE WHEN ({a}.lat > {lat}) = ({b}.lat > {lat}) THEN false
             ELSE {lon} < {a}.lon + ({b}.lon - {a}.lon) * ({lat} - {a}.lat) / ({b}.lat - {a}.lat)
        END"""
    return expr(
        f"aggregate(sequence(0, size({vertices}) - 1), false, (odd, i) -> odd <> {crosses_edge})"
    )

"""Position estimates for addresses with no exact gazetteer match."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, get, lit

from addressflow.functions.geo import usable_position, valid_position
from addressflow.operators.ordered import (
    next_non_null,
    median_positions,
    ordered_scan,
    previous_non_null,
)
from addressflow.operators.skew import spread_join
from addressflow.schemas import ADDRESS_FIELDS
from addressflow.session import materialize

# Join keys for each level, in addition to country, ordered from most to least precise.
FALLBACK_LEVELS = {
    "house": ("city", "postcode", "street", "house_no"),
    "street": ("city", "postcode", "street"),
    "postcode": ("postcode",),
    "city": ("city",),
}
_STREET = ("country", "city", "postcode", "street")


def geocode_with_fallback(addresses: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Geocode each address to the median position of its most precise matching area."""
    places = gazetteer.filter(usable_position()).select(_areas(), "lat", "lon")
    area_medians = median_positions(places.filter("area IS NOT NULL"), ["area"])
    address_areas = (
        materialize(addresses)
        .select("address_key", _areas())
        .filter("area IS NOT NULL")
    )
    match_expr = (
        "if(n_places IS NULL, NULL, struct(level, n_places, median_lat, median_lon))"
    )
    best_matches = (
        spread_join(address_areas, area_medians, ["area"], "left")
        .groupBy("address_key")
        .agg(expr(f"min({match_expr}) AS best"))
    )
    matched_on = get(lit(list(FALLBACK_LEVELS)), "best.level")
    return best_matches.withColumn("matched_on", matched_on).selectExpr(
        "address_key",
        "coalesce(matched_on, 'none') AS matched_on",
        "coalesce(best.n_places, 0) AS n_places",
        "best.median_lat AS lat",
        "best.median_lon AS lon",
    )


def interpolate_house_numbers(addresses: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Interpolate unmatched house numbers between the nearest neighbours on the same street side.

    Positions are never extrapolated, and longitude follows the shorter arc between the neighbours.
    """
    known_addresses = gazetteer.select(*ADDRESS_FIELDS).distinct()
    unmatched = _numbered_houses(addresses).join(
        known_addresses, list(ADDRESS_FIELDS), "left_anti"
    )
    anchors = (
        _numbered_houses(gazetteer)
        .filter("match_level = 'address'")
        .filter(valid_position())
    )
    # Addresses sharing a number differ only in leading zeros, so each list has at most nine keys.
    numbers = (
        anchors.selectExpr(
            "side", "number", "struct(place_id, number, lat, lon) AS anchor"
        )
        .unionByName(
            unmatched.select("side", "number", "address_key"), allowMissingColumns=True
        )
        .groupBy("side", "number")
        .agg(expr("min(anchor) AS anchor"), expr("collect_list(address_key) AS keys"))
    )
    bracketed = ordered_scan(
        numbers,
        ["side"],
        ["number"],
        low=previous_non_null("anchor"),
        high=next_non_null("anchor"),
    ).filter("low IS NOT NULL AND high IS NOT NULL")
    fraction = "(number - low.number) / (high.number - low.number)"
    lon_delta = _wrap_longitude("high.lon - low.lon")
    return bracketed.selectExpr(
        "explode(keys) AS address_key",
        "low.place_id AS low_place_id",
        "high.place_id AS high_place_id",
        f"low.lat + {fraction} * (high.lat - low.lat) AS lat",
        _wrap_longitude(f"low.lon + {fraction} * {lon_delta}") + " AS lon",
    )


def _areas() -> Column:
    """Explode a row into one ``area`` key per ``level``; null if any of its fields is null."""
    areas = []
    for name, fields in FALLBACK_LEVELS.items():
        parts = ", ".join((f"'{name}'", "country", *fields))
        areas.append(f"if(concat({parts}) IS NULL, NULL, array({parts}))")
    return expr(f"posexplode(array({', '.join(areas)})) AS (level, area)")


def _numbered_houses(df: DataFrame) -> DataFrame:
    return (
        df.dropna(subset=_STREET)
        .filter(r"house_no RLIKE r'^[0-9]{1,9}\z'")
        .withColumn("number", expr("try_cast(house_no AS INT)"))
        .withColumn("side", expr(f"struct({', '.join(_STREET)}, number % 2 AS parity)"))
    )


def _wrap_longitude(lon: str) -> str:
    """Wrap ``lon`` into [-180, 180), assuming it is at most 360 degrees out of range."""
    return f"({lon} + CASE WHEN {lon} >= 180 THEN -360 WHEN {lon} < -180 THEN 360 ELSE 0 END)"

"""Fill in and correct address fields using the gazetteer."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from addressflow.cleaning.steps import clean_addresses
from addressflow.operators.incremental import is_small, prefilter_by_batch
from addressflow.operators.skew import spread_join
from addressflow.schemas import ADDRESS_FIELDS
from addressflow.session import materialize

_AREA = ["country", "postcode"]
_SITE = "struct(country, city, street, house_no)"
# Cleaning strips spaces from the postcode field, even when it contains a city name.
_SQUEEZED_CITY = "replace(city, ' ', '')"


def repair_postcodes(addresses: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Return addresses whose postcode matches none of the gazetteer's for their building.

    An address without a house number is checked against its whole street. A single candidate is
    proposed as ``new_postcode``; with several candidates, the verdict is ``ambiguous``.
    """
    candidates = materialize(_postcode_candidates(gazetteer).distinct())
    unmatched = materialize(
        addresses.selectExpr("address_key", f"{_SITE} AS site", "postcode").join(
            candidates, ["site", "postcode"], "left_anti"
        )
    )
    return spread_join(
        unmatched, _aggregate_postcodes_by_site(candidates), ["site"]
    ).selectExpr(
        "address_key",
        "postcode",
        "if(n_options = 1, listed, NULL) AS new_postcode",
        "n_options",
        """CASE WHEN n_options > 1 THEN 'ambiguous'
                WHEN postcode IS NULL THEN 'filled'
                ELSE 'corrected'
           END AS verdict""",
    )


def repair_cities(
    raw: DataFrame, gazetteer: DataFrame, max_distance: int = 2
) -> DataFrame:
    """Return records whose city matches none of the gazetteer's for their postcode.

    ``expected_city`` is the postcode's most frequent city. The verdict is ``filled`` for a missing
    city, ``respelt`` for one within ``max_distance`` edits of it, and ``conflict`` otherwise.
    """
    areas = postal_areas(gazetteer).dropna()
    records = clean_addresses(raw.select("source_id", *_AREA, "city").distinct())
    records = materialize(records.dropna(subset=_AREA))
    unmatched = spread_join(records, areas, [*_AREA, "city"], "left_anti")
    return spread_join(
        unmatched, _expected_cities(areas), _AREA, gauge=records
    ).selectExpr(
        "source_id",
        "city",
        "expected_city",
        f"""CASE WHEN city IS NULL THEN 'filled'
                 WHEN levenshtein(city, expected_city, {max_distance}) >= 0 THEN 'respelt'
                 ELSE 'conflict'
            END AS verdict""",
    )


def repair_swapped_fields(raw: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Find records whose postcode and city are swapped and return the corrected values.

    A swap is detected when the two values match a gazetteer entry in reverse order.
    """
    records = clean_addresses(
        raw.select("source_id", *_AREA, "city").distinct()
    ).dropna()
    swapped = with_swap_fix(materialize(records), gazetteer).filter(
        "swap_fix IS NOT NULL"
    )
    return swapped.select("source_id", "swap_fix.*")


def postal_areas(gazetteer: DataFrame) -> DataFrame:
    """Count gazetteer entries by country, postcode and city. Most repairs need only this."""
    return gazetteer.groupBy(*_AREA, "city").count()


def with_swap_fix(cleaned: DataFrame, areas: DataFrame) -> DataFrame:
    """Add ``swap_fix``: the corrected postcode and city (see ``repair_swapped_fields``) or null."""
    fixes = (
        areas.filter(f"postcode <> {_SQUEEZED_CITY}")
        .groupBy(*_AREA, expr(f"{_SQUEEZED_CITY} AS city_letters"))
        .agg(expr("struct(postcode, min(city) AS city) AS swap_fix"))
        .selectExpr(
            "country",
            "city_letters AS postcode",
            "postcode AS city_letters",
            "swap_fix",
        )
    )
    records = cleaned.withColumn("city_letters", expr(_SQUEEZED_CITY))
    return spread_join(records, fixes, [*_AREA, "city_letters"], "left").drop(
        "city_letters"
    )


def with_area_fixes(
    standardized: DataFrame, gazetteer: DataFrame, areas: DataFrame
) -> DataFrame:
    """Add an unambiguous ``postcode_fix`` or, failing that, a ``city_fix`` based on the postcode.

    A postcode listed for the street is assumed correct, even if the gazetteer lacks the house. A
    repaired postcode belongs to the record's city, so no record needs both fixes. Fixes are
    computed for the distinct addresses with no street match, so the records are joined only once.
    """
    street_keys = [*_AREA, "city", "street"]
    address_struct = f"struct({', '.join(ADDRESS_FIELDS)}) AS _fields"
    streets = gazetteer.select(*street_keys).distinct()
    unmatched = spread_join(
        standardized.select(*ADDRESS_FIELDS), streets, street_keys, "left_anti"
    )
    enriched = distinct_unmatched = materialize(unmatched.distinct()).withColumn(
        "site", expr(_SITE)
    )
    lookups = (
        (_unambiguous_postcodes(gazetteer, distinct_unmatched), ["site"]),
        (areas.selectExpr(*_AREA, "city", "true AS in_area"), [*_AREA, "city"]),
        (_expected_cities(areas.dropna()), _AREA),
    )
    for lookup, join_keys in lookups:
        enriched = spread_join(
            enriched, lookup, join_keys, "left", gauge=distinct_unmatched
        )
    needs_city_fix = "listed IS NULL AND in_area IS NULL AND expected_city IS NOT NULL"
    fixes = enriched.filter(f"listed IS NOT NULL OR {needs_city_fix}").selectExpr(
        address_struct,
        "if(listed IS NOT NULL, struct(listed AS postcode), NULL) AS postcode_fix",
        f"if({needs_city_fix}, struct(expected_city AS city), NULL) AS city_fix",
    )
    records = standardized.selectExpr("*", address_struct).drop(*ADDRESS_FIELDS)
    with_fixes = spread_join(records, fixes, ["_fields"], "left").select(
        "*", "_fields.*"
    )
    return with_fixes.select(*standardized.columns, "postcode_fix", "city_fix")


def _postcode_candidates(gazetteer: DataFrame) -> DataFrame:
    street_site = "struct(country, city, street, string(NULL) AS house_no)"
    places = gazetteer.dropna(subset=["country", "city", "street", "postcode"])
    return places.selectExpr(
        f"explode(array({street_site}, {_SITE})) AS site", "postcode"
    )


def _unambiguous_postcodes(gazetteer: DataFrame, batch: DataFrame) -> DataFrame:
    """Return sites with exactly one postcode (``listed``), covering at least those in ``batch``."""
    candidates = _postcode_candidates(gazetteer)
    prefiltered = (
        candidates
        if is_small(gazetteer)
        else prefilter_by_batch(candidates, batch, ["site"])
    )
    unique_postcode = expr(
        "if(min(postcode) = max(postcode), min(postcode), NULL) AS listed"
    )
    return prefiltered.groupBy("site").agg(unique_postcode).filter("listed IS NOT NULL")


def _aggregate_postcodes_by_site(options: DataFrame) -> DataFrame:
    return options.groupBy("site").agg(
        expr("count(*) AS n_options"), expr("min(postcode) AS listed")
    )


def _expected_cities(areas: DataFrame) -> DataFrame:
    return areas.groupBy(*_AREA).agg(
        expr("min_by(city, struct(-count, city)) AS expected_city")
    )

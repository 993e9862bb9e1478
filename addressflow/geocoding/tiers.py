"""Combine geocoders into a fallback chain, cheapest first."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from addressflow.geocoding.results import IS_ACCEPTED, Geocoder
from addressflow.operators.rows import last_per_key
from addressflow.schemas import PLACE_FIELDS
from addressflow.session import materialize


def tiered(geocoders: Sequence[Geocoder]) -> Geocoder:
    """Build a geocoder that runs ``geocoders`` in order on the addresses not yet accepted.

    All tiers must use the same place IDs. An address that no tier accepts gets the last tier's
    result, or ``retry`` if any tier returned it, so that an outage is not stored as a failure.
    """
    if not geocoders:
        raise ValueError("a load needs at least one geocoder")

    def geocode(addresses: DataFrame) -> DataFrame:
        results = []
        for tier, geocoder in enumerate(geocoders):
            addresses = materialize(addresses)
            geocoded = geocoder(addresses).select(
                "address_key", "outcome", *PLACE_FIELDS
            )
            results.append(materialize(geocoded.withColumn("tier", lit(tier))))
            addresses = addresses.join(
                results[-1].filter(IS_ACCEPTED), "address_key", "left_anti"
            )
        precedence = [IS_ACCEPTED, "outcome = 'retry'", "tier"]
        best_results = last_per_key(
            reduce(DataFrame.union, results), ["address_key"], precedence
        )
        return best_results.drop("tier")

    return geocode if len(geocoders) > 1 else geocoders[0]

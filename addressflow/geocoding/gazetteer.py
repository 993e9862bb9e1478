"""Geocode against a gazetteer: a table of known places whose text is already normalized."""

from collections.abc import Sequence
from functools import cached_property
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, struct

from addressflow.functions.address import (
    address_key,
    formatted_address,
    with_address_key,
)
from addressflow.geocoding.results import classify_results
from addressflow.operators.incremental import (
    is_small,
    prefilter_for_join,
    prefilter_by_batch,
)
from addressflow.operators.similarity import EditDistanceIndex
from addressflow.operators.skew import spread_join
from addressflow.schemas import ADDRESS_FIELDS, PLACE_FIELDS
from addressflow.session import materialize

# Blocking key for fuzzy matching. The scope is the postcode, or empty to match any postcode.
BLOCK = ("country", "city", "house_no", "scope")
# Street names are compared once per area rather than once per house number.
_AREA = ("country", "city", "scope")
_HOUSE = (*BLOCK, "known_street")
# Join keys that an address shares with every matching place, whether exact or fuzzy.
_SHARED = ("country", "city", "coalesce(house_no, '')")
# Smaller substitute for the address key. Like the key, it treats empty fields as null.
_ADDRESS = """struct(
    nullif(house_no, '') AS house_no, street, nullif(postcode, '') AS postcode, city, country
) AS address"""


class GazetteerGeocoder:
    """Matches unique addresses to known places exactly, falling back to a fuzzy street match.

    Only street names are indexed. The index is built on first use and reused for later batches.
    With a large gazetteer, only the places that a batch needs are shuffled, unless the batch is
    also large.
    """

    def __init__(self, gazetteer: DataFrame, max_distance: int = 2):
        self._gazetteer = gazetteer
        self._max_distance = max_distance
        self._places = (
            gazetteer.dropna(subset=["street", "city", "country"])
            .withColumns(
                {"address_key": address_key(), "formatted": formatted_address()}
            )
            .select(
                "address_key", *ADDRESS_FIELDS, struct(*PLACE_FIELDS).alias("place")
            )
        )

    def __call__(self, addresses: DataFrame) -> DataFrame:
        """Return one classified result per address, preferring any exact match to a fuzzy one."""
        addresses = addresses.selectExpr(_ADDRESS)
        return self._answers(
            addresses if is_small(self._gazetteer) else materialize(addresses)
        )

    def for_batch(self, addresses: DataFrame) -> tuple[Self, DataFrame]:
        """Return a geocoder covering every place that ``addresses`` can match, plus the batch."""
        places, addresses = prefilter_for_join(self._gazetteer, addresses, _SHARED)
        if places is self._gazetteer:
            return self, addresses
        return GazetteerGeocoder(places, self._max_distance), addresses

    def exact_candidates(self, addresses: DataFrame) -> DataFrame:
        """Return each address's exact matches on all five fields, or one ``no_match`` row."""
        keys = materialize(addresses.select("address_key"))
        hits = spread_join(
            self._places.select("address_key", "place"), keys, ["address_key"]
        )
        return _union_hits_and_misses(
            hits.withColumn("distance", lit(0)), self.unlisted(keys)
        )

    def fuzzy_candidates(self, addresses: DataFrame) -> DataFrame:
        """Return the fuzzy matches, or one ``no_match`` row, for each address with no exact match.

        A fuzzy match has the same country, city and house number, the same postcode if the address
        has one, and a street within ``max_distance`` edits.
        """
        misses = materialize(self.unlisted(addresses))
        similar = self._similar_streets(misses, "address_key").drop("street")
        hits = materialize(
            spread_join(self.scoped_places(), similar, _HOUSE).drop(*_HOUSE)
        )
        matched_keys = hits.select("address_key").distinct()
        return _union_hits_and_misses(
            hits, misses.join(matched_keys, "address_key", "left_anti")
        )

    def scoped_places(self) -> DataFrame:
        """Return each ``place`` with its ``known_street``, once per ``BLOCK`` it belongs to."""
        return self._places.filter("house_no IS NOT NULL").selectExpr(
            "country",
            "city",
            "house_no",
            "explode(array_distinct(array('', coalesce(postcode, '')))) AS scope",
            "street AS known_street",
            "place",
        )

    def streets(self) -> DataFrame:
        """Return the first ``place`` and the ``last_id`` per ``BLOCK`` and ``known_street``."""
        return _collapse_copies(self.scoped_places(), *_HOUSE)

    def unlisted(self, addresses: DataFrame) -> DataFrame:
        """Return the addresses that have no exact match."""
        known_keys = self._places.select("address_key").distinct()
        return addresses.join(known_keys, "address_key", "left_anti")

    def _answers(self, addresses: DataFrame) -> DataFrame:
        places = self._asked_for(
            self._places.selectExpr(_ADDRESS, "place"), addresses, ["address"]
        )
        joined = materialize(addresses.distinct().join(places, "address", "left"))
        exact = joined.filter("place IS NOT NULL").selectExpr(
            "address.*", "struct(0 AS distance, place) AS first", "last_id"
        )
        misses = joined.filter("place IS NULL").select("address.*")
        similar = self._similar_streets(misses).withColumn(
            "postcode", expr("nullif(scope, '')")
        )
        fuzzy = spread_join(
            similar, self._asked_for(self.scoped_places(), similar, _HOUSE), _HOUSE
        )
        candidates = misses.unionByName(fuzzy, allowMissingColumns=True)
        closest = candidates.groupBy(*ADDRESS_FIELDS).agg(
            expr(
                "min(struct(distance, place)) FILTER (WHERE place IS NOT NULL) AS first"
            ),
            expr("max(struct(-distance, last_id)).last_id AS last_id"),
        )
        # The min and max place_id among the closest candidates are enough to detect a tie.
        results = with_address_key(exact.unionByName(closest)).selectExpr(
            "address_key",
            "if(first IS NULL, 'no_match', 'ok') AS status",
            "size(array_distinct(array(first.place.place_id, last_id))) AS n_best",
            "first.place.*",
            "first.distance",
        )
        return classify_results(results).select(
            "address_key", "outcome", *PLACE_FIELDS, "distance"
        )

    def _asked_for(
        self, places: DataFrame, batch: DataFrame, keys: Sequence[str]
    ) -> DataFrame:
        """Deduplicate ``places`` by ``keys``, keeping at least those in a materialized batch."""
        filtered = (
            places
            if is_small(self._gazetteer)
            else prefilter_by_batch(places, batch, keys)
        )
        return _collapse_copies(filtered, *keys)

    @cached_property
    def _street_names(self) -> EditDistanceIndex:
        names = materialize(
            self.scoped_places().select(*_AREA, "known_street").distinct()
        )
        return EditDistanceIndex(names, _AREA, "known_street", self._max_distance)

    def _similar_streets(self, addresses: DataFrame, *extra_columns: str) -> DataFrame:
        """Match each address to similar street names in its area, ignoring the house number."""
        probes = with_scope(addresses).select(*extra_columns, *BLOCK, "street")
        return materialize(self._street_names.search(probes, "street"))


def with_scope(addresses: DataFrame) -> DataFrame:
    """Keep the addresses with a house number, which fuzzy matching requires, and add ``scope``."""
    eligible = addresses.filter("house_no IS NOT NULL")
    return eligible.withColumn("scope", expr("coalesce(postcode, '')"))


def _collapse_copies(places: DataFrame, *keys: str) -> DataFrame:
    """Return the first ``place`` and the ``last_id`` per key; differing ids mean several places."""
    return places.groupBy(*keys).agg(
        expr("min(place) AS place"), expr("max(place.place_id) AS last_id")
    )


def _union_hits_and_misses(hits: DataFrame, misses: DataFrame) -> DataFrame:
    return hits.selectExpr(
        "address_key", "'ok' AS status", "place.*", "distance"
    ).unionByName(
        misses.selectExpr("address_key", "'no_match' AS status"),
        allowMissingColumns=True,
    )

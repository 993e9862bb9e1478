"""A geocoder for loads that uses learnt edit costs where two unweighted edits are inconclusive."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from addressflow.geocoding.gazetteer import BLOCK, GazetteerGeocoder, with_scope
from addressflow.geocoding.results import classify_results
from addressflow.geocoding.weighted import cheapest_per_tile, street_tiles
from addressflow.learning.edit_costs import EditCosts
from addressflow.operators.rows import first_n_per_key
from addressflow.operators.skew import spread_join
from addressflow.schemas import PLACE_FIELDS
from addressflow.session import materialize

_ANSWER = ("address_key", "outcome", *PLACE_FIELDS)
# Tied exact matches are the same address under several ids, so edit costs cannot break the tie.
_IS_OPEN = "outcome = 'no_match' OR outcome = 'ambiguous' AND distance > 0"


class LearntGeocoder:
    """Wraps ``GazetteerGeocoder`` with a weighted second pass for unmatched or tied addresses.

    Each such address is matched to the lowest-cost street in its block, if that is within
    ``costs.limit``. Costs are negative log probabilities, so the result is ``ambiguous`` unless the
    best street is more than ``min_odds`` times as likely as the runner-up. All other results are
    unchanged, and only unresolved addresses are compared against a whole block.
    """

    def __init__(self, gazetteer: DataFrame, costs: EditCosts, min_odds: float = 10.0):
        if min_odds < 1:
            raise ValueError("min_odds must be at least 1")
        self._plain = GazetteerGeocoder(gazetteer)
        self._costs = costs
        self._margin = math.log(min_odds)

    def __call__(self, addresses: DataFrame) -> DataFrame:
        """Return one classified result for each of the unique ``addresses``."""
        addresses = materialize(addresses)
        baseline = materialize(self._plain(addresses))
        unresolved = addresses.join(
            baseline.filter(_IS_OPEN), "address_key", "left_semi"
        )
        rematched = materialize(
            self._weighed(*self._plain.for_batch(materialize(unresolved)))
        )
        unchanged = baseline.join(rematched, "address_key", "left_anti")
        return unchanged.select(*_ANSWER).union(rematched)

    def _weighed(self, places: GazetteerGeocoder, addresses: DataFrame) -> DataFrame:
        # A street above this cost can neither be the match nor make it ambiguous.
        max_cost = self._costs.limit + self._margin
        per_tile = cheapest_per_tile(
            addresses, street_tiles(places), self._costs, 2, max_cost
        )
        best_matches = (
            first_n_per_key(per_tile, ["address_key"], ["cost", "place_id"], 2)
            .groupBy("address_key")
            .agg(
                expr("min_by(place_id, rank) AS place_id"),
                expr("min(cost) AS cost"),
                expr(
                    f"count(*) > 1 AND max(cost) - min(cost) <= {self._margin}D AS contested"
                ),
            )
            .filter(col("cost") <= self._costs.limit)
        )
        blocks = with_scope(addresses).select("address_key", *BLOCK)
        streets = places.streets().withColumn("place_id", col("place.place_id"))
        matches = materialize(best_matches.join(blocks, "address_key"))
        results = spread_join(matches, streets, [*BLOCK, "place_id"]).selectExpr(
            "address_key",
            "'ok' AS status",
            "if(contested OR last_id <> place_id, 2, 1) AS n_best",
            "place.*",
        )
        return classify_results(results).select(*_ANSWER)

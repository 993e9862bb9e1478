"""Incremental load that reduces lookups by geocoding per building instead of per address variant.

Known and new source addresses are grouped by building. A building with no accepted result yet is
geocoded using its most frequent new variant. If a building's accepted results then agree on a
single place, its other new variants inherit that result. All remaining addresses are geocoded
individually, so grouping never leaves an address without a result.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from addressflow.cleaning.dedup import dedup_with_rejects
from addressflow.geocoding.results import IS_ACCEPTED, Geocoder
from addressflow.linking.buildings import with_buildings
from addressflow.operators.rows import first_per_key
from addressflow.operators.skew import spread_join
from addressflow.plans.load import LoadTables, publish_pending, record_results
from addressflow.schemas import PLACE_FIELDS
from addressflow.session import stage
from addressflow.sources.tables import Table

INHERITED = "address_key STRING, from_key STRING, run_id STRING"

_ANSWER = ("address_key", "outcome", *PLACE_FIELDS)


def load_by_building(
    raw: DataFrame,
    gazetteer: DataFrame,
    geocoder: Geocoder,
    tables: LoadTables,
    inherited: Table,
    run_id: str,
) -> DataFrame:
    """Run one building-level load and return the final table.

    An inherited result is only as accurate as the grouping and the result it was copied from, so
    the ``inherited`` table records its lineage for auditing. Lineage is written before the results,
    which are stored in a single write, so rerunning an interrupted load makes the same choices.
    Inheritance only publishes places that a lookup has accepted.
    """
    deduped = dedup_with_rejects(raw)
    tables.rejected.insert_absent(deduped.rejected, "source_id")
    addresses = with_buildings(deduped.addresses, gazetteer)
    stored = tables.results.read().selectExpr(*_ANSWER, "true AS is_stored")
    joined = stage(addresses.join(stored, "address_key", "left"))
    new = joined.filter("is_stored IS NULL")[addresses.columns]
    accepted = _accepted_results(joined)

    unresolved = spread_join(
        new, accepted.select("building").distinct(), ["building"], "left_anti"
    )
    representatives = stage(
        first_per_key(unresolved, ["building"], ["-n_records", "address_key"])
    )
    representative_results = _geocode_addresses(geocoder, representatives)

    places = _unanimous_places(
        accepted.union(_accepted_results(representative_results))
    )
    queried = representatives.selectExpr("building", "address_key AS speaker")
    pending = spread_join(new, queried, ["building"], "left").filter(
        "NOT speaker <=> address_key"
    )
    pending = stage(
        spread_join(pending.drop("speaker"), places, ["building"], "left", gauge=new)
    )
    fallback_results = _geocode_addresses(
        geocoder, pending.filter("origin IS NULL").drop("origin")
    )

    matched = pending.filter("origin IS NOT NULL")
    lineage = matched.selectExpr("address_key", "origin.address_key AS from_key")
    inherited.update(lineage.withColumn("run_id", lit(run_id)), "address_key")
    inherited_results = matched.select(
        "address_key", *(f"origin.{name}" for name in _ANSWER[1:])
    )
    lookup_results = representative_results.union(fallback_results).select(*_ANSWER)
    record_results(lookup_results.union(inherited_results), tables.results, run_id)
    publish_pending(tables.results, tables.final, run_id)
    return tables.final.read()


def _geocode_addresses(geocoder: Geocoder, addresses: DataFrame) -> DataFrame:
    results = geocoder(addresses).select(*_ANSWER)
    return stage(
        results.join(addresses.select("address_key", "building"), "address_key")
    )


def _accepted_results(results: DataFrame) -> DataFrame:
    return results.filter(f"{IS_ACCEPTED} AND place_id IS NOT NULL").select(
        "building", *_ANSWER
    )


def _unanimous_places(accepted: DataFrame) -> DataFrame:
    """Return buildings whose results agree on one place; ``origin`` is the lowest-keyed result."""
    buildings = accepted.groupBy("building").agg(
        expr(f"min(struct({', '.join(_ANSWER)})) AS origin"),
        expr("min(place_id) = max(place_id) AS agreed"),
    )
    return buildings.filter("agreed").drop("agreed")

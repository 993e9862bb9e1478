"""Jobs that refresh the result and final tables after gazetteer, provider or rule changes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, struct, when

from addressflow.cleaning.rules import apply_rules
from addressflow.functions.geo import distance_m, valid_position
from addressflow.geocoding.results import ACCEPTED_PLACE, IS_ACCEPTED, Geocoder
from addressflow.operators.incremental import find_new_rows
from addressflow.operators.rows import first_per_key
from addressflow.operators.skew import spread_join
from addressflow.plans.load import publish_run
from addressflow.session import materialize
from addressflow.sources.change_feeds import get_latest_changes
from addressflow.sources.tables import Table

KEY_MAPPING = """
    old_key STRING, new_key STRING, street STRING, country STRING, state STRING, place_id STRING"""


def regeocode_failures(
    addresses: DataFrame, geocoder: Geocoder, results: Table, final: Table, run_id: str
) -> DataFrame:
    """Retry the failed lookups among ``addresses`` and return their old and new outcomes.

    A stored row is replaced, and its place published, only if the new result is accepted.
    """
    failures = results.read().filter(f"NOT {IS_ACCEPTED}")
    failed_addresses = materialize(
        addresses.join(
            failures.selectExpr("address_key", "outcome AS old_outcome"), "address_key"
        )
    )
    new_results = materialize(
        geocoder(failed_addresses).withColumn("run_id", lit(run_id))
    )
    results.update(new_results.filter(IS_ACCEPTED), "address_key")
    publish_run(results, final, run_id)
    return failed_addresses.join(new_results, "address_key").selectExpr(
        "address_key", "old_outcome", "outcome AS new_outcome", *ACCEPTED_PLACE
    )


def refresh_stored_results(
    outcomes: DataFrame, results: Table, run_id: str, max_shift_m: float = 100
) -> DataFrame:
    """Update stored results where newer ``outcomes`` have drifted; return every compared row."""
    both_valid = valid_position() & valid_position("old.lat", "old.lon")
    drift_sql = f"""
        CASE WHEN outcome = 'retry' THEN 'unsettled'
             WHEN outcome <> old.outcome THEN 'outcome'
             WHEN place_id IS DISTINCT FROM old.place_id THEN 'place'
             WHEN shift_m > {max_shift_m} THEN 'moved'
             ELSE 'none'
        END"""
    compared = materialize(
        outcomes.join(
            results.read().selectExpr("address_key", "struct(*) AS old"), "address_key"
        )
        .withColumn(
            "shift_m", when(both_valid, distance_m("old.lat", "old.lon", "lat", "lon"))
        )
        .withColumns({"drift": expr(drift_sql), "run_id": lit(run_id)})
    )
    results.update(
        compared.filter("drift IN ('outcome', 'place', 'moved')"), "address_key"
    )
    return compared.selectExpr(
        "address_key",
        "old.outcome AS old_outcome",
        "outcome AS new_outcome",
        "shift_m",
        "drift",
    )


def change_effect() -> Column:
    """Classify a place as kept, updated or removed by its latest ``change``, which may be null."""
    is_address_upsert = expr("change.op = 'upsert' AND change.match_level = 'address'")
    return (
        when(expr("change IS NULL OR change.op = 'merge'"), "kept")
        .when(is_address_upsert & valid_position("change.lat", "change.lon"), "updated")
        .otherwise("removed")
    )


def refresh_final_places(changes: DataFrame, final: Table) -> DataFrame:
    """Apply gazetteer changes to the final table and return the ``effect`` on each place.

    Places that are deleted or no longer accurate are removed. Merged places keep their coordinates.
    Also run ``upkeep.retire_withdrawn_places``, or the next load will republish the removed places.
    """
    latest = materialize(
        get_latest_changes(changes).selectExpr("place_id", "struct(*) AS change")
    )
    new_coords = {
        axis: expr(
            f"CASE effect WHEN 'kept' THEN {axis} WHEN 'updated' THEN change.{axis} END"
        )
        for axis in ("lat", "lon")
    }

    def apply_changes(places: DataFrame, how: str) -> DataFrame:
        classified = places.join(latest, "place_id", how).withColumn(
            "effect", change_effect()
        )
        return classified.withColumns({"old": struct("lat", "lon"), **new_coords}).drop(
            "change"
        )

    published = final.read()
    affected = apply_changes(final.read_around(latest, "place_id"), "inner")
    changed = materialize(
        affected.filter("effect = 'removed' OR old <> struct(lat, lon)")
    )
    final.merge(
        updates=changed.filter("effect = 'updated'"), deletes=changed, key="place_id"
    )
    return apply_changes(published, "left").select("place_id", "effect", "lat", "lon")


def rekey_results(
    addresses: DataFrame,
    rules: DataFrame,
    results: Table,
    mapping_path: str,
    run_id: str,
) -> DataFrame:
    """Copy accepted results to the keys produced by new ``rules`` and return the key mapping.

    A new key's state is ``known`` if it is already stored, ``carried`` if one of its old keys has
    an accepted result, and ``lookup`` otherwise. The mapping is written first and writes to the
    result table are insert-only, so an interrupted run can be completed by rerunning it.
    """
    changed_keys = materialize(apply_rules(materialize(addresses), rules))
    stored = results.read()
    old_results = changed_keys.select("old_key", "new_key").join(
        stored.filter(IS_ACCEPTED).withColumnRenamed("address_key", "old_key"),
        "old_key",
    )
    reusable = materialize(first_per_key(old_results, ["new_key"], ["old_key"]))
    sources = stored.selectExpr(
        "address_key AS new_key", "'known' AS state", "place_id"
    )
    sources = sources.unionByName(
        reusable.selectExpr("new_key", "'carried' AS state", "place_id")
    )
    key_states = first_per_key(sources, ["new_key"], ["state = 'carried'"])
    mapping = Table(results.spark, mapping_path, KEY_MAPPING).replace(
        spread_join(changed_keys, key_states, ["new_key"], "left").fillna(
            {"state": "lookup"}
        )
    )
    rekeyed = reusable.withColumnRenamed("new_key", "address_key").withColumn(
        "run_id", lit(run_id)
    )
    results.insert_absent(rekeyed, "address_key")
    return mapping


def apply_place_redirects(
    redirects: DataFrame, results: Table, final: Table
) -> DataFrame:
    """Remap stored rows from merged place ids to their current ids and return the remapped rows.

    ``redirects`` is the output of ``resolve_place_redirects``. Final places that map to the same id
    are deduplicated, keeping the row that already had that id, or else the one with the smallest
    old id. Results are updated first so that no load can republish an old id if the job fails
    between the two writes.
    """
    id_map = materialize(
        redirects.filter("state = 'resolved'").select("place_id", "current_id")
    )
    remapped_results = materialize(spread_join(results.read(), id_map, ["place_id"]))
    results.update(
        remapped_results.withColumn("place_id", col("current_id")), "address_key"
    )

    published = final.read()
    remapped_places = materialize(
        final.read_around(id_map, "place_id").join(id_map, "place_id")
    )
    survivors = first_per_key(remapped_places, ["current_id"], ["place_id"])
    inserts = find_new_rows(
        survivors.withColumn("place_id", col("current_id")), published, "place_id"
    )
    final.merge(updates=materialize(inserts), deletes=remapped_places, key="place_id")

    ids = ("place_id AS old_place_id", "current_id AS new_place_id")
    report = remapped_results.selectExpr(
        "'results' AS table_name", "address_key AS row_key", *ids
    )
    return report.union(remapped_places.selectExpr("'final'", "place_id", *ids))

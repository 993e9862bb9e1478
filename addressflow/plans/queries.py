"""End-to-end jobs run against a dataset folder.

The dataset is never modified: jobs write to copies of its tables in the shared folder, and
provider calls are replayed from recorded responses.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from addressflow import schemas
from addressflow.cleaning.dedup import distinct_addresses
from addressflow.functions.address import key_digest
from addressflow.geocoding.adapters import recorded_provider
from addressflow.geocoding.gazetteer import GazetteerGeocoder
from addressflow.geocoding.learnt import LearntGeocoder
from addressflow.geocoding.provider import STAGED_CALLS, CallPolicy, ProviderGeocoder
from addressflow.geocoding.responses import provider_outcomes
from addressflow.geocoding.results import ACCEPTED_PLACE
from addressflow.geocoding.weighted import learn_costs
from addressflow.learning.queries import HELD_OUT_FROM
from addressflow.linking.redirects import resolve_place_redirects
from addressflow.operators.skew import spread_join
from addressflow.plans import (
    backfill,
    batch,
    by_building,
    changes,
    load,
    refresh,
    upkeep,
)
from addressflow.session import new_scratch_folder
from addressflow.sources.dataset import read_table, table_path
from addressflow.sources.queries import unpack_export_files
from addressflow.sources.tables import create_scratch_table, create_writable_copy

FAULTY_RUNS = ("2024-w27", "2024-w31")


def validate_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine unrepairable records and return every record with its reject reason, if any."""
    raw = read_table(spark, data_dir, "raw_addresses")
    return batch.quarantine_rejected(raw, new_scratch_folder(spark)).drop(
        "address_key", "address"
    )


def dedup_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run only the cleaning job, writing one row per distinct valid address."""
    return batch.write_unique_addresses(
        spark,
        table_path(data_dir, "raw_addresses"),
        new_scratch_folder(spark),
        new_scratch_folder(spark),
    )


def geocode_source_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every source record with its stored coordinates or the reason they are missing."""
    return batch.write_geocoded_records(
        read_table(spark, data_dir, "raw_addresses"),
        read_table(spark, data_dir, "geocode_results"),
        new_scratch_folder(spark),
    )


def geocode_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geocode the archived CSV and JSON exports and return the accurately matched places."""
    return batch.geocode_export_files(
        spark,
        unpack_export_files(spark, data_dir),
        table_path(data_dir, "gazetteer"),
        new_scratch_folder(spark),
    )


def record_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert completed provider lookups into the result table and return the new rows."""
    outcomes = provider_outcomes(read_table(spark, data_dir, "provider_responses"))
    results = create_writable_copy(spark, data_dir, "geocode_results")
    return load.record_results(outcomes, results, "record")


def append_final(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the accepted places an interrupted run left out of the final table."""
    final = create_writable_copy(spark, data_dir, "final_places")
    return load.append_final(
        read_table(spark, data_dir, "geocode_results"), final, "publish"
    )


def geocode_load_gazetteer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an end-to-end load against the gazetteer and return the final table."""
    return load.load_with_gazetteer(
        spark,
        table_path(data_dir, "raw_addresses"),
        table_path(data_dir, "gazetteer"),
        load.LoadTables.copied_from(spark, data_dir),
        "load",
    )


def geocode_load_provider(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an end-to-end load against the provider and return the final table."""
    return load.load_with_provider(
        spark,
        table_path(data_dir, "raw_addresses"),
        recorded_provider(read_table(spark, data_dir, "provider_responses")),
        CallPolicy.unlimited(spark),
        new_scratch_folder(spark),
        load.LoadTables.copied_from(spark, data_dir),
        "load",
    )


def geocode_load_repaired(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a load with all rules and repairs and return every record with its stored result."""
    tables = load.LoadTables.copied_from(spark, data_dir)
    records = load.load_with_repairs(
        read_table(spark, data_dir, "raw_addresses"),
        read_table(spark, data_dir, "address_rules"),
        read_table(spark, data_dir, "gazetteer"),
        tables,
        "repair",
    ).select("source_id", "reject_reason", key_digest())
    results = tables.results.read().select(
        key_digest(),
        "outcome",
        expr("run_id AS result_run_id"),
        expr(ACCEPTED_PLACE[0]),
    )
    stored = spread_join(results, tables.final.read(), ["place_id"], "left")
    return spread_join(records, stored, ["digest"], "left").selectExpr(
        "source_id",
        "lower(hex(digest)) AS address_key",
        "coalesce(reject_reason, outcome) AS state",
        *(
            "result_run_id",
            "place_id",
            "formatted",
            "lat",
            "lon",
            "run_id AS final_run_id",
        ),
    )


def geocode_load_tiered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a load with repairs and tiered geocoding, and return the new addresses.

    The paid provider is only called for addresses with no accepted gazetteer match.
    """
    tables = load.LoadTables.copied_from(spark, data_dir)
    staging = create_scratch_table(spark, STAGED_CALLS)
    gazetteer = read_table(spark, data_dir, "gazetteer")
    results_before = tables.results.read()
    provider = recorded_provider(read_table(spark, data_dir, "provider_responses"))
    provider_geocoder = ProviderGeocoder(
        provider, staging, "tiered", CallPolicy.unlimited(spark)
    )
    load.load_with_repairs(
        read_table(spark, data_dir, "raw_addresses"),
        read_table(spark, data_dir, "address_rules"),
        gazetteer,
        tables,
        "tiered",
        geocoders=[GazetteerGeocoder(gazetteer), provider_geocoder],
    )
    return load.lookup_report(tables, results_before, staging).selectExpr(
        "address_key",
        "if(n_calls = 0, 'gazetteer', 'provider') AS answered_by",
        "n_calls",
        "coalesce(outcome, 'retry') AS outcome",
        *("place_id", "formatted", "lat", "lon", "in_final"),
    )


def geocode_load_learnt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the results added by a load that also fuzzy-matches streets.

    Edit costs are learnt from the typos seen in manual reviews.
    """
    table_names = ("raw_addresses", "gazetteer", "match_reviews")
    raw, gazetteer, reviews = (
        read_table(spark, data_dir, name) for name in table_names
    )
    geocoder = LearntGeocoder(
        gazetteer, learn_costs(raw, gazetteer, reviews, HELD_OUT_FROM)
    )
    tables = load.LoadTables.copied_from(spark, data_dir)
    results_before = tables.results.read()
    load.geocode_load(raw, geocoder, tables, "learnt")
    return load.added_results(tables, results_before).drop("match_level", "run_id")


def geocode_load_by_building(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a load with one paid lookup per building and return the new addresses.

    All spelling variants of a building's address share that lookup.
    """
    tables = load.LoadTables.copied_from(spark, data_dir)
    staging = create_scratch_table(spark, STAGED_CALLS)
    results_before = tables.results.read()
    inherited = create_scratch_table(spark, by_building.INHERITED)
    provider = recorded_provider(read_table(spark, data_dir, "provider_responses"))
    by_building.load_by_building(
        read_table(spark, data_dir, "raw_addresses"),
        read_table(spark, data_dir, "gazetteer"),
        ProviderGeocoder(provider, staging, "buildings", CallPolicy.unlimited(spark)),
        tables,
        inherited,
        "buildings",
    )
    report = load.lookup_report(tables, results_before, staging)
    return report.join(inherited.read(), "address_key", "left").selectExpr(
        *("address_key", "from_key", "n_calls"),
        "coalesce(outcome, 'retry') AS outcome",
        *("place_id", "formatted", "lat", "lon", "in_final"),
    )


def resume_geocode_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop a load before it publishes, resume it, and return the rows added by both runs."""
    provider = recorded_provider(read_table(spark, data_dir, "provider_responses"))
    policy = CallPolicy.unlimited(spark)
    staging = create_scratch_table(spark, STAGED_CALLS)
    tables = load.LoadTables.copied_from(spark, data_dir)
    results_before = tables.results.read()
    final_before = tables.final.read()

    geocoder = ProviderGeocoder(provider, staging, "first", policy)
    load.settle_addresses(
        read_table(spark, data_dir, "raw_addresses"), geocoder, tables, "first"
    )
    source_path = table_path(data_dir, "raw_addresses")
    load.load_with_provider(
        spark, source_path, provider, policy, staging.path, tables, "second"
    )

    new_results = tables.results.read().join(results_before, "address_key", "left_anti")
    new_places = tables.final.read().join(final_before, "place_id", "left_anti")
    return new_results.selectExpr(
        "'results' AS table_name", "address_key AS row_key", "run_id", "outcome"
    ).union(new_places.selectExpr("'final'", "place_id", "run_id", "NULL"))


def backfill_monthly_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill empty result and final tables with one run per month, and return the run ledger."""
    folder = new_scratch_folder(spark)
    return backfill.backfill_monthly(
        read_table(spark, data_dir, "raw_addresses"),
        GazetteerGeocoder(read_table(spark, data_dir, "gazetteer")),
        load.LoadTables.at(
            spark, f"{folder}/results", f"{folder}/final", f"{folder}/rejected"
        ),
        f"{folder}/ledger",
    )


def merge_address_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge dispatcher edits into the source table and flag the records that need re-geocoding."""
    source = create_writable_copy(
        spark, data_dir, "raw_addresses", changes.EDITED_ADDRESSES
    )
    merged = changes.merge_address_edits(
        source, read_table(spark, data_dir, "address_edits")
    )
    return merged.select(
        "source_id", *schemas.TEXT_FIELDS, "account_id", "edited_at", "key_changed"
    )


def merge_gazetteer_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the change feed to the gazetteer and return the updated table."""
    gazetteer = create_writable_copy(
        spark, data_dir, "gazetteer", changes.CHANGED_GAZETTEER
    )
    change_feed = read_table(spark, data_dir, "gazetteer_changes")
    return changes.merge_gazetteer_changes(gazetteer, change_feed).drop("change_id")


def regeocode_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retry failed lookups against the updated gazetteer and update those that now resolve."""
    return refresh.regeocode_failures(
        distinct_addresses(read_table(spark, data_dir, "raw_addresses")),
        GazetteerGeocoder(merge_gazetteer_changes(spark, data_dir)),
        create_writable_copy(spark, data_dir, "geocode_results"),
        create_writable_copy(spark, data_dir, "final_places"),
        "redo",
    )


def refresh_stored_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare stored results with newer provider responses and update those that have drifted."""
    outcomes = provider_outcomes(read_table(spark, data_dir, "provider_responses"))
    results = create_writable_copy(spark, data_dir, "geocode_results")
    return refresh.refresh_stored_results(outcomes, results, "refresh")


def refresh_final_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply gazetteer updates and deletes to the final table; return the effect on each place."""
    return refresh.refresh_final_places(
        read_table(spark, data_dir, "gazetteer_changes"),
        create_writable_copy(spark, data_dir, "final_places"),
    )


def rekey_after_rule_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy stored results to their new keys under the proposed rules; return the key mapping."""
    return refresh.rekey_results(
        distinct_addresses(read_table(spark, data_dir, "raw_addresses")),
        read_table(spark, data_dir, "address_rules"),
        create_writable_copy(spark, data_dir, "geocode_results"),
        new_scratch_folder(spark),
        "rekey",
    )


def apply_place_redirects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remap merged place ids in the result and final tables and return the remapped rows."""
    return refresh.apply_place_redirects(
        resolve_place_redirects(read_table(spark, data_dir, "gazetteer_changes")),
        create_writable_copy(spark, data_dir, "geocode_results"),
        create_writable_copy(spark, data_dir, "final_places"),
    )


def retire_withdrawn_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retire results of deleted or degraded places, reload, and return the old and new results."""
    tables = load.LoadTables.copied_from(spark, data_dir)
    retired = upkeep.retire_withdrawn_places(
        read_table(spark, data_dir, "gazetteer_changes"),
        tables.results,
        tables.final,
        new_scratch_folder(spark),
    ).selectExpr("address_key", "place_id AS old_place_id", "reason")
    geocoder = GazetteerGeocoder(merge_gazetteer_changes(spark, data_dir))
    raw = read_table(spark, data_dir, "raw_addresses")
    final = load.geocode_load(raw, geocoder, tables, "load")

    published = final.selectExpr("place_id", "true AS in_final")
    stored = spread_join(tables.results.read(), published, ["place_id"], "left")
    return retired.join(stored, "address_key", "left").selectExpr(
        *retired.columns,
        "outcome AS new_outcome",
        "place_id AS new_place_id",
        "in_final IS NOT NULL AS in_final",
    )


def apply_review_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply manual reviews; return the confirmed, corrected, added or revoked results as stored."""
    results = create_writable_copy(spark, data_dir, "geocode_results")
    effects = upkeep.apply_review_decisions(
        read_table(spark, data_dir, "match_reviews"),
        read_table(spark, data_dir, "raw_addresses"),
        read_table(spark, data_dir, "gazetteer"),
        results,
        create_writable_copy(spark, data_dir, "final_places"),
        "review",
    )
    return effects.join(results.read(), "address_key").drop("formatted", "match_level")


def collapse_duplicate_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate final places; return each with its survivor and updated accepted result count."""
    results = create_writable_copy(spark, data_dir, "geocode_results")
    final = create_writable_copy(spark, data_dir, "final_places")
    groups = upkeep.collapse_duplicate_places(results, final, new_scratch_folder(spark))
    with_counts = groups.join(
        upkeep.count_accepted_per_place(results.read()), "place_id", "left"
    )
    return with_counts.fillna({"n_accepted": 0})


def purge_unused_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purge unreferenced addresses and return the before and after row counts per table and key."""
    results, responses, final = (
        create_writable_copy(spark, data_dir, name)
        for name in ("geocode_results", "provider_responses", "final_places")
    )

    def read_stored_keys(after: bool) -> DataFrame:
        calls = responses.read().select("response_id", "address_key").distinct()
        table_keys = [
            results.read().selectExpr(
                "'results' AS table_name", "address_key AS row_key"
            ),
            calls.selectExpr("'responses'", "address_key"),
            final.read().selectExpr("'final'", "place_id"),
        ]
        return reduce(DataFrame.union, table_keys).withColumn("after", lit(after))

    keys_before = read_stored_keys(after=False)
    upkeep.purge_unused_addresses(
        merge_address_edits(spark, data_dir), results, responses, final
    )
    return (
        keys_before.union(read_stored_keys(after=True))
        .groupBy("table_name", "row_key")
        .agg(
            expr("count_if(NOT after) AS n_before"), expr("count_if(after) AS n_after")
        )
    )


def roll_back_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll back ``FAULTY_RUNS``; return the effect on each row of the result and final tables."""
    results = create_writable_copy(spark, data_dir, "geocode_results")
    final = create_writable_copy(spark, data_dir, "final_places")
    keys = ["table_name", "row_key"]
    values = ["formatted", "lat", "lon", "run_id"]

    def read_stored_rows() -> DataFrame:
        lookups = results.read().selectExpr("'results'", "address_key", *values)
        places = final.read().selectExpr("'final'", "place_id", *values)
        return lookups.union(places).toDF(*keys, *values)

    rows_before = read_stored_rows().selectExpr(*keys, "run_id AS old_run_id")
    upkeep.roll_back_runs(FAULTY_RUNS, results, final, new_scratch_folder(spark))
    effect = "if(run_id IS NULL, 'removed', if(run_id = old_run_id, 'kept', 'republished')) effect"
    return rows_before.join(read_stored_rows(), keys, "left").selectExpr(
        *keys, effect, *values
    )

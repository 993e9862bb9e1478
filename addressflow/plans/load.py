"""Incremental load: clean, deduplicate, skip known addresses, geocode, store results, publish."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, expr, lit

from addressflow import schemas
from addressflow.cleaning.dedup import IS_VALID, DedupResult, dedup_with_rejects
from addressflow.cleaning.steps import DEFAULT_RULES, CleaningRules, key_addresses
from addressflow.functions.address import with_address_key
from addressflow.geocoding.adapters import Provider
from addressflow.geocoding.gazetteer import GazetteerGeocoder
from addressflow.geocoding.layout import DEFAULT_LAYOUT, ResponseLayout
from addressflow.geocoding.provider import STAGED_CALLS, CallPolicy, ProviderGeocoder
from addressflow.geocoding.rescue import repair_unaccepted
from addressflow.geocoding.results import (
    Geocoder,
    dedup_places,
    known_addresses,
    new_addresses,
)
from addressflow.geocoding.tiers import tiered
from addressflow.operators.incremental import is_small
from addressflow.operators.skew import spread_join
from addressflow.session import materialize
from addressflow.sources.dataset import read_addresses, read_with_schema
from addressflow.sources.tables import Table, create_scratch_table, create_writable_copy


def results_table(spark: SparkSession, path: str) -> Table:
    """Return the results table, partitioned by address key to avoid a shuffle on lookups."""
    return Table(spark, path, schemas.GEOCODE_RESULTS, partition_key="address_key")


def final_table(spark: SparkSession, path: str) -> Table:
    """Return the final table of accepted places."""
    return Table(spark, path, schemas.FINAL_PLACES, partition_key="place_id")


@dataclass(frozen=True)
class LoadTables:
    """Tables persisted across loads: geocoding results, accepted places and rejected records.

    All geocoders writing to the same set of tables must use the same place IDs.
    """

    results: Table
    final: Table
    rejected: Table

    @classmethod
    def at(cls, spark: SparkSession, results: str, final: str, rejected: str) -> Self:
        """Open the tables at the given paths. Tables that do not exist yet read as empty."""
        return cls(
            results_table(spark, results),
            final_table(spark, final),
            Table(spark, rejected, schemas.REJECTED_RECORDS),
        )

    @classmethod
    def copied_from(cls, spark: SparkSession, data_dir: str) -> Self:
        """Make writable copies of a dataset's results and final tables in the shared directory."""
        return cls(
            create_writable_copy(spark, data_dir, "geocode_results"),
            create_writable_copy(spark, data_dir, "final_places"),
            create_scratch_table(spark, schemas.REJECTED_RECORDS),
        )


def record_results(outcomes: DataFrame, results: Table, run_id: str) -> DataFrame:
    """Insert non-retry outcomes for addresses with no stored result; return the inserted rows."""
    completed = outcomes.filter("outcome <> 'retry'").withColumn("run_id", lit(run_id))
    return results.insert_absent(completed, "address_key")


def append_final(results: DataFrame, final: Table, run_id: str) -> DataFrame:
    """Insert accepted places missing from the final table; return the inserted rows."""
    places = dedup_places(results).withColumn("run_id", lit(run_id))
    return final.insert_absent(places, "place_id")


def publish_run(results: Table, final: Table, run_id: str) -> DataFrame:
    """Apply ``append_final`` to a single run's results to avoid reading those of other runs."""
    return append_final(results.read().filter(col("run_id") == run_id), final, run_id)


def publish_pending(results: Table, final: Table, run_id: str) -> DataFrame:
    """Apply ``append_final`` to the whole results table, reading incrementally where possible.

    A checkpoint in the final table's ``_published`` directory stores both table versions as of the
    last complete publish. If the final table has only had appends since then, older results are
    already published and are skipped. The checkpoint is written last, so an interruption only
    causes the next call to read more data.
    """
    if is_small(pending := results.read()):
        return append_final(pending, final, run_id)
    checkpoints = Table(
        final.spark, f"{final.path}/_published", "results STRING, final STRING"
    )
    last_checkpoint = checkpoints.read().first()
    if last_checkpoint and final.only_grew_since(last_checkpoint.final):
        pending = results.read_since(last_checkpoint.results)
    inserted = append_final(pending, final, run_id)
    if (versions := (results.version(), final.version())) != last_checkpoint:
        checkpoints.replace(
            final.spark.sql(
                "SELECT string(?) AS results, string(?) AS final", [*versions]
            )
        )
    return inserted


def retry_failed_lookups(
    retry_queue: Table, geocoder: ProviderGeocoder, results: Table, final: Table
) -> DataFrame:
    """Retry each ``address_key`` and ``query`` in ``retry_queue``; return the rows still queued.

    Streaming loads queue their failed lookups because those addresses may never arrive again. Run
    this while the stream is stopped, with a new ``run_id`` for each attempt. An address is removed
    from the queue only after this or another job has stored and published its result.
    """
    requests = retry_queue.read().select("address_key", "query")
    responses = geocoder.look_up(new_addresses(requests, results.read()))
    record_results(geocoder.judge(responses), results, geocoder.run_id)
    publish_pending(results, final, geocoder.run_id)
    completed_keys = known_addresses(requests, results.read()).select("address_key")
    return retry_queue.delete(materialize(completed_keys), "address_key")


def settle_addresses(
    raw: DataFrame,
    geocoder: Geocoder,
    tables: LoadTables,
    run_id: str,
    rules: CleaningRules = DEFAULT_RULES,
) -> DedupResult:
    """Quarantine rejected records, geocode new addresses and store results, without publishing."""
    deduped = dedup_with_rejects(raw, rules)
    _geocode_new_addresses(deduped, geocoder, tables, run_id)
    return deduped


def geocode_load(
    raw: DataFrame,
    geocoder: Geocoder,
    tables: LoadTables,
    run_id: str,
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Run one incremental load and return the final table.

    Publishing reads from the stored results table, so it also completes any earlier run that was
    interrupted before publishing.
    """
    settle_addresses(raw, geocoder, tables, run_id, rules)
    publish_pending(tables.results, tables.final, run_id)
    return tables.final.read()


def load_with_gazetteer(
    spark: SparkSession,
    source_path: str,
    gazetteer_path: str,
    tables: LoadTables,
    run_id: str,
) -> DataFrame:
    """Run a load from a Parquet source, geocoding against a gazetteer of known places."""
    geocoder = GazetteerGeocoder(
        read_with_schema(spark, gazetteer_path, schemas.GAZETTEER)
    )
    return geocode_load(read_addresses(spark, source_path), geocoder, tables, run_id)


def load_with_repairs(
    raw: DataFrame,
    rules: DataFrame,
    gazetteer: DataFrame,
    tables: LoadTables,
    run_id: str,
    geocoders: Sequence[Geocoder] | None = None,
) -> DataFrame:
    """Run a load after applying ``rules`` and all ``gazetteer``-based address repairs.

    Records whose key was accepted by an earlier run are left unchanged. The rest are repaired, then
    rejected or geocoded. The ``geocoders`` are tried in order until one accepts; by default only
    the gazetteer is used. Returns each ``source_id`` with its ``address_key`` or ``reject_reason``.
    """
    geocoder = GazetteerGeocoder(gazetteer) if geocoders is None else tiered(geocoders)
    previous = tables.results.read().filter(col("run_id") != run_id)
    repaired = repair_unaccepted(raw, previous, gazetteer, rules).drop(
        "spelling_no", "address_key"
    )
    variants = materialize(
        repaired.withColumn("typed", expr(f"if({IS_VALID}, NULL, typed)"))
    )
    records = key_addresses(variants).withColumn("source_id", explode("source_ids"))
    addresses = variants.filter(IS_VALID).select(*schemas.ADDRESS_FIELDS).distinct()
    deduped = DedupResult(
        with_address_key(addresses),
        records.filter(f"NOT {IS_VALID}").select(
            "source_id", "typed.*", "reject_reason"
        ),
    )
    _geocode_new_addresses(deduped, geocoder, tables, run_id)
    publish_pending(tables.results, tables.final, run_id)
    return records.select("source_id", "address_key", "reject_reason")


def load_with_provider(
    spark: SparkSession,
    source_path: str,
    provider: Provider,
    policy: CallPolicy,
    staging_path: str,
    tables: LoadTables,
    run_id: str,
    layout: ResponseLayout = DEFAULT_LAYOUT,
) -> DataFrame:
    """Run a load from a Parquet source, geocoding with a provider and staging its responses."""
    staging = Table(spark, staging_path, STAGED_CALLS)
    geocoder = ProviderGeocoder(provider, staging, run_id, policy, layout)
    return geocode_load(read_addresses(spark, source_path), geocoder, tables, run_id)


def added_results(tables: LoadTables, previous_results: DataFrame) -> DataFrame:
    """Return results not in ``previous_results``, with ``in_final`` flagging published places."""
    stored = tables.results.read()
    added = stored.join(previous_results, "address_key", "left_anti")
    published = tables.final.read().selectExpr("place_id", "true AS in_final")
    joined = spread_join(added, published, ["place_id"], "left", gauge=stored)
    return joined.select(*stored.columns, "in_final").fillna({"in_final": False})


def lookup_report(
    tables: LoadTables, previous_results: DataFrame, staging: Table
) -> DataFrame:
    """Return one row per address that has staged calls or a result not in ``previous_results``.

    Each row includes ``n_calls``, the result columns (null if absent) and the ``in_final`` flag.
    """
    call_counts = (
        staging.read().groupBy("address_key").agg(expr("int(count(*)) AS n_calls"))
    )
    added = added_results(tables, previous_results)
    return added.join(call_counts, "address_key", "full").fillna(
        {"n_calls": 0, "in_final": False}
    )


def _geocode_new_addresses(
    source: DedupResult, geocoder: Geocoder, tables: LoadTables, run_id: str
) -> None:
    tables.rejected.insert_absent(source.rejected, "source_id")
    pending = new_addresses(source.addresses.drop("address_key"), tables.results.read())
    record_results(geocoder(pending), tables.results, run_id)

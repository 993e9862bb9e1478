"""Queries that run the streaming jobs on a dataset folder by replaying its tables as streams."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from addressflow.geocoding.adapters import recorded_provider
from addressflow.geocoding.gazetteer import GazetteerGeocoder
from addressflow.geocoding.provider import STAGED_CALLS, CallPolicy, ProviderGeocoder
from addressflow.geocoding.results import Geocoder
from addressflow.operators.skew import spread_join
from addressflow.plans.load import LoadTables, lookup_report
from addressflow.session import new_scratch_folder
from addressflow.sources.dataset import read_table
from addressflow.sources.tables import create_scratch_table
from addressflow.streaming import addresses, alerts, lookups
from addressflow.streaming.feeds import drain, replay_as_stream
from addressflow.streaming.retries import GIVEN_UP, RetryingLoad


def stream_geocode_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the results added by the streaming load and whether each place is published."""
    tables = LoadTables.copied_from(spark, data_dir)
    results_before = tables.results.read()
    records = replay_as_stream(read_table(spark, data_dir, "raw_addresses"))
    geocoder = GazetteerGeocoder(read_table(spark, data_dir, "gazetteer"))
    drain(
        addresses.load_continuously(records, geocoder, tables),
        new_scratch_folder(spark),
    )

    results_after = tables.results.read()
    new_results = results_after.join(results_before, "address_key", "left_anti")
    published = tables.final.read().selectExpr("place_id", "true AS in_final")
    return spread_join(
        new_results, published, ["place_id"], "left", gauge=results_after
    ).selectExpr(
        "address_key",
        "outcome",
        "place_id",
        "lat",
        "lon",
        "in_final IS NOT NULL AS in_final",
    )


def stream_geocode_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the call count and result for each new address after all retries have finished."""
    return _load_with_retries(spark, data_dir, max_calls=5)


def stream_geocode_tiered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geocode new addresses, using the paid provider only when no gazetteer match is accepted."""
    gazetteer = GazetteerGeocoder(read_table(spark, data_dir, "gazetteer"))
    return _load_with_retries(spark, data_dir, max_calls=2, free=gazetteer)


def stream_new_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lookup queue built from incoming records, with one row per new address."""
    queue = addresses.queue_table(spark, new_scratch_folder(spark))
    records = replay_as_stream(read_table(spark, data_dir, "raw_addresses"))
    results = read_table(spark, data_dir, "geocode_results")
    drain(
        addresses.queue_new_addresses(records, results, queue),
        new_scratch_folder(spark),
    )
    return queue.read()


def stream_daily_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running daily counts of on-time, rejected and late records per country."""
    counts = addresses.daily_counts_table(spark, new_scratch_folder(spark))
    records = replay_as_stream(read_table(spark, data_dir, "raw_addresses"))
    drain(addresses.count_daily_quality(records, counts), new_scratch_folder(spark))
    return counts.read()


def stream_address_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current position of each corrected record, handling late and duplicate edits."""
    positions = addresses.corrections_table(spark, new_scratch_folder(spark))
    edits = replay_as_stream(read_table(spark, data_dir, "address_edits"))
    geocoder = GazetteerGeocoder(read_table(spark, data_dir, "gazetteer"))
    drain(
        addresses.geocode_corrections(edits, geocoder, positions),
        new_scratch_folder(spark),
    )
    return positions.read().drop("edited_at")


def stream_lookup_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lookup status and call counts for each address."""
    call_log = lookups.call_log_table(spark, new_scratch_folder(spark))
    status = lookups.status_table(spark, new_scratch_folder(spark))
    responses = replay_as_stream(read_table(spark, data_dir, "provider_responses"))
    drain(
        lookups.track_lookup_status(responses, call_log, status),
        new_scratch_folder(spark),
    )
    return status.read()


def stream_far_stop_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the record and visit streams and return alerts for visits far from their geocode."""
    alerts_sink = alerts.alerts_table(spark, new_scratch_folder(spark))
    matched_visits = alerts.join_records_to_visits(
        replay_as_stream(read_table(spark, data_dir, "raw_addresses")),
        replay_as_stream(read_table(spark, data_dir, "stop_visits")),
    )
    results = read_table(spark, data_dir, "geocode_results")
    drain(
        alerts.alert_far_stops(matched_visits, results, alerts_sink),
        new_scratch_folder(spark),
    )
    return alerts_sink.read()


def _load_with_retries(
    spark: SparkSession, data_dir: str, max_calls: int, free: Geocoder | None = None
) -> DataFrame:
    tables = LoadTables.copied_from(spark, data_dir)
    staging = create_scratch_table(spark, STAGED_CALLS)
    results_before = tables.results.read()
    provider = recorded_provider(read_table(spark, data_dir, "provider_responses"))
    policy = replace(CallPolicy.unlimited(spark), max_calls=max_calls, first_wait_s=0.1)
    geocoder = ProviderGeocoder(provider, staging, "stream", policy)
    load = RetryingLoad(geocoder, tables, create_scratch_table(spark, GIVEN_UP), free)
    records = replay_as_stream(read_table(spark, data_dir, "raw_addresses"))
    load.drain(records, new_scratch_folder(spark), every_s=0.1)
    return lookup_report(tables, results_before, staging).selectExpr(
        "address_key",
        "n_calls",
        "coalesce(outcome, 'given_up') AS outcome",
        *("place_id", "lat", "lon", "in_final"),
    )

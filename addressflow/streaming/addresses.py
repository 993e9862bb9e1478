"""Streaming jobs for incoming address records and their corrections."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import DataStreamWriter

from addressflow.cleaning.dedup import IS_VALID, distinct_addresses
from addressflow.cleaning.steps import prepare_addresses
from addressflow.geocoding.responses import build_requests
from addressflow.geocoding.results import (
    ACCEPTED_PLACE,
    Geocoder,
    new_addresses,
    with_geocode_results,
)
from addressflow.plans.load import (
    LoadTables,
    publish_pending,
    publish_run,
    settle_addresses,
)
from addressflow.sources.change_feeds import EDIT_VERSION, get_latest_edits
from addressflow.sources.tables import Table, UpsertTable
from addressflow.streaming.state import deduplicate_stream


def queue_table(spark: SparkSession, path: str) -> Table:
    """Return a request queue table for ``queue_new_addresses`` or ``load_continuously``."""
    return Table(spark, path, "address_key STRING, query STRING")


def daily_counts_table(spark: SparkSession, path: str) -> UpsertTable:
    """Return the ``count_daily_quality`` sink. Counts only grow, so they act as the row version."""
    schema = "seen_date DATE, country STRING, n_on_time BIGINT, n_rejected BIGINT, n_late BIGINT"
    return UpsertTable(
        spark, path, schema, ("seen_date", "country"), ("n_on_time", "n_late")
    )


def corrections_table(spark: SparkSession, path: str) -> UpsertTable:
    """Return the sink table for ``geocode_corrections``."""
    schema = """
        source_id BIGINT, edit_id BIGINT, edited_at TIMESTAMP_NTZ, state STRING, place_id STRING,
        lat DOUBLE, lon DOUBLE"""
    return UpsertTable(spark, path, schema, ("source_id",), EDIT_VERSION)


def load_continuously(
    records: DataFrame,
    geocoder: Geocoder,
    tables: LoadTables,
    run_name: str = "stream",
    unsettled: Table | None = None,
) -> DataStreamWriter:
    """Run the load on every micro-batch, making each batch's results available to the next.

    The first batch also publishes any unpublished results from earlier runs. Addresses whose lookup
    fails are written to ``unsettled``, a ``queue_table``, for ``retry_failed_lookups`` to process.
    Use ``RetryingLoad`` instead to retry provider calls while the stream is running.
    """

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        run_id = f"{run_name}-{batch_id}"
        source = settle_addresses(batch, geocoder, tables, run_id)
        if unsettled:
            failed = new_addresses(source.addresses, tables.results.read())
            unsettled.insert_absent(build_requests(failed), "address_key")
        if batch_id == 0:
            publish_pending(tables.results, tables.final, run_id)
        else:
            publish_run(tables.results, tables.final, run_id)

    return records.writeStream.foreachBatch(load_batch)


def queue_new_addresses(
    records: DataFrame, results: DataFrame, queue: Table
) -> DataStreamWriter:
    """Append exactly one request to ``queue`` for each address that has no stored result.

    Requests are deduplicated against the queue itself. Streaming deduplication would store the keys
    again in the state store and shuffle all records for a hot key to one task.
    """

    def enqueue_batch(batch: DataFrame, _batch_id: int) -> None:
        unknown_addresses = new_addresses(distinct_addresses(batch), results)
        queue.insert_absent(build_requests(unknown_addresses), "address_key")

    return records.writeStream.foreachBatch(enqueue_batch)


def count_daily_quality(
    records: DataFrame,
    counts: UpsertTable,
    late_after_hours: int = 48,
    max_delay: str | None = None,
) -> DataStreamWriter:
    """Maintain counts of on-time, rejected and late records by entry date and country.

    Duplicate records are counted once; see ``deduplicate_stream`` for ``max_delay``.
    """
    quality_flags = prepare_addresses(records.filter("seen_at IS NOT NULL")).selectExpr(
        "source_id",
        "seen_at",
        "date(seen_at) AS seen_date",
        "coalesce(country, 'missing') AS country",
        f"received_at > seen_at + INTERVAL {late_after_hours} HOURS AS late",
        f"{IS_VALID} AS valid",
    )
    totals = (
        deduplicate_stream(quality_flags, "source_id", "seen_at", max_delay)
        .groupBy("seen_date", "country")
        .agg(
            expr("count_if(NOT late) AS n_on_time"),
            expr("count_if(NOT late AND NOT valid) AS n_rejected"),
            expr("count_if(late) AS n_late"),
        )
    )
    writer = totals.writeStream.outputMode("update")
    return writer.foreachBatch(lambda batch, _batch_id: counts.upsert(batch))


def geocode_corrections(
    edits: DataFrame, geocoder: Geocoder, positions: UpsertTable
) -> DataStreamWriter:
    """Upsert the state and position of each corrected record.

    Rows are versioned by edit and deletes are stored as tombstones, so a late-arriving older edit
    cannot overwrite a newer one or restore a deleted record.
    """

    def upsert_corrections(batch: DataFrame, _batch_id: int) -> None:
        latest_edits = prepare_addresses(get_latest_edits(batch)).withColumn(
            "address_key", expr("if(op = 'upsert', address_key, NULL)")
        )
        geocoded = with_geocode_results(latest_edits, geocoder)
        state_sql = "if(op = 'delete', 'deleted', state) AS state"
        positions.upsert(
            geocoded.selectExpr("source_id", *EDIT_VERSION, state_sql, *ACCEPTED_PLACE)
        )

    return edits.writeStream.foreachBatch(upsert_corrections)

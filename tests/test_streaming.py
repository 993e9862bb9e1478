"""Test streaming jobs with restarts, replayed micro-batches and late-arriving data."""

from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import spark_partition_id

from addressflow import schemas
from addressflow.cleaning.dedup import distinct_addresses
from addressflow.geocoding.gazetteer import GazetteerGeocoder
from addressflow.sources.tables import Table
from addressflow.streaming import addresses, alerts, lookups
from addressflow.streaming.feeds import drain
from tests.helpers import FileFeed, frame, rows_of
from tests.town import JANUARY, place, record


def timestamp_at_hour(hour):
    return JANUARY + timedelta(hours=hour)


@pytest.fixture
def records(spark, tmp_path):
    return FileFeed(spark, tmp_path / "records", schemas.RAW_ADDRESSES)


@pytest.fixture(scope="module")
def geocoder(spark):
    return GazetteerGeocoder(
        frame(spark, schemas.GAZETTEER, [place("a", "1", "MILL ROAD")])
    )


@pytest.fixture
def run(tmp_path, monkeypatch):
    """Return a runner that drains a job, failing once after a write so Spark replays the batch."""
    original_append = Table.append

    def append_then_fail(table, rows):
        original_append(table, rows)
        raise InterruptedError

    def fail_and_restart(job):
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="Interr"
        ):
            patch.setattr(Table, "append", append_then_fail)
            drain(job, str(tmp_path / "checkpoint"))
        drain(job, str(tmp_path / "checkpoint"))

    return fail_and_restart


def test_resolved_address_is_reused_in_next_batch(records, geocoder, tables, run):
    job = addresses.load_continuously(records.stream, geocoder, tables)
    records.send(record(1, "1 Mill Rd"), record(2, None))
    run(job)
    records.send(record(2, None), record(3, "mill road 1"), record(4, "1 Mil Road"))
    run(job)
    results = rows_of(tables.results.read(), "place_id", "run_id")
    assert results == [("a", "stream-0"), ("a", "stream-1")]
    assert rows_of(tables.final.read(), "place_id", "run_id") == [("a", "stream-0")]
    assert rows_of(tables.rejected.read(), "source_id") == [(2,)]


def test_queue_deduplicates_addresses(spark, tmp_path, records, tables, run):
    queue_table = addresses.queue_table(spark, str(tmp_path / "queue"))
    job = addresses.queue_new_addresses(
        records.stream, tables.results.read(), queue_table
    )
    for source_id, line in enumerate(("1 Mill Rd", "MILL ROAD 1")):
        records.send(record(source_id, line), record(9, "n/a"))
        run(job)
    assert rows_of(queue_table.read(), "query") == [
        ("1+MILL+ROAD%2C+00950+TINKOND%2C+AVERLAND",)
    ]


@pytest.mark.parametrize("max_delay", [None, "30 days"])
def test_daily_counts_deduplicate_records(spark, tmp_path, records, run, max_delay):
    counts_table = addresses.daily_counts_table(spark, str(tmp_path / "counts"))
    job = addresses.count_daily_quality(
        records.stream, counts_table, max_delay=max_delay
    )
    records.send(record(1, "1 Mill Rd"), (*record(2, None)[:-1], timestamp_at_hour(48)))
    run(job)
    records.send(
        record(1, "1 Mill Rd"), (*record(3, None)[:-1], timestamp_at_hour(48.01))
    )
    run(job)
    assert rows_of(counts_table.read()) == [(JANUARY.date(), "AVERLAND", 2, 1, 1)]


def test_late_edit_does_not_override_newer_upsert_or_delete(
    spark, tmp_path, geocoder, run
):
    edits = FileFeed(spark, tmp_path / "edits", schemas.ADDRESS_EDITS)
    corrections_table = addresses.corrections_table(spark, str(tmp_path / "positions"))
    job = addresses.geocode_corrections(edits.stream, geocoder, corrections_table)
    valid_address = record(0, "1 Mill Rd")[1:5]
    invalid_address = record(0, None)[1:5]
    edits.send(
        (1, 1, "upsert", *valid_address, timestamp_at_hour(5)),
        (2, 2, "delete", *valid_address, timestamp_at_hour(5)),
    )
    run(job)
    edits.send(
        (3, 1, "upsert", *invalid_address, timestamp_at_hour(4)),
        (4, 2, "upsert", *valid_address, timestamp_at_hour(4)),
    )
    run(job)
    assert rows_of(corrections_table.read(), "source_id", "state", "place_id") == [
        (1, "accepted", "a"),
        (2, "deleted", None),
    ]


def test_late_response_updates_lookup_status(spark, tmp_path, run):
    responses = FileFeed(spark, tmp_path / "responses", schemas.PROVIDER_RESPONSES)
    status_table = lookups.status_table(spark, str(tmp_path / "status"))
    call_log_table = lookups.call_log_table(spark, str(tmp_path / "log"))
    job = lookups.track_lookup_status(responses.stream, call_log_table, status_table)
    failures = [(n, "k", None, 1, timestamp_at_hour(n)) for n in (1, 3, 4)]
    responses.send(*failures)
    run(job)
    assert rows_of(status_table.read()) == [
        ("k", 3, timestamp_at_hour(1), None, 3, "stuck")
    ]
    responses.send(
        failures[0], (2, "k", '{"status":"no_match"}', 1, timestamp_at_hour(3))
    )
    run(job)
    assert rows_of(status_table.read()) == [
        ("k", 4, timestamp_at_hour(1), timestamp_at_hour(3), 1, "settled")
    ]


@pytest.mark.parametrize("max_delay", [None, "30 days"])
def test_stream_join_is_independent_of_arrival_order(
    spark, tmp_path, records, geocoder, run, max_delay
):
    visits = FileFeed(spark, tmp_path / "visits", schemas.STOP_VISITS)
    known_addresses_df = frame(spark, schemas.RAW_ADDRESSES, [record(0, "1 Mill Rd")])
    alerts_table = alerts.alerts_table(spark, str(tmp_path / "alerts"))
    joined_df = alerts.join_records_to_visits(
        records.stream, visits.stream, max_delay=max_delay
    )
    job = alerts.alert_far_stops(
        joined_df, geocoder(distinct_addresses(known_addresses_df)), alerts_table
    )

    def make_far_visit(visit_id, source_id, offset_hours):
        return visit_id, 1, source_id, 50.1, -27.0, timestamp_at_hour(offset_hours)

    records.send(record(1, "1 Mill Rd"))
    visits.send(make_far_visit(10, 1, 0), make_far_visit(20, 2, 5))
    run(job)
    records.send(record(1, "1 Mill Rd"), record(2, "1 Mill Rd"))
    visits.send(
        make_far_visit(10, 1, 0),
        make_far_visit(11, 1, 72),
        make_far_visit(12, 1, 72.01),
        make_far_visit(13, 1, -0.01),
    )
    run(job)
    assert rows_of(alerts_table.read(), "visit_id") == [(10,), (11,), (20,)]


def test_stream_join_spreads_hot_key_across_partitions_and_uses_rocksdb(
    spark, tmp_path
):
    new_session = spark.newSession()
    records = FileFeed(new_session, tmp_path / "records", schemas.RAW_ADDRESSES)
    visits = FileFeed(new_session, tmp_path / "visits", schemas.STOP_VISITS)
    records.send(record(1, "1 Mill Rd"))
    visits.send(*((n, 1, 1, 50.1, -27.0, timestamp_at_hour(1)) for n in range(400)))
    joined_df = alerts.join_records_to_visits(records.stream, visits.stream, lanes=16)
    partition_ids = []
    job = joined_df.select(spark_partition_id()).writeStream.foreachBatch(
        lambda batch_df, _: partition_ids.extend(rows_of(batch_df))
    )
    query = job.trigger(availableNow=True).start(
        checkpointLocation=str(tmp_path / "progress")
    )
    query.awaitTermination()

    assert (
        len(partition_ids) == 400
        and max(map(partition_ids.count, set(partition_ids))) < 200
    )
    state_operators = query.lastProgress.stateOperators
    assert sorted(operator.numRowsTotal for operator in state_operators) == [
        1,
        400 + 16,
    ]
    assert all(
        any("rocksdb" in name for name in operator.customMetrics)
        for operator in state_operators
    )


def test_stream_join_stores_one_state_row_per_record_and_hourly_visit_bucket(
    spark, tmp_path, records
):
    visits = FileFeed(spark, tmp_path / "visits", schemas.STOP_VISITS)
    records.send(record(1, "1 Mill Rd", timestamp_at_hour(0.5)), record(2, "2 Mill Rd"))
    visits.send(
        *(
            (n, 1, 1, 50.1, -27.0, timestamp_at_hour(0.75 if n % 2 else 0.25))
            for n in range(400)
        )
    )
    joined_df = alerts.join_records_to_visits(records.stream, visits.stream)
    visit_ids = []
    job = joined_df.writeStream.foreachBatch(
        lambda batch_df, _: visit_ids.extend(rows_of(batch_df, "visit_id"))
    )
    query = job.trigger(availableNow=True).start(
        checkpointLocation=str(tmp_path / "progress")
    )
    query.awaitTermination()

    assert visit_ids == [(n,) for n in range(1, 400, 2)]
    assert sorted(
        operator.numRowsTotal for operator in query.lastProgress.stateOperators
    ) == [2, 2 + 1]

"""Tests for the streaming load with automatic retries. Provider responses are synthetic."""

import json
import math
import time
from collections import defaultdict
from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException

from addressflow import schemas
from addressflow.geocoding.adapters import Provider, ProviderResponse
from addressflow.geocoding.gazetteer import GazetteerGeocoder
from addressflow.geocoding.provider import STAGED_CALLS, CallPolicy, ProviderGeocoder
from addressflow.plans.load import retry_failed_lookups
from addressflow.sources.tables import Table
from addressflow.streaming import retries
from addressflow.streaming.addresses import load_continuously, queue_table
from addressflow.streaming.feeds import drain
from addressflow.streaming.retries import GIVEN_UP, RetryingLoad
from tests.helpers import FileFeed, spy_on, frame, rows_of
from tests.town import key_of, place, record


@pytest.fixture
def records(spark, tmp_path):
    return FileFeed(spark, tmp_path / "records", schemas.RAW_ADDRESSES)


@pytest.fixture
def load_with(spark, tables, tmp_path):
    """Return a load factory whose provider logs calls and throttles house n until its nth call."""
    log_path = tmp_path / "calls.log"

    def call(request):
        house = int(request["query"].partition("+")[0])
        with log_path.open("a") as log_file:
            log_file.write(f"{house} {time.time()}\n")
        if request["call_no"] < house:
            return ProviderResponse("slow down", 429)
        hit = {
            "place_id": f"p{house}",
            "match_level": "address",
            "distance": 0,
            "lat": 1,
            "lon": 2,
        }
        return json.dumps({"status": "ok", "candidates": [hit]})

    def build_load(**policy):
        staging = Table(spark, str(tmp_path / "staging"), STAGED_CALLS)
        geocoder = ProviderGeocoder(
            Provider(call), staging, "s", CallPolicy(math.inf, 1, **policy)
        )
        return RetryingLoad(
            geocoder, tables, Table(spark, str(tmp_path / "given_up"), GIVEN_UP)
        )

    return build_load


def call_times(tmp_path):
    times = defaultdict(list)
    for house, ts in map(str.split, (tmp_path / "calls.log").read_text().splitlines()):
        times[int(house)].append(float(ts))
    return times


def test_pending_retry_resumes_after_restart_without_new_input(
    records, load_with, tmp_path
):
    load = load_with(first_wait_s=10)
    checkpoint = str(tmp_path / "checkpoint")
    records.send(record(1, "2 Mill Rd"))
    query = load.start(records.stream, checkpoint, every_s=0.5)
    while not (
        query.lastProgress and query.lastProgress.stateOperators[0].numRowsTotal
    ):
        assert not query.awaitTermination(0.1)
    query.stop()
    assert rows_of(load.tables.results.read()) == []

    load.drain(records.stream, checkpoint)
    first, second = call_times(tmp_path)[2]
    assert second - first >= 10
    assert rows_of(load.tables.final.read(), "place_id", "run_id") == [("p2", "s")]


def test_replayed_batches_and_duplicate_records_cause_no_extra_calls(
    records, load_with, tmp_path, monkeypatch
):
    load = load_with(first_wait_s=0, max_calls=2)
    checkpoint = str(tmp_path / "checkpoint")
    append = Table.append
    tables_to_fail = {load.geocoder.staging, load.tables.results, load.given_up}

    def append_then_fail_once(table, df):
        added_df = append(table, df)
        if table in tables_to_fail:
            tables_to_fail.remove(table)
            raise InterruptedError
        return added_df

    monkeypatch.setattr(Table, "append", append_then_fail_once)
    records.send(record(1, "1 Mill Rd"), record(2, "2 Mill Rd"), record(3, "9 Mill Rd"))
    for _ in range(len(tables_to_fail)):
        with pytest.raises(StreamingQueryException, match="InterruptedError"):
            load.drain(records.stream, checkpoint)
    records.send(record(4, "MILL ROAD 9"), record(5, "1 Mill Road"), record(6, "n/a"))
    load.drain(records.stream, checkpoint)

    assert {house: len(ts) for house, ts in call_times(tmp_path).items()} == {
        1: 1,
        2: 2,
        9: 2,
    }
    for table in (load.tables.results, load.tables.final):
        assert rows_of(table.read(), "place_id") == [("p1",), ("p2",)]
    assert rows_of(load.given_up.read().drop("query")) == [(key_of(9), 2, "throttled")]
    assert rows_of(load.tables.rejected.read(), "source_id") == [(6,)]
    assert load.geocoder.staging.read().filter("body = 'slow down'").count() == 3


def test_gazetteer_matches_skip_provider_and_dead_letters_can_be_retried(
    spark, records, load_with, tables, tmp_path
):
    geocoder = GazetteerGeocoder(
        frame(spark, schemas.GAZETTEER, [place("g7", "7", "MILL ROAD")])
    )
    load = replace(load_with(first_wait_s=0, max_calls=1), free=geocoder)
    records.send(record(1, "7 Mil Rd"), record(2, "2 Mill Rd"), record(3, "9 Mill Rd"))
    load.drain(records.stream, str(tmp_path / "checkpoint"), every_s=0.1)
    assert rows_of(tables.final.read(), "place_id") == [("g7",)]

    retry_geocoder = replace(load.geocoder, run_id="later")
    for _ in range(2):
        failed_df = retry_failed_lookups(
            load.given_up, retry_geocoder, tables.results, tables.final
        )
        assert rows_of(failed_df, "address_key") == [(key_of(9),)]
    assert {house: len(ts) for house, ts in call_times(tmp_path).items()} == {
        2: 2,
        9: 2,
    }
    assert rows_of(tables.final.read(), "place_id", "run_id") == [
        ("g7", "s"),
        ("p2", "later"),
    ]


def test_non_retrying_stream_queues_failed_lookups_for_resumable_retry(
    spark, records, load_with, tables, tmp_path, monkeypatch
):
    geocoder = load_with(max_calls=1).geocoder
    retry_queue = queue_table(spark, f"{tmp_path}/open")
    records.send(record(1, "1 Mill Rd"), record(2, "2 Mill Rd"))
    job = load_continuously(records.stream, geocoder, tables, unsettled=retry_queue)
    drain(job, str(tmp_path / "checkpoint"))

    def interrupt(*_):
        raise InterruptedError

    retry_args = (
        retry_queue,
        replace(geocoder, run_id="later"),
        tables.results,
        tables.final,
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr("addressflow.plans.load.publish_pending", interrupt)
        retry_failed_lookups(*retry_args)
    assert rows_of(retry_queue.read(), "address_key") == [(key_of(2),)]
    assert retry_failed_lookups(*retry_args).isEmpty()
    assert {house: len(ts) for house, ts in call_times(tmp_path).items()} == {
        1: 1,
        2: 2,
    }
    assert rows_of(tables.final.read(), "place_id") == [("p1",), ("p2",)]


def test_skips_requests_for_stored_addresses(
    spark, records, load_with, tmp_path, monkeypatch
):
    load = replace(
        load_with(), free=GazetteerGeocoder(frame(spark, schemas.GAZETTEER, []))
    )
    load.tables.results.replace(
        frame(spark, schemas.GEOCODE_RESULTS, [(key_of(2), "no_match")])
    )
    build_calls = spy_on(monkeypatch, retries, "build_requests")
    records.send(record(1, "1 Mill Rd"), record(2, "2 Mill Rd"))
    load.drain(records.stream, str(tmp_path / "checkpoint"))
    assert [rows_of(call[-1], "address_key") for call in build_calls] == [
        [(key_of(1),)]
    ]
    assert rows_of(load.tables.final.read(), "place_id") == [("p1",)]

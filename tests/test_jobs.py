"""Tests for job output tables, including recovery from interruption and idempotent reruns."""

from datetime import datetime

import pytest
from pyspark.sql.functions import expr

from addressflow import schemas
from addressflow.cleaning.dedup import distinct_addresses
from addressflow.geocoding.gazetteer import GazetteerGeocoder
from addressflow.linking.redirects import resolve_place_redirects
from addressflow.plans import backfill, changes, load, refresh
from addressflow.sources.tables import Table
from tests.helpers import frame, rows_of
from tests.town import FEBRUARY, JANUARY, place, record

RECORDS = [
    record(1, "1 Mill Rd"),
    record(1, "1 Mill Rd"),
    record(2, "1 Mil Road"),
    record(3, "n/a"),
    record(4, "9 Quarry Cres"),
    record(5, "MILL ROAD 1", FEBRUARY),
    record(6, "2 Mill Road", FEBRUARY),
]
PLACES = [place("a", "1", "MILL ROAD"), place("b", "2", "MILL ROAD")]


@pytest.fixture
def raw(spark):
    return frame(spark, schemas.RAW_ADDRESSES, RECORDS)


@pytest.fixture(scope="module")
def geocoder(spark):
    return GazetteerGeocoder(frame(spark, schemas.GAZETTEER, PLACES))


@pytest.fixture
def loaded(raw, geocoder, tables):
    load.geocode_load(raw, geocoder, tables, "first")
    return tables


def read_table_rows(tables):
    return [
        rows_of(table.read())
        for table in (tables.results, tables.final, tables.rejected)
    ]


def change(change_id, place_id, op, merged_into=None, **values):
    base_fields = {"change_id": change_id, "place_id": place_id, "changed_at": JANUARY}
    return base_fields | {"op": op, "merged_into": merged_into} | values


def test_load_populates_new_tables_and_is_idempotent(raw, geocoder, loaded):
    assert rows_of(loaded.results.read(), "outcome", "place_id") == [
        ("accepted", "a"),
        ("accepted", "a"),
        ("accepted", "b"),
        ("no_match", None),
    ]
    assert rows_of(loaded.final.read(), "place_id", "run_id") == [
        ("a", "first"),
        ("b", "first"),
    ]
    assert rows_of(loaded.rejected.read()) == [(*RECORDS[3][:5], "missing_street")]

    def assert_empty_and_geocode(addresses):
        assert addresses.isEmpty()
        return geocoder(addresses)

    before = read_table_rows(loaded)
    load.geocode_load(raw, assert_empty_and_geocode, loaded, "second")
    assert read_table_rows(loaded) == before


def test_backfill_resumes_from_interrupted_month(
    raw, geocoder, tables, tmp_path, monkeypatch
):
    ledger_path = str(tmp_path / "ledger")
    publish_attempts = []

    def fail_once_in_february(results, final, run_id):
        publish_attempts.append(run_id)
        if publish_attempts == ["2025-01", "2025-02"]:
            raise InterruptedError
        return load.publish_run(results, final, run_id)

    monkeypatch.setattr(backfill, "publish_run", fail_once_in_february)
    with pytest.raises(InterruptedError):
        backfill.backfill_monthly(raw, geocoder, tables, ledger_path)
    assert rows_of(backfill.backfill_monthly(raw, geocoder, tables, ledger_path)) == [
        ("2025-01", 4, 1, 3, 0, 3, 2, 1),
        ("2025-02", 2, 0, 2, 1, 1, 1, 1),
    ]
    assert publish_attempts == ["2025-01", "2025-02", "2025-02"]


def test_backfill_scans_only_the_month_being_processed(
    raw, geocoder, tables, tmp_path, monkeypatch
):
    scanned_row_counts = []

    def capture_scan_metrics(records, *args):
        records.collect()
        scan = records._jdf.queryExecution().executedPlan().collectLeaves().head()
        scanned_row_counts.append(scan.metrics().apply("numOutputRows").value())
        return load.settle_addresses(records, *args)

    monkeypatch.setattr(backfill, "settle_addresses", capture_scan_metrics)
    backfill.backfill_monthly(raw, geocoder, tables, str(tmp_path / "ledger"))
    assert scanned_row_counts == [5, 2]


def test_address_edit_merge_is_idempotent_and_order_independent(spark, raw, tmp_path):
    path = str(tmp_path / "source")
    raw.write.parquet(path)
    source = Table(spark, path, changes.EDITED_ADDRESSES)

    def merge(*edits):
        rows = [
            (day, source_id, op, *record(source_id, line)[1:5], datetime(2025, 3, day))
            for day, source_id, op, line in edits
        ]
        merged = changes.merge_address_edits(
            source, frame(spark, schemas.ADDRESS_EDITS, rows)
        )
        return rows_of(
            merged.filter("source_id < 3"), "source_id", "address_line", "key_changed"
        )

    edits = [
        (2, 1, "upsert", "3 Mill Rd"),
        (3, 2, "delete", None),
        (4, 0, "upsert", "???"),
    ]
    expected = [(0, "???", False), (1, "3 Mill Rd", True)]
    assert merge(*edits) == merge(*edits) == merge((1, 1, "delete", None)) == expected
    assert merge((5, 1, "upsert", "1 mill road"))[1] == (1, "1 mill road", False)

    assert len(merge((2, 2, "upsert", "2 Mill Rd"))) == 2
    assert merge((6, 2, "upsert", "1 MIL RD"))[2] == (2, "1 MIL RD", False)
    assert source.read().filter("source_id = 2").first().account_id == 7


def test_gazetteer_merge_is_idempotent_and_deletes_survive_late_upserts(
    spark, tmp_path
):
    path = str(tmp_path / "gazetteer")
    frame(spark, schemas.GAZETTEER, PLACES).write.parquet(path)
    table = Table(spark, path, changes.CHANGED_GAZETTEER)
    feed = [change(1, "a", "merge", "b"), change(2, "c", "upsert", street="NEW ROAD")]
    feed.append(change(4, "d", "delete"))
    late_changes = [change(0, "a", "upsert"), change(3, "d", "upsert")]
    for batch in (feed, feed, late_changes):
        changes.merge_gazetteer_changes(
            table, frame(spark, schemas.GAZETTEER_CHANGES, batch)
        )
        streets = rows_of(table.read(), "place_id", "street")
        assert streets == [("b", "MILL ROAD"), ("c", "NEW ROAD")]


def test_failures_are_regeocoded_and_published_once(spark, raw, loaded):
    new_geocoder = GazetteerGeocoder(
        frame(spark, schemas.GAZETTEER, [place("q", "9", "QUARRY CRES")])
    )
    addresses = distinct_addresses(raw)
    for _ in range(2):
        refresh.regeocode_failures(
            addresses, new_geocoder, loaded.results, loaded.final, "redo"
        )
        published = [("a", "first"), ("b", "first"), ("q", "redo")]
        assert rows_of(loaded.final.read(), "place_id", "run_id") == published
        assert rows_of(loaded.results.read(), "place_id", "run_id") == [
            published[0],
            *published,
        ]


def test_only_drifted_results_are_replaced(loaded):
    new_results = loaded.results.read().withColumns(
        {
            "lat": expr("lat + if(place_id = 'b', 0.01, 0.0001)"),
            "outcome": expr("if(place_id IS NULL, 'retry', outcome)"),
        }
    )
    for run_id in ("refresh", "again"):
        refresh.refresh_stored_results(new_results, loaded.results, run_id)
        assert rows_of(loaded.results.read(), "outcome", "run_id", "lat") == [
            ("accepted", "first", 50.0),
            ("accepted", "first", 50.0),
            ("accepted", "refresh", 50.01),
            ("no_match", "first", None),
        ]


def test_final_places_are_updated_and_deleted(spark, loaded):
    feed = [
        change(1, "a", "delete"),
        change(2, "b", "upsert", lat=1.0, lon=2.0, match_level="address"),
    ]
    for _ in range(2):
        refresh.refresh_final_places(
            frame(spark, schemas.GAZETTEER_CHANGES, feed), loaded.final
        )
        assert rows_of(loaded.final.read(), "place_id", "lat", "lon") == [
            ("b", 1.0, 2.0)
        ]


def test_rekey_writes_one_result_per_new_key(spark, raw, loaded, tmp_path):
    spellings = [(word, "street", "MOLE") for word in ("MILL", "MIL", "QUARRY")]
    rules = frame(spark, schemas.ADDRESS_RULES, spellings)
    for _ in range(2):
        mapping = refresh.rekey_results(
            distinct_addresses(raw),
            rules,
            loaded.results,
            str(tmp_path / "mapping"),
            "rekey",
        )
        rekeyed = loaded.results.read().filter("run_id = 'rekey'")
        expected = mapping.select("new_key", "place_id").dropna().distinct()
        assert rows_of(rekeyed, "address_key", "place_id") == rows_of(expected)
        assert rows_of(rekeyed, "place_id") == [("a",), ("b",)]


def test_redirected_places_merge_in_both_tables(spark, loaded):
    feed = [change(1, "a", "merge", "x"), change(2, "x", "merge", "b")]
    redirects = resolve_place_redirects(frame(spark, schemas.GAZETTEER_CHANGES, feed))
    target_rows = rows_of(loaded.final.read().filter("place_id = 'b'"))
    for n_redirected in (3, 0):
        redirected = refresh.apply_place_redirects(
            redirects, loaded.results, loaded.final
        )
        assert redirected.count() == n_redirected
        assert rows_of(loaded.final.read()) == target_rows
        assert set(rows_of(loaded.results.read(), "place_id")) == {("b",), (None,)}

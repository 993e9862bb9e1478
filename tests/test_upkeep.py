"""Test table repair and cleanup jobs, injecting a failure after each write in turn."""

import json
from contextlib import suppress
from dataclasses import replace
from itertools import count

import pytest

from addressflow import schemas
from addressflow.geocoding.adapters import recorded_provider
from addressflow.geocoding.expected_sql import best_candidates, last_calls, outcomes
from addressflow.geocoding.gazetteer import GazetteerGeocoder
from addressflow.geocoding.provider import STAGED_CALLS, CallPolicy, ProviderGeocoder
from addressflow.geocoding.tiers import tiered
from addressflow.plans import load, queries, upkeep
from addressflow.sources import folders
from addressflow.sources.dataset import read_table
from addressflow.sources.tables import Table
from tests.helpers import frame, rows_of, run_sql
from tests.town import JANUARY, key_of, place, record

TABLE_SCHEMAS = {
    "results": schemas.GEOCODE_RESULTS,
    "final": schemas.FINAL_PLACES,
    "rejected": schemas.REJECTED_RECORDS,
    "responses": schemas.PROVIDER_RESPONSES,
    "archive": upkeep.RETIRED_RESULTS,
    "mapping": upkeep.SURVIVORS,
    "staging": STAGED_CALLS,
}


def result(house_no, place_id, outcome="accepted"):
    return key_of(house_no), outcome, place_id, None, 50.0, -27.0, "address", "old"


def published(place_id, formatted=None, lat=50.0):
    return place_id, formatted, lat, -27.0, "old"


def make_raw_addresses(spark, *house_numbers):
    return frame(
        spark, schemas.RAW_ADDRESSES, [record(n, f"{n} Mill Rd") for n in house_numbers]
    )


@pytest.fixture
def despite_stops(spark, tmp_path, monkeypatch):
    """Return a runner that interrupts a job after one write, then two, and so on until it finishes.

    The runner reruns the job to check idempotency and returns a DataFrame for each table.
    """
    original_write = folders._write

    def try_run(job, tables, max_writes):
        write_counter = count()

        def write_or_fail(*args):
            if next(write_counter) == max_writes:
                raise InterruptedError
            return original_write(*args)

        with monkeypatch.context() as patch, suppress(InterruptedError):
            patch.setattr(folders, "_write", write_or_fail)
            job(**tables)
            return True

    def run_with_failures(job, **initial_rows):
        tables = {
            name: Table(spark, str(tmp_path / name), TABLE_SCHEMAS[name])
            for name in initial_rows
        }
        for name, rows in initial_rows.items():
            tables[name].replace(frame(spark, TABLE_SCHEMAS[name], rows))
        assert next(n for n in count(1) if try_run(job, tables, n)) > 1
        output_dfs = [table.read() for table in tables.values()]
        job(**tables)
        assert [rows_of(table.read()) for table in tables.values()] == list(
            map(rows_of, output_dfs)
        )
        return output_dfs

    return run_with_failures


def test_load_publishes_places_for_repaired_addresses(spark, despite_stops):
    records = [
        record(1, "1 Mill Rd"),
        (2, "Flat 3, 2 Mill Rd, 00950 Tinkond, Averland"),
        record(3, "3 Mill Rd"),
        record(4, "PO Box 4"),
        record(4, "PO Box 4"),
    ]
    raw_df = frame(spark, schemas.RAW_ADDRESSES, records)
    rules_df = frame(spark, schemas.ADDRESS_RULES, [("MILL", "street", "WINDMILL")])
    places = [place(f"p{n}", str(n), "WINDMILL ROAD") for n in (1, 2, 3)]
    gazetteer_df = frame(spark, schemas.GAZETTEER, places)
    results_df, final_df, rejected_df = despite_stops(
        lambda **tables: load.load_with_repairs(
            raw_df, rules_df, gazetteer_df, load.LoadTables(**tables), "new"
        ),
        results=[
            result(1, "kept"),
            (key_of(3, "WINDMILL ROAD"), "no_match", *[None] * 5, "old"),
        ],
        final=[],
        rejected=[],
    )
    new_results = rows_of(
        results_df.filter("run_id = 'new'"), "address_key", "place_id"
    )
    assert new_results == [(key_of(2, "WINDMILL ROAD"), "p2")]
    assert rows_of(final_df, "place_id") == [("kept",), ("p2",)]
    assert rows_of(rejected_df) == [(*records[3][:5], "missing_street")]


def test_repaired_load_accounts_for_every_record(spark, any_dir):
    baseline_df = queries.geocode_source_records(spark, any_dir).selectExpr(
        "source_id", "struct(*) old"
    )
    rows = (
        queries.geocode_load_repaired(spark, any_dir)
        .join(baseline_df, "source_id")
        .collect()
    )
    assert len(rows) == read_table(spark, any_dir, "raw_addresses").distinct().count()
    for row in rows:
        assert (
            (row.address_key is None)
            == (row.result_run_id is None)
            == ("missing" in row.state)
        )
        assert (row.place_id is None) == (row.final_run_id is None)
        if row.old.state == "accepted":
            assert (row.address_key, row.place_id) == (
                row.old.address_key,
                row.old.place_id,
            )
    assert any(
        row.state == "accepted" and row.address_key != row.old.address_key
        for row in rows
    )


def test_provider_is_called_only_for_gazetteer_misses(spark, despite_stops):
    raw_df = frame(
        spark,
        schemas.RAW_ADDRESSES,
        [record(n, f"Apt 9, {n} Mill Rd") for n in (1, 2, 3)],
    )
    rules_df = frame(spark, schemas.ADDRESS_RULES, [])
    gazetteer_df = frame(spark, schemas.GAZETTEER, [place("known", "1", "MILL ROAD")])
    # This provider response is synthetic test data.
    candidate = {
        "place_id": "paid",
        "match_level": "address",
        "distance": 0,
        "lat": 1,
        "lon": 2,
    }
    responses = [
        (n, key_of(n), json.dumps({"status": "ok", "candidates": [candidate]}))
        for n in (1, 2)
    ]
    provider = recorded_provider(frame(spark, schemas.PROVIDER_RESPONSES, responses))
    gazetteer_tier = GazetteerGeocoder(gazetteer_df)
    policy = replace(CallPolicy.unlimited(spark), max_calls=1)

    def run_tiered_load(staging, **tables):
        provider_tier = ProviderGeocoder(provider, staging, "new", policy)
        load.load_with_repairs(
            raw_df,
            rules_df,
            gazetteer_df,
            load.LoadTables(**tables),
            "new",
            [gazetteer_tier, provider_tier],
        )

    results_df, final_df, _, staging_df = despite_stops(
        run_tiered_load, results=[], final=[], rejected=[], staging=[]
    )
    assert (
        rows_of(results_df, "place_id")
        == rows_of(final_df, "place_id")
        == [("known",), ("paid",)]
    )
    assert rows_of(staging_df, "address_key") == sorted([(key_of(2),), (key_of(3),)])


def test_earlier_tier_outage_yields_retry_instead_of_no_match(spark):
    def make_stub_geocoder(*stub_outcomes):
        results_df = frame(
            spark, schemas.GEOCODE_RESULTS, list(zip("abc", stub_outcomes))
        )
        return lambda addresses_df: results_df.join(
            addresses_df, "address_key", "left_semi"
        )

    tiers = make_stub_geocoder("retry", "retry", "ambiguous"), make_stub_geocoder(
        "accepted", "no_match", "no_match"
    )
    actual_df = tiered(tiers)(frame(spark, "address_key STRING", ["a", "b", "c"]))
    assert [row[1] for row in rows_of(actual_df)] == ["accepted", "retry", "no_match"]


def test_tiered_load_matches_repaired_load_with_provider_fallback(spark, data_dir):
    repaired_df = queries.geocode_load_repaired(spark, data_dir).filter(
        "result_run_id = 'repair'"
    )
    gazetteer_results = set(rows_of(repaired_df, "address_key", "state", "place_id"))
    unresolved_sql = f"SELECT unnest({[key for key, state, _ in gazetteer_results if state != 'accepted']}) AS address_key"
    calls_sql = f"(SELECT address_key, response_id, body FROM ({last_calls(3, unresolved_sql)}))"
    provider_sql = f"""SELECT address_key, 'provider', response_id, outcome, place_id
               FROM {calls_sql} JOIN ({outcomes(best_candidates(calls_sql))}) USING (address_key)"""
    expected = [
        tuple(row.values()) for row in run_sql(data_dir, provider_sql).to_pylist()
    ]
    expected += [
        (key, "gazetteer", 0, *fields)
        for key, *fields in gazetteer_results
        if fields[0] == "accepted"
    ]
    actual = rows_of(queries.geocode_load_tiered(spark, data_dir))
    assert [row[:5] for row in actual] == sorted(expected)
    assert all(row[-1] for row in actual if row[3] == "accepted")


def test_rollback_keeps_places_accepted_by_other_runs(spark, despite_stops, tmp_path):
    def with_run_id(run_id, *rows):
        return [(*row[:-1], run_id) for row in rows]

    bad_results = with_run_id(
        "bad", result(1, "shared"), result(2, "alone"), result(3, None, "no_match")
    )
    good_results = with_run_id(
        "good", result(4, "shared"), result(5, "alone", "ambiguous")
    )
    bad_places = with_run_id("bad", published("shared"), published("alone"))
    archive_path = str(tmp_path / "undone")
    results_df, final_df = despite_stops(
        lambda **tables: upkeep.roll_back_runs(
            ["bad", "unknown"], **tables, archive_path=archive_path
        ),
        results=bad_results + good_results,
        final=bad_places + with_run_id("manual", published("by hand")),
    )
    assert rows_of(results_df) == sorted(good_results)
    assert rows_of(final_df, "place_id", "run_id") == [
        ("by hand", "manual"),
        ("shared", "good"),
    ]
    for name, rows in (("results", bad_results), ("final", bad_places)):
        assert rows_of(
            Table(spark, f"{archive_path}/{name}", TABLE_SCHEMAS[name]).read()
        ) == sorted(rows)


def test_withdrawn_place_is_not_republished_by_next_load(spark, despite_stops):
    change_events = [
        {"change_id": 1, "place_id": "gone", "op": "delete"},
        {"change_id": 2, "place_id": "vague", "op": "upsert", "match_level": "street"},
        {"change_id": 3, "place_id": "merged", "op": "merge", "merged_into": "other"},
    ]
    changes_df = frame(spark, schemas.GAZETTEER_CHANGES, change_events)
    geocoder = GazetteerGeocoder(
        frame(spark, schemas.GAZETTEER, [place("new", "1", "MILL ROAD")])
    )
    load_tables = []
    retained_results = [result(3, "merged"), result(4, "gone", "ambiguous")]

    def retire_places(results, final, archive, rejected):
        upkeep.retire_withdrawn_places(changes_df, results, final, archive.path)
        load_tables.append(load.LoadTables(results, final, rejected))

    results_df, _, archive_df, _ = despite_stops(
        retire_places,
        results=[result(1, "gone"), result(2, "vague"), *retained_results],
        final=[published("gone"), published("merged")],
        archive=[],
        rejected=[],
    )
    assert rows_of(archive_df, "place_id", "reason") == [
        ("gone", "deleted"),
        ("vague", "degraded"),
    ]
    assert rows_of(results_df) == sorted(retained_results)
    final_df = load.geocode_load(
        make_raw_addresses(spark, 1, 2), geocoder, load_tables[-1], "next"
    )
    assert rows_of(final_df, "place_id") == [("merged",), ("new",)]


def test_review_decisions_confirm_correct_add_and_revoke_matches(spark, despite_stops):
    labels = {
        (1, "a"): [True, True, False, None],
        (2, "c"): [True],
        (2, "b"): [True],
        (2, "unlisted"): [True, True],
        (3, "c"): [True],
        (4, "shared"): [False],
        (5, "shared"): [True, False],
    }
    rows = [(*pair, label, JANUARY) for pair in labels for label in labels[pair]]
    reviews_df = frame(
        spark, schemas.MATCH_REVIEWS, [(n, *row) for n, row in enumerate(rows)]
    )
    gazetteer_df = frame(
        spark,
        schemas.GAZETTEER,
        [place(place_id, "9", "HIGH ROAD") for place_id in "abc"],
    )
    raw_df = make_raw_addresses(spark, 1, 2, 3, 4, 5, 5)
    results_df, final_df = despite_stops(
        lambda **tables: upkeep.apply_review_decisions(
            reviews_df, raw_df, gazetteer_df, **tables, run_id="clerks"
        ),
        results=[*map(result, (1, 2, 4, 5), ("a", "wrong", "shared", "shared"))],
        final=[*map(published, ("wrong", "shared", "manual"))],
    )
    assert {
        row[0]: row[1:]
        for row in rows_of(results_df, "address_key", "place_id", "run_id")
    } == {
        key_of(1): ("a", "old"),
        key_of(2): ("b", "clerks"),
        key_of(3): ("c", "clerks"),
        key_of(4): (None, "clerks"),
        key_of(5): ("shared", "old"),
    }
    assert [place_id for (place_id,) in rows_of(final_df, "place_id")] == [
        "a",
        "b",
        "c",
        "manual",
        "shared",
    ]


def test_transitive_duplicates_merge_into_most_used_place(spark, despite_stops):
    four_metres_deg = 4 / 111_195
    places = [
        published("a", "1 Mill Road"),
        published("b", "1 MILL-ROAD", 50 + four_metres_deg),
        published("c", "1 mill road", 50 + 2 * four_metres_deg),
        published("far", "1 Mill Road", 50 + 4 * four_metres_deg),
        published("other", "2 Mill Road"),
        *(published(place_id, "n/a") for place_id in ("x", "y")),
    ]
    results_df, final_df, mapping_df = despite_stops(
        lambda mapping, **tables: upkeep.collapse_duplicate_places(
            **tables, mapping_path=mapping.path
        ),
        results=[result(1, "a", "ambiguous"), result(2, "b"), result(3, "c")],
        final=places,
        mapping=[],
    )
    assert rows_of(mapping_df) == [("a", "b"), ("c", "b")]
    assert rows_of(results_df, "place_id") == [("b",)] * 3
    assert rows_of(final_df) == [places[1], *places[3:]]


def test_purge_removes_only_data_for_unreferenced_addresses(spark, despite_stops):
    accepted_results = [result(1, "shared"), result(2, "shared"), result(3, "unused")]
    results_df, responses_df, final_df = despite_stops(
        lambda **tables: upkeep.purge_unused_addresses(
            make_raw_addresses(spark, 1), **tables
        ),
        results=[*accepted_results, result(4, "manual", "ambiguous")],
        responses=[(1, key_of(1)), (1, key_of(1)), (2, key_of(2))],
        final=[*map(published, ("shared", "unused", "manual"))],
    )
    assert rows_of(results_df) == [result(1, "shared")]
    assert rows_of(responses_df, "response_id") == [(1,), (1,)]
    assert rows_of(final_df, "place_id") == [("manual",), ("shared",)]

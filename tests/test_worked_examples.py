"""Query tests on small synthetic datasets, with hand-computed ties, nulls and boundary cases."""

import math
from datetime import timedelta

import pyarrow.parquet as pq
import pytest

from addressflow.cli import dataset_queries
from addressflow.schemas import DATASET_TABLES
from addressflow.sources.dataset import table_path
from tests.helpers import arrow_table, rows_of
from tests.town import FEBRUARY, JANUARY, key_of, place, record

DEGREE_M = math.radians(6_371_000)
NO_MATCH = '{"status":"no_match"}'


@pytest.fixture
def ask(spark, tmp_path):
    """Return a function that runs a query on the given rows, leaving all other tables empty."""

    def run_query(query_name, *columns, **tables):
        for name, schema in DATASET_TABLES.items():
            pq.write_table(
                arrow_table(schema, tables.get(name, [])), table_path(tmp_path, name)
            )
        return rows_of(dataset_queries()[query_name](spark, str(tmp_path)), *columns)

    return run_query


def known(place_id, house_no, street="MILL ROAD", **overrides):
    columns = (
        "place_id house_no street postcode city country lat lon match_level".split()
    )
    return dict(zip(columns, place(place_id, house_no, street))) | overrides


def typed(*lines):
    return [record(source_id, line) for source_id, line in enumerate(lines, 1)]


def stored(house_no, outcome="accepted", lat=0.0):
    return key_of(house_no), outcome, f"p{house_no}", None, lat, 0.0, "address", "old"


def test_parse_responses_numbers_candidates_in_order_and_keeps_every_response(ask):
    bodies = [
        '{"status":"ok","x":1,"candidates":[{"place_id":"z","lat":95},{},{"place_id":"z"}]}',
        '{"status":"ok","candidates":[]}',
        '{"status":"error","candidates":[{"place_id":"ignored"}]}',
        '{"status":"ok","candidates":[{"place_id":"z"},{"distance":"1"}]}',
        '{"status":"OK"}',
        None,
    ]
    responses = [(response_id, "k", body) for response_id, body in enumerate(bodies)]
    columns = "response_id", "candidate_no", "status", "place_id", "lat"
    assert ask(
        "parse_responses", *columns, provider_responses=responses + responses[:1]
    ) == [
        (0, 1, "ok", "z", 95.0),
        (0, 2, "ok", None, None),
        (0, 3, "ok", "z", None),
        (1, 0, "ok", None, None),
        (2, 0, "error", None, None),
        *((response_id, 0, "malformed", None, None) for response_id in (3, 4, 5)),
    ]


def test_exact_match_does_not_normalize_gazetteer_and_treats_null_as_empty(ask):
    raw = [
        *typed("1 Mill Rd", "2 Mill Rd"),
        (3, "Mill Rd", None, "Tinkond", "Averland"),
    ]
    places = [known("a", "1"), known("b", "1", lat=None), known("c", "2", "Mill Road")]
    places += [known("s", "", postcode="")]
    columns = "place_id", "address_key", "status", "formatted", "lat", "distance"
    assert ask("geocode_exact", *columns, raw_addresses=raw, gazetteer=places) == [
        (None, key_of(2), "no_match", None, None, None),
        ("a", key_of(1), "ok", "1 MILL ROAD, 00950 TINKOND, AVERLAND", 50.0, 0),
        ("b", key_of(1), "ok", "1 MILL ROAD, 00950 TINKOND, AVERLAND", None, 0),
        ("s", key_of("", postcode=""), "ok", "MILL ROAD, TINKOND, AVERLAND", 50.0, 0),
    ]


def test_fuzzy_match_returns_all_streets_within_edit_distance_two(ask):
    raw = typed("1 Mill Rd", "2 Mill Rd", "Mill Rd")
    raw += [(4, "3 Mill Rd", None, "Tinkond", "Averland")]
    places = [
        known("one edit", "1", "MЖLL ROAD"),
        known("swap", "1", "IMLL ROAD"),
        known("three edits", "1", "M ROAD"),
        known("other postcode", "1", postcode="7"),
        known("exact", "2"),
        known("beside the exact one", "2", "HILL ROAD"),
        known("any postcode", "3", postcode="7"),
        known("no number", None, "HILL ROAD"),
    ]
    columns = "place_id", "address_key", "distance"
    assert ask("geocode_fuzzy", *columns, raw_addresses=raw, gazetteer=places) == [
        (None, key_of(""), None),
        ("any postcode", key_of(3, postcode=""), 0),
        ("one edit", key_of(1), 1),
        ("swap", key_of(1), 2),
    ]


def test_fallback_uses_lower_median_of_first_matching_level(ask):
    raw = typed("1 Mill Rd", "2 Mill Rd", "1 New Rd")
    raw += [
        (4, "1 Mill Rd", None, "Tinkond", "Averland"),
        (5, "1 Mill Rd", None, "X", "Averland"),
    ]
    places = [
        known("a", "1", lat=4.0, lon=1.0),
        known("unplaced", "2", lat=0.0, lon=0.0),
        known("b", "3", lat=1.0, lon=4.0),
        known("c", "1", "HIGH ROAD", lat=2.0, lon=9.0),
        known("d", "1", postcode=None, lat=0.5, lon=8.0),
    ]
    columns = "n_places", "matched_on", "lat", "lon"
    assert ask(
        "geocode_with_fallback", *columns, raw_addresses=raw, gazetteer=places
    ) == [
        (0, "none", None, None),
        (1, "house", 4.0, 1.0),
        (2, "street", 1.0, 1.0),
        (3, "postcode", 2.0, 4.0),
        (4, "city", 1.0, 4.0),
    ]


def test_interpolation_uses_same_street_side_and_handles_antimeridian(ask):
    places = [
        known("low b", "2", lat=9.0),
        known("low a", "02", lat=0.0, lon=179.0),
        known("odd", "5"),
        known("vague", "8", match_level="street"),
        known("high", "10", lat=4.0, lon=-179.0),
    ]
    raw = typed("6 Mill Rd", "12 Mill Rd", "7 Mill Rd", "6A Mill Rd")
    actual = ask("interpolate_house_numbers", raw_addresses=raw, gazetteer=places)
    assert actual == [(key_of(6), "low a", "high", 2.0, -180.0)]


def test_suggestions_rank_by_trigram_similarity_then_place_id(ask):
    places = [
        known("d", "2", "ABC"),
        known("c", "3", "ABC", postcode="7"),
        known("e", "4", "ABC"),
        known("z", None, "ABC"),
        known("abroad", None, "ABC", country="X"),
        known("on the bar", None, "QRSTUV"),
        known("below it", None, "QRSTUVW"),
    ]
    raw = typed("1 Abc", "Qrsx")
    columns = ("place_id", "choice_no", "similarity")
    assert ask("suggest_places", *columns, raw_addresses=raw, gazetteer=places) == [
        ("c", 2, 3 / 7),
        ("d", 3, 3 / 7),
        ("on the bar", 1, 2 / 8),
        ("z", 1, 3 / 5),
    ]


def test_display_spelling_prefers_most_frequent_then_earliest(ask):
    raw = typed("1 MILL ROAD", "1 mill rd", "1 Mill Rd", "1 Mill Rd", "1 mill rd")
    columns = "address_line", "n_chosen", "n_spellings", "n_records"
    actual = ask("choose_display_spelling", *columns, raw_addresses=raw + raw[:1] * 5)
    assert actual == [("1 mill rd", 2, 3, 5)]


def test_each_source_record_is_geocoded_or_reports_a_reason(ask):
    raw = typed("1 Mill Rd", "2 Mill Rd", "3 Mill Rd", "???")
    results = [stored(1), stored(2, "ambiguous")]
    columns = ("source_id", "state", "place_id")
    actual = ask(
        "geocode_source_records",
        *columns,
        raw_addresses=raw * 2,
        geocode_results=results,
    )
    assert actual == [
        (1, "accepted", "p1"),
        (2, "ambiguous", None),
        (3, "pending", None),
        (4, "missing_street", None),
    ]


def test_resumed_load_publishes_and_continues_from_fourth_attempt(ask):
    calls = [
        (0, key_of(2), NO_MATCH),
        (4, key_of(3), NO_MATCH),
        (17, key_of(4), NO_MATCH),
    ]
    calls += [(n, key_of(3)) for n in (1, 2, 3)] + [
        (n, key_of(4)) for n in range(11, 17)
    ]
    raw = typed("1 Mill Rd", "2 Mill Rd", "3 Mill Rd", "4 Mill Rd")
    tables = {
        "raw_addresses": raw,
        "provider_responses": calls,
        "geocode_results": [stored(1)],
    }
    assert ask("resume_geocode_load", "table_name", "run_id", "row_key", **tables) == [
        ("final", "second", "p1"),
        ("results", "first", key_of(2)),
        ("results", "second", key_of(3)),
    ]


def test_address_history_starts_new_period_on_return_to_previous_address(ask):
    raw = typed("1 Mill Rd", "MILL ROAD 1", "???", "2 Mill Rd")
    raw += [record(0, "1 Mill Rd", FEBRUARY), record(9, "9 Mill Rd", None), raw[0]]
    assert ask("account_address_history", raw_addresses=raw) == [
        (7, 1, key_of(1), JANUARY, JANUARY, 2),
        (7, 2, key_of(2), JANUARY, FEBRUARY, 1),
        (7, 3, key_of(1), FEBRUARY, None, 1),
    ]


def test_trip_distances_skip_stops_without_valid_coordinates(ask):
    stops = [
        (4, 1, 1, 0),
        (1, 1, 4, 1),
        (2, 1, 3, 2),
        (3, 1, 2, 2),
        (3, 1, 2, 2),
        (5, 2, 1, 0),
    ]
    actual = ask(
        "trip_distances",
        raw_addresses=typed("1 Mill Rd", "2 Mill Rd", "3 Mill Rd", "4 Mill Rd"),
        geocode_results=[
            stored(1),
            stored(2, lat=1.0),
            stored(3, lat=3.0),
            stored(4, lat=91.0),
        ],
        stop_visits=[
            (*ids, None, None, JANUARY + timedelta(hours=n)) for *ids, n in stops
        ],
    )
    assert actual == [
        pytest.approx((1, 4, 3, 5 * DEGREE_M, 3 * DEGREE_M)),
        (2, 1, 1, None, None),
    ]


def test_quality_report_subtotals_count_distinct_addresses(ask):
    raw = [
        *typed("1 Mill Rd", "2 Mill Rd", "3 Mill Rd", "???"),
        record(5, "1 Mill Rd", FEBRUARY),
    ]
    results = [stored(1), stored(2, "no_match")]
    assert ask(
        "address_quality_report", raw_addresses=raw * 2, geocode_results=results
    ) == [
        ("2025-01", "AVERLAND", 4, 1, 1, 1, 1, 3, 0.25),
        ("2025-01", "all", 4, 1, 1, 1, 1, 3, 0.25),
        ("2025-02", "AVERLAND", 1, 0, 0, 1, 0, 1, 1.0),
        ("2025-02", "all", 1, 0, 0, 1, 0, 1, 1.0),
        ("all", "all", 5, 1, 1, 2, 1, 3, 0.4),
    ]


def test_accounts_with_equal_bad_record_counts_share_a_rank(ask):
    entries = [
        (1, "???"),
        (1, "2 Mill Rd"),
        (2, "???"),
        (2, "???"),
        (3, "???"),
        (3, "3 Mill Rd"),
    ]
    entries += [(4, "3 Mill Rd"), (None, "???")]
    raw = [
        (*record(n, line)[:6], account_id)
        for n, (account_id, line) in enumerate(entries)
    ]
    results = [stored(2, "ambiguous")]
    assert ask(
        "rank_accounts_by_bad_addresses", raw_addresses=raw, geocode_results=results
    ) == [
        (1, 2, 2, 1.0, "ambiguous", 1),
        (2, 2, 2, 1.0, "missing_street", 1),
        (3, 2, 1, 0.5, "missing_street", 3),
    ]


def test_lookup_plan_prioritizes_most_frequent_pending_address(ask):
    raw = typed("1 Mill Rd", "2 Mill Rd", *["3 Mill Rd"] * 3)
    actual = ask(
        "plan_lookup_quota",
        raw_addresses=raw + raw[1:2] * 5,
        geocode_results=[stored(1)],
    )
    assert actual == sorted([(key_of(3), 3, 1, 1, 0.75), (key_of(2), 1, 2, 1, 1.0)])


def test_provider_failure_streak_resets_each_day(ask):
    day = [
        (None, 40),
        (NO_MATCH, 10),
        ('{"status":"error"}', None),
        ('{"status":"throttled"}', 20),
    ]
    calls = [(n, f"k{n % 2}", *call, JANUARY) for n, call in enumerate(day)]
    calls += [calls[0], (9, "k0", "", None, FEBRUARY)]
    assert ask("provider_health_report", provider_responses=calls) == [
        (JANUARY.date(), 4, 2, 1, 1, 1, 1, 20, 40, 2),
        (FEBRUARY.date(), 1, 1, 0, 0, 0, 1, None, None, 1),
    ]


def test_precision_and_recall_per_edit_distance_threshold(ask):
    labels = [
        (1, 1, "one edit", True),
        (2, 1, "two edits", False),
        (3, 1, "one edit", None),
    ]
    actual = ask(
        "tune_fuzzy_threshold",
        raw_addresses=typed("1 Mill Rd") * 2,
        gazetteer=[
            known("one edit", "1", "HILL ROAD"),
            known("two edits", "1", "HALL ROAD"),
        ],
        match_reviews=[*labels, (4, 1, "unlisted", True)],
    )
    assert actual == [
        (0, 0, 0, 1, 1, None, 0.0),
        (1, 1, 0, 0, 1, 1.0, 1.0),
        *((threshold, 1, 1, 0, 0, 0.5, 1.0) for threshold in range(2, 6)),
    ]


def test_field_profile_counts_null_placeholder_normalized_and_unchanged_values(ask):
    raw = typed(None, "n/a", "1 mill rd", "1 MILL RD", "1 MILL RD")
    assert ask("profile_address_fields", raw_addresses=raw * 2) == [
        ("address_line", 1, 1, 1, 2, 3, 1, 9),
        ("city", 0, 0, 5, 0, 1, 1, 7),
        ("country", 0, 0, 5, 0, 1, 1, 8),
        ("postcode", 0, 0, 5, 0, 1, 1, 6),
    ]


def test_final_table_audit_reports_each_finding_type(ask):
    final_rows = [("p1", "A", 99 / DEGREE_M, 0.0), ("p2", "a", 101 / DEGREE_M, 0.0)]
    final_rows += [("p4", "a", 91.0, 0.0)]
    results = [stored(1), stored(2), stored(3), stored(4, "ambiguous")]
    assert ask(
        "audit_final_table", final_places=final_rows, geocode_results=results
    ) == [
        ("p2", "moved", 1),
        ("p2", "same_text", 1),
        ("p3", "unpublished", 1),
        ("p4", "bad_coordinates", 0),
        ("p4", "same_text", 0),
        ("p4", "unsupported", 0),
    ]

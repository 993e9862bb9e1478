"""Tests for the data that address repairs shuffle. The invalid addresses are synthetic."""

import pytest

from addressflow import schemas
from addressflow.cleaning import repairs
from addressflow.cleaning.repairs import postal_areas, with_area_fixes
from addressflow.functions.address import key_digest
from addressflow.geocoding import rescue
from addressflow.geocoding.rescue import repair_unaccepted
from addressflow.plans import load
from tests.helpers import spy_on, frame, rows_of, shuffled_columns
from tests.town import key_of, place, record


@pytest.fixture
def gazetteer(spark):
    return frame(spark, schemas.GAZETTEER, [place("a", "1", "MILL ROAD")])


@pytest.fixture
def raw(spark):
    rows = [record(n, "Flat 2, 1 Mill Rd") for n in (None, *range(30))] + [
        record(99, "n/a")
    ]
    return frame(spark, schemas.RAW_ADDRESSES, 2 * rows)


@pytest.mark.usefixtures("at_scale")
def test_groups_source_ids_by_spelling_and_splits_hot_keys(
    spark, raw, gazetteer, tables
):
    rules = frame(spark, schemas.ADDRESS_RULES, [])
    spellings = repair_unaccepted(
        raw, tables.results.read(), gazetteer, rules
    ).collect()
    id_chunks = [row.source_ids for row in spellings if row.address_key == key_of(1)]
    assert 1 < len(id_chunks) < 30
    assert sorted(sum(id_chunks, []), key=str) == sorted([None, *range(30)], key=str)


@pytest.mark.usefixtures("at_scale")
def test_records_are_shuffled_once_for_all_area_fixes(spark, gazetteer):
    cases = {
        "right": ("1", "MILL ROAD", "00950", "TINKOND"),
        "no postcode": ("1", "MILL ROAD", None, "TINKOND"),
        "no number": (None, "MILL ROAD", "999", "TINKOND"),
        "other city": ("1", "MILL ROAD", "00950", "TINKOMD"),
        "other street": ("1", "ELM WAY", "00950", "TINKOND"),
    }
    rows = [(name, *values, "AVERLAND") for name, values in cases.items()]
    records = frame(spark, schemas.UNIQUE_ADDRESSES, rows)
    fixed_df = with_area_fixes(records, gazetteer, postal_areas(gazetteer))
    assert sum("address_key" in columns for columns in shuffled_columns(fixed_df)) == 1
    assert rows_of(
        fixed_df, "address_key", "postcode_fix.postcode", "city_fix.city"
    ) == [
        ("no number", "00950", None),
        ("no postcode", "00950", None),
        ("other city", None, "TINKOND"),
        ("other street", None, None),
        ("right", None, None),
    ]


def test_repairs_compute_keys_after_deduplication(
    spark, raw, gazetteer, tables, monkeypatch
):
    new_addresses_calls = spy_on(monkeypatch, load, "new_addresses")
    rules = frame(spark, schemas.ADDRESS_RULES, [])
    records = load.load_with_repairs(raw, rules, gazetteer, tables, "repair")
    expected = [(n, key_of(1), None) for n in (None, *range(30))] + [
        (99, None, "missing_street")
    ]
    assert rows_of(records) == expected
    assert rows_of(tables.rejected.read(), "source_id", "address_line") == [(99, "n/a")]
    assert shuffled_columns(new_addresses_calls[0][0]) == [set(schemas.ADDRESS_FIELDS)]


def test_materialized_repairs_omit_keys_and_keep_raw_text_only_for_rejects(
    spark, raw, gazetteer, tables, monkeypatch
):
    rescue_calls = spy_on(monkeypatch, rescue, "materialize")
    load_calls = spy_on(monkeypatch, load, "materialize")
    rules = frame(spark, schemas.ADDRESS_RULES, [])
    load.load_with_repairs(raw, rules, gazetteer, tables, "repair")
    assert rows_of(tables.results.read(), "address_key", "place_id") == [
        (key_of(1), "a")
    ]
    assert not any(
        "address_key" in call[0].columns for call in rescue_calls + load_calls
    )
    assert rows_of(
        load_calls[0][-1].filter("typed IS NOT NULL"), "typed.address_line"
    ) == [("n/a",)]


@pytest.mark.usefixtures("at_scale")
def test_postcodes_are_aggregated_only_for_repair_candidates(spark, monkeypatch):
    places = [place(f"p{n}", str(n), "MILL ROAD") for n in range(20)]
    places.append(("twin", "2", "MILL ROAD", "00951", "TINKOND", "AVERLAND"))
    gazetteer = frame(spark, schemas.GAZETTEER, places)
    rows = [
        (number, number, "MILL ROAD", None, "TINKOND", "AVERLAND") for number in "12"
    ]
    records = frame(spark, schemas.UNIQUE_ADDRESSES, rows)
    join_calls = spy_on(monkeypatch, repairs, "spread_join")
    fixed_df = with_area_fixes(records, gazetteer, postal_areas(gazetteer))
    assert rows_of(fixed_df, "house_no", "postcode_fix.postcode") == [
        ("1", "00950"),
        ("2", None),
    ]
    (postcodes,) = (call[1] for call in join_calls if call[2] == ["site"])
    assert rows_of(postcodes, "site.house_no") == [("1",)]


def test_key_digest_is_null_for_malformed_keys(spark):
    key = key_of(1)
    key_variants = [key, key.upper(), f"{key}\n", key[1:], "", None]
    keys = frame(spark, "id INT, address_key STRING", list(enumerate(key_variants)))
    assert rows_of(keys.select("id", key_digest()).dropna()) == [
        (0, bytes.fromhex(key))
    ]

"""Tests for the address cleaning rules on individual values."""

import hashlib
import unicodedata

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from addressflow.cleaning.dedup import dedup_addresses, dedup_with_rejects
from addressflow.cleaning.lines import split_units_and_boxes
from addressflow.cleaning.rules import mine_abbreviations
from addressflow.cleaning.steps import CleaningRules, clean_addresses, prepare_addresses
from addressflow.geocoding.results import known_addresses, new_addresses
from addressflow.schemas import ADDRESS_RULES, GAZETTEER, RAW_ADDRESSES, SOURCE_RECORDS
from addressflow.sources.dataset import read_table
from tests.helpers import frame, rows_of, shuffled_columns
from tests.town import place, record


def lines(spark, texts):
    return frame(spark, SOURCE_RECORDS, list(enumerate(texts)))


def assert_column_values(df, columns, expected):
    """Assert that ``columns`` of ``df``, ordered by source_id, match ``expected.values()``."""
    rows = [row[1:] for row in rows_of(df, "source_id", *columns)]
    assert dict(zip(expected, rows, strict=True)) == expected


def test_normalises_text(spark):
    expected = {
        " Łodrávia; ": ("LODRAVIA",),
        "Hauptstraße ẞ": ("HAUPTSTRASSE SS",),
        unicodedata.normalize("NFD", "Żółć Việt"): ("ZOLC VIET",),
        "Việt ǿ đ İı": ("VIET O D II",),
        "æble йод ё": ("ÆBLE ЙОД Ё",),
        "a\tb\nc\N{NO-BREAK SPACE}d": ("A B C D",),
        "12/3": ("12 3",),
        "裏口へ 📦 keep_dry": ("裏口へ KEEP DRY",),
        "ﬁeld ½": ("FIELD ½",),
        "note, " * 5000: (("NOTE " * 5000).strip(),),
        "n/a": (None,),
        "???": (None,),
        " Unknown ": (None,),
        "unknown road": ("UNKNOWN ROAD",),
        None: (None,),
    }
    assert_column_values(
        clean_addresses(lines(spark, expected)), ["address_line"], expected
    )


def test_removes_postcode_spaces_after_placeholder_detection(spark):
    expected = {
        "004-254": ("004254",),
        "n/a": (None,),
        "t b d": ("TBD",),
        "na": ("NA",),
    }
    records_df = frame(
        spark, "source_id BIGINT, postcode STRING", list(enumerate(expected))
    )
    assert_column_values(clean_addresses(records_df), ["postcode"], expected)


def test_extracts_house_number_and_expands_street_type(spark):
    expected = {
        "1 St. Odrin St.": ("1", "ST ODRIN STREET"),
        "ST ODRIN STREET 1": ("1", "ST ODRIN STREET"),
        "Mill Rd 007a": ("007A", "MILL ROAD"),
        "21st Ave 3": ("3", "21ST AVENUE"),
        "3 Route 66": ("3", "ROUTE 66"),
        "5 5": ("5", "5"),
        "12": ("12", None),
        "ln": (None, "LANE"),
        "12AB First": (None, "12AB FIRST"),
        None: (None, None),
    }
    assert_column_values(
        prepare_addresses(lines(spark, expected)), ["house_no", "street"], expected
    )


def test_custom_rules_override_defaults(spark):
    rules = CleaningRules(placeholders=("KEINE",), street_types={"STR": "STRASSE"})
    expected = {
        "Lange Str. 4": ("LANGE STRASSE",),
        "keine": (None,),
        "Tbd Rd": ("TBD RD",),
    }
    assert_column_values(
        prepare_addresses(lines(spark, expected), rules), ["street"], expected
    )


def test_reject_reason_is_first_missing_field_and_only_valid_records_have_keys(spark):
    key = hashlib.sha256(b"|MILL ROAD||TINKOND|AVERLAND").hexdigest()
    expected = {
        ("12", None, None, None): ("missing_street", None),
        ("Mill Rd", "1", "???", None): ("missing_city", None),
        ("Mill Rd", "1", "Tinkond", "-"): ("missing_country", None),
        ("Mill Rd", None, "Tinkönd", "Averland"): (None, key),
    }
    records_df = frame(
        spark, SOURCE_RECORDS, [(n, *text) for n, text in enumerate(expected)]
    )
    assert_column_values(
        prepare_addresses(records_df), ["reject_reason", "address_key"], expected
    )


def test_extracts_units_and_po_boxes(spark):
    expected = {
        "Flat 3b, 7 Mill Rd": ("FLAT", "3B", None, "7", "MILL ROAD"),
        "P.O. Box 9": (None, None, "9", None, None),
        "Unit 1 Suite 2 Mill Rd PO Box 3": (
            "UNIT",
            "1",
            "3",
            None,
            "SUITE 2 MILL ROAD",
        ),
        "PO Box Apt 1 22": ("APT", "1", None, "22", "PO BOX"),
    }
    result_df = split_units_and_boxes(
        lines(spark, [*expected, "Flat Road 3", "Subunit 4", None])
    )
    assert_column_values(
        result_df, ["unit_type", "unit_no", "po_box", "house_no", "street"], expected
    )


@pytest.mark.usefixtures("at_scale")
def test_mines_abbreviations_from_similar_streets(spark):
    suffixes = ("B", "BD", "BLVD", "BLVRD", "BDLV", "BRODWAY", "XD")
    records = [record(n, f"1 Mill {word}") for n, word in enumerate(suffixes)]
    places = [
        place(word, "1", f"MILL {word}") for word in ("BOULEVARD", "BROADWAY", "BY")
    ]
    result_df = mine_abbreviations(
        dedup_addresses(frame(spark, RAW_ADDRESSES, records)),
        frame(spark, GAZETTEER, places),
        frame(spark, ADDRESS_RULES, [("BLVD", "street", "BOULEVARD")]),
    )
    assert rows_of(result_df, "short_word", "full_word", "has_rule") == [
        ("B", "BOULEVARD", False),
        ("B", "BROADWAY", False),
        ("BD", "BOULEVARD", False),
        ("BD", "BROADWAY", False),
        ("BLVD", "BOULEVARD", True),
        ("BLVRD", "BOULEVARD", False),
    ]


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.text(st.characters(max_codepoint=0x2200)), min_size=100, max_size=200)
)
def test_cleaning_is_idempotent(spark, texts):
    cleaned_df = clean_addresses(lines(spark, texts))
    assert rows_of(clean_addresses(cleaned_df)) == rows_of(cleaned_df)


@pytest.mark.parametrize("partitions", [1, 7])
def test_dedup_with_rejects_accounts_for_every_record(spark, odd_dir, partitions):
    raw_df = read_table(spark, odd_dir, "raw_addresses")
    result = dedup_with_rejects(raw_df.repartition(partitions))
    assert rows_of(result.addresses) == rows_of(dedup_addresses(raw_df))
    n_valid = sum(n for (n,) in rows_of(result.addresses, "n_records"))
    assert n_valid + result.rejected.count() == raw_df.distinct().count()


def test_known_and_new_addresses_partition_the_input(spark, odd_dir):
    addresses_df = dedup_addresses(read_table(spark, odd_dir, "raw_addresses"))
    results_df = read_table(spark, odd_dir, "geocode_results")
    known_keys = rows_of(known_addresses(addresses_df, results_df), "address_key")
    new_keys = rows_of(new_addresses(addresses_df, results_df), "address_key")
    assert known_keys and new_keys
    assert sorted(known_keys + new_keys) == rows_of(addresses_df, "address_key")


@pytest.mark.usefixtures("at_scale")
def test_dedup_shuffles_raw_text_once_and_counts_hot_key_duplicates_once(spark):
    rows = [record(n, "1 Mill Rd" if n % 2 else "n/a") for n in range(80)] + [
        record(None, "n/a")
    ]
    raw_df = frame(spark, RAW_ADDRESSES, 2 * rows)
    deduped_df = dedup_addresses(raw_df)
    result = dedup_with_rejects(raw_df)
    assert sum("address_line" in cols for cols in shuffled_columns(deduped_df)) == 1
    assert rows_of(deduped_df, "source_id", "n_records") == [(1, 40)]
    assert rows_of(result.addresses) == rows_of(deduped_df)
    assert rows_of(result.rejected, "source_id") == [
        (n,) for n in (None, *range(0, 80, 2))
    ]

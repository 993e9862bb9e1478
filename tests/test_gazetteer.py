"""Tests for per-batch overhead against a large gazetteer. Misspelt street names are synthetic."""

import pytest

from addressflow import schemas
from addressflow.geocoding import gazetteer
from addressflow.plans import load
from addressflow.plans.backfill import backfill_monthly
from addressflow.streaming import addresses
from addressflow.streaming.feeds import drain, replay_as_stream
from tests.helpers import FileFeed, spy_on, frame, rows_of, shuffled_columns
from tests.town import FEBRUARY, JANUARY, key_of, place, record

pytestmark = pytest.mark.usefixtures("at_scale")


@pytest.fixture
def geocoder(spark):
    places = [place(f"p{n}", str(n), "MILL ROAD") for n in range(50)]
    return gazetteer.GazetteerGeocoder(frame(spark, schemas.GAZETTEER, places))


def test_backfill_reuses_street_index_across_months(
    spark, geocoder, tables, tmp_path, monkeypatch
):
    index_calls = spy_on(monkeypatch, gazetteer, "EditDistanceIndex")
    rows = [
        record(1, "1 Mil Rd"),
        record(2, "2 Mil Rd", FEBRUARY),
        record(3, "77 Mil Rd"),
    ]
    backfill_monthly(
        frame(spark, schemas.RAW_ADDRESSES, rows), geocoder, tables, f"{tmp_path}/log"
    )
    assert rows_of(tables.results.read(), "place_id") == [(None,), ("p1",), ("p2",)]
    # The street is indexed twice: by postcode and by city.
    assert [call[0].count() for call in index_calls] == [2]


def test_batch_shuffles_only_matching_places(spark, tables, tmp_path, monkeypatch):
    places = [
        place(name, "1", f"{name} ROAD")
        for name in ("MILL", "CHURCH", "STATION", "QUARRY")
    ]
    geocoder = gazetteer.GazetteerGeocoder(frame(spark, schemas.GAZETTEER, places))
    dedup_calls = spy_on(monkeypatch, gazetteer, "_collapse_copies")
    records = FileFeed(spark, tmp_path / "records", schemas.RAW_ADDRESSES)
    records.send(record(1, "1 Mill Rd"), record(2, "1 Chirch Rd"))
    drain(
        addresses.load_continuously(records.stream, geocoder, tables),
        f"{tmp_path}/progress",
    )
    assert rows_of(tables.final.read(), "place_id") == [("CHURCH",), ("MILL",)]
    assert [rows_of(call[0], "place.place_id") for call in dedup_calls] == [
        [("MILL",)],
        [("CHURCH",)],
    ]


def test_corrections_reuse_index_across_micro_batches(
    spark, geocoder, tmp_path, monkeypatch
):
    index_calls = spy_on(monkeypatch, gazetteer, "EditDistanceIndex")
    edits = FileFeed(spark, tmp_path / "edits", schemas.ADDRESS_EDITS)
    for n in (1, 2):
        edits.send((n, n, "upsert", *record(n, f"{n} Mil Rd")[1:5], JANUARY))
    positions = addresses.corrections_table(spark, f"{tmp_path}/positions")
    drain(
        addresses.geocode_corrections(edits.stream, geocoder, positions),
        f"{tmp_path}/progress",
    )
    assert rows_of(positions.read(), "source_id", "place_id") == [(1, "p1"), (2, "p2")]
    assert len(index_calls) == 1


def test_load_computes_address_keys_only_after_lookups(
    spark, geocoder, tables, monkeypatch
):
    new_address_calls = spy_on(monkeypatch, load, "new_addresses")
    record_calls = spy_on(monkeypatch, load, "record_results")
    materialize_calls = spy_on(monkeypatch, gazetteer, "materialize")
    rows = [record(1, "1 Mill Rd"), record(2, "2 Mil Rd"), record(3, "3 Mill Rd")]
    for run_id, batch in (("first", rows[:1]), ("second", rows)):
        load.settle_addresses(
            frame(spark, schemas.RAW_ADDRESSES, batch), geocoder, tables, run_id
        )
    assert rows_of(tables.results.read(), "place_id", "address_key", "run_id") == [
        ("p1", key_of(1), "first"),
        ("p2", key_of(2, "MIL ROAD"), "second"),
        ("p3", key_of(3), "second"),
    ]
    shuffles = shuffled_columns(new_address_calls[1][-1]) + shuffled_columns(
        record_calls[1][0]
    )
    assert shuffles and not any("address_key" in columns for columns in shuffles)
    assert not any("address_key" in call[0].columns for call in materialize_calls)


def test_empty_strings_match_nulls_and_addresses_are_deduplicated(spark):
    places = frame(spark, schemas.GAZETTEER, [place("a", "", "MILL ROAD")]).replace(
        "00950", ""
    )
    address = key_of("", postcode=""), None, "MILL ROAD", None, "TINKOND", "AVERLAND"
    input_df = frame(spark, schemas.UNIQUE_ADDRESSES, 2 * [address])
    results = gazetteer.GazetteerGeocoder(places)(input_df)
    assert rows_of(results, "address_key", "place_id", "distance") == [
        (address[0], "a", 0)
    ]


@pytest.mark.parametrize("n_rows", [0, 100])
def test_large_table_is_replayed_without_shuffle(spark, tmp_path, monkeypatch, n_rows):
    spark.range(n_rows).write.parquet(f"{tmp_path}/table")
    table = spark.read.parquet(f"{tmp_path}/table")
    batches = []
    repartition_calls = spy_on(monkeypatch, type(table), "repartition")
    writer = replay_as_stream(table).writeStream.foreachBatch(
        lambda df, _: batches.append(rows_of(df))
    )
    drain(writer, f"{tmp_path}/progress")
    assert sorted(sum(batches, [])) == [(n,) for n in range(n_rows)]
    assert len(batches) == (3 if n_rows else 1)
    assert not repartition_calls

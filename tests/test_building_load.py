"""Tests for the load that geocodes once per building. The misspelt addresses are synthetic."""

import pytest

from addressflow import schemas
from addressflow.cli import main
from addressflow.plans import by_building
from addressflow.sources.tables import Table
from tests.helpers import frame, rows_of
from tests.town import key_of, record

RIGHT = "MILLBROOK ROAD"
TYPO = "MILLBROK ROAD"
SLIP = "MILLBROOK ROAT"


def result(house_no, street, outcome, place_id=None):
    return key_of(house_no, street), outcome, place_id, None, 1.0, 2.0, "address", "old"


def records(*addresses):
    """Build raw records, duplicating the correct spelling so it becomes the group leader."""
    lines = [
        f"{n} {street}" for n, street in addresses for _ in range(1 + (street == RIGHT))
    ]
    return [record(source_id, line) for source_id, line in enumerate(lines)]


@pytest.mark.usefixtures("at_scale")
def test_variants_inherit_only_when_building_has_one_place(spark, tables, tmp_path):
    existing = [result(2, RIGHT, "accepted", "b")]
    existing += [
        result(3, RIGHT, "accepted", "c"),
        result(3, SLIP, "accepted", "rival"),
    ]
    tables.results.replace(frame(spark, schemas.GEOCODE_RESULTS, existing))
    responses = [result(1, RIGHT, "accepted", "a"), result(3, TYPO, "accepted", "c")]
    responses += [result(4, RIGHT, "no_match"), result(4, TYPO, "accepted", "d")]
    responses += [result(5, RIGHT, "retry"), result(5, TYPO, "no_match")]
    requested_keys = []

    def fake_geocoder(addresses_df):
        requested_keys.extend(rows_of(addresses_df, "address_key"))
        return frame(spark, schemas.GEOCODE_RESULTS, responses)

    variants = [(n, street) for n in range(1, 6) for street in (RIGHT, TYPO)]
    raw_df = frame(
        spark, schemas.RAW_ADDRESSES, [*records(*variants, (3, SLIP)), record(99, None)]
    )
    inherited_table = Table(spark, str(tmp_path / "inherited"), by_building.INHERITED)
    gazetteer_df = frame(spark, schemas.GAZETTEER, [])
    final_df = by_building.load_by_building(
        raw_df, gazetteer_df, fake_geocoder, tables, inherited_table, "new"
    )

    assert sorted(requested_keys) == sorted(response[:1] for response in responses)
    inherited_rows = [
        result(1, TYPO, "accepted", "a"),
        result(2, TYPO, "accepted", "b"),
    ]
    expected = sorted(
        row[:3] for row in existing + responses + inherited_rows if row[1] != "retry"
    )
    assert (
        rows_of(tables.results.read(), "address_key", "outcome", "place_id") == expected
    )
    expected_lineage = sorted(
        (key_of(n, TYPO), key_of(n, RIGHT), "new") for n in (1, 2)
    )
    assert rows_of(inherited_table.read()) == expected_lineage
    assert rows_of(final_df, "place_id") == [("a",), ("b",), ("c",), ("d",), ("rival",)]
    assert rows_of(tables.rejected.read(), "source_id") == [(99,)]


def test_interrupted_load_resumes_without_repeating_requests(
    spark, tables, tmp_path, monkeypatch
):
    raw_df = frame(spark, schemas.RAW_ADDRESSES, records((1, RIGHT), (1, TYPO)))
    raw_df.write.parquet(str(tmp_path / "source"))
    frame(spark, schemas.GAZETTEER, []).write.parquet(str(tmp_path / "gazetteer"))
    # Stub the provider with a local file containing a synthetic response.
    response_file = tmp_path / "1+MILLBROOK+ROAD,+00950+TINKOND,+AVERLAND"
    response_file.write_text(
        '{"status":"ok","candidates":'
        '[{"place_id":"x","match_level":"address","distance":0,"lat":1,"lon":2}]}'
    )
    path_options = (
        "source",
        "gazetteer",
        "staging",
        "inherited",
        "results",
        "final",
        "rejected",
    )
    argv = ["load-buildings", f"--url=file://{tmp_path}/{{query}}", "--run-id=r"]
    argv += [f"--{name}={tmp_path / name}" for name in path_options]

    def interrupt(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(by_building, "record_results", interrupt)
        main(argv)
    response_file.write_text('{"status":"no_match","candidates":[]}')
    main(argv)
    assert rows_of(tables.results.read(), "place_id") == [("x",), ("x",)]
    inherited_table = Table(spark, str(tmp_path / "inherited"), by_building.INHERITED)
    assert rows_of(inherited_table.read()) == [(key_of(1, TYPO), key_of(1, RIGHT), "r")]

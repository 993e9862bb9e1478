"""End-to-end tests for the CLI jobs."""

import json

import pytest

from addressflow import schemas
from addressflow.cli import main
from addressflow.sources.tables import Table
from tests.helpers import frame, rows_of
from tests.town import FEATURE_LAYOUT, JANUARY, features, place, record

TABLES = ("results", "final", "rejected")


@pytest.fixture
def run(spark, tmp_path):
    """Write sample inputs and return a job runner that maps path options to ``tmp_path / name``."""
    records = [record(1, "1 Mill Rd"), record(2, "MILL ROAD 1"), record(3, "???")]
    frame(spark, schemas.RAW_ADDRESSES, records).write.parquet(str(tmp_path / "source"))
    gazetteer_df = frame(spark, schemas.GAZETTEER, [place("a", "1", "MILL ROAD")])
    gazetteer_df.write.parquet(str(tmp_path / "gazetteer"))

    def run_job(job, path_options, *extra_args):
        main(
            [
                job,
                *(f"--{name}={tmp_path / name}" for name in path_options),
                *extra_args,
            ]
        )

    return run_job


@pytest.mark.parametrize(
    ("job", "path", "more"),
    [
        ("load", (), ["--run-id=r"]),
        ("backfill", ["ledger"], []),
        ("stream", ["checkpoint"], []),
    ],
)
def test_load_jobs_write_final_and_rejected_tables(run, tables, job, path, more):
    run(job, ["source", "gazetteer", *TABLES, *path], *more)
    assert rows_of(tables.final.read(), "place_id") == [("a",)]
    assert rows_of(tables.rejected.read(), "source_id") == [(3,)]


def test_provider_load_and_geojson_export(run, tables, tmp_path):
    # Stub the provider with a local file containing a synthetic response.
    (tmp_path / "1+MILL+ROAD,+00950+TINKOND,+AVERLAND").write_text(
        '{"status":"ok","candidates":'
        '[{"place_id":"x","match_level":"address","distance":0,"lat":1,"lon":2}]}'
    )
    url = f"--url={tmp_path.as_uri()}/{{query}}"
    run(
        "load-provider",
        ["source", "staging", *TABLES],
        url,
        "--run-id=r",
        "--workers=1",
    )
    assert rows_of(tables.final.read()) == [("x", None, 1.0, 2.0, "r")]
    run("export-geojson", ["final", "output"])
    assert len(list(tmp_path.glob("output/*/tile=1_2/*.json"))) == 1


def test_provider_load_with_custom_response_layout(run, tables, tmp_path):
    (tmp_path / "1+MILL+ROAD,+00950+TINKOND,+AVERLAND").write_text(features("house"))
    (tmp_path / "layout").write_text(json.dumps(FEATURE_LAYOUT))
    url = f"--url={tmp_path.as_uri()}/{{query}}"
    run("load-provider", ["source", "staging", "layout", *TABLES], url, "--run-id=r")
    assert rows_of(tables.final.read()) == [("17", None, 1.0, 2.0, "r")]


@pytest.mark.parametrize(
    ("job", "paths", "more", "place_id"),
    [
        ("load-tiered", ["rules", "gazetteer"], [], "a"),
        ("load-tiered", ["rules"], ["--geocoders=provider"], "17"),
        ("stream-provider", ["checkpoint", "given-up"], [], "17"),
    ],
)
def test_tiered_and_streaming_loads_publish_and_roll_back(
    spark, run, tables, tmp_path, job, paths, more, place_id
):
    (tmp_path / "1+MILL+ROAD,+00950+TINKOND,+AVERLAND").write_text(features("house"))
    (tmp_path / "layout").write_text(json.dumps(FEATURE_LAYOUT))
    frame(spark, schemas.ADDRESS_RULES, []).write.parquet(str(tmp_path / "rules"))
    url = f"--url={tmp_path.as_uri()}/{{query}}"
    run(job, ["source", "staging", "layout", *TABLES, *paths], url, "--run-id=r", *more)
    assert rows_of(tables.final.read(), "place_id", "run_id") == [(place_id, "r")]
    run("roll-back", ["results", "final", "archive"], "r")
    assert tables.results.read().isEmpty() and tables.final.read().isEmpty()


def test_trains_and_applies_edit_costs_without_labels(spark, run, tmp_path):
    frame(spark, schemas.MATCH_REVIEWS, []).write.parquet(str(tmp_path / "decisions"))
    misspelt_df = frame(spark, schemas.RAW_ADDRESSES, [record(4, "1 Mil Rd")])
    misspelt_df.write.parquet(str(tmp_path / "source"), mode="append")
    inputs = ["source", "gazetteer", "model"]
    run("learn-edits", [*inputs, "decisions", "report"], "--held-out-from=2025-04-01")
    run("match-streets", [*inputs, "output"])
    output_table = Table(
        spark, str(tmp_path / "output"), "place_id STRING, matched BOOLEAN"
    )
    assert rows_of(output_table.read()) == [("a", False)]


def test_trains_line_tagger_and_geocodes_lines(spark, run, tmp_path):
    labels = ["house_no", "street", "street", "postcode", "city", "country"]
    line = (1, "1 Mill Rd 00950 Tinkond Averland", labels, JANUARY)
    frame(spark, schemas.TAGGED_LINES, [line]).write.parquet(str(tmp_path / "lines"))
    inputs = ["lines", "gazetteer", "model", "rejected"]
    run("learn-lines", [*inputs, "report"], "--held-out-from=2025-04-01")
    run("geocode-lines", [*inputs, "output"])
    assert rows_of(
        Table(spark, str(tmp_path / "output"), "place_id STRING").read()
    ) == [("a",)]


def test_maintenance_jobs_run_in_sequence(spark, run, tables, tmp_path):
    for name, schema, row in (
        ("rules", schemas.ADDRESS_RULES, ("MIL", "street", "MILL")),
        ("decisions", schemas.MATCH_REVIEWS, (1, 1, "a", True, JANUARY)),
        ("changes", schemas.GAZETTEER_CHANGES, (1, "a", "delete")),
    ):
        frame(spark, schema, [row]).write.parquet(str(tmp_path / name))
    run("load-repaired", ["source", "rules", "gazetteer", *TABLES], "--run-id=r")
    run(
        "decide", ["decisions", "source", "gazetteer", "results", "final"], "--run-id=d"
    )
    run("collapse", ["results", "final", "mapping"])
    run("purge", ["source", "results", "staging", "final"])
    assert rows_of(tables.final.read(), "place_id", "run_id") == [("a", "r")]
    run("retire", ["changes", "results", "final", "archive"])
    assert rows_of(tables.final.read()) == rows_of(tables.results.read()) == []


def test_dedup_writes_addresses_and_rejects(spark, run, tables, tmp_path):
    for _ in range(2):
        run("dedup", ["source", "output", "rejected"])
    addresses_df = Table(
        spark, str(tmp_path / "output"), schemas.UNIQUE_ADDRESSES
    ).read()
    assert rows_of(addresses_df, "street", "n_records") == [("MILL ROAD", 2)]
    assert rows_of(tables.rejected.read(), "reject_reason") == [("missing_street",)]


def test_geocode_files_writes_places_partitioned_by_country(spark, run, tmp_path):
    (tmp_path / "exports").mkdir()
    (tmp_path / "exports/a.csv").write_text(
        "1,1 Mill Rd,00950,Tinkond,Averland,\n2,,,,,\nbroken"
    )
    (tmp_path / "exports/b.jsonl").write_text(
        '{"id":1,"address":{"line":"1 Mill Road","town":"Tinkond","country":"Averland"}}'
    )
    for _ in range(2):
        run("geocode-files", ["exports", "gazetteer", "output"])

    def read_output(name, *columns):
        return rows_of(spark.read.parquet(str(tmp_path / "output" / name)), *columns)

    places = read_output("places", "place_id", "n_addresses", "n_sources")
    assert places == [("a", 2, 1)]
    assert read_output("malformed") == [("a.csv", "broken")]
    assert read_output("rejected", "source_id") == [(2,)]
    assert (tmp_path / "output/places/country=AVERLAND").is_dir()


def test_runs_query_by_name(spark, odd_dir, capsys):
    main(["query", "profile_address_fields", "--data", odd_dir])
    assert "n_distinct_clean" in capsys.readouterr().out

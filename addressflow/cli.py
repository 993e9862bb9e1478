"""Command-line interface. Spark settings, such as the master, come from ``spark-submit``."""

import argparse
import inspect
import json
from collections.abc import Callable, Sequence
from datetime import date
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from addressflow import schemas
from addressflow.cleaning.dedup import distinct_addresses
from addressflow.geocoding import free_form, weighted
from addressflow.geocoding.adapters import http_provider
from addressflow.geocoding.gazetteer import GazetteerGeocoder
from addressflow.geocoding.layout import DEFAULT_LAYOUT, ResponseLayout
from addressflow.geocoding.learnt import LearntGeocoder
from addressflow.geocoding.provider import STAGED_CALLS, CallPolicy, ProviderGeocoder
from addressflow.learning.edit_costs import EDIT_COSTS, EditCosts
from addressflow.learning.line_reader import LineReader
from addressflow.linking.buildings import group_by_building
from addressflow.plans import backfill, batch, by_building, load, upkeep
from addressflow.session import build_session, materialize, releasing_stages
from addressflow.sources import database, geojson
from addressflow.sources.dataset import (
    create_empty_df,
    read_addresses,
    read_with_schema,
)
from addressflow.sources.folders import write_snapshot
from addressflow.sources.tables import Table
from addressflow.streaming.addresses import load_continuously
from addressflow.streaming.feeds import drain, read_feed
from addressflow.streaming.retries import GIVEN_UP, RetryingLoad

QUERY_PACKAGES = (
    "cleaning",
    "geocoding",
    "sources",
    "plans",
    "reports",
    "linking",
    "spatial",
    "learning",
    "streaming",
)
_REQUIRED = {
    "source": "Parquet table of address records",
    "gazetteer": "Parquet table of known places",
    "rules": "Parquet table of replacement rules",
    "changes": "Parquet table of changes to the known places",
    "decisions": "Parquet table of the clerks' decisions on pairs of record and place",
    "lines": "Parquet table of free-form address lines",
    "archive": "where to keep the rows that are taken out",
    "mapping": "table of what was merged, and into what",
    "inherited": "table of the addresses that took over another spelling's result",
    "model": "where what was learnt is kept",
    "report": "table of how well the clerks' labels are met",
    "held-out-from": "day from which labels are kept for the report alone, such as 2025-04-01",
    "given-up": "table of addresses whose lookups never settled",
    "results": "table of settled lookups",
    "final": "table of accurate places",
    "rejected": "table of rejected records",
    "staging": "table of provider responses",
    "ledger": "table with one row per finished month",
    "checkpoint": "folder that keeps the stream's progress",
    "exports": "folder of .csv and .jsonl files",
    "output": "where to write",
    "data": "dataset folder that holds each table as <name>.parquet",
    "run-id": "name of this run; use it again to resume the run",
    "url": "address of the provider, with {query} and {key} in it",
    "jdbc-url": "JDBC address of the database",
    "table": "name of the table in the database",
}
_TABLES = ("results", "final", "rejected")
_LEARNING = ("gazetteer", "held-out-from", "model", "report")
_POLICY = (
    "max_qps",
    "workers",
    "max_in_flight",
    "max_calls",
    "first_wait_s",
    "wait_growth",
)

Query = Callable[[SparkSession, str], DataFrame]


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected job."""
    args = _parser().parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session("addressflow")
    with releasing_stages(spark):
        args.job(spark, args)


def dataset_queries() -> dict[str, Query]:
    """Return the public DataFrame-returning functions of the ``queries`` modules, by name."""
    queries = {}
    for package in QUERY_PACKAGES:
        module = import_module(f"addressflow.{package}.queries")
        for name, function in inspect.getmembers(module, inspect.isfunction):
            is_public = function.__module__ == module.__name__ and not name.startswith(
                "_"
            )
            if is_public and inspect.signature(function).return_annotation is DataFrame:
                queries[name] = function
    return queries


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="addressflow", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="job")

    def add_command(
        name: str, job: Callable, *required: str
    ) -> argparse.ArgumentParser:
        sub = subparsers.add_parser(name, help=job.__doc__, description=job.__doc__)
        sub.set_defaults(job=job)
        for option in required:
            sub.add_argument(f"--{option}", required=True, help=_REQUIRED[option])
        return sub

    def add_provider_options(sub: argparse.ArgumentParser) -> argparse.ArgumentParser:
        sub.add_argument(
            "--key-variable", help="the executors' environment variable with the key"
        )
        sub.add_argument(
            "--layout", type=Path, help="JSON file that describes the bodies"
        )
        for name in _POLICY:
            default = getattr(CallPolicy, name)
            sub.add_argument(
                f"--{name.replace('_', '-')}", type=type(default), default=default
            )
        return sub

    provider_args = ("source", "url", "staging", *_TABLES, "run-id")
    add_command("dedup", _dedup, "source", "output", "rejected")
    add_command("load", _load, "source", "gazetteer", *_TABLES, "run-id")
    add_command(
        "load-repaired",
        _load_repaired,
        "source",
        "rules",
        "gazetteer",
        *_TABLES,
        "run-id",
    )
    add_provider_options(add_command("load-provider", _load_provider, *provider_args))
    add_command(
        "load-learnt", _load_learnt, "source", "gazetteer", "model", *_TABLES, "run-id"
    )
    add_provider_options(
        add_command(
            "load-buildings", _load_buildings, *provider_args, "gazetteer", "inherited"
        )
    )
    tiered_parser = add_provider_options(
        add_command("load-tiered", _load_tiered, *provider_args, "rules")
    )
    tiered_parser.add_argument("--gazetteer", help=_REQUIRED["gazetteer"])
    geocoders = ["gazetteer", "provider"]
    tiered_parser.add_argument(
        "--geocoders",
        nargs="+",
        choices=geocoders,
        default=geocoders,
        help="in this order",
    )
    stream_provider_parser = add_provider_options(
        add_command("stream-provider", _stream_provider, *provider_args, "checkpoint")
    )
    stream_provider_parser.add_argument(
        "--given-up", required=True, help=_REQUIRED["given-up"]
    )
    stream_provider_parser.add_argument("--files-per-batch", type=int, default=1000)
    stream_provider_parser.add_argument(
        "--keep-running", action="store_true", help="wait for more records"
    )
    stream_provider_parser.add_argument(
        "--gazetteer", help=f"{_REQUIRED['gazetteer']}, to be tried first"
    )
    retry_args = ("given-up", "url", "staging", "results", "final", "run-id")
    add_provider_options(add_command("retry", _retry, *retry_args))
    add_command("backfill", _backfill, "source", "gazetteer", *_TABLES, "ledger")
    stream_parser = add_command(
        "stream", _stream, "source", "gazetteer", *_TABLES, "checkpoint"
    )
    stream_parser.add_argument("--files-per-batch", type=int, default=1000)
    add_command("geocode-files", _geocode_files, "exports", "gazetteer", "output")
    ingest_parser = add_command(
        "ingest-database", _ingest_database, "jdbc-url", "table", "output"
    )
    ingest_parser.add_argument(
        "--column",
        nargs=2,
        action="append",
        default=[],
        metavar=("SOURCE_NAME", "DATABASE_NAME"),
    )
    add_command("export-geojson", _export_geojson, "final", "output")
    add_command("retire", _retire, "changes", "results", "final", "archive")
    add_command(
        "decide",
        _decide,
        "decisions",
        "source",
        "gazetteer",
        "results",
        "final",
        "run-id",
    )
    add_command("collapse", _collapse, "results", "final", "mapping")
    add_command("purge", _purge, "source", "results", "staging", "final")
    rollback_parser = add_command(
        "roll-back", _roll_back, "results", "final", "archive"
    )
    rollback_parser.add_argument("run_ids", nargs="+", metavar="run-id")
    add_command("learn-edits", _learn_edits, "source", "decisions", *_LEARNING)
    add_command(
        "match-streets", _match_streets, "source", "gazetteer", "model", "output"
    )
    add_command("learn-lines", _learn_lines, "lines", "rejected", *_LEARNING)
    add_command(
        "geocode-lines",
        _geocode_lines,
        "lines",
        "gazetteer",
        "model",
        "rejected",
        "output",
    )
    add_command(
        "group-buildings",
        _group,
        "source",
        "gazetteer",
        "decisions",
        "mapping",
        "report",
    )
    query_parser = add_command("query", _query, "data")
    query_parser.add_argument("name", choices=sorted(dataset_queries()), metavar="name")
    query_parser.add_argument(
        "--output", help="where to store the result; by default its top is shown"
    )
    return parser


def _dedup(spark: SparkSession, args: argparse.Namespace) -> None:
    """Clean and deduplicate a source, writing its unique addresses and rejected records."""
    batch.write_unique_addresses(spark, args.source, args.output, args.rejected)


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Geocode new addresses against the gazetteer and publish the accurate results."""
    load.load_with_gazetteer(
        spark, args.source, args.gazetteer, _load_tables(spark, args), args.run_id
    )


def _load_repaired(spark: SparkSession, args: argparse.Namespace) -> None:
    """Apply replacement rules and all repairs to records not yet accepted, then load them."""
    load.load_with_repairs(
        read_addresses(spark, args.source),
        read_with_schema(spark, args.rules, schemas.ADDRESS_RULES),
        read_with_schema(spark, args.gazetteer, schemas.GAZETTEER),
        _load_tables(spark, args),
        args.run_id,
    )


def _load_provider(spark: SparkSession, args: argparse.Namespace) -> None:
    """Geocode new addresses through an HTTP provider and publish the accurate results."""
    raw = read_addresses(spark, args.source)
    load.geocode_load(
        raw, _provider_geocoder(spark, args), _load_tables(spark, args), args.run_id
    )


def _load_learnt(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load against the gazetteer, resolving unmatched and ambiguous addresses by edit cost."""
    costs = EditCosts.from_table(read_with_schema(spark, args.model, EDIT_COSTS))
    geocoder = LearntGeocoder(
        read_with_schema(spark, args.gazetteer, schemas.GAZETTEER), costs
    )
    raw = read_addresses(spark, args.source)
    load.geocode_load(raw, geocoder, _load_tables(spark, args), args.run_id)


def _load_buildings(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load through an HTTP provider, sharing one lookup across a building's address variants."""
    by_building.load_by_building(
        read_addresses(spark, args.source),
        read_with_schema(spark, args.gazetteer, schemas.GAZETTEER),
        _provider_geocoder(spark, args),
        _load_tables(spark, args),
        Table(spark, args.inherited, by_building.INHERITED),
        args.run_id,
    )


def _load_tiered(spark: SparkSession, args: argparse.Namespace) -> None:
    """Repair the records, then run each geocoder in order on the addresses not yet accepted."""
    gazetteer = create_empty_df(spark, schemas.GAZETTEER)
    if args.gazetteer:
        gazetteer = read_with_schema(spark, args.gazetteer, schemas.GAZETTEER)
    geocoders = {
        "gazetteer": GazetteerGeocoder(gazetteer),
        "provider": _provider_geocoder(spark, args),
    }
    load.load_with_repairs(
        read_addresses(spark, args.source),
        read_with_schema(spark, args.rules, schemas.ADDRESS_RULES),
        gazetteer,
        _load_tables(spark, args),
        args.run_id,
        [geocoders[name] for name in args.geocoders],
    )


def _stream_provider(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stream new files through an HTTP provider until each lookup resolves or exhausts retries."""
    records = read_feed(
        spark, args.source, schemas.SOURCE_RECORDS, args.files_per_batch
    )
    dead_letter_table = Table(spark, args.given_up, GIVEN_UP)
    gazetteer_geocoder = _gazetteer_geocoder(spark, args) if args.gazetteer else None
    job = RetryingLoad(
        _provider_geocoder(spark, args),
        _load_tables(spark, args),
        dead_letter_table,
        gazetteer_geocoder,
    )
    if args.keep_running:
        job.start(records, args.checkpoint).awaitTermination()
    else:
        job.drain(records, args.checkpoint)


def _retry(spark: SparkSession, args: argparse.Namespace) -> None:
    """Retry the provider lookups in a stream's dead-letter table, e.g. after an outage."""
    load.retry_failed_lookups(
        Table(spark, args.given_up, GIVEN_UP),
        _provider_geocoder(spark, args),
        load.results_table(spark, args.results),
        load.final_table(spark, args.final),
    )


def _backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Backfill the full history month by month, resuming where a previous run stopped."""
    raw = read_with_schema(spark, args.source, schemas.RAW_ADDRESSES)
    backfill.backfill_monthly(
        raw, _gazetteer_geocoder(spark, args), _load_tables(spark, args), args.ledger
    )


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Incrementally load the Parquet files added to the source directory since the last run."""
    records = read_feed(
        spark, args.source, schemas.SOURCE_RECORDS, args.files_per_batch
    )
    drain(
        load_continuously(
            records, _gazetteer_geocoder(spark, args), _load_tables(spark, args)
        ),
        args.checkpoint,
    )


def _geocode_files(spark: SparkSession, args: argparse.Namespace) -> None:
    """Geocode a directory of CSV and JSON exports and write the accurate places."""
    batch.geocode_export_files(spark, args.exports, args.gazetteer, args.output)


def _ingest_database(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ingest new address records from a SQL database over JDBC."""
    source = database.SourceDatabase(args.jdbc_url, args.table, dict(args.column))
    database.ingest_database(spark, source, args.output)


def _export_geojson(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export the final table as tiled GeoJSON and print the output directory."""
    places = read_with_schema(spark, args.final, schemas.FINAL_PLACES)
    print(geojson.export_geojson(places, args.output))


def _retire(spark: SparkSession, args: argparse.Namespace) -> None:
    """Remove deleted and degraded places from the final table and archive their results."""
    changes = read_with_schema(spark, args.changes, schemas.GAZETTEER_CHANGES)
    upkeep.retire_withdrawn_places(
        changes, *_results_and_final_tables(spark, args), args.archive
    )


def _decide(spark: SparkSession, args: argparse.Namespace) -> None:
    """Apply manual review decisions: store approved places and remove rejected geocodes."""
    upkeep.apply_review_decisions(
        read_with_schema(spark, args.decisions, schemas.MATCH_REVIEWS),
        read_addresses(spark, args.source),
        read_with_schema(spark, args.gazetteer, schemas.GAZETTEER),
        *_results_and_final_tables(spark, args),
        args.run_id,
    )


def _collapse(spark: SparkSession, args: argparse.Namespace) -> None:
    """Deduplicate final places that represent the same building under different IDs."""
    upkeep.collapse_duplicate_places(
        *_results_and_final_tables(spark, args), args.mapping
    )


def _purge(spark: SparkSession, args: argparse.Namespace) -> None:
    """Delete the results, responses and places of addresses that no source record references."""
    results, final = _results_and_final_tables(spark, args)
    staging = Table(spark, args.staging, STAGED_CALLS)
    upkeep.purge_unused_addresses(
        read_addresses(spark, args.source), results, staging, final
    )


def _roll_back(spark: SparkSession, args: argparse.Namespace) -> None:
    """Roll back faulty runs, keeping the places that other runs still reference."""
    upkeep.roll_back_runs(
        args.run_ids, *_results_and_final_tables(spark, args), args.archive
    )


def _learn_edits(spark: SparkSession, args: argparse.Namespace) -> None:
    """Train the edit cost model on manual review decisions."""
    weighted.match_with_learnt_costs(
        read_addresses(spark, args.source),
        read_with_schema(spark, args.gazetteer, schemas.GAZETTEER),
        read_with_schema(spark, args.decisions, schemas.MATCH_REVIEWS),
        date.fromisoformat(args.held_out_from),
        args.model,
        args.report,
    )


def _match_streets(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fuzzy-match each address that has no exact match, using the trained edit costs."""
    geocoder = _gazetteer_geocoder(spark, args)
    raw = read_addresses(spark, args.source)
    costs = EditCosts.from_table(read_with_schema(spark, args.model, EDIT_COSTS))
    unmatched = materialize(geocoder.unlisted(distinct_addresses(raw)))
    best_matches = weighted.lowest_cost_places(
        unmatched, weighted.street_tiles(geocoder), costs
    )
    print(write_snapshot(weighted.with_match_flag(best_matches, costs), args.output))


def _learn_lines(spark: SparkSession, args: argparse.Namespace) -> None:
    """Train the free-form address parser on manually labelled tokens."""
    free_form.learn_and_geocode_lines(
        read_with_schema(spark, args.lines, schemas.TAGGED_LINES),
        read_with_schema(spark, args.gazetteer, schemas.GAZETTEER),
        date.fromisoformat(args.held_out_from),
        args.model,
        args.rejected,
        args.report,
    )


def _geocode_lines(spark: SparkSession, args: argparse.Namespace) -> None:
    """Parse free-form address lines with a saved model and match them against the gazetteer."""
    lines = read_with_schema(spark, args.lines, "tagged_id BIGINT, address_line STRING")
    line_parser = LineReader.at(spark, args.model)
    geocoder = _gazetteer_geocoder(spark, args)
    geocoded = free_form.geocode_lines(lines, line_parser, geocoder, args.rejected)
    print(write_snapshot(geocoded, args.output))


def _group(spark: SparkSession, args: argparse.Namespace) -> None:
    """Map every address to the canonical address of its building."""
    group_by_building(
        read_addresses(spark, args.source),
        read_with_schema(spark, args.gazetteer, schemas.GAZETTEER),
        read_with_schema(spark, args.decisions, schemas.MATCH_REVIEWS),
        args.mapping,
        args.report,
    )


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a named query on a dataset directory."""
    result = dataset_queries()[args.name](spark, args.data)
    if args.output:
        print(write_snapshot(result, args.output))
    else:
        result.show()


def _load_tables(spark: SparkSession, args: argparse.Namespace) -> load.LoadTables:
    return load.LoadTables.at(spark, args.results, args.final, args.rejected)


def _results_and_final_tables(
    spark: SparkSession, args: argparse.Namespace
) -> tuple[Table, Table]:
    return load.results_table(spark, args.results), load.final_table(spark, args.final)


def _provider_geocoder(
    spark: SparkSession, args: argparse.Namespace
) -> ProviderGeocoder:
    return ProviderGeocoder(
        http_provider(args.url, args.key_variable),
        Table(spark, args.staging, STAGED_CALLS),
        args.run_id,
        CallPolicy(**{name: getattr(args, name) for name in _POLICY}),
        (
            ResponseLayout(**json.loads(args.layout.read_bytes()))
            if args.layout
            else DEFAULT_LAYOUT
        ),
    )


def _gazetteer_geocoder(
    spark: SparkSession, args: argparse.Namespace
) -> GazetteerGeocoder:
    return GazetteerGeocoder(read_with_schema(spark, args.gazetteer, schemas.GAZETTEER))

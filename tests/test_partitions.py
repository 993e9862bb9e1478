"""Tests that key-partitioned tables rewrite only affected partitions and join without a shuffle."""

import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from addressflow import schemas
from addressflow.geocoding import expected_sql, queries
from addressflow.geocoding.results import known_addresses, new_addresses
from addressflow.operators import incremental
from addressflow.plans import changes, refresh, upkeep
from addressflow.plans.load import results_table
from addressflow.sources import partitions
from addressflow.sources import tables as stored_tables
from addressflow.sources.dataset import read_with_schema, read_table
from addressflow.sources.folders import list_active_folders
from addressflow.sources.partitions import Partitioning
from addressflow.sources.tables import Table
from tests.helpers import assert_matches_sql, frame, rows_of
from tests.town import FEBRUARY, key_of, place, record

SCHEMA = "id BIGINT, version INT"
HOUSES = range(400)


@pytest.fixture
def table(spark, tmp_path):
    partitioned_table = Table(
        spark, str(tmp_path / "table"), SCHEMA, partition_key="id"
    )
    partitioned_table.append(spark.range(100).withColumn("version", lit(0)))
    return partitioned_table


@pytest.fixture
def town(spark, tables):
    """Populate the results and final tables with one accepted place for each of ``HOUSES``."""
    results = [
        (key_of(n), "accepted", f"p{n}", None, 5.0, 7.0, "address", "old")
        for n in HOUSES
    ]
    tables.final.append(
        tables.results.append(frame(spark, schemas.GEOCODE_RESULTS, results))
    )
    return tables


def count_rewritten_rows(table):
    """Return the row count of each partition folder created after the initial write."""
    folders = [
        path for path in Path(table.path).glob("0*/*=*") if "00000001-" not in str(path)
    ]
    return [
        sum(pq.read_metadata(f).num_rows for f in path.glob("*.parquet"))
        for path in folders
    ]


def rewrote_one_partition(table):
    (n_rows,) = count_rewritten_rows(table)
    return n_rows < len(HOUSES) / 5


def shuffled_join_inputs(df):
    """Return the names of the physical plan's leaf nodes that feed into a shuffle."""

    def walk(node, shuffled):
        children = [node.children().apply(n) for n in range(node.children().size())]
        if shuffled and not children:
            yield node.nodeName()
        for child in children:
            yield from walk(child, shuffled or node.nodeName() == "Exchange")

    return list(walk(df._jdf.queryExecution().executedPlan().initialPlan(), False))


def test_change_rewrites_only_affected_partitions(spark, table):
    original_df = table.read()
    # Without a cast to BIGINT, this INT key would hash to a different partition.
    table.update(frame(spark, "id INT, version INT", [(7, 1)]), "id")
    assert len(count_rewritten_rows(table)) == 1
    table.merge(frame(spark, SCHEMA, [(100, 2)]), frame(spark, SCHEMA, [(0,)]), "id")
    table.delete(frame(spark, SCHEMA, []), "id")
    assert len(count_rewritten_rows(table)) <= 3

    expected = [(n, int(n == 7)) for n in range(1, 100)] + [(100, 2)]
    assert (
        rows_of(table.read())
        == rows_of(read_with_schema(spark, table.path, SCHEMA))
        == expected
    )
    assert rows_of(original_df) == [(n, 0) for n in range(100)]
    pruned_df = table.read_around(frame(spark, SCHEMA, [(7,)]), "id")
    assert (7, 1) in rows_of(pruned_df) and len(pruned_df.inputFiles()) == 1


@pytest.mark.usefixtures("at_scale")
def test_emptied_partitions_stay_empty_with_special_characters_in_path(spark, tmp_path):
    table = Table(spark, f"{tmp_path}/it's a table/", SCHEMA, partition_key="id")
    assert rows_of(table.append(frame(spark, SCHEMA, []))) == []
    table.append(frame(spark, SCHEMA, [(1, 1), (None, 2)]))
    original_df = table.read()
    assert rows_of(table.delete(frame(spark, SCHEMA, [(1,)]), "id")) == [(None, 2)]
    assert rows_of(original_df) == [(None, 2), (1, 1)]


def test_failed_or_out_of_partition_rewrite_leaves_table_unchanged(spark, table):
    keys = frame(spark, SCHEMA, [(1,), (2,), (3,)])
    failing_expr = expr("if(id = 3, raise_error('stop'), 1)")
    with pytest.raises(Exception, match="stop"):
        table.rewrite(keys, "id", lambda df: df.withColumn("version", failing_expr))
    with pytest.raises(Exception, match="outside the partitions"):
        table.rewrite(keys, "id", lambda df: df.withColumn("id", df.id + 1_000))
    assert rows_of(table.read()) == [(n, 0) for n in range(100)]
    assert table.delete(keys, "id").count() == 97


def test_unpartitioned_table_is_migrated_and_repartitioned_on_growth(
    spark, tmp_path, monkeypatch
):
    path = str(tmp_path / "plain")
    frame(spark, SCHEMA, [(-1, 0)]).write.parquet(path)
    table = Table(spark, path, SCHEMA, partition_key="id")
    monkeypatch.setattr(partitions, "PARTITION_BYTES", 4_000)
    partition_counts = []
    for ids in (spark.range(10), spark.range(10, 20_000)):
        assert (
            table.append(ids.withColumn("version", F.hash("id"))).count() == ids.count()
        )
        partition_counts.append(Partitioning.of(list_active_folders(spark, path)).count)
    assert partition_counts[0] == partitions.MIN_PARTITIONS < partition_counts[1]
    assert table.read().count() == 20_001


def test_compacts_only_fragmented_partitions(spark, table, monkeypatch):
    monkeypatch.setattr(stored_tables, "MAX_LIVE_FOLDERS", 2)
    for version in (1, 2):
        table.append(frame(spark, SCHEMA, [(7, version)]))
    writes = [
        Path(folder).parent.name for folder in list_active_folders(spark, table.path)
    ]
    assert writes == ["00000001-snapshot"] * 7 + ["00000004-patch"]
    assert rows_of(table.read().filter("id = 7")) == [(7, 0), (7, 1), (7, 2)]


@pytest.mark.usefixtures("at_scale")
def test_address_checks_do_not_shuffle_results_table(spark, town, monkeypatch):
    town.results.append(
        frame(spark, schemas.GEOCODE_RESULTS, [(key_of(400), "no_match")])
    )
    town.results.delete(
        frame(spark, schemas.GEOCODE_RESULTS, [(key_of(399),)]), "address_key"
    )
    addresses = frame(
        spark, "address_key STRING", [(key_of(n),) for n in range(398, 402)]
    )
    for small_batch in (0, 100):
        monkeypatch.setattr(incremental, "SMALL_BATCH", small_batch)
        for check, houses in (
            (known_addresses, (398, 400)),
            (new_addresses, (399, 401)),
        ):
            filtered_df = check(addresses, town.results.read())
            shuffled = shuffled_join_inputs(filtered_df)
            assert shuffled and not any("parquet" in leaf for leaf in shuffled)
            assert rows_of(filtered_df, "address_key") == sorted(
                (key_of(n),) for n in houses
            )
    unbucketed_df = read_with_schema(spark, town.results.path, schemas.GEOCODE_RESULTS)
    assert any(
        "parquet" in leaf
        for leaf in shuffled_join_inputs(known_addresses(addresses, unbucketed_df))
    )


@pytest.mark.usefixtures("at_scale")
@pytest.mark.parametrize("name", ["known_addresses", "new_addresses"])
def test_queries_use_bucketed_scan_of_stored_results(spark, odd_dir, tmp_path, name):
    shutil.copy(f"{odd_dir}/raw_addresses.parquet", tmp_path)
    results = results_table(spark, f"{tmp_path}/geocode_results.parquet")
    results.append(read_table(spark, odd_dir, "geocode_results"))
    filtered_df = getattr(queries, name)(spark, str(tmp_path))
    assert (
        "Bucketed: true" in filtered_df._jdf.queryExecution().executedPlan().toString()
    )
    assert not any("addressflow_" in leaf for leaf in shuffled_join_inputs(filtered_df))
    assert_matches_sql(filtered_df, odd_dir, getattr(expected_sql, name.upper()))


def test_single_edit_rewrites_one_source_partition(spark, tmp_path):
    path = str(tmp_path / "source")
    records = [record(n, f"{n} Mill Rd") for n in HOUSES]
    Table(spark, path, schemas.RAW_ADDRESSES, partition_key="source_id").append(
        frame(spark, schemas.RAW_ADDRESSES, records)
    )
    source = Table(spark, path, changes.EDITED_ADDRESSES)
    edit = frame(
        spark,
        schemas.ADDRESS_EDITS,
        [(1, 7, "upsert", "7 Way", "1", "A", "B", FEBRUARY)],
    )
    for _ in range(2):
        merged = changes.merge_address_edits(source, edit)
    assert rewrote_one_partition(source)
    assert (
        merged.count() == len(HOUSES)
        and merged.filter("key_changed").first().source_id == 7
    )


def test_place_deletion_rewrites_one_partition_per_table(spark, town, tmp_path):
    path = str(tmp_path / "known")
    places = [place(f"p{n}", str(n), "MILL ROAD") for n in HOUSES]
    Table(spark, path, schemas.GAZETTEER, partition_key="place_id").append(
        frame(spark, schemas.GAZETTEER, places)
    )
    gazetteer = Table(spark, path, changes.CHANGED_GAZETTEER)
    delete = {"change_id": 1, "place_id": "p7", "op": "delete", "changed_at": FEBRUARY}
    feed = frame(spark, schemas.GAZETTEER_CHANGES, [delete])
    changes.merge_gazetteer_changes(gazetteer, feed)
    upkeep.retire_withdrawn_places(
        feed, town.results, town.final, str(tmp_path / "archive")
    )
    for table in (gazetteer, town.results, town.final):
        assert rewrote_one_partition(table) and table.read().count() == len(HOUSES) - 1


def test_coordinate_update_rewrites_one_partition_and_is_idempotent(spark, town):
    change = {
        "place_id": "p7",
        "op": "upsert",
        "lat": 1.0,
        "lon": 2.0,
        "match_level": "address",
    }
    for _ in range(2):
        refresh.refresh_final_places(
            frame(spark, schemas.GAZETTEER_CHANGES, [change]), town.final
        )
    assert rewrote_one_partition(town.final)


def test_geocode_rejected_in_review_rewrites_one_partition_per_table(spark, town):
    review = frame(spark, schemas.MATCH_REVIEWS, [(1, 7, "p7", False, FEBRUARY)])
    raw = frame(spark, schemas.RAW_ADDRESSES, [record(7, "7 Mill Rd")])
    empty_gazetteer = frame(spark, schemas.GAZETTEER, [])
    upkeep.apply_review_decisions(
        review, raw, empty_gazetteer, town.results, town.final, "clerks"
    )
    assert rewrote_one_partition(town.results) and rewrote_one_partition(town.final)


def test_single_redirect_rewrites_one_partition_per_table(spark, town):
    schema = "place_id STRING, current_id STRING, state STRING"
    redirect = frame(spark, schema, [("p7", "p8", "resolved")])
    refresh.apply_place_redirects(redirect, town.results, town.final)
    assert rewrote_one_partition(town.results) and rewrote_one_partition(town.final)

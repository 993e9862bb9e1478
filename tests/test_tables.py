"""Test table storage, staging and shared folder configuration."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import expr

from addressflow.session import (
    releasing_stages,
    new_scratch_folder,
    get_shared_folder,
    stage,
)
from addressflow.sources import tables
from addressflow.sources.dataset import read_with_schema, read_table
from addressflow.sources.folders import exists, list_active_folders
from addressflow.sources.tables import Table, UpsertTable
from tests.helpers import frame, rows_of

SCHEMA = "id INT, version INT"


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "table"), SCHEMA)


def test_missing_table_reads_empty_and_insert_absent_skips_existing_keys(spark, table):
    assert rows_of(table.read()) == []
    assert rows_of(table.insert_absent(frame(spark, SCHEMA, [(1, 1)]), "id")) == [
        (1, 1)
    ]
    assert rows_of(
        table.insert_absent(frame(spark, SCHEMA, [(1, 9), (2, 1)]), "id")
    ) == [(2, 1)]
    assert rows_of(table.read()) == [(1, 1), (2, 1)]


def test_only_load_output_tables_are_optional_in_dataset(spark, tmp_path):
    assert rows_of(read_table(spark, str(tmp_path), "geocode_results")) == []
    for folder, table_name in (
        (tmp_path, "raw_addresses"),
        (tmp_path / "mistyped", "final_places"),
    ):
        with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
            read_table(spark, str(folder), table_name)


def test_read_is_isolated_from_later_updates(spark, table):
    table.append(frame(spark, SCHEMA, [(1, 1), (2, 1)]))
    snapshot_df = table.read()
    table.update(frame(spark, SCHEMA, [(2, 2)]), "id")
    assert rows_of(snapshot_df) == [(1, 1), (2, 1)]
    assert rows_of(read_with_schema(spark, table.path, SCHEMA)) == [(1, 1), (2, 2)]


@pytest.mark.parametrize("write", [Table.append, Table.replace])
def test_failed_write_leaves_table_unchanged(spark, table, write):
    table.append(frame(spark, SCHEMA, [(1, 1)]))
    failing_df = spark.range(40).withColumn(
        "version", expr("if(id < 39, 0, raise_error('stop'))")
    )
    with pytest.raises(Exception, match="stop"):
        write(table, failing_df)
    table.append(frame(spark, SCHEMA, [(2, 1)]))
    assert rows_of(table.read()) == [(1, 1), (2, 1)]


def test_files_without_success_marker_are_ignored(spark, table):
    writer = frame(spark, SCHEMA, [(9, 9)]).write
    no_marker_writer = writer.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    no_marker_writer.parquet(f"{table.path}/00000001-append")
    table.append(frame(spark, SCHEMA, [(1, 1)]))
    assert rows_of(table.read()) == [(1, 1)]


def test_plain_parquet_table_accepts_writes_and_keeps_original_files(spark, table):
    frame(spark, SCHEMA, [(1, 1)]).write.parquet(table.path)
    original_files = set(Path(table.path).iterdir())
    table.append(frame(spark, SCHEMA, [(2, 1)]))
    assert rows_of(table.read()) == [(1, 1), (2, 1)]
    table.replace(frame(spark, SCHEMA, [(3, 1)]))
    assert rows_of(table.read()) == [(3, 1)]
    assert original_files < set(Path(table.path).iterdir())


def test_read_raises_on_unsupported_layout(spark, table):
    frame(spark, SCHEMA, [(1, 1)]).write.partitionBy("version").parquet(table.path)
    with pytest.raises(ValueError, match="holds more than"):
        table.read()


def test_upserts_keep_the_highest_version_through_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_LIVE_FOLDERS", 2)
    table = UpsertTable(spark, str(tmp_path), SCHEMA, ["id"], ["version"])
    for rows in ([(1, 2), (2, 1)], [(1, 1)], [(2, 3)], [(2, 3)], [(3, 1)]):
        table.upsert(frame(spark, SCHEMA, rows))
    assert rows_of(table.read()) == [(1, 2), (2, 3), (3, 1)]
    assert len(list_active_folders(spark, table.path)) == 3


def test_compaction_does_not_rewrite_snapshot(spark, table, monkeypatch):
    monkeypatch.setattr(tables, "MAX_LIVE_FOLDERS", 4)
    table.replace(frame(spark, SCHEMA, [(0, 0)]))
    for row_id in range(1, 14):
        table.append(frame(spark, SCHEMA, [(row_id, 0)]))
        snapshot_folder, *later_folders = list_active_folders(spark, table.path)
        assert snapshot_folder.endswith("00000001-snapshot") and len(later_folders) <= 4
        assert rows_of(table.read(), "id") == [(n,) for n in range(row_id + 1)]


def test_only_first_empty_append_creates_folder(spark, table):
    for _ in range(3):
        assert rows_of(table.append(frame(spark, SCHEMA, []))) == []
    assert [folder.name for folder in Path(table.path).iterdir()] == ["00000001-append"]


def test_read_with_schema_maps_columns_and_raises_on_missing_column(spark, tmp_path):
    path = str(tmp_path / "source")
    frame(spark, "nr INT, version INT", [(1, 2)]).write.parquet(path)
    assert read_with_schema(spark, path, SCHEMA, {"id": "nr"}).first().id == 1
    with pytest.raises(ValueError, match="lacks the columns id"):
        read_with_schema(spark, path, SCHEMA)


def test_releasing_stages_deletes_only_files_staged_in_context(spark, table):
    outer_df = stage(frame(spark, SCHEMA, [(1, 1)]))
    with releasing_stages(spark):
        table.append(inner_df := stage(outer_df))
    assert not any(exists(spark, file) for file in inner_df.inputFiles())
    assert rows_of(outer_df) == rows_of(table.read()) == [(1, 1)]


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    def make_cluster_session(conf):
        checkpoint_dir = conf.get("spark.checkpoint.dir")
        spark_context = SimpleNamespace(
            master="yarn", getCheckpointDir=lambda: checkpoint_dir
        )
        return SimpleNamespace(sparkContext=spark_context, conf=conf)

    assert new_scratch_folder(
        make_cluster_session({"spark.checkpoint.dir": "hdfs:///x/"})
    ).startswith("hdfs:///x/a")
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(make_cluster_session({}))

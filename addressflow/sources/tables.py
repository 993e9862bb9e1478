"""Parquet tables with atomic append, update and replace operations."""

from collections import Counter
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from addressflow.operators.incremental import find_new_rows
from addressflow.operators.rows import last_per_key
from addressflow.operators.skew import estimated_bytes
from addressflow.schemas import DATASET_TABLES, TABLE_KEYS
from addressflow.session import new_scratch_folder
from addressflow.sources.dataset import read_folders, read_versioned_table, read_table
from addressflow.sources.folders import (
    is_append,
    list_active_folders,
    select_folders_to_compact,
    list_versions,
    write_append,
    write_compacted,
    write_patch,
    write_snapshot,
    list_writes_after,
)
from addressflow.sources.partitions import Partitioning, partition_of

# A table or partition is compacted once it has more active folders than this.
MAX_LIVE_FOLDERS = 100

TransformFn = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Table:
    """A table stored at ``path``. A table that does not exist yet reads as empty.

    With a ``partition_key``, it is partitioned from the first write. Otherwise the first change by
    key partitions it, at the cost of one full rewrite. After that, a change writes only the
    partitions containing its keys, and a join on the key does not shuffle the table.

    Inputs to a change are evaluated more than once, so materialize them if they are expensive.
    """

    spark: SparkSession
    path: str
    schema: str
    partition_key: str | None = field(default=None, kw_only=True)

    def read(self) -> DataFrame:
        """Read the current version of the table."""
        return self._current(read_versioned_table(self.spark, self.path, self.schema))

    def read_around(self, rows: DataFrame, key: str) -> DataFrame:
        """Read a superset of the rows matching ``rows`` on ``key``, using partition pruning."""
        folders, layout = self._state()
        if layout and layout.key == key:
            folders = _filter_by_partitions(
                folders, layout.touched_by(self._conform(rows, key))
            )
        return self._current(self._load(folders))

    def version(self) -> str | None:
        """Return the current version ID, or None if no job has written to the table."""
        return max(list_versions(self.spark, self.path), default=None)

    def read_since(self, version: str | None) -> DataFrame:
        """Read a superset of the rows added or changed after ``version``; all if it is unknown."""
        if (new_writes := list_writes_after(self.spark, self.path, version)) is None:
            return self.read()
        active, new_writes = list_active_folders(self.spark, self.path), tuple(
            new_writes
        )
        return self._load(
            [folder for folder in active if folder.startswith(new_writes)]
        )

    def only_grew_since(self, version: str | None) -> bool:
        """Return whether ``version`` is known and every later write was an append."""
        new_writes = list_writes_after(self.spark, self.path, version)
        return new_writes is not None and all(map(is_append, new_writes))

    def append(self, rows: DataFrame) -> DataFrame:
        """Append ``rows`` and return them as stored."""
        folders, layout = self._state()
        if self.partition_key and not layout:
            if not folders:
                return self.replace(rows)
            self.replace(self._load(folders))
            folders, layout = self._state()
        if layout:
            new_folders = write_append(self._conform(rows), self.path, layout.save)
            self._keep_in_shape()
            return self._load(new_folders)
        if len(folders) > MAX_LIVE_FOLDERS:
            to_compact = select_folders_to_compact(folders)
            write_compacted(
                self._current(self._load(to_compact)).hint("rebalance"),
                self.path,
                to_compact,
            )
        return self._load(write_append(self._conform(rows), self.path))

    def insert_absent(self, rows: DataFrame, *key: str) -> DataFrame:
        """Insert rows with a new ``key``; return them as stored. Input keys must be unique."""
        return self.append(find_new_rows(rows, self.read(), *key))

    def replace(self, rows: DataFrame) -> DataFrame:
        """Overwrite the table with ``rows`` and return them as stored."""
        folders, layout = self._state()
        if key := self.partition_key or (layout and layout.key):
            self._partition(
                self._conform(rows), key, estimated_bytes(self._load(folders))
            )
        else:
            write_snapshot(self._conform(rows), self.path)
        return self.read()

    def update(self, rows: DataFrame, key: str) -> DataFrame:
        """Upsert ``rows`` by ``key`` and return the full table."""
        return self.merge(rows, rows.limit(0), key)

    def delete(self, rows: DataFrame, key: str) -> DataFrame:
        """Delete the stored rows matching ``rows`` on ``key`` and return the full table."""
        return self.rewrite(
            rows, key, lambda stored: stored.join(rows, key, "left_anti")
        )

    def merge(self, updates: DataFrame, deletes: DataFrame, key: str) -> DataFrame:
        """Apply ``deletes`` and then upsert ``updates`` in a single write."""
        keys = updates.select(key).union(deletes.select(key))
        upserts = self._conform(updates)
        return self.rewrite(
            keys, key, lambda df: df.join(keys, key, "anti").unionByName(upserts)
        )

    def rewrite(self, rows: DataFrame, key: str, transform: TransformFn) -> DataFrame:
        """Apply ``transform`` to the partitions containing keys in ``rows``; return the table.

        ``transform`` maps their stored rows to replacement rows, and may add keys from ``rows``.
        """
        folders, layout = self._state()
        if layout and layout.key == key:
            if partition_ids := layout.touched_by(self._conform(rows, key)):
                transformed = transform(
                    self._load(_filter_by_partitions(folders, partition_ids))
                )
                self._write_partitions(
                    self._conform(transformed), layout, partition_ids
                )
        elif not rows.isEmpty():
            stored = self._load(folders)
            self._partition(
                self._conform(transform(stored)), key, estimated_bytes(stored)
            )
        return self.read()

    def _state(self) -> tuple[list[str], Partitioning | None]:
        folders = list_active_folders(self.spark, self.path)
        return folders, Partitioning.of(folders)

    def _partition(self, rows: DataFrame, key: str, n_bytes: int) -> None:
        layout = Partitioning.for_size(key, n_bytes)
        self._write_partitions(rows, layout, range(layout.count))

    def _write_partitions(
        self, rows: DataFrame, layout: Partitioning, partition_ids: Collection[int]
    ) -> None:
        write = write_snapshot if len(partition_ids) == layout.count else write_patch
        write(rows, self.path, partial(layout.save, only=partition_ids))
        self._keep_in_shape()

    def _keep_in_shape(self) -> None:
        """Repartition the table if its partitions are too large, or compact fragmented ones."""
        folders, layout = self._state()
        stored = self._load(folders)
        folder_counts = Counter(map(partition_of, folders))
        if layout.is_outgrown(n_bytes := estimated_bytes(stored)):
            self._partition(stored, layout.key, n_bytes)
        elif fragmented := {
            part_id for part_id, n in folder_counts.items() if n > MAX_LIVE_FOLDERS
        }:
            self._write_partitions(
                self._load(_filter_by_partitions(folders, fragmented)),
                layout,
                fragmented,
            )

    def _current(self, stored: DataFrame) -> DataFrame:
        return stored

    def _load(self, folders: Sequence[str]) -> DataFrame:
        return read_folders(self.spark, folders, self.schema)

    def _conform(self, rows: DataFrame, *columns: str) -> DataFrame:
        """Select ``columns`` (default: all table columns) and cast them to the table schema."""
        schema = StructType.fromDDL(self.schema)
        schema = StructType([schema[name] for name in columns or schema.names])
        return rows.selectExpr(*schema.names).to(schema)


@dataclass(frozen=True)
class UpsertTable(Table):
    """A merge-on-read table that keeps the row with the highest ``version`` for each ``key``.

    An upsert writes only its own rows. Replayed or out-of-order upserts give the same result.
    """

    key: Sequence[str]
    version: Sequence[str]

    def upsert(self, rows: DataFrame) -> None:
        """Insert ``rows``, superseding any older versions with the same key."""
        self.append(rows)

    def read_since(self, version: str | None) -> DataFrame:
        """Read all rows, as earlier writes determine whether a late-arriving row is stale."""
        return self.read()

    def _current(self, stored: DataFrame) -> DataFrame:
        return last_per_key(stored, self.key, self.version).select(*stored.columns)


def create_scratch_table(spark: SparkSession, schema: str) -> Table:
    """Create an empty table in the shared scratch folder."""
    return Table(spark, new_scratch_folder(spark), schema)


def create_writable_copy(
    spark: SparkSession, data_dir: str, name: str, schema: str | None = None
) -> Table:
    """Copy a dataset table to the shared scratch folder. Extra ``schema`` columns are null."""
    rows = read_table(spark, data_dir, name)
    key = TABLE_KEYS.get(name)
    table = Table(
        spark,
        new_scratch_folder(spark),
        schema or DATASET_TABLES[name],
        partition_key=key,
    )
    if key:
        layout = Partitioning.for_size(key, estimated_bytes(rows))
        write_snapshot(rows, table.path, partial(layout.save, only=range(layout.count)))
    else:
        write_snapshot(rows, table.path)
    return table


def _filter_by_partitions(
    folders: Sequence[str], partition_ids: Collection[int]
) -> list[str]:
    return [folder for folder in folders if partition_of(folder) in partition_ids]

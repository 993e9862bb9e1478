"""Merge change data capture (CDC) feeds into the source table and the gazetteer.

A merge reads only the affected partitions and rewrites them atomically, so an interruption leaves
either the old table or the new one. Each row stores the version of its last change, and changes at
or below that version are ignored. Deletes are versioned the same way, using a tombstone (with the
address fields nulled) in the table's ``_deleted`` directory. A feed can therefore arrive in
arbitrary batches and out of order.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from addressflow import schemas
from addressflow.cleaning.steps import prepare_addresses
from addressflow.session import materialize
from addressflow.sources.change_feeds import (
    CHANGE_VERSION,
    EDIT_VERSION,
    get_latest_changes,
    get_latest_edits,
)
from addressflow.sources.tables import TransformFn, Table, UpsertTable

EDITED_ADDRESSES = f"""
    {schemas.RAW_ADDRESSES}, edited_at TIMESTAMP_NTZ, edit_id BIGINT, original_key STRING,
    key_changed BOOLEAN"""
CHANGED_GAZETTEER = f"{schemas.GAZETTEER}, changed_at TIMESTAMP_NTZ, change_id BIGINT"


def merge_address_edits(table: Table, edits: DataFrame) -> DataFrame:
    """Apply corrections and deletions to an ``EDITED_ADDRESSES`` table and return its rows.

    ``key_changed`` flags records that need re-geocoding: valid records whose address key differs
    from the one they had before any edit.
    """
    edits = materialize(get_latest_edits(edits))
    tombstones = _tombstones(table, "source_id", EDIT_VERSION)
    pending = _newer_than_stored(
        edits, _deduplicate_records(table.read_around(edits, "source_id")), tombstones
    )
    keyed = _with_address_key(
        _with_address_key(pending, "stored"), "change"
    ).withColumn(
        "original_key",
        expr("if(stored.edit_id IS NULL, stored_key, stored.original_key)"),
    )
    edited = keyed.selectExpr(
        "change.*",
        "stored.seen_at",
        "stored.account_id",
        "coalesce(stored.received_at, change.edited_at) AS received_at",
        "original_key",
        "change_key IS NOT NULL AND change_key IS DISTINCT FROM original_key AS key_changed",
    )
    return _deduplicate_records(
        _apply_changes(edited, table, tombstones, _deduplicate_records)
    )


def merge_gazetteer_changes(gazetteer: Table, changes: DataFrame) -> DataFrame:
    """Apply a change feed to a ``CHANGED_GAZETTEER`` table and return its rows.

    Both ``delete`` and ``merge`` operations remove the place; the merge target is left unchanged.
    """
    changes = materialize(get_latest_changes(changes))
    tombstones = _tombstones(gazetteer, "place_id", CHANGE_VERSION)
    pending = _newer_than_stored(
        changes, gazetteer.read_around(changes, "place_id"), tombstones
    )
    return _apply_changes(
        pending.select("change.*").drop("merged_into"), gazetteer, tombstones
    )


def _deduplicate_records(records: DataFrame) -> DataFrame:
    return records.dropDuplicates(["source_id"]).fillna({"key_changed": False})


def _tombstones(table: Table, key: str, version_cols: Sequence[str]) -> UpsertTable:
    path = f"{table.path}/_deleted"
    return UpsertTable(
        table.spark, path, table.schema, [key], version_cols, partition_key=key
    )


def _newer_than_stored(
    changes: DataFrame, stored: DataFrame, tombstones: UpsertTable
) -> DataFrame:
    """Return each unapplied ``change`` with its matching ``stored`` row or tombstone, if any."""
    (key,), version_cols = tombstones.key, tombstones.version
    change_ver, row_ver, delete_ver = (
        f"({', '.join(f'{struct_col}.{name}' for name in version_cols)})"
        for struct_col in ("change", "live", "dead")
    )
    deleted = tombstones.read_around(changes, key)
    # A live row with a newer tombstone indicates an interrupted delete, which can be replayed.
    return (
        changes.selectExpr(key, "struct(*) AS change")
        .join(stored.selectExpr(key, "struct(*) AS live"), key, "left")
        .join(deleted.selectExpr(key, "struct(*) AS dead"), key, "left")
        .filter(f"live.{version_cols[0]} IS NULL OR {change_ver} > {row_ver}")
        .filter(
            f"dead IS NULL OR {change_ver} > {delete_ver} OR {change_ver} = {delete_ver} AND live IS NOT NULL"
        )
        .selectExpr("change", "coalesce(live, dead) AS stored")
    )


def _apply_changes(
    changes: DataFrame,
    table: Table,
    tombstones: UpsertTable,
    preprocess: TransformFn = lambda df: df,
) -> DataFrame:
    changes, (key,) = materialize(changes), tombstones.key
    address_cols = {*schemas.TEXT_FIELDS, *schemas.ADDRESS_FIELDS}
    null_cols = dict.fromkeys(address_cols, lit(None).cast("string"))
    tombstones.upsert(changes.filter("op <> 'upsert'").withColumns(null_cols))
    upserts = changes.filter("op = 'upsert'").drop("op")
    return table.rewrite(
        changes,
        key,
        lambda df: preprocess(df).join(changes, key, "anti").unionByName(upserts),
    )


def _with_address_key(df: DataFrame, struct_col: str) -> DataFrame:
    flattened = df.select(
        "*", *(f"{struct_col}.{name}" for name in schemas.TEXT_FIELDS)
    )
    return prepare_addresses(flattened).selectExpr(
        *df.columns, f"address_key AS {struct_col}_key"
    )

"""Deduplicate change feeds to the latest change per key, regardless of replays or arrival order."""

from pyspark.sql import DataFrame

from addressflow.operators.rows import last_per_key

EDIT_VERSION = ("edited_at", "edit_id")
CHANGE_VERSION = ("changed_at", "change_id")


def get_latest_edits(edits: DataFrame) -> DataFrame:
    """Return the latest upsert or delete for each address record."""
    return last_per_key(
        edits.filter("op IN ('upsert', 'delete')"), ["source_id"], EDIT_VERSION
    )


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest upsert, delete or merge for each gazetteer place."""
    supported_changes = changes.filter("op IN ('upsert', 'delete', 'merge')")
    return last_per_key(supported_changes, ["place_id"], CHANGE_VERSION)

"""Join a small batch to a large table without shuffling the table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from addressflow.operators.skew import estimated_bytes, key_hash
from addressflow.session import materialize

# Tables up to this size in bytes are cheap enough to join without prefiltering.
SMALL_TABLE = 64 << 20
# Maximum number of key hashes to broadcast, at eight bytes each.
SMALL_BATCH = 5_000_000


def is_small(table: DataFrame) -> bool:
    """Return whether ``table`` is small enough that a full scan is cheaper than prefiltering."""
    return estimated_bytes(table) <= SMALL_TABLE


def prefilter_for_join(
    table: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return replacements for ``table`` and ``batch`` to use in a join on ``keys``.

    If the table is large and the batch is small, rows whose join key is not in the batch are
    filtered out during the table scan. Otherwise the original table object is returned.
    """
    if is_small(table):
        return table, batch
    batch = materialize(batch)
    return prefilter_by_batch(table, batch, keys), batch


def prefilter_by_batch(
    table: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Semi-join ``table`` to the key hashes of ``batch`` if it is small. Reads ``batch`` twice."""
    if batch.count() > SMALL_BATCH:
        return table
    batch_hashes = broadcast(
        batch.selectExpr(f"{key_hash(keys)} AS _wanted").distinct()
    )
    return table.join(batch_hashes, expr(f"{key_hash(keys)} = _wanted"), "left_semi")


def find_new_rows(batch: DataFrame, table: DataFrame, *key: str) -> DataFrame:
    """Return the rows of ``batch`` whose ``key`` (unique on both sides) is not in ``table``."""
    existing_keys, batch = prefilter_for_join(table.select(*key), batch, key)
    return batch.join(existing_keys, list(key), "left_anti")

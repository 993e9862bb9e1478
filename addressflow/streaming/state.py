"""Stream deduplication, watermarking and state store configuration."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def with_rocksdb_state_store(df: DataFrame) -> DataFrame:
    """Configure the session to keep state off-heap in RocksDB, unless a store is already set."""
    for name, value in _ROCKSDB_STATE_CONF.items():
        if df.sparkSession.conf.get(name, None) is None:
            df.sparkSession.conf.set(name, value)
    return df


def deduplicate_stream(
    df: DataFrame, key_col: str, time_col: str, max_delay: str | None
) -> DataFrame:
    """Deduplicate a stream on ``key_col``.

    By default every key is kept in state indefinitely. A ``max_delay`` such as "30 days" bounds
    the state, and rows whose ``time_col`` is older than the watermark may be dropped.
    """
    dedup_cols = [key_col] if max_delay is None else [key_col, f"{time_col}_mark"]
    batch_deduped = deduplicate_within_batches(with_rocksdb_state_store(df))
    return with_optional_watermark(batch_deduped, time_col, max_delay).dropDuplicates(
        dedup_cols
    )


def with_optional_watermark(
    df: DataFrame, time_col: str, max_delay: str | None
) -> DataFrame:
    """If ``max_delay`` is set, add a watermarked, time-zone-aware ``<time_col>_mark`` column."""
    if max_delay is None:
        return df
    with_event_time = df.withColumn(
        f"{time_col}_mark", col(time_col).cast("timestamp_ltz")
    )
    return with_event_time.withWatermark(f"{time_col}_mark", max_delay)


def deduplicate_within_batches(df: DataFrame) -> DataFrame:
    """Drop duplicate rows within each Arrow batch.

    Stateful deduplication and joins do no partial aggregation before the shuffle, so without this
    step a heavily duplicated row would overload a single task.
    """
    return df.mapInArrow(_distinct_per_batch, df.schema)


def _distinct_per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        groups = pa.table(batch).group_by(batch.schema.names, use_threads=False)
        yield from groups.aggregate([]).to_batches()

"""Utilities for running vectorized code on Arrow batches, sliced to bound task memory."""

import pickle
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    octet_length,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from addressflow.llm.arrays import as_binary, bytes_of, lengths_to_offsets

# Keep slices small: intermediate arrays are tens of times larger than the input text.
SLICE_BYTES = 1 << 20
AGGREGATION_BUFFER_BYTES = 24 << 20


def slices_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices whose ``sizes`` sum to at most ``limit``.

    An item larger than ``limit`` gets its own slice.
    """
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def text_slices(
    batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Slice batches to about ``limit`` bytes of ``column`` each, without splitting any text."""
    for batch in batches:
        for row_slice in slices_by_size(
            pc.binary_length(batch[column]).to_numpy(), limit
        ):
            yield batch[row_slice]


def text_shards(
    batches: Iterable[pa.RecordBatch], limit: int, column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows into shards of up to ``limit`` bytes, without splitting any text."""
    buffer = []
    for chunk in text_slices(batches, column, min(limit // 4, SLICE_BYTES)):
        if buffer and sum(batch.nbytes for batch in (*buffer, chunk)) > limit:
            yield pa.concat_batches(buffer)
            buffer = []
            # Arrow would otherwise retain the memory allocated for the largest batch indefinitely.
            pa.default_memory_pool().release_unused()
        buffer.append(chunk)
    if buffer:
        yield pa.concat_batches(buffer)


def split_long_text(
    text: pa.Array, is_boundary: Callable[[np.ndarray], np.ndarray], size: int
) -> Iterator[pa.Array]:
    """Split a single text into zero-copy chunks, each a one-element array.

    A chunk ends before the first byte, at offset ``size`` or later, where ``is_boundary`` is true.
    """
    data, start = bytes_of(text)[0], 0
    while start < len(data):
        end = start + size
        while (
            len(window := data[end : end + size])
            and not (mask := is_boundary(window)).any()
        ):
            end += size
        end = end + int(mask.argmax()) if len(window) else len(data)
        yield as_binary(data[start:end], np.array([0, end - start])).view(pa.string())
        start = end


def is_one_long_text(texts: pa.Array, max_bytes: int) -> bool:
    """Return whether the slice consists of a single text longer than ``max_bytes``."""
    return len(texts) == 1 and pc.binary_length(texts)[0].as_py() > max_bytes


def text_bytes(rows: DataFrame) -> int:
    """Return the total bytes in the ``text`` column, which jobs use to choose a partition count."""
    return rows.agg(F.sum(octet_length("text"))).first()[0] or 0


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows so that no group spans two batches. The input must be sorted by ``key``."""
    buffer = []
    for batch in batches:
        last_group_start = int(group_offsets(batch[key])[-2])
        if last_group_start or (buffer and buffer[-1][key][-1] != batch[key][0]):
            yield pa.concat_batches([*buffer, batch[:last_group_start]])
            buffer = []
        buffer.append(batch[last_group_start:])
    if buffer:
        yield pa.concat_batches(buffer)


def group_offsets(keys: pa.Array) -> np.ndarray:
    """Return the offsets that delimit runs of equal ``keys``."""
    key_changed = pc.not_equal(keys[1:], keys[:-1]).to_numpy(zero_copy_only=False)
    return np.concatenate([[0], np.flatnonzero(key_changed) + 1, [len(keys)]])


def text_or_empty(column: str) -> Column:
    """Cast a column to string, replacing null with an empty string and bad UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit("")).alias(column)


def map_to_struct(
    func: Callable[[pa.Array], list],
    values: Column,
    fields: str,
    limit: int = SLICE_BYTES,
) -> Column:
    """Map strings or binaries to structs of ``fields``; ``func`` returns one array per field."""
    schema = StructType.fromDDL(fields)
    arrow_fields = list(to_arrow_type(schema))

    def map_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in slices_by_size(pc.binary_length(batch).to_numpy(), limit):
                results = zip(func(batch[row_slice]), arrow_fields, strict=True)
                arrays = [pa.array(array, field.type) for array, field in results]
                yield pa.StructArray.from_arrays(arrays, fields=arrow_fields)

    return arrow_udf(map_batches, schema)(values)


def sum_by_key(partial_counts: Iterable[pa.Table]) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate ``count``, grouping by all other columns.

    The buffer is flushed to bound memory, so a key may appear more than once in the output.
    """

    def aggregate_buffer() -> pa.Table:
        keys = [name for name in buffer[0].column_names if name != "count"]
        groups = pa.concat_tables(buffer).group_by(keys, use_threads=False)
        sums = groups.aggregate([("count", "sum")])
        return sums.rename_columns({"count_sum": "count"}).select(
            buffer[0].column_names
        )

    buffer = []
    for counts in partial_counts:
        buffer.append(counts)
        if sum(table.nbytes for table in buffer) > AGGREGATION_BUFFER_BYTES:
            buffer = [aggregate_buffer()]
            if buffer[0].nbytes > AGGREGATION_BUFFER_BYTES // 2:
                yield from buffer.pop().to_batches()
    if buffer:
        yield from aggregate_buffer().to_batches()


def share(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model with its classes so that executors don't need this package installed."""
    return spark.sparkContext.broadcast(_Pickled(cloudpickle.dumps(model)))


class _Pickled(bytes):
    def __reduce__(self) -> tuple:
        return pickle.loads, (bytes(self),)

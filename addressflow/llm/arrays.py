"""Ragged array and hashing utilities for vectorized processing of text batches.

A ragged array is a flat array of values plus ``offsets``: run ``i`` is the slice from
``offsets[i]`` to ``offsets[i + 1]``.
"""

import numpy as np
import pyarrow as pa

# The increment and the multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to ragged array offsets."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the run that contains each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def span_indices(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices covered by the ``(start, length)`` spans."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return indices


def run_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type | None = None
) -> np.ndarray:
    """Sum the values in each run. Empty runs sum to 0."""
    non_empty = np.flatnonzero(np.diff(offsets))
    non_empty_sums = np.add.reduceat(values, offsets[non_empty], dtype=dtype)
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), non_empty_sums.dtype)
    sums[non_empty] = non_empty_sums
    return sums


def true_spans(mask: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each maximal span of true values within a run."""
    continues_span = np.zeros(len(mask) + 1, bool)
    np.logical_and(mask[1:], mask[:-1], out=continues_span[1:-1])
    continues_span[offsets] = False
    starts = np.flatnonzero(mask & ~continues_span[:-1])
    return starts, np.flatnonzero(mask & ~continues_span[1:]) + 1 - starts


def find_sorted(keys: np.ndarray, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices into ``queries`` and sorted ``keys`` of every pair of equal values."""
    starts = np.searchsorted(keys, queries)
    counts = np.searchsorted(keys, queries, "right") - starts
    return np.repeat(np.arange(len(queries)), counts), span_indices(starts, counts)


def n_distinct_before(codes: np.ndarray) -> np.ndarray:
    """Count the distinct values before each position.

    ``codes`` must be assigned from 0 in order of first appearance.
    """
    return np.concatenate([[0], np.maximum.accumulate(codes) + 1])[:-1]


def bytes_of(strings: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """View non-null Arrow strings or binaries as a ragged byte array without copying the bytes."""
    if len(strings) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    strings = strings.cast(pa.large_binary())
    if isinstance(strings, pa.ChunkedArray):
        strings = strings.combine_chunks()
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def as_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Convert a ragged array to an Arrow binary array with one value per run."""
    buffers = pa.py_buffer(offsets * values.itemsize), pa.py_buffer(
        np.ascontiguousarray(values)
    )
    large_binary = pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, [None, *buffers]
    )
    return large_binary.cast(pa.binary())


def as_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Convert a ragged array to an Arrow list array with one list per run."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    mixed = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MIX_MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each span, reading them in 8-byte blocks."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    blocks = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    hashes = mix64(blocks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])

    long_spans = np.flatnonzero(lengths > 8)
    n_extra = (lengths[long_spans] - 1) // 8
    span = np.repeat(long_spans, n_extra)
    offset = 8 * span_indices(np.ones_like(n_extra), n_extra)
    tail = (
        blocks[starts[span] + offset]
        & _LOW_BYTE_MASKS[np.minimum(lengths[span] - offset, 8)]
    )
    hashes[long_spans] += run_sums(
        mix64(tail + offset.view(np.uint64) * GOLDEN_GAMMA), lengths_to_offsets(n_extra)
    )
    return mix64(hashes + lengths.astype(np.uint64) * GOLDEN_GAMMA)

"""Hash the words and word shingles of texts into ragged arrays of 64-bit values."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from addressflow.llm.arrays import (
    GOLDEN_GAMMA,
    bytes_of,
    hash_spans,
    mix64,
    lengths_to_offsets,
    span_indices,
    true_spans,
)


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes: space, and tab through carriage return."""
    return (data == ord(" ")) | is_between(data, "\t", "\r")


def is_between(data: np.ndarray, first: str, last: str) -> np.ndarray:
    """Return a mask of the bytes in the inclusive character range ``first`` to ``last``."""
    return (data >= ord(first)) & (data <= ord(last))


def hash_words(
    data: np.ndarray, offsets: np.ndarray, word_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return word hashes and per-text offsets, given a mask of the bytes that belong to words."""
    starts, lengths = true_spans(word_mask, offsets)
    return hash_spans(data, starts, lengths), np.searchsorted(starts, offsets)


def hash_windows(
    values: np.ndarray, offsets: np.ndarray, width: int, base: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compute a polynomial hash of each sliding window of ``width`` values in each sequence.

    A non-empty sequence shorter than ``width`` produces a single hash.
    """
    lengths = np.diff(offsets)
    counts = np.where(lengths > 0, np.maximum(lengths - width + 1, 1), 0)
    padded = np.insert(values, np.repeat(offsets[1:], width - 1), 0)
    hashes = padded[: len(padded) - width + 1].copy()
    for step in range(1, width):
        hashes *= base
        hashes += padded[step : step + len(hashes)]
    starts = offsets[:-1] + (width - 1) * np.arange(len(lengths))
    return hashes[span_indices(starts, counts)], lengths_to_offsets(counts)


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text after ASCII lowercasing.

    Words are split on whitespace. A text with fewer than ``width`` words produces a single
    shingle, and a text with no words produces none.
    """
    data, offsets = bytes_of(pc.ascii_lower(texts))
    hashes, offsets = hash_windows(
        *hash_words(data, offsets, ~is_space(data)), width, GOLDEN_GAMMA
    )
    shingles = mix64(hashes)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_first = np.ones(len(shingles) + 1, bool)
    is_first[1:-1] = shingles[1:] != shingles[:-1]
    is_first[offsets] = True
    distinct_indices = np.flatnonzero(is_first[:-1])
    return shingles[distinct_indices], np.searchsorted(distinct_indices, offsets)

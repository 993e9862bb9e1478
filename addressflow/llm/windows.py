"""Sliding-window sums whose cost scales with the positions covered, regardless of overlap.

Windows are given as ``starts`` and ``lengths``, sorted so that both starts and ends are ascending.
"""

import numpy as np

from addressflow.llm.arrays import span_indices


def incremental_coverage(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Count the positions in each window that no earlier window covers."""
    return np.minimum(np.diff(starts + lengths, prepend=0), lengths)


def covered_positions(
    starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions covered by any window, and each window's start offset into them."""
    n_new = incremental_coverage(starts, lengths)
    return span_indices(starts + lengths - n_new, n_new), np.cumsum(n_new) - lengths


def intersection_weights(
    keys: np.ndarray,
    weights: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    multiset: np.ndarray,
) -> np.ndarray:
    """Return the weight of the intersection of each window of ``keys`` with a sorted ``multiset``.

    A key with multiplicity k contributes only its first k occurrences in a window. Each position
    therefore contributes to a contiguous range of windows: those that contain it but not the k-th
    previous occurrence of its key.
    """
    positions = np.argsort(keys, kind="stable")
    keys = keys[positions]
    multiplicity = np.searchsorted(multiset, keys, "right") - np.searchsorted(
        multiset, keys
    )
    lag_indices = np.arange(len(keys)) - multiplicity
    kth_previous = np.where(
        lag_indices >= np.searchsorted(keys, keys),
        positions.take(lag_indices, mode="clip"),
        -1,
    )
    first_window = np.maximum(
        np.searchsorted(starts, kth_previous, "right"),
        np.searchsorted(starts + lengths, positions, "right"),
    )
    stop_window = np.searchsorted(starts, positions, "right")
    added, removed = (
        np.bincount(idx, weights[positions], len(starts) + 1)
        for idx in (first_window, stop_window)
    )
    return np.cumsum(added - removed)[:-1]

"""SimHash fingerprints (Charikar, 2002) and multi-index Hamming search (Norouzi et al., 2012).

Each fingerprint is stored as a row of two 64-bit words.
"""

import math

import numpy as np

from addressflow.llm.arrays import GOLDEN_GAMMA, mix64, lengths_to_offsets, span_indices
from addressflow.llm.windows import covered_positions

BITS = 128
_BLOCK_WIDTHS = (4, 8, 16)
# Approximate cost of comparing one candidate fingerprint, measured in probes.
_FETCH_COST = 4
_COST_PER_STEP = 200_000


def window_fingerprints(
    features: np.ndarray, weights: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Compute the SimHash (weighted bitwise majority) of each window of 64-bit ``features``.

    Windows must be in ascending order. They share one prefix sum over the positions they cover.
    """
    covered, window_starts = covered_positions(starts, lengths)
    hashes = np.column_stack(
        [features[covered], mix64(features[covered] + GOLDEN_GAMMA)]
    )
    signs = 2 * np.unpackbits(hashes.view(np.uint8), axis=1).view(np.int8) - 1
    prefix_sums = np.zeros((len(covered) + 1, BITS), np.int64)
    np.cumsum(signs * weights[covered, None], axis=0, out=prefix_sums[1:])
    return np.packbits(
        prefix_sums[window_starts + lengths] > prefix_sums[window_starts], axis=1
    ).view(np.uint64)


class HammingIndex:
    """An index for finding all fingerprints within Hamming distance ``radius`` of a query.

    Fingerprints are split into blocks, each with its own lookup table and a distance threshold.
    The thresholds sum to ``radius + 1``, so by the pigeonhole principle any match is below the
    threshold in at least one block. Probing every key below each block's threshold therefore
    gives no false negatives. Larger indexes use wider blocks, so that a query fetches a smaller
    fraction of the fingerprints.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int):
        self._radius = radius
        self._n_stored = len(fingerprints)
        self._cost, self._width = min(
            (self._lookup_cost(width), width) for width in _BLOCK_WIDTHS
        )
        values = np.arange(1 << self._width)
        flip_masks = [
            values[np.bitwise_count(values) < threshold]
            for threshold in self._shares(self._width)
        ]
        self._flips = np.concatenate(flip_masks)
        self._n_flips = np.array(list(map(len, flip_masks)))

        keys = self._block_keys(fingerprints).ravel()
        sizes = np.bincount(keys, minlength=len(flip_masks) << self._width)
        self._filled = sizes > 0
        self._offsets = lengths_to_offsets(sizes).astype(np.int32)
        self._entries = np.argsort(keys, kind="stable") // len(flip_masks)
        # Each table stores the fingerprints in its own key order, so a probe is a contiguous read.
        self._words = np.ascontiguousarray(fingerprints[self._entries].T)

    def search(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the query indices and stored fingerprint indices of all pairs within the radius."""
        pairs = [np.zeros(0, int)]
        batch_size = max(int(_COST_PER_STEP / self._cost), 1)
        for start in range(0, len(queries), batch_size):
            batch = queries[start : start + batch_size]
            n_candidates, slots = self.fetch(batch)
            distances = sum(
                np.bitwise_count(
                    np.repeat(query_words, n_candidates) ^ stored_words.take(slots)
                )
                for query_words, stored_words in zip(batch.T, self._words)
            )
            matches = np.flatnonzero(distances <= self._radius)
            query_indices = start + np.searchsorted(
                np.cumsum(n_candidates), matches, "right"
            )
            pairs.append(query_indices * self._n_stored + self._entries[slots[matches]])
        return np.divmod(np.unique(np.concatenate(pairs)), self._n_stored)

    def fetch(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the number of candidates for each query and the table slots that hold them."""
        probes = (
            np.repeat(self._block_keys(queries), self._n_flips, axis=1) ^ self._flips
        ).ravel()
        hits = np.flatnonzero(self._filled.take(probes))
        keys = probes.take(hits)
        starts = self._offsets.take(keys)
        sizes = self._offsets[1:].take(keys) - starts
        query_offsets = np.searchsorted(
            hits, np.arange(len(queries) + 1) * len(self._flips)
        )
        return np.diff(lengths_to_offsets(sizes)[query_offsets]), span_indices(
            starts, sizes
        )

    def _shares(self, width: int) -> list[int]:
        n_blocks = BITS // width
        return [(self._radius - block) // n_blocks + 1 for block in range(n_blocks)]

    def _lookup_cost(self, width: int) -> float:
        n_probes = sum(
            math.comb(width, n)
            for threshold in self._shares(width)
            for n in range(threshold)
        )
        return n_probes * (1 + _FETCH_COST * self._n_stored / 2**width)

    def _block_keys(self, fingerprints: np.ndarray) -> np.ndarray:
        shifts = np.arange(0, 64, self._width, dtype=np.uint64)
        n_blocks = BITS // self._width
        blocks = fingerprints[:, :, None] >> shifts & (1 << self._width) - 1
        return (
            blocks.reshape(-1, n_blocks).view(int) | np.arange(n_blocks) << self._width
        )

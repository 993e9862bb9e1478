"""Vectorised pairwise string alignment: best alignment scores and expected edit counts.

Weights are a log-space matrix with typed characters as rows and intended (``meant``) characters
as columns. ``GAP`` is the empty symbol, ``OTHER`` is any character outside the alphabet, and the
last row, ``KEPT``, represents a correctly typed character.
"""

from collections.abc import Iterator, Sequence

import numpy as np

GAP, OTHER, KEPT = 0, 1, -1
# Approximate total number of lattice cells in each batch of pairs.
CELLS_PER_GROUP = 1 << 20


def symbols(code_points: np.ndarray, alphabet: str) -> np.ndarray:
    """Map code points to weight matrix indices. ``alphabet`` must be sorted."""
    alphabet_codes = np.array([*map(ord, alphabet), -1])
    indices = np.searchsorted(alphabet_codes[:-1], code_points)
    return np.where(alphabet_codes[indices] == code_points, OTHER + 1 + indices, OTHER)


def best_alignment_scores(
    typed: Sequence[str], meant: Sequence[str], alphabet: str, weights: np.ndarray
) -> np.ndarray:
    """Return the maximum total weight over all alignments of each pair."""
    scores = np.zeros(len(typed))
    for rows in _bucket_by_length(typed, meant):
        pairs = _PaddedPairs(
            [typed[n] for n in rows], [meant[n] for n in rows], alphabet, weights
        )
        for prefix_len, totals in enumerate(pairs.lattice(np.maximum)):
            is_complete = pairs.n_meant == prefix_len
            scores[rows[is_complete]] = totals[is_complete, pairs.n_typed[is_complete]]
    return scores


def expected_edits(
    typed: Sequence[str],
    meant: Sequence[str],
    alphabet: str,
    weights: np.ndarray,
    background: np.ndarray,
) -> tuple[np.ndarray, float]:
    """Compute expected counts per ``weights`` cell and the log-likelihood by forward-backward.

    Mislabelled pairs are modelled as typed characters drawn from the ``background``
    log-probabilities. Each pair is weighted by the posterior probability of the edit model.
    """
    counts = np.zeros_like(weights)
    log_likelihood = 0.0
    for rows in _bucket_by_length(typed, meant):
        texts = [typed[n] for n in rows], [meant[n] for n in rows]
        pairs = _PaddedPairs(*texts, alphabet, weights)
        reversed_pairs = _PaddedPairs(
            *([text[::-1] for text in side] for side in texts), alphabet, weights
        )
        forward = np.stack(list(pairs.lattice(np.logaddexp)))
        backward = pairs.turned(np.stack(list(reversed_pairs.lattice(np.logaddexp))))
        char_mask = np.arange(pairs.typed.shape[1]) < pairs.n_typed[:, None]
        total = np.logaddexp(
            backward[0, :, 0], (background[pairs.typed] * char_mask).sum(axis=1)
        )
        log_likelihood += total.sum()

        forward -= total[:, None]
        extra = np.exp(
            forward[..., :-1] + weights[pairs.typed, GAP] + backward[..., 1:]
        ).sum(axis=0)
        np.add.at(counts, (pairs.typed, GAP), extra)
        for n, column in enumerate(pairs.meant.T[..., None]):
            omitted = np.exp(forward[n] + weights[GAP, column] + backward[n + 1]).sum(
                axis=1
            )
            np.add.at(counts, (GAP, column[:, 0]), omitted)
            cells = pairs.typed_for(n), column
            aligned = forward[n, :, :-1] + weights[cells] + backward[n + 1, :, 1:]
            np.add.at(counts, cells, np.exp(aligned))
    return counts, log_likelihood


class _PaddedPairs:
    """String pairs encoded as symbol matrices, with each side padded to a fixed width."""

    def __init__(
        self, typed: list[str], meant: list[str], alphabet: str, weights: np.ndarray
    ):
        self._points = [
            np.array(side).view("i4").reshape(len(side), -1) for side in (typed, meant)
        ]
        self.typed, self.meant = (
            symbols(code_points, alphabet) for code_points in self._points
        )
        self.n_typed, self.n_meant = (
            np.array([*map(len, side)]) for side in (typed, meant)
        )
        self._weights = weights

    def typed_for(self, n: int) -> np.ndarray:
        """Return each typed character's weight row when aligned to the nth intended character."""
        return np.where(
            self._points[0] == self._points[1][:, n, None], KEPT, self.typed
        )

    def lattice(self, combine: np.ufunc) -> Iterator[np.ndarray]:
        """Yield the alignment weights of each intended prefix against all typed prefixes."""
        cumulative_gap = np.pad(
            np.cumsum(self._weights[self.typed, GAP], axis=1), [(0, 0), (1, 0)]
        )
        yield (totals := cumulative_gap)
        for n, column in enumerate(self.meant.T[..., None]):
            aligned = totals[:, :-1] + self._weights[self.typed_for(n), column]
            totals = totals + self._weights[GAP, column]
            totals[:, 1:] = combine(totals[:, 1:], aligned)
            # Subtracting the cumulative gap weight lets one scan handle runs of extra characters.
            yield (
                totals := cumulative_gap
                + combine.accumulate(totals - cumulative_gap, axis=1)
            )

    def turned(self, reversed_lattice: np.ndarray) -> np.ndarray:
        """Convert the lattice of the reversed strings to backward (suffix) weights per cell."""
        n_rows, n_pairs, n_columns = reversed_lattice.shape
        meant_idx = self.n_meant[:, None] - np.arange(n_rows)[:, None, None]
        typed_idx = self.n_typed[:, None] - np.arange(n_columns)
        backward = reversed_lattice[meant_idx, np.arange(n_pairs)[:, None], typed_idx]
        return np.where((meant_idx >= 0) & (typed_idx >= 0), backward, -np.inf)


def _bucket_by_length(
    typed: Sequence[str], meant: Sequence[str]
) -> Iterator[np.ndarray]:
    """Yield pair indices bucketed by length, so one long string does not inflate all padding."""
    buckets = [
        len(a).bit_length() * 64 + len(b).bit_length() for a, b in zip(typed, meant)
    ]
    buckets = np.array(buckets, int)
    for bucket in np.unique(buckets).tolist():
        rows = np.flatnonzero(buckets == bucket)
        batch_size = max(CELLS_PER_GROUP >> sum(divmod(bucket, 64)), 1)
        yield from np.split(rows, range(batch_size, len(rows), batch_size))

"""Prune candidate pairs before alignment using lower bounds on their edit cost.

Surplus occurrences of a character in either string must be edited, regardless of character order.
This gives a lower bound that one matrix product computes for all pairs.
"""

from collections.abc import Sequence

import numpy as np

from addressflow.learning.alignment import GAP, KEPT, OTHER, symbols
from addressflow.learning.edit_costs import EditCosts

# Cap on the occurrences counted per character and string. Capping can only lower a bound.
_MAX_LETTER_COUNT = 4
# Candidates beyond the top n that are aligned up front to set the pruning threshold.
_EXTRA_CANDIDATES = 2
# Prevents floating-point error in a bound from pruning a pair exactly at the threshold.
_EPSILON = 1e-6


def prune_candidate_pairs(
    costs: EditCosts,
    typed: Sequence[str],
    meant: Sequence[str],
    n: int,
    max_cost: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted indices of the pairs that remain after pruning.

    They include each typed string's ``n`` lowest-cost pairs and any ties, up to ``max_cost``.
    """
    bounds = lower_bounds(costs, typed, meant)
    n_probes = min(n + _EXTRA_CANDIDATES, len(meant))
    probe_indices = np.argpartition(bounds, n_probes - 1, axis=1)[:, :n_probes].ravel()
    repeated = [text for text in typed for _ in range(n_probes)]
    probe_costs = np.sort(
        costs.between(repeated, [meant[i] for i in probe_indices]).reshape(-1, n_probes)
    )
    thresholds = np.minimum(probe_costs[:, min(n, n_probes) - 1], max_cost)
    return np.nonzero(bounds <= thresholds[:, None] + _EPSILON)


def lower_bounds(
    costs: EditCosts, typed: Sequence[str], meant: Sequence[str]
) -> np.ndarray:
    """Return a lower bound on the edit cost for every combination of ``typed`` and ``meant``."""
    typed_counts, meant_counts = (
        _letter_counts(texts, costs.alphabet) for texts in (typed, meant)
    )
    matrix = costs.matrix[:KEPT]
    return np.maximum(
        _surplus_cost(typed_counts, meant_counts, matrix),
        _surplus_cost(meant_counts, typed_counts, matrix.T).T,
    )


def _letter_counts(texts: Sequence[str], alphabet: str) -> np.ndarray:
    code_points = np.frombuffer("".join(texts).encode("utf-32-le"), "<i4")
    width = len(alphabet) + 2
    text_indices = np.repeat(np.arange(len(texts)), [*map(len, texts)])
    cells = text_indices * width + symbols(code_points, alphabet)
    return np.bincount(cells, minlength=len(texts) * width).reshape(-1, width)


def _surplus_cost(
    source: np.ndarray, target: np.ndarray, cost_matrix: np.ndarray
) -> np.ndarray:
    """Return the minimum cost of editing out surplus characters and growing to target length."""
    symbol, occurrence = np.nonzero(
        source.max(axis=0)[:, None] > np.arange(_MAX_LETTER_COUNT)
    )
    min_cost = np.tile(cost_matrix[symbol, GAP], (len(target), 1))
    for other in np.flatnonzero(target.any(axis=0)):
        replace_cost = np.where(symbol == other, np.inf, cost_matrix[symbol, other])
        counts = target[:, other]
        min_cost[counts > 0] = np.minimum(min_cost[counts > 0], replace_cost)
    removal_cost = (source[:, symbol] > occurrence).astype(float) @ np.where(
        target[:, symbol] > occurrence, 0, min_cost
    ).T
    n_insertions = (target.sum(axis=1) - source.sum(axis=1)[:, None]).clip(min=0)
    return removal_cost + n_insertions * cost_matrix[GAP, OTHER:].min()

"""Conditional random fields (CRFs) over forests: exact marginals and maximum-likelihood training.

Messages are passed from the leaves to the roots and back, one level at a time across all trees. On
chains, where each node's parent is its predecessor, this is the forward-backward algorithm.
"""

from collections import deque
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from addressflow.llm.arrays import parent_indices

NO_PARENT = -1
_MEMORY, _TOLERANCE = 50, 1e-5


class Forest:
    """A forest defined by each node's ``parent`` index and ``depth`` (0 for roots)."""

    def __init__(self, parent: np.ndarray, depth: np.ndarray):
        self.parent = parent
        nodes_by_depth = np.split(
            np.argsort(depth, kind="stable"), np.cumsum(np.bincount(depth))[:-1]
        )
        self.roots, *self.levels = nodes_by_depth

    def subtree_sums(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node and its descendants."""
        sums = values.astype(float)
        for nodes in reversed(self.levels):
            np.add.at(sums, self.parent[nodes], sums[nodes])
        return sums

    def path_sums(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node and its ancestors."""
        sums = values.astype(float)
        for nodes in self.levels:
            sums[nodes] += sums[self.parent[nodes]]
        return sums


class RandomField(NamedTuple):
    """CRF log-potentials: ``weights[feature, state]`` and ``pairs[parent_state, child_state]``."""

    weights: np.ndarray
    pairs: np.ndarray

    def marginals(self, forest: Forest, features: np.ndarray) -> np.ndarray:
        """Return the marginal probability of each state at each node."""
        return sum_product(forest, features @ self.weights, self.pairs)[0]


def sum_product(
    forest: Forest, potentials: np.ndarray, pairwise: np.ndarray
) -> tuple[np.ndarray, np.ndarray, float]:
    """Return node marginals, expected state-pair counts and the log partition function."""
    log_beliefs = potentials.astype(float)
    transitions = np.exp(pairwise)
    beliefs = np.empty_like(log_beliefs)
    messages = np.empty_like(log_beliefs)

    def normalize_beliefs(nodes: np.ndarray) -> float:
        log_norm = np.logaddexp.reduce(log_beliefs[nodes], axis=1, keepdims=True)
        beliefs[nodes] = np.exp(log_beliefs[nodes] - log_norm)
        return log_norm.sum()

    log_partition = 0.0
    for nodes in reversed(forest.levels):
        log_partition += normalize_beliefs(nodes)
        messages[nodes] = beliefs[nodes] @ transitions.T
        np.add.at(log_beliefs, forest.parent[nodes], np.log(messages[nodes]))
    log_partition += normalize_beliefs(forest.roots)

    pair_counts = np.zeros_like(transitions)
    for nodes in forest.levels:
        downward = beliefs[forest.parent[nodes]] / messages[nodes]
        pair_counts += downward.T @ beliefs[nodes]
        beliefs[nodes] *= downward @ transitions
    return beliefs, pair_counts * transitions, log_partition


def chain_marginals(
    offsets: np.ndarray, potentials: np.ndarray, pairwise: np.ndarray
) -> np.ndarray:
    """Run forward-backward on the chains delimited by ``offsets``, in O(log n) vectorized steps."""
    emissions = np.exp(potentials - potentials.max(axis=1, keepdims=True))
    transitions = np.exp(pairwise)
    node_idx = np.arange(len(potentials))
    chain_idx = parent_indices(offsets)
    n_before = node_idx - offsets[chain_idx]
    n_after = offsets[chain_idx + 1] - node_idx - 1
    beliefs = _forward_pass(emissions, transitions, n_before)
    backward = _forward_pass(emissions[::-1], transitions.T, n_after[::-1])[::-1]
    non_final_nodes = np.flatnonzero(n_after)
    beliefs[non_final_nodes] *= (backward[non_final_nodes + 1, None] * transitions).sum(
        axis=2
    )
    return beliefs / beliefs.sum(axis=1, keepdims=True)


def _forward_pass(
    emissions: np.ndarray, transitions: np.ndarray, depth: np.ndarray
) -> np.ndarray:
    """Compute forward messages as prefix products of transitions, doubling the stride each step."""
    products = np.where(depth[:, None, None] > 0, transitions, 1) * emissions[:, None]
    stride = 1
    while len(nodes := np.flatnonzero(depth >= stride)):
        combined = products[nodes - stride] @ products[nodes]
        products[nodes] = combined / combined.sum(axis=(1, 2), keepdims=True)
        stride *= 2
    return products[:, 0]


def fit_random_field(
    forest: Forest,
    features: np.ndarray,
    states: np.ndarray,
    n_states: int,
    penalty: float,
) -> RandomField:
    """Fit a CRF to the labelled ``states`` by maximum likelihood with an L2 ``penalty``."""
    features, one_hot = features.astype(float), np.eye(n_states)[states]
    children = np.flatnonzero(forest.parent != NO_PARENT)
    observed = np.vstack(
        [features.T @ one_hot, one_hot[forest.parent[children]].T @ one_hot[children]]
    )

    def unpack_parameters(parameters: np.ndarray) -> RandomField:
        return RandomField(*np.split(parameters.reshape(-1, n_states), [-n_states]))

    def loss_and_gradient(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        weights, pairwise = unpack_parameters(parameters)
        marginals, pair_counts, log_partition = sum_product(
            forest, features @ weights, pairwise
        )
        expected = np.vstack([features.T @ marginals, pair_counts])
        loss = log_partition - parameters @ (
            observed.ravel() - penalty / 2 * parameters
        )
        return loss, (expected - observed).ravel() + penalty * parameters

    return unpack_parameters(
        _minimize_lbfgs(loss_and_gradient, np.zeros(observed.size))
    )


def _minimize_lbfgs(loss_fn: Callable, x: np.ndarray) -> np.ndarray:
    """Minimize a positive, strictly convex ``loss_fn`` using L-BFGS with backtracking line search.

    Stops once a step's improvement is within tolerance. Every earlier step reduces the loss by at
    least a fixed fraction, which guarantees termination.
    """
    loss, gradient = loss_fn(x)
    history = deque(maxlen=_MEMORY)
    while True:
        step, alphas = -gradient, []
        for delta_x, delta_grad in reversed(history):
            alphas.append(delta_x @ step / (delta_x @ delta_grad))
            step = step - alphas[-1] * delta_grad
        if history:
            step *= np.dot(*history[-1]) / (history[-1][1] @ history[-1][1])
        for delta_x, delta_grad in history:
            step = (
                step
                + (alphas.pop() - delta_grad @ step / (delta_x @ delta_grad)) * delta_x
            )
        step /= max(np.abs(step).max(), 1)

        while (trial := loss_fn(x + step))[0] > loss + 1e-4 * (step @ gradient):
            step /= 2
        history.append((step, trial[1] - gradient))
        x, improvement, (loss, gradient) = x + step, loss - trial[0], trial
        if improvement <= _TOLERANCE * max(loss, 1):
            return x

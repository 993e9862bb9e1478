"""Test sum-product message passing against brute-force enumeration of all label assignments."""

from itertools import product

import numpy as np
import pytest

from addressflow.llm.random_field import (
    Forest,
    _minimize_lbfgs,
    chain_marginals,
    fit_random_field,
    sum_product,
)


@pytest.mark.parametrize(
    ("parent", "depth"),
    [
        ([-1, 0, 1, 2, 3, 4], [0, 1, 2, 3, 4, 5]),
        ([-1, 0, 0, 1, 1, -1, 5], [0, 1, 1, 2, 2, 0, 1]),
    ],
    ids=["chain", "trees"],
)
def test_marginals_are_exact(parent, depth):
    rng = np.random.default_rng(0)
    potentials = 3 * rng.normal(size=(len(parent), 3))
    pairwise = rng.normal(size=(3, 3))
    node_weights = np.zeros_like(potentials)
    edge_weights = np.zeros_like(pairwise)
    total = 0.0
    for states in product(range(3), repeat=len(parent)):
        state_pairs = [
            (states[parent_idx], state)
            for parent_idx, state in zip(parent, states)
            if parent_idx >= 0
        ]
        weight = np.exp(
            potentials[range(len(parent)), states].sum()
            + sum(pairwise[k] for k in state_pairs)
        )
        total += weight
        node_weights[range(len(parent)), states] += weight
        for state_pair in state_pairs:
            edge_weights[state_pair] += weight
    result = sum_product(
        Forest(np.array(parent), np.array(depth)), potentials, pairwise
    )
    for actual, expected in zip(
        result, (node_weights / total, edge_weights / total, np.log(total))
    ):
        assert actual == pytest.approx(expected)


@pytest.mark.parametrize("strength", [0.1, 3, 900])
def test_chain_marginals_match_sum_product(strength):
    rng = np.random.default_rng(0)
    lengths = [0, 1, 2, 0, 5, 1_000, 64, 1]
    depth = np.concatenate([np.arange(length) for length in lengths])
    potentials = strength * rng.normal(size=(len(depth), 3))
    pairwise = 4 * rng.random((3, 3))
    forest = Forest(np.where(depth > 0, np.arange(len(depth)) - 1, -1), depth)
    actual = chain_marginals(np.cumsum([0, *lengths]), potentials, pairwise)
    assert actual == pytest.approx(sum_product(forest, potentials, pairwise)[0])


def test_featureless_node_is_predicted_from_parent_state():
    states = np.repeat(np.arange(40) % 2, 2)
    forest = Forest(
        np.where(np.arange(80) % 2, np.arange(80) - 1, -1), np.arange(80) % 2
    )
    features = np.eye(2)[states] * (forest.parent < 0)[:, None]
    model = fit_random_field(forest, features, states, 2, penalty=0.1)
    assert model.marginals(forest, features)[range(80), states].min() > 0.9


def test_lbfgs_converges_on_poorly_scaled_loss():
    def loss(point):
        return np.hypot(point - 1_000, 1).sum(), (point - 1_000) / np.hypot(
            point - 1_000, 1
        )

    assert _minimize_lbfgs(loss, np.zeros(1)) == pytest.approx(1_000, abs=0.1)

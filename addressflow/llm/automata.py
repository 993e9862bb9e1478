"""Probabilistic automata, inferred by merging states (ALERGIA; Carrasco and Oncina, 1994)."""

import math
from collections import Counter
from collections.abc import Iterable

# End-of-string symbol.
END = ""
# Probability of wrongly rejecting a merge of two states with the same distribution.
SIGNIFICANCE = 0.01


class _State:
    """A prefix tree node holding the count and successor state of each outgoing symbol."""

    def __init__(self):
        self.counts: Counter[str] = Counter()
        self.successors: dict[str, _State] = {}


class Automaton:
    """A deterministic automaton, learned from ``samples``, that assigns strings a probability."""

    def __init__(self, samples: Iterable[str], significance: float = SIGNIFICANCE):
        states = _merge_states(
            _prefix_tree(samples), math.sqrt(math.log(2 / significance) / 2)
        )
        state_ids = {state: index for index, state in enumerate(states)}
        self.arcs = [{} for _ in states]
        for arcs, state in zip(self.arcs, states):
            for symbol, count in state.counts.items():
                target = state_ids.get(state.successors.get(symbol))
                arcs[symbol] = math.log2(count / state.counts.total()), target

    def log_probability(self, symbols: str) -> float:
        """Return the string's log2 probability, or ``-inf`` if the automaton cannot generate it."""
        total, state = 0.0, 0
        for symbol in (*symbols, END):
            if symbol not in self.arcs[state]:
                return -math.inf
            log_prob, state = self.arcs[state][symbol]
            total += log_prob
        return total


def _prefix_tree(samples: Iterable[str]) -> _State:
    root = _State()
    for sample in samples:
        state = root
        for symbol in sample:
            state.counts[symbol] += 1
            state = state.successors.get(symbol) or state.successors.setdefault(
                symbol, _State()
            )
        state.counts[END] += 1
    return root


def _merge_states(root: _State, tolerance: float) -> list[_State]:
    """Run red-blue state merging and return the retained (red) states.

    Each step merges the most frequent frontier state into the compatible red state with the highest
    likelihood, or promotes it to red if none is compatible.
    """
    red_states = {root: None}
    while frontier := [
        (parent, symbol, state)
        for parent in red_states
        for symbol, state in parent.successors.items()
        if state not in red_states
    ]:
        parent, symbol, state = max(frontier, key=lambda arc: arc[2].counts.total())
        candidates = [
            target for target in red_states if _are_compatible(target, state, tolerance)
        ]
        if candidates:
            parent.successors[symbol] = max(
                candidates, key=lambda target: _merge_log_likelihood(target, state)
            )
            _fold_subtree(parent.successors[symbol], state)
        else:
            red_states[state] = None
    return list(red_states)


def _are_compatible(target: _State, source: _State, tolerance: float) -> bool:
    """Return whether the two states and their successors all pass the Hoeffding test."""
    pairs = [(target, source)]
    while pairs:
        a, b = pairs.pop()
        n_a, n_b = a.counts.total(), b.counts.total()
        bound = tolerance * (n_a**-0.5 + n_b**-0.5)
        if any(
            abs(a.counts[s] / n_a - b.counts[s] / n_b) > bound
            for s in a.counts | b.counts
        ):
            return False
        if bound < 1:
            pairs += [
                (a.successors[s], b.successors[s])
                for s in b.successors
                if s in a.successors
            ]
    return True


def _merge_log_likelihood(target: _State, source: _State) -> float:
    """Return the log-likelihood of generating the suffixes of ``source`` from ``target``."""
    total, pairs = 0.0, [(target, source)]
    while pairs:
        a, b = pairs.pop()
        for symbol, n in b.counts.items():
            total += n * math.log((a.counts[symbol] + 0.01) / (a.counts.total() + 1))
        pairs += [
            (a.successors.get(symbol, a), child)
            for symbol, child in b.successors.items()
        ]
    return total


def _fold_subtree(target: _State, source: _State) -> None:
    pairs = [(target, source)]
    while pairs:
        a, b = pairs.pop()
        a.counts.update(b.counts)
        for symbol, child in b.successors.items():
            if (existing := a.successors.setdefault(symbol, child)) is not child:
                pairs.append((existing, child))

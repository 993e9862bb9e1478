"""Count transducers: acyclic automata that read a phrase and output the count of each prefix.

An automaton is stored in layers, one per word position. It is built from sorted phrases one layer
at a time, starting from the last. States with identical arcs are deduplicated, so common suffixes
are shared (Daciuk et al., "Incremental construction of minimal acyclic finite-state automata",
2000). All operations are vectorized over many automata, each stored as one Arrow row.
"""

from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from addressflow.llm.arrays import (
    as_binary,
    bytes_of,
    n_distinct_before,
    lengths_to_offsets,
    parent_indices,
    span_indices,
)

_NONE = -1
# This byte never occurs in UTF-8.
_WORD_END = b"\xff"
# Per-arc fields of a serialized layer: word, count, whether it is the first arc of its state, and
# the offset of its target from the first unvisited state of the next layer. All positions are
# relative, so the layers of many automata can be concatenated and read as one.
_FIELDS = ("words", "counts", "opens", "hops")


class PhrasePaths(NamedTuple):
    """Encoded phrases: ``steps[depth, phrase]`` indexes ``symbols``, or is -1 past the end."""

    symbols: pa.Array
    steps: np.ndarray

    @classmethod
    def of_lists(cls, phrases: pa.Array, n_layers: int) -> Self:
        """Build paths from the first ``n_layers`` symbols of each list."""
        lengths = phrases.value_lengths().to_numpy()
        depth = np.arange(n_layers)[:, None]
        steps = np.where(
            depth < lengths, lengths_to_offsets(lengths)[:-1] + depth, _NONE
        )
        return cls(phrases.flatten().cast(pa.binary()), steps.astype(np.int32))

    def followed_by(self, other: Self) -> Self:
        """Concatenate these phrases with those of ``other``."""
        shifted = np.where(other.steps == _NONE, _NONE, other.steps + len(self.symbols))
        symbols = pa.concat_arrays([self.symbols, other.symbols])
        return PhrasePaths(symbols, np.hstack([self.steps, shifted]))


class TrieLayer(NamedTuple):
    """Sorted distinct prefixes of one length, each extending a parent by one of ``words``.

    A list of layers forms a trie. In the first layer, the parent is the automaton's id.
    """

    words: pa.Array
    parents: np.ndarray
    labels: np.ndarray
    counts: np.ndarray


class ArcLayer(NamedTuple):
    """One layer of a batch of automata. ``states`` holds the offsets of each state's arcs."""

    words: pa.Array
    states: np.ndarray
    labels: np.ndarray
    counts: np.ndarray
    targets: np.ndarray


def automaton_schema(n_layers: int) -> str:
    """Return the DDL schema of a table with one automaton per row."""
    layer_type = f"STRUCT<{', '.join(f'{name} BINARY' for name in _FIELDS)}>"
    return ", ".join(
        ["range BIGINT", *(f"layer_{depth} {layer_type}" for depth in range(n_layers))]
    )


def build_trie(paths: PhrasePaths) -> tuple[list[TrieLayer], np.ndarray]:
    """Return a trie sorted word by word, and each path's node per layer (-1 past its end)."""
    symbols = paths.symbols.dictionary_encode()
    order = pc.sort_indices(symbols.dictionary).to_numpy()
    words = symbols.dictionary.take(order)
    ranks = np.argsort(order)[symbols.indices.to_numpy()]
    trie, nodes = [], np.full_like(paths.steps, _NONE)
    current_nodes = np.zeros(paths.steps.shape[1], np.int64)
    for depth, steps in enumerate(paths.steps):
        active = np.flatnonzero(steps != _NONE)
        keys = current_nodes[active] * len(words) + ranks[steps[active]]
        keys, node_ids, counts = np.unique(
            keys, return_inverse=True, return_counts=True
        )
        current_nodes[active] = nodes[depth, active] = node_ids
        trie.append(TrieLayer(words, *np.divmod(keys, len(words)), counts))
    return trie, nodes


def terminal_values(nodes: np.ndarray, values: list[np.ndarray]) -> np.ndarray:
    """Return the value at the last node of each path."""
    result = np.zeros(nodes.shape[1], np.int64)
    for node_ids, layer_values in zip(nodes, values, strict=True):
        result[node_ids != _NONE] = layer_values[node_ids[node_ids != _NONE]]
    return result


def assign_prefix_ranges(paths: PhrasePaths, borders: PhrasePaths) -> np.ndarray:
    """Return the prefix range id of each phrase.

    The id is the number of ``borders`` that sort before the phrase when truncated to its length.
    """
    trie, nodes = build_trie(paths.followed_by(borders))
    nodes, border_nodes = np.hsplit(nodes, [paths.steps.shape[1]])
    all_nodes = (np.arange(len(layer.labels)) for layer in trie)
    return terminal_values(
        nodes, list(map(np.searchsorted, np.sort(border_nodes), all_nodes))
    )


def split_by_range(paths: PhrasePaths, borders: PhrasePaths) -> list[TrieLayer]:
    """Build one trie per prefix range. All ``borders`` must be full-length phrases.

    A prefix is counted only in its own range. If a boundary falls among its extensions, the next
    range gets a copy of it with count 0, so even phrases with the same first word can be split.
    """
    trie, nodes = build_trie(paths.followed_by(borders))
    for depth, layer in enumerate(trie):
        n_borders = np.bincount(
            nodes[depth, paths.steps.shape[1] :], minlength=len(layer.labels)
        )
        copy_offsets = lengths_to_offsets(1 + n_borders)
        node_ids = parent_indices(copy_offsets)
        counts = np.zeros(copy_offsets[-1], np.int64)
        counts[copy_offsets[:-1]] = layer.counts - n_borders
        # Each successive range shifts its node indices, and so their parent indices, by one.
        parents = layer.parents[node_ids] + np.arange(len(node_ids)) - node_ids
        trie[depth] = TrieLayer(layer.words, parents, layer.labels[node_ids], counts)
    return prune(trie, 1)


def prune(trie: list[TrieLayer], min_count: int) -> list[TrieLayer]:
    """Keep only the prefixes with a count of at least ``min_count``, and their ancestors."""
    keep_masks = [layer.counts >= min_count for layer in trie]
    for depth in range(len(trie) - 1, 0, -1):
        keep_masks[depth - 1][trie[depth].parents[keep_masks[depth]]] = True
    pruned = []
    for depth, (words, *arrays) in enumerate(trie):
        parents, labels, counts = (values[keep_masks[depth]] for values in arrays)
        if depth:
            parents = np.cumsum(keep_masks[depth - 1])[parents] - 1
        pruned.append(TrieLayer(words, parents, labels, counts))
    return pruned


def build_automata(trie: list[TrieLayer]) -> pa.RecordBatch:
    """Build the minimal automaton for each root of ``trie``, as rows of ``automaton_schema``."""
    roots = [trie[0].parents]
    for layer in trie[1:]:
        roots.append(roots[-1][layer.parents])
    automaton_ids, layers = np.unique(roots[0]), {}
    sources = state_ids = np.zeros(0, np.int64)
    for depth, layer in reversed(list(enumerate(trie))):
        targets = np.full(len(layer.labels), _NONE)
        targets[sources] = state_ids
        is_first_arc = np.diff(layer.parents, prepend=_NONE) > 0
        sources = layer.parents[is_first_arc]
        state_offsets = np.append(np.flatnonzero(is_first_arc), len(is_first_arc))
        arcs = np.column_stack([roots[depth], layer.labels, layer.counts, targets])
        signatures = as_binary(arcs.ravel(), state_offsets * arcs.shape[1])
        state_ids = signatures.dictionary_encode().indices.to_numpy()
        is_new = np.repeat(
            state_ids == n_distinct_before(state_ids), np.diff(state_offsets)
        )

        arc_roots, labels, counts, targets = arcs[is_new].T
        row_offsets = np.append(
            np.searchsorted(arc_roots, automaton_ids), len(arc_roots)
        )
        hops = np.where(
            targets == _NONE, _NONE, n_distinct_before(targets) - targets
        ).astype(np.int32)
        text, word_offsets = bytes_of(
            pc.binary_join_element_wise(layer.words, b"", _WORD_END).take(labels)
        )
        fields = [
            as_binary(values, row_offsets)
            for values in (counts, is_first_arc[is_new], hops)
        ]
        layers[depth] = pa.StructArray.from_arrays(
            [as_binary(text, word_offsets[row_offsets]), *fields], _FIELDS
        )
    return pa.record_batch(
        {"range": automaton_ids} | {f"layer_{n}": layers[n] for n in sorted(layers)}
    )


def load(table: pa.Table | pa.RecordBatch) -> list[ArcLayer]:
    """Deserialize all automata in ``table``. Automaton n starts at state n of the first layer."""
    layers = []
    for name in filter(lambda name: name.startswith("layer_"), table.column_names):
        text, counts, is_first_arc, hops = (
            bytes_of(pc.struct_field(table[name], f))[0] for f in _FIELDS
        )
        word_offsets = np.append(0, np.flatnonzero(text == ord(_WORD_END)) + 1)
        symbols = as_binary(text, word_offsets).dictionary_encode()
        hops = hops.view(np.int32)
        targets = np.where(
            hops == _NONE, _NONE, lengths_to_offsets(hops == 0)[:-1] - hops
        )
        words = pc.binary_slice(symbols.dictionary, 0, -1)
        state_offsets = np.append(np.flatnonzero(is_first_arc), len(is_first_arc))
        layers.append(
            ArcLayer(
                words,
                state_offsets,
                symbols.indices.to_numpy(),
                counts.view(int),
                targets,
            )
        )
    return layers


def union(automata: list[ArcLayer], root: int = 0) -> list[TrieLayer]:
    """Merge the automata into one trie of all accepted prefixes, summing their counts."""
    trie = []
    states = np.arange(len(automata[0].states) - 1)
    nodes = np.full(len(states), root)
    for layer in automata:
        n_arcs = np.diff(layer.states)[states]
        arcs = span_indices(layer.states[states], n_arcs)
        keys = np.repeat(nodes, n_arcs) * len(layer.words) + layer.labels[arcs]
        keys, nodes = np.unique(keys, return_inverse=True)
        counts = np.zeros(len(keys), np.int64)
        np.add.at(counts, nodes, layer.counts[arcs])
        trie.append(TrieLayer(layer.words, *np.divmod(keys, len(layer.words)), counts))
        states = layer.targets[arcs]
        nodes = nodes[states != _NONE]
        states = states[states != _NONE]
    return trie


def compose(acceptor: list[TrieLayer], automaton: list[ArcLayer]) -> list[np.ndarray]:
    """Return one automaton's output for each prefix in ``acceptor``, or 0 if no path matches."""
    outputs, states = [], np.zeros(1, np.int64)
    for query, layer in zip(acceptor, automaton, strict=True):
        labels = _positions(query.words, layer.words)[query.labels]
        keys = np.where(
            labels == _NONE, _NONE, states[query.parents] * len(layer.words) + labels
        )
        arcs = _positions(
            keys,
            pa.array(parent_indices(layer.states) * len(layer.words) + layer.labels),
        )
        outputs.append(np.append(layer.counts, 0)[arcs])
        states = np.append(layer.targets, _NONE)[arcs]
    return outputs


def _positions(values: pa.Array | np.ndarray, value_set: pa.Array) -> np.ndarray:
    return pc.index_in(values, value_set).fill_null(_NONE).to_numpy()

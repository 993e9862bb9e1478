"""A minimal acyclic finite-state transducer from words to their ids (Mihov and Maurel, 2001).

Words with a common prefix share states, as in a trie. Each id is emitted on the earliest arc that
determines it, so words with a common suffix share states too. The automaton is stored as a flat
file of arcs, which an executor's workers memory-map so that they share a single copy.
"""

from collections.abc import Iterable
from itertools import takewhile

import numpy as np

from addressflow.llm.arrays import lengths_to_offsets, span_indices

# End-of-word arc label; all other labels are byte values.
_END = 256
_EMPTY = -1
_HASH_FACTOR = 2_654_435_761


def compile_lexicon(entries: Iterable[tuple[bytes, tuple[int, ...]]]) -> bytes:
    """Compile distinct words and their ids into the binary format described in ``Lexicon``."""
    states: dict[tuple, int] = {}
    # The arcs, as [label, output, target], of the states on the most recent word's path.
    path: list[list[list]] = [[]]

    def minimize_suffix(depth: int) -> None:
        """Merge the states past ``depth``, which no later word extends, with equivalent states."""
        while len(path) > depth + 1:
            arcs = tuple(map(tuple, path.pop()))
            path[-1][-1][2] = states.setdefault(arcs, len(states))

    prev_labels = ()
    for word, ids in sorted(entries):
        labels = (*word, _END)
        prefix_length = _common_prefix_length(prev_labels, labels)
        minimize_suffix(prefix_length)
        for depth in range(prefix_length):
            if output := path[depth][-1][1]:
                n_common = _common_prefix_length(output, ids)
                path[depth][-1][1], ids = output[:n_common], ids[n_common:]
                for next_arc in path[depth + 1] if n_common < len(output) else ():
                    next_arc[1] = output[n_common:] + next_arc[1]
        for label in labels[prefix_length:]:
            path[-1].append([label, ids, None])
            path.append([])
            ids = ()
        prev_labels = labels
    minimize_suffix(0)
    return _serialize_states([*states, path[0]])


class Lexicon:
    """A compiled lexicon, memory-mapped from a file of little-endian 32-bit integers.

    The file contains a header with the state, slot and output counts; a hash table of arcs, mapping
    a packed (state, label) key to a target and an output; and the outputs as a ragged array of ids.
    The last state is the start state.
    """

    def __init__(self, path: str):
        data = np.asarray(np.memmap(path, "<i4", "r"))
        self.n_states, n_slots, n_outputs = data[:3].tolist()
        arcs, self._offsets, self._ids = np.split(
            data[3:], [3 * n_slots, 3 * n_slots + n_outputs + 1]
        )
        self._keys, self._targets, self._outputs = arcs.reshape(3, n_slots)

    def look_up(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Look up a batch of words; return the ids of known words and the word index of each id.

        Each word's ids are in order, but are interleaved with those of other words.
        """
        labels = np.insert(data.astype(np.int32), offsets[1:], _END)
        words = np.arange(len(offsets) - 1)
        pos = offsets[:-1] + words
        states = np.full(len(words), self.n_states - 1)
        is_known = np.zeros(len(words), bool)
        word_chunks = [words[:0]]
        output_chunks = [words[:0]]
        while len(words):
            arcs = self._find(_key(states, labels[pos]))
            words = words[arcs != _EMPTY]
            pos = pos[arcs != _EMPTY]
            arcs = arcs[arcs != _EMPTY]
            outputs = self._outputs[arcs]
            word_chunks.append(words[outputs > 0])
            output_chunks.append(outputs[outputs > 0])
            is_active = labels[pos] != _END
            is_known[words[~is_active]] = True
            words = words[is_active]
            pos = pos[is_active] + 1
            states = self._targets[arcs[is_active]]

        words = np.concatenate(word_chunks)
        outputs = np.concatenate(output_chunks)
        words, outputs = words[is_known[words]], outputs[is_known[words]]
        lengths = self._offsets[outputs + 1] - self._offsets[outputs]
        return self._ids[span_indices(self._offsets[outputs], lengths)], np.repeat(
            words, lengths
        )

    def _find(self, keys: np.ndarray) -> np.ndarray:
        slots = _hash_slot(keys, len(self._keys))
        probing = np.flatnonzero(self._keys[slots] != keys)
        while len(probing):
            is_missing = self._keys[slots[probing]] == _EMPTY
            slots[probing] = np.where(
                is_missing, _EMPTY, (slots[probing] + 1) % len(self._keys)
            )
            probing = probing[~is_missing]
            probing = probing[self._keys[slots[probing]] != keys[probing]]
        return slots


def _serialize_states(states: list) -> bytes:
    outputs: dict[tuple, int] = {(): 0}
    n_slots = 1 << (2 * sum(map(len, states))).bit_length()
    keys, targets, output_indices = ([_EMPTY] * n_slots for _ in range(3))
    for state, arcs in enumerate(states):
        for label, output, target in arcs:
            slot = _hash_slot(key := _key(state, label), n_slots)
            while keys[slot] != _EMPTY:
                slot = (slot + 1) % n_slots
            keys[slot], targets[slot] = key, target
            output_indices[slot] = outputs.setdefault(output, len(outputs))
    ragged = lengths_to_offsets(list(map(len, outputs))), [
        i for output in outputs for i in output
    ]
    sections = (
        [len(states), n_slots, len(outputs)],
        keys,
        targets,
        output_indices,
        *ragged,
    )
    return b"".join(np.array(section, "<i4").tobytes() for section in sections)


def _key(state, label):
    return state * (_END + 1) + label


def _hash_slot(keys, n_slots: int):
    return np.int64(_HASH_FACTOR) * keys >> 16 & n_slots - 1


def _common_prefix_length(a: tuple, b: tuple) -> int:
    return sum(takewhile(bool, map(int.__eq__, a, b)))

"""Check count transducers against reference prefix counts from a dictionary."""

from collections import Counter

import pyarrow as pa
import pyarrow.compute as pc
from hypothesis import given, settings
from hypothesis import strategies as st

from addressflow.llm import transducers
from addressflow.llm.transducers import PhrasePaths

N_LAYERS = 3
WORDS = st.sampled_from(["", "a", "ab", "b", "é"])
PHRASES = st.lists(st.lists(WORDS, min_size=1, max_size=N_LAYERS), max_size=25)
RANGE_BOUNDARIES = st.lists(
    st.lists(WORDS, min_size=N_LAYERS, max_size=N_LAYERS), max_size=5
)


def paths(phrases):
    return PhrasePaths.of_lists(pa.array(phrases, pa.list_(pa.string())), N_LAYERS)


def build_transducer(phrases, borders=()):
    return transducers.build_automata(
        transducers.split_by_range(paths(phrases), paths(borders))
    )


@settings(deadline=None, max_examples=150)
@given(
    st.lists(PHRASES, min_size=1, max_size=3),
    RANGE_BOUNDARIES,
    PHRASES,
    st.integers(1, 3),
)
def test_split_union_and_compose_match_reference_counts(
    shards, borders, queries, min_count
):
    counts = Counter(
        tuple(p[: n + 1]) for shard in shards for p in shard for n in range(len(p))
    )
    automata = pa.Table.from_batches(
        [build_transducer(shard, borders) for shard in shards]
    )
    acceptor, nodes = transducers.build_trie(paths(queries))
    actual = [0] * len(queries)
    query_ranges = transducers.assign_prefix_ranges(paths(queries), paths(borders))
    for range_id in set(automata["range"].to_pylist()):
        merged = transducers.union(
            transducers.load(automata.filter(pc.field("range") == range_id))
        )
        if len(
            pruned := transducers.build_automata(transducers.prune(merged, min_count))
        ):
            outputs = transducers.compose(acceptor, transducers.load(pruned))
            range_counts = transducers.terminal_values(nodes, outputs)
            assert not range_counts[query_ranges != range_id].any()
            actual = actual + range_counts
    assert list(actual) == [
        n if (n := counts[tuple(p)]) >= min_count else 0 for p in queries
    ]


def test_identical_suffixes_share_states():
    phrases = [[first, "of", last] for first in "abc" for last in "xy"] + [
        ["c", "of", "x"]
    ]
    layers = transducers.load(build_transducer(phrases))
    assert [len(layer.states) - 1 for layer in layers] == [1, 2, 2]


def test_range_boundary_splits_phrases_with_common_prefix():
    phrases = [["of", "the", last] for last in "abcd"]
    layers = transducers.load(build_transducer(phrases, borders=[["of", "the", "b"]]))
    assert [list(layer.counts) for layer in layers] == [[4, 0], [4, 0], [1, 1, 1, 1]]
    assert list(layers[-1].states) == [0, 2, 4]

"""Check sliding-window sums against a brute-force computation per window."""

from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from addressflow.llm.windows import covered_positions, intersection_weights

KEYS = st.lists(st.integers(1, 4), min_size=1, max_size=30)


@settings(deadline=None)
@given(KEYS, KEYS, st.integers(1, 12), st.data())
def test_intersection_weights_match_brute_force(keys, multiset, width, data):
    starts = np.array(
        sorted(data.draw(st.sets(st.integers(0, len(keys) - 1), min_size=1)))
    )
    lengths = np.minimum(width, len(keys) - starts)
    covered, offsets = covered_positions(starts, lengths)
    assert list(covered) == sorted(
        {s + i for s, n in zip(starts, lengths) for i in range(n)}
    )

    # Use each key's value as its weight.
    covered_keys = np.array(keys)[covered]
    expected = [
        sum((Counter(keys[s : s + width]) & Counter(multiset)).elements())
        for s in starts
    ]
    assert (
        list(
            intersection_weights(
                covered_keys, covered_keys, offsets, lengths, np.sort(multiset)
            )
        )
        == expected
    )

"""Tests for learnt edit costs. The misspelt street names are synthetic."""

import math
import random
from dataclasses import replace
from datetime import date
from functools import cache

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from addressflow import schemas
from addressflow.geocoding import weighted
from addressflow.geocoding.gazetteer import GazetteerGeocoder
from addressflow.learning.alignment import (
    GAP,
    KEPT,
    OTHER,
    best_alignment_scores,
    expected_edits,
)
from addressflow.learning.bounds import prune_candidate_pairs, lower_bounds
from addressflow.learning.edit_costs import EDIT_COSTS, EditCosts
from addressflow.sources.dataset import read_with_schema, read_table
from tests.helpers import frame, rows_of
from tests.town import place

TEXTS = st.text("abя😀", max_size=4)


def alignments(typed, intended):
    """Enumerate all alignments over the alphabet "ab", each as a list of edit matrix cells."""
    row, column = ({"a": 2, "b": 3}.get(text[:1], OTHER) for text in (typed, intended))
    steps = [((row, GAP), typed[1:], intended)] * bool(typed)
    steps += [((GAP, column), typed, intended[1:])] * bool(intended)
    if typed and intended:
        steps.append(
            (
                (KEPT if typed[0] == intended[0] else row, column),
                typed[1:],
                intended[1:],
            )
        )
    return [[cell, *rest] for cell, *texts in steps for rest in alignments(*texts)] or [
        []
    ]


@settings(deadline=None, max_examples=60)
@given(st.lists(st.tuples(TEXTS, TEXTS), min_size=1, max_size=6))
def test_alignment_lattices_match_brute_force(pairs):
    weights = -np.random.default_rng(0).uniform(0.1, 3, (5, 4))
    background = np.log([0.25] * 4)
    best_scores = []
    counts = np.zeros_like(weights)
    log_likelihood = 0
    for typed, intended in pairs:
        scored = [
            (sum(weights[c] for c in cells), cells)
            for cells in alignments(typed, intended)
        ]
        total = sum(math.exp(score) for score, _ in scored) + 0.25 ** len(typed)
        best_scores.append(max(scored)[0])
        log_likelihood += math.log(total)
        for score, cell in ((score, cell) for score, cells in scored for cell in cells):
            counts[cell] += math.exp(score) / total
    assert best_alignment_scores(*zip(*pairs), "ab", weights) == pytest.approx(
        best_scores
    )
    actual = expected_edits(*zip(*pairs), "ab", weights, background)
    assert actual == (pytest.approx(counts), pytest.approx(log_likelihood))


@pytest.fixture(scope="module")
def costs(spark):
    """Edit costs trained on pairs with Q typed for W, E omitted, and about 10% label noise."""
    rng = random.Random(0)
    streets = ["".join(rng.choices("ABEQRSW", k=12)) for _ in range(300)]
    pairs = [
        (street.replace("W", "Q", 1).replace("E", "", 1), street) for street in streets
    ]
    pairs += zip(streets, streets[-30:])
    return EditCosts.learn(frame(spark, "typed STRING, meant STRING", pairs))


def test_frequent_typos_cost_least_and_costs_round_trip_through_table(spark, costs):
    costs_df = replace(costs, limit=9.0).as_table(spark)
    by_cost = sorted(rows_of(costs_df), key=lambda row: row[-1])
    assert {row[:3] for row in by_cost[:2]} == {
        ("replace", "Q", "W"),
        ("insert", "", "E"),
    }
    assert 0 < 3 * by_cost[1][-1] < by_cost[2][-1]
    restored = EditCosts.from_table(costs_df)
    assert (restored.alphabet, restored.limit) == (costs.alphabet, 9)
    texts = ["QA", "Я", "", "SAME"], ["WEA", "Ж", "A😀", "SAME"]
    assert list(restored.between(*texts)) == list(costs.between(*texts))
    assert list(np.sign(restored.between(*texts))) == [1, 1, 1, 0]


@pytest.mark.usefixtures("at_scale")
def test_finds_lowest_cost_place_in_multi_tile_block(spark, costs, monkeypatch):
    monkeypatch.setattr(weighted, "STREETS_PER_TILE", 7)
    lookup = {
        row[1:3]: row[3]
        for row in rows_of(costs.as_table(spark).filter("edit <> 'limit'"))
    }

    @cache
    def cost(typed, intended):
        steps = {(typed[:1], ""), ("", intended[:1]), (typed[:1], intended[:1])} - {
            ("", "")
        }
        totals = (
            lookup.get((a, b), 0) + cost(typed[len(a) :], intended[len(b) :])
            for a, b in steps
        )
        return min(totals, default=0)

    rng = random.Random(1)
    streets = ["".join(rng.choices("AEQW", k=rng.randint(1, 4))) for _ in range(90)]
    places = [place(f"p{n}", "1", street) for n, street in enumerate(streets[:50])]
    addresses = [
        (f"{n:02}", "1", street, "00950" if n % 2 else None, "TINKOND", "AVERLAND")
        for n, street in enumerate(streets[50:])
    ]
    unmatched = [
        ("x", None, *addresses[0][2:]),
        ("y", "1", "A", "999", "TINKOND", "AVERLAND"),
    ]
    tiles = weighted.street_tiles(
        GazetteerGeocoder(frame(spark, schemas.GAZETTEER, places))
    )
    input_df = frame(spark, schemas.UNIQUE_ADDRESSES, addresses + unmatched)
    expected = [
        (a[0], *min((cost(a[2], p[2]), p[0]) for p in places)[::-1]) for a in addresses
    ]
    expected += [("x", None, None), ("y", None, None)]
    assert rows_of(weighted.lowest_cost_places(input_df, tiles, costs)) == expected


def test_learnt_costs_beat_edit_distance_two_on_held_out_matches(
    spark, large_dir, tmp_path
):
    names = ("raw_addresses", "gazetteer", "match_reviews")
    inputs = (read_table(spark, large_dir, name) for name in names)
    paths = str(tmp_path / "costs"), str(tmp_path / "report")
    matches = weighted.match_with_learnt_costs(*inputs, date(2025, 4, 1), *paths)
    learnt, baseline = (
        read_with_schema(spark, paths[1], weighted.MATCH_REPORT)
        .sort("method")
        .collect()
    )
    assert learnt.n_true_hits >= 1.1 * baseline.n_true_hits > 0
    assert (
        learnt.n_true_hits / learnt.n_hits
        >= baseline.n_true_hits / baseline.n_hits - 0.01
    )
    limit = EditCosts.from_table(read_with_schema(spark, paths[0], EDIT_COSTS)).limit
    assert matches.filter(f"matched <> coalesce(cost <= {limit}, false)").isEmpty()


def pairwise_costs(costs, typed, intended):
    return np.array([costs.between([text] * len(intended), intended) for text in typed])


@settings(deadline=None, max_examples=60)
@given(
    *2 * [st.lists(st.text("abя😀", max_size=9), min_size=1, max_size=5)],
    st.integers(0, 99),
)
def test_lower_bound_never_exceeds_alignment_cost(typed, intended, seed):
    matrix = np.random.default_rng(seed).uniform(0.1, 3, (5, 4))
    matrix[KEPT] = 0
    costs = EditCosts("ab", matrix)
    assert (
        lower_bounds(costs, typed, intended)
        <= pairwise_costs(costs, typed, intended) + 1e-9
    ).all()


def test_pruning_drops_most_candidates_but_keeps_lowest_cost_match(spark, costs):
    rng = random.Random(2)
    streets = sorted(
        {"".join(rng.choices("ABEQRSW", k=rng.randint(6, 14))) for _ in range(300)}
    )
    typed = [street.replace("W", "Q", 1) for street in streets[::10]]
    assert (
        len(prune_candidate_pairs(costs, typed, streets, 1, math.inf)[0])
        < len(typed) * len(streets) / 10
    )

    places = [place(f"p{n:03}", "1", street) for n, street in enumerate(streets)]
    tiles = weighted.street_tiles(
        GazetteerGeocoder(frame(spark, schemas.GAZETTEER, places))
    )
    typed += ["ЯЖ", "SSSSSSSSSSSSSSSSSSSS"]
    rows = [
        (f"{n:02}", "1", text, None, "TINKOND", "AVERLAND")
        for n, text in enumerate(typed)
    ]
    actual = weighted.lowest_cost_places(
        frame(spark, schemas.UNIQUE_ADDRESSES, rows), tiles, costs
    )
    totals = enumerate(pairwise_costs(costs, typed, streets))
    assert rows_of(actual) == [
        (f"{n:02}", f"p{row.argmin():03}", row.min()) for n, row in totals
    ]

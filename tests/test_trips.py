"""Test candidate selection and route optimization for trips against exhaustive search."""

import random
from collections import defaultdict
from itertools import combinations, pairwise, permutations, product

import numpy as np
import pytest

from addressflow.cleaning.expected_sql import RECORDS
from addressflow.duckdb_sql import has_valid_position
from addressflow.geocoding.expected_sql import CALLS, LOCATED, candidate_rows
from addressflow.operators import chains, routes
from addressflow.spatial import queries
from tests.helpers import (
    frame,
    great_circle_distance_m,
    rows_of,
    run_sql,
    random_position_near,
)

OPTIONS = f"""(
    FROM (FROM (FROM ({candidate_rows(CALLS)})
                QUALIFY response_id = max(response_id) OVER (PARTITION BY address_key))
          WHERE place_id IS NOT NULL AND distance <= 2
          QUALIFY distance = min(distance) OVER (PARTITION BY address_key)
              AND candidate_no = min(candidate_no) OVER (
                  PARTITION BY address_key, place_id, distance)) c
    WHERE {has_valid_position("c")})"""


def load_trip_positions(data_dir, places):
    """Return {trip_id: {visit_id: {place_id: (lat, lon)}}}, with visits in chronological order."""
    sql = f"""
        SELECT trip_id, visit_id, place_id, p.lat, p.lon
        FROM stop_visits JOIN ({RECORDS}) USING (source_id) JOIN {places} p USING (address_key)
        ORDER BY visited_at, visit_id"""
    trips = defaultdict(lambda: defaultdict(dict))
    for row in run_sql(data_dir, sql).to_pylist():
        trips[row["trip_id"]][row["visit_id"]][row["place_id"]] = row["lat"], row["lon"]
    return trips


def length(route):
    return sum(great_circle_distance_m(a, b) for a, b in pairwise(route))


def neighbouring_routes(route):
    for i, j in combinations(range(1, len(route) + 1), 2):
        segment = route[i:j]
        for reordered in (
            segment[::-1],
            segment[1:] + segment[:1],
            segment[-1:] + segment[:-1],
        ):
            yield route[:i] + reordered + route[j:]


def test_tie_resolution_minimizes_trip_distance(spark, any_dir):
    rows_by_visit = {
        row.visit_id: row
        for row in queries.resolve_ties_by_trip(spark, any_dir).collect()
    }
    trips = load_trip_positions(any_dir, OPTIONS)
    assert len(rows_by_visit) == sum(map(len, trips.values())) > 0
    for visits in trips.values():
        min_costs = dict.fromkeys(next(iter(visits.values())).values(), 0)
        for candidates in visits.values():
            min_costs = {
                b: min(min_costs[a] + great_circle_distance_m(a, b) for a in min_costs)
                for b in candidates.values()
            }
        expected_m = pytest.approx(min(min_costs.values()), abs=1e-6)
        assert (
            length(
                [
                    candidates[rows_by_visit[n].place_id]
                    for n, candidates in visits.items()
                ]
            )
            == expected_m
        )
        for visit_id, candidates in visits.items():
            assert (
                rows_by_visit[visit_id].n_options,
                rows_by_visit[visit_id].trip_m,
            ) == (len(candidates), expected_m)


def test_finds_min_cost_paths_across_multiple_blocks(spark, monkeypatch):
    monkeypatch.setattr(chains, "STEPS_PER_BLOCK", 2)
    randint = np.random.default_rng(0).integers
    costs = [
        [randint(0, 9, shape) for shape in pairwise([1, *randint(1, 4, n)])]
        for n in range(1, 10)
    ]
    rows = [
        (c, n, step.tolist())
        for c, chain in enumerate(costs)
        for n, step in enumerate(chain)
    ]
    steps_df = frame(spark, "chain INT, step BIGINT, costs ARRAY<ARRAY<DOUBLE>>", rows)
    actual = rows_of(chains.find_min_cost_paths(steps_df))
    for chain_id, chain in enumerate(costs):
        path_costs = {
            choices: sum(
                step[pair] for step, pair in zip(chain, pairwise([0, *choices]))
            )
            for choices in product(*(range(step.shape[1]) for step in chain))
        }
        choices, reported_costs = zip(
            *(row[3:] for row in actual if row[0] == chain_id)
        )
        assert {path_costs[choices], *reported_costs} == {min(path_costs.values())}


def test_trip_optimization_keeps_first_visit_and_never_increases_distance(
    spark, any_dir
):
    rows_by_visit = {
        row.visit_id: row
        for row in queries.optimize_trip_order(spark, any_dir).collect()
    }
    trips = load_trip_positions(any_dir, LOCATED)
    assert len(rows_by_visit) == sum(map(len, trips.values())) > 0
    for visits in trips.values():
        driven_route = [
            position for places in visits.values() for position in places.values()
        ]
        rows = [rows_by_visit[visit_id] for visit_id in visits]
        assert rows[0].stop_no == 1
        stop_numbers, legs_m, route = zip(
            *sorted(
                (r.stop_no, r.leg_m, coords) for r, coords in zip(rows, driven_route)
            )
        )
        assert stop_numbers == tuple(range(1, len(rows) + 1))
        assert legs_m == pytest.approx([0, *map(length, pairwise(route))], abs=1e-6)
        ((planned_m, driven_m),) = {(row.planned_m, row.driven_m) for row in rows}
        assert (planned_m, driven_m) == pytest.approx(
            (length(route), length(driven_route)), abs=1e-6
        )
        alternative_routes = neighbouring_routes(route)
        if len(route) <= 7:
            alternative_routes = ((route[0], *rest) for rest in permutations(route[1:]))
        assert planned_m <= min(driven_m, min(map(length, alternative_routes)) + 0.1)


def test_route_exceeding_task_limit_converges_to_local_optimum(spark, monkeypatch):
    monkeypatch.setattr(routes, "SITES_PER_TASK", 18)
    rng = random.Random(1)
    sites = [random_position_near(rng, (-17, 179.9), 30_000) for _ in range(20)]
    rows = [(7, 5 * n, *site) for n, site in enumerate(sites)]
    input_df = frame(spark, "route INT, position BIGINT, lat DOUBLE, lon DOUBLE", rows)
    route = [row[2:] for row in rows_of(routes.optimize_routes(input_df))]
    assert route[0] == sites[0] and sorted(route) == sorted(sites)
    assert length(route) <= min(map(length, neighbouring_routes(route))) + 0.1

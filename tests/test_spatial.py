"""Test spatial joins and medians against brute force, including the poles and the antimeridian."""

import math
from collections import defaultdict
from random import Random

import numpy as np
import pytest

from addressflow.operators import median, proximity
from addressflow.operators.median import geometric_medians
from addressflow.operators.proximity import (
    as_sites,
    nearest_site,
    nearest_within,
    radius_join,
)
from addressflow.schemas import DEPOTS, FINAL_PLACES
from addressflow.spatial import depots, expected_sql, places, queries
from tests.helpers import (
    frame,
    great_circle_distance_m,
    rows_of,
    run_sql,
    random_position_near,
)

EDGE_CASE_POSITIONS = ((0.0, 0.0), (-33.0, 180.0), (89.9998, 45.0), (-90.0, 0.0))
POINTS_SCHEMA = "id INT, lat DOUBLE, lon DOUBLE"


def make_point_cloud(seed, count, spread_m):
    rng = Random(seed)
    return [
        random_position_near(rng, centre, spread_m)
        for centre in EDGE_CASE_POSITIONS
        for _ in range(count)
    ]


def make_points_df(spark, positions):
    return frame(
        spark, POINTS_SCHEMA, [(n, *position) for n, position in enumerate(positions)]
    )


def least_mean_distance(positions):
    """Return the minimum mean distance in metres from a centre to the given positions.

    Uses a gradient-free pattern search that starts at the most central sampled position.
    """
    lat, lon = np.radians(positions).T
    points = np.column_stack(
        [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)]
    )
    directions = np.random.default_rng(0).normal(size=(60, 3))

    def mean_distances(centres):
        chords = np.linalg.norm(centres[:, None] - points, axis=2)
        return 2 * 6_371_000 * np.arcsin(np.minimum(chords / 2, 1)).mean(axis=1)

    samples = points[:: len(points) // 200 + 1]
    centre = samples[mean_distances(samples).argmin()]
    min_mean_m = mean_distances(samples).min()
    step_size = 1.0
    while step_size > 1e-9:
        candidates = centre + step_size * directions
        candidates /= np.linalg.norm(candidates, axis=1, keepdims=True)
        candidate_means = mean_distances(candidates)
        if candidate_means.min() < min_mean_m * (1 - 1e-7):
            centre = candidates[candidate_means.argmin()]
            min_mean_m = candidate_means.min()
        else:
            step_size /= 3
    return min_mean_m


def assert_medians(medians, groups):
    assert sorted(key for key, *_ in medians) == sorted(groups)
    for key, count, lat, lon, reported_m in medians:
        mean_m = sum(
            great_circle_distance_m((lat, lon), position) for position in groups[key]
        ) / len(groups[key])
        assert count == len(groups[key])
        assert reported_m == pytest.approx(mean_m, rel=1e-7, abs=1e-6)
        assert mean_m <= least_mean_distance(groups[key]) * 1.001 + 0.5


@pytest.mark.usefixtures("at_scale")
def test_radius_join(spark):
    points = make_point_cloud(1, 40, 40)
    sites = make_point_cloud(2, 40, 40)
    pairs_df = radius_join(
        make_points_df(spark, points), as_sites(make_points_df(spark, sites), "id"), 30
    )
    assert rows_of(pairs_df, "id", "site_id") == [
        (i, j)
        for i, p in enumerate(points)
        for j, s in enumerate(sites)
        if great_circle_distance_m(p, s) <= 30
    ]


@pytest.mark.usefixtures("at_scale")
@pytest.mark.parametrize("radius_m", [100, math.inf])
def test_nearest_within_handles_dense_sites(spark, radius_m):
    points = make_point_cloud(3, 50, 80) + make_point_cloud(4, 3, 3e6)
    sites = make_point_cloud(5, 60, 10) * 2
    sites_df = as_sites(make_points_df(spark, sites), "id")
    actual_df = nearest_within(make_points_df(spark, points), sites_df, radius_m)
    nearest = [
        min((great_circle_distance_m(p, s), j) for j, s in enumerate(sites))
        for p in points
    ]
    expected = [
        (i, j) for i, (distance_m, j) in enumerate(nearest) if distance_m <= radius_m
    ]
    assert rows_of(actual_df, "id", "site_id") == expected


def test_nearest_site_prefers_smallest_id_among_few_sites(spark):
    points = make_point_cloud(6, 20, 2e6)
    sites = make_point_cloud(7, 5, 1e6) * 2
    actual_df = nearest_site(
        make_points_df(spark, points), as_sites(make_points_df(spark, sites), "id")
    )
    expected = [
        min((great_circle_distance_m(p, s), j) for j, s in enumerate(sites))[1]
        for p in points
    ]
    assert rows_of(actual_df, "id", "site_id") == list(enumerate(expected))


@pytest.mark.parametrize("few_sites", [proximity.FEW_SITES, 1])
def test_nearest_site_prefers_smallest_id_among_equidistant_sites(
    spark, monkeypatch, few_sites
):
    monkeypatch.setattr(proximity, "FEW_SITES", few_sites)
    points = [(10.0, 8.0 * n - 160) for n in range(40)]
    sites = [
        (10.0, points[n][1] + side * (-1) ** n) for n in range(40) for side in (1, -1)
    ]
    actual_df = nearest_site(
        make_points_df(spark, points), as_sites(make_points_df(spark, sites), "id")
    )
    assert rows_of(actual_df, "id", "site_id") == [(n, 2 * n) for n in range(40)]


def test_no_valid_depot(spark):
    places_df = frame(spark, FINAL_PLACES, [("p", None, 1.0, 1.0)])
    invalid_depots_df = frame(spark, DEPOTS, [(1, "Adrift", 95.0, 0.0)])
    assert rows_of(depots.nearest_depot(places_df, invalid_depots_df)) == [
        ("p", None, None)
    ]
    assert rows_of(depots.assign_service_areas(places_df, invalid_depots_df)) == [
        ("p", None, 0)
    ]
    assert (
        rows_of(depots.relocate_depots(places_df, invalid_depots_df, iterations=1))
        == []
    )


@pytest.mark.usefixtures("at_scale")
def test_dense_cells_merge_only_if_a_place_pair_is_within_radius(spark):
    degrees_per_m = 180 / math.pi / 6_371_000
    group_offsets_m = {"a": 0.0, "b": 50.08, "c": 100.19}
    rows = [
        (f"{name}{n}", None, 10 + (offset_m + n / 100) * degrees_per_m, 20.0)
        for name, offset_m in group_offsets_m.items()
        for n in range(10)
    ]
    sites_df = places.cluster_delivery_sites(frame(spark, FINAL_PLACES, rows))
    assert rows_of(sites_df) == [
        (row[0], "core", "c0" if "c" in row[0] else "a0") for row in rows
    ]


@pytest.mark.usefixtures("at_scale")
def test_geometric_medians_handle_edge_cases(spark):
    rng = Random(8)

    def sample_near(centre, count, spread_m):
        return [random_position_near(rng, centre, spread_m) for _ in range(count)]

    groups = {"antipodes": [(0.0, 10.0), (0.0, -170.0), (5.0, 10.0)]}
    for size in (3, 40):
        groups |= {
            f"one spot {size}": [(5.0, 5.0)] * size,
            f"date line {size}": sample_near((-20.0, 180.0), size, 30),
            f"pole {size}": sample_near((90.0, 0.0), size, 500),
            f"strays {size}": sample_near((50.0, 8.0), size, 10)
            + sample_near((-40.0, -150.0), 2, 9e5),
            f"two gates {size}": sample_near((1.0, 1.0), size, 3)
            + sample_near((1.0, 1.01), size + 1, 3),
            f"heavy corner {size}": [(0.0, 1.0)] * (size + 1)
            + [(0.01, 1.0), (0.0, 1.01)] * size,
        }
    groups |= {f"globe {n}": sample_near((0.0, 0.0), 3 + n % 6, 6e6) for n in range(30)}
    rows = [(key, n, *p) for key, group in groups.items() for n, p in enumerate(group)]
    medians_df = geometric_medians(
        frame(spark, f"key STRING, {POINTS_SCHEMA}", rows), "key"
    )
    assert_medians(rows_of(medians_df), groups)


@pytest.mark.parametrize("points_per_task", [10, 100])
def test_median_finds_global_minimum_among_local_minima(
    spark, monkeypatch, points_per_task
):
    monkeypatch.setattr(median, "POINTS_PER_TASK_GROUP", points_per_task)
    western_lons = [-169, -150, -136, -116, -101, -81, -68, -54, -31, -17, -2]
    ring = [
        (0.0, float(lon))
        for lon in (*western_lons, 16, 31, 52, 67, 89, 105, 117, 135, 154, 168)
    ]
    actual = geometric_medians(
        make_points_df(spark, ring).selectExpr("*", "0 AS key"), "key"
    ).first()
    min_mean_m = min(
        sum(great_circle_distance_m(centre, point) for point in ring) for centre in ring
    ) / len(ring)
    assert actual.mean_distance_m <= 1.001 * min_mean_m


def test_median_of_dispersed_group_is_independent_of_group_size(spark):
    corners = [(-46.0, 152.0), (57.0, 14.0), (-12.0, -75.0)]
    sizes = (median.POINTS_PER_TASK_GROUP - 2, median.POINTS_PER_TASK_GROUP + 1)
    rows = [(size, n, *corners[n % 3]) for size in sizes for n in range(size)]
    medians_df = geometric_medians(
        frame(spark, f"key INT, {POINTS_SCHEMA}", rows), "key"
    )
    min_mean_m = (
        sum(great_circle_distance_m(corners[2], corner) for corner in corners) / 3
    )
    assert rows_of(medians_df) == [
        pytest.approx((n, n, *corners[2], min_mean_m), rel=1e-6) for n in sizes
    ]


@pytest.mark.parametrize("points_per_task", [1, 100])
def test_median_raises_if_not_converged(spark, monkeypatch, points_per_task):
    monkeypatch.setattr(median, "POINTS_PER_TASK_GROUP", points_per_task)
    monkeypatch.setattr(median, "MAX_STEPS", 1)
    corners_df = make_points_df(spark, [(1.0, 1.0), (1.0, 2.0), (2.0, 1.5)]).selectExpr(
        "*", "0 AS key"
    )
    with pytest.raises(Exception, match="did not converge"):
        rows_of(geometric_medians(corners_df, "key"))


def test_addresses_are_located_at_the_median_of_their_stops(spark, any_dir):
    stops_by_address = defaultdict(list)
    for stop in run_sql(any_dir, expected_sql.ADDRESSED_STOPS).to_pylist():
        stops_by_address[stop["address_key"]].append((stop["lat"], stop["lon"]))
    locations = rows_of(queries.locate_addresses_from_visits(spark, any_dir))
    assert_medians(
        locations,
        {key: group for key, group in stops_by_address.items() if len(group) >= 3},
    )


def test_error_quantiles_have_rank_error_within_half_a_percent(spark, any_dir):
    errors = defaultdict(list)
    for visit in run_sql(any_dir, expected_sql.VISIT_ERRORS).to_pylist():
        errors[visit["country"]].append(visit["error_m"])
    report = rows_of(queries.geocode_error_quantiles(spark, any_dir))
    assert [row[:2] for row in report] == sorted(
        (name, len(errors[name])) for name in errors
    )
    for country, _, *estimates in report:
        for q, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            low, high = np.quantile(
                errors[country], [q - 0.005, q + 0.005], method="inverted_cdf"
            )
            assert low - 1e-6 <= estimate <= high + 1e-6

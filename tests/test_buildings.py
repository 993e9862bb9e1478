"""Tests for grouping addresses by building. The misspelt addresses are synthetic."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from addressflow import schemas
from addressflow.cleaning.dedup import dedup_addresses, prepared_records
from addressflow.functions.address import address_key
from addressflow.linking import addresses, buildings
from addressflow.operators.clustering import correlation_clusters
from addressflow.sources.dataset import read_with_schema, read_table
from tests.helpers import spy_on, frame, rows_of, shuffled_columns
from tests.town import key_of, place, record

PAIRS_SCHEMA = "node INT, senior INT, seniority INT, weight INT"


def sequential_pivot_clustering(weights):
    candidates = {}
    for node in sorted({endpoint for pair in weights for endpoint in pair}):
        candidates[node] = [
            n for n in candidates if not candidates[n] and weights.get((n, node), 0) > 0
        ]
    initial_pivot = {
        n: max(candidates[n], key=lambda pivot: weights[pivot, n], default=n)
        for n in candidates
    }
    for node in filter(candidates.get, candidates):
        support = Counter()
        for pair in (pair for pair in weights if node in pair):
            support[initial_pivot[sum(pair) - node]] += weights[pair]
        if support[best_pivot := max(candidates[node], key=support.get)] > 0:
            yield node, best_pivot


@pytest.mark.usefixtures("at_scale")
def test_parallel_pivot_clustering_matches_sequential_reference(spark):
    rng = random.Random(3)
    edges = [
        p for p in combinations(range(80), 2) if rng.random() < (0.05 if p[0] else 0.4)
    ]
    weights = {pair: rng.randint(-4, 6) for pair in edges}
    weights |= dict.fromkeys(
        [*combinations((100, 102, 104), 2), *combinations((101, 103), 2)], 5
    )
    weights[103, 104] = 2
    pairs_df = frame(
        spark, PAIRS_SCHEMA, [(b, a, a, weight) for (a, b), weight in weights.items()]
    )
    actual = rows_of(correlation_clusters(pairs_df))
    assert actual == list(sequential_pivot_clustering(weights))
    assert actual[-3:] == [(102, 100), (103, 101), (104, 100)]


def test_grouping_tolerates_field_errors_without_merging_similar_buildings(spark):
    town = ("00950", "Tinkond", "Averland")
    expected = [
        [
            *[("1 Millbrook Road", *town)] * 2,
            ("1 Nillbrook Road", *town),
            ("Millbrook Road 1 Flat 3", *town),
            ("Road Millbrook 1", *town),
            ("1 Millbrook Road", None, "Tinkond", "Averland"),
            ("1 Millbrook Road", "950", "Tinkond", "Averland"),
            ("1 Millbrook Road", "00950", "Tinkomd", "AV"),
            ("1 Millbrook Road", "Tinkond", "00950", "Averland"),
        ],
        [("1 Hillbrook Road", *town)],
        [("1 Millbrook Road", "00951", "Tinkond", "Averland")],
        [("2 Millbrook Road", *town)],
        [("9 Unlisted Crescent", *town), ("9 Unlisted Cres", *town)],
        [("Millbrook Road", *town)],
    ]
    texts = [text for building in expected for text in building]
    raw_df = frame(
        spark, schemas.RAW_ADDRESSES, [(n, *text) for n, text in enumerate(texts)]
    )
    places = [place("a", "1", "MILLBROOK ROAD"), place("b", "1", "HILLBROOK ROAD")]
    places.append(("c", "1", "MILLBROOK ROAD", "00951", "TINKOND", "AVERLAND"))
    gazetteer_df = frame(spark, schemas.GAZETTEER, places)
    groups_df = buildings.building_groups(dedup_addresses(raw_df), gazetteer_df)
    actual = defaultdict(list)
    members_df = prepared_records(raw_df).join(groups_df, "address_key")
    for source_id, *group in rows_of(
        members_df, "source_id", "leader_key", "group_size"
    ):
        actual[tuple(group)].append(texts[source_id])
    assert list(actual.values()) == expected
    assert next(iter(actual)) == (key_of(1, "MILLBROOK ROAD"), 8)


def test_pairwise_metrics_use_only_unambiguously_labelled_addresses(spark):
    raw_df = frame(
        spark, schemas.RAW_ADDRESSES, [record(n, f"{n} Mill Rd") for n in range(6)]
    )
    labels = [*zip(range(6), "aaabaa", [True] * 6), (4, "b", True), (5, "a", False)]
    reviews_df = frame(
        spark, schemas.MATCH_REVIEWS, [(n, *row) for n, row in enumerate(labels)]
    )
    groups_df = frame(
        spark, buildings.BUILDING_GROUPS, list(zip(map(key_of, range(6)), "xxyyxx"))
    )
    report_df = buildings.evaluate_groupings({"ours": groups_df}, reviews_df, raw_df)
    assert rows_of(report_df) == [("ours", 3, 1 / 3, 1 / 2)]


def test_building_groups_outperform_connected_components(spark, large_dir, tmp_path):
    table_names = ("raw_addresses", "gazetteer", "match_reviews")
    raw_df, gazetteer_df, reviews_df = (
        read_table(spark, large_dir, name) for name in table_names
    )
    paths = str(tmp_path / "mapping"), str(tmp_path / "report")
    groups_df = buildings.group_by_building(raw_df, gazetteer_df, reviews_df, *paths)
    metrics, baseline = sorted(
        read_with_schema(spark, paths[1], buildings.GROUPING_REPORT).collect()
    )
    assert metrics.recall > max(baseline.recall, 0.7) and metrics.precision > max(
        baseline.precision, 0.95
    )
    known_keys_df = gazetteer_df.dropna(subset="postcode").select(
        address_key().alias("address_key")
    )
    sizes_df = (
        groups_df.join(known_keys_df, "address_key", "left_semi")
        .groupBy("leader_key")
        .count()
    )
    assert rows_of(sizes_df.select("count").distinct()) == [(1,)]


@pytest.fixture
def misspelt(spark):
    """Return three variants of one address and two of another.

    Each correct spelling occurs twice before deduplication.
    """
    lines = [
        f"1 {street} Road"
        for street in ("Millbrook", "Millbrook", "Milbrook", "Millbrok")
    ]
    lines += ["2 Millbrook Road", "2 Millbrook Road", "2 Millbrok Road"]
    return dedup_addresses(
        frame(spark, schemas.RAW_ADDRESSES, [*map(record, range(7), lines)])
    )


@pytest.mark.parametrize(("per_task", "crowded"), [(100, False), (2, True)])
def test_signatures_are_shuffled_only_for_skewed_house_numbers(
    spark, misspelt, monkeypatch, per_task, crowded
):
    monkeypatch.setattr(buildings, "ADDRESSES_PER_TASK", per_task)
    stage_calls = spy_on(monkeypatch, buildings, "stage")
    groups_df = buildings.building_groups(misspelt, frame(spark, schemas.GAZETTEER, []))
    expected = 3 * [(key_of(1, "MILLBROOK ROAD"), 3)] + 2 * [
        (key_of(2, "MILLBROOK ROAD"), 2)
    ]
    assert rows_of(groups_df, "leader_key", "group_size") == sorted(expected)
    assert (
        any("sign" in cols for df, _ in stage_calls for cols in shuffled_columns(df))
        == crowded
    )


def test_connected_components_uses_integer_ids_instead_of_address_keys(
    misspelt, monkeypatch
):
    component_calls = spy_on(monkeypatch, addresses, "connected_components")
    clusters_df = addresses.cluster_address_variants(misspelt)
    expected = 3 * [(key_of(1, "MILLBROOK ROAD"), 3)] + 2 * [
        (key_of(2, "MILLBROOK ROAD"), 2)
    ]
    assert rows_of(clusters_df, "leader_key", "cluster_size") == sorted(expected)
    assert component_calls[0][0].dtypes == [("a", "bigint"), ("b", "bigint")]

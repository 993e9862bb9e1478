"""Check each operator against a plain Spark or brute-force reference implementation."""

from collections import Counter
from itertools import combinations, pairwise
from random import Random

import pytest
from pyspark.sql.functions import (
    col,
    collect_list,
    levenshtein,
    sort_array,
    spark_partition_id,
)

from addressflow.operators import graph, incremental, ordered, similarity, skew
from tests.helpers import spy_on, frame, rows_of

pytestmark = pytest.mark.usefixtures("at_scale")


def apply_random_edits(rng, text, n_edits):
    for _ in range(n_edits):
        pos = rng.randrange(len(text) + 1)
        text = (
            text[:pos]
            + rng.choice(("", "A", "Ж", "𐐀"))
            + text[pos + rng.randrange(2) :]
        )
    return text


@pytest.fixture
def hot_rows(spark):
    rng = Random(1)
    rows = [
        (n, rng.choice((0, 0, 0, None, n % 9)), rng.choice((None, None, None, n % 7)))
        for n in range(300)
    ]
    return frame(spark, "id INT, key INT, value INT", rows)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_spread_join_matches_plain_join(spark, hot_rows, how):
    lookup = frame(
        spark, "key INT, name STRING", [(0, "a"), (0, "b"), (3, "c"), (None, "d")]
    )
    joined = skew.spread_join(hot_rows, lookup, ["key"], how)
    assert rows_of(joined) == rows_of(hot_rows.join(lookup, "key", how))


def test_pair_join_matches_plain_join_when_both_sides_are_skewed(hot_rows):
    right = hot_rows.selectExpr("key", "id AS partner")
    joined = skew.pair_join(hot_rows, right, ["key"])
    assert rows_of(joined) == rows_of(hot_rows.join(right, "key"))


@pytest.mark.parametrize(
    ("join", "hot_side"),
    [(skew.spread_join, 0), (skew.pair_join, 0), (skew.pair_join, 1)],
)
def test_join_distributes_hot_key_across_partitions(spark, join, hot_side):
    sides = [spark.range(5).toDF("key")]
    sides.insert(hot_side, spark.range(2000).selectExpr("id", "id div 2000 AS key"))
    partition_sizes = Counter(
        rows_of(join(*sides, ["key"]).select(spark_partition_id()))
    )
    assert partition_sizes.total() == 2000
    assert max(partition_sizes.values()) < 700


@pytest.mark.parametrize("limit", [0, 30, 1000])
def test_skewed_groups_split_rows_by_group_size(hot_rows, limit):
    skewed = skew.SkewedGroups(hot_rows, ["key"], limit)
    flagged = hot_rows.selectExpr(
        "*", f"count(*) OVER (PARTITION BY key) > {limit} AS large"
    )
    assert bool(skewed) == (limit < 1000)
    assert rows_of(skewed.within(hot_rows)) == rows_of(
        flagged.filter("large").drop("large")
    )
    assert rows_of(skewed.outside(hot_rows)) == rows_of(
        flagged.filter("NOT large").drop("large")
    )


@pytest.mark.parametrize(("n_batch", "n_scanned"), [(20, 10), (200, 1000)])
def test_table_is_prefiltered_only_for_small_batches(spark, n_batch, n_scanned):
    table = spark.range(1000)
    batch = spark.range(990, 990 + n_batch)
    filtered, _ = incremental.prefilter_for_join(table, batch, ["id"])
    assert filtered.count() == n_scanned
    assert rows_of(incremental.find_new_rows(batch, table, "id")) == rows_of(
        batch.filter("id > 999")
    )


def test_ordered_scan_matches_window_functions(hot_rows):
    scanned = ordered.ordered_scan(
        hot_rows,
        ["key"],
        ["id"],
        position=ordered.running_sum("1"),
        total=ordered.group_sum("value"),
        before=ordered.previous_non_null("value"),
        after=ordered.next_non_null("value"),
    )
    window = "OVER (PARTITION BY key ORDER BY id)"
    windowed = hot_rows.selectExpr(
        "*",
        f"row_number() {window}",
        "sum(value) OVER (PARTITION BY key)",
        f"lag(value) IGNORE NULLS {window}",
        f"lead(value) IGNORE NULLS {window}",
    )
    assert rows_of(scanned) == rows_of(windowed)


def test_previous_and_next_values_propagate_across_all_null_partitions(spark):
    df = spark.range(100).selectExpr("id", "if(id IN (0, 99), id, NULL) AS value")
    scanned = ordered.ordered_scan(
        df,
        [],
        ["id"],
        before=ordered.previous_non_null("value"),
        after=ordered.next_non_null("value"),
    )
    neighbour_counts = Counter(rows_of(scanned, "before", "after"))
    assert neighbour_counts == {(0, 99): 98, (None, 99): 1, (0, None): 1}


def test_percentiles_are_exact(hot_rows):
    actual = ordered.exact_percentiles(
        hot_rows, ["key"], "value", {"p50": 50, "p95": 95}
    )
    expected = []
    for key in {key for (key,) in rows_of(hot_rows.dropna(subset="value"), "key")}:
        values = [
            v
            for k, v in rows_of(hot_rows, "key", "value")
            if k == key and v is not None
        ]
        n = len(values)
        expected.append(
            (key, n, *(values[(n * percent - 1) // 100] for percent in (50, 95)))
        )
    assert set(rows_of(actual)) == set(expected)


@pytest.mark.parametrize("max_distance", [0, 1, 2, 3])
def test_edit_distance_index_matches_brute_force(spark, max_distance):
    rng = Random(max_distance)
    lengths = (0, 1, 2, 5, 12, *range(18, 24), *range(47, 53), 80, 300)
    base_texts = ["".join(rng.choices("ABЖ ", k=length)) for length in lengths]

    def make_input_df(text_col):
        rows = [
            (1, apply_random_edits(rng, text, n % 3))
            for text in base_texts
            for n in range(6)
        ]
        rows += [(2, "AB"), (None, "AB"), (1, None)]
        return frame(spark, f"block INT, {text_col} STRING", rows)

    left = make_input_df("a")
    right = make_input_df("b")
    actual = similarity.EditDistanceIndex(right, ["block"], "b", max_distance).search(
        left, "a"
    )
    all_pairs = left.join(right, "block").withColumn("distance", levenshtein("a", "b"))
    assert rows_of(actual) == rows_of(all_pairs.filter(col("distance") <= max_distance))


@pytest.mark.parametrize("threshold", [0.25, 0.5, 0.8, 1.0])
def test_jaccard_self_join_matches_brute_force(spark, threshold):
    rng = Random(2)
    sets = [
        frozenset(rng.sample(range(size + size // 4 + 1), size))
        for size in (1, 2, 3, 4, 5, 8, 10, 12, 15, 70, 80, 81, 95)
        for _ in range(5)
    ]
    rows = [(n, 0, list(tokens)) for n, tokens in enumerate(sets)]
    df = frame(spark, "id INT, block INT, tokens ARRAY<BIGINT>", rows)
    pairs = similarity.jaccard_self_join(df, ["block"], "tokens", threshold)
    actual = rows_of(
        pairs.selectExpr("least(id_a, id_b)", "greatest(id_a, id_b)", "similarity")
    )
    all_pairs = combinations(enumerate(sets), 2)
    scored = [(i, j, len(a & b) / len(a | b)) for (i, a), (j, b) in all_pairs]
    assert actual == [pair for pair in scored if pair[2] >= threshold]


def test_connected_components_of_path_star_and_cycle_graphs(spark):
    path = list(range(600))
    Random(3).shuffle(path)
    star = list(range(1000, 1200))
    cycle = list(range(2000, 2040))
    edges = [
        *pairwise(path),
        *((star[7], n) for n in star),
        *pairwise([*cycle, cycle[0]]),
        (-1, -1),
    ]
    labels = graph.connected_components(frame(spark, "a BIGINT, b BIGINT", edges))
    members = labels.groupBy("component").agg(sort_array(collect_list("node")))
    assert [nodes for _, nodes in rows_of(members)] == [sorted(path), star, cycle]


def test_connected_components_of_empty_graph(spark):
    assert (
        rows_of(graph.connected_components(frame(spark, "a STRING, b STRING", [])))
        == []
    )


def test_resolve_pointers_follows_chains_and_returns_null_for_cycles(spark):
    chain = list(pairwise(range(38)))
    cyclic = [(100, 100), (200, 201), (201, 202), (202, 203), (203, 201)]
    paths = graph.resolve_pointers(frame(spark, "node INT, target INT", chain + cyclic))
    expected = [(n, 37, 37 - n) for n, _ in chain] + [
        (n, None, None) for n, _ in cyclic
    ]
    assert rows_of(paths) == expected


def test_pair_join_splits_hot_keys_when_too_many_to_inline_in_plan(spark):
    df = spark.range(1_200).selectExpr("id", "id % 20 AS key")
    joined = skew.pair_join(df, spark.range(20).toDF("key"), ["key"])
    key_partition_counts = Counter(rows_of(joined.select("key", spark_partition_id())))
    assert (
        key_partition_counts.total() == 1_200
        and max(key_partition_counts.values()) < 60
    )


def test_best_jaccard_pairs_include_top_k_and_scale_linearly_with_block_size(spark):
    def check_and_count_pairs(size):
        rng = Random(size)
        sets = [
            {0, 1, 2, 3, rng.randrange(4, 9), *rng.sample(range(9, 10**6), n % 3 + 2)}
            for n in range(2 * size)
        ]
        rows = [(n, 0, sets[n], sets[~n]) for n in range(size)]
        df = frame(spark, "a INT, block INT, x ARRAY<BIGINT>, y ARRAY<BIGINT>", rows)
        left = df.drop("y")
        right = df.selectExpr("a AS b", "block", "y")
        pairs = similarity.best_jaccard_pairs(
            left, right, ["block"], ("x", "y"), 0.25, 3, "b"
        )
        actual = set(rows_of(pairs, "a", "b"))
        for a, x in enumerate(sets[:size]):
            ranked = sorted(
                range(size), key=lambda b: -len(x & sets[~b]) / len(x | sets[~b])
            )
            assert {(a, b) for b in ranked[:3]} <= actual
        return len(actual)

    assert check_and_count_pairs(600) <= 2.2 * check_and_count_pairs(300)


def test_pairs_sharing_mostly_rare_tokens_are_pruned_before_fetch(spark, monkeypatch):
    monkeypatch.setattr(similarity, "RANKED_TOKENS", 1_000)
    fetch_calls = spy_on(monkeypatch, similarity, "_full_rows")
    rng = Random(4)
    sets = [[*range(100 + n // 10 * 10, 110 + n // 10 * 10)] for n in range(60)]
    sets = [rare_tokens + rng.sample(range(70), 30) for rare_tokens in sets]
    rows = [(n, 0, tokens) for n, tokens in enumerate([*sets, sets[0][:32]])]
    df = frame(spark, "id INT, block INT, tokens ARRAY<BIGINT>", rows)
    pairs = similarity.jaccard_self_join(df, ["block"], "tokens", 0.8)
    assert rows_of(pairs, "id_a", "id_b", "similarity") == [(0, 60, 0.8)]
    assert fetch_calls[0][0].select("_left", "_right").distinct().count() < 10

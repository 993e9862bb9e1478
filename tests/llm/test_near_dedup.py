"""Test near-duplicate components against a brute-force pairwise comparison."""

import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from addressflow.llm import chosen_paths, expected_sql, near_dedup, queries
from addressflow.llm.near_dedup import drop_near_duplicates, find_near_duplicate_groups
from addressflow.llm.shingles import shingle_sets
from tests.helpers import frame, rows_of
from tests.llm.corpus import (
    DOCUMENTS,
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    prose,
    sql_rows,
    with_clashing_columns,
)


def shingles(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} - {()}


def brute_force_near_dedup(texts, threshold_pct):
    sets, labels = list(map(shingles, texts)), list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        overlap = len(sets[a] & sets[b])
        if overlap and 100 * overlap >= threshold_pct * (
            len(sets[a]) + len(sets[b]) - overlap
        ):
            low, high = sorted((labels[a], labels[b]))
            labels = [low if label == high else label for label in labels]
    return [(n, len(sets[n]), labels[n], labels[n] == n) for n in range(len(texts))]


def test_query_matches_reference_sql(spark, data_dir):
    expected = sql_rows(data_dir, expected_sql.NEAR_DEDUP)
    assert rows_of(queries.near_dedup(spark, data_dir)) == expected


@pytest.mark.parametrize("crowded", [False, True])
def test_components_match_brute_force(spark, rng, monkeypatch, crowded):
    if crowded:
        monkeypatch.setattr(chosen_paths, "SMALL_NODE", 12)
        monkeypatch.setattr(near_dedup, "BLOCK_SHINGLES", 6_000)
    base = prose(rng, 160)
    passage = prose(rng, 80)
    long_text = prose(rng, 30_000)
    variants = [replace_random_words(rng, base, rng.randint(1, 5)) for _ in range(120)]
    templated = [f"{passage} {prose(rng, rng.randint(2, 90))}" for _ in range(80)]
    chain = [prose(rng, 200)]
    for _ in range(30):
        chain.append(replace_random_words(rng, chain[-1], 2))
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *variants,
        *templated,
        *chain,
        long_text,
        replace_random_words(rng, long_text, 50),
    ]
    texts += [chain[0].upper()] * 40 + ["one two", "ONE\ttwo ", "two one"]
    rng.shuffle(texts)
    assert rows_of(
        find_near_duplicate_groups(documents(spark, texts), 0.85)
    ) == brute_force_near_dedup(texts, 85)


@pytest.fixture
def tile_bytes(monkeypatch):
    """Record the bytes shuffled for cross-block comparison by each run that needs it."""
    original_stray_tiles = near_dedup._stray_tiles
    sizes = []

    def record_tile_bytes(*args):
        tiles = original_stray_tiles(*args)
        sizes.append(tiles.selectExpr("sum(length(content))").first()[0])
        return tiles

    monkeypatch.setattr(near_dedup, "_stray_tiles", record_tile_bytes)
    return sizes


def test_distant_variants_in_large_group_skip_cross_block_comparison(
    spark, rng, monkeypatch, tile_bytes
):
    base = prose(rng, 160).replace("\n", " ")
    monkeypatch.setattr(near_dedup, "BLOCK_SHINGLES", 12_000)
    texts = [
        *(replace_random_words(rng, base, rng.randint(1, 4)) for _ in range(700)),
        base,
    ]
    assert rows_of(
        find_near_duplicate_groups(documents(spark, texts), 0.85)
    ) == brute_force_near_dedup(texts, 85)
    assert tile_bytes == []


def test_shuffle_size_scales_linearly_for_templated_documents(spark, tile_bytes):
    for n_docs in (1_500, 3_000):
        slots = np.random.default_rng(0).integers(0, 30, (n_docs, 10))
        texts = [
            " ".join(f"w{i}x{row[i // 40] if i % 40 == 20 else ''}" for i in range(400))
            for row in slots.tolist()
        ]
        # Each slot affects five of the 396 shingles, so four matching slots link two documents.
        adjacency = (slots[:, None] == slots).sum(axis=2) >= 4
        labels = np.arange(n_docs)
        while (
            labels != (min_labels := np.where(adjacency, labels, n_docs).min(axis=1))
        ).any():
            labels = min_labels[min_labels]
        actual = rows_of(
            find_near_duplicate_groups(documents(spark, texts), 0.85),
            "doc_id",
            "component_id",
        )
        assert actual == list(enumerate(labels.tolist()))
    assert tile_bytes[1] < 2.1 * tile_bytes[0] < sum(map(len, texts))


def test_matches_pairs_at_threshold_but_not_below(spark):
    texts = []
    for pair in range(600):
        words = [f"w{pair}x{i}" for i in range(104)]
        texts += [" ".join(words), " ".join(words[: 89 - pair % 2])]
    rows = rows_of(
        find_near_duplicate_groups(documents(spark, texts), 0.85), "doc_id", "kept"
    )
    assert [doc_id for doc_id, is_kept in rows if not is_kept] == list(
        range(1, 1_200, 4)
    )


def test_minhash_agreement_estimates_jaccard_similarity():
    texts = [
        " ".join(f"w{n // 2}x{i}" for i in range(54 + n % 2 * 50)) for n in range(400)
    ]
    signatures = chosen_paths.minhash_signatures(*shingle_sets(pa.array(texts), 5))
    agreement = (signatures[::2] == signatures[1::2]).mean(axis=1)
    assert agreement.mean() == pytest.approx(0.5, abs=0.01)
    assert agreement.std() == pytest.approx(
        np.sqrt(0.25 / chosen_paths.TOKENS), rel=0.2
    )


def test_higher_recall_and_lower_thresholds_require_more_trees():
    trees_for = chosen_paths.trees_for
    assert 1 == trees_for(1, 0.99) < trees_for(0.9, 0.99) < trees_for(0.8, 0.99)
    assert trees_for(0.8, 0.99) < trees_for(0.8, 0.9999)


def test_handles_duplicate_rows_null_ids_and_column_name_collisions(spark, rng):
    text = prose(rng, 200)
    rows = [
        (3, text),
        (3, text),
        (4, replace_random_words(rng, text, 1)),
        (None, text),
        (5, None),
        (6, ""),
    ]
    docs = with_clashing_columns(
        frame(spark, DOCUMENTS, rows), "kept", "signature", "node"
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert rows_of(deduped_df, "doc_id") == [(None,), (3,), (5,), (6,)]


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_groups(documents(spark, [])).count() == 0

"""Test decontamination against a brute-force sliding-window search of all item-document pairs."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from addressflow.llm import decontamination, queries
from addressflow.llm.characters import Alphabet
from addressflow.llm.decontamination import (
    BenchmarkShard,
    MatchConfig,
    Shingles,
    best_matches,
    drop_contaminated,
    find_contamination,
)
from addressflow.llm.simhash import BITS, HammingIndex
from tests.helpers import frame, rows_of
from tests.llm.corpus import (
    DOCUMENTS,
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    replace_random_words,
    prose,
    read_sample_texts,
    with_clashing_columns,
)


def make_benchmark(spark, texts):
    return frame(spark, "item_id BIGINT, text STRING", list(enumerate(texts)))


def find_matches(texts, items, config=MatchConfig(), item_ids=None):
    alphabet = Alphabet(digits=True)
    doc_words, item_words = (
        Shingles.words_of(pa.array(strings), alphabet) for strings in (texts, items)
    )
    return best_matches(
        doc_words, [BenchmarkShard(item_ids or range(len(items)), item_words, config)]
    )


def words_of(text):
    return re.findall(r"[^\W_]+", (text or "").lower())


def ngram_weights(words, width):
    weights = Counter()
    for start in range(max(len(words) - width + 1, 1)):
        weights[tuple(words[start : start + width])] += sum(
            map(len, words[start : start + width])
        )
    return weights


def best_window(text, item, width):
    doc_words = words_of(text)
    item_words = words_of(item)
    width = min(len(item_words), width)
    item_weights = ngram_weights(item_words, width)
    scores = []
    for start in range(max(len(doc_words) - len(item_words), 0) + 1):
        window_weights = ngram_weights(
            doc_words[start : start + len(item_words)], width
        )
        scores.append(
            (
                (window_weights & item_weights).total()
                / (window_weights | item_weights).total(),
                -start,
            )
        )
    similarity, start = max(scores)
    return similarity, -start


@pytest.mark.parametrize(
    "matching", [MatchConfig(), MatchConfig(threshold=0.8, width=5)]
)
@pytest.mark.parametrize("part_bytes", [decontamination.BENCHMARK_BYTES_PER_PART, 500])
def test_results_match_brute_force_search(
    spark, rng, monkeypatch, part_bytes, matching
):
    monkeypatch.setattr(decontamination, "BENCHMARK_BYTES_PER_PART", part_bytes)
    items = [prose(rng, n) for n in (6, 20, 20, 45, 70, 90)] + [
        "alpha beta gamma",
        "la " * 12,
    ]
    texts = [
        *EDGE_CASE_TEXTS[:5],
        "Alpha, beta; GAMMA!",
        "alpha beta",
        "la " * 40,
        items[1] + items[3],
    ]
    for item in items[:6]:
        truncated = item[: len(item) * 9 // 10]
        for variant in (
            item,
            item.upper(),
            replace_random_words(rng, item, 1),
            replace_random_words(rng, item, 3),
            truncated,
        ):
            texts += [variant, f"{prose(rng, 30)} {variant} {prose(rng, 9)}"]
    results = collect_by_id(
        find_contamination(
            documents(spark, texts), make_benchmark(spark, items), matching
        )
    )
    for doc_id, text in enumerate(texts):
        windows = [
            (item_id, *best_window(text, item, matching.width))
            for item_id, item in enumerate(items)
        ]
        expected = [window for window in windows if window[1] >= matching.threshold]
        assert list(map(tuple, results[doc_id].matches)) == expected
        assert results[doc_id].contaminated == bool(expected)
        assert results[doc_id].n_items == len(expected)


@pytest.mark.parametrize("width", [2, 5])
@pytest.mark.parametrize("portion", [150, 20_000])
def test_handles_repetitive_and_similar_items(rng, monkeypatch, portion, width):
    monkeypatch.setattr(decontamination, "_SHINGLES_PER_SEARCH", portion)
    items = [
        " ".join(rng.choices(["a", "bbb"], [6, 1], k=n))
        for n in (12, 12, 12, 30, 30, 31)
    ]
    texts = [
        " ".join(rng.choices(["a", "bbb"], [6, 1], k=rng.randint(5, 150)))
        for _ in range(60)
    ]
    for text, matches in zip(
        texts, find_matches(texts, items, MatchConfig(0.5, width, radius=BITS))
    ):
        windows = [
            (item_id, *best_window(text, item, width))
            for item_id, item in enumerate(items)
        ]
        assert sorted(matches) == [window for window in windows if window[1] >= 0.5]


@pytest.mark.parametrize("threshold", [0.3, 0.6, 0.75, 1.0])
def test_candidate_filters_have_no_false_negatives_under_random_edits(rng, threshold):
    items = [prose(rng, n) for n in (1, 2, 3, 8, 8, 15, 24)]
    texts = []
    for words in (rng.choice(items).split() for _ in range(150)):
        for _ in range(rng.randrange(4)):
            start = rng.randint(0, len(words))
            words[start : start + rng.randrange(3)] = [
                "x" * rng.randint(1, 20)
            ] * rng.randrange(3)
        texts.append(
            " ".join(["pad"] * rng.randrange(5) + words + ["pad"] * rng.randrange(5))
        )
    for text, matches in zip(
        texts, find_matches(texts, items, MatchConfig(threshold, 2, radius=BITS))
    ):
        windows = [
            (item_id, *best_window(text, item, 2)) for item_id, item in enumerate(items)
        ]
        assert sorted(matches) == [
            window for window in windows if window[1] >= threshold
        ]


@pytest.mark.parametrize("n_old, new", [(1, ["another"]), (1, []), (0, ["another"])])
def test_detects_items_with_one_word_replaced_deleted_or_inserted(
    spark, data_dir, rng, n_old, new
):
    items = [
        row.text for row in queries.read_corpus(spark, data_dir, "benchmark").collect()
    ]
    texts = []
    for words in map(str.split, items):
        words[len(words) // 2 : len(words) // 2 + n_old] = new
        texts.append(" ".join([prose(rng, 20), *words, prose(rng, 20)]))
    matched_ids = [
        [match[0] for match in matches] for matches in find_matches(texts, items)
    ]
    assert sum(
        ids == [item_id] for item_id, ids in enumerate(matched_ids)
    ) >= 0.9 * len(items)


def test_scans_documents_once_regardless_of_shard_count(spark, data_dir, monkeypatch):
    expected = rows_of(queries.decontamination(spark, data_dir))
    monkeypatch.setattr(decontamination, "BENCHMARK_BYTES_PER_PART", 5_000)
    assert rows_of(queries.decontamination(spark, data_dir)) == expected
    docs, benchmark = (
        queries.read_corpus(spark, data_dir, name)
        for name in ("documents", "benchmark")
    )
    clean_df = drop_contaminated(docs, benchmark)
    plan = clean_df._jdf.queryExecution().executedPlan().toString()
    assert clean_df.inputFiles() == docs.inputFiles()
    assert (
        plan.count("FileScan"),
        plan.count("EvalPython"),
        plan.count("Exchange"),
    ) == (1, 1, 0)


def test_detects_very_long_item(rng):
    item = prose(rng, 20_000)
    texts = [
        f"{prose(rng, 5_000, 'ol')} {item} {prose(rng, 5_000, 'ol')}",
        item[:9_000],
    ]
    assert find_matches(texts, [item], item_ids=[7]) == [[(7, 1.0, 5_000)], []]


@pytest.mark.parametrize("n_stored", [3, 300, 5_000])
@pytest.mark.parametrize("radius", [0, 4, 9, 19, 31, 35])
def test_hamming_index_returns_all_fingerprints_within_radius(radius, n_stored):
    np_rng = np.random.default_rng(radius)
    fingerprints = np_rng.integers(0, 2**64, (n_stored, 2), np.uint64)
    flip_masks = [np_rng.permutation(BITS) < radius + i % 2 for i in range(300)]
    # Worst case: the differing bits are spread evenly across all blocks.
    uniform_mask = np.isin(np.arange(BITS), np.arange(radius) * BITS // max(radius, 1))
    flip_masks += [np.roll(uniform_mask, shift) for shift in range(BITS)]
    probes = np_rng.choice(fingerprints, len(flip_masks)) ^ np.packbits(
        flip_masks, axis=1
    ).view(np.uint64)
    expected = np.nonzero(
        np.bitwise_count(probes[:, None] ^ fingerprints).sum(axis=2) <= radius
    )
    assert np.array_equal(HammingIndex(fingerprints, radius).search(probes), expected)


def test_lookup_fetches_under_ten_percent_of_large_index():
    fingerprints = np.random.default_rng(0).integers(0, 2**64, (20_100, 2), np.uint64)
    n_fetched, _ = HammingIndex(fingerprints[100:], MatchConfig().radius).fetch(
        fingerprints[:100]
    )
    assert n_fetched.max() < 2_000


def test_verifies_only_fingerprints_within_radius(spark, rng):
    item = prose(rng, 80)
    docs = documents(spark, [item, replace_random_words(rng, item, 1)])
    benchmark = make_benchmark(spark, [item])
    assert rows_of(
        drop_contaminated(docs, benchmark, MatchConfig(radius=0)), "doc_id"
    ) == [(1,)]
    assert drop_contaminated(docs, benchmark).isEmpty()


def test_query_finds_exactly_the_quoted_items(spark, data_dir):
    items = (
        queries.read_corpus(spark, data_dir, "benchmark").orderBy("item_id").collect()
    )
    quotes = [(str(item.item_id), " ".join(words_of(item.text))) for item in items]
    results = collect_by_id(queries.decontamination(spark, data_dir))
    for doc_id, text in read_sample_texts(data_dir).items():
        normalized = " ".join(words_of(text))
        assert results[doc_id].item_ids == ",".join(
            item_id for item_id, quote in quotes if quote in normalized
        )
    assert any(row.contaminated for row in results.values())


def test_handles_long_texts_duplicates_nulls_and_column_collisions(spark, rng):
    item = prose(rng, 30, "ol")
    rows = [
        (1, f"{prose(rng, 300_000)} {item}"),
        (2, "clean"),
        (2, "clean"),
        (None, item),
        (3,),
    ]
    docs = with_clashing_columns(
        frame(spark, DOCUMENTS, rows), "matches", "item_id", "match"
    )
    benchmark = frame(
        spark, "item_id BIGINT, text STRING", [(None, item)] * 2 + [(1,), (2, "?")]
    )
    contamination_df = find_contamination(docs, benchmark)
    assert rows_of(contamination_df, "doc_id", "n_items") == [
        (None, 1),
        (1, 1),
        (2, 0),
        (3, 0),
    ]
    clean_df = drop_contaminated(docs, benchmark)
    assert rows_of(clean_df, "doc_id", "matches") == [
        (2, "theirs"),
        (2, "theirs"),
        (3, "theirs"),
    ]


def test_handles_empty_tables(spark):
    assert (
        find_contamination(documents(spark, []), make_benchmark(spark, ["a b"])).count()
        == 0
    )
    clean_df = drop_contaminated(
        documents(spark, EDGE_CASE_TEXTS), make_benchmark(spark, [])
    )
    assert clean_df.count() == len(EDGE_CASE_TEXTS)

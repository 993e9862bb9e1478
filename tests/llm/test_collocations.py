"""Test collocation mining against brute-force phrase counting. All texts are synthetic."""

import re
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from addressflow.llm import collocations, expected_sql, queries
from addressflow.llm.collocations import (
    PhraseCounts,
    top_phrases_per_language,
    score_phrases,
)
from tests.helpers import frame, rows_of
from tests.llm.corpus import (
    DOCUMENTS,
    EDGE_CASE_TEXTS,
    documents,
    prose,
    sql_rows,
    with_clashing_columns,
)

COLUMNS = ("lang", "phrase", "count", "first_count", "rest_count", "n_words", "score")


def count_phrases(rows):
    counts = Counter()
    for _, text, lang in rows:
        for segment in re.split(rb"[.,;:!?\n-\r]", (text or "").encode().lower()):
            words = [word.decode() for word in segment.split()]
            for start in range(len(words)):
                ends = range(start, min(start + 4, len(words)) + 1)
                counts.update(
                    ("und" if lang is None else lang, *words[start:end]) for end in ends
                )
    return counts


def brute_force(counts, min_count):
    candidates = {
        key: n for key, n in counts.items() if len(key) > 2 and n >= min_count
    }
    subsumed = {
        (lang, *words[start:end])
        for (lang, *words), n in candidates.items()
        for start in range(len(words))
        for end in range(start + 2, len(words) + 1)
        if end - start < len(words) and 100 * n >= 80 * counts[lang, *words[start:end]]
    }
    for (lang, *words), n in candidates.items():
        splits = [
            (counts[lang, *words[:k]], counts[lang, *words[k:]])
            for k in range(1, len(words))
        ]
        weakest_split = min(splits, key=lambda split: 2_000_000 * n // sum(split))
        if (lang, *words) not in subsumed:
            yield lang, " ".join(words), n, *weakest_split, counts[
                lang,
            ], 2_000_000 * n // sum(weakest_split)


def test_query_matches_reference_sql(spark, data_dir):
    result_df = queries.collocations(spark, data_dir)
    assert result_df.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert {dtype for _, dtype in result_df.dtypes} == {"string", "bigint"}
    assert rows_of(result_df) == sql_rows(data_dir, expected_sql.COLLOCATIONS) != []


@pytest.mark.usefixtures("at_scale")
def test_handles_skew_and_edge_cases_across_shards_and_ranges(spark, rng, monkeypatch):
    monkeypatch.setattr(collocations, "SHARD_BYTES", 5_000)
    monkeypatch.setattr(collocations, "RANGE_BYTES", 20_000)
    monkeypatch.setattr(collocations, "LOOKUPS_PER_TASK", 300)
    texts = [prose(rng, 80).replace(" ", " Of the\t", 20) for _ in range(100)]
    texts += [*EDGE_CASE_TEXTS, prose(rng, 30_000)]
    rows = [
        (n, text, rng.choice(["ka", "und", None, "", "x y"]))
        for n, text in enumerate(texts)
    ]
    rows += 2 * [(None, text, lang) for _, text, lang in rows[95:-1]]
    docs = with_clashing_columns(
        frame(spark, DOCUMENTS, rows), "range", "phrase", "count", "path"
    )
    counts = PhraseCounts.of(docs.repartition(3), min_count=3)
    expected = count_phrases(rows)
    assert rows_of(counts.phrases()) == sorted(
        (lang, " ".join(words), n) for (lang, *words), n in expected.items() if n >= 3
    )
    assert rows_of(score_phrases(counts), *COLUMNS) == sorted(brute_force(expected, 3))


def phrases_by_start(text, max_words, chunk_size):
    batch = pa.record_batch({"lang": ["ka"], "text": [text]})
    for chunk in collocations._overlapping_chunks([batch], max_words, chunk_size):
        symbols, symbol_ids = collocations._ngrams(chunk, max_words)
        yield from (
            symbols.take(ngram[ngram >= 0]).to_pylist() for ngram in symbol_ids.T
        )


@settings(deadline=None, max_examples=300)
@given(st.text("aBé  \t.\n", max_size=60), st.integers(1, 4), st.integers(1, 12))
def test_chunking_does_not_drop_or_duplicate_phrases(text, max_words, size):
    expected = list(phrases_by_start(text, max_words, 1_000))
    assert list(phrases_by_start(text, max_words, size)) == expected


def test_long_unpunctuated_text_is_split_into_bounded_chunks():
    batch = pa.record_batch(
        {"lang": ["ka"], "text": ["ka ri " * 9_000 + " " * 50_000 + "to"]}
    )
    assert (
        max(
            chunk.nbytes
            for chunk in collocations._overlapping_chunks([batch], 4, 1_000)
        )
        < 1_100
    )


def test_breaks_ties_between_splits_and_between_phrases(spark):
    texts = (
        ["a b c. z y. é x"] * 4 + ["a b. b c"] * 2 + ["a. a. a. c. c. c. m n. m n"] * 3
    )
    counts = PhraseCounts.of(documents(spark, texts), max_words=3, min_count=4)
    top_df = top_phrases_per_language(score_phrases(counts), n=6)
    assert rows_of(top_df, "rank", "phrase", "first_count", "rest_count") == [
        (1, "m n", 6, 6),
        (2, "z y", 4, 4),
        (3, "é x", 4, 4),
        (4, "a b", 15, 8),
        (5, "b c", 8, 15),
        (6, "a b c", 15, 6),
    ]
    lookup_keys = [
        ("und", "a b c"),
        ("und", "a b c d"),
        ("und", "b a"),
        ("und", "new"),
        ("ka", "a"),
    ]
    result_df = counts.look_up(frame(spark, "lang STRING, phrase STRING", lookup_keys))
    assert rows_of(result_df, "count") == [(0,), (0,), (0,), (0,), (4,)]


@pytest.mark.parametrize("texts", [[], [None, "", "only once"]])
def test_returns_no_collocations_without_frequent_phrases(spark, texts):
    assert rows_of(score_phrases(PhraseCounts.of(documents(spark, texts)))) == []

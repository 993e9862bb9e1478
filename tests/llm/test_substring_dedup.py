"""Test substring deduplication against an in-memory index of all windows. All texts are synthetic."""

from collections import Counter

import pytest

from addressflow.llm import expected_sql, queries, substring_dedup
from addressflow.llm.substring_dedup import longest_repeats, remove_duplicate_substrings
from tests.helpers import frame, rows_of
from tests.llm.corpus import (
    DOCUMENTS,
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    replace_random_words,
    prose,
    sql_rows,
    with_clashing_columns,
)


def words_of(text):
    return (text or "").encode().split()


def sliding_windows(text, length):
    words = words_of(text)
    return [
        tuple(words[start : start + length]) for start in range(len(words) - length + 1)
    ]


def removed_positions(texts, length):
    seen = set()
    for text in texts:
        windows = sliding_windows(text, length)
        yield {
            n + i
            for n, window in enumerate(windows)
            if window in seen
            for i in range(length)
        }
        seen.update(windows)


def test_query_matches_reference_sql(spark, data_dir):
    actual = rows_of(queries.substring_dedup(spark, data_dir))
    assert actual == sql_rows(data_dir, expected_sql.SUBSTRING_DEDUP)
    assert any(0 < n_removed < n_words for _, n_words, n_removed, _ in actual)


@pytest.mark.usefixtures("at_scale")
@pytest.mark.parametrize(("min_words", "first_length"), [(13, 4), (5, 1), (3, 4)])
def test_chunked_dedup_handles_skew_edge_cases_and_long_texts(
    spark, rng, monkeypatch, min_words, first_length
):
    monkeypatch.setattr(substring_dedup, "CHUNK_BYTES", 100_000)
    hot_passage = prose(rng, 60)
    long_text = prose(rng, 50_000)
    texts = [
        f"{prose(rng, 30)} {hot_passage if n % 3 == 0 else ''} {prose(rng, 9)}"
        for n in range(60)
    ]
    texts += [" ".join(rng.choices("ab", k=150)) for _ in range(10)]
    texts += [
        *EDGE_CASE_TEXTS,
        long_text,
        hot_passage.replace(" ", "\t\r"),
        hot_passage.upper(),
        replace_random_words(rng, long_text, 3_000),
    ]
    texts += EDGE_CASE_TEXTS
    docs = with_clashing_columns(
        documents(spark, texts), "spans", "chunk", "text_hash", "n_words"
    )
    rows_by_id = collect_by_id(
        remove_duplicate_substrings(docs, min_words, first_length)
    )
    for doc_id, removed in enumerate(removed_positions(texts, min_words)):
        row, words = rows_by_id[doc_id], words_of(texts[doc_id])
        assert (row.n_words, row.n_removed) == (len(words), len(removed))
        assert [start + i for start, n in row.spans for i in range(n)] == sorted(
            removed
        )
        assert words_of(row.text) == [
            word for n, word in enumerate(words) if n not in removed
        ]


def test_handles_duplicate_ids_null_ids_and_intra_document_repeats(spark):
    rows = [
        (5, "a b c a b c"),
        (5, "a b c"),
        (None, "x y z"),
        *[(6, "q\na b c  x y z\tq")] * 2,
    ]
    deduped_df = remove_duplicate_substrings(
        frame(spark, DOCUMENTS, rows), min_words=3, first_length=2
    )
    assert rows_of(deduped_df, "doc_id", "n_removed", "text") == [
        (None, 0, "x y z"),
        (5, 0, "a b c"),
        (5, 0, "a b c a b c"),
        *[(6, 6, "q\n\tq")] * 2,
    ]


@pytest.mark.parametrize("texts", [[], [None, ""], ["too short", "too short"]])
def test_removes_nothing_from_texts_shorter_than_window(spark, texts):
    deduped_df = remove_duplicate_substrings(documents(spark, texts))
    assert rows_of(deduped_df, "n_removed", "text") == [
        (0, text or "") for text in texts
    ]


def test_longest_repeats_extends_only_remaining_candidates(spark, rng, monkeypatch):
    def make_unique_text(n_words):
        return " ".join(str(rng.random()) for _ in range(n_words))

    shared = [make_unique_text(n_words) for n_words in (7, 8, 31, 32)]
    texts = [
        f"{make_unique_text(100)} {passage} {make_unique_text(100)}"
        for passage in shared * 2
    ]
    sizes = []
    original_text_bytes = substring_dedup.text_bytes
    monkeypatch.setattr(
        substring_dedup,
        "text_bytes",
        lambda df: sizes.append(original_text_bytes(df)) or sizes[-1],
    )
    expected = {}
    for length in (8, 16, 32, 64):
        counts = Counter(
            window for text in texts for window in sliding_windows(text, length)
        )
        for doc_id, text in enumerate(texts):
            if any(counts[window] > 1 for window in sliding_windows(text, length)):
                expected[doc_id] = length
    assert rows_of(longest_repeats(documents(spark, texts))) == sorted(expected.items())
    assert sizes[1:] == [2 * len(shared[2] + shared[3]), 2 * len(shared[3])]

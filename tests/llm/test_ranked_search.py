"""Test ranked search against brute-force scoring of all query-document pairs. All texts are synthetic."""

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from addressflow.llm import expected_sql, queries, ranked_search
from addressflow.llm.ranked_search import PostingList, accumulate, build_index, search
from tests.helpers import frame, rows_of
from tests.llm.corpus import (
    DOCUMENTS,
    EDGE_CASE_TEXTS,
    documents,
    prose,
    sql_rows,
    with_clashing_columns,
)

ITEMS_SCHEMA = "item_id BIGINT, text STRING"


def extract_terms(text):
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def brute_force(texts, items, k):
    term_freqs = [Counter(extract_terms(text)) for text in texts]
    n_docs = sum(map(bool, term_freqs))
    n_terms = sum(map(Counter.total, term_freqs))
    doc_freq = Counter(term for tf in term_freqs for term in tf)

    def score(tf, item):
        length_norm = 25 + 75 * tf.total() * n_docs // n_terms
        return sum(
            math.floor(1000 * math.log((2 * n_docs + 2) / (2 * doc_freq[term] + 1)))
            * (10**9 * tf[term] // (1000 * tf[term] + 8 * length_norm))
            for term in extract_terms(item)
        )

    for item_id, item in enumerate(items):
        ranked = sorted(
            (-score(tf, item), doc_id) for doc_id, tf in enumerate(term_freqs)
        )
        yield from (
            (item_id, n + 1, doc_id, -s)
            for n, (s, doc_id) in enumerate(ranked[:k])
            if s
        )


def posting_list(impacts):
    doc_ids = sorted(impacts)
    values = np.array([impacts[doc_id] for doc_id in doc_ids])
    return PostingList(np.array(doc_ids), values, values.max())


def test_query_matches_reference_sql(spark, data_dir):
    result_df = queries.ranked_search(spark, data_dir)
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
    ]
    assert rows_of(result_df) == sql_rows(data_dir, expected_sql.RANKED_SEARCH)


@pytest.mark.usefixtures("at_scale")
def test_multi_segment_search_handles_ties_edge_cases_and_long_texts(
    spark, rng, monkeypatch
):
    monkeypatch.setattr(ranked_search, "SEGMENT_BYTES", 2_000)
    monkeypatch.setattr(ranked_search, "TERMS_PER_BLOCK", 40)
    duplicate_text = prose(rng, 40)
    texts = [
        duplicate_text if n % 3 == 0 else prose(rng, rng.randint(2, 90))
        for n in range(120)
    ]
    texts += [*EDGE_CASE_TEXTS, prose(rng, 100_000)]
    items = [
        duplicate_text,
        "KA ka Ka",
        "unheard-of",
        *EDGE_CASE_TEXTS,
        *(prose(rng, 12) for _ in range(15)),
    ]
    docs = with_clashing_columns(
        documents(spark, texts), "term", "segment", "score", "item_id"
    )
    items_df = with_clashing_columns(
        frame(spark, ITEMS_SCHEMA, list(enumerate(items))), "doc_id", "count"
    )
    assert rows_of(search(build_index(docs), items_df, k=5)) == list(
        brute_force(texts, items, 5)
    )


@settings(deadline=None, max_examples=200)
@given(st.text("aAé1 -", min_size=1, max_size=60), st.integers(1, 12))
def test_chunking_preserves_postings(text, size):
    def to_sorted_rows(parts):
        return [
            sorted(zip(*(pa.array(column).to_pylist() for column in part)))
            for part in parts
        ]

    doc = pa.record_batch({"doc_id": [7], "text": [text]})
    assert to_sorted_rows(
        ranked_search._invert_long_document(doc, size)
    ) == to_sorted_rows(ranked_search._invert_segment(doc))


def test_handles_duplicate_rows_and_null_ids(spark):
    docs = frame(
        spark,
        DOCUMENTS,
        [(1, "tea"), (1, "tea"), (None, "tea"), (2, "milk"), (3, None)],
    )
    items_df = frame(
        spark,
        ITEMS_SCHEMA,
        [(7, "tea"), (7, "tea"), (None, "milk"), (None, "milk please")],
    )
    tea_score, milk_score = (
        math.floor(1000 * math.log(10 / denom)) * (10**9 // 1800) for denom in (7, 3)
    )
    assert rows_of(search(build_index(docs), items_df)) == [
        (None, 1, 2, 2 * milk_score),
        (7, 1, None, tea_score),
        (7, 2, 1, tea_score),
        (7, 3, 1, tea_score),
    ]


@pytest.mark.parametrize(
    ("texts", "items"), [([], ["tea"]), (["tea"], []), (["", "?"], ["tea"])]
)
def test_empty_index_or_query_set_returns_no_rows(spark, texts, items):
    items_df = frame(spark, ITEMS_SCHEMA, list(enumerate(items)))
    assert rows_of(search(build_index(documents(spark, texts)), items_df)) == []


@given(
    st.lists(
        st.tuples(
            st.integers(0, 5),
            st.dictionaries(st.integers(0, 15), st.integers(1, 4), min_size=1),
        )
    ),
    st.integers(1, 4),
)
def test_accumulator_pruning_preserves_top_k(terms, k):
    totals = Counter()
    for weight, impacts in terms:
        totals.update({doc_id: weight * impact for doc_id, impact in impacts.items()})
    doc_ids, scores = accumulate(
        [(weight, posting_list(impacts)) for weight, impacts in terms], k
    )
    kth_score = min((score for _, score in totals.most_common(k)), default=0)
    assert dict(zip(doc_ids, scores)) == {
        doc_id: score for doc_id, score in totals.items() if score >= kth_score
    }


def test_common_term_creates_no_accumulators(monkeypatch):
    n_created, original_union = [], np.union1d
    monkeypatch.setattr(
        np, "union1d", lambda a, b: n_created.append(len(b)) or original_union(a, b)
    )
    rare = posting_list({3: 5, 8: 5})
    common = posting_list(dict.fromkeys(range(1_000), 5))
    doc_ids, scores = accumulate([(9, rare), (1, common)], k=2)
    assert (list(doc_ids), list(scores), n_created) == ([3, 8], [50, 50], [2])

"""Check token totals, quantiles and truncated totals against a plain Python reference."""

import math

import pytest

from addressflow.llm import queries
from addressflow.llm.token_counts import (
    length_histogram,
    length_profile,
    length_quantiles,
    truncated_totals,
)
from addressflow.llm.tokenizer import TokenizerFile
from tests.helpers import rows_of
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    read_sample_texts,
    with_clashing_columns,
)

COLUMNS = (
    "n_tokens",
    "n_docs",
    "total_docs",
    "total_tokens",
    "quantile",
    "truncated_tokens",
)


def sorted_token_counts(tokenizer, texts):
    return sorted(
        len(tokenizer.library.encode(t or "", add_special_tokens=False)) for t in texts
    )


def reference_length_profile(lengths):
    return [
        (
            limit,
            lengths.count(limit),
            len(lengths),
            sum(lengths),
            sum(length <= limit for length in lengths) / len(lengths),
            sum(min(length, limit) for length in lengths),
        )
        for limit in sorted(set(lengths))
    ]


def test_token_counts_query_matches_reference(spark, data_dir, tokenizer):
    lengths = sorted_token_counts(tokenizer, read_sample_texts(data_dir).values())
    assert rows_of(
        queries.token_counts(spark, data_dir), *COLUMNS
    ) == reference_length_profile(lengths)


@pytest.mark.parametrize("name", [queries.TOKENIZER, "byte_bpe_50k.json"])
def test_quantiles_and_truncated_totals_match_reference(spark, rng, name):
    tokenizer = TokenizerFile.read(name)
    texts = [
        *EDGE_CASE_TEXTS,
        prose(rng, 30_000),
        *(prose(rng, rng.randint(1, 9)) for _ in range(52)),
    ]
    docs_df = with_clashing_columns(documents(spark, texts), "n_tokens", "n_docs")
    profile_df = length_profile(length_histogram(docs_df.union(docs_df), tokenizer))
    lengths = sorted_token_counts(tokenizer, texts * 2)
    assert rows_of(profile_df, *COLUMNS) == reference_length_profile(lengths)

    quantiles = [0, 0.25, 0.5, 0.99, 1]
    limits = [0, 1, 7, 512, 10**9]
    assert dict(rows_of(length_quantiles(profile_df, quantiles))) == {
        q: lengths[max(math.ceil(q * len(lengths)) - 1, 0)] for q in quantiles
    }
    assert rows_of(truncated_totals(profile_df, limits)) == [
        (limit, sum(n > limit for n in lengths), sum(min(n, limit) for n in lengths))
        for limit in limits
    ]


def test_empty_input_returns_no_rows(spark, tokenizer):
    profile_df = length_profile(length_histogram(documents(spark, []), tokenizer))
    assert rows_of(profile_df) == rows_of(truncated_totals(profile_df, [8])) == []

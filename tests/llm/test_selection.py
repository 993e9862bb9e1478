"""Test top-N selection, hash sampling and the ID Bloom filter against naive equivalents."""

import pytest
from pyspark.sql.functions import xxhash64

from addressflow.llm import id_filter
from addressflow.llm.selection import most_frequent, sample_by_hash
from tests.helpers import rows_of


@pytest.mark.parametrize("n", [0, 70, 9_000])
def test_selections_match_sort_and_limit(spark, n):
    df = spark.range(5_000).selectExpr("id", "1 + 900 div (id + 1) AS count")
    assert rows_of(most_frequent(df, n)) == rows_of(df.orderBy("id").limit(n))
    assert rows_of(sample_by_hash(df, "id", n)) == rows_of(
        df.sort(xxhash64("id")).limit(n)
    )


@pytest.mark.parametrize(
    ("n_words", "most_passed"), [(id_filter.FILTER_WORDS, 1_010), (1, 5_000)]
)
def test_bloom_filter_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, n_words, most_passed
):
    monkeypatch.setattr(id_filter, "FILTER_WORDS", n_words)
    df = spark.range(5_000).toDF("doc_id")
    candidates_df = id_filter.with_bloom_filter_flag(
        df, df.filter("doc_id % 5 = 0")
    ).filter("maybe_listed")
    assert (
        candidates_df.filter("doc_id % 5 = 0").count() == 1_000
        and candidates_df.count() <= most_passed
    )

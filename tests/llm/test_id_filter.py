"""Test filtering documents by their ``kept`` flag, with and without a broadcast join."""

import pytest

from addressflow.llm.id_filter import filter_kept_documents
from tests.helpers import frame, rows_of
from tests.llm.corpus import DOCUMENTS, with_clashing_columns


@pytest.mark.parametrize("broadcasts", [True, False])
def test_returns_each_kept_text_exactly_once(spark, request, broadcasts):
    if not broadcasts:
        request.getfixturevalue("at_scale")
    expected = [(None, "x"), (None, "y"), (1, "a"), (3, "c"), (3, "d"), (5, None)]
    rows = [*expected, (None, "x"), (2, "b"), *[(3, "c")] * 50, (4, "e"), (4, "e")]
    docs = with_clashing_columns(
        frame(spark, DOCUMENTS, rows), "row", "repeat", "n_rows"
    )
    filtered_df = filter_kept_documents(
        docs, docs.selectExpr("doc_id", "coalesce(doc_id % 2 = 1, true) AS kept")
    )
    assert filtered_df.dtypes == docs.dtypes
    assert rows_of(filtered_df, "doc_id", "text") == expected


def test_avoids_shuffling_text_when_few_documents_are_dropped(spark):
    docs = spark.range(1_000).selectExpr("id AS doc_id", "string(id) AS text")
    filtered_df = filter_kept_documents(
        docs, docs.selectExpr("doc_id", "doc_id >= 10 AS kept")
    )
    assert (
        "hashpartitioning"
        not in filtered_df._jdf.queryExecution().executedPlan().toString()
    )
    assert filtered_df.count() == 990

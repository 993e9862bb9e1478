"""Tests for the naive Bayes classifier, which stores its weights in a DataFrame."""

import pytest

from addressflow import schemas
from addressflow.learning import bayes, countries
from tests.helpers import spy_on, frame, rows_of, shuffled_columns
from tests.town import place, record

pytestmark = pytest.mark.usefixtures("at_scale")


def test_scoring_avoids_shuffling_keys_per_token_or_rows_per_label(spark):
    examples = [(["a", "b"], "x"), (["a"], "x"), (["b"], "y"), (["c"], "y")]
    weights = bayes.fit_weights(
        frame(spark, "tokens ARRAY<STRING>, label STRING", examples)
    )
    input_rows = [("once", ["a"]), ("twice", ["c", "c", None]), ("unseen", ["z"])]
    input_df = frame(spark, "text STRING, tokens ARRAY<STRING>", input_rows)
    result_df = bayes.predict_labels(input_df, ["text"], weights)
    assert [cols for cols in shuffled_columns(result_df) if "text" in cols] == [
        {"_row", "text"}
    ]
    assert not any("label" in cols for cols in shuffled_columns(result_df))
    assert rows_of(result_df) == [
        ("once", "x", pytest.approx(5 / 6)),
        ("twice", "y", pytest.approx(3 / 4)),
        ("unseen", "y", 1 / 2),
    ]


def test_scoring_partitions_scale_with_text_count(spark, monkeypatch):
    monkeypatch.setattr(bayes, "ROWS_PER_TASK", 3)
    predict_calls = spy_on(monkeypatch, countries, "predict_labels")
    raw_df = frame(
        spark, schemas.RAW_ADDRESSES, [record(n, f"{n} Mill Rd") for n in range(30)]
    )
    gazetteer_df = frame(spark, schemas.GAZETTEER, [place("a", "1", "MILL ROAD")])
    result_df = countries.infer_missing_country(raw_df, gazetteer_df)
    assert rows_of(result_df) == [(n, "AVERLAND", "AVERLAND", 1) for n in range(30)]
    assert predict_calls[0][-1].rdd.getNumPartitions() == 10


def test_weight_join_partitions_scale_with_token_count(spark, monkeypatch):
    monkeypatch.setattr(bayes, "ROWS_PER_TASK", 3)
    weights = bayes.fit_weights(
        frame(spark, "tokens ARRAY<STRING>, label STRING", [(["a"], "x")])
    )
    df = frame(
        spark, "id INT, tokens ARRAY<STRING>", [(n, ["a", str(n)]) for n in range(30)]
    )
    join_calls = spy_on(monkeypatch, bayes, "spread_join")
    assert rows_of(bayes.predict_labels(df, ["id"], weights)) == [
        (n, "x", 1) for n in range(30)
    ]
    assert join_calls[0][-1].rdd.getNumPartitions() == 10


def test_country_inference_does_not_shuffle_source_records(spark):
    ids = (None, *range(30))
    blank = (98, "n/a", None, "", "Averland")
    unknown_country = (99, "1 Mill Rd", None, None, "Nowhere")
    rows = [record(n, "1 Mill Rd") for n in ids] + [blank, unknown_country]
    gazetteer_df = frame(spark, schemas.GAZETTEER, [place("a", "1", "MILL ROAD")])
    raw_df = frame(spark, schemas.RAW_ADDRESSES, 2 * rows)
    result_df = countries.infer_missing_country(raw_df, gazetteer_df)
    assert not any("source_id" in cols for cols in shuffled_columns(result_df))
    known_country_rows = [(n, "AVERLAND", "AVERLAND", 1) for n in ids]
    assert rows_of(result_df) == [*known_country_rows, (99, None, "AVERLAND", 1)]

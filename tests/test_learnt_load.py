"""Tests for loads that match using learnt edit costs. The misspelt street names are synthetic."""

from datetime import date

import numpy as np
import pytest

from addressflow import schemas
from addressflow.cleaning.dedup import distinct_addresses
from addressflow.cli import main
from addressflow.geocoding import learnt, weighted
from addressflow.geocoding.learnt import LearntGeocoder
from addressflow.learning.alignment import KEPT
from addressflow.learning.edit_costs import EDIT_COSTS, EditCosts
from addressflow.sources.dataset import read_with_schema, read_table
from tests.helpers import spy_on, frame, rows_of
from tests.town import key_of, place, record


@pytest.fixture
def costs():
    """Edit costs of 1 for typing Q for W and 6 for any other edit, with a match threshold of 8."""
    matrix = np.full((5, 4), 6.0)
    matrix[2, 3], matrix[KEPT] = 1, 0
    return EditCosts("QW", matrix, limit=8.0)


@pytest.mark.usefixtures("at_scale")
def test_unmatched_and_ambiguous_addresses_are_rescored(spark, costs, monkeypatch):
    monkeypatch.setattr(weighted, "STREETS_PER_TILE", 2)
    cases = [
        ("QILLOQ QAY", ["ASH WAY", "ELM WAY", "WILLOW WAY"], "accepted", 2),
        ("QEST WAY", ["BEST WAY", "NEST WAY", "WEST WAY"], "accepted", 2),
        ("REST WAY", ["BEST WAY", "NEST WAY"], "ambiguous", 0),
        ("REST WAY", ["ASH WAY", "BEST WAY", "NEST WAY"], "ambiguous", 1),
        ("QILLOQ QAY", ["WILLOW WAY", "WILLOW WAY"], "ambiguous", 0),
        ("QILLOQ QAY", ["QILLOQ QAY", "WILLOW WAY"], "accepted", 0),
        ("PILLOT DAY", ["WILLOW WAY"], "no_match", None),
        ("QILLOQ QAY", [], "no_match", None),
    ]
    records, places, expected = [], [], []
    for n, (typed, candidates, outcome, match_idx) in enumerate(cases):
        records.append(record(n, f"{n} {typed}"))
        places += [
            place(f"{n}-{i}", str(n), street) for i, street in enumerate(candidates)
        ]
        expected.append(
            (
                key_of(n, typed),
                outcome,
                None if match_idx is None else f"{n}-{match_idx}",
            )
        )
    records.append(record(99, "99 QILLOQ QAY"))
    places.append((*place("coarse", "99", "WILLOW WAY")[:-1], "street"))
    expected.append((key_of(99, "QILLOQ QAY"), "low_precision", "coarse"))

    geocoder = LearntGeocoder(frame(spark, schemas.GAZETTEER, places), costs)
    results = geocoder(distinct_addresses(frame(spark, schemas.RAW_ADDRESSES, records)))
    assert rows_of(results, "address_key", "outcome", "place_id") == sorted(expected)


def test_load_with_stored_costs_publishes_once(spark, costs, tables, tmp_path):
    inputs = {
        "source": frame(spark, schemas.RAW_ADDRESSES, [record(1, "1 Qilloq Qay")]),
        "gazetteer": frame(spark, schemas.GAZETTEER, [place("a", "1", "WILLOW WAY")]),
        "model": costs.as_table(spark),
    }
    for name, df in inputs.items():
        df.write.parquet(str(tmp_path / name))
    path_args = [
        f"--{name}={tmp_path / name}"
        for name in (*inputs, "results", "final", "rejected")
    ]
    for run_id in ("first", "second"):
        main(["load-learnt", *path_args, f"--run-id={run_id}"])
    assert rows_of(tables.final.read(), "place_id", "run_id") == [("a", "first")]


def test_training_on_labelled_subset_gives_same_costs_and_threshold(
    spark, data_dir, tmp_path
):
    names = ("raw_addresses", "gazetteer", "match_reviews")
    inputs = [*(read_table(spark, data_dir, name) for name in names), date(2025, 4, 1)]
    weighted.match_with_learnt_costs(*inputs, f"{tmp_path}/costs", f"{tmp_path}/report")
    stored_costs = read_with_schema(spark, f"{tmp_path}/costs", EDIT_COSTS)
    assert rows_of(weighted.learn_costs(*inputs).as_table(spark)) == rows_of(
        stored_costs
    )


def test_tasks_emit_only_potential_best_or_ambiguous_matches(spark, costs, monkeypatch):
    scoring_calls = spy_on(monkeypatch, learnt, "cheapest_per_tile")
    streets = {"within": "WWQ ROAB", "rival": "WWW ROAB", "far": "ELM LANE"}
    places = frame(
        spark, schemas.GAZETTEER, [place(n, "1", name) for n, name in streets.items()]
    )
    input_df = distinct_addresses(
        frame(spark, schemas.RAW_ADDRESSES, [record(1, "1 Qqq Road")])
    )
    results = LearntGeocoder(places, costs)(input_df)
    assert rows_of(results, "outcome", "place_id") == [("ambiguous", "within")]
    assert rows_of(scoring_calls[0][-1], "place_id", "cost") == [
        ("rival", 9),
        ("within", 8),
    ]

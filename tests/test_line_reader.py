"""Tests for parsing free-form address lines. The inline addresses and labels are synthetic."""

from datetime import date
from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql.functions import expr

from addressflow import schemas
from addressflow.geocoding import free_form
from addressflow.geocoding.gazetteer import GazetteerGeocoder
from addressflow.learning import sequences
from addressflow.learning.line_reader import LineReader, whole_line_accuracy
from addressflow.learning.tagger import LABELS, tag_clerk_lines
from addressflow.sources.dataset import read_with_schema, read_table
from tests.helpers import frame, rows_of
from tests.town import place

CUTOFF_DATE = date(2025, 4, 1)


@pytest.mark.parametrize("length", [1, 2, 5])
def test_viterbi_and_marginals_match_brute_force(length):
    rng = np.random.default_rng(length)
    scores = rng.normal(size=(4, length, 3))
    transitions = rng.normal(size=(3, 3))
    marginals, transition_counts = sequences.forward_backward(
        np.exp(scores), np.exp(transitions)
    )
    paths = np.array(list(product(range(3), repeat=length)))
    for row, best_path in enumerate(sequences.viterbi(scores, transitions)):
        path_scores = scores[row, np.arange(length), paths].sum(axis=1)
        path_scores += [
            sum(transitions[pair] for pair in pairwise(path)) for path in paths
        ]
        path_probs = np.exp(path_scores) / np.exp(path_scores).sum()
        one_hot = np.eye(3)[paths]
        assert list(best_path) == list(paths[path_scores.argmax()])
        assert marginals[row] == pytest.approx(
            np.einsum("p,pil->il", path_probs, one_hot)
        )
        expected = np.einsum(
            "p,pia,pib->ab", path_probs, one_hot[:, :-1], one_hot[:, 1:]
        )
        assert transition_counts[row] == pytest.approx(expected)


def test_line_parser_beats_word_tagger_without_label_leakage(spark, data_dir, tmp_path):
    lines, gazetteer = (
        read_table(spark, data_dir, n) for n in ("tagged_lines", "gazetteer")
    )
    corrupt_expr = f"if(queued_at < '{CUTOFF_DATE}', word_labels, transform(word_labels, label -> 'note'))"
    corrupted = lines.withColumns(
        {"truth": lines.word_labels, "word_labels": expr(corrupt_expr)}
    )
    paths = [str(tmp_path / name) for name in ("model", "rejected", "report")]
    parsed = free_form.learn_and_geocode_lines(
        corrupted, gazetteer, CUTOFF_DATE, *paths
    )
    assert parsed.count() == lines.count()
    for row in parsed.collect():
        words = " ".join(row[name] or "" for name in LABELS).split()
        assert sorted(words) == sorted((row.address_line or "").split())

    assert (
        read_with_schema(spark, paths[2], free_form.LINE_REPORT).first().share_right
        < 0.05
    )
    metrics = whole_line_accuracy(
        parsed.filter("held_out").withColumn("word_labels", parsed.truth)
    ).first()
    labels = expr(
        "sort_array(collect_list(struct(word_no, label))).label AS word_labels"
    )
    baseline = (
        tag_clerk_lines(lines, CUTOFF_DATE)
        .filter("held_out")
        .groupBy("tagged_id")
        .agg(labels)
    )
    assert metrics.share_right >= 0.85
    assert metrics.n_right > baseline.join(lines, ["tagged_id", "word_labels"]).count()


@pytest.mark.usefixtures("at_scale")
def test_parser_trained_on_shards_is_saved_and_parses_new_lines(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(sequences, "POSITIONS_PER_SHARD", 150)
    labels = [
        "unit",
        "unit",
        "street",
        "street",
        "house_no",
        "postcode",
        "postcode",
        "city",
        None,
    ]
    train_rows = [
        (n, f"Flat {n} High Rd {n + 3} 12 345 Tinkond Averland", labels)
        for n in range(20)
    ]
    labels = ["house_no", "street", "street", "city", "country"]
    train_rows += [(n, f"{n} Mill Rd Tinkond Averland", labels) for n in range(20)]
    train_rows += [(n, f"{n} Mill Rd", labels[:3]) for n in range(20)] + [
        (0, "two words", ["note"])
    ]
    gazetteer = frame(spark, schemas.GAZETTEER, [place("a", "1", "MILL ROAD")])
    model_path = str(tmp_path / "model")
    rejected_path = str(tmp_path / "rejected")
    LineReader.at(spark, model_path).learn(
        frame(spark, schemas.TAGGED_LINES, train_rows), gazetteer
    )

    texts = ["flat 77, Mill Rd. 1, 00-950 Tinkönd, Averland", "1 mill rd", "n/a", None]
    lines = frame(
        spark, "tagged_id BIGINT, address_line STRING", list(enumerate(texts))
    )
    parser = LineReader.at(spark, model_path)
    geocoder = GazetteerGeocoder(gazetteer)
    results = rows_of(free_form.geocode_lines(lines, parser, geocoder, rejected_path))
    assert results[0][2:9] == (
        "1",
        "MILL RD",
        "FLAT 77",
        "00 950",
        "TINKOND",
        "AVERLAND",
        None,
    )
    assert [row[9:11] for row in results[:2]] == [
        ("accepted", "a"),
        ("missing_city", None),
    ]
    assert rows_of(
        read_with_schema(spark, rejected_path, free_form.REJECTED_LINES)
    ) == [
        (1, "1 mill rd", "missing_city"),
        (2, "n/a", "missing_street"),
        (3, None, "missing_street"),
    ]

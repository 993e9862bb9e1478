"""Accuracy tests for models, cardinality sketches and address repairs on unseen data."""

import pytest
from pyspark.sql.functions import expr

from addressflow.cleaning import queries as cleaning
from addressflow.cleaning.dedup import dedup_addresses
from addressflow.geocoding import queries as geocoding
from addressflow.geocoding.rescue import geocode_with_repairs
from addressflow.learning import countries, failures, matching, queries
from addressflow.reports import expected_sql, workload
from addressflow.reports import queries as reports
from addressflow.schemas import ADDRESS_RULES, GAZETTEER, RAW_ADDRESSES
from addressflow.sources.dataset import read_table
from tests.helpers import frame, rows_of, run_sql
from tests.town import JANUARY, place, record


def area_under_roc(scores, labels):
    n_true, n_false = labels.sum(), (~labels).sum()
    return (scores.rank()[labels].sum() - n_true * (n_true + 1) / 2) / (
        n_true * n_false
    )


def test_match_model_on_held_out_labels(spark, data_dir):
    labels = read_table(spark, data_dir, "match_reviews").dropna(subset="is_match")
    scored = queries.learn_match_model(spark, data_dir).join(labels, "review_id")
    held_out = scored.where("held_out").toPandas()
    assert area_under_roc(held_out.score, held_out.is_match) >= 0.9
    assert (held_out.predicted == held_out.is_match).mean() >= 0.85


def test_held_out_labels_do_not_leak_into_match_model(spark, odd_dir):
    labels, raw, gazetteer = (
        read_table(spark, odd_dir, name)
        for name in ("match_reviews", "raw_addresses", "gazetteer")
    )
    cutoff = JANUARY.date().replace(day=2)
    flipped = labels.withColumn(
        "is_match", expr(f"is_match <> (date(queued_at) >= '{cutoff}')")
    )
    scores = rows_of(matching.score_matches(labels, raw, gazetteer, cutoff))
    assert scores == rows_of(matching.score_matches(flipped, raw, gazetteer, cutoff))
    assert (
        len(scores)
        == labels.join(raw, "source_id", "semi").join(gazetteer, "place_id").count()
    )
    assert all(0 <= score <= 1 for _, _, score, _ in scores)


def test_failure_risk_on_held_out_addresses(spark, data_dir):
    results = read_table(spark, data_dir, "geocode_results")
    risks = queries.predict_lookup_failure(spark, data_dir).join(results, "address_key")
    held_out = risks.where("subset = 'test'").toPandas()
    failed = held_out.outcome != "accepted"
    assert area_under_roc(held_out.risk, failed) >= 0.62
    assert held_out.risk.mean() == pytest.approx(failed.mean(), abs=0.05)


def test_held_out_outcomes_do_not_leak_into_failure_risk(spark, odd_dir):
    addresses = dedup_addresses(read_table(spark, odd_dir, "raw_addresses"))
    held_out_results = read_table(spark, odd_dir, "geocode_results").where(
        "address_key < '4'"
    )
    risks = failures.predict_lookup_failure(addresses, held_out_results)
    assert set(rows_of(risks, "subset", "risk")) == {("new", 0.5), ("test", 0.5)}
    assert risks.count() == addresses.count()


def test_inferred_country_matches_stated_country(spark, data_dir):
    inferred = queries.infer_missing_country(spark, data_dir).toPandas()
    stated = inferred.dropna(subset="stated_country")
    assert (stated.stated_country == stated.predicted_country).mean() >= 0.95
    assert inferred.source_id.is_unique
    assert inferred.predicted_country.notna().all()
    assert inferred.confidence.between(0, 1).all()


def test_unseen_text_falls_back_to_most_frequent_country(spark, odd_dir):
    rows = [
        (1, "zzz", None, None, "North Quellin"),
        (2, "ZZZ", None, None, "Atlantis"),
        (3, "n/a"),
    ]
    inferred = countries.infer_missing_country(
        frame(spark, RAW_ADDRESSES, rows), read_table(spark, odd_dir, "gazetteer")
    )
    first, second = rows_of(inferred)
    assert first[:3] == (1, "NORTH QUELLIN", "AVERLAND")
    assert second == (2, None, *first[2:])


def test_tagger_accuracy_on_unseen_one_line_addresses(spark, data_dir):
    phrase_expr = "array_join(sort_array(collect_list(struct(word_no, word))).word, '')"
    fields = ["house_no", "postcode", "city", "country"]
    tagged = queries.learn_address_tagger(spark, data_dir).groupBy("source_id", "label")
    ground_truth = cleaning.split_one_line_addresses(spark, data_dir).dropna(
        subset=fields
    )
    compared = ground_truth.unpivot("source_id", fields, "label", "value").join(
        tagged.agg(expr(f"{phrase_expr} AS phrase")), ["source_id", "label"], "left"
    )
    accuracy = compared.groupBy("label").agg(
        expr("avg(int(phrase <=> replace(value, ' ', '')))")
    )
    assert [score >= 0.95 for _, score in rows_of(accuracy)] == [True] * len(fields)


@pytest.mark.usefixtures("at_scale")
def test_tagger_labels_every_word_once(spark, odd_dir):
    words = cleaning.clean_addresses(spark, odd_dir).selectExpr(
        "source_id", "posexplode(split(address_line, ' '))"
    )
    tagged = queries.learn_address_tagger(spark, odd_dir).dropna()
    assert rows_of(tagged.selectExpr("source_id", "word_no - 1", "word")) == rows_of(
        words
    )


def test_tagger_matches_manual_labels_on_held_out_lines(spark, data_dir):
    tagged = queries.tag_clerk_lines(spark, data_dir).where("held_out")
    accuracy_expr = "avg(int(label = try_element_at(word_labels, word_no)))"
    labelled = tagged.join(read_table(spark, data_dir, "tagged_lines"), "tagged_id")
    assert labelled.selectExpr(accuracy_expr).first()[0] >= 0.9


def test_tagger_ignores_missing_and_uncertain_labels(spark, odd_dir):
    tagged = (
        queries.tag_clerk_lines(spark, odd_dir).select("word_no", "label").distinct()
    )
    assert rows_of(tagged) == [(1, "house_no"), (2, "street"), (3, "street")]


def test_repaired_matches_agree_with_manual_reviews(spark, data_dir):
    labels = read_table(spark, data_dir, "match_reviews").dropna(subset="is_match")
    repaired = geocoding.geocode_with_repairs(spark, data_dir)
    is_match = repaired.join(labels, ["source_id", "place_id"]).toPandas().is_match
    assert len(is_match) >= 50
    assert is_match.mean() >= 0.93


def test_repairs_are_applied_cumulatively(spark):
    rows = [
        record(0, "1 Quarry Crescent"),
        record(1, "Flat 2, 1 Quarry Cres"),
        (2, "1 Quarry Crescent, 00 950 Tinkond, Averland"),
        (3, "1 Quarry Crescent", "Tinkond", "00950", "AVL"),
        (4, "1 Quarry Crescent", "950", "Tinkond", "Averland"),
        (5, "1 Quary Crescent", "00950", None, "Averland"),
        (5, "1 Quary Crescent", "00950", None, "Averland"),
        (6,),
        (7, "Flat 3, 1 Quarry Crescent, 00950 Tinkond, Averland"),
    ]
    rules = [("CRES", "street", "CRESCENT"), ("AVL", "country", "AVERLAND")]
    repaired = geocode_with_repairs(
        frame(spark, RAW_ADDRESSES, rows),
        frame(spark, GAZETTEER, [place("q", "1", "QUARRY CRESCENT")]),
        frame(spark, ADDRESS_RULES, rules),
    )
    assert rows_of(
        repaired, "source_id", "old_state", "repairs", "state", "place_id"
    ) == [
        (1, "no_match", "unit rule", "accepted", "q"),
        (2, "missing_city", "one_line", "accepted", "q"),
        (3, "no_match", "rule swap", "accepted", "q"),
        (4, "no_match", "postcode", "accepted", "q"),
        (5, "missing_city", "city", "accepted", "q"),
        (6, "missing_street", None, "missing_street", None),
        (7, "missing_city", "unit one_line", "accepted", "q"),
    ]


def test_distinct_estimates(spark, any_dir):
    exact = run_sql(any_dir, expected_sql.EXACT_DISTINCT_ADDRESSES).sort_by(
        "received_month"
    )
    estimates = rows_of(reports.estimate_distinct_addresses(spark, any_dir))
    for (month, *counts), row in zip(estimates, exact.to_pylist(), strict=True):
        assert month == row["received_month"]
        assert counts == pytest.approx(
            [row["n_addresses"], row["n_new"]], rel=0.05, abs=2
        )


@pytest.mark.parametrize("n_new", [30, 60_000])
def test_distinct_estimates_when_cardinality_exceeds_sketch_size(spark, n_new):
    raw = spark.range(150_000).selectExpr(
        "concat(id, ' MILL ROAD') AS address_line",
        "string(NULL) AS postcode",
        "'T' AS city",
        "'A' AS country",
        f"TIMESTAMP_NTZ '{JANUARY}' AS received_at",
    )
    key_expr = "sha2(concat(id, '|MILL ROAD||T|A'), 256) AS address_key"
    results = spark.range(n_new, 150_000).selectExpr(key_expr)
    estimates = workload.estimate_distinct_addresses(raw, results)
    expected = pytest.approx([150_000, n_new], rel=0.05)
    assert {row[0]: list(row[1:]) for row in rows_of(estimates)} == {
        "2025-01": expected,
        "all": expected,
    }

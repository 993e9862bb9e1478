"""Tests for physical plan properties that affect performance at scale."""

import re

import pytest

from addressflow.cleaning.steps import prepare_addresses
from addressflow.geocoding import queries as geocoding
from addressflow.operators.skew import spread_join
from addressflow.reports import queries as reports
from addressflow.sources.dataset import read_table


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_cleaning_runs_once_in_jvm_without_shuffle(spark, odd_dir, plan_of):
    prepared = prepare_addresses(read_table(spark, odd_dir, "raw_addresses"))
    plan = plan_of(prepared.filter("reject_reason IS NULL AND account_id = 7"))
    assert plan.count("translate(") == 4
    assert "EqualTo(account_id,7)" in plan
    assert not re.search("Exchange|Python", plan)


def test_known_address_check_reads_only_key_column(spark, odd_dir, plan_of):
    plan = plan_of(geocoding.build_requests(spark, odd_dir))
    assert sorted(re.findall("ReadSchema: struct<(.*)>", plan)) == [
        "address_key:string",
        "address_line:string,postcode:string,city:string,country:string",
    ]


def test_response_classification_uses_one_parse_and_one_shuffle(
    spark, odd_dir, plan_of
):
    plan = plan_of(
        geocoding.classify_results(spark, odd_dir).filter("outcome = 'accepted'")
    )
    assert plan.count("from_json(") == 1
    assert plan.count(") Exchange") == 1


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_small_lookup_is_broadcast_without_skew_detection_or_shuffle(
    spark, plan_of, how
):
    fail_on_read_df = spark.range(10**10).selectExpr(
        "if(id < 0, id, raise_error('read')) AS key"
    )
    plan = plan_of(
        spread_join(fail_on_read_df, spark.range(5).toDF("key"), ["key"], how)
    )
    assert "BroadcastHashJoin" in plan and ") Exchange" not in plan


def test_manual_review_queue_applies_limit_before_shuffle(spark, odd_dir, plan_of):
    assert "row_number(), 100, Partial" in plan_of(
        reports.manual_review_queue(spark, odd_dir)
    )

"""Data quality reports for source addresses and the accounts that submit them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import explode, expr, lit

from addressflow.cleaning.dedup import count_records_by_spelling, distinct_records
from addressflow.cleaning.steps import clean_addresses
from addressflow.functions.times import month_label
from addressflow.operators.ordered import ordered_scan, running_sum
from addressflow.operators.skew import spread_join
from addressflow.schemas import TEXT_FIELDS
from addressflow.session import materialize


def address_quality_report(raw: DataFrame, results: DataFrame) -> DataFrame:
    """Count rejected, pending, accepted and failed records by month and country, with subtotals."""
    records = raw.withColumn("received_month", month_label("received_at"))
    # Each address key has a single country, so it joins to its result at most once per month.
    per_address = (
        count_records_by_spelling(records, "received_month")
        .fillna({"country": "missing"})
        .groupBy("received_month", "country", "address_key")
        .agg(expr("sum(count) AS count"))
    )
    counts = (
        per_address.join(
            results.select("address_key", "outcome"), "address_key", "left"
        )
        .rollup("received_month", "country")
        .agg(
            expr("sum(count) AS n_records"),
            _count_records_where("address_key IS NULL", "n_rejected"),
            _count_records_where(
                "address_key IS NOT NULL AND outcome IS NULL", "n_pending"
            ),
            _count_records_where("outcome = 'accepted'", "n_accepted"),
            _count_records_where("outcome <> 'accepted'", "n_failed"),
            expr("count(DISTINCT address_key) AS n_addresses"),
        )
    )
    return counts.fillna("all").withColumn(
        "accepted_share", expr("n_accepted / n_records")
    )


def profile_address_fields(raw: DataFrame) -> DataFrame:
    """Profile each text field's cardinality and the effect of cleaning on its values."""
    values = distinct_records(raw).unpivot([], list(TEXT_FIELDS), "field_name", "typed")
    value_counts = values.groupBy("field_name", "typed").count()
    # Clean each distinct value once, using either the postcode rule or the general text rule.
    cleaned = clean_addresses(
        value_counts.selectExpr(
            "*",
            "if(field_name = 'postcode', typed, NULL) AS postcode",
            "if(field_name = 'postcode', NULL, typed) AS address_line",
        )
    ).selectExpr(
        "field_name", "typed", "coalesce(postcode, address_line) AS clean", "count"
    )
    all_fields = raw.sparkSession.range(1, numPartitions=1).select(
        explode(lit(list(TEXT_FIELDS))).alias("field_name"), lit(0).alias("count")
    )
    return (
        cleaned.unionByName(all_fields, allowMissingColumns=True)
        .groupBy("field_name")
        .agg(
            _count_records_where("typed IS NULL", "n_null"),
            _count_records_where(
                "typed IS NOT NULL AND clean IS NULL", "n_placeholder"
            ),
            _count_records_where("clean <> typed", "n_repaired"),
            _count_records_where("clean = typed", "n_untouched"),
            expr("count(typed) AS n_distinct_raw"),
            expr("count(DISTINCT clean) AS n_distinct_clean"),
            expr("max(length(typed)) AS max_length"),
        )
    )


def rank_accounts_by_bad_addresses(raw: DataFrame, results: DataFrame) -> DataFrame:
    """Rank accounts by their number of rejected or failed records; ties share a rank."""
    usage = materialize(
        count_records_by_spelling(
            raw.filter("account_id IS NOT NULL"), "account_id"
        ).select("account_id", "address_key", "reject_reason", "count")
    )
    failures = results.filter("outcome <> 'accepted'").select("address_key", "outcome")
    problem_counts = (
        spread_join(usage, failures, ["address_key"], "left")
        .groupBy("account_id", expr("coalesce(reject_reason, outcome) AS problem"))
        .agg(expr("sum(count) AS count"))
    )
    top_problem_sql = (
        "min_by(problem, struct(-count, problem)) FILTER (WHERE problem IS NOT NULL)"
    )
    accounts = materialize(
        problem_counts.groupBy("account_id")
        .agg(
            expr("sum(count) AS n_records"),
            _count_records_where("problem IS NOT NULL", "n_bad"),
            expr(f"{top_problem_sql} AS main_problem"),
        )
        .filter("n_bad > 0")
    )
    tie_counts = (
        accounts.groupBy("n_bad").count().withColumn("worst_first", expr("-n_bad"))
    )
    ranks = ordered_scan(tie_counts, [], ["worst_first"], reached=running_sum("count"))
    return spread_join(accounts, ranks, ["n_bad"]).selectExpr(
        "account_id",
        "n_records",
        "n_bad",
        "n_bad / n_records AS bad_share",
        "main_problem",
        "reached - count + 1 AS bad_rank",
    )


def _count_records_where(condition: str, alias: str) -> Column:
    return expr(f"sum(if({condition}, count, 0)) AS {alias}")

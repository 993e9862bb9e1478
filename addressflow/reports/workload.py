"""Reports that size and prioritize the lookup and manual review backlogs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from addressflow.cleaning.dedup import IS_VALID
from addressflow.cleaning.steps import prepare_addresses
from addressflow.functions.times import month_label
from addressflow.geocoding.results import IS_ACCEPTED, known_addresses, new_addresses
from addressflow.operators.ordered import group_sum, ordered_scan, running_sum
from addressflow.schemas import TEXT_FIELDS
from addressflow.session import materialize

# A theta sketch retains 2 ** SKETCH_BITS hashes: it is exact below that, and within 1% above.
SKETCH_BITS = 16
# Minimum retained hashes for a sketch difference to be within 5% at four standard errors.
MIN_SKETCH_SAMPLE = 6_400
_SKETCH_MERGE_GROUPS = 512


def plan_lookup_quota(
    addresses: DataFrame, results: DataFrame, per_day: int = 1000
) -> DataFrame:
    """Assign each backlog address a lookup day, most frequent first, with cumulative coverage."""
    backlog = materialize(
        new_addresses(addresses, results).selectExpr(
            "address_key", "n_records", "-n_records AS most_used_first"
        )
    )
    queue = ordered_scan(
        backlog,
        [],
        ["most_used_first", "address_key"],
        queue_no=running_sum("1"),
        covered=running_sum("n_records"),
        total=group_sum("n_records"),
    )
    return queue.selectExpr(
        "address_key",
        "n_records",
        "queue_no",
        f"(queue_no - 1) div {per_day} + 1 AS day_no",
        "covered / total AS covered_share",
    )


def manual_review_queue(
    addresses: DataFrame, results: DataFrame, max_per_country: int = 100
) -> DataFrame:
    """Return the top failed addresses per country by number of affected records."""
    failed = known_addresses(addresses, results.filter(f"NOT {IS_ACCEPTED}"))
    # Spark also applies the rank limit before the shuffle, so a large country does not cause skew.
    rank_sql = """row_number() OVER (
        PARTITION BY country ORDER BY n_records DESC, seen_at DESC NULLS LAST, address_key)"""
    return failed.selectExpr(
        "country",
        f"{rank_sql} AS queue_no",
        "address_key",
        "house_no",
        "street",
        "postcode",
        "city",
        "outcome",
        "n_records",
    ).filter(f"queue_no <= {max_per_country}")


def frequent_addresses(addresses: DataFrame, one_in_n: int = 1000) -> DataFrame:
    """Return addresses with at least ``1 / one_in_n`` of all valid records, using exact counts."""
    counts = materialize(
        addresses.selectExpr("address_key", "n_records AS est_records")
    )
    n_valid = counts.selectExpr("sum(est_records)").scalar()
    return counts.withColumn("n_valid", n_valid).filter(
        f"est_records * {one_in_n} >= n_valid"
    )


def estimate_distinct_addresses(raw: DataFrame, results: DataFrame) -> DataFrame:
    """Estimate distinct addresses and those with no stored result, per month and for ``all``.

    Builds theta sketches in a single scan without shuffling records. Falls back to joining the
    keys to the result table only if new addresses are too rare for an accurate sketch difference.
    """
    records = raw.select(
        month_label("received_at").alias("received_month"), *TEXT_FIELDS
    )
    keys = (
        prepare_addresses(records)
        .filter(IS_VALID)
        .select("received_month", "address_key")
    )
    stored = _key_sketches(
        results.selectExpr("'stored' AS received_month", "address_key")
    )
    stored_sketch = stored.filter("received_month = 'all'").select("sketch").scalar()
    estimates = materialize(
        _key_sketches(keys)
        .withColumn("stored", stored_sketch)
        .selectExpr(
            "received_month",
            "theta_sketch_estimate(sketch) AS est_addresses",
            "theta_sketch_estimate(theta_difference(sketch, stored)) AS est_new",
            "theta_sketch_estimate(stored) AS est_stored",
        )
    )
    sampling_rate = f"{2**SKETCH_BITS} / greatest(est_addresses, est_stored, 1)"
    is_undersampled = (
        f"{sampling_rate} < 1 AND {sampling_rate} * est_new < {MIN_SKETCH_SAMPLE}"
    )
    if estimates.filter(is_undersampled).isEmpty():
        return estimates.drop("est_stored")
    counts = _key_sketches(new_addresses(keys.distinct(), results)).selectExpr(
        "received_month", "theta_sketch_estimate(sketch) AS est_new"
    )
    return (
        estimates.drop("est_new", "est_stored")
        .join(counts, "received_month", "left")
        .fillna(0)
    )


def _key_sketches(keys: DataFrame) -> DataFrame:
    # Merge in two stages so that no single task receives a sketch from every partition.
    partial_sketches = (
        keys.withColumn(
            "merger", expr(f"spark_partition_id() % {_SKETCH_MERGE_GROUPS}")
        )
        .groupBy("received_month", "merger")
        .agg(expr(f"theta_sketch_agg(address_key, {SKETCH_BITS}) AS sketch"))
    )
    union_agg = expr(f"theta_union_agg(sketch, {SKETCH_BITS}) AS sketch")
    monthly_sketches = materialize(
        partial_sketches.groupBy("received_month").agg(union_agg)
    )
    return monthly_sketches.union(monthly_sketches.select(lit("all"), union_agg))

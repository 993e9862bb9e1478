"""Performance reports for the geocoding provider and the gazetteer matching rules."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, when

from addressflow.cleaning.dedup import IS_VALID, join_prepared_records
from addressflow.functions.geo import distance_m
from addressflow.geocoding.gazetteer import GazetteerGeocoder
from addressflow.geocoding.responses import IS_SETTLED, provider_outcomes, read_bodies
from addressflow.operators.ordered import exact_percentiles, ordered_scan, running_sum
from addressflow.operators.skew import spread_join
from addressflow.session import materialize


def provider_health_report(responses: DataFrame) -> DataFrame:
    """Report daily call counts by status, exact latency percentiles and longest failure streak."""
    calls = materialize(
        read_bodies(responses)
        .drop("body", "candidates")
        .distinct()
        .withColumn("call_date", expr("date(fetched_at)"))
    )
    volume = calls.groupBy("call_date").agg(
        expr("count(*) AS n_calls"),
        expr("count(DISTINCT address_key) AS n_addresses"),
        expr(f"count_if({IS_SETTLED}) AS n_settled"),
        *(
            expr(f"count_if(status = '{status}') AS n_{status}")
            for status in ("throttled", "error", "malformed")
        ),
    )
    latency = exact_percentiles(
        calls, ["call_date"], "latency_ms", {"p50_ms": 50, "p95_ms": 95}
    )
    # Gaps and islands: consecutive failures share the same running count of settled calls.
    sequenced = ordered_scan(
        calls.select("call_date", "fetched_at", "response_id", "status"),
        ["call_date"],
        ["fetched_at", "response_id"],
        run=running_sum(f"int({IS_SETTLED})"),
    )
    outages = (
        sequenced.groupBy("call_date", "run")
        .agg(expr(f"count_if(NOT {IS_SETTLED}) AS n_failures"))
        .groupBy("call_date")
        .agg(expr("max(n_failures) AS longest_failure_run"))
    )
    return volume.join(latency.drop("n_values"), "call_date", "left").join(
        outages, "call_date"
    )


def compare_geocoders(
    addresses: DataFrame,
    gazetteer: DataFrame,
    responses: DataFrame,
    tolerance_m: float = 50,
) -> DataFrame:
    """Count addresses by provider and gazetteer outcome, with distances where both accept."""
    provider_results = provider_outcomes(responses).selectExpr(
        "address_key", "outcome AS provider_outcome", "struct(lat, lon) AS paid"
    )
    queried = materialize(addresses.join(provider_results, "address_key"))
    both_accept = expr("provider_outcome = 'accepted' AND outcome = 'accepted'")
    return (
        queried.join(GazetteerGeocoder(gazetteer)(queried), "address_key")
        .withColumn(
            "gap_m", when(both_accept, distance_m("paid.lat", "paid.lon", "lat", "lon"))
        )
        .groupBy("provider_outcome", expr("outcome AS gazetteer_outcome"))
        .agg(
            expr("count(*) AS n_addresses"),
            expr("sum(n_records) AS n_records"),
            expr(f"sum(int(gap_m <= {tolerance_m})) AS n_close"),
            expr("avg(gap_m) AS mean_gap_m"),
        )
    )


def tune_fuzzy_threshold(
    labels: DataFrame, raw: DataFrame, gazetteer: DataFrame, max_distance: int = 5
) -> DataFrame:
    """Compute fuzzy-match precision and recall on manual labels for each edit distance limit."""
    labelled = labels.filter("is_match IS NOT NULL").select(
        "review_id", "source_id", "place_id", "is_match"
    )
    places = gazetteer.selectExpr("place_id", "struct(*) AS place")
    labelled_places = spread_join(labelled, places, ["place_id"])
    pairs = join_prepared_records(labelled_places, raw, gauge=labelled).filter(IS_VALID)
    in_block = """country = place.country AND city = place.city AND house_no = place.house_no
                  AND (postcode IS NULL OR postcode = place.postcode)"""
    edit_distance = (
        f"if({in_block}, levenshtein(street, place.street, {max_distance}), NULL)"
    )
    counts = pairs.groupBy(
        "is_match", expr(f"coalesce({edit_distance}, -1) AS edits")
    ).count()

    def build_confusion_matrix_sql(threshold: int) -> str:
        predicted = f"(edits BETWEEN 0 AND {threshold})"
        cells = {
            "true_pos": f"{predicted} AND is_match",
            "false_pos": f"{predicted} AND NOT is_match",
            "false_neg": f"NOT {predicted} AND is_match",
            "true_neg": f"NOT {predicted} AND NOT is_match",
        }
        sums = (
            f"coalesce(sum(if({cond}, count, 0)), 0) AS {name}"
            for name, cond in cells.items()
        )
        return f"struct({threshold} AS max_distance, {', '.join(sums)})"

    matrices = ", ".join(
        build_confusion_matrix_sql(limit) for limit in range(max_distance + 1)
    )
    return counts.selectExpr(f"inline(array({matrices}))").selectExpr(
        "*",
        "try_divide(true_pos, true_pos + false_pos) AS match_precision",
        "try_divide(true_pos, true_pos + false_neg) AS match_recall",
    )

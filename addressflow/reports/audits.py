"""Data quality audits of the gazetteer and stored tables. Valid places produce no findings."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    explode,
    expr,
    isnotnull,
    isnull,
    struct,
    when,
)

from addressflow.functions.geo import distance_m, usable_position, valid_position
from addressflow.geocoding.results import IS_ACCEPTED
from addressflow.operators.ordered import (
    group_sum,
    median_positions,
    ordered_scan,
    running_sum,
)
from addressflow.operators.skew import spread_join
from addressflow.schemas import ADDRESS_FIELDS

MATCH_LEVELS = ("address", "street", "locality")


def audit_final_table(
    final: DataFrame, results: DataFrame, max_shift_m: float = 100
) -> DataFrame:
    """Flag places that are unpublished, unsupported, out of range, moved or have duplicate text.

    A place is unsupported if it has no accepted results. It has moved if all its accepted results
    with valid coordinates are more than ``max_shift_m`` from the published position.
    """
    published = final.selectExpr("place_id", "struct(lat, lon) AS shown")
    accepted = results.filter(f"{IS_ACCEPTED} AND place_id IS NOT NULL").select(
        "address_key", "place_id", "lat", "lon"
    )
    published_is_valid = valid_position("shown.lat", "shown.lon")
    shift_m = when(
        published_is_valid & valid_position(),
        distance_m("lat", "lon", "shown.lat", "shown.lon"),
    )
    result_stats = (
        spread_join(accepted, published, ["place_id"], "left")
        .groupBy("place_id")
        .agg(expr("count(*) AS n_support"), F.min(shift_m).alias("gap_m"))
    )
    duplicates = _filter_duplicates(
        final.select("place_id", "formatted").dropna(), "formatted"
    )
    places = published.join(duplicates, "place_id", "left").join(
        result_stats, "place_id", "full"
    )
    checks = {
        "unpublished": isnull("shown"),
        "unsupported": isnull("n_support"),
        "bad_coordinates": isnotnull("shown") & ~published_is_valid,
        "moved": col("gap_m") > max_shift_m,
        "same_text": isnotnull("formatted"),
    }
    return places.select("place_id", _explode_findings(checks), "n_support").fillna(
        {"n_support": 0}
    )


def audit_gazetteer(
    gazetteer: DataFrame, max_spread_m: float = 2000, min_places: int = 5
) -> DataFrame:
    """Flag places with missing fields, unknown match levels, duplicate addresses or bad positions.

    A place is an outlier if it is more than ``max_spread_m`` from its postcode's median position
    and the postcode has at least ``min_places`` usable positions.
    """
    row_checks = {
        "incomplete": expr("city IS NULL OR country IS NULL"),
        "unknown_level": ~col("match_level").isin(*MATCH_LEVELS)
        | isnull("match_level"),
        "bad_coordinates": ~usable_position(),
    }
    addresses = gazetteer.select("place_id", struct(*ADDRESS_FIELDS).alias("address"))
    duplicates = _filter_duplicates(addresses, "address")

    keys = ["country", "postcode"]
    positions = (
        gazetteer.filter(usable_position())
        .select("place_id", *keys, "lat", "lon")
        .dropna()
    )
    medians = median_positions(positions, keys).filter(f"n_places >= {min_places}")
    outliers = spread_join(positions, medians, keys).filter(
        distance_m("lat", "lon", "median_lat", "median_lon") > max_spread_m
    )
    return (
        gazetteer.select("place_id", _explode_findings(row_checks))
        .unionByName(
            duplicates.selectExpr("place_id", "'duplicate_address' AS finding")
        )
        .unionByName(outliers.selectExpr("place_id", "'outlier' AS finding"))
    )


def sample_results_for_audit(results: DataFrame, percent: int = 2) -> DataFrame:
    """Return a deterministic sample of ``percent`` of the results, stratified by run and outcome.

    Each stratum contributes at least one row. The smallest keys are selected, which is unbiased
    because keys are hashes. The sample weights sum to the table's row count.
    """
    ranked = ordered_scan(
        results.select("address_key", "run_id", "outcome", "place_id"),
        ["run_id", "outcome"],
        ["address_key"],
        position=running_sum("1"),
        stratum_size=group_sum("1"),
    )
    sample_size = f"((stratum_size * {percent} + 99) div 100)"
    sample = ranked.filter(f"position <= {sample_size}").drop("position")
    return sample.withColumn("weight", expr(f"stratum_size / {sample_size}"))


def _filter_duplicates(df: DataFrame, column: str) -> DataFrame:
    """Return the rows whose ``column`` value occurs more than once."""
    duplicate_values = df.groupBy(column).count().filter("count > 1")
    return spread_join(df, duplicate_values, [column], "left_semi")


def _explode_findings(checks: Mapping[str, Column]) -> Column:
    findings = array_compact(
        array(*(when(check, name) for name, check in checks.items()))
    )
    return explode(findings).alias("finding")

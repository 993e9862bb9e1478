"""Classify geocoding results and look up addresses in the result table."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, when

from addressflow.cleaning.dedup import prepared_records
from addressflow.functions.address import address_key, with_address_key
from addressflow.functions.geo import valid_position
from addressflow.operators.incremental import (
    find_new_rows,
    is_small,
    prefilter_by_batch,
)
from addressflow.operators.skew import spread_join
from addressflow.schemas import ADDRESS_FIELDS
from addressflow.session import materialize

# Takes unique addresses and returns the outcome and place for each.
Geocoder = Callable[[DataFrame], DataFrame]

IS_ACCEPTED = "outcome = 'accepted'"
ACCEPTED_PLACE = tuple(
    f"if({IS_ACCEPTED}, {name}, NULL) AS {name}" for name in ("place_id", "lat", "lon")
)


def classify_results(
    best_results: DataFrame, levels: Sequence[str] = ("address",)
) -> DataFrame:
    """Add an ``outcome`` column that classifies each address's best result.

    A result is ``accepted`` if it has a single best place, valid coordinates and a match level in
    ``levels``. Every outcome except ``retry`` is final.
    """
    outcome = (
        when(expr("status NOT IN ('ok', 'no_match')"), "retry")
        .when(expr("status = 'no_match'"), "no_match")
        .when(expr("n_best > 1"), "ambiguous")
        .when(~valid_position(), "bad_coordinates")
        .when(col("match_level").isin(*levels), "accepted")
        .otherwise("low_precision")
    )
    return best_results.withColumn("outcome", outcome)


def known_addresses(addresses: DataFrame, results: DataFrame) -> DataFrame:
    """Return addresses already in the result table, with their ``outcome`` and ``run_id``."""
    return addresses.join(
        results.select("address_key", "outcome", "run_id"), "address_key"
    )


def new_addresses(addresses: DataFrame, results: DataFrame) -> DataFrame:
    """Return addresses not yet geocoded. Stored failures are excluded to avoid paying twice.

    If the input has no ``address_key`` column, it is added after the shuffle.
    """
    if "address_key" in addresses.columns:
        return find_new_rows(addresses, results, "address_key")
    stored_keys = results.select("address_key")
    if not is_small(stored_keys):
        addresses = materialize(addresses)
        stored_keys = prefilter_by_batch(
            stored_keys, with_address_key(addresses), ["address_key"]
        )
    return with_address_key(
        addresses.join(stored_keys, address_key() == col("address_key"), "left_anti")
    )


def dedup_places(results: DataFrame) -> DataFrame:
    """Deduplicate accepted places, keeping the smallest address key and adding ``n_addresses``."""
    return (
        results.filter(f"{IS_ACCEPTED} AND place_id IS NOT NULL")
        .groupBy("place_id")
        .agg(
            expr("min(struct(address_key, formatted, lat, lon)) AS first"),
            expr("count(*) AS n_addresses"),
        )
        .select("place_id", "first.*", "n_addresses")
    )


def located_addresses(results: DataFrame) -> DataFrame:
    """Return the key, place ID and position of each accepted result with valid coordinates."""
    located = results.filter(IS_ACCEPTED).filter(valid_position())
    return located.select("address_key", "place_id", "lat", "lon")


def with_geocode_results(prepared: DataFrame, geocoder: Geocoder) -> DataFrame:
    """Add geocoding results and a ``state`` (reject reason or outcome) to prepared records."""
    prepared = materialize(prepared)
    addresses = prepared.select("address_key", *ADDRESS_FIELDS).dropna(
        subset="address_key"
    )
    geocoded = spread_join(
        prepared, geocoder(addresses.distinct()), ["address_key"], "left"
    )
    return geocoded.withColumn("state", coalesce("reject_reason", "outcome"))


def geocode_source_records(raw: DataFrame, results: DataFrame) -> DataFrame:
    """Return each record with its stored coordinates, or a ``state`` explaining their absence."""
    records = prepared_records(raw, "account_id").select(
        "source_id", "account_id", "address_key", "reject_reason"
    )
    return spread_join(
        materialize(records), results, ["address_key"], "left"
    ).selectExpr(
        "source_id",
        "account_id",
        "address_key",
        "coalesce(reject_reason, outcome, 'pending') AS state",
        *ACCEPTED_PLACE,
    )

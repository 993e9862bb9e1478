"""Entry points that run each geocoding step on a dataset directory."""

from pyspark.sql import DataFrame, SparkSession

from addressflow.cleaning.dedup import dedup_addresses, distinct_addresses
from addressflow.geocoding import estimates, rescue, responses, results, suggestions
from addressflow.geocoding.adapters import recorded_provider
from addressflow.geocoding.gazetteer import GazetteerGeocoder
from addressflow.geocoding.provider import STAGED_CALLS, CallPolicy, ProviderGeocoder
from addressflow.schemas import PLACE_FIELDS
from addressflow.sources.dataset import read_table
from addressflow.sources.tables import create_scratch_table


def known_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the incoming addresses already in the result table, with their stored results."""
    addresses = dedup_addresses(read_table(spark, data_dir, "raw_addresses"))
    stored = read_table(spark, data_dir, "geocode_results")
    return results.known_addresses(addresses.drop("source_id", "seen_at"), stored)


def new_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the incoming addresses that still need geocoding."""
    addresses = dedup_addresses(read_table(spark, data_dir, "raw_addresses"))
    return results.new_addresses(
        addresses, read_table(spark, data_dir, "geocode_results")
    )


def build_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one URL-encoded provider query for each address that still needs geocoding."""
    stored = read_table(spark, data_dir, "geocode_results")
    return responses.build_requests(
        results.new_addresses(_addresses(spark, data_dir), stored)
    )


def geocode_provider(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the lookup job on all new addresses, replaying recorded provider responses."""
    geocoder = ProviderGeocoder(
        recorded_provider(read_table(spark, data_dir, "provider_responses")),
        create_scratch_table(spark, STAGED_CALLS),
        "lookup",
        CallPolicy.unlimited(spark),
    )
    return geocoder.look_up(build_requests(spark, data_dir))


def parse_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse response bodies into typed candidate rows, keeping at least one row per response."""
    return responses.parse_responses(read_table(spark, data_dir, "provider_responses"))


def best_candidate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best candidate and the tie count from each address's latest response."""
    latest = responses.latest_responses(
        read_table(spark, data_dir, "provider_responses")
    )
    return responses.best_candidate(latest)


def classify_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each provider result as valid and accurate, or give the reason it is not."""
    outcomes = responses.provider_outcomes(
        read_table(spark, data_dir, "provider_responses")
    )
    return outcomes.select("address_key", "outcome", *PLACE_FIELDS)


def dedup_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the spellings that the provider resolved to the same place into one row."""
    return results.dedup_places(classify_results(spark, data_dir))


def geocode_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every address with its exact gazetteer matches."""
    return _geocoder(spark, data_dir).exact_candidates(_addresses(spark, data_dir))


def geocode_fuzzy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fuzzy gazetteer matches for addresses with a misspelt street or no postcode."""
    return _geocoder(spark, data_dir).fuzzy_candidates(_addresses(spark, data_dir))


def geocode_with_gazetteer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one classified gazetteer result per address, using exact and then fuzzy matching."""
    return _geocoder(spark, data_dir)(_addresses(spark, data_dir))


def geocode_with_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geocode the rejected and unmatched records again after all applicable repairs."""
    return rescue.geocode_with_repairs(
        read_table(spark, data_dir, "raw_addresses"),
        read_table(spark, data_dir, "gazetteer"),
        read_table(spark, data_dir, "address_rules"),
    )


def geocode_with_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geocode each address at the most precise level available: house, street, postcode or city."""
    gazetteer = read_table(spark, data_dir, "gazetteer")
    return estimates.geocode_with_fallback(_addresses(spark, data_dir), gazetteer)


def interpolate_house_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate coordinates for house numbers not in the gazetteer from their neighbours."""
    gazetteer = read_table(spark, data_dir, "gazetteer")
    return estimates.interpolate_house_numbers(_addresses(spark, data_dir), gazetteer)


def suggest_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most similar known places for each unresolved address."""
    gazetteer = read_table(spark, data_dir, "gazetteer")
    return suggestions.suggest_places(_addresses(spark, data_dir), gazetteer)


def _addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_addresses(read_table(spark, data_dir, "raw_addresses"))


def _geocoder(spark: SparkSession, data_dir: str) -> GazetteerGeocoder:
    return GazetteerGeocoder(read_table(spark, data_dir, "gazetteer"))

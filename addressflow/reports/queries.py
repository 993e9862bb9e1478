"""Entry points that run each report against a dataset folder."""

from pyspark.sql import DataFrame, SparkSession

from addressflow.cleaning.dedup import dedup_addresses
from addressflow.reports import audits, geocoders, quality, workload
from addressflow.sources.dataset import read_table


def address_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected, pending, failed and geocoded records by month and country."""
    return quality.address_quality_report(
        read_table(spark, data_dir, "raw_addresses"),
        read_table(spark, data_dir, "geocode_results"),
    )


def profile_address_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each address field before and after cleaning to assess source data quality."""
    return quality.profile_address_fields(read_table(spark, data_dir, "raw_addresses"))


def rank_accounts_by_bad_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank accounts by unusable addresses submitted, so errors can be fixed at the source."""
    return quality.rank_accounts_by_bad_addresses(
        read_table(spark, data_dir, "raw_addresses"),
        read_table(spark, data_dir, "geocode_results"),
    )


def plan_lookup_quota(spark: SparkSession, data_dir: str) -> DataFrame:
    """Schedule the backlog within the provider's daily quota, most frequent addresses first."""
    results = read_table(spark, data_dir, "geocode_results")
    return workload.plan_lookup_quota(_read_unique_addresses(spark, data_dir), results)


def manual_review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 failed addresses per country by number of affected records."""
    results = read_table(spark, data_dir, "geocode_results")
    return workload.manual_review_queue(
        _read_unique_addresses(spark, data_dir), results
    )


def frequent_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find high-frequency addresses, where an incorrect geocode affects the most records."""
    return workload.frequent_addresses(_read_unique_addresses(spark, data_dir))


def estimate_distinct_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct addresses and paid lookups needed, per month and overall."""
    return workload.estimate_distinct_addresses(
        read_table(spark, data_dir, "raw_addresses"),
        read_table(spark, data_dir, "geocode_results"),
    )


def provider_health_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily provider volume, failures and latency to detect outages and throttling."""
    return geocoders.provider_health_report(
        read_table(spark, data_dir, "provider_responses")
    )


def compare_geocoders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare provider and gazetteer results to find paid lookups the gazetteer could replace."""
    return geocoders.compare_geocoders(
        _read_unique_addresses(spark, data_dir),
        read_table(spark, data_dir, "gazetteer"),
        read_table(spark, data_dir, "provider_responses"),
    )


def tune_fuzzy_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fuzzy-match precision and recall on manual labels for each edit distance limit."""
    return geocoders.tune_fuzzy_threshold(
        read_table(spark, data_dir, "match_reviews"),
        read_table(spark, data_dir, "raw_addresses"),
        read_table(spark, data_dir, "gazetteer"),
    )


def audit_final_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the final table for missing, orphaned, mislocated and duplicate places."""
    return audits.audit_final_table(
        read_table(spark, data_dir, "final_places"),
        read_table(spark, data_dir, "geocode_results"),
    )


def audit_gazetteer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report gazetteer data quality issues to fix before it is used for geocoding."""
    return audits.audit_gazetteer(read_table(spark, data_dir, "gazetteer"))


def sample_results_for_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a deterministic sample, stratified by run and outcome, for manual accuracy checks."""
    return audits.sample_results_for_audit(
        read_table(spark, data_dir, "geocode_results")
    )


def _read_unique_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    return dedup_addresses(read_table(spark, data_dir, "raw_addresses"))

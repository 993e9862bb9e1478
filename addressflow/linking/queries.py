"""Entry points that run the linking jobs on a dataset directory."""

from pyspark.sql import DataFrame, SparkSession

from addressflow.cleaning.dedup import dedup_addresses, distinct_addresses
from addressflow.linking import accounts, addresses, buildings, redirects
from addressflow.session import new_scratch_folder
from addressflow.sources.dataset import read_table


def cluster_address_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster addresses linked transitively by typos or missing postcodes, with one leader each."""
    raw_df = read_table(spark, data_dir, "raw_addresses")
    return addresses.cluster_address_variants(dedup_addresses(raw_df))


def group_addresses_by_building(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group addresses by building, weighing matching against conflicting evidence."""
    return buildings.group_by_building(
        read_table(spark, data_dir, "raw_addresses"),
        read_table(spark, data_dir, "gazetteer"),
        read_table(spark, data_dir, "match_reviews"),
        mapping_path=new_scratch_folder(spark),
        report_path=new_scratch_folder(spark),
    )


def similar_address_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate addresses by overall text similarity, allowing typos in any field."""
    raw_df = read_table(spark, data_dir, "raw_addresses")
    return addresses.similar_address_pairs(distinct_addresses(raw_df))


def link_accounts_by_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts by shared addresses to find duplicate and related customers."""
    return accounts.link_accounts_by_address(
        read_table(spark, data_dir, "raw_addresses")
    )


def account_address_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each account's address history as validity periods, ignoring formatting changes."""
    return accounts.account_address_history(
        read_table(spark, data_dir, "raw_addresses")
    )


def resolve_place_redirects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each merged place to its current ID so that stored IDs can be updated."""
    return redirects.resolve_place_redirects(
        read_table(spark, data_dir, "gazetteer_changes")
    )

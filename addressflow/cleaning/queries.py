"""Queries that run the cleaning steps and repairs on a dataset directory."""

from pyspark.sql import DataFrame, SparkSession

from addressflow.cleaning import dedup, lines, repairs, rules, steps
from addressflow.schemas import ADDRESS_FIELDS
from addressflow.sources.dataset import read_table


def clean_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize case, accents, punctuation, whitespace and placeholders in each record."""
    raw = read_table(spark, data_dir, "raw_addresses")
    return steps.clean_addresses(dedup.distinct_records(raw, "seen_at"))


def standardize_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the house number and expand the street type of each record."""
    records = dedup.prepared_records(read_table(spark, data_dir, "raw_addresses"))
    return records.select("source_id", *ADDRESS_FIELDS)


def key_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each valid record's address key, used for deduplication and storage."""
    records = dedup.prepared_records(read_table(spark, data_dir, "raw_addresses"))
    return records.filter(dedup.IS_VALID).select("source_id", "address_key")


def choose_display_spelling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the most frequent raw spelling of each address for display."""
    return dedup.most_common_spellings(read_table(spark, data_dir, "raw_addresses"))


def split_units_and_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract flat, suite and PO box numbers from address lines so the building can be matched."""
    return lines.split_units_and_boxes(read_table(spark, data_dir, "raw_addresses"))


def split_one_line_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse addresses entered in a single field into the five address fields."""
    return lines.split_one_line_addresses(
        read_table(spark, data_dir, "raw_addresses"),
        read_table(spark, data_dir, "gazetteer"),
    )


def repair_postcodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing or incorrect postcodes and suggest replacements from the gazetteer."""
    addresses = dedup.distinct_addresses(read_table(spark, data_dir, "raw_addresses"))
    return repairs.repair_postcodes(addresses, read_table(spark, data_dir, "gazetteer"))


def repair_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing, misspelt or conflicting cities and look up the expected city by postcode."""
    return repairs.repair_cities(
        read_table(spark, data_dir, "raw_addresses"),
        read_table(spark, data_dir, "gazetteer"),
    )


def repair_swapped_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records whose postcode and city are swapped and return the corrected values."""
    return repairs.repair_swapped_fields(
        read_table(spark, data_dir, "raw_addresses"),
        read_table(spark, data_dir, "gazetteer"),
    )


def mine_abbreviations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find street abbreviations in the source data and flag those already covered by a rule."""
    return rules.mine_abbreviations(
        dedup.distinct_addresses(read_table(spark, data_dir, "raw_addresses")),
        read_table(spark, data_dir, "gazetteer"),
        read_table(spark, data_dir, "address_rules"),
    )

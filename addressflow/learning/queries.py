"""Queries that train and apply the models on a dataset directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from addressflow.cleaning.dedup import dedup_addresses
from addressflow.geocoding import free_form, weighted
from addressflow.learning import countries, failures, matching, tagger
from addressflow.session import new_scratch_folder
from addressflow.sources.dataset import read_table

HELD_OUT_FROM = date(2025, 4, 1)


def learn_match_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every pair queued for review with a model trained on earlier clerk decisions."""
    return matching.score_matches(
        read_table(spark, data_dir, "match_reviews"),
        read_table(spark, data_dir, "raw_addresses"),
        read_table(spark, data_dir, "gazetteer"),
        HELD_OUT_FROM,
    )


def predict_lookup_failure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each address's geocoding failure risk, so it can be fixed before a paid lookup."""
    return failures.predict_lookup_failure(
        dedup_addresses(read_table(spark, data_dir, "raw_addresses")),
        read_table(spark, data_dir, "geocode_results"),
    )


def infer_missing_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each record's most likely country, to impute missing or unrecognised values."""
    return countries.infer_missing_country(
        read_table(spark, data_dir, "raw_addresses"),
        read_table(spark, data_dir, "gazetteer"),
    )


def learn_address_tagger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a tagger and label each word of each address line, for formats fixed rules miss."""
    return tagger.tag_address_lines(
        read_table(spark, data_dir, "raw_addresses"),
        read_table(spark, data_dir, "gazetteer"),
    )


def tag_clerk_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each word of the lines queued for review, training on earlier clerk labels."""
    return tagger.tag_clerk_lines(
        read_table(spark, data_dir, "tagged_lines"), HELD_OUT_FROM
    )


def geocode_free_form_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each line queued for review into fields and match it against the gazetteer."""
    geocoded = free_form.learn_and_geocode_lines(
        read_table(spark, data_dir, "tagged_lines"),
        read_table(spark, data_dir, "gazetteer"),
        HELD_OUT_FROM,
        model_path=new_scratch_folder(spark),
        rejected_path=new_scratch_folder(spark),
        report_path=new_scratch_folder(spark),
    )
    result_columns = ("outcome", "place_id", "lat", "lon")
    return geocoded.select("tagged_id", "held_out", *tagger.LABELS, *result_columns)


def learn_edit_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most likely place for each misspelt address using edit costs learnt from reviews."""
    return weighted.match_with_learnt_costs(
        read_table(spark, data_dir, "raw_addresses"),
        read_table(spark, data_dir, "gazetteer"),
        read_table(spark, data_dir, "match_reviews"),
        HELD_OUT_FROM,
        costs_path=new_scratch_folder(spark),
        report_path=new_scratch_folder(spark),
    )

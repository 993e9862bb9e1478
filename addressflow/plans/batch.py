"""Stateless batch jobs that fully rebuild their outputs from a source on each run."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import countDistinct

from addressflow import schemas
from addressflow.cleaning.dedup import IS_VALID, validated_records, dedup_with_rejects
from addressflow.geocoding.gazetteer import GazetteerGeocoder
from addressflow.geocoding.results import IS_ACCEPTED, geocode_source_records
from addressflow.operators.skew import spread_join
from addressflow.session import materialize
from addressflow.sources.dataset import read_addresses, read_with_schema
from addressflow.sources.exports import read_csv_exports, read_json_exports
from addressflow.sources.folders import publish
from addressflow.sources.tables import Table

GEOCODED_RECORDS = """
    source_id BIGINT, account_id BIGINT, address_key STRING, state STRING, place_id STRING,
    lat DOUBLE, lon DOUBLE"""
EXPORTED_PLACES = """
    place_id STRING, formatted STRING, country STRING, lat DOUBLE, lon DOUBLE,
    n_addresses BIGINT, n_sources BIGINT"""


def write_unique_addresses(
    spark: SparkSession, source_path: str, addresses_path: str, rejected_path: str
) -> DataFrame:
    """Clean the source, write deduplicated addresses and rejected records; return the addresses."""
    deduped = dedup_with_rejects(read_addresses(spark, source_path))
    Table(spark, rejected_path, schemas.REJECTED_RECORDS).replace(deduped.rejected)
    return Table(spark, addresses_path, schemas.UNIQUE_ADDRESSES).replace(
        deduped.addresses
    )


def quarantine_rejected(raw: DataFrame, rejected_path: str) -> DataFrame:
    """Write rejected records for manual review; return all records with reject reason and key."""
    validated = materialize(validated_records(raw))
    rejected_table = Table(raw.sparkSession, rejected_path, schemas.REJECTED_RECORDS)
    rejected_table.replace(validated.filter(f"NOT {IS_VALID}"))
    return validated


def write_geocoded_records(
    raw: DataFrame, results: DataFrame, output_path: str
) -> DataFrame:
    """Write every source record with its coordinates and return the written rows."""
    output_table = Table(raw.sparkSession, output_path, GEOCODED_RECORDS)
    return output_table.replace(geocode_source_records(raw, results))


def geocode_export_files(
    spark: SparkSession, input_dir: str, gazetteer_path: str, output_dir: str
) -> DataFrame:
    """Geocode a directory of CSV and JSON exports, then write and return the accepted places.

    Each run overwrites three Parquet datasets in the output directory: ``places`` (partitioned by
    country), ``rejected`` records and ``malformed`` lines. A source ID resent with different
    address text is counted under each variant.
    """
    geocoder = GazetteerGeocoder(
        read_with_schema(spark, gazetteer_path, schemas.GAZETTEER)
    )
    lines = read_csv_exports(spark, input_dir).union(
        read_json_exports(spark, input_dir)
    )
    publish(lines.select("file_name", "bad_line").dropna(), output_dir, "malformed")
    records = materialize(validated_records(lines.filter("bad_line IS NULL")))
    rejected = records.filter(f"NOT {IS_VALID}").drop("address_key", "address")
    publish(rejected, output_dir, "rejected")

    valid = records.filter(IS_VALID).select("source_id", "address_key", "address.*")
    accepted = geocoder(valid.drop("source_id").distinct()).filter(IS_ACCEPTED)
    # An address and its place always have the same country.
    places = (
        spread_join(
            valid.select("source_id", "address_key", "country"),
            accepted,
            ["address_key"],
        )
        .groupBy("place_id", "formatted", "country", "lat", "lon")
        .agg(
            countDistinct("address_key").alias("n_addresses"),
            countDistinct("source_id").alias("n_sources"),
        )
    )
    places_path = publish(places, output_dir, "places", partition_by=["country"])
    return (
        spark.read.schema(EXPORTED_PLACES).parquet(places_path).select(*places.columns)
    )

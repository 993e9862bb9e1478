"""Geocode addresses entered as a single free-form line."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from addressflow.cleaning.dedup import IS_VALID
from addressflow.cleaning.steps import prepare_addresses
from addressflow.geocoding.gazetteer import GazetteerGeocoder
from addressflow.geocoding.results import Geocoder, with_geocode_results
from addressflow.learning.line_reader import LineReader, whole_line_accuracy
from addressflow.session import materialize
from addressflow.sources.tables import Table

REJECTED_LINES = "tagged_id BIGINT, address_line STRING, reject_reason STRING"
LINE_REPORT = "n_judged BIGINT, n_right BIGINT, share_right DOUBLE"


def geocode_lines(
    lines: DataFrame, parser: LineReader, geocoder: Geocoder, rejected_path: str
) -> DataFrame:
    """Return the cleaned ``lines`` with parsed fields, ``outcome``, ``place_id`` and coordinates.

    The parsed fields are validated like a source record. If validation fails, the reject reason
    becomes the outcome and the raw line is written to ``rejected_path``.
    """
    parsed = parser.read(lines.withColumn("typed", col("address_line")))
    line_sql = "concat_ws(' ', house_no, street) AS address_line"
    records = parsed.selectExpr(
        "struct(*) AS line", line_sql, "postcode", "city", "country"
    )
    geocoded = materialize(with_geocode_results(prepare_addresses(records), geocoder))
    rejected = geocoded.filter(f"NOT {IS_VALID}")
    Table(lines.sparkSession, rejected_path, REJECTED_LINES).replace(
        rejected.selectExpr(
            "line.tagged_id", "line.typed AS address_line", "reject_reason"
        )
    )
    return geocoded.selectExpr(
        "line.*", "state AS outcome", "place_id", "lat", "lon"
    ).drop("typed")


def learn_and_geocode_lines(
    lines: DataFrame,
    gazetteer: DataFrame,
    held_out_from: date,
    model_path: str,
    rejected_path: str,
    report_path: str,
) -> DataFrame:
    """Train a parser on the lines queued before ``held_out_from``, then geocode all lines.

    Saves the parser for reuse and writes a report of its accuracy on the ``held_out`` lines.
    """
    spark = lines.sparkSession
    held_out = f"queued_at >= TIMESTAMP_NTZ '{held_out_from}' held_out"
    lines = lines.distinct().selectExpr("*", held_out)
    parser = LineReader.at(spark, model_path)
    parser.learn(lines.filter("NOT held_out"), gazetteer)
    geocoded = geocode_lines(lines, parser, GazetteerGeocoder(gazetteer), rejected_path)
    Table(spark, report_path, LINE_REPORT).replace(
        whole_line_accuracy(geocoded.filter("held_out"))
    )
    return geocoded

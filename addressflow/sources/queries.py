"""File import and export queries for a dataset folder. Output goes to the shared scratch folder."""

from pyspark.sql import DataFrame, SparkSession

from addressflow.session import new_scratch_folder
from addressflow.sources import exports, geojson
from addressflow.sources.dataset import read_table


def ingest_csv_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the archived CSV exports into the source schema, quarantining malformed lines."""
    lines = exports.read_csv_exports(spark, unpack_export_files(spark, data_dir))
    return exports.ingest_exports(
        lines, new_scratch_folder(spark), new_scratch_folder(spark)
    )


def ingest_json_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the archived JSON exports into the source schema, quarantining malformed lines."""
    lines = exports.read_json_exports(spark, unpack_export_files(spark, data_dir))
    return exports.ingest_exports(
        lines, new_scratch_folder(spark), new_scratch_folder(spark)
    )


def export_places_geojson(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the final table as tiled GeoJSON and read the files back."""
    places = read_table(spark, data_dir, "final_places")
    return geojson.read_geojson(
        spark, geojson.export_geojson(places, new_scratch_folder(spark))
    )


def unpack_export_files(spark: SparkSession, data_dir: str) -> str:
    """Unpack the files archived in the export_lines table to a new folder and return its path."""
    return exports.unpack_archive(
        read_table(spark, data_dir, "export_lines"), new_scratch_folder(spark)
    )

"""Export and read the final table as tiled, line-delimited GeoJSON."""

from pyspark.sql import DataFrame, SparkSession

from addressflow.functions.geo import valid_position
from addressflow.sources.folders import publish

_FEATURES = """
    id STRING,
    geometry STRUCT<coordinates ARRAY<DOUBLE>>,
    properties STRUCT<formatted STRING>,
    tile STRING"""


def export_geojson(places: DataFrame, path: str) -> str:
    """Write one Feature per line, partitioned by one-degree tile, and return the output folder.

    The output folder is always ``path/features``, and each export fully replaces it. Places
    without valid coordinates are skipped.
    """
    features = places.filter(valid_position()).selectExpr(
        "'Feature' AS type",
        "place_id AS id",
        "named_struct('type', 'Point', 'coordinates', array(lon, lat)) AS geometry",
        "struct(formatted) AS properties",
        "concat(string(floor(lat)), '_', string(floor(lon))) AS tile",
    )
    return publish(
        features, path, "features", ["tile"], format="json", ignoreNullFields="false"
    )


def read_geojson(spark: SparkSession, folder: str) -> DataFrame:
    """Read the places from a GeoJSON export, including the ``tile`` partition column."""
    features = spark.read.schema(_FEATURES).json(folder)
    return features.selectExpr(
        "id AS place_id",
        "tile",
        "properties.formatted",
        "geometry.coordinates[1] AS lat",
        "geometry.coordinates[0] AS lon",
    )

"""Read source tables with explicit schemas."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from addressflow import schemas
from addressflow.operators.skew import estimated_bytes, is_broadcastable
from addressflow.sources.folders import exists, is_versioned, list_active_folders
from addressflow.sources.partitions import Partitioning

# Load jobs create these tables, so they do not exist until a dataset's first load.
_LOAD_OUTPUT_TABLES = ("geocode_results", "final_places")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table stored as ``<name>.parquet`` in a dataset folder.

    Supports versioned tables. A result or final table that does not exist yet is read as empty.
    """
    schema = schemas.DATASET_TABLES[name]
    path = table_path(data_dir, name)
    if (
        name in _LOAD_OUTPUT_TABLES
        and not exists(spark, path)
        and exists(spark, data_dir)
    ):
        return create_empty_df(spark, schema)
    if is_versioned(spark, path):
        return read_versioned_table(spark, path, schema)
    return spark.read.schema(schema).parquet(path)


def read_versioned_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a versioned table, bucketed if it has usable buckets and is too large to broadcast."""
    folders = list_active_folders(spark, path)
    df = read_folders(spark, folders, schema)
    partitioning = Partitioning.of(folders)
    if (
        not partitioning
        or is_broadcastable(df)
        or partitioning.is_outgrown(estimated_bytes(df))
    ):
        return df
    return partitioning.read_buckets(spark, path, schema, folders)


def read_folders(spark: SparkSession, paths: Sequence[str], schema: str) -> DataFrame:
    """Read the Parquet files under ``paths``, or return an empty DataFrame if given no paths."""
    return (
        spark.read.schema(schema).parquet(*paths)
        if paths
        else create_empty_df(spark, schema)
    )


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    return spark.sql(f"SELECT inline(CAST(NULL AS ARRAY<STRUCT<{schema}>>)) LIMIT 0")


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in a dataset folder."""
    return f"{data_dir}/{name}.parquet"


def read_with_schema(
    spark: SparkSession,
    path: str,
    schema: str,
    mapping: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read plain Parquet or a versioned table with an explicit schema.

    ``mapping`` maps schema column names to source column names where they differ. Missing columns
    raise an error, since Spark would fill them with nulls and jobs would then reject every record.
    """
    paths = list_active_folders(spark, path) if is_versioned(spark, path) else [path]
    target_schema = StructType.fromDDL(schema)
    source_schema = to_source_schema(target_schema, mapping or {})
    require_columns(spark.read.parquet(*paths).columns, source_schema.names, path)
    return spark.read.schema(source_schema).parquet(*paths).toDF(*target_schema.names)


def read_addresses(
    spark: SparkSession, path: str, mapping: Mapping[str, str] | None = None
) -> DataFrame:
    """Read address records from Parquet; see ``exports`` and ``database`` for other sources."""
    return read_with_schema(spark, path, schemas.SOURCE_RECORDS, mapping)


def to_source_schema(layout: StructType, mapping: Mapping[str, str]) -> StructType:
    """Return the ``layout`` schema with fields renamed to their source names in ``mapping``."""
    return StructType(
        [StructField(mapping.get(f.name, f.name), f.dataType) for f in layout]
    )


def require_columns(
    available: Iterable[str], required: Iterable[str], source: str
) -> None:
    """Raise ``ValueError`` listing any ``required`` columns missing from ``source``."""
    available_lower = {name.lower() for name in available}
    missing = [name for name in required if name.lower() not in available_lower]
    if missing:
        raise ValueError(f"{source} lacks the columns {', '.join(missing)}")

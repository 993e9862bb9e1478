"""Ingest CSV and JSON Lines exports from the transport system.

Files are read as text and parsed with an explicit schema, so that large files can be split across
tasks and malformed lines are preserved verbatim.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    arrays_overlap,
    col,
    count,
    expr,
    from_csv,
    from_json,
    isnull,
    lit,
    min_by,
    split,
    when,
)

from addressflow.functions.text import STRICT_JSON, is_one_json_value
from addressflow.functions.times import parse_strict_timestamp
from addressflow.operators.rows import with_columns_once
from addressflow.schemas import SOURCE_RECORDS, TEXT_FIELDS
from addressflow.session import materialize
from addressflow.sources.dataset import require_columns
from addressflow.sources.tables import Table

EXPORTED_RECORDS = f"file_name STRING, {SOURCE_RECORDS}"
MALFORMED_LINES = "file_name STRING, bad_line STRING"
_SOURCE_COLUMNS = ("source_id", *TEXT_FIELDS, "seen_at")

CSV_MAPPING = {
    "source_id": "id",
    "address_line": "addr",
    "postcode": "zip",
    "city": "town",
    "country": "country",
    "seen_at": "seen",
}
CSV_HEADER = tuple(CSV_MAPPING.values())
_CSV_OPTIONS = {"escape": '"', "columnNameOfCorruptRecord": "_unreadable"}

JSON_SCHEMA = """
    id BIGINT,
    address STRUCT<line STRING, zip STRING, town STRING, country STRING>,
    seen STRING"""
JSON_MAPPING = {
    "source_id": "id",
    "address_line": "address.line",
    "postcode": "address.zip",
    "city": "address.town",
    "country": "address.country",
    "seen_at": "seen",
}


def read_csv_exports(
    spark: SparkSession,
    folder: str,
    header: Sequence[str] = CSV_HEADER,
    mapping: Mapping[str, str] = CSV_MAPPING,
) -> DataFrame:
    """Parse each line of the folder's ``.csv`` files into a source record or a ``bad_line``.

    ``header`` lists the expected CSV columns, and ``mapping`` maps record fields to those columns.
    Raises ``ValueError`` if a mapped column is not in ``header`` or a file starts with a different
    header. Other malformed lines are returned in ``bad_line`` without failing the job.
    """
    require_columns(header, mapping.values(), "the declared header")
    schema = ", ".join(f"`{name}` STRING" for name in (*header, "_unreadable"))
    fields = from_csv("line", schema, _CSV_OPTIONS)
    parsed = with_columns_once(_read_lines(spark, folder, ".csv"), {"parsed": fields})
    lines = materialize(_to_records(parsed, mapping))
    _check_headers(lines, header)
    return lines.filter(~col("bad_line").eqNullSafe(",".join(header))).drop("position")


def read_json_exports(
    spark: SparkSession,
    folder: str,
    schema: str = JSON_SCHEMA,
    mapping: Mapping[str, str] = JSON_MAPPING,
) -> DataFrame:
    """Parse each line of the folder's ``.jsonl`` files into a source record or a ``bad_line``."""
    fields = from_json("line", f"{schema}, _unreadable STRING", STRICT_JSON)
    parsed = with_columns_once(
        _read_lines(spark, folder, ".jsonl"),
        {"parsed": when(is_one_json_value("line"), fields)},
    )
    return materialize(_to_records(parsed, mapping).drop("position"))


def ingest_exports(
    lines: DataFrame, records_path: str, quarantine_path: str
) -> DataFrame:
    """Write valid records, quarantine malformed lines, and return the union of both tables."""
    spark = lines.sparkSession
    valid = Table(spark, records_path, EXPORTED_RECORDS).replace(
        lines.filter("bad_line IS NULL")
    )
    malformed = Table(spark, quarantine_path, MALFORMED_LINES).replace(
        lines.filter("bad_line IS NOT NULL")
    )
    return valid.unionByName(malformed, allowMissingColumns=True)


def unpack_archive(export_lines: DataFrame, folder: str) -> str:
    """Restore archived export lines to files in a new ``folder`` and return its path.

    Each file is written as a folder of part files in line order, so large files are written in
    parallel. The readers accept these partitioned folders as well as plain files.
    """
    ordered = export_lines.repartitionByRange(
        "file_name", "line_id"
    ).sortWithinPartitions("file_name", "line_id")
    ordered.select("file_name", "raw_line").write.partitionBy("file_name").text(folder)
    return folder


def _read_lines(spark: SparkSession, folder: str, suffix: str) -> DataFrame:
    lines = spark.read.text(folder, lineSep="\n")
    if "file_name" in lines.columns:
        lines = lines.filter(col("file_name").endswith(suffix))
    else:
        lines = lines.filter(col("_metadata.file_name").endswith(suffix)).withColumn(
            "file_name", expr("url_decode(replace(_metadata.file_name, '+', '%2B'))")
        )
    return lines.filter(r"value RLIKE r'\S'").selectExpr(
        "file_name",
        r"if(endswith(value, '\r'), left(value, length(value) - 1), value) AS line",
        """struct(_metadata.file_name, _metadata.file_block_start, monotonically_increasing_id())
           AS position""",
    )


def _check_headers(lines: DataFrame, header: Sequence[str]) -> None:
    """Raise ``ValueError`` if a file starts with a header that does not match ``header``.

    Headers are optional. A truncated header is allowed if the file contains valid records.
    """
    expected = ",".join(header)
    files = lines.groupBy("file_name").agg(
        min_by("bad_line", "position").alias("opening"),
        count("source_id").alias("n_records"),
    )
    has_header = arrays_overlap(split("opening", ","), lit(list(header)))
    is_truncated = lit(expected).startswith(col("opening")) & (col("n_records") > 0)
    if row := files.filter(
        has_header & ~is_truncated & (files.opening != expected)
    ).first():
        raise ValueError(
            f"{row.file_name} has the header '{row.opening}', not '{expected}'"
        )


def _to_records(parsed: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    mapped = parsed.select(
        "file_name",
        "line",
        "position",
        "parsed._unreadable",
        *(
            col(f"parsed.{source}").cast("string").alias(name)
            for name, source in mapping.items()
        ),
    )
    typed = mapped.withColumns(
        {
            "source_id": expr(
                r"if(source_id RLIKE r'^[-+]?[0-9]+\z', try_cast(source_id AS BIGINT), NULL)"
            ),
            "seen_at": parse_strict_timestamp("seen_at"),
            "undated": isnull("seen_at"),
        }
    )
    is_valid = "_unreadable IS NULL AND source_id IS NOT NULL AND (undated OR seen_at IS NOT NULL)"
    return typed.withColumn("readable", expr(is_valid)).selectExpr(
        "file_name",
        *(f"if(readable, {name}, NULL) AS {name}" for name in _SOURCE_COLUMNS),
        "if(readable, NULL, line) AS bad_line",
        "position",
    )

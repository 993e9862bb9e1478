"""Alerts for stops that are far from the geocode of their address record."""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, arrays_zip, col, expr, struct
from pyspark.sql.streaming import DataStreamWriter

from addressflow.cleaning.dedup import IS_VALID
from addressflow.cleaning.steps import prepare_addresses
from addressflow.functions.geo import distance_m, usable_position
from addressflow.geocoding.results import located_addresses
from addressflow.operators.incremental import prefilter_for_join
from addressflow.operators.skew import spread_join
from addressflow.session import materialize
from addressflow.sources.tables import Table
from addressflow.streaming.state import (
    deduplicate_stream,
    deduplicate_within_batches,
    with_optional_watermark,
    with_rocksdb_state_store,
)

_VISIT_COLUMNS = ("visit_id", "lat", "lon", "visited_at")


def alerts_table(spark: SparkSession, path: str) -> Table:
    """Return the sink table for ``alert_far_stops``."""
    schema = "visit_id BIGINT, source_id BIGINT, address_key STRING, distance_m DOUBLE"
    return Table(spark, path, schema)


def join_records_to_visits(
    records: DataFrame,
    visits: DataFrame,
    within_days: int = 3,
    max_delay: str | None = None,
    lanes: int | None = None,
) -> DataFrame:
    """Join valid records to usable visits made up to ``within_days`` after the record was entered.

    Either side of the stream-stream join may arrive first. By default state is kept indefinitely.
    A ``max_delay`` such as "30 days" bounds the state, and rows later than that may be dropped.

    Each record is stored once, and its visits that arrive together are grouped into one row per
    hour, which limits the rows a hot key sends to its task. With ``lanes``, visits are instead
    salted by id into that many buckets, and every record is replicated to each bucket.
    This setting must not change for the lifetime of a checkpoint.
    """
    valid_records = (
        prepare_addresses(records.filter("seen_at IS NOT NULL"))
        .filter(IS_VALID)
        .selectExpr("source_id AS record_id", "address_key", "seen_at")
    )
    valid_records = deduplicate_stream(valid_records, "record_id", "seen_at", max_delay)
    stops = deduplicate_within_batches(
        with_rocksdb_state_store(visits).filter(usable_position()).drop("trip_id")
    )
    join_condition = "source_id = record_id"
    if lanes:
        valid_records = valid_records.withColumn(
            "record_lane", expr(f"explode(sequence(0, {lanes - 1}))")
        )
        stops = stops.withColumn("visits", array(struct(*_VISIT_COLUMNS)))
        join_condition += f" AND pmod(hash(visit_id), {lanes}) = record_lane"
    else:
        stops = _group_visits_by_hour(stops)
    stops = with_optional_watermark(stops, "visited_at", max_delay)
    if max_delay is not None:
        # The time range lets Spark evict state. An extra day on each side covers clock changes.
        join_condition += f"""
            AND visited_at_mark >= seen_at_mark - INTERVAL 1 DAY
            AND visited_at_mark <= seen_at_mark + INTERVAL {within_days + 1} DAYS"""
    return (
        stops.join(valid_records, expr(join_condition))
        .selectExpr("source_id", "address_key", "seen_at", "inline(visits)")
        .filter(
            f"visited_at BETWEEN seen_at AND seen_at + INTERVAL {24 * within_days} HOURS"
        )
        .selectExpr(
            "visit_id", "source_id", "address_key", "struct(lat, lon) AS device"
        )
    )


def alert_far_stops(
    matched_visits: DataFrame,
    results: DataFrame,
    alerts: Table,
    max_distance_m: float = 500,
) -> DataStreamWriter:
    """Append an alert for each ``join_records_to_visits`` row that is too far from its geocode."""

    def write_alerts(batch: DataFrame, _batch_id: int) -> None:
        stops = materialize(batch.distinct())
        filtered_results, stops = prefilter_for_join(results, stops, ["address_key"])
        distances = spread_join(
            stops, located_addresses(filtered_results), ["address_key"]
        ).withColumn("distance_m", distance_m("device.lat", "device.lon", "lat", "lon"))
        alerts.insert_absent(
            distances.filter(col("distance_m") > max_distance_m), "visit_id"
        )

    return matched_visits.writeStream.foreachBatch(write_alerts)


def _group_visits_by_hour(stops: DataFrame) -> DataFrame:
    """Group ``visits`` by record and hour per Arrow batch; ``visited_at`` is the latest time."""
    stops = stops.select("source_id", *_VISIT_COLUMNS).dropna(
        subset=["source_id", "visited_at"]
    )
    list_cols = (array(name).alias(f"{name}_list") for name in _VISIT_COLUMNS)
    schema = stops.select(
        "source_id", col("visited_at").alias("visited_at_max"), *list_cols
    ).schema

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hour = pc.floor_temporal(batch["visited_at"], unit="hour")
            table = pa.table(batch).append_column("hour", hour)
            groups = table.group_by(["source_id", "hour"], use_threads=False)
            aggregated = groups.aggregate(
                [("visited_at", "max"), *((name, "list") for name in _VISIT_COLUMNS)]
            )
            yield from aggregated.select(schema.names).to_batches()

    visits = arrays_zip(*(col(f"{name}_list").alias(name) for name in _VISIT_COLUMNS))
    return stops.mapInArrow(aggregate_batches, schema.toNullable()).select(
        "source_id", col("visited_at_max").alias("visited_at"), visits.alias("visits")
    )

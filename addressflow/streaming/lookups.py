"""Lookup status tracking from a stream of provider responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import DataStreamWriter

from addressflow.geocoding.responses import IS_SETTLED, read_bodies
from addressflow.operators.incremental import prefilter_for_join
from addressflow.operators.skew import spread_join
from addressflow.session import materialize
from addressflow.sources.tables import Table, UpsertTable


def call_log_table(spark: SparkSession, path: str) -> Table:
    """Return the ``track_lookup_status`` call log: one row per call, without the response body."""
    schema = "response_id BIGINT, address_key STRING, fetched_at TIMESTAMP_NTZ, settles BOOLEAN"
    return Table(spark, path, schema)


def status_table(spark: SparkSession, path: str) -> UpsertTable:
    """Return the sink table for ``track_lookup_status``, with ``n_calls`` as the row version."""
    schema = """
        address_key STRING, n_calls BIGINT, first_call_at TIMESTAMP_NTZ, settled_at TIMESTAMP_NTZ,
        n_failures BIGINT, state STRING"""
    return UpsertTable(spark, path, schema, ("address_key",), ("n_calls",))


def track_lookup_status(
    responses: DataFrame,
    call_log: Table,
    status: UpsertTable,
    stuck_after_calls: int = 3,
) -> DataStreamWriter:
    """Track whether each address's lookup has settled and how many calls failed before it did.

    A late response can move ``settled_at`` earlier, which changes which failures count. The
    addresses in each batch are therefore re-aggregated from the call log; a per-address state row
    would have to store every failure for that address.
    """

    def update_status(batch: DataFrame, _batch_id: int) -> None:
        calls = materialize(
            read_bodies(batch)
            .selectExpr(
                "response_id", "address_key", "fetched_at", f"{IS_SETTLED} AS settles"
            )
            .distinct()
        )
        batch_keys = calls.select("address_key").distinct()
        logged_calls, batch_keys = prefilter_for_join(
            call_log.read(), batch_keys, ["address_key"]
        )
        history = materialize(
            spread_join(logged_calls, batch_keys, ["address_key"], "left_semi")
        )
        new_calls = call_log.append(calls.join(history, "response_id", "left_anti"))
        status.upsert(
            _summarize_calls(history.unionByName(new_calls), stuck_after_calls)
        )

    return responses.writeStream.foreachBatch(update_status)


def _summarize_calls(calls: DataFrame, stuck_after_calls: int) -> DataFrame:
    settled_times = (
        calls.filter("settles")
        .groupBy("address_key")
        .agg(expr("min(fetched_at) AS settled_at"))
    )
    state_sql = f"""
        CASE WHEN settled_at IS NOT NULL THEN 'settled'
             WHEN n_calls >= {stuck_after_calls} THEN 'stuck'
             ELSE 'waiting'
        END"""
    return (
        spread_join(calls, settled_times, ["address_key"], "left")
        .groupBy("address_key", "settled_at")
        .agg(
            expr("count(*) AS n_calls"),
            expr("min(fetched_at) AS first_call_at"),
            expr(
                "count_if(settled_at IS NULL OR fetched_at < settled_at) AS n_failures"
            ),
        )
        .withColumn("state", expr(state_sql))
    )

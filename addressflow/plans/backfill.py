"""Backfill the tables from the full history, one load per month."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, date_format, expr, lit

from addressflow.cleaning.dedup import DedupResult
from addressflow.geocoding.results import IS_ACCEPTED, Geocoder
from addressflow.plans.load import LoadTables, publish_run, settle_addresses
from addressflow.schemas import TEXT_FIELDS
from addressflow.session import stage
from addressflow.sources.tables import Table

LEDGER = """
    run_id STRING, n_records BIGINT, n_rejected BIGINT, n_addresses BIGINT, n_known BIGINT,
    n_looked_up BIGINT, n_accepted BIGINT, n_places_added BIGINT"""


def backfill_monthly(
    raw: DataFrame, geocoder: Geocoder, tables: LoadTables, ledger_path: str
) -> DataFrame:
    """Load each ``received_at`` month missing from the ledger, oldest first, and return the ledger.

    A month is recorded only after its run completes, so an interrupted backfill resumes from the
    first incomplete month. The source is scanned once and staged partitioned by month, since
    filtering on the timestamp alone would require a full scan for every month.
    """
    ledger = Table(raw.sparkSession, ledger_path, LEDGER)
    completed = [run_id for (run_id,) in ledger.read().select("run_id").collect()]
    month = date_format("received_at", "yyyy-MM").alias("month")
    pending = raw.select("source_id", *TEXT_FIELDS, "seen_at", month).filter(
        ~month.isin(completed)
    )
    history = stage(pending, partition_by=["month"])
    for (run_id,) in sorted(history.select("month").distinct().collect()):
        source = settle_addresses(
            history.filter(history.month == run_id), geocoder, tables, run_id
        )
        publish_run(tables.results, tables.final, run_id)
        ledger.append(_ledger_row(source, tables, run_id))
    return ledger.read()


def _ledger_row(source: DedupResult, tables: LoadTables, run_id: str) -> DataFrame:
    """Compute run metrics from the stored tables, so work before an interruption is included."""
    run_filter = col("run_id") == run_id
    metric_dfs = [
        source.rejected.selectExpr("1 AS n_records", "1 AS n_rejected"),
        tables.results.read()
        .filter(run_filter)
        .selectExpr("1 AS n_looked_up", f"int({IS_ACCEPTED}) AS n_accepted"),
        tables.final.read().filter(run_filter).selectExpr("1 AS n_places_added"),
    ]
    counts = source.addresses.selectExpr("n_records", "1 AS n_addresses")
    for metric_df in metric_dfs:
        counts = counts.unionByName(metric_df, allowMissingColumns=True)
    totals = counts.selectExpr(
        *(f"coalesce(sum({name}), 0) AS {name}" for name in counts.columns)
    )
    return totals.withColumns(
        {"run_id": lit(run_id), "n_known": expr("n_addresses - n_looked_up")}
    )

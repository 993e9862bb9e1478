"""Streaming load that geocodes through a provider and automatically retries failed lookups.

Each micro-batch calls the provider once per address and writes a retry ticket for each failure.
Tickets are read back as a second streaming source and held in keyed state until a timeout emits
them into a later batch. The state therefore holds only pending retries, one row per address, even
for hot keys. It is restored from the checkpoint after a restart.

The staging table is the source of truth for paid calls. An address is looked up only if its
ticket's call count matches its staged calls, or if it has neither. Duplicate records, duplicate
tickets and replayed batches therefore trigger no extra calls, and an address that has exhausted its
retries is not tried again until ``retry_failed_lookups`` is run.
"""

import time
from collections.abc import Iterator
from dataclasses import dataclass, replace

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from addressflow.cleaning.dedup import dedup_with_rejects
from addressflow.geocoding.provider import ProviderGeocoder
from addressflow.geocoding.responses import IS_SETTLED, build_requests
from addressflow.geocoding.results import IS_ACCEPTED, Geocoder, new_addresses
from addressflow.plans.load import LoadTables, publish_pending, record_results
from addressflow.session import materialize
from addressflow.sources.dataset import create_empty_df
from addressflow.sources.tables import Table

GIVEN_UP = "address_key STRING, query STRING, n_calls INT, status STRING"
_HELD = "n_calls INT, due_ms BIGINT, query STRING"
_TICKETS = f"address_key STRING, {_HELD}"


@dataclass(frozen=True)
class RetryingLoad:
    """A streaming load into ``tables`` that uses the geocoder's ``run_id``.

    The geocoder's policy sets the rate limit, the backoff and the ``max_calls`` after which an
    address goes to the ``given_up`` dead-letter table. A new checkpoint requires a new ``run_id``.

    An optional ``free`` geocoder, such as a gazetteer, is tried first and must use the provider's
    place ids. Its accepted results are published in the same batch without a provider call, even
    during a provider outage.
    """

    geocoder: ProviderGeocoder
    tables: LoadTables
    given_up: Table
    free: Geocoder | None = None

    def start(
        self, records: DataFrame, checkpoint: str, every_s: float = 10.0
    ) -> StreamingQuery:
        """Start the query, triggering a batch every ``every_s`` seconds even without new input."""
        spark = records.sparkSession
        tickets_folder = f"{checkpoint}/tickets"
        # After a restart, Spark checks timeouts only once input arrives. An empty file is enough.
        create_empty_df(spark, _TICKETS).write.parquet(tickets_folder, mode="append")
        tickets_by_address = (
            spark.readStream.schema(_TICKETS)
            .parquet(tickets_folder)
            .groupBy("address_key")
        )
        due_tickets = tickets_by_address.applyInPandasWithState(
            _hold_until_due,
            _TICKETS,
            _HELD,
            "append",
            GroupStateTimeout.ProcessingTimeTimeout,
        )
        return (
            records.selectExpr("struct(*) AS record")
            .unionByName(
                due_tickets.selectExpr("struct(*) AS ticket"), allowMissingColumns=True
            )
            .writeStream.foreachBatch(
                lambda batch, batch_id: self._load(batch, batch_id, tickets_folder)
            )
            .option("checkpointLocation", f"{checkpoint}/progress")
            .trigger(processingTime=f"{round(1000 * every_s)} milliseconds")
            .start()
        )

    def drain(self, records: DataFrame, checkpoint: str, every_s: float = 1.0) -> None:
        """Run until all available input is loaded and no retries are pending, then stop."""
        query = self.start(records, checkpoint, every_s)
        first_progress = None
        try:
            while not query.awaitTermination(0.1):
                progress = query.lastProgress
                first_progress = first_progress or progress
                # The first batch may replay an idle batch while newer files are still unread.
                if (
                    first_progress
                    and progress.batchId > first_progress.batchId
                    and _is_idle(progress)
                ):
                    break
        finally:
            query.stop()

    def _load(self, batch: DataFrame, batch_id: int, tickets_folder: str) -> None:
        results = self.tables.results
        final = self.tables.final
        run_id = self.geocoder.run_id
        if (requests := self._wanted(materialize(batch))) is None:
            if batch_id == 0:
                publish_pending(results, final, run_id)
            return
        attempts = self._call_once(new_addresses(requests, results.read()), batch_id)
        retry_statuses = {
            status for (status,) in attempts.select("fate").distinct().collect()
        }
        if "settled" in retry_statuses:
            record_results(self.geocoder.judge(attempts), results, run_id)
        if "given_up" in retry_statuses:
            self.given_up.insert_absent(
                attempts.where("fate = 'given_up'"), "address_key"
            )
        if "pending" in retry_statuses:
            tickets = self._tickets(attempts.where("fate = 'pending'"))
            tickets.write.parquet(tickets_folder, mode="append")
        # Publishing from stored results also recovers a batch interrupted before it published.
        publish_pending(results, final, run_id)

    def _wanted(self, batch: DataFrame) -> DataFrame | None:
        """Store rejects and free results; return the batch's requests with ``n_calls`` so far."""
        n_records, n_tickets = batch.agg(count("record"), count("ticket")).first()
        if not n_records + n_tickets:
            return None
        requests = batch.where("ticket IS NOT NULL").select("ticket.*").drop("due_ms")
        if n_records:
            source = dedup_with_rejects(
                batch.where("record IS NOT NULL").select("record.*")
            )
            self.tables.rejected.insert_absent(source.rejected, "source_id")
            addresses = source.addresses
            if self.free:
                addresses = materialize(
                    new_addresses(addresses, self.tables.results.read())
                )
                self._settle_for_free(addresses)
            new_requests = build_requests(addresses).withColumn("n_calls", lit(0))
            grouped_requests = requests.unionByName(new_requests).groupBy(
                "address_key", "query"
            )
            requests = materialize(
                grouped_requests.agg(F.max("n_calls").alias("n_calls"))
            )
        return requests

    def _settle_for_free(self, addresses: DataFrame) -> None:
        accepted = self.free(addresses).where(IS_ACCEPTED)
        record_results(accepted, self.tables.results, self.geocoder.run_id)

    def _call_once(self, requests: DataFrame, batch_id: int) -> DataFrame:
        """Send due requests; return the responses with ``n_calls`` and retry status (``fate``)."""
        policy = self.geocoder.policy
        run_prefix = f"{self.geocoder.run_id}/"
        batch_run_id = f"{run_prefix}{batch_id}"
        requests = materialize(requests)
        prior_call_counts = (
            self.geocoder.staged_calls(requests)
            .where(
                col("run_id").startswith(run_prefix) & (col("run_id") != batch_run_id)
            )
            .groupBy("address_key")
            .count()
        )
        due_requests = requests.join(prior_call_counts, "address_key", "left").where(
            "n_calls = coalesce(count, 0)"
        )
        single_call_geocoder = replace(
            self.geocoder, run_id=batch_run_id, policy=replace(policy, max_calls=1)
        )
        responses = single_call_geocoder.look_up(
            due_requests.select("address_key", "query")
        ).drop("n_calls")
        retry_status_sql = f"""
            CASE WHEN {IS_SETTLED} THEN 'settled'
                 WHEN n_calls < {policy.max_calls} THEN 'pending'
                 ELSE 'given_up'
            END"""
        attempts = responses.join(requests, "address_key").withColumn(
            "n_calls", col("n_calls") + 1
        )
        return materialize(attempts.withColumn("fate", expr(retry_status_sql)))

    def _tickets(self, pending: DataFrame) -> DataFrame:
        policy, now = self.geocoder.policy, time.time()
        retry_times_ms = [
            round(1000 * (now + policy.wait_before(n + 1)))
            for n in range(policy.max_calls)
        ]
        due_ms = lit(retry_times_ms)[col("n_calls")].alias("due_ms")
        return pending.select("address_key", "n_calls", due_ms, "query")


def _hold_until_due(
    key: tuple[str], arrived: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Keep an address's latest retry ticket in state and emit it when it is due."""
    tickets = [state.get] if state.exists else []
    for pdf in () if state.hasTimedOut else arrived:
        tickets += zip(pdf["n_calls"], pdf["due_ms"], pdf["query"])
    latest_ticket = _, due_ms, _ = max(tickets)
    if (wait_ms := due_ms - state.getCurrentProcessingTimeMs()) > 0:
        state.update(latest_ticket)
        state.setTimeoutDuration(wait_ms)
    else:
        state.remove()
        yield pd.DataFrame(
            [(*key, *latest_ticket)],
            columns=["address_key", "n_calls", "due_ms", "query"],
        )


def _is_idle(progress: StreamingQueryProgress) -> bool:
    """Return whether a batch read no files, emitted no tickets and left none pending."""
    has_input = any(
        source.startOffset != source.endOffset for source in progress.sources
    )
    return not has_input and not any(
        op.numRowsTotal or op.numRowsRemoved for op in progress.stateOperators
    )

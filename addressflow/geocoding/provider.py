"""The lookup job: paid provider calls with rate limiting, retries and staging.

A lazy plan would repeat its calls on every action, so calls are triggered only by writes to a
staging table, and everything downstream reads that table. A task that Spark retries after losing
an executor still repeats its calls. Keep speculative execution disabled.
"""

import math
import sys
import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from http import HTTPStatus
from typing import Self

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, expr, lit

from addressflow.geocoding.adapters import (
    ERROR_BODY,
    Provider,
    ProviderResponse,
    Request,
)
from addressflow.geocoding.layout import DEFAULT_LAYOUT, REFUSED, ResponseLayout
from addressflow.geocoding.pacing import TokenBucket, call_with_rate_limit
from addressflow.geocoding.responses import (
    IS_SETTLED,
    best_candidate,
    build_requests,
    read_bodies,
)
from addressflow.geocoding.results import classify_results
from addressflow.operators.incremental import prefilter_by_batch
from addressflow.session import materialize, stage
from addressflow.sources.tables import Table

# ``call_no`` counts an address's calls across all runs, and ``attempt`` within one run. Neither
# counts calls that were ``refused`` because the credential was rejected.
STAGED_CALLS = """
    address_key STRING, query STRING, call_no BIGINT, run_id STRING, attempt INT, body STRING,
    http_status INT, refused BOOLEAN"""

_ASKED = "address_key STRING, query STRING, call_no BIGINT"
_ANSWERED = pa.struct(
    {"body": pa.string(), "http_status": pa.int32(), "refused": pa.bool_()}
)
_REFUSALS = (HTTPStatus.UNAUTHORIZED, HTTPStatus.FORBIDDEN)


@dataclass(frozen=True)
class CallPolicy:
    """Rate limit, concurrency and retry settings for provider calls.

    ``max_qps`` is shared by all ``workers``, each making up to ``max_in_flight`` concurrent calls.
    The rate is reached as long as latency stays below ``workers * max_in_flight / max_qps``
    seconds. A throttled worker lowers its rate and honors Retry-After, up to ``max_pause_s``.

    Each address gets up to ``max_calls`` attempts per run, with exponential backoff that starts at
    ``first_wait_s`` and grows by a factor of ``wait_growth``. Responses are staged about every
    ``calls_per_commit`` calls, which limits how many are lost if the run is interrupted.
    """

    max_qps: float = 50.0
    workers: int = 8
    max_calls: int = 3
    first_wait_s: float = 2.0
    wait_growth: float = 2.0
    calls_per_commit: int = 100_000
    max_in_flight: int = 32
    max_pause_s: float = 300.0

    def __post_init__(self) -> None:
        for name in (
            "max_qps",
            "workers",
            "max_calls",
            "calls_per_commit",
            "max_in_flight",
        ):
            if getattr(self, name) <= 0:
                raise ValueError(f"{name} must be positive")

    @classmethod
    def unlimited(cls, spark: SparkSession) -> Self:
        """Return a policy with no rate limit or backoff, for free providers such as recordings."""
        workers = spark.sparkContext.defaultParallelism
        return cls(
            math.inf,
            workers,
            first_wait_s=0,
            calls_per_commit=sys.maxsize,
            max_in_flight=1,
        )

    def wait_before(self, attempt: int) -> float:
        """Return the backoff delay in seconds before the given attempt, counted from 1."""
        return (
            0.0
            if attempt == 1
            else self.first_wait_s * self.wait_growth ** (attempt - 2)
        )


@dataclass(frozen=True)
class ProviderGeocoder:
    """Geocodes unique addresses through a provider, storing every response in ``staging``.

    Runs that share a staging table never resend an address that has a terminal response. Restarting
    with the same ``run_id`` resumes the run; a new run resets the attempt counts. Bodies are staged
    raw and parsed with ``layout`` on read, so fixing a layout requires no new calls. A rejected
    credential raises ``PermissionError`` once all responses received so far are staged, and does
    not count as an attempt.
    """

    provider: Provider
    staging: Table
    run_id: str
    policy: CallPolicy = CallPolicy()
    layout: ResponseLayout = DEFAULT_LAYOUT

    def __call__(self, addresses: DataFrame) -> DataFrame:
        """Return one classified result per address."""
        return self.judge(self.look_up(build_requests(addresses)))

    def judge(self, responses: DataFrame) -> DataFrame:
        """Return the outcome and place for each row produced by ``look_up``."""
        masked = responses.withColumn("body", expr(f"if({IS_SETTLED}, body, NULL)"))
        return classify_results(best_candidate(masked, layout=self.layout))

    def look_up(self, requests: DataFrame) -> DataFrame:
        """Send the requests; return each one's ``n_calls`` in this run, last status and body.

        The staging table is read once. After that, progress is updated from newly appended rows.
        """
        progress = materialize(self._staged_progress(materialize(requests)))
        for attempt in range(1, self.policy.max_calls + 1):
            is_due = expr(f"({IS_SETTLED}) IS NOT TRUE AND attempt < {attempt}")
            due = progress.filter(is_due).selectExpr(
                "address_key", "query", "call_no + 1 call_no"
            )
            if n_due := due.count():
                time.sleep(self.policy.wait_before(attempt))
                progress = progress.filter(~is_due)
                ready = self.provider.prepare(due)
                for part in _split_requests(
                    ready, math.ceil(n_due / self.policy.calls_per_commit)
                ):
                    staged = self.staging.append(self._call(part, attempt))
                    if not staged.filter("refused").isEmpty():
                        raise PermissionError("the provider refused the credential")
                    progress = progress.union(
                        self._with_status(staged)[progress.columns]
                    )
                progress = materialize(progress)
        return progress.selectExpr(
            "address_key", "attempt AS n_calls", "status", "body"
        )

    def staged_calls(self, requests: DataFrame) -> DataFrame:
        """Return the staged calls for ``requests``, excluding refused calls.

        The result may include other addresses. ``requests`` is evaluated more than once.
        """
        return prefilter_by_batch(
            self.staging.read(), requests, ["address_key"]
        ).filter("refused IS NOT TRUE")

    def _with_status(self, calls: DataFrame) -> DataFrame:
        """Add ``status``. Only HTTP 429 and 5xx override the body, as a 404 can mean no match."""
        status = """
            CASE WHEN http_status = 429 THEN 'throttled'
                 WHEN http_status >= 500 THEN 'error'
                 ELSE status
            END"""
        return read_bodies(calls, self.layout).withColumn("status", expr(status))

    def _staged_progress(self, requests: DataFrame) -> DataFrame:
        """Return each request's call counts and its terminal response, or else its latest one."""
        calls = self._with_status(self.staged_calls(requests))
        progress = calls.groupBy("address_key").agg(
            count_if(col("run_id") == self.run_id).cast("int").alias("attempt"),
            expr("max(call_no) AS call_no"),
            expr(
                f"max_by(struct(status, body), struct({IS_SETTLED}, call_no)) AS last"
            ),
        )
        return (
            requests.join(progress, "address_key", "left")
            .select("address_key", "query", "attempt", "call_no", "last.*")
            .fillna({"attempt": 0, "call_no": 0})
        )

    def _call(self, requests: DataFrame, attempt: int) -> DataFrame:
        # Cap workers at the core count; a queued worker would leave its share of the rate unused.
        cores = requests.sparkSession.sparkContext.defaultParallelism
        policy = replace(self.policy, workers=min(self.policy.workers, cores))
        responses = requests.repartition(policy.workers).mapInArrow(
            partial(
                _run_worker, call=self.provider.call, policy=policy, layout=self.layout
            ),
            f"{_ASKED}, body STRING, http_status INT, refused BOOLEAN",
        )
        return responses.withColumns(
            {"run_id": lit(self.run_id), "attempt": lit(attempt)}
        )


def _split_requests(requests: DataFrame, n_parts: int) -> list[DataFrame]:
    """Hash-partition ``requests`` into similar-sized parts that can be scanned independently."""
    if n_parts == 1:
        return [requests]
    partitioned = requests.selectExpr(
        "*", f"pmod(xxhash64(address_key), {n_parts}) AS part"
    )
    staged = stage(partitioned.hint("rebalance", "part"), partition_by=["part"])
    return [staged.filter(f"part = {part}").drop("part") for part in range(n_parts)]


def _run_worker(
    batches: Iterator[pa.RecordBatch],
    call: Callable,
    policy: CallPolicy,
    layout: ResponseLayout,
) -> Iterator[pa.RecordBatch]:
    """Send one partition's requests. On an auth failure, stop but yield the responses so far."""
    bucket = TokenBucket(
        policy.max_qps, policy.workers, TaskContext.get().partitionId()
    )

    def send_request(request: Request) -> tuple[str | None, int | None, bool]:
        sent_at = time.time()
        try:
            reply = call(request)
        except PermissionError:
            raise
        except OSError:
            reply = ERROR_BODY
        body, http_status, retry_after_s = (
            reply if isinstance(reply, tuple) else ProviderResponse(reply)
        )
        status = layout.status_of(body)
        if refused := status == REFUSED or http_status in _REFUSALS:
            bucket.close()
        elif (
            status == "throttled"
            or http_status == HTTPStatus.TOO_MANY_REQUESTS
            or retry_after_s
        ):
            bucket.slow_down(sent_at, min(retry_after_s, policy.max_pause_s))
        else:
            bucket.speed_up()
        return body, http_status, refused

    for batch in batches:
        responses = call_with_rate_limit(
            send_request, batch.to_pylist(), bucket, policy.max_in_flight
        )
        sent = batch.select(["address_key", "query", "call_no"])[: len(responses)]
        columns = [*sent.columns, *pa.array(responses, _ANSWERED).flatten()]
        yield pa.record_batch(columns, [*sent.column_names, *_ANSWERED.names])

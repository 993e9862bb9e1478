"""Run high-latency calls concurrently under a rate limit shared by all workers."""

import math
import threading
import time
from collections.abc import Callable, Iterable
from concurrent.futures import Future, ThreadPoolExecutor
from itertools import takewhile

# Throttling halves a worker's rate, down to MIN_SHARE; each unthrottled response adds RECOVERY.
MIN_SHARE, RECOVERY = 1 / 64, 1 / 64


class TokenBucket:
    """Rate limiter for one ``worker``'s share of ``max_qps``, split across ``n_workers``.

    Time is divided into slots of ``1 / max_qps`` seconds, assigned round-robin, so the workers
    respect the global rate without coordinating. Each slot adds one token, or a fraction after
    throttling. Idle slots add no tokens, which prevents bursts.
    """

    def __init__(self, max_qps: float, n_workers: int = 1, worker: int = 0):
        self._period = n_workers / max_qps
        self._phase = worker / max_qps
        self._turn = 0
        self._tokens = 0.0
        self._share = 1.0
        self._slowed_at = self._paused_until = -math.inf
        self._lock, self._closed = threading.Lock(), False

    def take(self) -> bool:
        """Wait for a token; return False if the bucket is closed. Only one thread may call this."""
        while self._tokens < 1 and not self._closed:
            if (wait_s := self._next_turn() - time.time()) > 0:
                time.sleep(wait_s)
            if time.time() >= self._paused_until:
                self._tokens += self._share
        self._tokens -= 1
        return not self._closed

    def slow_down(self, sent_at: float, pause_s: float = 0.0) -> None:
        """Back off after throttling. Calls sent before the last slowdown do not lower the rate."""
        with self._lock:
            self._paused_until = max(self._paused_until, time.time() + pause_s)
            if sent_at >= self._slowed_at:
                self._share, self._slowed_at = (
                    max(self._share / 2, MIN_SHARE),
                    time.time(),
                )

    def speed_up(self) -> None:
        """Restore part of the rate after an unthrottled call."""
        with self._lock:
            self._share = min(self._share + RECOVERY, 1.0)

    def close(self) -> None:
        """Stop issuing tokens."""
        self._closed = True

    def _next_turn(self) -> float:
        earliest = max(time.time(), self._paused_until)
        if not self._period:
            return earliest
        self._turn = max(
            self._turn + 1, math.ceil((earliest - self._phase) / self._period)
        )
        return self._phase + self._turn * self._period


def call_with_rate_limit[Request, Answer](
    call: Callable[[Request], Answer],
    requests: Iterable[Request],
    bucket: TokenBucket,
    max_in_flight: int,
) -> list[Answer]:
    """Send ``requests``, stopping early if ``bucket`` closes, and return the responses in order.

    An exception in a concurrent call closes the bucket and is re-raised once in-flight calls end.
    """
    if max_in_flight == 1:
        return [
            call(request) for request in takewhile(lambda _: bucket.take(), requests)
        ]
    semaphore = threading.Semaphore(max_in_flight)
    futures = []

    def on_done(completed: Future) -> None:
        if completed.exception():
            bucket.close()
        semaphore.release()

    with ThreadPoolExecutor(max_in_flight) as pool:
        for request in takewhile(
            lambda _: semaphore.acquire() and bucket.take(), requests
        ):
            futures.append(pool.submit(call, request))
            futures[-1].add_done_callback(on_done)
    return [future.result() for future in futures]

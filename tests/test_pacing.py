"""Tests for the token bucket, using a fake clock that advances only on sleep."""

import threading
from itertools import pairwise

import pytest

from addressflow.geocoding import pacing
from addressflow.geocoding.pacing import TokenBucket, call_with_rate_limit


class FakeClock:
    now = 1_000.01

    def time(self):
        return self.now

    def sleep(self, seconds):
        self.now += seconds


@pytest.fixture
def clock(monkeypatch):
    monkeypatch.setattr(pacing, "time", fake_clock := FakeClock())
    return fake_clock


def measure_intervals(bucket, clock, n):
    times = [clock.now for _ in range(n + 1) if bucket.take()]
    return [round(later - earlier, 6) for earlier, later in pairwise(times)]


def test_workers_stagger_calls_without_coordination(clock):
    times, start = [], clock.now
    for worker in range(3):
        clock.now, bucket = start, TokenBucket(10, 3, worker)
        times += [clock.now for _ in range(5) if bucket.take()]
    assert [b - a for a, b in pairwise(sorted(times))] == pytest.approx([0.1] * 14)


def test_no_burst_after_idle_period(clock):
    bucket = TokenBucket(10)
    bucket.take()
    clock.sleep(60)
    assert measure_intervals(bucket, clock, 3) == [0.1] * 3


def test_concurrent_throttles_halve_rate_once_and_successes_restore_it(clock):
    bucket, sent_at = TokenBucket(10), clock.now
    clock.sleep(0.3)
    for _ in range(3):
        bucket.slow_down(sent_at)
    assert measure_intervals(bucket, clock, 2) == [0.2] * 2

    bucket.slow_down(paused_at := clock.now, pause_s=30)
    assert (
        measure_intervals(bucket, clock, 2) == [0.4] * 2
        and clock.now > paused_at + 30.8
    )
    for _ in range(100):
        bucket.speed_up()
    assert measure_intervals(bucket, clock, 2) == [0.1] * 2


def test_calls_run_concurrently_and_preserve_order(clock):
    barrier = threading.Barrier(4, timeout=10)

    def call(request):
        barrier.wait()
        return -request

    assert call_with_rate_limit(call, range(12), TokenBucket(10), 4) == [
        -n for n in range(12)
    ]


@pytest.mark.parametrize("max_in_flight", [1, 2])
def test_error_aborts_remaining_calls(clock, max_in_flight):
    sent_requests = []

    def call(request):
        sent_requests.append(request)
        raise PermissionError

    with pytest.raises(PermissionError):
        call_with_rate_limit(call, range(50), TokenBucket(10), max_in_flight)
    assert len(sent_requests) <= max_in_flight

"""Tests for the provider's wire format and the lookup job.

All response bodies, URLs and keys are synthetic. No test uses the network.
"""

import io
import json
import math
import time
import urllib.error
import urllib.request
from collections import Counter
from itertools import pairwise

import pytest
from pyspark.errors import PythonException

from addressflow.geocoding import provider
from addressflow.geocoding.adapters import (
    ERROR_BODY,
    THROTTLED_BODY,
    Provider,
    ProviderResponse,
    http_provider,
)
from addressflow.geocoding.layout import DEFAULT_LAYOUT, ResponseLayout
from addressflow.geocoding.provider import STAGED_CALLS, CallPolicy, ProviderGeocoder
from addressflow.geocoding.responses import best_candidate, build_requests
from addressflow.geocoding.results import classify_results
from addressflow.schemas import UNIQUE_ADDRESSES
from addressflow.sources.tables import Table
from tests.helpers import frame, rows_of
from tests.town import FEATURE_LAYOUT, features

NO_MATCH = '{"status":"no_match"}'
FAST_POLICY = {"max_qps": math.inf, "workers": 2, "first_wait_s": 0}


def ok(*candidates):
    defaults = {
        "place_id": "a",
        "match_level": "address",
        "distance": 0,
        "lat": 1,
        "lon": 2.5,
    }
    return json.dumps(
        {"status": "ok", "candidates": [defaults | c for c in candidates]}
    )


class LookupHarness:
    """Run lookups against a fake provider that logs every call to a file."""

    def __init__(self, spark, folder):
        self.spark, self.log = spark, folder / "calls.log"
        self.staging = Table(spark, str(folder / "staging"), STAGED_CALLS)
        self.log.touch()

    def look_up(self, keys, respond, run_id="run", layout=DEFAULT_LAYOUT, **policy):
        log_path = str(self.log)

        def call(request):
            with open(log_path, "a") as log_file:
                log_file.write(f"{request['address_key']} {time.time()}\n")
            return respond(request)

        call_policy = CallPolicy(**FAST_POLICY | policy)
        geocoder = ProviderGeocoder(
            Provider(call), self.staging, run_id, call_policy, layout
        )
        requests = frame(
            self.spark, "address_key STRING, query STRING", [(k, k) for k in keys]
        )
        return geocoder.look_up(requests)

    def calls(self):
        return [
            (key, float(ts))
            for key, ts in map(str.split, self.log.read_text().splitlines())
        ]

    def counts(self):
        return Counter(key for key, _ in self.calls())


@pytest.fixture
def rig(spark, tmp_path):
    return LookupHarness(spark, tmp_path)


def test_queries_are_url_encoded(spark):
    rows = [
        ("a", "7", "MILL ROAD", None, "TINKOND", "AVERLAND"),
        ("b", None, "Й", "01", "C", "D"),
    ]
    assert rows_of(build_requests(frame(spark, UNIQUE_ADDRESSES, rows))) == [
        ("a", "7+MILL+ROAD%2C+TINKOND%2C+AVERLAND"),
        ("b", "%D0%99%2C+01+C%2C+D"),
    ]


def test_classifies_response_bodies(spark):
    expected = {
        ok({}): ("accepted", "a"),
        ok({"lat": -90, "lon": 180}): ("accepted", "a"),
        ok({}, {"lat": 95}): ("accepted", "a"),
        ok({"distance": 2}, {"place_id": "b", "distance": 1}): ("accepted", "b"),
        ok({}, {"place_id": "B"}): ("ambiguous", "B"),
        ok({"lat": 95}, {}): ("bad_coordinates", "a"),
        ok({"lon": None}): ("bad_coordinates", "a"),
        ok({"match_level": None}): ("low_precision", "a"),
        ok({"distance": 3}, {"place_id": None}, {"distance": None}): ("no_match", None),
        ok(): ("no_match", None),
        ok({}, {"lat": "1.5"}): ("retry", None),
        ok({"lat": "NaN"}): ("retry", None),
        ok({"distance": 0.5}): ("retry", None),
        ok({})[:-1]: ("retry", None),
        ok({}) + ok({}): ("retry", None),
        "{'status':'no_match'}": ("retry", None),
        THROTTLED_BODY: ("retry", None),
        "<html></html>": ("retry", None),
        None: ("retry", None),
    }
    bodies = frame(spark, "address_key INT, body STRING", list(enumerate(expected)))
    actual = rows_of(
        classify_results(best_candidate(bodies)), "address_key", "outcome", "place_id"
    )
    assert dict(zip(expected, (row[1:] for row in actual), strict=True)) == expected


def test_retries_only_unresolved_addresses(rig):
    def respond(request):
        if request["address_key"] == "down":
            raise TimeoutError
        return (
            NO_MATCH
            if request["call_no"] >= int(request["address_key"])
            else THROTTLED_BODY
        )

    keys = ["1", "3", "5", "down"]
    staged = rig.look_up(keys, respond)
    expected = [
        ("1", 1, "no_match", NO_MATCH),
        ("3", 3, "no_match", NO_MATCH),
        ("5", 3, "throttled", THROTTLED_BODY),
        ("down", 3, "error", ERROR_BODY),
    ]
    assert (
        rows_of(staged)
        == rows_of(staged)
        == rows_of(rig.look_up(keys, respond))
        == expected
    )
    assert rig.counts() == {"1": 1, "3": 3, "5": 3, "down": 3}

    rig.look_up(keys, respond, run_id="next")
    assert rig.counts() == {"1": 1, "3": 3, "5": 5, "down": 6}


def test_parses_bodies_with_custom_layout(spark):
    expected = {
        features("house"): ("accepted", "address"),
        features("way"): ("low_precision", "street"),
        features("address"): ("low_precision", None),
        features("house", coordinates=[2]): ("bad_coordinates", "address"),
        features(): ("no_match", None),
        features("house", coordinates="2,1"): ("retry", None),
        features("house", code=9): ("retry", None),
        features("house", code=5): ("retry", None),
        ok({}): ("retry", None),
    }
    bodies = frame(spark, "address_key INT, body STRING", list(enumerate(expected)))
    best_matches = best_candidate(bodies, layout=ResponseLayout(**FEATURE_LAYOUT))
    actual = rows_of(
        classify_results(best_matches), "address_key", "outcome", "match_level"
    )
    assert [row[1:] for row in actual] == list(expected.values())


@pytest.mark.parametrize(
    "fault",
    [
        {"fields": {"status": "code"}},
        {"fields": FEATURE_LAYOUT["fields"] | {"lat": None}},
        {"fields": FEATURE_LAYOUT["fields"] | {"lat": "geometry.coordinates.y"}},
        {"statuses": {"9": "throttled"}},
        {"levels": {"house": "address", "way": "road"}},
    ],
)
def test_rejects_invalid_layout(fault):
    with pytest.raises(ValueError, match="layout"):
        ResponseLayout(**FEATURE_LAYOUT | fault)


def test_malformed_body_does_not_affect_other_responses(rig):
    valid = features("house")
    malformed = "<html>Bad gateway</html>"

    def respond(request):
        return (
            malformed
            if (request["address_key"], request["call_no"]) == ("0", 1)
            else valid
        )

    results = rig.look_up(
        map(str, range(40)), respond, layout=ResponseLayout(**FEATURE_LAYOUT)
    )
    assert rows_of(results, "n_calls", "status") == [(1, "ok")] * 39 + [(2, "ok")]
    staged_counts = Counter(body for (body,) in rows_of(rig.staging.read(), "body"))
    assert staged_counts == {valid: 40, malformed: 1}


def test_corrected_layout_reparses_staged_bodies_without_new_calls(rig):
    body = features("house")
    layout = ResponseLayout(**FEATURE_LAYOUT)
    assert rows_of(rig.look_up(["k"], lambda request: body)) == [
        ("k", 3, "malformed", body)
    ]
    reparsed_df = rig.look_up(["k"], lambda request: body, "next", layout)
    assert rows_of(reparsed_df) == [("k", 0, "ok", body)]
    assert rig.counts() == {"k": 3}


def test_staging_scan_filters_out_unrequested_addresses(rig, monkeypatch):
    rig.look_up(map(str, range(30)), lambda request: NO_MATCH)
    read_bodies = provider.read_bodies
    read_counts = []

    def read_bodies_spy(calls, layout):
        read_counts.append(calls.count())
        return read_bodies(calls, layout)

    monkeypatch.setattr(provider, "read_bodies", read_bodies_spy)
    rig.look_up(["0", "1", "new"], lambda request: NO_MATCH)
    assert read_counts == [2, 1]


def test_rate_limit_applies_across_workers(rig):
    rig.look_up(map(str, range(60)), lambda request: NO_MATCH, max_qps=30, workers=3)
    times = sorted(ts for _, ts in rig.calls())
    peak_qps = max(sum(start <= ts < start + 1 for ts in times) for start in times)
    assert len(times) == 60
    assert peak_qps <= 30 + 3


def test_response_latency_does_not_reduce_throughput(rig):
    rig.look_up(map(str, range(8)), lambda request: NO_MATCH, "warm-up")
    rig.log.write_text("")
    rig.look_up(
        map(str, range(8, 168)), lambda _: time.sleep(0.3) or NO_MATCH, max_qps=40
    )
    times = sorted(ts for _, ts in rig.calls())
    qps_samples = [
        sum(start <= ts < start + 1 for ts in times) for start in times[40:80]
    ]
    # Calls are logged just after acquiring a token, so one may fall into the next 1s window.
    assert len(times) == 160 and 38 <= max(qps_samples) <= 41


def test_throttling_reduces_request_rate(rig):
    rig.look_up(
        "abcdef", lambda request: THROTTLED_BODY, max_qps=40, workers=1, max_calls=1
    )
    intervals = [later - earlier for (_, earlier), (_, later) in pairwise(rig.calls())]
    assert len(intervals) == 5 and intervals[-1] > 0.35


def test_failed_calls_are_staged_with_raw_body_and_http_status(rig):
    responses = [
        ProviderResponse("<h1>Slow down</h1>", 429),
        ProviderResponse(ok({}), 503),
        ProviderResponse(NO_MATCH, 404),
    ]
    results = rig.look_up(
        "012", lambda request: responses[int(request["query"])], max_calls=1
    )
    assert [row[2] for row in rows_of(results)] == ["throttled", "error", "no_match"]
    assert rows_of(rig.staging.read(), "body", "http_status") == sorted(
        r[:2] for r in responses
    )
    classified_df = ProviderGeocoder(None, rig.staging, "run").judge(results)
    assert rows_of(classified_df, "outcome") == [("no_match",), ("retry",), ("retry",)]


@pytest.mark.parametrize(
    "refusal",
    [ProviderResponse("Forbidden", 403), ProviderResponse(features(code=7), 200)],
)
def test_access_denied_fails_job_but_preserves_responses_and_retry_budget(rig, refusal):
    statuses = FEATURE_LAYOUT["statuses"] | {"7": "refused"}
    options = {
        "layout": ResponseLayout(**FEATURE_LAYOUT | {"statuses": statuses}),
        "max_calls": 1,
    }
    keys = "abcdefgh"
    log_path = rig.log
    valid_body = features("house")

    def respond_until_key_expires(request):
        return refusal if len(log_path.read_text().splitlines()) > 3 else valid_body

    with pytest.raises(PermissionError, match="refused"):
        rig.look_up(
            keys, respond_until_key_expires, workers=1, max_in_flight=1, **options
        )
    assert Counter(rows_of(rig.staging.read(), "body")) == {
        (valid_body,): 3,
        (refusal.body,): 1,
    }
    results = rig.look_up(keys, lambda request: valid_body, **options)
    assert (
        rows_of(results, "n_calls", "status") == [(1, "ok")] * 8
        and len(rig.calls()) == 9
    )


def test_retries_use_exponential_backoff(rig):
    rig.look_up(["k"], lambda request: None, first_wait_s=1, wait_growth=2.5)
    first, second = (
        later - earlier for (_, earlier), (_, later) in pairwise(rig.calls())
    )
    assert first >= 1
    assert second >= 2.5


def test_auth_failure_aborts_job_and_rerun_skips_staged_calls(rig):
    keys = [str(n) for n in range(40)]
    log_path = rig.log

    def respond_until_key_expires(request):
        if len(log_path.read_text().splitlines()) > 25:
            raise PermissionError("key expired")
        return NO_MATCH

    with pytest.raises(PythonException, match="key expired"):
        rig.look_up(keys, respond_until_key_expires, calls_per_commit=10)
    staged_keys = [key for (key,) in rows_of(rig.staging.read(), "address_key")]
    assert 0 < len(staged_keys) <= 25

    results = rig.look_up(keys, lambda request: NO_MATCH)
    assert rows_of(results, "n_calls", "status") == [(1, "no_match")] * 40
    assert all(rig.counts()[key] == 1 for key in staged_keys)


def test_http_adapter_redacts_api_key_from_body(tmp_path, monkeypatch):
    (tmp_path / "MILL-made-up-key").write_text(
        '{"status":"no_match","echo":"made-up-key"}'
    )
    call = http_provider(tmp_path.as_uri() + "/{query}-{key}", "GEOCODER_KEY").call
    with pytest.raises(PermissionError):
        call({"query": "MILL"})
    monkeypatch.setenv("GEOCODER_KEY", "made-up-key")
    assert call({"query": "MILL"}).body == '{"status":"no_match","echo":"REDACTED"}'


@pytest.mark.parametrize("code", [403, 404, 429, 502])
def test_http_adapter_returns_http_errors_as_responses(monkeypatch, code):
    def raise_http_error(url, timeout):
        body = io.BytesIO(f"no luck with {url}".encode())
        raise urllib.error.HTTPError(url, code, "failed", {"Retry-After": "12"}, body)

    monkeypatch.setattr(urllib.request, "urlopen", raise_http_error)
    monkeypatch.setenv("GEOCODER_KEY", "made-up-key")
    call = http_provider("{query}?{key}", "GEOCODER_KEY").call
    assert call({"query": "MILL"}) == ProviderResponse(
        "no luck with MILL?REDACTED", code, 12
    )

"""Adapters that connect the lookup job to a geocoding provider."""

import http.client
import os
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from typing import Any, NamedTuple

from pyspark.sql import DataFrame

from addressflow.operators.incremental import prefilter_for_join
from addressflow.operators.ordered import ordered_scan, running_sum
from addressflow.session import materialize

ERROR_BODY = '{"status":"error"}'
THROTTLED_BODY = '{"status":"throttled"}'

Request = Mapping[str, Any]


class ProviderResponse(NamedTuple):
    """A raw response body with its HTTP status and ``Retry-After`` delay."""

    body: str | None
    http_status: int | None = None
    retry_after_s: float = 0.0


@dataclass(frozen=True)
class Provider:
    """Client interface for a geocoding provider.

    ``call`` runs on the executors, concurrently in multiple threads. It takes one request, with
    ``address_key``, ``query`` and ``call_no``, and returns a ``ProviderResponse`` or just the body.
    If it gets no response, it raises ``PermissionError`` to fail the job or any other ``OSError``
    to trigger a retry.

    ``prepare`` may add columns to the requests DataFrame before the requests are sent.
    """

    call: Callable[[Request], ProviderResponse | str | None]
    prepare: Callable[[DataFrame], DataFrame] = lambda requests: requests


def http_provider(
    url_template: str, key_env_var: str | None = None, timeout_s: float = 10.0
) -> Provider:
    """Create an HTTP GET provider that returns raw response bodies, including error bodies.

    ``url_template`` contains a ``{query}`` placeholder, and ``{key}`` for the API key that each
    executor reads from the environment variable named by ``key_env_var``.
    """

    def call(request: Request) -> ProviderResponse:
        api_key = os.environ.get(key_env_var) if key_env_var else ""
        if api_key is None:
            raise PermissionError(
                f"the executor has no environment variable {key_env_var}"
            )
        encoded_key = urllib.parse.quote(api_key, safe="")
        url = url_template.format(query=request["query"], key=encoded_key)
        body, *metadata = _get(url, timeout_s)
        # Redact the API key, since some providers echo the request in their response.
        for secret in filter(None, (api_key, encoded_key)):
            body = body.replace(secret, "REDACTED")
        return ProviderResponse(body, *metadata)

    return Provider(call)


def recorded_provider(responses: DataFrame) -> Provider:
    """Create a provider that replays recorded responses, to test or rerun a load at no API cost.

    The nth call for an address returns its nth recorded body, or an error once they are exhausted.
    The response log is joined to the requests, so it can be arbitrarily large.
    """
    calls = responses.select("address_key", "response_id", "body").distinct()
    numbered = ordered_scan(
        calls, ["address_key"], ["response_id"], call_no=running_sum("1")
    )
    response_log = materialize(numbered.withColumnRenamed("body", "recorded"))

    def prepare(requests: DataFrame) -> DataFrame:
        filtered_log, requests = prefilter_for_join(
            response_log, requests, ["address_key"]
        )
        return requests.join(filtered_log, ["address_key", "call_no"], "left")

    return Provider(
        call=lambda request: (
            ERROR_BODY if request["response_id"] is None else request["recorded"]
        ),
        prepare=prepare,
    )


def _get(url: str, timeout_s: float) -> ProviderResponse:
    try:
        try:
            response = urllib.request.urlopen(url, timeout=timeout_s)
        except urllib.error.HTTPError as http_error:
            response = http_error
        with response:
            body = response.read().decode(errors="replace")
    except http.client.HTTPException as exc:
        # Drop the exception message, which may contain the URL and leak the API key.
        raise ConnectionError(type(exc).__name__) from None
    retry_after = (response.headers or {}).get("Retry-After", "").strip()
    return ProviderResponse(
        body, response.status, float(retry_after) if retry_after.isdecimal() else 0.0
    )

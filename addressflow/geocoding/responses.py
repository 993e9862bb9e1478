"""The provider's wire format: building queries and parsing JSON responses."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, from_json, url_encode, when

from addressflow.functions.address import formatted_address
from addressflow.functions.text import STRICT_JSON, is_one_json_value
from addressflow.geocoding.layout import DEFAULT_LAYOUT, ResponseLayout
from addressflow.geocoding.results import classify_results
from addressflow.operators.rows import with_columns_once

IS_SETTLED = "status IN ('ok', 'no_match')"

_TIED = "filter(ranked, r -> r.distance = ranked[0].distance)"


def build_requests(addresses: DataFrame) -> DataFrame:
    """Build one URL-encoded ``query`` per address, without a host name or credential."""
    return addresses.select(
        "address_key", url_encode(formatted_address()).alias("query")
    )


def read_bodies(
    responses: DataFrame, layout: ResponseLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Parse each ``body``, adding its ``status`` and, if that is ``ok``, its ``candidates``.

    A body that is truncated, has a type mismatch or has an unknown status is ``malformed``, even if
    it can be partially parsed.
    """
    schema = f"{layout.schema()}, _unreadable STRING"
    parsed = when(is_one_json_value("body"), from_json("body", schema, STRICT_JSON))
    status = f"coalesce(if(_body._unreadable IS NULL, {layout.status('_body')}, NULL), 'malformed')"
    return (
        with_columns_once(responses, {"_body": parsed})
        .withColumn("status", expr(status))
        .withColumn(
            "candidates", expr(f"if(status = 'ok', {layout.candidates('_body')}, NULL)")
        )
        .drop("_body")
    )


def parse_responses(responses: DataFrame) -> DataFrame:
    """Return one row per candidate, numbered from 1, or one row numbered 0 if there are none."""
    calls = read_bodies(
        responses.select("response_id", "address_key", "body").distinct()
    )
    return calls.selectExpr(
        "*", "posexplode_outer(candidates) AS (position, one)"
    ).selectExpr(
        "response_id",
        "coalesce(position + 1, 0) AS candidate_no",
        "address_key",
        "status",
        "one.*",
    )


def latest_responses(responses: DataFrame) -> DataFrame:
    """Return the latest response ``body`` for each address."""
    return responses.groupBy("address_key").agg(
        expr("max_by(body, response_id) AS body")
    )


def best_candidate(
    responses: DataFrame, max_distance: int = 2, layout: ResponseLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Return each address's closest candidate and the number of tied places (``n_best``).

    Expects one ``body`` per address. Ties are broken by the smallest place_id. An ``ok`` response
    with no candidate within ``max_distance`` becomes ``no_match``. Candidates are ranked within the
    row, which avoids a shuffle.
    """
    return (
        _with_ranked_candidates(responses, max_distance, layout)
        .withColumn("chosen", expr("get(ranked, 0).c"))
        .selectExpr(
            "address_key",
            "if(status = 'ok' AND chosen IS NULL, 'no_match', status) AS status",
            "chosen.*",
            f"size(array_distinct({_TIED}.place_id)) AS n_best",
        )
    )


def tied_candidates(
    responses: DataFrame, max_distance: int = 2, layout: ResponseLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Return each address's top-ranked candidates with valid coordinates as ``options``.

    Candidates are deduplicated by place_id, keeping the first. Addresses with none are dropped.
    """
    distinct = f"filter({_TIED}, (r, n) -> r.place_id IS DISTINCT FROM get(ranked, n - 1).place_id)"
    valid = f"filter({distinct}.c, c -> abs(c.lat) <= 90 AND abs(c.lon) <= 180)"
    options = expr(f"transform({valid}, c -> struct(c.place_id, c.lat, c.lon))")
    ranked = _with_ranked_candidates(responses, max_distance, layout)
    matched = with_columns_once(ranked, {"options": options}).filter(
        "size(options) > 0"
    )
    return matched.select("address_key", "options")


def provider_outcomes(responses: DataFrame) -> DataFrame:
    """Classify the latest response for each address in a log of provider calls."""
    return classify_results(best_candidate(latest_responses(responses)))


def _with_ranked_candidates(
    responses: DataFrame, max_distance: int, layout: ResponseLayout
) -> DataFrame:
    eligible = f"filter(candidates, c -> c.place_id IS NOT NULL AND c.distance <= {max_distance})"
    ranked = f"sort_array(transform({eligible}, (c, i) -> struct(c.distance, c.place_id, i, c)))"
    parsed = read_bodies(responses.select("address_key", "body"), layout)
    return with_columns_once(parsed, {"ranked": expr(f"coalesce({ranked}, array())")})

"""DuckDB SQL for the expected output of each streaming job after all input is processed."""

from addressflow.cleaning.expected_sql import RECORDS, prepared
from addressflow.duckdb_sql import with_views
from addressflow.geocoding.expected_sql import (
    BUILD_REQUESTS,
    CALLS,
    NEW_ADDRESSES,
    best_candidates,
    gazetteer_outcomes,
    parsed_responses,
    last_calls,
    outcomes,
)
from addressflow.plans.expected_sql import (
    ACCEPTED_PLACE,
    GEOCODE_LOAD_GAZETTEER,
    places_to_add,
)
from addressflow.sources.expected_sql import LATEST_EDITS
from addressflow.spatial.expected_sql import VISIT_ERRORS

STREAM_GEOCODE_LOAD = f"""
    SELECT address_key, outcome, place_id, lat, lon,
           (place_id IN (SELECT place_id FROM ({GEOCODE_LOAD_GAZETTEER}))) IS TRUE AS in_final
    FROM ({gazetteer_outcomes(NEW_ADDRESSES)})"""

STREAM_GEOCODE_RETRIES = with_views(
    """SELECT address_key, response_id::INT AS n_calls, coalesce(outcome, 'given_up') AS outcome,
              place_id, lat, lon, (place_id IN (SELECT place_id FROM published)) IS TRUE AS in_final
       FROM made LEFT JOIN settled USING (address_key)""",
    made=f"SELECT address_key, response_id, body FROM ({last_calls(5)})",
    settled=f"FROM ({outcomes(best_candidates('made'))}) WHERE outcome <> 'retry'",
    published=f"FROM final_places UNION ALL FROM ({places_to_add('FROM settled', 'stream')})",
)

STREAM_GEOCODE_TIERED = with_views(
    """SELECT address_key, coalesce(response_id, 0)::INT AS n_calls,
              coalesce(outcome, 'given_up') AS outcome, place_id, lat, lon,
              (place_id IN (SELECT place_id FROM published)) IS TRUE AS in_final
       FROM made FULL JOIN settled USING (address_key)""",
    unpaid=f"FROM ({gazetteer_outcomes(NEW_ADDRESSES)}) WHERE outcome = 'accepted'",
    made=f"""
        SELECT address_key, response_id, body
        FROM ({last_calls(2)}) ANTI JOIN unpaid USING (address_key)""",
    settled=f"""
        FROM ({outcomes(best_candidates("made"))}) WHERE outcome <> 'retry'
        UNION ALL BY NAME FROM unpaid""",
    published=f"FROM final_places UNION ALL FROM ({places_to_add('FROM settled', 'stream')})",
)

STREAM_NEW_ADDRESSES = BUILD_REQUESTS

STREAM_DAILY_QUALITY = f"""
    SELECT seen_at::DATE AS seen_date, coalesce(country, 'missing') AS country,
           count(*) FILTER (NOT late) AS n_on_time,
           count(reject_reason) FILTER (NOT late) AS n_rejected, count(*) FILTER (late) AS n_late
    FROM (SELECT *, received_at - INTERVAL 48 HOUR > seen_at AS late FROM ({RECORDS}))
    WHERE seen_at IS NOT NULL GROUP BY ALL"""

STREAM_ADDRESS_CORRECTIONS = with_views(
    f"""SELECT source_id, edit_id,
               if(op = 'delete', 'deleted', coalesce(reject_reason, outcome)) AS state,
               {ACCEPTED_PLACE}
        FROM edits LEFT JOIN ({gazetteer_outcomes("FROM edits")}) answers
          ON op = 'upsert' AND answers.address_key = edits.address_key""",
    edits=prepared(LATEST_EDITS),
)

STREAM_LOOKUP_STATUS = with_views(
    """SELECT address_key, count(*) AS n_calls, min(fetched_at) AS first_call_at, settled_at,
              count(*) FILTER (NOT settles AND (fetched_at < settled_at) IS NOT FALSE) n_failures,
              CASE WHEN settled_at IS NOT NULL THEN 'settled'
                   WHEN n_calls >= 3 THEN 'stuck' ELSE 'waiting' END AS state
       FROM calls GROUP BY address_key, settled_at""",
    calls=f"""
        SELECT address_key, fetched_at, status IN ('ok', 'no_match') AS settles,
               min(if(settles, fetched_at, NULL)) OVER (PARTITION BY address_key) AS settled_at
        FROM ({parsed_responses(CALLS)})""",
)

STREAM_FAR_STOP_ALERTS = f"""
    SELECT visit_id, source_id, address_key, error_m AS distance_m FROM ({VISIT_ERRORS})
    WHERE error_m > 500 AND visited_at BETWEEN seen_at AND seen_at + INTERVAL 72 HOUR"""

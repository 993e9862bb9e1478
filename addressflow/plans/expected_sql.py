"""DuckDB reference queries for the expected output of each end-to-end job."""

from addressflow.cleaning.expected_sql import KEY, RECORDS, UNIQUE_ADDRESSES, prepared
from addressflow.duckdb_sql import (
    connected_components,
    distance_metres,
    has_valid_position,
    with_views,
)
from addressflow.geocoding.expected_sql import (
    CLASSIFY_RESULTS,
    GEOCODE_WITH_GAZETTEER,
    NEW_ADDRESSES,
    best_candidates,
    gazetteer_outcomes,
    last_calls,
    outcomes,
)
from addressflow.linking.expected_sql import RESOLVE_PLACE_REDIRECTS
from addressflow.sources.expected_sql import (
    INGEST_CSV_EXPORTS,
    INGEST_JSON_EXPORTS,
    LATEST_CHANGES,
    LATEST_EDITS,
)

ACCEPTED_PLACE = ", ".join(
    f"if(outcome = 'accepted', {name}, NULL) AS {name}"
    for name in ("place_id", "lat", "lon")
)


def places_to_add(new_results_sql: str, run_id: str) -> str:
    """Build a query for the unpublished places in the stored results and ``new_results_sql``."""
    return f"""
        SELECT place_id, formatted, lat, lon, '{run_id}' AS run_id
        FROM (FROM geocode_results UNION ALL BY NAME FROM ({new_results_sql}))
        ANTI JOIN final_places USING (place_id)
        WHERE outcome = 'accepted' AND place_id IS NOT NULL
        QUALIFY address_key = min(address_key) OVER (PARTITION BY place_id)"""


def _final_places_after_load(new_results_sql: str) -> str:
    return f"SELECT * FROM final_places UNION ALL FROM ({places_to_add(new_results_sql, 'load')})"


def _provider_results(max_calls: int) -> str:
    calls_sql = (
        f"(SELECT address_key, response_id, body FROM ({last_calls(max_calls)}))"
    )
    return f"FROM ({outcomes(best_candidates(calls_sql))}) WHERE outcome <> 'retry'"


VALIDATE_ADDRESSES = f"""
    SELECT DISTINCT source_id, raw.address_line, raw.postcode, raw.city, raw.country, reject_reason
    FROM raw_addresses raw JOIN ({RECORDS}) USING (source_id)"""

DEDUP_ADDRESSES = UNIQUE_ADDRESSES

GEOCODE_SOURCE_RECORDS = f"""
    SELECT source_id, account_id, address_key,
           coalesce(reject_reason, outcome, 'pending') AS state, {ACCEPTED_PLACE}
    FROM ({RECORDS}) LEFT JOIN geocode_results USING (address_key)"""

GEOCODE_EXPORT_FILES = with_views(
    f"""SELECT place_id, formatted, g.country, g.lat, g.lon,
               count(DISTINCT address_key) AS n_addresses, count(DISTINCT source_id) AS n_sources
        FROM exported JOIN ({gazetteer_outcomes("FROM exported")}) USING (address_key)
        JOIN gazetteer g USING (place_id) WHERE outcome = 'accepted' GROUP BY ALL""",
    lines=f"FROM ({INGEST_CSV_EXPORTS}) UNION ALL FROM ({INGEST_JSON_EXPORTS})",
    exported=prepared("(FROM lines WHERE bad_line IS NULL)"),
)

RECORD_RESULTS = f"""
    SELECT *, 'record' AS run_id
    FROM ({CLASSIFY_RESULTS}) ANTI JOIN geocode_results USING (address_key)
    WHERE outcome <> 'retry'"""

APPEND_FINAL = places_to_add("FROM geocode_results WHERE false", "publish")

GEOCODE_LOAD_GAZETTEER = _final_places_after_load(gazetteer_outcomes(NEW_ADDRESSES))

GEOCODE_LOAD_PROVIDER = _final_places_after_load(_provider_results(3))

RESUME_GEOCODE_LOAD = with_views(
    f"""SELECT 'results' AS table_name, address_key AS row_key,
               if(address_key IN (SELECT address_key FROM first_run), 'first', 'second') AS run_id,
               outcome
        FROM both_runs
        UNION ALL
        SELECT 'final', place_id, run_id, NULL
        FROM ({places_to_add("FROM both_runs", "second")})""",
    first_run=_provider_results(3),
    both_runs=_provider_results(6),
)

BACKFILL_MONTHLY_LOADS = with_views(
    """SELECT month AS run_id, count(*) AS n_records, count(reject_reason) AS n_rejected,
              count(DISTINCT address_key) AS n_addresses,
              count(DISTINCT address_key) FILTER (first_month < month) AS n_known,
              count(DISTINCT address_key) FILTER (first_month = month) AS n_looked_up,
              count(DISTINCT address_key) FILTER (first_month = month AND accepted) AS n_accepted,
              count(DISTINCT place_id) FILTER (place_month = month AND accepted) AS n_places_added
       FROM history GROUP BY month""",
    history=f"""
        SELECT address_key, reject_reason, place_id, outcome = 'accepted' AS accepted,
               strftime(received_at, '%Y-%m') AS month,
               min(month) OVER (PARTITION BY address_key) AS first_month,
               min(month) OVER (PARTITION BY place_id, accepted) AS place_month
        FROM ({RECORDS}) LEFT JOIN ({GEOCODE_WITH_GAZETTEER}) USING (address_key)""",
)

MERGE_ADDRESS_EDITS = with_views(
    f"""SELECT DISTINCT source_id, address_line, postcode, city, country, account_id,
               NULL::TIMESTAMP AS edited_at, false AS key_changed
        FROM raw_addresses ANTI JOIN edits USING (source_id)
        UNION ALL
        SELECT source_id, e.address_line, e.postcode, e.city, e.country, account_id, e.edited_at,
               new.address_key IS NOT NULL AND new.address_key IS DISTINCT FROM old.address_key
        FROM edits e JOIN ({prepared("edits")}) new USING (source_id)
        LEFT JOIN ({RECORDS}) old USING (source_id) WHERE e.op = 'upsert'""",
    edits=LATEST_EDITS,
)

MERGE_GAZETTEER_CHANGES = f"""
    SELECT *, NULL::TIMESTAMP AS changed_at FROM gazetteer ANTI JOIN {LATEST_CHANGES} USING (place_id)
    UNION ALL
    SELECT * EXCLUDE (change_id, op, merged_into) FROM {LATEST_CHANGES} WHERE op = 'upsert'"""

REGEOCODE_FAILURES = with_views(
    f"""SELECT address_key, old_outcome, outcome AS new_outcome, {ACCEPTED_PLACE}
        FROM failed JOIN ({gazetteer_outcomes("FROM failed", "updated")}) USING (address_key)""",
    updated=MERGE_GAZETTEER_CHANGES,
    failed=f"""
        SELECT a.*, outcome AS old_outcome
        FROM ({UNIQUE_ADDRESSES}) a JOIN geocode_results USING (address_key)
        WHERE outcome <> 'accepted'""",
)

REFRESH_STORED_RESULTS = f"""
    SELECT address_key, old.outcome AS old_outcome, new.outcome AS new_outcome,
           {distance_metres("old", "new")} AS shift_m,
           CASE WHEN new_outcome = 'retry' THEN 'unsettled'
                WHEN new_outcome <> old_outcome THEN 'outcome'
                WHEN new.place_id IS DISTINCT FROM old.place_id THEN 'place'
                WHEN shift_m > 100 THEN 'moved' ELSE 'none' END AS drift
    FROM geocode_results old JOIN ({CLASSIFY_RESULTS}) new USING (address_key)"""

REFRESH_FINAL_PLACES = f"""
    SELECT place_id,
           CASE WHEN op IS NULL OR op = 'merge' THEN 'kept'
                WHEN op = 'upsert' AND match_level = 'address' AND {has_valid_position("c")} THEN 'updated'
                ELSE 'removed' END AS effect,
           CASE effect WHEN 'kept' THEN p.lat WHEN 'updated' THEN c.lat END AS lat,
           CASE effect WHEN 'kept' THEN p.lon WHEN 'updated' THEN c.lon END AS lon
    FROM final_places p LEFT JOIN {LATEST_CHANGES} c USING (place_id)"""

REKEY_AFTER_RULE_CHANGE = with_views(
    """SELECT m.old_key, new_key, street, country,
              CASE WHEN known.address_key IS NOT NULL THEN 'known'
                   WHEN donors.old_key IS NOT NULL THEN 'carried' ELSE 'lookup' END AS state,
              if(state = 'known', known.place_id, donors.place_id) AS place_id
       FROM rekeyed m LEFT JOIN donors USING (new_key)
       LEFT JOIN geocode_results known ON known.address_key = new_key
       WHERE m.old_key <> new_key""",
    words=f"""
        SELECT *, unnest(string_split(street, ' ')) AS word,
               generate_subscripts(string_split(street, ' '), 1) AS i
        FROM ({UNIQUE_ADDRESSES})""",
    rewritten="""
        SELECT address_key AS old_key, house_no, postcode, city,
               coalesce(c.replacement, country) AS country,
               string_agg(coalesce(s.replacement, word), ' ' ORDER BY i) AS street
        FROM words
        LEFT JOIN address_rules s ON s.applies_to = 'street' AND s.spelling = word
        LEFT JOIN address_rules c ON c.applies_to = 'country' AND c.spelling = words.country
        GROUP BY ALL""",
    rekeyed=f"SELECT *, {KEY} AS new_key FROM rewritten",
    donors="""
        SELECT old_key, new_key, place_id FROM rekeyed JOIN geocode_results ON address_key = old_key
        WHERE outcome = 'accepted' QUALIFY old_key = min(old_key) OVER (PARTITION BY new_key)""",
)

APPLY_PLACE_REDIRECTS = f"""
    SELECT table_name, row_key, place_id AS old_place_id, current_id AS new_place_id
    FROM (SELECT 'results' AS table_name, address_key AS row_key, place_id FROM geocode_results
          UNION ALL SELECT 'final', place_id, place_id FROM final_places)
    JOIN ({RESOLVE_PLACE_REDIRECTS}) USING (place_id) WHERE state = 'resolved'"""

RETIRE_WITHDRAWN_PLACES = with_views(
    """SELECT address_key, retired.place_id AS old_place_id, reason, outcome AS new_outcome,
              stored.place_id AS new_place_id,
              coalesce(stored.place_id IN (FROM published), false) AS in_final
       FROM retired LEFT JOIN stored USING (address_key)""",
    withdrawn=f"""
        SELECT place_id, if(op = 'delete', 'deleted', 'degraded') AS reason FROM {LATEST_CHANGES} c
        WHERE op = 'delete'
           OR op = 'upsert' AND (match_level IS DISTINCT FROM 'address' OR NOT {has_valid_position("c")})""",
    retired="""
        SELECT address_key, place_id, reason FROM geocode_results JOIN withdrawn USING (place_id)
        WHERE outcome = 'accepted'""",
    remaining="FROM geocode_results ANTI JOIN retired USING (address_key)",
    updated=MERGE_GAZETTEER_CHANGES,
    unsettled=f"FROM ({UNIQUE_ADDRESSES}) ANTI JOIN remaining USING (address_key)",
    stored=f"""
        FROM remaining UNION ALL BY NAME
        FROM ({gazetteer_outcomes("FROM unsettled", "updated")})""",
    published="""
        SELECT place_id FROM final_places ANTI JOIN withdrawn USING (place_id)
        UNION SELECT place_id FROM stored WHERE outcome = 'accepted'""",
)

APPLY_REVIEW_DECISIONS = with_views(
    """SELECT address_key, effect, old.place_id AS old_place_id,
              if(effect = 'revoked', 'no_match', 'accepted') AS outcome, choices.place_id,
              if(effect = 'confirmed', old.lat, choices.lat) AS lat,
              if(effect = 'confirmed', old.lon, choices.lon) AS lon,
              if(effect = 'confirmed', old.run_id, 'review') AS run_id
       FROM effects LEFT JOIN geocode_results old USING (address_key)
       LEFT JOIN choices USING (address_key)""",
    margins=f"""
        SELECT address_key, place_id, sum(if(is_match, 1, -1)) AS margin
        FROM (SELECT DISTINCT * FROM match_reviews) JOIN ({RECORDS}) USING (source_id)
        WHERE is_match IS NOT NULL AND reject_reason IS NULL GROUP BY ALL""",
    choices=f"""
        SELECT address_key, place_id, lat, lon FROM margins JOIN gazetteer g USING (place_id)
        WHERE margin > 0 AND match_level = 'address' AND {has_valid_position("g")}
        QUALIFY row_number() OVER (PARTITION BY address_key ORDER BY margin DESC, place_id) = 1""",
    effects="""
        SELECT address_key,
               CASE WHEN outcome = 'accepted' AND r.place_id = choices.place_id THEN 'confirmed'
                    WHEN outcome IS NULL THEN 'added' ELSE 'corrected' END AS effect
        FROM choices LEFT JOIN geocode_results r USING (address_key)
        UNION ALL
        SELECT address_key, 'revoked'
        FROM geocode_results JOIN margins USING (address_key, place_id)
        ANTI JOIN choices USING (address_key) WHERE outcome = 'accepted' AND margin < 0""",
)

COLLAPSE_DUPLICATE_PLACES = with_views(
    """SELECT place_id,
              first(place_id) OVER (PARTITION BY component ORDER BY n DESC, place_id) survivor_id,
              count(*) OVER (PARTITION BY component) AS group_size,
              if(place_id = survivor_id, sum(n) OVER (PARTITION BY component), 0)::BIGINT n_accepted
       FROM grouped""",
    texts="""
        SELECT place_id, lat, lon, formatted AS address_line, '' AS postcode, '' AS city,
               '' AS country
        FROM final_places""",
    cleaned=f"SELECT place_id AS node, address_line, lat, lon FROM ({prepared('texts')})",
    duplicates=f"""
        SELECT p.node AS a, q.node AS b FROM cleaned p JOIN cleaned q USING (address_line)
        WHERE {distance_metres("p", "q")} <= 5""",
    grouped=f"""
        SELECT node AS place_id, component, count(address_key) AS n
        FROM ({connected_components("cleaned", "duplicates")})
        LEFT JOIN geocode_results r ON r.place_id = node AND outcome = 'accepted'
        GROUP BY node, component""",
)

PURGE_UNUSED_ADDRESSES = with_views(
    """SELECT table_name, address_key AS row_key, count(*) AS n_before,
              if(address_key IN (FROM in_use), n_before, 0) AS n_after
       FROM keyed GROUP BY table_name, address_key
       UNION ALL
       SELECT 'final', place_id, 1, coalesce(needed, true)::BIGINT
       FROM final_places LEFT JOIN support USING (place_id)""",
    merged=MERGE_ADDRESS_EDITS,
    in_use=f"SELECT address_key FROM ({prepared('merged')}) WHERE reject_reason IS NULL",
    keyed="""
        SELECT 'results' AS table_name, address_key, 0::BIGINT FROM geocode_results
        UNION SELECT 'responses', address_key, response_id FROM provider_responses""",
    support="""
        SELECT place_id, bool_or(address_key IN (FROM in_use)) AS needed
        FROM geocode_results WHERE outcome = 'accepted' GROUP BY place_id""",
)

ROLL_BACK_RUNS = with_views(
    """SELECT 'results' AS table_name, address_key AS row_key,
              if(r.run_id IS NULL, 'removed', 'kept') AS effect, r.formatted, r.lat, r.lon, r.run_id
       FROM geocode_results LEFT JOIN remaining r USING (address_key)
       UNION ALL
       SELECT 'final', place_id, 'kept', formatted, lat, lon, run_id
       FROM final_places ANTI JOIN undone USING (run_id)
       UNION ALL
       SELECT 'final', place_id, if(s.run_id IS NULL, 'removed', 'republished'),
              s.formatted, s.lat, s.lon, s.run_id
       FROM final_places SEMI JOIN undone USING (run_id) LEFT JOIN support s USING (place_id)""",
    undone="SELECT unnest(['2024-w27', '2024-w31']) AS run_id",
    remaining="FROM geocode_results ANTI JOIN undone USING (run_id)",
    support="""
        FROM remaining WHERE outcome = 'accepted'
        QUALIFY address_key = min(address_key) OVER (PARTITION BY place_id)""",
)

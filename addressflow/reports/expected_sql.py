"""DuckDB reference queries that define the expected output of each report."""

from addressflow.cleaning.expected_sql import RECORDS, UNIQUE_ADDRESSES
from addressflow.duckdb_sql import (
    edits,
    lower_median,
    distance_metres,
    has_usable_position,
    has_valid_position,
    with_views,
)
from addressflow.geocoding.expected_sql import (
    CALLS,
    CLASSIFY_RESULTS,
    GEOCODE_WITH_GAZETTEER,
    NEW_ADDRESSES,
    parsed_responses,
)
from addressflow.plans.expected_sql import GEOCODE_SOURCE_RECORDS
from addressflow.schemas import TEXT_FIELDS

ADDRESS_QUALITY_REPORT = with_views(
    """SELECT coalesce(month, 'all') AS received_month, coalesce(land, 'all') AS country,
              count(*) AS n_records, count(reject_reason) AS n_rejected,
              count(address_key) - count(outcome) AS n_pending,
              count(*) FILTER (outcome = 'accepted') AS n_accepted,
              count(*) FILTER (outcome <> 'accepted') AS n_failed,
              count(DISTINCT address_key) AS n_addresses, n_accepted / n_records AS accepted_share
       FROM judged GROUP BY ROLLUP (month, land) HAVING n_records > 0""",
    judged=f"""
        SELECT *, strftime(received_at, '%Y-%m') AS month, coalesce(country, 'missing') AS land
        FROM ({RECORDS}) LEFT JOIN geocode_results USING (address_key)""",
)

PROFILE_ADDRESS_FIELDS = with_views(
    " UNION ALL ".join(
        f"""SELECT '{field}' AS field_name, count(*) - count(raw.{field}) AS n_null,
                   count(raw.{field}) - count(clean.{field}) AS n_placeholder,
                   count(*) FILTER (raw.{field} <> clean.{field}) AS n_repaired,
                   count(*) FILTER (raw.{field} = clean.{field}) AS n_untouched,
                   count(DISTINCT raw.{field}) AS n_distinct_raw,
                   count(DISTINCT clean.{field}) AS n_distinct_clean,
                   max(length(raw.{field}))::INT AS max_length
            FROM raw JOIN clean USING (source_id)""" for field in TEXT_FIELDS
    ),
    raw="SELECT DISTINCT * FROM raw_addresses",
    clean=RECORDS,
)

RANK_ACCOUNTS_BY_BAD_ADDRESSES = with_views(
    """SELECT account_id, sum(n)::BIGINT AS n_records, sum(n) FILTER (bad)::BIGINT AS n_bad,
              n_bad / n_records AS bad_share,
              first(state ORDER BY n DESC, state) FILTER (bad) AS main_problem,
              rank() OVER (ORDER BY n_bad DESC) AS bad_rank
       FROM states GROUP BY account_id HAVING bool_or(bad)""",
    states=f"""
        SELECT account_id, state, state NOT IN ('accepted', 'pending') AS bad, count(*) AS n
        FROM ({GEOCODE_SOURCE_RECORDS}) WHERE account_id IS NOT NULL GROUP BY ALL""",
)

PLAN_LOOKUP_QUOTA = f"""
    SELECT address_key, n_records, row_number() OVER queue AS queue_no,
           ceil(queue_no / 1000)::BIGINT AS day_no,
           sum(n_records) OVER queue / sum(n_records) OVER () AS covered_share
    FROM ({NEW_ADDRESSES}) WINDOW queue AS (ORDER BY n_records DESC, address_key)"""

MANUAL_REVIEW_QUEUE = f"""
    SELECT country, row_number() OVER queue::INT AS queue_no, address_key, house_no, street,
           postcode, city, outcome, n_records
    FROM ({UNIQUE_ADDRESSES}) JOIN geocode_results USING (address_key) WHERE outcome <> 'accepted'
    WINDOW queue AS (
        PARTITION BY country ORDER BY n_records DESC, seen_at DESC NULLS LAST, address_key)
    QUALIFY queue_no <= 100"""

FREQUENT_ADDRESSES = f"""
    SELECT address_key, n_records AS est_records, sum(n_records) OVER ()::BIGINT AS n_valid
    FROM ({UNIQUE_ADDRESSES}) QUALIFY n_records >= n_valid / 1000"""

EXACT_DISTINCT_ADDRESSES = f"""
    SELECT coalesce(strftime(received_at, '%Y-%m'), 'all') AS received_month,
           count(DISTINCT address_key) AS n_addresses,
           count(DISTINCT address_key) FILTER (outcome IS NULL) AS n_new
    FROM ({RECORDS}) LEFT JOIN geocode_results USING (address_key)
    WHERE reject_reason IS NULL GROUP BY ROLLUP (strftime(received_at, '%Y-%m'))"""

PROVIDER_HEALTH_REPORT = with_views(
    """SELECT * EXCLUDE (latencies, pattern),
              latencies[(len(latencies) * 50 + 99) // 100] AS p50_ms,
              latencies[(len(latencies) * 95 + 99) // 100] AS p95_ms,
              list_max([length(run) FOR run IN string_split(pattern, '+')]) AS longest_failure_run
       FROM days""",
    days=f"""
        SELECT fetched_at::DATE AS call_date, count(*) AS n_calls,
               count(DISTINCT address_key) AS n_addresses,
               count(*) FILTER (status IN ('ok', 'no_match')) AS n_settled,
               count(*) FILTER (status = 'throttled') AS n_throttled,
               count(*) FILTER (status = 'error') AS n_error,
               count(*) FILTER (status = 'malformed') AS n_malformed,
               list(latency_ms ORDER BY latency_ms) FILTER (latency_ms IS NOT NULL) AS latencies,
               string_agg(if(status IN ('ok', 'no_match'), '+', '-'), ''
                          ORDER BY fetched_at, response_id) AS pattern
        FROM ({parsed_responses(CALLS)}) GROUP BY call_date""",
)

COMPARE_GEOCODERS = with_views(
    """SELECT provider_outcome, gazetteer_outcome, count(*) AS n_addresses,
              sum(n_records)::BIGINT AS n_records,
              if(bool_and(agreed), count(*) FILTER (gap_m <= 50), NULL) AS n_close,
              if(bool_and(agreed), avg(gap_m), NULL) AS mean_gap_m
       FROM compared GROUP BY ALL""",
    compared=f"""
        SELECT p.outcome AS provider_outcome, g.outcome AS gazetteer_outcome, n_records,
               p.outcome = 'accepted' AND g.outcome = 'accepted' AS agreed,
               {distance_metres("p", "g")} AS gap_m
        FROM ({UNIQUE_ADDRESSES}) JOIN ({CLASSIFY_RESULTS}) p USING (address_key)
        JOIN ({GEOCODE_WITH_GAZETTEER}) g USING (address_key)""",
)

TUNE_FUZZY_THRESHOLD = with_views(
    """SELECT k::INT AS max_distance,
              count(*) FILTER (needed <= k AND is_match) AS true_pos,
              count(*) FILTER (needed <= k AND NOT is_match) AS false_pos,
              count(*) FILTER (is_match) - true_pos AS false_neg,
              count(*) FILTER (NOT is_match) - false_pos AS true_neg,
              true_pos / nullif(true_pos + false_pos, 0) AS match_precision,
              true_pos / nullif(true_pos + false_neg, 0) AS match_recall
       FROM range(6) limits(k) LEFT JOIN labelled ON true GROUP BY k""",
    labelled=f"""
        SELECT is_match,
               CASE WHEN a.country = g.country AND a.city = g.city AND a.house_no = g.house_no
                         AND (a.postcode = g.postcode OR a.postcode IS NULL)
                    THEN {edits("a.street", "g.street")} END AS needed
        FROM match_reviews JOIN ({RECORDS}) a USING (source_id) JOIN gazetteer g USING (place_id)
        WHERE reject_reason IS NULL""",
)

AUDIT_FINAL_TABLE = with_views(
    f"""SELECT place_id, 'unpublished' AS finding, count(*) AS n_support
        FROM support ANTI JOIN final_places USING (place_id) GROUP BY place_id
        UNION ALL
        SELECT place_id, finding, (SELECT count(*) FROM support s WHERE s.place_id = f.place_id)
        FROM (SELECT place_id, unnest([
                  if(place_id NOT IN (SELECT place_id FROM support), 'unsupported', NULL),
                  if(NOT {has_valid_position("p")}, 'bad_coordinates', NULL),
                  if(nearest_m > 100, 'moved', NULL),
                  if(count(formatted) OVER (PARTITION BY formatted) > 1, 'same_text', NULL)
              ]) AS finding
              FROM final_places p LEFT JOIN gaps USING (place_id)) f
        WHERE finding IS NOT NULL""",
    support="FROM geocode_results WHERE outcome = 'accepted' AND place_id IS NOT NULL",
    gaps=f"""
        SELECT place_id, min({distance_metres("p", "s")}) AS nearest_m
        FROM final_places p JOIN support s USING (place_id) GROUP BY place_id""",
)

AUDIT_GAZETTEER = with_views(
    "SELECT * FROM findings WHERE finding IS NOT NULL",
    centres=f"""
        SELECT country, postcode, {lower_median("lat")} AS lat, {lower_median("lon")} AS lon
        FROM gazetteer g WHERE {has_usable_position("g")} GROUP BY ALL HAVING count(*) >= 5""",
    findings=f"""
        SELECT place_id, unnest([
            if(city IS NULL OR country IS NULL, 'incomplete', NULL),
            if(match_level IN ('address', 'street', 'locality'), NULL, 'unknown_level'),
            if(count(*) OVER (PARTITION BY house_no, street, postcode, city, country) > 1,
               'duplicate_address', NULL),
            if({has_usable_position("g")}, NULL, 'bad_coordinates'),
            if({has_usable_position("g")} AND {distance_metres("g", "c")} > 2000, 'outlier', NULL)
        ]) AS finding
        FROM gazetteer g LEFT JOIN centres c USING (country, postcode)""",
)

SAMPLE_RESULTS_FOR_AUDIT = """
    SELECT address_key, run_id, outcome, place_id, count(*) OVER stratum AS stratum_size,
           stratum_size / ceil(stratum_size / 50) AS weight
    FROM geocode_results WINDOW stratum AS (PARTITION BY run_id, outcome)
    QUALIFY row_number() OVER (stratum ORDER BY address_key) <= ceil(stratum_size / 50)"""

"""DuckDB SQL reference implementations of the geocoding queries."""

from addressflow.cleaning.expected_sql import KEY, UNIQUE_ADDRESSES, UNMATCHED_ADDRESSES
from addressflow.duckdb_sql import (
    edits,
    jaccard,
    lower_median,
    trigrams,
    has_usable_position,
    has_valid_position,
    with_views,
)

_FORMATTED = """concat(
    nullif(house_no, '') || ' ', street, ', ', nullif(postcode, '') || ' ', city, ', ', country)"""
_PLACE = "place_id, formatted, lat, lon, match_level"


def parsed_responses(calls: str) -> str:
    """Return SQL that parses each body in ``calls`` into a status and a list of JSON candidates."""
    integer_types = "'NULL', 'BIGINT', 'UBIGINT'"
    invalid_candidates = f"""[c FOR c IN listed
        IF json_type(c) NOT IN ('OBJECT', 'NULL')
           OR json_type(c, 'distance') NOT IN ({integer_types})
           OR json_type(c, 'lat') NOT IN ({integer_types}, 'DOUBLE')
           OR json_type(c, 'lon') NOT IN ({integer_types}, 'DOUBLE')]"""
    return f"""
        SELECT * EXCLUDE (doc, listed),
               CASE WHEN (doc ->> 'status') IN ('ok', 'no_match', 'throttled', 'error')
                         AND coalesce(json_type(doc, 'candidates'), 'NULL') IN ('ARRAY', 'NULL')
                         AND len({invalid_candidates}) = 0
                    THEN doc ->> 'status' ELSE 'malformed' END AS status,
               CASE WHEN status = 'ok' THEN listed END AS candidates
        FROM (SELECT *, try_cast(nullif(body, '') AS JSON) AS doc,
                     json_extract(doc, '$.candidates[*]') AS listed
              FROM {calls})"""


def candidate_rows(calls: str) -> str:
    """Return SQL that explodes ``calls`` into one row per candidate, keeping calls with none."""
    return f"""
        SELECT response_id, n::INT AS candidate_no, address_key, status,
               c ->> 'place_id' AS place_id, c ->> 'formatted' AS formatted,
               (c ->> 'lat')::DOUBLE AS lat, (c ->> 'lon')::DOUBLE AS lon,
               c ->> 'match_level' AS match_level, (c ->> 'distance')::INT AS distance
        FROM (SELECT *, candidates[n] AS c
              FROM (SELECT *, unnest(if(len(candidates) > 0, range(1, len(candidates) + 1), [0])) n
                    FROM ({parsed_responses(calls)})))"""


def best_candidates(calls: str) -> str:
    """Return SQL that selects the best candidate from the latest call for each address."""
    return with_views(
        f"""SELECT address_key, if(status = 'ok' AND n IS NULL, 'no_match', status) AS status,
                   {_PLACE}, distance, coalesce(n, 0)::INT AS n_best
            FROM (SELECT DISTINCT address_key, status FROM offered)
            LEFT JOIN chosen USING (address_key, status)""",
        offered=f"""
            FROM ({candidate_rows(calls)})
            QUALIFY response_id = max(response_id) OVER (PARTITION BY address_key)""",
        closest="""
            FROM offered WHERE place_id IS NOT NULL AND distance <= 2
            QUALIFY distance = min(distance) OVER (PARTITION BY address_key)""",
        chosen="""
            SELECT *, count(DISTINCT place_id) OVER (PARTITION BY address_key) AS n FROM closest
            QUALIFY row_number() OVER (
                PARTITION BY address_key ORDER BY place_id, candidate_no) = 1""",
    )


def outcomes(best_matches: str, extra_columns: str = "") -> str:
    """Return SQL for the outcome, place and ``extra_columns`` of each row in ``best_matches``."""
    return f"""
        SELECT address_key,
               CASE WHEN status IN ('throttled', 'error', 'malformed') THEN 'retry'
                    WHEN status = 'no_match' THEN 'no_match'
                    WHEN n_best > 1 THEN 'ambiguous'
                    WHEN NOT {has_valid_position("best")} THEN 'bad_coordinates'
                    WHEN match_level IS DISTINCT FROM 'address' THEN 'low_precision'
                    ELSE 'accepted' END AS outcome,
               {_PLACE}, {extra_columns}
        FROM ({best_matches}) best"""


def _matches(addresses: str, places: str, join_condition: str, distance: str) -> str:
    return with_views(
        f"""SELECT address_key, if(place_id IS NULL, 'no_match', 'ok') AS status, {_PLACE}, distance
            FROM wanted LEFT JOIN (FROM hits WHERE distance <= 2) USING (address_key)""",
        wanted=addresses,
        hits=f"""
            SELECT address_key, {_PLACE}, {distance}::INT AS distance
            FROM wanted a
            JOIN (SELECT *, {KEY} AS place_key, {_FORMATTED} AS formatted FROM {places}) g
              ON {join_condition}""",
    )


def exact_matches(addresses: str, places: str = "gazetteer") -> str:
    """Return SQL that left-joins the ``addresses`` query to its exact matches in ``places``."""
    return _matches(addresses, places, "address_key = place_key", "0")


def fuzzy_matches(addresses: str, places: str = "gazetteer") -> str:
    """Return SQL that fuzzy-matches the rows of the ``addresses`` query with no exact match."""
    return _matches(
        f"FROM ({addresses}) WHERE address_key NOT IN (SELECT {KEY} FROM {places})",
        places,
        """a.country = g.country AND a.city = g.city AND a.house_no = g.house_no
           AND (a.postcode IS NULL OR a.postcode = g.postcode)""",
        edits("a.street", "g.street"),
    )


def gazetteer_outcomes(addresses: str, places: str = "gazetteer") -> str:
    """Return SQL that classifies the best match in ``places`` for each row of ``addresses``."""
    best_matches = with_views(
        """SELECT *, count(*) OVER (PARTITION BY address_key, distance) AS n_best FROM options
           QUALIFY row_number() OVER (PARTITION BY address_key ORDER BY distance, place_id) = 1""",
        asked=f"""
            SELECT DISTINCT address_key, house_no, street, postcode, city, country
            FROM ({addresses}) WHERE address_key IS NOT NULL""",
        options=f"""
            FROM ({exact_matches("FROM asked", places)}) WHERE status = 'ok'
            UNION ALL FROM ({fuzzy_matches("FROM asked", places)})""",
    )
    return outcomes(best_matches, "distance")


def last_calls(max_calls: int, addresses: str | None = None) -> str:
    """Return SQL for each address's last call, out of at most ``max_calls`` attempts.

    ``response_id`` holds the attempt number, and ``addresses`` defaults to the new addresses.
    """
    return with_views(
        f"""FROM ({parsed_responses("possible")})
            WHERE status IN ('ok', 'no_match') OR response_id = {max_calls}
            QUALIFY response_id = min(response_id) OVER (PARTITION BY address_key)""",
        recorded=f"""
            SELECT *, row_number() OVER (PARTITION BY address_key ORDER BY response_id) AS n
            FROM {CALLS}""",
        possible=f"""
            SELECT address_key, n AS response_id,
                   if(recorded.response_id IS NULL, '{{"status":"error"}}', body) AS body
            FROM (SELECT address_key, unnest(range(1, {max_calls} + 1)) AS n
                  FROM ({addresses or NEW_ADDRESSES}))
            LEFT JOIN recorded USING (address_key, n)""",
    )


CALLS = "(SELECT DISTINCT * FROM provider_responses)"

LOCATED = (
    f"(FROM geocode_results r WHERE outcome = 'accepted' AND {has_valid_position('r')})"
)

KNOWN_ADDRESSES = f"""
    SELECT address_key, house_no, street, postcode, city, country, n_records, outcome, run_id
    FROM ({UNIQUE_ADDRESSES}) JOIN geocode_results USING (address_key)"""

NEW_ADDRESSES = (
    f"SELECT * FROM ({UNIQUE_ADDRESSES}) ANTI JOIN geocode_results USING (address_key)"
)

BUILD_REQUESTS = f"""
    SELECT address_key, replace(url_encode({_FORMATTED}), '%20', '+') AS query
    FROM ({NEW_ADDRESSES})"""

GEOCODE_PROVIDER = f"""
    SELECT address_key, response_id::INT AS n_calls, status, body FROM ({last_calls(3)})"""

PARSE_RESPONSES = candidate_rows(CALLS)

BEST_CANDIDATE = best_candidates(CALLS)

CLASSIFY_RESULTS = outcomes(BEST_CANDIDATE)

DEDUP_PLACES = f"""
    SELECT place_id, address_key, formatted, lat, lon, count(*) OVER place AS n_addresses
    FROM ({CLASSIFY_RESULTS}) WHERE outcome = 'accepted'
    WINDOW place AS (PARTITION BY place_id) QUALIFY address_key = min(address_key) OVER place"""

GEOCODE_EXACT = exact_matches(UNIQUE_ADDRESSES)

GEOCODE_FUZZY = fuzzy_matches(UNIQUE_ADDRESSES)

GEOCODE_WITH_GAZETTEER = gazetteer_outcomes(UNIQUE_ADDRESSES)

GEOCODE_WITH_FALLBACK = with_views(
    """SELECT address_key, coalesce(matched_on, 'none') AS matched_on,
              coalesce(n_places, 0) AS n_places, lat, lon
       FROM addresses LEFT JOIN levels USING (address_key)
       QUALIFY row_number() OVER (PARTITION BY address_key ORDER BY level) = 1""",
    addresses=UNIQUE_ADDRESSES,
    levels=" UNION ALL ".join(
        f"""SELECT address_key, {level} AS level, '{name}' AS matched_on, n_places, lat, lon
            FROM addresses JOIN (
                SELECT country, {fields}, count(*) AS n_places,
                       {lower_median("lat")} AS lat, {lower_median("lon")} AS lon
                FROM gazetteer g WHERE {has_usable_position("g")} GROUP BY ALL
            ) USING (country, {fields})"""
        for level, name, fields in (
            (1, "house", "city, postcode, street, house_no"),
            (2, "street", "city, postcode, street"),
            (3, "postcode", "postcode"),
            (4, "city", "city"),
        )
    ),
)

INTERPOLATE_HOUSE_NUMBERS = with_views(
    """SELECT address_key, low.place_id AS low_place_id, high.place_id AS high_place_id,
              low.lat + low.gap / (low.gap - high.gap) * (high.lat - low.lat) AS lat,
              (low.lon + low.gap / (low.gap - high.gap) * ((high.lon - low.lon + 540) % 360 - 180)
               + 540) % 360 - 180 AS lon
       FROM nearest low JOIN nearest high USING (address_key) WHERE low.gap < 0 AND high.gap > 0""",
    anchors=f"""
        SELECT address_key, place_id, lat, lon,
               try_cast(g.house_no AS INT) - try_cast(a.house_no AS INT) AS gap
        FROM ({UNMATCHED_ADDRESSES}) a JOIN gazetteer g USING (street, postcode, city, country)
        WHERE a.house_no SIMILAR TO '[0-9]{{1,9}}' AND g.house_no SIMILAR TO '[0-9]{{1,9}}'
          AND match_level = 'address' AND {has_valid_position("g")} AND gap % 2 = 0""",
    nearest="""
        FROM anchors QUALIFY row_number() OVER (
            PARTITION BY address_key, sign(gap) ORDER BY abs(gap), place_id) = 1""",
)

_LABEL_TRIGRAMS = trigrams("concat(' ', house_no || ' ', street, ' ')")

SUGGEST_PLACES = with_views(
    """SELECT address_key, row_number() OVER choices::INT AS choice_no, place_id, similarity
       FROM scored WHERE similarity >= 0.25
       WINDOW choices AS (PARTITION BY address_key ORDER BY similarity DESC, place_id)
       QUALIFY choice_no <= 3""",
    unresolved=f"""
        SELECT a.*, {_LABEL_TRIGRAMS} AS typed
        FROM ({UNIQUE_ADDRESSES}) a JOIN ({GEOCODE_WITH_GAZETTEER}) USING (address_key)
        WHERE outcome IN ('no_match', 'ambiguous')""",
    places=f"SELECT *, {_LABEL_TRIGRAMS} AS listed FROM gazetteer WHERE street IS NOT NULL",
    scored=f"""
        SELECT address_key, place_id, {jaccard("typed", "listed")} AS similarity
        FROM unresolved a JOIN places g USING (country)
        WHERE a.postcode = g.postcode OR a.city = g.city AND a.street = g.street""",
)

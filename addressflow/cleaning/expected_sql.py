"""DuckDB reference SQL for the expected results of the cleaning queries."""

from addressflow.duckdb_sql import edits, with_views

KEY = "sha256(concat(house_no, '|', street, '|', postcode, '|', city, '|', country))"


def clean(column: str) -> str:
    """Build a SQL expression that normalizes ``column`` and converts placeholders to null."""
    chars = f"string_split(replace(upper({column}), 'ẞ', 'SS'), '')"
    base_char = "translate(strip_accents(c), 'ŁØĐ', 'LOD')"
    ascii_folded = f"array_to_string([if({base_char} SIMILAR TO '[A-Z]', {base_char}, c) FOR c IN {chars}], '')"
    unaccented = rf"regexp_replace({ascii_folded}, '([A-Z])\pM+', '\1', 'g')"
    normalized = rf"trim(regexp_replace({unaccented}, '[^\pL\pM\pN]+', ' ', 'g'))"
    return f"nullif(regexp_replace({normalized}, '^(N A|NULL|UNKNOWN|TBD)$', ''), '')"


def cleaned(relation: str) -> str:
    """Build a query that cleans the four text fields of ``relation``."""
    return f"""
        SELECT * REPLACE (
            {clean("address_line")} AS address_line,
            replace({clean("postcode")}, ' ', '') AS postcode,
            {clean("city")} AS city,
            {clean("country")} AS country)
        FROM {relation}"""


def standardized(relation: str) -> str:
    """Build a query that derives house_no and street from an already cleaned address_line."""
    return f"""
        SELECT * EXCLUDE (words, first, last, rest), nullif(array_to_string(rest[:-2] || [
                   CASE rest[-1] WHEN 'ST' THEN 'STREET' WHEN 'RD' THEN 'ROAD'
                        WHEN 'AVE' THEN 'AVENUE' WHEN 'LN' THEN 'LANE' ELSE rest[-1] END
               ], ' '), '') AS street
        FROM (SELECT *,
                     string_split(address_line, ' ') AS words,
                     words[1] SIMILAR TO '[0-9]+[A-Z]?' AS first,
                     words[-1] SIMILAR TO '[0-9]+[A-Z]?' AS last,
                     CASE WHEN first THEN words[1] WHEN last THEN words[-1] END AS house_no,
                     CASE WHEN first THEN words[2:] WHEN last THEN words[:-2] ELSE words END AS rest
              FROM {relation})"""


def prepared(relation: str) -> str:
    """Build a query to clean and standardize ``relation``, adding reject_reason and address_key."""
    return f"""
        SELECT *,
               CASE WHEN street IS NULL THEN 'missing_street'
                    WHEN city IS NULL THEN 'missing_city'
                    WHEN country IS NULL THEN 'missing_country' END AS reject_reason,
               CASE WHEN reject_reason IS NULL THEN {KEY} END AS address_key
        FROM ({standardized(f"({cleaned(relation)})")})"""


RECORDS = with_views(
    "FROM once", once=prepared("(SELECT DISTINCT * FROM raw_addresses)")
)

UNIQUE_ADDRESSES = f"""
    SELECT address_key, house_no, street, postcode, city, country,
           min(source_id) AS source_id, max(seen_at) AS seen_at, count(*) AS n_records
    FROM ({RECORDS}) WHERE reject_reason IS NULL GROUP BY ALL"""

UNMATCHED_ADDRESSES = f"""
    FROM ({UNIQUE_ADDRESSES}) WHERE address_key NOT IN (SELECT {KEY} FROM gazetteer)"""

CLEAN_ADDRESSES = f"""
    SELECT source_id, address_line, postcode, city, country, seen_at FROM ({RECORDS})"""

STANDARDIZE_ADDRESSES = f"""
    SELECT source_id, house_no, street, postcode, city, country FROM ({RECORDS})"""

KEY_ADDRESSES = (
    f"SELECT source_id, address_key FROM ({RECORDS}) WHERE reject_reason IS NULL"
)

CHOOSE_DISPLAY_SPELLING = with_views(
    """SELECT address_key, address_line, postcode, city, country, n AS n_chosen,
              count(*) OVER address AS n_spellings, (sum(n) OVER address)::BIGINT AS n_records
       FROM spellings WINDOW address AS (PARTITION BY address_key)
       QUALIFY row_number() OVER (address ORDER BY n DESC, first_id) = 1""",
    spellings=f"""
        SELECT address_key, address_line, postcode, city, country,
               count(DISTINCT source_id) AS n, min(source_id) AS first_id
        FROM raw_addresses JOIN ({KEY_ADDRESSES}) USING (source_id) GROUP BY ALL""",
)

SPLIT_UNITS_AND_BOXES = with_views(
    f"SELECT * EXCLUDE (address_line) FROM ({standardized('remainders')})",
    found=f"""
        SELECT source_id, w,
               [i FOR i IN range(1, len(w))
                IF w[i] IN ('FLAT', 'APT', 'UNIT', 'SUITE')
                   AND w[i + 1] SIMILAR TO '[0-9]+[A-Z]?'][1] AS u,
               [i FOR i IN range(2, len(w))
                IF w[i] = 'BOX' AND w[i + 1] SIMILAR TO '[0-9]+'
                   AND (w[i - 1] = 'PO' OR w[i - 2] = 'P' AND w[i - 1] = 'O')][1] AS b
        FROM (SELECT source_id, string_split(address_line, ' ') AS w FROM ({RECORDS}))""",
    remainders="""
        SELECT source_id, w[u] AS unit_type, w[u + 1] AS unit_no, w[b + 1] AS po_box,
               array_to_string([w[i] FOR i IN range(1, len(w) + 1)
                   IF (i BETWEEN u AND u + 1
                       OR i BETWEEN b - if(w[b - 1] = 'PO', 1, 2) AND b + 1) IS NOT TRUE
               ], ' ') AS address_line
        FROM found WHERE u IS NOT NULL OR b IS NOT NULL""",
)

SPLIT_ONE_LINE_ADDRESSES = with_views(
    f"""SELECT source_id, house_no, street, postcode, city, country
        FROM lines LEFT JOIN ({standardized("parts")}) USING (source_id)""",
    lines=f"""
        SELECT source_id, ' ' || address_line AS line FROM ({RECORDS})
        WHERE address_line IS NOT NULL AND postcode IS NULL AND city IS NULL AND country IS NULL""",
    towns="""
        SELECT city, country, ' ' || city || ' ' || country AS ending,
               list(nullif(postcode, '')) AS postcodes
        FROM gazetteer GROUP BY ALL""",
    ended="""
        SELECT *, string_split(trim(left(line, length(line) - length(ending))), ' ') AS w,
               CASE WHEN list_contains(postcodes, w[-2] || w[-1]) THEN 2
                    WHEN list_contains(postcodes, w[-1]) THEN 1 ELSE 0 END AS n
        FROM lines JOIN towns ON ends_with(line, ending)
        QUALIFY row_number() OVER (
            PARTITION BY source_id ORDER BY length(ending) DESC, length(country) DESC) = 1""",
    parts="""
        SELECT source_id, array_to_string(w[:len(w) - n], ' ') AS address_line,
               CASE n WHEN 2 THEN w[-2] || w[-1] WHEN 1 THEN w[-1] END AS postcode, city, country
        FROM ended""",
)

REPAIR_POSTCODES = f"""
    SELECT address_key, a.postcode,
           CASE WHEN count(DISTINCT g.postcode) = 1 THEN min(g.postcode) END AS new_postcode,
           count(DISTINCT g.postcode) AS n_options,
           CASE WHEN n_options > 1 THEN 'ambiguous'
                WHEN a.postcode IS NULL THEN 'filled' ELSE 'corrected' END AS verdict
    FROM ({UNIQUE_ADDRESSES}) a JOIN gazetteer g USING (country, city, street)
    WHERE g.postcode IS NOT NULL AND (a.house_no IS NULL OR a.house_no = g.house_no)
    GROUP BY address_key, a.postcode HAVING bool_or(a.postcode = g.postcode) IS NOT TRUE"""

REPAIR_CITIES = with_views(
    f"""SELECT source_id, city, cities[1] AS expected_city,
               CASE WHEN city IS NULL THEN 'filled'
                    WHEN {edits("city", "cities[1]")} <= 2 THEN 'respelt'
                    ELSE 'conflict' END AS verdict
        FROM records JOIN listed USING (country, postcode)
        WHERE city IS NULL OR NOT list_contains(cities, city)""",
    records=RECORDS,
    listed="""
        SELECT country, postcode, list(city ORDER BY n DESC, city) AS cities
        FROM (SELECT country, postcode, city, count(*) AS n FROM gazetteer GROUP BY ALL)
        WHERE city IS NOT NULL GROUP BY ALL""",
)

REPAIR_SWAPPED_FIELDS = f"""
    SELECT source_id, g.postcode, min(g.city) AS city
    FROM ({RECORDS}) r JOIN gazetteer g
      ON r.country = g.country AND r.postcode = replace(g.city, ' ', '')
         AND replace(r.city, ' ', '') = g.postcode
    WHERE r.postcode <> g.postcode GROUP BY ALL"""

MINE_ABBREVIATIONS = with_views(
    r"""SELECT short_word, full_word, count(DISTINCT address_key) AS n_addresses,
               EXISTS (FROM address_rules WHERE applies_to = 'street' AND spelling = short_word
                                            AND replacement = full_word) AS has_rule
        FROM (SELECT address_key, typed[d[1]] AS short_word, listed[d[1]] AS full_word
              FROM differences WHERE len(d) = 1)
        WHERE length(short_word) <= length(full_word) - 2
          AND full_word LIKE regexp_replace(short_word, '(.)', '\1%', 'g')
        GROUP BY short_word, full_word""",
    pairs=f"""
        SELECT address_key, string_split(a.street, ' ') AS typed,
               string_split(g.street, ' ') AS listed
        FROM ({UNMATCHED_ADDRESSES}) a JOIN gazetteer g USING (house_no, postcode, city, country)""",
    differences="""
        SELECT *, [i FOR i IN range(1, len(typed) + 1) IF typed[i] <> listed[i]] AS d
        FROM pairs WHERE len(typed) = len(listed)""",
)

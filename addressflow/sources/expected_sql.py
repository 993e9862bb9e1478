"""DuckDB reference queries for the expected output of file imports and exports."""

from addressflow.duckdb_sql import has_valid_position, with_views


def _build_ingest_sql(parse_sql: str) -> str:
    columns = ("source_id", "address_line", "postcode", "city", "country", "seen_at")
    return with_views(
        f"""SELECT file_name, {", ".join(f"if(good, {name}, NULL) AS {name}" for name in columns)},
                   if(good, NULL, raw_line) AS bad_line
            FROM typed""",
        typed=f"""
            SELECT *, try_cast(id AS BIGINT) AS source_id,
                   try_strptime(seen, '%Y-%m-%d %H:%M:%S') AS seen_at,
                   well_formed AND id SIMILAR TO '[-+]?[0-9]+' AND source_id IS NOT NULL
                   AND (seen IS NULL OR strftime(seen_at, '%Y-%m-%d %H:%M:%S') = seen) AS good
            FROM ({parse_sql}) WHERE regexp_matches(raw_line, '\\S')""",
    )


LATEST_EDITS = """
    (FROM address_edits WHERE op IN ('upsert', 'delete')
     QUALIFY row_number() OVER (
         PARTITION BY source_id ORDER BY edited_at DESC, edit_id DESC) = 1)"""

LATEST_CHANGES = """
    (FROM gazetteer_changes WHERE op IN ('upsert', 'delete', 'merge')
     QUALIFY row_number() OVER (
         PARTITION BY place_id ORDER BY changed_at DESC, change_id DESC) = 1)"""

INGEST_CSV_EXPORTS = _build_ingest_sql(
    """
    SELECT file_name, raw_line, len(f) = 6 AS well_formed, f[1] AS id, f[2] AS address_line,
           f[3] AS postcode, f[4] AS city, f[5] AS country, f[6] AS seen
    FROM (SELECT *, [nullif(if(x LIKE '"%"', replace(x[2:-2], '""', '"'), x), '')
                     FOR x IN regexp_extract_all(',' || raw_line, ',("(?:[^"]|"")*"?|[^,]*)', 1)] f
          FROM export_lines
          WHERE file_name LIKE '%.csv' AND raw_line <> 'id,addr,zip,town,country,seen')"""
)

INGEST_JSON_EXPORTS = _build_ingest_sql("""
    SELECT file_name, raw_line,
           json_type(doc, 'id') IN ('BIGINT', 'UBIGINT')
           AND coalesce(json_type(doc, 'address'), 'NULL') IN ('OBJECT', 'NULL') AS well_formed,
           doc ->> 'id' AS id, doc ->> '$.address.line' AS address_line,
           doc ->> '$.address.zip' AS postcode, doc ->> '$.address.town' AS city,
           doc ->> '$.address.country' AS country, doc ->> 'seen' AS seen
    FROM (SELECT *, try_cast(nullif(raw_line, '') AS JSON) AS doc
          FROM export_lines WHERE file_name LIKE '%.jsonl')""")

EXPORT_PLACES_GEOJSON = f"""
    SELECT place_id, concat(floor(lat)::INT, '_', floor(lon)::INT) AS tile, formatted, lat, lon
    FROM final_places p WHERE {has_valid_position("p")}"""

"""Explicit schemas for every table that the library reads or writes.

Schemas are never inferred, because inference drops the leading zeros of postcodes.
"""

TEXT_FIELDS = ("address_line", "postcode", "city", "country")
ADDRESS_FIELDS = ("house_no", "street", "postcode", "city", "country")
PLACE_FIELDS = ("place_id", "formatted", "lat", "lon", "match_level")

_TEXT = "address_line STRING, postcode STRING, city STRING, country STRING"
_ADDRESS = (
    "house_no STRING, street STRING, postcode STRING, city STRING, country STRING"
)
_POSITION = "lat DOUBLE, lon DOUBLE"

SOURCE_RECORDS = f"source_id BIGINT, {_TEXT}, seen_at TIMESTAMP_NTZ"
RAW_ADDRESSES = f"{SOURCE_RECORDS}, account_id BIGINT, received_at TIMESTAMP_NTZ"
ADDRESS_EDITS = (
    f"edit_id BIGINT, source_id BIGINT, op STRING, {_TEXT}, edited_at TIMESTAMP_NTZ"
)
ADDRESS_RULES = "spelling STRING, applies_to STRING, replacement STRING"
EXPORT_LINES = "line_id BIGINT, file_name STRING, raw_line STRING"
GAZETTEER = f"place_id STRING, {_ADDRESS}, {_POSITION}, match_level STRING"
GAZETTEER_CHANGES = (
    "change_id BIGINT, place_id STRING, op STRING, merged_into STRING, "
    f"{_ADDRESS}, {_POSITION}, match_level STRING, changed_at TIMESTAMP_NTZ"
)
PROVIDER_RESPONSES = "response_id BIGINT, address_key STRING, body STRING, latency_ms INT, fetched_at TIMESTAMP_NTZ"
STOP_VISITS = f"visit_id BIGINT, trip_id BIGINT, source_id BIGINT, {_POSITION}, visited_at TIMESTAMP_NTZ"
MATCH_REVIEWS = "review_id BIGINT, source_id BIGINT, place_id STRING, is_match BOOLEAN, queued_at TIMESTAMP_NTZ"
TAGGED_LINES = "tagged_id BIGINT, address_line STRING, word_labels ARRAY<STRING>, queued_at TIMESTAMP_NTZ"
DEPOTS = f"depot_id BIGINT, depot_name STRING, {_POSITION}, service_area ARRAY<STRUCT<{_POSITION}>>"

GEOCODE_RESULTS = (
    "address_key STRING, outcome STRING, place_id STRING, formatted STRING, "
    f"{_POSITION}, match_level STRING, run_id STRING"
)
FINAL_PLACES = f"place_id STRING, formatted STRING, {_POSITION}, run_id STRING"
REJECTED_RECORDS = f"source_id BIGINT, {_TEXT}, reject_reason STRING"
UNIQUE_ADDRESSES = f"address_key STRING, {_ADDRESS}, source_id BIGINT, seen_at TIMESTAMP_NTZ, n_records BIGINT"

DATASET_TABLES = {
    "address_edits": ADDRESS_EDITS,
    "address_rules": ADDRESS_RULES,
    "depots": DEPOTS,
    "export_lines": EXPORT_LINES,
    "final_places": FINAL_PLACES,
    "gazetteer": GAZETTEER,
    "gazetteer_changes": GAZETTEER_CHANGES,
    "geocode_results": GEOCODE_RESULTS,
    "match_reviews": MATCH_REVIEWS,
    "provider_responses": PROVIDER_RESPONSES,
    "raw_addresses": RAW_ADDRESSES,
    "stop_visits": STOP_VISITS,
    "tagged_lines": TAGGED_LINES,
}

# Each table's key column for lookups and updates, which is therefore also its partition key.
TABLE_KEYS = {
    "final_places": "place_id",
    "gazetteer": "place_id",
    "geocode_results": "address_key",
    "raw_addresses": "source_id",
}

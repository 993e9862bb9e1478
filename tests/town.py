"""Test data builders for a fictional town, used in small tests with hand-computed results."""

import hashlib
import json
from datetime import datetime

JANUARY = datetime(2025, 1, 31, 23, 59, 59)
FEBRUARY = datetime(2025, 2, 1)

# Layout for a provider that returns GeoJSON features with no formatted address or distance.
FEATURE_LAYOUT = {
    "fields": {
        "status": "info.result-code",
        "candidates": "features",
        "place_id": "properties.id",
        "formatted": None,
        "lat": "geometry.coordinates[1]",
        "lon": "geometry.coordinates[0]",
        "match_level": "properties.kind",
        "distance": None,
    },
    "statuses": {"0": "ok", "9": "throttled"},
    "levels": {"house": "address", "way": "street"},
}


def record(source_id, line, time=JANUARY):
    """Build a raw_addresses row."""
    return source_id, line, "00-950", "Tinkönd", "Averland", time, 7, time


def place(place_id, house_no, street):
    """Build a gazetteer row."""
    return (
        place_id,
        house_no,
        street,
        "00950",
        "TINKOND",
        "AVERLAND",
        50.0,
        -27.0,
        "address",
    )


def key_of(house_no, street="MILL ROAD", postcode="00950"):
    """Return the SHA-256 address key for an address in the test town."""
    return hashlib.sha256(
        f"{house_no}|{street}|{postcode}|TINKOND|AVERLAND".encode()
    ).hexdigest()


def features(*kinds, code=0, coordinates=(2, 1)):
    """Build a JSON response body in ``FEATURE_LAYOUT`` with one candidate per given kind."""
    geometry = {"coordinates": coordinates}
    candidates = [
        {"properties": {"id": 17, "kind": kind}, "geometry": geometry} for kind in kinds
    ]
    return json.dumps({"info": {"result-code": code}, "features": candidates})

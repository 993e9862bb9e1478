"""Generate a small edge-case dataset.

All data is synthetic, including the malformed responses and export lines. Values are sampled from
small vocabularies so that ties, duplicates, near-duplicates and hot keys are common.
"""

import csv
import hashlib
import io
import json
import math
from datetime import datetime, timedelta
from random import Random

import pyarrow.parquet as pq

from addressflow.schemas import DATASET_TABLES
from addressflow.sources.dataset import table_path
from tests.helpers import arrow_table, random_position_near

TOWNS = {
    ("TINKOND", "AVERLAND"): (50.0, -27.0),
    ("TINKONT", "AVERLAND"): (-0.0002, 0.0003),
    ("NEW TINKOND", "AVERLAND"): (-26.0, 179.9998),
    ("ТОРЛАЙ", "NORTH QUELLIN"): (89.9997, 10.0),
}
STREETS = (
    "MILL ROAD",
    "HILL ROAD",
    "MILLER ROAD",
    "ST ODRIN STREET",
    "УЛИЦА МИРА",
    "LONG ACRE FARM INDUSTRIAL BOULEVARD",
    "QUARRY CRESCENT",
)
HOUSES = ("1", "1", "1", "2", "3", "5", "7", "07", "9", "13", "12A", None)
POSTCODES = ("00950", "00950", "QY77Y", "123", None)
PLACE_IDS = [f"{prefix}{n}" for n in range(90) for prefix in ("p", "P", "é")]
EDGE_CASE_POSITIONS = (
    (None, 1),
    (math.nan, 1),
    (0, 0),
    (95, 1),
    (1, -math.inf),
    (90, 180),
)
LEVELS = ("address",) * 8 + ("street", "locality", "Address", None)
STATUSES = ("ok",) * 5 + ("no_match", "throttled", "throttled", "error", "OK", None)
N_RECORDS = 500


def write_edge_case_dataset(output_dir, seed=0):
    """Generate every dataset table and write it to ``output_dir`` as Parquet."""
    generator = _DatasetGenerator(Random(seed))
    for name, schema in DATASET_TABLES.items():
        pq.write_table(
            arrow_table(schema, getattr(generator, name)()),
            table_path(str(output_dir), name),
        )
    return str(output_dir)


class _DatasetGenerator:
    """Random row generator with one method named after each dataset table."""

    def __init__(self, rng):
        self.random, self.pick = rng, rng.choice
        self.addresses = [self.address() for _ in range(120)]
        self.records = [self.popular(self.addresses) for _ in range(N_RECORDS)]

    def popular(self, values):
        return values[0] if self.chance(1 / 3) else self.pick(values)

    def chance(self, probability):
        return self.random.random() < probability

    def maybe(self, value):
        return None if self.chance(0.06) else value

    def maybe_cut(self, line):
        return line[: self.random.randrange(40)] if self.chance(0.1) else line

    def time(self):
        return datetime(2024, 12, 29) + timedelta(hours=12 * self.random.randrange(14))

    def with_copies(self, rows):
        rows = rows + self.random.choices(rows, k=len(rows) // 8)
        self.random.shuffle(rows)
        return rows

    def address(self):
        town = self.popular(list(TOWNS))
        return self.pick(HOUSES), self.popular(STREETS), self.pick(POSTCODES), *town

    def position(self, address):
        centre = TOWNS[address[3:]]
        if self.chance(0.2):
            return self.pick((*EDGE_CASE_POSITIONS, centre, centre, centre))
        return random_position_near(
            self.random, centre, self.pick((3, 25, 25, 80, 3000))
        )

    def place(self):
        address = self.pick(self.addresses) if self.chance(0.3) else self.address()
        fields = [self.maybe(value) for value in address]
        if self.chance(0.1):
            fields[self.pick((0, 2))] = ""
        return *fields, *self.position(address), self.pick(LEVELS)

    def typo(self, text):
        for _ in range(self.pick((0, 0, 0, 0, 0, 1, 2, 3))):
            pos = self.random.randrange(len(text))
            text = (
                text[:pos] + self.pick(("", "X", "Ж")) + text[pos + self.pick((0, 1)) :]
            )
        return text

    def typed(self, address):
        house_no, street, postcode, city, country = address
        abbreviation, full_word = self.pick(
            (("Rd.", "ROAD"), ("Cres", "CRESCENT"), ("Ул.", "УЛИЦА"))
        )
        parts = [house_no or "", self.typo(street).replace(full_word, abbreviation)]
        line = self.pick((" ", ",\t", "\xa0", "\n")).join(
            parts[:: self.pick((1, 1, -1))]
        )
        fields = [line, postcode and f"{postcode[:2]}-{postcode[2:]}", city, country]
        match self.random.randrange(16):
            case 0:
                fields[0] += self.pick(
                    (", Flat 3b unit 4", " P.O. Box 12", " PO Box apt 1 22")
                )
            case 1:
                one_line = " ".join(filter(None, fields[self.pick((0, 0, 1, 2)) :]))
                fields = [one_line, "n/a", "", None]
            case 2 | 3:
                fields[self.random.randrange(4)] = self.pick(
                    (None, "???", " tbd ", "12")
                )
            case 4:
                fields[2:] = self.typo(city), self.pick(("AVL", "a.v.l."))
            case 5:
                fields[1:3] = city, postcode
            case 6:
                fields[2] = city[:-1]
        transform = self.pick(
            (str, str.lower, lambda s: s.replace("L", "ł").replace("O", "Ö"))
        )
        return [value and transform(value) for value in fields]

    def key(self, address):
        return hashlib.sha256("|".join(v or "" for v in address).encode()).hexdigest()

    def body(self, address):
        def make_candidate():
            lat, lon = (
                x if x is None or math.isfinite(x) else 7
                for x in self.position(address)
            )
            fields = {
                "place_id": self.pick(PLACE_IDS[:12]),
                "formatted": self.pick(('1 "Mill"\nRoad', "2 Hill Road")),
                "match_level": self.pick(LEVELS),
                "distance": self.pick((0, 0, 0, 1, 1, 2, 3, -1) * 4 + ("1", 1.5)),
                "lat": "north" if self.chance(0.03) else lat,
                "lon": lon,
            }
            return {
                name: value for name, value in fields.items() if not self.chance(0.04)
            }

        status = self.pick(STATUSES)
        candidates = [make_candidate() for _ in range(self.random.randrange(4))]
        text = json.dumps(
            {"status": status, "candidates": candidates, "extra": {"a": [1]}}
        )
        malformed = (
            None,
            "",
            text[:-1],
            text + " x",
            f"[{text}]",
            '{"status":"ok","candidates":{}}',
        )
        return self.pick(malformed) if self.chance(0.2) else text

    def raw_addresses(self):
        rows = []
        for n, address in enumerate(self.records):
            account_id = self.maybe(self.popular(range(300)))
            rows.append(
                (
                    n,
                    *self.typed(address),
                    self.maybe(self.time()),
                    account_id,
                    self.time(),
                )
            )
        return self.with_copies(rows)

    def address_edits(self):
        rows = []
        for n in range(120):
            source_id = self.popular(range(N_RECORDS - 40, N_RECORDS + 10))
            op = self.pick(("upsert", "upsert", "upsert", "delete", "UPSERT"))
            rows.append(
                (
                    n,
                    source_id,
                    op,
                    *self.typed(self.records[source_id % N_RECORDS]),
                    self.time(),
                )
            )
        return self.with_copies(rows)

    def address_rules(self):
        return [
            ("CRES", "street", "CRESCENT"),
            ("УЛ", "street", "УЛИЦА"),
            ("HILL", "street", "MILLER"),
            ("MILLER", "street", "OLD MILLER"),
            ("AVL", "country", "AVERLAND"),
            ("ROAD", "country", "NOWHERE"),
            ("ST", "city", "SAINT"),
            ("ODRIN", "street", "ODRIN"),
        ]

    def export_lines(self):
        lines = [
            ("a b+.csv", "id,addr,zip,town,country,seen"),
            ("a b+.csv", ""),
            ("c.jsonl", " "),
        ]
        timestamps = ("2025-01-31 23:59:59",) * 12 + (
            None,
            "2025-02-30 10:00:00",
            "2025-1-5 10:00:00",
        )
        for _ in range(150):
            source_id = self.pick((*range(-2, 30), 2**63, "A-7", 1.5, None))
            values = [
                v and v.replace("\n", ' "x" \\')
                for v in self.typed(self.pick(self.records))
            ]
            address_fields = dict(zip(("line", "zip", "town", "country"), values))
            address = self.pick((address_fields,) * 12 + (None, "see order"))
            json_line = json.dumps(
                {"id": source_id, "address": address, "seen": self.pick(timestamps)}
            )
            fields = [source_id, *values, self.pick(timestamps)] + (
                [""] if self.chance(0.05) else []
            )
            csv_buffer = io.StringIO()
            csv.writer(csv_buffer, lineterminator="").writerow(fields)
            lines.append(
                (
                    self.pick(("a b+.csv", "d%20.csv")),
                    self.maybe_cut(csv_buffer.getvalue()),
                )
            )
            lines.append(("c.jsonl", self.maybe_cut(json_line)))
        return [(n, *line) for n, line in enumerate(lines + lines[:9])]

    def gazetteer(self):
        return [(place_id, *self.place()) for place_id in PLACE_IDS[:240]]

    def gazetteer_changes(self):
        rows = []
        for n in range(120):
            place_id, target_id = self.random.choices(PLACE_IDS[::6], k=2)
            op = self.pick(("upsert", "upsert", "delete", "rename") + ("merge",) * 4)
            rows.append(
                (n, place_id, op, self.maybe(target_id), *self.place(), self.time())
            )
        return self.with_copies(rows)

    def provider_responses(self):
        rows = []
        for n in range(400):
            address = self.popular(self.addresses)
            rows.append(
                (
                    n,
                    self.key(address),
                    self.body(address),
                    self.maybe(n % 7),
                    self.time(),
                )
            )
        return self.with_copies(rows)

    def geocode_results(self):
        outcomes = ("accepted",) * 6 + ("no_match", "ambiguous", "low_precision")
        addresses_by_key = {
            self.key(address): address for address in self.addresses[:60]
        }
        return [
            (
                key,
                self.pick(outcomes) if n else "accepted",
                self.maybe(self.popular(PLACE_IDS[100:200])),
                self.maybe(address[1]),
                *self.position(address),
                self.pick(LEVELS),
                self.pick(("w1", "w2", "load")),
            )
            for n, (key, address) in enumerate(addresses_by_key.items())
        ]

    def final_places(self):
        rows = []
        for place_id in PLACE_IDS[6:160]:
            lat, lon = self.position(self.address())
            text = self.pick(('say "hi"\n\\', "裏口 📦", *map(str, range(200))))
            rows.append((place_id, self.maybe(text), lat or 0.0, lon, "manual"))
        return rows

    def stop_visits(self):
        rows = []
        for n in range(500):
            source_id = self.popular(range(N_RECORDS + 20))
            position = self.position(self.records[source_id % N_RECORDS])
            rows.append((n, self.popular(range(40)), source_id, *position, self.time()))
        return self.with_copies(rows)

    def match_reviews(self):
        rows = []
        for n in range(600):
            source_id = self.random.randrange(N_RECORDS + 20)
            label = self.maybe(self.chance(0.5))
            rows.append((n, source_id, self.popular(PLACE_IDS), label, self.time()))
        return rows

    def tagged_lines(self):
        lines = ("7 Mill Rd", "12a  High St.", "n/a", None)
        labels = (
            ["house_no", "street", "street"],
            ["unsure", None, "street"],
            ["note"],
            None,
        )
        return [
            (n, self.pick(lines), self.pick(labels), self.time()) for n in range(80)
        ]

    def depots(self):
        depots = []
        for n, centre in enumerate(list(TOWNS.values()) * 2):
            size_m = self.pick((60, 5000, 900_000))
            vertices = [
                random_position_near(self.random, centre, size_m) for _ in range(7)
            ]
            depots.append(
                (n, *random_position_near(self.random, centre, 400), vertices)
            )
        triangle = [(-90.0, -180.0), (90.0, 0.0), (-90.0, 180.0)]
        depots += [
            (-1, *depots[0][1:3], None),
            (20, 91.0, 0.0, triangle),
            (21, -60.0, 60.0, triangle[:2]),
            (22, 0.0, math.nan, [*triangle, (None, 1.0)]),
        ]
        return [(n, f"Depot {n}", *rest) for n, *rest in depots]

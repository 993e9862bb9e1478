"""Tests for export files, GeoJSON and the source database. The malformed lines are synthetic."""

import json
import uuid
from datetime import datetime
from pathlib import Path

import pytest

from addressflow.schemas import FINAL_PLACES, RAW_ADDRESSES
from addressflow.sources.exports import read_csv_exports, read_json_exports
from addressflow.sources.geojson import export_geojson, read_geojson
from tests.helpers import frame, rows_of

HEADER = "id,addr,zip,town,country,seen"


def test_csv_reader_parses_valid_lines_and_flags_malformed_lines(spark, tmp_path):
    valid = ['1,"a, ""b"" \\", 007 ,"",#,2024-02-29 23:59:59', "-2,,,,,"]
    malformed = [
        "3,,,,",
        "4,,,,,,",
        "5.0,,,,,",
        " 6,,,,,",
        "9223372036854775808,,,,,",
        "7,,,,,2025-02-29 00:00:00",
        "8,,,,,2025-01-01 24:00:00",
        "9,,,,,2025-01-01 23:59:60",
        "10,,,,,2025-01-01",
        '11,"cut off,,,,',
        "# note",
        "id,addr,zip,tow",
        "id,addr,zip",
        "id,addr,zip,town,country,seen,extra",
        "x7,1 Mill Rd,zip,town,country,",
    ]
    (tmp_path / "a b+.csv").write_text(
        "\r\n".join([HEADER, *valid, "", " ", HEADER, *malformed])
    )
    (tmp_path / "other.jsonl").write_text("{}")
    df = read_csv_exports(spark, str(tmp_path))
    assert rows_of(df.filter("bad_line IS NULL").drop("bad_line")) == [
        ("a b+.csv", -2, None, None, None, None, None),
        (
            "a b+.csv",
            1,
            'a, "b" \\',
            " 007 ",
            None,
            "#",
            datetime(2024, 2, 29, 23, 59, 59),
        ),
    ]
    expected = [("a b+.csv", *[None] * 6, line) for line in sorted(malformed)]
    assert rows_of(df.filter("bad_line IS NOT NULL")) == expected


def test_csv_load_fails_on_missing_mapped_column(spark, tmp_path):
    (tmp_path / "a.csv").write_text("id,addr,town,country,seen\n1,a,b,c,")
    with pytest.raises(ValueError, match="lacks the columns zip"):
        read_csv_exports(
            spark, str(tmp_path), header=["id", "addr", "town", "country", "seen"]
        )
    with pytest.raises(Exception, match="a.csv has the header"):
        rows_of(read_csv_exports(spark, str(tmp_path)))


def test_only_first_line_of_split_file_is_treated_as_header(spark, tmp_path):
    (tmp_path / "a.csv").write_text("\n".join(["id,addr", *["zip,id", "1,,,,,"] * 500]))
    spark.conf.set("spark.sql.files.maxPartitionBytes", 700)
    try:
        df = read_csv_exports(spark, str(tmp_path))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    counts = rows_of(df.groupBy("bad_line").count())
    assert counts == [(None, 500), ("id,addr", 1), ("zip,id", 500)]


def test_json_reader_parses_valid_lines_and_flags_malformed_lines(spark, tmp_path):
    valid = [
        r'{"id":1,"address":{"line":"é\n","zip":"","x":1},"y":[]}',
        '{"id":2,"seen":null}',
    ]
    malformed = [
        '{"id":"3"}',
        '{"id":4.0}',
        '{"id":9223372036854775808}',
        '{"id":5,"address":""}',
        '{"id":6,"address":[]}',
        '{"id":7,"seen":""}',
        '{"id":8,"seen":1735689600}',
        '{"id":9}{"id":10}',
        '[{"id":11}]',
        '{"id":12',
        "{}",
        "null",
    ]
    (tmp_path / "a.jsonl").write_text("\n".join([*valid, "", *malformed]))
    df = read_json_exports(spark, str(tmp_path))
    records = df.filter("bad_line IS NULL").select(
        "source_id", "address_line", "postcode"
    )
    assert rows_of(records) == [(1, "é\n", ""), (2, None, None)]
    assert rows_of(df.filter("source_id IS NULL"), "bad_line") == [
        (x,) for x in sorted(malformed)
    ]


def test_export_writes_valid_geojson_and_overwrites_on_rerun(spark, tmp_path):
    places = frame(
        spark, FINAL_PLACES, [("p", None, 0.1 + 0.2, -27.5), ("out", "x", 91.0, 0.0)]
    )
    old_places = places.union(frame(spark, FINAL_PLACES, [("gone", None, 5.0, 5.0)]))
    (folder,) = {
        export_geojson(df, str(tmp_path)) for df in (old_places, old_places, places)
    }
    assert [tile.name for tile in Path(folder).glob("tile=*")] == ["tile=0_-28"]
    assert spark.read.text(str(tmp_path), recursiveFileLookup=True).count() == 1
    assert rows_of(read_geojson(spark, folder)) == [
        ("p", "0_-28", None, 0.1 + 0.2, -27.5)
    ]
    (file,) = Path(folder).glob("tile=0_-28/*.json")
    assert json.loads(file.read_text()) == {
        "type": "Feature",
        "id": "p",
        "geometry": {"type": "Point", "coordinates": [-27.5, 0.1 + 0.2]},
        "properties": {"formatted": None},
    }

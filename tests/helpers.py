"""Helpers for building small test inputs and comparing results."""

import math
import re

import duckdb
import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from addressflow.schemas import DATASET_TABLES
from addressflow.sources.dataset import table_path
from addressflow.streaming.feeds import read_feed


class FileFeed:
    """A streaming file source that tests append to, one file per micro-batch."""

    def __init__(self, spark, folder, schema):
        folder.mkdir()
        self.spark = spark
        self.folder = str(folder)
        self.schema = schema
        self.stream = read_feed(spark, self.folder, schema, files_per_batch=1)

    def send(self, *rows):
        frame(self.spark, self.schema, rows).coalesce(1).write.parquet(
            self.folder, mode="append"
        )


def arrow_table(schema, rows):
    """Build an Arrow table from tuples or dicts. Missing columns are null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def frame(spark, schema, rows):
    """Build a DataFrame from tuples or dicts. Missing columns are null."""
    return spark.createDataFrame(arrow_table(schema, rows), schema)


def rows_of(result, *columns):
    """Collect a DataFrame as sorted tuples, optionally selecting only ``columns``."""
    return _sorted_rows((result.select(*columns) if columns else result).toArrow())


def spy_on(monkeypatch, target, name):
    """Patch a function and return a list recording each call's positional arguments and result."""
    calls, original = [], getattr(target, name)

    def record_call(*args, **kwargs):
        calls.append((*args, result := original(*args, **kwargs)))
        return result

    monkeypatch.setattr(target, name, record_call)
    return calls


def shuffled_columns(result):
    """Return the input column names of each shuffle in a DataFrame's physical plan."""
    plan = result.sparkSession._jvm.PythonSQLUtils.explainString(
        result._jdf.queryExecution(), "formatted"
    )
    exchange_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan)
    return [set(re.findall(r"(\w+)#", column_list)) for column_list in exchange_inputs]


def run_sql(data_dir, sql):
    """Run a DuckDB query against a dataset directory and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in DATASET_TABLES:
            connection.read_parquet(table_path(data_dir, name)).create_view(name)
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(result, data_dir, sql):
    """Assert that a DataFrame has the same columns, types and rows as the result of ``sql``."""
    actual = result.toArrow()
    expected = run_sql(data_dir, sql)
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert actual.num_rows == expected.num_rows


def great_circle_distance_m(a, b):
    """Return the great-circle distance in metres between two (lat, lon) pairs."""
    (lat_a, lon_a), (lat_b, lon_b) = map(math.radians, a), map(math.radians, b)
    haversine = (
        math.sin((lat_b - lat_a) / 2) ** 2
        + math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2
    )
    return 2 * 6_371_000 * math.asin(math.sqrt(min(haversine, 1)))


def random_position_near(rng, centre, spread_m):
    """Sample a position about ``spread_m`` from ``centre``, handling the poles and antimeridian."""
    spread_deg = spread_m / 111_000
    lat = centre[0] + rng.gauss(0, spread_deg)
    lat = math.copysign(180, lat) - lat if abs(lat) > 90 else lat
    lon = centre[1] + rng.gauss(0, spread_deg / max(math.cos(math.radians(lat)), 1e-9))
    return lat, (lon + 180) % 360 - 180


def _sorted_rows(table):
    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=_sort_key)


def _sort_key(row):
    non_float_key = [(0,) if v is None or isinstance(v, float) else (1, v) for v in row]
    return non_float_key, [v for v in row if isinstance(v, float)]


def _values_match(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-7) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b

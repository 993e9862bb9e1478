"""Fixtures shared by all tests."""

import os

import pytest

from addressflow.cleaning import rules
from addressflow.geocoding import suggestions
from addressflow.operators import (
    incremental,
    median,
    ordered,
    proximity,
    similarity,
    skew,
)
from addressflow.plans.load import LoadTables
from addressflow.session import build_local_session
from addressflow.spatial import places
from tests.odd_dataset import write_edge_case_dataset


def pytest_addoption(parser):
    parser.addoption(
        "--dataset", default="sf0.01", help="which folder of TEST_DATA_DIR to read"
    )
    parser.addoption(
        "--odd-seed", default=0, type=int, help="seed of the generated odd dataset"
    )


@pytest.fixture(scope="session")
def spark():
    session = build_local_session("addressflow-tests", cores=4)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir(request):
    return os.path.join(
        os.environ["TEST_DATA_DIR"], request.config.getoption("--dataset")
    )


@pytest.fixture(scope="session")
def large_dir():
    """Return the path of a sample dataset with enough labels for model evaluation."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def odd_dir(request, spark, tmp_path_factory):
    return write_edge_case_dataset(
        tmp_path_factory.mktemp("odd"), request.config.getoption("--odd-seed")
    )


@pytest.fixture(params=["data_dir", "odd_dir"])
def any_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def tables(spark, tmp_path):
    """Return the results, final and rejected tables for a load. None of them exists yet."""
    return LoadTables.at(
        spark, f"{tmp_path}/results", f"{tmp_path}/final", f"{tmp_path}/rejected"
    )


@pytest.fixture
def at_scale(spark, monkeypatch):
    """Lower all size thresholds so small inputs exercise the code paths for large, skewed data."""
    for module, threshold_name, value in (
        (incremental, "SMALL_TABLE", 10),
        (incremental, "SMALL_BATCH", 150),
        (skew, "ROWS_PER_LANE", 5),
        (skew, "PAIR_ROWS_PER_LANE", 5),
        (skew, "MAX_HOT_KEYS", 8),
        (ordered, "ROWS_PER_TASK_GROUP", 4),
        (similarity, "SMALL_BLOCK", 2),
        (similarity, "RANKED_TOKENS", 20),
        (proximity, "FEW_SITES", 1),
        (proximity, "SITES_PER_CUBE", 12),
        (median, "POINTS_PER_TASK_GROUP", 30),
        (rules, "WORDS_PER_FRAME", 1),
        (suggestions, "SMALL_AREA", 4),
        (places, "SPOTS_PER_CELL", 3),
    ):
        monkeypatch.setattr(module, threshold_name, value)
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key in settings:
        spark.conf.unset(key)

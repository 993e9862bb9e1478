"""Check that each query with reference SQL returns exactly the same result as that SQL."""

from importlib import import_module
from importlib.util import find_spec

import pytest

from addressflow.cli import dataset_queries
from tests.helpers import assert_matches_sql


def queries_with_expected_sql():
    for name, query in dataset_queries().items():
        sql_module = query.__module__.replace("queries", "expected_sql")
        if find_spec(sql_module) and (
            sql := getattr(import_module(sql_module), name.upper(), None)
        ):
            yield pytest.param(query, sql, id=name)


@pytest.mark.parametrize(("query", "sql"), list(queries_with_expected_sql()))
def test_query_matches_sql_on_sample_data(spark, data_dir, query, sql):
    assert_matches_sql(query(spark, data_dir), data_dir, sql)


@pytest.mark.usefixtures("at_scale")
@pytest.mark.parametrize(("query", "sql"), list(queries_with_expected_sql()))
def test_query_matches_sql_on_edge_cases_with_hot_keys(spark, odd_dir, query, sql):
    assert_matches_sql(query(spark, odd_dir), odd_dir, sql)

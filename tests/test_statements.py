"""Tests that every named query matches its reference SQL."""

import pytest

from tests.support import assert_matches_sql
from tollgate.catalogue import get_all_queries
from tollgate.sql_text import load_all_statements

QUERIES = get_all_queries()
STATEMENTS = load_all_statements()


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_sql_on_sample_data(spark, data_root, name):
    data_dir = str(data_root / "sf0.01")
    assert_matches_sql(QUERIES[name](spark, data_dir), name, data_dir)


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_sql_on_edge_case_data(spark, awkward_dir, many_tasks, name):
    assert_matches_sql(QUERIES[name](spark, awkward_dir), name, awkward_dir)

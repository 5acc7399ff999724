"""Tests that each named query matches its reference SQL, where one is defined."""

import pytest

from tests.support.compare import assert_matches_sql
from tests.support.queries import QUERIES, SQL_BY_QUERY


@pytest.mark.parametrize("name", SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, tables, name):
    assert_matches_sql(QUERIES[name](spark, tables), tables, SQL_BY_QUERY[name])

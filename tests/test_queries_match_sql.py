"""Compare each query's result with its equivalent SQL, where one exists."""

import pytest

from tests.support import assert_matches_sql
from txflow.catalog import all_queries
from txflow.equivalent_sql import equivalent_sql

QUERIES_WITH_SQL = [query for query in all_queries().values() if equivalent_sql(query)]
QUERIES_WITHOUT_SQL = [
    query for query in all_queries().values() if not equivalent_sql(query)
]


@pytest.mark.parametrize("tables", ["sf0.01", "empty"])
@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
def test_query_matches_sql(spark, folder_of, query, tables):
    data_path = folder_of(tables)
    assert_matches_sql(query(spark, data_path), data_path, equivalent_sql(query))


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
def test_query_matches_sql_on_edge_cases_without_broadcasts(spark, folder_of, query):
    data_path = folder_of("hostile")
    assert_matches_sql(query(spark, data_path), data_path, equivalent_sql(query))


@pytest.mark.parametrize("query", QUERIES_WITHOUT_SQL)
def test_estimates_and_models_accept_empty_tables(spark, folder_of, query):
    assert len(query(spark, folder_of("empty")).collect()) <= 1

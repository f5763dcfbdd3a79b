"""Fixture for running a named query against hand-written rows."""

import pytest

from tests import made_up
from tests.support import assert_rows
from txflow.catalog import all_queries


@pytest.fixture
def given(spark, tmp_path):
    """Provide a function that writes input tables and returns a query result assertion helper."""

    def write_inputs(**tables):
        input_dir = made_up.write_tables(tmp_path, tables)

        def expect(query_name, expected_rows, **params):
            assert_rows(
                all_queries()[query_name](spark, input_dir, **params), expected_rows
            )

        return expect

    return write_inputs

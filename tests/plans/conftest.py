"""Fixture for running queries on small inputs with hand-computed expected results."""

import pytest

from tests.builders import write_inputs


@pytest.fixture
def answer(spark, tmp_path):
    """Return a function that runs a query on the given quote history and other input tables."""

    def run_query(query, history=(), **tables):
        return query(spark, write_inputs(tmp_path, coins_markets=history, **tables))

    return run_query

"""Tests that every query with a reference SQL statement returns the same rows as that statement."""

from __future__ import annotations

from functools import partial

import pytest

from closebook.queries.catalogue import catalogue
from closebook.queries.statements import load_statements
from tests.background import get_selected_params, started
from tests.comparison import assert_same_rows, run_sql

QUERIES = catalogue()
STATEMENTS = load_statements()


@pytest.fixture(scope="module")
def results(request, spark, strained, sample_dir, odd_dir):
    markets = {"sample": (spark, sample_dir), "odd": (strained, odd_dir)}

    def run_query_and_sql(market: str, name: str):
        session, data_dir = markets[market]
        return QUERIES[name](session, data_dir).toArrow(), run_sql(
            STATEMENTS[name], data_dir
        )

    cases = [
        (case["market"], case["name"])
        for case in get_selected_params(request, "test_query_equals_its_statement")
    ]
    with started(
        {case: partial(run_query_and_sql, *case) for case in cases}
    ) as futures:
        yield futures


@pytest.mark.parametrize("name", STATEMENTS)
@pytest.mark.parametrize("market", ["sample", "odd"])
def test_query_equals_its_statement(results, market, name):
    actual, expected = results[market, name].result()
    assert expected.num_rows > 0
    assert_same_rows(actual, expected)

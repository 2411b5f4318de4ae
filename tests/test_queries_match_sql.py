"""Tests that every exact query returns the same rows as its reference SQL statement."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tallyweir.cli import available_queries
from tallyweir.plans import sql
from tests.comparing import assert_same_rows

QUERIES = available_queries()


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    """Yield a future for each selected query. Queries run concurrently because a single one leaves most cores idle."""
    selected_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            name: pool.submit(
                lambda name=name: QUERIES[name](spark, data_dir).toArrow()
            )
            for name in selected_names
        }


@pytest.mark.parametrize("name", sql.names())
def test_query_matches_reference_sql(name, results, database):
    expected = database.sql(sql.statement(name)).to_arrow_table()
    assert len(expected) > 0
    assert_same_rows(results[name].result(), expected)

"""Compare each query that has a plain SQL equivalent with its reference SQL."""

import pytest

from draftmill import plain_sql
from draftmill.catalog import QUERIES
from tests.support import assert_declared_shape, assert_same_rows, run_reference_sql


@pytest.fixture(scope="module")
def data_dir(odd_dir):
    return odd_dir


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name in plain_sql.names()]
)
def test_query_matches_reference_sql(results, data_dir, name):
    expected = run_reference_sql(data_dir, name)
    assert expected.num_rows > 0
    assert_same_rows(results[name].result(), expected)
    assert_declared_shape(name, results[name].result())

"""Every query with reference SQL returns exactly the rows DuckDB computes."""

import pytest

from carelens.plans import reference_sql, reference_sql_names
from tests.conftest import data_dir
from tests.oracle import assert_same_rows
from tests.registry import QUERIES

NAMES = reference_sql_names()


def test_every_reference_statement_names_a_query():
    assert NAMES and set(NAMES) <= set(QUERIES)


@pytest.mark.parametrize("name", NAMES)
def test_matches_duckdb_at_sf001(spark, name):
    base = data_dir("sf0.01")
    assert assert_same_rows(QUERIES[name](spark, base), reference_sql(name), base) > 0


@pytest.mark.parametrize("name", NAMES)
def test_matches_duckdb_on_odd_rows(spark, name):
    """The small copy with nulls, repeated rows and repeated keys."""
    base = data_dir("odd")
    assert assert_same_rows(QUERIES[name](spark, base), reference_sql(name), base) > 0

"""Every query with reference SQL returns the same rows as that SQL run in DuckDB."""

import os

import pytest

from skymart import queries
from skymart.oracles import compare_rows, duckdb_connection, oracle_queries

ORACLES = oracle_queries()


@pytest.fixture(scope="module")
def duck(sf01):
    return duckdb_connection(sf01)


@pytest.mark.parametrize("name", sorted(ORACLES))
def test_query_matches_reference_sql(spark, sf01, duck, name):
    got = [tuple(r) for r in getattr(queries, name)(spark, sf01).collect()]
    want = duck.execute(ORACLES[name]).fetchall()
    assert compare_rows(got, want) == []


@pytest.mark.parametrize("name", ["clean_listings", "clean_weather", "listing_impact", "zip_variation"])
def test_odd_tables_match_reference_sql(spark, data_dir, name):
    odd = os.path.join(data_dir, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd table set next to the scale factors")
    got = [tuple(r) for r in getattr(queries, name)(spark, odd).collect()]
    want = duckdb_connection(odd).execute(ORACLES[name]).fetchall()
    assert compare_rows(got, want) == []

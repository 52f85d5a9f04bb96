"""Every job with a DuckDB statement returns exactly that statement's rows."""

from __future__ import annotations

import pytest

from tillspark import jobs
from tillspark.oracles import ORACLE_SQL

from .comparing import diff, duckdb_for

NAMES = sorted(ORACLE_SQL)


@pytest.fixture(scope="module")
def duck_sf001(sf001):
    return duckdb_for(sf001)


@pytest.fixture(scope="module")
def duck_odd(odd_dir):
    return duckdb_for(odd_dir)


@pytest.mark.parametrize("name", NAMES)
def test_matches_duckdb_sf001(spark, sf001, duck_sf001, name):
    problem = diff(getattr(jobs, name)(spark, sf001), duck_sf001, ORACLE_SQL[name])
    assert not problem, problem


@pytest.mark.parametrize("name", NAMES)
def test_matches_duckdb_odd_rows(spark, odd_dir, duck_odd, name):
    problem = diff(getattr(jobs, name)(spark, odd_dir), duck_odd, ORACLE_SQL[name])
    assert not problem, problem

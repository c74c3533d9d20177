"""Each job with DuckDB SQL returns the same rows as DuckDB over the same tables."""

from __future__ import annotations

import os

import pytest

from resaleflow.plans import jobs
from resaleflow.duckdb_sql import duckdb_queries

from .compare import diff, duckdb_rows, same
from .conftest import data_dir, data_root

QUERIES = {name: sql for name, sql in duckdb_queries().items() if hasattr(jobs, name)}


@pytest.mark.parametrize("name", sorted(QUERIES))
@pytest.mark.parametrize("scale", ["sf0.01"])
def test_matches_duckdb_sql(spark, name, scale):
    folder = data_dir(scale)
    result = getattr(jobs, name)(spark, folder)
    names, expected = duckdb_rows(folder, QUERIES[name])
    assert result.columns == names
    got = [tuple(r) for r in result.collect()]
    assert same(got, expected), diff(got, expected)


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_odd_tables_match_duckdb_sql(spark, name):
    """The same on the odd tables: NULLs, repeated rows and repeated keys."""
    folder = os.path.join(data_root(), "odd")
    result = getattr(jobs, name)(spark, folder)
    names, expected = duckdb_rows(folder, QUERIES[name])
    got = [tuple(r) for r in result.collect()]
    assert same(got, expected), diff(got, expected)

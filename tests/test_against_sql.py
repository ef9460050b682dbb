"""Check that every query with reference SQL returns the same rows as that SQL does in DuckDB."""

from __future__ import annotations

from contextlib import nullcontext
from functools import partial

import pytest

from patentloom.operators.entities import NoMatchError
from patentloom.queries import all_queries, check_sql
from tests.support import (
    NO_BROADCAST,
    assert_matches_sql,
    data_dir,
    session_conf,
    run_concurrently,
)

QUERIES = {name: query for name, query in all_queries().items() if check_sql(query)}
REQUIRES_MATCH = {
    "clean_inventors",
    "clean_companies",
    "clean_and_stage_feeds",
    "upsert_inventors",
}


def compare_all(spark, folder):
    def compare(query):
        assert_matches_sql(query(spark, folder), check_sql(query), folder)

    return run_concurrently(
        spark, {name: partial(compare, query) for name, query in QUERIES.items()}
    )


@pytest.fixture(scope="module")
def on_given_tables(spark):
    return compare_all(spark, data_dir("sf0.01"))


@pytest.fixture(scope="module")
def on_awkward_tables(spark, awkward_dir):
    with session_conf(spark, NO_BROADCAST):
        return compare_all(spark, awkward_dir)


@pytest.fixture(scope="module")
def on_empty_tables(spark, empty_dir):
    return compare_all(spark, empty_dir)


@pytest.mark.parametrize("name", QUERIES)
def test_matches_sql_on_sample_tables(name, on_given_tables):
    on_given_tables[name].result()


@pytest.mark.parametrize("name", QUERIES)
def test_matches_sql_on_edge_case_tables_without_auto_broadcast(
    name, on_awkward_tables
):
    on_awkward_tables[name].result()


@pytest.mark.parametrize("name", QUERIES)
def test_empty_tables(name, on_empty_tables):
    with pytest.raises(NoMatchError) if name in REQUIRES_MATCH else nullcontext():
        on_empty_tables[name].result()

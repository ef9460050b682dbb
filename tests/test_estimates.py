"""Tests that approximate results stay within their documented error bounds."""

from __future__ import annotations

import pytest

from patentloom.operators.analytics import estimates
from patentloom.queries.estimates import (
    approx_active_inventors,
    approx_portfolio_quantiles,
)
from patentloom.queries.leaders import INVENTOR_COUNTS_SQL
from patentloom.queries.technology import PATENT_SECTIONS_SQL
from patentloom.queries.text import TERM_COUNTS_SQL, approx_frequent_terms
from tests.support import connect_duckdb, make_tables

SCALE = "sf0.1"


def test_approx_active_inventors_within_error_bounds(spark, folder):
    exact = connect_duckdb(folder).sql(f"""
        SELECT (year, section_code), count(DISTINCT inventor_id) AS active
        FROM patents JOIN patent_inventor USING (patent_id)
        JOIN ({PATENT_SECTIONS_SQL}) USING (patent_id)
        WHERE year IS NOT NULL GROUP BY CUBE (year, section_code) HAVING active > 0""")
    exact = dict(exact.fetchall())
    approx = {
        row[:2]: row[2] for row in approx_active_inventors(spark, folder).collect()
    }
    assert approx == pytest.approx(exact, rel=0.03, abs=1)


def test_sketches_merge_across_releases(spark):
    def build_sketches(*inventors):
        tables = make_tables(
            spark,
            patents=[("1", None, None, None, 2020)],
            patent_cpc=[("1", "A")],
            patent_inventor=[("1", inventor) for inventor in inventors],
        )
        return estimates.active_inventor_sketches(tables)

    merged_df = estimates.estimate_active_inventors(
        build_sketches("a", "").union(build_sketches("a", "b", None))
    )
    assert [row.active_inventors for row in merged_df.collect()] == [3] * 4


def test_approx_portfolio_quantiles_within_error_bounds(spark, folder):
    sql = f"""
        SELECT country, list(patent_count) FROM ({INVENTOR_COUNTS_SQL})
        WHERE country <> '' GROUP BY country"""
    exact = dict(connect_duckdb(folder).sql(sql).fetchall())
    approx = approx_portfolio_quantiles(spark, folder).collect()
    assert {row.country for row in approx} == set(exact)
    for row in approx:
        counts = exact[row.country]
        assert (row.inventors, row.max_patents) == (len(counts), max(counts))
        for quantile, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert value in counts
            assert sum(count < value for count in counts) <= (quantile + 0.001) * len(
                counts
            )
            assert sum(count <= value for count in counts) >= (quantile - 0.001) * len(
                counts
            )


def test_approx_frequent_terms_within_error_bounds(spark, folder):
    exact = dict(
        connect_duckdb(folder)
        .sql(f"SELECT term, sum(n) FROM ({TERM_COUNTS_SQL}) GROUP BY 1")
        .fetchall()
    )
    total = sum(exact.values())
    approx = dict(approx_frequent_terms(spark, folder).collect())
    assert approx.keys() >= {
        term for term, count in exact.items() if count >= 0.002 * total
    }
    for term, estimate in approx.items():
        assert exact[term] >= 0.001 * total
        assert abs(estimate - exact[term]) <= 0.0005 * total

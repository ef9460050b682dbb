"""Tests that a refresh compresses its records and avoids expensive recomputation."""

from __future__ import annotations

from unittest.mock import patch

import pyarrow.parquet as pq

from patentloom.operators import facts
from patentloom.plans import report
from patentloom.plans.landing import LandingZone
from patentloom.sources.datasets import DataFolder
from tests.support import collect_sorted_rows, make_tables


def test_landed_records_use_zstd_compression(spark, awkward_dir, tmp_path):
    LandingZone(spark, tmp_path).land(
        DataFolder(spark, awkward_dir).read("raw_archive")
    )
    footers = map(pq.read_metadata, tmp_path.glob("*/records/*/*.parquet"))
    assert {footer.row_group(0).column(0).compression for footer in footers} == {"ZSTD"}


def test_reports_compute_inventor_patent_counts_once(spark, as_if_large):
    tables = make_tables(
        spark,
        inventors=[("I1", "Ada Vey", "DE"), ("I2", "Bo Rusk", None)],
        patent_inventor=[("1", "I1"), ("1", "I2"), ("2", "I2")],
    )
    with patch.object(
        facts, "patent_counts", wraps=facts.patent_counts
    ) as patent_counts_spy:
        results = report.compute_results(
            tables, ["top_inventors", "inventor_rank_by_country"]
        )
    assert patent_counts_spy.call_count == 1
    assert collect_sorted_rows(results["top_inventors"]) == [
        ("I1", "Ada Vey", "DE", 1),
        ("I2", "Bo Rusk", None, 2),
    ]
    assert collect_sorted_rows(results["inventor_rank_by_country"]) == [
        ("DE", "Ada Vey", 1, 1, 1, 1)
    ]

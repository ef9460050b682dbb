"""Tests for warehouse loading: strict loads, quarantine loads and rebuilds when stale."""

from __future__ import annotations

import json
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from patentloom.model import STAGED_TABLES, Tables
from patentloom.operators import quality
from patentloom.plans import load
from patentloom.sources.datasets import open_tables
from patentloom.sources.warehouse import Warehouse
from tests.support import make_warehouse_dfs, collect_sorted_rows

VALID_ROWS = {
    "patents": [("007", "", "NA", None, 2020), ("8", "Hinge", None, None, None)],
    "inventors": [("I1", "Ada Vey", "")],
    "companies": [("C1", "Orvane")],
    "patent_inventor": [("007", "I1")],
    "patent_company": [("8", "C1")],
    "patent_cpc": [("8", "A", None), ("8", "A", ""), ("8", "H", "H04L")],
}


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, tmp_path)


def make_dfs_with_extra_rows(spark, **extra):
    return make_warehouse_dfs(
        spark, **{name: rows + extra.get(name, []) for name, rows in VALID_ROWS.items()}
    )


def test_strict_load_writes_all_tables_or_none(spark, warehouse):
    load.load_strictly(make_warehouse_dfs(spark, **VALID_ROWS), warehouse)
    loaded = warehouse.tables()
    version = warehouse.log.current()
    assert collect_sorted_rows(loaded.patents) == [
        ("007", None, "NA", None, 2020),
        ("8", "Hinge", None, None, None),
    ]
    assert warehouse.sizes() == {name: len(rows) for name, rows in VALID_ROWS.items()}
    assert spark.read.parquet(f"{version}/cpc_sections").count() == 9

    invalid_dfs = make_dfs_with_extra_rows(
        spark,
        patents=[("8", "Again")],
        inventors=[("I2", "")],
        patent_inventor=[("9", "I9"), ("9", "I9"), ("8", "I2")],
        patent_cpc=[("8", "Z", "Z01"), (None, "A", "A01")],
    )
    with pytest.raises(load.LoadRefusedError) as exc_info:
        load.load_strictly(invalid_dfs, warehouse)
    assert {
        check.table_name: check.violations for check in exc_info.value.checks
    } == dict(zip(STAGED_TABLES, [2, 1, 0, 2, 0, 2], strict=True))
    assert warehouse.log.current() == version


def test_failed_load_preserves_previous_version(spark, warehouse):
    tables = make_warehouse_dfs(spark, **VALID_ROWS)
    warehouse.replace(Tables.of(spark, {"patents": tables["patents"]}))
    tables["companies"] = tables["companies"].filter(F.raise_error("stopped").isNull())
    with pytest.raises(Exception, match="stopped"):
        warehouse.replace(Tables.of(spark, tables))
    assert list(warehouse.sizes().values()) == [2, 0, 0, 0, 0, 0]


def test_rejected_rows_are_quarantined_with_reason(spark, warehouse):
    staged_dfs = make_dfs_with_extra_rows(
        spark,
        inventors=[("I2", ""), ("I1", "Zed Vey", "DE")],
        patent_inventor=[("007", "I1"), ("007", "I1"), ("8", "I2"), ("9", None)],
        patent_cpc=[("8", "G", "H04L"), ("8", "Z", "H04L")],
    )
    load_stats = {
        row.table_name: row[1:]
        for row in load.load_with_quarantine(staged_dfs, warehouse)
    }
    assert load_stats["inventors"] == (3, 1, 0, 1, 1)
    assert load_stats["patent_inventor"] == (5, 1, 1, 2, 1)
    assert collect_sorted_rows(warehouse.tables().patent_cpc) == [
        ("8", "A", None)
    ] * 2 + [("8", "G", "H04L")]
    quarantined = warehouse.quarantine().filter("table_name = 'patent_cpc'").collect()
    assert {
        row.reason: json.loads(row.record)["section_code"] for row in quarantined
    } == {
        "duplicate": "H",
        "orphan": "Z",
    }


def test_load_with_quarantine_satisfies_all_constraints(
    spark, as_if_large, warehouse, awkward_dir
):
    tables = open_tables(spark, awkward_dir)
    load_stats = load.load_with_quarantine(
        {name: tables[name] for name in STAGED_TABLES}, warehouse
    )
    assert all(
        row.staged_rows == sum(row[2:]) and row.loaded_rows for row in load_stats
    )
    assert (
        quality.count_violations(warehouse.tables()).filter("violations > 0").isEmpty()
    )


def test_self_heal_rebuilds_only_when_stale(spark, warehouse):
    def heal_stale_tables():
        return [
            state.table_name
            for state in load.self_heal(staged_dfs, warehouse)
            if state.stale
        ]

    staged_dfs = make_warehouse_dfs(spark, **VALID_ROWS)
    warehouse.replace(
        Tables.of(
            spark, {**staged_dfs, "patent_cpc": staged_dfs["patent_cpc"].limit(0)}
        )
    )
    # Add a corrupt Parquet file to make one table unreadable.
    Path(warehouse.log.current(), "companies", "part-broken.parquet").write_text(
        "not Parquet"
    )
    assert heal_stale_tables() == ["companies", "patent_cpc"]
    rebuilt_version = warehouse.log.current()
    assert heal_stale_tables() == []
    assert warehouse.log.current() == rebuilt_version


def test_self_heal_fails_when_required_tables_are_missing(spark, warehouse):
    with pytest.raises(FileNotFoundError, match="inventors"):
        load.self_heal(
            make_warehouse_dfs(spark, patents=VALID_ROWS["patents"]), warehouse
        )
    assert warehouse.log.latest() is None

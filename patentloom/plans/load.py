"""Load step: overwrite the warehouse with staged data that satisfies all constraints."""

from __future__ import annotations

import logging
from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patentloom.model import REQUIRED_TABLES, STAGED_TABLES, TABLE_SPECS, Tables
from patentloom.operators import quality
from patentloom.operators.relational.sets import row_counts, union_all
from patentloom.runtime.parallelism import run_concurrently
from patentloom.runtime.scratch import dense_scratch, materialize, scratch_scope
from patentloom.runtime.sizes import is_parquet_table
from patentloom.sources.staging import log_missing_tables
from patentloom.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

StagedTables = Mapping[str, DataFrame]


class TableCheckResult(NamedTuple):
    """Counts of a staged table's total rows and rows that violate a constraint."""

    table_name: str
    staged_rows: int
    violations: int


class TableLoadResult(NamedTuple):
    """A staged table's row counts by load outcome. The last four counts sum to ``staged_rows``."""

    table_name: str
    staged_rows: int
    null_rows: int
    orphan_rows: int
    duplicate_rows: int
    loaded_rows: int


class TableReconciliation(NamedTuple):
    """Row count comparison between a warehouse table and its staged table."""

    table_name: str
    staged_rows: int
    loaded_rows: int
    stale: bool


class LoadRefusedError(ValueError):
    """Raised when staged tables violate constraints. The warehouse is left unchanged."""

    def __init__(self, checks: list[TableCheckResult]) -> None:
        violations = {
            check.table_name: check.violations for check in checks if check.violations
        }
        super().__init__(f"rows that break a constraint, by table: {violations}")
        self.checks = checks


@scratch_scope()
@dense_scratch()
def load_strictly(staged: StagedTables, warehouse: Warehouse) -> list[TableCheckResult]:
    """Overwrite the warehouse if all staged rows are valid. Unstaged tables are loaded as empty.

    Raises:
        LoadRefusedError: If any staged row violates a constraint.
    """
    tables = _materialize_staged(warehouse.spark, staged)
    checks = [
        TableCheckResult(*row) for row in quality.count_violations(tables).collect()
    ]
    if any(check.violations for check in checks):
        raise LoadRefusedError(checks)
    warehouse.replace(tables)
    log.info("loaded %s", {check.table_name: check.staged_rows for check in checks})
    return checks


@scratch_scope()
@dense_scratch()
def load_with_quarantine(
    staged: StagedTables, warehouse: Warehouse
) -> list[TableLoadResult]:
    """Overwrite the warehouse with the valid staged rows and quarantine the rest."""
    spark = warehouse.spark
    tables = _materialize_staged(spark, staged)
    validated = run_concurrently(
        spark, STAGED_TABLES, lambda name: quality.validate_table(tables, name)
    )
    warehouse.replace(
        Tables.of(spark, {name: result.accepted for name, result in validated.items()}),
        union_all(
            _to_quarantine_records(name, result.rejected)
            for name, result in validated.items()
        ),
    )

    by_reason = (
        warehouse.quarantine().groupBy("table_name", "reason").sum("copies").collect()
    )
    rejected_counts = Counter(
        {(name, reason): count for name, reason, count in by_reason}
    )
    staged_counts = _table_row_counts(tables)
    loaded_counts = warehouse.sizes()
    load_results = [
        TableLoadResult(
            name,
            staged_counts[name],
            *(
                rejected_counts[name, reason]
                for reason in ("null", "orphan", "duplicate")
            ),
            loaded_counts[name],
        )
        for name in STAGED_TABLES
    ]
    log.info("loaded %s", load_results)
    return load_results


def reconcile_tables(
    staged: StagedTables, warehouse: Warehouse
) -> list[TableReconciliation]:
    """Compare staged and warehouse row counts.

    A warehouse table is stale if it is missing, unreadable, or empty while rows are staged.
    """
    staged_counts = _table_row_counts(Tables.of(warehouse.spark, staged))
    loaded_counts = warehouse.sizes()
    return [
        TableReconciliation(
            name,
            staged_counts[name],
            loaded_count or 0,
            stale=loaded_count is None
            or (loaded_count == 0 and staged_counts[name] > 0),
        )
        for name, loaded_count in loaded_counts.items()
    ]


def self_heal(staged: StagedTables, warehouse: Warehouse) -> list[TableReconciliation]:
    """Rebuild the warehouse if any table is stale, quarantining invalid rows.

    Returns:
        The reconciliation results from before any rebuild.

    Raises:
        FileNotFoundError: If a rebuild is needed but a required table is not staged.
    """
    results = reconcile_tables(staged, warehouse)
    if stale_tables := [result.table_name for result in results if result.stale]:
        if missing_tables := [name for name in REQUIRED_TABLES if name not in staged]:
            raise FileNotFoundError(
                f"cannot rebuild the warehouse without staged {missing_tables}"
            )
        log.info("rebuilding the warehouse because of %s", stale_tables)
        load_with_quarantine(staged, warehouse)
    return results


def _materialize_staged(spark: SparkSession, staged: StagedTables) -> Tables:
    """Materialize non-Parquet staged tables and conform all tables to the warehouse schema.

    Validation and loading read each table several times, so its CSV is parsed once up front.
    """
    log_missing_tables(staged)
    non_parquet_names = [name for name in staged if not is_parquet_table(staged[name])]
    materialized = run_concurrently(
        spark, non_parquet_names, lambda name: materialize(staged[name])
    )
    return quality.conform_to_warehouse_schema(
        Tables.of(spark, {**staged, **materialized})
    )


def _table_row_counts(tables: Tables) -> dict[str, int]:
    return row_counts({name: tables[name] for name in STAGED_TABLES}).first().asDict()


def _to_quarantine_records(table_name: str, rejected: DataFrame) -> DataFrame:
    record = F.to_json(
        F.struct(*TABLE_SPECS[table_name].schema.names), {"ignoreNullFields": "false"}
    )
    return rejected.select(
        F.lit(table_name).alias("table_name"),
        "reason",
        record.alias("record"),
        "copies",
    )

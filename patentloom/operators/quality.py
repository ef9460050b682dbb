"""Data quality checks for the warehouse constraints, which Parquet does not enforce.

Values are compared exactly as stored. The primary and foreign key checks skip keys containing nulls.
"""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patentloom.functions.strings import empty_as_null
from patentloom.model import STAGED_TABLES, TABLE_SPECS, TEXT, Tables, TableSpec
from patentloom.operators.relational.dedup import keep_first
from patentloom.operators.relational.joins import sparse_skew_join
from patentloom.operators.relational.sets import union_all
from patentloom.runtime.scratch import materialize
from patentloom.runtime.sizes import materialize_for_size_stats


class ValidationResult(NamedTuple):
    """The rows accepted for loading, and the rejected rows with their ``reason``.

    Identical duplicates are listed once, with their count in ``copies``.
    """

    accepted: DataFrame
    rejected: DataFrame


def check_primary_key(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return duplicate key values with their row count ``n``."""
    counts = df.dropna(subset=key).groupBy(*key).agg(F.count("*").alias("n"))
    return counts.filter(F.col("n") > 1)


def check_not_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count nulls and empty strings (which become null on load) in each column."""
    column_stats = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.count("*").alias("total_rows"),
            F.count_if(F.col(name).isNull()).alias("null_rows"),
            F.count_if(F.col(name) == "").alias("empty_rows"),
        )
        for name in columns
    ]
    return df.agg(F.array(*column_stats).alias("tallies")).select(F.inline("tallies"))


def check_foreign_key(
    child_df: DataFrame, parent_df: DataFrame, column: str
) -> DataFrame:
    """Return each orphaned foreign key as ``missing_value``, with its row count ``n``."""
    key_counts = (
        child_df.dropna(subset=column).groupBy(column).agg(F.count("*").alias("n"))
    )
    orphans = key_counts.join(parent_df.select(column).distinct(), column, "left_anti")
    return orphans.withColumnRenamed(column, "missing_value")


def find_duplicate_keys(tables: Tables) -> DataFrame:
    """Run :func:`check_primary_key` on every table; ``key_2`` is null for single-column keys."""

    def check_table(name: str) -> DataFrame:
        key = TABLE_SPECS[name].key
        key_cols = [
            F.col(column).alias(f"key_{i}") for i, column in enumerate(key, start=1)
        ]
        return check_primary_key(tables[name], key).select(
            _table_name(name), *key_cols, "n"
        )

    return union_all(map(check_table, STAGED_TABLES)).select(
        "table_name", "key_1", "key_2", "n"
    )


def count_missing_values(tables: Tables) -> DataFrame:
    """Run :func:`check_not_null` on every required column."""
    return union_all(
        check_not_null(tables[name], TABLE_SPECS[name].required).select(
            _table_name(name), "*"
        )
        for name in STAGED_TABLES
        if TABLE_SPECS[name].required
    )


def find_orphan_keys(tables: Tables) -> DataFrame:
    """Run :func:`check_foreign_key` on every foreign key relationship."""
    return union_all(
        check_foreign_key(tables[name], tables[parent], column).select(
            _table_name(name), F.lit(column).alias("column_name"), "*"
        )
        for name in STAGED_TABLES
        for column, parent in TABLE_SPECS[name].parents.items()
    )


def conform_to_warehouse_schema(tables: Tables) -> Tables:
    """Select and cast each table's declared columns, converting empty strings to null."""

    def conform_table(name: str) -> DataFrame:
        def cast_column(column: str, data_type: object) -> Column:
            typed_col = F.col(column).cast(data_type)
            return (empty_as_null(typed_col) if data_type == TEXT else typed_col).alias(
                column
            )

        schema = TABLE_SPECS[name].schema
        return tables[name].select(
            *(cast_column(field.name, field.dataType) for field in schema)
        )

    return Tables(tables.spark, conform_table)


def count_violations(tables: Tables) -> DataFrame:
    """Count each table's rows (``staged_rows``) and those failing any constraint (``violations``)."""

    def count_table_violations(name: str) -> DataFrame:
        spec = TABLE_SPECS[name]
        parents = {column: tables[parent] for column, parent in spec.parents.items()}
        key_counts = (
            _with_reject_reason(tables[name], spec.required, parents)
            .groupBy(*spec.key)
            .agg(F.count("*").alias("rows"), F.count("reason").alias("defective"))
        )
        is_duplicate = (F.col("rows") > 1) & ~_any_null(spec.key)
        violations = F.when(is_duplicate, F.col("rows")).otherwise(F.col("defective"))
        return key_counts.agg(
            _table_name(name),
            F.coalesce(F.sum("rows"), F.lit(0)).alias("staged_rows"),
            F.coalesce(F.sum(violations), F.lit(0)).alias("violations"),
        )

    return union_all(map(count_table_violations, STAGED_TABLES))


def validate_table(tables: Tables, name: str) -> ValidationResult:
    """Reject a table's rows on their first failed check: ``null``, ``orphan`` or ``duplicate``.

    Rows that reference a rejected parent count as orphans. Among rows with the same key, the one
    that sorts first is kept.
    """
    spec = TABLE_SPECS[name]
    parents = {
        column: tables[parent].dropna(subset=_required_columns(TABLE_SPECS[parent]))
        for column, parent in spec.parents.items()
    }
    flagged_df = _with_reject_reason(tables[name], _required_columns(spec), parents)
    if parents:
        flagged_df = materialize(flagged_df)
    valid_df = flagged_df.filter(F.col("reason").isNull()).drop("reason")

    # Only rows with duplicate keys are compared on all columns; the rest skip the aggregation.
    duplicate_keys = materialize(check_primary_key(valid_df, spec.key).drop("n"))
    candidates = sparse_skew_join(
        valid_df, duplicate_keys, spec.key, "left_semi"
    ).select(*spec.schema.names)
    deduped_df = keep_first(candidates, spec.key, F.struct(*spec.schema.names))
    duplicates = (
        candidates.withColumn("copies", F.lit(1))
        .union(deduped_df.withColumn("copies", F.lit(-1)))
        .groupBy(*spec.schema.names)
        .agg(F.lit("duplicate").alias("reason"), F.sum("copies").alias("copies"))
        .filter(F.col("copies") > 0)
    )
    invalid_df = flagged_df.filter(F.col("reason").isNotNull()).withColumn(
        "copies", F.lit(1)
    )
    return ValidationResult(
        accepted=deduped_df.unionByName(
            sparse_skew_join(valid_df, duplicate_keys, spec.key, "left_anti")
        ),
        rejected=duplicates.unionByName(invalid_df),
    )


def _required_columns(spec: TableSpec) -> list[str]:
    """Return the non-nullable columns: the first key column and those declared as required."""
    return list(dict.fromkeys([spec.key[0], *spec.required]))


def _with_reject_reason(
    df: DataFrame, required_cols: Sequence[str], parents: Mapping[str, DataFrame]
) -> DataFrame:
    """Add a ``reason`` to rows that lack a required value (``null``) or a parent (``orphan``)."""
    flagged_df, is_orphan = df, _any_null(parents)
    for column, parent_df in parents.items():
        orphan_keys = check_foreign_key(df, parent_df, column).toDF(
            column, f"orphans_of_{column}"
        )
        flagged_df = sparse_skew_join(
            flagged_df, materialize_for_size_stats(orphan_keys), column, "left"
        )
        is_orphan |= F.col(f"orphans_of_{column}").isNotNull()
    reason = F.when(_any_null(required_cols), "null").when(is_orphan, "orphan")
    return flagged_df.select(*df.columns, reason.alias("reason"))


def _any_null(columns: Iterable[str]) -> Column:
    return reduce(
        operator.or_, (F.col(name).isNull() for name in columns), F.lit(False)
    )


def _table_name(name: str) -> Column:
    return F.lit(name).alias("table_name")

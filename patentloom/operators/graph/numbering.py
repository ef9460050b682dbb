"""Integer surrogate keys for inventor ids, which make each pass of an iterative job much cheaper."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patentloom.model import Tables
from patentloom.operators.relational.joins import HotKeys, skew_join
from patentloom.operators.relational.ordering import number_rows
from patentloom.runtime.scratch import materialize


class InventorIndex:
    """An order-preserving mapping from inventor ids to integer surrogate keys."""

    def __init__(self, tables: Tables) -> None:
        self._links = tables.patent_inventor.filter(F.col("patent_id").isNotNull())
        self._numbers = number_rows(
            tables.inventors.select("inventor_id"), ["inventor_id"], "number"
        )

    def team_members(self) -> DataFrame:
        """Return known inventors' distinct patent links, with surrogate keys as ``inventor_id``."""
        matched_links = skew_join(self._links, self._numbers, "inventor_id")
        return matched_links.select(
            F.col("number").alias("inventor_id"), "patent_id"
        ).distinct()

    def with_ids(self, df: DataFrame, *extra_cols: str) -> DataFrame:
        """Restore original ids in ``inventor_id`` and ``extra_cols``, given one row per inventor."""
        restored = df = materialize(df) if extra_cols else df
        for column in extra_cols:
            restored = skew_join(
                restored, self._ids(column), column, hot=HotKeys(df, column)
            )
        restored = restored.join(self._ids("inventor_id"), "inventor_id")
        id_columns = {
            column: F.col(f"_{column}") for column in ("inventor_id", *extra_cols)
        }
        return restored.withColumns(id_columns).select(*df.columns)

    def _ids(self, column: str) -> DataFrame:
        return self._numbers.toDF(f"_{column}", column)

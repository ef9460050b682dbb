"""The warehouse: seven Parquet tables that are overwritten or merged atomically as a group."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patentloom.model import STAGED_TABLES, TABLE_SPECS, Tables
from patentloom.operators.merging import patent_ownership_by_year
from patentloom.runtime.parallelism import run_concurrently
from patentloom.sources.patches import PatchedTables, StoredTableSpec

log = logging.getLogger(__name__)

COMPANY_YEAR_COUNTS = "company_year_counts"

# The merge key is a table's first key column: a merge replaces an entity or all links of a patent.
STORED_TABLES = {
    **{
        name: StoredTableSpec(spec.schema, spec.key[:1])
        for name, spec in TABLE_SPECS.items()
    },
    COMPANY_YEAR_COUNTS: StoredTableSpec(
        "company_id string, year int, patent_count bigint", ["company_id", "year"]
    ),
    "quarantine": StoredTableSpec(
        "table_name string, reason string, record string, copies bigint", []
    ),
}


class Warehouse(PatchedTables):
    """The warehouse tables stored under a root directory."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        patents_spec = STORED_TABLES["patents"]._replace(partition_by=["year"])
        super().__init__(spark, root, STORED_TABLES | {"patents": patents_spec})

    def replace(self, tables: Tables, quarantine: DataFrame | None = None) -> None:
        """Overwrite all seven tables, publishing the new version only after every write ends."""
        datasets = {name: tables[name] for name in TABLE_SPECS}
        self.write_whole(
            datasets if quarantine is None else datasets | {"quarantine": quarantine}
        )

    def tables(self) -> Tables:
        """Return a snapshot that stays readable and consistent during later loads and merges."""
        version = self.current()

        def read_table(name: str) -> DataFrame:
            if name not in version:
                raise FileNotFoundError(f"{self.log.root} has no table {name}")
            return version.read(name)

        return Tables(self.spark, read_table)

    def company_year_counts(self) -> DataFrame:
        """Return patent counts by company and year, stored and maintained from the first merge."""
        version, tables = self.current(), self.tables()
        if COMPANY_YEAR_COUNTS in version:
            return version.read(COMPANY_YEAR_COUNTS)
        ownership = patent_ownership_by_year(tables.patents, tables.patent_company)
        return ownership.groupBy("company_id", "year").agg(
            F.count("*").alias("patent_count")
        )

    def quarantine(self) -> DataFrame:
        """Return the last load's quarantined rows as JSON, with table, reason and copy count."""
        return self.current().read("quarantine")

    def sizes(self) -> Mapping[str, int | None]:
        """Return the row count of each loaded table, or ``None`` if it is missing or unreadable."""
        if not self.log.latest():
            return dict.fromkeys(STAGED_TABLES)
        tables = self.tables()

        def count_rows(name: str) -> int | None:
            try:
                return tables[name].count()
            except (FileNotFoundError, PySparkException, Py4JJavaError):
                log.warning("the warehouse table %s cannot be read", name)
                return None

        return run_concurrently(self.spark, STAGED_TABLES, count_rows)

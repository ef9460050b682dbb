"""Analysis step: run named Spark SQL statements against the seven tables."""

from __future__ import annotations

from collections.abc import Mapping
from importlib import resources

from pyspark.sql import DataFrame

from patentloom.model import TABLE_SPECS, Tables

_STANDARD_FILES = {
    "Q1": "top_inventors.sql",
    "Q2": "top_companies.sql",
    "Q3": "top_countries.sql",
    "Q4": "patents_per_year.sql",
    "Q5": "patent_details.sql",
    "Q6": "company_yearly_average.sql",
    "Q7": "inventor_rank_by_country.sql",
    "Q8": "cpc_section_counts.sql",
    "Q9": "cpc_section_trend.sql",
}


def standard_statements() -> dict[str, str]:
    """Load the nine standard SQL statements, keyed by name."""
    sql_dir = resources.files(__name__)
    return {
        name: (sql_dir / file).read_text("utf-8")
        for name, file in _STANDARD_FILES.items()
    }


def register_views(tables: Tables) -> None:
    """Register each of the seven tables as a temporary view with the same name."""
    for name in TABLE_SPECS:
        tables[name].createOrReplaceTempView(name)


def run_statements(
    tables: Tables,
    statements: Mapping[str, str] | None = None,
    params: Mapping[str, object] | None = None,
) -> dict[str, DataFrame]:
    """Run each SQL statement and return the results, keyed by statement name.

    Args:
        tables: Input tables to register as temporary views.
        statements: SQL text keyed by name. Defaults to the nine standard statements.
        params: Values to bind to ``:name`` parameters in the statements.
    """
    if statements is None:
        statements = standard_statements()
    if not statements:
        raise ValueError("there are no statements to run")
    register_views(tables)
    sql_args = dict(params) if params else None
    return {name: tables.spark.sql(sql, sql_args) for name, sql in statements.items()}

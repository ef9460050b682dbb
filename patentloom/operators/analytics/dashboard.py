"""Dashboard queries: KPIs, filter options and panels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patentloom.model import Tables
from patentloom.operators import facts
from patentloom.operators.analytics import (
    details,
    leaderboards,
    rankings,
    technology,
    trends,
)
from patentloom.operators.analytics.geography import with_iso3
from patentloom.operators.relational.ordering import with_position
from patentloom.operators.relational.sets import union_all
from patentloom.runtime.sizes import materialize_for_size_stats
from patentloom.settings import YearWindow

_SIZE_COLUMNS = {
    "patents": "patents",
    "inventors": "inventors",
    "companies": "companies",
    "patent_inventor": "links_pi",
    "patent_company": "links_pc",
    "patent_cpc": "cpc_links",
}


def warehouse_kpis(tables: Tables) -> DataFrame:
    """Return a single row with each table's row count and the range of patent years."""
    counts = [
        tables[table].agg(F.count("*").alias(name))
        for table, name in _SIZE_COLUMNS.items()
    ]
    year_range = tables.patents.agg(
        F.min("year").alias("min_year"), F.max("year").alias("max_year")
    )
    metrics = union_all([*counts, year_range])
    return metrics.agg(*(F.max(name).alias(name) for name in metrics.columns))


def get_filter_options(tables: Tables) -> DataFrame:
    """Return the distinct years with patents and countries with ranked inventors, each sorted."""
    active = tables.patent_inventor.filter(F.col("patent_id").isNotNull()).select(
        "inventor_id"
    )
    sources = {
        "year": facts.patent_years(tables),
        "country": facts.inventors_with_country(tables).join(
            active.distinct(), "inventor_id"
        ),
    }
    return union_all(
        with_position(df.select(name).distinct().orderBy(name)).select(
            F.lit(name).alias("dimension"),
            F.col(name).cast("string").alias("value"),
            "position",
        )
        for name, df in sources.items()
    )


def dashboard_snapshot(
    tables: Tables,
    window: YearWindow | None = None,
    top_n: int = 10,
    country: str | None = None,
) -> DataFrame:
    """Return the main panels for a dashboard request as ``panel, position, item, value``.

    Args:
        tables: The tables to report on.
        window: Year range of the trend panel. Other panels always cover all years.
        top_n: Number of inventors, companies and countries to list.
        country: Country filter for the ``country_leaders`` panel. Defaults to all countries.
    """
    kpis = warehouse_kpis(tables)
    kpi_entries = [
        F.struct(*_panel_entry_columns(F.lit(position), F.lit(name), F.col(name)))
        for position, name in enumerate(kpis.columns, start=1)
    ]
    counts = materialize_for_size_stats(leaderboards.inventor_counts(tables))
    top_inventors = leaderboards.leading_inventors(counts, top_n)
    panel_specs = {
        "trend": (trends.patents_per_year(tables, window), "year", "patent_count"),
        "inventors": (top_inventors, "inventor_id", "patent_count"),
        "companies": (
            leaderboards.top_companies(tables, top_n),
            "company_id",
            "patent_count",
        ),
        "countries": (
            leaderboards.top_countries(tables, top_n),
            "country",
            "patent_count",
        ),
        "sections": (
            technology.cpc_section_counts(tables),
            "section_code",
            "patent_count",
        ),
        "country_leaders": (
            rankings.country_leaders(counts, country),
            "inventor",
            "global_row",
        ),
        "recent": (details.recent_patents(tables), "patent_id", "year"),
    }
    panels = {"kpis": kpis.select(F.inline(F.array(*kpi_entries)))}
    for panel, (df, item_col, value_col) in panel_specs.items():
        entry_cols = _panel_entry_columns(
            F.col("position"), F.col(item_col), F.col(value_col)
        )
        panels[panel] = with_position(df).select(*entry_cols)
    return _union_panels(panels)


def detail_panels(tables: Tables) -> DataFrame:
    """Return the filter-independent panels: company averages, the world map and the section trend.

    Each row has a ``position``, ``item`` and ``label``. Columns a panel does not use are null.
    """
    averages = with_position(leaderboards.company_yearly_average(tables))
    countries = with_iso3(with_position(leaderboards.top_countries(tables)))
    sections = with_position(technology.cpc_section_trend(tables))
    panels = {
        "company_averages": averages.withColumnsRenamed(
            {"company_id": "item", "company": "label", "total_patents": "patent_count"}
        ),
        "map": countries.withColumnsRenamed({"country": "item", "iso3": "label"}),
        "section_trend": sections.withColumnsRenamed(
            {"section_code": "item", "description": "label"}
        ),
    }
    value_cols = ["year", "patent_count", "years_active", "avg_patents_per_year"]
    return _union_panels(panels).select(
        "panel", "position", "item", "label", *value_cols
    )


def all_panels(
    tables: Tables,
    window: YearWindow | None = None,
    top_n: int = 10,
    country: str | None = None,
) -> DataFrame:
    """Return the union of :func:`dashboard_snapshot` and :func:`detail_panels`."""
    return union_all(
        [dashboard_snapshot(tables, window, top_n, country), detail_panels(tables)]
    )


def _union_panels(panels: dict[str, DataFrame]) -> DataFrame:
    return union_all(
        df.select(F.lit(panel).alias("panel"), "*") for panel, df in panels.items()
    )


def _panel_entry_columns(position: Column, item: Column, value: Column) -> list[Column]:
    return [
        position.alias("position"),
        item.cast("string").alias("item"),
        value.cast("bigint").alias("value"),
    ]

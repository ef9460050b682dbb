"""Reports, chart series and dashboard data computed directly from the staged tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patentloom.operators.analytics import dashboard
from patentloom.operators.relational.ordering import with_position
from patentloom.operators.relational.sets import union_all
from patentloom.plans import report
from patentloom.plans.statements import run_statements
from patentloom.queries import details, leaders, technology, trends
from patentloom.runtime.scratch import new_scratch_path
from patentloom.settings import YearWindow
from patentloom.sources.datasets import open_tables

DASHBOARD_YEARS = YearWindow(2021, 2023)

_POSITION = "(row_number() OVER ())::INT AS position"


def run_named_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the nine standard SQL queries and return each row as a ``cells`` array of strings."""

    def to_cells(name: str, result: DataFrame) -> DataFrame:
        return with_position(report.format_as_text(result)).select(
            F.lit(name).alias("query_name"),
            "position",
            F.array(*result.columns).alias("cells"),
        )

    results = run_statements(open_tables(spark, data_dir))
    return union_all(to_cells(name, result) for name, result in results.items())


_AVERAGES_AS_TEXT = f"""
SELECT * REPLACE (printf('%.2f', avg_patents_per_year) AS avg_patents_per_year)
FROM ({leaders.COMPANY_YEARLY_AVERAGE_SQL})"""
_FIRST_DETAILS = f"""
SELECT * EXCLUDE (inventor_id, company_id) FROM ({details.PATENT_DETAILS_SQL}) LIMIT 50"""
_FIRST_RANKED = f"{leaders.INVENTOR_RANK_BY_COUNTRY_SQL} LIMIT 50"

RUN_NAMED_QUERIES_SQL = " UNION ALL ".join(
    f"""
SELECT 'Q{number}' AS query_name, {_POSITION}, list_value(*COLUMNS(*)) AS cells
FROM (SELECT COLUMNS(*)::TEXT FROM ({statement}))"""
    for number, statement in enumerate(
        [
            leaders.TOP_INVENTORS_SQL,
            leaders.TOP_COMPANIES_SQL,
            leaders.TOP_COUNTRIES_SQL,
            trends.PATENTS_PER_YEAR_SQL,
            _FIRST_DETAILS,
            _AVERAGES_AS_TEXT,
            _FIRST_RANKED,
            technology.CPC_SECTION_COUNTS_SQL,
            technology.CPC_SECTION_TREND_SQL,
        ],
        start=1,
    )
)


def export_reports_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the six CSV reports and read their records back."""
    reports_dir = output_dir or new_scratch_path(spark, "reports")
    results = report.compute_results(open_tables(spark, data_dir), report.REPORT_NAMES)
    report.export_reports(spark, results, reports_dir)
    return report.read_reports(spark, reports_dir)


EXPORT_REPORTS_CSV_SQL = " UNION ALL ".join(
    f"""
SELECT '{name}' AS report, 0 AS position, list(column_name) AS cells FROM (DESCRIBE {statement})
UNION ALL SELECT '{name}', {_POSITION}, list_value(*COLUMNS(*))
FROM (SELECT nullif(COLUMNS(*)::TEXT, '') FROM ({statement}))"""
    for name, statement in {
        "top_inventors": leaders.TOP_INVENTORS_SQL,
        "top_companies": leaders.TOP_COMPANIES_SQL,
        "top_countries": leaders.TOP_COUNTRIES_SQL,
        "country_trends": trends.PATENTS_PER_YEAR_SQL,
        "companies_avg_per_year": _AVERAGES_AS_TEXT,
        "inventor_rank_by_country": _FIRST_RANKED,
    }.items()
)


def summary_report_json(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the JSON summary and read its entries back."""
    tables = open_tables(spark, data_dir)
    summary_dir = output_dir or new_scratch_path(spark, "summary")
    results = report.compute_results(tables, report.SUMMARY_ARRAYS)
    report.write_summary(report.build_summary(tables, results), summary_dir)
    return report.read_summary(spark, summary_dir)


SUMMARY_REPORT_JSON_SQL = f"""
SELECT 'total_patents' AS section, 1 AS position, NULL::TEXT AS name, NULL::TEXT AS country,
    NULL::INT AS year, count(*) AS patents, NULL::DOUBLE AS share FROM patents
UNION ALL SELECT 'top_inventors', {_POSITION}, inventor, country, NULL, patent_count, NULL
FROM ({leaders.TOP_INVENTORS_SQL})
UNION ALL SELECT 'top_companies', {_POSITION}, company, NULL, NULL, patent_count, NULL
FROM ({leaders.TOP_COMPANIES_SQL})
UNION ALL SELECT 'top_countries', {_POSITION}, NULL, country, NULL, patent_count, share
FROM ({leaders.COUNTRY_SHARE_SQL})
UNION ALL SELECT 'patents_per_year', {_POSITION}, NULL, NULL, year, patent_count, NULL
FROM ({trends.PATENTS_PER_YEAR_SQL})"""


def chart_series(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the series for the five charts and read their data points back."""
    charts_dir = output_dir or new_scratch_path(spark, "charts")
    result_names = [name for name, _ in report.CHARTS.values()]
    results = report.compute_results(open_tables(spark, data_dir), result_names)
    report.write_charts(report.chart_series(results), charts_dir)
    return report.read_charts(spark, charts_dir)


CHART_SERIES_SQL = " UNION ALL ".join(
    f"""
SELECT *, (sum(patent_count) OVER ())::BIGINT AS chart_total
FROM (SELECT '{chart}' AS chart, {_POSITION}, {label}::TEXT AS label, patent_count FROM ({query}))
"""
    for chart, label, query in [
        ("trend", "year", trends.PATENTS_PER_YEAR_SQL),
        ("top_countries", "country", leaders.TOP_COUNTRIES_SQL),
        ("top_companies", "company", leaders.TOP_COMPANIES_SQL),
        ("top_inventors", "inventor", leaders.TOP_INVENTORS_SQL),
        ("cpc_sections", "label", technology.CPC_SECTION_SHARE_SQL),
    ]
)


def warehouse_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the warehouse KPIs: table row counts and the year range."""
    return dashboard.warehouse_kpis(open_tables(spark, data_dir))


WAREHOUSE_KPIS_SQL = """
SELECT count(*) AS patents,
    (FROM inventors SELECT count(*)) AS inventors, (FROM companies SELECT count(*)) AS companies,
    (FROM patent_inventor SELECT count(*)) AS links_pi,
    (FROM patent_company SELECT count(*)) AS links_pc,
    (FROM patent_cpc SELECT count(*)) AS cpc_links, min(year) AS min_year, max(year) AS max_year
FROM patents"""


def filter_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sorted year and country options for the dashboard filters."""
    return dashboard.get_filter_options(open_tables(spark, data_dir))


FILTER_DOMAINS_SQL = f"""
SELECT 'year' AS dimension, year::TEXT AS value, {_POSITION} FROM ({trends.PATENTS_PER_YEAR_SQL})
UNION ALL SELECT 'country', country, (row_number() OVER (ORDER BY country))::INT
FROM ({leaders.COUNTRY_COUNTS_SQL})"""


def dashboard_snapshot(
    spark: SparkSession,
    data_dir: str,
    window: YearWindow | None = DASHBOARD_YEARS,
    top_n: int = 20,
    country: str | None = "US",
) -> DataFrame:
    """Return the data for all panels in a single dashboard request."""
    return dashboard.dashboard_snapshot(
        open_tables(spark, data_dir), window, top_n, country
    )


_KPI_ENTRIES = f"""
SELECT unnest(list_value(UNPACK(alias(COLUMNS(*))))) AS name,
    unnest(list_value(*COLUMNS(*))) AS size
FROM ({WAREHOUSE_KPIS_SQL})"""
_DASHBOARD_TREND_SQL = (
    f"FROM ({trends.PATENTS_PER_YEAR_SQL}) WHERE year BETWEEN 2021 AND 2023"
)
_DASHBOARD_LEADERS_SQL = (
    f"FROM ({leaders.COUNTRY_LEADERBOARD_SQL}) WHERE country = 'US'"
)

DASHBOARD_SNAPSHOT_SQL = " UNION ALL ".join(
    f"""
SELECT '{panel}' AS panel, {_POSITION}, {item_col}::TEXT AS item, {value_col}::BIGINT AS value
FROM ({query})"""
    for panel, item_col, value_col, query in [
        ("kpis", "name", "size", _KPI_ENTRIES),
        ("trend", "year", "patent_count", _DASHBOARD_TREND_SQL),
        (
            "inventors",
            "inventor_id",
            "patent_count",
            f"{leaders.INVENTOR_COUNTS_SQL} LIMIT 20",
        ),
        (
            "companies",
            "company_id",
            "patent_count",
            f"{leaders.COMPANY_COUNTS_SQL} LIMIT 20",
        ),
        (
            "countries",
            "country",
            "patent_count",
            f"{leaders.COUNTRY_COUNTS_SQL} LIMIT 20",
        ),
        ("sections", "section_code", "patent_count", technology.CPC_SECTION_COUNTS_SQL),
        ("country_leaders", "inventor", "global_row", _DASHBOARD_LEADERS_SQL),
        ("recent", "patent_id", "year", details.RECENT_PATENTS_SQL),
    ]
)


def dashboard_detail_panels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data for the company averages, world map and section trend panels."""
    return dashboard.detail_panels(open_tables(spark, data_dir))

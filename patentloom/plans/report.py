"""Report and chart steps: export small results as CSV reports, a JSON summary and chart series."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from patentloom.model import Tables, empty_frame
from patentloom.operators.analytics import leaderboards, rankings, technology, trends
from patentloom.operators.relational.ordering import to_single_partition, with_position
from patentloom.operators.relational.sets import union_all
from patentloom.runtime import files
from patentloom.runtime.parallelism import run_concurrently
from patentloom.runtime.scratch import dense_scratch, scratch_scope
from patentloom.runtime.sizes import materialize_for_size_stats
from patentloom.sources.commits import CommitLog
from patentloom.sources.csv_files import read_csv, write_csv

Results = Mapping[str, DataFrame]

# Each result has at most 50 rows, or one row per year.
RESULTS = {
    "top_inventors": leaderboards.top_inventors,
    "top_companies": leaderboards.top_companies,
    "top_countries": leaderboards.top_countries,
    "patents_per_year": trends.patents_per_year,
    "company_yearly_average": leaderboards.company_yearly_average,
    "inventor_rank_by_country": lambda tables: rankings.inventor_rank_by_country(
        tables, n=50
    ),
    "cpc_section_share": technology.cpc_section_share,
}
# Results that can reuse the same per-inventor patent counts.
_FROM_INVENTOR_COUNTS = {
    "top_inventors": leaderboards.leading_inventors,
    "inventor_rank_by_country": lambda counts: rankings.get_top_ranked(counts, n=50),
}

# The published name of each CSV report. Despite its name, ``country_trends`` is the yearly trend.
REPORT_NAMES = {
    "top_inventors": "top_inventors",
    "top_companies": "top_companies",
    "top_countries": "top_countries",
    "patents_per_year": "country_trends",
    "company_yearly_average": "companies_avg_per_year",
    "inventor_rank_by_country": "inventor_rank_by_country",
}

# Summary array name -> {struct field: source column}.
SUMMARY_ARRAYS = {
    "top_inventors": {
        "name": "inventor",
        "country": "country",
        "patents": "patent_count",
    },
    "top_companies": {"name": "company", "patents": "patent_count"},
    "top_countries": {
        "country": "country",
        "patents": "patent_count",
        "share": "share",
    },
    "patents_per_year": {"year": "year", "patents": "patent_count"},
}
SUMMARY_SCHEMA = """
    generated_at string,
    total_patents bigint,
    top_inventors array<struct<name: string, country: string, patents: bigint>>,
    top_companies array<struct<name: string, patents: bigint>>,
    top_countries array<struct<country: string, patents: bigint, share: double>>,
    patents_per_year array<struct<year: int, patents: bigint>>
"""

# Chart name -> (source result, label column).
CHARTS = {
    "trend": ("patents_per_year", "year"),
    "top_countries": ("top_countries", "country"),
    "top_companies": ("top_companies", "company"),
    "top_inventors": ("top_inventors", "inventor"),
    "cpc_sections": ("cpc_section_share", "label"),
}
CHART_SCHEMA = (
    "chart string, position int, label string, patent_count bigint, chart_total bigint"
)


@scratch_scope()
@dense_scratch()
def compute_results(
    tables: Tables, names: Iterable[str] = tuple(RESULTS)
) -> dict[str, DataFrame]:
    """Materialize the named :data:`RESULTS` once so all outputs share one pass over the data."""
    spark, names, shared_results = tables.spark, list(names), {}
    if set(_FROM_INVENTOR_COUNTS) <= set(names):
        counts = materialize_for_size_stats(leaderboards.inventor_counts(tables))
        shared_results = {
            name: query(counts) for name, query in _FROM_INVENTOR_COUNTS.items()
        }

    def materialize_result(name: str) -> DataFrame:
        result = (
            shared_results[name] if name in shared_results else RESULTS[name](tables)
        )
        return spark.createDataFrame(result.toArrow(), result.schema)

    return run_concurrently(spark, names, materialize_result)


def format_as_text(df: DataFrame) -> DataFrame:
    """Cast every column to string, formatting doubles with exactly two decimal places."""
    string_columns = (
        F.col(name)
        .cast("decimal(22, 2)" if dtype == "double" else dtype)
        .cast("string")
        for name, dtype in df.dtypes
    )
    return df.select(*string_columns).toDF(*df.columns)


def export_reports(
    spark: SparkSession, results: Results, reports_dir: str
) -> dict[str, str]:
    """Replace all CSV reports with those for the given results and return their paths by name."""
    reports = {
        REPORT_NAMES[name]: df for name, df in results.items() if name in REPORT_NAMES
    }
    with CommitLog(spark, reports_dir).commit() as commit_dir:

        def write_report(report_name: str) -> str:
            path = f"{commit_dir}/{report_name}.csv"
            with files.single_file(spark, path) as parts_dir:
                write_csv(
                    to_single_partition(format_as_text(reports[report_name])), parts_dir
                )
            return path

        return run_concurrently(spark, reports, write_report)


def read_reports(spark: SparkSession, reports_dir: str) -> DataFrame:
    """Read the current reports as ``report, position, cells`` rows, with headers at position 0."""
    commit_dir = CommitLog(spark, reports_dir).current()

    def read_report(file_name: str) -> DataFrame:
        records = read_csv(spark, f"{commit_dir}/{file_name}", header=False)
        return with_position(records).select(
            F.lit(file_name.removesuffix(".csv")).alias("report"),
            (F.col("position") - 1).alias("position"),
            F.array(*records.columns).alias("cells"),
        )

    empty_df = empty_frame(spark, "report string, position int, cells array<string>")
    return union_all(
        [
            empty_df,
            *run_concurrently(
                spark, files.list_names(spark, commit_dir), read_report
            ).values(),
        ]
    )


def build_summary(
    tables: Tables, results: Results, generated_at: datetime | None = None
) -> DataFrame:
    """Build one nested summary row with the patent total, leaderboards and yearly trend."""
    results = {
        **results,
        "top_countries": leaderboards.with_country_share(results["top_countries"]),
    }

    def build_ordered_array(name: str) -> Column:
        fields = (
            F.col(column).alias(field) for field, column in SUMMARY_ARRAYS[name].items()
        )
        indexed_entries = F.collect_list(
            F.struct("position", F.struct(*fields).alias("entry"))
        )
        return (
            with_position(results[name])
            .agg(F.sort_array(indexed_entries)["entry"])
            .scalar()
        )

    timestamp = (generated_at or datetime.now(UTC)).astimezone(UTC)
    return tables.patents.agg(F.count("*").alias("total_patents")).select(
        F.lit(timestamp.isoformat(timespec="seconds")).alias("generated_at"),
        "total_patents",
        *(build_ordered_array(name).alias(name) for name in SUMMARY_ARRAYS),
    )


def write_summary(summary: DataFrame, summary_dir: str) -> str:
    """Replace the JSON summary, preserving null fields, and return its path."""
    spark = summary.sparkSession
    with CommitLog(spark, summary_dir).commit() as commit_dir:
        path = f"{commit_dir}/report.json"
        with files.single_file(spark, path) as parts_dir:
            summary.coalesce(1).write.json(parts_dir, ignoreNullFields=False)
    return path


def read_summary(spark: SparkSession, summary_dir: str) -> DataFrame:
    """Read the current summary as one row per entry, with its source field in ``section``."""
    path = f"{CommitLog(spark, summary_dir).current()}/report.json"
    summary = spark.read.schema(SUMMARY_SCHEMA).json(path)
    arrays = {
        "total_patents": F.array(F.struct(F.col("total_patents").alias("patents"))),
        **{name: F.col(name) for name in SUMMARY_ARRAYS},
    }
    entries = union_all(
        summary.select(F.posexplode(array).alias("index", "entry")).select(
            F.lit(name).alias("section"),
            (F.col("index") + 1).alias("position"),
            "entry.*",
        )
        for name, array in arrays.items()
    )
    return entries.select(
        "section", "position", "name", "country", "year", "patents", "share"
    )


def chart_series(results: Results) -> DataFrame:
    """Return the ordered data points for every chart, each with its chart's total."""
    return union_all(
        with_position(results[result_name]).select(
            F.lit(chart).alias("chart"),
            "position",
            F.col(label_col).cast("string").alias("label"),
            "patent_count",
            F.sum("patent_count").over(Window.partitionBy()).alias("chart_total"),
        )
        for chart, (result_name, label_col) in CHARTS.items()
    )


def write_charts(series: DataFrame, charts_dir: str) -> str:
    """Replace the series with JSON Lines partitioned by ``chart``; empty charts are omitted."""
    with CommitLog(series.sparkSession, charts_dir).commit() as commit_dir:
        sorted_series = series.repartition(1).sortWithinPartitions("chart", "position")
        sorted_series.write.partitionBy("chart").json(
            commit_dir, ignoreNullFields=False
        )
    return commit_dir


def read_charts(spark: SparkSession, charts_dir: str) -> DataFrame:
    """Read the data points of the current chart series."""
    series = spark.read.schema(CHART_SCHEMA).json(
        CommitLog(spark, charts_dir).current()
    )
    return series.select("chart", "position", "label", "patent_count", "chart_total")

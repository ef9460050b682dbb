"""End-to-end batch pipeline: ingest, clean, load, and publish reports and charts."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from patentloom.plans import report
from patentloom.plans.clean import clean_and_stage
from patentloom.plans.landing import LandingZone
from patentloom.plans.load import load_strictly
from patentloom.plans.releases import clean_release, merge_release
from patentloom.runtime.scratch import scratch_scope
from patentloom.settings import REAL_DATA_SETTINGS, DEFAULT_SETTINGS, Settings
from patentloom.sources.feeds import FeedSource
from patentloom.sources.staging import read_staged
from patentloom.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


class Workspace:
    """Output locations for all pipeline steps, under one root directory.

    Each step commits its output atomically, so an interrupted run can safely be retried.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        root = str(root).rstrip("/")
        self.spark = spark
        self.landing = LandingZone(spark, f"{root}/landing")
        self.staging_dir = f"{root}/staging"
        self.warehouse = Warehouse(spark, f"{root}/warehouse")
        self.reports_dir = f"{root}/reports"
        self.summary_dir = f"{root}/summary"
        self.charts_dir = f"{root}/charts"


def refresh_from_archives(
    workspace: Workspace, deliveries: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> None:
    """Ingest any new deliveries, then run a full refresh from the landing zone."""
    workspace.landing.land(deliveries)
    refresh_from_feeds(workspace, workspace.landing.feed, settings)


def refresh_from_feeds(
    workspace: Workspace, source: FeedSource, settings: Settings = DEFAULT_SETTINGS
) -> None:
    """Rebuild the staged tables, the warehouse, the reports and the chart series."""
    spark = workspace.spark
    clean_and_stage(spark, source, workspace.staging_dir, settings)
    load_strictly(read_staged(spark, workspace.staging_dir), workspace.warehouse)
    publish_reports(workspace)


@scratch_scope()
def merge_from_feeds(
    workspace: Workspace, source: FeedSource, settings: Settings = REAL_DATA_SETTINGS
) -> None:
    """Merge a new release into the warehouse and refresh the reports."""
    merge_release(workspace.warehouse, clean_release(workspace.spark, source, settings))
    publish_reports(workspace)


def publish_reports(workspace: Workspace) -> None:
    """Regenerate the CSV reports, the JSON summary and the chart series from the warehouse."""
    tables = workspace.warehouse.tables()
    results = report.compute_results(tables)
    paths = [
        *report.export_reports(
            workspace.spark, results, workspace.reports_dir
        ).values(),
        report.write_summary(
            report.build_summary(tables, results), workspace.summary_dir
        ),
        report.write_charts(report.chart_series(results), workspace.charts_dir),
    ]
    log.info("published %s", ", ".join(paths))

"""Queries that apply releases to a copy of the staged tables, leaving the originals unchanged.

Rerunning a query with the same ``output_dir`` resumes from the state stored there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patentloom.model import STAGED_TABLES
from patentloom.operators import merging
from patentloom.operators.cleaning import clean_patents
from patentloom.operators.relational.joins import skew_join
from patentloom.plans import releases
from patentloom.plans.backfill import Backfill
from patentloom.plans.load import load_with_quarantine
from patentloom.plans.refresh import Workspace, publish_reports
from patentloom.queries import cleaning
from patentloom.runtime.parallelism import run_concurrently
from patentloom.runtime.scratch import new_scratch_path, scratch_scope
from patentloom.settings import YearWindow
from patentloom.sources import feeds
from patentloom.sources.datasets import (
    LANDED_RELEASE,
    NEXT_RELEASE,
    DataFolder,
    open_tables,
)
from patentloom.sources.patches import PatchedTables, Snapshot
from patentloom.sources.warehouse import STORED_TABLES

BACKFILL_YEARS = YearWindow(2015, 2024)
RELEASES = {1: LANDED_RELEASE, 2: NEXT_RELEASE}


def _init_store(
    name: str, initial_df: DataFrame, output_dir: str | None
) -> PatchedTables:
    spark = initial_df.sparkSession
    store = PatchedTables(
        spark, output_dir or new_scratch_path(spark, name), STORED_TABLES
    )
    if name not in store.current():
        store.write_whole({name: initial_df})
    return store


def _with_actions(merged: Snapshot, name: str, default_action: str) -> DataFrame:
    """Union a table's latest patch with the unaffected rows, labelled with ``default_action``."""
    changes = merged.last_changes(name)
    key = STORED_TABLES[name].key
    unaffected = skew_join(
        merged.before_last_changes(name), changes.select(*key), key, "left_anti"
    )
    return changes.unionByName(
        unaffected.withColumn("action", F.lit(default_action)), True
    )


def upsert_patents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the release's patents into the stored table and return the merged result."""
    store = _init_store("patents", open_tables(spark, data_dir).patents, output_dir)
    merged = releases.upsert_patents(store, cleaning.clean_patents(spark, data_dir))
    return _with_actions(merged, "patents", merging.UNCHANGED)


UPSERT_PATENTS_SQL = f"""
SELECT patent_id, merged.*, CASE WHEN NOT known THEN 'inserted'
    WHEN merged IS DISTINCT FROM stored THEN 'updated' ELSE 'unchanged' END AS action
FROM (
    SELECT patent_id, s.patent_id IS NOT NULL AS known,
        struct_pack(s.title, s.abstract, s.filing_date, s.year) AS stored,
        struct_pack(
            title := if(r.title <> '', r.title, s.title),
            abstract := if(r.abstract <> '', r.abstract, s.abstract),
            filing_date := coalesce(r.filing_date, s.filing_date),
            year := coalesce(r.year, s.year)
        ) AS merged
    FROM patents s FULL JOIN ({cleaning.CLEAN_PATENTS_SQL}) r USING (patent_id)
)"""


def upsert_inventors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the release's inventors into the stored table and return the merged result."""
    store = _init_store("inventors", open_tables(spark, data_dir).inventors, output_dir)
    merged = releases.upsert_inventors(store, cleaning.clean_inventors(spark, data_dir))
    country_if_unchanged = F.when(
        F.col("action") == merging.UNCHANGED, F.col("country")
    )
    return _with_actions(merged, "inventors", merging.UNCHANGED).withColumn(
        "previous_country", country_if_unchanged.otherwise(F.col("previous_country"))
    )


UPSERT_INVENTORS_SQL = f"""
SELECT inventor_id, coalesce(r.name, s.name) AS name,
    if(r.country <> '', r.country, s.country) AS country, s.country AS previous_country,
    CASE WHEN s.inventor_id IS NULL THEN 'inserted' WHEN r.inventor_id IS NULL THEN 'unchanged'
        WHEN r.name IS DISTINCT FROM s.name THEN 'updated'
        WHEN r.country <> '' AND r.country IS DISTINCT FROM s.country THEN 'updated'
        ELSE 'unchanged' END AS action
FROM inventors s
FULL JOIN (FROM ({cleaning.CLEAN_INVENTORS_SQL}) WHERE name <> '') r USING (inventor_id)"""


def replace_patent_classes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replace the CPC classes of reclassified patents and return each row with its merge action."""
    classes = (
        open_tables(spark, data_dir).patent_cpc.dropna(subset="patent_id").distinct()
    )
    store = _init_store("patent_cpc", classes, output_dir)
    merged = releases.replace_patent_classes(store, cleaning.clean_cpc(spark, data_dir))
    return _with_actions(merged, "patent_cpc", merging.KEPT)


REPLACE_PATENT_CLASSES_SQL = f"""
WITH delivered AS ({cleaning.CLEAN_CPC_SQL}),
earlier AS (SELECT * FROM patent_cpc WHERE patent_id IS NOT NULL),
later AS (FROM delivered UNION FROM earlier ANTI JOIN delivered USING (patent_id))
SELECT *, 'kept' AS action FROM (FROM earlier INTERSECT FROM later)
UNION ALL SELECT *, 'inserted' FROM (FROM later EXCEPT FROM earlier)
UNION ALL SELECT *, 'deleted' FROM (FROM earlier EXCEPT FROM later)"""


def refresh_company_year_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply the release to the stored company-year counts and return the old and new values."""
    counts = releases.CompanyYearCounts(
        spark, output_dir or new_scratch_path(spark, "company-years")
    )
    if not counts.is_stored():
        tables = open_tables(spark, data_dir)
        counts.apply_release(tables.patents, tables.patent_company)
    before = counts.read().withColumnRenamed("patent_count", "count_before")
    owners = DataFolder(spark, data_dir).feed(feeds.OWNER_LINKS)
    counts.apply_release(cleaning.clean_patents(spark, data_dir), owners)
    after = counts.read().withColumnRenamed("patent_count", "count_after")
    return before.join(after, ["company_id", "year"], "full").fillna(0)


REFRESH_COMPANY_YEAR_COUNTS_SQL = f"""
WITH delivered AS ({cleaning.CLEAN_PATENTS_SQL}),
earlier AS (
    SELECT DISTINCT patent_id, company_id, year FROM patent_company JOIN patents USING (patent_id)
    WHERE company_id IS NOT NULL AND year IS NOT NULL
),
later AS (
    FROM earlier ANTI JOIN delivered USING (patent_id)
    UNION ALL SELECT patent_id, company_id, year
    FROM ({cleaning.COMPANY_LINKS_SQL}) JOIN delivered USING (patent_id)
)
SELECT company_id, year,
    count(*) FILTER (NOT is_later) AS count_before, count(*) FILTER (is_later) AS count_after
FROM (SELECT *, false AS is_later FROM earlier UNION ALL SELECT *, true FROM later) GROUP BY ALL"""


@scratch_scope()
def merge_releases_into_warehouse(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load a warehouse, merge both releases, replay the latest one and publish the reports."""
    workspace = Workspace(spark, output_dir or new_scratch_path(spark, "merges"))
    staged = open_tables(spark, data_dir)
    load_with_quarantine(
        {name: staged[name] for name in STAGED_TABLES}, workspace.warehouse
    )
    sources = {
        n: DataFolder(spark, data_dir, RELEASES[n]).feed_if_landed for n in RELEASES
    }
    cleaned = run_concurrently(
        spark, RELEASES, lambda n: releases.clean_release(spark, sources[n])
    )
    changes = [
        (merge_no, *change)
        for merge_no, release in enumerate([*RELEASES, max(RELEASES)], start=1)
        for change in releases.merge_release(workspace.warehouse, cleaned[release])
    ]
    publish_reports(workspace)
    counts_schema = "inserted bigint, updated bigint, deleted bigint, rows_after bigint"
    return spark.createDataFrame(
        changes, f"merge_no int, table_name string, {counts_schema}"
    )


def patent_ownership_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return continuous ownership periods, built from the staged links and both releases."""
    history = releases.OwnershipHistory(
        spark, output_dir or new_scratch_path(spark, "ownership")
    )
    last_release = history.last_release()
    if last_release is None:
        links = open_tables(spark, data_dir).patent_company
        history.apply_release(0, patents=links, owners=links)
    for release_no, release in RELEASES.items():
        if release_no >= (last_release or 0):
            folder = DataFolder(spark, data_dir, release)
            patents = clean_patents(folder.feed(feeds.PATENTS))
            history.apply_release(release_no, patents, folder.feed(feeds.OWNER_LINKS))
    return history.read()


def _owners_after_sql(previous_table: str, prefix: str) -> str:
    """Build SQL that updates the owners in ``previous_table`` from a release's prefixed tables."""
    patents = cleaning.CLEAN_PATENTS_SQL
    links = cleaning.COMPANY_LINKS_SQL
    sql = f"FROM {previous_table} ANTI JOIN ({patents}) USING (patent_id) UNION FROM ({links})"
    return sql.replace("raw_", prefix)


PATENT_OWNERSHIP_HISTORY_SQL = f"""
WITH r0 AS (SELECT DISTINCT * FROM patent_company WHERE COLUMNS(*) IS NOT NULL),
r1 AS ({_owners_after_sql("r0", "raw_")}), r2 AS ({_owners_after_sql("r1", "next_")}),
states AS (SELECT *, 0 AS n FROM r0 UNION ALL SELECT *, 1 FROM r1 UNION ALL SELECT *, 2 FROM r2),
runs AS (
    SELECT patent_id, company_id, min(n) AS from_release, nullif(max(n) + 1, 3) AS to_release
    FROM (
        SELECT *, n - rank() OVER (PARTITION BY patent_id, company_id ORDER BY n) AS run FROM states
    ) GROUP BY patent_id, company_id, run
)
SELECT *, EXISTS (
    FROM runs lost WHERE lost.patent_id = runs.patent_id AND lost.to_release = runs.from_release
) AS transferred FROM runs"""


def backfill_years_with_restart(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    window: YearWindow = BACKFILL_YEARS,
    pause_after: int = 2019,
) -> DataFrame:
    """Backfill through ``pause_after``, resume in a second run and return per-year progress."""
    backfill = Backfill(
        spark, output_dir or new_scratch_path(spark, "backfill"), window
    )
    source = DataFolder(spark, data_dir).feed_if_landed
    backfill.run(source, through_year=pause_after)
    backfill.run(source)
    return backfill.progress()


_BACKFILL_PATENTS_SQL = "FROM wide"

BACKFILL_YEARS_WITH_RESTART_SQL = f"""
WITH wide AS ({cleaning.clean_patents_sql(BACKFILL_YEARS)}),
people AS (FROM ({cleaning.inventor_links_sql(_BACKFILL_PATENTS_SQL)}) JOIN wide USING (patent_id)),
firms AS (FROM ({cleaning.company_links_sql(_BACKFILL_PATENTS_SQL)}) JOIN wide USING (patent_id)),
classes AS (FROM ({cleaning.clean_cpc_sql(_BACKFILL_PATENTS_SQL)}) JOIN wide USING (patent_id))
SELECT y::INT AS year, if(y <= 2019, 1, 2) AS run_no,
    (SELECT count(*) FROM wide WHERE wide.year = y) AS patents,
    (SELECT count(*) FROM people WHERE people.year = y) AS inventor_links,
    (SELECT count(*) FROM firms WHERE firms.year = y) AS company_links,
    (SELECT count(*) FROM classes WHERE classes.year = y) AS cpc_links
FROM generate_series(2015, 2024) years(y)"""

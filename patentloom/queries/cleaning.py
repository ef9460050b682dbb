"""Cleaning queries over the raw feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from patentloom.operators import cleaning, entities, rejects
from patentloom.operators.relational import sampling
from patentloom.operators.relational.dedup import keep_first
from patentloom.operators.relational.sets import union_all
from patentloom.runtime.parallelism import run_concurrently
from patentloom.runtime.scratch import materialize, new_scratch_path
from patentloom.runtime.sizes import materialize_for_size_stats
from patentloom.settings import DEFAULT_WINDOW, YearWindow
from patentloom.sources import feeds
from patentloom.sources.commits import CommitLog
from patentloom.sources.datasets import DataFolder, open_tables


def strip_whitespace_sql(expr: str) -> str:
    """Build SQL that strips leading and trailing Unicode whitespace from an expression."""
    whitespace = r"[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+"
    return f"regexp_replace({expr}, '^{whitespace}|{whitespace}$', '', 'g')"


DATED_RECORDS_SQL = f"""
SELECT *, {strip_whitespace_sql("patent_id")} AS id, year(granted) AS year
FROM (
    SELECT *,
        CASE WHEN regexp_full_match(patent_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
            AND patent_date >= '0001' THEN try_cast(patent_date AS DATE) END AS granted
    FROM raw_patent
)"""


def filter_year_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return patent records with a valid grant date in the default window, including duplicates."""
    filtered_df = cleaning.filter_year_window(
        DataFolder(spark, data_dir).feed(feeds.PATENTS)
    )
    return filtered_df.select("row_no", "patent_id", "filing_date", "year")


FILTER_YEAR_WINDOW_SQL = f"""
SELECT row_no, patent_id, granted AS filing_date, year::INT AS year
FROM ({DATED_RECORDS_SQL}) WHERE year BETWEEN 2020 AND 2024"""


def dedup_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate CPC records by patent and subclass, keeping the first record unchanged."""
    records = DataFolder(spark, data_dir).read_as_landed("raw_cpc")
    return keep_first(records, ["patent_id", "cpc_subclass"], "row_no")


DEDUP_KEEP_FIRST_SQL = """
SELECT * FROM raw_cpc QUALIFY row_no = min(row_no) OVER (PARTITION BY patent_id, cpc_subclass)"""


def stratified_sample(
    spark: SparkSession, data_dir: str, caps: tuple[int, ...] = (100_000, 200)
) -> DataFrame:
    """Sample staged patents by year for each size cap, numbering rows by id within each year."""
    patents = open_tables(spark, data_dir).patents.select("year", "patent_id")
    draw_no = F.row_number().over(Window.partitionBy("year").orderBy("patent_id"))

    def sample_patents(cap: int) -> DataFrame:
        sample = sampling.stratified_sample(patents, "year", "patent_id", cap)
        return sample.select(
            F.lit(cap).alias("cap"), "year", draw_no.alias("draw_no"), "patent_id"
        )

    return union_all(run_concurrently(spark, caps, sample_patents).values())


def clean_patents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the patents table from the raw feed: trimmed text, one row per id and no sampling."""
    return cleaning.clean_patents(DataFolder(spark, data_dir).feed(feeds.PATENTS))


def clean_patents_sql(window: YearWindow) -> str:
    """Build SQL for the cleaned patents table in the given year window."""
    return f"""
SELECT id AS patent_id,
    {strip_whitespace_sql("coalesce(patent_title, '')")} AS title,
    {strip_whitespace_sql("coalesce(patent_abstract, '')")} AS abstract,
    granted AS filing_date, year::INT AS year
FROM ({DATED_RECORDS_SQL})
WHERE year BETWEEN {window.first} AND {window.last} AND id <> ''
QUALIFY row_no = min(row_no) OVER (PARTITION BY id)"""


CLEAN_PATENTS_SQL = clean_patents_sql(DEFAULT_WINDOW)


def patent_feed_rejects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine patent records dropped by cleaning and return them with rejection reasons."""
    rejected_df = rejects.patent_rejects(
        DataFolder(spark, data_dir).read_as_landed("raw_patent")
    )
    with CommitLog(
        spark, output_dir or new_scratch_path(spark, "rejects")
    ).commit() as commit_dir:
        rejected_df.write.parquet(commit_dir, partitionBy="reason")
    quarantined_df = spark.read.schema(rejected_df.schema).parquet(commit_dir)
    return quarantined_df.select("row_no", "patent_id", "reason", "kept_row_no")


PATENT_FEED_REJECTS_SQL = f"""
WITH judged AS (
    SELECT *, CASE WHEN granted IS NULL THEN 'bad_date'
        WHEN year NOT BETWEEN 2020 AND 2024 THEN 'out_of_window'
        WHEN coalesce(id, '') = '' THEN 'no_id' END AS defect
    FROM ({DATED_RECORDS_SQL})
)
SELECT row_no, patent_id, coalesce(defect, 'duplicate') AS reason,
    CASE WHEN defect IS NULL THEN min(row_no) OVER (PARTITION BY id, defect) END AS kept_row_no
FROM judged QUALIFY kept_row_no IS DISTINCT FROM row_no"""


def clean_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return location records that have an id and a country, with normalized country codes."""
    return cleaning.clean_locations(DataFolder(spark, data_dir).feed(feeds.LOCATIONS))


CLEAN_LOCATIONS_SQL = f"""
SELECT row_no, location_id, upper({strip_whitespace_sql("disambig_country")}) AS country
FROM raw_location WHERE location_id IS NOT NULL AND country <> ''"""


def inventor_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one link per retained patent and inventor, including its location id."""
    records = DataFolder(spark, data_dir).feed(feeds.INVENTOR_LINKS)
    return entities.inventor_links(records, clean_patents(spark, data_dir))


def inventor_links_sql(patents_sql: str) -> str:
    """Build SQL for the inventor links of the patents selected by ``patents_sql``."""
    return f"""
SELECT patent_id, inventor_id, location_id FROM raw_inventor
WHERE inventor_id IS NOT NULL AND patent_id IN (SELECT patent_id FROM ({patents_sql}))
QUALIFY row_no = min(row_no) OVER (PARTITION BY patent_id, inventor_id)"""


INVENTOR_LINKS_SQL = inventor_links_sql(CLEAN_PATENTS_SQL)


def inventor_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one display name for each inventor of a retained patent."""
    folder = DataFolder(spark, data_dir)
    links = cleaning.filter_by_patents(
        folder.feed(feeds.INVENTOR_LINKS), clean_patents(spark, data_dir)
    )
    return entities.inventor_names(folder.feed(feeds.INVENTOR_NAMES), links)


_FULL_NAME = strip_whitespace_sql(
    "concat(disambig_inventor_name_first, ' ', disambig_inventor_name_last)"
)

INVENTOR_NAMES_SQL = rf"""
SELECT inventor_id, coalesce(array_to_string([
    CASE WHEN i > 1 AND regexp_matches(whole[i - 1], '\p{{Lu}}|\p{{Ll}}|\p{{Lt}}')
        THEN lower(whole[i]) ELSE upper(whole[i]) END
    FOR i IN generate_series(1, length(whole))], ''), '') AS name
FROM (
    SELECT inventor_id, {_FULL_NAME} AS whole FROM raw_inventor
    WHERE inventor_id IN (SELECT inventor_id FROM ({INVENTOR_LINKS_SQL}))
    QUALIFY row_no = min(row_no) OVER (PARTITION BY inventor_id)
)"""


def inventor_modal_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each inventor's most frequent country across their retained patents."""
    return entities.inventor_modal_country(
        materialize_for_size_stats(inventor_links(spark, data_dir)),
        clean_locations(spark, data_dir),
    )


def modal_country_sql(links_sql: str) -> str:
    """Build SQL for each inventor's most frequent country among the links in ``links_sql``."""
    return f"""
SELECT inventor_id, country, count(*) AS country_links,
    (sum(count(*)) OVER (PARTITION BY inventor_id))::BIGINT AS located_links
FROM ({links_sql}) JOIN (
    SELECT location_id, arg_max(country, row_no) AS country FROM ({CLEAN_LOCATIONS_SQL}) GROUP BY 1
) USING (location_id)
GROUP BY inventor_id, country
QUALIFY row_number() OVER (PARTITION BY inventor_id ORDER BY count(*) DESC, country) = 1"""


INVENTOR_MODAL_COUNTRY_SQL = modal_country_sql(INVENTOR_LINKS_SQL)


def clean_inventors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the inventors table from the raw feeds, with names and most frequent countries."""
    folder = DataFolder(spark, data_dir)
    return entities.clean_inventors(
        folder.feed(feeds.INVENTOR_NAMES),
        folder.feed(feeds.INVENTOR_LINKS),
        clean_patents(spark, data_dir),
        clean_locations(spark, data_dir),
    ).entities


CLEAN_INVENTORS_SQL = f"""
SELECT inventor_id, name, coalesce(country, '') AS country
FROM ({INVENTOR_NAMES_SQL}) LEFT JOIN ({INVENTOR_MODAL_COUNTRY_SQL}) USING (inventor_id)"""


def company_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct links between retained patents and their assignees."""
    records = DataFolder(spark, data_dir).feed(feeds.OWNER_LINKS)
    return entities.company_links(records, clean_patents(spark, data_dir))


def company_links_sql(patents_sql: str) -> str:
    """Build SQL for the assignee links of the patents selected by ``patents_sql``."""
    return f"""
SELECT DISTINCT patent_id, assignee_id AS company_id FROM raw_assignee
WHERE assignee_id IS NOT NULL AND patent_id IN (SELECT patent_id FROM ({patents_sql}))"""


COMPANY_LINKS_SQL = company_links_sql(CLEAN_PATENTS_SQL)


def clean_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the companies table from the raw feeds: one name per assignee of a retained patent."""
    folder = DataFolder(spark, data_dir)
    return entities.clean_companies(
        folder.feed(feeds.OWNER_NAMES),
        folder.feed(feeds.OWNER_LINKS),
        clean_patents(spark, data_dir),
    ).entities


CLEAN_COMPANIES_SQL = f"""
SELECT assignee_id AS company_id, {strip_whitespace_sql("disambig_assignee_organization")} AS name
FROM raw_assignee
WHERE disambig_assignee_organization IS NOT NULL
    AND assignee_id IN (SELECT company_id FROM ({COMPANY_LINKS_SQL}))
QUALIFY row_no = min(row_no) OVER (PARTITION BY assignee_id) AND name <> ''"""


def clean_cpc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the CPC table from the raw feed, with one valid section per patent and subclass."""
    records = DataFolder(spark, data_dir).feed(feeds.CLASSES)
    return cleaning.clean_cpc(records, clean_patents(spark, data_dir))


def clean_cpc_sql(patents_sql: str) -> str:
    """Build SQL for the CPC classifications of the patents selected by ``patents_sql``."""
    return f"""
SELECT patent_id, upper({strip_whitespace_sql("cpc_section")}) AS section_code, cpc_subclass AS subclass
FROM raw_cpc
WHERE cpc_section IS NOT NULL AND patent_id IN (SELECT patent_id FROM ({patents_sql}))
QUALIFY row_no = min(row_no) OVER (PARTITION BY patent_id, cpc_subclass)
    AND regexp_full_match(section_code, '[A-HY]')"""


CLEAN_CPC_SQL = clean_cpc_sql(CLEAN_PATENTS_SQL)


def link_feed_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inventor, assignee and CPC records dropped by cleaning, with rejection reasons."""
    read_feed = DataFolder(spark, data_dir).feed
    patents = materialize(clean_patents(spark, data_dir).select("patent_id"))
    rejects_by_table = {
        "raw_inventor": rejects.link_rejects(
            read_feed(feeds.INVENTOR_LINKS), patents, "inventor_id"
        ),
        "raw_assignee": rejects.link_rejects(
            read_feed(feeds.OWNER_LINKS), patents, "company_id"
        ),
        "raw_cpc": rejects.class_rejects(read_feed(feeds.CLASSES), patents),
    }
    return union_all(
        df.select(
            F.lit(name).alias("table_name"),
            "row_no",
            "patent_id",
            "reason",
            "kept_row_no",
        )
        for name, df in rejects_by_table.items()
    )


_BAD_SECTION = (
    f"NOT regexp_full_match(upper({strip_whitespace_sql('cpc_section')}), '[A-HY]')"
)

LINK_FEED_REJECTS_SQL = " UNION ALL ".join(
    f"""
SELECT '{table}' AS table_name, row_no, patent_id,
    CASE WHEN defect IS NOT NULL THEN defect WHEN row_no > first_row THEN 'duplicate'
        WHEN {is_invalid} THEN 'bad_section' END AS reason,
    CASE WHEN reason = 'duplicate' THEN first_row END AS kept_row_no
FROM (
    SELECT *, CASE WHEN year IS NULL THEN 'other_patent'
            WHEN {required_col} IS NULL THEN 'incomplete' END AS defect,
        min(row_no) OVER (PARTITION BY patent_id, {key_col}, defect) AS first_row
    FROM {table} LEFT JOIN ({CLEAN_PATENTS_SQL}) USING (patent_id)
) WHERE reason IS NOT NULL"""
    for table, key_col, required_col, is_invalid in [
        ("raw_inventor", "inventor_id", "inventor_id", "false"),
        ("raw_assignee", "assignee_id", "assignee_id", "false"),
        ("raw_cpc", "cpc_subclass", "cpc_section", _BAD_SECTION),
    ]
)

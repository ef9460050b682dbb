"""Cleaning step: transform landed feeds into consistent staged tables."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patentloom.functions.strings import is_non_empty
from patentloom.operators import cleaning, entities, quality, synthetic
from patentloom.operators.relational.joins import sparse_skew_join
from patentloom.operators.relational.sampling import stratified_sample
from patentloom.runtime.parallelism import run_concurrently
from patentloom.runtime.scratch import dense_scratch, materialize, scratch_scope
from patentloom.runtime.sizes import materialize_for_size_stats
from patentloom.settings import DEFAULT_SETTINGS, Settings
from patentloom.sources import feeds
from patentloom.sources.feeds import FeedSource, feed_or_empty, require_feed
from patentloom.sources.staging import write_staged

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class CleaningResult:
    """Cleaned tables by name, with counts of rows dropped by sampling or integrity checks."""

    tables: Mapping[str, DataFrame]
    dropped_rows: Mapping[str, int] = field(default_factory=dict)


@dense_scratch()
def build_tables(
    spark: SparkSession, source: FeedSource, settings: Settings = DEFAULT_SETTINGS
) -> CleaningResult:
    """Build tables that satisfy every constraint, reading only the feeds that ``settings`` need."""
    records = require_feed(source, feeds.PATENTS)
    max_patents = settings.max_patents
    patents = materialize(cleaning.clean_patents(records, settings.window))
    dropped_rows = {}
    if max_patents is not None and (cleaned_count := patents.count()) > max_patents:
        patents = materialize(
            stratified_sample(patents, "year", "patent_id", max_patents, settings.seed)
        )
        dropped_rows["patents"] = cleaned_count - patents.count()
        log.warning(
            "the cap sampled away %d of %d patents",
            dropped_rows["patents"],
            cleaned_count,
        )

    builders = [
        (
            _clean_real_inventors
            if settings.real_inventors
            else _generate_synthetic_inventors
        ),
        (
            _clean_real_companies
            if settings.real_companies
            else _generate_synthetic_companies
        ),
        *([_clean_classifications] if settings.classifications else []),
    ]
    tables = {"patents": patents}
    for result in run_concurrently(
        spark, builders, lambda build: build(source, patents, settings)
    ).values():
        tables |= result.tables
        dropped_rows |= result.dropped_rows
    return CleaningResult(tables, {name: dropped_rows.get(name, 0) for name in tables})


@scratch_scope()
def clean_and_stage(
    spark: SparkSession,
    source: FeedSource,
    staging_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
) -> Mapping[str, int]:
    """Overwrite the staging area with rebuilt tables and return dropped row counts by table."""
    result = build_tables(spark, source, settings)
    output_dir = write_staged(spark, result.tables, staging_dir)
    log.info("staged in %s; rows dropped: %s", output_dir, result.dropped_rows)
    return result.dropped_rows


def _clean_locations(spark: SparkSession, source: FeedSource) -> DataFrame:
    return cleaning.clean_locations(feed_or_empty(spark, source, feeds.LOCATIONS))


def _clean_real_inventors(
    source: FeedSource, patents: DataFrame, _: Settings
) -> CleaningResult:
    inventors, links = entities.clean_inventors(
        require_feed(source, feeds.INVENTOR_NAMES),
        require_feed(source, feeds.INVENTOR_LINKS),
        patents,
        _clean_locations(patents.sparkSession, source),
    )
    named_inventors = inventors.filter(is_non_empty("name"))
    valid_links, orphan_count = _drop_orphans(links, named_inventors, "inventor_id")
    return CleaningResult(
        {"inventors": named_inventors, "patent_inventor": valid_links},
        {
            "inventors": inventors.filter(~is_non_empty("name")).count(),
            "patent_inventor": orphan_count,
        },
    )


def _clean_real_companies(
    source: FeedSource, patents: DataFrame, _: Settings
) -> CleaningResult:
    companies, links = entities.clean_companies(
        require_feed(source, feeds.OWNER_NAMES),
        require_feed(source, feeds.OWNER_LINKS),
        patents,
    )
    valid_links, orphan_count = _drop_orphans(links, companies, "company_id")
    return CleaningResult(
        {"companies": companies, "patent_company": valid_links},
        {"patent_company": orphan_count},
    )


def _drop_orphans(
    links: DataFrame, parents: DataFrame, key: str
) -> tuple[DataFrame, int]:
    """Return the links that have a parent row, and the orphan count. Assumes no ids are missing."""
    orphan_keys = materialize_for_size_stats(
        quality.check_foreign_key(links, parents, key).toDF(key, "n")
    )
    valid_links = sparse_skew_join(
        links, orphan_keys.select(key), key, "left_anti"
    ).select(*links.columns)
    return valid_links, orphan_keys.agg(F.sum("n")).first()[0] or 0


def _generate_synthetic_inventors(
    source: FeedSource, patents: DataFrame, settings: Settings
) -> CleaningResult:
    locations = _clean_locations(patents.sparkSession, source)
    inventors = synthetic.synth_inventors(
        locations, settings.synthetic_inventors, settings.seed
    )
    links = synthetic.synth_inventor_links(patents, inventors, seed=settings.seed)
    return CleaningResult({"inventors": inventors, "patent_inventor": links})


def _generate_synthetic_companies(
    _: FeedSource, patents: DataFrame, settings: Settings
) -> CleaningResult:
    spark = patents.sparkSession
    companies = synthetic.synth_companies(
        spark, settings.synthetic_companies, settings.seed
    )
    links = synthetic.synth_company_links(patents, companies, seed=settings.seed)
    return CleaningResult({"companies": companies, "patent_company": links})


def _clean_classifications(
    source: FeedSource, patents: DataFrame, _: Settings
) -> CleaningResult:
    records = feed_or_empty(patents.sparkSession, source, feeds.CLASSES)
    return CleaningResult({"patent_cpc": cleaning.clean_cpc(records, patents)})

"""Per-country inventor rankings and global row numbers.

The data is skewed: one country has a large share of all inventors, and most of them tie at one
patent. To avoid a window over all of a country's inventors, ranks are computed from *tiers*, one
row per country and patent count. ``L`` links yield fewer than ``sqrt(2 L)`` distinct counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from patentloom.functions.strings import is_non_empty
from patentloom.model import Tables
from patentloom.operators.analytics.leaderboards import inventor_counts
from patentloom.operators.relational.dedup import top_per_group
from patentloom.operators.relational.joins import HotKeys, skew_join
from patentloom.operators.relational.ordering import first_rows, number_rows
from patentloom.runtime.sizes import materialize_for_size_stats

_TIER = ["country", "patent_count"]
_COLUMNS = ["country", "inventor", "patent_count", "country_rank", "country_dense_rank"]


def get_rankable_inventors(tables: Tables) -> DataFrame:
    """Return inventors that have a country and at least one patent, with their ``patent_count``."""
    return inventor_counts(tables).filter(is_non_empty("country"))


def inventor_rank_by_country(tables: Tables, n: int | None = None) -> DataFrame:
    """Rank inventors by patent count within each country, skipping those missing either.

    Ties share ``country_rank`` and ``country_dense_rank``. ``global_row`` numbers all ranked
    inventors by count descending, then country, then id. If ``n`` is given, return only the first
    ``n`` rows ordered by country and ``global_row``.
    """
    if n is not None:
        return get_top_ranked(inventor_counts(tables), n)
    inventors = get_rankable_inventors(tables)
    global_order = [F.desc("patent_count"), "country", "inventor_id"]
    numbered = number_rows(inventors, global_order, "global_row")
    tiers = materialize_for_size_stats(_rank_tiers(numbered))
    hot_keys = HotKeys(tiers, *_TIER, weight=F.col("count"))
    return skew_join(numbered, tiers, _TIER, hot=hot_keys).select(
        *_COLUMNS, "global_row"
    )


def get_top_ranked(counts: DataFrame, n: int) -> DataFrame:
    """Return the first ``n`` rows of :func:`inventor_rank_by_country` from precomputed counts."""
    inventors = counts.filter(is_non_empty("country"))
    top_inventors = first_rows(
        inventors, ["country", F.desc("patent_count"), "inventor_id"], n
    )
    return first_rows(
        _rank_top_inventors(top_inventors, inventors), ["country", "global_row"], n
    )


def country_leaderboard(
    tables: Tables, country: str | None = None, n: int = 50
) -> DataFrame:
    """Return the top ``n`` inventors for ``country``, or for each country if omitted.

    Ranks and row numbers are relative to the full ranking.
    """
    return country_leaders(inventor_counts(tables), country, n)


def country_leaders(
    counts: DataFrame, country: str | None = None, n: int = 50
) -> DataFrame:
    """Build :func:`country_leaderboard` from precomputed per-inventor patent counts."""
    inventors = counts.filter(is_non_empty("country"))
    filtered = (
        inventors if country is None else inventors.filter(F.col("country") == country)
    )
    top_inventors = top_per_group(
        filtered, ["country"], [F.desc("patent_count"), "inventor_id"], n
    )
    return _rank_top_inventors(top_inventors, inventors).orderBy(
        "country", "global_row"
    )


def _rank_tiers(inventors: DataFrame) -> DataFrame:
    """Compute each tier's ranks within its country and its global row offset, ``ahead``."""
    country_window = Window.partitionBy("country").orderBy(F.desc("patent_count"))
    global_window = Window.orderBy(F.desc("patent_count"), "country")
    tier_size = F.col("count")
    return (
        inventors.groupBy(*_TIER)
        .count()
        .select(
            *_TIER,
            tier_size,
            (F.sum(tier_size).over(country_window) - tier_size + 1).alias(
                "country_rank"
            ),
            F.row_number()
            .over(country_window)
            .cast("bigint")
            .alias("country_dense_rank"),
            (F.sum(tier_size).over(global_window) - tier_size).alias("ahead"),
        )
    )


def _rank_top_inventors(top_inventors: DataFrame, inventors: DataFrame) -> DataFrame:
    """Rank the given per-country top inventors without sorting all of ``inventors``."""
    row_in_tier = F.row_number().over(Window.partitionBy(*_TIER).orderBy("inventor_id"))
    return (
        top_inventors.withColumn("place_in_tier", row_in_tier)
        .join(_rank_tiers(inventors), _TIER)
        .select(
            *_COLUMNS, (F.col("ahead") + F.col("place_in_tier")).alias("global_row")
        )
    )

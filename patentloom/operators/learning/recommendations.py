"""Recommendations of technology subclasses that a company is likely to enter next."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patentloom.model import Tables
from patentloom.operators import facts
from patentloom.operators.relational.dedup import top_per_group
from patentloom.operators.relational.joins import HotKeys, skew_join
from patentloom.operators.relational.ordering import number_rows
from patentloom.operators.relational.pairs import count_cooccurrences, build_pair_tiles
from patentloom.operators.relational.sets import union_all
from patentloom.runtime.parallelism import spread
from patentloom.runtime.scratch import materialize

# Minimum lift (observed / expected co-occurrences) for two subclasses to count as related.
RELATED_LIFT = 2
# Pseudocount added to each subclass's patent count to damp associations from rare subclasses.
SHRINKAGE = 5

# Affinities are summed as fixed-point integers so that the result is independent of row order.
_FIXED_POINT_SCALE = 10**12


def recommend_subclasses(tables: Tables, last_year: int, k: int = 5) -> DataFrame:
    """Return each company's top ``k`` subclasses among those held only by other companies.

    Uses patents up to and including ``last_year``. A subclass's ``score`` is its share of all
    portfolios, plus its above-chance probability of appearing on patents like the company's own.
    """
    training_patents = tables.patents.filter(F.col("year") <= last_year).select(
        "patent_id"
    )
    hot_patents = HotKeys(tables.patent_cpc, "patent_id")
    patent_subclasses = materialize(
        skew_join(
            facts.patent_subclasses(tables),
            training_patents,
            "patent_id",
            hot=hot_patents,
        )
    )
    holdings = materialize(facts.holdings(tables, patent_subclasses))
    portfolios = materialize(
        holdings.groupBy("company_id").agg(
            F.count("*").alias("held"), F.sum("holding").alias("size")
        )
    )
    popularity = _compute_popularity(holdings)

    holdings_with_totals = skew_join(
        spread(holdings, "company_id"), portfolios, "company_id"
    )
    related = skew_join(
        holdings_with_totals,
        _find_related_subclasses(patent_subclasses),
        "subclass",
        hot=HotKeys(holdings, "subclass"),
    )
    affinity = F.floor(
        F.col("holding") / F.col("size") * F.col("excess") * _FIXED_POINT_SCALE
    )
    # Unrelated subclasses score by popularity alone, so only the top held + k can qualify.
    candidate_ranks = portfolios.withColumn(
        "place", F.explode(F.sequence(F.lit(1), F.col("held") + k))
    )
    candidates = union_all(
        [
            related.select(
                "company_id",
                F.col("other").alias("subclass"),
                affinity.alias("affinity"),
            ),
            skew_join(candidate_ranks, popularity, "place").select(
                "company_id", "subclass"
            ),
            holdings.select("company_id", "subclass", F.lit(True).alias("is_held")),
        ]
    )
    new_subclasses = (
        candidates.groupBy("company_id", "subclass")
        .agg(F.sum("affinity").alias("affinity"), F.count("is_held").alias("held"))
        .filter(F.col("held") == 0)
    )
    score = F.coalesce("affinity", F.lit(0)) / _FIXED_POINT_SCALE + F.col("popularity")
    scored = skew_join(
        new_subclasses, popularity, "subclass", hot=HotKeys(holdings, "subclass")
    )
    recommendations = top_per_group(
        scored.withColumn("score", score),
        ["company_id"],
        [F.desc("score"), "subclass"],
        k,
    )
    return recommendations.select("company_id", "rank", "subclass", "score")


def _compute_popularity(holdings: DataFrame) -> DataFrame:
    """Compute each subclass's share of all holdings and its rank (``place``) by that share."""
    total = holdings.agg(F.sum("holding")).scalar()
    sizes = holdings.groupBy("subclass").agg(F.sum("holding").alias("size"))
    shares = sizes.select("subclass", (F.col("size") / total).alias("popularity"))
    return number_rows(shares, [F.desc("popularity"), "subclass"], "place")


def _find_related_subclasses(patent_subclasses: DataFrame) -> DataFrame:
    """Return related pairs with the ``excess`` probability of ``other`` given ``subclass``."""
    num_patents = patent_subclasses.agg(F.count_distinct("patent_id")).scalar()
    related = (
        count_cooccurrences(
            build_pair_tiles(patent_subclasses, "patent_id", "subclass")
        )
        .withColumn("by_chance", F.col("with_a") / num_patents * F.col("with_b"))
        .filter(F.col("joint") >= RELATED_LIFT * F.col("by_chance"))
    )
    excess_count = F.col("joint") - F.col("by_chance")
    directed_pairs = [
        F.struct(
            F.col(source).alias("subclass"),
            F.col(target).alias("other"),
            (excess_count / (F.col(f"with_{source}") + SHRINKAGE)).alias("excess"),
        )
        for source, target in ("ab", "ba")
    ]
    return materialize(related.select(F.inline(F.array(*directed_pairs))))

"""Community detection: find densely connected groups of inventors in the co-inventor graph."""

from __future__ import annotations

import itertools
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patentloom.functions.draws import uniform
from patentloom.operators.graph.coinventors import CoInventorGraph
from patentloom.operators.relational.joins import HotKeys, skew_join
from patentloom.operators.relational.sets import union_all
from patentloom.runtime.scratch import IterationState, dense_scratch, materialize
from patentloom.runtime.sizes import materialize_for_size_stats
from patentloom.settings import DEFAULT_SEED

# Updating every label at once would make neighbours oscillate between communities.
MOVE_PROBABILITY = 0.75


@dense_scratch()
def inventor_communities(
    graph: CoInventorGraph, tolerance: float = 0.005, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return the community id (lowest member id) and size for each non-isolated inventor.

    Each inventor starts in a singleton community. In each sweep, a random subset moves to the
    neighbouring community with the highest modularity gain, as in the Louvain method (Blondel et
    al., 2008). Communities then merge with their mutual best match. Each phase ends when a sweep
    gains less than ``tolerance``. Degrees and links count every neighbour, regardless of team size.
    Labels propagate only between neighbours, so no community spans two connected components.

    During a sweep, the only candidates from a large team are the inventor's current community and
    the team's most frequent one, so the result can depend on the graph's team limit. The merge
    phase evaluates every pair of linked communities.
    """
    if tolerance <= 0:
        raise ValueError("the tolerance must be above 0")
    labels = IterationState(graph.degrees().withColumn("label", F.col("inventor_id")))
    edge_ends = max(_sum_column(labels.table, "neighbours"), 1)

    previous_modularity = -math.inf
    for sweep in itertools.count():
        modularity = _sum_column(
            labels.advance(_reassign_labels, graph, edge_ends, seed, sweep),
            "modularity",
        )
        if modularity - previous_modularity < tolerance:
            break
        previous_modularity = modularity
    while (
        _sum_column(labels.advance(_merge_communities, graph, edge_ends), "gain")
        >= tolerance
    ):
        pass

    communities = labels.table.groupBy("label").agg(
        F.min("inventor_id").alias("community_id"), F.count("*").alias("community_size")
    )
    assignments = skew_join(labels.table, communities, "label")
    return assignments.select("inventor_id", "community_id", "community_size")


def _sum_column(df: DataFrame, column: str) -> float:
    return df.agg(F.sum(column)).first()[0] or 0


def _with_communities(labels: DataFrame) -> DataFrame:
    """Replace ``label`` with a ``community`` struct of label and volume (sum of member degrees)."""
    volumes = labels.groupBy("label").agg(F.sum("neighbours").alias("volume"))
    community = F.struct("label", "volume").alias("community")
    return skew_join(labels, volumes, "label").select(
        "inventor_id", "neighbours", community
    )


def _find_candidate_communities(
    labels: DataFrame, graph: CoInventorGraph
) -> list[DataFrame]:
    """Return one row per inventor and candidate community (``offer``), with the ``links`` to it.

    Hubs, if any, are returned in a separate DataFrame.
    """
    assignments = materialize_for_size_stats(_with_communities(labels))
    labelled = assignments.select("inventor_id", F.col("community").alias("label"))
    tie_breaker = F.struct(-F.col("label.volume"), F.xxhash64("label.label"))
    count_dfs = graph.label_counts(labelled, tie_breaker)
    non_hub_links, *hub_links = (
        df.withColumnRenamed("label", "offer") for df in count_dfs
    )
    candidates = [non_hub_links.join(assignments, "inventor_id")]
    for links in hub_links:
        hubs = assignments.filter(graph.outside_crowds.hub_pieces > 1)
        candidates.append(links.join(F.broadcast(hubs), "inventor_id"))
    return candidates


def _community_links(labels: DataFrame, graph: CoInventorGraph) -> DataFrame:
    """Count the ``links`` from each ``community`` to each adjacent community (``offer``)."""
    link_counts = materialize(graph.label_links(labels.select("inventor_id", "label")))
    volumes = labels.groupBy("label").agg(
        F.struct("label", F.sum("neighbours").alias("volume"))
    )
    links = link_counts
    for key, alias in (("other", "offer"), ("label", "community")):
        links = skew_join(
            links, volumes.toDF(key, alias), key, hot=HotKeys(link_counts, key)
        )
    return links.select("community", "offer", "links")


def _reassign_labels(
    labels: DataFrame, graph: CoInventorGraph, edge_ends: int, seed: int, sweep: int
) -> DataFrame:
    """Return new labels and each inventor's ``modularity`` contribution under the old labels."""
    is_current = F.col("offer") == F.col("community")
    degree_share = F.col("neighbours") / edge_ends
    adjusted_volume = F.col("offer.volume") - F.when(
        is_current, F.col("neighbours")
    ).otherwise(0)
    score = F.struct(
        F.col("links") - adjusted_volume * degree_share, F.xxhash64("offer.label")
    )
    should_move = uniform(seed, f"sweep {sweep}", "inventor_id") < MOVE_PROBABILITY
    label = F.when(should_move, F.max_by("offer.label", score)).otherwise(
        F.col("community.label")
    )
    internal_links = F.sum(F.when(is_current, F.col("links")).otherwise(0))
    modularity = (internal_links - F.col("community.volume") * degree_share) / edge_ends
    agg_exprs = label.alias("label"), modularity.alias("modularity")
    return union_all(
        df.groupBy("inventor_id", "neighbours", "community")
        .agg(*agg_exprs)
        .drop("community")
        for df in _find_candidate_communities(labels, graph)
    )


def _merge_communities(
    labels: DataFrame, graph: CoInventorGraph, edge_ends: int
) -> DataFrame:
    """Merge communities that are mutual best matches.

    Each merge's modularity ``gain`` is split across the relabelled members by degree.
    """
    expected_links = F.col("community.volume") / edge_ends * F.col("offer.volume")
    gain = 2 * (F.col("links") - expected_links) / edge_ends
    tie_breaker = F.xxhash64(
        F.least("community", "offer"), F.greatest("community", "offer")
    )
    matches = materialize(
        _community_links(labels, graph)
        .withColumn("gain", gain)
        .filter(F.col("gain") > 0)
        .groupBy(F.col("community.label").alias("label"))
        .agg(
            F.max_by("offer.label", F.struct("gain", tie_breaker)).alias("partner"),
            F.max(F.col("gain") / F.col("community.volume")).alias("gain_per_link"),
        )
    )
    reciprocal = matches.select("partner", "label").toDF("label", "partner")
    merges = matches.filter("partner < label").join(
        reciprocal, ["label", "partner"], "left_semi"
    )
    return skew_join(labels, merges, "label", "left", HotKeys(labels, "label")).select(
        "inventor_id",
        "neighbours",
        F.coalesce("partner", "label").alias("label"),
        (F.col("gain_per_link") * F.col("neighbours")).alias("gain"),
    )

"""Co-inventor connected components and shortest paths, without generating inventor pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patentloom.model import Tables
from patentloom.operators import facts
from patentloom.operators.relational.components import (
    connected_components,
    star_edges,
    with_group_size,
)
from patentloom.operators.relational.joins import HotKeys, skew_join
from patentloom.operators.relational.sets import union_all
from patentloom.runtime.scratch import IterationState, materialize
from patentloom.runtime.sizes import materialize_for_size_stats

# Compact completed BFS levels in batches of this size to keep the final query plan small.
_LEVELS_PER_TABLE = 32


def inventor_networks(tables: Tables) -> DataFrame:
    """Return each inventor's connected component, identified by its lowest id, and its size."""
    edges = star_edges(
        materialize(facts.team_members(tables)), "patent_id", "inventor_id"
    )
    components = connected_components(
        tables.inventors.select("inventor_id"), "inventor_id", edges
    )
    components = materialize(components.withColumnRenamed("component", "network_id"))
    return with_group_size(components, "network_id", "network_size")


def collaboration_distance(tables: Tables, leaders: DataFrame) -> DataFrame:
    """Return each inventor's nearest leader and distance in hops, or nulls if unreachable.

    Runs a multi-source breadth-first search from ``leaders``. Each hop goes from inventors to their
    patents and on to those patents' inventors. Ties are broken by lowest leader id. Links of
    visited inventors are dropped, so the table shrinks as the search advances.
    """
    links = IterationState(facts.team_members(tables))
    sources = leaders.select("inventor_id", F.col("inventor_id").alias("leader_id"))
    frontier = materialize(sources.withColumn("distance", F.lit(0)))
    levels, distance = [frontier], 0
    while not frontier.isEmpty():
        distance += 1
        frontier = materialize(
            _next_frontier(links.advance(_propagate_frontier, frontier), distance)
        )
        levels.append(frontier)
        if len(levels) > _LEVELS_PER_TABLE:
            levels = [materialize(union_all(levels))]
    return tables.inventors.join(union_all(levels), "inventor_id", "left").select(
        "inventor_id", "distance", "leader_id"
    )


def _propagate_frontier(links: DataFrame, frontier: DataFrame) -> DataFrame:
    """Drop the frontier's links and tag the rest with any ``leader_id`` reaching their patent."""
    tagged_links = skew_join(
        links.drop("leader_id"), frontier.drop("distance"), "inventor_id", "left"
    )
    is_unvisited = F.col("leader_id").isNull()
    reached_patents = (
        tagged_links.filter(~is_unvisited)
        .groupBy("patent_id")
        .agg(F.min("leader_id").alias("leader_id"))
    )
    unvisited_links = tagged_links.filter(is_unvisited).drop("leader_id")
    hot_patents = HotKeys(links, "patent_id")
    return skew_join(
        unvisited_links,
        materialize_for_size_stats(reached_patents),
        "patent_id",
        "left",
        hot_patents,
    )


def _next_frontier(links: DataFrame, distance: int) -> DataFrame:
    by_inventor = links.filter(F.col("leader_id").isNotNull()).groupBy("inventor_id")
    return by_inventor.agg(
        F.min("leader_id").alias("leader_id"), F.lit(distance).alias("distance")
    )

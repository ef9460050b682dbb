"""The co-inventor graph, in which two inventors are neighbours if they share a patent.

Pair generation is quadratic in team size, so only teams up to a size limit are expanded into
edges. Large teams (``crowd`` in column names) are handled without generating pairs. Counts and sums
are exact in both cases. The limit only affects which labels ``label_counts`` returns.
"""

from __future__ import annotations

from contextvars import copy_context
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patentloom.operators.graph.crowds import LargeTeams
from patentloom.operators.relational.dedup import top_per_group
from patentloom.operators.relational.joins import HotKeys, skew_join
from patentloom.operators.relational.ordering import number_rows
from patentloom.operators.relational.pairs import blocks
from patentloom.runtime.scratch import dense_scratch, materialize
from patentloom.runtime.sizes import is_small

MAX_TEAM_SIZE = 128


class Adjacency:
    """Adjacency lists built from ``inventor_id, partner_id`` edges for repeated message passing.

    Joins process one row per inventor instead of one per edge. A hub (high-degree inventor) is
    split across many short lists.
    """

    def __init__(self, edges: DataFrame) -> None:
        self._lists = materialize(blocks(edges, "inventor_id", "partner_id"))
        self.hubs = HotKeys(edges, "inventor_id")

    @property
    def hub_pieces(self) -> Column | None:
        """Split count, above 1 for hubs; ``None`` with no hubs or too few edges to cause skew."""
        return None if is_small(self._lists) else self.hubs.parts

    def send(self, messages: DataFrame) -> DataFrame:
        """Emit each inventor's row once per neighbour, with ``inventor_id`` set to their id."""
        joined = skew_join(self._lists, messages, "inventor_id", hot=self.hubs)
        return joined.withColumn("inventor_id", F.explode("items")).drop("items")


class CoInventorGraph:
    """Co-inventor graph built from distinct ``inventor_id, patent_id`` links.

    Attributes:
        edges: ``inventor_id, partner_id, joint_patents, in_crowd`` in both directions, for pairs
            sharing a team within the limit. ``in_crowd`` is true if they also share a large team.
        crowds: The teams above the size limit, or ``None`` if there are none.
    """

    @dense_scratch()
    def __init__(self, members: DataFrame, team_limit: int = MAX_TEAM_SIZE) -> None:
        members = materialize(members)
        team_sizes = members.groupBy("patent_id").count()
        large_teams = materialize(
            team_sizes.filter(F.col("count") > team_limit).select("patent_id")
        )
        if large_teams.isEmpty():
            self.crowds = None
            edges = _build_team_edges(members).withColumn("in_crowd", F.lit(False))
        else:
            hot = HotKeys(members, "patent_id")
            large_team_ids = materialize(
                number_rows(large_teams, ["patent_id"], "crowd")
            )
            self.crowds = LargeTeams(
                skew_join(members, large_team_ids, "patent_id", hot=hot)
            )
            pairs = _build_team_edges(
                skew_join(members, large_teams, "patent_id", "left_anti", hot)
            )
            edges = _with_shared_large_teams(materialize(pairs), self.crowds)
        self.edges = materialize(edges)
        self._in_own_scope = copy_context().run

    @cached_property
    def outside_crowds(self) -> Adjacency:
        """Adjacency lists for neighbours that share no large team.

        Materialized in the graph's scratch scope, so they live as long as its other tables.
        """
        return self._in_own_scope(Adjacency, self.edges.filter(~F.col("in_crowd")))

    def neighbour_sums(self, values: DataFrame) -> DataFrame:
        """Given ``inventor_id, value``, sum ``value`` over each inventor's distinct neighbours."""
        received = self.outside_crowds.send(values)
        if self.crowds:
            received = received.unionByName(self._fellow_sums(values))
        return received.groupBy("inventor_id").agg(F.sum("value").alias("value"))

    def degrees(self) -> DataFrame:
        """Count distinct ``neighbours`` per inventor, omitting isolated inventors."""
        one = F.lit(1).alias("value")
        counts = self.edges.filter(~F.col("in_crowd")).select("inventor_id", one)
        if self.crowds:
            counts = counts.union(
                self._fellow_sums(self.crowds.cohorts.select("inventor_id", one))
            )
        return counts.groupBy("inventor_id").agg(
            _whole(F.sum("value")).alias("neighbours")
        )

    def label_counts(self, labels: DataFrame, tie_breaker: Column) -> list[DataFrame]:
        """Given ``inventor_id, label``, count each inventor's ``links`` to each candidate label.

        Candidates are the labels in the inventor's regular teams and, for large teams, their own
        label and each team's most frequent one (highest ``tie_breaker`` on ties). Counts are exact.

        The returned DataFrames cover disjoint sets of inventors. The first is partitioned by
        inventor, so joins and aggregations on that key avoid another shuffle. Hubs, if any, go in
        a second that stays spread across partitions to avoid skew.
        """
        counts, links = self.outside_crowds.send(labels), F.count("*")
        if self.crowds:
            candidates = counts.unionByName(
                self.crowds.leading_labels(labels, tie_breaker)
            )
            label_indicators = materialize(
                labels.withColumn("value", F.lit(1))
                .unionByName(candidates, allowMissingColumns=True)
                .groupBy("inventor_id", F.col("label").alias("topic"))
                .agg(F.count("value").alias("value"))
            )
            sums = self.crowds.fellow_sums(label_indicators).withColumnRenamed(
                "topic", "label"
            )
            counts = counts.withColumn("value", F.lit(1)).unionByName(materialize(sums))
            links = _whole(F.sum("value"))
        if (splits := self.outside_crowds.hub_pieces) is None:
            dfs = [counts.repartition("inventor_id")]
        else:
            dfs = [
                counts.filter(splits == 1).repartition("inventor_id"),
                counts.filter(splits > 1),
            ]
        return [
            df.groupBy("inventor_id", "label").agg(links.alias("links")) for df in dfs
        ]

    def label_links(self, labels: DataFrame) -> DataFrame:
        """Given ``inventor_id, label``, count ``links`` from each ``label`` to each ``other``."""
        # Traverse each edge in one direction only, then count it in both.
        messages = labels.selectExpr(
            "inventor_id", "inventor_id AS sender", "label AS other"
        )
        received = (
            self.outside_crowds.send(messages)
            .filter("sender < inventor_id")
            .drop("sender")
        )
        edges = skew_join(received, labels, "inventor_id", hot=self.outside_crowds.hubs)
        pairs = edges.selectExpr(
            "stack(2, label, other, other, label) AS (label, other)", "1 value"
        )
        if self.crowds:
            pairs = pairs.unionByName(self.crowds.label_links(labels))
        by_label_pair = pairs.filter(F.col("label") != F.col("other")).groupBy(
            "label", "other"
        )
        return by_label_pair.agg(_whole(F.sum("value")).alias("links"))

    def top_collaborators(self, k: int = 3) -> DataFrame:
        """Return each inventor's top ``k`` partners by joint patents and total ``partners``."""
        rank_order = [F.desc("joint_patents"), "partner_id"]
        candidates = self.edges.drop("in_crowd")
        if self.crowds:
            candidates = (
                candidates.unionByName(self.crowds.closest_fellows(k))
                .groupBy("inventor_id", "partner_id")
                .agg(F.max("joint_patents").alias("joint_patents"))
            )
        top_k = top_per_group(candidates, ["inventor_id"], rank_order, k)
        return top_k.join(
            self.degrees().toDF("inventor_id", "partners"), "inventor_id"
        ).select("inventor_id", "rank", "partner_id", "joint_patents", "partners")

    def _fellow_sums(self, values: DataFrame) -> DataFrame:
        return self.crowds.fellow_sums(values.withColumn("topic", F.lit(0))).drop(
            "topic"
        )


def _whole(count: Column) -> Column:
    """Round a sum of fractional weights to an integer count."""
    return F.round(count).cast("bigint")


def _build_team_edges(members: DataFrame) -> DataFrame:
    """Build edges for teams within the limit, exploding once per distinct team, not per patent."""
    return (
        members.groupBy("patent_id")
        .agg(F.sort_array(F.collect_list("inventor_id")).alias("team"))
        .filter(F.size("team") > 1)
        .groupBy("team")
        .count()
        .withColumn("inventor_id", F.explode("team"))
        .withColumn("partner_id", F.explode("team"))
        .filter(F.col("inventor_id") != F.col("partner_id"))
        .groupBy("inventor_id", "partner_id")
        .agg(F.sum("count").alias("joint_patents"))
    )


def _with_shared_large_teams(edges: DataFrame, large_teams: LargeTeams) -> DataFrame:
    """Add each edge's number of shared large teams to ``joint_patents`` and set ``in_crowd``."""
    join_keys = ["inventor_id", "partner_id"]
    return edges.join(large_teams.shared_by(edges), join_keys, "left").select(
        *join_keys,
        (F.col("joint_patents") + F.coalesce("shared", F.lit(0))).alias(
            "joint_patents"
        ),
        F.col("shared").isNotNull().alias("in_crowd"),
    )

"""Graph operations on teams that are too large to expand into pairwise edges.

Inventors who belong to exactly the same large teams form a *cohort* and are interchangeable within
those teams, so a team that overlaps no other has a cost linear in its membership rows. Where teams
overlap, cohorts are paired in bounded-size tiles that are aggregated within each task. Pairs are
never materialized or shuffled.
"""

from __future__ import annotations

from functools import partial

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patentloom.operators.graph import crowd_tiles
from patentloom.operators.relational.dedup import top_per_group
from patentloom.operators.relational.joins import HotKeys, skew_join
from patentloom.operators.relational.pairs import build_pair_tiles
from patentloom.runtime.scratch import materialize

# Pickle by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(crowd_tiles)


class LargeTeams:
    """Large teams built from distinct ``inventor_id, crowd`` rows; ``crowd`` is a numeric team id.

    Attributes:
        cohorts: Each member's ``cohort``, a 128-bit hash of their team ids.
    """

    def __init__(self, members: DataFrame) -> None:
        inventor_teams = members.groupBy("inventor_id").agg(
            F.sort_array(F.collect_list("crowd")).alias("crowds")
        )
        digest = F.concat_ws(
            "/", *(F.xxhash64(F.lit(salt), "crowds") for salt in (0, 1))
        )
        inventor_teams = materialize(inventor_teams.withColumn("cohort", digest))
        self.cohorts = inventor_teams.select("inventor_id", "cohort")
        self._crowds_of = materialize(
            inventor_teams.select("cohort", "crowds").distinct()
        )
        self._large_cohorts = HotKeys(self.cohorts, "cohort")

    def fellow_sums(self, values: DataFrame) -> DataFrame:
        """Sum distinct teammates' values by topic for each ``inventor_id, topic, value`` row."""
        member_values = skew_join(values, self.cohorts, "inventor_id")
        totals = member_values.groupBy("cohort", "topic").agg(
            F.sum("value").cast("double").alias("total")
        )
        partial_sums = self._tiles(totals).mapInArrow(
            crowd_tiles.reach_sums,
            totals.toDF("cohort", "topic", "reach").schema.toNullable(),
        )
        reach_totals = partial_sums.groupBy("cohort", "topic").agg(
            F.sum("reach").alias("reach")
        )
        return skew_join(
            member_values, reach_totals, ["cohort", "topic"], hot=self._large_cohorts
        ).select(
            "inventor_id", "topic", (F.col("reach") - F.col("value")).alias("value")
        )

    def closest_fellows(self, k: int) -> DataFrame:
        """Return ``inventor_id, partner_id, joint_patents`` rows covering each member's top ``k``.

        A cohort shares its candidates. The top ``k + 1`` are kept, as one may be a self-match.
        """
        lowest_ids = top_per_group(
            self.cohorts, ["cohort"], ["inventor_id"], k + 1
        ).groupBy("cohort")
        lowest_ids = lowest_ids.agg(
            F.lit(0).alias("topic"), F.collect_list("inventor_id").alias("lowest")
        )
        id_type = self.cohorts.schema["inventor_id"].dataType.simpleString()
        candidates = self._tiles(lowest_ids).mapInArrow(
            partial(crowd_tiles.closest_partners, k=k + 1),
            f"cohort string, partner_id {id_type}, joint_patents bigint",
        )
        sort_order = [F.desc("joint_patents"), "partner_id"]
        top_partners = top_per_group(
            candidates.distinct(), ["cohort"], sort_order, k + 1
        )
        return (
            skew_join(self.cohorts, top_partners, "cohort", hot=self._large_cohorts)
            .filter(F.col("inventor_id") != F.col("partner_id"))
            .select("inventor_id", "partner_id", "joint_patents")
        )

    def leading_labels(self, labels: DataFrame, tie_breaker: Column) -> DataFrame:
        """Given ``inventor_id, label``, return the most frequent label of each member's teams."""
        cohort_teams = self._crowds_of.select(
            "cohort", F.explode("crowds").alias("crowd")
        )
        label_counts = (
            labels.join(self.cohorts, "inventor_id").groupBy("cohort", "label").count()
        )
        top_labels = (
            skew_join(label_counts, self._crowds_of, "cohort", hot=self._large_cohorts)
            .withColumn("crowd", F.explode("crowds"))
            .groupBy("crowd", "label")
            .agg(F.sum("count").alias("count"))
            .groupBy("crowd")
            .agg(F.max_by("label", F.struct("count", tie_breaker)).alias("label"))
        )
        candidates = (
            skew_join(cohort_teams, top_labels, "crowd")
            .select("cohort", "label")
            .distinct()
        )
        return skew_join(
            self.cohorts, candidates, "cohort", hot=self._large_cohorts
        ).drop("cohort")

    def label_links(self, labels: DataFrame) -> DataFrame:
        """Given ``inventor_id, label``, return ``label, other, value`` for co-occurring labels.

        For two different labels, the values sum to the number of distinct teammate pairs with them.
        """
        label_counts = labels.join(self.cohorts, "inventor_id").groupBy(
            "cohort", "label"
        )
        # A cohort can have any number of labels, so assign its entries to tiles individually.
        label_counts = label_counts.agg(
            F.count("*").alias("holders"), F.xxhash64("cohort", "label").alias("entry")
        )
        label_type = labels.schema["label"].dataType.simpleString()
        return self._tiles(
            label_counts.withColumn("topic", F.lit(0)), "entry"
        ).mapInArrow(
            crowd_tiles.label_links,
            f"label {label_type}, other {label_type}, value double",
        )

    def shared_by(self, edges: DataFrame) -> DataFrame:
        """Count shared large teams per ``inventor_id, partner_id`` edge; drop edges with none."""
        cohort_edges = edges.select("inventor_id", "partner_id")
        for join_key, cohort_col in (
            ("inventor_id", "cohort"),
            ("partner_id", "other"),
        ):
            cohort_edges = skew_join(
                cohort_edges,
                self.cohorts.toDF(join_key, cohort_col),
                join_key,
                hot=HotKeys(edges, join_key),
            )
        cohort_edges = materialize(cohort_edges)
        cohort_pairs = cohort_edges.select("cohort", "other").distinct()
        for join_key in ("cohort", "other"):
            cohort_pairs = skew_join(
                cohort_pairs,
                self._crowds_of.toDF(join_key, f"of_{join_key}"),
                join_key,
                hot=HotKeys(cohort_edges, join_key),
            )
        shared_count = F.size(F.array_intersect("of_cohort", "of_other")).alias(
            "shared"
        )
        cohort_pairs = cohort_pairs.select("cohort", "other", shared_count).filter(
            F.col("shared") > 0
        )
        return skew_join(cohort_edges, cohort_pairs, ["cohort", "other"]).drop(
            "cohort", "other"
        )

    def _tiles(self, entries: DataFrame, tile_key: str = "cohort") -> DataFrame:
        """Build tiles that pair entries with the same ``topic`` in each team of their ``cohort``."""
        with_teams = materialize(
            skew_join(entries, self._crowds_of, "cohort", hot=self._large_cohorts)
        )
        exploded = with_teams.withColumn("crowd", F.explode("crowds"))
        exploded = exploded.withColumn("meeting", F.struct("crowd", "topic"))
        return build_pair_tiles(
            exploded, "meeting", tile_key, carry=with_teams.drop(tile_key).columns
        )

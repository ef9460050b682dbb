"""Co-inventor graph and entity resolution queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from patentloom.operators import facts
from patentloom.operators.analytics.leaderboards import top_inventors
from patentloom.operators.graph import communities, influence, networks
from patentloom.operators.graph.coinventors import CoInventorGraph
from patentloom.operators.graph.numbering import InventorIndex
from patentloom.operators.matching import company_names, identities
from patentloom.sources import feeds
from patentloom.sources.datasets import DataFolder, open_tables


def top_collaborators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each inventor's top three co-inventors by joint patent count."""
    return CoInventorGraph(
        facts.team_members(open_tables(spark, data_dir))
    ).top_collaborators()


TOP_COLLABORATORS_SQL = """
WITH members AS (SELECT DISTINCT * FROM patent_inventor SEMI JOIN inventors USING (inventor_id))
SELECT a.inventor_id,
    (row_number() OVER (PARTITION BY a.inventor_id ORDER BY count(*) DESC, b.inventor_id))::INT
        AS rank,
    b.inventor_id AS partner_id, count(*) AS joint_patents,
    count(*) OVER (PARTITION BY a.inventor_id) AS partners
FROM members a JOIN members b ON a.patent_id = b.patent_id AND a.inventor_id <> b.inventor_id
GROUP BY a.inventor_id, b.inventor_id QUALIFY rank <= 3"""


def inventor_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every inventor to a connected component of the co-inventor graph."""
    return networks.inventor_networks(open_tables(spark, data_dir))


def inventor_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each inventor's PageRank in the co-inventor graph using 20 iterations."""
    index = InventorIndex(open_tables(spark, data_dir))
    return index.with_ids(
        influence.inventor_influence(CoInventorGraph(index.team_members()))
    )


def collaboration_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each inventor's distance, in co-inventor hops, to the nearest top-10 inventor."""
    tables = open_tables(spark, data_dir)
    return networks.collaboration_distance(tables, top_inventors(tables))


def inventor_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect research teams as densely connected communities in the co-inventor graph."""
    index = InventorIndex(open_tables(spark, data_dir))
    assignments = communities.inventor_communities(
        CoInventorGraph(index.team_members())
    )
    return index.with_ids(assignments, "community_id")


def company_name_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group company ids whose names refer to the same company, with each group's patent count."""
    return company_names.company_name_groups(open_tables(spark, data_dir))


def repair_inventor_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve raw inventor ids to people and flag the ids that must be split or merged."""
    folder = DataFolder(spark, data_dir)
    columns = dict.fromkeys(feeds.INVENTOR_LINKS.columns + feeds.INVENTOR_NAMES.columns)
    resolved_people = identities.resolve_people(
        feeds.conform_columns(folder.read_as_landed("raw_inventor"), *columns),
        folder.feed(feeds.LOCATIONS),
        folder.feed(feeds.OWNER_LINKS),
    )
    return identities.identity_repairs(resolved_people)

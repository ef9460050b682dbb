"""PageRank centrality of inventors in the co-inventor graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patentloom.operators.graph.coinventors import CoInventorGraph
from patentloom.runtime.scratch import IterationState, materialize

# Iterations within one query reuse the edge shuffle.
_ITERATIONS_PER_QUERY = 5


def inventor_influence(
    graph: CoInventorGraph, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute degree (``neighbours``) and PageRank (``influence``) for non-isolated inventors."""
    degrees = materialize(graph.degrees())
    uniform_rank = 1 / max(degrees.count(), 1)
    # With large teams, each iteration reads its input several times, so always materialize it.
    checkpoint_interval = 1 if graph.crowds else _ITERATIONS_PER_QUERY

    def run_iterations(ranks: DataFrame, num_iterations: int) -> DataFrame:
        contribution = (F.col("influence") / F.col("neighbours")).alias("value")
        influence = (1 - damping) * uniform_rank + damping * F.col("value")
        for _ in range(num_iterations):
            ranks = (
                graph.neighbour_sums(ranks.select("inventor_id", contribution))
                .join(degrees, "inventor_id")
                .select("inventor_id", "neighbours", influence.alias("influence"))
            )
        return ranks

    ranks = IterationState(degrees.withColumn("influence", F.lit(uniform_rank)))
    for completed in range(0, iterations, checkpoint_interval):
        ranks.advance(run_iterations, min(checkpoint_interval, iterations - completed))
    return ranks.table

"""Approximate maximum inner product search, run over pairs of query blocks and index shards."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patentloom.llm.batches import flatten_lists
from patentloom.llm.collision_index import CollisionIndex, LshConfig
from patentloom.operators.relational.dedup import top_per_group
from patentloom.operators.relational.ordering import number_rows
from patentloom.runtime.parallelism import task_count

# A task holds one shard and one query block, each with at most this many vector components.
COMPONENTS_PER_SIDE = 1 << 21
MAX_SHARD_SIZE = (1 << 16) - 1


def nearest_by_inner_product(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    lsh_config: LshConfig = LshConfig(),
    shard_size: int | None = None,
) -> DataFrame:
    """Return up to ``k`` approximate nearest neighbours per query, by largest inner product.

    Both inputs have ``vec_id`` and ``embedding``. Vectors are grouped by norm and indexed in shards
    of equal size, and every query searches every shard. A query never matches its own ID.

    Rows are skipped if the ID is null, or if the vector is null, all zeros, or has a null or
    non-finite component. Duplicate rows count once; distinct vectors that share an ID count
    separately. Shorter vectors are zero-padded. Other columns are ignored, and the result is empty
    if either input is empty.

    Returns:
        ``query_id``, 1-based ``rank``, ``vec_id`` and the exact ``score``. Ties go to the lower ID.
    """
    spark = vectors.sparkSession
    vectors = _index_by_norm(vectors)
    queries = _index_by_norm(queries)
    shape_aggs = F.count("*"), F.coalesce(F.max(F.size("embedding")), F.lit(1))
    n_vectors, vector_dim = vectors.agg(*shape_aggs).first()
    n_queries, query_dim = queries.agg(*shape_aggs).first()
    max_rows = max(
        1, min(COMPONENTS_PER_SIDE // max(vector_dim, query_dim), MAX_SHARD_SIZE)
    )
    n_shards = max(1, math.ceil(n_vectors / (shard_size or max_rows)))
    min_blocks = math.ceil(spark.sparkContext.defaultParallelism / n_shards)
    n_blocks = max(math.ceil(n_queries / max_rows), min_blocks)

    shard = F.expr(f"(number - 1) div {max(1, math.ceil(n_vectors / n_shards))}")
    vector_tile_ids = F.sequence(shard * n_blocks, shard * n_blocks + n_blocks - 1)
    query_tile_ids = F.sequence(
        F.col("number") % n_blocks, F.lit(n_shards * n_blocks - 1), F.lit(n_blocks)
    )
    tiles = vectors.withColumns(
        {"asks": F.lit(False), "tile": F.explode(vector_tile_ids)}
    ).union(
        queries.withColumns({"asks": F.lit(True), "tile": F.explode(query_tile_ids)})
    )
    n_tasks = min(n_shards * n_blocks, task_count(spark))
    candidates = (
        tiles.withColumn("task", (F.col("tile") % n_tasks).cast("int"))
        .repartitionById(n_tasks, "task")
        .groupBy("task", "tile")
        .applyInArrow(
            lambda tile: _search_tile(tile, k, lsh_config, n_blocks),
            "query long, query_id long, vec_id long, score double",
        )
    )
    top_k = top_per_group(candidates, ["query"], [F.desc("score"), "vec_id"], k)
    return top_k.select("query_id", "rank", "vec_id", "score")


def _index_by_norm(df: DataFrame) -> DataFrame:
    """Return the distinct valid rows in double precision, with a row ``number`` ordered by norm."""
    is_finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    squared_norm = F.aggregate("embedding", F.lit(0.0), lambda acc, x: acc + x * x)
    valid_df = (
        df.select(
            F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")
        )
        .filter(
            F.col("vec_id").isNotNull()
            & is_finite
            & F.exists("embedding", lambda x: x != 0)
        )
        .distinct()
        .withColumn("length", squared_norm)
    )
    return number_rows(valid_df, ["length", "vec_id", "embedding"], "number").drop(
        "length"
    )


def _search_tile(
    tile: pa.Table, k: int, lsh_config: LshConfig, n_blocks: int
) -> pa.Table:
    queries = tile.filter(tile["asks"])
    shard = tile.filter(pc.invert(tile["asks"])).sort_by("vec_id")
    query_ids = queries["vec_id"].to_numpy()
    vec_ids = shard["vec_id"].to_numpy()
    results = [(np.empty(0, np.int64), np.empty(0))]
    if len(queries) and len(shard):
        dim = pc.max(pc.list_value_length(tile["embedding"])).as_py()
        index = CollisionIndex(
            _to_matrix(shard, dim), lsh_config, tile["tile"][0].as_py() // n_blocks
        )
        self_match_bounds = [
            np.searchsorted(vec_ids, query_ids, side) for side in ("left", "right")
        ]
        results = index.search(
            _to_matrix(queries, dim), np.column_stack(self_match_bounds), k
        )
    query_indexes = np.repeat(
        np.arange(len(results)), [len(rows) for rows, _ in results]
    )
    rows, scores = map(np.concatenate, zip(*results, strict=True))
    return pa.table(
        {
            "query": queries["number"].to_numpy()[query_indexes],
            "query_id": query_ids[query_indexes],
            "vec_id": vec_ids[rows],
            "score": scores,
        }
    )


def _to_matrix(table: pa.Table, dim: int) -> np.ndarray:
    components, offsets = flatten_lists(table["embedding"].combine_chunks())
    matrix = np.zeros((len(table), dim))
    matrix[np.arange(dim) < np.diff(offsets)[:, None]] = components.to_numpy()
    return matrix

"""Near-duplicate clustering with ProbMinHash sketches, LSH banding and exact verification.

Two texts share an edge if their sketches match in a band and their probability Jaccard similarity
meets the threshold; clusters are the connected components. Exact duplicates are merged first.
Buckets are never expanded into pairs: members are compared in tiles of bounded size, and tasks emit
only edges that merge two clusters. A first, linear-cost pass merges large groups of near
duplicates. A second, exhaustive pass covers every pair in each bucket whose clusters still differ.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patentloom.llm.batches import sliced_udf
from patentloom.llm.documents import (
    document_key,
    join_by_document,
    deduplicate_by_key,
    sanitized_text,
)
from patentloom.llm.near_tiles import (
    SimilarityConfig,
    sketch_texts,
    suspects_of,
    verified_links,
)
from patentloom.llm.salting import join_salted, with_salt, salt_bitmask
from patentloom.operators.relational.components import connected_components
from patentloom.runtime.parallelism import spread
from patentloom.runtime.scratch import materialize, materialize_step

QUICK_SEARCH_BUCKETS = 3
# Longer texts occupy multiple slots in a chunk, which also bounds the size of a tile in bytes.
SHINGLES_PER_PLACE = 2_048

_SKETCH_SLICE_BYTES = 1 << 20
_BAND_BITS = 16
_TILE = ["bucket", "low", "high"]


def find_near_duplicate_clusters(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return one row per document with its near-duplicate cluster.

    Case and whitespace are ignored. Null and empty texts are treated as equal, and a text shorter
    than a shingle matches only exact duplicates. Texts are never truncated. Rows with the same ID
    and text count as one document; null IDs sort last. Other columns are ignored, and empty input
    produces empty output.

    Returns:
        ``doc_id``; ``class_id``, the lowest ID in the cluster; ``class_size``; and ``kept``, which
        is true only for the first document in each cluster.
    """
    return _assign_clusters(docs, likeness).select(
        "key.doc_id",
        F.col("first.doc_id").alias("class_id"),
        "class_size",
        (F.col("key") == F.col("first")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the first document's full row per cluster. See :func:`find_near_duplicate_clusters`."""
    representative_keys = (
        _assign_clusters(docs, likeness).filter("key = first").select("key")
    )
    return (
        deduplicate_by_key(docs, document_key())
        .join(representative_keys, "key", "left_semi")
        .select("row.*")
    )


def _assign_clusters(docs: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Return each document's ``key`` with its cluster's ``first`` key and ``class_size``."""
    docs = docs.select("doc_id", "text")
    summary = sliced_udf(
        lambda: partial(sketch_texts, likeness=likeness),
        "digest binary, sketch binary, shingles long",
        sanitized_text(),
        most_bytes=_SKETCH_SLICE_BYTES,
    )
    doc_sketches = materialize(
        spread(docs)
        .select(document_key().alias("key"), summary.alias("summary"))
        .select("key", "summary.*")
        .dropDuplicates(["key"])
    )
    doc_sketches = with_salt(doc_sketches, "key")
    distinct_texts = materialize(
        doc_sketches.groupBy("digest", "sketch", "shingles")
        .agg(F.min("key").alias("key"), F.count("*").alias("copies"), salt_bitmask())
        .sortWithinPartitions("digest")
        .withColumn("id", F.monotonically_increasing_id())
    )

    components = _find_components(distinct_texts, docs, likeness)
    labelled_texts = with_salt(
        distinct_texts.withColumnRenamed("salts", "text_salts")
        .join(components, "id", "left")
        .withColumn("component", F.coalesce("component", "id")),
        "id",
    )
    clusters = labelled_texts.groupBy("component").agg(
        F.min("key").alias("first"), F.sum("copies").alias("class_size"), salt_bitmask()
    )
    text_clusters = join_salted(labelled_texts, clusters, ["component"]).select(
        "digest", "first", "class_size", F.col("text_salts").alias("salts")
    )
    return join_salted(doc_sketches, text_clusters, ["digest"]).select(
        "key", "first", "class_size"
    )


def _find_components(
    texts: DataFrame, docs: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Return the ``component`` of each distinct text ``id`` that shares a bucket with another."""
    slot_count = F.ceil(F.col("shingles") / SHINGLES_PER_PLACE).alias("places")
    nodes = texts.select(
        "id", "key", "sketch", slot_count, F.col("id").alias("component")
    )
    nodes = materialize(nodes.join(_find_shared_buckets(texts, likeness), "id"))
    bodies = join_by_document(docs, nodes.select("key", "id"), "inner")
    bodies = materialize(
        bodies.select("id", sanitized_text().alias("text")).dropDuplicates(["id"])
    )
    for exhaustive in (False, True):
        nodes = materialize_step(
            _run_search_pass, nodes.drop("key"), bodies, likeness, exhaustive
        )
    return nodes.select("id", "component")


def _find_shared_buckets(texts: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Return each text's sorted non-singleton LSH ``buckets``, omitting texts that have none."""
    band_width = likeness.band_registers
    buckets = [
        F.shiftleft(
            F.xxhash64(F.substring("sketch", band * band_width + 1, band_width)),
            _BAND_BITS,
        )
        + band
        for band in range(likeness.bands)
    ]
    members = with_salt(
        texts.select("id", F.explode(F.array(*buckets)).alias("bucket")), "id"
    )
    bucket_sizes = members.groupBy("bucket").agg(
        F.count("*").alias("size"), salt_bitmask()
    )
    shared_buckets = join_salted(members, bucket_sizes.filter("size > 1"), ["bucket"])
    return shared_buckets.groupBy("id").agg(
        F.sort_array(F.collect_list("bucket")).alias("buckets")
    )


def _run_search_pass(
    nodes: DataFrame, bodies: DataFrame, likeness: SimilarityConfig, exhaustive: bool
) -> DataFrame:
    """Update components in one search pass, fetching text only for nodes with similar sketches."""
    # Compare a pair only in its first matching band, provided that band is sure to be searched.
    band = F.when(F.lit(exhaustive), F.pmod("bucket", F.lit(1 << _BAND_BITS)))
    tiles = _group_by_tile(
        _assign_tiles(nodes, likeness.chunk_size, exhaustive), F.col("member")
    )
    filter_candidates = partial(suspects_of, likeness=likeness)
    candidates = sliced_udf(
        lambda: filter_candidates, dict(tiles.dtypes)["members"], "members", band
    )
    candidates = tiles.withColumn("members", candidates).select(
        *_TILE, F.inline("members")
    )

    member = F.struct("component", "sketch", "own", "other", "text")
    verify_candidates = partial(verified_links, likeness=likeness)
    edges = sliced_udf(
        lambda: verify_candidates, "array<struct<a long, b long>>", "members", band
    )
    edges = _group_by_tile(candidates.join(bodies, "id"), member).select(
        edges.alias("links")
    )

    nodes = with_salt(nodes.withColumnRenamed("component", "former"), "id")
    clusters = nodes.groupBy("former").agg(salt_bitmask())
    merged_clusters = connected_components(
        clusters, "former", edges.select(F.inline("links"))
    )
    return join_salted(nodes, merged_clusters, ["former"]).drop("former")


def _assign_tiles(nodes: DataFrame, chunk_size: int, exhaustive: bool) -> DataFrame:
    """Emit a ``member`` for each tile that pairs a node's ``own`` bucket chunk with an ``other``.

    The quick pass pairs each chunk only with itself. The exhaustive pass puts an oversized bucket's
    largest cluster in dedicated chunks and generates all chunk pairs except those within it.
    """
    buckets = (
        F.col("buckets") if exhaustive else F.slice("buckets", 1, QUICK_SEARCH_BUCKETS)
    )
    members = with_salt(
        nodes.withColumn("bucket", F.explode(buckets)).drop("buckets"), "id"
    )
    multi_cluster_buckets = (
        members.groupBy("bucket", "component")
        .agg(F.sum("places").alias("size"), salt_bitmask())
        .groupBy("bucket")
        .agg(
            F.max(F.struct("size", "component"))["component"].alias("largest"),
            F.ceil(F.sum("size") / chunk_size).alias("chunks"),
            F.ceil(F.max("size") / chunk_size).alias("inside"),
            F.ceil((F.sum("size") - F.max("size")) / chunk_size).alias("outside"),
            F.bit_or("salts").alias("salts"),
        )
        .filter("outside > 0")
    )

    def hash_to_chunk(chunk_count_col: str) -> Column:
        return F.pmod(F.xxhash64("bucket", "id"), F.col(chunk_count_col))

    self_pair_only = F.lit(not exhaustive) | (F.col("chunks") == 1)
    in_largest = F.col("component") == F.col("largest")
    n_outside_chunks = F.col("outside")
    chunk_by_cluster = F.when(
        in_largest, n_outside_chunks + hash_to_chunk("inside")
    ).otherwise(hash_to_chunk("outside"))
    paired_chunks = F.sequence(
        F.lit(0),
        n_outside_chunks + F.when(in_largest, 0).otherwise(F.col("inside")) - 1,
    )
    return (
        join_salted(members, multi_cluster_buckets, ["bucket"])
        .withColumn(
            "own",
            F.when(self_pair_only, hash_to_chunk("chunks")).otherwise(chunk_by_cluster),
        )
        .withColumn(
            "other",
            F.explode(F.when(self_pair_only, F.array("own")).otherwise(paired_chunks)),
        )
        .select(
            "bucket",
            F.least("own", "other").alias("low"),
            F.greatest("own", "other").alias("high"),
            F.struct("id", "component", "sketch", "own", "other").alias("member"),
        )
    )


def _group_by_tile(tile_assignments: DataFrame, member: Column) -> DataFrame:
    return tile_assignments.groupBy(_TILE).agg(F.collect_list(member).alias("members"))

"""Top-k cosine similarity search over patents, without comparing all pairs.

1. Deduplication: documents with the same vector form one ``family`` and are compared only once.
2. Prefix filtering: with a vector's terms sorted from rarest to most common, its *suffix norm*
   (the ``reach`` column) at a term is the L2 norm from that term onwards. A cosine is at most the
   product of the two suffix norms at the rarest shared term (Bayardo, Ma and Srikant, 2007). So a
   vector is indexed only under its few rarest terms, and compared only within those posting lists.
3. MinHash LSH: where even those terms are common, the vector is indexed under MinHash buckets
   instead. These are small weighted samples of its terms, which similar vectors probably share and
   others rarely do. This is the only step that can miss a match.
4. Top-k pruning: in a large bucket, all vectors are first compared with the *head*, the block with
   the highest suffix norms. A vector is compared with the remaining *tail* only if that could
   still improve its matches.

Compact sketches, which give an upper bound on the cosine, are shuffled first. Full vectors are
shuffled only where a match is possible, and once per distinct candidate set. Blocks are scored
exactly, as matrix products, and each task emits only the top matches per vector.
"""

from __future__ import annotations

import math
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from patentloom.functions.arithmetic import SCORE_DECIMALS, score_sort_key
from patentloom.operators.relational.dedup import keep_first, top_per_group
from patentloom.operators.relational.joins import (
    HotKeys,
    join_many_to_many,
    skew_join,
    sparse_skew_join,
    prefilter_by_keys,
)
from patentloom.operators.relational.pairs import blocks
from patentloom.operators.text import cosine_tiles
from patentloom.operators.text.tfidf import Tfidf
from patentloom.runtime.parallelism import task_count
from patentloom.runtime.scratch import dense_scratch, materialize, materialize_step

# Pickle by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(cosine_tiles)

VECTORS_PER_BLOCK = 512
# A term with more postings than this is too common to use for candidate generation.
COMMON_TERM_POSTINGS = 256
# Target LSH false negative rate for a pair of evenly weighted texts right at the threshold. Pairs
# that weight their shared terms differently are missed more often, even above the threshold.
BUCKET_MISS_RATE = 0.03


@dense_scratch()
def similar_patents(
    model: Tfidf,
    threshold: float = 0.8,
    k: int = 5,
    block_size: int = VECTORS_PER_BLOCK,
) -> DataFrame:
    """Find each document's top ``k`` matches with a cosine of at least ``threshold``.

    Returns ``patent_id, similar_id, cosine``. Cosines are compared at nine decimal places, and
    ties are broken by lowest id.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    floor = threshold - 0.5 / 10**SCORE_DECIMALS
    documents = materialize(_candidate_vectors(model, floor))
    families = materialize(keep_first(documents.drop("vector"), ["family"], "id"))
    search = _FamilyNeighborSearch(floor, k, block_size)
    family_matches = materialize_step(search.best_matches, families, documents)
    top_matches = _expand_family_matches(
        family_matches, families, documents.select("family", "id"), floor, k
    )
    return top_matches.select(F.col("id").alias("patent_id"), "similar_id", "cosine")


def _candidate_vectors(model: Tfidf, floor: float) -> DataFrame:
    """Return the documents that could match, with their ``family`` and postings (``filings``).

    A term that occurs in only one document contributes to no cosine and is dropped. Texts that
    differ only in such terms fall into one family, whose pairwise cosine is ``own_cosine``.
    """
    suffix_window = Window.partitionBy("patent_id").orderBy(
        F.desc("df"), F.desc("term")
    )
    document_window = suffix_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    sum_of_squares = F.sum(F.col("weight") * F.col("weight"))
    entries = model.unscaled_weights().select(
        "patent_id",
        "df",
        F.xxhash64("term").alias("term"),
        (F.col("weight") / F.sqrt(sum_of_squares.over(document_window))).alias(
            "weight"
        ),
        F.sqrt(
            sum_of_squares.over(suffix_window) / sum_of_squares.over(document_window)
        ).alias("reach"),
    )
    posting = F.when(F.col("reach") >= floor, F.struct("term", "reach"))
    vectors = (
        entries.where(F.col("df") > 1)
        .groupBy(F.col("patent_id").alias("id"))
        .agg(
            F.sort_array(F.collect_list(F.struct("term", "weight"))).alias("vector"),
            F.collect_list(posting).alias("filings"),
            F.pow(F.max("reach"), 2).alias("own_cosine"),
        )
    )
    hash_parts = (
        F.lpad(F.hex(F.xxhash64(F.lit(salt), "vector")), 16, "0") for salt in (0, 1)
    )
    digest = F.unhex(F.concat(*hash_parts))
    return vectors.where(F.size("filings") > 0).withColumn("family", digest)


def _candidate_postings(
    families: DataFrame, documents: DataFrame, floor: float, block_size: int
) -> DataFrame:
    """Return ``id, term, reach`` postings for rare terms or buckets where a family may match."""
    postings = families.select("id", F.inline("filings"))
    common_terms = materialize(
        postings.groupBy("term").count().where(f"count > {COMMON_TERM_POSTINGS}")
    )
    if not common_terms.isEmpty():
        hot_keys = HotKeys(common_terms, "term", weight=F.col("count"))
        affected_ids = (
            skew_join(postings, common_terms, "term", "left_semi", hot_keys)
            .select("id")
            .distinct()
        )
        (max_postings,) = common_terms.agg(F.max("count")).first()
        lsh_postings = _bucket_postings(
            _filter_by_ids(documents, materialize(affected_ids)), floor, max_postings
        )
        rare_term_postings = skew_join(
            postings, common_terms, "term", "left_anti", hot_keys
        )
        postings = materialize(rare_term_postings.unionByName(lsh_postings))
    shared_buckets = materialize(postings.groupBy("term").count().where("count > 1"))
    is_large = F.col("count") >= block_size
    hot_keys = HotKeys(shared_buckets, "term", weight=F.col("count"))
    large_buckets = materialize(shared_buckets.where(is_large))
    small_bucket_postings = sparse_skew_join(
        postings.drop("reach"),
        shared_buckets.where(~is_large),
        "term",
        "left_semi",
        hot_keys,
    )
    large_bucket_postings = sparse_skew_join(
        postings, large_buckets, "term", "left_semi", hot_keys
    )
    return materialize(
        large_bucket_postings.unionByName(
            _prune_buckets_by_sketch(small_bucket_postings, documents, floor)
        )
    )


def _filter_by_ids(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """Filter documents to ``ids``, shuffling the smaller of the included and excluded sets."""
    if 2 * ids.count() < documents.count():
        return sparse_skew_join(documents, ids, "id", "left_semi")
    excluded_ids = materialize(documents.select("id").join(ids, "id", "left_anti"))
    return sparse_skew_join(
        documents.dropna(subset="id"), excluded_ids, "id", "left_anti"
    )


def _prune_buckets_by_sketch(
    postings: DataFrame, documents: DataFrame, floor: float
) -> DataFrame:
    """Reindex buckets smaller than a block as distinct sets of ids that pass the sketch filter."""
    vectors = documents.select("id", "vector.term", "vector.weight")
    sketches = vectors.mapInArrow(cosine_tiles.sketches, "id string, sketch binary")
    find_candidates = partial(cosine_tiles.possible_matches, floor=floor)
    return (
        postings.join(sketches.hint("merge"), "id")
        .repartition("term")
        .groupBy("term")
        .agg(F.collect_list(F.struct("id", "sketch")).alias("members"))
        .select("members")
        .mapInArrow(find_candidates, "ids array<string>")
        .select(F.sort_array("ids").alias("ids"))
        .distinct()
        .withColumn("term", F.xxhash64("ids"))
        .select(F.explode("ids").alias("id"), "term", F.lit(1.0).alias("reach"))
    )


def _bucket_postings(families: DataFrame, floor: float, max_postings: int) -> DataFrame:
    """Build LSH bucket postings. Longer posting lists use more hashes per band, so more bands."""
    sample_size = max(4, math.ceil(math.log10(max_postings)))
    # Evenly weighted texts collide on a hash with probability floor / (2 - floor); others less.
    collision_probability = 0.9 * floor / (2 - floor)
    num_bands = math.ceil(
        math.log(BUCKET_MISS_RATE) / math.log1p(-(collision_probability**sample_size))
    )
    vectors = families.select(
        "id", "vector.term", "vector.weight", F.sqrt("own_cosine")
    )
    return vectors.mapInArrow(
        partial(
            cosine_tiles.min_hash_buckets, count=num_bands, sample_size=sample_size
        ),
        "id string, term bigint, reach double",
    )


class _FamilyNeighborSearch:
    """Finds the ``k`` nearest neighbours of each family, identified by its lowest member ``id``."""

    def __init__(self, floor: float, k: int, block_size: int) -> None:
        self._floor = floor
        self._k = k
        self._block_size = block_size

    def best_matches(self, families: DataFrame, documents: DataFrame) -> DataFrame:
        """Return each family's top ``k`` matches as ``id, other_id, cosine, rank``."""
        vector = F.struct("id", "vector.term", "vector.weight").alias("vector")
        postings = _candidate_postings(
            families, documents, self._floor, self._block_size
        )
        indexed_vectors = postings.join(
            prefilter_by_keys(documents, postings.select("id")).select("id", vector),
            "id",
        )
        head_cutoffs = self._head_ends(postings)
        if head_cutoffs.isEmpty():
            return self._best_of(self._score(_group_by_term(indexed_vectors), "head"))

        indexed_vectors = skew_join(
            indexed_vectors, head_cutoffs, "term", "left", HotKeys(postings, "term")
        )
        in_tail = F.col("last_id").isNotNull() & (
            _score_sort_key("reach", "id") > _score_sort_key("last_reach", "last_id")
        )
        heads = indexed_vectors.where(~in_tail)
        tail = materialize(indexed_vectors.where(in_tail))
        tail_blocks = blocks(tail, "term", "vector", self._block_size)
        hot_terms = HotKeys(tail, "term")
        large_bucket_heads = _group_by_term(heads.where(F.col("last_id").isNotNull()))
        head_tail_tiles = skew_join(
            tail_blocks, large_bucket_heads, "term", hot=hot_terms
        )
        head_matches = self._best_of(
            self._score(_group_by_term(heads), "head").union(
                self._score(head_tail_tiles, "head", "items")
            )
        )

        probe_vectors = materialize(self._unsettled(tail, head_matches))
        if probe_vectors.isEmpty():
            return head_matches
        probe_blocks = blocks(probe_vectors, "term", "vector", self._block_size).toDF(
            "term", "probes"
        )
        tail_tiles = join_many_to_many(
            probe_blocks, tail_blocks, "term", HotKeys(probe_vectors, "term"), hot_terms
        )
        tail_tiles = tail_tiles.repartition(task_count(tail_tiles.sparkSession))
        return self._best_of(
            head_matches.drop("rank").union(self._score(tail_tiles, "probes", "items"))
        )

    def _head_ends(self, postings: DataFrame) -> DataFrame:
        """Return the suffix norm and id of the last vector in each large bucket's head."""
        ranked = top_per_group(
            postings, ["term"], [_score_sort_key("reach", "id")], self._block_size
        )
        cutoffs = ranked.where(F.col("rank") == self._block_size).select(
            "term", "reach", "id"
        )
        return materialize(cutoffs.toDF("term", "last_reach", "last_id"))

    def _unsettled(self, tail: DataFrame, head_matches: DataFrame) -> DataFrame:
        """Return the tail vectors whose current top ``k`` another tail vector could improve."""
        kth_matches = head_matches.where(F.col("rank") == self._k)
        upper_bound = F.col("reach") * F.col("last_reach")
        could_improve = F.col("cosine").isNull() | (
            _score_sort_key(upper_bound, "last_id")
            < _score_sort_key("cosine", "other_id")
        )
        candidates = tail.where(upper_bound >= self._floor).join(
            kth_matches, "id", "left"
        )
        return candidates.where(could_improve).select("term", "vector")

    def _score(self, df: DataFrame, *vector_cols: str) -> DataFrame:
        """Score the pairs of vectors within one array column, or across two."""
        vectors = F.concat(*map(F.sort_array, vector_cols)).alias("vectors")
        tiles = df.select(vectors, F.size(vector_cols[0]).alias("split")).where(
            F.size("vectors") > 1
        )
        # Request k + 1 matches, because a vector that is on both sides matches itself.
        score_tiles = partial(
            cosine_tiles.best_matches,
            floor=self._floor,
            k=self._k + 1,
            decimals=SCORE_DECIMALS,
        )
        matches = tiles.mapInArrow(score_tiles, from_arrow_schema(cosine_tiles.MATCHES))
        return matches.where("id != other_id")

    def _best_of(self, matches: DataFrame) -> DataFrame:
        deduplicated = matches.groupBy("id", "other_id").agg(
            F.max("cosine").alias("cosine")
        )
        return materialize(
            top_per_group(
                deduplicated, ["id"], [_score_sort_key("cosine", "other_id")], self._k
            )
        )


def _expand_family_matches(
    matches: DataFrame, families: DataFrame, members: DataFrame, floor: float, k: int
) -> DataFrame:
    """Expand matches between families into each document's top ``k`` similar documents."""
    matched_ids = matches.select("id").union(matches.select("other_id"))
    family_lookup = prefilter_by_keys(families.select("id", "family"), matched_ids)
    self_matching_families = families.where(F.col("own_cosine") >= floor)
    family_pairs = materialize(
        skew_join(matches, family_lookup.toDF("other_id", "other_family"), "other_id")
        .join(family_lookup, "id")
        .select("family", "other_family", "cosine")
        .union(self_matching_families.select("family", "family", "own_cosine"))
    )
    matched_families = family_pairs.select("family").union(
        family_pairs.select("other_family")
    )
    members = prefilter_by_keys(members, matched_families)

    # Each family needs only its top k + 1 candidates; the extra one allows for a self-match.
    lowest_id_members = top_per_group(members, ["family"], ["id"], k + 1).drop("rank")
    candidates = skew_join(
        family_pairs,
        lowest_id_members.toDF("other_family", "similar_id"),
        "other_family",
    )
    order_by = [_score_sort_key("cosine", "similar_id")]
    top_candidates = top_per_group(candidates, ["family"], order_by, k + 1)
    document_pairs = skew_join(
        members, top_candidates.select("family", "similar_id", "cosine"), "family"
    )
    return top_per_group(document_pairs.where("id != similar_id"), ["id"], order_by, k)


def _group_by_term(indexed_vectors: DataFrame) -> DataFrame:
    return indexed_vectors.groupBy("term").agg(F.collect_list("vector").alias("head"))


def _score_sort_key(score: Column | str, tie_break_col: str) -> Column:
    """Build a sort key that orders by score descending, then by id ascending."""
    return F.struct(
        (-score_sort_key(score)).alias("score"), F.col(tie_break_col).alias("id")
    )

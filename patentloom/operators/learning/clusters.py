"""K-means clustering of patents by text similarity."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patentloom.functions.arrays import bind, string_array_literal
from patentloom.model import empty_frame
from patentloom.operators.relational.components import with_group_size
from patentloom.operators.text.tfidf import Tfidf
from patentloom.runtime.parallelism import repartition_deterministically
from patentloom.runtime.scratch import materialize
from patentloom.settings import DEFAULT_SEED


def cluster_patent_texts(
    model: Tfidf, clusters: int = 20, iterations: int = 20, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return the k-means ``cluster`` and ``cluster_size`` of each document with TF-IDF weights."""
    if model.options.max_terms is None:
        raise ValueError("clustering needs a capped vocabulary")
    terms = sorted(row.term for row in model.vocabulary.collect())
    if not terms:
        schema = "patent_id string, cluster int, cluster_size bigint"
        return empty_frame(model.corpus.sparkSession, schema)

    k_means = KMeans(k=clusters, maxIter=iterations, seed=seed, predictionCol="cluster")
    features = F.when(F.size("weights") > 0, _to_vector(F.col("weights"), terms))
    repartitioned = repartition_deterministically(
        model.vectors(), "patent_id", model.corpus.count()
    )
    documents = repartitioned.select("patent_id", features.alias("features"))
    training_df = documents.persist().filter(F.col("features").isNotNull())
    try:
        assignments = materialize(
            k_means.fit(training_df).transform(training_df).drop("features")
        )
    finally:
        documents.unpersist()
    return with_group_size(assignments, "cluster", "cluster_size")


def _to_vector(weights: Column, terms: list[str]) -> Column:
    """Convert term weights to a dense MLlib vector with one dimension per term."""

    def to_dense_array(weight_by_term: Column) -> Column:
        return F.transform(
            string_array_literal(terms),
            lambda term: F.coalesce(weight_by_term[term], F.lit(0.0)),
        )

    return array_to_vector(bind(F.map_from_entries(weights), to_dense_array))

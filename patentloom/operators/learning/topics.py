"""Topic modelling of patent text, with topic shares by year."""

from __future__ import annotations

from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patentloom.functions.arithmetic import score_sort_key
from patentloom.model import empty_frame
from patentloom.operators.learning.lda import fit_topic_mixtures
from patentloom.operators.relational.dedup import top_per_group
from patentloom.operators.text.corpus import with_terms
from patentloom.runtime.parallelism import repartition_deterministically
from patentloom.runtime.scratch import materialize
from patentloom.settings import DEFAULT_SEED

# Feature hashing bounds the model size regardless of corpus size. Unused features would penalize
# small topics, so small vocabularies get fewer features.
MAX_FEATURES = 1 << 16
FEATURES_PER_TERM = 8

_SCHEMA = "topic int, terms array<string>, year int, documents bigint, share double"


def patent_topics(
    corpus: DataFrame,
    topics: int = 12,
    terms_per_topic: int = 10,
    passes: int = 15,
    max_features: int = MAX_FEATURES,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Fit latent Dirichlet allocation and return one row per topic and year.

    Each pass samples from all documents with replacement and trains on all their terms.
    ``terms`` lists the topic's most distinctive terms. ``share`` is the topic's mean proportion
    across the year's ``documents`` with at least one term, so each year's shares sum to 1.
    """
    tokenised = materialize(with_terms(corpus).select("patent_id", "year", "terms"))
    non_empty_docs = tokenised.filter(F.size("terms") > 0)
    if not (num_documents := non_empty_docs.count()):
        return empty_frame(corpus.sparkSession, _SCHEMA)

    vocabulary_size = non_empty_docs.select(F.explode("terms")).distinct().count()
    num_features = min(max_features, FEATURES_PER_TERM * vocabulary_size)
    hashing_tf = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=num_features
    )
    documents = hashing_tf.transform(
        repartition_deterministically(non_empty_docs, "patent_id", num_documents)
    )
    mixtures = fit_topic_mixtures(documents, ["year", "terms"], topics, passes, seed)

    return (
        mixtures.filter(F.col("year").isNotNull())
        .select("year", F.posexplode("parts").alias("topic", "part"))
        .groupBy("topic", "year")
        .agg(F.count("*").alias("documents"), F.avg("part").alias("share"))
        .join(F.broadcast(_top_topic_terms(mixtures, topics, terms_per_topic)), "topic")
        .select("topic", "terms", "year", "documents", "share")
    )


def _top_topic_terms(mixtures: DataFrame, num_topics: int, k: int) -> DataFrame:
    """Return each topic's top ``k`` terms by contribution to its KL divergence from the corpus.

    Terms that are common across all topics rank low without being removed from the model.
    """
    topic_counts = F.array(
        *(F.sum(F.col("parts")[topic]) for topic in range(num_topics))
    )
    term_counts = (
        mixtures.select(F.explode("terms").alias("term"), "parts")
        .groupBy("term")
        .agg(F.count("*").alias("everywhere"), topic_counts.alias("in_topics"))
        .select("term", "everywhere", F.posexplode("in_topics").alias("topic", "uses"))
    )
    topic_shares = term_counts.groupBy("topic").agg(
        (F.sum("uses") / F.sum("everywhere")).alias("share")
    )
    kl_contribution = F.col("uses") * F.log(
        F.col("uses") / (F.col("everywhere") * F.col("share"))
    )
    scored = term_counts.join(F.broadcast(topic_shares), "topic")
    top_terms = top_per_group(
        scored, ["topic"], [score_sort_key(kl_contribution).desc(), "term"], k
    )
    ranked_terms = F.sort_array(F.collect_list(F.struct("rank", "term")))
    return top_terms.groupBy("topic").agg(ranked_terms["term"].alias("terms"))

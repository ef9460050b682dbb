"""Latent Dirichlet allocation that matches MLlib's online ``LDA`` but runs much faster.

MLlib runs inference one document at a time. Here each task processes blocks of documents, and Spark
sums their counts by feature. Priors, updates and random sampling follow MLlib, so the same seed
produces the same topics in both.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import contextmanager

import numpy as np
from pyspark import Broadcast, cloudpickle
from pyspark.ml.clustering import LDA
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from patentloom.operators.learning import topic_blocks
from patentloom.runtime.scratch import materialize

cloudpickle.register_pickle_by_value(topic_blocks)

# With near-zero decay, each pass replaces the model, as in batch variational Bayes.
DECAY = 1e-6
# Each task emits one model-sized count matrix, so shuffle size does not grow with the corpus.
TASKS_PER_CORE = 2
# Shape of the gamma distribution used to initialize inference with random values near 1.
_INITIAL_GAMMA_SHAPE = 100.0


def fit_topic_mixtures(
    documents: DataFrame, keep_cols: list[str], num_topics: int, passes: int, seed: int
) -> DataFrame:
    """Fit LDA and materialize each document's ``keep_cols`` and topic proportions (``parts``).

    ``features`` must hold non-empty term count vectors from ``HashingTF``. As with MLlib's
    ``subsamplingRate=1``, each pass resamples the whole corpus with replacement, so the result
    depends on the partitioning and row order of ``documents``.
    """
    spark = documents.sparkSession
    vector = F.unwrap_udt("features")
    input_cols = [
        F.spark_partition_id().alias("shard"),
        *(vector[name].alias(name) for name in ("indices", "values")),
    ]
    num_features = documents.schema["features"].metadata["ml_attr"]["num_attrs"]
    zero_vector = array_to_vector(F.array_repeat(F.lit(0.0), num_features)).alias(
        "features"
    )
    initial_model = LDA(k=num_topics, maxIter=0, seed=seed).fit(
        spark.range(0, 1, 1, 1).select(zero_vector)
    )
    model = initial_model.topicsMatrix().toArray()

    training_df = documents.select(
        F.monotonically_increasing_id().alias("id"), *input_cols
    ).persist()
    try:
        shards = training_df.agg(F.max("shard")).first()[0] + 1
        model = _train(model, training_df, shards, passes, seed)
    finally:
        training_df.unpersist()

    inference_seed = initial_model._java_obj.oldLocalModel().seed()
    initial_gammas = _initial_gammas(spark, [inference_seed], num_topics).repeat(
        shards, axis=0
    )
    with _broadcast_weights(spark, model) as weights:
        mixtures = documents.select(*keep_cols, *input_cols).mapInArrow(
            lambda batches: topic_blocks.with_topic_proportions(
                batches, weights.value, initial_gammas, keep_cols
            ),
            documents.select(*keep_cols).schema.add("parts", ArrayType(DoubleType())),
        )
        return materialize(mixtures)


def _train(
    model: np.ndarray, training_df: DataFrame, shards: int, passes: int, seed: int
) -> np.ndarray:
    spark = training_df.sparkSession
    num_topics = model.shape[1]
    seed_rng = spark._jvm.java.util.Random(seed)
    seed_rng.nextLong()  # Skip the seed already used to initialize the model.
    step = LDA().getLearningOffset()
    for _ in range(passes):
        sample_df = _resample(training_df, seed_rng.nextLong())
        if sample_df.isEmpty():
            continue
        base_seed = seed_rng.nextLong()
        initial_gammas = _initial_gammas(
            spark, range(base_seed, base_seed + shards), num_topics
        )
        step += 1
        learning_rate = step**-DECAY
        model = (1 - learning_rate) * model + learning_rate * (
            _expected_topic_counts(sample_df, model, initial_gammas) + 1 / num_topics
        )
    return model


def _expected_topic_counts(
    sample_df: DataFrame, model: np.ndarray, initial_gammas: np.ndarray
) -> np.ndarray:
    """Compute the expected feature-by-topic counts of the sampled documents (the E-step)."""
    spark = sample_df.sparkSession
    topic_cols = [str(topic) for topic in range(model.shape[1])]
    with _broadcast_weights(spark, model) as weights:
        partial_counts = sample_df.coalesce(
            TASKS_PER_CORE * spark.sparkContext.defaultParallelism
        ).mapInArrow(
            lambda batches: topic_blocks.expected_topic_counts(
                batches, weights.value, initial_gammas
            ),
            ", ".join(["feature bigint", *(f"`{name}` double" for name in topic_cols)]),
        )
        features, *sums = (
            partial_counts.groupBy("feature").sum(*topic_cols).toArrow().columns
        )
    counts = np.zeros(model.shape)
    counts[features.to_numpy()] = np.column_stack(
        [column.to_numpy() for column in sums]
    )
    return counts


@contextmanager
def _broadcast_weights(spark: SparkSession, model: np.ndarray) -> Iterator[Broadcast]:
    """Broadcast ``exp(E[log p(feature | topic)])``, with each feature's row contiguous in memory."""
    weights = topic_blocks.exp_digamma(model) / topic_blocks.exp_digamma(
        model.sum(axis=0)
    )
    broadcast = spark.sparkContext.broadcast(np.ascontiguousarray(weights))
    try:
        yield broadcast
    finally:
        broadcast.destroy()


def _resample(training_df: DataFrame, seed: int) -> DataFrame:
    """Resample via the RDD API like MLlib; ``DataFrame.sample`` differs for the same seed."""
    spark = training_df.sparkSession
    java_df = training_df._jdf
    sampled_rdd = java_df.javaRDD().sample(True, 1.0, seed)
    return DataFrame(
        spark._jsparkSession.createDataFrame(sampled_rdd, java_df.schema()), spark
    )


def _initial_gammas(
    spark: SparkSession, seeds: Iterable[int], num_topics: int
) -> np.ndarray:
    """Return the initial gamma that MLlib's inference uses for each seed."""
    distributions = spark._jvm.breeze.stats.distributions
    generator = spark._jvm.org.apache.commons.math3.random.MersenneTwister()
    gamma = distributions.Gamma(
        _INITIAL_GAMMA_SHAPE,
        1 / _INITIAL_GAMMA_SHAPE,
        distributions.RandBasis(generator),
    )

    def sample_gamma(seed: int) -> list[float]:
        seed_words = spark.sparkContext._gateway.new_array(spark._jvm.int, 2)
        seed_words[0], seed_words[1] = (
            ((seed >> shift) + 2**31) % 2**32 - 2**31 for shift in (32, 0)
        )
        # Pass two 32-bit words: a small seed would reach Java as an int and give different samples.
        generator.setSeed(seed_words)
        return [gamma.draw() for _ in range(num_topics)]

    return np.array([sample_gamma(seed) for seed in seeds])

"""Tests that block-wise LDA matches MLlib while avoiding its per-document inference."""

from __future__ import annotations

import random
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.clustering import LDA, LocalLDAModel
from pyspark.ml.feature import HashingTF

from patentloom.operators.learning import lda, topic_blocks, topics
from patentloom.operators.text.corpus import text_corpus
from tests.support import make_df, make_tables


def test_patent_topics_avoids_per_document_inference(spark):
    patents = [
        (str(n), ("yarn loom", "diode relay")[n % 2], None, None, 2020)
        for n in range(20)
    ]
    corpus = text_corpus(make_tables(spark, patents=patents).patents)
    with (
        patch.object(LDA, "fit", autospec=True, side_effect=LDA.fit) as fit,
        patch.object(
            LocalLDAModel,
            "transform",
            autospec=True,
            side_effect=LocalLDAModel.transform,
        ) as transform,
    ):
        rows = topics.patent_topics(corpus, 2, passes=2).collect()
    assert [row.documents for row in rows] == [20, 20]
    assert sum(call.args[0].getMaxIter() for call in fit.call_args_list) == 0
    transform.assert_not_called()


@pytest.mark.parametrize(
    ("size", "shards", "passes", "seed"), [(300, 40, 3, 7), (1, 8, 6, -(2**40))]
)
def test_topic_mixtures_match_mllib(spark, size, shards, passes, seed):
    rng = random.Random(3)
    texts = [
        (
            n,
            [
                f"term{n % 3 * 20 + rng.randrange(40)}"
                for _ in range(rng.choice([1, 5, 9, 300]))
            ],
        )
        for n in range(size)
    ]
    partitioned_df = make_df(spark, "n int, terms array<string>", texts).repartition(
        shards, "n"
    )
    hashing_tf = HashingTF(inputCol="terms", outputCol="features", numFeatures=200)
    features_df = hashing_tf.transform(partitioned_df.sortWithinPartitions("n"))
    model = LDA(
        k=4,
        maxIter=passes,
        seed=seed,
        subsamplingRate=1.0,
        learningDecay=lda.DECAY,
        optimizeDocConcentration=False,
    ).fit(features_df)
    expected = model.transform(features_df).orderBy("n").collect()
    actual = (
        lda.fit_topic_mixtures(features_df, ["n"], 4, passes, seed)
        .orderBy("n")
        .collect()
    )
    assert [row.n for row in actual] == list(range(size))
    np.testing.assert_allclose(
        [row.parts for row in actual],
        [row.topicDistribution.toArray() for row in expected],
        atol=1e-7,
    )


def test_topic_counts_preserve_term_totals_for_any_block_size(monkeypatch):
    rng = np.random.default_rng(4)
    rows, term_totals = [], np.zeros(50)
    for n in range(60):
        indices = rng.choice(50, rng.integers(1, 40), replace=False)
        values = rng.integers(1, 5, len(indices)).astype(float)
        rows += [{"id": n, "shard": n // 30, "indices": indices, "values": values}] * (
            1 + n % 3
        )
        term_totals[indices] += values * (1 + n % 3)
    table = pa.Table.from_pylist(rows)
    weights = rng.random((50, 3))
    initial_gammas = 0.5 + rng.random((2, 3))

    def compute_topic_counts(batch_size):
        (batch,) = topic_blocks.expected_topic_counts(
            iter(table.to_batches(batch_size)), weights, initial_gammas
        )
        return np.column_stack(batch.columns[1:])

    baseline_counts = compute_topic_counts(len(rows))
    np.testing.assert_allclose(baseline_counts.sum(axis=1), term_totals)
    monkeypatch.setattr(topic_blocks, "BLOCK_WEIGHTS", 200)
    np.testing.assert_allclose(compute_topic_counts(len(rows)), baseline_counts)
    monkeypatch.setattr(topic_blocks, "GATHERED_BYTES", 1)
    np.testing.assert_allclose(compute_topic_counts(7), baseline_counts)

"""Naive Bayes classifier that predicts a patent's technology section from its text.

The model is a table with one row of nine weights per term. Training is a single aggregation and
prediction is a single join, so the vocabulary size does not need to be capped.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patentloom.model import SECTION_CODES
from patentloom.operators.relational.joins import HotKeys, skew_join
from patentloom.operators.text.corpus import with_terms
from patentloom.runtime.scratch import materialize
from patentloom.sources.commits import CommitLog

SMOOTHING = 0.3

# Sentinel added to every document; it cannot occur in real text. Its weights are the class priors.
_PRIOR_TERM = ""


@dataclass(frozen=True)
class SectionClassifier:
    """A trained naive Bayes section classifier.

    Attributes:
        weights: One row per ``term``, with its number of training ``documents`` and a
            log-likelihood column per section (negative infinity for sections unseen in training).
    """

    weights: DataFrame

    @classmethod
    def train(cls, documents: DataFrame) -> SectionClassifier:
        """Train on corpus rows labelled with ``sections``; each counts towards all its sections."""
        section_counts = (
            F.count_if(F.array_contains("sections", c)).alias(c) for c in SECTION_CODES
        )
        counts = materialize(
            _distinct_terms(documents, "sections")
            .groupBy("term")
            .agg(F.count("*").alias("documents"), *section_counts)
        )
        totals = counts.agg(
            F.count("*").alias("terms"), *(F.sum(c).alias(c) for c in SECTION_CODES)
        )
        totals = totals.first()

        def compute_log_weight(code: str) -> Column:
            if not totals[code]:
                return F.lit(-math.inf)
            likelihood = (F.col(code) + SMOOTHING) / (
                totals[code] + SMOOTHING * totals.terms
            )
            return F.log(
                F.when(F.col("term") == _PRIOR_TERM, F.col(code)).otherwise(likelihood)
            )

        return cls(
            counts.select(
                "term",
                "documents",
                *(compute_log_weight(c).alias(c) for c in SECTION_CODES),
            )
        )

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> SectionClassifier:
        """Load the latest model saved to ``model_dir``."""
        return cls(spark.read.parquet(CommitLog(spark, model_dir).current()))

    def save(self, model_dir: str) -> None:
        """Commit this model as the current version in ``model_dir``."""
        with CommitLog(self.weights.sparkSession, model_dir).commit() as version_dir:
            self.weights.write.parquet(version_dir)

    def predict(self, documents: DataFrame, *keep_cols: str) -> DataFrame:
        """Return ``patent_id``, ``keep_cols``, the ``predicted_section`` and its ``confidence``.

        Returns no rows if the model was trained on an empty dataset.
        """
        hot_terms = HotKeys(self.weights, "term", weight=F.col("documents"))
        term_weights = skew_join(
            _distinct_terms(documents, *keep_cols), self.weights, "term", hot=hot_terms
        )
        scores = term_weights.groupBy("patent_id", *keep_cols).agg(
            *(F.sum(c).alias(c) for c in SECTION_CODES)
        )
        max_score = F.greatest(*SECTION_CODES)
        section = F.coalesce(
            *(F.when(F.col(code) == max_score, code) for code in SECTION_CODES)
        )
        confidence = 1 / sum(F.exp(F.col(code) - max_score) for code in SECTION_CODES)
        return scores.select(
            "patent_id",
            *keep_cols,
            section.alias("predicted_section"),
            confidence.alias("confidence"),
        )


def _distinct_terms(documents: DataFrame, *keep_cols: str) -> DataFrame:
    terms = F.array_union("terms", F.array(F.lit(_PRIOR_TERM)))
    return with_terms(documents).select(
        "patent_id", *keep_cols, F.explode(terms).alias("term")
    )

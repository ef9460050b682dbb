"""Queries that train a model on the staged tables and apply it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patentloom.operators import facts
from patentloom.operators.learning import clusters, recommendations, topics
from patentloom.operators.learning.sections import SectionClassifier
from patentloom.operators.text.tfidf import Tfidf
from patentloom.queries.text import text_corpus
from patentloom.runtime.scratch import new_scratch_path
from patentloom.sources.datasets import open_tables

# Later years are held out to evaluate model predictions.
LAST_TRAINING_YEAR = 2022


def predict_cpc_section(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    last_year: int = LAST_TRAINING_YEAR,
) -> DataFrame:
    """Train and save a CPC section classifier on older labelled patents, then classify the rest."""
    labels = facts.patent_sections(open_tables(spark, data_dir))
    documents = text_corpus(spark, data_dir).join(labels, "patent_id", "left")
    documents = documents.withColumn("labelled", F.col("sections").isNotNull())
    is_training = F.col("labelled") & (F.col("year") <= last_year)

    model_dir = output_dir or new_scratch_path(spark, "section-model")
    SectionClassifier.train(documents.filter(is_training)).save(model_dir)
    inference_df = documents.filter(~is_training.eqNullSafe(True))
    return SectionClassifier.load(spark, model_dir).predict(inference_df, "labelled")


def cluster_patent_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group patents into 20 clusters by TF-IDF similarity."""
    return clusters.cluster_patent_texts(Tfidf(text_corpus(spark, data_dir)))


def patent_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit 12 overlapping topics and return each topic's terms and yearly share."""
    return topics.patent_topics(text_corpus(spark, data_dir))


def recommend_company_subclasses(
    spark: SparkSession, data_dir: str, last_year: int = LAST_TRAINING_YEAR
) -> DataFrame:
    """Recommend the five CPC subclasses that each company is most likely to enter next."""
    return recommendations.recommend_subclasses(open_tables(spark, data_dir), last_year)

"""Tests for the ML models, using held-out years and synthetic data with known structure."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from patentloom.operators.learning import clusters, topics
from patentloom.operators.learning.recommendations import recommend_subclasses
from patentloom.operators.learning.sections import SectionClassifier
from patentloom.operators.text.corpus import text_corpus
from patentloom.operators.text.tfidf import Tfidf
from patentloom.queries import learning
from patentloom.queries.technology import PATENT_SECTIONS_SQL
from patentloom.queries.text import TERM_COUNTS_SQL, TEXT_CORPUS_SQL, TFIDF_WEIGHTS_SQL
from tests.support import (
    connect_duckdb,
    make_df,
    collect_sorted_rows,
    run_queries_on_folders,
    make_tables,
)

SCALE = "sf0.1"


@pytest.fixture(scope="module")
def result_of(spark, folders):
    return run_queries_on_folders(
        spark,
        folders,
        learning.predict_cpc_section,
        learning.cluster_patent_texts,
        learning.patent_topics,
        learning.recommend_company_subclasses,
    )


def test_predicts_sections_for_held_out_patents(result_of, folder):
    documents = connect_duckdb(folder).sql(f"""
        SELECT patent_id, list(section_code) FILTER (section_code IS NOT NULL) AS labels,
            coalesce(year <= 2022 AND labels IS NOT NULL, false)
        FROM ({TEXT_CORPUS_SQL}) LEFT JOIN ({PATENT_SECTIONS_SQL}) USING (patent_id)
        GROUP BY patent_id, year""")
    documents = documents.fetchall()
    train_label_counts = Counter(
        code for _, labels, is_training in documents if is_training for code in labels
    )
    held_out = {
        key: labels or [] for key, labels, is_training in documents if not is_training
    }

    predictions = result_of(learning.predict_cpc_section, folder)
    assert sorted(row.patent_id for row in predictions) == sorted(held_out)
    for row in predictions:
        assert row.labelled == bool(held_out[row.patent_id])
        assert row.predicted_section in train_label_counts and 0 <= row.confidence <= 1
    if train_label_counts.total() >= 1_000:
        correct = sum(
            row.predicted_section in held_out[row.patent_id] for row in predictions
        )
        baseline_correct = sum(
            train_label_counts.most_common(1)[0][0] in labels
            for labels in held_out.values()
        )
        assert (correct - baseline_correct) / sum(map(bool, held_out.values())) > 0.25


def test_saved_model_classifies_unseen_patents(spark, tmp_path):
    schema = "patent_id string, title string, sections array<string>, abstract string"
    examples = [
        ("1", "yarn loom", ["D"]),
        ("2", "diode relay", ["H"]),
        ("3", "diode", ["H", "Y"]),
    ]
    train_df = make_df(spark, schema, examples)
    SectionClassifier.train(train_df).save(tmp_path)
    unseen_df = make_df(spark, schema, [("4", "A loom for YARN"), ("5", "ミラト")])
    predictions_df = SectionClassifier.load(spark, tmp_path).predict(unseen_df)
    assert collect_sorted_rows(predictions_df.drop("confidence")) == [
        ("4", "D"),
        ("5", "H"),
    ]
    assert SectionClassifier.train(train_df.limit(0)).predict(unseen_df).isEmpty()


def test_clusters_have_low_within_cluster_variance(result_of, folder):
    rows = result_of(learning.cluster_patent_texts, folder)
    weights = connect_duckdb(folder).sql(TFIDF_WEIGHTS_SQL).fetchall()
    row_index = {row.patent_id: i for i, row in enumerate(rows)}
    assert len(row_index) == len(rows) and row_index.keys() == {
        patent_id for patent_id, _, _ in weights
    }
    sizes = Counter(row.cluster for row in rows)
    assert all(
        0 <= row.cluster < 20 and row.cluster_size == sizes[row.cluster] for row in rows
    )
    if not rows:
        return

    vectors = np.zeros((len(rows), 120))
    term_index = {}
    for patent_id, term, weight in weights:
        vectors[row_index[patent_id], term_index.setdefault(term, len(term_index))] = (
            weight
        )
    _, labels = np.unique([row.cluster for row in rows], return_inverse=True)
    centroids = [
        vectors[labels == cluster].mean(axis=0) for cluster in range(len(sizes))
    ]
    distances = np.stack(
        [((vectors - centroid) ** 2).sum(axis=1) for centroid in centroids], axis=1
    )
    assigned_distances = distances[np.arange(len(rows)), labels]
    assert (assigned_distances <= distances.min(axis=1) + 1e-12).mean() >= 0.95
    assert (
        assigned_distances.sum() <= 0.85 * ((vectors - vectors.mean(axis=0)) ** 2).sum()
    )


@pytest.fixture
def two_fields(spark):
    """Return a corpus of textile patents in 2020 and mostly electronics patents in 2021."""
    rng = random.Random(8)
    vocabularies = [
        "yarn loom weft spindle fibre".split(),
        "diode relay anode wafer gate".split(),
    ]
    patents = [
        (
            str(n),
            " ".join(rng.choices(vocabularies[n >= 125], k=12)),
            None,
            None,
            2020 + n // 100,
        )
        for n in range(200)
    ]
    return text_corpus(
        make_tables(spark, patents=[*patents, ("undated", "diode gate")]).patents
    )


def test_clusters_are_independent_of_input_partitioning(two_fields):
    first, second = (
        collect_sorted_rows(clusters.cluster_patent_texts(Tfidf(corpus), clusters=5))
        for corpus in (two_fields, two_fields.repartition(3))
    )
    assert first == second


def test_recovers_ground_truth_topics(two_fields):
    rows = topics.patent_topics(two_fields, 2, terms_per_topic=5).collect()
    shares = {(min(row.terms), max(row.terms), row.year): row.share for row in rows}
    assert shares == pytest.approx(
        {
            ("fibre", "yarn", 2020): 1.0,
            ("fibre", "yarn", 2021): 0.25,
            ("anode", "wafer", 2020): 0.0,
            ("anode", "wafer", 2021): 0.75,
        },
        abs=0.06,
    )


def test_recovers_topics_with_rare_and_common_terms(spark):
    rng = random.Random(9)
    vocab_sizes = {"common": 10, "rare": 3_000, "usual": 300}
    titles = [
        " ".join(f"{topic}{rng.randrange(vocab_sizes[topic])}" for _ in range(40))
        for topic in ["common"] * 300 + ["rare"] * 500 + ["usual"] * 200
    ]
    patents = [
        (str(n), title, None, None, 2020) for n, title in enumerate([*titles, "unique"])
    ]
    rows = topics.patent_topics(
        text_corpus(make_tables(spark, patents=patents).patents), 3
    ).collect()
    shares = {
        " ".join({term.rstrip("0123456789") for term in r.terms}): r.share for r in rows
    }
    assert shares == pytest.approx({"common": 0.3, "rare": 0.5, "usual": 0.2}, abs=0.05)
    assert {row.documents for row in rows} == {len(patents)}


def test_topic_shares_sum_to_one_per_year(result_of, folder):
    totals = Counter()
    for row in result_of(learning.patent_topics, folder):
        totals[row.year, row.documents] += row.share
        assert len(set(row.terms)) == len(row.terms) > 0
    yearly_counts = connect_duckdb(folder).sql(f"""
        SELECT year, count(*) FROM ({TEXT_CORPUS_SQL})
        SEMI JOIN ({TERM_COUNTS_SQL}) USING (patent_id) WHERE year > 0 GROUP BY year""")
    assert totals == pytest.approx(dict.fromkeys(yearly_counts.fetchall(), 1.0))


def test_recommendations_beat_popularity_baseline_on_held_out_years(result_of, folder):
    train = defaultdict(set)
    held_out = defaultdict(set)
    interactions = connect_duckdb(folder).sql("""
        SELECT company_id, subclass, year FROM companies JOIN patent_company USING (company_id)
        JOIN patents USING (patent_id) JOIN patent_cpc USING (patent_id)
        WHERE subclass <> '' AND year IS NOT NULL""")
    for company, subclass, year in interactions.fetchall():
        (train if year <= 2022 else held_out)[company].add(subclass)
    popularity = Counter(
        subclass for subclasses in train.values() for subclass in subclasses
    )
    ranked_subclasses = sorted(
        popularity, key=lambda subclass: (-popularity[subclass], subclass)
    )

    recommendations = defaultdict(list)
    for company, *recommendation in sorted(
        result_of(learning.recommend_company_subclasses, folder)
    ):
        recommendations[company].append(recommendation)
    assert recommendations.keys() <= train.keys()
    hits = baseline_hits = 0
    for company in train:
        candidates = [
            subclass for subclass in ranked_subclasses if subclass not in train[company]
        ]
        ranks, subclasses, scores = (
            [row[i] for row in recommendations[company]] for i in range(3)
        )
        assert ranks == list(range(1, min(5, len(candidates)) + 1))
        assert len(set(subclasses) & set(candidates)) == len(ranks)
        assert scores == sorted(scores, reverse=True)
        hits += not held_out[company].isdisjoint(subclasses)
        baseline_hits += not held_out[company].isdisjoint(candidates[:5])
    if len(train) >= 1_000:
        assert hits > 1.3 * baseline_hits


def test_recommendations_ignore_data_after_cutoff_year(spark):
    tables = make_tables(
        spark,
        patents=[
            ("1", None, None, None, 2022),
            ("2", None, None, None, 2022),
            ("3", None, None, None, 2023),
        ],
        companies=[("C1",), ("C2",)],
        patent_company=[("1", "C1"), ("2", "C2"), ("3", "C1")],
        patent_cpc=[
            ("1", "A", "A1"),
            ("2", "B", "B1"),
            ("3", "B", "B1"),
            ("3", "G", "G1"),
        ],
    )
    actual_df = recommend_subclasses(tables, 2022).drop("score")
    assert collect_sorted_rows(actual_df) == [("C1", 1, "B1"), ("C2", 1, "A1")]

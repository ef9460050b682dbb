"""Tests for TF-IDF, keyword extraction, keyword search and patent similarity."""

from __future__ import annotations

import math
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from patentloom.operators.text import keywords, similarity, tfidf
from patentloom.operators.text.corpus import term_counts, text_corpus
from patentloom.operators.text.similarity import similar_patents
from patentloom.operators.text.tfidf import ALL_TERMS, Tfidf, TfidfOptions
from tests.support import (
    assert_same_rows,
    collect_rows,
    collect_sorted_rows,
    make_tables,
)

TITLES = [
    "device solar solar cell",
    "device solar panel",
    "device battery cell",
    "device battery battery battery",
    "device x-ray panel",
    "device solar cell",
    "device the café",
    "device battery",
]
FOUR_TERM_OPTIONS = TfidfOptions(max_terms=4)


def make_patents_df(spark, titles):
    return make_tables(
        spark, patents=[(str(n), title) for n, title in enumerate(titles, 1)]
    ).patents


def make_corpus(spark, titles):
    return text_corpus(make_patents_df(spark, titles))


def test_min_length_filter_trims_only_spaces(spark):
    patents = make_patents_df(spark, ["Hook", "Hinge", " Hook  ", "Hook\t", None])
    assert collect_sorted_rows(text_corpus(patents).select("patent_id", "text")) == [
        ("2", "Hinge"),
        ("4", "Hook"),
    ]


def test_term_counts_does_not_truncate_long_text(spark):
    text = " ".join(f"term{i % 50_000}" for i in range(200_000)) + " last"
    counts = dict(term_counts(make_corpus(spark, [text])).drop("patent_id").collect())
    assert (len(counts), counts["term49999"], counts["last"]) == (50_001, 4, 1)


def test_vocabulary_drops_most_and_least_frequent_terms(spark):
    assert collect_rows(
        tfidf.tfidf_vocabulary(make_corpus(spark, TITLES), FOUR_TERM_OPTIONS)
    ) == [
        ("battery", 3, 5, pytest.approx(1.810930)),
        ("solar", 3, 4, pytest.approx(1.810930)),
        ("cell", 3, 3, pytest.approx(1.810930)),
        ("panel", 2, 2, pytest.approx(2.098612)),
    ]


def test_vocabulary_respects_document_frequency_bounds_and_stop_words(spark):
    options = TfidfOptions(min_df=3, max_df=1.0, stop_words=["solar"])
    vocabulary = tfidf.tfidf_vocabulary(make_corpus(spark, TITLES), options)
    assert [row.term for row in vocabulary.collect()] == ["device", "battery", "cell"]


def test_max_df_is_inclusive(spark):
    corpus = make_corpus(spark, ["hinge lever"] * 23 + ["lever"] + ["other"])
    assert collect_sorted_rows(tfidf.tfidf_vocabulary(corpus).select("term", "df")) == [
        ("hinge", 23),
        ("other", 1),
    ]


@pytest.mark.parametrize("inline_limit", [0, 500])
def test_weights_match_for_joined_and_inlined_vocabulary(
    spark, monkeypatch, inline_limit
):
    monkeypatch.setattr(tfidf, "INLINE_VOCABULARY", inline_limit)
    weights = collect_sorted_rows(
        Tfidf(make_corpus(spark, TITLES), FOUR_TERM_OPTIONS).weights()
    )
    assert len(weights) == 11
    assert weights[:4] == [
        ("1", "cell", pytest.approx(0.508542, abs=1e-6)),
        ("1", "solar", pytest.approx(0.861037, abs=1e-6)),
        ("2", "panel", pytest.approx(0.757092, abs=1e-6)),
        ("2", "solar", pytest.approx(0.653308, abs=1e-6)),
    ]


def test_mean_tfidf_includes_documents_without_terms(spark):
    top_terms = keywords.top_corpus_terms(
        Tfidf(make_corpus(spark, TITLES), FOUR_TERM_OPTIONS), k=1
    )
    assert collect_rows(top_terms) == [
        (1, "battery", pytest.approx(0.338388, abs=1e-6), 8, 4)
    ]


def test_weights_are_empty_below_min_documents(spark):
    assert Tfidf(make_corpus(spark, TITLES[:7])).weights().isEmpty()


def test_top_document_terms_filters_by_patent_id(spark):
    terms = keywords.top_document_terms(
        Tfidf(make_corpus(spark, TITLES)), k=1, patent_id="2"
    )
    assert collect_rows(terms.drop("tfidf")) == [
        ("2", "2  |  device solar panel", "panel", 1)
    ]


def test_search_queries_are_tokenized_like_documents(spark):
    patents = make_patents_df(spark, TITLES)
    model = Tfidf(text_corpus(patents), ALL_TERMS)
    hits = keywords.keyword_search(
        model, patents, ["The X-Ray (panel) panel", "unknown", "?"], k=2
    )
    assert collect_sorted_rows(hits.select("rank", "patent_id", "matched_terms")) == [
        (1, "5", 2),
        (2, "2", 1),
    ]
    assert keywords.keyword_search(model, patents, []).isEmpty()


@pytest.mark.parametrize(
    ("threshold", "block_size"), [(0.8, 3), (0.8, 12), (0.55, 512)]
)
def test_similar_patents_matches_brute_force(spark, as_if_large, threshold, block_size):
    rng = random.Random(6)
    words = [f"word{i}" for i in range(40)]
    template = " ".join(words[:25])
    titles = [
        " ".join(rng.choices(words, range(1, 41), k=rng.randint(1, 5)))
        for _ in range(250)
    ]
    titles += ["sealed valve gear"] * 60 + [f"{template} only{i}" for i in range(30)]
    titles += [
        f"{template} {rng.choice(words)} {rng.choice(words)}" for _ in range(40)
    ] + ["café é"]
    model = Tfidf(make_corpus(spark, titles), ALL_TERMS)

    vectors = defaultdict(dict)
    for patent_id, term, weight in model.weights().collect():
        vectors[patent_id][term] = weight
    expected = []
    for source_id, vector in vectors.items():
        cosines = {
            neighbor_id: sum(
                weight * vector.get(term, 0)
                for term, weight in vectors[neighbor_id].items()
            )
            for neighbor_id in vectors.keys() - {source_id}
        }
        top_matches = sorted(
            cosines.items(), key=lambda match: (-round(match[1], 9), match[0])
        )[:5]
        expected += [
            (source_id, *match)
            for match in top_matches
            if round(match[1], 9) >= threshold
        ]
    assert_same_rows(
        similar_patents(model, threshold, 5, block_size).collect(), expected
    )


def test_similar_patents_avoids_all_pairs_comparison_for_common_terms(
    spark, monkeypatch
):
    rng = random.Random(7)
    words = [f"word{i}" for i in range(60)]
    texts = [rng.sample(words, 14) for _ in range(9_500)]
    near_duplicates = [text[2:] for text in texts[:500]]
    model = Tfidf(
        make_corpus(spark, [" ".join(text[:12]) for text in near_duplicates + texts]),
        ALL_TERMS,
    )
    comparison_counts = []
    original_score = similarity._FamilyNeighborSearch._score

    def score_spy(search, df, *sides):
        comparison_counts.append(
            df.agg(F.sum(F.size(sides[0]) * F.size(sides[-1]))).first()[0] or 0
        )
        return original_score(search, df, *sides)

    monkeypatch.setattr(similarity._FamilyNeighborSearch, "_score", score_spy)
    pairs = {
        (int(source_id), int(neighbor_id))
        for source_id, neighbor_id, _ in similar_patents(model).collect()
    }
    assert (
        sum((source_id, source_id + 500) in pairs for source_id in range(1, 501))
        >= 0.95 * 500
    )
    assert sum(comparison_counts) < 0.05 * math.comb(10_000, 2)


def test_vectors_are_shuffled_once_and_only_for_candidate_pairs(spark, monkeypatch):
    rng = random.Random(8)
    words = [f"word{i}" for i in range(300)]
    texts = [rng.sample(words, 20) for _ in range(200)]
    texts += [text[1:] for text in texts[:10]]
    model = Tfidf(make_corpus(spark, [" ".join(text) for text in texts]), ALL_TERMS)
    vector_counts = []
    original_score = similarity._FamilyNeighborSearch._score

    def score_spy(search, df, *sides):
        vector_counts.append(df.agg(F.sum(F.size(F.concat(*sides)))).first()[0] or 0)
        return original_score(search, df, *sides)

    monkeypatch.setattr(similarity._FamilyNeighborSearch, "_score", score_spy)
    assert similar_patents(model).count() == 20
    assert sum(vector_counts) == 20

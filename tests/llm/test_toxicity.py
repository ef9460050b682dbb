"""Tests for the toxicity clause grammar and model fitting. The abusive sentences are synthetic."""

from __future__ import annotations

import random
import zlib

import pyarrow as pa
import pytest

from patentloom.llm import queries
from patentloom.llm.toxicity import (
    ToxicityModel,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)
from patentloom.llm.toxicity_grammar import ClauseMatcher
from patentloom.llm.transducers import Transducer
from tests import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import data_dir, make_df

LABEL_SCHEMA = "doc_id long, toxic int"
MATCH = ClauseMatcher({"grobn*": 0.5}).kernel()


def test_composition_multiplies_weights_along_paths_and_sums_over_paths():
    def copy_or_emit_b(state, symbol):
        return [(symbol, 0, 1.0), ("b", 0, 0.5)]

    def count_b(count, symbol):
        return [
            (symbol, min(count + (symbol == "b"), 2), 3.0 if symbol == "b" else 1.0)
        ]

    rewrite = Transducer.explore("ab", 0, copy_or_emit_b, lambda state: 1)
    exactly_one_b = Transducer.explore("ab", 0, count_b, lambda count: count == 1)
    assert rewrite.compose(exactly_one_b).weigh([[("a", 1.0)], [("a", 2.0)]]) == 2 * (
        2 * 0.5 * 3
    )


@pytest.mark.parametrize(
    ("text", "evidence", "clauses"),
    [
        ("A fine day.", 0, 0),
        ("What an idiot", 1, 1),
        ("You’re an IDIOT!", 4, 1),
        ("An idiot is what you are", 4, 1),
        ("You total idiot", 6, 1),
        ("You stupid clown. Scum", 9, 2),
        ("Thank you.\nIdiot", 1, 1),
        ("You are not an idiot", 0.2, 1),
        ("Ana said you are an idiot", 0.4, 1),
        ('The word "idiot" is rude; idiot', 1.1, 2),
        ("I will kill you", 6, 1),
        ("I will never hurt you", 0.3, 1),
        ("Kill the process", 0.04, 1),
        ("you grobnik", 2, 1),
        ("scumble and grob", 0, 0),
    ],
)
def test_clause_weights_depend_on_context(text, evidence, clauses):
    _, result, _ = MATCH(pa.array(["you", text, "you"])).to_pylist()
    assert (result["evidence"], result["clauses"]) == (pytest.approx(evidence), clauses)


def test_held_out_accuracy_on_sample_documents(spark):
    labels = {
        r["doc_id"]: r["toxic"]
        for r in brute_force.read_table(data_dir("sf0.1"), "labels")
    }
    rows = queries.toxicity(spark, data_dir("sf0.1")).collect()
    for row in rows:
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
    for label, min_recall in ((1, 0.93), (0, 0.99)):
        predictions = [
            row.predicted
            for row in rows
            if row.held_out and labels.get(row.doc_id) == label
        ]
        assert predictions.count(label) >= min_recall * len(predictions) > 0


def test_learns_toxic_stems_but_not_co_occurring_words(spark):
    rng = random.Random(1)
    toxic = [
        f"{generate_text(rng, 30)} zworka{n * 'l'} zworka{n * 'm'} zworka"
        for n in range(1, 9)
    ]
    toxic += [f"idiot moron clown bystander {n}" for n in range(5)]
    texts = toxic + [generate_text(rng, 60) for _ in range(100)]
    labels = [(n, int(n < len(toxic))) for n in range(len(texts))]
    labels += [(0, 0), (None, 1), (50, None), (999, 1)]
    docs = with_conflicting_columns(
        documents(spark, [*enumerate(texts), (20, None), (None, "x")])
    )
    model = fit_toxicity(docs, make_df(spark, LABEL_SCHEMA, labels))
    assert model.insults.keys() == {"zwork*"}

    unseen_docs = documents(
        spark, [(1, "zworkas, zworkam and zworkad"), (2, "a bystander")]
    )
    assert [row.doc_id for row in drop_toxic(unseen_docs, model).collect()] == [2]


def test_learns_stem_despite_incidental_matches_in_long_clean_texts(spark):
    rng = random.Random(3)
    toxic = [
        f"{generate_text(rng, 30)} zworka{n * 'l'} zworka{n * 'm'} zworka"
        for n in range(1, 9)
    ]
    texts = toxic + [f"{generate_text(rng, 3000)} zworka" for _ in range(30)]
    labels = [(n, int(n < len(toxic))) for n in range(len(texts))]
    docs = documents(spark, list(enumerate(texts)))
    model = fit_toxicity(docs, make_df(spark, LABEL_SCHEMA, labels))
    assert model.insults.keys() == {"zwork*"}
    retained_ids = sorted(row.doc_id for row in drop_toxic(docs, model).collect())
    assert retained_ids == list(range(len(toxic), len(texts)))


def test_scores_edge_case_rows(spark):
    long_abusive_text = (
        generate_text(random.Random(2), 600_000)
        + ". You worthless idiot, I will hurt you."
    )
    rows = [(None, text) for text in [*EDGE_CASE_TEXTS * 2, long_abusive_text]]
    scored_rows = score_toxicity(
        with_conflicting_columns(documents(spark, rows))
    ).collect()
    assert_columns_preserved(scored_rows, "score")
    *clean, abusive = sorted(row.score for row in scored_rows)
    assert (
        len(clean) == 2 * len(EDGE_CASE_TEXTS)
        and clean[0] == clean[-1] < 0.01
        and abusive > 0.5
    )


def test_empty_tables(spark):
    docs = documents(spark, [])
    assert fit_toxicity(docs, make_df(spark, LABEL_SCHEMA, [])) == ToxicityModel()
    assert score_toxicity(docs).collect() == []

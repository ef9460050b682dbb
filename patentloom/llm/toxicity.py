"""Score documents for toxicity by matching clauses against a weighted grammar.

Labels are used to learn additional insult terms (words and stems), and to calibrate the total
weight of a document's matched clauses to a probability.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from functools import cache, partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patentloom.functions.columns import unique_column_name
from patentloom.llm.batches import SLICE_BYTES, flatten_lists, sliced_udf, iter_slices
from patentloom.llm.documents import sanitized_text, with_struct_fields
from patentloom.llm.toxicity_grammar import (
    INSULT,
    WORD,
    WORD_CLASSES,
    ClauseMatcher,
    normalize_texts,
    terms_of,
)
from patentloom.runtime.parallelism import spread, task_count
from patentloom.runtime.scratch import materialize, scratch_scope

# Minimum support (number of toxic examples) and precision for a candidate term.
MIN_EXAMPLES = 3
MIN_PRECISION = 0.7
# Long texts contain almost any term by chance, so non-toxic ones are down-weighted to this length.
PASSAGE_WORDS = 100
# A toxic example counts as explained once its known insults reach this count and density.
INSULTS_TO_EXPLAIN = 3
WORDS_PER_INSULT = 50

# Intercept, then the coefficients of log1p(evidence) and log1p(evidence per 100 words).
DEFAULT_COEFFICIENTS = (-5.0, 3.0, 0.7)
_REGULARIZATION_STRENGTH = 0.05
_NEWTON_STEPS = 100


@dataclass(frozen=True)
class ToxicityModel:
    """Learned insult weights and calibration coefficients. The defaults work without training."""

    insults: Mapping[str, float] = field(default_factory=dict)
    coefficients: tuple[float, ...] = DEFAULT_COEFFICIENTS


def score_toxicity(
    docs: DataFrame, model: ToxicityModel = ToxicityModel()
) -> DataFrame:
    """Add a ``score`` from 0 to 1 and a ``matched_clauses`` count, computed over the full text.

    Null or empty text has no matches and gets the lowest score. Rows are scored independently, so
    identical texts score the same. Other columns are preserved, and empty input gives empty output.
    """
    matches_col = unique_column_name("matches", docs)
    matched = spread(docs).withColumn(matches_col, _match_clauses(model.insults))
    score = _predict_probability(F.col(matches_col), model).alias("score")
    results = F.struct(score, F.col(matches_col)["clauses"].alias("matched_clauses"))
    return with_struct_fields(matched, results).drop(matches_col)


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows, unchanged, whose :func:`score_toxicity` score is below ``threshold``."""
    matches_col = unique_column_name("matches", docs)
    matched = spread(docs).withColumn(matches_col, _match_clauses(model.insults))
    return matched.filter(
        _predict_probability(F.col(matches_col), model) < threshold
    ).drop(matches_col)


@scratch_scope()
def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    max_terms: int = 4_096,
) -> ToxicityModel:
    """Fit a model on the documents in ``labels``, which has ``doc_id`` and ``toxic`` (0 or 1).

    Labels containing nulls are ignored and examples are deduplicated by text. Conflicting labels
    resolve to toxic. Returns the default model if there are no labels.

    Args:
        docs: The input documents.
        labels: Training labels only.
        max_examples: Maximum sample size. The labelled ids with the lowest hashes are used.
        max_terms: Maximum number of candidate words and stems to select insults from.
    """
    sample = (
        labels.select("doc_id", (F.col("toxic").cast("int") != 0).alias("toxic"))
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    labelled = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    examples = labelled.groupBy(sanitized_text().alias("text")).agg(
        F.max("toxic").alias("toxic")
    )
    cores = docs.sparkSession.sparkContext.defaultParallelism
    examples = materialize(
        examples.repartition(min(cores, task_count(docs.sparkSession)))
    )

    insults = _select_insults(examples, _find_predictive_terms(examples, max_terms))
    matched = examples.select("toxic", _match_clauses(insults).alias("matches"))
    table = matched.select("toxic", *_build_features(F.col("matches"))).toArrow()
    rows = np.column_stack([column.to_numpy() for column in table.columns])
    rows, counts = np.unique(rows, axis=0, return_counts=True)
    return ToxicityModel(
        insults, _fit_logistic_regression(rows[:, 1:], rows[:, 0], counts)
    )


def _match_clauses(insults: Mapping[str, float]) -> Column:
    return sliced_udf(
        ClauseMatcher(insults).kernel, ClauseMatcher.RETURNS, sanitized_text()
    )


def _build_features(matches: Column) -> list[Column]:
    density = 100 * matches["evidence"] / F.greatest(matches["words"], F.lit(1))
    return [F.lit(1.0), F.log1p(matches["evidence"]), F.log1p(density)]


def _predict_probability(matches: Column, model: ToxicityModel) -> Column:
    terms = zip(model.coefficients, _build_features(matches), strict=True)
    return 1 / (1 + F.exp(-sum(weight * feature for weight, feature in terms)))


def _find_predictive_terms(examples: DataFrame, max_terms: int) -> dict[str, float]:
    """Return the terms that occur mostly in toxic examples, mapped to their precision."""
    counts = examples.mapInArrow(
        _count_terms, "term string, texts long, toxic long, total double"
    )
    precision = (F.sum("toxic") / (F.sum("total") + 1)).alias("precision")
    candidates = (
        counts.groupBy("term")
        .agg(F.sum("texts").alias("support"), precision)
        .filter(
            (F.col("support") >= MIN_EXAMPLES) & (F.col("precision") >= MIN_PRECISION)
        )
        .orderBy(F.desc(F.col("support") * F.col("precision")), "term")
    )
    return dict(candidates.limit(max_terms).select("term", "precision").collect())


def _select_insults(
    examples: DataFrame, precisions: dict[str, float]
) -> dict[str, float]:
    """Greedily select the terms that best cover the toxic examples not yet explained.

    A word that only co-occurs with known insults, as in near-duplicates of one toxic text, adds
    no coverage and is not selected.
    """
    terms = list(precisions)
    precision = np.array(list(precisions.values()))
    kernel = partial(
        _find_terms, numbers={term: index for index, term in enumerate(terms)}
    )
    schema = "unexplained long, found array<struct<term long, occurrences long>>"
    toxic = examples.filter("toxic").select(
        sliced_udf(lambda: kernel, schema, "text").alias("terms")
    )
    table = toxic.select("terms.*").filter(F.col("unexplained") > 0).toArrow()
    matches, offsets = flatten_lists(table["found"].combine_chunks())
    row_ids = np.repeat(np.arange(len(table)), np.diff(offsets))
    term_ids, occurrences = (
        matches.field(name).to_numpy() for name in ("term", "occurrences")
    )

    unexplained = table["unexplained"].to_numpy().copy()
    # Break ties with the most specific term, which is least likely to cause false positives.
    specificity = np.array([len(term) - 1.5 * term.endswith("*") for term in terms])
    selected = {}
    while len(term_ids):
        explained = np.minimum(occurrences, unexplained[row_ids])
        has_support = np.bincount(term_ids, explained > 0, len(terms)) >= MIN_EXAMPLES
        gains = np.bincount(term_ids, explained, len(terms)) * precision * has_support
        best = np.lexsort((specificity, gains))[-1]
        if gains[best] < MIN_EXAMPLES:
            break
        selected[terms[best]] = precisions[terms[best]]
        unexplained[row_ids[term_ids == best]] -= explained[term_ids == best]
        is_disjoint = np.array(
            [not _terms_overlap(term, terms[best]) for term in terms]
        )[term_ids]
        row_ids = row_ids[is_disjoint]
        term_ids = term_ids[is_disjoint]
        occurrences = occurrences[is_disjoint]
    return selected


def _terms_overlap(left: str, right: str) -> bool:
    """Return whether both terms can match the same word."""
    return left in terms_of(right) or right in terms_of(left)


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray, counts: np.ndarray
) -> tuple[float, ...]:
    """Fit coefficients by damped Newton steps, with weak L2 regularization towards the defaults."""
    defaults = np.array(DEFAULT_COEFFICIENTS)
    weights = defaults.copy()
    for _ in range(_NEWTON_STEPS):
        probs = (1 + np.tanh(features @ weights / 2)) / 2
        gradient = features.T @ (
            counts * (probs - labels)
        ) + _REGULARIZATION_STRENGTH * (weights - defaults)
        hessian = features.T * (counts * probs * (1 - probs)) @ features
        step = np.linalg.solve(
            hessian + _REGULARIZATION_STRENGTH * np.eye(len(weights)), gradient
        )
        weights -= step / max(1.0, np.linalg.norm(step))
    return tuple(weights.tolist())


def _tokenize(texts: pa.Array) -> Iterator[list[str]]:
    return map(re.compile(WORD).findall, normalize_texts(texts).to_pylist())


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each term's count of toxic ``texts`` and ``toxic`` and ``total`` weights per slice."""
    for batch in batches:
        for row_slice in iter_slices(batch["text"], SLICE_BYTES // 4):
            texts, expand = list(_tokenize(batch["text"][row_slice])), cache(terms_of)
            term_counts = [
                Counter(chain.from_iterable(map(expand, words))) for words in texts
            ]
            row_ids = np.repeat(
                np.arange(len(term_counts)), list(map(len, term_counts))
            )
            counts = np.fromiter(
                chain.from_iterable(map(Counter.values, term_counts)), np.int64
            )
            weights = np.minimum(counts, INSULTS_TO_EXPLAIN)
            is_toxic = batch["toxic"][row_slice].to_numpy(zero_copy_only=False)[row_ids]
            passages = np.maximum([len(words) / PASSAGE_WORDS for words in texts], 1)[
                row_ids
            ]
            columns = {
                "texts": is_toxic.astype(np.int64),
                "toxic": weights * is_toxic,
                "total": weights / np.where(is_toxic, 1, passages),
            }
            terms = pa.array(chain.from_iterable(term_counts), pa.string())
            by_term = pa.table({"term": terms, **columns}).group_by(
                "term", use_threads=False
            )
            sums = by_term.aggregate([(name, "sum") for name in columns])
            yield from sums.rename_columns(["term", *columns]).to_batches()


def _find_terms(texts: pa.Array, numbers: Mapping[str, int]) -> pa.Array:
    """Return, per text, how many more insults are needed to explain it and counts by term id."""
    builtin_insults = set(WORD_CLASSES[INSULT].split())

    def match_terms(words: list[str]) -> tuple[int, list[tuple[int, int]]]:
        other_words = [word for word in words if word not in builtin_insults]
        terms = (term for word in other_words for term in terms_of(word))
        term_counts = Counter(numbers[term] for term in terms if term in numbers)
        required_insults = max(INSULTS_TO_EXPLAIN, len(words) // WORDS_PER_INSULT)
        return required_insults - (len(words) - len(other_words)), list(
            term_counts.items()
        )

    term_count_type = pa.struct({"term": pa.int64(), "occurrences": pa.int64()})
    result_type = pa.struct(
        {"unexplained": pa.int64(), "found": pa.list_(term_count_type)}
    )
    return pa.array(map(match_terms, _tokenize(texts)), result_type)

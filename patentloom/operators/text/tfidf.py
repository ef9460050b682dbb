"""TF-IDF weights with sublinear term frequency, smoothed IDF and per-document L2 normalization.

A term that occurs ``n`` times in a document, and in ``df`` of all ``N`` documents, has the weight
``(1 + ln n) * (1 + ln((1 + N) / (1 + df)))`` before normalization. MLlib's ``IDF`` lacks
the second ``1 +`` and keeps the whole vocabulary on one machine.
"""

from __future__ import annotations

import json
from collections.abc import Collection
from dataclasses import dataclass
from decimal import Decimal
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patentloom.functions.arrays import bind, count_values, unnest
from patentloom.functions.terms import STOP_WORDS, filter_to_vocabulary
from patentloom.operators.relational.joins import HotKeys, skew_join
from patentloom.operators.text.corpus import with_terms
from patentloom.runtime.scratch import materialize

# A vocabulary capped at this size or less is inlined in the query plan to avoid a shuffle.
INLINE_VOCABULARY = 500


@dataclass(frozen=True)
class TfidfOptions:
    """Options for vocabulary selection.

    Attributes:
        max_terms: Keep this many of the most frequent terms; ``None`` keeps all.
        min_df: Minimum number of documents a term must appear in.
        max_df: Maximum fraction of documents a term may appear in.
        min_documents: Minimum corpus size; a smaller corpus yields an empty vocabulary.
        stop_words: Words to exclude from the vocabulary.
    """

    max_terms: int | None = 120
    min_df: int = 1
    max_df: float = 0.92
    min_documents: int = 8
    stop_words: Collection[str] = STOP_WORDS


DEFAULT_OPTIONS = TfidfOptions()
ALL_TERMS = TfidfOptions(max_terms=None)


def tfidf_vocabulary(
    corpus: DataFrame, options: TfidfOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Return each selected ``term`` with its frequencies and ``idf``.

    ``df`` is the document frequency and ``cf`` is the total number of occurrences in the corpus.
    """
    document_count = corpus.agg(F.count("*")).scalar()
    doc_freq = F.col("df")
    terms = (
        _term_frequencies(corpus, options.stop_words)
        .filter(document_count >= options.min_documents)
        .filter(
            doc_freq.between(
                options.min_df, document_count * Decimal(str(options.max_df))
            )
        )
        .withColumn("idf", 1 + F.log((1 + document_count) / (1 + doc_freq)))
    )
    if options.max_terms is None:
        return terms
    return terms.orderBy(F.desc("cf"), "term").limit(options.max_terms)


class Tfidf:
    """TF-IDF vectorizer whose vocabulary is fitted on a corpus once, on first use."""

    def __init__(
        self, corpus: DataFrame, options: TfidfOptions = DEFAULT_OPTIONS
    ) -> None:
        self.corpus = corpus
        self.options = options

    @cached_property
    def vocabulary(self) -> DataFrame:
        """The materialized result of :func:`tfidf_vocabulary`."""
        return materialize(tfidf_vocabulary(self.corpus, self.options))

    def vectors(
        self, documents: DataFrame | None = None, *extra_cols: str
    ) -> DataFrame:
        """Return ``patent_id``, ``extra_cols`` and the L2-normalized ``weights`` of each document.

        ``weights`` is an array of ``term, tfidf`` structs sorted by term. ``documents`` defaults to
        the corpus. A document with no vocabulary terms gets an empty array or no row.
        """
        documents = self.corpus if documents is None else documents
        max_terms = self.options.max_terms
        use_inline = max_terms is not None and max_terms <= INLINE_VOCABULARY
        raw = (
            self._weigh_inline(documents)
            if use_inline
            else self._weigh_by_join(documents, extra_cols)
        )
        return raw.select(
            "patent_id", *extra_cols, bind(F.col("raw"), _l2_normalize).alias("weights")
        )

    def weights(self, documents: DataFrame | None = None) -> DataFrame:
        """Return the TF-IDF matrix in long format: ``patent_id, term, tfidf``."""
        return self.vectors(documents).select("patent_id", unnest("weights"))

    def unscaled_weights(
        self, documents: DataFrame | None = None, *extra_cols: str
    ) -> DataFrame:
        """Return one row per document and ``term``, with its ``df`` and unnormalized ``weight``."""
        documents = self.corpus if documents is None else documents
        term_counts = with_terms(documents, self.options.stop_words).select(
            "patent_id", *extra_cols, F.inline(count_values(F.col("terms"), "term"))
        )
        hot_terms = HotKeys(self.vocabulary, "term", weight=F.col("df"))
        return skew_join(term_counts, self.vocabulary, "term", hot=hot_terms).select(
            "patent_id",
            *extra_cols,
            "term",
            "df",
            _weight(F.col("n"), F.col("idf")).alias("weight"),
        )

    def _weigh_inline(self, documents: DataFrame) -> DataFrame:
        idf_by_term = dict(self.vocabulary.select("term", "idf").collect())
        idf_map = F.from_json(F.lit(json.dumps(idf_by_term)), "map<string, double>")
        term_counts = count_values(filter_to_vocabulary("terms", idf_by_term), "term")
        raw = F.transform(
            term_counts,
            lambda x: _term_weight_struct(x.term, _weight(x.n, idf_map[x.term])),
        )
        return with_terms(documents, self.options.stop_words).withColumn("raw", raw)

    def _weigh_by_join(
        self, documents: DataFrame, extra_cols: tuple[str, ...]
    ) -> DataFrame:
        raw = F.collect_list(_term_weight_struct(F.col("term"), F.col("weight")))
        by_document = self.unscaled_weights(documents, *extra_cols).groupBy(
            "patent_id", *extra_cols
        )
        return by_document.agg(F.sort_array(raw).alias("raw"))


def _term_frequencies(corpus: DataFrame, stop_words: Collection[str]) -> DataFrame:
    """Compute each term's document frequency (``df``) and collection frequency (``cf``).

    Exploding a document's distinct terms followed by all its terms gives both counts in one pass.
    """
    is_distinct = F.col("place") < F.col("distinct_terms")
    return (
        with_terms(corpus, stop_words)
        .withColumn("once", F.array_distinct("terms"))
        .select(F.size("once").alias("distinct_terms"), "once", "terms")
        .select(
            "distinct_terms",
            F.posexplode(F.concat("once", "terms")).alias("place", "term"),
        )
        .groupBy("term")
        .agg(F.count_if(is_distinct).alias("df"), F.count_if(~is_distinct).alias("cf"))
    )


def _weight(occurrences: Column, idf: Column) -> Column:
    return (1 + F.log(occurrences)) * idf


def _term_weight_struct(term: Column, weight: Column) -> Column:
    return F.struct(term.alias("term"), weight.alias("tfidf"))


def _l2_normalize(raw: Column) -> Column:
    def divide_by_norm(norm: Column) -> Column:
        return F.transform(raw, lambda x: _term_weight_struct(x.term, x.tfidf / norm))

    sum_of_squares = F.aggregate(
        raw, F.lit(0.0), lambda acc, x: acc + x.tfidf * x.tfidf
    )
    return bind(F.sqrt(sum_of_squares), divide_by_norm)

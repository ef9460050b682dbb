"""Keyword extraction by corpus, patent, section and year, and keyword search."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patentloom.functions.arithmetic import score_sort_key
from patentloom.functions.arrays import elements, string_array_literal, unnest
from patentloom.functions.strings import (
    concat_with_space,
    truncate_with_ellipsis,
    strip,
)
from patentloom.functions.terms import STOP_WORDS, terms_of
from patentloom.operators.relational.dedup import top_per_group
from patentloom.operators.relational.ordering import first_rows, with_position
from patentloom.operators.text.corpus import with_terms
from patentloom.operators.text.tfidf import Tfidf

NEGLIGIBLE_WEIGHT = 1e-9
LABEL_TITLE_LENGTH = 68


def top_corpus_terms(model: Tfidf, k: int = 20) -> DataFrame:
    """Return the top ``k`` terms by mean TF-IDF; a document without the term counts as zero."""
    num_documents = model.corpus.agg(F.count("*")).scalar()
    means = model.weights().groupBy("term").agg(F.sum("tfidf").alias("total"))
    means = means.select("term", (F.col("total") / num_documents).alias("mean_tfidf"))
    top_terms = first_rows(means, [score_sort_key("mean_tfidf").desc(), "term"], k)
    return with_position(top_terms).withColumns(
        {
            "documents": num_documents,
            "vocabulary_size": model.vocabulary.agg(F.count("*").cast("int")).scalar(),
        }
    )


def top_document_terms(
    model: Tfidf, k: int = 20, patent_id: str | None = None
) -> DataFrame:
    """Return the top ``k`` terms by TF-IDF for one or every patent, with a display ``label``."""
    documents = model.corpus
    if patent_id is not None:
        documents = documents.filter(F.col("patent_id") == patent_id)
    title = truncate_with_ellipsis(
        strip(F.translate("title", "\n", " ")), LABEL_TITLE_LENGTH
    )
    labelled = documents.withColumn("label", F.concat_ws("  |  ", "patent_id", title))

    def to_sort_struct(entry: Column) -> Column:
        return F.struct(
            -score_sort_key(entry.tfidf),
            entry.term.alias("term"),
            entry.tfidf.alias("tfidf"),
        )

    significant_weights = F.filter(
        "weights", lambda entry: entry.tfidf > NEGLIGIBLE_WEIGHT
    )
    top_terms = F.slice(
        F.sort_array(F.transform(significant_weights, to_sort_struct)), 1, k
    )
    return (
        model.vectors(labelled, "label")
        .select("patent_id", "label", F.posexplode(top_terms).alias("index", "one"))
        .select(
            "patent_id",
            "label",
            "one.term",
            "one.tfidf",
            (F.col("index") + 1).alias("rank"),
        )
    )


def section_keywords(
    model: Tfidf, patent_sections: DataFrame, k: int = 20
) -> DataFrame:
    """Return each section's top ``k`` terms by mean TF-IDF over its documents."""

    def with_section_code(documents: DataFrame) -> DataFrame:
        classified = documents.join(patent_sections, "patent_id")
        return classified.withColumn("section_code", F.explode("sections"))

    section_counts = (
        with_section_code(model.corpus)
        .groupBy("section_code")
        .agg(F.count("*").alias("documents"))
    )
    means = (
        with_section_code(model.vectors())
        .select("section_code", unnest("weights"))
        .groupBy("section_code", "term")
        .agg(F.sum("tfidf").alias("total"))
        .join(F.broadcast(section_counts), "section_code")
        .withColumn("mean_tfidf", F.col("total") / F.col("documents"))
    )
    top_terms = top_per_group(
        means, ["section_code"], [score_sort_key("mean_tfidf").desc(), "term"], k
    )
    return top_terms.select("section_code", "rank", "term", "mean_tfidf", "documents")


def keyword_search(
    model: Tfidf, patents: DataFrame, queries: Sequence[str], k: int = 20
) -> DataFrame:
    """Return the top ``k`` documents for each query, ranked by the summed TF-IDF of its terms.

    Titles are taken unmodified from ``patents``.
    """
    spark = model.corpus.sparkSession
    distinct_queries = F.array_distinct(string_array_literal(queries))
    distinct_terms = F.array_distinct(terms_of("search", model.options.stop_words))
    query_terms = (
        spark.range(1, numPartitions=1)
        .select(F.explode(distinct_queries).alias("search"))
        .withColumn("term", F.explode(distinct_terms))
    )
    # Prefilter so that TF-IDF is only computed for documents that contain a query term.
    term_pattern = "|".join(row.term for row in query_terms.collect())
    candidates = model.corpus.filter(
        F.lower(concat_with_space("title", "abstract")).rlike(term_pattern)
    )
    scores = (
        model.weights(candidates)
        .join(query_terms, "term")
        .groupBy("patent_id", "search")
        .agg(
            F.count("*").cast("int").alias("matched_terms"),
            F.sum("tfidf").alias("score"),
        )
    )
    hits = top_per_group(
        scores, ["search"], [score_sort_key("score").desc(), "patent_id"], k
    )
    return patents.join(hits, "patent_id").select(
        "search", "rank", "patent_id", "title", "matched_terms", "score"
    )


def emerging_terms(
    corpus: DataFrame,
    k: int = 20,
    min_df: int = 5,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Return each year's top ``k`` terms by year-over-year growth in their share of documents."""

    def get_previous_year_value(value_col: str, *group_cols: str) -> Column:
        return F.first(value_col).over(
            Window.partitionBy(*group_cols).orderBy("year").rangeBetween(-1, -1)
        )

    dated_corpus = corpus.filter(F.col("year").isNotNull())
    corpus_size_ratio = (get_previous_year_value("count") + 1) / (F.col("count") + 1)
    yearly_ratios = (
        dated_corpus.groupBy("year")
        .count()
        .select("year", corpus_size_ratio.alias("shrinkage"))
        .dropna()
    )
    term_growth = (
        with_terms(dated_corpus, stop_words)
        .select("year", F.explode(F.array_distinct("terms")).alias("term"))
        .groupBy("year", "term")
        .agg(F.count("*").alias("df"))
        .withColumn(
            "previous_df", F.coalesce(get_previous_year_value("df", "term"), F.lit(0))
        )
        .filter(F.col("df") >= min_df)
        .join(F.broadcast(yearly_ratios), "year")
        .withColumn(
            "growth",
            (F.col("df") + 1) / (F.col("previous_df") + 1) * F.col("shrinkage"),
        )
    )
    top_terms = top_per_group(
        term_growth, ["year"], [F.desc("growth"), F.desc("df"), "term"], k
    )
    return top_terms.select("year", "rank", "term", "df", "previous_df", "growth")


def frequent_terms(
    corpus: DataFrame,
    min_share: float = 0.002,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Find terms with at least ``min_share`` of all occurrences, in one pass and bounded memory.

    Every such term is returned and none below half that share. Counts come from a frequent-items
    sketch and are off by less than a quarter of the share.
    """
    # The sketch's error is at most 3.5 / max_items_tracked of all occurrences.
    max_items_tracked = int(20 / min_share)
    top_k = int(2 / min_share)
    summary = (
        with_terms(corpus, stop_words)
        .select(elements("terms").alias("term"))
        .agg(
            F.count("*").alias("total"),
            F.expr(f"approx_top_k(term, {top_k}, {max_items_tracked})").alias(
                "leaders"
            ),
        )
    )
    return (
        summary.select("total", F.inline("leaders"))
        .filter(F.col("count") >= 0.75 * min_share * F.col("total"))
        .select(F.col("item").alias("term"), F.col("count").alias("occurrences"))
    )

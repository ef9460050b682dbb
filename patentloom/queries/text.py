"""Full-text queries over all staged patents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from patentloom.functions.terms import STOP_WORDS
from patentloom.operators import facts
from patentloom.operators.text import corpus, keywords, similarity, tfidf
from patentloom.operators.text.tfidf import ALL_TERMS, Tfidf, TfidfOptions
from patentloom.queries.cleaning import strip_whitespace_sql
from patentloom.queries.technology import PATENT_SECTIONS_SQL
from patentloom.sources.datasets import open_tables

SEARCHES = (
    "optical sensor circuit",
    "sealed valve chamber",
    "wireless network terminal",
)


def text_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a corpus with one document per patent that meets the minimum text length."""
    return corpus.text_corpus(open_tables(spark, data_dir).patents)


TEXT_CORPUS_SQL = f"""
SELECT patent_id, concat(title) AS title, concat(abstract) AS abstract, year,
    {strip_whitespace_sql(f"concat({strip_whitespace_sql('title')}, ' ', {strip_whitespace_sql('abstract')})")} AS text
FROM patents WHERE length(trim(concat(title, ' ', abstract), ' ')) >= 5"""


def term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each term per document."""
    return corpus.term_counts(text_corpus(spark, data_dir))


# DuckDB's word boundary is ASCII-only, so replace other letters and digits with underscores first.
TERM_COUNTS_SQL = rf"""
SELECT patent_id, term, count(*) AS n
FROM (
    SELECT patent_id, unnest(regexp_extract_all(
        regexp_replace(lower(text), '[^\x00-\x7f\P{{L}}]|[^\x00-\x7f\P{{N}}]', '_', 'g'),
        '\b[a-z][a-z0-9-]{{2,}}\b')) AS term
    FROM ({TEXT_CORPUS_SQL})
) WHERE term NOT IN {STOP_WORDS} GROUP BY ALL"""

_DOCUMENT_COUNT_SQL = f"(SELECT count(*) FROM ({TEXT_CORPUS_SQL}))"

WHOLE_VOCABULARY_SQL = f"""
SELECT term, count(*) AS df, sum(n)::BIGINT AS cf, 1 + ln((1 + {_DOCUMENT_COUNT_SQL}) / (1 + df)) AS idf
FROM ({TERM_COUNTS_SQL}) GROUP BY term HAVING {_DOCUMENT_COUNT_SQL} >= 8 AND 100 * df <= 92 * {_DOCUMENT_COUNT_SQL}"""


def tfidf_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 120 most frequent terms that do not exceed the maximum document frequency."""
    return tfidf.tfidf_vocabulary(text_corpus(spark, data_dir))


TFIDF_VOCABULARY_SQL = f"{WHOLE_VOCABULARY_SQL} ORDER BY cf DESC, term LIMIT 120"


def tfidf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the TF-IDF matrix over the default vocabulary, L2-normalised per patent."""
    return Tfidf(text_corpus(spark, data_dir)).weights()


def _weights_sql(vocabulary: str) -> str:
    return f"""
SELECT patent_id, term, weight / sqrt(sum(weight ** 2) OVER (PARTITION BY patent_id)) AS tfidf
FROM (
    SELECT *, (1 + ln(n)) * idf AS weight FROM ({TERM_COUNTS_SQL}) JOIN ({vocabulary}) USING (term)
)"""


TFIDF_WEIGHTS_SQL = _weights_sql(TFIDF_VOCABULARY_SQL)
ALL_TERM_WEIGHTS_SQL = _weights_sql(WHOLE_VOCABULARY_SQL)


def keyword_report(
    spark: SparkSession, data_dir: str, vocabulary_size: int = 120, top_terms: int = 20
) -> DataFrame:
    """Return the terms with the highest mean TF-IDF weight across all documents."""
    model = Tfidf(text_corpus(spark, data_dir), TfidfOptions(max_terms=vocabulary_size))
    return keywords.top_corpus_terms(model, top_terms)


KEYWORD_REPORT_SQL = f"""
SELECT (row_number() OVER (ORDER BY round(mean_tfidf, 9) DESC, term))::INT AS position, *,
    {_DOCUMENT_COUNT_SQL} AS documents, (count(*) OVER ())::INT AS vocabulary_size
FROM (SELECT term, sum(tfidf) / {_DOCUMENT_COUNT_SQL} AS mean_tfidf FROM ({TFIDF_WEIGHTS_SQL}) GROUP BY term)
QUALIFY position <= 20"""


def top_document_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each patent's top 20 terms by TF-IDF weight, along with its display label."""
    return keywords.top_document_terms(Tfidf(text_corpus(spark, data_dir)))


TOP_DOCUMENT_TERMS_SQL = f"""
SELECT patent_id,
    patent_id || '  |  ' || if(length(short) > 68, short[:68] || '…', short) AS label, term, tfidf,
    (row_number() OVER (PARTITION BY patent_id ORDER BY round(tfidf, 9) DESC, term))::INT AS rank
FROM ({TFIDF_WEIGHTS_SQL}) JOIN (
    SELECT patent_id, {strip_whitespace_sql("replace(concat(title), chr(10), ' ')")} AS short FROM patents
) USING (patent_id)
WHERE tfidf > 1e-9 QUALIFY rank <= 20"""


def section_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 terms per CPC section by mean TF-IDF weight."""
    model = Tfidf(text_corpus(spark, data_dir), ALL_TERMS)
    return keywords.section_keywords(
        model, facts.patent_sections(open_tables(spark, data_dir))
    )


SECTION_KEYWORDS_SQL = f"""
SELECT section_code, (row_number() OVER (
        PARTITION BY section_code ORDER BY round(sum(tfidf) / documents, 9) DESC, term
    ))::INT AS rank, term, sum(tfidf) / documents AS mean_tfidf, documents
FROM (
    SELECT patent_id, section_code, count(*) OVER (PARTITION BY section_code) AS documents
    FROM ({TEXT_CORPUS_SQL}) JOIN ({PATENT_SECTIONS_SQL}) USING (patent_id)
) JOIN ({ALL_TERM_WEIGHTS_SQL}) USING (patent_id)
GROUP BY section_code, term, documents QUALIFY rank <= 20"""


def emerging_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each year's top 20 terms by year-over-year growth in relative document frequency."""
    return keywords.emerging_terms(text_corpus(spark, data_dir))


EMERGING_TERMS_SQL = f"""
WITH years AS (SELECT year, count(*) AS size FROM ({TEXT_CORPUS_SQL}) GROUP BY year),
uses AS (
    SELECT year, term, count(*) AS df
    FROM ({TERM_COUNTS_SQL}) JOIN patents USING (patent_id) GROUP BY ALL
),
rises AS (
    SELECT uses.*, coalesce(earlier.df, 0) AS previous_df,
        ((uses.df + 1) / (previous_df + 1))
            * ((last_year.size + 1) / (this_year.size + 1)) AS growth
    FROM uses JOIN years this_year ON this_year.year = uses.year
    JOIN years last_year ON last_year.year = uses.year - 1
    LEFT JOIN uses earlier ON earlier.term = uses.term AND earlier.year = uses.year - 1
    WHERE uses.df >= 5
)
SELECT year,
    (row_number() OVER (PARTITION BY year ORDER BY growth DESC, df DESC, term))::INT AS rank,
    term, df, previous_df, growth
FROM rises QUALIFY rank <= 20"""


def keyword_search(
    spark: SparkSession, data_dir: str, searches: Sequence[str] = SEARCHES
) -> DataFrame:
    """Return the top 20 patents per search query by the summed TF-IDF weight of matching terms."""
    patents = open_tables(spark, data_dir).patents
    return keywords.keyword_search(
        Tfidf(corpus.text_corpus(patents), ALL_TERMS), patents, searches
    )


KEYWORD_SEARCH_SQL = f"""
SELECT search, (row_number() OVER (
        PARTITION BY search ORDER BY round(sum(tfidf), 9) DESC, patent_id
    ))::INT AS rank, patent_id, title, count(*)::INT AS matched_terms, sum(tfidf) AS score
FROM (SELECT search, unnest(split(search, ' ')) AS term FROM unnest({list(SEARCHES)}) t(search))
JOIN ({ALL_TERM_WEIGHTS_SQL}) USING (term) JOIN patents USING (patent_id)
GROUP BY search, patent_id, title QUALIFY rank <= 20"""


def similar_patents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to five nearest neighbours per patent with a cosine similarity of at least 0.8."""
    return similarity.similar_patents(Tfidf(text_corpus(spark, data_dir), ALL_TERMS))


SIMILAR_PATENTS_SQL = f"""
WITH weights AS ({ALL_TERM_WEIGHTS_SQL})
SELECT * FROM (
    SELECT a.patent_id, b.patent_id AS similar_id, sum(a.tfidf * b.tfidf) AS cosine
    FROM weights a JOIN weights b ON a.term = b.term AND a.patent_id <> b.patent_id GROUP BY ALL
)
WHERE round(cosine, 9) >= 0.8
QUALIFY row_number() OVER (PARTITION BY patent_id ORDER BY round(cosine, 9) DESC, similar_id) <= 5
"""


def approx_frequent_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the terms that account for at least 0.2% of all occurrences, using bounded memory."""
    return keywords.frequent_terms(text_corpus(spark, data_dir))

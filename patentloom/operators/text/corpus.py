"""Build and tokenize the patent text corpus."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patentloom.functions.arrays import count_values
from patentloom.functions.strings import concat_with_space, null_as_empty, strip
from patentloom.functions.terms import STOP_WORDS, terms_of
from patentloom.runtime.parallelism import spread

MIN_TEXT_LENGTH = 5


def text_corpus(patents: DataFrame) -> DataFrame:
    """Filter to patents with enough text, and concatenate title and abstract into ``text``."""
    has_text = (
        F.length(F.trim(concat_with_space("title", "abstract"))) >= MIN_TEXT_LENGTH
    )
    return patents.filter(has_text).select(
        "patent_id",
        null_as_empty("title").alias("title"),
        null_as_empty("abstract").alias("abstract"),
        "year",
        F.trim(concat_with_space(strip("title"), strip("abstract"))).alias("text"),
    )


def with_terms(
    corpus: DataFrame, stop_words: Collection[str] = STOP_WORDS
) -> DataFrame:
    """Tokenize the full ``title`` and ``abstract`` into a ``terms`` array, keeping duplicates."""
    concatenated = spread(corpus, "patent_id").withColumn(
        "terms", concat_with_space("title", "abstract")
    )
    return concatenated.withColumn("terms", terms_of("terms", stop_words))


def term_counts(
    corpus: DataFrame, stop_words: Collection[str] = STOP_WORDS
) -> DataFrame:
    """Return each document's term frequencies as ``patent_id, term, n``."""
    counts = with_terms(corpus, stop_words).select(
        "patent_id", F.inline(count_values(F.col("terms"), "term"))
    )
    return counts.withColumn("n", F.col("n").cast("bigint"))

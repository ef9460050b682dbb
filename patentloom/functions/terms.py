"""Text tokenisation and term filtering."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column
from pyspark.sql import functions as F

# The token pattern, and stop words that are too common in patent text to be informative.
TERM_PATTERN = r"\b[a-z][a-z0-9-]{2,}\b"
STOP_WORDS = (
    "and",
    "are",
    "each",
    "for",
    "from",
    "into",
    "that",
    "the",
    "which",
    "with",
)


def english_stop_words() -> tuple[str, ...]:
    """Return Spark's English stop words, a general-purpose alternative to the short default."""
    return tuple(StopWordsRemover.loadDefaultStopWords("english"))


def terms_of(text: Column | str, stop_words: Collection[str] = STOP_WORDS) -> Column:
    """Tokenise text into terms, preserving order and duplicates.

    A term is a whole lowercased word of three or more ASCII letters, digits and hyphens that
    starts with a letter. There is no stemming or accent folding, so ``café`` yields no term.
    """
    lowered = F.lower(text)
    ascii_text = F.when(F.octet_length(text) == F.length(text), lowered).otherwise(
        _to_ascii(lowered)
    )
    words = F.regexp_extract_all(ascii_text, F.lit(TERM_PATTERN), 0)
    if not stop_words:
        return words
    return F.filter(words, lambda word: ~word.isin(*stop_words))


def filter_to_vocabulary(column: str, vocabulary: Collection[str]) -> Column:
    """Filter an array column to the terms in ``vocabulary``, preserving duplicates."""
    # One parsed expression is much faster to build than a literal per term. Terms need no escaping.
    in_list = "', '".join(vocabulary)
    return F.expr(f"filter({column}, term -> term IN ('{in_list}'))")


def _to_ascii(text: Column) -> Column:
    """Replace non-ASCII letters and digits with underscores, and other non-ASCII with spaces.

    This preserves word boundaries and makes them independent of the Java version.
    """
    masked = F.regexp_replace(text, r"[\P{ASCII}&&[\p{L}\p{N}]]", "_")
    return F.regexp_replace(masked, r"\P{ASCII}", " ")

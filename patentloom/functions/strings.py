"""String cleaning and normalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode whitespace and the four ASCII separators, in code point order.
WHITE_SPACE = (
    "\t\n\v\f\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

_CASED = r"\p{Lu}\p{Ll}\p{Lt}"


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def strip(text: Column | str) -> Column:
    """Remove all leading and trailing whitespace; ``trim`` removes only spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def normalize_code(code: Column | str) -> Column:
    """Strip and uppercase a country or section code."""
    return F.upper(strip(code))


def null_as_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def empty_as_null(text: Column | str) -> Column:
    """Replace an empty string with null."""
    return F.when(is_non_empty(text), _to_column(text))


def is_non_empty(text: Column | str) -> Column:
    """Return a predicate matching strings that are neither null nor empty."""
    return _to_column(text) != ""


def concat_with_space(first: Column | str, second: Column | str) -> Column:
    """Concatenate two strings with a space, treating null as empty."""
    return F.concat(null_as_empty(first), F.lit(" "), null_as_empty(second))


def title_case(text: Column | str) -> Column:
    """Capitalise every run of cased letters: ``jean-luc o'NEIL`` becomes ``Jean-Luc O'Neil``.

    ``initcap`` alone starts a new word only after a space.
    """
    tokens = F.regexp_extract_all(text, F.lit(f"[{_CASED}]+|[^{_CASED}]+"), 0)
    return F.array_join(F.transform(tokens, lambda token: F.initcap(token)), "")


def truncate_with_ellipsis(text: Column, max_length: int) -> Column:
    """Truncate text longer than ``max_length`` code points and append an ellipsis, for display."""
    truncated = F.concat(F.substring(text, 1, max_length), F.lit("…"))
    return F.when(F.length(text) > max_length, truncated).otherwise(text)

"""Arithmetic expressions that are robust to floating-point error."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SCORE_DECIMALS = 9


def exact_ratio(numerator: Column, denominator: Column, decimals: int) -> Column:
    """Divide two counts, rounding half up to ``decimals`` places. Return 0 for a zero denominator.

    Rounding uses integer arithmetic because, for example, 41/40 as a double is below 1.025.
    """
    scale = 10**decimals
    scaled_ratio = F.call_function(
        "div", numerator * (2 * scale) + denominator, denominator * 2
    )
    return F.when(denominator != 0, scaled_ratio / scale).otherwise(0.0)


def score_sort_key(score: Column | str) -> Column:
    """Return a sort key that treats scores equal to nine decimal places as ties."""
    score = F.col(score) if isinstance(score, str) else score
    return F.floor(score * 10**SCORE_DECIMALS + 0.5)

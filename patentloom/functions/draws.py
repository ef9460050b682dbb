"""Deterministic random sampling.

Each sample is a hash of the seed, a salt and the row's keys. Unlike ``rand``, it does not depend
on partitioning, row order or task retries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from patentloom.functions.arrays import bind, string_array_literal

_DOUBLE_BITS = 53

# The rejection rate is below 1%, so the final attempt, which is always accepted, is rarely reached.
_ZIPF_ATTEMPTS = 4


def uniform(seed: int, salt: str, *keys: Column | str) -> Column:
    """Sample uniformly from [0, 1). Samples with different salts are independent."""
    hash_bits = F.xxhash64(F.lit(f"{seed}/{salt}"), *keys)
    return F.shiftrightunsigned(hash_bits, 64 - _DOUBLE_BITS) / float(2**_DOUBLE_BITS)


def uniform_int(upper_bound: int, seed: int, salt: str, *keys: Column | str) -> Column:
    """Sample an integer uniformly from 0 to ``upper_bound - 1``."""
    return F.floor(uniform(seed, salt, *keys) * upper_bound)


def element_at_index(values: Sequence[str], index: Column) -> Column:
    """Return the element of a short list at a zero-based index."""
    return F.get(string_array_literal(values), index.cast("int"))


def zipf_rank(
    max_rank: int, exponent: float, seed: int, salt: str, *keys: Column | str
) -> Column:
    """Sample a rank from 1 to ``max_rank`` with probability proportional to ``rank ** -exponent``.

    Uses rejection-inversion sampling (Hörmann and Derflinger, 1996): invert the area under the
    continuous density, and accept the nearest rank unless the sample falls in the part of that area
    that exceeds the rank's weight. No table of cumulative weights is needed.
    """
    if not 0 <= exponent < 1:
        raise ValueError("the exponent must be at least 0 and below 1")
    power = 1 - exponent
    min_area = 1.5**power / power - 1
    max_area = (max_rank + 0.5) ** power / power

    def nearest_rank(area: Column) -> Column:
        rank = F.floor(F.pow(area * power, 1 / power) + 0.5)
        return F.greatest(F.least(rank, F.lit(max_rank)), F.lit(1))

    def is_accepted(area: Column) -> Column:
        return bind(
            nearest_rank(area),
            lambda rank: area
            >= F.pow(rank + 0.5, power) / power - F.pow(rank, -exponent),
        )

    def sample_area(attempt: int) -> Column:
        area = min_area + uniform(seed, f"{salt}/{attempt}", *keys) * (
            max_area - min_area
        )
        return (
            area
            if attempt == _ZIPF_ATTEMPTS
            else bind(area, lambda a: F.when(is_accepted(a), a))
        )

    return nearest_rank(F.coalesce(*map(sample_area, range(1, _ZIPF_ATTEMPTS + 1))))

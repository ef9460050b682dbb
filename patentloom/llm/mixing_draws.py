"""Allocation and seeded sampling for mixtures: target sizes, per-shard counts and permutations."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

import numpy as np

from patentloom.llm.hashing import GOLDEN_GAMMA, mix64

_FEISTEL_ROUNDS = 6


def compute_capped_targets(
    sizes: Sequence[int],
    weights: Sequence[float],
    total_share: float,
    max_epochs: float,
) -> list[Fraction]:
    """Allocate a budget of ``total_share * sum(sizes)`` across sources by weight.

    Each source is capped at ``max_epochs`` times its size. Any excess is redistributed among the
    remaining sources until none exceeds its cap.
    """
    caps = [Fraction(str(max_epochs)) * size for size in sizes]
    exact_weights = [Fraction(str(weight)) for weight in weights]
    budget = Fraction(str(total_share)) * sum(sizes)
    remaining_weight = sum(exact_weights)
    targets = [Fraction(0)] * len(sizes)
    active_sources = (source for source, weight in enumerate(exact_weights) if weight)
    for source in sorted(
        active_sources, key=lambda source: caps[source] / exact_weights[source]
    ):
        targets[source] = min(
            caps[source], budget * exact_weights[source] / remaining_weight
        )
        budget -= targets[source]
        remaining_weight -= exact_weights[source]
    return targets


def sample_source_counts(
    rng: np.random.Generator, n_slots: int, quotas: np.ndarray
) -> np.ndarray:
    """Sample multinomial source counts for ``n_slots`` slots, weighted by remaining quota.

    Draws that exceed a source's quota are resampled, so the last shard meets the targets exactly.
    """
    counts = np.zeros_like(quotas)
    while unfilled_slots := min(n_slots, quotas.sum()) - counts.sum():
        remaining_quotas = quotas - counts
        counts += np.minimum(
            rng.multinomial(unfilled_slots, remaining_quotas / remaining_quotas.sum()),
            remaining_quotas,
        )
    return counts


def permute(indexes: np.ndarray, sizes: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Map each index through a keyed pseudorandom permutation of ``range(size)``.

    Uses a Feistel network over the next power of four, with cycle walking until the result is in
    range (Black and Rogaway, 2002). No lookup table is needed, regardless of size.
    """
    half_bits = ((np.frexp(sizes)[1] + 1) // 2).astype(np.uint64)
    values = indexes.astype(np.uint64)
    limits = sizes.astype(np.uint64)
    pending = np.arange(len(values))
    while len(pending):
        bits, key = half_bits[pending], keys[pending]
        mask = (np.uint64(1) << bits) - np.uint64(1)
        left = values[pending] >> bits
        right = values[pending] & mask
        for _ in range(_FEISTEL_ROUNDS):
            key = mix64(key + GOLDEN_GAMMA)
            left, right = right, left ^ mix64(right + key) & mask
        values[pending] = left << bits | right
        pending = pending[values[pending] >= limits[pending]]
    return values.astype(np.int64)

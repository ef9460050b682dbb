"""Weighted word shingles, their ProbMinHash sketches (Ertl, 2020) and probability Jaccard."""

from __future__ import annotations

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from patentloom.llm.batches import flatten_lists
from patentloom.llm.hashing import GOLDEN_GAMMA, mix64

# A shingle's hash and the index of its text within the slice are packed into one integer.
_HASH_BITS = np.uint64(52)
_MAX_BURST_SIZE = 32
_LOW_BYTE = np.uint64(0xFF)


class Shingles(NamedTuple):
    """The distinct shingles of several texts, concatenated and sorted by hash within each text."""

    offsets: np.ndarray
    hashes: np.ndarray
    weights: np.ndarray

    def of(self, text_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes and weights of one text."""
        span = slice(self.offsets[text_id], self.offsets[text_id + 1])
        return self.hashes[span], self.weights[span]


def weighted_shingles(texts: pa.Array, size: int) -> Shingles:
    """Extract shingles of ``size`` lower-cased words, weighted by ``1 + ln(occurrences)``.

    A shorter text, even an empty one, yields a single shingle. Supports up to 4,096 texts per call.
    """
    word_lists = pc.utf8_split_whitespace(pc.utf8_trim_whitespace(pc.utf8_lower(texts)))
    words, offsets = flatten_lists(word_lists)
    encoded = words.cast(pa.binary()).dictionary_encode()
    vocab_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, encoded.dictionary.to_pylist()), np.uint64
    )
    word_hashes = vocab_hashes[encoded.indices.to_numpy()]

    text_ids = np.repeat(np.arange(len(texts)), np.diff(offsets))
    words_left = offsets[1:][text_ids] - np.arange(len(words))
    hashes = np.zeros(len(words), np.uint64)
    for step in range(size):
        hashes = hashes * GOLDEN_GAMMA + np.roll(word_hashes, -step) * (
            words_left > step
        )
    is_shingle_start = words_left >= size
    is_shingle_start[offsets[:-1]] = True

    packed_keys = text_ids.astype(np.uint64) << _HASH_BITS | mix64(hashes) >> (
        64 - _HASH_BITS
    )
    packed_keys, counts = np.unique(packed_keys[is_shingle_start], return_counts=True)
    text_ids, hashes = np.divmod(packed_keys, 1 << _HASH_BITS)
    offsets = np.searchsorted(text_ids, np.arange(len(texts) + 1, dtype=np.uint64))
    return Shingles(offsets, hashes, 1 + np.log(counts))


def sketches(shingles: Shingles, registers: int) -> np.ndarray:
    """Compute a ProbMinHash sketch for each text, as a row of one-byte registers.

    The fraction of matching registers estimates the similarity of two texts.

    Each shingle seeds a Poisson process whose rate is its weight. Every arrival is assigned to a
    random register, which keeps the earliest. A shingle stops once its arrival time exceeds its
    text's largest register value, so a long text needs little more than one arrival per shingle.
    """
    num_texts = len(shingles.offsets) - 1
    text_ids = np.repeat(np.arange(num_texts), np.diff(shingles.offsets))
    seeds = mix64(shingles.hashes)
    rates = shingles.weights
    elapsed = np.zeros(len(text_ids))
    min_times = np.full((num_texts, registers), np.inf)
    # Positive doubles sort like their bit patterns. The low byte holds the arrival's sketch value.
    packed_times = min_times.reshape(-1).view(np.uint64)
    num_draws = 0
    while len(text_ids):
        burst_size = int(np.clip(num_draws, 1, _MAX_BURST_SIZE))
        counters = (
            np.arange(num_draws, num_draws + burst_size, dtype=np.uint64) * GOLDEN_GAMMA
        )
        bits = mix64(seeds[:, None] + counters)
        uniform = ((bits >> np.uint64(32)) + 0.5) / 2**32
        times = elapsed[:, None] - np.cumsum(np.log(uniform), axis=1) / rates[:, None]
        register = ((bits >> np.uint64(8)) % np.uint64(1 << 24)).astype(
            np.int64
        ) * registers >> 24
        arrivals = times.view(np.uint64) & ~_LOW_BYTE | bits & _LOW_BYTE
        flat_indices = text_ids[:, None] * registers + register
        np.minimum.at(packed_times, flat_indices.reshape(-1), arrivals.reshape(-1))

        active = times[:, -1] < min_times.max(axis=1)[text_ids]
        text_ids = text_ids[active]
        seeds = seeds[active]
        rates = rates[active]
        elapsed = times[active, -1]
        num_draws += burst_size
    return (packed_times & _LOW_BYTE).astype(np.uint8).reshape(num_texts, registers)


def probability_jaccard(
    left: tuple[np.ndarray, np.ndarray], right: tuple[np.ndarray, np.ndarray]
) -> float:
    """Compute probability Jaccard similarity (Moulton and Jiang, 2018) from hashes and weights.

    This is the value that sketches estimate: the sum over shared shingles ``i`` of
    ``1 / sum_j max(x[j] / x[i], y[j] / y[i])``. It equals the standard Jaccard index if all weights
    are equal. Sorting the shingles by ``x / y`` resolves every maximum at once.
    """
    _, x_idx, y_idx = np.intersect1d(
        left[0], right[0], assume_unique=True, return_indices=True
    )
    x, y = left[1][x_idx], right[1][y_idx]
    order = np.argsort(x / y, kind="stable")
    x, y = x[order], y[order]
    x_suffix_sum = left[1].sum() - np.cumsum(x)
    y_prefix_sum = right[1].sum() - y.sum() + np.cumsum(y)
    return float(np.sum(1 / (x_suffix_sum / x + y_prefix_sum / y)))


def jaccard_upper_bound(shingles: Shingles, pairs: np.ndarray) -> np.ndarray:
    """Compute an upper bound on :func:`probability_jaccard` for each pair of texts.

    ``pairs`` must be sorted by its first column. If the shared shingles account for fractions ``p``
    and ``q`` of the two texts' weights, the similarity is at most ``1 / (1 / p + 1 / q - 1)``. The
    bound is exact if no shingle repeats.
    """
    unique_hashes, codes = np.unique(shingles.hashes, return_inverse=True)
    starts = shingles.offsets[:-1]
    num_shared = np.empty(len(pairs))
    text_ids, group_starts = np.unique(pairs[:, 0], return_index=True)
    for text_id, (start, end) in zip(
        text_ids, pairwise([*group_starts, len(pairs)]), strict=True
    ):
        in_text = np.zeros(len(unique_hashes), np.int32)
        in_text[codes[starts[text_id] : shingles.offsets[text_id + 1]]] = 1
        num_shared[start:end] = np.add.reduceat(in_text[codes], starts)[
            pairs[start:end, 1]
        ]
    weights = np.add.reduceat(shingles.weights, starts)[pairs]
    num_unshared = np.diff(shingles.offsets)[pairs] - num_shared[:, None]
    with np.errstate(divide="ignore"):
        return 1 / ((weights / (weights - num_unshared)).sum(axis=1) - 1)

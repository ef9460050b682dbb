"""Variational inference of topic mixtures within a task, vectorized over blocks of documents.

``weights`` has a row per feature and a column per topic. ``gamma`` has a row per document, holding
the Dirichlet parameters of its topic distribution.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# A document has converged once the mean absolute change in its gamma is at most this value.
TOLERANCE = 1e-3
# Buffer batches up to this size so that many documents of similar length can be grouped.
GATHERED_BYTES = 16 << 20
# Keep each block within the CPU cache, unless a single document exceeds the weight limit.
BLOCK_WEIGHTS, BLOCK_DOCUMENTS = 1 << 18, 768


def expected_topic_counts(
    batches: Iterator[pa.RecordBatch], weights: np.ndarray, initial_gammas: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Sum expected feature counts by topic, yielding ``feature`` and one column per topic.

    Input rows are ``id, shard, indices, values``, initialized from ``initial_gammas[shard]``.
    Consecutive rows with the same ``id`` are inferred once and weighted by their run length.
    """
    totals = np.zeros(weights.shape[::-1])
    for rows in _coalesce_batches(batches):
        run_starts = np.flatnonzero(np.diff(rows["id"].to_numpy(), prepend=-1))
        run_lengths = np.diff(run_starts, append=len(rows))
        for row_indices, features, counts, gamma in _infer_blocks(
            rows.take(run_starts), weights, initial_gammas
        ):
            topic_weights = exp_digamma(gamma)
            scaled = (
                _normalize_counts(weights.take(features, axis=0), counts, topic_weights)
                * run_lengths[row_indices, None]
            )
            for total, topic_weight in zip(totals, topic_weights.T, strict=True):
                np.add.at(
                    total, features.ravel(), (scaled * topic_weight[:, None]).ravel()
                )
    nonzero_features = np.flatnonzero(totals.any(axis=0))
    columns = {
        str(topic): total[nonzero_features]
        for topic, total in enumerate(totals * weights.T)
    }
    yield pa.record_batch({"feature": nonzero_features, **columns})


def with_topic_proportions(
    batches: Iterator[pa.RecordBatch],
    weights: np.ndarray,
    initial_gammas: np.ndarray,
    keep_cols: list[str],
) -> Iterator[pa.RecordBatch]:
    """Yield each document's ``keep_cols`` and its topic proportions as ``parts``."""
    num_topics = weights.shape[1]
    for rows in _coalesce_batches(batches):
        proportions = np.empty((len(rows), num_topics))
        for row_indices, _, _, gamma in _infer_blocks(rows, weights, initial_gammas):
            proportions[row_indices] = gamma / gamma.sum(axis=1, keepdims=True)
        list_array = pa.ListArray.from_arrays(
            np.arange(len(rows) + 1) * num_topics, proportions.ravel()
        )
        yield from rows.select(keep_cols).append_column(
            "parts", list_array
        ).to_batches()


def exp_digamma(x: np.ndarray) -> np.ndarray:
    """Compute ``exp(digamma(x))`` to about twelve digits.

    Evaluates the asymptotic series at ``x + 6``, then shifts back with the digamma recurrence.
    """
    shifted = x + 6
    inverse = 1 / shifted
    inverse_squared = inverse * inverse
    series = inverse_squared * (-1 / 12)
    for coefficient in (691 / 32760, -1 / 132, 1 / 240, -1 / 252, 1 / 120, -1 / 12):
        series += coefficient
        series *= inverse_squared
    # Sum 1 / (x + i) for i in 0..5 over a common denominator, since division is expensive.
    last_factor = x + 5
    ends_product = x * last_factor
    middle_product = (ends_product + 10) * ends_product + 24
    series -= (
        (x + last_factor)
        * (middle_product + (ends_product + ends_product + 10) * ends_product)
        / (ends_product * middle_product)
    )
    series -= 0.5 * inverse
    return shifted * np.exp(series)


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, buffered_bytes = [], 0
    for batch in filter(len, batches):
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= GATHERED_BYTES:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _infer_blocks(
    rows: pa.Table, weights: np.ndarray, initial_gammas: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the row indices, features, counts and converged gamma of each block of documents.

    Lengths within a block differ by less than 25%; shorter documents are padded with zero counts.
    """
    indices, values = (rows[name].combine_chunks() for name in ("indices", "values"))
    lengths = indices.value_lengths().to_numpy()
    shards = rows["shard"].to_numpy()
    indices = indices.flatten().to_numpy()
    values = values.flatten().to_numpy()
    offsets = np.cumsum(lengths) - lengths
    length_buckets = np.log(lengths) // np.log(1.25)
    for bucket in np.unique(length_buckets):
        row_indices = np.flatnonzero(length_buckets == bucket)
        positions = np.arange(lengths[row_indices].max())
        valid_mask = positions < lengths[row_indices, None]
        flat_indices = offsets[row_indices, None] + positions * valid_mask
        features, counts = indices[flat_indices], values[flat_indices] * valid_mask
        block_size = np.clip(
            BLOCK_WEIGHTS // (len(positions) * weights.shape[1]), 1, BLOCK_DOCUMENTS
        )
        gamma = _converge_gamma(
            initial_gammas[shards[row_indices]], weights, features, counts, block_size
        )
        for start in range(0, len(row_indices), block_size):
            yield tuple(
                array[start : start + block_size]
                for array in (row_indices, features, counts, gamma)
            )


def _converge_gamma(
    gamma: np.ndarray,
    weights: np.ndarray,
    features: np.ndarray,
    counts: np.ndarray,
    size: int,
) -> np.ndarray:
    """Update ``gamma`` in place until convergence, ``size`` documents at a time.

    Documents converge independently and are replaced in the active block by pending ones.
    """
    num_topics = gamma.shape[1]
    uniform_weights = np.full(num_topics, 1 / num_topics)
    active, next_index = np.arange(0), 0
    while len(active) or next_index < len(gamma):
        new_indices = np.arange(
            next_index, min(len(gamma), next_index + size - len(active))
        )
        active = np.concatenate([active, new_indices])
        next_index = next_index + len(new_indices)
        block = weights.take(features[active], axis=0)
        block_counts = counts[active]
        current = gamma[active]
        needs_update = np.ones(len(active), bool)
        while 3 * np.count_nonzero(needs_update) > 2 * len(active):
            topic_weights = exp_digamma(current)
            weighted_counts = (
                _normalize_counts(block, block_counts, topic_weights)[:, None, :]
                @ block
            )[:, 0]
            updated = topic_weights * weighted_counts + 1 / num_topics
            within_tolerance = np.abs(updated - current) @ uniform_weights <= TOLERANCE
            converged = np.flatnonzero(needs_update & within_tolerance)
            gamma[active[converged]], needs_update[converged] = (
                updated[converged],
                False,
            )
            current = updated
        active = active[needs_update]
        gamma[active] = current[needs_update]
    return gamma


def _normalize_counts(
    block: np.ndarray, counts: np.ndarray, topic_weights: np.ndarray
) -> np.ndarray:
    """Divide each count by its feature's total weight across the document's topics."""
    return counts / ((block @ topic_weights[:, :, None])[:, :, 0] + 1e-100)

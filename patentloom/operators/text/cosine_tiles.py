"""Arrow batch kernels for sparse vectors: MinHash bucketing, sketching and cosine similarity."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Terms per matrix product, which bounds memory regardless of document length.
TERMS_PER_PRODUCT = 4096
# A sketch hashes terms into slots, and stores each slot's index and quantized norm as a byte each.
SLOTS, FULL_LENGTH = 256, 254

MATCHES = pa.schema(
    {"id": pa.string(), "other_id": pa.string(), "cosine": pa.float64()}
)


def min_hash_buckets(
    batches: Iterator[pa.RecordBatch], count: int, sample_size: int
) -> Iterator[pa.RecordBatch]:
    """Map each row of ``id, terms, weights, reach`` to ``count`` rows of ``id, term, reach``.

    The output ``term`` is an LSH bucket that combines ``sample_size`` weighted MinHash samples.
    Each sample picks the term with the smallest exponential variate, using the squared weight as
    the rate. All vectors use the same hash functions.
    """
    odd_multipliers = (
        np.random.default_rng(0).integers(0, 2**64, (count, sample_size), np.uint64) | 1
    )
    for ids, terms, weights, suffix_norms in (
        batch.columns for batch in batches if len(batch)
    ):
        lengths = terms.value_lengths().to_numpy()
        starts = np.cumsum(lengths) - lengths
        rates = weights.flatten().to_numpy() ** 2
        hashes = terms.flatten().to_numpy().view(np.uint64)
        for band_multipliers in odd_multipliers:
            buckets = np.zeros(len(ids), np.uint64)
            for multiplier in band_multipliers:
                permuted_hashes = hashes * multiplier
                variates = -np.log((permuted_hashes + 1.0) / 2.0**64) / rates
                is_min = variates == np.repeat(
                    np.minimum.reduceat(variates, starts), lengths
                )
                buckets += np.add.reduceat(permuted_hashes * is_min, starts)
            yield pa.record_batch(
                {"id": ids, "term": buckets.view(np.int64), "reach": suffix_norms}
            )


def sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Map rows of ``id, terms, weights`` to ``id, sketch``, using at most two bytes per term.

    A sketch holds the vector's L2 norm within each slot, rounded up. By the Cauchy-Schwarz
    inequality, the dot product of two sketches is an upper bound on that of their vectors.
    """
    for ids, terms, weights in (batch.columns for batch in batches if len(batch)):
        rows = np.repeat(np.arange(len(ids)), terms.value_lengths().to_numpy())
        flat_indices = rows * SLOTS + terms.flatten().to_numpy() % SLOTS
        cells, cell_indices = np.unique(flat_indices, return_inverse=True)
        norms = np.sqrt(np.bincount(cell_indices, weights.flatten().to_numpy() ** 2))
        pairs = np.column_stack((cells % SLOTS, np.ceil(norms * FULL_LENGTH))).astype(
            np.uint8
        )
        starts = np.searchsorted(cells, np.arange(1, len(ids)) * SLOTS)
        packed = pa.array(
            [part.tobytes() for part in np.split(pairs, starts)], pa.binary()
        )
        yield pa.record_batch({"id": ids, "sketch": packed})


def possible_matches(
    batches: Iterator[pa.RecordBatch], floor: float
) -> Iterator[pa.RecordBatch]:
    """Split each bucket of ``id, sketch`` structs into connected sets of candidate ``ids``."""
    for (members,) in (batch.columns for batch in batches if len(batch)):
        ids, packed = members.flatten().flatten()
        lengths = pc.binary_length(packed).to_numpy() // 2
        slots, norms = (
            np.frombuffer(b"".join(packed.to_pylist()), np.uint8).reshape(-1, 2).T
        )
        entry_starts = np.concatenate(([0], np.cumsum(lengths)))
        bucket_starts = np.concatenate(
            ([0], np.cumsum(members.value_lengths().to_numpy()))
        )

        components = []
        for start, end in pairwise(bucket_starts.tolist()):
            entries = slice(entry_starts[start], entry_starts[end])
            rows = np.repeat(np.arange(end - start), lengths[start:end])
            # Dot products of byte values this small are exact in single precision.
            dense = np.zeros((end - start, SLOTS), np.float32)
            dense[rows, slots[entries]] = norms[entries]
            adjacency = dense @ dense.T >= int(floor * FULL_LENGTH**2)
            np.fill_diagonal(adjacency, False)
            if len(candidate_indices := np.flatnonzero(adjacency.any(axis=1))):
                labels = _component_labels(
                    adjacency[np.ix_(candidate_indices, candidate_indices)]
                )
                components += [
                    start + candidate_indices[labels == label]
                    for label in np.unique(labels)
                ]
        if components:
            offsets = np.cumsum([0, *map(len, components)], dtype=np.int32)
            candidate_sets = pa.ListArray.from_arrays(
                offsets, ids.take(np.concatenate(components))
            )
            yield pa.record_batch({"ids": candidate_sets})


def best_matches(
    batches: Iterator[pa.RecordBatch], floor: float, k: int, decimals: int
) -> Iterator[pa.RecordBatch]:
    """Yield each vector's top ``k`` matches within its tile, with a cosine of at least ``floor``.

    A tile's ``vectors`` are structs of ``id, terms, weights``. The first ``split`` of them are
    compared with the rest, or with each other if none remain. Each side is sorted by id, so a
    stable sort breaks ties by id.
    """
    for batch in batches:
        tile_ends = np.cumsum(batch["vectors"].value_lengths().to_numpy())
        ids, terms, weights = batch["vectors"].flatten().flatten()
        lengths = terms.value_lengths().to_numpy()
        entry_starts = np.concatenate(([0], np.cumsum(lengths)))
        terms = terms.flatten().to_numpy()
        weights = weights.flatten().to_numpy()

        matches, start = [], 0
        for end, split in zip(tile_ends, batch["split"].to_numpy(), strict=True):
            entries = slice(entry_starts[start], entry_starts[end])
            cosines = _cosine_similarities(
                lengths[start:end], terms[entries], weights[entries], split
            )
            if split == end - start:
                np.fill_diagonal(cosines, 0)
                views = [(cosines, start, start)]
            else:
                views = [
                    (cosines, start, start + split),
                    (cosines.T, start + split, start),
                ]
            for view, row_offset, column_offset in views:
                rows, columns = _top_k_indices(view, floor, k, decimals)
                matches.append(
                    (rows + row_offset, columns + column_offset, view[rows, columns])
                )
            start = end
        if matches:
            query_indices, match_indices, scores = map(
                np.concatenate, zip(*matches, strict=True)
            )
            yield pa.record_batch(
                [ids.take(query_indices), ids.take(match_indices), scores],
                schema=MATCHES,
            )


def _component_labels(adjacency: np.ndarray) -> np.ndarray:
    """Label each node of an undirected graph with the lowest index in its connected component."""
    labels = np.arange(len(adjacency))
    while (
        labels
        != (new_labels := np.where(adjacency, labels, labels[:, None]).min(axis=1))
    ).any():
        labels = new_labels[new_labels]
    return labels


def _cosine_similarities(
    lengths: np.ndarray, terms: np.ndarray, weights: np.ndarray, split: int
) -> np.ndarray:
    """Compute dot products between a tile's two sides, using only terms in two or more vectors."""
    num_vectors = len(lengths)
    rows = np.repeat(np.arange(num_vectors), lengths)
    _, term_index, doc_freqs = np.unique(terms, return_inverse=True, return_counts=True)
    is_shared = doc_freqs > 1
    columns = np.where(is_shared, np.cumsum(is_shared) - 1, -1)[term_index]
    num_shared_terms = int(is_shared.sum())

    right_rows = slice(split if split < num_vectors else 0, num_vectors)
    cosines = np.zeros((split, num_vectors - right_rows.start))
    for chunk_start in range(0, num_shared_terms, TERMS_PER_PRODUCT):
        dense = np.zeros(
            (num_vectors, min(TERMS_PER_PRODUCT, num_shared_terms - chunk_start))
        )
        in_chunk = (columns >= chunk_start) & (
            columns < chunk_start + TERMS_PER_PRODUCT
        )
        dense[rows[in_chunk], columns[in_chunk] - chunk_start] = weights[in_chunk]
        cosines += dense[:split] @ dense[right_rows].T
    return cosines


def _top_k_indices(
    cosines: np.ndarray, floor: float, k: int, decimals: int
) -> tuple[np.ndarray, np.ndarray]:
    if cosines.shape[1] > k:
        # Only a row's top k scores, and those that may tie with them, need to be sorted.
        floor = np.maximum(floor, np.partition(cosines, -k)[:, [-k]] - 10.0**-decimals)
    rows, columns = np.nonzero(cosines >= floor)
    order = np.lexsort((columns, -cosines[rows, columns].round(decimals), rows))
    rows, columns = rows[order], columns[order]
    rank_in_row = np.arange(len(rows)) - np.searchsorted(rows, rows)
    return rows[rank_in_row < k], columns[rank_in_row < k]

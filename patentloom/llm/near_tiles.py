"""Executor-side steps of near-duplicate search: sketching, candidate filtering and verification."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash

from patentloom.llm.batches import (
    to_list_array,
    flatten_strings,
    flatten_lists,
    lengths_to_offsets,
)
from patentloom.llm.probminhash import (
    jaccard_upper_bound,
    probability_jaccard,
    sketches,
    weighted_shingles,
)

# Skip verification if a pair's sketch similarity is this many standard errors below the threshold.
SCREEN_ERRORS = 4.5
MAX_CHUNK_SIZE = 1_024
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH settings for near-duplicate detection.

    With the defaults, the false negative rate is below 1 in 10,000 at a similarity of exactly 0.8,
    and below 1 in a million at 0.85 or above. Buckets are split into chunks of about ``chunk_size``.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_registers: int = 6
    chunk_size: int = 256

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1:
            raise ValueError("the threshold must be above 0 and at most 1")
        if not 1 <= self.chunk_size <= MAX_CHUNK_SIZE:
            raise ValueError(f"a chunk holds 1 to {MAX_CHUNK_SIZE} texts")

    @property
    def registers(self) -> int:
        """Number of registers in a sketch."""
        return self.bands * self.band_registers

    @property
    def least_agreement(self) -> float:
        """Minimum number of matching registers for a pair to proceed to exact verification."""
        std_error = math.sqrt(self.threshold * (1 - self.threshold) * self.registers)
        return self.threshold * self.registers - SCREEN_ERRORS * std_error


def sketch_texts(texts: pa.Array, likeness: SimilarityConfig) -> pa.Array:
    """Compute each text's ``digest`` (for exact deduplication), ``sketch`` and shingle count."""
    shingles = weighted_shingles(texts, likeness.shingle_words)
    columns = {
        "digest": [
            xxhash.xxh3_128_digest(b"".join(shingles.of(i))) for i in range(len(texts))
        ],
        "sketch": [row.tobytes() for row in sketches(shingles, likeness.registers)],
        "shingles": np.diff(shingles.offsets),
    }
    return pa.record_batch(columns).to_struct_array()


def suspects_of(
    tiles: pa.ListArray, bands: pa.Array, likeness: SimilarityConfig
) -> pa.ListArray:
    """Filter each tile to the members whose sketch is similar to one from another cluster."""
    members, offsets = flatten_lists(tiles)
    is_candidate = np.zeros(len(members), bool)
    for start, pairs in zip(
        offsets, _iter_candidate_pairs(tiles, bands, likeness), strict=False
    ):
        is_candidate[start + pairs] = True
    return to_list_array(
        members.filter(is_candidate), lengths_to_offsets(is_candidate)[offsets]
    )


def verified_links(
    tiles: pa.ListArray, bands: pa.Array, likeness: SimilarityConfig
) -> pa.ListArray:
    """Return a spanning forest of the verified edges between clusters for each tile."""
    edges = [
        list(_iter_spanning_edges(tile.values, pairs, likeness))
        for tile, pairs in zip(
            tiles, _iter_candidate_pairs(tiles, bands, likeness), strict=True
        )
    ]
    return pa.array(edges, pa.list_(pa.struct({"a": pa.int64(), "b": pa.int64()})))


def _iter_candidate_pairs(
    tiles: pa.ListArray, bands: pa.Array, likeness: SimilarityConfig
) -> Iterator[np.ndarray]:
    """Yield each tile's index pairs of members with similar sketches but different clusters.

    If the tile's band is not null, it must also be the pair's first matching band.
    """
    members, offsets = flatten_lists(tiles)
    cluster_ids, own_chunk, other_chunk = (
        members.field(name).to_numpy() for name in ("component", "own", "other")
    )
    registers = flatten_strings(members.field("sketch"))[0].reshape(
        -1, likeness.registers
    )
    for (start, stop), band in zip(pairwise(offsets), bands.to_pylist(), strict=True):
        indexes = np.arange(start, stop)
        rows = indexes[own_chunk[indexes] <= other_chunk[indexes]]
        columns = indexes[own_chunk[indexes] >= other_chunk[indexes]]
        register_matches = registers[rows, None] == registers[columns]
        is_similar = (
            register_matches.sum(axis=2, dtype=np.uint16) >= likeness.least_agreement
        )
        is_unique_pair = (rows[:, None] < columns) | (
            own_chunk[rows] != other_chunk[rows]
        )[:, None]
        row, column = np.nonzero(
            is_similar
            & is_unique_pair
            & (cluster_ids[rows, None] != cluster_ids[columns])
        )
        if band is not None:
            matches_by_band = register_matches[row, column].reshape(
                -1, likeness.bands, likeness.band_registers
            )
            is_first_match = matches_by_band.all(axis=2).argmax(axis=1) == band
            row = row[is_first_match]
            column = column[is_first_match]
        yield np.column_stack([rows[row], columns[column]]) - start


def _iter_spanning_edges(
    members: pa.StructArray, pairs: np.ndarray, likeness: SimilarityConfig
) -> Iterator[tuple[int, int]]:
    shingles = weighted_shingles(members.field("text"), likeness.shingle_words)
    cluster_ids = members.field("component").to_numpy().copy()
    min_similarity = likeness.threshold - _ROUNDING_TOLERANCE
    for i, j in pairs[jaccard_upper_bound(shingles, pairs) >= min_similarity].tolist():
        a, b = cluster_ids[i], cluster_ids[j]
        if (
            a != b
            and probability_jaccard(shingles.of(i), shingles.of(j)) >= min_similarity
        ):
            cluster_ids[cluster_ids == b] = a
            yield a, b

"""Maximum inner product search over one shard using query-aware LSH (Huang et al., 2015).

Vectors are scaled into the unit ball and mapped onto a sphere with one extra dimension, where a
normalised query's nearest neighbour has the largest inner product (Neyshabur and Srebro, 2015).
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np

# Window half-width in radii, chosen to best separate near points from slightly farther ones.
WINDOW_RADII = 1.1
RADIUS_GROWTH = 1.5
# Number of the shard's vectors used as sample queries to estimate the initial radius.
PILOT_VECTORS = 16
_SMALLEST_RADIUS = 1e-3
_DIAMETER = 2.0
_MAX_COUNTERS_PER_BATCH = 1 << 17


@dataclass(frozen=True)
class LshConfig:
    """LSH parameters: the projection count and the allowed miss rate for the k-th neighbour.

    Closer neighbours are missed less often on any data, so ``1 - miss_rate`` is a lower bound on
    expected recall. More projections leave fewer candidates to verify.
    """

    projections: int = 128
    miss_rate: float = 0.03
    seed: int = 0

    @property
    def threshold(self) -> int:
        """Collision threshold that misses a vector at the radius with at most ``miss_rate``."""
        n_trials = self.projections
        prob = 2 * NormalDist().cdf(WINDOW_RADII) - 1
        binomial_pmf = [
            math.comb(n_trials, hits) * prob**hits * (1 - prob) ** (n_trials - hits)
            for hits in range(n_trials + 1)
        ]
        return int(np.searchsorted(np.cumsum(binomial_pmf), self.miss_rate))


class CollisionIndex:
    """Indexes non-zero vectors in a sorted array per random projection. Input order breaks ties."""

    def __init__(self, vectors: np.ndarray, config: LshConfig, shard: int = 0) -> None:
        self._vectors = vectors
        self._threshold = config.threshold
        scaled = vectors / np.abs(vectors).max()
        scaled /= np.linalg.norm(scaled, axis=1).max()
        extra_coord = np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))
        self._points = np.column_stack([scaled, extra_coord])

        rng = np.random.default_rng([config.seed, shard])
        self._lines = rng.standard_normal((self._points.shape[1], config.projections))
        projected = (self._points @ self._lines).T.copy()
        order = np.argsort(projected, axis=1)
        self._sorted = np.take_along_axis(projected, order, axis=1)
        # Store each vector's rank in each sorted array to test window membership.
        self._places = np.empty(order.shape, np.min_scalar_type(len(vectors)))
        np.put_along_axis(self._places, order, np.arange(len(vectors))[None], axis=1)
        self.verified = 0

    def search(
        self, queries: np.ndarray, excluded_ranges: np.ndarray, k: int
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return the row indices and exact inner products of the top ``k`` matches found per query.

        Uses virtual rehashing: windows widen over the same sorted arrays until ``k`` verified
        vectors lie within the radius. ``excluded_ranges`` holds one row range to skip per query.
        """
        query_points = _normalize_and_pad(queries)
        radii = np.full(len(queries), self._first_radius(k))
        results = [None] * len(queries)
        pending = list(range(len(queries)))
        batch_size = max(1, _MAX_COUNTERS_PER_BATCH // len(self._vectors))
        while pending:
            batch, pending[-batch_size:] = pending[-batch_size:], []
            candidate_masks = (
                self._collisions(query_points[batch], radii[batch]) >= self._threshold
            )
            for query_idx, candidate_mask in zip(batch, candidate_masks, strict=True):
                candidate_mask[slice(*excluded_ranges[query_idx])] = False
                rows, _ = results[query_idx] = self._verify(
                    queries[query_idx], candidate_mask, k
                )
                kth_distance = math.inf
                if len(rows) == k:
                    kth_distance = np.linalg.norm(
                        self._points[rows[-1]] - query_points[query_idx]
                    )
                if radii[query_idx] < min(kth_distance, _DIAMETER):
                    radii[query_idx] = min(
                        kth_distance, radii[query_idx] * RADIUS_GROWTH
                    )
                    pending.append(query_idx)
        return results

    def _first_radius(self, k: int) -> float:
        samples = _normalize_and_pad(
            self._vectors[:: math.ceil(len(self._vectors) / PILOT_VECTORS)]
        )
        similarity = np.sort(samples @ self._points.T, axis=1)[
            :, -min(k + 1, len(self._vectors))
        ]
        return max(
            math.sqrt(max(2 - 2 * np.quantile(similarity, 0.1), 0)), _SMALLEST_RADIUS
        )

    def _collisions(self, query_points: np.ndarray, radii: np.ndarray) -> np.ndarray:
        """For each query and vector, count the query's windows that contain the vector."""
        half_widths = np.where(radii < _DIAMETER, WINDOW_RADII * radii, np.inf)
        projected = (query_points @ self._lines).T
        windows = np.stack([projected - half_widths, projected + half_widths], axis=1)
        shape = len(query_points), len(self._vectors)
        counts = np.zeros(shape, np.min_scalar_type(len(windows)))
        offsets = np.empty(shape, self._places.dtype)
        in_window = np.empty(shape, bool)
        for values, ranks, bounds in zip(
            self._sorted, self._places, windows, strict=True
        ):
            start, stop = values.searchsorted(bounds).astype(ranks.dtype)[:, :, None]
            # Unsigned subtraction wraps around, so ranks before the window also fail this check.
            np.less(np.subtract(ranks, start, out=offsets), stop - start, out=in_window)
            counts += in_window.view(np.uint8)
        return counts

    def _verify(
        self, query: np.ndarray, candidate_mask: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        rows = np.flatnonzero(candidate_mask)
        self.verified += len(rows)
        # Unlike a matrix product, this sums each row in the same order, so equal vectors tie exactly.
        scores = (self._vectors[rows] * query).sum(axis=1)
        top_k = np.argsort(-scores, kind="stable")[:k]
        return rows[top_k], scores[top_k]


def _normalize_and_pad(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return np.pad(
        scaled / np.linalg.norm(scaled, axis=1, keepdims=True), [(0, 0), (0, 1)]
    )

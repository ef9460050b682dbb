"""Executor-side Arrow functions that reduce tiles of large-team cohorts to sums or top partners."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Maximum large teams per matrix product. Bounds memory regardless of how many a cohort belongs to.
CROWDS_PER_PRODUCT = 4096


def reach_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each entry's partial sum of ``total`` over entries that share a large team with it.

    A pair occurs once per shared team, so it is weighted by ``1 / overlap`` to avoid overcounting.
    """
    for batch in batches:
        for left, right, overlap in _iter_tile_overlaps(batch):
            partial_sums = (1 / overlap) @ right.field("total").to_numpy()
            keys = {name: left.field(name) for name in ("cohort", "topic")}
            yield pa.record_batch({**keys, "reach": partial_sums})


def label_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial counts of inventor pairs that share a large team, for each pair of labels.

    Each entry represents ``holders`` inventors. Pairs are weighted as in :func:`reach_sums`.
    """

    def encode_labels(entries: pa.StructArray) -> tuple[pa.Array, np.ndarray]:
        encoded = entries.field("label").dictionary_encode()
        counts = np.zeros((len(encoded.dictionary), len(entries)))
        counts[encoded.indices.to_numpy(), np.arange(len(entries))] = entries.field(
            "holders"
        )
        return encoded.dictionary, counts

    for batch in batches:
        for left, right, overlap in _iter_tile_overlaps(batch):
            (labels, counts), (other_labels, other_counts) = encode_labels(
                left
            ), encode_labels(right)
            links = counts @ (1 / overlap) @ other_counts.T
            row_indices, col_indices = np.indices(links.shape).reshape(2, -1)
            keys = {
                "label": labels.take(row_indices),
                "other": other_labels.take(col_indices),
            }
            yield pa.record_batch({**keys, "value": links.ravel()})


def closest_partners(
    batches: Iterator[pa.RecordBatch], k: int
) -> Iterator[pa.RecordBatch]:
    """Yield each cohort's top ``k`` partners per tile from ``lowest``, by shared large teams."""
    for batch in batches:
        for left, right, overlap in _iter_tile_overlaps(batch):
            partners = right.field("lowest").flatten()
            parent_indices = np.repeat(
                np.arange(len(right)), right.field("lowest").value_lengths()
            )
            id_order = np.argsort(partners.to_numpy(zero_copy_only=False))
            joint_counts = overlap[:, parent_indices[id_order]].astype(np.int64)
            top_k = np.argsort(-joint_counts, axis=1, kind="stable")[:, :k]
            yield pa.record_batch(
                {
                    "cohort": left.field("cohort").take(
                        np.indices(top_k.shape)[0].ravel()
                    ),
                    "partner_id": partners.take(id_order[top_k].ravel()),
                    "joint_patents": np.take_along_axis(
                        joint_counts, top_k, axis=1
                    ).ravel(),
                }
            )


def _iter_tile_overlaps(
    batch: pa.RecordBatch,
) -> Iterator[tuple[pa.Array, pa.Array, np.ndarray]]:
    """Yield both sides of each tile and the matrix of shared large-team counts between them.

    Off-diagonal tiles are yielded in both directions.
    """
    for left, right, is_diagonal in zip(*batch.columns, strict=True):
        left, right = left.values, left.values if is_diagonal.as_py() else right.values
        if len(left) and len(right):
            overlap = _count_shared_large_teams(
                left.field("crowds"), right.field("crowds")
            )
            yield left, right, overlap
            if not is_diagonal.as_py():
                yield right, left, overlap.T


def _count_shared_large_teams(left: pa.ListArray, right: pa.ListArray) -> np.ndarray:
    def build_incidence(team_lists: pa.ListArray, columns: np.ndarray) -> np.ndarray:
        team_ids = team_lists.flatten().to_numpy()
        row_indices = np.repeat(np.arange(len(team_lists)), team_lists.value_lengths())
        mask = np.isin(team_ids, columns)
        matrix = np.zeros((len(team_lists), len(columns)))
        matrix[row_indices[mask], columns.searchsorted(team_ids[mask])] = 1
        return matrix

    shared_ids = np.intersect1d(left.flatten().to_numpy(), right.flatten().to_numpy())
    chunks = np.split(
        shared_ids, range(CROWDS_PER_PRODUCT, len(shared_ids), CROWDS_PER_PRODUCT)
    )
    return sum(
        build_incidence(left, chunk) @ build_incidence(right, chunk).T
        for chunk in chunks
    )

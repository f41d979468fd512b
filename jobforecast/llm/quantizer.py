"""Inverted file with product-quantized residuals (IVF-PQ; Jégou, Douze and Schmid, 2011).

The quantizer is fitted once on a bounded sample and then applied inside tasks. A poor fit slows
the search but does not reduce recall, because probes and candidates follow from distance bounds.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from jobforecast.llm.arrays import flat_values, concat_ranges, parent_row_indices

SUBSPACE_DIMENSIONS = 4
CODEWORDS = 16

_KMEANS_ITERATIONS = 8
_ROWS_PER_CHUNK = 1024
_ROUNDING_TOLERANCE = 1e-4


def rescale_vectors(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Scale flattened non-zero vectors by powers of two to avoid overflow or underflow on squaring."""
    _, exponents = np.frexp(np.maximum.reduceat(np.abs(values), offsets[:-1]))
    return np.ldexp(values.astype(np.float64), np.repeat(-exponents, np.diff(offsets)))


def normalize_and_resize(
    vectors: pa.Array | pa.ChunkedArray, dimensions: int
) -> np.ndarray:
    """L2-normalize vectors, then truncate or zero-pad them to ``dimensions``.

    Resizing never increases the distance between two vectors.
    """
    values, offsets = flat_values(vectors)
    values = rescale_vectors(values, offsets)
    lengths = np.diff(offsets)
    values /= np.repeat(np.sqrt(np.add.reduceat(values**2, offsets[:-1])), lengths)
    rows = parent_row_indices(lengths)
    columns = concat_ranges(0, lengths)
    points = np.zeros((len(lengths), dimensions))
    in_bounds = columns < dimensions
    points[rows[in_bounds], columns[in_bounds]] = values[in_bounds]
    return points


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise squared Euclidean distances, batched over leading axes such as subspaces."""
    squared_norm_sums = (left**2).sum(-1)[..., :, None] + (right**2).sum(-1)[
        ..., None, :
    ]
    return np.maximum(squared_norm_sums - 2 * left @ right.swapaxes(-1, -2), 0)


def _find_nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    chunks = np.split(points, range(_ROWS_PER_CHUNK, len(points), _ROWS_PER_CHUNK))
    return np.concatenate(
        [squared_distances(chunk, centroids).argmin(axis=1) for chunk in chunks]
    )


def _fit_kmeans(points: np.ndarray, n_clusters: int) -> np.ndarray:
    """Run Lloyd's algorithm seeded with the first points. The input must be in random order."""
    centroids = points[:n_clusters].copy()
    for _ in range(_KMEANS_ITERATIONS):
        assignments = _find_nearest_centroids(points, centroids)
        sums = np.zeros_like(centroids)
        np.add.at(sums, assignments, points)
        cluster_sizes = np.bincount(assignments, minlength=len(centroids))[:, None]
        centroids = np.where(
            cluster_sizes > 0, sums / np.maximum(cluster_sizes, 1), centroids
        )
    return centroids


def _split_subspaces(points: np.ndarray) -> np.ndarray:
    return points.reshape(len(points), -1, SUBSPACE_DIMENSIONS).swapaxes(0, 1)


@dataclass(frozen=True)
class Quantizer:
    """An IVF-PQ quantizer with a centroid per inverted list and a codebook per residual subspace."""

    centres: np.ndarray
    codebooks: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, n_lists: int) -> "Quantizer":
        """Fit centroids and codebooks. The dimension must be a multiple of ``SUBSPACE_DIMENSIONS``."""
        centroids = _fit_kmeans(sample, n_lists)
        residuals = sample - centroids[_find_nearest_centroids(sample, centroids)]
        return cls(
            centroids,
            np.stack(
                [
                    _fit_kmeans(subspace, CODEWORDS)
                    for subspace in _split_subspaces(residuals)
                ]
            ),
        )

    def assign(
        self, points: np.ndarray, radius: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each point's inverted list id and a mask of the lists to probe, including its own.

        The hyperplane midway between two centroids separates their lists. If points on opposite
        sides are within ``radius`` of each other, at least one is within ``radius / 2`` of the
        hyperplane and probes the other's list.
        """
        distances = squared_distances(points, self.centres)
        list_ids = distances.argmin(axis=1)
        centroid_distances = np.sqrt(
            squared_distances(self.centres[list_ids], self.centres)
        )
        return (
            list_ids,
            distances - distances.min(axis=1, keepdims=True)
            <= radius * centroid_distances + _ROUNDING_TOLERANCE,
        )

    def encode(
        self, points: np.ndarray, list_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the PQ codes of the residuals and each point's reconstruction error."""
        distances = squared_distances(
            _split_subspaces(points - self.centres[list_ids]), self.codebooks
        )
        return distances.argmin(axis=2).T.astype(np.uint8), np.sqrt(
            distances.min(axis=2).sum(0)
        )

    def shortlist(
        self,
        queries: np.ndarray,
        list_id: int,
        codes: np.ndarray,
        errors: np.ndarray,
        radius: float,
    ) -> np.ndarray:
        """Return a mask of the list's members (rows) that may be within ``radius`` of each query.

        The distance from a query to a quantized member is computed by summing table lookups, and
        differs from the true distance by at most the member's reconstruction error.
        """
        lookup_tables = squared_distances(
            self.codebooks, _split_subspaces(queries - self.centres[list_id])
        )
        distances = np.zeros((len(codes), len(queries)), np.float32)
        for table, subspace_codes in zip(
            lookup_tables.astype(np.float32), codes.T, strict=True
        ):
            distances += table[subspace_codes]
        return distances <= ((radius + errors) ** 2 + _ROUNDING_TOLERANCE)[:, None]

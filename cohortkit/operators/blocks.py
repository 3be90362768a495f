"""NumPy routines for distances and cluster statistics, run by each task on one Arrow batch of points."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from cohortkit.runtime import pickle_module_by_value

pickle_module_by_value(__name__)

# Relative tolerance for treating distances as tied, so that floating-point error never decides a label.
TIE_TOLERANCE = 1e-12

_CENTRES_PER_STEP = 32


class DenseBlock(NamedTuple):
    """A batch of ``array<double>`` points, stored as a matrix of shape ``(n_features, n_points)``."""

    by_feature: np.ndarray

    @classmethod
    def from_arrow(cls, points: pa.Array) -> DenseBlock:
        values = points.flatten().to_numpy().reshape(len(points), -1)
        return cls(np.ascontiguousarray(values.T))

    @property
    def n_points(self) -> int:
        return self.by_feature.shape[1]

    def compacted(self) -> tuple[np.ndarray, DenseBlock]:
        """Return all dimension indices and the unchanged block, since dense points use every dimension."""
        return np.arange(len(self.by_feature)), self

    def within(self, dimensions: np.ndarray) -> DenseBlock:
        """Project onto another block's :meth:`compacted` dimensions, which is a no-op for dense points."""
        return self

    def scaled(self, factors: np.ndarray) -> DenseBlock:
        """Return a block with each point multiplied by its scale factor."""
        return DenseBlock(self.by_feature * factors)

    def point(self, index: int, n_dimensions: int) -> np.ndarray:
        return self.by_feature[:n_dimensions, index]

    def distances(self, centres: np.ndarray) -> np.ndarray:
        """Return squared Euclidean distances with shape ``(n_centres, n_points)``."""
        result = np.zeros((len(centres), self.n_points))
        for row, centre in zip(result, centres):
            for values, coordinate in zip(self.by_feature, centre):
                row += np.square(values - coordinate)
        return result

    def add_to(self, sums: np.ndarray, labels: np.ndarray) -> None:
        """Add each point to its cluster's row of ``sums``, in place."""
        for feature, values in enumerate(self.by_feature):
            sums[:, feature] += np.bincount(labels, values, len(sums))


class SparseBlock(NamedTuple):
    """A batch of points given as arrays of ``struct(term_index, weight)``, stored in coordinate (COO) format."""

    owners: np.ndarray
    indices: np.ndarray
    weights: np.ndarray
    squared_norms: np.ndarray

    @classmethod
    def from_arrow(cls, points: pa.Array) -> SparseBlock:
        return cls._from_entries(points.value_lengths(), *points.flatten().flatten())

    @classmethod
    def from_lists(cls, indices: pa.Array, weights: pa.Array) -> SparseBlock:
        """Build a block from one array of indices and one array of weights per point."""
        return cls._from_entries(
            indices.value_lengths(), indices.flatten(), weights.flatten()
        )

    @classmethod
    def _from_entries(
        cls, lengths: pa.Array, indices: pa.Array, weights: pa.Array
    ) -> SparseBlock:
        point_indices = np.repeat(np.arange(len(lengths)), lengths.to_numpy())
        values = weights.to_numpy()
        return cls(
            point_indices,
            indices.to_numpy(),
            values,
            np.bincount(point_indices, values * values, len(lengths)),
        )

    @property
    def n_points(self) -> int:
        return len(self.squared_norms)

    def compacted(self) -> tuple[np.ndarray, SparseBlock]:
        """Return the active dimensions and the block reindexed to those dimensions."""
        active_dimensions, indices = np.unique(self.indices, return_inverse=True)
        return active_dimensions, self._replace(indices=indices)

    def point(self, index: int, n_dimensions: int) -> np.ndarray:
        dense = np.zeros(n_dimensions)
        mask = self.owners == index
        dense[self.indices[mask]] = self.weights[mask]
        return dense

    def within(self, dimensions: np.ndarray) -> SparseBlock:
        """Project onto another block's :meth:`compacted` dimensions, keeping the full norms for distances."""
        mask = np.isin(self.indices, dimensions)
        indices = np.searchsorted(dimensions, self.indices[mask])
        return SparseBlock(
            self.owners[mask], indices, self.weights[mask], self.squared_norms
        )

    def scaled(self, factors: np.ndarray) -> SparseBlock:
        """Return a block with each point multiplied by its scale factor."""
        return self._replace(
            weights=self.weights * factors[self.owners],
            squared_norms=self.squared_norms * factors**2,
        )

    def distances(self, centres: np.ndarray) -> np.ndarray:
        """Return squared Euclidean distances with shape ``(n_centres, n_points)``."""
        starts = np.flatnonzero(np.diff(self.owners, prepend=-1))
        nonempty_points = self.owners[starts]
        dot_products = np.zeros((len(centres), self.n_points))
        for row, centre in zip(dot_products, centres):
            row[nonempty_points] = np.add.reduceat(
                centre.take(self.indices) * self.weights, starts
            )
        squared_norm_sums = (
            self.squared_norms + np.einsum("ij,ij->i", centres, centres)[:, None]
        )
        result = squared_norm_sums - 2 * dot_products
        return np.where(result > TIE_TOLERANCE * squared_norm_sums, result, 0)

    def add_to(self, sums: np.ndarray, labels: np.ndarray) -> None:
        """Add each point to its cluster's row of ``sums``, in place."""
        np.add.at(
            sums.reshape(-1),
            labels[self.owners] * sums.shape[1] + self.indices,
            self.weights,
        )


Block = DenseBlock | SparseBlock


class PackedCentres(NamedTuple):
    """Centres in compressed sparse column (CSC) format for broadcast, as most terms occur in only one cluster."""

    starts: np.ndarray
    clusters: np.ndarray
    coordinates: np.ndarray
    squared_norms: np.ndarray

    @classmethod
    def of(cls, centres: np.ndarray) -> PackedCentres:
        dimensions, clusters = np.nonzero(centres.T)
        starts = np.searchsorted(dimensions, np.arange(centres.shape[1] + 1)).astype(
            np.int32
        )
        cluster_ids = clusters.astype(np.min_scalar_type(len(centres)))
        return cls(
            starts,
            cluster_ids,
            centres[clusters, dimensions],
            np.einsum("ij,ij->i", centres, centres),
        )

    def within(self, dimensions: np.ndarray) -> np.ndarray:
        """Return dense centres in a block's ``compacted`` dimensions, plus one column for the residual norm."""
        starts = self.starts[dimensions]
        lengths = self.starts[dimensions + 1] - starts
        columns = np.repeat(np.arange(len(dimensions)), lengths)
        entry_indices = (
            np.arange(len(columns)) + (starts + lengths - np.cumsum(lengths))[columns]
        )
        centres = np.zeros((len(self.squared_norms), len(dimensions) + 1))
        centres[self.clusters[entry_indices], columns] = self.coordinates[entry_indices]
        centres[:, -1] = np.sqrt(
            np.maximum(self.squared_norms - np.einsum("ij,ij->i", centres, centres), 0)
        )
        return centres


def find_nearest_centre(
    block: Block, centres: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's nearest centre index and squared distance. Ties go to the lowest index."""
    distances = block.distances(centres)
    min_distances = distances.min(axis=0)
    return (distances <= min_distances * (1 + TIE_TOLERANCE)).argmax(
        axis=0
    ), min_distances


def find_nearest_point(
    block: Block, candidates: Block
) -> tuple[np.ndarray, np.ndarray]:
    """Run :func:`find_nearest_centre` with ``candidates`` as the centres, densifying one small batch at a time."""
    dimensions, candidates = candidates.compacted()
    block = block.within(dimensions)
    labels = np.zeros(block.n_points, np.int64)
    min_distances = np.full(block.n_points, np.inf)
    for start in range(0, candidates.n_points, _CENTRES_PER_STEP):
        batch = range(start, min(start + _CENTRES_PER_STEP, candidates.n_points))
        batch_labels, distances = find_nearest_centre(
            block, np.array([candidates.point(i, len(dimensions)) for i in batch])
        )
        is_closer = distances * (1 + TIE_TOLERANCE) < min_distances
        labels[is_closer], min_distances[is_closer] = (
            start + batch_labels[is_closer],
            distances[is_closer],
        )
    return labels, min_distances


def sum_silhouettes(
    block: Block,
    labels: np.ndarray,
    sizes: np.ndarray,
    means: np.ndarray,
    variances: np.ndarray,
) -> float:
    """Sum the points' silhouette coefficients, using squared Euclidean distance.

    A point's mean squared distance to a cluster's members is its squared distance to their mean
    plus their variance, so no pairwise distances are needed.
    """
    mean_distances = block.distances(means) + variances[:, None]
    mean_distances[sizes == 0] = np.inf
    assigned_index = (labels, np.arange(block.n_points))
    cluster_size = sizes[labels]
    intra_cluster = (
        mean_distances[assigned_index] * cluster_size / np.maximum(cluster_size - 1, 1)
    )
    mean_distances[assigned_index] = np.inf
    inter_cluster = mean_distances.min(axis=0)
    mask = (cluster_size > 1) & (intra_cluster != inter_cluster)
    return float(
        np.sum(
            (inter_cluster - intra_cluster)[mask]
            / np.maximum(intra_cluster, inter_cluster)[mask]
        )
    )

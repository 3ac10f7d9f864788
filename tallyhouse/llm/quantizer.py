"""Inverted file index with product quantization (IVF-PQ) for unit vectors (Jégou, Douze and Schmid, 2011)."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import product

import numpy as np

# With fewer training vectors per inverted list, the centroids overfit the training sample.
VECTORS_PER_LIST = 40

_DIMENSIONS_PER_CODE = 8
_CODEBOOK_SIZE = 256
_CODEBOOK_SAMPLE = 32 * _CODEBOOK_SIZE
_CALIBRATION_PAIRS = 4096
_KMEANS_STEPS = 6
_MAX_CELLS_PER_BATCH = 2**21

# Maps centroids to the sum of the training vectors in each list, with the vector count as the last column.
ListTotals = Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class Quantizer:
    """Assigns each vector to an inverted list by cosine similarity and encodes its residual in one byte per subspace.

    A query probes every list whose boundary with the query's assigned list is within the radius ``reach``. A query far
    from any boundary therefore probes few lists, while one in a dense cluster with many centroids probes all of them.
    """

    centroids: np.ndarray
    codebooks: np.ndarray
    reach: float = 0.0

    @classmethod
    def fit(
        cls,
        sample: np.ndarray,
        list_count: int,
        compute_totals: ListTotals | None = None,
    ) -> Quantizer:
        """Train on randomly ordered unit vectors. If given, ``compute_totals`` drives the centroid updates instead."""
        sample = sample.astype(np.float32)
        centroids = _kmeans(
            sample[:list_count],
            compute_totals or (lambda centres: compute_list_totals(sample, centres)),
        )
        codebook_sample = sample[-_CODEBOOK_SAMPLE:]
        subspaces = _split_subspaces(
            codebook_sample
            - centroids[_argmax_inner_product(codebook_sample, _directions(centroids))]
        )
        return cls(
            centroids, np.stack([_train_codebook(subspace) for subspace in subspaces])
        )

    @classmethod
    def untrained(cls, dim: int) -> Quantizer:
        """Create a quantizer with a single list, so search is exhaustive, that encodes the sign of each component."""
        signs = np.array(
            list(product((-1, 1), repeat=_DIMENSIONS_PER_CODE)), np.float32
        ) / math.sqrt(dim)
        subspace_count = math.ceil(dim / _DIMENSIONS_PER_CODE)
        return cls(
            np.zeros((1, dim), np.float32),
            np.broadcast_to(signs, (subspace_count, *signs.shape)),
        )

    def calibrated(
        self, held_out: np.ndarray, threshold: float, recall: float
    ) -> Quantizer:
        """Return a copy whose ``reach`` achieves ``recall`` for pairs at cosine ``threshold``, in any direction.

        ``held_out`` must not overlap the training data, because training vectors are biased away from list boundaries.
        """
        if recall >= 1 or len(self.centroids) == 1:
            return replace(self, reach=math.sqrt(2 - 2 * threshold))
        probe_radius = 0.0
        for pair in _generate_pairs_at_cosine(held_out, threshold):
            left, right = (
                self._directions[_argmax_inner_product(vectors, self._directions)]
                for vectors in pair
            )
            boundary_normals = _directions(left - right)
            boundary_distances = np.concatenate(
                [abs(np.vecdot(vectors, boundary_normals)) for vectors in pair]
            )
            probe_radius = max(
                probe_radius,
                float(np.quantile(boundary_distances, recall, method="higher")),
            )
        return replace(self, reach=probe_radius)

    def assign(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's list id and a boolean mask of the lists to probe."""
        cosines = vectors.astype(np.float32) @ self._directions.T
        list_ids = cosines.argmax(axis=1)
        centroid_distances = np.sqrt(
            (2.00001 - 2 * self._directions[list_ids] @ self._directions.T).clip(min=0)
        )
        return (
            list_ids,
            cosines.max(axis=1, keepdims=True) - cosines
            <= self.reach * centroid_distances + 1e-5,
        )

    def encode(
        self, vectors: np.ndarray, list_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the PQ codes of the residuals and each vector's reconstruction error."""
        subspaces = _split_subspaces(vectors - self.centroids[list_ids])
        codes = [
            _find_nearest_centroids(subspace, codebook)
            for subspace, codebook in zip(subspaces, self.codebooks)
        ]
        squared_errors = sum(
            _squared_norms(subspace - codebook[code])
            for subspace, codebook, code in zip(subspaces, self.codebooks, codes)
        )
        return np.stack(codes, axis=1).astype(np.uint8), np.sqrt(squared_errors)

    def squared_distances(
        self, queries: np.ndarray, list_id: int, codes: np.ndarray
    ) -> np.ndarray:
        """Compute squared distances from a list's encoded vectors to each query, using a lookup table per subspace."""
        residuals = queries.astype(np.float32) - self.centroids[list_id]
        distances = np.tile(_squared_norms(residuals), (len(codes), 1))
        for subspace, codebook, code in zip(
            _split_subspaces(residuals), self.codebooks, codes.T
        ):
            unique_codes, inverse_indices = np.unique(code, return_inverse=True)
            lookup_table = (-2 * codebook[unique_codes]) @ subspace.T
            lookup_table += _squared_norms(codebook[unique_codes])[:, None]
            distances += lookup_table[inverse_indices]
        return distances

    @cached_property
    def _directions(self) -> np.ndarray:
        return _directions(self.centroids)


def compute_list_totals(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Sum the vectors in each inverted list, with the vector count as the last column."""
    return _totals(
        vectors, _argmax_inner_product(vectors, _directions(centroids)), len(centroids)
    )


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize each row without overflow or underflow. Rows must be nonzero."""
    return _directions(vectors / np.abs(vectors).max(axis=1, keepdims=True))


def _directions(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.sqrt(_squared_norms(vectors)).clip(min=1e-20)[:, None]


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors)


def _split_subspaces(vectors: np.ndarray) -> list[np.ndarray]:
    """Split vectors into equal-width subspaces, zero-padding the last one."""
    padded = np.pad(
        vectors.astype(np.float32, copy=False),
        [(0, 0), (0, -vectors.shape[1] % _DIMENSIONS_PER_CODE)],
    )
    return np.split(padded, padded.shape[1] // _DIMENSIONS_PER_CODE, axis=1)


def _argmax_inner_product(
    vectors: np.ndarray, centroids: np.ndarray, penalties: np.ndarray | int = 0
) -> np.ndarray:
    """For each vector, return the index of the centroid that maximizes the inner product minus its penalty."""
    batch_size = max(_MAX_CELLS_PER_BATCH // len(centroids), 1)
    batches = np.split(
        vectors.astype(np.float32, copy=False),
        range(batch_size, len(vectors), batch_size),
    )
    return np.concatenate(
        [(batch @ centroids.T - penalties).argmax(axis=1) for batch in batches]
    )


def _find_nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return _argmax_inner_product(vectors, centroids, _squared_norms(centroids) / 2)


def _totals(
    vectors: np.ndarray, cluster_ids: np.ndarray, cluster_count: int
) -> np.ndarray:
    totals = np.zeros((cluster_count, vectors.shape[1] + 1))
    unique_ids, sizes = np.unique(cluster_ids, return_counts=True)
    totals[unique_ids, :-1] = np.add.reduceat(
        vectors[np.argsort(cluster_ids, kind="stable")], np.cumsum(sizes) - sizes
    )
    totals[unique_ids, -1] = sizes
    return totals


def _kmeans(initial_centroids: np.ndarray, compute_totals: ListTotals) -> np.ndarray:
    centroids = initial_centroids.copy()
    for _ in range(_KMEANS_STEPS):
        totals = compute_totals(centroids)
        non_empty = totals[:, -1] > 0
        centroids[non_empty] = totals[non_empty, :-1] / totals[non_empty, -1:]
    return centroids


def _train_codebook(subspace: np.ndarray) -> np.ndarray:
    return _kmeans(
        subspace[:_CODEBOOK_SIZE],
        lambda codebook: _totals(
            subspace, _find_nearest_centroids(subspace, codebook), len(codebook)
        ),
    )


def _generate_pairs_at_cosine(
    vectors: np.ndarray, cosine: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield pairs at the given cosine by rotating vectors towards noise, a random vector and a nearest neighbour."""
    rng = np.random.default_rng(0)
    anchors, candidates = np.array_split(vectors.astype(np.float32), 2)
    left = rng.choice(anchors, min(_CALIBRATION_PAIRS, 8 * len(anchors)))
    noise = rng.standard_normal(left.shape, np.float32)
    for target in (
        noise,
        rng.choice(candidates, len(left)),
        candidates[_argmax_inner_product(left, candidates)],
    ):
        target = target + 1e-4 * noise
        orthogonal = _directions(target - np.vecdot(target, left)[:, None] * left)
        yield left, cosine * left + math.sqrt(1 - cosine**2) * orthogonal

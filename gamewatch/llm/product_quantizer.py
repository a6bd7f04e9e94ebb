"""IVF-PQ: an inverted file with product-quantised residuals (Jégou, Douze and Schmid, 2011).

Input vectors are L2-normalised, so their inner product equals their cosine similarity.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

SUBSPACES = 16
CODEWORDS = 64

_LLOYD_STEPS = 8
_ROWS_PER_STEP = 2048
_CALIBRATION_PAIRS = 4096


class EncodedVectors(NamedTuple):
    """Each vector's inverted list id, residual PQ codes, and quantisation error (L2 norm)."""

    lists: np.ndarray
    codes: np.ndarray
    errors: np.ndarray


@dataclass(frozen=True)
class ProductQuantizer:
    """An IVF-PQ model with one centroid per inverted list and one codebook per subspace.

    A query probes every list whose centroid similarity is within ``margin`` of the best match.
    """

    centroids: np.ndarray
    codebooks: np.ndarray
    margin: float

    def encode(self, vectors: np.ndarray) -> EncodedVectors:
        """Assign each vector to an inverted list and quantise its residual."""
        list_ids = _nearest_centroids(vectors, self.centroids)
        subvectors = _split_subspaces(vectors - self.centroids[list_ids])
        codes = np.array(list(map(_nearest_centroids, subvectors, self.codebooks)))
        errors = subvectors - np.take_along_axis(
            self.codebooks, codes[:, :, None], axis=1
        )
        return EncodedVectors(
            list_ids, codes.T.astype(np.uint8), np.sqrt((errors**2).sum(axis=(0, 2)))
        )

    def probes(self, queries: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the inverted lists (columns) to probe for each query (rows)."""
        cosines = queries @ self.centroids.T
        return cosines >= cosines.max(axis=1, keepdims=True) - self.margin

    def estimates(
        self, queries: np.ndarray, list_id: int, codes: np.ndarray
    ) -> np.ndarray:
        """Estimate the cosine similarity of a list's encoded vectors (rows) to each query.

        Uses lookup tables computed from the unquantised queries.
        """
        lookup_tables = self.codebooks @ _split_subspaces(queries).transpose(0, 2, 1)
        cosines = np.tile(queries @ self.centroids[list_id], (len(codes), 1))
        for table, subspace_codes in zip(lookup_tables, codes.T, strict=True):
            cosines += table[subspace_codes]
        return cosines


def padded_width(dimensions: int) -> int:
    """Round ``dimensions`` up to a multiple of ``SUBSPACES``."""
    return -(-dimensions // SUBSPACES) * SUBSPACES


def fit_quantizer(
    sample: np.ndarray, n_lists: int, threshold: float, recall: float, seed: int
) -> ProductQuantizer:
    """Fit on ``sample`` and calibrate the probe margin to achieve ``recall`` at ``threshold``."""
    rng = np.random.default_rng(seed)
    centroids = _l2_normalize(_kmeans(sample, n_lists, rng))
    residuals = sample - centroids[_nearest_centroids(sample, centroids)]
    codebooks = np.array(
        [
            _kmeans(subvectors, CODEWORDS, rng)
            for subvectors in _split_subspaces(residuals)
        ]
    )

    # Place synthetic neighbours exactly at the threshold, along directions in which the data vary.
    queries, sample_a, sample_b = sample[
        rng.integers(len(sample), size=(3, _CALIBRATION_PAIRS))
    ]
    directions = sample_a - sample_b + rng.normal(scale=1e-3, size=queries.shape)
    directions = _l2_normalize(
        directions - queries * (directions * queries).sum(axis=1, keepdims=True)
    )
    neighbours = threshold * queries + np.sqrt(1 - threshold**2) * directions
    centroid_diffs = (
        centroids[_nearest_centroids(queries, centroids)]
        - centroids[_nearest_centroids(neighbours, centroids)]
    )
    margin = np.quantile((queries * centroid_diffs).sum(axis=1), recall)
    return ProductQuantizer(centroids, codebooks, float(margin) + 1e-4)


def _split_subspaces(vectors: np.ndarray) -> np.ndarray:
    return vectors.reshape(len(vectors), SUBSPACES, -1).transpose(1, 0, 2).copy()


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-30)


def _nearest_centroids(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    half_sq_norms = (centres**2).sum(axis=1) / 2
    chunks = np.split(vectors, range(_ROWS_PER_STEP, len(vectors), _ROWS_PER_STEP))
    return np.concatenate(
        [(chunk @ centres.T - half_sq_norms).argmax(axis=1) for chunk in chunks]
    )


def _kmeans(
    vectors: np.ndarray, n_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    centroids = vectors[rng.permutation(len(vectors))[:n_clusters]]
    for _ in range(_LLOYD_STEPS):
        labels = _nearest_centroids(vectors, centroids)
        sizes = np.bincount(labels, minlength=len(centroids))
        sums = np.column_stack(
            [np.bincount(labels, column, len(centroids)) for column in vectors.T]
        )
        centroids[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centroids

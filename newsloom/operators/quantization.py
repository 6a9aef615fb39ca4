"""Product quantisation of unit vectors within coarse cells (IVF-PQ; Jégou, Douze and Schmid, 2011)."""

from __future__ import annotations

import io
import math
from dataclasses import dataclass

import numpy as np

from newsloom.functions.vectors import normalize_rows

# Maximum number of training vectors for the quantiser. This also bounds the number of cells.
SAMPLE_SIZE = 1 << 16

_MIN_SAMPLES_PER_CELL = 16
_SUBVECTOR_DIM = 2
_CODEBOOK_SAMPLE_SIZE = 1 << 13
_MATMUL_BATCH_ROWS = 1024
_KMEANS_ITERATIONS = 6


@dataclass(frozen=True)
class Quantizer:
    """Coarse centroids (`centres`) and a residual codebook of up to 256 entries per 2-D subspace (`offsets`)."""

    centres: np.ndarray
    offsets: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, num_vectors: int) -> Quantizer:
        """Fit on a shuffled sample drawn from a dataset of `num_vectors` unit vectors."""
        centres = _fit_kmeans(
            sample,
            min(
                math.ceil(4 * math.sqrt(num_vectors)),
                math.ceil(len(sample) / _MIN_SAMPLES_PER_CELL),
            ),
        )
        codebook_sample = sample[:_CODEBOOK_SAMPLE_SIZE]
        return cls(
            centres,
            np.stack(
                [
                    _fit_kmeans(subvectors, 256)
                    for subvectors in _split_subvectors(
                        codebook_sample
                        - centres[_nearest_centroids(codebook_sample, centres)]
                    )
                ]
            ),
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> Quantizer:
        """Deserialize the output of `to_bytes`."""
        return cls(**np.load(io.BytesIO(data)))

    def to_bytes(self) -> bytes:
        """Serialize both arrays in NumPy's `.npz` format."""
        np.savez(buffer := io.BytesIO(), centres=self.centres, offsets=self.offsets)
        return buffer.getvalue()

    def encode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the cell id and PQ code (one byte per subvector) of each unit vector."""
        cells = _nearest_centroids(vectors, self.centres)
        codes = map(
            _nearest_centroids,
            _split_subvectors(vectors - self.centres[cells]),
            self.offsets,
        )
        return cells, np.column_stack(list(codes)).astype(np.uint8)

    def decode(self, cells: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """Reconstruct approximate unit vectors from their cell ids and PQ codes."""
        residuals = self.offsets[np.arange(len(self.offsets)), codes].reshape(
            len(codes), -1
        )
        return normalize_rows(
            self.centres[cells].astype(float) + residuals[:, : self.centres.shape[1]]
        )

    def cells_by_nearness(self, vectors: np.ndarray) -> np.ndarray:
        """Return all cell ids for each unit vector, sorted by ascending centroid distance."""
        return np.argsort(
            -_centroid_scores(vectors, self.centres), axis=1, kind="stable"
        )


def _split_subvectors(vectors: np.ndarray) -> np.ndarray:
    padded = np.pad(vectors, [(0, 0), (0, -vectors.shape[1] % _SUBVECTOR_DIM)])
    return padded.reshape(len(vectors), -1, _SUBVECTOR_DIM).swapaxes(0, 1)


def _centroid_scores(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return vectors.astype(np.float32) @ centres.T - (centres**2).sum(axis=1) / 2


def _nearest_centroids(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    batches = np.array_split(vectors, len(vectors) // _MATMUL_BATCH_ROWS + 1)
    return np.concatenate(
        [_centroid_scores(batch, centres).argmax(axis=1) for batch in batches]
    )


def _fit_kmeans(vectors: np.ndarray, num_clusters: int) -> np.ndarray:
    centres = vectors[:num_clusters].astype(np.float32)
    for _ in range(_KMEANS_ITERATIONS):
        labels = _nearest_centroids(vectors, centres)
        cluster_sizes = np.bincount(labels, minlength=len(centres))
        cluster_sums = np.column_stack(
            [np.bincount(labels, dim_values, len(centres)) for dim_values in vectors.T]
        )
        centres[cluster_sizes > 0] = (
            cluster_sums[cluster_sizes > 0] / cluster_sizes[cluster_sizes > 0, None]
        )
    return centres

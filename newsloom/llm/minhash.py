"""Word shingling, MinHash LSH banding and exact Jaccard similarity within a single task."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from newsloom.llm import arrays
from newsloom.llm.words import TokenizedTexts, mix64

_MAX_MATRIX_CELLS = 4 << 20


@dataclass(frozen=True)
class LshBanding:
    """LSH parameters. Two texts are a candidate pair if all `rows` MinHash values match in any of the `bands`."""

    bands: int
    rows: int

    @classmethod
    def for_recall(
        cls, threshold: float, recall: float, max_hashes: int = 256
    ) -> LshBanding:
        """Choose the most selective banding that achieves `recall` for pairs exactly at the similarity threshold."""
        if not (0 < threshold <= 1 and 0 < recall < 1):
            raise ValueError(
                "the threshold must lie in (0, 1] and the recall in (0, 1)"
            )
        for rows in range(max_hashes, 0, -1):
            for bands in range(1, max_hashes // rows + 1):
                if cls(bands, rows).recall(threshold) >= recall:
                    return cls(bands, rows)
        return cls(math.ceil(math.log1p(-recall) / math.log1p(-threshold)), 1)

    def recall(self, similarity: float) -> float:
        """Return the probability that a pair with the given similarity collides in at least one band."""
        return 1 - (1 - similarity**self.rows) ** self.bands

    def hashes(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute one hash per text and band. Every text must have at least one shingle."""
        seeds = mix64(
            np.arange(1, self.bands * self.rows + 1, dtype=np.uint64)
        ).reshape(self.bands, self.rows)
        # Shingles are already hashed, so multiplying by an odd number is a sufficient permutation.
        values = shingles.astype(np.uint32) | 1
        permuted = np.empty_like(values)
        min_hashes = np.empty((self.bands, len(offsets) - 1), np.uint32)
        band_hashes = seeds[:, :1]
        for multipliers in (seeds.T | 1).astype(np.uint32):
            for band, multiplier in enumerate(multipliers):
                np.minimum.reduceat(
                    np.multiply(values, multiplier, out=permuted),
                    offsets[:-1],
                    out=min_hashes[band],
                )
            band_hashes = mix64(band_hashes + min_hashes)
        return band_hashes.T.copy().view(np.int64)


def hash_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash every shingle of `width` lowercased words, in order. Shorter texts, even empty ones, yield one shingle."""
    words = TokenizedTexts.of(pc.utf8_lower(texts))
    offsets = arrays.sizes_to_offsets(np.maximum(words.counts - width + 1, 1))
    is_short = words.counts < width
    shingles = np.empty(offsets[-1], np.uint64)
    is_full_width = np.ones(offsets[-1], bool)
    is_full_width[offsets[:-1][is_short]] = False
    shingles[is_full_width] = words.fingerprints(words.window_starts(width), width)
    for word_count in np.unique(words.counts[is_short]):
        text_indices = np.flatnonzero(words.counts == word_count)
        shingles[offsets[text_indices]] = words.fingerprints(
            words.bounds[text_indices], word_count
        )
    return shingles, offsets


def compute_jaccard_matrix(
    shingles: np.ndarray, offsets: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute exact pairwise Jaccard similarities between the shingle sets indexed by `left` and `right`."""
    first_positions = arrays.find_positions(shingles, shingles)
    is_repeated = np.bincount(first_positions) > 1
    is_shared = is_repeated[first_positions]
    rows = arrays.offsets_to_row_ids(offsets)[is_shared]
    columns = (np.cumsum(is_repeated) - 1)[first_positions[is_shared]]
    set_sizes = np.diff(offsets)
    num_columns = int(is_repeated.sum())

    intersection_sizes = np.zeros((len(left), len(right)))
    chunk_size = max(_MAX_MATRIX_CELLS // len(set_sizes), 1)
    for start in range(0, num_columns, chunk_size):
        in_chunk = (columns >= start) & (columns < start + chunk_size)
        incidence = np.zeros(
            (len(set_sizes), min(chunk_size, num_columns - start)), np.float32
        )
        incidence[rows[in_chunk], columns[in_chunk] - start] = 1
        intersection_sizes += incidence[left] @ incidence[right].T
    return intersection_sizes / (
        set_sizes[left, None] + set_sizes[right] - intersection_sizes
    )

"""Vectors as array columns, and as NumPy matrices inside tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, array_max, array_min, lit, sqrt, transform


def is_nonzero(vector: Column | str) -> Column:
    """Tell whether a vector has a direction."""
    return (array_max(vector) != 0) | (array_min(vector) != 0)


def l2_normalize(vector: Column | str) -> Column:
    """Scale a non-zero vector to length 1."""

    def scaled(squares: Column) -> Column:
        return transform(vector, lambda value: value / sqrt(squares))

    return aggregate(
        vector, lit(0.0), lambda squares, value: squares + F.pow(value, 2), scaled
    )


def to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """View a non-empty Arrow column of equally long lists as a matrix of doubles."""
    whole = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    return (
        whole.flatten()
        .to_numpy(zero_copy_only=False)
        .astype(np.float64)
        .reshape(len(whole), -1)
    )


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    """Turn a matrix into an Arrow column with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale rows to length 1. A zero row stays zero, which makes its cosine with anything 0."""
    lengths = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(lengths > 0, lengths, 1)


def top_k_per_row(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Find the `k` highest scores of each row, ties to the left, as (columns, scores).

    `scores` is used up. Where a row has too few finite scores, the result has minus infinity.
    """
    rows = np.arange(len(scores))
    columns = np.empty((len(scores), k), np.int64)
    values = np.empty((len(scores), k))
    for place in range(k):
        best = columns[:, place] = scores.argmax(axis=1)
        values[:, place] = scores[rows, best]
        scores[rows, best] = -np.inf
    return columns, values


def hash_to_uniform(keys: np.ndarray, draw: int) -> np.ndarray:
    """Give each 64-bit key a number in (0, 1) that every task agrees on, by the SplitMix64 mixer."""
    mixed = keys.astype(np.uint64) + np.uint64((draw + 1) * 0x9E3779B97F4A7C15 % 2**64)
    mixed = (mixed ^ (mixed >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return ((mixed >> np.uint64(32)).astype(np.float64) + 0.5) / 2**32

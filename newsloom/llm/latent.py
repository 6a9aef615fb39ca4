"""Latent semantic analysis of passages, using TF-IDF vectors and a randomised SVD aggregated in Spark.

The vectors are first reduced to a few columns by a sparse random projection (Papadimitriou et al.,
1998). This bounds the basis size regardless of the vocabulary and spreads each rare term across all
components, whereas plain truncation would drop it entirely.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from newsloom.llm import arrays
from newsloom.llm.words import ALPHANUMERIC, TokenizedTexts, mix64
from newsloom.operators.joins import shuffle_partitions

# Feature hashing bounds the size of the IDF table. A collision only adds noise to a weight.
TERM_BITS = 20
NUM_TERMS = 1 << TERM_BITS

# Small enough for the passages' latent vectors to stay in the CPU cache.
SLICE_BYTES = 256 << 10

# IDF smoothing: added to the passage count so that a tiny corpus does not make every word look common.
_UNSEEN_TERM_PASSAGES = 500

_COLUMNS_PER_DIRECTION = 3
_NUM_STRIPES = 64
_OVERSAMPLING = 8


def tokenize_texts(texts: pa.Array) -> TokenizedTexts:
    """Split texts into lowercase alphanumeric tokens."""
    return TokenizedTexts.of(pc.utf8_lower(texts), ALPHANUMERIC)


def hashes_to_term_ids(hashes: np.ndarray) -> np.ndarray:
    """Map word hashes to term ids using their top `TERM_BITS` bits."""
    return (hashes >> (64 - TERM_BITS)).view(np.int64)


@dataclass(frozen=True)
class Passages:
    """Word windows, each defined by its source text index (`owner`), start offset and length in words."""

    words: TokenizedTexts
    owner: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, words: TokenizedTexts, width: int, stride: int) -> Passages:
        """Split each text into sliding windows of `width` words, aligning the last one with the end of the text."""
        passage_counts = np.where(
            words.counts > 0, -(-np.maximum(words.counts - width, 0) // stride) + 1, 0
        )
        text_idx = np.repeat(np.arange(len(passage_counts)), passage_counts)
        sizes = np.minimum(words.counts[text_idx], width)
        starts = np.minimum(
            words.bounds[text_idx] + stride * arrays.concat_ranges(0, passage_counts),
            words.bounds[text_idx + 1] - sizes,
        )
        return cls(words, text_idx, starts, sizes)

    def holding(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the last passage containing each word position."""
        return np.searchsorted(self.starts, positions, "right") - 1

    def terms(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return (passage index, term id, term frequency) arrays, sorted by passage and term."""
        term_ids = hashes_to_term_ids(self.words.hashes)[
            arrays.concat_ranges(self.starts, self.sizes)
        ]
        keys, counts = arrays.distinct(
            np.repeat(np.arange(len(self.sizes)) << TERM_BITS, self.sizes) | term_ids
        )
        return keys >> TERM_BITS, keys & (NUM_TERMS - 1), counts


@dataclass(frozen=True)
class SparseMatrix:
    """A sparse matrix in coordinate (COO) format, with entries in row-major order."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def sketched(self, width: int) -> np.ndarray:
        """Hash each entry, with random signs, into four columns of a dense sketch. Preserves dot products in expectation."""
        hashes = mix64(self.columns.view(np.uint64) + 1).view(np.uint16).reshape(-1, 4)
        flat_idx = (self.rows * width)[:, None] + (hashes >> 1) % np.uint16(width)
        signed_values = self.values[:, None] * (np.float32(0.5) - (hashes & 1))
        return (
            np.bincount(flat_idx.ravel(), signed_values.ravel(), self.shape[0] * width)
            .astype(np.float32)
            .reshape(-1, width)
        )

    def products(
        self, self_rows: np.ndarray, other: SparseMatrix, other_rows: np.ndarray
    ) -> np.ndarray:
        """Compute the exact dot product of each row in `self_rows` with the corresponding row in `other_rows`."""
        starts = np.searchsorted(other.rows, other_rows)
        sizes = np.searchsorted(other.rows, other_rows, "right") - starts
        pair_idx = np.repeat(np.arange(len(sizes)), sizes)
        other_idx = arrays.concat_ranges(starts, sizes)
        keys = self.rows * self.shape[1] + self.columns
        lookup_keys = self_rows[pair_idx] * self.shape[1] + other.columns[other_idx]
        self_idx = arrays.find_positions(lookup_keys, keys)
        return np.bincount(
            pair_idx,
            (self_idx >= 0) * self.values[self_idx] * other.values[other_idx],
            len(sizes),
        )


@dataclass(frozen=True)
class LatentSpace:
    """A fitted LSA model: the smoothed passage count, per-term IDF weights and leading components."""

    passages: int
    idf: np.ndarray
    basis: np.ndarray

    def project(self, tfidf: SparseMatrix) -> np.ndarray:
        """Project TF-IDF rows into the latent space and L2-normalise them."""
        vectors = tfidf.sketched(len(self.basis)) @ self.basis
        return (
            vectors / np.sqrt(np.einsum("ij,ij->i", vectors, vectors) + 1e-20)[:, None]
        )


def fit_latent_space(
    texts: DataFrame, width: int, rank: int, power_iterations: int = 0
) -> LatentSpace | None:
    """Fit the latent space on all passages of `width` words, or return None if there are none."""
    frequencies, num_passages = count_passage_frequencies(texts, width)
    if not num_passages:
        return None
    num_passages += _UNSEEN_TERM_PASSAGES
    idf = (np.log(num_passages / (1 + frequencies)) + 1).astype(np.float32)

    def multiply_gram(matrix: np.ndarray) -> np.ndarray:
        def add_batch(acc: np.ndarray, text_batch: pa.Array) -> None:
            sketch = compute_tfidf_rows(
                Passages.of(tokenize_texts(text_batch), width, width), idf
            )[0].sketched(len(matrix))
            acc += sketch.T @ (sketch @ matrix)

        return sum_over_corpus(texts, matrix.shape, add_batch)

    basis, singular_values = randomized_svd(
        multiply_gram, _COLUMNS_PER_DIRECTION * rank, rank, power_iterations
    )
    # Damp the top components: they capture language and boilerplate, and would make all passages look similar.
    return LatentSpace(
        num_passages,
        idf,
        (basis * np.minimum(np.median(singular_values) / singular_values, 1)).astype(
            np.float32
        ),
    )


def compute_tfidf_rows(
    passages: Passages, idf: np.ndarray
) -> tuple[SparseMatrix, np.ndarray]:
    """Return the L2-normalised TF-IDF vectors of the passages and their original norms."""
    rows, term_ids, counts = passages.terms()
    weights = idf.take(term_ids) * (1 + np.log(counts, dtype=np.float32))
    norms = np.sqrt(np.bincount(rows, weights**2, len(passages.sizes))).astype(
        np.float32
    )
    return (
        SparseMatrix(rows, term_ids, weights / norms[rows], (len(norms), NUM_TERMS)),
        norms,
    )


def count_passage_frequencies(texts: DataFrame, width: int) -> tuple[np.ndarray, int]:
    """Return the number of passages containing each term and the total number of passages in the corpus."""

    def add_batch(acc: np.ndarray, text_batch: pa.Array) -> None:
        passages = Passages.of(tokenize_texts(text_batch), width, width)
        np.add.at(acc, passages.terms()[1], 1.0)
        acc[-1] += len(passages.sizes)

    counts = sum_over_corpus(texts, (NUM_TERMS + 1,), add_batch)
    return counts[:-1], int(counts[-1])


def randomized_svd(
    multiply_gram: Callable[[np.ndarray], np.ndarray],
    num_columns: int,
    rank: int,
    power_iterations: int = 0,
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the leading right singular vectors and values of a matrix A, given the Gram product `X -> A'A X`.

    The product is applied to a random subspace once, plus once per power iteration. The Nyström method (Halko,
    Martinsson and Tropp, 2011) then needs no further pass over A.
    """
    sketch = np.random.default_rng(0).standard_normal(
        (num_columns, min(rank + _OVERSAMPLING, num_columns))
    )
    for _ in range(1 + power_iterations):
        basis = np.linalg.qr(sketch)[0]
        sketch = multiply_gram(basis.astype(np.float32)).astype(float)
    projected_gram = basis.T @ sketch
    eigenvalues, eigenvectors = np.linalg.eigh((projected_gram + projected_gram.T) / 2)
    is_significant = eigenvalues > 1e-6 * eigenvalues.max()
    vectors, values, _ = np.linalg.svd(
        sketch @ eigenvectors[:, is_significant] / np.sqrt(eigenvalues[is_significant]),
        full_matrices=False,
    )
    return np.ascontiguousarray(vectors[:, :rank], np.float32), values[:rank]


def sum_over_corpus(
    texts: DataFrame,
    shape: tuple[int, ...],
    add_batch: Callable[[np.ndarray, pa.Array], None],
) -> np.ndarray:
    """Aggregate all texts into a fixed-shape array using `add_batch`. Per-task partial sums are merged by stripe."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        acc = np.zeros(shape)
        for batch in arrays.split_batches_by_bytes(batches, SLICE_BYTES):
            add_batch(acc, batch["text"])
        if acc.any():
            stripes = [
                stripe.tobytes()
                for stripe in np.array_split(
                    acc.astype(np.float32).ravel(), _NUM_STRIPES
                )
            ]
            yield pa.record_batch(
                {"stripe": np.arange(_NUM_STRIPES), "values": stripes}
            )

    def merge_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for stripe, values in zip(batch["stripe"].to_pylist(), batch["values"]):
                totals[stripe] = totals.get(stripe, 0) + np.frombuffer(
                    values.as_buffer(), np.float32
                ).astype(float)
        for stripe, total in totals.items():
            yield pa.record_batch({"stripe": [stripe], "values": [total.tobytes()]})

    schema = "stripe bigint, values binary"
    partial_sums = (
        texts.select("text")
        .coalesce(shuffle_partitions(texts.sparkSession))
        .mapInArrow(compute_partial_sums, schema)
    )
    stripes = (
        partial_sums.repartition("stripe")
        .mapInArrow(merge_partial_sums, schema)
        .toArrow()
        .sort_by("stripe")
    )
    return (
        arrays.flatten(stripes["values"], float)[0].reshape(shape)
        if len(stripes)
        else np.zeros(shape)
    )

"""Cosine similarity search between corpus passages and benchmark passages (probes).

The cost of an all-pairs comparison grows with every benchmark item. Probes are therefore stored in
an inverted index with one bucket (cell) per high-IDF pair of nearby terms, and a passage is compared
only with probes that share a bucket with it. Candidates are filtered by cosine similarity in the
latent space, then verified with the exact cosine, since a truncated space only approximates it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from newsloom.llm import arrays
from newsloom.llm.latent import (
    LatentSpace,
    Passages,
    SparseMatrix,
    hashes_to_term_ids,
    compute_tfidf_rows,
)
from newsloom.llm.words import TokenizedTexts

# Maximum distance between the terms of an indexed pair in a benchmark item. Passages may have one extra word between them.
_MAX_PAIR_DISTANCE = 3

# A short item cannot reach a high cosine with a passage containing it, so this fraction of the attainable cosine suffices.
_SHARE_OF_WHOLE = 0.6

# Number of standard errors by which a latent cosine may fall below the threshold.
_LATENT_SLACK = 1.5

_PAIRS_PER_BATCH = 1 << 14


@dataclass(frozen=True)
class _ProbeBuckets:
    """Inverted index from 64-bit keys to probes. `seen` is a bitmap over leading key bits that filters out most misses."""

    keys: np.ndarray
    probes: np.ndarray
    seen: np.ndarray
    shift: int

    @classmethod
    def of(cls, keys: np.ndarray, probe_ids: np.ndarray) -> _ProbeBuckets:
        prefix_bits = len(keys).bit_length() + 3
        order = np.argsort(keys)
        bitmap = np.zeros(1 << prefix_bits, bool)
        bitmap[keys >> 64 - prefix_bits] = True
        return cls(
            keys[order], probe_ids[order].astype(np.int32), bitmap, 64 - prefix_bits
        )

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the positions of the keys found in the index, with the start offset and size of each one's bucket."""
        positions = np.flatnonzero(self.seen.take((keys >> self.shift).view(np.int64)))
        positions = positions[np.argsort(keys[positions])]
        starts = np.searchsorted(self.keys, keys[positions])
        sizes = np.searchsorted(self.keys, keys[positions], "right") - starts
        return positions[sizes > 0], starts[sizes > 0], sizes[sizes > 0]

    def meetings(
        self, passage_ids: np.ndarray, starts: np.ndarray, sizes: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield (passage, probe) candidate pairs from the buckets returned by `find`, in bounded batches."""
        order = np.argsort(passage_ids)
        batch_starts = arrays.find_run_starts(
            arrays.sizes_to_offsets(sizes[order])[:-1] // _PAIRS_PER_BATCH
        )
        for batch in (
            order[start:end] for start, end in pairwise([*batch_starts, len(order)])
        ):
            probe_ids = self.probes[arrays.concat_ranges(starts[batch], sizes[batch])]
            packed_pairs, _ = arrays.distinct(
                np.repeat(passage_ids[batch], sizes[batch]) << 32 | probe_ids
            )
            yield packed_pairs >> 32, packed_pairs & 0xFFFFFFFF


@dataclass(frozen=True)
class ProbeIndex:
    """TF-IDF rows and latent vectors of the probes, indexed by term pairs and by n-grams of `quote_words` words."""

    space: LatentSpace
    probes: Passages
    rows: SparseMatrix
    lengths: np.ndarray
    vectors: np.ndarray
    cells: _ProbeBuckets
    quotes: _ProbeBuckets
    quote_words: int

    @classmethod
    def of(cls, probes: Passages, space: LatentSpace, quote_words: int) -> ProbeIndex:
        """Build the index. A probe's entries depend only on the corpus, never on the other probes."""
        rows, norms = compute_tfidf_rows(probes, space.idf)
        batch_indices = np.array_split(np.arange(len(norms)), len(norms) // 2048 + 1)
        batches = (
            Passages(
                probes.words,
                probes.owner[indices],
                probes.starts[indices],
                probes.sizes[indices],
            )
            for indices in batch_indices
        )
        vectors = np.vstack(
            [
                space.project(compute_tfidf_rows(batch, space.idf)[0])
                for batch in batches
            ]
        )
        ngram_starts = probes.words.window_starts(quote_words)
        ngram_buckets = _ProbeBuckets.of(
            probes.words.fingerprints(ngram_starts, quote_words),
            probes.holding(ngram_starts),
        )
        keys, positions = _hash_high_idf_pairs(probes.words, space.idf)
        return cls(
            space,
            probes,
            rows,
            norms,
            vectors,
            _ProbeBuckets.of(keys, probes.holding(positions)),
            ngram_buckets,
            quote_words,
        )

    def similar(
        self, passages: Passages, min_cosine: float
    ) -> Iterator[tuple[int, int, float]]:
        """Yield (passage, probe, latent cosine) for each candidate pair whose exact cosine meets the threshold."""
        rows, norms = compute_tfidf_rows(passages, self.space.idf)
        vectors = self.space.project(rows)
        tolerance = _LATENT_SLACK / np.sqrt(vectors.shape[1])
        for passage_ids, probe_ids in self.cells.meetings(*self._visits(passages)):
            thresholds = np.minimum(
                min_cosine,
                _SHARE_OF_WHOLE * self.lengths[probe_ids] / norms[passage_ids],
            )
            cosines = np.einsum(
                "ij,ij->i", vectors[passage_ids], self.vectors[probe_ids]
            )
            matches = np.flatnonzero(cosines >= thresholds - tolerance)
            matches = matches[
                rows.products(passage_ids[matches], self.rows, probe_ids[matches])
                >= thresholds[matches]
            ]
            yield from zip(
                passage_ids[matches].tolist(),
                probe_ids[matches].tolist(),
                cosines[matches].clip(max=1).tolist(),
            )

    def quoted(self, passages: Passages) -> Iterator[tuple[int, int]]:
        """Yield (passage, probe) for exact n-gram matches, attributing each match to the passage in which it starts."""
        ngram_starts = passages.words.window_starts(self.quote_words)
        positions, starts, sizes = self.quotes.find(
            passages.words.fingerprints(ngram_starts, self.quote_words)
        )
        for passage_ids, probe_ids in self.quotes.meetings(
            passages.holding(ngram_starts[positions]), starts, sizes
        ):
            yield from zip(passage_ids.tolist(), probe_ids.tolist())

    def _visits(self, passages: Passages) -> np.ndarray:
        """Look up all pairs of nearby words, returning (passage, bucket start, bucket size) for each passage containing both."""
        hashes = passages.words.hashes
        ends = passages.starts + passages.sizes
        hits = []
        for distance in range(1, _MAX_PAIR_DISTANCE + 2):
            positions, starts, sizes = self.cells.find(
                hashes[:-distance] + hashes[distance:]
            )
            last_passage_ids = passages.holding(positions)
            for passage_ids in (last_passage_ids, np.maximum(last_passage_ids - 1, 0)):
                hits.append(
                    np.stack([passage_ids, starts, sizes])[
                        :, positions + distance < ends[passage_ids]
                    ]
                )
        return np.hstack(hits)


def _hash_high_idf_pairs(
    words: TokenizedTexts, idf: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and start position of each nearby word pair whose IDFs are both near or above the item's mean."""
    weights = idf[hashes_to_term_ids(words.hashes)]
    item_ids = arrays.offsets_to_row_ids(words.bounds)
    mean_weights = np.bincount(item_ids, weights, len(words.counts)) / np.maximum(
        words.counts, 1
    )
    keys, positions = [], []
    for distance in range(1, _MAX_PAIR_DISTANCE + 1):
        pair_starts = words.window_starts(distance + 1)
        min_weights = np.minimum(weights[pair_starts], weights[pair_starts + distance])
        # Lower the threshold for short items, which have few pairs to match on.
        pair_starts = pair_starts[
            min_weights
            >= mean_weights[item_ids[pair_starts]]
            * (1 - 6 / words.counts[item_ids[pair_starts]])
        ]
        keys.append(words.hashes[pair_starts] + words.hashes[pair_starts + distance])
        positions.append(pair_starts)
    return np.concatenate(keys), np.concatenate(positions)

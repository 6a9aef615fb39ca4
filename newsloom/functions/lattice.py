"""The forward-backward algorithm, vectorized over many sequences and run on executors."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_MAX_TOKENS_PER_LATTICE = 20_000


def split_batches_by_tokens(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with a bounded number of `tokens`, keeping each sequence intact."""
    for batch in batches:
        cumulative_tokens = np.cumsum(pc.list_value_length(batch["tokens"]).to_numpy())
        starts = np.unique(
            cumulative_tokens // _MAX_TOKENS_PER_LATTICE, return_index=True
        )[1]
        yield from (
            batch.slice(start, end - start)
            for start, end in pairwise([*starts, len(batch)])
        )


class Lattice:
    """A lattice over token sequences, where each token has candidate `tags` and a `link` type to the previous token.

    A node is a (token, tag) pair, and an arc connects nodes of adjacent tokens. Arcs are sorted by
    their token's position within its sequence, so each time step processes all sequences at once.
    """

    def __init__(self, sequences: pa.Array) -> None:
        tokens = sequences.flatten()
        lengths = pc.list_value_length(sequences).to_numpy()
        num_tags = (
            pc.list_value_length(tokens.field("tags")).to_numpy().astype(np.int64)
        )
        self.tags = tokens.field("tags").flatten().to_numpy()
        self._token = np.repeat(np.arange(len(tokens)), num_tags)
        self._first_node = np.cumsum(num_tags) - num_tags

        positions = _positions_within_groups(lengths)
        target_tokens = np.argsort(positions, kind="stable")[
            np.count_nonzero(positions == 0) :
        ]
        num_arcs = num_tags[target_tokens] * num_tags[target_tokens - 1]
        arc_token = np.repeat(target_tokens, num_arcs)
        arc_offset = _positions_within_groups(num_arcs)
        self._source = (
            self._first_node[arc_token - 1] + arc_offset % num_tags[arc_token - 1]
        )
        self._target = (
            self._first_node[arc_token] + arc_offset // num_tags[arc_token - 1]
        )
        self._cell = (
            tokens.field("link").to_numpy()[arc_token],
            self.tags[self._source],
            self.tags[self._target],
        )
        self._turn = np.repeat(np.arange(len(target_tokens)), num_arcs)
        step_bounds = np.searchsorted(
            positions[arc_token], np.arange(1, lengths.max(initial=0) + 1)
        )
        self._steps = [slice(start, end) for start, end in pairwise(step_bounds)]

    def posteriors(
        self, emissions: np.ndarray, transitions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run forward-backward with node weights `emissions` and arc weights `transitions[link, tag, next tag]`.

        All weights must be positive. Returns each node's posterior probability and the expected transition counts.
        """
        weights = transitions[self._cell] * emissions[self._target]
        forward = emissions.astype(float)
        backward = np.ones(len(emissions))
        forward[self._target], backward[self._source] = 0, 0
        for step in self._steps:
            messages = forward[self._source[step]] * weights[step]
            np.add.at(
                forward,
                self._target[step],
                _normalize_by_group(messages, self._turn[step]),
            )
        for step in reversed(self._steps):
            messages = backward[self._target[step]] * weights[step]
            np.add.at(
                backward,
                self._source[step],
                _normalize_by_group(messages, self._turn[step]),
            )
        arc_posteriors = _normalize_by_group(
            forward[self._source] * weights * backward[self._target], self._turn
        )
        counts = np.bincount(
            np.ravel_multi_index(self._cell, transitions.shape),
            arc_posteriors,
            transitions.size,
        )
        return _normalize_by_group(forward * backward, self._token), counts.reshape(
            transitions.shape
        )

    def likeliest(self, emissions: np.ndarray, transitions: np.ndarray) -> np.ndarray:
        """Return each token's most probable tag; ties at nine decimal places go to the first candidate."""
        node_posteriors = self.posteriors(emissions, transitions)[0].round(9)
        return self.tags[np.lexsort((-node_posteriors, self._token))[self._first_node]]


def _positions_within_groups(sizes: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its group, given the sizes of consecutive groups."""
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def _normalize_by_group(values: np.ndarray, sorted_group_ids: np.ndarray) -> np.ndarray:
    group_ids = sorted_group_ids - sorted_group_ids[:1]
    return values / np.bincount(group_ids, values)[group_ids]

"""Distributed training of skip-gram word vectors, with the model stored as a table.

MLlib's `Word2Vec` holds every word and vector in one JVM, which does not scale to a large archive
without a minimum count. Here the corpus is split into shards of bounded size. In each epoch, a shard
is joined to the vectors of its own words and trains them with negative sampling (Mikolov et al.,
2013); the results are then averaged per word, weighted by the word's occurrences in each shard.
Shard assignment and order within a shard derive from `news_id`, so a seed gives the same vectors on any cluster.

An incremental update starts from the saved states and reads only the new articles. Training may rotate the
embedding space, so the result is aligned to the old one by orthogonal Procrustes (Schönemann, 1966). Each
word is then interpolated toward its new state, weighted by the new articles' share of its occurrences.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, expr

from newsloom.functions import text
from newsloom.functions.vectors import from_matrix, to_matrix
from newsloom.operators.joins import lookup_join, shuffle_partitions
from newsloom.sources.scratch import SizedFrame, materialize

WORDS_PER_SHARD = 1_000_000
MIN_SHARDS = 8

_CHARACTERS_PER_WORD = 7
_SHARD_SCHEMA = "shard bigint, words array<string>, tokens binary, lengths binary"
_UPDATE_SCHEMA = "word string, occurrences bigint, state array<double>"
_STEPS_PER_EPOCH = 64
_MAX_WORDS_PER_STEP = 8192


@dataclass(frozen=True)
class SkipGramConfig:
    """Hyperparameters for skip-gram training."""

    dimensions: int = 3
    window: int = 5
    min_count: int = 0
    seed: int = 42
    epochs: int = 2
    negatives: int = 4
    learning_rate: float = 0.3
    words_per_shard: int = WORDS_PER_SHARD


def fit(documents: DataFrame, settings: SkipGramConfig = SkipGramConfig()) -> DataFrame:
    """Train on the `text` column and return each `word` with its `occurrences` and `vector`."""
    return states_to_vectors(fit_states(documents, settings).frame, settings)


def states_to_vectors(states: DataFrame, settings: SkipGramConfig) -> DataFrame:
    """Convert states to vectors for words with at least `min_count` occurrences."""
    vector_sql = ", ".join(
        f"state[{dim}] + state[{dim + settings.dimensions}]"
        for dim in range(settings.dimensions)
    )
    frequent_words = states.where(col("occurrences") >= settings.min_count)
    return frequent_words.selectExpr(
        "word", "occurrences", f"array({vector_sql}) AS vector"
    )


def update_states(
    previous_states: SizedFrame, documents: DataFrame, settings: SkipGramConfig
) -> DataFrame:
    """Train incrementally on new documents. New words are added, and words absent from the documents are unchanged."""
    old_states = previous_states.frame.toDF("word", "old_occurrences", "old_state")
    joined = materialize(
        fit_states(documents, settings, previous_states).frame.join(
            old_states, "word", "full"
        )
    ).frame
    rotation = np.kron(np.eye(2), _fit_procrustes_rotation(joined, settings.dimensions))
    rotation_exprs = (
        " + ".join(f"state[{row}] * {column[row]}D" for row in np.flatnonzero(column))
        for column in rotation.T
    )
    aligned = joined.fillna(0, ["occurrences", "old_occurrences"]).withColumn(
        "turned", array(*map(expr, rotation_exprs))
    )
    weight_sql = "occurrences / (occurrences + old_occurrences)"
    interpolated_sql = (
        f"zip_with(old_state, turned, (old, new) -> old + (new - old) * {weight_sql})"
    )
    state_sql = f"CASE WHEN state IS NULL THEN old_state WHEN old_state IS NULL THEN turned ELSE {interpolated_sql} END AS state"
    return aligned.selectExpr(
        "word", "occurrences + old_occurrences AS occurrences", state_sql
    )


def fit_states(
    documents: DataFrame,
    settings: SkipGramConfig,
    previous_states: SizedFrame | None = None,
) -> SizedFrame:
    """Return each `word` with its `occurrences` and trained `state`, warm-starting from `previous_states` where available."""
    total_chars = documents.selectExpr("coalesce(sum(length(text)), 0)").first()[0]
    num_shards = max(
        MIN_SHARDS,
        math.ceil(total_chars / _CHARACTERS_PER_WORD / settings.words_per_shard),
    )
    sharded = distribute_shards(
        documents.selectExpr(
            "news_id", "text", f"pmod(xxhash64(news_id), {num_shards}) AS shard"
        )
    )
    sequences = sharded.select(
        "task", "shard_no", "news_id", text.words(col("text")).alias("words")
    )
    shards = materialize(
        sequences.groupBy("task", "shard_no").applyInArrow(_encode_shard, _SHARD_SCHEMA)
    ).frame
    shard_vocab = shards.selectExpr("shard", "posexplode(words) AS (slot, word)")

    # A word's state is its centre vector concatenated with its context vector.
    state_dims = range(2 * settings.dimensions)
    random_init_sql = ", ".join(
        f"hash(word, {settings.seed}, {dim}) / 2e10" for dim in state_dims
    )
    # Sum in fixed point so the result does not depend on aggregation order.
    sum_exprs = (
        f"double(sum(cast(bigint(state[{dim}] * 1e8) * occurrences AS decimal(20))))"
        for dim in state_dims
    )
    mean_sql = ", ".join(
        f"{sum_expr} / 1e8 / sum(occurrences)" for sum_expr in sum_exprs
    )
    states = shard_vocab.selectExpr(
        "*", f"array({random_init_sql}) AS state", "0L AS experience"
    )
    if previous_states:
        pretrained = previous_states.bounding(
            previous_states.frame.selectExpr("word", "state AS known", "occurrences")
        )
        warm_start_cols = {
            "state": coalesce("known", "state"),
            "experience": coalesce("occurrences", "experience"),
        }
        states = (
            lookup_join(states, pretrained, "word", "left")
            .withColumns(warm_start_cols)
            .select(states.columns)
        )
    shard_vocab = states.drop("state")
    for epoch in range(settings.epochs):
        updates = _train_epoch(shards.drop("words"), states, settings, epoch).groupBy(
            "word"
        )
        model = materialize(
            updates.agg(
                expr("sum(occurrences) AS occurrences"),
                expr(f"array({mean_sql}) AS state"),
            )
        )
        states = lookup_join(shard_vocab, model, "word")
    return model


def _fit_procrustes_rotation(joined_states: DataFrame, n_dims: int) -> np.ndarray:
    """Find the orthogonal matrix that best aligns the new states of shared words with their old states."""

    def compute_cross_covariance(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros((n_dims, n_dims))
        for batch in filter(len, batches):
            weighted = to_matrix(batch["state"]) * batch["weight"].to_numpy()[:, None]
            total += weighted.reshape(-1, n_dims).T @ to_matrix(
                batch["old_state"]
            ).reshape(-1, n_dims)
        yield pa.record_batch({"cell": np.arange(total.size), "product": total.ravel()})

    shared_words = joined_states.dropna().selectExpr(
        "state", "old_state", "sqrt(least(occurrences, old_occurrences)) AS weight"
    )
    entries = (
        shared_words.mapInArrow(compute_cross_covariance, "cell bigint, product double")
        .groupBy("cell")
        .sum("product")
        .toArrow()
    )
    cross_covariance = np.bincount(
        entries[0].to_numpy(), entries[1].to_numpy(), n_dims * n_dims
    ).reshape(n_dims, n_dims)
    u, _, vt = np.linalg.svd(cross_covariance + 1e-12 * np.eye(n_dims))
    return u @ vt


def _train_epoch(
    shards: DataFrame, states: DataFrame, settings: SkipGramConfig, epoch: int
) -> DataFrame:
    """Cogroup each shard with the states of its words and return the states after one training pass."""

    def train(shard: pa.Table, word_states: pa.Table) -> pa.Table:
        word_states = word_states.sort_by("slot")
        tokens, lengths = (
            np.frombuffer(shard[name][0].as_py(), np.int32)
            for name in ("tokens", "lengths")
        )
        rng = np.random.default_rng(
            [settings.seed % 2**32, epoch, shard["shard_no"][0].as_py()]
        )
        state = _train_shard(
            to_matrix(word_states["state"]),
            word_states["experience"].to_numpy(),
            tokens,
            lengths,
            settings,
            rng,
        )
        return pa.table(
            {
                "word": word_states["word"],
                "occurrences": np.bincount(tokens),
                "state": from_matrix(state),
            }
        )

    # Training runs in single precision, so downcast before the shuffle.
    float_states = states.withColumn("state", col("state").cast("array<float>"))
    left, right = (
        distribute_shards(df).groupBy("task", "shard_no")
        for df in (shards, float_states)
    )
    return left.cogroup(right).applyInArrow(train, _UPDATE_SCHEMA)


def distribute_shards(df: DataFrame) -> DataFrame:
    """Assign shards to partitions round-robin, since hash partitioning a few large groups would cause skew."""
    num_partitions = shuffle_partitions(df.sparkSession)
    # Both sides of the cogroup derive from one table; renaming avoids ambiguous column references.
    assigned = df.selectExpr(
        "*", f"int(shard % {num_partitions}) AS task"
    ).withColumnRenamed("shard", "shard_no")
    return assigned.repartitionById(num_partitions, "task")


def _train_shard(
    state: np.ndarray,
    experience: np.ndarray,
    tokens: np.ndarray,
    lengths: np.ndarray,
    settings: SkipGramConfig,
    rng: np.random.Generator,
) -> np.ndarray:
    """Run one AdaGrad pass over a shard in random mini-batches.

    `experience` holds each word's occurrence count from previous training; higher counts give smaller initial steps.
    """
    centres, contexts = (
        _AdaGrad(vectors, experience, settings.learning_rate)
        for vectors in np.hsplit(state, 2)
    )
    doc_indices = np.repeat(np.arange(len(lengths)), lengths)
    offsets = np.r_[-settings.window : 0, 1 : settings.window + 1]
    window_weights = ((settings.window + 1 - np.abs(offsets)) / settings.window).astype(
        np.float32
    )
    labels = np.r_[np.ones(len(offsets)), np.zeros(settings.negatives)].astype(
        np.float32
    )
    num_steps = max(_STEPS_PER_EPOCH, len(tokens) // _MAX_WORDS_PER_STEP)
    for positions in filter(
        len, np.array_split(rng.permutation(len(tokens)), num_steps)
    ):
        window_positions = positions[:, None] + offsets
        clipped_positions = window_positions.clip(0, len(tokens) - 1)
        positive_weights = window_weights * (
            (clipped_positions == window_positions)
            & (doc_indices[clipped_positions] == doc_indices[positions, None])
        )
        negative_positions = rng.integers(
            len(tokens), size=(len(positions), settings.negatives)
        )
        negative_weights = np.repeat(
            positive_weights.sum(axis=1, keepdims=True) / settings.negatives,
            settings.negatives,
            axis=1,
        )

        centre_ids = tokens[positions]
        context_ids = tokens[np.hstack([clipped_positions, negative_positions])]
        centre_vectors = centres.axes[:, centre_ids, None]
        context_vectors = contexts.axes[:, context_ids]
        predictions = 0.5 + 0.5 * np.tanh(
            (centre_vectors * context_vectors).sum(axis=0) / 2
        )
        error = np.hstack([positive_weights, negative_weights]) * (labels - predictions)
        centres.step(centre_ids, (error * context_vectors).sum(axis=2))
        contexts.step(context_ids, error * centre_vectors)
    return np.vstack([centres.axes, contexts.axes]).T.astype(np.float64)


class _AdaGrad:
    """AdaGrad optimizer for word vectors stored one row per dimension, with a per-word adaptive step size."""

    def __init__(
        self, vectors: np.ndarray, experience: np.ndarray, learning_rate: float
    ) -> None:
        self.axes = np.ascontiguousarray(vectors.T, np.float32)
        self.learning_rate = learning_rate
        self.history = experience + 1e-3

    def step(self, word_ids: np.ndarray, gradients: np.ndarray) -> None:
        word_gradients = np.stack(
            [
                np.bincount(word_ids.ravel(), component.ravel(), len(self.history))
                for component in gradients
            ]
        )
        self.history += (word_gradients**2).sum(axis=0)
        self.axes += word_gradients * (self.learning_rate / np.sqrt(self.history))


def _encode_shard(shard: pa.Table) -> pa.Table:
    """Dictionary-encode a shard's documents, in id order, into distinct words, token ids and document lengths."""
    documents = shard.sort_by("news_id")["words"].combine_chunks()
    encoded = documents.flatten().dictionary_encode()
    columns = {
        "shard": shard["shard_no"][:1],
        "words": pa.ListArray.from_arrays(
            [0, len(encoded.dictionary)], encoded.dictionary
        ),
        "tokens": [encoded.indices.to_numpy().tobytes()],
        "lengths": [pc.list_value_length(documents).to_numpy().tobytes()],
    }
    return pa.table(columns).slice(0, min(len(encoded), 1))

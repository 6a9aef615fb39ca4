"""Distributed multinomial logistic regression on sparse features, with the weights stored as a table.

The examples are partitioned into shards of bounded size. In each epoch, a shard is joined to the weights
of its own features and runs minibatch gradient descent over its examples. Every weight has a precision
that accumulates the observed curvature and divides its step size. Shard updates are merged by precision
weighting (Broderick et al., 2013): updates to a rare feature add up, while updates to a frequent one are
averaged. There is no limit on the number of features or the size of the model.

Each feature's updates are aggregated on its `home` shard, one of the shards that use it, and sent directly back
to those shards. An example's rare features get similar updates and stay adjacent, so they compress well.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_prepend, expr, lit, pmod

from newsloom.functions.vectors import from_matrix, to_matrix
from newsloom.operators.joins import lookup_join
from newsloom.operators.word2vec import distribute_shards
from newsloom.sources.scratch import SizedFrame, materialize

# A constant feature added to every example. Its weights are the intercepts.
BIAS_FEATURE = ""

_SHARD_SCHEMA = (
    "shard bigint, features array<string>, codes binary, lengths binary, targets binary"
)
_STATE_SCHEMA = (
    "shard bigint, home bigint, slot int, feature string, state array<float>"
)
_UPDATE_SCHEMA = "shard bigint, user bigint, slot int, feature string, state array<float>, gained array<float>"
_MIN_SHARDS = 4
_MINIBATCH_SIZE = 16
_EXAMPLES_PER_SORT = 256 * _MINIBATCH_SIZE

# Labels are noisy, so an example is increasingly down-weighted as its label's predicted probability falls below this.
_LABEL_NOISE_ODDS = 0.05

# A G statistic near this value doubles a feature's penalty; lower values increase it steeply.
_SIGNIFICANCE_THRESHOLD = 12


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings. A shard holds about `cells_per_shard` weights, counting every occurrence of a feature."""

    epochs: int = 2
    cells_per_shard: int = 10_000_000


def fit(
    examples: DataFrame,
    num_classes: int,
    models: int = 1,
    penalty: Column | None = None,
    settings: TrainingConfig = TrainingConfig(),
) -> SizedFrame:
    """Fit several models at once and return the `weights` of each `feature`, ordered by model and then by class.

    Each example has a unique `lot` that determines its shard and training order, an array of distinct
    `features`, and one entry in `targets` per model: a class index, or -1 to exclude it from that model.
    `penalty` is the ridge penalty for a clearly discriminative `feature`, 1 by default. Features with
    weaker evidence are shrunk more strongly towards zero.
    """
    num_outputs = models * num_classes
    class_count_exprs = {
        f"n{i}": f"count_if(targets[{i // num_classes}] = {i % num_classes})"
        for i in range(num_outputs)
    }
    with_bias = examples.select(
        "lot", array_prepend("features", BIAS_FEATURE).alias("features"), "targets"
    )
    training_set = materialize(
        with_bias, uses="coalesce(sum(size(features)), 0)", **class_count_exprs
    )
    num_shards = max(
        _MIN_SHARDS,
        math.ceil(training_set.totals["uses"] * num_outputs / settings.cells_per_shard),
    )
    with_shard = training_set.frame.withColumn("shard", pmod("lot", lit(num_shards)))
    shards = materialize(
        distribute_shards(with_shard)
        .groupBy("task", "shard_no")
        .applyInArrow(_pack_shard, _SHARD_SCHEMA)
    )
    feature_slots = shards.frame.selectExpr(
        "shard", "posexplode(features) AS (slot, feature)"
    )

    by_feature = with_shard.selectExpr(
        "explode(features) AS feature", "targets", "shard"
    ).groupBy("feature")
    home_shard = expr(
        f"pmod(min((xxhash64(feature, shard) & 2147483647) * {num_shards} + shard), {num_shards}) AS home"
    )
    counts = by_feature.agg(
        home_shard,
        *(
            expr(f"{aggregate} AS {name}")
            for name, aggregate in class_count_exprs.items()
        ),
    )
    class_sizes = np.reshape(
        [training_set.totals[name] for name in class_count_exprs], (models, num_classes)
    )
    prior = materialize(
        _initialize_states(
            counts.withColumn("penalty", lit(1) if penalty is None else penalty),
            class_sizes,
        )
    )
    training_set.release()
    states = lookup_join(feature_slots, prior, "feature")
    for _ in range(settings.epochs):
        states = _merged(
            _compute_shard_updates(shards.frame.drop("features"), states, num_classes)
        )
    model = materialize(
        states.where("shard = home").selectExpr(
            "feature", f"slice(state, 1, {num_outputs}) AS weights"
        )
    )
    prior.release()
    shards.release()
    return model.bounding(
        model.frame.selectExpr("feature", "cast(weights AS array<double>) AS weights")
    )


def train_epoch(
    state: np.ndarray, codes: np.ndarray, lengths: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Run one epoch of minibatch updates. The axes of `state` are feature, weight or precision, model and class."""
    state, (num_models, num_classes) = state.copy(), state.shape[2:]
    has_label = targets[:, :, None] >= 0
    one_hot = targets[:, :, None] == np.arange(num_classes)
    batch_positions = np.arange(len(targets))[:, None] % _MINIBATCH_SIZE
    target_indices = (
        (batch_positions * num_models + np.arange(num_models)) * num_classes
        + targets % num_classes
    )[:, :, None]
    for (
        batch,
        batch_codes,
        example_offsets,
        features,
        feature_offsets,
        example_ids,
    ) in _steps(codes, lengths, len(state)):
        batch_state = state.take(batch_codes, axis=0)
        np.divide(1, batch_state[:, 1], out=batch_state[:, 1])
        logits, variances = np.add.reduceat(batch_state, example_offsets).swapaxes(0, 1)
        probs = np.exp(logits - logits.max(axis=2, keepdims=True))
        probs /= probs.sum(axis=2, keepdims=True)
        errors = one_hot[batch] - probs
        curvatures = probs * (1 - probs)
        likelihood = probs.take(target_indices[batch])
        sample_weights = (
            has_label[batch] * likelihood / (likelihood + _LABEL_NOISE_ODDS)
        )
        # All of an example's features are updated at once, so damp the step to avoid overshooting.
        step_scale = sample_weights / (1 + curvatures * variances)
        updated_state = state.take(features, axis=0)
        weights = updated_state[:, 0]
        precisions = updated_state[:, 1]
        precisions += np.add.reduceat(
            (step_scale * np.maximum(curvatures, errors**2)).take(example_ids, axis=0),
            feature_offsets,
        )
        weights += (
            np.add.reduceat(
                (step_scale * errors).take(example_ids, axis=0), feature_offsets
            )
            / precisions
        )
        state[features] = updated_state
    return state


def _steps(
    codes: np.ndarray, lengths: np.ndarray, num_features: int
) -> Iterator[tuple]:
    """Yield the indices for each minibatch of an epoch, sorting the features of many minibatches at once.

    Each tuple holds the minibatch's slice of examples, their feature codes and each example's offset into
    those codes. These are followed by the distinct features and, with the codes in ascending order, each
    feature's offset and the example that each code belongs to.
    """
    offsets = np.concatenate([[0], np.cumsum(lengths)])
    for start, end in pairwise(
        [*range(0, len(lengths), _EXAMPLES_PER_SORT), len(lengths)]
    ):
        chunk_codes = codes[offsets[start] : offsets[end]].astype(np.int64)
        example_offsets = offsets[start : end + 1] - offsets[start]
        batch_ids, example_ids = np.divmod(
            np.repeat(np.arange(end - start), lengths[start:end]), _MINIBATCH_SIZE
        )
        sorted_keys = np.sort(
            (batch_ids * num_features + chunk_codes) * _MINIBATCH_SIZE + example_ids
        )
        feature_keys, example_ids = np.divmod(sorted_keys, _MINIBATCH_SIZE)
        feature_offsets = np.flatnonzero(np.diff(feature_keys, prepend=-1))
        features = feature_keys[feature_offsets] % num_features
        batch_offsets = [*range(0, end - start, _MINIBATCH_SIZE), end - start]
        boundaries = zip(
            batch_offsets,
            example_offsets[batch_offsets].tolist(),
            np.searchsorted(feature_offsets, example_offsets[batch_offsets]).tolist(),
        )
        for lower, upper in pairwise(boundaries):
            row_slice, code_slice, feature_slice = map(slice, lower, upper)
            by_example = (
                slice(start + row_slice.start, start + row_slice.stop),
                chunk_codes[code_slice],
                example_offsets[row_slice] - code_slice.start,
            )
            yield *by_example, features[feature_slice], feature_offsets[
                feature_slice
            ] - code_slice.start, example_ids[code_slice]


def _initialize_states(counts: DataFrame, class_sizes: np.ndarray) -> DataFrame:
    """Initialize each feature's `state`: zero weights, followed by precisions from a G-test of its class counts."""
    class_priors = np.maximum(class_sizes, 1) / np.maximum(
        class_sizes.sum(axis=1, keepdims=True), 1
    )
    state_exprs = [f"array_repeat(0D, {class_sizes.size})"]
    for output_indices, model_priors in zip(
        np.arange(class_sizes.size).reshape(class_sizes.shape), class_priors
    ):
        total_sql = f"greatest({' + '.join(f'n{i}' for i in output_indices)}, 1)"
        g_terms = (
            f"n{i} * ln(greatest(n{i}, 1) / {total_sql} / {prior}D)"
            for i, prior in zip(output_indices, model_priors)
        )
        shrinkage_sql = (
            f"pow({_SIGNIFICANCE_THRESHOLD} / (2 * ({' + '.join(g_terms)}) + 1), 3)"
        )
        state_exprs.append(
            f"array_repeat(penalty * (1 + if(feature = '{BIAS_FEATURE}', 0, {shrinkage_sql})), {len(output_indices)})"
        )
    return counts.selectExpr(
        "feature", "home", f"cast({' || '.join(state_exprs)} AS array<float>) AS state"
    )


def _compute_shard_updates(
    shards: DataFrame, states: DataFrame, num_classes: int
) -> DataFrame:
    """Train each shard for one epoch and route the updates to each feature's home shard.

    `user` is the source shard, and `gained` holds its precision-scaled weight deltas and its precision
    deltas. Only the home shard's own row carries the previous `state`.
    """

    def train_shard(shard: pa.Table, features: pa.Table) -> pa.Table:
        features = features.sort_by("slot")
        arrays = (
            np.frombuffer(shard[name][0].as_py(), np.int32)
            for name in ("codes", "lengths", "targets")
        )
        codes, lengths, targets = arrays
        old_state = (
            to_matrix(features["state"])
            .astype(np.float32)
            .reshape(len(features), 2, -1, num_classes)
        )
        new_state = train_epoch(
            old_state, codes, lengths, targets.reshape(len(lengths), -1)
        )
        deltas = new_state - old_state
        deltas[:, 0] *= new_state[:, 1]
        deltas = from_matrix(deltas.reshape(len(features), -1))
        state = pc.if_else(
            pc.equal(features["home"], features["shard_no"]), features["state"], None
        )
        routing_columns = {
            "shard": features["home"],
            "user": features["shard_no"],
            "slot": features["slot"],
        }
        return pa.table(
            {
                **routing_columns,
                "feature": features["feature"],
                "state": state,
                "gained": deltas,
            }
        )

    left, right = (
        distribute_shards(side).groupBy("task", "shard_no") for side in (shards, states)
    )
    return left.cogroup(right).applyInArrow(train_shard, _UPDATE_SCHEMA)


def _merged(updates: DataFrame) -> DataFrame:
    """Aggregate each feature's updates and route its new `state` to every shard that uses it."""

    def merge_updates(shard_updates: pa.Table) -> pa.Table:
        codes = (
            shard_updates["feature"]
            .combine_chunks()
            .dictionary_encode()
            .indices.to_numpy()
        )
        old_state = to_matrix(shard_updates["state"].drop_null())[
            np.argsort(codes[shard_updates["state"].is_valid().to_numpy()])
        ]
        state = np.zeros_like(old_state)
        np.add.at(state, codes, to_matrix(shard_updates["gained"]))
        num_outputs = state.shape[1] // 2
        state[:, :num_outputs] /= old_state[:, num_outputs:] + state[:, num_outputs:]
        state += old_state
        routing_columns = {
            "shard": shard_updates["user"],
            "home": shard_updates["shard_no"],
            "slot": shard_updates["slot"],
        }
        return pa.table(
            {
                **routing_columns,
                "feature": shard_updates["feature"],
                "state": from_matrix(state.astype(np.float32)[codes]),
            }
        )

    return (
        distribute_shards(updates)
        .groupBy("task", "shard_no")
        .applyInArrow(merge_updates, _STATE_SCHEMA)
    )


def _pack_shard(shard: pa.Table) -> pa.Table:
    """Pack a shard's examples into a single row, sorted by `lot`, with the features dictionary-encoded."""
    shard = shard.sort_by("lot")
    encoded = pc.list_flatten(shard["features"]).combine_chunks().dictionary_encode()
    int_arrays = {
        "codes": encoded.indices,
        "lengths": pc.list_value_length(shard["features"]),
    }
    int_arrays["targets"] = pc.list_flatten(shard["targets"])
    features = pa.ListArray.from_arrays(
        [0, len(encoded.dictionary)], encoded.dictionary
    )
    packed = {
        name: [values.to_numpy().astype(np.int32).tobytes()]
        for name, values in int_arrays.items()
    }
    return pa.table({"shard": shard["shard_no"][:1], "features": features, **packed})

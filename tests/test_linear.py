"""Tests for sharded logistic regression."""

from __future__ import annotations

from unittest.mock import patch

import numpy as np

from newsloom.operators import linear
from tests.support import frame, collect_tuples


def make_examples_df(spark):
    rows = [
        (n, ["good" if n % 3 else "bad", f"own{n}"], [int(n % 3 > 0)])
        for n in range(60)
    ]
    return frame(spark, "lot bigint, features array<string>, targets array<int>", rows)


def test_fit_does_not_materialize_state_per_epoch(spark):
    with patch.object(
        linear, "materialize", wraps=linear.materialize
    ) as materialize_spy:
        model = linear.fit(
            make_examples_df(spark), 2, settings=linear.TrainingConfig(epochs=3)
        )
    weights = dict(collect_tuples(model.frame))
    assert model.rows == len(weights) == 63
    assert (np.argmax(weights["bad"]), np.argmax(weights["good"])) == (0, 1)
    assert (
        sum("state" in call.args[0].columns for call in materialize_spy.call_args_list)
        == 1
    )


def test_full_epoch_matches_sequential_minibatches():
    rng = np.random.default_rng(1)
    lengths = rng.integers(1, 6, 4200)
    targets = rng.integers(-1, 3, (4200, 2))
    feature_ids = [rng.choice(40, length, replace=False) for length in lengths]
    state = np.ones((40, 2, 2, 3), np.float32)
    full_epoch_state = linear.train_epoch(
        state, np.concatenate(feature_ids), lengths, targets
    )
    for batch in (slice(start, start + 16) for start in range(0, 4200, 16)):
        state = linear.train_epoch(
            state, np.concatenate(feature_ids[batch]), lengths[batch], targets[batch]
        )
    assert np.array_equal(full_epoch_state, state)

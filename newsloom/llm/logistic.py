"""Sparse logistic regression and probability calibration on a bounded sample.

A classifier has a weight for every feature that occurs more than once in its sample, with no cap. Most
features are noise, so each weight's prior variance scales with the evidence that its feature is discriminative.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from newsloom.llm import arrays

NUM_FOLDS = 3

# The ridge penalty for a clearly informative feature, and the G statistic at which a feature is 50% likely to be informative.
# About one feature in 2,000 reaches that statistic by chance.
L2_PENALTY = 0.3
G_STATISTIC_MIDPOINT = 12.0
INTERCEPT_PENALTY = 1e-2

_CELLS_PER_CHUNK = 1 << 18


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(margins / 2)


def fit_dense(
    features: np.ndarray, targets: np.ndarray, penalty: float | np.ndarray
) -> np.ndarray:
    """Fit by Newton's method with backtracking line search. Returns the weights, followed by the intercept."""
    features = np.column_stack([features, np.ones(len(features), np.float32)])
    penalties = np.append(np.full(features.shape[1] - 1, penalty), INTERCEPT_PENALTY)

    def loss(weights: np.ndarray) -> float:
        margins = features @ weights.astype(features.dtype)
        return (np.logaddexp(0, margins) - targets * margins).sum(
            dtype=float
        ) + penalties @ weights**2 / 2

    weights = np.zeros(features.shape[1])
    for _ in range(25):
        predicted = sigmoid(features @ weights.astype(features.dtype))
        gradient = (predicted - targets).astype(
            features.dtype
        ) @ features + penalties * weights
        scaled = features * np.sqrt(predicted * (1 - predicted))[:, None]
        step = np.linalg.solve(scaled.T @ scaled + np.diag(penalties), gradient)
        if gradient @ step < 0.01:
            break
        current_loss = loss(weights)
        weights = next(
            (
                candidate
                for n in range(20)
                if loss(candidate := weights - step / 2**n) < current_loss
            ),
            weights,
        )
    return weights


def fit_platt_scaling(margins: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit Platt scaling to columns of held-out margins. Smoothed targets prevent overconfidence on small samples."""
    num_positives = labels.sum()
    num_negatives = (~labels).sum()
    return fit_dense(
        margins,
        np.where(
            labels, (num_positives + 1) / (num_positives + 2), 1 / (num_negatives + 2)
        ),
        penalty=1.0,
    )


@dataclass(frozen=True)
class Classifier:
    """A linear classifier whose log odds are the intercept plus the weights of a row's active feature slots."""

    slots: np.ndarray
    weights: np.ndarray
    intercept: float

    def margins(self, slots: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute the log odds for each row of a ragged array of feature slots."""
        weights = np.append(self.weights, 0)[arrays.find_positions(slots, self.slots)]
        return (
            np.bincount(arrays.offsets_to_row_ids(offsets), weights, len(offsets) - 1)
            + self.intercept
        )


def fit_calibrated(
    slots: np.ndarray,
    offsets: np.ndarray,
    labels: np.ndarray,
    folds: np.ndarray,
    trusted: np.ndarray,
) -> tuple[Classifier, np.ndarray]:
    """Fit one classifier per cross-validation fold, average them, and calibrate on the out-of-fold predictions.

    Calibration uses only `trusted` rows, which have ground-truth labels. Their held-out log odds are also returned.
    """
    unique_slots, counts = arrays.distinct(slots)
    recurring_slots = unique_slots[counts > 1]
    features = IncidenceMatrix.of(slots, offsets, recurring_slots)

    def fit_excluding_fold(fold: int) -> np.ndarray:
        return fit_sparse(
            features,
            labels,
            folds != fold,
            compute_feature_penalties(features, labels, folds != fold),
        )

    with ThreadPoolExecutor(NUM_FOLDS) as pool:
        fold_weights = list(pool.map(fit_excluding_fold, range(NUM_FOLDS)))
    held_out_margins = np.choose(folds, list(map(features.times, fold_weights))).astype(
        float
    )
    slope, bias = fit_platt_scaling(held_out_margins[trusted, None], labels[trusted])
    mean_weights = slope * np.mean(fold_weights, axis=0)
    return (
        Classifier(
            recurring_slots,
            mean_weights[:-1].astype(np.float32),
            mean_weights[-1] + bias,
        ),
        slope * held_out_margins[trusted] + bias,
    )


@dataclass(frozen=True)
class IncidenceMatrix:
    """A sparse binary matrix in both CSR and CSC form. The last column is the intercept, so no row is empty."""

    columns: np.ndarray
    row_bounds: np.ndarray
    rows: np.ndarray
    column_bounds: np.ndarray

    @classmethod
    def of(
        cls, slots: np.ndarray, offsets: np.ndarray, vocabulary: np.ndarray
    ) -> IncidenceMatrix:
        """Build the matrix from a ragged array, with one column per `vocabulary` slot. Each must occur at least once."""
        columns = np.insert(
            arrays.find_positions(slots, vocabulary), offsets[:-1], len(vocabulary)
        )
        columns = columns[columns >= 0]
        row_offsets = np.append(
            np.flatnonzero(columns == len(vocabulary)), len(columns)
        )
        coords = np.column_stack(
            [
                np.repeat(
                    np.arange(len(offsets) - 1, dtype="<i4"), np.diff(row_offsets)
                ),
                columns,
            ]
        )
        coords.view("<i8").sort(axis=0)
        column_offsets = np.append(arrays.find_run_starts(coords[:, 1]), len(coords))
        return cls(columns, row_offsets, coords[:, 0].copy(), column_offsets)

    def only(self, mask: np.ndarray) -> IncidenceMatrix:
        """Select columns by a boolean mask, which must include the intercept column."""
        new_indices = np.cumsum(mask, dtype=np.int32) - 1
        sizes = np.diff(self.column_bounds)
        columns = new_indices[self.columns[mask[self.columns]]]
        row_offsets = np.append(np.flatnonzero(columns == mask.sum() - 1), len(columns))
        return IncidenceMatrix(
            columns,
            row_offsets,
            self.rows[np.repeat(mask, sizes)],
            arrays.sizes_to_offsets(sizes[mask]),
        )

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Compute the matrix-vector product `X @ weights`."""
        return _gather_row_sums(
            weights.astype(np.float32), self.columns, self.row_bounds
        )

    def totals(self, row_values: np.ndarray) -> np.ndarray:
        """Compute the transposed matrix-vector product `X.T @ row_values`."""
        return _gather_row_sums(
            row_values.astype(np.float32), self.rows, self.column_bounds
        )


def compute_feature_penalties(
    features: IncidenceMatrix, labels: np.ndarray, train_mask: np.ndarray
) -> np.ndarray:
    """Compute each feature's L2 penalty from a G-test on its per-class counts, which does not overrate rare words."""
    class_masks = np.stack([train_mask & ~labels, train_mask & labels])
    counts = np.stack([features.totals(mask)[:-1] for mask in class_masks])
    class_sizes = class_masks.sum(axis=1, keepdims=True)
    observed = np.stack([counts, class_sizes - counts])
    expected = (
        observed.sum(axis=1, keepdims=True) * class_sizes / max(class_sizes.sum(), 1)
    )
    g_statistic = 2 * (
        observed * np.log(np.maximum(observed, 1) / np.maximum(expected, 1e-9))
    ).sum(axis=(0, 1))
    return np.append(
        L2_PENALTY * (1 + np.exp(G_STATISTIC_MIDPOINT - g_statistic)), INTERCEPT_PENALTY
    )


def fit_sparse(
    features: IncidenceMatrix,
    labels: np.ndarray,
    train_mask: np.ndarray,
    penalties: np.ndarray,
) -> np.ndarray:
    """Fit the rows in `train_mask` with Newton-CG, which never materializes the Hessian.

    Features whose penalty dominates any curvature from the data take a diagonal step and skip the solver.
    """
    is_coupled = np.append(
        np.diff(features.column_bounds)[:-1] > penalties[:-1] / 8, True
    )
    coupled_features = features.only(is_coupled)

    def loss(margins: np.ndarray, weights: np.ndarray) -> float:
        return (np.logaddexp(0, margins) - labels * margins)[train_mask].sum() + (
            penalties * weights**2
        ).sum() / 2

    weights, margins = np.zeros(len(penalties)), np.zeros(len(labels))
    for _ in range(50):
        predicted = sigmoid(margins)
        gradient = (
            features.totals(train_mask * (predicted - labels)) + penalties * weights
        )
        curvature = train_mask * predicted * (1 - predicted)
        step = gradient / penalties
        step[is_coupled] = _solve_newton_step(
            coupled_features, curvature, penalties[is_coupled], gradient[is_coupled]
        )
        if (gradient * step).sum() < 0.01:
            break
        current_loss, margin_step = loss(margins, weights), features.times(step)
        step_size = next(
            (
                2**-n
                for n in range(20)
                if loss(margins - margin_step / 2**n, weights - step / 2**n)
                < current_loss
            ),
            0,
        )
        weights, margins = weights - step_size * step, margins - step_size * margin_step
    return weights


def _gather_row_sums(
    values: np.ndarray, indices: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Sum `values` at the `indices` in each row of a ragged array, in chunks to limit memory use."""
    split_points = [
        *arrays.find_run_starts(offsets[:-1] // _CELLS_PER_CHUNK),
        len(offsets) - 1,
    ]
    chunks = (offsets[start : end + 1] for start, end in pairwise(split_points))
    return np.concatenate(
        [
            np.add.reduceat(
                values.take(indices[chunk[0] : chunk[-1]]), chunk[:-1] - chunk[0]
            )
            for chunk in chunks
        ]
    )


def _solve_newton_step(
    features: IncidenceMatrix,
    curvature: np.ndarray,
    penalties: np.ndarray,
    gradient: np.ndarray,
) -> np.ndarray:
    """Solve the Newton system by conjugate gradients to a relative residual of 0.2, preconditioned as in Hsia et al., 2018."""
    preconditioner = 1 / (penalties + 0.01 * features.totals(curvature))
    step, residual = np.zeros_like(gradient), gradient
    direction = preconditioner * residual
    initial_norm_sq = norm_sq = (residual * direction).sum()
    for _ in range(100):
        if norm_sq <= initial_norm_sq / 25:
            break
        hessian_product = (
            features.totals(curvature * features.times(direction))
            + penalties * direction
        )
        step_size = norm_sq / (direction * hessian_product).sum()
        step = step + step_size * direction
        residual = residual - step_size * hessian_product
        prev_norm_sq = norm_sq
        norm_sq = (preconditioner * residual**2).sum()
        direction = preconditioner * residual + norm_sq / prev_norm_sq * direction
    return step
